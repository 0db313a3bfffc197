"""Licence notices in documents.

Every document is cut into overlapping windows of a few shingles, and so are the notices. MinHash
bands retrieve the notices that have a window like one of the document's; then the share of the
notice's shingles that stand around that place decides. With three bands of one value, windows that
share 80 % of their shingles meet with a probability of 99 %. Document windows start at every other
shingle and those of a notice at every one, so an exact copy always meets.

All steps are column functions and joins.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Notices by which texts name their licence, with its SPDX identifier.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    **{
        f"{short}-{version}": [
            f"licensed under the GNU {kind}General Public License, version {version}",
            f"under the terms of the GNU {kind}General Public License version {version}",
            f"it under the terms of the GNU {kind}General Public License as published by the Free Software Foundation, either version {version} of the License",
            f"GNU {kind}General Public License Version {version}, {date}",
        ]
        for short, kind, version, date in [
            ("GPL", "", "2", "June 1991"),
            ("GPL", "", "3", "29 June 2007"),
            ("LGPL", "Lesser ", "2.1", "February 1999"),
            ("LGPL", "Lesser ", "3", "29 June 2007"),
            ("AGPL", "Affero ", "3", "19 November 2007"),
        ]
    },
    "MPL-2.0": ["the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0", "Mozilla Public License, version 2.0"],
    "ISC": [
        "Licensed under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
    # Both start alike; after the second condition, one has a third and the other its disclaimer.
    "BSD-2-Clause": ["other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY"],
    "BSD-3-Clause": ["the names of its contributors may be used to endorse or promote products derived from this software"],
    "CC0-1.0": ["Licensed under CC0 1.0", "CC0 1.0 Universal Public Domain Dedication", "Creative Commons CC0 1.0 Universal"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
}
#: GNU licences are named with a minor version.
NOTICES = {f"{name}.0" if name.endswith(("GPL-2", "GPL-3")) else name: texts for name, texts in NOTICES.items()}

_ID = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?\)*"
_TAG = rf"SPDX-License-Identifier:[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)"


@dataclass(frozen=True)
class LicenseScan:
    """Settings: words of a shingle, shingles of a window, bands, and the share of a notice's
    shingles that a match needs."""

    shingle_words: int = 5
    window: int = 4
    bands: int = 3
    min_containment: float = 0.8

    def _shingles(self, text: Column, last_word: str = "") -> Column:
        """Hashes of all runs of ``shingle_words`` words, in order; words are letters and digits in lower case.

        With ``last_word``, only of runs whose last word matches that pattern.
        """
        words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")

        def hashes(words: Column) -> Column:
            last = F.size(words) - self.shingle_words + 1
            runs = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
            if last_word:
                runs = F.filter(runs, lambda i: F.element_at(words, i + self.shingle_words - 1).rlike(last_word))
            return F.transform(runs, lambda i: F.xxhash64(F.slice(words, i, self.shingle_words)))

        return _bound(words, hashes)

    def _minima(self, shingles: Column, step: int) -> list[Column]:
        """For each band, the MinHash values of all windows, one starting at every ``step``-th shingle."""
        last = F.size(shingles) - self.window + 1
        starts = F.when(last > 0, F.sequence(F.lit(1), last, F.lit(step))).otherwise(F.array().cast("array<int>"))
        return [F.transform(starts, _minimum(shingles, self.window, band)) for band in range(self.bands)]

    def index(self, spark: SparkSession, notices: dict[str, list[str]]) -> DataFrame:
        """Keys that retrieve a notice: license, notice (its shingles), versions (those that end in a number), key.

        A notice of more shingles than a window is known by the bands of its windows, one starting at each
        shingle; a shorter one by its shingles. That makes a few rows for each word of the notices.
        """
        rows = [(name, text) for name, texts in notices.items() for text in texts]
        whole = spark.createDataFrame(rows, "license string, text string").select(
            "license", self._shingles(F.col("text")).alias("notice"), self._shingles(F.col("text"), "^[0-9]+$").alias("versions")
        )
        keys = F.when(F.size("notice") > self.window, F.concat(*self._minima(F.col("notice"), 1))).otherwise(F.col("notice"))
        return whole.select("license", "notice", "versions", F.explode(keys).alias("key")).distinct()

    @staticmethod
    def _tags(docs: DataFrame) -> DataFrame:
        """Licences that SPDX-License-Identifier tags name: doc_id, license, containment, at (the word where the first tag starts)."""
        tags = F.regexp_extract_all("text", F.lit(_TAG), F.lit(1))
        names = F.split(F.regexp_replace(F.array_join(tags, " OR "), r"\s+WITH\s+[^\s()]+", ""), r"[\s()]+")
        before = F.split(F.substring_index("text", "SPDX-License-Identifier:", 1), r"[^\p{L}\p{N}]+")
        at = F.size(F.filter(before, lambda w: w != "")) + 1
        found = docs.where(F.col("text").contains("SPDX-License-Identifier:")).select("doc_id", F.explode(names).alias("name"), at.alias("at"))
        license = F.regexp_replace("name", r"(-only|-or-later|\+)$", "")
        return found.where("name not in ('', 'AND', 'OR')").select("doc_id", license.alias("license"), F.lit(1.0).alias("containment"), "at")

    def scan(self, docs: DataFrame, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
        """Find licence notices in the texts of ``docs`` (doc_id, text; other columns are ignored).

        Returns a row for each document and licence found in it: doc_id, license, containment (the largest
        share of a notice found in one place) and first_word (the first place where a window retrieved it).
        A notice that names a version only matches that version. SPDX-License-Identifier tags count for any licence.
        NULL, empty and short texts have none; rows that repeat a doc_id count together.
        """
        index = self.index(docs.sparkSession, notices)
        keys = [r.key for r in index.select("key").distinct().collect()]
        longest = index.agg(F.max(F.size("notice"))).first()[0] or 1
        known = F.array(*[F.lit(k) for k in keys]).cast("array<long>")

        def places(shingles: Column) -> Column:
            """Keys of the document's windows that the index knows, and the shingles around them."""
            found = [
                F.when(F.arrays_overlap(values, known), _bound(values, _places(shingles, known, step, longest)))
                for values, step in [(shingles, 1), *((band, 2) for band in self._minima(shingles, 2))]
            ]
            return F.flatten(F.filter(F.array(*found), lambda places: places.isNotNull()))

        hits = docs.select("doc_id", F.explode(_bound(self._shingles(F.col("text")), places)).alias("p")).select("doc_id", "p.*")
        share = F.size(F.array_intersect("notice", "around")) / F.size(F.array_distinct("notice"))
        return (
            hits.join(F.broadcast(index), "key")
            .withColumn("containment", share)
            .where(F.col("containment") >= self.min_containment)
            .where(F.size(F.array_except("versions", "around")) == 0)
            .select("doc_id", "license", "containment", "at")
            .union(self._tags(docs))
            .groupBy("doc_id", "license")
            .agg(F.max("containment").alias("containment"), F.min("at").alias("first_word"))
        )


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once for each row, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _minimum(shingles: Column, size: int, band: int) -> Callable[[Column], Column]:
    return lambda at: F.array_min(F.transform(F.slice(shingles, at, size), lambda s: F.xxhash64(s, F.lit(band))))


def _places(shingles: Column, known: Column, step: int, reach: int) -> Callable[[Column], Column]:
    """Where known keys stand among those of a text's windows, with the shingles around; only these places are copied."""

    def places(values: Column) -> Column:
        hits = F.array_compact(F.transform(values, lambda key, i: F.when(F.array_contains(known, key), i)))

        def place(i: Column) -> Column:
            at = i * step + 1
            around = F.slice(shingles, F.greatest(at - reach, F.lit(1)), 2 * reach + 1)
            return F.struct(F.element_at(values, i + 1).alias("key"), at.alias("at"), around.alias("around"))

        return F.transform(hits, place)

    return places


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find licence notices in all ``documents``."""
    return LicenseScan().scan(spark.read.parquet(f"{data_dir}/documents.parquet"))
