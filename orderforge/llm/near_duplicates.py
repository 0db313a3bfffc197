"""Near-duplicate documents by colliding MinHash coordinates.

1. Every text becomes its set of word shingles and a MinHash signature. Documents
   with the same set form one class at once, whatever their number.
2. Classes are posted under each (coordinate, value) of their signature. A pair that
   agrees on ``min_matches`` coordinates must meet under one of its rarest
   ``coordinates - min_matches + 1`` values, so only those lists are merged; values
   held by one class are skipped, and long lists of common passages are met only by
   classes that share little else. Collisions are then counted on whole signatures.
3. Groups of colliding classes are compared on their full shingle sets, and the links
   that reach the threshold are followed to connected components.

Members of long lists and large groups are compared in blocks by many tasks, which
return links that connect the group, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderforge.llm.blocks import spanning_links, tiled, whole_groups
from orderforge.llm.textblocks import TextChunk, packed, text_chunks, window_hashes
from orderforge.operators.components import connected_components

#: Members of a block: classes when signatures are compared, shingles when sets are.
BLOCK_CLASSES, BLOCK_SHINGLES = 4_096, 500_000


@dataclass(frozen=True)
class NearDuplicates:
    """Settings: shingle width in words, Jaccard threshold in percent, signature length
    and the matches that make a pair worth an exact comparison. With 48 coordinates and 31
    matches, a pair at 85 % is missed with a probability of about 1 in 10,000, and a more
    similar one more rarely still."""

    shingle_words: int = 5
    min_percent: int = 85
    coordinates: int = 48
    min_matches: int = 31

    def _sets(self, chunk: TextChunk) -> list[np.ndarray]:
        words = chunk.word_hashes()
        shingles = window_hashes(words, self.shingle_words)
        sets = []
        for start, end in zip(chunk.first[:-1].tolist(), chunk.first[1:].tolist(), strict=True):
            if end - start >= self.shingle_words:
                found = np.sort(shingles[start : end - self.shingle_words + 1])
                sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
            else:
                sets.append(window_hashes(words[start:end], max(end - start, 1)))
        return sets

    @staticmethod
    def _set_keys(sets: list[np.ndarray]) -> np.ndarray:
        """One key for each set: equal for equal sets."""
        return np.array([int((s * (s | np.uint64(1))).sum(dtype=np.uint64)) for s in sets], np.uint64).view(np.int64)

    def sketches(self, docs: DataFrame) -> DataFrame:
        """Per document: doc_id, n_shingles, set_key and signature (both NULL without words)."""
        factors = np.random.default_rng(7).integers(1, 1 << 63, self.coordinates, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

        def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in text_chunks(batches, lower=True):
                sets = self._sets(chunk)
                sizes = np.array([len(s) for s in sets], np.int64)
                some = sizes > 0
                signature = np.empty((int(some.sum()), self.coordinates), np.uint64)
                if some.any():
                    values = np.concatenate(sets)
                    starts = (np.cumsum(sizes) - sizes)[some]
                    for k, factor in enumerate(factors):
                        signature[:, k] = np.minimum.reduceat(values * factor, starts)
                lists = packed(signature.view(np.int64).ravel(), some * self.coordinates)
                yield pa.RecordBatch.from_arrays(
                    [
                        chunk.batch.column("doc_id"),
                        pa.array(sizes),
                        pa.array(self._set_keys(sets), mask=~some),
                        pa.array(lists, mask=None),
                    ],
                    ["doc_id", "n_shingles", "set_key", "signature"],
                )

        schema = "doc_id long, n_shingles long, set_key long, signature array<long>"
        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, schema)

    def _colliding(self, classes: DataFrame) -> DataFrame:
        """Links between classes whose signatures agree on min_matches coordinates."""
        posted = classes.select("set_key", F.posexplode("signature").alias("coordinate", "value"))
        shared = posted.groupBy("coordinate", "value").agg(F.count("*").alias("members")).where("members > 1")
        hits = (
            posted.join(shared, ["coordinate", "value"])
            .groupBy("set_key")
            .agg(F.sort_array(F.collect_list(F.struct("members", "coordinate", "value"))).alias("hits"))
            .where(F.size("hits") >= self.min_matches)
        )
        lists = (
            hits.join(classes.select("set_key", "signature"), "set_key")
            .withColumn("hit", F.explode(F.slice("hits", 1, F.size("hits") - self.min_matches + 1)))
            .select("set_key", "signature", "hit.*")
        )
        least = self.min_matches

        def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for group in whole_groups(batches, "tile"):
                if group.num_rows < 2:
                    continue
                keys = group["set_key"].to_numpy()
                signatures = group["signature"].combine_chunks().flatten().to_numpy().reshape(len(keys), -1)
                left, right = spanning_links(
                    len(keys), lambda i, rest: (signatures[rest] == signatures[i]).sum(axis=1) >= least
                )
                yield pa.RecordBatch.from_arrays([pa.array(keys[left]), pa.array(keys[right])], ["a", "b"])

        blocks = F.ceil(F.col("members") / BLOCK_CLASSES)
        return tiled(lists, ["coordinate", "value"], "set_key", blocks).select("tile", "set_key", "signature").mapInArrow(
            link, "a long, b long"
        )

    def _linked(self, docs: DataFrame, classes: DataFrame) -> DataFrame:
        """Links between classes whose full shingle sets reach the threshold."""
        groups = connected_components(self._colliding(classes)).withColumnsRenamed({"id": "set_key", "component": "group"})
        members = classes.select("set_key", "doc_id", "n_shingles").join(groups, "set_key")
        sizes = members.groupBy("group").agg(F.sum("n_shingles").alias("total"))
        members = members.join(sizes, "group").select("doc_id", "set_key", "group", "total")
        percent = self.min_percent

        def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in text_chunks(batches, lower=True):
                sets = self._sets(chunk)
                # Rows that repeat the id of a member with another text are not that member.
                same = pa.array(self._set_keys(sets) == chunk.batch.column("set_key").to_numpy())
                shingles = packed(np.concatenate(sets).view(np.int64), np.array([len(s) for s in sets]))
                columns = [chunk.batch.column(c) for c in ("set_key", "group", "total")]
                yield pa.RecordBatch.from_arrays([*columns, shingles], ["set_key", "group", "total", "shingles"]).filter(same)

        def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for group in whole_groups(batches, "tile"):
                if group.num_rows < 2:
                    continue
                keys = group["set_key"].to_numpy()
                lists = group["shingles"].combine_chunks()
                sizes = lists.value_lengths().to_numpy().astype(np.int64)
                starts = np.cumsum(sizes) - sizes
                names, ids = np.unique(lists.flatten().to_numpy(), return_inverse=True)
                present = np.zeros(len(names), np.int64)

                def matches(i: int, rest: np.ndarray) -> np.ndarray:
                    own = ids[starts[i] : starts[i] + sizes[i]]
                    present[own] = 1
                    common = np.add.reduceat(present[ids], starts)[rest]
                    present[own] = 0
                    return 100 * common >= percent * (sizes[i] + sizes[rest] - common)

                left, right = spanning_links(len(keys), matches)
                yield pa.RecordBatch.from_arrays([pa.array(keys[left]), pa.array(keys[right])], ["a", "b"])

        sets = (
            docs.select(F.col("doc_id").cast("long"), "text")
            .join(members, "doc_id")
            .mapInArrow(expand, "set_key long, group long, total long, shingles array<long>")
        )
        tiles = tiled(sets, ["group"], "set_key", F.ceil(F.col("total") / BLOCK_SHINGLES))
        return tiles.select("tile", "set_key", "shingles").mapInArrow(link, "a long, b long")

    def components(self, docs: DataFrame) -> DataFrame:
        """Group near-duplicate documents.

        ``docs`` has doc_id and text; other columns are ignored. Returns one row for each
        row of ``docs``: doc_id, n_shingles, component_id (the smallest doc_id reachable by
        links, itself included) and kept (the document with that id). Texts with fewer words
        than a shingle count as one shingle; NULL, empty and blank texts have no shingles and
        are linked with nothing. Rows that repeat a doc_id and its text are copies and share
        its verdict. Rows with a NULL doc_id are kept and get no component. An empty table gives no
        rows.
        """
        sketches = self.sketches(docs).checkpoint()
        usable = sketches.where("set_key is not null and doc_id is not null")
        classes = (
            usable.groupBy("set_key")
            .agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles"), F.any_value("signature").alias("signature"))
            .checkpoint()
        )
        found = connected_components(self._linked(docs, classes)).withColumnRenamed("id", "set_key")
        labelled = classes.select("set_key", "doc_id").join(found, "set_key", "left")
        smallest = labelled.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
        verdicts = labelled.join(smallest, "component", "left").select(
            "set_key", F.coalesce("component_id", "doc_id").alias("component_id")
        )
        return (
            sketches.select("doc_id", "n_shingles", "set_key")
            .join(verdicts, "set_key", "left")
            .select(
                "doc_id",
                "n_shingles",
                F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
            )
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
        )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near-duplicates of ``documents``: five-word shingles, Jaccard 0.85 or more."""
    return NearDuplicates().components(spark.read.parquet(f"{data_dir}/documents.parquet"))
