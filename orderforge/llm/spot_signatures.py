"""Fingerprints of documents from the words that follow common ones.

Common words such as articles are in all running text, but hardly in menus or tables. Each of them is an anchor,
and the next content words, with other common words left out, form a chain. The set of all chains is the
fingerprint, so it changes only where the text does.

Sets are partitioned by their length: two sets that are alike lie in the same or in neighbouring partitions, and
no others are compared. All steps are column functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Common words by language: articles, pronouns, prepositions, conjunctions and auxiliary verbs.
COMMON_WORDS = {
    "en": "a an and are as at be but by can for from had has have he her his i in is it its not of on or she that the their "
    "there they this to was we were which will with you",
    "de": "als am an auch auf aus bei das dem den der des die durch ein eine einem einen einer er es für hat ich im in ist "
    "mit nach nicht sich sie sind so und von vor war werden wie wir wird zu zum zur",
    "fr": "à au aux avec ce cette dans de des du elle en est et il ils je la le les leur mais ne nous on ou où par pas plus "
    "pour qu que qui sa se ses son sont sur un une vous",
    "es": "a al como con de del el ella en entre es esta este están fue ha hay la las lo los más me no o para pero por que se "
    "ser si sin sobre son su sus también un una y ya",
}

#: Stands for an anchor in a text whose other signs are letters, digits and spaces.
ANCHOR = "\x01"


@dataclass(frozen=True)
class SpotSignatures:
    """Settings: the words in a chain, and the likeness below which sets need not be told apart from unlike ones."""

    chain: int = 3
    min_likeness: float = 0.2

    def signatures(self, text: Column) -> Column:
        """The set of chains of a text as sorted hashes; NULL, empty and wordless texts have none.

        The start of a text is an anchor too, so short texts and those without common words have a chain.
        Chains at the end of a text may be shorter.
        """
        common = "|".join(sorted({w for words in COMMON_WORDS.values() for w in words.split()}))
        words = F.regexp_replace(F.concat(F.lit(" "), F.lower(text), F.lit(" ")), r"[^\p{L}\p{M}\p{N}]+", " ")
        anchored = F.concat(F.lit(ANCHOR), F.regexp_replace(words, f" (?:{common})(?= )", ANCHOR))
        word = f"[^ {ANCHOR}]++"
        chains = F.regexp_extract_all(
            anchored, F.lit(f"{ANCHOR} (?=({word}(?:[ {ANCHOR}]++{word}){{0,{self.chain - 1}}}))"), F.lit(1)
        )
        hashes = F.transform(chains, lambda c: F.hash(F.translate(c, ANCHOR, "")))
        return F.coalesce(F.array_sort(F.array_distinct(hashes)), F.array().cast("array<int>"))

    def fingerprint(self, signatures: Column) -> Column:
        """A set as text; equal texts have equal ones."""
        return F.concat_ws(" ", signatures.cast("array<string>"))

    def partition(self, signatures: Column) -> Column:
        """The partition of a set by its length. A set is at most 1 / ``min_likeness`` times as long as one that is so like it."""
        return F.floor(F.log(F.greatest(F.size(signatures), F.lit(1))) / math.log(1 / self.min_likeness)).cast("int")

    def likeness(self, one: Column, other: Column) -> Column:
        """The Jaccard likeness of two sets, from 0 to 1; it may be 0 if it is below ``min_likeness``. Empty sets are alike."""
        near = F.abs(self.partition(one) - self.partition(other)) <= 1
        shared = F.size(F.array_intersect(one, other))
        both = F.size(one) + F.size(other)
        return F.when(both == 0, F.lit(1.0)).when(near, shared / (both - shared)).otherwise(F.lit(0.0))

    def fingerprints(self, docs: DataFrame) -> DataFrame:
        """Fingerprints of all documents.

        ``docs`` has doc_id and text; other columns may have any name. Returns doc_id, signatures and fingerprint for
        each row, repeated ones included.
        """
        found = docs.select("doc_id", self.signatures(F.col("text")).alias("signatures"))
        return found.withColumn("fingerprint", self.fingerprint(F.col("signatures")))
