"""Mixing the sources of a corpus to target weights.

The documents of a source, in shuffled order, form a stream of words that is cut into
blocks of equal size and read again from its start where the target exceeds it. The mix
is a schedule of slots, one for each block. Van der Corput points, mapped through the
cumulative numbers of blocks, say which source a slot takes, so that every stretch
of the mix holds the sources close to their weights. The n-th slot of a source takes its
n-th block; a slot's rank follows from its position by arithmetic, without sorting
or counting the slots of a source.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
#: Slots made by one row, and documents in one group of the shuffle, at most on average.
SLOTS_AT_ONCE, SHUFFLE_GROUP = 65_536, 4_096


def reversed_bits(x: np.ndarray, bits: int) -> np.ndarray:
    """Van der Corput points in base 2, as whole numbers below 2**bits."""
    out = np.zeros_like(x)
    for i in range(bits):
        out |= ((x >> i) & 1) << (bits - 1 - i)
    return out


def ranks(position: np.ndarray, first: np.ndarray, end: np.ndarray, bits: int) -> np.ndarray:
    """How many earlier points of the sequence lie in [first, end)."""
    rank = np.zeros_like(position)
    for i in range(bits):
        # Positions that agree above bit i and have 0 where this one has 1 come earlier.
        # Their points are evenly spaced.
        start = reversed_bits(position >> (i + 1) << (i + 1), bits)
        step = 1 << (bits - i)
        within = np.maximum(-((start - end) // step), 0) - np.maximum(-((start - first) // step), 0)
        rank += ((position >> i) & 1) * within
    return rank


@dataclass(frozen=True)
class Mixing:
    """Settings. Sources in code point order, NULL last, take the weights in turn and share
    ``total`` times all words; no source gives more than ``most`` times its own."""

    weights: tuple[int, ...] = (5, 2, 1)
    total: float = 1.5
    most: int = 2
    block_words: int = 1024

    def sources(self, docs: DataFrame) -> DataFrame:
        """Per source: its size and target in words. It is one row for each source, so it is ordered as a whole."""
        sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
        by_name, by_room = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("room", "source_no")
        weights = F.array(*[F.lit(float(w)) for w in self.weights])
        whole = Window.partitionBy()
        return (
            sizes.withColumn("source_no", F.row_number().over(by_name) - 1)
            .withColumn("weight", F.get(weights, F.pmod("source_no", F.lit(len(self.weights)))))
            .withColumn("room", self.most * F.col("source_size") / F.col("weight"))
            # In order of the room per weight, sources fill up one after the other; `level` is the
            # share of each weight if all before are full and this one and those after are not.
            .withColumn("before", F.sum(self.most * F.col("source_size")).over(by_room) - self.most * F.col("source_size"))
            .withColumn("weights_left", F.sum("weight").over(whole) - F.sum("weight").over(by_room) + F.col("weight"))
            .withColumn("level", (self.total * F.sum("source_size").over(whole) - F.col("before")) / F.col("weights_left"))
            .withColumn("target", F.least(self.most * F.col("source_size"), F.col("weight") * F.max("level").over(whole)))
            .withColumn("words", F.round("target").cast("long"))
            .withColumn("n_blocks", F.ceil(F.col("words") / self.block_words))
            .withColumn("end", F.sum("n_blocks").over(by_name))
            .select("source", "source_no", "n_docs", "source_size", "target", "words", "n_blocks", "end")
        )

    def schedule(self, sources: DataFrame) -> DataFrame:
        """The mix, slot by slot: position, source_no and the block it takes."""
        slots = int(sources.agg(F.max("end")).first()[0] or 0)
        bits = max(slots - 1, 1).bit_length()

        def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                position = reversed_bits(b["point"].to_numpy(), bits)
                block = ranks(position, b["first"].to_numpy(), b["end"].to_numpy(), bits)
                yield pd.DataFrame({"position": position, "source_no": b["source_no"], "block": block})

        runs = sources.where("n_blocks > 0").select(
            "source_no",
            "end",
            (F.col("end") - F.col("n_blocks")).alias("first"),
            F.explode(F.sequence(F.col("end") - F.col("n_blocks"), F.col("end") - 1, F.lit(SLOTS_AT_ONCE))).alias("run"),
        )
        points = runs.repartition("run").select(
            "source_no", "first", "end", F.explode(F.sequence("run", F.least(F.col("run") + SLOTS_AT_ONCE, "end") - 1)).alias("point")
        )
        return points.mapInPandas(place, "position long, source_no int, block long")

    def mix(self, docs: DataFrame) -> DataFrame:
        """What the mix takes of each document, and where.

        ``docs`` has doc_id, text and source; other columns are ignored. Returns one row for each
        row of ``docs``: doc_id, size (words of its text, 0 for NULL), source_size, target, taken
        (words the mix takes, repeats counted) and positions (slots that hold a part of it, in
        order). A text without words takes part with nothing. The same rows give the same mix.
        """
        sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        sized = sized.checkpoint()
        sources = self.sources(sized).checkpoint()
        about = sources.withColumnRenamed("source", "__source")
        groups = F.greatest(F.ceil(F.col("n_docs") / SHUFFLE_GROUP), F.lit(1))
        shuffled = (
            sized.join(about, F.col("source").eqNullSafe(F.col("__source")))
            .withColumn("order", F.xxhash64("doc_id", F.lit(1)))
            .withColumn("group", F.pmod("order", groups))
        )
        in_group = Window.partitionBy("source_no", "group").orderBy("order", "doc_id", "size")
        totals = shuffled.groupBy("source_no", "group").agg(F.sum("size").alias("group_size"))
        offsets = totals.select(
            "source_no", "group", (F.sum("group_size").over(Window.partitionBy("source_no").orderBy("group")) - F.col("group_size")).alias("offset")
        )
        placed = (
            shuffled.withColumn("row", F.row_number().over(in_group))
            .withColumn("start", F.sum("size").over(in_group.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
            .join(offsets, ["source_no", "group"])
            .withColumn("start", F.col("start") + F.col("offset"))
        )
        # Each reading of a document, up to where the target ends, and its part of each block.
        reading = F.explode(F.sequence(F.lit(0), F.lit(self.most - 1)))
        block_end = (F.col("block") + 1) * self.block_words
        parts = (
            placed.withColumn("reading", reading)
            .withColumn("from", F.col("start") + F.col("reading") * F.col("source_size"))
            .withColumn("to", F.least(F.col("from") + F.col("size"), "words"))
            .withColumn(
                "block",
                F.explode_outer(
                    F.when(
                        F.col("to") > F.col("from"),
                        F.sequence(F.floor(F.col("from") / self.block_words), F.floor((F.col("to") - 1) / self.block_words)),
                    )
                ),
            )
            .withColumn("part", F.least("to", block_end) - F.greatest("from", block_end - self.block_words))
        )
        taken = parts.join(self.schedule(sources), ["source_no", "block"], "left").withColumn(
            "part", F.when(F.col("position").isNotNull(), F.col("part"))
        )
        return (
            taken.groupBy("source_no", "group", "row")
            .agg(
                *[F.first(c).alias(c) for c in ("doc_id", "size", "source_size", "target")],
                F.coalesce(F.sum("part"), F.lit(0)).alias("taken"),
                F.sort_array(F.collect_list("position")).alias("positions"),
            )
            .drop("source_no", "group", "row")
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """The mixed corpus, with the columns of ``docs``: a document taken twice is there twice,
        and the last one that a source gives may end early. ``n_chars`` follows the text. Rows that
        repeat a doc_id all get the largest share of one of them."""
        shares = self.mix(docs).where("taken > 0").groupBy(F.col("doc_id").alias("__id"))
        taken = shares.agg(F.max(F.struct("taken", "size")).alias("__share")).select(
            "__id", F.col("__share.size").alias("__size"), F.col("__share.taken").alias("__taken")
        )
        left = F.least("__size", F.col("__taken") - F.col("__reading") * F.col("__size"))
        start = F.array_join(F.slice(F.split(F.regexp_replace("text", f"^{SPACE}", ""), SPACE), 1, F.col("__left").cast("int")), " ")
        mixed = (
            docs.join(taken, F.col("doc_id").eqNullSafe(F.col("__id")))
            .withColumn("__reading", F.explode(F.sequence(F.lit(0), F.ceil(F.col("__taken") / F.col("__size")).cast("int") - 1)))
            .withColumn("__left", left)
            .withColumn("text", F.when(F.col("__left") < F.col("__size"), start).otherwise(F.col("text")))
        )
        if "n_chars" in docs.columns:
            mixed = mixed.withColumn("n_chars", F.length("text").cast("long"))
        return mixed.select(*docs.columns)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all ``documents`` takes of each, sources weighing 5, 2, 1 in turn."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return Mixing().mix(docs).select("doc_id", "size", "source_size", "target", "taken", "positions")
