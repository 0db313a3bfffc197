"""From raw documents to packed training sequences.

Each stage takes the documents that the one before has written and returns what is left of them:
toxic documents go, one of each group of near-duplicates stays, passages that repeat are cut
out, and the sources are mixed to their weights. The last stage places every document in a
sequence of tokens.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderforge.llm.mixing import Mixing
from orderforge.llm.near_duplicates import NearDuplicates
from orderforge.llm.packing import Packing
from orderforge.llm.repeated_passages import RepeatedPassages
from orderforge.llm.toxicity import ToxicityTraining
from orderforge.session import work_dir

MAX_TOXICITY = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity is below the limit; learns from the labels beside the documents."""
    model = ToxicityTraining().fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rows = docs.columns
    return model.score(docs, rows, "__toxicity").where(F.col("__toxicity") < MAX_TOXICITY).select(*rows)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row of each group of near-duplicates, one with the smallest doc_id.

    Texts are near-duplicates from a similarity of 0.8 on. Rows are told apart by their id and text, so an id
    may be NULL or stand for several texts. Of rows that agree in both, one stays. Texts without words all stay.
    """
    rows = docs.withColumn("__row", F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text"))
    groups = NearDuplicates(min_percent=80, min_matches=27).components(rows.select(F.col("__row").alias("doc_id"), "text"))
    copies = (
        groups.where("n_shingles > 0")
        .groupBy(F.col("doc_id").alias("__row"))
        .agg(F.min("component_id").alias("component_id"), F.count("*").alias("copies"))
    )
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))
    stays = copies.join(rows.select("__row", "doc_id").distinct(), "__row").groupBy("component_id").agg(first.alias("first"))
    stays = stays.select(F.col("first.__row").alias("__row"), F.lit(True).alias("stays"))
    affected = copies.join(stays, "__row", "left").where("stays is null or copies > 1").select("__row", "stays").checkpoint()
    others = rows.join(affected, "__row", "left_anti")
    one_of_copies = rows.join(affected.where("stays"), "__row", "left_semi").dropDuplicates(["__row"])
    return others.union(one_of_copies).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that repeat out of the texts."""
    cut = RepeatedPassages().remove(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their weights; documents may be taken twice, or not at all."""
    return Mixing().documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in a sequence."""
    return Packing().pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written below the session's work folder."""
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
