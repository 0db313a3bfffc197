"""Extract rows passed on once while batches land, without those that are sent again within a few batches.

What has to be known is the last batch in which each content was passed on, and only while it can still cause a row
to be dropped. Each step reads what the one before it remembers and writes its own, so neither grows with what has landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderforge.plans import storage
from orderforge.schemas import STAGING_SCHEMA, STAGING_TEXT_COLUMNS
from orderforge.streaming.staging_stream import epoch_path, run_stream

MEMORY = "content string, last_batch long"


def first_rows(rows: DataFrame, memory: DataFrame, limit: int) -> DataFrame:
    """The rows to pass on, each with its ``content``.

    A row is dropped if the same content was passed on at most ``limit`` batches before. Of equal rows in a batch the one
    that landed first stays. A content has one row for each batch here, however often it was sent. Whole rows are shuffled
    once, by content and batch; what decides on them joins them there.
    """
    content = F.md5(F.to_json(F.struct(*STAGING_TEXT_COLUMNS))).alias("content")  # leaves NULL out, but not ''
    texts = [F.first(c).alias(c) for c in STAGING_TEXT_COLUMNS]  # equal in all rows of a content
    landed = rows.select("*", content).groupBy("content", "batch_id").agg(*texts, F.min("loaded_at").alias("loaded_at"))
    batches = landed.groupBy("content").agg(F.array_sort(F.collect_set("batch_id")).alias("batches"))
    batches = batches.join(memory, "content", "left")

    def passed_on(taken, batch):
        last = F.coalesce(F.try_element_at(taken, F.lit(-1)), F.col("last_batch"))
        return F.when(batch <= last + limit, taken).otherwise(F.array_append(taken, batch))

    kept = batches.select("content", F.explode(F.aggregate("batches", F.array().cast("array<long>"), passed_on)).alias("batch_id"))
    return landed.join(kept, ["content", "batch_id"])


def stream_drop_resent_rows(
    spark: SparkSession, landing_dir: str, out_dir: str, limit: int = 7, files_per_trigger: int = 1
) -> DataFrame:
    """Append the rows to pass on to ``out_dir/rows`` as batches land in ascending order; returns all of them so far."""
    names = STAGING_SCHEMA.names

    def handle(batch: DataFrame, epoch_id: int) -> None:
        previous = epoch_path(f"{out_dir}/memory", epoch_id - 1)
        known = storage.exists(spark, previous)
        memory = spark.read.schema(MEMORY).parquet(previous) if known else spark.createDataFrame([], MEMORY)
        batch = batch.persist()
        kept = first_rows(batch, memory, limit).persist()
        kept.select(*names).write.mode("overwrite").parquet(epoch_path(f"{out_dir}/rows", epoch_id))
        newest = batch.agg(F.max("batch_id")).first()[0] or 0
        last = memory.union(kept.select("content", "batch_id")).groupBy("content").agg(F.max("last_batch").alias("last_batch"))
        last.where(F.col("last_batch") >= newest - limit).write.mode("overwrite").parquet(epoch_path(f"{out_dir}/memory", epoch_id))
        kept.unpersist()
        batch.unpersist()

    run_stream(spark, landing_dir, f"{out_dir}/_checkpoint", handle, files_per_trigger, blank=False)
    return spark.read.schema(STAGING_SCHEMA).parquet(f"{out_dir}/rows").select(*names)
