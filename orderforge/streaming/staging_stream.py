"""Streaming over landed extract files.

Extract batches land as Parquet files below a landing folder. Each job reads
them with ``readStream`` and the fixed extract schema and handles every
micro-batch in ``foreachBatch``. Exactly-once output comes from two things:
the streaming checkpoint records which files each epoch consumed, and every
epoch writes only to its own folder ``epoch=<id>`` in overwrite mode, so an
epoch replayed after a stop rewrites the same rows instead of adding them.

Reports whose final value depends on rows from any batch (a header landing
after its lines, a supplier tuple seen later) are recomputed at the end of
each epoch from everything landed so far, which the epoch folders hold.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderforge.operators import cleanse
from orderforge.schemas import DEFAULT_REF_WIDTH, STAGING_SCHEMA
from orderforge.sources.staging import blank_to_null


def landed_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int, blank: bool = True) -> DataFrame:
    """The landing folder as a stream of raw extract rows; with ``blank``, '' is read as NULL."""
    raw = (
        spark.readStream.schema(STAGING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )
    return blank_to_null(raw) if blank else raw


def run_stream(
    spark: SparkSession,
    landing_dir: str,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    files_per_trigger: int = 1,
    timeout_s: float | None = None,
    blank: bool = True,
) -> None:
    """Process every landed file once, then stop (an available-now trigger)."""
    query = (
        landed_stream(spark, landing_dir, files_per_trigger, blank)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()


def epoch_path(root: str, epoch_id: int) -> str:
    return f"{root}/epoch={epoch_id}"


def cleansed_rows(batch: DataFrame, ref_width: int = DEFAULT_REF_WIDTH) -> DataFrame:
    """Raw extract rows plus their typed values and a ``has_reject`` flag.

    Typed values: classification, parsed header date, amounts (total on
    headers, line amount on lines, invoice amount) and invoice parts.
    Rejected values are NULL; ``has_reject`` marks rows holding a value that
    a strict load would refuse (an amount, line id or payment number).
    """
    typed = cleanse.typed_staging(batch, ref_width)
    is_header = F.col("record_type") == cleanse.HEADER
    remainder_nonempty = F.replace(F.col("order_ref"), F.concat(F.col("order_key"), F.lit("-")), F.lit("")) != ""
    has_reject = (
        ~F.col("order_total_amount_ok")
        | ~F.col("order_line_amount_ok")
        | ~F.col("invoice_amount_ok")
        | (F.col("invoice_reference").isNotNull() & ~F.col("pay_ok"))
        | (~is_header & F.col("line_id").isNull() & F.coalesce(remainder_nonempty, F.lit(False)))
    )
    return typed.select(
        *[F.col(f.name) for f in STAGING_SCHEMA.fields if f.name not in ("order_ref", "batch_id")],
        "order_ref",
        "batch_id",
        "record_type",
        "order_key",
        "line_id",
        F.when(is_header, F.col("order_date_parsed")).alias("order_date_typed"),
        F.when(is_header, F.col("order_total_amount_num")).alias("total_amount"),
        F.when(~is_header, F.col("order_line_amount_num")).alias("line_amount"),
        F.col("invoice_amount_num").alias("invoice_amount_typed"),
        F.when(F.col("invoice_reference").isNotNull(), F.col("inv_base")).alias("inv_base"),
        "inv_ref_pay",
        F.coalesce(has_reject, F.lit(False)).alias("has_reject"),
    )


def typed_output() -> list:
    """The columns of a typed extract row, in output order."""
    return [
        F.col("order_ref"), F.col("batch_id"), F.col("record_type"), F.col("order_key"), F.col("line_id"),
        F.col("order_date_typed").alias("order_date"), F.col("total_amount"), F.col("line_amount"),
        F.col("invoice_amount_typed").alias("invoice_amount"), F.col("inv_base"), F.col("inv_ref_pay"),
    ]

TYPED_SCHEMA = (
    "order_ref string, batch_id bigint, record_type string, order_key string, line_id int, order_date date, "
    "total_amount decimal(10,0), line_amount decimal(10,0), invoice_amount decimal(10,0), inv_base string, "
    "inv_ref_pay int"
)


def stream_staging_cleanse(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    ref_width: int = DEFAULT_REF_WIDTH,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Cleanse landed rows epoch by epoch into ``out_dir/typed``; rows with a
    reject also go, with all raw columns, to ``out_dir/quarantine``.

    Returns every typed row written so far.
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        rows = cleansed_rows(batch, ref_width).persist()
        try:
            rows.select(*typed_output()).write.mode("overwrite").parquet(epoch_path(f"{out_dir}/typed", epoch_id))
            raw = [F.col(f.name) for f in STAGING_SCHEMA.fields]
            rows.where("has_reject").select(*raw).write.mode("overwrite").parquet(
                epoch_path(f"{out_dir}/quarantine", epoch_id)
            )
        finally:
            rows.unpersist()

    run_stream(spark, landing_dir, f"{out_dir}/_checkpoint", handle, files_per_trigger)
    return spark.read.schema(TYPED_SCHEMA).parquet(f"{out_dir}/typed").drop("epoch")
