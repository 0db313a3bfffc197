"""Reading the raw purchase-order extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderforge.schemas import STAGING_SCHEMA, STAGING_TEXT_COLUMNS


def blank_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn every empty string of the extract's text columns into NULL."""
    cols = set(columns or STAGING_TEXT_COLUMNS)
    return df.select(
        *[
            F.nullif(F.col(c), F.lit("")).alias(c) if c in cols else F.col(c)
            for c in df.columns
        ]
    )


def read_staging_raw(spark: SparkSession, path: str) -> DataFrame:
    """Scan the extract with its fixed 19-column schema, text exactly as typed."""
    return spark.read.schema(STAGING_SCHEMA).parquet(path)


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """Scan the extract with its fixed schema; '' in the 17 text columns becomes NULL.

    Nothing else changes: no trimming, no case change. Column pruning still
    reaches the Parquet scan, since the projection only wraps each column.
    """
    return blank_to_null(read_staging_raw(spark, path))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a frame over all task slots when its scan yields fewer splits.

    Parsing the extract is CPU-bound per row. A large extract already scans as
    many splits, so this is a no-op at scale; a small file written as one row
    group would otherwise be parsed by one or two tasks.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
