"""Reading the four published normalised tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderforge.schemas import TABLE_SCHEMAS


@dataclass(frozen=True)
class Tables:
    """The four normalised tables of one load."""

    suppliers: DataFrame
    orders: DataFrame
    order_lines: DataFrame
    invoices: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "suppliers": self.suppliers,
            "orders": self.orders,
            "order_lines": self.order_lines,
            "invoices": self.invoices,
        }


# File names of the published tables inside a data folder.
PUBLISHED_FILES = {
    "suppliers": "po_suppliers",
    "orders": "po_orders",
    "order_lines": "po_order_lines",
    "invoices": "po_invoices",
}


def _conform(df: DataFrame, table: str) -> DataFrame:
    schema = TABLE_SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_published(spark: SparkSession, data_dir: str) -> Tables:
    """Read the published tables ``po_*.parquet`` of a data folder."""
    frames = {
        t: _conform(spark.read.parquet(f"{data_dir}/{name}.parquet"), t)
        for t, name in PUBLISHED_FILES.items()
    }
    return Tables(**frames)


def read_load(spark: SparkSession, load_dir: str) -> Tables:
    """Read the four tables written by a migration into ``load_dir``."""
    frames = {
        t: spark.read.schema(TABLE_SCHEMAS[t]).parquet(f"{load_dir}/{t}")
        for t in TABLE_SCHEMAS
    }
    return Tables(**frames)
