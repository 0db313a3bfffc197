"""Suppliers as they were known over time: versions of their details, and the version behind each order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderforge.functions import cleaning as C

DETAILS = ["contact_name", "address", "contact_number", "email"]


def _known_by_batch(staging: DataFrame) -> DataFrame:
    """For each supplier and batch with rows of it: the details that hold, since when, and its headers.

    The details found on most of a supplier's rows hold; of equally frequent ones the smallest, NULL first. Rows are
    counted before anything is sorted, so a busy supplier gives one row for each batch.
    """
    rows = staging.where("supplier_name is not null").select(
        "supplier_name",
        "batch_id",
        F.col("supp_contact_name").alias("contact_name"),
        F.col("supp_address").alias("address"),
        C.clean_phone(F.col("supp_contact_number")).alias("contact_number"),
        F.col("supp_email").alias("email"),
        F.col("order_line_amount").isNull().cast("bigint").alias("header"),
    )
    counted = rows.groupBy("supplier_name", "batch_id", *DETAILS).agg((-F.count(F.lit(1))).alias("n"), F.sum("header").alias("orders"))
    held = counted.groupBy("supplier_name", "batch_id").agg(F.min(F.struct("n", *DETAILS)).alias("held"), F.sum("orders").alias("orders"))
    held = held.select("supplier_name", "batch_id", "orders", F.struct(*[f"held.{c}" for c in DETAILS]).alias("details"))
    by_batch = Window.partitionBy("supplier_name").orderBy("batch_id")
    begins = F.when(~F.col("details").eqNullSafe(F.lag("details").over(by_batch)), F.col("batch_id"))
    return held.withColumn("begins", begins).withColumn("valid_from", F.max("begins").over(by_batch)).drop("begins")


def supplier_history(staging: DataFrame) -> DataFrame:
    """Each supplier's versions: the batches from ``valid_from`` to ``valid_to`` (NULL for the last), details and orders."""
    versions = _known_by_batch(staging).groupBy("supplier_name", "valid_from").agg(
        F.min("details").alias("details"), F.sum("orders").alias("orders")
    )
    next_from = F.lead("valid_from").over(Window.partitionBy("supplier_name").orderBy("valid_from"))
    return versions.select("supplier_name", "valid_from", (next_from - 1).alias("valid_to"), "details.*", "orders")


def orders_with_supplier_version(staging: DataFrame) -> DataFrame:
    """Each order header with its supplier as known in the batch in which it landed."""
    headers = staging.where("order_line_amount is null").select("order_ref", "supplier_name", "batch_id")
    known = _known_by_batch(staging).select("supplier_name", "batch_id", "valid_from", "details.*")
    return headers.join(known, ["supplier_name", "batch_id"])
