"""Incremental state of a migration fed by landing extract batches.

Per epoch the stream records, each in a folder of its own:

* ``orders``: header rows that build an order (those with a supplier name),
  with their parsed date and cleaned total, kept so that a step reads only the
  earlier orders that its lines may belong to;
* ``tuples``: the distinct supplier tuples of the epoch's rows;
* ``released``: line rows whose order key has a built order by the end of the
  epoch. A line that lands before its header waits in ``waiting`` and is
  released in the epoch its header lands, so line work is proportional to the
  batch plus the lines still waiting, never to everything landed so far.

Reports then read the state as the four tables a quarantine-policy migration
of everything landed would give (line and invoice numbering aside, which the
reports do not use). Replaying an epoch after a stop rewrites the same folders
from the same inputs, so nothing is lost or counted twice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderforge.operators import cleanse, normalize
from orderforge.plans import storage
from orderforge.plans.keyed_rows import KeyedRows
from orderforge.schemas import DEFAULT_REF_WIDTH
from orderforge.sources.published import Tables
from orderforge.streaming.staging_stream import epoch_path

ORDER_COLUMNS = [
    "order_ref", "supplier_name", "order_date_parsed", "order_total_amount_num", "order_description",
    "order_status", "order_line_amount",
]
LINE_COLUMNS = [
    "order_key", "order_ref", "order_line_amount_num", "invoice_reference", "inv_base", "inv_ref_pay",
    "invoice_date_parsed", "invoice_status", "invoice_hold_reason", "invoice_amount_num", "invoice_description",
]
TUPLE_COLUMNS = ["supplier_name", "supp_contact_name", "supp_address", "supp_contact_number", "supp_email"]
#: All that an epoch keeps of its rows; nothing else is converted or held in memory.
STATE_COLUMNS = list(dict.fromkeys([*ORDER_COLUMNS, *LINE_COLUMNS, *TUPLE_COLUMNS]))


def _orders(state_dir: str) -> KeyedRows:
    return KeyedRows(f"{state_dir}/orders", "order_ref")


def apply_epoch(batch: DataFrame, epoch_id: int, state_dir: str, ref_width: int = DEFAULT_REF_WIDTH) -> None:
    """Fold one micro-batch of raw extract rows into the state folders."""
    spark = batch.sparkSession
    typed = cleanse.typed_staging(batch, ref_width).select(*STATE_COLUMNS).persist()
    try:
        built = typed.where(F.col("order_line_amount").isNull() & F.col("supplier_name").isNotNull()).select(
            *ORDER_COLUMNS
        )
        _orders(state_dir).write(built, epoch_id)
        typed.select(*TUPLE_COLUMNS).distinct().write.mode("overwrite").parquet(
            epoch_path(f"{state_dir}/tuples", epoch_id)
        )
        new_lines = typed.where(F.col("order_line_amount").isNotNull() & F.col("order_key").isNotNull()).select(
            *LINE_COLUMNS
        )
        previous = epoch_path(f"{state_dir}/waiting", epoch_id - 1)
        if epoch_id > 0 and storage.exists(spark, previous):
            candidates = new_lines.unionByName(spark.read.parquet(previous))
        else:
            candidates = new_lines
        candidates = candidates.persist()
        found = _orders(state_dir).lookup(candidates.select(F.col("order_key").alias("order_ref")), epoch_id)
        found = built.limit(0) if found is None else found
        known = found.select(F.col("order_ref").alias("order_key")).distinct()
        candidates.join(known, "order_key", "left_semi").write.mode("overwrite").parquet(
            epoch_path(f"{state_dir}/released", epoch_id)
        )
        candidates.join(known, "order_key", "left_anti").write.mode("overwrite").parquet(
            epoch_path(f"{state_dir}/waiting", epoch_id)
        )
        candidates.unpersist()
    finally:
        typed.unpersist()


def state_tables(
    spark: SparkSession,
    state_dir: str,
    ref_width: int = DEFAULT_REF_WIDTH,
    load_ts: _dt.datetime = _dt.datetime(1970, 1, 1),
    load_user: str = "migration",
) -> Tables:
    """The tables a migration of everything landed gives, read from the state."""
    tuples = spark.read.parquet(f"{state_dir}/tuples").drop("epoch")
    suppliers = normalize.build_suppliers(tuples, load_ts, load_user)
    headers = _orders(state_dir).all(spark)
    orders = normalize.build_orders(headers, suppliers.select("supplier_name", "supplier_id"), load_ts, load_user)
    released = spark.read.parquet(f"{state_dir}/released").drop("epoch")
    lines = released.select(
        F.lit(None).cast("int").alias("ord_line_seq"),
        F.col("order_key").alias("order_ref"),
        F.col("order_line_amount_num").alias("line_amount"),
        F.lit(None).cast("int").alias("inv_seq"),
        F.col("inv_base").alias("inv_reference"),
    )
    invoices = released.where(F.col("invoice_reference").isNotNull()).select(
        F.lit(None).cast("int").alias("inv_seq"),
        F.col("inv_base").alias("inv_reference"),
        "inv_ref_pay",
        F.col("invoice_date_parsed").alias("inv_date"),
        F.col("invoice_status").alias("inv_status"),
        F.col("invoice_hold_reason").alias("inv_hold_reason"),
        F.col("invoice_amount_num").alias("inv_amount"),
        F.col("invoice_description").alias("inv_description"),
    )
    return Tables(suppliers=suppliers, orders=orders, order_lines=lines, invoices=invoices)
