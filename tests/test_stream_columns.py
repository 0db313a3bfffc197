"""Steps of a stream read and hold only the columns they need. The extract rows are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from orderforge.schemas import STAGING_SCHEMA
from orderforge.streaming import action_history, state

W = 5


def batch_without(spark, *unread):
    """An order and its line, in rows that fail as soon as one of the named columns is read."""
    header = dict.fromkeys(STAGING_SCHEMA.names) | {"order_ref": "PO001", "supplier_name": "Acme", "batch_id": 1}
    header["loaded_at"] = dt.datetime(2024, 1, 1)
    line = header | {"order_ref": "PO001-1", "order_line_amount": "5", "invoice_reference": "INV_PO001", "invoice_amount": "5"}
    rows = spark.createDataFrame([header, line], STAGING_SCHEMA)
    return rows.withColumns({c: F.raise_error(F.lit(f"{c} was read")).cast(STAGING_SCHEMA[c].dataType) for c in unread})


def test_action_history_reads_no_other_columns(spark, scratch):
    batch = batch_without(spark, "supp_address", "order_description", "invoice_description", "loaded_at")
    action_history.apply_step(batch, 0, scratch, W)
    counts = {r.action: r.orders for r in action_history.action_history(spark, scratch).collect()}
    assert counts == {"To verify": 0, "To follow up": 0, "OK": 1}


def test_report_state_reads_no_other_columns(spark, scratch):
    state.apply_epoch(batch_without(spark, "loaded_at", "batch_id"), 0, scratch, W)
    tables = state.state_tables(spark, scratch, W)
    assert [(r.order_ref, r.inv_reference) for r in tables.order_lines.collect()] == [("PO001", "INV_PO001")]
    assert [r.inv_amount for r in tables.invoices.collect()] == [5]
