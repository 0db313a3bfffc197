"""Upsert by order reference on a tiny made-up extract."""

import datetime as dt

from pyspark.sql import functions as F

from orderforge.operators.checks import check_sequences
from orderforge.plans.migrate import current_load, current_load_dir, migrate
from orderforge.plans.upsert import upsert_orders_from_extract
from orderforge.schemas import STAGING_SCHEMA
from orderforge.sources.staging import blank_to_null

W = 5
SUP = ("Acme", "A. Rivers", "1 Dock Rd", "2345678", "a@example.com")
NEW_SUP = ("Zeta", "Z. Hale", "9 Pier Rd", "7654321", None)


def row(ref, sup, total=None, line_amt=None, inv=None, inv_amt=None, status="Open"):
    return (ref, "03-01-2017" if line_amt is None else None, *sup, total, None, status, line_amt, inv,
            None, "Paid" if inv else None, None, inv_amt, None, 1, dt.datetime(2024, 1, 1))


def frame(spark, rows):
    return blank_to_null(spark.createDataFrame(rows, STAGING_SCHEMA))


def test_upsert_replaces_changed_orders_and_keeps_the_rest(spark, tmp_path):
    published_rows = [
        row("PO001", SUP, total="100"), row("PO001-1", SUP, line_amt="100", inv="INV_PO001.1", inv_amt="100"),
        row("PO002", SUP, total="50"), row("PO002-1", SUP, line_amt="50", inv="INV_PO002", inv_amt="50"),
    ]
    migrate(frame(spark, published_rows), str(tmp_path / "pub"), dt.datetime(2024, 1, 1), "t", W, "strict")
    published = current_load(spark, str(tmp_path / "pub"))
    extract = [
        row("PO001", SUP, total="120"), row("PO001-1", SUP, line_amt="60", inv="INV_PO001.1", inv_amt="60"),
        row("PO001-2", SUP, line_amt="60", inv="INV_PO001.2", inv_amt="60"),
        row("PO003", NEW_SUP, total="70"), row("PO003-1", NEW_SUP, line_amt="70"),
    ]
    counts = upsert_orders_from_extract(frame(spark, extract), published, str(tmp_path / "pub"), dt.datetime(2024, 2, 1), "t", W)
    got = {r.table_name: r.row_count for r in counts.collect()}
    assert got == {
        "suppliers": 2, "orders": 3, "order_lines": 4, "invoices": 3, "quarantine": 0, "orders_replaced": 1,
        "orders_added": 1, "orders_extended": 0, "orders_unchanged": 0, "orders_held_back": 0,
    }
    merged = current_load(spark, str(tmp_path / "pub"))
    totals = {r.order_ref: int(r.total_amount) for r in merged.orders.collect()}
    assert totals == {"PO001": 120, "PO002": 50, "PO003": 70}
    ids = {r.supplier_name: r.supplier_id for r in merged.suppliers.collect()}
    assert ids == {"Acme": 1, "Zeta": 2}
    assert merged.orders.where(F.col("order_ref") == "PO003").first().supplier_id == 2
    keys = [(r.inv_reference, r.inv_seq) for r in merged.invoices.collect()]
    assert len(keys) == len(set(keys))


def test_lines_join_published_orders_and_rejects_never_replace_good_values(spark, tmp_path):
    out = str(tmp_path / "pub")
    published_rows = [
        row("PO001", SUP, total="100"), row("PO001-1", SUP, line_amt="40", inv="INV_PO001.1", inv_amt="40"),
        row("PO001-3", SUP, line_amt="60", inv="INV_PO001.2", inv_amt="60"),
        row("PO002", SUP, total="50"), row("PO002-1", SUP, line_amt="50"),
        row("PO003", SUP, total="70"), row("PO003-1", SUP, line_amt="70", inv="INV_PO003", inv_amt="70"),
        row("PO004", SUP, total="10"), row("PO004-1", SUP, line_amt="10", inv="INV_PO004.1", inv_amt="5"),
        row("PO004-2", SUP, line_amt="10", inv="INV_PO004.2", inv_amt="5"),
    ]
    migrate(frame(spark, published_rows), out, dt.datetime(2024, 1, 1), "t", W, "strict")
    extract = [
        row("PO001-2", SUP, line_amt="5", inv="INV_PO001.3", inv_amt="5"),  # a further line of a published order
        row("PO001-1", SUP, line_amt="45", inv="INV_PO001.1", inv_amt="45"),  # a published line, corrected
        row("PO002", SUP, total="abc"),  # damaged on purpose
        row("PO003", SUP, total="70"), row("PO003-1", SUP, line_amt="70", inv="INV_PO003", inv_amt="70"),  # as it was
        row("PO004", SUP, total="10"), row("PO004-1", SUP, line_amt="10"),  # lost a line and its invoices
        row("PO009-1", SUP, line_amt="1"),  # no such order
        row(None, SUP, total="3"),
    ]
    counts = upsert_orders_from_extract(frame(spark, extract), current_load(spark, out), out, dt.datetime(2024, 2, 1), "t", W)
    got = {r.table_name: r.row_count for r in counts.collect()}
    assert got == {
        "suppliers": 1, "orders": 4, "order_lines": 6, "invoices": 4, "quarantine": 2, "orders_replaced": 1,
        "orders_added": 0, "orders_extended": 1, "orders_unchanged": 1, "orders_held_back": 1,
    }
    merged = current_load(spark, out)
    assert {r.order_ref: r.total_amount for r in merged.orders.collect()} == {"PO001": 100, "PO002": 50, "PO003": 70, "PO004": 10}
    lines = merged.order_lines.where("order_ref = 'PO001'").orderBy("ord_line_seq").collect()
    assert [(r.ord_line_seq, r.order_ref_line_id, r.line_amount) for r in lines] == [(1, 1, 45), (2, 2, 5), (3, 3, 60)]
    paid = merged.order_lines.join(merged.invoices, ["inv_seq", "inv_reference"]).where("order_ref = 'PO001'")
    assert {r.order_ref_line_id: r.inv_amount for r in paid.collect()} == {1: 45, 2: 5, 3: 60}
    assert merged.invoices.where("inv_reference = 'INV_PO004'").count() == 0
    assert merged.order_lines.where("order_ref = 'PO003'").first().created_date == dt.datetime(2024, 1, 1)
    assert [r.broken_groups for r in check_sequences(merged).collect()] == [0, 0]
    rejected = spark.read.parquet(f"{current_load_dir(spark, out)}/quarantine").collect()
    assert {(r.order_ref, r.column_name, r.raw_value) for r in rejected} == {
        ("PO002", "order_total_amount", "abc"), (None, "order_ref", None)
    }
