"""Extract rows are numbered in the shuffle that finds their orders, and the integrity report reads tables few times.

The extract rows are made up for the test.
"""

import datetime as dt

from orderforge.operators import checks, normalize, validate
from orderforge.schemas import STAGING_SCHEMA, TABLE_SCHEMAS
from orderforge.sources.published import Tables
from orderforge.streaming.resent_rows import MEMORY, first_rows

W = 5
SUP = ("Acme", "A. Rivers", "1 Dock Rd", "2345678", "a@example.com")
NAMELESS = (None, "A. Rivers", "1 Dock Rd", "2345678", "a@example.com")


def row(ref, line_amount=None, sup=SUP, batch=1, inv=None):
    return (ref, None, *sup, None, None, "Open", line_amount, inv, None, None, None, None, None, batch, dt.datetime(2024, 1, batch))


ROWS = [
    row("PO001"), row("PO001", batch=2), row("PO001-10", "5"), row("PO001-2", "6"), row("PO001-2", "6"),
    row("PO002", sup=NAMELESS), row("PO002-1", "7"), row("PO003-x"), row("PO003-1", "8"),
    row(None), row(None, "9"), row(None, "9"), row("PO", "1"), row("PO", sup=SUP),
]


def test_lines_are_numbered_in_the_shuffle_that_finds_their_orders(spark):
    staging = spark.createDataFrame(ROWS, STAGING_SCHEMA)
    numbered = validate.annotate_numbered(staging, W)
    apart = validate.annotate(staging, W)
    flags = ["order_ref", "order_line_amount", "batch_id", "kept_header", "kept_line", "kept_invoice", "rej_line_id"]
    assert sorted(map(str, numbered.select(*flags).collect())) == sorted(map(str, apart.select(*flags).collect()))
    lines = [sorted(map(tuple, normalize.lines_in_order(x, None, W).select("order_ref", "ord_line_seq").collect())) for x in (numbered, apart)]
    assert lines[0] == lines[1] == [("PO", 1), ("PO001-10", 1), ("PO001-2", 2), ("PO001-2", 3)]
    plan = numbered._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("LogicalRDD") == 1


def test_published_orders_keep_lines_too(spark):
    staging = spark.createDataFrame(ROWS, STAGING_SCHEMA)
    published = spark.createDataFrame([("PO003",), (None,)], "order_ref string")
    kept = validate.annotate_numbered(staging, W, published).where("kept_line").select("order_ref", "ord_line_seq")
    assert ("PO003-1", 1) in map(tuple, kept.collect())
    assert kept.count() == 5


def test_report_counts_what_the_checks_count_with_fewer_reads(spark):
    now = dt.datetime(2024, 1, 1)
    tables = Tables(
        suppliers=spark.createDataFrame([(1, "Acme", None, "x" * 201, "1", None, now, "t"), (1, "Bolt", "B", "y", "2", None, now, "t")], TABLE_SCHEMAS["suppliers"]),
        orders=spark.createDataFrame([("PO0000000001", 1, None, None, None, None, now, "t"), ("PO0000000001", 7, None, None, None, None, now, "t")], TABLE_SCHEMAS["orders"]),
        order_lines=spark.createDataFrame(
            [(1, "PO0000000001", 100, None, None, None, 1, "INV", now, "t"), (123456, "PO2", None, None, None, None, 2, "INV", now, "t"), (-123456, None, 5, None, None, None, None, None, now, "t")],
            TABLE_SCHEMAS["order_lines"],
        ),
        invoices=spark.createDataFrame([(1, "INV", None, None, None, None, None, None, now, "t")], TABLE_SCHEMAS["invoices"]),
    )
    report = checks.integrity_report(tables)
    found = {(r.table_name, r.rule): r.violations for r in report.collect()}
    want = {(r.table_name, f"not_null:{r.column_name}"): r.violations for r in checks.check_not_null(tables).collect()}
    want |= {(r.table_name, f"limit:{r.column_name}"): r.violations for r in checks.check_limits(tables).collect()}
    want |= {(r.table_name, "primary_key"): r.excess_rows for r in checks.check_primary_key(tables).collect()}
    want |= {(r.child_table, f"foreign_key:{r.child_columns.replace(',', '+')}"): r.violations for r in checks.check_foreign_key(tables).collect()}
    assert found == want and len(found) == 49
    assert found[("po_orders", "primary_key")] == found[("po_orders", "foreign_key:supplier_id")] == 1
    assert found[("po_order_lines", "limit:ord_line_seq")] == 2
    assert report._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 11


def test_resent_rows_are_shuffled_by_content_and_batch_only(spark):
    kept = first_rows(spark.createDataFrame(ROWS, STAGING_SCHEMA), spark.createDataFrame([], MEMORY), 7)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        plan = kept.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert "hashpartitioning(content" in plan and "hashpartitioning(order_ref" not in plan
    assert kept.count() == len(ROWS) - 3  # an order header comes again in the next batch, two lines in their own
