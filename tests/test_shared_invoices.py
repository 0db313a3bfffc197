"""Invoices that several orders share are numbered from what each order tells; reports format rows after numbering them.

The extract rows are made up for the test.
"""

import datetime as dt

from orderforge.operators import normalize, reports, validate
from orderforge.plans.migrate import annotate_once
from orderforge.schemas import STAGING_SCHEMA, TABLE_SCHEMAS
from orderforge.sources.published import Tables

W = 5
SUPPLIER = ("Acme", "A. Rivers", "1 Dock Rd", "2345678", "a@example.com")


def row(ref, line_amount=None, invoice=None, paid=None):
    return (ref, None, *SUPPLIER, None, None, "Open", line_amount, invoice, None, None, None, paid, None, 1, dt.datetime(2024, 1, 1))


ROWS = [
    row("PO001"), row("PO001-1", "5", "INV_PO001.1", "5"), row("PO001-2", "5"), row("PO001-3", "6", "INV_PO001.2", "six"),
    row("PO002", None, "INV_PO001"), row("PO002-1", "7", "INV_PO001"), row("PO002-2", "7", "INV_PO002"), row("PO002-3", "7", "INV_PO001"),
    row("PO003"), row("PO003-1", "8", "INV_PO001.9"), row("PO004-1", "9", "INV_PO001"), row(None, "9", "INV_PO001"),
]


def test_orders_continue_the_invoices_of_earlier_orders(spark):
    lines = validate.annotate_numbered(spark.createDataFrame(ROWS, STAGING_SCHEMA), W).where("kept_line")
    assert lines._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    earlier = normalize.earlier_invoice_lines(lines)
    assert sorted(map(tuple, earlier.collect())) == [("INV_PO001", "PO002", 2), ("INV_PO001", "PO003", 4)]
    columns = ["order_ref", "inv_base", "inv_seq"]
    found = sorted(map(str, normalize.continue_invoices(lines, earlier).select(*columns).collect()))
    assert found == sorted(map(str, normalize.with_invoice_numbers(lines, W).select(*columns).collect()))


def test_the_code_for_further_date_formats_is_short_enough_to_be_compiled(spark):
    formats = ["DD-MONTH-YYYY", "DD-MON-YY", "DD/MM/YYYY", "YYYY-MM-DD"]
    rows = validate.annotate_numbered(spark.createDataFrame(ROWS, STAGING_SCHEMA), W, date_formats=formats)
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        stages = debug.codegenStringSeq(rows.select("*")._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())) < 8000


def test_the_work_table_holds_only_texts_that_are_read_again(spark, scratch):
    kept = annotate_once(spark.createDataFrame(ROWS, STAGING_SCHEMA), scratch, W, supplier_fields=False)
    assert [r.invoice_amount for r in kept.where("invoice_amount is not null").collect()] == ["six"]
    assert "supp_address" not in kept.columns and kept.where("orphan_line").count() == 2
    refs = sorted(r.order_ref for r in kept.where("order_ref is not null").collect())
    assert refs == ["PO001", "PO001-3", "PO002", "PO003"]


def test_the_summary_formats_rows_after_numbering_them(spark):
    now = dt.datetime(2024, 1, 1)
    tables = Tables(
        suppliers=spark.createDataFrame([(1, "acme ltd", None, None, "1", None, now, "t")], TABLE_SCHEMAS["suppliers"]),
        orders=spark.createDataFrame([("PO001", 1, now.date(), None, None, "Open", now, "t")], TABLE_SCHEMAS["orders"]),
        order_lines=spark.createDataFrame([(1, "PO001", 1, None, None, None, 1, "INV_PO001", now, "t")], TABLE_SCHEMAS["order_lines"]),
        invoices=spark.createDataFrame([(1, "INV_PO001", None, None, None, None, None, None, now, "t")], TABLE_SCHEMAS["invoices"]),
    )
    summary = reports.order_invoice_summary(tables, W)
    assert [(r.row_pos, r.order_number, r.supplier_name) for r in summary.collect()] == [(1, 1, "Acme Ltd")]
    assert "AS order_total_text" in summary._jdf.queryExecution().optimizedPlan().toString()
