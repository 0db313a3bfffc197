"""Validation of the raw extract before and around a load.

These jobs find what a migration would reject, drop, duplicate or misread,
so a load can be checked, quarantined or sized before anything is written.
All of them work on one annotated frame: every extract row with its
classification, converted values and whether the migration keeps it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderforge.functions import cleaning as C
from orderforge.operators.cleanse import typed_staging, with_amounts, with_dates, with_invoice_parts, with_record_type
from orderforge.operators.normalize import LINE_ORDER, SUPPLIER_TUPLE, supplier_tuples
from orderforge.operators.sequence import fits_a_task
from orderforge.schemas import DEFAULT_REF_WIDTH, STAGING_TEXT_COLUMNS

# Converted columns whose rejects fail a strict load, with the extract column
# each one is read from.
FATAL_CHECKS = {
    "invoice_amount": "invoice_amount",
    "invoice_payment": "invoice_reference",
    "line_id": "order_ref",
    "order_line_amount": "order_line_amount",
    "order_total_amount": "order_total_amount",
}
DATE_CHECKS = ["order_date", "invoice_date"]


def built_order_refs(staging: DataFrame) -> DataFrame:
    """Distinct order refs that the order build yields.

    Suppliers are built from every extract row, so a header row finds at least
    one supplier exactly when its supplier name is not NULL.
    """
    return (
        staging.where(F.col("order_line_amount").isNull() & F.col("supplier_name").isNotNull())
        .select(F.col("order_ref").alias("order_key"))
        .where(F.col("order_key").isNotNull())
        .distinct()
    )


def annotate(
    staging: DataFrame,
    ref_width: int = DEFAULT_REF_WIDTH,
    published_orders: DataFrame | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Every extract row, typed, with flags for what the migration keeps and rejects."""
    return annotate_typed(typed_staging(staging, ref_width, date_formats), published_orders)


def annotate_numbered(
    staging: DataFrame,
    ref_width: int = DEFAULT_REF_WIDTH,
    published_orders: DataFrame | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """``annotate``, with the number of each line in its order as ``ord_line_seq``.

    ``line_in_invoice`` numbers the lines that an order has in the same invoice base. The rows are shuffled once, by order;
    that tells whether a line has an order and both numbers. If an order is too large for one task to sort, the lines are
    left to ``lines_in_order``, which spreads them.
    """
    rows = staging.withColumn("order_key", C.order_key(F.col("order_ref"), ref_width))
    if not fits_a_task(rows, "order_key"):
        return annotate(staging, ref_width, published_orders, date_formats)
    header = F.col("order_line_amount").isNull()
    builds = header & F.col("supplier_name").isNotNull() & (F.col("order_ref") == F.col("order_key"))
    # Sorting by a hash first rarely has to compare texts. Rows of no order don't meet in one task.
    code = F.when(F.col("order_key").isNull(), F.xxhash64(*staging.columns)).otherwise(F.xxhash64("order_key"))
    rows = rows.withColumns({"code": code, "inv_base": C.invoice_base(F.col("invoice_reference"), ref_width)})
    lines_first = Window.partitionBy("code", "order_key").orderBy(header, *[F.col(c).asc_nulls_first() for c in LINE_ORDER])
    order = lines_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumns({"has_order": F.max(builds).over(order), "ord_line_seq": F.row_number().over(lines_first)})
    in_invoice = Window.partitionBy("code", "order_key", "inv_base").orderBy("ord_line_seq")
    # Amounts are converted before the second window. The code that Spark generates for all at once is too long to be compiled.
    rows = with_amounts(rows).withColumn("line_in_invoice", F.row_number().over(in_invoice)).drop("code")
    rows = with_dates(with_record_type(rows, ref_width), formats=date_formats)
    return annotate_typed(with_invoice_parts(rows, ref_width), published_orders)


def _with_orders(typed: DataFrame, published_orders: DataFrame | None) -> DataFrame:
    """Add ``has_order`` to rows whose order the extract builds, unless they have it, or whose order is published."""
    built = "has_order" in typed.columns
    refs = None if built else built_order_refs(typed)
    if published_orders is not None:
        published = published_orders.select(F.col("order_ref").alias("order_key")).where("order_key is not null")
        refs = (published if refs is None else refs.union(published)).distinct()
    if refs is None:
        return typed
    joined = typed.join(refs.withColumn("is_known", F.lit(True)), "order_key", "left")
    known = F.coalesce("is_known", "has_order") if built else F.col("is_known")
    return joined.withColumn("has_order", known).drop("is_known")


def annotate_typed(typed: DataFrame, published_orders: DataFrame | None = None) -> DataFrame:
    """Add keep and reject flags to extract rows already typed by ``typed_staging``.

    Lines need an order that the extract builds or, when given, one in ``published_orders``.
    """
    joined = _with_orders(typed, published_orders)
    is_header = F.col("order_line_amount").isNull()
    kept_header = is_header & F.col("supplier_name").isNotNull()
    kept_line = ~is_header & F.coalesce(F.col("has_order"), F.lit(False))
    invoiced = kept_line & F.col("invoice_reference").isNotNull()
    remainder = C.line_remainder(F.col("order_ref"), F.col("order_key"))
    return (
        joined.withColumn("kept_header", kept_header)
        .withColumn("kept_line", kept_line)
        .withColumn("kept_invoice", invoiced)
        .withColumn("rej_order_total_amount", F.col("kept_header") & ~F.col("order_total_amount_ok"))
        .withColumn("rej_order_line_amount", F.col("kept_line") & ~F.col("order_line_amount_ok"))
        .withColumn("rej_line_id", F.col("kept_line") & F.col("line_id").isNull() & (remainder != ""))
        .withColumn("rej_invoice_amount", F.col("kept_invoice") & ~F.col("invoice_amount_ok"))
        .withColumn("rej_invoice_payment", F.col("kept_invoice") & ~F.col("pay_ok"))
        .withColumn("rej_order_date", F.col("kept_header") & ~F.col("order_date_ok"))
        .withColumn("rej_invoice_date", F.col("kept_invoice") & ~F.col("invoice_date_ok"))
    )


def _checked(name: str):
    return {
        "order_total_amount": F.col("kept_header") & F.col("order_total_amount").isNotNull(),
        "order_line_amount": F.col("kept_line") & F.col("order_line_amount").isNotNull(),
        "line_id": F.col("kept_line") & F.col("order_ref").isNotNull(),
        "invoice_amount": F.col("kept_invoice") & F.col("invoice_amount").isNotNull(),
        "invoice_payment": F.col("kept_invoice"),
        "order_date": F.col("kept_header") & F.col("order_date").isNotNull(),
        "invoice_date": F.col("kept_invoice") & F.col("invoice_date").isNotNull(),
    }[name]


REPORTED_COLUMNS = [
    "order_total_amount", "order_line_amount", "line_id", "invoice_amount", "invoice_payment", "order_date", "invoice_date",
]


def staging_reject_counts(staging: DataFrame, ref_width: int = DEFAULT_REF_WIDTH) -> DataFrame:
    """Per converted column: values checked, values rejected, and whether rejects are fatal."""
    rows = annotate(staging, ref_width)
    aggs = []
    for c in REPORTED_COLUMNS:
        aggs.append(F.count_if(_checked(c)).alias(f"checked_{c}"))
        aggs.append(F.count_if(F.coalesce(F.col(f"rej_{c}"), F.lit(False))).alias(f"rejected_{c}"))
    counts = rows.agg(*aggs)
    stack = ", ".join(
        f"'{c}', `checked_{c}`, `rejected_{c}`, {'true' if c in FATAL_CHECKS else 'false'}" for c in REPORTED_COLUMNS
    )
    return counts.selectExpr(
        f"stack({len(REPORTED_COLUMNS)}, {stack}) as (column_name, checked, rejected, fatal)"
    ).select(
        "column_name",
        F.col("checked").cast("bigint").alias("checked"),
        F.col("rejected").cast("bigint").alias("rejected"),
        F.col("fatal").cast("boolean").alias("fatal"),
    )


def with_reasons(rows: DataFrame) -> DataFrame:
    """Add ``reasons``: the sorted, comma-joined names of a row's fatal rejects."""
    names = [F.when(F.coalesce(F.col(f"rej_{c}"), F.lit(False)), F.lit(c)) for c in sorted(FATAL_CHECKS)]
    return rows.withColumn("reasons", F.array_join(F.array_compact(F.array(*names)), ","))


def quarantined_rows(staging: DataFrame, ref_width: int = DEFAULT_REF_WIDTH) -> DataFrame:
    """Extract rows with at least one fatal reject, all raw columns plus ``reasons``."""
    return with_reasons(annotate(staging, ref_width)).where(F.col("reasons") != "")


def staging_quarantine(staging: DataFrame, ref_width: int = DEFAULT_REF_WIDTH) -> DataFrame:
    """One row per extract row a strict load would reject, with the reasons."""
    return quarantined_rows(staging, ref_width).select("order_ref", "batch_id", "loaded_at", "reasons")


def write_quarantine_folder(staging: DataFrame, path: str, ref_width: int = DEFAULT_REF_WIDTH) -> None:
    """Write the rejected extract rows, raw columns and reasons, to a quarantine folder."""
    cols = STAGING_TEXT_COLUMNS + ["batch_id", "loaded_at", "reasons"]
    quarantined_rows(staging, ref_width).select(*cols).write.mode("overwrite").parquet(path)


def reject_entries(
    staging: DataFrame, ref_width: int = DEFAULT_REF_WIDTH, checks: dict[str, str] = FATAL_CHECKS
) -> DataFrame:
    """One row per rejected value: order_ref, batch_id, extract column name and raw text.

    Accepts the raw extract or one already annotated by ``annotate``.
    """
    rows = staging if "rej_line_id" in staging.columns else annotate(staging, ref_width)
    rows = rows.where(reduce(Column.__or__, [F.coalesce(F.col(f"rej_{c}"), F.lit(False)) for c in checks]))
    entries = F.array(
        *[
            F.when(
                F.coalesce(F.col(f"rej_{c}"), F.lit(False)),
                F.struct(F.lit(src).alias("column_name"), F.col(src).alias("raw_value")),
            )
            for c, src in checks.items()
        ]
    )
    return (
        rows.select("order_ref", "batch_id", F.explode(F.array_compact(entries)).alias("e"))
        .select("order_ref", "batch_id", "e.column_name", "e.raw_value")
    )


def staging_duplicate_rows(raw_staging: DataFrame) -> DataFrame:
    """Contents (all 17 raw text columns, NULL equal to NULL) found on two or more rows.

    The two-level aggregation combines copies map-side, so a content repeated
    across many batches never travels as individual rows.
    """
    per_batch = raw_staging.groupBy(*STAGING_TEXT_COLUMNS, "batch_id").agg(F.count(F.lit(1)).alias("n"))
    per_content = per_batch.groupBy(*STAGING_TEXT_COLUMNS).agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("batches"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
    )
    return per_content.where(F.col("copies") >= 2).select(
        "order_ref",
        F.col("copies").cast("bigint").alias("copies"),
        F.col("batches").cast("bigint").alias("batches"),
        "first_batch",
        "last_batch",
    )


def orphan_lines(staging: DataFrame, ref_width: int = DEFAULT_REF_WIDTH, keep: list[str] | None = None) -> DataFrame:
    """Line rows that no built order carries; the migration drops them. ``keep`` names further columns to return."""
    keep = keep or []
    lines = staging.where(F.col("order_line_amount").isNotNull()).select(
        "order_ref", C.order_key(F.col("order_ref"), ref_width).alias("order_key"), "batch_id", "invoice_reference", *keep
    )
    return lines.join(built_order_refs(staging), "order_key", "left_anti").select(
        "order_ref", "order_key", "batch_id", "invoice_reference", *keep
    )


def misread_headers(staging: DataFrame, ref_width: int = DEFAULT_REF_WIDTH) -> DataFrame:
    """Rows taken for headers although their reference is not exactly an order key wide."""
    return staging.where(
        F.col("order_line_amount").isNull() & F.col("order_ref").isNotNull() & (F.length("order_ref") != ref_width)
    ).select(
        "order_ref",
        F.length("order_ref").cast("int").alias("ref_length"),
        "batch_id",
        F.col("supplier_name").isNotNull().alias("has_supplier"),
    )


def supplier_name_conflicts(staging: DataFrame) -> DataFrame:
    """Names with several supplier tuples, and the surplus orders the name join creates."""
    tuples = (
        supplier_tuples(staging)
        .where(F.col("supplier_name").isNotNull())
        .groupBy("supplier_name")
        .agg(F.count(F.lit(1)).alias("tuples"))
        .where(F.col("tuples") >= 2)
    )
    headers = (
        staging.where(F.col("order_line_amount").isNull() & F.col("supplier_name").isNotNull())
        .groupBy("supplier_name")
        .agg(F.count(F.lit(1)).alias("header_rows"))
    )
    joined = tuples.join(headers, "supplier_name", "left").withColumn(
        "header_rows", F.coalesce(F.col("header_rows"), F.lit(0))
    )
    return joined.select(
        "supplier_name",
        F.col("tuples").cast("bigint").alias("tuples"),
        F.col("header_rows").cast("bigint").alias("header_rows"),
        (F.col("header_rows") * F.col("tuples") - F.col("header_rows")).cast("bigint").alias("extra_orders"),
    )


def cross_order_invoices(order_lines: DataFrame, ref_width: int = DEFAULT_REF_WIDTH) -> DataFrame:
    """Built lines whose invoice reference names another order."""
    named = F.substring("inv_reference", 5, ref_width)
    return order_lines.where(F.col("inv_reference").isNotNull() & ~named.eqNullSafe(F.col("order_ref"))).select(
        "order_ref", "ord_line_seq", "inv_reference", "inv_seq", named.alias("named_order")
    )


def late_lines(staging: DataFrame, ref_width: int = DEFAULT_REF_WIDTH) -> DataFrame:
    """Lines that landed in another batch than the first batch of their order's header."""
    headers = (
        staging.where(F.col("order_line_amount").isNull() & F.col("order_ref").isNotNull())
        .groupBy(F.col("order_ref").alias("order_key"))
        .agg(F.min("batch_id").alias("header_batch"))
    )
    lines = staging.where(F.col("order_line_amount").isNotNull()).select(
        "order_ref", C.order_key(F.col("order_ref"), ref_width).alias("order_key"), F.col("batch_id").alias("line_batch")
    )
    return (
        lines.join(headers, "order_key")
        .where(F.col("line_batch") != F.col("header_batch"))
        .select("order_ref", "order_key", "header_batch", "line_batch", (F.col("line_batch") - F.col("header_batch")).alias("lag"))
    )


__all__ = [
    "SUPPLIER_TUPLE",
    "annotate",
    "cross_order_invoices",
    "late_lines",
    "misread_headers",
    "orphan_lines",
    "reject_entries",
    "staging_duplicate_rows",
    "staging_quarantine",
    "staging_reject_counts",
    "supplier_name_conflicts",
    "write_quarantine_folder",
]


def date_format_counts(annotated: DataFrame, formats: Sequence[str], suppliers: DataFrame) -> DataFrame:
    """How the dates of the orders and invoices that an annotated extract gives were read; ``suppliers`` is its supplier table.

    Returns for each table and format its rows, and their first and last date. Dates in a standard format count as
    ``standard``, rows without one as ``none``, and those that no format fits as ``unreadable``.
    """
    tuples = suppliers.groupBy("supplier_name").agg(F.count(F.lit(1)).alias("n"))
    sources = [
        ("orders", "order_date", annotated.where("kept_header").join(tuples, "supplier_name")),  # an order for each tuple
        ("invoices", "invoice_date", annotated.where("kept_invoice").withColumn("n", F.lit(1))),
    ]
    spark, counts = annotated.sparkSession, []
    for table, column, rows in sources:
        parsed, ok = F.col(f"{column}_parsed"), F.col(f"{column}_ok")
        further = [F.when(C.date_in_format(F.col(column), f).isNotNull(), f) for f in formats]
        used = F.when(ok, F.when(parsed.isNotNull(), "standard").otherwise("none")).otherwise(F.coalesce(*further, F.lit("unreadable")))
        counts.append(rows.select(F.lit(table).alias("table_name"), used.alias("format"), "n", parsed.alias("date")))
    found = counts[0].union(counts[1]).groupBy("table_name", "format")
    found = found.agg(F.sum("n").alias("row_count"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    wanted = [(table, f) for table, _, _ in sources for f in ["standard", *formats, "unreadable", "none"]]
    rows = spark.createDataFrame(wanted, "table_name string, format string").join(found, ["table_name", "format"], "left")
    return rows.withColumn("row_count", F.coalesce("row_count", F.lit(0)))
