"""Normalisation of the extract into suppliers, orders, order lines and invoices.

Suppliers are the distinct supplier tuples of every extract row; orders are
header rows joined to suppliers by name; lines are the line rows whose key
prefix is a built order; invoices are the invoiced kept lines. Lines and
invoices are projected from one numbered frame, so their shared key
(inv_seq, inv_reference) always agrees.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderforge.functions import cleaning as C
from orderforge.operators.cleanse import with_record_type
from orderforge.operators.sequence import dense_sequence, fits_a_task
from orderforge.schemas import (
    DEFAULT_REF_WIDTH,
    STAGING_TEXT_COLUMNS,
)

#: Lines of an order are numbered by these columns, the raw reference first.
LINE_ORDER = STAGING_TEXT_COLUMNS
SUPPLIER_TUPLE = ["supplier_name", "supp_contact_name", "supp_address", "contact_number", "supp_email"]


def _stamp(load_ts: _dt.datetime | Column | None) -> Column:
    if load_ts is None:
        return F.current_timestamp()
    if isinstance(load_ts, Column):
        return load_ts
    return F.lit(load_ts).cast("timestamp")


def _user(load_user: str | Column | None) -> Column:
    if load_user is None:
        return F.current_user()
    if isinstance(load_user, Column):
        return load_user
    return F.lit(load_user)


def supplier_tuples(staging: DataFrame) -> DataFrame:
    """Distinct supplier tuples of all extract rows, phones repaired; NULL equals NULL."""
    return staging.select(
        "supplier_name",
        "supp_contact_name",
        "supp_address",
        C.clean_phone(F.col("supp_contact_number")).alias("contact_number"),
        "supp_email",
    ).distinct()


def build_suppliers(
    staging: DataFrame,
    load_ts=None,
    load_user=None,
) -> DataFrame:
    """Supplier table: distinct tuples numbered 1..n by name, contact, address, phone, email.

    Binary UTF-8 order with NULL first; the numbering is spread over range
    partitions rather than a single-task window.
    """
    return number_suppliers(supplier_tuples(staging), load_ts, load_user)


def tuples_of(suppliers: DataFrame) -> DataFrame:
    """The supplier tuples that a supplier table holds, named as ``supplier_tuples`` names them."""
    return suppliers.select(
        "supplier_name",
        F.col("contact_name").alias("supp_contact_name"),
        F.col("address").alias("supp_address"),
        "contact_number",
        F.col("email").alias("supp_email"),
    )


def number_suppliers(tuples: DataFrame, load_ts=None, load_user=None) -> DataFrame:
    """Supplier table of distinct supplier tuples."""
    order = [F.col(c).asc_nulls_first() for c in SUPPLIER_TUPLE]
    numbered = dense_sequence(tuples, [], order, "supplier_id", out_type="bigint")
    return numbered.select(
        "supplier_id",
        "supplier_name",
        F.col("supp_contact_name").alias("contact_name"),
        F.col("supp_address").alias("address"),
        "contact_number",
        F.col("supp_email").alias("email"),
        _stamp(load_ts).alias("created_date"),
        _user(load_user).alias("created_by"),
    )


def _typed(df: DataFrame, typed_col: str, raw: Column) -> Column:
    """Use a column already converted by ``typed_staging`` when the frame has it."""
    return F.col(typed_col) if typed_col in df.columns else raw


def header_rows(staging: DataFrame) -> DataFrame:
    """Header rows; of an annotated frame only those that build an order."""
    return staging.where("kept_header" if "kept_header" in staging.columns else "order_line_amount is null")


def line_rows(staging: DataFrame) -> DataFrame:
    return staging.where(F.col("order_line_amount").isNotNull())


def build_orders(staging: DataFrame, suppliers: DataFrame, load_ts=None, load_user=None) -> DataFrame:
    """Order table: header rows joined to every supplier row of exactly the same name.

    A NULL name matches nothing; a name with two supplier tuples yields two
    orders, which the primary-key check then reports.
    """
    headers = header_rows(staging).select(
        "order_ref",
        "supplier_name",
        _typed(staging, "order_date_parsed", C.clean_date(F.col("order_date"))).alias("order_date"),
        _typed(staging, "order_total_amount_num", C.clean_amount(F.col("order_total_amount"))).alias("total_amount"),
        "order_description",
        "order_status",
    )
    sup = suppliers.select("supplier_name", "supplier_id")
    joined = headers.join(sup, "supplier_name")
    return joined.select(
        "order_ref",
        "supplier_id",
        "order_date",
        "total_amount",
        F.col("order_description").alias("ord_description"),
        F.col("order_status").alias("ord_status"),
        _stamp(load_ts).alias("created_date"),
        _user(load_user).alias("created_by"),
    )


def kept_lines(staging: DataFrame, orders: DataFrame, ref_width: int = DEFAULT_REF_WIDTH) -> DataFrame:
    """Line rows whose first ``ref_width`` characters equal the order_ref of a built order.

    A frame annotated with ``kept_line`` (see ``validate.annotate``) is simply filtered.
    """
    if "kept_line" in staging.columns:
        return staging.where(F.col("kept_line"))
    refs = orders.select(F.col("order_ref").alias("order_key")).where(F.col("order_key").isNotNull())
    lines = line_rows(staging)
    if "order_key" not in lines.columns:
        lines = with_record_type(lines, ref_width)
    return lines.join(refs, "order_key", "left_semi")


def orphan_line_rows(staging: DataFrame, orders: DataFrame, ref_width: int = DEFAULT_REF_WIDTH) -> DataFrame:
    """Line rows no built order carries; a NULL reference is always an orphan."""
    if "orphan_line" in staging.columns:
        return staging.where("orphan_line")
    if "kept_line" in staging.columns:
        return staging.where(F.col("order_line_amount").isNotNull() & ~F.col("kept_line"))
    refs = orders.select(F.col("order_ref").alias("order_key")).where(F.col("order_key").isNotNull())
    lines = with_record_type(line_rows(staging), ref_width)
    return lines.join(refs, "order_key", "left_anti")


def lines_in_order(staging: DataFrame, orders: DataFrame, ref_width: int = DEFAULT_REF_WIDTH) -> DataFrame:
    """Kept lines with ord_line_seq, their number in the order.

    Lines are numbered in binary order of the raw reference (so ``-10``
    precedes ``-2``), ties broken on all extract columns, NULL first. A frame that holds the
    numbers (see ``validate.annotate_numbered``) keeps them.
    """
    line_order = [F.col(c).asc_nulls_first() for c in LINE_ORDER]
    lines = kept_lines(staging, orders, ref_width)
    if "ord_line_seq" in lines.columns:
        return lines
    if fits_a_task(lines, "order_key"):
        return lines.withColumn("ord_line_seq", F.row_number().over(Window.partitionBy("order_key").orderBy(*line_order)))
    return dense_sequence(lines, ["order_key"], line_order, "ord_line_seq")


def with_invoice_numbers(lines: DataFrame, ref_width: int = DEFAULT_REF_WIDTH) -> DataFrame:
    """Numbered lines with inv_base and inv_seq, their number in the invoice base by (order key, line sequence).

    Lines without an invoice are not numbered, so they never pile up on a NULL key.
    """
    if "inv_base" not in lines.columns:
        lines = lines.withColumn("inv_base", C.invoice_base(F.col("invoice_reference"), ref_width))
    by_line = [F.col("order_key").asc_nulls_first(), F.col("ord_line_seq").asc()]
    has_base = F.col("inv_base").isNotNull()
    if fits_a_task(lines, "inv_base"):
        base = Window.partitionBy("inv_base", F.when(~has_base, F.col("order_key"))).orderBy(*by_line)
        return lines.withColumn("inv_seq", F.when(has_base, F.row_number().over(base)))
    invoiced = dense_sequence(lines.where(has_base), ["inv_base"], by_line, "inv_seq")
    return invoiced.unionByName(lines.where(~has_base).withColumn("inv_seq", F.lit(None).cast("int")))


def earlier_invoice_lines(lines: DataFrame) -> DataFrame:
    """How many lines an invoice base has in earlier orders, for each order and base where there are any.

    Takes lines with ``line_in_invoice`` (see ``validate.annotate_numbered``). Few bases are shared by orders, so few rows come out.
    """
    held = lines.where("inv_base is not null").groupBy("inv_base", "order_key").agg(F.max("line_in_invoice").alias("held"))
    before = Window.partitionBy("inv_base").orderBy("order_key").rowsBetween(Window.unboundedPreceding, -1)
    return held.select("inv_base", "order_key", F.sum("held").over(before).alias("earlier")).where("earlier > 0")


def continue_invoices(lines: DataFrame, earlier: DataFrame) -> DataFrame:
    """Lines with inv_seq, their number in the invoice base, from ``line_in_invoice`` and ``earlier_invoice_lines``."""
    number = F.col("line_in_invoice") + F.coalesce("earlier", F.lit(0))
    joined = lines.join(earlier, ["inv_base", "order_key"], "left")
    return joined.withColumn("inv_seq", F.when(F.col("inv_base").isNotNull(), number.cast("int"))).drop("earlier")


def numbered_lines(staging: DataFrame, orders: DataFrame, ref_width: int = DEFAULT_REF_WIDTH) -> DataFrame:
    """Kept lines with ord_line_seq per order and inv_seq per invoice base."""
    return with_invoice_numbers(lines_in_order(staging, orders, ref_width), ref_width)


def order_lines_from(numbered: DataFrame, load_ts=None, load_user=None) -> DataFrame:
    """Project the order-line table from the numbered line frame."""
    return numbered.select(
        "ord_line_seq",
        F.col("order_key").alias("order_ref"),
        F.col("line_id").alias("order_ref_line_id"),
        F.col("order_description").alias("line_description"),
        F.col("order_status").alias("line_status"),
        _typed(numbered, "order_line_amount_num", C.clean_amount(F.col("order_line_amount"))).alias("line_amount"),
        "inv_seq",
        F.col("inv_base").alias("inv_reference"),
        _stamp(load_ts).alias("created_date"),
        _user(load_user).alias("created_by"),
    )


def invoices_from(numbered: DataFrame, ref_width: int = DEFAULT_REF_WIDTH, load_ts=None, load_user=None) -> DataFrame:
    """Project the invoice table: one row per invoiced kept line, never deduplicated."""
    pay, _ = C.payment_parts(F.col("invoice_reference"), ref_width)
    return numbered.where(F.col("inv_base").isNotNull()).select(
        "inv_seq",
        F.col("inv_base").alias("inv_reference"),
        _typed(numbered, "inv_ref_pay", pay).alias("inv_ref_pay"),
        _typed(numbered, "invoice_date_parsed", C.clean_date(F.col("invoice_date"))).alias("inv_date"),
        F.col("invoice_status").alias("inv_status"),
        F.col("invoice_hold_reason").alias("inv_hold_reason"),
        _typed(numbered, "invoice_amount_num", C.clean_amount(F.col("invoice_amount"))).alias("inv_amount"),
        F.col("invoice_description").alias("inv_description"),
        _stamp(load_ts).alias("inv_created_date"),
        _user(load_user).alias("inv_created_by"),
    )


def build_order_lines(
    staging: DataFrame, orders: DataFrame, ref_width: int = DEFAULT_REF_WIDTH, load_ts=None, load_user=None,
) -> DataFrame:
    """Order-line table of the kept lines, linked to their invoice rows."""
    return order_lines_from(numbered_lines(staging, orders, ref_width), load_ts, load_user)


def build_invoices(
    staging: DataFrame, orders: DataFrame, ref_width: int = DEFAULT_REF_WIDTH, load_ts=None, load_user=None,
) -> DataFrame:
    """Invoice table of the invoiced kept lines, sequenced within each base."""
    return invoices_from(numbered_lines(staging, orders, ref_width), ref_width, load_ts, load_user)


def conform(df: DataFrame, schema) -> DataFrame:
    """Cast and order columns to a table schema."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

