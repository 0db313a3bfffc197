"""Full-refresh migration of the extract into the four normalised tables.

Two policies:

* ``strict``: scan every converted value first and raise before any write if
  one is rejected, so the previous load stays untouched.
* ``quarantine``: load rejected values as NULL and write one quarantine row per
  rejected value.

Each load goes to ``<out_dir>/loads/<load_id>``; the four tables, a report of the
integrity rules they break, then the completion marker, then the ``CURRENT`` pointer are written in that order, so
readers never see a half-written load. Every attempt has a ``load_id`` of its own, so a
rerun that stops halfway leaves the previous load as it was.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderforge.operators import normalize as N
from orderforge.operators.checks import integrity_report
from orderforge.operators.control_totals import control_totals
from orderforge.operators.sequence import fits_a_task
from orderforge.operators.validate import annotate, annotate_numbered, date_format_counts, reject_entries
from orderforge.plans import storage
from orderforge.schemas import DEFAULT_REF_WIDTH, QUARANTINE_SCHEMA, TABLE_SCHEMAS, limits_for_width
from orderforge.sources.published import Tables, read_load

INTEGRITY_REPORT, DATE_FORMATS, CONTROL_TOTALS = "integrity_report", "date_formats", "control_totals"
#: What the line and invoice tables take from a numbered line.
LINE_COLUMNS = [
    "order_key", "ord_line_seq", "line_id", "order_description", "order_status", "order_line_amount_num", "inv_base", "inv_seq",
    "inv_ref_pay", "invoice_date_parsed", "invoice_status", "invoice_hold_reason", "invoice_amount_num",
    "invoice_description",
]
#: What no step after the annotation reads.
NOT_KEPT = ["loaded_at", "record_type", "has_order", "pay_ok"]
#: Converted texts, and the flag of a value that was read; only other texts are shown again.
CONVERTED = {
    "order_total_amount": "order_total_amount_ok", "order_line_amount": "order_line_amount_ok", "invoice_amount": "invoice_amount_ok",
    "order_date": "order_date_ok", "invoice_date": "invoice_date_ok", "invoice_reference": "pay_ok",
}
#: The most orders with a part of an earlier order's invoice that are sent to every task.
SHARED_INVOICES = 500_000
#: What only the supplier table holds of a row's supplier.
SUPPLIER_FIELDS = ["supp_contact_name", "supp_address", "supp_contact_number", "supp_email"]
TABLE_ORDER = ["suppliers", "orders", "order_lines", "invoices"]


class RejectedValues(ValueError):
    """Raised by a strict load when converted values are rejected; nothing was written."""

    def __init__(self, counts: dict[str, int]):
        self.counts = counts
        super().__init__(f"rejected values in the extract, nothing written: {counts}")


def load_id_for(load_ts: _dt.datetime) -> str:
    """A new folder name for each attempt, so a rerun never touches a load that readers use."""
    return f"load_{load_ts.strftime('%Y%m%dT%H%M%S%f')}_{uuid.uuid4().hex[:12]}"


FATAL = ["order_total_amount", "order_line_amount", "line_id", "invoice_amount", "invoice_payment"]


def fatal_reject_counts(annotated: DataFrame) -> dict[str, int]:
    """Count fatal rejects per converted column of an annotated extract, in one aggregation."""
    row = annotated.agg(
        *[F.count_if(F.coalesce(F.col(f"rej_{c}"), F.lit(False))).alias(c) for c in FATAL]
    ).first()
    return {c: int(row[c]) for c in FATAL}


def annotate_once(
    staging: DataFrame,
    work_dir: str,
    ref_width: int = DEFAULT_REF_WIDTH,
    published_orders: DataFrame | None = None,
    date_formats: Sequence[str] = (),
    supplier_fields: bool = True,
) -> DataFrame:
    """Parse and classify the extract once, number its lines and keep the result as a work table.

    Every later step (orders, lines, invoices, quarantine, orphans) reads this typed table, so the text
    conversions run once per extract row and the lineage back to the raw scan is cut. Of converted values it holds
    the text only if they were rejected, and references only of headers and of rows with a rejected value. Without
    ``supplier_fields`` only headers have a supplier, by name. Lines that are yet to be numbered keep all their texts.
    """
    path = f"{work_dir}/typed_extract"
    rows = annotate_numbered(staging, ref_width, published_orders, date_formats)
    if "ord_line_seq" in rows.columns:
        rows = _without_read_texts(rows, supplier_fields)
    rows.drop(*NOT_KEPT).write.mode("overwrite").parquet(path)
    return staging.sparkSession.read.parquet(path)


def _without_read_texts(rows: DataFrame, supplier_fields: bool) -> DataFrame:
    """Numbered rows without the texts that no later step reads; see ``annotate_once``."""
    header = F.col("order_line_amount").isNull()
    rejected = reduce(Column.__or__, [F.coalesce(F.col(c), F.lit(False)) for c in rows.columns if c.startswith("rej_")])
    texts = {c: F.when(~F.col(ok), F.col(c)) for c, ok in CONVERTED.items()}
    texts |= {"orphan_line": ~header & ~F.col("kept_line"), "order_ref": F.when(header | rejected, F.col("order_ref"))}
    if not supplier_fields:
        texts["supplier_name"] = F.when(header, F.col("supplier_name"))
        rows = rows.drop(*SUPPLIER_FIELDS)
    return rows.withColumns(texts)


def _numbered(annotated: DataFrame, orders: DataFrame, work_dir: str, ref_width: int, read_often: bool) -> DataFrame:
    """Kept lines with both of their numbers, kept as a work table if they would be shuffled or ``read_often``."""
    spark = annotated.sparkSession
    lines = N.lines_in_order(annotated, orders, ref_width)
    if "line_in_invoice" in lines.columns and fits_a_task(lines, "inv_base"):
        N.earlier_invoice_lines(lines).write.mode("overwrite").parquet(f"{work_dir}/earlier_invoice_lines")
        earlier = spark.read.parquet(f"{work_dir}/earlier_invoice_lines")
        few = earlier.count() <= SHARED_INVOICES
        numbered = N.continue_invoices(lines, F.broadcast(earlier) if few else earlier)
        if few and not read_often:
            return numbered
    else:
        numbered = N.with_invoice_numbers(lines, ref_width)
    numbered.select(*LINE_COLUMNS).write.mode("overwrite").parquet(f"{work_dir}/numbered_lines")
    return spark.read.parquet(f"{work_dir}/numbered_lines")


def build_tables(
    annotated: DataFrame,
    work_dir: str,
    load_ts: _dt.datetime,
    load_user: str,
    ref_width: int = DEFAULT_REF_WIDTH,
    supplier_rows: DataFrame | None = None,
    read_often: bool = False,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """The four tables as frames, plus the orphan line rows, from the annotated extract.

    Suppliers come from ``supplier_rows`` if the annotated extract lacks their fields. Say so if the tables are ``read_often``,
    not just written; their lines are then kept as a work table.
    """
    suppliers = N.build_suppliers(annotated if supplier_rows is None else supplier_rows, load_ts, load_user)
    supplier_names = suppliers.select("supplier_name", "supplier_id")
    orders = N.build_orders(annotated, supplier_names, load_ts, load_user)
    numbered = _numbered(annotated, orders, work_dir, ref_width, read_often)
    tables = {
        "suppliers": suppliers,
        "orders": orders,
        "order_lines": N.order_lines_from(numbered, load_ts, load_user),
        "invoices": N.invoices_from(numbered, ref_width, load_ts, load_user),
    }
    tables = {k: N.conform(v, TABLE_SCHEMAS[k]) for k, v in tables.items()}
    orphans = N.orphan_line_rows(annotated, orders, ref_width)
    return tables, orphans


def write_integrity_report(spark: SparkSession, load_dir: str, ref_width: int = DEFAULT_REF_WIDTH) -> None:
    """Check every declared rule on a load's tables and write the report beside them; it never fails the load."""
    report = integrity_report(read_load(spark, load_dir), limits_for_width(ref_width), table_prefix="")
    report.coalesce(1).write.parquet(f"{load_dir}/{INTEGRITY_REPORT}")


def migrate(
    staging: DataFrame,
    out_dir: str,
    load_ts: _dt.datetime | None = None,
    load_user: str = "migration",
    ref_width: int = DEFAULT_REF_WIDTH,
    policy: str = "strict",
    date_formats: Sequence[str] = (),
    control: bool = False,
) -> DataFrame:
    """Replace the published load under ``out_dir`` with a migration of ``staging``.

    Dates in neither of the two standard formats load as NULL, unless one of ``date_formats`` fits. Such a load also
    holds ``date_formats``, a table of how its dates were read. With ``control`` it holds ``control_totals``, which compare
    the money in the tables with that in the extract.

    Returns (table_name, row_count) for the four tables, ``orphan_lines`` and,
    under the quarantine policy, ``quarantine``.
    """
    if policy not in ("strict", "quarantine"):
        raise ValueError(f"unknown policy {policy!r}")
    spark = staging.sparkSession
    load_ts = load_ts or _dt.datetime.now().replace(microsecond=0)
    load_id = load_id_for(load_ts)
    load_dir, work_dir = f"{out_dir}/loads/{load_id}", f"{out_dir}/_work/{load_id}"
    if policy == "strict":
        counts = fatal_reject_counts(annotate(staging, ref_width))
        if any(counts.values()):
            raise RejectedValues(counts)
    annotated = annotate_once(staging, work_dir, ref_width, date_formats=date_formats, supplier_fields=False)
    tables, orphans = build_tables(annotated, work_dir, load_ts, load_user, ref_width, staging)
    for name in TABLE_ORDER:
        tables[name].write.mode("overwrite").parquet(f"{load_dir}/{name}")
    extra: list[tuple[str, int]] = [("orphan_lines", orphans.count())]
    if policy == "quarantine":
        q = reject_entries(annotated, ref_width)
        q.select(*[F.col(f.name).cast(f.dataType) for f in QUARANTINE_SCHEMA.fields]).write.mode(
            "overwrite"
        ).parquet(f"{load_dir}/quarantine")
        extra.append(("quarantine", spark.read.parquet(f"{load_dir}/quarantine").count()))
    if date_formats:
        date_format_counts(annotated, date_formats, read_load(spark, load_dir).suppliers).coalesce(1).write.parquet(f"{load_dir}/{DATE_FORMATS}")
    if control:
        control_totals(annotated, read_load(spark, load_dir)).coalesce(1).write.parquet(f"{load_dir}/{CONTROL_TOTALS}")
    storage.remove_own(spark, work_dir)
    write_integrity_report(spark, load_dir, ref_width)
    written = read_load(spark, load_dir)
    rows = [(name, written.as_dict()[name].count()) for name in TABLE_ORDER] + extra
    storage.write_text(spark, f"{load_dir}/{storage.MARKER}", "\n".join(f"{n}\t{c}" for n, c in rows) + "\n")
    storage.write_text(spark, f"{out_dir}/CURRENT", load_dir + "\n")
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def current_load(spark: SparkSession, out_dir: str) -> Tables:
    """The tables of the last completed load under ``out_dir``."""
    pointer = storage.read_text(spark, f"{out_dir}/CURRENT")
    if not pointer:
        raise FileNotFoundError(f"no completed load under {out_dir}")
    load_dir = pointer.strip()
    if not storage.is_complete(spark, load_dir):
        raise FileNotFoundError(f"load {load_dir} has no completion marker")
    return read_load(spark, load_dir)


def current_load_dir(spark: SparkSession, out_dir: str) -> str:
    pointer = storage.read_text(spark, f"{out_dir}/CURRENT")
    if not pointer:
        raise FileNotFoundError(f"no completed load under {out_dir}")
    return pointer.strip()
