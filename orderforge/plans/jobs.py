"""Runnable jobs: each takes a session and the folder holding the tables.

A data folder holds the raw extract ``po_staging.parquet`` and a published
load ``po_suppliers``, ``po_orders``, ``po_order_lines``, ``po_invoices``.
Jobs that write (migrations, quarantine, integrity report) write below the
session's work folder (see ``orderforge.session.work_dir``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderforge.operators import (
    approx,
    billing,
    checks,
    cleanse,
    double_payments,
    entities,
    keys,
    load_diff,
    mistyped,
    normalize,
    outliers,
    reports,
    risk,
    spending,
    validate,
)
from orderforge.operators import supplier_history as versions
from orderforge.plans.incremental import incremental_migrate_by_batch as _incremental
from orderforge.plans.migrate import CONTROL_TOTALS, DATE_FORMATS, INTEGRITY_REPORT, current_load, current_load_dir, migrate
from orderforge.schemas import DEFAULT_REF_WIDTH
from orderforge.session import work_dir
from orderforge.sources.published import read_published
from orderforge.sources.staging import read_staging, read_staging_raw, spread

W = DEFAULT_REF_WIDTH
LOAD_USER = "migration"
REPORT_FROM = _dt.date(2017, 1, 1)
REPORT_TO = _dt.date(2017, 8, 31)
AGEING_DATE = _dt.date(2018, 12, 31)
FURTHER_DATE_FORMATS = ["DD-MONTH-YYYY", "DD-MON-YY", "DD/MM/YYYY", "YYYY-MM-DD"]


def staging_path(data_dir: str) -> str:
    return f"{data_dir}/po_staging.parquet"


def load_stamp(staging: DataFrame) -> _dt.datetime:
    """One load time for a whole extract: the landing time of its last row.

    Deterministic, so a rerun over the same extract stamps identical rows.
    """
    ts = staging.agg(F.max("loaded_at")).first()[0]
    return ts or _dt.datetime(1970, 1, 1)


def _staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_staging(spark, staging_path(data_dir)))


# Extract readers and cleansing -------------------------------------------------


def read_staging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_staging(spark, staging_path(data_dir))


def classify_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse.classify_records(_staging(spark, data_dir), W)


def clean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse.clean_amounts(_staging(spark, data_dir))


def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse.clean_dates(_staging(spark, data_dir))


def recover_rejected_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse.recover_rejected_dates(_staging(spark, data_dir), FURTHER_DATE_FORMATS)


def split_invoice_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse.split_invoice_refs(_staging(spark, data_dir), W)


def clean_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse.clean_phones(_staging(spark, data_dir))


def split_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse.split_contacts(read_published(spark, data_dir).suppliers)


# Normalisation ------------------------------------------------------------------


def build_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    staging = _staging(spark, data_dir)
    return normalize.build_suppliers(staging, load_stamp(staging), LOAD_USER)


def build_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    staging = _staging(spark, data_dir)
    ts = load_stamp(staging)
    suppliers = normalize.build_suppliers(staging, ts, LOAD_USER).select("supplier_name", "supplier_id")
    return normalize.build_orders(staging, suppliers, ts, LOAD_USER)


def _orders_for_lines(staging: DataFrame) -> DataFrame:
    # Lines only need the set of built order refs; a header joins a supplier
    # exactly when its name is not NULL, since suppliers come from every row.
    return validate.built_order_refs(staging).select(F.col("order_key").alias("order_ref"))


def build_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    staging = _staging(spark, data_dir)
    return normalize.build_order_lines(staging, _orders_for_lines(staging), W, load_stamp(staging), LOAD_USER)


def build_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    staging = _staging(spark, data_dir)
    return normalize.build_invoices(staging, _orders_for_lines(staging), W, load_stamp(staging), LOAD_USER)


# Migrations -------------------------------------------------------------------


def _migrate(spark: SparkSession, data_dir: str, policy: str, target: str) -> DataFrame:
    staging = _staging(spark, data_dir)
    out = f"{work_dir(spark)}/{target}"
    return migrate(staging, out, load_stamp(staging), LOAD_USER, W, policy)


def migrate_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return _migrate(spark, data_dir, "strict", "full_refresh")


def migrate_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return _migrate(spark, data_dir, "quarantine", "with_quarantine")


def migrate_with_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the extract and return the integrity report written beside the new tables."""
    _migrate(spark, data_dir, "quarantine", "with_integrity_report")
    load_dir = current_load_dir(spark, f"{work_dir(spark)}/with_integrity_report")
    return spark.read.parquet(f"{load_dir}/{INTEGRITY_REPORT}")


def migrate_with_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the extract with further date formats and return how the dates of the new tables were read."""
    staging, out = _staging(spark, data_dir), f"{work_dir(spark)}/with_date_formats"
    migrate(staging, out, load_stamp(staging), LOAD_USER, W, "quarantine", FURTHER_DATE_FORMATS)
    return spark.read.parquet(f"{current_load_dir(spark, out)}/{DATE_FORMATS}")


def migrate_with_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the extract and return the control totals written beside the new tables."""
    staging, out = _staging(spark, data_dir), f"{work_dir(spark)}/with_control_totals"
    migrate(staging, out, load_stamp(staging), LOAD_USER, W, "quarantine", control=True)
    return spark.read.parquet(f"{current_load_dir(spark, out)}/{CONTROL_TOTALS}")


def _migrated_tables(spark: SparkSession, data_dir: str):
    out = f"{work_dir(spark)}/with_quarantine"
    staging = _staging(spark, data_dir)
    migrate(staging, out, load_stamp(staging), LOAD_USER, W, "quarantine")
    return current_load(spark, out)


def staging_order_invoice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_invoice_summary(_migrated_tables(spark, data_dir), W)


def staging_nth_highest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.nth_highest_order(_migrated_tables(spark, data_dir), 3)


def staging_supplier_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.supplier_order_totals(_migrated_tables(spark, data_dir), REPORT_FROM, REPORT_TO)


# Integrity checks on the published tables ---------------------------------------


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_not_null(read_published(spark, data_dir))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_primary_key(read_published(spark, data_dir))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_foreign_key(read_published(spark, data_dir))


def check_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_limits(read_published(spark, data_dir))


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all rules and write the report into the work folder beside other outputs."""
    report = checks.integrity_report(read_published(spark, data_dir))
    path = f"{work_dir(spark)}/integrity_report"
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def check_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_sequences(read_published(spark, data_dir))


def check_invoice_line_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_invoice_line_pairing(read_published(spark, data_dir))


# Reports on the published tables ---------------------------------------------------


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.invoice_totals(read_published(spark, data_dir).invoices)


def order_action_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_action_status(read_published(spark, data_dir), W)


def order_invoice_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_invoice_list(read_published(spark, data_dir))


def order_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_action_counts(read_published(spark, data_dir), W)


def top_orders_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_orders_by_total(read_published(spark, data_dir), 10)


def nth_highest_order_per_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.nth_highest_order_per_supplier(read_published(spark, data_dir).orders, 3)


def supplier_monthly_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.supplier_monthly_order_totals(read_published(spark, data_dir))


def supplier_spend_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.supplier_spend_by_quarter(read_published(spark, data_dir))


def supplier_action_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.supplier_action_summary(read_published(spark, data_dir), W)


def order_invoice_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_invoice_status_counts(read_published(spark, data_dir), W)


def order_invoice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_invoice_summary(read_published(spark, data_dir), W)


def nth_highest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.nth_highest_order(read_published(spark, data_dir), 3)


def supplier_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.supplier_order_totals(read_published(spark, data_dir), REPORT_FROM, REPORT_TO)


def supplier_order_totals_with_idle(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.supplier_order_totals_with_idle(read_published(spark, data_dir), REPORT_FROM, REPORT_TO)


def repeated_invoice_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.repeated_invoice_labels(read_published(spark, data_dir).invoices)


def follow_up_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.follow_up_worklist(read_published(spark, data_dir), W)


def uninvoiced_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.uninvoiced_lines(read_published(spark, data_dir))


def approx_order_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_order_total_quantiles(read_published(spark, data_dir).orders)


def approx_distinct_orders_per_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_orders_per_supplier(_staging(spark, data_dir), W)


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.order_reconciliation(read_published(spark, data_dir), W)


def pending_invoice_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.pending_invoice_ageing(read_published(spark, data_dir), AGEING_DATE, W)


# Extract validation ------------------------------------------------------------------


def staging_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.staging_reject_counts(_staging(spark, data_dir), W)


def staging_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    staging = _staging(spark, data_dir)
    path = f"{work_dir(spark)}/staging_quarantine"
    validate.write_quarantine_folder(staging, path, W)
    return spark.read.parquet(path).select("order_ref", "batch_id", "loaded_at", "reasons")


def staging_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.staging_duplicate_rows(spread(read_staging_raw(spark, staging_path(data_dir))))


def orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.orphan_lines(_staging(spark, data_dir), W)


def misread_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.misread_headers(_staging(spark, data_dir), W)


def supplier_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.supplier_name_conflicts(_staging(spark, data_dir))


def cross_order_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    staging = _staging(spark, data_dir)
    lines = normalize.build_order_lines(staging, _orders_for_lines(staging), W, load_stamp(staging), LOAD_USER)
    return validate.cross_order_invoices(lines, W)


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.late_lines(_staging(spark, data_dir), W)


def match_mistyped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return mistyped.match_mistyped_lines(_staging(spark, data_dir), W)


def unusual_line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.unusual_line_amounts(_staging(spark, data_dir))


def supplier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each order with its supplier as known when it landed; return the versions of all suppliers."""
    staging = _staging(spark, data_dir)
    versions.orders_with_supplier_version(staging).write.mode("overwrite").parquet(f"{work_dir(spark)}/orders_with_supplier_version")
    return versions.supplier_history(staging)


def supplier_busiest_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending.supplier_busiest_days(read_published(spark, data_dir).orders, 30)


def supplier_spend_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending.supplier_spend_levels(read_published(spark, data_dir).orders)


def suspected_double_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return double_payments.suspected_double_payments(read_published(spark, data_dir), 30, W)


def discover_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.discover_keys(read_published(spark, data_dir))


def distinct_orders_last_7_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of each batch's orders; estimate from these the distinct orders of every seven batches in a row."""
    path = f"{work_dir(spark)}/order_sketches"
    approx.order_sketches(_staging(spark, data_dir), W).write.mode("overwrite").parquet(path)
    sketches = spark.read.parquet(path)
    ranges = sketches.select((F.col("batch_id") - 6).alias("first_batch"), F.col("batch_id").alias("last_batch"))
    return approx.distinct_orders_in_ranges(sketches, ranges)


def supplier_entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    staging = _staging(spark, data_dir)
    suppliers = normalize.build_suppliers(staging, load_stamp(staging), LOAD_USER)
    return entities.supplier_entity_clusters(suppliers.checkpoint())


def supplier_master(spark: SparkSession, data_dir: str) -> DataFrame:
    staging = _staging(spark, data_dir)
    suppliers = normalize.build_suppliers(staging, load_stamp(staging), LOAD_USER).checkpoint()
    return entities.supplier_master(staging, suppliers, entities.supplier_entity_clusters(suppliers))


def load_diff_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    staging = _staging(spark, data_dir)
    ts = load_stamp(staging)
    suppliers = normalize.build_suppliers(staging, ts, LOAD_USER).select("supplier_name", "supplier_id")
    new_orders = normalize.build_orders(staging, suppliers, ts, LOAD_USER).join(suppliers, "supplier_id")
    published = read_published(spark, data_dir)
    return load_diff.load_diff_orders(new_orders, published.orders, published.suppliers)


def follow_up_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.follow_up_risk_model(read_published(spark, data_dir), W)


def incremental_migrate_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the extract batch by batch into a fresh folder; final row counts."""
    import uuid

    out = f"{work_dir(spark)}/incremental/{uuid.uuid4().hex}"
    return _incremental(_staging(spark, data_dir), out, ref_width=W)


def upsert_orders_from_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extract into the published load; counts of the merged tables and order changes."""
    from orderforge.plans.upsert import upsert_orders_from_extract as _upsert

    staging = _staging(spark, data_dir)
    out = f"{work_dir(spark)}/upsert"
    return _upsert(staging, read_published(spark, data_dir), out, load_stamp(staging), LOAD_USER, W)
