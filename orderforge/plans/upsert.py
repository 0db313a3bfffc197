"""Merge a new extract into the published tables by order reference.

* An order whose header is sent replaces its published version together with its lines and
  invoices, unless nothing about it has changed.
* Lines sent without a header join the published order they name. A line with the number of a
  published line of that order replaces it.
* A published order stays as it is when any value sent for it is rejected, so a damaged value never
  replaces a good one. All rejected values go to the load's ``quarantine`` table.
* A header without an order reference cannot be matched and goes to the quarantine as well.
* Every other published order keeps its rows.

Suppliers keep their published ids: a new tuple equal (all five fields, NULL equal to NULL) to a
published supplier reuses its id, other new tuples get ids after the largest published id. Lines of
an order and rows of an invoice base that the merge touches are numbered densely again.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderforge.operators.normalize import conform
from orderforge.operators.reports import embedded_order
from orderforge.operators.sequence import dense_sequence
from orderforge.operators.validate import DATE_CHECKS, FATAL_CHECKS, reject_entries
from orderforge.plans import storage
from orderforge.plans.migrate import TABLE_ORDER, annotate_once, build_tables, load_id_for, write_integrity_report
from orderforge.schemas import DEFAULT_REF_WIDTH, QUARANTINE_SCHEMA, TABLE_SCHEMAS
from orderforge.sources.published import Tables, read_load

SUPPLIER_FIELDS = ["supplier_name", "contact_name", "address", "contact_number", "email"]
INVOICE_KEY = ["inv_reference", "inv_seq"]
CHECKS = {**FATAL_CHECKS, **{c: c for c in DATE_CHECKS}}


@dataclass(frozen=True)
class Merge:
    """Merged tables, and the references of orders by what happened to them."""

    tables: dict[str, DataFrame]
    changed: DataFrame
    unchanged: DataFrame
    extended: DataFrame


def _merge_suppliers(new: DataFrame, old: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The merged supplier table, and the merged id of each new supplier id."""
    known = old.groupBy(*SUPPLIER_FIELDS).agg(F.min("supplier_id").alias("known_id"))
    same = [F.col(f"n.{c}").eqNullSafe(F.col(f"k.{c}")) for c in SUPPLIER_FIELDS]
    matched = new.alias("n").join(known.alias("k"), same, "left").select("n.*", "k.known_id")
    largest = old.agg(F.coalesce(F.max("supplier_id"), F.lit(0)).alias("largest"))
    fresh = (
        dense_sequence(matched.where("known_id is null"), [], [F.col("supplier_id").asc()], "rank", out_type="bigint")
        .crossJoin(F.broadcast(largest))
        .withColumn("merged_id", F.col("largest") + F.col("rank"))
    )
    ids = matched.where("known_id is not null").select("supplier_id", F.col("known_id").alias("merged_id"))
    added = fresh.withColumn("supplier_id", F.col("merged_id")).select(*old.columns)
    return old.unionByName(added), ids.unionByName(fresh.select("supplier_id", "merged_id"))


def _contents(orders: DataFrame, lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """A checksum per order of its row, its lines and their invoices, without row numbers and stamps."""
    billed = lines.join(invoices, INVOICE_KEY, "left")
    order_fields = ["supplier_id", "order_date", "total_amount", "ord_description", "ord_status"]
    line_fields = [
        "order_ref_line_id", "line_description", "line_status", "line_amount", "inv_reference", "inv_ref_pay",
        "inv_date", "inv_status", "inv_hold_reason", "inv_amount", "inv_description",
    ]
    rows = orders.select("order_ref", F.to_json(F.struct(*order_fields)).alias("content")).union(
        billed.select("order_ref", F.to_json(F.struct(*line_fields)))
    )
    return rows.groupBy("order_ref").agg(
        F.sum(F.xxhash64("content").cast("decimal(20,0)")).alias("checksum"), F.count(F.lit(1)).alias("rows")
    )


def _renumber_invoices(lines: DataFrame, invoices: DataFrame, touched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Number the invoice rows of touched bases 1..k, published ones first, and follow in the lines."""
    key = [*INVOICE_KEY, "sent"]
    keys = lines.select(*key).union(invoices.select(*key)).dropna().distinct().join(touched, "inv_reference", "left_semi")
    numbers = dense_sequence(keys, ["inv_reference"], [F.col("sent").asc(), F.col("inv_seq").asc()], "number")

    def follow(rows: DataFrame) -> DataFrame:
        return rows.join(numbers, key, "left").withColumn("inv_seq", F.coalesce("number", "inv_seq")).drop("number")

    return follow(lines), follow(invoices)


def _renumber_lines(lines: DataFrame, extended: DataFrame) -> DataFrame:
    """Number the lines of extended orders 1..k in text order of their line ids, as a migration does."""
    order = [F.col("order_ref_line_id").cast("string").asc_nulls_first(), F.col("sent").asc(), F.col("ord_line_seq").asc()]
    again = lines.join(extended, "order_ref", "left_semi")
    numbered = dense_sequence(again, ["order_ref"], order, "number").withColumn("ord_line_seq", F.col("number"))
    return lines.join(extended, "order_ref", "left_anti").unionByName(numbered.drop("number"))


def merge_tables(new: dict[str, DataFrame], old: Tables, ref_width: int = DEFAULT_REF_WIDTH) -> Merge:
    """Merge the tables built from an extract into published ones."""
    suppliers, ids = _merge_suppliers(new["suppliers"], old.suppliers)
    new_orders = new["orders"].join(ids, "supplier_id").withColumn("supplier_id", F.col("merged_id")).drop("merged_id")

    sent = new_orders.select("order_ref").distinct()
    unchanged = (
        _contents(new_orders, new["order_lines"], new["invoices"])
        .join(_contents(old.orders, old.order_lines, old.invoices), ["order_ref", "checksum", "rows"], "left_semi")
        .join(sent, "order_ref", "left_semi")
        .select("order_ref")
        .checkpoint()
    )
    changed = sent.join(unchanged, "order_ref", "left_anti").checkpoint()
    new_lines = new["order_lines"].join(unchanged, "order_ref", "left_anti")
    new_invoices = new["invoices"].join(new_lines.select(*INVOICE_KEY), INVOICE_KEY, "left_semi")
    extended = new_lines.select("order_ref").distinct().join(changed, "order_ref", "left_anti").checkpoint()

    line_key = ["order_ref", "order_ref_line_id"]
    resent = new_lines.join(extended, "order_ref", "left_semi").select(*line_key).dropna().distinct()
    kept_lines = old.order_lines.join(changed, "order_ref", "left_anti").join(resent, line_key, "left_anti")
    gone_lines = old.order_lines.join(changed, "order_ref", "left_semi").unionByName(
        old.order_lines.join(resent, line_key, "left_semi")
    )
    naming_changed = old.invoices.withColumn("order_ref", embedded_order(F.col("inv_reference"), ref_width)).join(
        changed, "order_ref", "left_semi"
    )
    stale = (
        gone_lines.select(*INVOICE_KEY)
        .union(naming_changed.select(*INVOICE_KEY))
        .distinct()
        .join(kept_lines.select(*INVOICE_KEY), INVOICE_KEY, "left_anti")
    )
    kept_invoices = old.invoices.join(stale, INVOICE_KEY, "left_anti")

    def both(kept: DataFrame, added: DataFrame) -> DataFrame:
        return kept.withColumn("sent", F.lit(False)).unionByName(added.withColumn("sent", F.lit(True)))

    touched = stale.select("inv_reference").union(new_invoices.select("inv_reference")).distinct()
    lines, invoices = _renumber_invoices(both(kept_lines, new_lines), both(kept_invoices, new_invoices), touched)
    tables = {
        "suppliers": suppliers,
        "orders": old.orders.join(changed, "order_ref", "left_anti").unionByName(
            new_orders.join(changed, "order_ref", "left_semi")
        ),
        "order_lines": _renumber_lines(lines, extended),
        "invoices": invoices,
    }
    return Merge({n: conform(t, TABLE_SCHEMAS[n]) for n, t in tables.items()}, changed, unchanged, extended)


def upsert_orders_from_extract(
    staging: DataFrame,
    published: Tables,
    out_dir: str,
    load_ts: _dt.datetime,
    load_user: str = "migration",
    ref_width: int = DEFAULT_REF_WIDTH,
) -> DataFrame:
    """Write the merged load under ``out_dir`` and return row counts and what happened to the orders."""
    spark = staging.sparkSession
    load_id = load_id_for(load_ts)
    work_dir = f"{out_dir}/_work/{load_id}"
    load_dir = f"{out_dir}/loads/{load_id}"
    known = published.orders.select("order_ref").distinct()
    annotated = annotate_once(staging, work_dir, ref_width, known)

    nameless = F.col("kept_header") & F.col("order_ref").isNull()
    quarantine = reject_entries(annotated, ref_width, CHECKS).union(
        annotated.where(nameless).select("order_ref", "batch_id", F.lit("order_ref"), F.lit(None).cast("string"))
    )
    conform(quarantine, QUARANTINE_SCHEMA).write.parquet(f"{load_dir}/quarantine")

    merged_into = F.when(F.col("kept_header"), F.col("order_ref")).when(F.col("kept_line"), F.col("order_key"))
    rows = annotated.where(~nameless).withColumn("merged_into", merged_into)
    rejected = F.exists(F.array(*[f"rej_{c}" for c in CHECKS]), lambda r: F.coalesce(r, F.lit(False)))
    held = (
        rows.where(rejected)
        .select("merged_into")
        .distinct()
        .join(known.withColumnRenamed("order_ref", "merged_into"), "merged_into", "left_semi")
        .checkpoint()
    )
    taken = rows.join(held, "merged_into", "left_anti").drop("merged_into")
    new_tables, _ = build_tables(taken, work_dir, load_ts, load_user, ref_width, read_often=True)
    merge = merge_tables(new_tables, published, ref_width)
    for name in TABLE_ORDER:
        merge.tables[name].write.parquet(f"{load_dir}/{name}")
    storage.remove_own(spark, work_dir)
    write_integrity_report(spark, load_dir, ref_width)
    written = read_load(spark, load_dir).as_dict()
    replaced = merge.changed.join(known, "order_ref", "left_semi").count()
    counts = [(n, written[n].count()) for n in TABLE_ORDER] + [
        ("quarantine", spark.read.parquet(f"{load_dir}/quarantine").count()),
        ("orders_replaced", replaced),
        ("orders_added", merge.changed.count() - replaced),
        ("orders_extended", merge.extended.count()),
        ("orders_unchanged", merge.unchanged.count()),
        ("orders_held_back", held.count()),
    ]
    storage.write_text(spark, f"{load_dir}/{storage.MARKER}", "\n".join(f"{n}\t{c}" for n, c in counts) + "\n")
    storage.write_text(spark, f"{out_dir}/CURRENT", load_dir + "\n")
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
