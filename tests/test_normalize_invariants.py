"""Invariants of the normalisation on the shipped extract, checked against plain windows."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderforge.operators import checks, normalize, reports, sequence
from orderforge.operators.validate import built_order_refs
from orderforge.schemas import STAGING_SCHEMA, STAGING_TEXT_COLUMNS
from orderforge.sources.published import Tables
from orderforge.sources.staging import read_staging, spread

W = 12


@pytest.fixture(scope="module")
def staging(spark, data_dir):
    return spread(read_staging(spark, os.path.join(data_dir, "sf0.01", "po_staging.parquet")))


@pytest.fixture(scope="module")
def built(spark, staging):
    suppliers = normalize.build_suppliers(staging, None, "tester").checkpoint()
    orders = normalize.build_orders(staging, suppliers.select("supplier_name", "supplier_id"), None, "tester")
    numbered = normalize.numbered_lines(staging, orders, W).checkpoint()
    return Tables(
        suppliers=suppliers,
        orders=orders.checkpoint(),
        order_lines=normalize.order_lines_from(numbered, None, "tester"),
        invoices=normalize.invoices_from(numbered, W, None, "tester"),
    ), numbered


def test_supplier_ids_dense_and_ordered(built):
    t, _ = built
    rows = t.suppliers.orderBy("supplier_id").collect()
    assert [r.supplier_id for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.supplier_name, r.contact_name, r.address, r.contact_number, r.email) for r in rows]

    def k(v):
        return tuple((x is not None, (x or "").encode("utf-8")) for x in v)

    assert keys == sorted(keys, key=k)


def test_sequences_dense(built):
    t, _ = built
    got = {r.table_name: r.broken_groups for r in checks.check_sequences(t).collect()}
    assert got == {"po_order_lines": 0, "po_invoices": 0}
    pairing = {r.rule: r.violations for r in checks.check_invoice_line_pairing(t).collect()}
    assert pairing == {"invoice_without_line": 0, "invoice_with_many_lines": 0, "line_without_invoice": 0}


def test_line_numbering_matches_window(staging, built):
    _, numbered = built
    lines = staging.where(F.col("order_line_amount").isNotNull()).withColumn("order_key", F.substring("order_ref", 1, W))
    kept = lines.join(built_order_refs(staging), "order_key", "left_semi")
    w = Window.partitionBy("order_key").orderBy(*[F.col(c).asc_nulls_first() for c in STAGING_TEXT_COLUMNS])
    want = kept.withColumn("ord_line_seq", F.row_number().over(w)).select("order_key", "ord_line_seq", *STAGING_TEXT_COLUMNS)
    got = numbered.select("order_key", "ord_line_seq", *STAGING_TEXT_COLUMNS)
    assert want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0


def test_invoice_rows_equal_invoiced_lines(built):
    t, _ = built
    assert t.invoices.count() == t.order_lines.where(F.col("inv_reference").isNotNull()).count()


def test_summary_positions_dense(built):
    t, _ = built
    rows = reports.order_invoice_summary(t, W).select("row_pos").collect()
    assert sorted(r.row_pos for r in rows) == list(range(1, len(rows) + 1))


def test_shuffled_input_gives_same_tables(spark, staging, built):
    t, _ = built
    shuffled = staging.repartition(13, F.rand(3))
    sup2 = normalize.build_suppliers(shuffled, None, "tester")
    assert sorted(t.suppliers.drop("created_date").collect()) == sorted(sup2.drop("created_date").collect())


def test_small_groups_are_numbered_like_large_ones(spark, monkeypatch, tmp_path):
    lines = [(f"PO00{i % 3}-{i % 7}", f"INV_PO00{i % 4}.{i}" if i % 5 else None, str(i)) for i in range(60)]
    empty = dict.fromkeys(STAGING_SCHEMA.names)
    cells = [empty | {"order_ref": r, "invoice_reference": inv, "order_line_amount": a, "batch_id": 1} for r, inv, a in lines]
    spark.createDataFrame([tuple(c.values()) for c in cells], STAGING_SCHEMA).write.parquet(f"{tmp_path}/extract")
    spark.createDataFrame([(f"PO00{i}",) for i in range(3)], "order_ref string").write.parquet(f"{tmp_path}/orders")
    staging, orders = spark.read.parquet(f"{tmp_path}/extract"), spark.read.parquet(f"{tmp_path}/orders")
    columns = ["order_line_amount", "order_key", "ord_line_seq", "inv_base", "inv_seq"]

    small = normalize.numbered_lines(staging, orders, 5).select(*columns)
    # Small groups are numbered as they are shuffled; no copy of the lines is kept for it.
    assert "LogicalRDD" not in small._jdf.queryExecution().optimizedPlan().toString()
    monkeypatch.setattr(sequence, "ROWS_IN_A_TASK", 0)
    large = normalize.numbered_lines(staging, orders, 5).select(*columns)
    assert sorted(map(str, small.collect())) == sorted(map(str, large.collect()))
    assert small.count() == 60
