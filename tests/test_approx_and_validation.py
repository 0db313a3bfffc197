"""Sketch error bounds against exact answers, and reject counts against the quarantine."""

import os

import pytest
from pyspark.sql import functions as F

from orderforge.operators import approx, validate
from orderforge.sources.published import read_published
from orderforge.sources.staging import read_staging

W = 12


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_quantiles_within_rank_error(spark, folder):
    orders = read_published(spark, folder).orders
    totals = sorted(int(r[0]) for r in orders.where(F.col("total_amount").isNotNull()).select("total_amount").collect())
    n = len(totals)
    for r in approx.approx_order_total_quantiles(orders).collect():
        below = sum(1 for x in totals if x < r.total_amount)
        at_or_below = sum(1 for x in totals if x <= r.total_amount)
        assert r.total_amount in totals
        assert below <= r.quantile * n + 0.01 * n
        assert at_or_below >= r.quantile * n - 0.01 * n


def test_distinct_orders_estimate(spark, folder):
    staging = read_staging(spark, os.path.join(folder, "po_staging.parquet"))
    est = {r.supplier_name: r.estimated_orders for r in approx.approx_distinct_orders_per_supplier(staging, W).collect()}
    exact = {
        r.supplier_name: r.n
        for r in staging.where(F.col("supplier_name").isNotNull())
        .groupBy("supplier_name")
        .agg(F.countDistinct(F.substring("order_ref", 1, W)).alias("n"))
        .collect()
    }
    assert set(est) == set(exact)
    close = [abs(est[k] - exact[k]) <= 0.05 * max(exact[k], 1) for k in exact]
    assert sum(close) >= 0.95 * len(close)
    assert all(abs(est[k] - exact[k]) <= 0.15 * max(exact[k], 1) for k in exact)


def test_rejects_match_quarantine(spark, folder):
    staging = read_staging(spark, os.path.join(folder, "po_staging.parquet"))
    counts = {r.column_name: r for r in validate.staging_reject_counts(staging, W).collect()}
    fatal = sum(r.rejected for r in counts.values() if r.fatal)
    assert validate.reject_entries(staging, W).count() == fatal
    rows = validate.staging_quarantine(staging, W).collect()
    assert sum(len(r.reasons.split(",")) for r in rows) == fatal
    assert all(r.reasons == ",".join(sorted(r.reasons.split(","))) for r in rows)
    orphans = validate.orphan_lines(staging, W).count()
    kept = counts["order_line_amount"].checked
    lines = staging.where(F.col("order_line_amount").isNotNull()).count()
    assert kept + orphans == lines
