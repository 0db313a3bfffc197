"""Each report, check and validation job against its DuckDB reference statement."""

import decimal
import os
from collections import Counter

import duckdb
import pytest

from orderforge.plans import jobs
from orderforge.reference_sql import ORACLE

TABLES = ["po_staging", "po_suppliers", "po_orders", "po_order_lines", "po_invoices"]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return int(v)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    sub = request.param
    path = os.path.join(data_dir, sub)
    if not os.path.isdir(path):
        pytest.skip(f"no {sub} folder")
    return path


@pytest.mark.parametrize("name", sorted(ORACLE))
def test_matches_reference_sql(spark, folder, name):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(ORACLE[name])
    want = Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())
    cols = [d[0] for d in cur.description]
    df = getattr(jobs, name)(spark, folder)
    assert df.columns == cols
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    assert want == got
