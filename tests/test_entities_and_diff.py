"""Supplier clusters against a brute-force union-find; load diff cases.

Supplier names, e-mails and phones are made up for the test.
"""

import datetime as dt

from orderforge.operators.entities import supplier_entity_clusters
from orderforge.operators.load_diff import load_diff_orders

SUPPLIERS = [
    (1, "Acme  Ltd", "A", "x", "1234567,7654321", "a@x.example"),
    (2, " acme ltd", "B", "y", "9999999", None),
    (3, "Bolt", "C", "z", "7654321", "b@x.example"),
    (4, "Crane", "D", "w", "123", " B@X.example "),
    (5, "Delta", "E", "v", None, None),
    (6, None, None, None, "5555555", "d@x.example"),
    (7, "", "F", "u", "12345,", "D@x.example"),
]


def _norm_name(n):
    return " ".join(n.strip().split(" ")).lower() if n is not None else None


def brute_force(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def keys(r):
        out = set()
        name = r[1]
        if name is not None:
            n = name.strip()
            while "  " in n:
                n = n.replace("  ", " ")
            if n:
                out.add("n:" + n.lower())
        if r[5] is not None and r[5].strip():
            out.add("e:" + r[5].strip().lower())
        if r[4] is not None:
            out |= {"p:" + p for p in r[4].split(",") if len(p) >= 7}
        return out

    for a in rows:
        for b in rows:
            if keys(a) & keys(b):
                ra, rb = find(a[0]), find(b[0])
                parent[max(ra, rb)] = min(ra, rb)
    comp = {r[0]: find(r[0]) for r in rows}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return sorted((i, c, sizes[c]) for i, c in comp.items())


def test_clusters_match_union_find(spark):
    df = spark.createDataFrame(
        SUPPLIERS, "supplier_id bigint, supplier_name string, contact_name string, address string, "
        "contact_number string, email string"
    )
    got = sorted(tuple(r) for r in supplier_entity_clusters(df).collect())
    assert got == brute_force(SUPPLIERS)
    assert dict((i, c) for i, c, _ in got)[3] == 1


def test_load_diff(spark):
    d = dt.date(2017, 1, 1)
    new = spark.createDataFrame(
        [("A", "S1", d, 10, "x", "Open"), ("B", "S1", d, 10, "x", "Open"), ("C", "S2", d, 5, None, "Open"),
         ("D", "S1", d, 1, "x", "Open"), ("D", "S1", d, 1, "x", "Open")],
        "order_ref string, supplier_name string, order_date date, total_amount int, ord_description string, "
        "ord_status string",
    ).withColumn("total_amount", __import__("pyspark.sql.functions", fromlist=["col"]).col("total_amount").cast("decimal(10,0)"))
    old = spark.createDataFrame(
        [("A", 1, d, 10, "x", "Open"), ("B", 1, d, 11, "x", "Open"), ("C", 2, d, 5, None, "Open"),
         ("E", 1, d, 3, "y", "Closed"), ("F", 9, d, 3, "y", "Closed")],
        "order_ref string, supplier_id bigint, order_date date, total_amount int, ord_description string, "
        "ord_status string",
    ).withColumn("total_amount", __import__("pyspark.sql.functions", fromlist=["col"]).col("total_amount").cast("decimal(10,0)"))
    sup = spark.createDataFrame([(1, "S1"), (2, "S2")], "supplier_id bigint, supplier_name string")
    got = {r.order_ref: r.change for r in load_diff_orders(new, old, sup).collect()}
    assert got == {"A": "same", "B": "changed", "C": "same", "D": "ambiguous", "E": "removed", "F": "ambiguous"}


def test_long_chain_is_one_cluster(spark):
    rows = [(i, f"name {i}", None, None, f"{1_000_000 + i},{1_000_001 + i}", None) for i in range(1, 501)]
    schema = "supplier_id long, supplier_name string, contact_name string, address string, contact_number string, email string"
    clusters = supplier_entity_clusters(spark.createDataFrame(rows, schema)).collect()
    assert len(clusters) == 500 and {(r.cluster_id, r.cluster_size) for r in clusters} == {(1, 500)}
