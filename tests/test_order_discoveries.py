"""Keys, outliers, distinct orders and typing errors against plain versions. All values are made up for the test."""

import datetime as dt
import random
from itertools import combinations

from orderforge.operators.approx import distinct_orders_in_ranges, order_sketches
from orderforge.operators.keys import minimal_keys
from orderforge.operators.mistyped import one_typo_apart
from orderforge.operators.outliers import unusual_line_amounts
from orderforge.schemas import STAGING_SCHEMA


def staging(spark, rows):
    empty = dict.fromkeys(STAGING_SCHEMA.names) | {"batch_id": 1, "loaded_at": dt.datetime(2024, 1, 1)}
    return spark.createDataFrame([tuple((empty | r)[c] for c in STAGING_SCHEMA.names) for r in rows], STAGING_SCHEMA)


def test_minimal_keys_equal_trying_all_column_sets(spark):
    pick = random.Random(2)
    rows = [(i // 2, pick.choice([None, "a", "b"]), pick.randint(0, 6), pick.choice(["x", "X", "x ", None])) for i in range(60)]
    rows += rows[:5]
    names, distinct = ["id", "kind", "size", "sign"], set(rows)
    want = []
    for size in (1, 2, 3):
        for columns in combinations(range(4), size):
            values = [tuple(r[c] for c in columns) for r in distinct]
            smaller = any(set(k) < set(columns) for k, _ in want)
            if not smaller and len(set(values)) == len(values):
                want.append((columns, sum(None in v for v in values)))
    table = spark.createDataFrame(rows, "id int, kind string, size int, sign string")
    for sample_rows in (20, 1000):
        assert minimal_keys(table, sample_rows=sample_rows) == [(tuple(names[c] for c in k), n) for k, n in want]
    assert minimal_keys(table.limit(0)) == [((c,), 0) for c in names]


def test_typos(spark):
    def typos(text):
        signs = "P01- "
        for i in range(len(text) + 1):
            yield from (text[:i] + s + text[i:] for s in signs)
            yield text[:i] + text[i + 1 :]
            yield from (text[:i] + s + text[i + 1 :] for s in signs if i < len(text))
            yield text[:i] + text[i + 1 : i + 2] + text[i : i + 1] + text[i + 2 :]

    texts = ["P001", "P010", "P101", "0P10", "P01", "P0011", "P-1", "10P0", "PP01", "", "P"]
    want = {(a, b) for a in texts for b in texts if a != b and b in set(typos(a))}
    left = spark.createDataFrame([("s", t) for t in texts], "who string, text string")
    right = left.withColumnRenamed("text", "other")
    assert {(r.text, r.other) for r in one_typo_apart(left, right, "text", "other", "who").collect()} == want


def test_unusual_amounts(spark):
    pick = random.Random(4)
    amounts = {"Acme": [pick.randint(-300_000, 900_000) for _ in range(60)] + [9_000_000_000, -9_000_000_000], "Bolt": [5, 5, 5, 6], "Cog": [7]}
    rows = [{"order_ref": f"{n}{i}", "supplier_name": n, "order_line_amount": str(a)} for n, v in amounts.items() for i, a in enumerate(v)]
    rows += [{"supplier_name": None, "order_line_amount": "1"}, {"supplier_name": "Cog", "order_line_amount": "n/a"}, {"supplier_name": "Cog"}]

    def median(values):
        return sorted(values)[(len(values) - 1) // 2]

    want = []
    for name, values in amounts.items():
        middle = median(values)
        spread = median([abs(v - middle) for v in values])
        want += [(name, v, middle, spread) for v in values if abs(v - middle) > 3 * spread]
    assert {w[0] for w in want} == {"Acme", "Bolt"}
    assert sorted(tuple(r)[2:] for r in unusual_line_amounts(staging(spark, rows), 3).collect()) == sorted(want)


def test_distinct_orders_of_any_range(spark):
    rows = [{"order_ref": f"PO{(b * 700 + i) % 5000:05}", "batch_id": b} for b in range(1, 9) for i in range(1000)]
    sketches = order_sketches(staging(spark, rows), 7).checkpoint()
    ranges = spark.createDataFrame([(1, 1), (1, 8), (3, 5), (20, 30)], "first_batch long, last_batch long")
    for r in distinct_orders_in_ranges(sketches, ranges).collect():
        exact = len({x["order_ref"] for x in rows if r.first_batch <= x["batch_id"] <= r.last_batch})
        assert abs(r.estimated_orders - exact) <= 0.03 * exact
