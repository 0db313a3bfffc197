"""Resent rows are dropped while streaming, also across restarts; further date formats reach the tables.

All rows are made up for the test.
"""

import datetime as dt
import random

from orderforge.plans.migrate import DATE_FORMATS, current_load, current_load_dir, migrate
from orderforge.schemas import STAGING_SCHEMA
from orderforge.sources.staging import blank_to_null
from orderforge.streaming.resent_rows import stream_drop_resent_rows


def rows(cells):
    empty = dict.fromkeys(STAGING_SCHEMA.names) | {"batch_id": 1, "loaded_at": dt.datetime(2024, 1, 1)}
    return [tuple((empty | r)[c] for c in STAGING_SCHEMA.names) for r in cells]


def test_resent_rows_are_dropped_within_the_limit(spark, tmp_path):
    pick = random.Random(8)
    sent = [
        {"order_ref": pick.choice(["a", "b", "c", "d", "", None]), "batch_id": pick.randint(1, 14), "loaded_at": dt.datetime(2024, 1, 1, pick.randint(0, 23))}
        for _ in range(60)
    ]
    want, last = [], {}
    for r in sorted(sent, key=lambda r: (r["batch_id"], r["loaded_at"])):
        content, batch = r["order_ref"], r["batch_id"]
        if content not in last or batch > last[content] + 3:
            last[content] = batch
            want.append(r)
    for files in (1, 4):
        landing, out = str(tmp_path / f"landing{files}"), str(tmp_path / f"out{files}")
        for part in (range(1, 7), range(7, 15)):
            for batch in part:
                df = spark.createDataFrame(rows(r for r in sent if r["batch_id"] == batch), STAGING_SCHEMA)
                df.coalesce(1).write.mode("append").parquet(landing)
            kept = stream_drop_resent_rows(spark, landing, out, 3, files)  # the second call goes on where the first stopped
        assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, rows(want)))


def test_further_date_formats_reach_the_tables(spark, tmp_path):
    dates = ["03-JAN-2017", "2017-02-01", "04-January-2019", "31/02/2017", None, "7-12-2016"]
    sent = [{"order_ref": f"PO00{i}", "supplier_name": "Acme", "order_date": d} for i, d in enumerate(dates)]
    sent += [
        {"order_ref": f"PO000-{i}", "supplier_name": "Acme", "order_line_amount": "1", "invoice_reference": "INV_PO000", "invoice_date": d}
        for i, d in enumerate(dates[:2])
    ]
    sent.append({"order_ref": None, "supplier_name": "Acme", "supp_email": "a@example.com", "order_line_amount": "1"})
    staging = blank_to_null(spark.createDataFrame(rows(sent), STAGING_SCHEMA))
    out, formats = str(tmp_path / "load"), ["DD-MONTH-YYYY", "YYYY-MM-DD"]
    migrate(staging, out, dt.datetime(2024, 1, 1), "t", 5, "quarantine", formats)
    tables = current_load(spark, out)
    day = dt.date
    assert {r.order_ref: r.order_date for r in tables.orders.collect()} == {
        "PO000": day(2017, 1, 3), "PO001": day(2017, 2, 1), "PO002": day(2019, 1, 4), "PO003": None, "PO004": None, "PO005": day(2016, 12, 7),
    }
    counts = {(r[0], r[1]): tuple(r)[2:] for r in spark.read.parquet(f"{current_load_dir(spark, out)}/{DATE_FORMATS}").collect()}
    assert counts == {  # two supplier tuples share the name, so each order is there twice
        ("orders", "standard"): (4, day(2016, 12, 7), day(2017, 1, 3)),
        ("orders", "DD-MONTH-YYYY"): (2, day(2019, 1, 4), day(2019, 1, 4)),
        ("orders", "YYYY-MM-DD"): (2, day(2017, 2, 1), day(2017, 2, 1)),
        ("orders", "unreadable"): (2, None, None),
        ("orders", "none"): (2, None, None),
        ("invoices", "standard"): (1, day(2017, 1, 3), day(2017, 1, 3)),
        ("invoices", "DD-MONTH-YYYY"): (0, None, None),
        ("invoices", "YYYY-MM-DD"): (1, day(2017, 2, 1), day(2017, 2, 1)),
        ("invoices", "unreadable"): (0, None, None),
        ("invoices", "none"): (0, None, None),
    }
    assert sum(n for (t, _), (n, *_) in counts.items() if t == "orders") == tables.orders.count()
