"""The follow-up history against counts worked out anew for every batch. All orders are made up for the test."""

import datetime as dt
import random

import pytest

from orderforge.operators.reports import ACTIONS
from orderforge.schemas import STAGING_SCHEMA
from orderforge.streaming import action_history as history

W = 5


def rows_of(batches, seed=3):
    """Headers and lines of twelve orders in any order, some sent twice, some never complete."""
    pick = random.Random(seed)
    rows = []
    for _ in range(batches * 9):
        order, batch = f"PO{pick.randint(1, 12):03}", pick.randint(1, batches)
        row = dict.fromkeys(STAGING_SCHEMA.names) | {"order_ref": order, "batch_id": batch, "loaded_at": dt.datetime(2024, 1, 1)}
        if pick.random() < 0.3:
            row["supplier_name"] = pick.choice(["Acme", "Acme", "Acme", None])
            row["order_ref"] = pick.choice([order, order, order, None, ""])
        else:
            row |= {"order_ref": f"{order}-1", "order_line_amount": "5"}
            if pick.random() < 0.8:
                named = order if pick.random() < 0.7 else f"PO{pick.randint(1, 12):03}"
                row |= {"invoice_reference": f"INV_{named}.1", "invoice_status": pick.choice(["Paid", "pending", None])}
        rows.append(row)
    return rows


def plain(rows):
    """Counts after each batch, from all rows landed by then."""
    out = {}
    for batch in sorted({r["batch_id"] for r in rows}):
        landed = [r for r in rows if r["batch_id"] <= batch]
        lines = [r for r in landed if r["order_line_amount"]]
        orders = {r["order_ref"] for r in landed if not r["order_line_amount"] and r["supplier_name"]} - {None, ""}
        lines = [r for r in lines if r["order_ref"][:W] in orders]
        unbilled = {r["order_ref"][:W] for r in lines if not r["invoice_reference"]}
        pending = {r["invoice_reference"][4 : 4 + W] for r in lines if r["invoice_reference"] and r["invoice_status"] == "pending"}
        for order in orders:
            action = ACTIONS[0] if order in unbilled else ACTIONS[1] if order in pending else ACTIONS[2]
            out[batch, action] = out.get((batch, action), 0) + 1
        for action in ACTIONS:
            out.setdefault((batch, action), 0)
    return out


def land(spark, rows, folder, batches):
    for batch in batches:
        part = [tuple(r[c] for c in STAGING_SCHEMA.names) for r in rows if r["batch_id"] == batch]
        spark.createDataFrame(part, STAGING_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def found(df):
    return {(r.batch_id, r.action): r.orders for r in df.collect()}


@pytest.mark.parametrize("files_per_step", [1, 3])
def test_history_equals_counts_worked_out_anew_also_after_a_stop(spark, tmp_path, monkeypatch, files_per_step):
    rows = rows_of(7)
    want = plain(rows)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(spark, rows, landing, range(1, 5))
    history.stream_action_history(spark, landing, out, W, files_per_step)
    early = found(history.action_history(spark, out))
    assert early == {k: n for k, n in want.items() if k[0] <= 4}

    land(spark, rows, landing, range(5, 8))
    counts = history._last_counts

    def stop(*args):
        raise RuntimeError("stopped in the middle of a step")

    monkeypatch.setattr(history, "_last_counts", stop)
    with pytest.raises(Exception, match="stopped"):
        history.stream_action_history(spark, landing, out, W, files_per_step)
    assert found(history.action_history(spark, out)) == early
    monkeypatch.setattr(history, "_last_counts", counts)
    assert found(history.stream_action_history(spark, landing, out, W, files_per_step)) == want
