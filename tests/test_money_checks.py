"""Control totals of a load, and suspected double payments against a plain version. All amounts are made up for the test."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql.types import DecimalType

from orderforge.operators.double_payments import suspected_double_payments
from orderforge.plans.migrate import CONTROL_TOTALS, current_load_dir, migrate
from orderforge.schemas import STAGING_SCHEMA, TABLE_SCHEMAS
from orderforge.sources.published import Tables
from orderforge.sources.staging import blank_to_null


def frame(spark, schema, rows):
    def cell(field, value):
        return Decimal(value) if value is not None and isinstance(field.dataType, DecimalType) else value

    return spark.createDataFrame([tuple(cell(f, r.get(f.name)) for f in schema) for r in rows], schema)


def test_control_totals_account_for_every_difference(spark, tmp_path):
    sent = [
        {"order_ref": "PO001", "supplier_name": "Acme", "order_total_amount": "1,000"},
        {"order_ref": "PO002", "supplier_name": "Acme", "order_total_amount": "50"},
        {"order_ref": "PO003", "order_total_amount": "7"},  # without a supplier
        {"order_ref": "PO004", "supplier_name": "Bolt", "order_total_amount": "abc"},
        {"order_ref": "PO001-1", "supplier_name": "Acme", "supp_email": "a@example.com", "order_line_amount": "6OO", "invoice_reference": "INV_PO001", "invoice_amount": "600"},
        {"order_ref": "PO001-2", "supplier_name": "Acme", "order_line_amount": "-10", "invoice_amount": "3"},
        {"order_ref": "PO009-1", "supplier_name": "Acme", "order_line_amount": "20", "invoice_reference": "INV_PO009", "invoice_amount": "n/a"},
    ]
    staging = blank_to_null(frame(spark, STAGING_SCHEMA, [r | {"batch_id": 1} for r in sent]))
    out = str(tmp_path / "load")
    migrate(staging, out, dt.datetime(2024, 1, 1), "t", 5, "quarantine", control=True)
    totals = {r[0]: tuple(r)[1:] for r in spark.read.parquet(f"{current_load_dir(spark, out)}/{CONTROL_TOTALS}").collect()}
    assert totals == {  # Acme has two tuples, so its orders are there twice
        "order_total_amount": (1057, 7, 1050, 2100, 1),
        "order_line_amount": (610, 20, 0, 590, 0),
        "invoice_amount": (603, 3, 0, 600, 1),
    }
    assert all(extract - dropped + surplus == loaded for extract, dropped, surplus, loaded, _ in totals.values())


def test_double_payments_equal_comparing_all_pairs(spark):
    pick = random.Random(6)
    orders = [{"order_ref": f"PO{i:010}", "supplier_id": pick.randint(1, 3)} for i in range(12) for _ in range(pick.choice([1, 1, 2]))]
    invoices = [
        {
            "inv_reference": f"INV_PO{pick.randint(0, 13):010}",
            "inv_date": pick.choice([None] + [dt.date(2018, 1, 1) + dt.timedelta(pick.randint(0, 90))] * 20),
            "inv_amount": pick.choice([5, 5, 5, 70, 0, None]),
            "inv_status": pick.choice(["Paid", "PAID", "Paid ", "Pending", "paid", "paid"]),
        }
        for _ in range(400)
    ]
    suppliers = {}
    for o in orders:
        suppliers.setdefault(o["order_ref"], set()).add(o["supplier_id"])
    paid = {
        (s, i["inv_reference"], i["inv_date"], i["inv_amount"])
        for i in invoices
        if i["inv_status"].upper() == "PAID" and i["inv_date"] and (i["inv_amount"] or 0) > 0
        for s in suppliers.get(i["inv_reference"][4:], ())
    }
    want = []
    for s, ref, day, amount in paid:
        others = [(-d.toordinal(), r, d) for t, r, d, a in paid if (t, a) == (s, amount) and r != ref and 0 <= (day - d).days <= 5]
        if others:
            want.append((s, ref, day, amount, len(others), min(others)[1], min(others)[2]))
    schemas = TABLE_SCHEMAS
    tables = Tables(None, frame(spark, schemas["orders"], orders), None, frame(spark, schemas["invoices"], invoices + invoices[:9]))
    assert len(want) > 50
    assert sorted(map(tuple, suspected_double_payments(tables, 5).collect())) == sorted(want)
