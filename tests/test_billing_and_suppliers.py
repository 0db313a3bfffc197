"""Billing reports, recovered dates, supplier master records and the report of a fresh load.

Names, addresses and amounts are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest

from orderforge.functions.cleaning import date_in_format
from orderforge.operators.billing import order_reconciliation, pending_invoice_ageing
from orderforge.operators.cleanse import recover_rejected_dates
from orderforge.operators.entities import supplier_entity_clusters, supplier_master
from orderforge.operators.normalize import build_suppliers
from orderforge.operators.risk import follow_up_risk_model
from orderforge.operators.validate import cross_order_invoices
from orderforge.plans.migrate import INTEGRITY_REPORT, current_load_dir, migrate
from orderforge.schemas import MONEY, STAGING_SCHEMA, TABLE_SCHEMAS
from orderforge.sources.published import Tables

FORMATS = ["DD-MONTH-YYYY", "DD-MON-YY", "DD/MM/YYYY", "YYYY-MM-DD"]


def table(spark, name, rows):
    fields = TABLE_SCHEMAS[name].fields
    values = [tuple(Decimal(r[f.name]) if f.dataType == MONEY and r.get(f.name) is not None else r.get(f.name) for f in fields) for r in rows]
    return spark.createDataFrame(values, TABLE_SCHEMAS[name])


def extract(spark, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in STAGING_SCHEMA.fields) for r in rows], STAGING_SCHEMA)


@pytest.fixture(scope="module")
def tables(spark):
    orders = [("PO001", 1, 100), ("PO001", 2, 100), ("PO002", 1, 50), ("PO003", 9, None), ("PO004", 1, 7), ("PO004", 1, 8)]
    lines = [("PO001", 60), ("PO001", 40), ("PO002", None), (None, 3)]
    day = dt.date(2018, 12, 31)
    invoices = [
        ("INV_PO001", "Pending", 30, day), ("INV_PO001", "PENDING", 30, day), ("INV_PO001", "Paid", 40, day),
        ("INV_PO002", "pending", 20, day - dt.timedelta(31)), ("INV_PO002", "pending", 5, day - dt.timedelta(91)),
        ("INV_PO003", "pending", 4, None), ("INV_PO777", "pending", 2, day + dt.timedelta(1)), ("INV_PO002", " pending", 9, day),
    ]
    return Tables(
        suppliers=table(spark, "suppliers", [{"supplier_id": i, "supplier_name": n} for i, n in [(1, "Acme"), (1, "Acme"), (2, "Bolt")]]),
        orders=table(spark, "orders", [{"order_ref": r, "supplier_id": s, "total_amount": a} for r, s, a in orders]),
        order_lines=table(spark, "order_lines", [{"order_ref": r, "line_amount": a} for r, a in lines]),
        invoices=table(spark, "invoices", [
            {"inv_reference": r, "inv_status": s, "inv_amount": a, "inv_date": d} for r, s, a, d in invoices
        ]),
    )


def test_reconciliation_covers_every_amount(tables):
    got = {r.order_ref: tuple(r)[1:] for r in order_reconciliation(tables, 5).collect()}
    assert got == {
        "PO001": (100, 100, 100, 0, 0, "matched"),
        "PO002": (50, 0, 34, -50, -16, "underbilled"),
        "PO003": (None, 0, 4, None, None, "unclear total"),
        "PO004": (None, 0, 0, None, None, "unclear total"),
        "PO777": (None, 0, 2, None, None, "no order"),
        None: (None, 3, 0, None, None, "no order"),
    }


def test_pending_money_by_age_and_supplier(tables):
    got = {r.supplier_name: tuple(r)[1:] for r in pending_invoice_ageing(tables, dt.date(2018, 12, 31), 5).collect()}
    assert got == {
        "Acme": (4, 85, 60, 20, 0, 5, 0, 0),
        "Bolt": (2, 60, 60, 0, 0, 0, 0, 0),
        None: (2, 6, 0, 0, 0, 0, 2, 4),
    }


def test_further_formats_recover_dates(spark):
    texts = {
        " 04-January-2019 ": dt.date(2019, 1, 4), "07-DEC-17": dt.date(2017, 12, 7), "01/07/2017": dt.date(2017, 7, 1),
        "2017-2-9": dt.date(2017, 2, 9), "Apr-2015": None, "31-02-2017": None, "TBC": None, "01/07/2017\n": None,
    }
    rows = extract(spark, [{"order_ref": t, "order_date": t, "invoice_date": "03-01-2017"} for t in texts])
    got = recover_rejected_dates(rows, FORMATS).collect()
    assert {r.raw_text: r.recovered_date for r in got} == texts
    assert {r.format for r in got} == {*FORMATS, None}
    assert [r.recovered_date for r in recover_rejected_dates(rows, []).collect()] == [None] * len(texts)
    with pytest.raises(ValueError):
        date_in_format("order_date", "DD-MM")


def test_master_record_takes_the_most_frequent_values(spark):
    def sent(name, address, mail, phone="234 5678"):
        return {"supplier_name": name, "supp_address": address, "supp_email": mail, "supp_contact_number": phone}

    rows = [sent("Acme", "1 Dock Rd", None), sent("Acme", "1 Dock Rd", None), sent("ACME", "2 Dock Rd", "a@example.com"),
            sent("ACME", "0 Dock Rd", "a@example.com"), sent("Bolt", None, None, None)]
    staging = extract(spark, rows)
    suppliers = build_suppliers(staging, dt.datetime(2024, 1, 1), "t").checkpoint()
    got = supplier_master(staging, suppliers, supplier_entity_clusters(suppliers)).orderBy("staging_rows").collect()
    assert [tuple(r)[1:] for r in got] == [
        ("Bolt", None, None, None, None, 1, 1),
        ("ACME", None, "1 Dock Rd", "2345678", "a@example.com", 3, 4),
    ]


def test_a_new_load_reports_the_rules_it_breaks(spark, tmp_path):
    header = {"order_ref": "PO001", "supplier_name": "Acme", "order_total_amount": "5", "order_status": "far too long a status"}
    migrate(extract(spark, [header, header]), str(tmp_path), dt.datetime(2024, 1, 1), "t", 5, "quarantine")
    report = spark.read.parquet(f"{current_load_dir(spark, str(tmp_path))}/{INTEGRITY_REPORT}").collect()
    assert len(report) == 49
    assert {(r.table_name, r.rule, r.violations) for r in report if not r.passed and "not_null" not in r.rule} == {
        ("orders", "primary_key", 1), ("orders", "limit:ord_status", 2)
    }


def test_undated_orders_are_scored_but_never_train(spark):
    refs = [f"PO{i:03d}" for i in range(40)]
    day = dt.date(2018, 1, 1)
    orders = [
        {"order_ref": r, "supplier_id": 1, "total_amount": 10 + i, "ord_status": "closed" if i % 4 else "Open",
         "order_date": None if i < 3 else day + dt.timedelta(i)}
        for i, r in enumerate(refs)
    ]
    invoices = [
        {"inv_reference": f"INV_{r}", "inv_seq": 1, "inv_amount": 5, "inv_status": "Pending" if i % 2 else "Paid"}
        for i, r in enumerate(refs)
    ]
    t = Tables(
        suppliers=table(spark, "suppliers", [{"supplier_id": 1}]),
        orders=table(spark, "orders", orders),
        order_lines=table(spark, "order_lines", [{"order_ref": r, "line_amount": 5} for r in refs]),
        invoices=table(spark, "invoices", invoices),
    )
    got = {r.order_ref: r for r in follow_up_risk_model(t, 5).collect()}
    assert sorted(got) == refs
    assert not any(got[r].in_training for r in refs[:3])
    assert all(0 <= r.score <= 1 for r in got.values())
    assert [r for r in refs if got[r].is_open] == refs[::4]


def test_lines_with_invoices_of_other_orders(spark):
    refs = [
        ("PO001", 1, "INV_PO001", 1), ("PO001", 2, "INV_PO002", 1), ("PO001", 3, "INV_po001", 1), ("PO001", 4, None, None),
        ("PO002", 1, "INV_PO0", 2), ("PO002", 2, "INV_PO002 and more", 1), (None, 1, "INV_PO002", 3),
    ]
    names = ("order_ref", "ord_line_seq", "inv_reference", "inv_seq")
    lines = table(spark, "order_lines", [dict(zip(names, r, strict=True)) for r in refs])
    found = {(r.order_ref, r.ord_line_seq, r.inv_reference, r.inv_seq, r.named_order) for r in cross_order_invoices(lines, 5).collect()}
    assert found == {
        ("PO001", 2, "INV_PO002", 1, "PO002"), ("PO001", 3, "INV_po001", 1, "po001"), ("PO002", 1, "INV_PO0", 2, "PO0"),
        (None, 1, "INV_PO002", 3, "PO002"),
    }
