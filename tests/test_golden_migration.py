"""A 13-row extract traced by hand through the migration and the three reports.

All names, phones and amounts below are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderforge.operators import reports
from orderforge.plans.migrate import RejectedValues, current_load, migrate
from orderforge.schemas import STAGING_SCHEMA
from orderforge.sources.staging import blank_to_null

W = 5
TS = dt.datetime(2024, 1, 2, 3, 4, 5)

SUPPLIERS = {
    "A": ("ACME-WEST LTD", "A. Rivers", "1 Dock Rd", "234 5678, 5942.I234", "a@example.com"),
    "a": ("ACME-WEST LTD", "A. Rivers", "1 Dock Rd", "2345678,59421234", "a@example.com"),
    "B": ("bolt co", "B. Stone", "2 Mill St", "4S6 78o1", None),
    "C": ("Crane Inc", "C. Vale", "3 Hill Ave", "12345", "c@example.com"),
}

# s, order_ref, order_date, order_total_amount, order_status, order_line_amount,
# invoice_reference, invoice_date, invoice_status, invoice_amount
ROWS = [
    ("A", "PO001", "03-JAN-2017", "1o,OOO", "Closed", None, None, None, None, None),
    ("a", "PO001-1", None, None, "Received", "4,000", "INV_PO001.1", "15-02-2017", "Paid", "4,000"),
    ("a", "PO001-2", None, None, "Received", "S,000", "INV_PO001.2", "01-MAR-2017", "Pending", "S,000"),
    ("A", "PO001-10", None, None, "Received", "I,000", "INV_PO001.1", "15-02-2017", "PAID", "1,000"),
    ("B", "PO002", "31-08-2017", "25,000", "Open", None, None, None, None, None),
    ("B", "PO002-1", None, None, "Received", "20,000", "INV_PO002", "05-SEP-2017", "Pending", "20,000"),
    ("B", "PO002-2", None, None, "Cancelled", "5,000", None, None, None, None),
    ("A", "PO003", "01-SEP-2017", "10,000", "Closed", None, None, None, None, None),
    ("A", "PO003-1", None, None, "Received", "6,000", "INV_PO003.01", "10-09-2017", "Paid", "6,000"),
    ("A", "PO003-1", None, None, "Received", "4,000", "ALT_PO003", None, None, "4,000"),
    ("C", "PO004", "n/a", "700", "Open", None, None, None, None, None),
    ("C", "PO005", "15-MAR-2017", "1,234.50", "Open", None, None, None, None, None),
    ("B", "PO009-1", None, None, "Received", "99", "INV_PO009", None, "Paid", "99"),
]


def golden_rows(changes=None):
    out = []
    for i, r in enumerate(ROWS):
        s, ref, date, total, status, line_amt, inv, inv_date, inv_status, inv_amt = r
        name, contact, addr, phone, email = SUPPLIERS[s]
        row = {
            "order_ref": ref, "order_date": date, "supplier_name": name, "supp_contact_name": contact,
            "supp_address": addr, "supp_contact_number": phone, "supp_email": email,
            "order_total_amount": total, "order_description": None, "order_status": status,
            "order_line_amount": line_amt, "invoice_reference": inv, "invoice_date": inv_date,
            "invoice_status": inv_status, "invoice_hold_reason": None, "invoice_amount": inv_amt,
            "invoice_description": None, "batch_id": 1, "loaded_at": TS,
        }
        if changes:
            changes(i, row)
        out.append(tuple(row[f.name] for f in STAGING_SCHEMA.fields))
    return out


def staging_df(spark, changes=None):
    return blank_to_null(spark.createDataFrame(golden_rows(changes), STAGING_SCHEMA))


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("golden"))
    counts = migrate(staging_df(spark), out, TS, "tester", W, "strict")
    return {r["table_name"]: r["row_count"] for r in counts.collect()}, current_load(spark, out)


def test_counts(golden):
    counts, _ = golden
    assert counts == {"suppliers": 3, "orders": 5, "order_lines": 7, "invoices": 6, "orphan_lines": 1}


def test_suppliers(golden):
    _, t = golden
    rows = sorted((r.supplier_id, r.supplier_name, r.contact_number) for r in t.suppliers.collect())
    assert rows == [(1, "ACME-WEST LTD", "2345678,59421234"), (2, "Crane Inc", "12345"), (3, "bolt co", "4567801")]
    assert {r.created_by for r in t.suppliers.collect()} == {"tester"}


def test_orders_actions_and_lists(golden):
    _, t = golden
    orders = {r.order_ref: (r.supplier_id, r.order_date, int(r.total_amount)) for r in t.orders.collect()}
    assert orders == {
        "PO001": (1, dt.date(2017, 1, 3), 10000),
        "PO002": (3, dt.date(2017, 8, 31), 25000),
        "PO003": (1, dt.date(2017, 9, 1), 10000),
        "PO004": (2, None, 700),
        "PO005": (2, dt.date(2017, 3, 15), 1235),
    }
    actions = {r.order_ref: r.action for r in reports.order_action_status(t, W).collect()}
    assert actions == {"PO001": "To follow up", "PO002": "To verify", "PO003": "OK", "PO004": "OK", "PO005": "OK"}
    lists = {r.order_ref: r.invoice_refs for r in reports.order_invoice_list(t).collect()}
    assert lists == {
        "PO001": "INV_PO001.1,INV_PO001.2",
        "PO002": "INV_PO002",
        "PO003": "ALT_PO003,INV_PO003.1",
        "PO004": None,
        "PO005": None,
    }


def test_lines_and_invoices(golden):
    _, t = golden
    inv = {(r.inv_reference, r.inv_seq): r.inv_ref_pay for r in t.invoices.collect()}
    lines = sorted(
        (r.order_ref, r.ord_line_seq, r.order_ref_line_id, int(r.line_amount), r.inv_reference, r.inv_seq)
        for r in t.order_lines.collect()
    )
    assert lines == [
        ("PO001", 1, 1, 4000, "INV_PO001", 1),
        ("PO001", 2, 10, 1000, "INV_PO001", 2),
        ("PO001", 3, 2, 5000, "INV_PO001", 3),
        ("PO002", 1, 1, 20000, "INV_PO002", 1),
        ("PO002", 2, 2, 5000, None, None),
        ("PO003", 1, 1, 4000, "ALT_PO003", 1),
        ("PO003", 2, 1, 6000, "INV_PO003", 1),
    ]
    assert inv == {
        ("INV_PO001", 1): 1, ("INV_PO001", 2): 1, ("INV_PO001", 3): 2,
        ("INV_PO002", 1): None, ("ALT_PO003", 1): None, ("INV_PO003", 1): 1,
    }


def test_summary_in_order(golden):
    _, t = golden
    rows = reports.order_invoice_summary(t, W).orderBy("row_pos").collect()
    got = [
        (r.row_pos, r.order_number, r.order_period, r.supplier_name, r.order_total_text.strip(), r.ord_status,
         r.inv_reference, r.invoice_total_text.strip(), r.action)
        for r in rows
    ]
    assert got == [
        (1, 3, "SEP-17", "Acme-West Ltd", "10,000.00", "Closed", "ALT_PO003", "4,000.00", "OK"),
        (2, 3, "SEP-17", "Acme-West Ltd", "10,000.00", "Closed", "INV_PO003", "6,000.00", "OK"),
        (3, 2, "AUG-17", "Bolt Co", "25,000.00", "Open", "INV_PO002", "20,000.00", "To verify"),
        (4, 1, "JAN-17", "Acme-West Ltd", "10,000.00", "Closed", "INV_PO001", "10,000.00", "To follow up"),
    ]
    assert all(len(r.order_total_text) == 14 for r in rows)


def test_nth_highest(golden):
    _, t = golden
    (r,) = reports.nth_highest_order(t, 3).collect()
    assert (r.order_ref, r.order_date_text, r.supplier_name, r.order_total_text.strip(), r.invoice_refs) == (
        "PO003", "September 1,2017", "ACME-WEST LTD", "10,000.00", "ALT_PO003,INV_PO003.1"
    )
    assert reports.nth_highest_order(t, 0).count() == 0
    assert reports.nth_highest_order(t, 6).count() == 0


def test_supplier_totals(golden):
    _, t = golden
    rows = reports.supplier_order_totals(t, dt.date(2017, 1, 1), dt.date(2017, 8, 31)).collect()
    got = sorted((r.supplier_name, r.contact_1, r.contact_2, r.total_orders, r.order_total_text.strip()) for r in rows)
    assert got == [
        ("ACME-WEST LTD", "234-5678", "5942-21234", 1, "10,000.00"),
        ("Crane Inc", " ", " ", 1, "1,235.00"),
        ("bolt co", "456-7801", " ", 1, "25,000.00"),
    ]


def test_rejected_total_fails_before_writing(spark, tmp_path):
    out = str(tmp_path)

    def bad_total(i, row):
        if row["order_ref"] == "PO004":
            row["order_total_amount"] = "abc"

    with pytest.raises(RejectedValues):
        migrate(staging_df(spark, bad_total), out, TS, "tester", W, "strict")
    assert not (tmp_path / "CURRENT").exists()
    assert not (tmp_path / "loads").exists()


def test_unconverted_invoice_amount_still_loads(spark, tmp_path):
    def bad_invoice(i, row):
        if row["order_ref"] == "PO002-2":
            row["invoice_amount"] = "abc"

    counts = migrate(staging_df(spark, bad_invoice), str(tmp_path), TS, "tester", W, "strict")
    assert {r.table_name: r.row_count for r in counts.collect()}["order_lines"] == 7


def test_quarantine_policy_loads_nulls(spark, tmp_path):
    def bad_total(i, row):
        if row["order_ref"] == "PO004":
            row["order_total_amount"] = "abc"

    counts = migrate(staging_df(spark, bad_total), str(tmp_path), TS, "tester", W, "quarantine")
    got = {r.table_name: r.row_count for r in counts.collect()}
    assert got["quarantine"] == 1 and got["orders"] == 5
    t = current_load(spark, str(tmp_path))
    assert t.orders.where(F.col("order_ref") == "PO004").first().total_amount is None


def test_rerun_gives_identical_tables(spark, tmp_path):
    out = str(tmp_path)
    migrate(staging_df(spark), out, TS, "tester", W, "strict")
    first = current_load(spark, out).order_lines.collect()
    migrate(staging_df(spark), out, TS, "tester", W, "strict")
    second = current_load(spark, out).order_lines.collect()
    assert sorted(first) == sorted(second)
