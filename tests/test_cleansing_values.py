"""Value cases for the per-row repairs and display formats, including odd inputs."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderforge.functions import cleaning as C
from orderforge.functions import formatting as Fm
from orderforge.operators import cleanse
from orderforge.schemas import STAGING_SCHEMA
from orderforge.sources.staging import read_staging


def _one(spark, value, expr, dtype="string"):
    df = spark.createDataFrame([(value,)], f"a {dtype}")
    return df.select(expr(F.col("a")).alias("r")).first().r


@pytest.mark.parametrize(
    "text,value,ok",
    [
        ("10,000", 10000, True), ("1o,OOO", 10000, True), ("S,I00", 5100, True),
        ("12.5", 13, True), ("-12.5", -13, True), ("12.49", 12, True), (None, None, True), (",", None, True),
        ("l00", None, False), ("1 000", None, False), ("9999999999.5", None, False), ("N/A", None, False),
        ("1.2.3", None, False), ("007", 7, True), ("00000000000000000000001", 1, True),
    ],
)
def test_amounts(spark, text, value, ok):
    df = spark.createDataFrame([(text,)], "a string")
    v, k = C.amount_parts(F.col("a"))
    row = df.select(v.alias("v"), k.alias("k")).first()
    assert row.v == (None if value is None else Decimal(value))
    assert row.k is ok


@pytest.mark.parametrize(
    "text,value,ok",
    [
        ("03-JAN-2017", dt.date(2017, 1, 3), True), ("3-jan-2017", dt.date(2017, 1, 3), True),
        ("03-01-2017", dt.date(2017, 1, 3), True), (" 03-01-2017 ", dt.date(2017, 1, 3), True),
        ("31-02-2017", None, False), ("n/a", None, False), ("03-JAN-17", None, False),
        ("2017-01-03", None, False), ("03/01/2017", None, False), (None, None, True), ("   ", None, True),
        ("29-02-2016", dt.date(2016, 2, 29), True), ("03-January-2017", None, False),
    ],
)
def test_dates(spark, text, value, ok):
    df = spark.createDataFrame([(text,)], "a string")
    v, k = C.date_parts(F.col("a"))
    row = df.select(v.alias("v"), k.alias("k")).first()
    assert (row.v, row.k) == (value, ok)


@pytest.mark.parametrize(
    "ref,pay,ok",
    [("INV_PO001", None, True), ("INV_PO001.", None, True), ("INV_PO001.2", 2, True),
     ("INV_PO001.01", 1, True), ("INV_PO001-1", None, False), ("INV_PO001.1000", None, False)],
)
def test_payment_numbers(spark, ref, pay, ok):
    df = spark.createDataFrame([(ref,)], "a string")
    p, k = C.payment_parts(F.col("a"), 5)
    row = df.select(C.invoice_base(F.col("a"), 5).alias("b"), p.alias("p"), k.alias("k")).first()
    assert (row.b, row.p, row.k) == ("INV_PO001", pay, ok)


def test_phone_repair_and_split(spark):
    assert _one(spark, " 5S4 2o.I34, 234 5678 ", C.clean_phone) == "55420134,2345678"
    assert _one(spark, "   ", C.clean_phone) == ""
    cases = {
        "2345678": ("234-5678", " "),
        "2345678,59421234": ("234-5678", "5942-21234"),
        "2345678,3456789,4567890": ("234-5678", " "),
        "12345": (" ", " "),
        None: (" ", " "),
        ",1234567": (" ", "123-4567"),
    }
    for text, expected in cases.items():
        df = spark.createDataFrame([(text,)], "c string")
        a, b = C.contact_parts(F.col("c"))
        row = df.select(a.alias("a"), b.alias("b")).first()
        assert (row.a, row.b) == expected
    df = spark.createDataFrame([("59421234",)], "c string")
    assert df.select(C.format_phone(F.col("c"), repeat_fourth_digit=False)).first()[0] == "5942-1234"


def test_formats(spark):
    assert _one(spark, "O'NEIL & SONS", Fm.title_case) == "O'Neil & Sons"
    assert _one(spark, "ACME-WEST LTD", Fm.title_case) == "Acme-West Ltd"
    assert _one(spark, "émile 3rd-éclair", Fm.title_case) == "Émile 3rd-Éclair"
    assert _one(spark, -1500, lambda c: Fm.money_text(c.cast("decimal(10,0)")), "bigint") == "     -1,500.00"
    assert _one(spark, 100000000, lambda c: Fm.money_text(c.cast("decimal(10,0)")), "bigint") == "#" * 14
    assert _one(spark, dt.date(2017, 9, 1), Fm.long_date, "date") == "September 1,2017"
    assert _one(spark, dt.date(2017, 1, 3), Fm.month_period, "date") == "JAN-17"
    assert _one(spark, "PO0000000012", Fm.last_digits_number) == 12
    assert _one(spark, "PO12", Fm.last_digits_number) is None


def test_generated_code_is_small_enough_to_be_compiled(spark, tmp_path):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        spark.createDataFrame([], STAGING_SCHEMA).write.parquet(f"{tmp_path}/extract")
        plan = cleanse.typed_staging(read_staging(spark, f"{tmp_path}/extract"))._jdf.queryExecution().executedPlan()
        code = spark._jvm.org.apache.spark.sql.execution.debug.package.codegenStringSeq(plan)
        # The JVM interprets methods above 8,000 bytes instead of compiling them.
        assert max(code.apply(i)._3().maxMethodCodeSize() for i in range(code.size())) < 8000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
