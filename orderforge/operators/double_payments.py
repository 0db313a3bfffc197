"""Paid invoices that repeat an earlier one of the same supplier and amount under another reference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderforge.operators.reports import embedded_order
from orderforge.schemas import DEFAULT_REF_WIDTH
from orderforge.sources.published import Tables

BILL = ["supplier_id", "inv_amount"]


def _paid_invoices(t: Tables, ref_width: int) -> DataFrame:
    """Distinct paid invoices with a date and a positive amount, for each supplier of the order they name."""
    paid = t.invoices.where("upper(inv_status) = 'PAID' and inv_date is not null and inv_amount > 0")
    paid = paid.select("inv_reference", "inv_date", "inv_amount").distinct()
    suppliers = t.orders.select("order_ref", "supplier_id").distinct()
    return paid.withColumn("order_ref", embedded_order(F.col("inv_reference"), ref_width)).join(suppliers, "order_ref").drop("order_ref")


def _other_than(day: str, reference: Column) -> Column:
    """The smallest reference of a day that is not the given one; NULL if there is none."""
    return F.when(F.col(f"{day}.first") != reference, F.col(f"{day}.first")).otherwise(F.col(f"{day}.second"))


def _days(invoices: DataFrame) -> DataFrame:
    """For each supplier, amount and day: its two smallest references, and two earlier days.

    ``previous`` is the day before with such an invoice. ``further`` is the last day before that one on which another
    reference than its only one was billed. One of them holds the latest other invoice, whichever reference asks.
    """
    smallest = F.row_number().over(Window.partitionBy(*BILL, "inv_date").orderBy("inv_reference"))
    days = invoices.withColumn("n", smallest).where("n <= 2").groupBy(*BILL, "inv_date").agg(
        F.min("inv_reference").alias("first"), F.max(F.when(F.col("n") == 2, F.col("inv_reference"))).alias("second")
    )
    by_day = Window.partitionBy(*BILL).orderBy("inv_date")
    days = days.select(*BILL, "inv_date", F.struct("inv_date", "first", "second").alias("day"))
    days = days.withColumn("previous", F.lag("day").over(by_day))
    goes_on = F.expr("day.second is null and previous.second is null and day.first = previous.first")
    before = F.last(F.when(~F.coalesce(goes_on, F.lit(False)), F.struct(F.col("previous").alias("day"))), True).over(by_day)
    return days.withColumn("before", before).withColumn("further", F.lag("before").over(by_day)["day"]).drop("before")


def suspected_double_payments(t: Tables, days: int = 30, ref_width: int = DEFAULT_REF_WIDTH) -> DataFrame:
    """Paid invoices with another one of the same supplier and amount at most ``days`` days earlier.

    ``matches`` counts these; ``other_reference`` and ``other_date`` are the latest of them, on equal dates the one with the
    smallest reference. Sliding counts stand in for comparing invoices in pairs, so an amount that is billed very often
    costs no more than others. Repeated rows change nothing.
    """
    invoices = _paid_invoices(t, ref_width)
    day = F.unix_date("inv_date")

    def recent(*keys: str) -> Column:
        return F.count(F.lit(1)).over(Window.partitionBy(*BILL, *keys).orderBy(day).rangeBetween(-days, 0))

    matched = invoices.withColumn("matches", recent() - recent("inv_reference")).where("matches > 0")
    found = matched.join(_days(invoices), [*BILL, "inv_date"])
    others = [F.struct(F.col(f"{d}.inv_date").alias("date"), _other_than(d, F.col("inv_reference")).alias("reference")) for d in ("day", "previous", "further")]
    latest = F.coalesce(*[F.when(o["reference"].isNotNull(), o) for o in others])
    return found.withColumn("other", latest).select(
        "supplier_id",
        "inv_reference",
        "inv_date",
        "inv_amount",
        "matches",
        F.col("other.reference").alias("other_reference"),
        F.col("other.date").alias("other_date"),
    )
