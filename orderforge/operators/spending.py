"""Supplier spend over sliding periods and at every level of the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def supplier_busiest_days(orders: DataFrame, days: int = 30) -> DataFrame:
    """The ``days`` consecutive days in which each supplier was given most money in orders, of equal ones the earliest.

    Periods begin on a day with an order of the supplier and may end after its last one. Orders are summed by day
    first, so the periods of a busy supplier are worked out on one row for each day.
    """
    dated = orders.where("order_date is not null").select("supplier_id", "order_date", F.coalesce("total_amount", F.lit(0)).alias("total"))
    daily = dated.groupBy("supplier_id", "order_date").agg(F.count(F.lit(1)).alias("n"), F.sum("total").cast("bigint").alias("total"))
    period = Window.partitionBy("supplier_id").orderBy(F.unix_date("order_date")).rangeBetween(0, days - 1)
    periods = daily.select("supplier_id", "order_date", F.sum("n").over(period).alias("orders"), F.sum("total").over(period).alias("order_total"))
    best = F.min(F.struct((-F.col("order_total")).alias("less"), F.col("order_date").alias("first_day"), "orders", "order_total"))
    return periods.groupBy("supplier_id").agg(best.alias("best")).select(
        "supplier_id",
        "best.first_day",
        F.date_add("best.first_day", days - 1).alias("last_day"),
        "best.orders",
        "best.order_total",
    )


def supplier_spend_levels(orders: DataFrame) -> DataFrame:
    """Orders and their total by year, quarter and month, for each supplier and for all together, in one pass.

    ``level`` names the columns that a row stands for, such as ``supplier,year,quarter``; the others are NULL in it.
    Orders without a date count in a year, quarter and month of their own, whose values are NULL as well.
    """
    monthly = orders.groupBy("supplier_id", F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter"), F.month("order_date").alias("month"))
    monthly = monthly.agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").cast("bigint").alias("total"))
    calendar = [F.col(c) for c in ("year", "quarter", "month")]
    levels = [[*who, *calendar[:depth]] for who in ([F.col("supplier_id")], []) for depth in range(4)]
    summed = monthly.groupingSets(levels, F.col("supplier_id"), *calendar).agg(
        F.concat_ws(
            ",", *[F.when(F.grouping(c) == 0, name) for c, name in
                   [("supplier_id", "supplier"), ("year", "year"), ("quarter", "quarter"), ("month", "month")]]
        ).alias("level"),
        F.sum("n").alias("orders"),
        F.sum("total").alias("order_total"),
    )
    return summed.select("level", "supplier_id", "year", "quarter", "month", "orders", "order_total")
