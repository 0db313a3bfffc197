"""Reports on what orders were billed and what is still to be paid."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderforge.operators.reports import embedded_order
from orderforge.schemas import DEFAULT_REF_WIDTH
from orderforge.sources.published import Tables


def order_reconciliation(t: Tables, ref_width: int = DEFAULT_REF_WIDTH) -> DataFrame:
    """Compare each order's total with the sums of its lines and of the invoices that name it.

    Returns one row per reference found in orders, lines or invoices, so amounts without an order show
    as well. An order whose rows disagree on the total, or lack it, has an unclear total. The three
    tables are stacked and summed in one grouping, without a join.
    """
    amounts = (
        t.orders.select("order_ref", F.lit("order").alias("kind"), F.col("total_amount").alias("amount"))
        .union(t.order_lines.select("order_ref", F.lit("line"), "line_amount"))
        .union(t.invoices.select(embedded_order(F.col("inv_reference"), ref_width), F.lit("invoice"), "inv_amount"))
    )

    def of(kind: str) -> Column:
        return F.when(F.col("kind") == kind, F.col("amount"))

    def total(kind: str) -> Column:
        return F.coalesce(F.sum(of(kind)), F.lit(0)).cast("bigint")

    sums = amounts.groupBy("order_ref").agg(
        F.count_if(F.col("kind") == "order").alias("order_rows"),
        F.count(of("order")).alias("known_totals"),
        F.min(of("order")).cast("bigint").alias("smallest"),
        F.max(of("order")).cast("bigint").alias("largest"),
        total("line").alias("line_total"),
        total("invoice").alias("invoice_total"),
    )
    agreed = (F.col("known_totals") == F.col("order_rows")) & (F.col("smallest") == F.col("largest"))
    gap = F.col("invoice_gap")
    return (
        sums.withColumn("order_total", F.when(agreed, F.col("smallest")))
        .withColumn("line_gap", F.col("line_total") - F.col("order_total"))
        .withColumn("invoice_gap", F.col("invoice_total") - F.col("order_total"))
        .select(
            "order_ref", "order_total", "line_total", "invoice_total", "line_gap", "invoice_gap",
            F.when(F.col("order_rows") == 0, "no order")
            .when(F.col("order_total").isNull(), "unclear total")
            .when(gap > 0, "overbilled")
            .when(gap < 0, "underbilled")
            .otherwise("matched")
            .alias("result"),
        )
    )


def pending_invoice_ageing(t: Tables, as_of: _dt.date, ref_width: int = DEFAULT_REF_WIDTH) -> DataFrame:
    """Pending invoice money per supplier name by the age of the invoice on ``as_of``.

    An invoice counts once under each supplier name of the order it names, or under NULL if there is
    none. Invoices are summed per order before they meet suppliers.
    """
    age = F.datediff(F.lit(as_of), F.col("inv_date"))
    ages = {
        "days_0_30": age.between(0, 30),
        "days_31_60": age.between(31, 60),
        "days_61_90": age.between(61, 90),
        "days_over_90": age > 90,
        "after_as_of": age < 0,
        "undated": F.col("inv_date").isNull(),
    }
    sums = ["pending_invoices", "pending_total", *ages]
    amount = F.coalesce(F.col("inv_amount").cast("bigint"), F.lit(0))
    pending = (
        t.invoices.where(F.upper("inv_status") == "PENDING")
        .groupBy(embedded_order(F.col("inv_reference"), ref_width).alias("order_ref"))
        .agg(
            F.count(F.lit(1)).alias("pending_invoices"),
            F.sum(amount).alias("pending_total"),
            *[F.sum(F.when(within, amount).otherwise(0)).alias(name) for name, within in ages.items()],
        )
    )
    names = (
        t.orders.select("order_ref", "supplier_id")
        .join(pending, "order_ref", "left_semi")
        .join(t.suppliers.where("supplier_name is not null").select("supplier_id", "supplier_name"), "supplier_id")
        .select("order_ref", "supplier_name")
        .distinct()
    )
    return pending.join(names, "order_ref", "left").groupBy("supplier_name").agg(*[F.sum(c).alias(c) for c in sums])
