"""Compare the orders a new extract would load with the published orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPARED = ["supplier_name", "order_date", "total_amount", "ord_description", "ord_status"]


def _side(rows: DataFrame, prefix: str, extra_flag: str | None = None) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias(f"{prefix}_rows")] + [F.first(c, ignorenulls=False).alias(f"{prefix}_{c}") for c in COMPARED]
    if extra_flag:
        aggs.append(F.max(extra_flag).alias(f"{prefix}_{extra_flag}"))
    return rows.groupBy("order_ref").agg(*aggs)


def load_diff_orders(new_orders: DataFrame, published_orders: DataFrame, published_suppliers: DataFrame) -> DataFrame:
    """Per order_ref on either side: 'added', 'removed', 'changed', 'same' or 'ambiguous'.

    ``new_orders`` are built orders carrying ``supplier_name`` (the name they
    were joined on). A reference is ambiguous when either side has several
    rows for it or the published row matches no or several supplier rows.
    Values compare exactly, NULL equal to NULL; ids and load stamps are ignored.
    """
    sup = published_suppliers.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("sup_rows"), F.first("supplier_name").alias("supplier_name")
    )
    old = published_orders.join(sup, "supplier_id", "left").withColumn(
        "bad_supplier", F.coalesce(F.col("sup_rows"), F.lit(0)) != 1
    )
    old_side = _side(old, "old", "bad_supplier")
    new_side = _side(new_orders, "new")
    joined = new_side.join(old_side, new_side["order_ref"].eqNullSafe(old_side["order_ref"]), "full_outer").select(
        F.coalesce(new_side["order_ref"], old_side["order_ref"]).alias("order_ref"), new_side["*"], old_side["*"]
    ).drop(new_side["order_ref"]).drop(old_side["order_ref"])
    differs = F.lit(False)
    for c in COMPARED:
        differs = differs | ~F.col(f"new_{c}").eqNullSafe(F.col(f"old_{c}"))
    change = (
        F.when(
            (F.coalesce(F.col("new_rows"), F.lit(0)) > 1)
            | (F.coalesce(F.col("old_rows"), F.lit(0)) > 1)
            | F.coalesce(F.col("old_bad_supplier"), F.lit(False)),
            F.lit("ambiguous"),
        )
        .when(F.col("old_rows").isNull(), F.lit("added"))
        .when(F.col("new_rows").isNull(), F.lit("removed"))
        .when(differs, F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return joined.select("order_ref", change.alias("change"))
