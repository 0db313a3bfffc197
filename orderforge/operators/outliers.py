"""Line amounts far from what their supplier usually charges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderforge.functions import cleaning as C

#: Values that share one part of the histogram, about the square root of the range of amounts.
PART = 1 << 17


def lower_median(counts: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """The smallest value of each group that at least half of its rows do not exceed.

    ``counts`` holds a row ``n`` for each group and value. A histogram of wide parts tells in which part the median lies,
    then only the values of that part are sorted. Both are of bounded size, so a busy group is never gathered.
    """
    parts = counts.withColumn("part", F.floor(F.col(value) / PART))
    by_part = Window.partitionBy(group).orderBy("part")
    wide = parts.groupBy(group, "part").agg(F.sum("n").alias("rows"))
    wide = wide.withColumn("upto", F.sum("rows").over(by_part)).withColumn("all", F.sum("rows").over(Window.partitionBy(group)))
    wide = wide.where("2 * upto >= all and 2 * (upto - rows) < all").select(group, "part", "all", (F.col("upto") - F.col("rows")).alias("before"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy(group).orderBy(value))
    fine = parts.join(wide, [group, "part"]).withColumn("upto", upto)
    return fine.where("2 * upto >= all").groupBy(group).agg(F.min(value).alias(name))


def unusual_line_amounts(staging: DataFrame, k: int = 50) -> DataFrame:
    """Lines whose amount is more than ``k`` times their supplier's usual distance away from its median amount.

    ``spread`` is the median distance from the median. Repeated rows each count. Lines without a supplier or a readable
    amount are left out.
    """
    amount = C.clean_amount(F.col("order_line_amount")).cast("bigint").alias("line_amount")
    lines = staging.select("order_ref", "batch_id", "supplier_name", amount).where("supplier_name is not null and line_amount is not null")
    counts = lines.groupBy("supplier_name", "line_amount").agg(F.count(F.lit(1)).alias("n"))
    medians = lower_median(counts, "supplier_name", "line_amount", "median_amount")
    distance = F.abs(F.col("line_amount") - F.col("median_amount")).alias("distance")
    distances = counts.join(medians, "supplier_name").groupBy("supplier_name", distance).agg(F.sum("n").alias("n"))
    usual = medians.join(lower_median(distances, "supplier_name", "distance", "spread"), "supplier_name")
    far = F.abs(F.col("line_amount") - F.col("median_amount")) > k * F.col("spread")
    return lines.join(usual, "supplier_name").where(far).select(
        "order_ref", "batch_id", "supplier_name", "line_amount", "median_amount", "spread"
    )
