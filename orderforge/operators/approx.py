"""One-pass sketches: quantiles of order totals, distinct orders per supplier and per range of batches.

Both are mergeable sketches that Spark combines map-side, so a hot supplier
or a huge table costs one pass and a few kilobytes per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderforge.functions import cleaning as C
from orderforge.schemas import DEFAULT_REF_WIDTH

DEFAULT_QUANTILES = (0.5, 0.9, 0.99)


def approx_order_total_quantiles(
    orders: DataFrame, quantiles=DEFAULT_QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Quantiles of non-NULL order totals; each value's rank error is at most N / accuracy."""
    qs = list(quantiles)
    sketch = orders.where(F.col("total_amount").isNotNull()).agg(
        F.percentile_approx(F.col("total_amount").cast("bigint"), qs, accuracy).alias("v")
    )
    probs = F.array(*[F.lit(float(q)) for q in qs])
    return sketch.select(F.explode(F.arrays_zip(probs.alias("quantile"), F.col("v").alias("total_amount"))).alias("z")).select(
        F.col("z.quantile").alias("quantile"), F.col("z.total_amount").cast("bigint").alias("total_amount")
    )


def approx_distinct_orders_per_supplier(
    staging: DataFrame, ref_width: int = DEFAULT_REF_WIDTH, rsd: float = 0.01
) -> DataFrame:
    """Per exact supplier name: a HyperLogLog++ estimate of its distinct order keys."""
    rows = staging.where(F.col("supplier_name").isNotNull()).select(
        "supplier_name", C.order_key(F.col("order_ref"), ref_width).alias("order_key")
    )
    return rows.groupBy("supplier_name").agg(
        F.approx_count_distinct("order_key", rsd).cast("double").alias("estimated_orders")
    )


def order_sketches(staging: DataFrame, ref_width: int = DEFAULT_REF_WIDTH, log2_size: int = 14) -> DataFrame:
    """For each batch a sketch of its order keys, to be stored. Estimates err by about 1 % (twice that in 1 of 20)."""
    rows = staging.select("batch_id", C.order_key(F.col("order_ref"), ref_width).alias("order_key"))
    return rows.groupBy("batch_id").agg(F.hll_sketch_agg("order_key", log2_size).alias("sketch"))


def distinct_orders_in_ranges(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """Estimated distinct orders of ranges of batches (``first_batch`` to ``last_batch``), from stored sketches alone."""
    inside = F.col("batch_id").between(F.col("first_batch"), F.col("last_batch"))
    found = ranges.join(sketches, inside, "left").groupBy("first_batch", "last_batch")
    orders = F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0))
    return found.agg(orders.alias("estimated_orders"))
