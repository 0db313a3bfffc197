"""Finding the order that a line with a mistyped reference belongs to.

Two texts that are one typo apart become equal once a sign is taken out of each, or of one of them. So references
are indexed under all texts they give with a sign less, and candidates come from an equality join instead of
comparing every line with every order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderforge.operators.validate import orphan_lines
from orderforge.schemas import DEFAULT_REF_WIDTH


def _with_a_sign_less(df: DataFrame, text: str, prefix: str) -> DataFrame:
    """A row for a text itself (at 0) and for each sign (at 1..n) taken out of it."""
    at, less, sign = (f"{prefix}_{c}" for c in ("at", "less", "sign"))
    return df.withColumn(at, F.explode(F.sequence(F.lit(0), F.length(text)))).selectExpr(
        "*",
        f"if({at} = 0, {text}, concat(substring({text}, 1, {at} - 1), substring({text}, {at} + 1))) as {less}",
        f"if({at} = 0, null, substring({text}, {at}, 1)) as {sign}",
    )


def one_typo_apart(left: DataFrame, right: DataFrame, text: str, other: str, on: str) -> DataFrame:
    """Pairs of rows equal in ``on`` whose texts differ by one sign replaced, missing or added, or two neighbours swapped."""
    pairs = _with_a_sign_less(left, text, "l").withColumnRenamed("l_less", "less").join(
        _with_a_sign_less(right, other, "r").withColumnRenamed("r_less", "less"), [on, "less"]
    )
    one_longer = (F.col("l_at") == 0) != (F.col("r_at") == 0)
    replaced = F.col("l_at") == F.col("r_at")
    swapped = (F.abs(F.col("l_at") - F.col("r_at")) == 1) & (F.col("l_sign") == F.col("r_sign"))
    return pairs.where((F.col(text) != F.col(other)) & (one_longer | replaced | swapped)).select(on, text, other).distinct()


def match_mistyped_lines(staging: DataFrame, ref_width: int = DEFAULT_REF_WIDTH) -> DataFrame:
    """Each line without an order, and the one order of its supplier whose reference is a typo away.

    ``typed_key`` is the line's reference up to its last hyphen. ``matched_order`` is NULL unless there is exactly
    one candidate, so nothing is guessed. Lines without a reference are left out.
    """
    key = F.regexp_replace("order_ref", r"-[^-]*\z", "").alias("typed_key")
    lines = staging.select("order_ref", "order_line_amount", "batch_id", "invoice_reference", "supplier_name")
    headers = lines.where("order_line_amount is null and supplier_name is not null")
    orphans = orphan_lines(staging, ref_width, ["supplier_name"]).where("order_ref is not null")
    orphans = orphans.select("order_ref", "batch_id", "supplier_name", key)
    orders = headers.where(F.length("order_ref") == ref_width).select("supplier_name", F.col("order_ref").alias("order")).distinct()
    keys = orphans.where(F.length("typed_key").between(ref_width - 1, ref_width + 1)).select("supplier_name", "typed_key").distinct()
    found = one_typo_apart(keys, orders, "typed_key", "order", "supplier_name")
    found = found.groupBy("supplier_name", "typed_key").agg(F.count(F.lit(1)).alias("found"), F.min("order").alias("order"))
    return orphans.join(found, ["supplier_name", "typed_key"], "left").select(
        "order_ref",
        "batch_id",
        "typed_key",
        F.coalesce("found", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("found") == 1, F.col("order")).alias("matched_order"),
    )
