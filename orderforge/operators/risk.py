"""Follow-up risk: which orders are likely to end with a pending invoice.

Per order, features are built from its lines and the invoices naming it
(counts and amounts only; invoice status and hold reason are left out, as
they are the outcome). The label is whether any invoice naming the order is
PENDING. Orders dated before a cut-off date train a logistic regression
(Spark ML, distributed); later orders are held out and scored, so the model
is judged on orders it has not seen, as it would be on new orders. Orders without a
date are scored too, but neither train nor judge the model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderforge.operators.reports import embedded_order
from orderforge.schemas import DEFAULT_REF_WIDTH
from orderforge.sources.published import Tables

CLOSED_STATES = ["CLOSED", "CANCELLED"]

FEATURES = [
    "log_total",
    "lines",
    "uninvoiced_lines",
    "log_line_amount",
    "invoice_rows",
    "instalments",
    "invoiced_share",
    "month",
]


def order_features(t: Tables, ref_width: int = DEFAULT_REF_WIDTH) -> DataFrame:
    """One row per order row: features and the pending label."""
    lines = t.order_lines.groupBy("order_ref").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("inv_reference").isNull()).alias("uninvoiced_lines"),
        F.sum("line_amount").cast("double").alias("line_amount"),
    )
    inv = (
        t.invoices.withColumn("order_ref", embedded_order(F.col("inv_reference"), ref_width))
        .groupBy("order_ref")
        .agg(
            F.count(F.lit(1)).alias("invoice_rows"),
            F.countDistinct("inv_ref_pay").alias("instalments"),
            F.sum("inv_amount").cast("double").alias("invoice_amount"),
            F.max((F.upper("inv_status") == "PENDING").cast("int")).alias("pending"),
        )
    )
    orders = t.orders.select("order_ref", "order_date", "ord_status", "total_amount")
    j = orders.join(lines, "order_ref", "left").join(inv, "order_ref", "left")
    total = F.coalesce(F.col("total_amount").cast("double"), F.lit(0.0))
    return j.select(
        "order_ref",
        "order_date",
        "ord_status",
        F.log1p(F.greatest(total, F.lit(0.0))).alias("log_total"),
        F.coalesce("lines", F.lit(0)).cast("double").alias("lines"),
        F.coalesce("uninvoiced_lines", F.lit(0)).cast("double").alias("uninvoiced_lines"),
        F.log1p(F.greatest(F.coalesce("line_amount", F.lit(0.0)), F.lit(0.0))).alias("log_line_amount"),
        F.coalesce("invoice_rows", F.lit(0)).cast("double").alias("invoice_rows"),
        F.coalesce("instalments", F.lit(0)).cast("double").alias("instalments"),
        F.when(total > 0, F.coalesce("invoice_amount", F.lit(0.0)) / total).otherwise(0.0).alias("invoiced_share"),
        F.coalesce(F.month("order_date").cast("double"), F.lit(6.5)).alias("month"),
        F.coalesce("pending", F.lit(0)).cast("double").alias("label"),
    )


def _is_open() -> Column:
    return ~F.coalesce(F.upper(F.trim("ord_status")).isin(CLOSED_STATES), F.lit(False))


def _unscored(feats: DataFrame) -> DataFrame:
    """Orders without a score, where none has a date to learn from."""
    return feats.select(
        "order_ref", "ord_status", _is_open().alias("is_open"), F.lit(False).alias("in_training"), (F.col("label") > 0).alias("pending"),
        F.lit(None).cast("double").alias("score"), F.lit(None).cast("boolean").alias("follow_up"), F.lit(None).cast("double").alias("held_out_auc"),
    )


def follow_up_risk_model(t: Tables, ref_width: int = DEFAULT_REF_WIDTH, train_share: float = 0.8) -> DataFrame:
    """Score every order with the probability of a pending invoice.

    Returns order_ref, ord_status, is_open (neither closed nor cancelled), in_training, pending (observed), score,
    follow_up (score at least 0.5) and held_out_auc, the area under the ROC
    curve on the orders after the cut-off date.
    """
    feats = order_features(t, ref_width).withColumn("day", F.datediff("order_date", F.lit("1970-01-01"))).checkpoint()
    cutoffs = feats.approxQuantile("day", [train_share], 0.001)
    if not cutoffs:
        return _unscored(feats)
    cutoff = cutoffs[0]
    train = feats.where(F.col("day") <= cutoff)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    ).fit(train)
    scored = model.transform(feats).withColumn("score", vector_to_array("probability")[1])
    held_out = scored.where(F.col("day") > cutoff)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(held_out)
    return scored.select(
        "order_ref",
        "ord_status",
        _is_open().alias("is_open"),
        F.coalesce(F.col("day") <= cutoff, F.lit(False)).alias("in_training"),
        (F.col("label") > 0).alias("pending"),
        "score",
        (F.col("score") >= 0.5).alias("follow_up"),
        F.lit(float(auc)).alias("held_out_auc"),
    )
