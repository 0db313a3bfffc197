"""How many orders need which follow-up action after every extract batch, published while batches land.

What decides an order's action never goes away once it has landed: its header, a line without an invoice, a
pending invoice. So the first batch of each is all that has to be known of an order, and tells its action at any
time. These facts are kept by order. A step looks up the orders it touches, and publishes how the counts change
with each of its batches.

An invoice may name another order than that of its line. It counts for the order it names, once the header of its
line's order has landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderforge.functions import cleaning as C
from orderforge.operators.reports import ACTIONS, OK, TO_FOLLOW_UP, TO_VERIFY, embedded_order
from orderforge.plans import storage
from orderforge.plans.keyed_rows import KeyedRows
from orderforge.schemas import DEFAULT_REF_WIDTH
from orderforge.streaming.staging_stream import epoch_path, run_stream

#: Facts of an order: its header, a line without invoice, a pending invoice that names it, and one of its lines
#: with a pending invoice that names the order ``other``.
BUILT, OPEN, PENDING, NAMES = "built", "open", "pending", "names"
NEVER = (1 << 63) - 1
#: The columns of an extract row that tell its facts; a step reads and holds no others.
FACT_COLUMNS = ["order_ref", "supplier_name", "order_line_amount", "invoice_reference", "invoice_status", "batch_id"]
HISTORY = "batch_id long, action string, orders long"


def _facts(rows: DataFrame, ref_width: int) -> DataFrame:
    """The first batch of each fact in extract rows."""
    named = embedded_order(C.invoice_base(F.col("invoice_reference"), ref_width), ref_width)
    header = F.col("order_line_amount").isNull()
    kind = (
        F.when(header & F.col("supplier_name").isNotNull(), BUILT)
        .when(header, None)
        .when(F.col("invoice_reference").isNull(), OPEN)
        .when(F.upper("invoice_status") == "PENDING", NAMES)
    )
    order = F.when(header, F.col("order_ref")).otherwise(C.order_key(F.col("order_ref"), ref_width))
    facts = rows.select(order.alias("order"), kind.alias("kind"), F.when(kind == NAMES, named).alias("other"), "batch_id")
    return _first(facts.where("order is not null and kind is not null"))


def _first(facts: DataFrame) -> DataFrame:
    return facts.groupBy("order", "kind", "other").agg(F.min("batch_id").alias("batch_id"))


def _named_orders(facts: DataFrame) -> DataFrame:
    """Pending invoices as facts of the orders they name, from the batch on in which their line has its order."""
    built = facts.where(F.col("kind") == BUILT).select("order", F.col("batch_id").alias("built"))
    return facts.where(F.col("kind") == NAMES).join(built, "order").select(
        F.col("other").alias("order"),
        F.lit(PENDING).alias("kind"),
        F.lit(None).cast("string").alias("other"),
        F.greatest("batch_id", "built").alias("batch_id"),
    ).where("order is not null")


def _changes(facts: DataFrame, sign: int) -> DataFrame:
    """How the counts of actions change with the batches, given all facts of some orders."""

    def since(kind: str):
        return F.coalesce(F.min(F.when(F.col("kind") == kind, F.col("batch_id"))), F.lit(NEVER))

    orders = facts.groupBy("order").agg(since(BUILT).alias("built"), since(OPEN).alias("o"), since(PENDING).alias("p"))
    orders = orders.select("built", F.greatest("built", "o").alias("open"), F.greatest("built", "p").alias("pending"))
    stays = [
        (OK, F.col("built"), F.least("open", "pending")),
        (TO_FOLLOW_UP, F.col("pending"), F.col("open")),
        (TO_VERIFY, F.col("open"), F.lit(NEVER)),
    ]
    points = [
        F.when(begin < end, F.struct(at.alias("batch_id"), F.lit(action).alias("action"), F.lit(change * sign).alias("change")))
        for action, begin, end in stays
        for at, change in [(begin, 1), (end, -1)]
    ]
    changes = orders.select(F.explode(F.array_compact(F.array(*points))).alias("c")).select("c.*")
    return changes.where(F.col("batch_id") < NEVER).groupBy("batch_id", "action").agg(F.sum("change").alias("change"))


def action_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts published so far, also while the stream runs: batch_id, action, orders."""
    published = spark.read.schema(f"{HISTORY}, epoch int").parquet(f"{out_dir}/history")
    # A batch that landed in several steps is final in the last of them.
    last = F.max_by(F.col("orders"), F.col("epoch")).alias("orders")
    return published.groupBy("batch_id", "action").agg(last)


def apply_step(batch: DataFrame, epoch_id: int, out_dir: str, ref_width: int = DEFAULT_REF_WIDTH) -> None:
    """Publish the counts after each extract batch of one step; doing a step again changes nothing."""
    spark = batch.sparkSession
    store = KeyedRows(f"{out_dir}/facts", "order")

    def known(orders: DataFrame) -> DataFrame:
        found = store.lookup(orders, epoch_id - 1) if epoch_id else None
        return new.limit(0) if found is None else found.select(*new.columns)

    batch = batch.select(*FACT_COLUMNS).persist()
    batches = batch.select("batch_id").distinct()
    new = _facts(batch, ref_width).checkpoint()
    old = known(new.select("order")).checkpoint()
    own = _first(new.union(old))
    named = _first(_named_orders(own)).join(_first(_named_orders(old)), ["order", "kind", "batch_id"], "left_anti")
    named = named.select(*new.columns).checkpoint()
    others = known(named.select("order").join(new, "order", "left_anti"))
    before = old.union(others).checkpoint()
    store.write(new.union(named), epoch_id)

    changes = _changes(before.union(new).union(named), 1).union(_changes(before, -1))
    last = _last_counts(spark, out_dir, epoch_id)
    rows = batches.crossJoin(spark.createDataFrame(last, "action string, orders long")).select("batch_id", "action", "orders", F.lit(0).alias("change"))
    rows = rows.union(changes.select("batch_id", "action", F.lit(None), "change"))
    upto = Window.partitionBy("action").orderBy("batch_id")  # a row for each batch of the step
    counted = rows.withColumn("orders", F.col("orders") + F.sum("change").over(upto)).where("orders is not null")
    counted.select("batch_id", "action", "orders").coalesce(1).write.mode("overwrite").parquet(
        epoch_path(f"{out_dir}/history", epoch_id)
    )
    batch.unpersist()


def _last_counts(spark: SparkSession, out_dir: str, epoch_id: int) -> list[tuple[str, int]]:
    """The counts after the last batch that an earlier step has published."""
    previous = epoch_path(f"{out_dir}/history", epoch_id - 1)
    if not storage.exists(spark, previous):
        return [(action, 0) for action in ACTIONS]
    counts = spark.read.schema(HISTORY).parquet(previous)
    return [tuple(r) for r in counts.groupBy("action").agg(F.max_by("orders", "batch_id")).collect()]


def stream_action_history(
    spark: SparkSession, landing_dir: str, out_dir: str, ref_width: int = DEFAULT_REF_WIDTH, files_per_trigger: int = 1
) -> DataFrame:
    """Take in all landed batches, which land in ascending order, and return the history below ``out_dir``."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        apply_step(batch, epoch_id, out_dir, ref_width)

    run_stream(spark, landing_dir, f"{out_dir}/_checkpoint", handle, files_per_trigger)
    return action_history(spark, out_dir)
