"""Reports over the four normalised tables.

Every correlated per-row lookup of the original reports is rewritten as an
aggregate joined back once: invoice totals per base, follow-up action per
order and invoice labels per order are each computed for all orders in one
shuffle, then joined. Aggregations run partial-then-final, so a hot supplier
or order is combined map-side before any shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderforge.functions import cleaning as C
from orderforge.functions import formatting as Fm
from orderforge.operators.sequence import dense_sequence
from orderforge.schemas import DEFAULT_REF_WIDTH
from orderforge.sources.published import Tables

TO_VERIFY = "To verify"
TO_FOLLOW_UP = "To follow up"
OK = "OK"
ACTIONS = [TO_VERIFY, TO_FOLLOW_UP, OK]


def embedded_order(inv_reference, ref_width: int = DEFAULT_REF_WIDTH):
    """The order key embedded in an invoice reference: characters 5 to 4 + w."""
    return F.substring(inv_reference, 5, ref_width)


def invoice_totals(invoices: DataFrame) -> DataFrame:
    """Per invoice base: sum of all instalments whatever their status, rows and instalments."""
    return invoices.groupBy("inv_reference").agg(
        F.sum("inv_amount").cast("bigint").alias("invoice_total"),
        F.count(F.lit(1)).alias("invoice_rows"),
        F.countDistinct("inv_ref_pay").alias("instalments"),
    )


def order_action_status(t: Tables, ref_width: int = DEFAULT_REF_WIDTH) -> DataFrame:
    """Per distinct order: 'To verify' if a line lacks an invoice, else 'To follow up'
    if an invoice naming the order is PENDING (any case, untrimmed), else 'OK'.

    Lines relate by order_ref, invoices by the order key embedded in their
    reference; both existence tests are distinct key sets joined once.
    """
    orders = t.orders.select("order_ref").distinct()
    unverified = (
        t.order_lines.where(F.col("inv_reference").isNull())
        .select(F.col("order_ref"), F.lit(True).alias("has_open_line"))
        .distinct()
    )
    pending = (
        t.invoices.where(F.upper("inv_status") == "PENDING")
        .select(embedded_order(F.col("inv_reference"), ref_width).alias("order_ref"), F.lit(True).alias("has_pending"))
        .distinct()
    )
    joined = orders.join(unverified, "order_ref", "left").join(pending, "order_ref", "left")
    action = (
        F.when(F.col("has_open_line"), F.lit(TO_VERIFY))
        .when(F.col("has_pending"), F.lit(TO_FOLLOW_UP))
        .otherwise(F.lit(OK))
    )
    return joined.select("order_ref", action.alias("action"))


def order_invoice_labels(order_lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Distinct (order_ref, label) pairs reached through order lines."""
    inv = invoices.select("inv_seq", "inv_reference", "inv_ref_pay")
    return (
        order_lines.select("order_ref", "inv_seq", "inv_reference")
        .where(F.col("inv_seq").isNotNull() & F.col("inv_reference").isNotNull())
        .join(inv, ["inv_seq", "inv_reference"])
        .select("order_ref", Fm.invoice_label(F.col("inv_reference"), F.col("inv_ref_pay")).alias("label"))
        .distinct()
    )


def order_invoice_list(t: Tables) -> DataFrame:
    """Per distinct order: its distinct invoice labels, sorted (binary) and comma-joined."""
    labels = order_invoice_labels(t.order_lines, t.invoices)
    lists = labels.groupBy("order_ref").agg(
        F.array_join(F.array_sort(F.collect_list("label")), ",").alias("invoice_refs")
    )
    return t.orders.select("order_ref").distinct().join(lists, "order_ref", "left")


def order_action_counts(t: Tables, ref_width: int = DEFAULT_REF_WIDTH) -> DataFrame:
    """Number of distinct orders per follow-up action; all three actions always present."""
    counts = order_action_status(t, ref_width).groupBy("action").agg(F.count(F.lit(1)).alias("orders"))
    spark = t.orders.sparkSession
    actions = spark.createDataFrame([(a,) for a in ACTIONS], "action string")
    return actions.join(counts, "action", "left").select(
        "action", F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders")
    )


def supplier_action_summary(t: Tables, ref_width: int = DEFAULT_REF_WIDTH) -> DataFrame:
    """Per supplier id: distinct orders and how many need verifying, following up or are OK."""
    pairs = t.orders.select("supplier_id", "order_ref").distinct()
    actions = order_action_status(t, ref_width)
    joined = pairs.join(actions, "order_ref", "left")
    return joined.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("action") == TO_VERIFY).alias("to_verify"),
        F.count_if(F.col("action") == TO_FOLLOW_UP).alias("to_follow_up"),
        F.count_if(F.col("action") == OK).alias("ok"),
    )


def order_invoice_status_counts(t: Tables, ref_width: int = DEFAULT_REF_WIDTH) -> DataFrame:
    """Per distinct order: paid, pending and other invoice rows naming it."""
    status = F.upper("inv_status")
    counts = (
        t.invoices.select(embedded_order(F.col("inv_reference"), ref_width).alias("order_ref"), status.alias("s"))
        .groupBy("order_ref")
        .agg(
            F.count_if(F.col("s") == "PAID").alias("paid"),
            F.count_if(F.col("s") == "PENDING").alias("pending"),
            F.count_if(F.col("s").isNull() | ~F.col("s").isin("PAID", "PENDING")).alias("other"),
        )
    )
    joined = t.orders.select("order_ref").distinct().join(counts, "order_ref", "left")
    return joined.select("order_ref", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("paid", "pending", "other")])


def order_invoice_summary(
    t: Tables, ref_width: int = DEFAULT_REF_WIDTH
) -> DataFrame:
    """One row per order, supplier row and invoice base naming the order, newest first.

    row_pos follows order_date descending with NULL first, then order_ref,
    inv_reference and the other columns ascending. The global position is
    computed with a range-partitioned numbering, not a single-task window. That reads
    the rows twice, so texts that don't decide the order are formatted after it.
    """
    totals = invoice_totals(t.invoices).select(
        "inv_reference", "invoice_total", embedded_order(F.col("inv_reference"), ref_width).alias("order_ref")
    )
    sup = t.suppliers.select("supplier_id", "supplier_name")
    orders = t.orders.select("order_ref", "supplier_id", "order_date", "total_amount", "ord_status")
    actions = order_action_status(t, ref_width)
    rows = (
        orders.join(sup, "supplier_id")
        .join(totals, "order_ref")
        .join(actions, "order_ref", "left")
        .select(
            "order_ref",
            "order_date",
            Fm.title_case(F.col("supplier_name")).alias("supplier_name"),
            "total_amount",
            "ord_status",
            "inv_reference",
            "invoice_total",
            "action",
        )
    )
    order = [
        F.col("order_date").desc_nulls_first(),
        F.col("order_ref").asc_nulls_first(),
        F.col("inv_reference").asc_nulls_first(),
        F.col("supplier_name").asc_nulls_first(),
        F.col("total_amount").asc_nulls_first(),
        F.col("ord_status").asc_nulls_first(),
        F.col("invoice_total").asc_nulls_first(),
        F.col("action").asc_nulls_first(),
    ]
    numbered = dense_sequence(rows, [], order, "row_pos", out_type="bigint")
    return numbered.select(
        "row_pos",
        "order_ref",
        Fm.last_digits_number(F.col("order_ref"), ref_width - 2).alias("order_number"),
        Fm.month_period(F.col("order_date")).alias("order_period"),
        "supplier_name",
        F.col("total_amount").cast("bigint").alias("order_total"),
        Fm.money_text(F.col("total_amount")).alias("order_total_text"),
        "ord_status",
        "inv_reference",
        "invoice_total",
        Fm.money_text(F.col("invoice_total")).alias("invoice_total_text"),
        "action",
    )


def _orders_by_total(t: Tables, *shown: Column) -> tuple[DataFrame, list[Column]]:
    """Orders with their suppliers, and how to sort them by total; ties go by reference, supplier and the columns shown."""
    sup = t.suppliers.select("supplier_id", "supplier_name")
    joined = t.orders.join(sup, "supplier_id").select(
        "order_ref", "supplier_id", "order_date", "total_amount", "ord_status", "supplier_name"
    )
    order = [
        F.col("total_amount").desc_nulls_first(),
        F.col("order_ref").asc_nulls_first(),
        F.col("supplier_id").asc_nulls_first(),
        *[c.asc_nulls_first() for c in shown],
    ]
    return joined, order


def top_orders_by_total(t: Tables, k: int = 10) -> DataFrame:
    """The k largest orders by total, NULL totals first, by row position (not dense rank).

    Planned as a per-partition top-k and one merge of k rows per partition.
    """
    joined, order = _orders_by_total(t, F.upper("supplier_name"), F.col("ord_status"))
    top = joined.orderBy(*order).limit(k)
    pos = F.row_number().over(Window.orderBy(*order))
    return top.select(
        pos.cast("int").alias("position"),
        "order_ref",
        F.upper("supplier_name").alias("supplier_name"),
        F.col("total_amount").cast("bigint").alias("order_total"),
        "ord_status",
    )


def nth_highest_order(t: Tables, n: int = 3) -> DataFrame:
    """The order at row position n by total (NULL first), with long date and invoice labels.

    No row when n < 1 or n exceeds the number of orders. The sort keeps only
    the top n per partition; the label lookup is restricted to the one chosen
    order before aggregating.
    """
    joined, order = _orders_by_total(t, Fm.long_date(F.col("order_date")), F.upper("supplier_name"), F.col("ord_status"))
    if n < 1:
        return _nth_schema(t)
    chosen = joined.orderBy(*order).offset(n - 1).limit(1)
    one_ref = chosen.select("order_ref")
    lines = t.order_lines.join(F.broadcast(one_ref), "order_ref", "left_semi")
    labels = order_invoice_labels(lines, t.invoices).groupBy("order_ref").agg(
        F.array_join(F.array_sort(F.collect_list("label")), ",").alias("invoice_refs")
    )
    return chosen.join(labels, "order_ref", "left").select(
        F.lit(n).cast("int").alias("n"),
        "order_ref",
        Fm.long_date(F.col("order_date")).alias("order_date_text"),
        F.upper("supplier_name").alias("supplier_name"),
        F.col("total_amount").cast("bigint").alias("order_total"),
        Fm.money_text(F.col("total_amount")).alias("order_total_text"),
        "ord_status",
        "invoice_refs",
    )


def _nth_schema(t: Tables) -> DataFrame:
    spark = t.orders.sparkSession
    return spark.createDataFrame(
        [],
        "n int, order_ref string, order_date_text string, supplier_name string, order_total bigint, "
        "order_total_text string, ord_status string, invoice_refs string",
    )


def nth_highest_order_per_supplier(orders: DataFrame, n: int = 3) -> DataFrame:
    """Per supplier id, its order at row position n by total (NULL first, then order_ref).

    The ``rn == n`` filter over a ranking window lets Spark insert a partial
    per-partition group limit before the shuffle, so a hot supplier sends at
    most n rows per map task.
    """
    w = Window.partitionBy("supplier_id").orderBy(
        F.col("total_amount").desc_nulls_first(), F.col("order_ref").asc_nulls_first()
    )
    ranked = orders.select("supplier_id", "order_ref", "total_amount").withColumn("rn", F.row_number().over(w))
    return ranked.where(F.col("rn") == n).select(
        "supplier_id", "order_ref", F.col("total_amount").cast("bigint").alias("order_total")
    )


SUPPLIER_GROUP = ["supplier_name", "contact_name", "contact_number"]


def _totals_by_group(orders: DataFrame, suppliers: DataFrame, period: list[str]) -> DataFrame:
    """Orders and their total per supplier group and period.

    Orders are summed by supplier id first, so the join sees one row for each id and period.
    """
    by_id = orders.groupBy(*period, "supplier_id").agg(F.count("*").alias("n"), F.sum("total_amount").alias("amount"))
    return (
        by_id.join(suppliers.select("supplier_id", *SUPPLIER_GROUP), "supplier_id")
        .groupBy(*period, *SUPPLIER_GROUP)
        .agg(F.sum("n").alias("total_orders"), F.sum("amount").cast("bigint").alias("order_total"))
    )


def _supplier_totals(t: Tables, date_from: _dt.date, date_to: _dt.date) -> DataFrame:
    orders = t.orders.where(F.col("order_date").between(F.lit(date_from), F.lit(date_to))).select(
        "supplier_id", "total_amount"
    )
    return _totals_by_group(orders, t.suppliers, [])


def supplier_order_totals(
    t: Tables,
    date_from: _dt.date = _dt.date(2017, 1, 1),
    date_to: _dt.date = _dt.date(2017, 8, 31),
    repeat_fourth_digit: bool = True,
) -> DataFrame:
    """Per supplier name, contact and phone: orders and total in an inclusive date range.

    Undated orders and suppliers without an order in the range are left out.
    """
    agg = _supplier_totals(t, date_from, date_to)
    c1, c2 = C.contact_parts(F.col("contact_number"), repeat_fourth_digit)
    return agg.select(
        *SUPPLIER_GROUP,
        c1.alias("contact_1"),
        c2.alias("contact_2"),
        "total_orders",
        "order_total",
        Fm.money_text(F.col("order_total")).alias("order_total_text"),
    )


def supplier_order_totals_with_idle(
    t: Tables,
    date_from: _dt.date = _dt.date(2017, 1, 1),
    date_to: _dt.date = _dt.date(2017, 8, 31),
    repeat_fourth_digit: bool = True,
) -> DataFrame:
    """Like the supplier totals report, but every supplier group appears; idle ones with 0 and NULL."""
    groups = t.suppliers.select(*SUPPLIER_GROUP).distinct()
    agg = _supplier_totals(t, date_from, date_to)
    cond = [groups[c].eqNullSafe(agg[c]) for c in SUPPLIER_GROUP]
    joined = groups.join(agg, cond, "left").select(
        *[groups[c] for c in SUPPLIER_GROUP], agg["total_orders"], agg["order_total"]
    )
    c1, c2 = C.contact_parts(F.col("contact_number"), repeat_fourth_digit)
    return joined.select(
        *SUPPLIER_GROUP,
        c1.alias("contact_1"),
        c2.alias("contact_2"),
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        "order_total",
    )


def supplier_spend_by_quarter(t: Tables) -> DataFrame:
    """Per calendar quarter and supplier group: orders, their total and the change from the quarter before.

    A group without orders in the quarter before has no previous total, whatever it spent earlier.
    """
    orders = t.orders.where(F.col("order_date").isNotNull()).select(
        "supplier_id", F.trunc("order_date", "quarter").alias("quarter_start"), "total_amount"
    )
    by_quarter = Window.partitionBy(*SUPPLIER_GROUP).orderBy("quarter_start")
    follows = F.lag("quarter_start").over(by_quarter) == F.add_months("quarter_start", -3)
    previous = F.when(follows, F.lag("order_total").over(by_quarter))
    change = F.col("order_total") - F.col("previous_total")
    ratio = F.when(F.col("previous_total") != 0, F.col("change") / F.abs("previous_total"))
    totals = _totals_by_group(orders, t.suppliers, ["quarter_start"]).withColumn("previous_total", previous)
    return totals.withColumn("change", change).withColumn("change_ratio", ratio.cast("double"))


def supplier_monthly_order_totals(t: Tables) -> DataFrame:
    """Per calendar month and supplier group: dated orders and their total."""
    orders = t.orders.where(F.col("order_date").isNotNull()).select(
        "supplier_id", F.trunc("order_date", "month").alias("month"), "total_amount"
    )
    return _totals_by_group(orders, t.suppliers, ["month"])


def repeated_invoice_labels(invoices: DataFrame) -> DataFrame:
    """Invoice labels carried by two or more invoice rows, with their summed amount."""
    return (
        invoices.select(Fm.invoice_label(F.col("inv_reference"), F.col("inv_ref_pay")).alias("label"), "inv_amount")
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("inv_amount").cast("bigint").alias("amount_sum"))
        .where(F.col("rows") >= 2)
    )


def follow_up_worklist(t: Tables, ref_width: int = DEFAULT_REF_WIDTH) -> DataFrame:
    """Pending invoice rows that name an existing order, for the people who chase them."""
    refs = t.orders.select("order_ref").where(F.col("order_ref").isNotNull()).distinct()
    pending = t.invoices.where(F.upper("inv_status") == "PENDING").withColumn(
        "order_ref", embedded_order(F.col("inv_reference"), ref_width)
    )
    return pending.join(refs, "order_ref", "left_semi").select(
        "order_ref",
        Fm.invoice_label(F.col("inv_reference"), F.col("inv_ref_pay")).alias("label"),
        "inv_seq",
        "inv_date",
        "inv_amount",
        "inv_hold_reason",
    )


def uninvoiced_lines(t: Tables) -> DataFrame:
    """Order lines without an invoice whose order exists: the cause of 'To verify'."""
    refs = t.orders.select("order_ref").where(F.col("order_ref").isNotNull()).distinct()
    return (
        t.order_lines.where(F.col("inv_reference").isNull())
        .join(refs, "order_ref", "left_semi")
        .select("order_ref", "ord_line_seq", "order_ref_line_id", "line_status", "line_amount")
    )
