"""Reports kept current while extract batches land.

Each epoch folds its rows into the incremental state of ``streaming.state``
(new orders, supplier tuples, lines released once their header has landed);
the report is then computed from that state with the same code as the batch
report. Late headers, repeated lines and renumbered suppliers are handled
exactly as a full migration handles them.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderforge.operators import reports
from orderforge.schemas import DEFAULT_REF_WIDTH
from orderforge.sources.published import Tables
from orderforge.streaming.staging_stream import run_stream
from orderforge.streaming.state import apply_epoch, state_tables


def keep_report_current(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    report: Callable[[Tables], DataFrame],
    ref_width: int = DEFAULT_REF_WIDTH,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Fold every landed file into the state under ``out_dir``; return the report over it."""
    state_dir = f"{out_dir}/state"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        apply_epoch(batch, epoch_id, state_dir, ref_width)

    run_stream(spark, landing_dir, f"{out_dir}/_checkpoint", handle, files_per_trigger)
    return report(state_tables(spark, state_dir, ref_width))


def stream_invoice_totals(spark, landing_dir, out_dir, ref_width=DEFAULT_REF_WIDTH, files_per_trigger=1):
    """Total per invoice base over the invoices built from all landed rows."""
    return keep_report_current(
        spark, landing_dir, out_dir, lambda t: reports.invoice_totals(t.invoices), ref_width, files_per_trigger
    )


def stream_order_action_status(spark, landing_dir, out_dir, ref_width=DEFAULT_REF_WIDTH, files_per_trigger=1):
    """Follow-up action per built order over all landed rows."""
    return keep_report_current(
        spark, landing_dir, out_dir, lambda t: reports.order_action_status(t, ref_width), ref_width, files_per_trigger
    )


def stream_supplier_order_totals(
    spark, landing_dir, out_dir, ref_width=DEFAULT_REF_WIDTH, files_per_trigger=1,
    date_from=_dt.date(2017, 1, 1), date_to=_dt.date(2017, 8, 31),
):
    """Supplier totals for a period over the tables built from all landed rows."""
    return keep_report_current(
        spark, landing_dir, out_dir, lambda t: reports.supplier_order_totals(t, date_from, date_to),
        ref_width, files_per_trigger,
    )
