"""Dense 1..k numbering within groups that never funnels a hot group through one task.

``row_number()`` over a window puts each window group in one task, and over an
unpartitioned window the whole table in one task. One order key, invoice base or the
whole supplier table may hold a large share of the rows, so rows are range-partitioned and sorted on
(group, ordering) instead: a large group is spread over neighbouring Spark partitions,
and each partition numbers its rows as they come. That is the only shuffle of the rows. Only the first group
of a partition can continue an earlier one, so a summary of at most two rows per partition gives it its
offset; that summary is broadcast.

The session needs a checkpoint folder. Rows tied on every ordering column get consecutive numbers
in an unspecified order, so callers order on enough columns to make such rows interchangeable. The
number of partitions is ``spark.sql.shuffle.partitions`` unless given; set it so that a partition of
the input fits in a task's memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

_PID = "__seq_pid"
_LOCAL = "__seq_local"
_GROUP = "__seq_group"
#: Bits of a monotonically increasing id that count the rows of a partition.
_ROW_BITS = 33
#: The largest group that one task numbers on its own.
ROWS_IN_A_TASK = 1_000_000
#: Groups are counted together in so many parts; only if one of these is too large are they counted one by one.
_PARTS = 1 << 16


def fits_a_task(df: DataFrame, group: str) -> bool:
    """Whether each group of a column is so small that one task can sort it; a plain window then numbers the rows faster."""
    keys = df.where(F.col(group).isNotNull()).select(group)

    def largest(by: Column) -> int:
        return keys.groupBy(by.alias("part")).count().agg(F.max("count")).first()[0] or 0

    return largest(F.pmod(F.hash(group), F.lit(_PARTS))) <= ROWS_IN_A_TASK or largest(F.col(group)) <= ROWS_IN_A_TASK


def _opens_group(groups: pa.StructArray) -> np.ndarray:
    """Whether each row but the first belongs to another group than the row before it; NULL equals NULL."""
    opens = np.zeros(len(groups) - 1, bool)
    for key in groups.flatten():
        here, before = key[1:], key[:-1]
        same = pc.fill_null(pc.equal(here, before), False)
        same = pc.or_(same, pc.and_(pc.is_null(here), pc.is_null(before)))
        opens |= ~same.to_numpy(zero_copy_only=False)
    return opens


def _number_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the rows of each group of a sorted partition from 1, whatever batches it comes in."""
    group, count = None, 0
    for batch in batches:
        if not len(batch):
            continue
        groups = batch.column(_GROUP)
        rows = np.arange(len(batch))
        first = np.zeros(len(batch), np.int64)
        first[1:] = np.where(_opens_group(groups), rows[1:], 0)
        first = np.maximum.accumulate(first)
        numbers = rows - first + 1
        if groups[0].as_py() == group:
            numbers[first == 0] += count
        group, count = groups[-1].as_py(), int(numbers[-1])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers, pa.int64())], [*batch.schema.names, _LOCAL])


def _range_numbered(df: DataFrame, order_cols: list[Column], out_col: str, num_partitions: int, grouped: bool) -> DataFrame:
    """Number rows within ``_GROUP`` via range partitioning plus boundary offsets."""
    sort_keys = [F.col(_GROUP).asc_nulls_first()] + order_cols
    ranged = df.repartitionByRange(num_partitions, *sort_keys).sortWithinPartitions(*sort_keys).withColumn(_PID, F.spark_partition_id())
    if grouped:
        ranged = ranged.mapInArrow(_number_sorted, StructType([*ranged.schema.fields, StructField(_LOCAL, LongType())]))
    else:
        row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
        ranged = ranged.withColumn(_LOCAL, row + 1)
    # Range bounds are sampled each time the exchange runs, so the partition
    # each row lands in is fixed once by a reliable checkpoint; the numbering
    # and the boundary summary below then agree, also after a lost executor.
    numbered = ranged.checkpoint(eager=True)

    ends = numbered.groupBy(_PID).agg(F.min(_GROUP).alias("first"), F.max(F.struct(_GROUP, _LOCAL)).alias("last"))
    one_group = F.col("first").eqNullSafe(F.col(f"last.{_GROUP}"))
    rows_of_last = F.struct(F.col(f"last.{_GROUP}").alias("group"), F.col(f"last.{_LOCAL}").alias("rows"))
    rows_of_first = F.struct(F.col("first").alias("group"), F.lit(0).cast("bigint").alias("rows"))
    boundary = ends.select(F.col(_PID).alias("o_pid"), F.inline(F.when(one_group, F.array(rows_of_last)).otherwise(F.array(rows_of_first, rows_of_last))))
    before = Window.partitionBy("group").orderBy("o_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = boundary.select("o_pid", F.col("group").alias("o_group"), F.sum("rows").over(before).alias("offset")).where("offset > 0")
    cond = (F.col(_PID) == F.col("o_pid")) & F.col(_GROUP).eqNullSafe(F.col("o_group"))
    joined = numbered.join(F.broadcast(offsets), cond, "left")
    return joined.withColumn(out_col, F.col(_LOCAL) + F.coalesce(F.col("offset"), F.lit(0))).drop(
        _PID, _LOCAL, "o_pid", "o_group", "offset"
    )


def dense_sequence(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    out_col: str,
    out_type: str = "int",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col`` numbering rows 1..k within each group in ``order_cols`` order.

    ``group_cols`` may be empty for one global numbering over the whole frame.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    # A struct is never NULL itself, so groups with NULL keys take part in minimums and maximums.
    group = F.struct(*[F.col(c) for c in group_cols]) if group_cols else F.struct(F.lit(0))
    out = _range_numbered(df.withColumn(_GROUP, group), order_cols, out_col, n, bool(group_cols))
    return out.withColumn(out_col, F.col(out_col).cast(out_type)).drop(_GROUP)
