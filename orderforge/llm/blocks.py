"""Comparing the members of groups of any size in blocks.

A group is cut into blocks of bounded size, and every pair of blocks becomes one
tile, so the members of a large group are compared by many tasks and none of them
holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tiled(df: DataFrame, group: list[str], member: str, blocks: Column) -> DataFrame:
    """Send each row to all tiles of its group that its block takes part in.

    ``blocks`` is the number of blocks of the row's group. Adds ``tile``, a key of
    the group and its pair of blocks, and ``block``; rows of a tile lie together.
    """
    own = F.pmod(F.xxhash64(member), F.greatest(blocks, F.lit(1))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.greatest(blocks, F.lit(1)).cast("int") - 1))
    return (
        df.withColumn("block", own)
        .withColumn("other", other)
        .withColumn("tile", F.xxhash64(*group, F.least("block", "other"), F.greatest("block", "other")))
        .drop("other")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cut batches that are sorted by an integer key into one table per key."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if waiting and waiting[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(waiting)
            waiting = []
        start = 0
        for cut in cuts.tolist():
            yield pa.Table.from_batches([*waiting, batch.slice(start, cut - start)])
            waiting, start = [], cut
        waiting.append(batch.slice(start))
    if waiting:
        yield pa.Table.from_batches(waiting)


def spanning_links(n: int, matches: Callable[[int, np.ndarray], np.ndarray]) -> tuple[list[int], list[int]]:
    """Links that connect 0..n-1 exactly as all matching pairs would.

    ``matches(i, others)`` tells which of the others match i. A member that is
    already reached is not compared again, so a group of copies costs few rounds.
    """
    left, right = [], []
    rest = np.arange(n)
    while len(rest) > 1:
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            i = reached.pop()
            hit = matches(i, rest)
            found = rest[hit].tolist()
            left += [i] * len(found)
            right += found
            reached += found
            rest = rest[~hit]
    return left, right
