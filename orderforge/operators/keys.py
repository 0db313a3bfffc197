"""Discovering which columns identify the rows of a table.

Column sets are tried from small to large, and none that holds a key already found. Two equal rows in a sample
refute a set, which settles nearly all of them. The few that are left are counted on the whole table.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderforge.sources.published import PUBLISHED_FILES, Tables

LOAD_COLUMNS = {"created_date", "created_by", "inv_created_date", "inv_created_by"}

ColumnSet = tuple[str, ...]


def _unique_sets(rows: DataFrame, sets: list[ColumnSet]) -> list[ColumnSet]:
    """The column sets in which no two rows agree; NULL equals NULL."""
    if not sets:
        return []
    values = [F.struct(F.lit(i).alias("set"), F.array(*[F.col(c).cast("string") for c in columns]).alias("value")) for i, columns in enumerate(sets)]
    counted = rows.select(F.explode(F.array(*values)).alias("v")).groupBy("v").count()
    repeated = {r["set"] for r in counted.where("count > 1").select("v.set").distinct().collect()}
    return [columns for i, columns in enumerate(sets) if i not in repeated]


def minimal_keys(table: DataFrame, largest: int = 3, sample_rows: int = 20_000) -> list[tuple[ColumnSet, int]]:
    """All minimal keys of up to ``largest`` columns, each with the number of rows that have a NULL in it.

    Rows that are equal in all columns count as one. Keys that hold only by chance are keys as well.
    """
    rows = table.distinct().checkpoint()
    sample = rows.sample(min(1.0, sample_rows / max(1, rows.count())), 1).checkpoint()
    keys: list[ColumnSet] = []
    for size in range(1, largest + 1):
        sets = [s for s in combinations(table.columns, size) if not any(set(k) <= set(s) for k in keys)]
        keys += _unique_sets(rows, _unique_sets(sample, sets))
    if not keys:
        return []
    nulls = [F.count_if(reduce(or_, [F.col(c).isNull() for c in key])).alias(",".join(key)) for key in keys]
    return list(zip(keys, rows.agg(*nulls).first(), strict=True))


def discover_keys(tables: Tables, largest: int = 3) -> DataFrame:
    """Minimal keys of the four published tables, their load columns aside."""
    found = []
    for name, table in tables.as_dict().items():
        columns = [c for c in table.columns if c not in LOAD_COLUMNS]
        for key, null_rows in minimal_keys(table.select(*columns), largest):
            found.append((PUBLISHED_FILES[name], ",".join(key), null_rows))
    return tables.orders.sparkSession.createDataFrame(found, "table_name string, key_columns string, null_rows bigint")
