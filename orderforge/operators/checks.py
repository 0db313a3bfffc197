"""Integrity checks over the normalised tables.

Parquet enforces no key or width, so the declared rules of the normalised
schema run as jobs that count violations. Each check is one aggregation per
table; keys are compared exactly.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderforge.schemas import DEFAULT_LIMITS, TABLE_SCHEMAS
from orderforge.sources.published import Tables

# Columns declared NOT NULL, plus order_ref_line_id as part of the line key.
NOT_NULL_COLUMNS = {
    "suppliers": ["supplier_id", "supplier_name", "contact_name", "address", "contact_number"],
    "orders": ["order_ref", "supplier_id"],
    "order_lines": ["ord_line_seq", "order_ref", "order_ref_line_id"],
    "invoices": ["inv_seq", "inv_reference"],
}

PRIMARY_KEYS = {
    "suppliers": ["supplier_id"],
    "orders": ["order_ref"],
    "order_lines": ["ord_line_seq", "order_ref", "order_ref_line_id"],
    "invoices": ["inv_seq", "inv_reference"],
}

# (child table, child columns, parent table, parent columns)
FOREIGN_KEYS = [
    ("orders", ["supplier_id"], "suppliers", ["supplier_id"]),
    ("order_lines", ["order_ref"], "orders", ["order_ref"]),
    ("order_lines", ["inv_seq", "inv_reference"], "invoices", ["inv_seq", "inv_reference"]),
]


def _names(table_prefix: str, table: str) -> str:
    return f"{table_prefix}{table}"


def check_not_null(t: Tables, columns: dict[str, list[str]] = NOT_NULL_COLUMNS, table_prefix: str = "po_") -> DataFrame:
    """NULL count per declared not-null column; every column is listed, zero included."""
    frames = t.as_dict()
    parts = []
    for table, cols in columns.items():
        counts = frames[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(
            counts.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, violations)").select(
                F.lit(_names(table_prefix, table)).alias("table_name"), "column_name",
                F.col("violations").cast("bigint").alias("violations"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def check_primary_key(t: Tables, keys: dict[str, list[str]] = PRIMARY_KEYS, table_prefix: str = "po_") -> DataFrame:
    """Per table: distinct key values on more than one row, and rows beyond one per key.

    Rows with a NULL key part are left to the not-null check.
    """
    frames = t.as_dict()
    parts = []
    for table, cols in keys.items():
        counted = (
            frames[table].select(*cols).dropna(subset=cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        )
        summary = counted.agg(
            F.count_if(F.col("n") > 1).alias("duplicate_keys"),
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("excess_rows"),
        )
        parts.append(
            summary.select(
                F.lit(_names(table_prefix, table)).alias("table_name"),
                F.lit(",".join(cols)).alias("key_columns"),
                F.col("duplicate_keys").cast("bigint").alias("duplicate_keys"),
                F.col("excess_rows").cast("bigint").alias("excess_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def check_foreign_key(t: Tables, rules=FOREIGN_KEYS, table_prefix: str = "po_") -> DataFrame:
    """Per rule: child rows whose complete key matches no parent; NULL key parts are exempt."""
    frames = t.as_dict()
    parts = []
    for child, ccols, parent, pcols in rules:
        keys = frames[parent].select(*[F.col(p).alias(c) for p, c in zip(pcols, ccols)]).dropna().distinct()
        orphans = frames[child].select(*ccols).dropna(subset=ccols).join(keys, ccols, "left_anti")
        parts.append(
            orphans.agg(F.count(F.lit(1)).alias("violations")).select(
                F.lit(_names(table_prefix, child)).alias("child_table"),
                F.lit(",".join(ccols)).alias("child_columns"),
                F.lit(_names(table_prefix, parent)).alias("parent_table"),
                F.col("violations").cast("bigint").alias("violations"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _too_large(table: str, column: str, width: int) -> Column:
    """Whether a value is longer than its byte limit or has too many digits."""
    kind = TABLE_SCHEMAS[table][column].dataType.typeName()
    if kind == "string":
        return F.octet_length(F.col(column)) > width
    largest = 10**width - 1
    return ~F.col(column).between(*[F.lit(Decimal(x) if kind == "decimal" else x) for x in (-largest, largest)])


def check_limits(t: Tables, limits: dict[str, list[tuple[str, int]]] = DEFAULT_LIMITS, table_prefix: str = "po_") -> DataFrame:
    """Per limited column: text longer than its byte limit, numbers with too many digits."""
    frames = t.as_dict()
    parts = []
    for table, cols in limits.items():
        counts = frames[table].agg(*[F.count_if(_too_large(table, c, width)).alias(c) for c, width in cols])
        stack = ", ".join(f"'{c}', {w}, `{c}`" for c, w in cols)
        parts.append(
            counts.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, max_width, violations)").select(
                F.lit(_names(table_prefix, table)).alias("table_name"),
                "column_name",
                F.col("max_width").cast("int").alias("max_width"),
                F.col("violations").cast("bigint").alias("violations"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _column_rules(frame: DataFrame, table: str, limits: list[tuple[str, int]]) -> DataFrame:
    """NULLs and oversized values of a table by rule, counted in one scan."""
    counts = {f"not_null:{c}": F.count_if(F.col(c).isNull()) for c in NOT_NULL_COLUMNS[table]}
    counts |= {f"limit:{c}": F.count_if(_too_large(table, c, width)) for c, width in limits}
    rules = ", ".join(f"'{rule}', `{rule}`" for rule in counts)
    counted = frame.agg(*[count.alias(rule) for rule, count in counts.items()])
    return counted.selectExpr(f"stack({len(counts)}, {rules}) as (rule, violations)")


def _key_rules(frames: dict[str, DataFrame], parent: str, table_prefix: str) -> DataFrame:
    """Repeated primary keys of a table and rows of other tables that miss their key in it, from one grouping by key."""
    key = PRIMARY_KEYS[parent]
    children = [(child, cols, pcols) for child, cols, table, pcols in FOREIGN_KEYS if table == parent]
    keys = frames[parent].select(*key, F.lit(-1).alias("child"))
    for i, (child, cols, pcols) in enumerate(children):
        keys = keys.unionByName(frames[child].select(*[F.col(c).alias(p) for c, p in zip(cols, pcols)], F.lit(i).alias("child")))
    held = [F.count_if(F.col("child") == i).alias(f"rows_{i}") for i in range(len(children))]
    counted = keys.dropna(subset=key).groupBy(*key).agg(F.count_if(F.col("child") == -1).alias("n"), *held)
    rules = [(parent, "primary_key", F.greatest(F.col("n") - 1, F.lit(0)))]
    for i, (child, cols, _) in enumerate(children):
        rules.append((child, f"foreign_key:{'+'.join(cols)}", F.when(F.col("n") == 0, F.col(f"rows_{i}"))))
    sums = counted.agg(*[F.coalesce(F.sum(broken), F.lit(0)).alias(f"v{i}") for i, (_, _, broken) in enumerate(rules)])
    stack = ", ".join(f"'{_names(table_prefix, table)}', '{rule}', v{i}" for i, (table, rule, _) in enumerate(rules))
    return sums.selectExpr(f"stack({len(rules)}, {stack}) as (table_name, rule, violations)")


def integrity_report(
    t: Tables, limits: dict[str, list[tuple[str, int]]] = DEFAULT_LIMITS, table_prefix: str = "po_"
) -> DataFrame:
    """All declared rules as (table_name, rule, violations, passed), zero counts included.

    The counts are those of the single checks. Here a table is read once for all rules on its columns, and
    once more by each key that it holds.
    """
    frames = t.as_dict()
    parts = [
        _column_rules(frame, table, limits.get(table, [])).select(F.lit(_names(table_prefix, table)).alias("table_name"), "rule", "violations")
        for table, frame in frames.items()
    ]
    parts += [_key_rules(frames, table, table_prefix) for table in PRIMARY_KEYS]
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("passed", F.col("violations") == 0)


def check_sequences(t: Tables, table_prefix: str = "po_") -> DataFrame:
    """Per table: groups whose sequence values are not exactly 1..k for k rows."""

    def broken(df: DataFrame, group: str, seq: str, table: str) -> DataFrame:
        per_value = df.groupBy(group, seq).agg(F.count(F.lit(1)).alias("c"))
        per_group = per_value.groupBy(group).agg(
            F.sum("c").alias("k"),
            F.count(F.lit(1)).alias("distinct_values"),
            F.count_if(F.col("c") > 1).alias("repeated"),
            F.min(seq).alias("lo"),
            F.max(seq).alias("hi"),
        )
        ok = (F.col("repeated") == 0) & (F.col("distinct_values") == F.col("k")) & (F.col("lo") == 1) & (F.col("hi") == F.col("k"))
        return per_group.agg(
            F.count(F.lit(1)).alias("groups"), F.count_if(~F.coalesce(ok, F.lit(False))).alias("broken_groups")
        ).select(
            F.lit(_names(table_prefix, table)).alias("table_name"),
            F.col("groups").cast("bigint").alias("groups"),
            F.col("broken_groups").cast("bigint").alias("broken_groups"),
        )

    return broken(t.order_lines, "order_ref", "ord_line_seq", "order_lines").unionByName(
        broken(t.invoices, "inv_reference", "inv_seq", "invoices")
    )


def check_invoice_line_pairing(t: Tables) -> DataFrame:
    """Invoice rows without a line, invoice keys on several lines, lines whose invoice is missing."""
    key = ["inv_seq", "inv_reference"]
    line_keys = t.order_lines.select(*key).dropna()
    inv_keys = t.invoices.select(*key)
    per_line_key = line_keys.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    without_line = inv_keys.join(per_line_key.select(*key), key, "left_anti").agg(F.count(F.lit(1)).alias("v"))
    many = (
        inv_keys.dropna().distinct().join(per_line_key.where(F.col("n") >= 2), key, "left_semi")
        .agg(F.count(F.lit(1)).alias("v"))
    )
    line_without = line_keys.join(inv_keys.dropna().distinct(), key, "left_anti").agg(F.count(F.lit(1)).alias("v"))
    return (
        without_line.select(F.lit("invoice_without_line").alias("rule"), F.col("v").alias("violations"))
        .unionByName(many.select(F.lit("invoice_with_many_lines").alias("rule"), F.col("v").alias("violations")))
        .unionByName(line_without.select(F.lit("line_without_invoice").alias("rule"), F.col("v").alias("violations")))
    )
