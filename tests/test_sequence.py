"""Dense numbering: the hot-group path must give exactly what row_number gives."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderforge.operators import sequence
from orderforge.operators.sequence import dense_sequence


def _rows():
    rnd = random.Random(7)
    rows = []
    # Two hot groups with a third of the rows each, one of them NULL, and many small ones.
    for i in range(3000):
        g = "hot" if i % 3 == 0 else (None if i % 3 == 1 else f"g{rnd.randint(0, 200)}")
        rows.append((g, rnd.randint(0, 50), f"r{i:05d}"))
    return rows


def test_matches_row_number_with_hot_groups(spark):
    df = spark.createDataFrame(_rows(), "g string, v int, id string")
    order = [F.col("v").asc(), F.col("id").asc()]
    got = dense_sequence(df, ["g"], order, "seq", num_partitions=7)
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    def key(r):
        return (r.g or "", r.g is None, r.id, r.seq)

    assert sorted(got.collect(), key=key) == sorted(want.collect(), key=key)


def test_global_numbering_is_dense(spark):
    df = spark.createDataFrame(_rows(), "g string, v int, id string")
    got = dense_sequence(df, [], [F.col("id").asc()], "seq", out_type="bigint", num_partitions=5)
    rows = sorted((r.id, r.seq) for r in got.collect())
    assert [s for _, s in rows] == list(range(1, len(rows) + 1))


def test_groups_continue_over_batches_and_partitions(spark):
    df = spark.createDataFrame([(g, None if v % 2 else "x", v, i) for g, v, i in _rows()], "g string, h string, v int, id string")
    order = [F.col("v").desc(), F.col("id").asc()]
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "37")
    try:
        got = dense_sequence(df, ["g", "h"], order, "seq", num_partitions=6).checkpoint()
    finally:
        spark.conf.set(size, before)
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("g", "h").orderBy(*order)))
    assert got.count() == df.count()
    assert got.exceptAll(want).count() == 0


def test_empty_frame_has_no_numbers(spark):
    df = spark.createDataFrame([], "g string, id string")
    for group in (["g"], []):
        assert dense_sequence(df, group, [F.col("id").asc()], "seq").collect() == []


def test_rows_are_shuffled_once(spark):
    df = spark.createDataFrame(_rows(), "g string, v int, id string")
    plan = dense_sequence(df, ["g"], [F.col("id").asc()], "seq", num_partitions=4)._jdf.queryExecution().executedPlan().toString()
    # What is left to do after the rows are in place joins the small offsets only.
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "Exchange hashpartitioning" not in plan.split("BroadcastExchange")[0]


def test_many_small_groups_fit_a_task_together(spark, monkeypatch):
    """Groups counted in one part are told apart before they are called too large."""
    monkeypatch.setattr(sequence, "_PARTS", 1)
    monkeypatch.setattr(sequence, "ROWS_IN_A_TASK", 2)
    rows = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), (None,)], "g string")
    assert sequence.fits_a_task(rows, "g")
    assert not sequence.fits_a_task(rows.union(spark.createDataFrame([("a",)], "g string")), "g")
