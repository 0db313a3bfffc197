"""Near-duplicate embeddings by random-hyperplane hashing.

The signs of random projections give every vector a bucket in each of several tables; vectors
at a small angle share a bucket in at least one of them. Equal vectors are merged
first and count with their number. Vectors that share a bucket are compared exactly, in blocks by
many tasks, which return counts and connecting links, never pairs. A pair that meets in
several tables counts in the first one only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderforge.llm.blocks import spanning_links, tiled, whole_groups
from orderforge.llm.textblocks import packed
from orderforge.operators.components import connected_components

BLOCK_VECTORS = 2_048


@dataclass(frozen=True)
class SimilarVectors:
    """Settings. At a cosine of 0.93 a pair agrees on a sign with probability 0.88, so of 16 signs in
    one of 48 tables with 0.998; closer pairs are missed more rarely."""

    min_cosine: float = 0.93
    tables: int = 48
    signs: int = 16

    def _hashed(self, vectors: DataFrame) -> DataFrame:
        def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), 4_096):
                    part = batch.slice(start, 4_096)
                    lists = part.column("vector")
                    sizes = lists.value_lengths().to_numpy()
                    keys = np.zeros((len(part), self.tables), np.int32)
                    values, ends = lists.flatten().to_numpy(), np.cumsum(sizes)
                    for size in np.unique(sizes).tolist():
                        rows = np.flatnonzero(sizes == size)
                        matrix = values[(ends[rows] - size)[:, None] + np.arange(size)]
                        planes = np.random.default_rng(size).standard_normal((size, self.tables * self.signs))
                        signs = (matrix @ planes > 0).reshape(len(rows), self.tables, self.signs)
                        keys[rows] = signs @ (1 << np.arange(self.signs))
                    buckets = packed(keys.ravel(), np.full(len(part), self.tables))
                    yield pa.RecordBatch.from_arrays([*part.columns, buckets], [*part.schema.names, "buckets"])

        return vectors.mapInArrow(buckets, "id long, copies long, label string, vector array<double>, buckets array<int>")

    def _compared(self, hashed: DataFrame) -> DataFrame:
        """Counts (id, n_links) and connecting links (id, other) of vectors that share a bucket."""
        least = self.min_cosine
        posted = hashed.select("id", "label", F.size("vector").alias("width"), F.posexplode("buckets").alias("table", "bucket"))
        bucket = ["label", "width", "table", "bucket"]
        shared = posted.groupBy(*bucket).agg(F.count("*").alias("members")).where("members > 1")
        members = posted.join(shared, bucket).join(hashed.select("id", "copies", "vector", "buckets"), "id")

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for group in whole_groups(batches, "tile"):
                n = group.num_rows
                if n < 2:
                    continue
                ids, copies, blocks = (group[c].to_numpy() for c in ("id", "copies", "block"))
                vectors = group["vector"].combine_chunks().flatten().to_numpy().reshape(n, -1)
                tables = group["buckets"].combine_chunks().flatten().to_numpy().reshape(n, -1)[:, : group["table"][0].as_py()]
                pairs = vectors @ vectors.T >= least
                np.fill_diagonal(pairs, False)
                if blocks.min() != blocks.max():  # pairs within a block belong to the block's own tile
                    pairs &= blocks[:, None] != blocks
                for table in range(tables.shape[1]):
                    if not pairs.any():
                        break
                    pairs &= tables[:, table][:, None] != tables[:, table]
                counts = pairs @ copies
                some = np.flatnonzero(counts)
                if len(some):
                    left, right = spanning_links(n, lambda i, rest: pairs[i, rest])
                    columns = [np.concatenate([ids[some], ids[left]]), np.concatenate([counts[some], np.zeros(len(left), np.int64)])]
                    other = np.concatenate([ids[some], ids[right]])
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, other)], ["id", "n_links", "other"])

        columns = ["id", "copies", "vector", "buckets", "table"]
        tiles = tiled(members, bucket, "id", F.ceil(F.col("members") / BLOCK_VECTORS)).select("tile", "block", *columns)
        return tiles.mapInArrow(compare, "id long, n_links long, other long")

    def components(self, vectors: DataFrame) -> DataFrame:
        """Link vectors of equal label by cosine, in double precision.

        ``vectors`` has vec_id, embedding (an array of numbers) and label; other columns are
        ignored. Returns one row for each row: vec_id, n_links (other vectors linked directly),
        component_id (the smallest vec_id reachable, itself included) and kept (the vector with that id). Vectors of
        different length are never linked; vectors that are NULL, empty or zero, hold NULL or a value that is
        not finite, or have a NULL label or id, are linked with nothing.
        """
        values = F.col("embedding").cast("array<double>")
        finite = F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
        norm = F.sqrt(F.aggregate(F.transform(values, lambda x: x * x), F.lit(0.0), lambda a, x: a + x))
        usable = finite & F.exists(values, lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
        rows = vectors.select(
            F.col("vec_id").cast("long"),
            F.when(usable, F.transform(values, lambda x: x / norm)).alias("vector"),
            F.when(usable, F.col("label").cast("string")).alias("label"),
        )
        # Sums of squares that overflow or vanish leave a vector without a direction in double precision.
        sound = F.forall("vector", lambda x: F.abs(x) <= 1.5) & F.exists("vector", lambda x: x != 0)
        rows = rows.withColumn("vector", F.when(sound, F.col("vector"))).checkpoint()
        merged = rows.where("vector is not null").groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        hashed = self._hashed(merged.select("id", "copies", "label", "vector")).checkpoint()
        compared = self._compared(hashed).checkpoint()
        links = compared.groupBy("id").agg(F.sum("n_links").alias("others"))
        found = connected_components(compared.where("id != other").select("id", "other")).withColumnRenamed("id", "member")
        merged = (
            hashed.select("id", "copies", F.col("label").alias("of"), F.col("vector").alias("as"))
            .join(links, "id", "left")
            .join(found, F.col("id") == F.col("member"), "left")
            .select("of", "as", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
        )
        joined = rows.join(merged, (F.col("label") == F.col("of")) & (F.col("vector") == F.col("as")), "left")
        return joined.select(
            "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
        ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all ``embeddings`` of equal label with a cosine of 0.93 or more."""
    return SimilarVectors().components(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
