"""Removal of word passages that repeat anywhere in a corpus.

Blocks that occur elsewhere narrow the search, and exact counts of whole windows decide:

1. **Index.** Reference blocks of ``block_words`` words are chosen by their content (the
   smallest hash in each window), so equal passages hold equal blocks wherever they
   stand. Counting block hashes tells which blocks occur elsewhere.
2. **Factors.** Every window of a document whose block is known from elsewhere is a
   candidate; neighbouring ones form a factor.
3. **Boundaries.** A block may be known although the words around it are not, mostly
   where a factor begins or ends. The windows of all factors are counted, and those that
   occur once are cut off again.

Both counts keep only what occurs **once**, together with the single document it stands
in. So a passage shared by any number of documents is one row after the map-side sum, and
no step gathers or joins the places where it stands.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderforge.llm.textblocks import TextChunk, packed, text_chunks, window_hashes

LAST = np.uint64(0xFFFFFFFFFFFFFFFF)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest of each run of `width` neighbours."""
    out, have = values, 1
    while have * 2 <= width:
        out, have = pick(out[:-have], out[have:]), have * 2
    return pick(out[: len(out) - (width - have)], out[width - have :])


def _lists(chunk: TextChunk, column: str) -> list[np.ndarray]:
    """A list column's values by row; NULL gives none."""
    lists = chunk.batch.column(column)
    values, sizes = lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
    return np.split(values, np.cumsum(sizes)[:-1])


def _in_rows(chunk: TextChunk, rows: np.ndarray, values: np.ndarray, column: str) -> np.ndarray:
    """Whether each value is in its own row's list."""
    found = np.zeros(len(values), bool)
    starts = np.searchsorted(rows, np.arange(len(chunk.batch) + 1))
    for row, listed in enumerate(_lists(chunk, column)):
        if len(listed):
            part = slice(starts[row], starts[row + 1])
            found[part] = np.isin(values[part], listed)
    return found


@dataclass(frozen=True)
class RepeatedPassages:
    """Settings: a passage counts from ``window_words`` words on."""

    window_words: int = 35

    @property
    def block_words(self) -> int:
        return (self.window_words + 1) // 2

    def _parse(self, chunk: TextChunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Windows inside one text (their row and first word), the reference block of each,
        and all blocks with a mark on the chosen ones."""
        words = chunk.word_hashes()
        blocks = window_hashes(words, self.block_words)
        span = self.window_words - self.block_words + 1
        rows = np.repeat(np.arange(len(chunk.batch)), chunk.n_words)
        n = max(len(words) - self.window_words + 1, 0)
        if not n:
            return rows[:0], rows[:0], blocks[:0], blocks[:0], np.zeros(0, bool)
        smallest = _sliding(blocks, span, np.minimum)[:n]
        inside = rows[:n] == rows[self.window_words - 1 :]
        reach = np.zeros(n + 2 * (span - 1), np.uint64)
        reach[span - 1 : span - 1 + n] = np.where(inside, smallest, 0)
        chosen = _sliding(reach, span, np.maximum) == blocks
        at = np.flatnonzero(inside)
        return rows[at], at, smallest[at], blocks, chosen

    @staticmethod
    def _single(docs: DataFrame, keys: Callable, column: str) -> DataFrame:
        """Per document, the keys that no other place of the corpus has."""
        found = docs.mapInArrow(keys, "doc_id long, keys array<long>")
        once = (
            found.select("doc_id", F.explode("keys").alias("key"))
            .groupBy("key")
            .agg(F.count("*").alias("places"), F.min("doc_id").alias("doc_id"))
            .where("places = 1")
        )
        return once.groupBy("doc_id").agg(F.collect_list("key").alias(column))

    @staticmethod
    def _with(docs: DataFrame, lists: DataFrame) -> DataFrame:
        lists = lists.withColumnRenamed("doc_id", "__at")
        return docs.join(lists, F.col("doc_id").eqNullSafe(F.col("__at")), "left").drop("__at")

    def _repeated_words(self, chunk: TextChunk) -> np.ndarray:
        """For each word of the chunk, whether a repeated window covers it."""
        rows, at, anchors, _, _ = self._parse(chunk)
        factor = ~_in_rows(chunk, rows, anchors.view(np.int64), "__single_blocks")
        rows, at = rows[factor], at[factor]
        windows = window_hashes(chunk.word_hashes(), self.window_words)[at]
        at = at[~_in_rows(chunk, rows, windows.view(np.int64), "__single_windows")]
        change = np.zeros(len(chunk.starts) + 1, np.int32)
        change[at] += 1
        np.subtract.at(change, at + self.window_words, 1)
        return np.cumsum(change[:-1]) > 0

    def _parsed(self, docs: DataFrame) -> DataFrame:
        """The documents with their single blocks and, within factors, single windows."""

        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in text_chunks(batches):
                *_, hashes, chosen = self._parse(chunk)
                sizes = np.diff(np.searchsorted(np.flatnonzero(chosen), chunk.first))
                lists = packed(hashes[chosen].view(np.int64), sizes)
                yield pa.RecordBatch.from_arrays([chunk.batch.column("doc_id"), lists], ["doc_id", "keys"])

        def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in text_chunks(batches):
                rows, at, anchors, _, _ = self._parse(chunk)
                factor = ~_in_rows(chunk, rows, anchors.view(np.int64), "__single_blocks")
                hashes = window_hashes(chunk.word_hashes(), self.window_words)[at[factor]]
                sizes = np.bincount(rows[factor], minlength=len(chunk.batch))
                lists = packed(hashes.view(np.int64), sizes)
                yield pa.RecordBatch.from_arrays([chunk.batch.column("doc_id"), lists], ["doc_id", "keys"])

        single_blocks = self._single(docs.select("doc_id", "text"), blocks, "__single_blocks").checkpoint()
        marked = self._with(docs.select("doc_id", "text"), single_blocks)
        single_windows = self._single(marked, windows, "__single_windows")
        return self._with(self._with(docs, single_blocks), single_windows)

    def digest(self, docs: DataFrame) -> DataFrame:
        """What is left of each text: doc_id, n_words, n_removed, kept_sha256 (of the kept words,
        joined by one space).

        Every word in a window of ``window_words`` words that also starts elsewhere, in the same
        text or another, is removed, in all places. One row for each row of ``docs``, which has
        doc_id and text; other columns are ignored. NULL, empty and short texts lose nothing.
        Repeated rows are copies of one another and lose all words of their windows.
        """

        def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in text_chunks(batches):
                keep = ~self._repeated_words(chunk)
                data, starts, ends = chunk.data.tobytes(), chunk.starts.tolist(), chunk.ends.tolist()
                left, shas = [], []
                for a, b in zip(chunk.first[:-1].tolist(), chunk.first[1:].tolist(), strict=True):
                    kept = (np.flatnonzero(keep[a:b]) + a).tolist()
                    left.append(len(kept))
                    shas.append(hashlib.sha256(b" ".join([data[starts[i] : ends[i]] for i in kept])).hexdigest())
                n = chunk.n_words.astype(np.int64)
                columns = [chunk.batch.column("doc_id"), pa.array(n), pa.array(n - np.array(left)), pa.array(shas)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_sha256"])

        narrow = docs.select(F.col("doc_id").cast("long"), "text")
        schema = "doc_id long, n_words long, n_removed long, kept_sha256 string"
        return self._parsed(narrow).mapInArrow(digests, schema)

    def remove(self, docs: DataFrame) -> DataFrame:
        """``docs`` with the repeated passages cut out of ``text``; all other text stays as it is.

        Columns and rows stay; a text that is repeated as a whole becomes empty.
        """
        schema = docs.schema

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in text_chunks(batches):
                removed = self._repeated_words(chunk)
                texts = chunk.batch.column("text").to_pylist()
                for row, (a, b) in enumerate(zip(chunk.first[:-1].tolist(), chunk.first[1:].tolist(), strict=True)):
                    if removed[a:b].any():
                        edges = np.flatnonzero(np.diff(np.concatenate([[True], removed[a:b], [True]]).astype(np.int8)))
                        spans = [
                            chunk.data[chunk.starts[a + i] : chunk.ends[a + j - 1]].tobytes()
                            for i, j in edges.reshape(-1, 2).tolist()
                        ]
                        texts[row] = b" ".join(spans).decode()
                columns = {name: chunk.batch.column(name) for name in schema.names}
                columns["text"] = pa.array(texts, chunk.batch.schema.field("text").type)
                yield pa.RecordBatch.from_pydict(columns)

        return self._parsed(docs).mapInArrow(cut, schema)


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every text of ``documents`` after repeated 35-word windows are removed."""
    return RepeatedPassages().digest(spark.read.parquet(f"{data_dir}/documents.parquet"))
