"""Quality rules for documents, judged together with the host they come from.

Each text is held against rules of its own: signs, repeated lines and words, word length,
capitals. Failures are then summed by host. A host's failure rate is shrunk towards
that of all hosts by a beta prior fitted to the hosts themselves, so a host with few
documents is not condemned for one of them. Hosts whose shrunken rate is high are joined back
to their documents, which must then meet stricter limits; clean documents of such a
host stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderforge.llm.textblocks import TextChunk, mix, span_hashes, text_chunks, window_hashes

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")
REPEAT_WINDOW = 3

_signs = np.zeros(256, bool)
_signs[list(b"#*$%&|<>")] = True


def _in_row(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Keys that are equal only within one row."""
    return mix(keys ^ mix(rows.astype(np.uint64) + np.uint64(1)))


def _repeated_words(chunk: TextChunk) -> np.ndarray:
    """Per row, the words in windows that occur twice or more in its text."""
    rows = chunk.rows
    windows = window_hashes(chunk.word_hashes(), REPEAT_WINDOW)
    at = np.flatnonzero(rows[: len(windows)] == rows[len(rows) - len(windows) :])
    _, which, times = np.unique(_in_row(windows[at], rows[at]), return_inverse=True, return_counts=True)
    covered = np.zeros(len(rows), bool)
    for k in range(REPEAT_WINDOW):
        covered[at[times[which] > 1] + k] = True
    return np.bincount(rows, covered, minlength=len(chunk.batch))


def _lines(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """Per row, its lines with a word, and those of them that equal an earlier one."""
    breaks = np.flatnonzero(chunk.data == 10)
    starts = np.unique(np.concatenate([chunk.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(chunk.data)]
    row = np.searchsorted(chunk.offsets, starts, "right") - 1
    ends = np.minimum(np.append(breaks, len(chunk.data))[np.searchsorted(breaks, starts)], chunk.offsets[row + 1])
    worded = np.searchsorted(chunk.starts, ends) > np.searchsorted(chunk.starts, starts)
    starts, ends, row = starts[worded], ends[worded], row[worded]
    _, first = np.unique(_in_row(span_hashes(chunk.data, starts, ends), row), return_index=True)
    n = np.bincount(row, minlength=len(chunk.batch))
    return n, n - np.bincount(row[first], minlength=len(chunk.batch))


def text_counts(docs: DataFrame) -> DataFrame:
    """doc_id, host and the counts that the rules need, one row for each row of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            points = np.concatenate([[0], np.cumsum((chunk.data & 0xC0) != 0x80)])
            word_chars = np.bincount(chunk.rows, points[chunk.ends] - points[chunk.starts], minlength=len(chunk.batch))
            lines, repeated_lines = _lines(chunk)
            capitals = chunk.per_row((chunk.data >= 65) & (chunk.data <= 90))
            counts = [chunk.n_words, word_chars, chunk.per_row(_signs[chunk.data]), repeated_lines, _repeated_words(chunk), lines, capitals]
            columns = [pa.array(c.astype(np.int64)) for c in counts]
            yield pa.RecordBatch.from_arrays([*chunk.batch.columns[:2], *columns], ["doc_id", "host", *COUNTS])

    schema = "doc_id long, host string, " + ", ".join(f"{c} long" for c in COUNTS)
    return docs.select(F.col("doc_id").cast("long"), F.col("host").cast("string"), "text").mapInArrow(count, schema)


@dataclass(frozen=True)
class QualityRules:
    """Settings: limits of a text, as shares, and the shrunken failure rate from which a host's
    documents must stay under ``strict`` times these limits."""

    max_signs_per_word: float = 0.1
    max_repeated_lines: float = 0.3
    max_repeated_words: float = 0.3
    max_capitals: float = 0.3
    max_word_length: float = 12.0
    host_rate: float = 0.5
    strict: float = 0.5

    def _fails(self, scale: Column) -> Column:
        words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
        return (
            (F.col("n_symbols") > scale * self.max_signs_per_word * words)
            | (F.col("n_dup_lines") > scale * self.max_repeated_lines * lines)
            | (F.col("n_repeat_words") > scale * self.max_repeated_words * words)
            | (F.col("n_capitals") > scale * self.max_capitals * F.col("word_chars"))
            | (F.col("word_chars") > self.max_word_length * words)
        )

    def judge(self, docs: DataFrame) -> DataFrame:
        """Judge every document: doc_id, its counts, base_failed, host_rate and kept.

        ``docs`` has doc_id, text and host; other columns are ignored. base_failed: under 50 words, or
        over half of them in repeated three-word windows. Documents with a NULL host are judged as one
        host. NULL and empty texts fail. One row for each row of ``docs``.
        """
        counts = text_counts(docs).withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
        counts = counts.withColumn("failed", F.col("base_failed") | self._fails(F.lit(1.0))).checkpoint()
        hosts = counts.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("failures"))
        rate = F.col("failures") / F.col("n")
        # Moments of the rates over hosts; what chance adds to their variance is taken off.
        m = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("variance"), F.avg(1 / F.col("n")).alias("chance")).first()
        mean = min(max(m["mean"] or 0.0, 1e-3), 1 - 1e-3)
        spread = mean * (1 - mean)
        variance = max((m["variance"] or 0.0) - spread * (m["chance"] or 0.0), spread / 1_000)
        prior = max(spread / variance - 1, 1.0)
        verdicts = hosts.select(
            F.col("host").alias("of"), ((F.col("failures") + mean * prior) / (F.col("n") + prior)).alias("host_rate")
        )
        scale = F.when(F.col("host_rate") > self.host_rate, self.strict).otherwise(1.0)
        return (
            counts.join(verdicts, F.col("host").eqNullSafe(F.col("of")))
            .withColumn("kept", ~F.col("base_failed") & ~self._fails(scale))
            .select("doc_id", *COUNTS[:5], "base_failed", "kept", "host_rate")
        )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every text of ``documents``, with ``source`` as the host it comes from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return QualityRules().judge(docs.select("doc_id", "text", F.col("source").alias("host")))
