"""Language identification: multinomial naive Bayes over hashed character n-grams.

Letters are lower-cased and everything between words counts as one boundary sign. The
n-grams are hashed to a fixed number of buckets, so the matrix of log-probabilities has one
row for each language and a fixed width. It travels to the tasks with the scoring function.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderforge.llm.textblocks import TextChunk, text_chunks

UNDETERMINED = "und"
BUCKET_BITS = 16
ORDERS = (1, 2, 3)
FACTORS = (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)


@cache
def _letters() -> np.ndarray:
    """Lower case of each code point of the basic plane, 0 for all but letters."""
    lower = [c.lower() if c.isalpha() else "\0" for c in map(chr, range(0x10000))]
    return np.array([ord(c) if len(c) == 1 else ord(c[0]) for c in lower], np.uint32)


def _ngrams(chunk: TextChunk) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, the buckets of all n-grams and where those of each row start."""
    points = np.frombuffer(chunk.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    heads = np.concatenate([[0], np.cumsum((chunk.data & 0xC0) != 0x80)])[chunk.offsets]
    signs = np.where(points < 0x10000, _letters()[np.minimum(points, 0xFFFF)], points)
    high = points > 0xFFFF
    if high.any():
        found, at = np.unique(points[high], return_inverse=True)
        signs[high] = np.array([ord(c.lower()[0]) if c.isalpha() else 0 for c in map(chr, found.tolist())], np.uint32)[at]
    # A boundary before each text; of several in a row, the first one stays.
    signs = np.insert(signs, heads[:-1], 0)
    heads = heads + np.arange(len(heads))
    keep = signs != 0
    keep[1:] |= signs[:-1] != 0
    keep[heads[:-1]] = True
    heads = np.concatenate([[0], np.cumsum(keep)])[heads]
    signs = signs[keep]
    for n in ORDERS:
        size = max(len(signs) - n + 1, 0)
        mixed = np.full(size, n, np.uint32)
        for k in range(n):
            mixed = (mixed ^ signs[k : k + size]) * np.uint32(FACTORS[k])
            mixed ^= mixed >> np.uint32(15)
        ends = np.clip(heads[1:] - n + 1, heads[:-1], size)
        yield mixed >> np.uint32(32 - BUCKET_BITS), np.stack([np.minimum(heads[:-1], size), ends])


@dataclass(frozen=True)
class LanguageModel:
    """Languages and their log-probabilities: a prior each, and one for each n-gram bucket."""

    languages: list[str]
    priors: np.ndarray
    log_p: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, per_language: int = 4_000) -> LanguageModel:
        """Learn from doc_id, text and lang; rows with a NULL language are left out.

        Of each language, about ``per_language`` documents are used, chosen by a hash of their id.
        The priors come from all rows.
        """
        known = docs.where("lang is not null")
        sizes = known.groupBy("lang").agg(F.count("*").alias("n")).orderBy("lang").collect()
        languages = [r.lang for r in sizes]
        if not languages:
            return cls([], np.empty(0), np.empty((0, 1 << BUCKET_BITS)))
        shares = F.create_map(*[F.lit(v) for r in sizes for v in (r.lang, per_language / r.n)])
        sample = known.where(F.pmod(F.xxhash64("doc_id", F.lit(4)), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts: dict[str, np.ndarray] = {}
            for chunk in text_chunks(batches):
                names = chunk.batch.column("lang").to_pylist()
                for grams, (starts, ends) in _ngrams(chunk):
                    for name, a, b in zip(names, starts.tolist(), ends.tolist(), strict=True):
                        counts.setdefault(name, np.zeros(1 << BUCKET_BITS, np.int64))
                        counts[name] += np.bincount(grams[a:b], minlength=1 << BUCKET_BITS)
            for name, found in counts.items():
                at = np.flatnonzero(found)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(found[at])], ["lang", "bucket", "n"])

        found = sample.select("text", "lang").mapInArrow(count, "lang string, bucket long, n long")
        counts = np.ones((len(languages), 1 << BUCKET_BITS))
        for r in found.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toLocalIterator():
            counts[languages.index(r.lang), r.bucket] += r.n
        priors = np.array([r.n for r in sizes], float)
        return cls(languages, np.log(priors / priors.sum()), np.log(counts / counts.sum(axis=1, keepdims=True)))

    def predict(self, docs: DataFrame) -> DataFrame:
        """Per row of ``docs`` (doc_id, text): doc_id, lang_pred and score, its probability.

        NULL texts and texts without a letter are ``und`` with score 0, and so are all texts if
        the model has learned no language.
        """
        languages, priors, log_p = self.languages, self.priors, self.log_p

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in text_chunks(batches):
                scores = np.repeat(priors[None], len(chunk.batch), axis=0)
                lettered = np.zeros(len(chunk.batch), bool)
                for grams, (starts, ends) in _ngrams(chunk):
                    spans = np.stack([starts, ends], axis=1).ravel()
                    some = ends > starts
                    lettered |= ends - starts > 1
                    for k in range(len(languages)):
                        sums = np.add.reduceat(np.append(log_p[k][grams], 0.0), spans)[::2]
                        scores[:, k] += np.where(some, sums, 0.0)
                if languages:
                    best = scores.argmax(axis=1)
                    score = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
                    names = np.where(lettered, np.array(languages, object)[best], UNDETERMINED)
                else:
                    names, score = np.full(len(chunk.batch), UNDETERMINED, object), np.zeros(len(chunk.batch))
                score = np.where(names == UNDETERMINED, 0.0, score)
                columns = [chunk.batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

        narrow = docs.select(F.col("doc_id").cast("long"), "text")
        return narrow.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every text of ``documents``; a quarter of the ids is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = LanguageModel.fit(docs.where(~held_out))
    return model.predict(docs).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
