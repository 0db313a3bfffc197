"""Toxicity scores of documents: gradient-boosted trees over dense features.

A lexicon of words and word beginnings is learned from labelled documents: terms that
occur in toxic ones far more often than chance explains. Letters replaced by digits or
signs and signs put between letters are undone before terms are looked up. The features
are rates of a text (lexicon words, second-person words close to them, capitals,
exclamation, obfuscated words), so a long text is judged as a short one is. An isotonic fit on
labelled documents that the trees have not seen turns their output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderforge.llm.textblocks import TextChunk, mix, packed, span_hashes, text_chunks

#: Insults that count from the start, also where labels are few.
INSULTS = """idiot idiots moron morons stupid loser losers scum trash pathetic worthless disgusting
clown dumb imbecile bastard asshole bitch retard arschloch dummkopf abschaum connard salaud imbécile
débile gilipollas estúpido idiota cabrón""".split()
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted vosotros".split()
#: Digits and signs that stand for letters.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
BEGINNINGS = (4, 5, 6, 7)
NEAR_WORDS = 5

_fold = np.zeros(256, np.uint8)
_fold[97:123] = _fold[65:91] = np.arange(97, 123)
_fold[128:] = np.arange(128, 256)
_letters = _fold > 0
for _sign, _letter in DISGUISES.items():
    _fold[ord(_sign)] = ord(_letter)


def _terms(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of each word and its beginnings (0 where the word is shorter), by row."""
    folded = _fold[data]
    there = np.concatenate([[0], np.cumsum(folded > 0)])
    letters, starts, ends = folded[folded > 0], there[starts], there[ends]
    found = [np.where(ends > starts, span_hashes(letters, starts, ends), 0)]
    for n in BEGINNINGS:
        hashes = mix(span_hashes(letters, starts, np.minimum(starts + n, ends)) + np.uint64(n))
        found.append(np.where(ends - starts >= n, hashes, np.uint64(0)))
    return np.stack(found)


def _word_keys(words: list[str]) -> np.ndarray:
    data = [np.frombuffer(w.encode(), np.uint8) for w in words]
    ends = np.cumsum([len(d) for d in data])
    return np.sort(_terms(np.concatenate(data), ends - [len(d) for d in data], ends)[0])


def _listed(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return sorted_keys[at] == keys


def _rates(chunk: TextChunk, lexicon: np.ndarray, addressed: np.ndarray) -> np.ndarray:
    """The features of each row."""
    terms = _terms(chunk.data, chunk.starts, chunk.ends)
    hits = _listed(terms, lexicon).any(axis=0)
    rows, first, n_words = chunk.rows, chunk.first, np.maximum(chunk.n_words, 1)
    persons = np.concatenate([[0], np.cumsum(_listed(terms[0], addressed))])
    at = np.arange(len(rows))
    near = persons[np.minimum(at + NEAR_WORDS + 1, first[rows + 1])] > persons[np.maximum(at - NEAR_WORDS, first[rows])]
    letters = np.concatenate([[0], np.cumsum(_letters[chunk.data])])
    inner = chunk.ends - chunk.starts - 2  # a sign at either end is punctuation
    inner_letters = letters[np.maximum(chunk.ends - 1, chunk.starts)] - letters[np.minimum(chunk.starts + 1, chunk.ends)]
    disguised = (inner > 0) & (inner_letters < inner) & (letters[chunk.ends] > letters[chunk.starts])

    def count(marks: np.ndarray) -> np.ndarray:
        return np.bincount(rows, marks, minlength=len(chunk.batch))

    n_hits = count(hits)
    capitals = chunk.per_row((chunk.data >= 65) & (chunk.data <= 90)) / np.maximum(chunk.per_row(_letters[chunk.data]), 1)
    loud = chunk.per_row((chunk.data == 33) | (chunk.data == 63)) / n_words
    return np.stack(
        [n_hits / n_words, np.log1p(n_hits), count(hits & near) / n_words, capitals, loud, count(disguised) / n_words], axis=1
    )


@dataclass
class ToxicityModel:
    """A fitted model; without two classes to learn from, every document gets the share of toxic labels."""

    lexicon: np.ndarray
    share: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def features(self, docs: DataFrame, keep: list[str]) -> DataFrame:
        """The given columns of ``docs`` and a ``features`` vector of each text."""
        lexicon, addressed = self.lexicon, _word_keys(SECOND_PERSON)
        kept = docs.select(*keep)

        def rates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in text_chunks(batches, "__text"):
                values = _rates(chunk, lexicon, addressed)
                lists = packed(values.ravel(), np.full(len(values), values.shape[1]))
                yield pa.RecordBatch.from_arrays([*chunk.batch.columns[:-1], lists], [*keep, "__rates"])

        schema = T.StructType([*kept.schema, T.StructField("__rates", T.ArrayType(T.DoubleType()))])
        rated = docs.select(*keep, F.col("text").alias("__text")).mapInArrow(rates, schema)
        return rated.select(*keep, array_to_vector("__rates").alias("features"))

    def score(self, docs: DataFrame, keep: list[str], name: str = "score") -> DataFrame:
        """The given columns of ``docs``, whatever their names, and as ``name`` the probability that the text is toxic.

        One row for each row of ``docs``, repeated ones included. NULL, empty and blank texts get a score as
        well, that of a text without any sign of toxicity.
        """
        if self.trees is None:
            return docs.select(*keep, F.lit(self.share).alias(name))
        # The models add columns of their own, so those of the documents go with them as one.
        rows = docs.select(F.struct(*keep).alias("__row"), "text")
        raw = self.trees.transform(self.features(rows, ["__row"])).select("__row", vector_to_array("probability")[1].alias("raw"))
        score = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0))
        return self.calibration.transform(raw).select("__row.*", score.alias(name))


@dataclass(frozen=True)
class ToxicityTraining:
    """Settings: the labelled documents used at most, and how far beyond chance (in nats) a lexicon term must be."""

    max_labelled: int = 12_000
    min_evidence: float = 10.0

    def _lexicon(self, labelled: DataFrame) -> np.ndarray:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in text_chunks(batches):
                terms = _terms(chunk.data, chunk.starts, chunk.ends)
                pairs = np.stack([np.broadcast_to(chunk.rows, terms.shape).ravel().astype(np.uint64), terms.ravel()], axis=1)
                order = np.lexsort(pairs.T)
                pairs = pairs[order]
                new = np.ones(len(pairs), bool)
                new[1:] = (pairs[1:] != pairs[:-1]).any(axis=1)
                pairs = pairs[new & (pairs[:, 1] != 0)]
                toxic = chunk.batch.column("toxic").to_numpy(zero_copy_only=False)[pairs[:, 0].astype(np.int64)]
                keys, at = np.unique(pairs[:, 1], return_inverse=True)
                columns = [keys.view(np.int64), np.bincount(at, minlength=len(keys)), np.bincount(at, toxic, len(keys)).astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["term", "docs", "toxic"])

        share = labelled.agg(F.avg("toxic")).first()[0]
        found = (
            labelled.select("text", "toxic")
            .mapInArrow(count, "term long, docs long, toxic long")
            .groupBy("term")
            .agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))
            .where(F.col("toxic") >= F.greatest(F.lit(3), F.col("docs") / 2))
            .withColumn("p", F.col("toxic") / F.col("docs"))
            .withColumn("clean", F.when(F.col("p") < 1, (1 - F.col("p")) * F.log((1 - F.col("p")) / (1 - share))).otherwise(0.0))
            .withColumn("evidence", F.col("docs") * (F.col("p") * F.log(F.col("p") / share) + F.col("clean")))
            .where(F.col("evidence") >= self.min_evidence)
        )
        terms = np.array([r.term for r in found.select("term").collect()], np.int64).view(np.uint64)
        return np.unique(np.concatenate([terms, _word_keys(INSULTS)]))

    def fit(self, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Learn from ``labels`` (doc_id, toxic 0 or 1) and the texts of ``docs``.

        Of more than ``max_labelled`` labels, those with the smallest hashes are used.
        Rows with a NULL id or label are left out.
        """
        labels = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(self.max_labelled)
        rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        rows = rows.withColumn("held", F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(4)) == 0).checkpoint()
        classes = {(r.held, r.toxic) for r in rows.select("held", "toxic").distinct().collect()}
        if len(classes) < 4:
            return ToxicityModel(_word_keys(INSULTS), float(rows.agg(F.avg("toxic")).first()[0] or 0.0))
        learning = rows.where("not held")
        model = ToxicityModel(self._lexicon(learning), 0.0)
        rated = model.features(rows, ["toxic", "held"]).checkpoint()
        model.trees = GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, seed=1).fit(rated.where("not held"))
        raw = model.trees.transform(rated.where("held")).select("toxic", vector_to_array("probability")[1].alias("raw"))
        model.calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic").fit(raw)
        return model


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text of ``documents``; a third of the ids is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = ToxicityTraining().fit(docs, labels.where(~held_out))
    scored = model.score(docs, ["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
