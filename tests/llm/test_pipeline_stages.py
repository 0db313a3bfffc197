"""Stages of the corpus pipeline on near copies and on repeated rows."""

import random

import pytest

from corpus_pipeline import STAGES, cut_repeated_passages, drop_near_duplicates
from orderforge.llm.mixing import Mixing


def prose(seed, n):
    pick = random.Random(seed)
    return [f"word{pick.randrange(100_000)}" for _ in range(n)]


def test_near_copies_at_four_fifths_are_dropped(spark):
    base = prose(0, 150)
    near = [f"edit{i}" if i in (30, 75, 120) else w for i, w in enumerate(base)]
    docs = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(near)), (3, " ".join(prose(1, 150)))], "doc_id long, text string")
    assert {r.doc_id for r in drop_near_duplicates(spark, docs, "").collect()} == {1, 3}


def test_one_of_repeated_rows_stays_whole(spark):
    a, b, c, d = (" ".join(prose(seed, 60)) for seed in range(10, 14))
    rows = [(1, a), (1, a), (1, a), (None, b), (None, b), (2, c), (3, c), (3, d), (4, None), (5, ""), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = drop_near_duplicates(spark, docs, "")
    want = [(1, a), (None, b), (2, c), (3, d), (4, None), (5, "")]
    assert sorted(map(str, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(str, want))
    assert {r.text for r in cut_repeated_passages(spark, kept, "").collect()} == {a, b, c, d, None, ""}


# Columns that the models and operators of the stages use themselves, and one with an odd name.
EXTRA = ["score", "prediction", "features", "raw", "probability", "rawPrediction", "size", "taken", "target", "row", "block", "a b"]


@pytest.fixture()
def corpus(spark, tmp_path):
    """Documents of odd kinds with extra columns, and labels for half of them. All texts are made up for the test."""
    texts = [" ".join(prose(seed, 40)) for seed in range(60)] + ["\n " + " ".join(prose(99, 75)), None, "", " \t", " ".join(prose(3, 40))]
    texts += [f"you stupid idiot {' '.join(prose(s, 20))} you moron!!" for s in range(200, 230)]
    rows = [(i, t, "xy"[i % 2] if i % 7 else None, len(t or ""), *["kept"] * len(EXTRA)) for i, t in enumerate(texts)]
    rows.append(rows[0])
    schema = "doc_id long, text string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in EXTRA)
    spark.createDataFrame([(i, int(i >= 65)) for i in range(95) if i % 2], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_all_stages_take_odd_rows_extra_columns_and_no_rows(spark, corpus):
    documents = spark.read.parquet(f"{corpus}/documents.parquet")
    for docs in (documents, documents.limit(0)):
        for _, stage in STAGES[:-1]:
            columns = docs.columns
            docs = stage(spark, docs, corpus).checkpoint()
            assert docs.columns == columns
            assert docs.where("`a b` != 'kept' or score != 'kept'").isEmpty()
        pieces = STAGES[-1][1](spark, docs, corpus)
        assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_cut_texts_keep_the_words_that_the_mix_takes(spark):
    docs = spark.createDataFrame(
        [(i, f"\n\t {' '.join(prose(i, 75))}", "ab"[i % 2]) for i in range(7)], "doc_id long, text string, source string"
    )
    taken = {r.doc_id: r.taken for r in Mixing().mix(docs).collect()}
    words = dict.fromkeys(taken, 0)
    for row in Mixing().documents(docs).collect():
        words[row.doc_id] += len(row.text.split())
    assert words == taken
