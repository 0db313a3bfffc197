"""Spot signatures against a plain version in Python. All texts are made up for the test."""

import re

from pyspark.sql import functions as F

from orderforge.llm.spot_signatures import COMMON_WORDS, SpotSignatures

COMMON = {w for words in COMMON_WORDS.values() for w in words.split()}


def plain(text, chain=3):
    """The set of chains of a text."""
    words = re.findall(r"[^\W_]+", (text or "").lower())
    content = [(i, w) for i, w in enumerate(words) if w not in COMMON]
    return {
        " ".join(w for _, w in content[k : k + chain])
        for k, (i, _) in enumerate(content)
        if i == 0 or words[i - 1] in COMMON
    }


TEXTS = [
    "The river runs through the valley, and the old mill stands on its bank.",
    "The river runs through the valley - and an old mill stands at the bank!",
    "Prices: 12, 14, 19", "the the the of", "", None, "?!", "single", "Der Fluß fließt durch das Tal und die Mühle steht.",
    "the " * 100_000 + "end", " " * 1_000_000 + "the far end", "x" * 300_000 + " the x", "The river. " * 3,
]


def test_equals_the_plain_version(spark):
    spots = SpotSignatures()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, signatures string")
    got = {r.doc_id: r for r in spots.fingerprints(docs).collect()}
    sets = [plain(t) for t in TEXTS]
    assert [len(got[i].signatures) for i in range(len(TEXTS))] == [len(s) for s in sets]
    pairs = spots.fingerprints(docs).select("doc_id", "signatures")
    other = pairs.toDF("other_id", "other")
    rows = pairs.join(other, F.lit(True)).select("doc_id", "other_id", spots.likeness(F.col("signatures"), F.col("other")).alias("like"))
    for r in rows.collect():
        a, b = sets[r.doc_id], sets[r.other_id]
        want = len(a & b) / len(a | b) if a | b else 1.0
        assert r.like == want or (want < spots.min_likeness and r.like == 0), (r, want)


def test_equal_texts_and_no_rows(spark):
    spots = SpotSignatures()
    docs = spark.createDataFrame([(1, TEXTS[0]), (1, TEXTS[0]), (2, TEXTS[0])], "doc_id long, text string")
    assert len({r.fingerprint for r in spots.fingerprints(docs).collect()}) == 1
    assert spots.fingerprints(docs.limit(0)).collect() == []
