"""Periodic runs against the definition, tried on every start, end and period. All texts are made up for the test."""

import random

import pytest

from orderforge.llm.periodic_runs import PeriodicRuns


def plain(words, min_words):
    """Runs by their definition: for every period, each longest stretch that repeats at it and at no smaller one."""
    runs = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            part = words[start:end]
            smaller = any(part[p:] == part[:-p] for p in range(1, period))
            if len(part) >= max(min_words, 2 * period) and not smaller:
                runs.append((start, end - start, period))
            start = max(start + 1, end - period + 1)
    return sorted(runs)


def texts():
    pick = random.Random(5)
    out = ["", None, " \n ", "once", "la " * 11, "la " * 12, "la " * 40, "a b " * 9 + "a", "x " + "a b c d e f " * 2 + "y"]
    for _ in range(400):
        parts = []
        while len(parts) < pick.randint(5, 90):
            part = [pick.choice("ab" if pick.random() < 0.5 else "abcdefgh") for _ in range(pick.randint(1, 12))]
            parts += part * pick.choice([1, 1, 2, 3, 9])
        out.append(" ".join(parts))
    half = "a b " * 12 + "a "
    return [*out, half * 2, half * 3, ("a " * 30 + "b ") * 4]


@pytest.mark.parametrize("min_words", [12, 5])
def test_equals_the_definition(spark, min_words):
    rows = texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, runs string")
    for row in PeriodicRuns(min_words).find(docs).collect():
        words = (rows[row.doc_id] or "").split()
        want = plain(words, min_words)
        assert [tuple(r) for r in row.runs] == want, rows[row.doc_id]
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_very_long_texts_repeated_rows_and_no_rows(spark):
    long = ["la " * 1_000_000, "one two three " * 300_000 + "end", " ".join(map(str, range(300_000))) + " "]
    long.append(long[2] * 2)
    docs = spark.createDataFrame([(7, t) for t in long + long[:1]], "doc_id long, text string")
    found = PeriodicRuns().find(docs).selectExpr("runs", "length(collapsed) as size").collect()
    runs = [[tuple(x) for x in r.runs] for r in found]
    assert runs == [[(0, 1_000_000, 1)], [(0, 900_000, 3)], [], [(0, 600_000, 300_000)], [(0, 1_000_000, 1)]]
    assert [r.size for r in found] == [2, 17, len(long[2]) - 1, len(long[2]) - 1, 2]
    assert PeriodicRuns().find(docs.limit(0)).collect() == []
