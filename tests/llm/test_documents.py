"""Document operators against brute force, over small rows that the tests make up."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from orderforge.llm.language import LanguageModel
from orderforge.llm.licenses import LicenseScan
from orderforge.llm.mixing import Mixing, ranks, reversed_bits
from orderforge.llm.near_duplicates import NearDuplicates
from orderforge.llm.packing import ByteTokenizer, Packing, best_fit, lower_bound
from orderforge.llm.quality import QualityRules
from orderforge.llm.repeated_passages import RepeatedPassages
from orderforge.llm.toxicity import ToxicityTraining

SCHEMA = "doc_id long, text string, lang string, source string, set_key string, at string"


def prose(seed, n, words="alpha beta gamma delta epsilon zeta eta theta iota kappa".split()):
    pick = random.Random(seed)
    return [f"{pick.choice(words)}{pick.randrange(400)}" for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, and NULL, blank, short, long and non-ASCII texts."""
    base, passage = prose(0, 300), prose(1, 60)
    texts = [" ".join(base), "\n".join(base), " ".join(base[:-9]), None, "", " \t\n", "One two", "one  TWO", "é" * 3_000]
    for i in range(12):
        near = list(base)
        near[20 * i + 5] = f"edit{i}"
        texts.append(" ".join(near))
        texts.append(" ".join(prose(100 + i, 40 + i) + passage + prose(200 + i, 30)))
    texts.append(" ".join(prose(7, 30_000)))
    texts.append(" ".join(prose(8, 40) * 3))
    return [(i, t, "en" if i % 2 else None, ["a", "b", None][i % 3], "x", "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def words(text):
    return (text or "").encode().split()


def test_near_duplicates_equal_brute_force(docs, rows):
    sets = {}
    for row in rows:
        w = words((row[1] or "").lower() if (row[1] or "").isascii() else row[1])
        sets[row[0]] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
                    component[a] = component[b] = min(component[a], component[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in NearDuplicates().components(docs).collect()}
    assert got == {i: (len(s), component[i], component[i] == i) for i, s in sets.items()}


def test_repeated_passages_equal_brute_force(docs, rows):
    starts, want = Counter(), {}
    for row in rows:
        w = words(row[1])
        starts.update(tuple(w[i : i + 35]) for i in range(len(w) - 34))
    for row in rows:
        w = words(row[1])
        gone = {j for i in range(len(w) - 34) if starts[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
        want[row[0]] = (len(w), len(gone), hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in RepeatedPassages().digest(docs).collect()}
    assert got == want
    left = {r.doc_id: r.text for r in RepeatedPassages().remove(docs).collect()}
    assert {i: len(words(t)) for i, t in left.items()} == {i: n - gone for i, (n, gone, _) in want.items()}
    assert left[6] == "One two" and left[3] is None


def test_schedule_ranks_count_earlier_points():
    points = reversed_bits(np.arange(64), 6)
    for first, end in ((0, 64), (5, 6), (11, 40)):
        at = np.flatnonzero((points >= first) & (points < end))
        assert ranks(at, np.full(len(at), first), np.full(len(at), end), 6).tolist() == list(range(len(at)))


def test_mix_meets_targets(docs, rows):
    got = Mixing(block_words=64).mix(docs).collect()
    assert sorted(r.doc_id for r in got) == [row[0] for row in rows]
    assert all(r["size"] == len(words(rows[r.doc_id][1])) and r.taken <= 2 * r["size"] for r in got)
    taken, targets = defaultdict(int), {}
    for r in got:
        taken[rows[r.doc_id][3]] += r.taken
        targets[rows[r.doc_id][3]] = r.target
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r["size"] for r in got))
    mixed = Mixing(block_words=64).documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(words(r.text)) for r in mixed.collect()) == sum(taken.values())


def test_packing_round_trip(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    full = ByteTokenizer.at(path).full
    pieces = Packing(pieces_per_partition=10).pack(docs, path).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for row in rows:
        ids = np.array([*full.encode(row[1] or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted(by_doc[row[0]], key=lambda p: p.piece)
        assert [p.start for p in own] == np.cumsum([0, *[p.length for p in own]])[:-1].tolist()
        assert sum(p.length for p in own) == len(ids) and all(p.length == 2048 for p in own[1:])
        assert all(p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes()) for p in own)
    for held in by_sequence.values():
        end = 0
        for p in sorted(held, key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= 2048
    lengths = np.array([p.length for p in pieces])
    assert len(by_sequence) <= lower_bound(lengths, 2048) + 1


def test_special_tokens_in_a_text_keep_their_ids():
    tokenizer = ByteTokenizer.at(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ("a <|endoftext|> b", "tabs\t\t and   spaces \n\n x", "naïve 東京 🙂 it's 1234", " "):
        assert tokenizer.ids(text).tolist() == tokenizer.full.encode(text, add_special_tokens=False).ids


def test_lower_bound_holds():
    lengths = np.array([60, 60, 60, 50, 50, 40, 10])
    bins, _ = best_fit(lengths, 100)
    assert lower_bound(lengths, 100) == bins.max() + 1 == 4


def test_quality_counts_and_hosts(spark):
    clean = [(i, " ".join(prose(i, 80)), "good") for i in range(20)]
    signs = [(100 + i, " ".join(f"{w}###" for w in prose(i, 80)), "bad") for i in range(20)]
    odd = [(200, None, None), (201, "a b c\na b c\n\na b c", None), (202, " ".join(prose(3, 80)), "bad")]
    docs = spark.createDataFrame([*clean, *signs, *odd], "doc_id long, text string, host string")
    got = {r.doc_id: r for r in QualityRules().judge(docs).collect()}
    assert all(got[i].kept for i in range(20)) and not any(got[100 + i].kept for i in range(20))
    assert got[202].kept and got[202].host_rate > 0.5 and got[100].n_symbols == 240
    assert (got[201].n_words, got[201].n_dup_lines, got[201].n_repeat_words) == (9, 2, 9)
    assert got[200].base_failed and got[200].n_words == 0


def test_language_on_held_out_texts(spark):
    texts = {"en": "the house is on the hill and they were there with", "de": "das haus ist auf dem hügel und sie waren nicht dort"}
    rows = [(i, " ".join(random.Random(i).choices(texts[lang].split(), k=30)), lang) for i, lang in enumerate(["en", "de"] * 30)]
    docs = spark.createDataFrame([*rows, (90, None, "en"), (91, "12 !?", "de"), (92, "x", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in LanguageModel.fit(docs.where("doc_id < 40")).predict(docs).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert [got[i].lang_pred for i in (90, 91)] == ["und", "und"] and got[92].lang_pred in texts
    emoji = LanguageModel.fit(docs).predict(spark.createDataFrame([(1, "😀😀 🎉🚀")], "doc_id long, text string")).first()
    assert (emoji.lang_pred, emoji.score) == ("und", 0.0)
    nothing = LanguageModel.fit(docs.where("false")).predict(docs).collect()
    assert {(r.lang_pred, r.score) for r in nothing} == {("und", 0.0)}


def test_toxicity_on_held_out_texts(spark):
    # The insults are invented word stems, made up for this test.
    rows = [(i, " ".join(prose(i, 60) + ([f"zorkel{j}{i}" for j in range(4)] if i % 3 == 0 else []))) for i in range(240)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(160)] + [(None, 1), (5_000, None)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in ToxicityTraining().fit(docs, labels).score(docs, ["doc_id"]).collect()}
    assert all((got[i] >= 0.7) == (i % 3 == 0) for i in range(160, 240))
    assert got[900] < 0.5 and got[901] < 0.5
    assert ToxicityTraining().fit(docs, labels.where("false")).score(docs, ["doc_id"]).count() == 242


def test_licenses(spark):
    rows = [
        (1, " ".join(prose(1, 50)) + "\nReleased under the MIT License. " + " ".join(prose(2, 50))),
        (2, "This work is licensed under the GNU General Public License, version 3."),
        (3, "The license of a driver is under review, released by the office."),
        (4, None),
        (5, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.license) for r in LicenseScan().scan(docs).collect()} == {(1, "MIT"), (2, "GPL-3.0")}
    assert LicenseScan().scan(docs, {}).count() == 0


def test_licenses_in_a_very_long_text(spark):
    text = " ".join(f"w{i}" for i in range(400_000))
    docs = spark.createDataFrame([(1, f"{text} Released under the MIT License. {text}"), (2, text)], "doc_id long, text string")
    assert [(r.doc_id, r.license) for r in LicenseScan().scan(docs).collect()] == [(1, "MIT")]


def test_licenses_that_share_most_words(spark):
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the conditions are met: "
    bsd += "2. Redistributions in binary form must reproduce the above notice in the documentation and/or other materials provided with the distribution. "
    third = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    third += "derived from this software without specific prior written permission. "
    end = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS"
    gnu = "modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License"
    texts = {
        bsd + end: {"BSD-2-Clause"},
        bsd + third + end: {"BSD-3-Clause"},
        "licensed under the GNU General Public License, version 2": {"GPL-2.0"},
        gnu.format("", 2): {"GPL-2.0"},
        gnu.format("", 3): {"GPL-3.0"},
        gnu.format("Lesser ", "2.1"): {"LGPL-2.1"},
        gnu.format("Affero ", 3): {"AGPL-3.0"},
        "subject to the terms of the Mozilla Public License, v. 2.0.": {"MPL-2.0"},
        "// SPDX-License-Identifier: MIT": {"MIT"},
        "# SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0) OR Zlib\nimport os": {"GPL-2.0", "Zlib"},
        "Licensed under CC BY-SA 4.0": {"CC-BY-SA-4.0"},
    }
    found = defaultdict(set)
    for r in LicenseScan().scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        found[r.doc_id].add(r.license)
    assert [found[i] for i in range(len(texts))] == list(texts.values())


def test_empty_tables(docs):
    none = docs.where("false")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (
        NearDuplicates().components(none),
        RepeatedPassages().digest(none),
        Mixing().mix(none),
        Packing().pack(none, path),
        QualityRules().judge(none.withColumnRenamed("source", "host")),
        LicenseScan().scan(none),
    ):
        assert result.count() == 0
