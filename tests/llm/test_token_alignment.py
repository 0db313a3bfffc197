"""Token alignment against a plain version that compares all tokens. The texts are made up for the test."""

import hashlib
import os
from collections import Counter

import pytest

from orderforge.llm.packing import ByteTokenizer
from orderforge.llm.token_alignment import TokenAlignment, byte_vocabulary, piece_vocabulary

TEXTS = [
    "The tokenisers disagree about unbelievable words, numbers like 31415 and naïve façades.",
    "The tokenisers agree about the the the the.",
    "", None, " ", "\n\n\ttabs  and   spaces \n", "emoji 🙂🙃 and 漢字", "a <|endoftext|> b </s> <0x41>",
    "a literal ▁ sign is not given back", "x", "x", "é" * 50, "end" + " " * 3000 + "start",
]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain(texts, paths):
    """Rows as ``align`` returns them, by comparing every A token with every B token."""
    a, b = byte_vocabulary(paths[0]), piece_vocabulary(paths[1])
    rows, counts = [], Counter()
    for text in texts:
        sides = []
        for v in (a, b):
            ids, at, tokens = v.encode(text) if text else [], 0, []
            for i in ids:
                tokens.append((i, at, at + len(v.tokens[i])))
                at += len(v.tokens[i])
            if b"".join(v.tokens[i] for i in ids) != (b" " + text.encode() if text else b""):
                sides = [[], []]
                break
            sides.append(tokens)
        links = [(x[0], y[0]) for x in sides[0] for y in sides[1] if x[1] < y[2] and y[1] < x[2]]
        counts.update(links)
        rows.append((sides, links))
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    out = []
    for (left, right), links in rows:
        ends = sorted({e for _, _, e in left} & {e for _, _, e in right})
        groups, start = [], 0
        for end in ends:
            inside = [",".join(str(i) for i, s, _ in side if start <= s < end) for side in (left, right)]
            groups.append("|".join(inside))
            start = end
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        n_best = sum(counts[x] == best[x[1]] for x in links)
        out.append((len(left), len(right), len(groups), len(links), n_best, sum(counts[x] for x in links), digest))
    return out


@pytest.mark.parametrize("block_bytes", [16_000_000, 200])
def test_equals_comparing_all_tokens(spark, paths, block_bytes):
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a string")
    got = TokenAlignment(*paths, block_bytes=block_bytes).align(docs).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == plain(TEXTS, paths)
    assert [r.doc_id for r in got] == list(range(len(TEXTS)))


def test_repeated_rows_and_no_rows(spark, paths):
    align = TokenAlignment(*paths).align
    twice = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, None)], "doc_id long, text string")
    got = align(twice).collect()
    assert sorted(tuple(r)[1:] for r in got) == sorted(plain(["one two", "one two", None], paths))
    assert align(twice.limit(0)).collect() == []


def test_long_texts_get_the_ids_of_the_vocabulary_file(paths):
    tokenizer = ByteTokenizer.at(paths[0])
    for part in [" ", "\n", "a", "1", "!"]:
        text = "before" + part * 1_000_000 + "after"
        assert tokenizer.ids(text).tolist() == tokenizer.full.encode(text, add_special_tokens=False).ids
    for text in [" " * 2000, "a" + "\n" * 1500 + " b", "a" + " " * 1500 + "\n" + "b" + "\t" * 1200]:
        assert tokenizer.ids(text).tolist() == tokenizer.full.encode(text, add_special_tokens=False).ids
