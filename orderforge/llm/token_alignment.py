"""Alignment of the tokens that two tokenisers cut the same texts into.

Both tokenisers cover the bytes of a text without gaps. All tokens of both are sorted by their start, and a
running maximum of their ends tells where groups break: at each place that no token reaches beyond. Within a group,
tokens of the two sides whose bytes overlap are linked.

How often an id pair is linked is counted over all texts. The texts are dealt to blocks, each of which adds up its
own pairs before anything is shuffled, and gets back the totals of the pairs that it holds. So no task and no
broadcast ever holds the pairs of the whole corpus.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderforge.llm.packing import ByteTokenizer

#: Tokens that are aligned at once.
CHUNK_TOKENS = 250_000

TOKENS = "block int, doc_id long, a_ids binary, b_ids binary"
PAIRS = "block int, a_id int, b_id int, links long"
MEASURES = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
)


class Vocabulary:
    """The bytes of each token of a vocabulary, and how to get from a text to its ids."""

    def __init__(self, tokens: list[bytes], encode):
        self.tokens, self.encode = tokens, encode
        self.sizes = np.array([len(t) for t in tokens])

    def covers(self, ids: list[int], text: bytes) -> bool:
        """Whether the tokens, put together, are the text."""
        return b"".join(map(self.tokens.__getitem__, ids)) == text


@cache
def byte_vocabulary(path: str) -> Vocabulary:
    """A byte-level BPE vocabulary file; texts get a leading space."""
    encoder = ByteTokenizer.at(path)
    tokens = [encoder.tokens.get(i, b"") for i in range(1 + max(encoder.tokens))]
    return Vocabulary(tokens, lambda text: encoder.plain_ids(" " + text))


@cache
def piece_vocabulary(path: str) -> Vocabulary:
    """A SentencePiece model, which adds the leading space itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    tokens = [
        bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        for i in range(model.get_piece_size())
    ]
    return Vocabulary(tokens, lambda text: model.encode(text, num_threads=1))


def id_type(vocabulary: Vocabulary) -> np.dtype:
    """The narrowest type for the ids of a vocabulary."""
    return np.min_scalar_type(len(vocabulary.tokens))


@dataclass(frozen=True)
class Aligned:
    """Tokens of neighbouring documents, A and B side by side: their groups and the links between them."""

    group: np.ndarray  # group of each token, those of A first
    link_a: np.ndarray  # place of the A token of each link
    link_b: np.ndarray

    @classmethod
    def of(cls, a_ends: np.ndarray, b_ends: np.ndarray) -> Aligned:
        """Align tokens that cover the same bytes, given where each of them ends."""
        a_starts, b_starts = (np.concatenate([[0], ends[:-1]])[: len(ends)] for ends in (a_ends, b_ends))
        starts, ends = np.concatenate([a_starts, b_starts]), np.concatenate([a_ends, b_ends])
        order = np.lexsort((ends, starts))
        reach = np.maximum.accumulate(ends[order])
        breaks = np.concatenate([[0], starts[order][1:] >= reach[:-1]])[: len(order)]
        group = np.empty(len(order), np.int64)
        group[order] = np.cumsum(breaks)
        # Each B token meets the A tokens from the first that ends behind its start to the last that starts before its end.
        first = np.searchsorted(a_ends, b_starts, "right")
        met = np.searchsorted(a_starts, b_ends, "left") - first
        link_b = np.repeat(np.arange(len(b_ends)), met)
        link_a = np.arange(len(link_b)) + np.repeat(first - (np.cumsum(met) - met), met)
        return cls(group, link_a, link_b)


@cache
def _digits(bits: int) -> np.ndarray:
    """A row of digits, filled up with zero bytes, for each number of so many bits."""
    numbers = np.arange(1 << bits).astype(f"S{len(str(1 << bits))}")
    return numbers.view(np.uint8).reshape(len(numbers), -1)


def _written(group: np.ndarray, ids: np.ndarray, n_a: int) -> tuple[np.ndarray, np.ndarray]:
    """All groups as text bytes ``a1,a2|b1;a3|b2,b3;`` and the end of each token's text, both in group order."""
    is_b = np.arange(len(ids)) >= n_a
    order = np.lexsort((is_b, group))
    group, is_b, ids = group[order], is_b[order], ids[order]
    mark = np.full(len(ids), ord(","), np.uint8)
    mark[:-1][is_b[1:] > is_b[:-1]] = ord("|")
    mark[:-1][group[1:] > group[:-1]] = ord(";")
    mark[-1:] = ord(";")
    digits = _digits(int(ids.max(initial=0)).bit_length())[ids]
    signs = np.concatenate([digits, mark[:, None]], axis=1)
    return signs[signs != 0], np.cumsum((digits != 0).sum(axis=1) + 1)


def _chunks(table: pa.Table, a: Vocabulary, b: Vocabulary) -> Iterator[tuple[pa.Table, list[np.ndarray], list[np.ndarray]]]:
    """Documents in runs of bounded size: their rows, how many ids of A and of B each row has, and all these ids."""
    sides = [("a_ids", id_type(a)), ("b_ids", id_type(b))]
    sizes = [pc.binary_length(table.column(c)).to_numpy().astype(np.int64) // t.itemsize for c, t in sides]
    upto = np.cumsum(sizes[0] + sizes[1])
    row = 0
    while row < len(upto):
        done = upto[row - 1] if row else 0
        to = max(row + 1, int(np.searchsorted(upto, done + CHUNK_TOKENS, "right")))
        part = table.slice(row, to - row)
        ids = [np.frombuffer(b"".join(part.column(c).to_pylist()), t).astype(np.int64) for c, t in sides]
        yield part, [n[row:to] for n in sizes], ids
        row = to


@dataclass(frozen=True)
class TokenAlignment:
    """Settings: the vocabulary files of the two tokenisers, which the workers can read, and the bytes of text in a block."""

    byte_bpe: str
    piece_bpe: str
    block_bytes: int = 16_000_000

    def _tokens(self, docs: DataFrame) -> DataFrame:
        """Ids of both tokenisers; none where they do not give the text back."""
        byte_bpe, piece_bpe = self.byte_bpe, self.piece_bpe

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            a, b = byte_vocabulary(byte_bpe), piece_vocabulary(piece_bpe)
            for batch in batches:
                columns = ([], [])
                for text in batch.column("text"):
                    text = text.as_py() or ""
                    whole = b" " + text.encode()
                    ids = [v.encode(text) if text else [] for v in (a, b)]
                    if not (a.covers(ids[0], whole) and b.covers(ids[1], whole)):
                        ids = [[], []]
                    for column, v, found in zip(columns, (a, b), ids, strict=True):
                        column.append(np.array(found, id_type(v)).tobytes())
                arrays = [batch.column("block"), batch.column("doc_id"), *(pa.array(c, pa.binary()) for c in columns)]
                yield pa.RecordBatch.from_arrays(arrays, ["block", "doc_id", "a_ids", "b_ids"])

        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + size // self.block_bytes)).cast("int")
        return docs.select(block.alias("block"), F.col("doc_id").cast("long"), "text").mapInArrow(encode, TOKENS)

    def align(self, docs: DataFrame) -> DataFrame:
        """Align the tokens of every document.

        ``docs`` has doc_id and text; other columns may have any name. Returns a row for each row of ``docs``:

        * n_a, n_b: tokens of the byte-level and of the piece tokeniser
        * n_groups, groups_sha256: the groups, and a digest of their ids written as ``a1,a2|b1;a3|b2,b3``
        * n_links: pairs of tokens whose bytes overlap
        * n_best: links to the A id that the B id is linked with most often in all documents, ties included
        * count_sum: over the links, how often their id pair is linked in all documents

        Texts that are NULL, empty or not given back by a tokeniser have no tokens: zeros and an empty digest.
        Repeated rows each count.
        """
        byte_bpe, piece_bpe = self.byte_bpe, self.piece_bpe

        def count_links(table: pa.Table) -> pa.Table:
            a, b = byte_vocabulary(byte_bpe), piece_vocabulary(piece_bpe)
            codes, times = np.empty(0, np.int64), np.empty(0, np.int64)
            for _, _, (a_ids, b_ids) in _chunks(table, a, b):
                links = Aligned.of(np.cumsum(a.sizes[a_ids]), np.cumsum(b.sizes[b_ids]))
                found, n = np.unique(a_ids[links.link_a] * len(b.tokens) + b_ids[links.link_b], return_counts=True)
                codes, places = np.unique(np.concatenate([codes, found]), return_inverse=True)
                times = np.bincount(places, np.concatenate([times, n]), len(codes)).astype(np.int64)
            block = np.full(len(codes), table.column("block")[0].as_py(), np.int32)
            a_id, b_id = (x.astype(np.int32) for x in np.divmod(codes, len(b.tokens)))
            return pa.table({"block": block, "a_id": a_id, "b_id": b_id, "links": times})

        def measure(table: pa.Table, known: pa.Table) -> pa.Table:
            a, b = byte_vocabulary(byte_bpe), piece_vocabulary(piece_bpe)
            codes = known.column("a_id").to_numpy().astype(np.int64) * len(b.tokens) + known.column("b_id").to_numpy()
            order = np.argsort(codes)
            codes = codes[order]
            total, best = (known.column(c).to_numpy()[order] for c in ("total", "best"))
            parts = [_measured(*chunk, a, b, codes, total, best) for chunk in _chunks(table, a, b)]
            return pa.concat_tables(parts)

        tokens = self._tokens(docs)
        pairs = tokens.groupBy("block").applyInArrow(count_links, PAIRS)
        totals = pairs.groupBy("b_id", "a_id").agg(F.sum("links").alias("total"))
        most = F.max("total").over(Window.partitionBy("b_id"))  # a B id meets at most all ids of A
        totals = totals.withColumn("best", (F.col("total") == most).cast("long"))
        known = pairs.select("block", "a_id", "b_id").join(totals, ["b_id", "a_id"])
        return tokens.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(measure, MEASURES)


def _measured(docs: pa.Table, sizes: list, ids: list, a: Vocabulary, b: Vocabulary, codes, total, best) -> pa.Table:
    """The result rows of some documents, given the totals of all id pairs that they hold, sorted by their code."""
    (n_a, n_b), (a_ids, b_ids) = sizes, ids
    links = Aligned.of(np.cumsum(a.sizes[a_ids]), np.cumsum(b.sizes[b_ids]))
    text, ends = _written(links.group, np.concatenate([a_ids, b_ids]), len(a_ids))
    cuts = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(n_a + n_b)])]
    written = text.tobytes()
    spans = zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)
    digests = [hashlib.sha256(written[i : j - 1]).hexdigest() if j > i else "" for i, j in spans]
    # A group holds at least one A token, the first of which opens it.
    a_group = links.group[: len(a_ids)]
    opens = np.concatenate([[1], a_group[1:] > a_group[:-1]])[: len(a_ids)]
    place = np.searchsorted(codes, a_ids[links.link_a] * len(b.tokens) + b_ids[links.link_b])
    row_of_b = np.repeat(np.arange(len(n_b)), n_b)[links.link_b]

    def per_row(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[np.concatenate([[0], np.cumsum(sizes)])])

    n_links = np.bincount(row_of_b, minlength=len(n_b))
    return pa.table(
        {
            "doc_id": docs.column("doc_id"),
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": per_row(opens, n_a),
            "n_links": n_links,
            "n_best": per_row(best[place], n_links),
            "count_sum": per_row(total[place], n_links),
            "groups_sha256": pa.array(digests, pa.string()),
        }
    )


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the 50k byte-level and the 32k piece vocabulary over all ``documents``."""
    folder = os.environ["TOKENIZER_DIR"]
    alignment = TokenAlignment(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return alignment.align(spark.read.parquet(f"{data_dir}/documents.parquet"))
