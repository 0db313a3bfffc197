"""Packing of tokenised documents into sequences of fixed length.

Documents are cut only if they are longer than a sequence; the first piece takes the
odd length, so all others fill a sequence. All pieces are packed by best-fit decreasing,
partition by partition. A lower bound from dual-feasible functions certifies how many
sequences a partition needs. It gives up the sequences it has beyond that, the least
filled ones, and one more for the gap that rounding leaves. Their pieces are exchanged:
dealt to fewer partitions and packed again, until one partition takes what is left.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The tokeniser's split pattern, of which the rank-based encoder needs a copy.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A run of white space so long that the split pattern's look-ahead could exhaust the rank-based encoder's stack.
LONG_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{1000,}")

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


class ByteTokenizer:
    """Ids of a byte-level BPE vocabulary file, as its own library gives them.

    Texts are encoded with the same merges by a faster library. Texts that name one of the
    vocabulary's special tokens go to the file's own library.
    """

    _loaded: dict[str, ByteTokenizer] = {}

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.full = Tokenizer.from_file(path)
        self.special = [t.content for t in self.full.get_added_tokens_decoder().values()]
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in printable} | {
            chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(printable))
        }
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        ranks = {bytes(letters[c] for c in t): i for t, i in vocabulary.items() if t not in self.special}
        self.tokens = {i: token for token, i in ranks.items()}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    @classmethod
    def at(cls, path: str) -> ByteTokenizer:
        """One tokeniser for each worker process."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def plain_ids(self, text: str) -> list[int]:
        """Ids of a text in which the strings of special tokens are ordinary text.

        The split pattern takes a run of white space as one part, but for its last sign if more text
        follows, so a long run can be encoded by itself.
        """
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text):
            cut = run.end() - (run.end() < len(text))
            ids += self.fast.encode_ordinary(text[at : run.start()])
            ids += self.full.encode(text[run.start() : cut], add_special_tokens=False).ids
            at = cut
        return ids + self.fast.encode_ordinary(text[at:]) if at else self.fast.encode_ordinary(text)

    def ids(self, text: str) -> np.ndarray:
        if any(token in text for token in self.special):
            return np.array(self.full.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(self.plain_ids(text), "<u4")


def tokenized_pieces(docs: DataFrame, tokenizer: str, sequence: int, end_id: int) -> DataFrame:
    """Cut each document's ids, with ``end_id`` after them, into pieces of at most ``sequence``."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteTokenizer.at(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.append(encoder.ids(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                cuts = [0, *range(len(ids) % sequence or sequence, len(ids) + 1, sequence)]
                for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECE)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that any packing of these lengths needs.

    For each k up to half the capacity, the dual-feasible function counts lengths over
    capacity - k as full sequences, leaves lengths under k out and keeps the others.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    k = np.arange(1, capacity // 2 + 1)
    large = number[capacity] - number[capacity - k]
    middle = total[capacity - k] - total[k - 1]
    return int((large - (-middle // capacity)).max(initial=0))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin and the offset in it of each length."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    some, opened = 0, 0  # bit r of `some`: a bin with r tokens left is open
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = some >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            where = free[left].pop()
            if not free[left]:
                some &= ~(1 << left)
        else:
            left, where = capacity, opened
            opened += 1
        bins[i], offsets[i] = where, capacity - left
        left -= length
        if left:
            free[left].append(where)
            some |= 1 << left
    return bins, offsets


@dataclass(frozen=True)
class Packing:
    """Settings: tokens of a sequence, the id after each document, and the pieces that one task packs."""

    sequence: int = 2048
    end_id: int = 0
    pieces_per_partition: int = 100_000

    def _packed(self, pieces: DataFrame, partitions: int, level: int) -> DataFrame:
        """Pack each partition; ``exchange`` marks the sequences that its bound says are too many,
        and one more, as the least filled sequences of several partitions may fit together."""
        capacity = self.sequence

        def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            held = [batch for batch in batches if len(batch)]
            if not held:
                return
            items = pd.concat(held, ignore_index=True)
            lengths = items["length"].to_numpy()
            bins, offsets = best_fit(lengths, capacity)
            filled = np.bincount(bins, lengths)
            gap = len(filled) - lower_bound(lengths, capacity)
            exchange = np.zeros(len(filled), bool)
            exchange[np.argsort(filled, kind="stable")[: gap + 1]] = True
            exchange &= filled < capacity
            first = (level << 56) + (int(items["part"].iloc[0]) << 28)
            yield items.drop(columns="part").assign(sequence_id=first + bins, offset=offsets, exchange=exchange[bins])

        dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", F.lit(level)), F.lit(partitions)))
        return dealt.repartition(partitions, "part").mapInPandas(pack, f"{PIECE}, sequence_id long, offset long, exchange boolean")

    def pack(self, docs: DataFrame, tokenizer: str) -> DataFrame:
        """Place every document in a sequence.

        ``docs`` has doc_id and text; ``tokenizer`` is the path of a byte-level BPE vocabulary file
        that the workers can read. Returns a row for each piece: doc_id, piece (from 0), start (ids of its document
        before it), length, ids_crc32, sequence_id and offset (its place in the sequence, without
        gaps). NULL and empty texts take one place, that of the closing id. Rows that repeat a
        doc_id are packed as documents of their own.
        """
        waiting = tokenized_pieces(docs, tokenizer, self.sequence, self.end_id).checkpoint()
        partitions, level, closed = None, 0, []
        while partitions != 1:
            wanted = max(1, -(-waiting.count() // self.pieces_per_partition))
            partitions = wanted if partitions is None else min(wanted, partitions - 1)
            packed = self._packed(waiting, partitions, level).checkpoint()
            closed.append(packed.where("not exchange") if partitions > 1 else packed)
            waiting, level = packed.where("exchange").drop("sequence_id", "offset", "exchange"), level + 1
        return reduce(DataFrame.union, closed).drop("exchange")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all ``documents`` into sequences of 2048 tokens of the 50k byte-level vocabulary."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return Packing().pack(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer)
