"""Periodic runs of words in texts: stretches that repeat themselves, such as looping or pasted passages.

A text is read word by word. Each distance at which words equal earlier ones is a diagonal, and as long as they
do, the length of its match grows. A diagonal that ends with a sufficient match is a run. Diagonals are sparse:
every run holds several neighbouring words that recur at its period, so only earlier occurrences of that many
words open one. Within a run, longer distances that repeat it are not opened, so one word repeated a million
times costs as much as a text without a pattern.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderforge.llm.textblocks import mix, text_chunks, window_hashes

RUNS = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
RUN = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def periodic_runs(words: list[int], windows: list[int], width: int, min_words: int) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a text, by start and period.

    ``windows[i]`` stands for the ``width`` words that end with word i; it is negative if they occur once only.
    """
    earlier: dict[int, list[int]] = defaultdict(list)
    began: dict[int, int] = {}  # the first word of each open diagonal's match
    found: dict[tuple[int, int], int] = {}

    def close(period: int, end: int) -> None:
        start = began.pop(period) - period
        if end - start >= max(min_words, 2 * period):
            # The same stretch also repeats at multiples of its period.
            found[start, end] = min(period, found.get((start, end), period))

    for i, window in enumerate(windows):
        ended = [period for period in began if words[i - period] != words[i]]
        for period in ended:
            close(period, i)
        if window < 0:
            continue
        places = earlier[window]
        opening = places
        if began and not ended:
            shortest = min(began)
            # Both windows within the shortest run, further apart than its period: nothing new before it ends.
            outside = bisect_left(places, began[shortest] - shortest + width - 1)
            opening = places[:outside] + places[bisect_left(places, i - shortest + 1, outside) :]
        for place in opening:
            period = i - place
            if period not in began:
                first = i - width + 1
                while first > period and words[first - 1] == words[first - 1 - period]:
                    first -= 1
                began[period] = first
        places.append(i)
    for period in list(began):
        close(period, len(words))
    return sorted((start, end - start, period) for (start, end), period in found.items())


@dataclass(frozen=True)
class PeriodicRuns:
    """Settings: the words that a run has at least; it also has at least twice its period."""

    min_words: int = 12

    def find(self, docs: DataFrame) -> DataFrame:
        """Find the runs of every text.

        ``docs`` has doc_id and text; other columns may have any name. Words are separated by spaces, tabs and line
        breaks. A run is a stretch of words with a smallest period, which no neighbouring word continues. Returns a row
        for each row of ``docs``, repeated ones included: ``runs`` (start, length and period in words, by start and period)
        and ``collapsed``, the text with one space between words and only the first period of each run. NULL and empty
        texts have no run and an empty text.
        """
        min_words = self.min_words
        width = (min_words + 1) // 2  # a run repeats so many words at least, whatever its period

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in text_chunks(batches):
                hashes = chunk.word_hashes()
                # Windows of different texts never count as the same.
                keys = window_hashes(hashes, width) ^ mix(chunk.rows[width - 1 :].astype(np.uint64))
                _, window, times = np.unique(keys, return_inverse=True, return_counts=True)
                window = np.concatenate([np.full(width - 1, -1), np.where(times[window] > 1, window, -1)])
                runs, texts = [], []
                for row, text in enumerate(chunk.batch.column("text")):
                    a, b = int(chunk.first[row]), int(chunk.first[row + 1])
                    window[a : min(a + width - 1, b)] = -1  # these begin in the text before
                    words = (text.as_py() or "").encode().split()
                    found = []
                    if (window[a:b] >= 0).any():
                        found = periodic_runs(hashes[a:b].tolist(), window[a:b].tolist(), width, min_words)
                    if found:
                        keep = np.ones(b - a, bool)
                        for start, length, period in found:
                            keep[start + period : start + length] = False
                        words = [words[i] for i in np.flatnonzero(keep).tolist()]
                    runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                    texts.append(b" ".join(words).decode())
                columns = [chunk.batch.column("doc_id"), pa.array(runs, RUN), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

        return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(find, RUNS)
