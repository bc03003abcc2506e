"""Stretches of a text that repeat with a fixed period, such as a phrase said over and over.

A run is a stretch of at least ``MIN_WORDS`` words in which words one period
apart are equal, for at least two periods, and which can't be made longer.  So
every word of a run occurs in it twice or more.  A word that occurs only once
in a text therefore splits it into segments that runs don't cross.  Within a
segment other words may now occur only once and split it further, until no
such word is left.  Little of ordinary prose survives.

The surviving segments are scanned lag by lag.  Two stretches that are equal
over at least a lag's length hold an aligned block of a quarter of that length
or more, so that only blocks have to be compared: the work for all lags
together grows little faster than the segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from screenframe.llm.words import joined, numbered, words_of

MIN_WORDS = 12
RESULT = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def segments(words: np.ndarray, min_words: int = MIN_WORDS) -> Iterator[tuple[int, int]]:
    """(start, end) of the stretches of at least ``min_words`` words in which every word occurs twice or more.

    After a split, only words with another occurrence in what was cut off can
    have become too rare in the longest part, so that part isn't searched again.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    same = words[order[1:]] == words[order[:-1]]
    before, after = np.full(n, -1), np.full(n, n)
    before[order[1:][same]], after[order[:-1][same]] = order[:-1][same], order[1:][same]
    open_ = [(0, n, np.arange(n))]
    while open_:
        start, end, suspects = open_.pop()
        if end - start < min_words:
            continue
        rare = np.unique(suspects[(before[suspects] < start) & (after[suspects] >= end)])
        if not len(rare):
            yield start, end
            continue
        starts, ends = np.append(start, rare + 1), np.append(rare, end)
        longest = int(np.argmax(ends - starts))
        a, b = int(starts[longest]), int(ends[longest])
        touched = np.concatenate([after[start:a], before[b:end]])
        open_.append((a, b, touched[(touched >= a) & (touched < b)]))
        for part in np.flatnonzero(ends - starts >= min_words):
            if part != longest:
                open_.append((int(starts[part]), int(ends[part]), np.arange(starts[part], ends[part])))


def scan(words: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows (start, length, period) of all runs of a segment, by start, then period."""
    n, size = len(words), 1
    # names[k][i] stands for the 2**k words from i on; -1 where the segment ends before.
    names = [np.append(words, -1)]
    found = [np.zeros((0, 3), np.int64)]
    while 2 * size - 1 <= n // 2:
        lags = np.arange(2 * size - 1, min(4 * size - 2, n // 2) + 1)
        blocks = np.arange(0, n - size + 1, size)
        name = names[-1]
        equal = np.zeros((len(lags), len(blocks) + 2), bool)
        equal[:, 1:-1] = name[blocks] == name[np.minimum(blocks + lags[:, None], n)]
        row, first = np.nonzero(equal[:, 1:] & ~equal[:, :-1])
        last = np.nonzero(equal[:, :-1] & ~equal[:, 1:])[1]
        # Both ends of a row of equal blocks are less than a block away from those of the equal stretch.
        lag, start, end = lags[row], blocks[first], (last - 1) * size + size
        for k in range(len(names) - 2, -1, -1):
            end = end + (names[k][np.minimum(end, n)] == names[k][np.minimum(end + lag, n)]) * (end + lag < n) * (1 << k)
            back = start - (1 << k)
            start = np.where((back >= 0) & (names[k][back] == names[k][back + lag]), back, start)
        long = end - start >= np.maximum(lag, min_words - lag)
        found.append(np.column_stack([start, end - start + lag, lag])[long])
        following = np.full(n + 1, -1)
        if n >= 2 * size:
            following[: n - 2 * size + 1] = joined(name[: n - 2 * size + 1], name[size : n - size + 1])
        names.append(following)
        size *= 2
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch also repeats with the multiples of its period; the smallest counts.
    smallest = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_of(words: list[bytes], min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows (start, length, period) of all runs of a text's words, by start, then period."""
    numbers = numbered(words)
    parts = [scan(numbers[a:b], min_words) + [a, 0, 0] for a, b in segments(numbers, min_words)]
    runs = np.concatenate([np.zeros((0, 3), np.int64), *parts])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """``words`` without those that a run contains after its first period."""
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def periodic_runs(text: Column, min_words: int = MIN_WORDS) -> Column:
    """``runs`` of a text, by start, then period, and the text ``collapsed`` to the first period of each.

    Words are numbered from 0 and cut at ASCII white space; the collapsed text
    joins them by single spaces.  Null, empty and blank texts have no runs and
    collapse to an empty text.  Texts are processed whole, whatever their length.
    """

    @F.arrow_udf(RESULT)
    def found(texts: pa.Array) -> pa.Array:
        runs, ends, collapsed = [np.zeros((0, 3), np.int64)], [0], []
        for value in texts:
            words = words_of(value.as_py())
            runs.append(runs_of(words, min_words))
            ends.append(ends[-1] + len(runs[-1]))
            collapsed.append(b" ".join(collapse(words, runs[-1])).decode())
        fields = [pa.array(column) for column in np.concatenate(runs).T]
        values = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
        return pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.string())], ["runs", "collapsed"])

    return found(text)
