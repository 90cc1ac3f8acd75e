"""Stretches of a text in which a passage is repeated over and over.

A run is a stretch of words that repeats with a period, as long as possible.
Every run contains a Lyndon word as long as its period, and that word is the
longest Lyndon word at its place under one of two orders of the words: some
order or its reverse. Those longest Lyndon words fall out of the first phase of
a grouping suffix sorter, which is run once under each order. Each one that is
followed by its own copy is then extended to both sides as far as the period
holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import mix, schema_with, stretch_hashes, sums_of
from orderloom.session import ship_package

LEAST_WORDS = 24
LEAST_PERIODS = 3


def lyndon_lengths(order: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word at each place of a sequence of numbers.

    Suffixes are grouped by their first number, and groups are taken from the
    highest to the lowest. Taking a group removes its suffixes; the next one
    left to the right of a suffix is then the first smaller one, where its
    Lyndon word ends. The one left before it has that word as a continuation and
    moves to a new group just above its old one, the higher the more often the
    word follows.
    """
    n = len(order)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    places = np.argsort(order, kind="stable")
    edges = np.flatnonzero(np.diff(order[places])) + 1
    members = [part.tolist() for part in np.split(places, edges)]
    group = np.empty(n, np.int64)
    group[places] = np.repeat(np.arange(len(members)), [len(m) for m in members])
    group = group.tolist()
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    lengths, g = [0] * n, len(members) - 1
    while g >= 0:
        followed: dict[int, int] = {}
        for i in members[g]:
            if group[i] == g:  # else it has moved on to another group
                p, q = before[i], after[i]
                lengths[i] = q - i
                if q < n:
                    before[q] = p
                if p >= 0:
                    after[p] = q
                    followed[p] = followed.get(p, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for p, times in followed.items():
            moved.setdefault((times, group[p]), []).append(p)
        for times, old in sorted(moved, reverse=True):
            new, high = len(members), above[old]
            members.append(moved[times, old])
            below.append(old)
            above.append(high)
            above[old] = new
            below[high] = new
            for p in members[new]:
                group[p] = new
        members[g] = []
        g = below[g]
    return np.array(lengths, np.int64)


def common_length(sums: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many words from a on equal those from b on, at most ``most``; to the left when ``step`` is -1."""
    low, high = np.zeros(len(a), np.int64), most.copy()
    while (low < high).any():
        mid = (low + high + 1) // 2
        x, y = (a, b) if step > 0 else (a - mid, b - mid)
        same = stretch_hashes(sums, x, x + mid) == stretch_hashes(sums, y, y + mid)
        low, high = np.where(same, mid, low), np.where(same, high, mid - 1)
    return low


def find_runs(words: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs in a sequence of numbers, sorted by start and period.

    Runs have at least 24 words and three periods.
    """
    n, none = len(words), np.zeros((0, 3), np.int64)
    sums = sums_of(mix(words.astype(np.uint64) + np.uint64(1)))
    # A run repeats at least 16 words of its own; a text that never does has none.
    again = LEAST_WORDS - LEAST_WORDS // LEAST_PERIODS
    starts = np.arange(max(0, n - again + 1))
    if n < LEAST_WORDS or len(np.unique(stretch_hashes(sums, starts, starts + again))) == len(starts):
        return none
    found = []
    for order in (words, -words):
        period, at = lyndon_lengths(order), np.arange(n)
        inside = at + 2 * period <= n
        at, period = at[inside], period[inside]
        twice = stretch_hashes(sums, at, at + period) == stretch_hashes(sums, at + period, at + 2 * period)
        at, period = at[twice], period[twice]
        end = at + period + common_length(sums, at, at + period, n - at - period, 1)
        start = at - common_length(sums, at, at + period, at, -1)
        found.append(np.stack([start, end - start, period], axis=1))
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * runs[:, 2])]
    return np.unique(runs[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]] if len(runs) else none


def collapse_runs(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs`` and ``collapsed`` to the rows of ``df``.

    Words are what stands between blanks and the control characters 0x09 to
    0x0D, numbered from 0. ``runs`` lists each run's start, length and smallest
    period, all in words. ``collapsed`` is the text with every run cut down to
    its first period: all words that no run contains after its first period,
    joined by single blanks. Null and empty texts have no runs and collapse to an
    empty text. Columns of ``df`` with these two names are replaced.
    """
    ship_package(df.sparkSession)
    df = df.drop(*{"runs", "collapsed"} - {text})
    schema = schema_with(df, runs="array<struct<start:long,length:long,period:long>>", collapsed="string")
    place = df.columns.index(text)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for content in batch.column(place).cast(pa.large_binary()):
                words = (content.as_py() or b"").split()
                # A word's number is the place where it first stands.
                found = find_runs(np.fromiter(map({}.setdefault, words, count()), np.int64, len(words)))
                if len(found):
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, found[:, 0] + found[:, 2], 1)
                    np.add.at(edges, found[:, 0] + found[:, 1], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found.tolist()])
                texts.append(b" ".join(words))
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            added = [pa.array(runs, kind), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=schema.names)

    return df.mapInArrow(collapse, schema)


def longest_run(runs: str) -> F.Column:
    """The run with the most repetitions (length, period, start); ties go to the smallest start, then period."""
    ranked = F.transform(runs, lambda r: F.struct(
        (-r["length"] / r["period"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))
    return F.array_min(ranked)
