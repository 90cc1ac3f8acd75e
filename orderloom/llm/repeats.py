"""Removing passages that stand in the corpus more than once.

Every string of 200 bytes that also starts anywhere else is covered for
removal. Sorting all suffixes of a corpus would copy it many times over, so
they are sorted only where a repeat is possible:

1. The strings of a text are represented by anchors: of its 32-byte grams,
   each string has the one with the smallest hash. Equal strings have equal
   anchors, so only anchors that occur again are followed up. Neighbouring
   strings share an anchor and together form a piece.
2. Pieces that occur again as a whole are repeats from end to end.
3. Pieces that only share their anchor are sorted suffix by suffix,
   deep-shallow: a multikey quicksort on eight bytes at a time orders the first
   32, and what still ties is ordered by a blind trie. Suffixes that agree in
   200 bytes end in the same leaf.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import prefix_sums, schema_with, stretch_hashes, text_slices
from orderloom.llm.groups import compare_in_groups, in_cells
from orderloom.session import scratch_root, ship_package

LENGTH = 200
GRAM = 32
SHALLOW = 32
# Pieces of one anchor that are sorted together in one task, at most twice as many.
BLOCK_PIECES = 20_000
PIECES = "t long, first int, more int, anchor long, piece long"


def anchored_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pieces of all texts: (text, first string's start, number of further strings, anchor hash, piece hash)."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    sums = prefix_sums(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = stretch_hashes(sums, at, at + GRAM)
    # The place in the low half makes the first of equal grams the smallest.
    least = (grams & ~np.uint64(0xFFFFFFFF)) | at.astype(np.uint64)
    span, wanted = 1, LENGTH - GRAM + 1
    while 2 * span <= wanted:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < wanted:
        least = np.minimum(least[: span - wanted], least[wanted - span :])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    size = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    begin = np.repeat(offsets[:-1], size)
    start = begin + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    if not len(start):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    own = anchor[start]
    new = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (begin[1:] != begin[:-1])]))
    last = np.concatenate([new[1:], [len(start)]]) - 1
    first, text = start[new], np.repeat(np.arange(len(size)), size)[new]
    more = start[last] - first
    return text, first - offsets[text], more, grams[own[new]], stretch_hashes(sums, first, first + more + LENGTH)


def merged_repeats(text: np.ndarray, first: np.ndarray, more: np.ndarray, anchor: np.ndarray,
                   piece: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join pieces that repeat within the same rows, so a word written a thousand times is one stretch, not a thousand.

    Returns the columns of the input: one piece of each kind, then the
    stretches known to repeat, with anchor and piece 0.
    """
    _, one, kind, n = np.unique(piece, return_index=True, return_inverse=True, return_counts=True)
    again = np.flatnonzero(n[kind] > 1)
    again = again[np.lexsort((first[again], text[again]))]
    doc, start, stop = text[again], first[again], first[again] + more[again]
    # Strings of one stretch start without a gap; its pieces are in order and do not overlap in their starts.
    new = np.ones(len(again), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > stop[:-1] + 1)
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(again)) - 1 if len(begin) else begin
    none = np.zeros(len(begin), np.uint64)
    return tuple(np.concatenate([a[one], b]) for a, b in (
        (text, doc[begin]), (first, start[begin]), (more, stop[end] - start[begin]), (anchor, none), (piece, none)))


class BlindTrie:
    """Orders byte strings of equal length by the first bytes in which they differ.

    Inner nodes hold only the place of that byte; a new string walks down
    without comparing, and one comparison at the leaf shows where it belongs.
    """

    def __init__(self, strings: list[bytes]):
        self.strings = strings
        self.numbers = [int.from_bytes(s) for s in strings]
        self.bits = 8 * len(strings[0])
        self.root: list | tuple = [0]
        for i in range(1, len(strings)):
            self._insert(i)

    def _insert(self, i: int) -> None:
        s, node, path = self.strings[i], self.root, []
        while type(node) is tuple:
            path.append(node)
            place, branches = node
            node = branches.get(s[place]) or next(iter(branches.values()))
        differ = self.numbers[i] ^ self.numbers[node[0]]
        if not differ:
            node.append(i)
            return
        place = (self.bits - differ.bit_length()) // 8
        below, above = self.root, None
        for inner in path:
            if inner[0] >= place:
                break
            above, below = inner, inner[1].get(s[inner[0]])
        if type(below) is tuple and below[0] == place:
            below[1][s[place]] = [i]
            return
        fork = (place, {self.strings[node[0]][place]: below, s[place]: [i]})
        if above is None:
            self.root = fork
        else:
            above[1][s[above[0]]] = fork

    def leaves(self) -> Iterator[list[int]]:
        """Numbers of the strings in sorted order; equal ones together."""
        stack = [self.root]
        while stack:
            node = stack.pop()
            if type(node) is tuple:
                stack += [node[1][b] for b in sorted(node[1], reverse=True)]
            else:
                yield node


def repeated_suffixes(data: np.ndarray, starts: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Which of the 200-byte strings at ``starts`` occur again in their group.

    ``data`` needs eight bytes beyond the last string.
    """
    word = np.zeros(len(data) - 7, np.uint64)
    for k in range(8):
        word = (word << np.uint64(8)) | data[k : len(data) - 7 + k]
    left = np.arange(len(starts))
    for depth in range(0, SHALLOW, 8):
        key = word[starts[left] + depth]
        order = np.lexsort((key, group))
        left, key, group = left[order], key[order], group[order]
        new = np.ones(len(left) + 1, bool)
        new[1:-1] = (key[1:] != key[:-1]) | (group[1:] != group[:-1])
        group = np.cumsum(new[:-1])
        tied = ~(new[:-1] & new[1:])
        left, group = left[tied], group[tied]
    again = np.zeros(len(starts), bool)
    raw = data.tobytes()
    edges = np.flatnonzero(np.diff(group, prepend=-1, append=-1)) if len(left) else []
    places, members = starts[left].tolist(), left.tolist()
    for a, b in zip(edges[:-1], edges[1:]):
        for leaf in BlindTrie([raw[p : p + LENGTH] for p in places[a:b]]).leaves():
            if len(leaf) > 1:
                again[[members[a + i] for i in leaf]] = True
    return again


def _sorted_pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Stretches of the pieces of a batch that are covered by repeated strings."""
    pieces, more = batch.column("bytes"), batch.column("more").to_numpy().astype(np.int64)
    data = np.frombuffer(b"".join(pieces.to_pylist()) + bytes(8), np.uint8)
    begin = np.cumsum(more + LENGTH) - more - LENGTH
    n = more + 1
    piece = np.repeat(np.arange(len(n)), n)
    offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    again = np.flatnonzero(repeated_suffixes(data, begin[piece] + offset, batch.column("cell").to_numpy()[piece]))
    if len(again):
        piece, offset = piece[again], offset[again]
        cut = np.concatenate([[True], (piece[1:] != piece[:-1]) | (offset[1:] != offset[:-1] + 1), [True]])
        a, b = np.flatnonzero(cut[:-1]), np.flatnonzero(cut[1:])
        first = batch.column("first").to_numpy()[piece[a]]
        yield pa.RecordBatch.from_arrays(
            [batch.column("t").take(pa.array(piece[a])), pa.array((first + offset[a]).astype(np.int32)),
             pa.array((first + offset[b] + LENGTH).astype(np.int32))], names=["t", "start", "stop"])


def remove_repeats(df: DataFrame, doc_id: str = "doc_id", text: str = "text", as_text: bool = False) -> DataFrame:
    """Add ``kept`` (the remaining bytes of each text) and ``removed`` (the stretches taken out, as byte offsets).

    All copies of a repeated passage go, the first one too. Strings are judged
    on the texts as given. A null text counts as empty and keeps its row; texts
    under 200 bytes stay as they are. Texts are identified by 64-bit hashes;
    existing columns named kept or removed are replaced. A stretch may end
    inside a letter of several bytes; with ``as_text``, kept is a string without
    such broken letters.
    """
    spark = df.sparkSession
    ship_package(spark)
    texts = df.select(F.xxhash64(text).alias("t"), F.col(text).alias("text"), F.col(doc_id).alias("doc_id"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            parts = []
            for row, _, data, offsets in text_slices(batch.column(1)):
                doc, *rest = anchored_pieces(data, offsets)
                if len(doc):
                    parts.append((row + doc, *rest))
            if parts:
                doc, first, more, anchor, piece = merged_repeats(*map(np.concatenate, zip(*parts)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[doc]), pa.array(first.astype(np.int32)), pa.array(more.astype(np.int32)),
                     pa.array(anchor.view(np.int64)), pa.array(piece.view(np.int64))],
                    names=["t", "first", "more", "anchor", "piece"])

    path = scratch_root(spark, "pieces")
    texts.select("t", "text").mapInArrow(find, PIECES).write.parquet(path)
    found = spark.read.schema(PIECES).parquet(path)
    known, pieces = found.where("anchor = 0 and piece = 0"), found.where("anchor != 0 or piece != 0")
    again = pieces.groupBy("anchor").count().where("count > 1").select("anchor")
    path = scratch_root(spark, "repeated-anchors")
    pieces.join(again, "anchor").write.parquet(path)
    pieces = spark.read.schema(PIECES).parquet(path)

    distinct = pieces.groupBy("anchor", "piece").agg(F.count("*").alias("n"), F.min(F.struct("t", "first", "more")).alias("one"))
    whole = pieces.join(distinct.where("n > 1").select("anchor", "piece"), ["anchor", "piece"])
    whole = whole.select(known.columns).union(known).select(
        "t", F.col("first").alias("start"), (F.col("first") + F.col("more") + LENGTH).alias("stop"))
    # Of the others, one of each kind is compared with the rest of its anchor.
    cells = in_cells(distinct.select("anchor", "piece", "one.*"), "anchor", "piece", BLOCK_PIECES)
    holders = texts.groupBy("t").agg(F.min("doc_id").alias("doc_id"))
    wanted = cells.groupBy("t").agg(F.collect_list(F.struct("cell", "first", "more")).alias("pieces")).join(holders, "t")
    held = texts.join(wanted.withColumnRenamed("doc_id", "holder"), "t").where("doc_id <=> holder")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t, raw, own in zip(batch.column(0), batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2)):
                own = own.values
                first, more = own.field("first").to_pylist(), own.field("more").to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [own.field("cell"), pa.array([t.as_py()] * len(first), pa.int64()), own.field("first"), own.field("more"),
                     pa.array([raw[a : a + m + LENGTH] for a, m in zip(first, more)], pa.binary())],
                    names=["cell", "t", "first", "more", "bytes"])

    stretches = held.select("t", "text", "pieces").mapInArrow(cut, "cell long, t long, first int, more int, bytes binary")
    partly = compare_in_groups(stretches, "cell", _sorted_pieces, "t long, start int, stop int")
    spans = whole.union(partly).distinct().groupBy("t").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    kept = df.drop("kept", "removed").withColumn("t", F.xxhash64(text)).join(spans, "t", "left").drop("t")
    kept = kept.select(text, "spans", *[kept[c] for c in kept.columns if c not in (text, "spans")])
    schema = schema_with(kept, "spans", kept="string" if as_text else "binary", removed="array<struct<start:int,stop:int>>")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest, gone = [], []
            for raw, spans in zip(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist()):
                raw, runs = raw or b"", []
                for s in sorted((s["start"], s["stop"]) for s in spans or ()):
                    if runs and s[0] <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], s[1])
                    else:
                        runs.append(list(s))
                edges = [0, *(x for r in runs for x in r), len(raw)]
                rest.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
                gone.append([{"start": a, "stop": b} for a, b in runs])
            left = pa.array([r.decode("utf-8", "ignore") for r in rest], pa.string()) if as_text else pa.array(rest, pa.binary())
            extra = [left, pa.array(gone, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *batch.columns[2:], *extra], names=schema.names)

    return kept.mapInArrow(remove, schema)
