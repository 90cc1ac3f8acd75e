"""Near-duplicate documents: groups whose sets of five-word shingles overlap by three quarters or more.

Shingles are put in 48 different orders, the same ones for all documents, and
each document keeps its first shingle under every order. Two sets that overlap
by a share s agree on the first one with probability s, so candidates must
agree under two orders of one of 24 pairs, and then under at least 18 of all
48; two sets at the limit of 0.75 fail that with a probability below 1e-7.
What passes both filters is verified on the full sets, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import constants, mix, shingles, text_slices
from orderloom.operators.components import connected_components
from orderloom.llm.groups import compare_in_groups, group_bounds, in_cells, spanning_links
from orderloom.session import scratch_root, ship_package

ORDERS = constants(48, 5)
LEAST_AGREEING = 18
SHARE = (75, 100)
# Documents of a group that are compared together in one task, at most twice as many.
BLOCK_DOCS = 1500
SETS = "doc_id long, n_shingles long, set_id long, firsts binary, keys array<long>"


def first_shingles(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each text (its shingles begin at ``starts``) the smallest value under every order."""
    out = np.empty((len(starts), len(ORDERS)), np.uint64)
    for k, order in enumerate(ORDERS):
        out[:, k] = np.minimum.reduceat((hashes ^ (order >> np.uint64(7))) * order, starts)
    return out


def describe_sets(df: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Size and identity of each document's shingle set, and its first shingles.

    A text without words has size 0 and nothing else.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1)):
                hashes, at = shingles(data, offsets)
                sets = [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:])]
                size = np.array([len(s) for s in sets])
                some = np.flatnonzero(size)
                set_id, firsts, keys = np.zeros(len(sets), np.int64), [None] * len(sets), [None] * len(sets)
                if len(some):
                    flat = np.concatenate([sets[i] for i in some])
                    starts = np.cumsum(size[some]) - size[some]
                    set_id[some] = mix(np.add.reduceat(mix(flat), starts) + size[some].astype(np.uint64)).view(np.int64)
                    least = mix(first_shingles(flat, starts))
                    pairs = mix(least[:, ::2] * ORDERS[::2] + least[:, 1::2] * ORDERS[1::2]).view(np.int64)
                    low = (least & np.uint64(255)).astype(np.uint8)
                    for i, a, b in zip(some, low, pairs):
                        firsts[i], keys[i] = a.tobytes(), b
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(size), pa.array(set_id, mask=size == 0),
                     pa.array(firsts, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "set_id", "firsts", "keys"],
                )

    return df.select(F.col(doc_id).cast("long"), text).mapInArrow(describe, SETS)


def _agreeing(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Links between sets of a cell, which share a key, that agree under enough orders."""
    cells = batch.column("cell").to_numpy()
    nodes = batch.column("node").to_numpy()
    firsts = batch.column("firsts")
    links = []
    for a, b in group_bounds(cells):
        table = np.frombuffer(b"".join(firsts.slice(a, b - a).to_pylist()), np.uint8).reshape(b - a, len(ORDERS))
        own = spanning_links(b - a, lambda i, rest: (table[rest] == table[i]).sum(axis=1) >= LEAST_AGREEING)
        links += [(nodes[a + i], nodes[a + j]) for i, j in own]
    if links:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, np.array(links).T)), names=["a", "b"])


def _overlapping(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Links between documents of a cell whose sets overlap by the required share, counted exactly."""
    cells = batch.column("cell").to_numpy()
    nodes = batch.column("node").to_numpy()
    links = []
    for a, b in group_bounds(cells):
        parts = [(shingles(data, offsets), last - first)
                 for first, last, data, offsets in text_slices(batch.column("text").slice(a, b - a))]
        sets = [np.unique(h[x:y]) for (h, at), _ in parts for x, y in zip(at[:-1], at[1:])]
        size = np.array([len(s) for s in sets])
        flat = np.concatenate(sets)
        order = np.argsort(flat, kind="stable")
        number = np.empty(len(flat), np.int64)
        number[order] = np.cumsum(np.concatenate([[0], flat[order][1:] != flat[order][:-1]]))
        holders = np.repeat(np.arange(len(sets)), size)[order]  # documents by shingle
        first = np.searchsorted(number[order], np.arange(number.max() + 2)) if len(flat) else np.zeros(1, int)
        start = np.cumsum(size) - size

        def linked(i: int, rest: np.ndarray) -> np.ndarray:
            own = number[start[i] : start[i] + size[i]]
            n = first[own + 1] - first[own]
            at = np.repeat(first[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
            both = np.bincount(holders[at], minlength=len(sets))[rest]
            return SHARE[1] * both >= SHARE[0] * (size[i] + size[rest] - both)

        links += [(nodes[a + i], nodes[a + j]) for i, j in spanning_links(len(sets), linked)]
    if links:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, np.array(links).T)), names=["a", "b"])


def near_duplicate_groups(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for every row of ``df``.

    component_id is the smallest doc_id that can be reached through documents
    whose sets overlap by at least 75 of 100, the document itself included.
    Null texts and texts without words are linked with nothing, and neither is
    a row without doc_id (its component is null). Documents with equal sets are
    first reduced to one, so copies cost nothing more.
    """
    spark = df.sparkSession
    ship_package(spark)
    path = scratch_root(spark, "shingle-sets")
    describe_sets(df, doc_id, text).write.parquet(path)
    sets = spark.read.schema(SETS).parquet(path)
    known = sets.where("n_shingles > 0 and doc_id is not null")
    distinct = known.groupBy("set_id").agg(F.min(F.struct("doc_id", "firsts", "keys")).alias("s"))
    keys = distinct.select(F.col("s.doc_id").alias("node"), "s.firsts", F.explode("s.keys").alias("key"))
    sharing = in_cells(keys, "key", "node", BLOCK_DOCS).select("cell", "node", "firsts")
    alike = connected_components(compare_in_groups(sharing, "cell", _agreeing, "a long, b long"))
    texts = df.select(F.col(doc_id).cast("long").alias("node"), F.col(text).alias("text"))
    cells = in_cells(alike, "component", "node", BLOCK_DOCS).select("cell", "node").join(texts, "node")
    links = compare_in_groups(cells, "cell", _overlapping, "a long, b long")
    found = connected_components(links)
    members = known.groupBy("set_id").agg(F.min("doc_id").alias("node")).join(found, "node", "left").select(
        "set_id", F.coalesce("component", "node").alias("component"))
    return sets.join(members, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
