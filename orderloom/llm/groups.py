"""Comparing the members of groups with each other in tasks of bounded size.

A group may hold a large part of all rows. Its members are dealt into blocks,
and every pair of blocks forms a cell, so each two members meet in exactly one
cell and no task ever holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_cells(df: DataFrame, group: str, member: str, block_rows: int) -> DataFrame:
    """Add ``cell``, ``block`` and ``across`` to the rows of all groups with more than one row.

    A cell holds either one block, whose members are to be compared with each
    other, or (``across``) two, of which only members of different ones are.
    """
    sizes = df.groupBy(group).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("_blocks"), F.count("*").alias("_n"))
    rows = df.join(sizes.where("_n > 1").drop("_n"), group)
    return _cells(rows, group, member)


def in_blocks(df: DataFrame, group: str, member: str, block_rows: int) -> DataFrame:
    """Like ``in_cells``, for small groups by the million: rows are not shuffled to learn the size of their group.

    Only groups of more than one block are looked up. There is at most one for
    each ``block_rows`` rows, few enough for every task to hold. Groups of one row stay.
    """
    sizes = df.groupBy(group).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("_blocks")).where("_blocks > 1")
    rows = df.join(F.broadcast(sizes), group, "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
    return _cells(rows, group, member)


def _cells(rows: DataFrame, group: str, member: str) -> DataFrame:
    rows = rows.withColumn("block", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
    pairs = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    rows = rows.select("*", pairs.alias("_other"))
    low, high = F.least("block", "_other"), F.greatest("block", "_other")
    return rows.withColumns({"cell": F.xxhash64(group, low, high), "across": low != high}).drop("_blocks", "_other")


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches so that no group is cut in two; a batch may hold many groups."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(values, values[-1]))  # where the last group starts
        if held and (cut or held[0].column(column)[0].as_py() != values[0]):
            yield pa.concat_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield batch.slice(0, cut)
        held.append(batch.slice(cut))
    if held:
        yield pa.concat_batches(held)


def compare_in_groups(df: DataFrame, column: str, compare: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
                      schema: str) -> DataFrame:
    """Run ``compare`` on batches of rows sorted by ``column`` (a long) that hold whole groups."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, column):
            yield from compare(batch)

    return df.repartition(column).sortWithinPartitions(column).mapInArrow(run, schema)


def group_bounds(values: np.ndarray, least: int = 2) -> Iterator[tuple[int, int]]:
    """Start and end of each run of at least ``least`` equal values."""
    edges = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))
    long = np.diff(edges) >= least
    yield from zip(edges[:-1][long].tolist(), edges[1:][long].tolist())


def spanning_links(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect what is connected among ``n`` members.

    ``linked(i, others)`` tells which of the others member i is linked with.
    Each member is asked once, about those not reached yet, so a group of
    copies takes about as many comparisons as it has members.
    """
    rest = np.arange(n)
    out: list[tuple[int, int]] = []
    while len(rest):
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            i = reached.pop()
            hit = linked(i, rest)
            new = rest[hit].tolist()
            out += [(i, j) for j in new]
            reached += new
            rest = rest[~hit]
    return out
