"""Near-duplicate vectors through short sketches and many small lists.

The sketch of a vector tells for each of some hundred fixed random planes on which
side it lies. Vectors at a small angle differ in few of these bits, so most short
runs of their bits are equal. Each of several tables deals all sketches into lists
by a run of its own; only members of one list are compared, first by sketch. Whole
vectors are then sent only to lists where they have a likely neighbour, and each
pair is compared and counted in the first table that brings it together.

The length of the runs follows the number of vectors, so lists keep their size,
and the number of tables follows from the length: a pair at the limit is missed by
all of them with a probability of two percent, closer ones less often. Exact copies
are one vector with a count. Vectors with different numbers of components have lists
of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.groups import compare_in_groups, group_bounds, in_blocks, spanning_links
from orderloom.llm.vectors import comparable, matrix
from orderloom.operators.components import connected_components
from orderloom.operators.joins import bounded_broadcast
from orderloom.session import ship_package
from orderloom.sources.tables import written

# Vectors that a list is meant to have, if they are spread evenly.
LIST_VECTORS = 256
# Chance that a pair at the limit shares no list.
MISSED = 0.02
LEAST_BITS = 256
# Members of a list that are compared together in one task, at most twice as many.
BLOCK_SKETCHES = 4000
BLOCK_VECTORS = 1000


def units_of(x: np.ndarray) -> np.ndarray:
    """Vectors at length 1 in double precision."""
    x = x.astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def sketch_plan(rows: int, least: float) -> tuple[int, int, int, int]:
    """Bits of a list's run, number of tables, bits of a sketch, and most bits in which likely neighbours differ."""
    differ = math.acos(least) / math.pi
    run = max(0, round(math.log2(max(rows, 1) / LIST_VECTORS)))
    shared = (1 - differ) ** run
    tables = 1 if run == 0 else math.ceil(math.log(MISSED) / math.log(1 - shared))
    bits = -(-max(LEAST_BITS, run * tables) // 64) * 64
    return run, tables, bits, math.ceil(bits * differ + 4 * math.sqrt(bits * differ * (1 - differ)))


def runs_of(sketches: np.ndarray, run: int, tables: int) -> np.ndarray:
    """For each sketch (a row of 64-bit words) its run of bits in each table."""
    bits = np.unpackbits(sketches.view(np.uint8), axis=1, count=run * tables)
    return bits.reshape(len(sketches), tables, run) @ (1 << np.arange(run, dtype=np.int64))


def near_duplicate_vectors(df: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", least: float = 0.95) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for every row of ``df``.

    Vectors are linked at a cosine of at least ``least``, above 0. n_links counts the
    other rows a vector is linked with, component_id is the smallest vec_id that
    links reach, and kept marks the row that stands for its component. Null and
    zero vectors and those with a null or non-finite component are linked with
    nothing, as are rows without vec_id. Vectors are compared with those of as
    many components.
    """
    spark = df.sparkSession
    ship_package(spark)
    rows = df.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("v"))
    usable = rows.where(F.col("vec_id").isNotNull() & comparable("v") & F.exists("v", lambda x: x != 0))
    run, tables, bits, most = sketch_plan(rows.count(), least)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("n").to_numpy()
            for n in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == n))
                planes = np.random.default_rng(n).standard_normal((n, bits))
                words = np.packbits(units_of(matrix(part.column("v"))) @ planes >= 0, axis=1).view(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(c) for c in ("vec_id", "n", "h1", "h2")], pa.array([w.tobytes() for w in words], pa.binary()),
                     pa.array(list(runs_of(words, run, tables)), pa.list_(pa.int64()))],
                    names=["vec_id", "n", "h1", "h2", "sketch", "runs"])

    # Copies are told by 128 bits of hash.
    content = ["n", "h1", "h2"]
    hashed = usable.select("vec_id", F.size("v").alias("n"), F.xxhash64("v").alias("h1"), F.xxhash64(F.lit(1), "v").alias("h2"), "v")
    sketches = written("vector-sketches", hashed.mapInArrow(
        sketch, "vec_id long, n int, h1 long, h2 long, sketch binary, runs array<long>"))
    one = F.min(F.struct("vec_id", "sketch", "runs")).alias("one")
    distinct = written("distinct-vectors", sketches.groupBy(content).agg(one, F.count("*").alias("copies")).select(
        *content, "copies", "one.*"))

    def likely(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        table, block = batch.column("table").to_numpy(), batch.column("block").to_numpy()
        across = batch.column("across")
        for a, b in group_bounds(batch.column("cell").to_numpy()):
            words = np.frombuffer(b"".join(batch.column("sketch").slice(a, b - a).to_pylist()), np.uint64).reshape(b - a, -1)
            found = np.zeros(b - a, bool)
            for start in range(0, b - a, 500):
                some = np.arange(start, min(start + 500, b - a))
                apart = np.zeros((len(some), b - a), np.uint16)
                for w in words.T:
                    apart += np.bitwise_count(w[some, None] ^ w[None, :])
                near = apart <= most
                near[np.arange(len(some)), some] = False
                if across[a].as_py():
                    near &= block[a + some, None] != block[None, a:b]
                own = np.flatnonzero(near.any(axis=1))
                if len(own):
                    found[some[own]] = first_together(near[own], words[some[own]], words, table[a]).any(axis=1)
            yield batch.slice(a, b - a).filter(pa.array(found)).select(["vec_id", "list", "table", "copies", "sketch"])

    def first_together(pairs: np.ndarray, left: np.ndarray, right: np.ndarray, table: int) -> np.ndarray:
        """The pairs that no table before this one has brought together."""
        if table:
            x, y = runs_of(left, run, tables), runs_of(right, run, tables)
            for k in range(table):
                pairs = pairs & (x[:, k, None] != y[None, :, k])
        return pairs

    lists = distinct.select("vec_id", "n", "copies", "sketch", F.posexplode("runs").alias("table", "run")).select(
        "vec_id", F.xxhash64("n", "table", "run").alias("list"), "table", "copies", "sketch")
    members = "vec_id long, list long, table int, copies long, sketch binary"
    met = written("likely-neighbours", compare_in_groups(
        in_blocks(lists, "list", "vec_id", BLOCK_SKETCHES), "cell", likely, members)).dropDuplicates(["vec_id", "list"])
    met = written("vectors-to-compare", met)

    def compare(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        # A row that is there twice is in the count of copies already.
        once = np.unique(np.stack([batch.column("cell").to_numpy(), batch.column("vec_id").to_numpy()]), axis=1, return_index=True)[1]
        if len(once) < batch.num_rows:
            batch = batch.take(pa.array(np.sort(once)))
        ids, table, block = (batch.column(c).to_numpy() for c in ("vec_id", "table", "block"))
        copies, across = batch.column("copies").to_numpy(), batch.column("across")
        for a, b in group_bounds(batch.column("cell").to_numpy()):
            x = units_of(matrix(batch.column("v").slice(a, b - a)))
            link = x @ x.T >= least
            np.fill_diagonal(link, False)
            if across[a].as_py():
                link &= block[a:b, None] != block[None, a:b]
            words = np.frombuffer(b"".join(batch.column("sketch").slice(a, b - a).to_pylist()), np.uint64).reshape(b - a, -1)
            link = first_together(link, words, words, table[a])
            own = np.flatnonzero(link.any(axis=1))
            if len(own):
                link = link[np.ix_(own, own)]
                to = np.arange(len(own))
                for i, j in spanning_links(len(own), lambda i, rest: link[i, rest]):
                    to[j] = i
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[a + own]), pa.array(link @ copies[a + own]), pa.array(ids[a + own[to]])], names=["a", "n", "b"])

    whole = in_blocks(met, "list", "vec_id", BLOCK_VECTORS)
    whole = usable.join(bounded_broadcast(whole, met.count()), "vec_id")
    links = written("vector-links", compare_in_groups(whole, "cell", compare, "a long, n long, b long"))
    counts = links.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("others"))
    found = connected_components(links).withColumnRenamed("node", "vec_id")
    linked = distinct.join(counts, "vec_id", "left").join(found, "vec_id", "left").select(
        *content, (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component"))
    linked = sketches.select("vec_id", *content).join(linked, content).groupBy("vec_id").agg(
        F.sum("n_links").alias("n_links"), F.min("component").alias("component"))
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"))
