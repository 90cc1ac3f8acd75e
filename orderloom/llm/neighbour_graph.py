"""Approximate nearest neighbours through a graph that links every vector with the ones near it.

The graph is grown by NN-descent: a neighbour of a neighbour is likely to be a
neighbour too. Each round joins every vector's neighbours with each other and
keeps, for every vector, the nearest ones met so far. A search starts at a
vector's own place in the graph and goes on to the neighbours of the nearest
ones found, greedily.

The graph is grown on vectors rounded to one byte per component and searched in
single precision; what a search has found is compared anew on the original
vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.groups import compare_in_groups, group_bounds
from orderloom.llm.vectors import comparable
from orderloom.session import scratch_root, ship_package

NEIGHBOURS = 32
ROUNDS = 2
# The first graph: vectors are sorted by the sides of random planes on which they
# lie, under as many sets of planes, and compared with those close by.
SORTINGS = 20
PLANES = 48
BLOCK = 2048
FIRST = 12
# New neighbours that one vector can gain from a neighbourhood in a round.
GAIN = 6
# Vectors that a search holds on to, and how often it moves on from them.
BEAM = 48
STEPS = 2
NODES = "node long, ids array<long>, v array<double>, code binary, unit binary"
EDGES = "node long, other long, near float, fresh boolean"


def directions(codes: np.ndarray) -> np.ndarray:
    """Codes as vectors of length 1."""
    x = codes.astype(np.float32)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def unpack(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int8).reshape(len(column), -1)


def nearest_first(near: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the n highest values of each row that are no -inf."""
    n = min(n, near.shape[1] - 1)
    top = np.argpartition(-near, n, axis=1)[:, :n]
    row, k = np.nonzero(np.take_along_axis(near, top, axis=1) > -np.inf)
    return row, top[row, k]


def as_edges(node: np.ndarray, other: np.ndarray, near: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(node), pa.array(other), pa.array(near, pa.float32()), pa.array(np.ones(len(node), bool))],
        names=["node", "other", "near", "fresh"])


def nearest(edges: DataFrame, n: int, by: str = "node") -> DataFrame:
    """The n nearest different ``other`` of each ``by``; an edge that is known is no longer fresh."""
    merged = edges.repartition(by).groupBy(by, "other").agg(F.max("near").alias("near"), F.min("fresh").alias("fresh"))
    place = F.row_number().over(Window.partitionBy(by).orderBy(F.desc("near"), "other"))
    return merged.withColumn("_place", place).where(F.col("_place") <= n).drop("_place")


def first_edges(codes: DataFrame) -> DataFrame:
    """Edges between vectors that lie close to each other in one of the sortings."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.array([len(c) for c in batch.column("code").to_pylist()])
            for length in np.unique(size).tolist():
                rows = batch.take(pa.array(np.flatnonzero(size == length)))
                x = directions(unpack(rows.column("code")))
                for k in range(SORTINGS):
                    planes = np.random.default_rng([k, length]).standard_normal((length, PLANES)).astype(np.float32)
                    key = (x @ planes > 0) @ (1 << np.arange(PLANES, dtype=np.int64))
                    fixed = [pa.array(np.full(len(key), v, np.int32)) for v in (length, k)]
                    yield pa.RecordBatch.from_arrays([*fixed, pa.array(key), *rows.columns], names=["n", "k", "key", "node", "code"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def block(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            group = rows.column("n").to_numpy().astype(np.int64) * SORTINGS + rows.column("k").to_numpy()
            ids = rows.column("node").to_numpy()
            for a, b in group_bounds(group):
                x = directions(unpack(rows.column("code").slice(a, b - a)))
                near = x @ x.T
                np.fill_diagonal(near, -np.inf)
                i, j = nearest_first(near, FIRST)
                yield as_edges(ids[a + i], ids[a + j], near[i, j])

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= BLOCK:
                rows = pa.concat_batches(held)
                whole = rows.num_rows // BLOCK * BLOCK
                for a in range(0, whole, BLOCK):
                    yield from block(rows.slice(a, BLOCK))
                held = [rows.slice(whole)]
        if held:
            yield from block(pa.concat_batches(held))

    placed = codes.mapInArrow(place, "n int, k int, key long, node long, code binary")
    return placed.repartitionByRange("n", "k", "key").sortWithinPartitions("n", "k", "key").mapInArrow(compare, EDGES)


def both_ways(edges: DataFrame) -> DataFrame:
    """Each vector's neighbours together with those whose neighbour it is, at most twice as many as it has itself."""
    turned = edges.select(F.col("other").alias("node"), F.col("node").alias("other"), "near", "fresh")
    return nearest(edges.select("node", "other", "near", "fresh").union(turned), 2 * NEIGHBOURS)


def neighbours_of_neighbours(edges: DataFrame, codes: DataFrame) -> DataFrame:
    """Edges between vectors with a common neighbour, where they are nearer than what they have."""

    def compare(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, fresh, least = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("other", "fresh", "least"))
        found = []
        for a, b in group_bounds(batch.column("node").to_numpy()):
            if fresh[a:b].any():
                x = directions(unpack(batch.column("code").slice(a, b - a)))
                near = x @ x.T
                met = ~fresh[a:b, None] & ~fresh[None, a:b]  # in an earlier round
                near[met | (near <= least[a:b, None])] = -np.inf
                np.fill_diagonal(near, -np.inf)
                i, j = nearest_first(near, GAIN)
                found.append((ids[a + i], ids[a + j], near[i, j]))
        if found:
            yield as_edges(*map(np.concatenate, zip(*found)))

    full = F.count("*") >= NEIGHBOURS
    least = edges.groupBy("node").agg(F.when(full, F.min("near")).otherwise(F.lit(-2.0)).cast("float").alias("least"))
    members = codes.join(least, "node").withColumnRenamed("node", "other")
    met = both_ways(edges).select("node", "other", "fresh").join(members, "other")
    return compare_in_groups(met, "node", compare, EDGES)


def grow_graph(codes: DataFrame) -> DataFrame:
    """Return (node, other, near, fresh): for each vector of (node, code) its nearest ones found."""
    spark = codes.sparkSession
    edges = nearest(first_edges(codes), NEIGHBOURS)
    for left in range(ROUNDS, -1, -1):
        path = scratch_root(spark, "neighbour-graph")
        edges.select("node", "other", "near", "fresh").write.parquet(path)
        edges = spark.read.schema(EDGES).parquet(path)
        if left:
            gained = neighbours_of_neighbours(edges, codes)
            edges = nearest(edges.withColumn("fresh", F.lit(False)).union(gained), NEIGHBOURS)
    return edges


def scored(pairs: DataFrame, units: DataFrame, queries: DataFrame) -> DataFrame:
    """Add the cosine to pairs (query, other)."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [a @ b for a, b in zip(*(map(as_unit, batch.column(c).to_pylist()) for c in ("own", "unit")))]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["query", "other"]).columns, pa.array(near, pa.float32()), pa.array(np.ones(len(near), bool))],
                names=["query", "other", "near", "fresh"])

    full = pairs.join(units.withColumnRenamed("node", "other"), "other").join(queries, "query")
    return full.mapInArrow(score, "query long, other long, near float, fresh boolean")


def as_unit(content: bytes) -> np.ndarray:
    return np.frombuffer(content, np.float32)


def search_graph(edges: DataFrame, units: DataFrame, queries: DataFrame) -> DataFrame:
    """Return (query, other): what a greedy search in the graph finds near each of ``queries``.

    ``units`` (node, unit) has the vectors, and ``queries`` (query, own) those of them to start from.
    """
    spark = units.sparkSession
    path = scratch_root(spark, "graph-both-ways")
    both_ways(edges).select("node", "other").write.parquet(path)
    graph = spark.read.schema("node long, other long").parquet(path)
    start = queries.select("query", F.col("query").alias("node")).join(graph, "node").select("query", "other")
    beam = nearest(scored(start, units, queries), BEAM, "query")
    for _ in range(STEPS):
        path = scratch_root(spark, "graph-search")
        beam.select("query", "other", "near", "fresh").write.parquet(path)
        beam = spark.read.schema("query long, other long, near float, fresh boolean").parquet(path)
        ahead = beam.where("fresh").select("query", F.col("other").alias("node")).join(graph, "node")
        new = ahead.where("other != query").select("query", "other").distinct().join(beam, ["query", "other"], "left_anti")
        beam = nearest(beam.withColumn("fresh", F.lit(False)).union(scored(new, units, queries)), BEAM, "query")
    return beam.select("query", "other")


def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each vector ``v`` with one signed byte per component, and with length 1."""
    for batch in batches:
        vectors = [np.array(x) for x in batch.column("v").to_pylist()]
        codes = [np.round(x * (127 / np.abs(x).max())).astype(np.int8).tobytes() for x in vectors]
        units = [(x / np.sqrt(x @ x)).astype(np.float32).tobytes() for x in vectors]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(codes, pa.binary()), pa.array(units, pa.binary())], names=["node", "ids", "v", "code", "unit"])


def cosine(a: str, b: str) -> Column:
    def dot(x: str, y: str) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, p: total + p)

    return dot(a, b) / F.sqrt(dot(a, a) * dot(b, b))


def nearest_neighbours(df: DataFrame, is_query: Column, n: int = 5, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Return (query_id, rank, vec_id, score): the n rows found nearest to each row for which ``is_query`` holds.

    Score is the cosine in double precision; equal scores are ordered by vec_id.
    A query finds every row but its own. Null, empty and zero vectors and those
    with a null or non-finite component take no part, nor do rows without
    vec_id; of several rows with one id and vector one counts. Vectors find only
    those with as many components. Equal vectors share one place in the graph,
    with the n + 1 smallest ids, as no others can be among the n nearest.
    """
    spark = df.sparkSession
    ship_package(spark)
    # Scaled by a power of two, which changes no cosine and keeps squares within range.
    largest = F.array_max(F.transform(vector, lambda x: F.abs(x.cast("double"))))
    scale = F.pow(F.lit(2.0), -F.greatest(F.floor(F.log2(largest)), F.lit(-1000)))
    rows = df.where(F.col(vec_id).isNotNull() & comparable(vector)).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.coalesce(is_query, F.lit(False)).alias("is_query"),
        F.when(largest > 0, scale).alias("scale"), F.col(vector).alias("v")).where("scale is not null")
    rows = rows.select("vec_id", "is_query", F.transform("v", lambda x: x.cast("double") * F.col("scale")).alias("v"))
    place = F.dense_rank().over(Window.partitionBy("v").orderBy("vec_id"))
    different = rows.select("vec_id", "v").withColumn("place", place).where(F.col("place") <= n + 1).groupBy("v").agg(
        F.collect_set("vec_id").alias("ids"))
    path = scratch_root(spark, "different-vectors")
    different.select(F.monotonically_increasing_id().alias("node"), "ids", "v").mapInArrow(
        encode, NODES).write.parquet(path)
    nodes = spark.read.schema(NODES).parquet(path)
    path = scratch_root(spark, "queries")
    rows.where("is_query").select("vec_id", "v").distinct().join(nodes.select("node", "v"), "v").select(
        F.col("vec_id").alias("query_id"), F.col("node").alias("query"), F.col("v").alias("own")).write.parquet(path)
    queries = spark.read.schema("query_id long, query long, own array<double>").parquet(path)
    codes = nodes.select("node", "code")
    places = queries.select("query").distinct().join(nodes.select(F.col("node").alias("query"), F.col("unit").alias("own")), "query")
    found = search_graph(grow_graph(codes), nodes.select("node", "unit"), places)
    found = found.union(places.select("query", "query"))
    full = found.join(nodes.select(F.col("node").alias("other"), "ids", "v"), "other").join(queries, "query")
    full = full.select("query_id", "ids", cosine("own", "v").alias("score")).withColumn("vec_id", F.explode("ids"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return full.where("vec_id != query_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select(
        "query_id", "rank", "vec_id", "score")
