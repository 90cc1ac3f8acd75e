"""Hard negatives: rows with another label that score nearly as high for an anchor as a row of its own label.

Scores are exact integer inner products. Within a block of rows, component c of
all rows is written into one wide integer, every row in a field of its own.
Multiplying that integer by component c of an anchor multiplies all rows at
once, and the sum over all components holds the anchor's score with every row,
field by field. Components are shifted to start at zero, so no field borrows
from the next one; the shift is taken out of the scores afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.vectors import comparable, matrix
from orderloom.session import scratch_root, ship_package

# Anchors and rows that meet in one task at a time.
BLOCK_ANCHORS = 4096
BLOCK_ROWS = 8192


def products(anchors: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """For each anchor its inner products with all rows, as 64-bit integers.

    Fields are as wide as the largest possible sum, so any components will do
    whose products fit in 64 bits.
    """
    low_a, low_r = anchors.min(), rows.min()
    a, r = (anchors - low_a).view(np.uint64), (rows - low_r).view(np.uint64)
    bits = (int(a.max()) * int(r.max()) * rows.shape[1]).bit_length()
    kind, words = (np.dtype("<u4"), 1) if bits <= 32 else (np.dtype("<u8"), -(-bits // 64))
    fields = np.zeros((rows.shape[1], len(rows), words), kind)
    fields[:, :, 0] = r.T
    wide = [int.from_bytes(component.tobytes(), "little") for component in fields]
    shift = rows.sum(axis=1) * low_a
    for components, own in zip(a.tolist(), a.sum(axis=1).view(np.int64) * low_r):
        total = sum(x * packed for x, packed in zip(components, wide))
        found = np.frombuffer(total.to_bytes(fields[0].nbytes, "little"), kind)[::words]
        yield found.astype(np.uint64).view(np.int64) + shift + own


def highest(scores: np.ndarray, among: np.ndarray, n: int) -> np.ndarray:
    """Places of the n highest scores among the marked ones, ties in the order in which they stand."""
    at = np.flatnonzero(among)
    if len(at) > n:
        at = at[scores[at] >= np.partition(scores[at], -n)[-n]]
    return at[np.argsort(-scores[at], kind="stable")[:n]]


def meet_in_blocks(anchors: DataFrame, rows: DataFrame, keys: list[str],
                   choose: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run ``choose`` on every block of anchors with every block of the rows that have the same ``keys``."""
    blocks = anchors.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK_ANCHORS).alias("_a")).join(
        rows.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("_r")), keys)

    every = {n: F.explode(F.sequence(F.lit(0), F.col(n) - 1)) for n in ("_a", "_r")}
    left = anchors.join(blocks, keys).withColumn("_i", F.pmod(F.xxhash64("vec_id"), "_a")).withColumn("_j", every["_r"])
    right = rows.join(blocks, keys).withColumn("_j", F.pmod(F.xxhash64("vec_id"), "_r")).withColumn("_i", every["_a"])
    by = [*keys, "_i", "_j"]
    # Both come from one table; renaming the columns tells theirs apart.
    left, right = (df.drop("_a", "_r").toDF(*(c for c in df.columns if c not in ("_a", "_r"))) for df in (left, right))
    return left.groupBy(*by).cogroup(right.groupBy(*by)).applyInArrow(choose, schema)


def as_table(parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    columns = map(np.concatenate, zip(*parts)) if parts else [np.zeros(0, np.int64)] * len(names)
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=names)


def first_of(df: DataFrame, group: list[str], n: int, score: str, tie: str) -> DataFrame:
    """The n rows of each group with the highest score, numbered from 1."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), tie)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine_hard_negatives(df: DataFrame, is_anchor: Column, vec_id: str = "vec_id", vector: str = "embedding",
                        label: str = "label", scale: int = 256, positives: int = 5, negatives: int = 5,
                        least: tuple[int, int] = (80, 100)) -> DataFrame:
    """Return (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Anchors are the rows for which ``is_anchor`` holds. A component x counts as
    floor(scale * x) and a score is the inner product of two rows. The positives
    of an anchor are the ``positives`` highest-scoring other rows of its label.
    For each, the ``negatives`` highest-scoring rows of other labels are returned
    that score at most as high as the positive and at least ``least`` (a fraction)
    of it; equal scores are ordered by vec_id. A positive with a negative score
    has none. Rows without id or label, and those whose vector is null, empty or
    holds a null or non-finite component, take no part; of several rows with one
    id one counts. Rows are scored against anchors with as many components.

    The work is the number of anchors times the number of rows. It is done in
    blocks of bounded size, each of which passes on a handful of rows per anchor.
    """
    spark = df.sparkSession
    ship_package(spark)
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * float(scale)).cast("long"))
    path = scratch_root(spark, "whole-vectors")
    df.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & comparable(vector)).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"), F.size(vector).alias("n"),
        whole.alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).write.parquet(path)
    rows = spark.read.schema("vec_id long, label long, n int, v array<long>, is_anchor boolean").parquet(path)
    one = F.min(F.struct("label", "n", "v")).alias("one")
    anchors = rows.where("is_anchor").groupBy("vec_id").agg(one).select("vec_id", "one.*")
    rows = rows.drop("is_anchor")

    def same_label(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("vec_id")
        ids, found = right["vec_id"].to_numpy(), []
        if left.num_rows and right.num_rows:
            for anchor, scores in zip(left["vec_id"].to_pylist(), products(matrix(left["v"]), matrix(right["v"]))):
                at = highest(scores, ids != anchor, positives)
                found.append((np.full(len(at), anchor), ids[at], scores[at]))
        return as_table(found, ["anchor_id", "positive_id", "positive_score"])

    near = meet_in_blocks(anchors, rows, ["n", "label"], same_label, "anchor_id long, positive_id long, positive_score long")
    near = first_of(near, ["anchor_id"], positives, "positive_score", "positive_id").drop("rank")
    path = scratch_root(spark, "positives")
    near.write.parquet(path)
    near = spark.read.schema("anchor_id long, positive_id long, positive_score long").parquet(path)
    # A row of its own for each of the few positives' scores of an anchor would repeat its products.
    bounds = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("bounds"))

    def other_label(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("vec_id")
        ids, labels, found = right["vec_id"].to_numpy(), right["label"].to_numpy(), []
        if left.num_rows and right.num_rows:
            own = zip(*(left[c].to_pylist() for c in ("vec_id", "label", "bounds")))
            for (anchor, kind, tops), scores in zip(own, products(matrix(left["v"]), matrix(right["v"]))):
                for top in tops:
                    low = -(-least[0] * top // least[1])
                    at = highest(scores, (labels != kind) & (scores <= top) & (scores >= low), negatives)
                    found.append((np.full(len(at), anchor), np.full(len(at), top), ids[at], scores[at]))
        return as_table(found, ["anchor_id", "positive_score", "negative_id", "negative_score"])

    hard = meet_in_blocks(anchors.join(bounds, "vec_id"), rows, ["n"], other_label,
                          "anchor_id long, positive_score long, negative_id long, negative_score long")
    hard = first_of(hard, ["anchor_id", "positive_score"], negatives, "negative_score", "negative_id")
    return near.join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
