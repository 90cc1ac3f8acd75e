"""Dealing rows into shards by jump consistent hashing, with built-in Spark functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

# Each shard is numbered in this many independent cells, so no task sorts a whole shard.
CELLS = 4096


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0, of a key.

    The key walks along the shard numbers: from shard b its next one is
    (b + 1) / r rounded down, with r drawn from (0, 1] by the key and b. The
    last stop below ``shards`` is its shard. One more shard adds at most one
    more stop, the new shard itself, so only the rows that land there move.
    A null key is a key like any other.
    """

    def step(state: Column, number: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, number), 11) + 1) / F.lit(float(1 << 53))
        return F.when(
            state["next"] == number,
            F.struct(number.alias("at"), F.floor((number + 1) / draw).cast("double").alias("next")),
        ).otherwise(state)

    start = F.struct(F.lit(0).alias("at"), F.lit(0.0).alias("next"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(shards - 1)), start, step, lambda s: s["at"])


def assign_shards(df: DataFrame, key: str, shards: int = 16) -> DataFrame:
    """Add ``shard``, ``grown_shard`` (with one shard more) and ``slot``, the row's place in its shard.

    Slots count from 0 without gaps, by cell and key. Cells are parts of a
    shard chosen by another hash of the key; the table of their sizes has at
    most ``shards`` times 4096 rows and is broadcast. Rows that share a key
    share a shard and follow each other. Existing columns of these names are
    replaced.
    """
    names = ("shard", "grown_shard", "slot")
    rows = df.drop(*names).select(
        "*",
        jump_shard(F.col(key), shards).alias("shard"),
        jump_shard(F.col(key), shards + 1).alias("grown_shard"),
        F.pmod(F.xxhash64(F.lit("cell"), F.col(key)), F.lit(CELLS)).alias("_cell"),
    )
    sizes = rows.groupBy("shard", "_cell").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy(key))
    return (
        rows.withColumn("_place", place)
        .join(F.broadcast(starts), ["shard", "_cell"])
        .withColumn("slot", F.col("_start") + F.col("_place") - 1)
        .drop("_cell", "_start", "_place")
    )
