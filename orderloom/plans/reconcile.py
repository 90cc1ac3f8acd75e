"""Stored order lines beside the export lines they came from."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.amounts import copy_amount, parse_amount
from orderloom.functions.dates import sheet_time
from orderloom.functions.text import clean
from orderloom.operators.alignment import align
from orderloom.operators.catalogue import Tables
from orderloom.operators.lines import union_all
from orderloom.plans.exports import orders
from orderloom.session import ship_package
from orderloom.sources.tables import written

ORDER_SHEETS = ("order_sheet", "order_sheet_2026")
# What a stored line and its export line have in common.
COMPARED = ["quantity", "sale_amount", "settlement_amount", "shipping_fee"]


def stored_orders(t: Tables) -> DataFrame:
    """The rows of all stored order sheets, with the amounts they hold."""
    return union_all([t.raw(name).select(
        F.lit(name).alias("source"), "sheet_row", clean("order_ref").alias("order_key"),
        clean("platform_tag").alias("platform"), clean("logged_at").alias("logged_at"),
        parse_amount(clean("order_qty")).alias("quantity"),
        *[copy_amount(clean(c)).alias(c) for c in COMPARED[1:]]) for name in ORDER_SHEETS])


def last_exports(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """For each order and time at which it was stored, the last file before that has it: (recorded_at, src_file, sold)."""
    files = lines.groupBy("order_key", "src_file").agg(F.min("recorded_at").alias("recorded_at"), F.count("*").alias("sold"))
    batches = stored.select("order_key", "logged_at").distinct()
    return batches.join(files, "order_key").where(F.col("recorded_at") <= sheet_time(F.col("logged_at"))).groupBy(
        "order_key", "logged_at").agg(F.max(F.struct("recorded_at", "src_file", "sold")).alias("last"))


def settlement_vs_stored(t: Tables) -> DataFrame:
    """Each stored order line's settlement beside the one derived from the last export before it was stored.

    Lines are matched by their position within the order.
    """
    lines = written("sold-lines", orders(t).select("order_key", "src_file", "src_row", "recorded_at", "settlement_amount"))
    in_file = Window.partitionBy("order_key", "src_file")
    sold = lines.select(
        "order_key", "src_file", "src_row", F.col("settlement_amount").alias("derived_settlement"),
        F.row_number().over(in_file.orderBy("src_row")).alias("position"))
    stored = stored_orders(t).withColumnRenamed("settlement_amount", "stored_settlement")
    rows = stored.join(last_exports(lines, stored), ["order_key", "logged_at"], "left")
    # Rows without an export need no position; a part of their own each spreads them over all tasks.
    batch = Window.partitionBy("source", "order_key", "logged_at", F.when(F.col("last").isNull(), F.col("sheet_row")))
    rows = rows.select("*", F.col("last.src_file").alias("file"), F.count("*").over(batch).alias("kept"),
                       F.row_number().over(batch.orderBy("sheet_row")).alias("position"))
    both = rows.join(sold.withColumn("file", F.col("src_file")), ["order_key", "file", "position"], "left")
    status = (F.when(F.col("file").isNull(), "no_export").when(F.col("kept") != F.col("last.sold"), "unaligned")
              .when(F.col("stored_settlement").eqNullSafe(F.col("derived_settlement")), "same").otherwise("differs"))
    return both.select(
        "source", "sheet_row", "order_key", "platform", "src_file", "src_row", "stored_settlement", "derived_settlement",
        (F.col("stored_settlement") - F.col("derived_settlement")).try_cast("decimal(18,4)").alias("difference"),
        status.alias("status"))


def stored_line_alignment(t: Tables) -> DataFrame:
    """Orders stored with more or fewer lines than their export has, line by line.

    Positions do not tell which line is missing, so both sides are aligned by
    what they hold: quantity and amounts. Each row is a pair of a stored and an
    export line ('paired', with the number of cells that differ), an export line
    that was not stored ('not_stored'), or a stored row that no line of the
    export accounts for ('not_exported'). Only orders whose numbers of lines
    differ are gathered, each in a row of its own.
    """
    ship_package(t.spark)
    lines = written("sold-lines", orders(t).select("order_key", "src_file", "src_row", "recorded_at", *COMPARED))
    stored = stored_orders(t)
    group = ["source", "order_key", "logged_at"]
    counted = stored.groupBy(group).agg(F.count("*").alias("kept")).join(last_exports(lines, stored), ["order_key", "logged_at"])
    uneven = counted.where(F.col("kept") != F.col("last.sold")).select(*group, F.col("last.src_file").alias("src_file"))

    def listed(place: str) -> Column:
        return F.array_sort(F.collect_list(F.struct(F.col(place).alias("place"), *COMPARED)))

    rows = stored.join(uneven, group).groupBy(*group, "src_file").agg(listed("sheet_row").alias("rows"))
    sold = lines.join(uneven.select("order_key", "src_file").distinct(), ["order_key", "src_file"]).groupBy(
        "order_key", "src_file").agg(listed("src_row").alias("lines"))

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for order in batch.to_pylist():
                own = {k: order[k] for k in (*group, "src_file")}
                places = [[x.pop("place") for x in order[side]] for side in ("rows", "lines")]
                for i, j, differences in align(order["rows"], order["lines"], unlike):
                    found.append(own | {"sheet_row": None if i is None else places[0][i], "src_row": None if j is None else places[1][j],
                                        "differences": differences})
            yield pa.RecordBatch.from_pylist(found, schema)

    kinds = {"sheet_row": pa.int64(), "src_row": pa.int64(), "differences": pa.int64()}
    schema = pa.schema([(c, kinds.get(c, pa.string())) for c in (*group, "src_file", *kinds)])
    pairs = rows.join(sold, ["order_key", "src_file"]).mapInArrow(
        pair, "source string, order_key string, logged_at string, src_file string, sheet_row long, src_row long, differences long")
    status = F.when(F.col("sheet_row").isNull(), "not_stored").when(F.col("src_row").isNull(), "not_exported").otherwise("paired")
    return pairs.select("source", "order_key", sheet_time(F.col("logged_at")).alias("recorded_at"), "sheet_row", "src_file",
                        "src_row", status.alias("status"), "differences")


def unlike(a: dict, b: dict) -> int:
    """Number of cells in which two lines differ; two missing ones are equal."""
    return sum(a[c] != b[c] for c in a)
