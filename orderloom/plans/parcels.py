"""Parcels on their way out: what to book, what to stop and in which rounds to pick it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.amounts import parse_amount
from orderloom.functions.dates import dispatch_date
from orderloom.functions.text import clean, composed
from orderloom.operators.catalogue import Tables
from orderloom.plans.exports import orders_once
from orderloom.platforms import BY_NAME
from orderloom.sources.tables import written

PARCEL = ["dispatch_date", "address", "recipient_name"]
# Naver's pickup methods that mean a courier parcel; others are collected or delivered by the shop.
COURIER_METHODS = ("", "택배,등기,소포")
# The order status of a line whose buyer asked to cancel it.
CANCEL_REQUESTED = "취소요청"
# Units that one picker can carry.
ROUND_UNITS = 200


def parcel_lines(t: Tables) -> DataFrame:
    """Order lines that travel by courier, each with its parcel.

    Repeated files and Naver lines that no courier carries are left out. ``cancelled``
    tells whether the buyer asked to cancel the line, on the marketplaces that tell.
    """
    sent = (F.col("platform") != BY_NAME["naver"].tag) | F.col("delivery.pickup_method").isin(*COURIER_METHODS)
    return orders_once(t, whole=True).where(sent).select(
        dispatch_date(F.col("recorded_at")).alias("dispatch_date"), "delivery.address",
        composed("delivery.recipient_name").alias("recipient_name"), "delivery.postcode", "delivery.recipient_mobile",
        "delivery.recipient_tel", "delivery.message", "src_file", "src_row", "order_key", "option_key", "quantity",
        (F.col("export_status") == CANCEL_REQUESTED).alias("cancelled"))


def line_goods(t: Tables, lines: DataFrame) -> DataFrame:
    """The stock items of parcel lines, with the units of each."""
    links = t.option_links.select("option_key", "sku_key", "sku_name", parse_amount(F.col("units_text")).alias("each"))
    units = F.coalesce("each", F.lit(0)) * F.coalesce("quantity", F.lit(0))
    return lines.where("option_key != ''").join(links, "option_key").withColumn("units", units)


def _listed(units: str, lines: str | None = None) -> Column:
    """A parcel's stock items as a sorted list; with ``lines``, only those that have any."""
    item = F.struct("sku_key", "sku_name", F.col(units).alias("units"))
    return F.array_sort(F.collect_list(F.when(F.col(lines) > 0, item) if lines else item))


def _or_none(goods: DataFrame, name: str) -> Column:
    return F.coalesce(name, F.array().cast(goods.schema[name].dataType)).alias(name)


def courier_bookings(t: Tables) -> DataFrame:
    """One parcel per dispatch date, address and recipient, with its contents.

    Goods of lines without stock items cannot be listed; ``unlisted_lines`` counts them.
    """
    # Each parcel's lines are brought together once, for its details and for its contents.
    lines = written("parcel-lines", parcel_lines(t)).repartition(*PARCEL)
    listed = t.option_links.where("option_key != ''").select("option_key", F.lit(True).alias("listed")).distinct()

    def first_given(c: str) -> Column:
        at = F.when(F.col(c) != "", F.struct("src_file", "src_row"))
        return F.coalesce(F.min_by(c, at), F.lit("")).alias(c)

    parcels = lines.join(listed, "option_key", "left").groupBy(PARCEL).agg(
        *[first_given(c) for c in ("postcode", "recipient_mobile", "recipient_tel", "message")],
        F.array_sort(F.collect_set("order_key")).alias("order_keys"),
        F.count("*").alias("lines"), F.count_if(F.col("listed").isNull()).alias("unlisted_lines"))
    contents = line_goods(t, lines).groupBy(*PARCEL, "sku_key").agg(
        F.first("sku_name").alias("sku_name"), F.sum("units").alias("units")).groupBy(PARCEL).agg(
        _listed("units").alias("contents"))
    return parcels.join(contents, PARCEL, "left").select(
        *PARCEL, "postcode", "recipient_mobile", "recipient_tel", "message", "order_keys", "lines",
        _or_none(contents, "contents"), "unlisted_lines")


def parcel_stops(t: Tables) -> DataFrame:
    """Parcels with cancelled goods: stop those with nothing else in them, take the goods out of the others.

    ``take_out`` and ``remaining`` together are the parcel's contents. Only the
    parcels concerned are kept and put together.
    """
    lines = parcel_lines(t).select(*PARCEL, "order_key", "option_key", "quantity", "cancelled")
    concerned = lines.where("cancelled").select(PARCEL).distinct()
    # Lines need no sorting to be held against the much shorter list of parcels concerned.
    lines = written("stopped-parcels", lines.join(concerned.hint("shuffle_hash"), PARCEL, "left_semi"))
    parcels = lines.groupBy(PARCEL).agg(
        F.when(F.every("cancelled"), "stop").otherwise("take_out").alias("action"),
        F.array_sort(F.collect_set(F.when(F.col("cancelled"), F.col("order_key")))).alias("order_keys"),
        F.count_if("cancelled").alias("cancelled_lines"), F.count("*").alias("lines"))
    out = F.col("cancelled")
    goods = line_goods(t, lines).groupBy(*PARCEL, "sku_key").agg(
        F.first("sku_name").alias("sku_name"), F.count_if(out).alias("lines_out"), F.count_if(~out).alias("lines_left"),
        F.sum(F.when(out, F.col("units"))).alias("units_out"), F.sum(F.when(~out, F.col("units"))).alias("units_left"))
    goods = goods.groupBy(PARCEL).agg(_listed("units_out", "lines_out").alias("take_out"),
                                      _listed("units_left", "lines_left").alias("remaining"))
    return parcels.join(goods, PARCEL, "left").select(
        *PARCEL, "action", "order_keys", "cancelled_lines", "lines", _or_none(goods, "take_out"), _or_none(goods, "remaining"))


def picking_rounds(t: Tables, carried: int = ROUND_UNITS) -> DataFrame:
    """Each dispatch day's goods cut into rounds of ``carried`` units, in the order of the warehouse bins.

    An item across a cut is split. Lines are summed per day and option, then per item, so the
    running sum of a day passes over one row per stock item of the catalogue,
    however much was sold.
    """
    bins = t.raw("skus").groupBy(clean("sku_ref").alias("sku_key")).agg(F.min_by(clean("bin_location"), "sheet_row").alias("bin"))
    sold = parcel_lines(t).groupBy("dispatch_date", "option_key").agg(F.sum("quantity").alias("quantity"))
    goods = line_goods(t, sold).groupBy("dispatch_date", "sku_key").agg(F.sum("units").alias("units"))
    goods = goods.where("units > 0").join(bins, "sku_key", "left").withColumn("bin", F.coalesce("bin", F.lit("")))
    walk = Window.partitionBy("dispatch_date").orderBy("bin", "sku_key")
    upto = F.sum("units").over(walk.rowsBetween(Window.unboundedPreceding, 0))
    laid = goods.withColumn("last", upto).withColumn("first", F.col("last") - F.col("units"))
    rounds = F.sequence(F.expr(f"first div {carried} + 1"), F.expr(f"(last - 1) div {carried} + 1"))
    cut = laid.withColumn("round", F.explode(rounds))
    taken = F.least("last", F.col("round") * carried) - F.greatest("first", (F.col("round") - 1) * carried)
    stop = F.row_number().over(Window.partitionBy("dispatch_date", "round").orderBy("bin", "sku_key"))
    return cut.select("dispatch_date", "round", stop.cast("long").alias("stop"), "bin", "sku_key", taken.alias("units"))
