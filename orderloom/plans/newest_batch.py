"""Packing-list jobs over the stored sheets: the newest upload, or every upload.

The newest batch of each sheet is the set of rows at that sheet's maximum
record time. For all uploads, each delivery batch is paired with the order
batch of the same upload and the whole chain runs once with the batch time
as an extra grouping key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import sheet_time
from orderloom.functions.text import clean, sort_code
from orderloom.operators import manifest as mf
from orderloom.operators.catalogue import Tables
from orderloom.operators.sheets import newest_batch, pair_batches, sheet_deliveries, sheet_orders


REJECT_COLUMNS = ["sheet_row", "reason", "delivery_key", "order_key", "sku_key", "units"]


@dataclass
class ManifestChain:
    """Intermediate tables of one packing-list run."""

    base: DataFrame
    exploded: DataFrame
    consolidated: DataFrame
    unmatched: DataFrame
    batch: tuple[str, ...] = ()

    def manifest(self, position: bool = True) -> DataFrame:
        return mf.manifest(self.consolidated, self.batch, position=position)

    def rejects(self) -> DataFrame:
        return mf.rejects(self.unmatched, self.base, self.exploded, self.consolidated, self.batch)


def newest_sheets(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Cleaned rows of the newest delivery batch and the newest order batch."""
    return sheet_deliveries(newest_batch(t.raw("delivery_sheet"))), sheet_orders(newest_batch(t.raw("order_sheet")))


def run_chain(t: Tables, deliveries: DataFrame, orders: DataFrame, batch: tuple[str, ...] = (),
              legacy_fanout: bool = False, customers: DataFrame | None = None) -> ManifestChain:
    """Match, group, expand and consolidate the given delivery and order rows."""
    matched, unmatched = mf.match_lines(deliveries, orders, batch)
    if legacy_fanout:
        base = mf.legacy_base_groups(deliveries, orders, batch)
    else:
        base = mf.base_groups(matched, batch)
    details = t.customer_details if customers is None else customers
    exploded = mf.explode_skus(mf.with_customers(base, details), t.option_links)
    return ManifestChain(base, exploded, mf.consolidate(exploded, batch), unmatched, batch)


def newest_chain(t: Tables, legacy_fanout: bool = False) -> ManifestChain:
    deliveries, orders = newest_sheets(t)
    return run_chain(t, deliveries, orders, legacy_fanout=legacy_fanout)


@dataclass
class PackingList:
    """What one upload gives the packers, and what it leaves out."""

    recorded_at: str | None
    manifest: DataFrame
    rejects: DataFrame


def newest_packing_list(t: Tables, write: Callable[[str, DataFrame], DataFrame]) -> PackingList:
    """The newest upload's packing list and rejects, both made from the same written tables.

    ``write`` stores a table under a name and returns what it holds. The
    upload's rows and its stock items are written, so the sheets are read and
    the stock items looked up once for both.
    """
    deliveries, orders = newest_sheets(t)
    deliveries, orders = write("newest-deliveries", deliveries), write("newest-orders", orders)
    chain = run_chain(t, deliveries, orders)
    exploded = write("newest-items", chain.exploded)
    chain = replace(chain, exploded=exploded, consolidated=mf.consolidate(exploded))
    return PackingList(deliveries.agg(F.max("logged_at")).first()[0], chain.manifest().select(*mf.MANIFEST_COLUMNS, "position"),
                       chain.rejects().select(*REJECT_COLUMNS))


def all_batches_chain(t: Tables) -> ManifestChain:
    """The chain for every stored upload, batch = the delivery batch's record time."""
    deliveries = sheet_deliveries(t.raw("delivery_sheet"))
    orders = sheet_orders(t.raw("order_sheet"))
    pairs = F.broadcast(pair_batches(deliveries, orders))  # one row per upload
    d = deliveries.join(pairs.select(F.col("delivery_logged_at").alias("logged_at"), "batch_recorded_at"), "logged_at")
    o = orders.join(
        pairs.where(F.col("order_logged_at").isNotNull())
        .select(F.col("order_logged_at").alias("logged_at"), "batch_recorded_at"),
        "logged_at")
    return run_chain(t, d, o, batch=("batch_recorded_at",))


def delivery_order_base(t: Tables) -> DataFrame:
    return newest_chain(t).base.select(*mf.BASE_KEYS, "quantity", "delivery_round")


def exploded_skus(t: Tables) -> DataFrame:
    return newest_chain(t).exploded.select(*mf.EXPLODED_COLUMNS)


def consolidated_by_address(t: Tables) -> DataFrame:
    return newest_chain(t).consolidated.select(*mf.CONSOLIDATED_COLUMNS)


def shipping_manifest(t: Tables, legacy_fanout: bool = False) -> DataFrame:
    return newest_chain(t, legacy_fanout).manifest().select(*mf.MANIFEST_COLUMNS, "position")


def manifest_rejects(t: Tables) -> DataFrame:
    return newest_chain(t).rejects().select(*REJECT_COLUMNS)


def manifest_all_batches(t: Tables) -> DataFrame:
    return all_batches_chain(t).manifest().select("batch_recorded_at", *mf.MANIFEST_COLUMNS, "position")


def sku_sort_codes(t: Tables) -> DataFrame:
    rows = newest_chain(t).manifest(position=False)
    return rows.select(*mf.MANIFEST_KEYS, sort_code(F.col("sku_names")).alias("sort_code"))


def order_manifest(t: Tables) -> DataFrame:
    """Per-order packing list of the newest batch; platform is the order row's."""
    deliveries, orders = newest_sheets(t)
    matched, _ = mf.match_lines(deliveries, orders)
    base = mf.base_groups(matched, extra_keys=("platform",))
    exploded = mf.explode_skus(mf.with_customers(base, t.customer_details, keep_platform=True), t.option_links)
    return mf.order_manifest(exploded)


def order_manifest_arrays(t: Tables) -> DataFrame:
    """Per order and option over all stored lines, stock items and units per option as arrays.

    Lines are matched within an order key across the whole sheets; deliveries
    without an order line stay, with the order's columns NULL. The
    arrays come from a per-option list built on the catalogue, so a popular
    option never collects the order lines themselves.
    """
    deliveries = sheet_deliveries(t.raw("delivery_sheet"))
    orders = sheet_orders(t.raw("order_sheet"))
    matched, alone = mf.match_lines(deliveries, orders)
    alone = alone.withColumnRenamed("sheet_row", "delivery_row")
    lines = matched.unionByName(alone.select("delivery_row", *mf.DELIVERY_SIDE), allowMissingColumns=True)
    base = mf.base_groups(lines, extra_keys=("platform",))
    with_cust = mf.with_customers(base, t.customer_details, keep_platform=True)
    per_option = t.option_links.groupBy("option_key").agg(
        F.sort_array(F.collect_list(F.struct("sku_key", "link_row", "sku_name", "units_text"))).alias("_items"))
    joined = with_cust.join(per_option.withColumnRenamed("option_key", "_opt"),
                            F.col("option_key") == F.col("_opt"), "left")
    names = F.coalesce(F.transform("_items", lambda i: i["sku_name"]), F.array(F.lit(None).cast("string")))
    units = F.coalesce(F.transform("_items", lambda i: i["units_text"]), F.array(F.lit(None).cast("string")))
    return joined.select(
        *[names.alias(c) if c == "sku_names" else units.alias(c) if c == "sku_quantities" else F.col(c)
          for c in mf.ORDER_MANIFEST_COLUMNS])


def latest_batch(t: Tables) -> DataFrame:
    """Rows of the newest upload in the delivery and order sheets, each sheet on its own."""
    frames = []
    for sheet in ("delivery_sheet", "order_sheet"):
        frames.append(newest_batch(t.raw(sheet)).select(
            F.lit(sheet).alias("sheet"), "sheet_row", sheet_time(clean(F.col("logged_at"))).alias("recorded_at")))
    return frames[0].unionByName(frames[1])
