"""Named jobs over a folder of tables: each takes (spark, root) and returns a DataFrame.

``root`` holds the tables as ``{root}/{name}.parquet`` (see ``sources.tables``).
Jobs that write tables return what they wrote. They take a third argument,
``out``: the folder that holds these tables from day to day. A batch that is
written again replaces its rows there, all others stay. Without ``out`` they
write to a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.catalogue import Tables
from orderloom.operators.customers import CUSTOMER_COLUMNS
from orderloom.operators.deliveries import DELIVERY_COLUMNS
from orderloom.operators.manifest import MANIFEST_COLUMNS
from orderloom.operators.orders import ORDER_COLUMNS
from orderloom.plans import audits, exports, followups, ingest, parcels, places, reconcile
from orderloom.plans import newest_batch as nb
from orderloom.session import scratch_root
from orderloom.sources import workbooks as wbk
from orderloom.sources.tables import written
from orderloom.streaming import unshipped


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _stored(spark: SparkSession, name: str, rows: DataFrame, columns: list[str], out: str | None,
            batch: str = "src_file") -> DataFrame:
    """Write rows to the table of that name, one partition per ``batch``, and return what it holds."""
    table = rows.select(*columns, F.col(batch).cast("string").alias("batch"))
    return ingest.write_batches(table, f"{out or scratch_root(spark, name)}/{name}").select(*columns)


def _customers(spark: SparkSession, root: str, out: str | None, platform: str | None = None) -> DataFrame:
    return _stored(spark, "customers", exports.new_customers(_t(spark, root), platform), CUSTOMER_COLUMNS, out)


def _deliveries(spark: SparkSession, root: str, out: str | None, platform: str | None = None) -> DataFrame:
    return _stored(spark, "deliveries", exports.deliveries(_t(spark, root), platform), DELIVERY_COLUMNS, out)


def _orders(spark: SparkSession, root: str, out: str | None, platform: str | None = None) -> DataFrame:
    return _stored(spark, "orders", exports.orders(_t(spark, root), platform), ORDER_COLUMNS, out)


# Customers


def union_platform_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """New customers of all five marketplaces: first line per (platform, mobile) not yet stored."""
    return _customers(spark, root, out)


def eleven_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """New 11st customers."""
    return _customers(spark, root, out, "eleven")


def naver_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """New Naver customers."""
    return _customers(spark, root, out, "naver")


def coupang_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """New Coupang customers."""
    return _customers(spark, root, out, "coupang")


def always_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """New Alwayz customers (the recipient is the customer)."""
    return _customers(spark, root, out, "always")


def auction_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """New Auction/Gmarket customers."""
    return _customers(spark, root, out, "auction")


def customer_registry(spark: SparkSession, root: str) -> DataFrame:
    """Stored customers followed by every customer the exports add."""
    return written("registry", exports.customer_registry(_t(spark, root)))


def count_new_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers each export file adds."""
    return exports.count_new_customers(_t(spark, root))


def cross_platform_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Mobiles that are customers on two or more marketplaces."""
    return exports.cross_platform_buyers(_t(spark, root))


# Deliveries


def union_platform_deliveries(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One delivery row per export line of all five marketplaces."""
    return _deliveries(spark, root, out)


def eleven_deliveries(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _deliveries(spark, root, out, "eleven")


def naver_deliveries(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _deliveries(spark, root, out, "naver")


def coupang_deliveries(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _deliveries(spark, root, out, "coupang")


def always_deliveries(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _deliveries(spark, root, out, "always")


def auction_deliveries(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _deliveries(spark, root, out, "auction")


def dispatch_date(spark: SparkSession, root: str) -> DataFrame:
    """Dispatch date of each export file."""
    return exports.dispatch_dates(_t(spark, root))


# Orders


def union_platform_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Order lines of all five marketplaces with keys, lookups and money columns."""
    return _orders(spark, root, out)


def eleven_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _orders(spark, root, out, "eleven")


def naver_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _orders(spark, root, out, "naver")


def coupang_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _orders(spark, root, out, "coupang")


def always_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _orders(spark, root, out, "always")


def auction_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _orders(spark, root, out, "auction")


def product_discounts(spark: SparkSession, root: str) -> DataFrame:
    """Discount of each product's last catalogue option."""
    return exports.product_discounts(_t(spark, root))


def parse_amount(spark: SparkSession, root: str) -> DataFrame:
    """Integer reading of every distinct amount or quantity text in the exports."""
    return exports.parse_amounts(_t(spark, root))


def amount_parse_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Money and quantity cells that cannot be read."""
    return written("unreadable-amounts", exports.amount_parse_rejects(_t(spark, root)))


def order_times(spark: SparkSession, root: str) -> DataFrame:
    """Order and payment times parsed per marketplace format."""
    return exports.order_times(_t(spark, root))


# Reports


def settlement_by_platform_day(spark: SparkSession, root: str) -> DataFrame:
    return exports.settlement_by_platform_day(_t(spark, root))


def sku_units_by_dispatch_date(spark: SparkSession, root: str) -> DataFrame:
    return exports.sku_units_by_dispatch_date(_t(spark, root))


def pick_list_by_bin(spark: SparkSession, root: str) -> DataFrame:
    """Units to pick per dispatch date and warehouse bin."""
    return exports.pick_list_by_bin(_t(spark, root))


def dispatch_volume_by_day(spark: SparkSession, root: str) -> DataFrame:
    return exports.dispatch_volume_by_day(_t(spark, root))


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    return exports.customer_order_summary(_t(spark, root))


def buyers_by_platform_month(spark: SparkSession, root: str) -> DataFrame:
    return exports.buyers_by_platform_month(_t(spark, root))


def approx_buyers_by_platform_month(spark: SparkSession, root: str) -> DataFrame:
    return exports.approx_buyers_by_platform_month(_t(spark, root))


def top_skus_by_units(spark: SparkSession, root: str) -> DataFrame:
    return exports.top_skus_by_units(_t(spark, root))


def unmapped_options(spark: SparkSession, root: str) -> DataFrame:
    return exports.unmapped_options(_t(spark, root))


# Landing and catalogue audits


def duplicate_export_lines(spark: SparkSession, root: str) -> DataFrame:
    return exports.duplicate_export_lines(_t(spark, root))


def repeated_export_files(spark: SparkSession, root: str) -> DataFrame:
    return exports.repeated_export_files(_t(spark, root))


def duplicate_customer_keys(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_customer_keys(_t(spark, root))


def duplicate_option_ids(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_option_ids(_t(spark, root))


def options_missing_skus(spark: SparkSession, root: str) -> DataFrame:
    return audits.options_missing_skus(_t(spark, root))


def shared_sku_names(spark: SparkSession, root: str) -> DataFrame:
    return audits.shared_sku_names(_t(spark, root))


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """ASCII-normalised stock-item names."""
    return audits.clean_names(_t(spark, root))


def clean_text_keep_hangul(spark: SparkSession, root: str) -> DataFrame:
    """Normalised stock-item names keeping Hangul syllables."""
    return audits.clean_names(_t(spark, root), keep_hangul=True)


# Sheet history


def latest_batch(spark: SparkSession, root: str) -> DataFrame:
    return nb.latest_batch(_t(spark, root))


def import_sheet_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Import the stored sheets as typed tables; one row per order and delivery row with its status."""
    return audits.import_sheet_history(_t(spark, root), out or scratch_root(spark, "sheet-history"))


def orders_missing_delivery(spark: SparkSession, root: str) -> DataFrame:
    return audits.orders_missing_delivery(_t(spark, root))


def line_alignment_check(spark: SparkSession, root: str) -> DataFrame:
    return audits.line_alignment_check(_t(spark, root))


def batch_inventory(spark: SparkSession, root: str) -> DataFrame:
    return audits.batch_inventory(_t(spark, root))


# Packing lists


def delivery_order_base(spark: SparkSession, root: str) -> DataFrame:
    return nb.delivery_order_base(_t(spark, root))


def explode_skus(spark: SparkSession, root: str) -> DataFrame:
    return nb.exploded_skus(_t(spark, root))


def consolidate_by_address(spark: SparkSession, root: str) -> DataFrame:
    return nb.consolidated_by_address(_t(spark, root))


def shipping_manifest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The packing list of the newest stored batch.

    It is published in the table ``manifest`` under ``out``, and lines that cannot
    be packed go to the table ``rejects``, each under the upload's record time.
    """
    newest = nb.newest_packing_list(_t(spark, root), written)
    out, batch = out or scratch_root(spark, "packing"), newest.recorded_at or "none"
    rejects = newest.rejects.withColumn("batch", F.lit(batch))
    ingest.write_batches(rejects, f"{out}/rejects", loaded=ingest.partition_name(batch).__eq__)
    return ingest.publish_manifest(newest.manifest, f"{out}/manifest", batch).where(F.col("batch") == batch).drop("batch")


def shipping_manifest_legacy_fanout(spark: SparkSession, root: str) -> DataFrame:
    """The newest-batch packing list with deliveries joined to orders on order key alone."""
    return nb.shipping_manifest(_t(spark, root), legacy_fanout=True)


def manifest_rejects(spark: SparkSession, root: str) -> DataFrame:
    return written("rejects", nb.manifest_rejects(_t(spark, root)))


def manifest_all_batches(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The packing list of every stored upload, one partition each."""
    rows = nb.manifest_all_batches(_t(spark, root))
    return _stored(spark, "manifest", rows, rows.columns, out, "batch_recorded_at")


def order_manifest(spark: SparkSession, root: str) -> DataFrame:
    return nb.order_manifest(_t(spark, root))


def order_manifest_arrays(spark: SparkSession, root: str) -> DataFrame:
    return nb.order_manifest_arrays(_t(spark, root))


def sku_sort_code(spark: SparkSession, root: str) -> DataFrame:
    return nb.sku_sort_codes(_t(spark, root))


def export_batch_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The packing list of each export file."""
    return ingest.export_batch_manifest(_t(spark, root))


def publish_manifest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the newest packing list, also as quoted text, and return the lists of all uploads published so far."""
    newest = nb.newest_packing_list(_t(spark, root), written)
    out, batch = out or scratch_root(spark, "packing"), newest.recorded_at or "none"
    table = ingest.publish_manifest(newest.manifest, f"{out}/manifest", batch, f"{out}/manifest_text/{ingest.partition_name(batch)}")
    return table.select(*MANIFEST_COLUMNS)


# Loading


def backfill_exports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load every export file into partitioned tables; one report row per file."""
    t = _t(spark, root)
    return ingest.backfill_exports(t, out or scratch_root(spark, "backfill"))


def ingest_export_batch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the most recent upload on top of everything uploaded before it."""
    t = _t(spark, root)
    src_file, tag = ingest.newest_file(t)
    out = out or scratch_root(spark, "ingest")
    ingest.load_earlier_customers(t, src_file, tag, out)
    return ingest.ingest_export_batch(t, src_file, tag, out)


# Workbooks


def _scanned(spark: SparkSession, root: str) -> DataFrame:
    """Cells of every workbook, opened once; files that cannot be read are written to a table of their own."""
    t = _t(spark, root)
    cells = written("cells", wbk.scan_with_errors(t.raw("export_workbooks"), t.rows("export_workbooks")))
    written("unreadable-workbooks", cells.where("error is not null").select("src_file", "error"))
    return cells.where("error is null").select("src_file", "src_row", "cells")


def scan_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Cell rows of every uploaded workbook."""
    return _scanned(spark, root)


def promote_header(spark: SparkSession, root: str) -> DataFrame:
    """Workbook data rows keyed by header, with each file's missing headers; such files are also listed as rejects."""
    rows = wbk.promote_header(_scanned(spark, root))
    written("rejected-workbooks", rows.where("size(missing) > 0").select("src_file", "missing").distinct())
    return rows


def ingest_workbooks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load every uploaded workbook into tables; one report row per workbook, refused ones with the reason."""
    return ingest.ingest_workbooks(_t(spark, root), out or scratch_root(spark, "workbooks"))


def apply_resent_workbooks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load all workbooks, then those sent again in a later version; tells which orders each of these changes."""
    t, out = _t(spark, root), out or scratch_root(spark, "workbooks")
    _, raw = ingest.read_workbooks(t, "export_workbooks", out)
    ingest.load_customer_sheet(t, out)
    ingest.load_exports(t, raw, out)
    return ingest.apply_resent_workbooks(t, raw, out)


# Follow-ups


def relay_number_recipients(spark: SparkSession, root: str) -> DataFrame:
    return followups.relay_number_recipients(_t(spark, root))


def courier_bookings(spark: SparkSession, root: str) -> DataFrame:
    return parcels.courier_bookings(_t(spark, root))


def parcel_stops(spark: SparkSession, root: str) -> DataFrame:
    """Parcels with goods whose buyer asked to cancel: which to stop, and what to take out of the others."""
    return parcels.parcel_stops(_t(spark, root))


def picking_rounds(spark: SparkSession, root: str) -> DataFrame:
    """Each dispatch day's picking, cut into rounds that one picker can carry."""
    return parcels.picking_rounds(_t(spark, root))


def late_uploads(spark: SparkSession, root: str) -> DataFrame:
    return followups.late_uploads(_t(spark, root))


def lost_orders(spark: SparkSession, root: str) -> DataFrame:
    return followups.lost_orders(_t(spark, root))


def settlement_vs_stored(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.settlement_vs_stored(_t(spark, root))


def stored_line_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Which lines are missing or surplus where an order was stored with another number of lines than it has."""
    return reconcile.stored_line_alignment(_t(spark, root))


def unshipped_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Orders that had not reached the stored orders an hour after their upload, from a stream run up to the present."""
    return unshipped.catch_up(_t(spark, root), out or scratch_root(spark, "alerts"))


def address_variants(spark: SparkSession, root: str) -> DataFrame:
    """Delivery addresses with the place that each of them is."""
    return places.address_variants(_t(spark, root))


def option_match_suggestions(spark: SparkSession, root: str) -> DataFrame:
    return followups.option_match_suggestions(_t(spark, root))


def customer_identities(spark: SparkSession, root: str) -> DataFrame:
    return followups.customer_identities(_t(spark, root))


def skus_ordered_together(spark: SparkSession, root: str) -> DataFrame:
    return followups.skus_ordered_together(_t(spark, root))


def bulk_buyer_share(spark: SparkSession, root: str) -> DataFrame:
    return followups.bulk_buyer_share(_t(spark, root))


# Sales
