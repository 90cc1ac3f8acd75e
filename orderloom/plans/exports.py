"""Jobs over the marketplace export tables: normalised customers, orders and
deliveries, and the reports and audits built on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.amounts import money, parse_amount
from orderloom.functions.dates import dispatch_date, hours_between, parse_local_time
from orderloom.functions.text import clean
from orderloom.operators import customers as cu
from orderloom.operators import orders as od
from orderloom.operators.catalogue import Tables
from orderloom.operators.deliveries import platform_deliveries
from orderloom.operators.joins import bounded_broadcast
from orderloom.operators.lines import platform_files, union_all
from orderloom.platforms import BY_NAME, PLATFORMS, PlatformSpec
from orderloom.sources.tables import written

# Sketch size for approximate distinct counts: 2^14 slots, about 0.8%
# relative error, and exact while a sketch still holds individual values.
APPROX_LG_K = 14
TOP_SKUS = 20


def raw_exports(t: Tables) -> dict[str, DataFrame]:
    return {s.name: t.raw(s.table) for s in PLATFORMS}


def _specs(platform: str | None) -> tuple[PlatformSpec, ...]:
    return PLATFORMS if platform is None else (BY_NAME[platform],)


# Customers ---------------------------------------------------------------

def new_customers(t: Tables, platform: str | None = None) -> DataFrame:
    """New customers of all exports (or one marketplace), with the ``src_file`` of their first line."""
    candidates = cu.all_customer_lines(raw_exports(t), _specs(platform))
    return cu.new_customers(candidates, t.stored_mobiles)


def customer_registry(t: Tables) -> DataFrame:
    return cu.customer_registry(t.raw("customer_sheet"), new_customers(t))


def count_new_customers(t: Tables) -> DataFrame:
    """Customers each export file adds; files whose lines were all dropped show 0."""
    files = platform_files(raw_exports(t))
    added = new_customers(t).groupBy("src_file").agg(F.count(F.lit(1)).alias("new_customers"))
    return files.join(added, "src_file", "left").select(
        "src_file", "platform", "uploaded_at", F.coalesce(F.col("new_customers"), F.lit(0)).alias("new_customers"))


# Deliveries --------------------------------------------------------------

def deliveries(t: Tables, platform: str | None = None) -> DataFrame:
    return platform_deliveries(raw_exports(t), _specs(platform))


def dispatch_dates(t: Tables) -> DataFrame:
    files = platform_files(raw_exports(t))
    return files.select("src_file", "as_of", dispatch_date(F.col("as_of")).alias("dispatch_date"))


# Orders ------------------------------------------------------------------

def orders(t: Tables, platform: str | None = None) -> DataFrame:
    return od.platform_orders(t, raw_exports(t), _specs(platform))


def product_discounts(t: Tables) -> DataFrame:
    return t.product_discounts.select("product_id", "option_discount", "option_rows")


def _amount_cells(t: Tables) -> DataFrame:
    raw = raw_exports(t)
    return union_all([od.amount_cells(raw[s.name], s) for s in PLATFORMS])


def parse_amounts(t: Tables) -> DataFrame:
    """Every distinct cleaned amount or quantity text with its integer reading."""
    values = _amount_cells(t).select("value").distinct()
    return values.select("value", parse_amount(F.col("value")).alias("parsed"))


def amount_parse_rejects(t: Tables) -> DataFrame:
    """Cells that fail the reading their column uses; blank cells never fail."""
    cells = _amount_cells(t)
    bad = cells.where((F.col("value") != F.lit("")) & ~od.readable(F.col("value"), F.col("mode")))
    return bad.select("src_file", "src_row", "column", "value")


def timed_lines(t: Tables) -> DataFrame:
    """Every loaded export line with its order and payment times, parsed with its marketplace's own format."""
    raw = raw_exports(t)
    return union_all([od.order_candidates(raw[s.name], s).select(
        "platform", "src_file", "src_row",
        parse_local_time(F.col("ordered_at"), s.time_pattern).alias("ordered_ts"),
        parse_local_time(F.col("paid_at"), s.time_pattern).alias("paid_ts"),
        "uploaded_at") for s in PLATFORMS])


def order_times(t: Tables) -> DataFrame:
    """Order and payment times, and the hours from order to upload."""
    return timed_lines(t).select("src_file", "src_row", "ordered_ts", "paid_ts",
                                 hours_between(F.col("ordered_ts"), F.col("uploaded_at")).alias("lag_hours"))


# Reports -----------------------------------------------------------------

MONEY_COLUMNS = ["sale_amount", "discount_amount", "platform_fee", "settlement_amount", "shipping_fee"]


def settlement_by_platform_day(t: Tables) -> DataFrame:
    o = orders(t)
    any_null = F.greatest(*[F.col(c).isNull().cast("int") for c in MONEY_COLUMNS])
    return o.groupBy("platform", F.to_date("recorded_at").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        *[money(F.sum(c)).alias(c) for c in MONEY_COLUMNS],
        F.sum(any_null).cast("bigint").alias("null_amount_lines"),
    )


def sku_units_by_dispatch_date(t: Tables) -> DataFrame:
    """Stock units per dispatch date and stock item.

    An order row and the delivery row of the same export line share the
    line's upload time, so the dispatch date is derived on the order row
    itself instead of joining the two tables back together.
    """
    o = orders(t).where(F.col("option_key") != F.lit("")).select(
        "src_file", "src_row", "option_key", "quantity", dispatch_date(F.col("recorded_at")).alias("dispatch_date"))
    links = t.option_links.select("option_key", "sku_key", "units_text", "sku_name")
    expanded = o.join(links, "option_key")
    units = F.coalesce(parse_amount(F.col("units_text")), F.lit(0)) * F.coalesce(F.col("quantity"), F.lit(0))
    return expanded.groupBy("dispatch_date", "sku_key").agg(
        F.first("sku_name").alias("sku_name"),
        F.sum(units).cast("bigint").alias("units"),
        F.count_distinct("src_file", "src_row").alias("lines"),
    ).select("dispatch_date", "sku_key", "sku_name", "units", "lines")


def pick_list_by_bin(t: Tables) -> DataFrame:
    """Units to pick per dispatch date and warehouse bin, so a picker walks each bin once.

    Built on the per-stock-item units; a stock item takes the bin of its
    lowest-row ``skus`` entry, '' when it has none. The stock-item lists are
    bounded by the catalogue, not by the number of lines.
    """
    bins = t.raw("skus").groupBy(clean(F.col("sku_ref")).alias("sku_key")).agg(
        F.min_by(clean(F.col("bin_location")), F.col("sheet_row")).alias("bin_location"))
    units = sku_units_by_dispatch_date(t).join(bounded_broadcast(bins, t.rows("skus")), "sku_key", "left")
    return units.groupBy("dispatch_date", F.coalesce(F.col("bin_location"), F.lit("")).alias("bin_location")).agg(
        F.count(F.lit(1)).alias("skus"),
        F.sum("units").alias("units"),
        F.array_sort(F.collect_list("sku_key")).alias("sku_keys"),
    )


def dispatch_volume_by_day(t: Tables) -> DataFrame:
    d = deliveries(t)
    return d.groupBy("dispatch_date", "platform").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("src_file", "delivery_key").alias("parcels"),
        F.count_distinct("address").alias("addresses"),
    )


def customer_order_summary(t: Tables) -> DataFrame:
    o = orders(t)
    return o.groupBy("customer_key").agg(
        F.substring_index(F.first("customer_key"), "_", -1).alias("platform"),
        F.count_distinct("order_key").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
        money(F.sum("settlement_amount")).alias("settlement"),
        F.min("recorded_at").alias("first_recorded_at"),
        F.max("recorded_at").alias("last_recorded_at"),
    )


def _month(c: str) -> F.Column:
    return F.trunc(F.to_date(c), "month")


def buyers_by_platform_month(t: Tables) -> DataFrame:
    o = orders(t)
    return o.groupBy("platform", _month("recorded_at").alias("month")).agg(
        F.count_distinct("customer_key").alias("buyers"),
        F.count_distinct("order_key").alias("orders"),
    )


def approx_buyers_by_platform_month(t: Tables) -> DataFrame:
    """Buyers from a mergeable HLL sketch (exact while small); orders exact."""
    o = orders(t)
    return o.groupBy("platform", _month("recorded_at").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_key", APPROX_LG_K)).alias("buyers"),
        F.count_distinct("order_key").alias("orders"),
    )


def top_skus_by_units(t: Tables) -> DataFrame:
    """The stock items with most units; the top-k is taken per task before the final merge."""
    per_sku = sku_units_by_dispatch_date(t).groupBy("sku_key").agg(
        F.first("sku_name").alias("sku_name"), F.sum("units").alias("units"), F.sum("lines").alias("lines"))
    top = per_sku.orderBy(F.desc("units"), F.asc("sku_key")).limit(TOP_SKUS)
    # A window over at most TOP_SKUS rows.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("units"), F.asc("sku_key"))))
    return ranked.select(F.col("rank").cast("bigint"), "sku_key", "sku_name", "units", "lines")


def cross_platform_buyers(t: Tables) -> DataFrame:
    reg = customer_registry(t).where(F.col("customer_mobile") != F.lit(""))
    per = reg.groupBy(F.col("customer_mobile").alias("mobile")).agg(
        F.count_distinct("platform").alias("platforms"),
        F.array_sort(F.collect_set("platform")).alias("platform_list"),
        F.array_sort(F.collect_set("customer_name")).alias("names"),
    )
    return per.where(F.col("platforms") >= 2)


def unmapped_options(t: Tables) -> DataFrame:
    o = orders(t).where(F.col("option_key") == F.lit(""))
    return o.groupBy("platform", "option_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
        F.min("uploaded_at").alias("first_uploaded_at"),
        F.max("uploaded_at").alias("last_uploaded_at"),
    )


# Landing-table audits ----------------------------------------------------

def duplicate_export_lines(t: Tables) -> DataFrame:
    """Rows repeated identically (NULLs equal) in the landing tables."""
    frames = []
    for s in PLATFORMS:
        raw = t.raw(s.table)
        dup = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
        frames.append(dup.select(F.lit(s.tag).alias("platform"), "src_file", "src_row", "copies"))
    return union_all(frames)


def _row_hash(s: PlatformSpec) -> F.Column:
    return F.xxhash64(F.lit(s.tag), "src_file", "src_row").alias("row_hash")


def copied_rows(t: Tables) -> DataFrame:
    """Hashes of file and row number that occur more than once: all rows with copies, and hardly any other."""
    hashes = union_all([t.raw(s.table).select(_row_hash(s)) for s in PLATFORMS])
    return written("copied-rows", hashes.groupBy("row_hash").count().where("count > 1").select("row_hash"))


def repeated_export_files(t: Tables, copied: DataFrame | None = None) -> DataFrame:
    """Files whose distinct rows (without file name and upload time) equal an earlier file's.

    Files are grouped by an order-independent fingerprint of their row set (the
    number of rows and two sums of row hashes). Rows without copies are summed where
    they are read. Each file is then checked row by row against the first file of its
    group only; files without such a partner are not read again. ``copied`` is
    what ``copied_rows`` returns, if it is known already.
    """
    copied = (copied or copied_rows(t)).withColumn("copied", F.lit(True))
    frames, contents = [], {}
    for s in PLATFORMS:
        raw = t.raw(s.table)
        content = contents[s.tag] = [c for c in raw.columns if c not in ("src_file", "uploaded_at")]
        # Hashes pass over missing cells, so where these are counts too.
        cells = [*content, F.array(*[F.col(c).isNull() for c in content])]
        rows = raw.select("src_file", "uploaded_at", _row_hash(s), F.xxhash64(*cells).cast("decimal(38,0)").alias("h1"),
                          F.xxhash64(F.lit(1), *cells).cast("decimal(38,0)").alias("h2")).join(copied, "row_hash", "left")
        one = [F.when(F.col("copied"), F.col(h)).alias(f"{h}_once") for h in ("h1", "h2")]
        rows = rows.groupBy("src_file", "copied", *one).agg(
            F.min("uploaded_at").alias("uploaded_at"), F.count(F.lit(1)).alias("n"), F.sum("h1").alias("h1"), F.sum("h2").alias("h2"))
        frames.append(rows.groupBy("src_file").agg(
            F.min("uploaded_at").alias("uploaded_at"), F.sum(F.when(F.col("copied"), 1).otherwise(F.col("n"))).alias("n"),
            *[F.sum(F.coalesce(f"{h}_once", h)).alias(h) for h in ("h1", "h2")]).withColumn("platform", F.lit(s.tag)))
    prints = written("file-prints", union_all(frames))
    alike = ["platform", "n", "h1", "h2"]
    firsts = prints.groupBy(alike).agg(
        F.min(F.struct("uploaded_at", "src_file")).alias("first"), F.count(F.lit(1)).alias("files")).where("files > 1")
    found = written("alike-files", prints.join(firsts, alike).select(
        "platform", "src_file", "uploaded_at", "n", F.col("first.src_file").alias("original"),
        F.col("first.uploaded_at").alias("original_uploaded_at")))

    confirmed = []
    for s in PLATFORMS:
        # One row per file that has a partner, so every task can hold them.
        own = F.broadcast(found.where(F.col("platform") == s.tag).select("src_file", "original"))
        rows = t.raw(s.table).select("src_file", *contents[s.tag]).join(own, "src_file")
        same = rows.groupBy("original", *contents[s.tag]).agg(F.collect_set("src_file").alias("files")).where(
            F.array_contains("files", F.col("original"))).select("original", F.explode("files").alias("src_file"))
        confirmed.append(same.where("src_file != original").groupBy("src_file").agg(
            F.count(F.lit(1)).alias("same")).withColumn("platform", F.lit(s.tag)))
    return found.join(union_all(confirmed), ["platform", "src_file"]).where("same = n").select(
        "src_file", "platform", "original", "uploaded_at", "original_uploaded_at")


def orders_once(t: Tables, whole: bool = False) -> DataFrame:
    """Order lines, without their buyers, of all files but those that repeat an earlier one.

    Only rows that may have copies are shuffled to count once; all others stay where they are read.
    """
    copied = copied_rows(t)
    parts = []
    for s in PLATFORMS:
        raw, same = t.raw(s.table), _row_hash(s) == copied["row_hash"]
        parts += [od.order_candidates(raw.join(copied, same, "left_anti"), s, whole, dedupe=False),
                  od.order_candidates(raw.join(copied, same, "left_semi"), s, whole)]
    lines = od.orders_with_lookups(union_all(parts), t, buyers=False)
    # The list of repeated files is short enough for every task to hold.
    return lines.join(F.broadcast(repeated_export_files(t, copied).select("src_file")), "src_file", "left_anti")
