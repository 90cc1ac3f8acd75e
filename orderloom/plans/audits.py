"""Audits of the catalogue and of the stored sheet history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.amounts import copy_amount, parse_amount
from orderloom.functions.dates import clock_seconds, sheet_time
from orderloom.functions.text import clean, clean_name, strip_ws
from orderloom.operators.catalogue import Tables
from orderloom.operators.customers import stored_customers
from orderloom.operators.sheets import (PAIRING_WINDOW_SECONDS, number_lines, pair_batches, sheet_deliveries,
                                        sheet_orders)

# Catalogue ---------------------------------------------------------------


def clean_names(t: Tables, keep_hangul: bool = False) -> DataFrame:
    return t.raw("skus").select("sheet_row", clean_name(F.col("sku_label"), keep_hangul).alias("clean_name"))


def duplicate_customer_keys(t: Tables) -> DataFrame:
    cs = t.raw("customer_sheet")
    g = cs.groupBy(strip_ws(F.col("cust_key")).alias("customer_key")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("sheet_row").alias("first_sheet_row"),
        F.count_distinct(strip_ws(F.col("cust_name"))).alias("names"),
    )
    return g.where(F.col("rows") >= 2)


def duplicate_option_ids(t: Tables) -> DataFrame:
    po = t.raw("product_options")
    g = po.groupBy(strip_ws(F.col("option_code")).alias("option_id")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_list(F.struct("sheet_row", strip_ws(F.col("option_ref")).alias("key")))).alias("_keys"),
    ).where(F.col("rows") >= 2)
    keys = F.transform("_keys", lambda k: k["key"])
    return g.select("option_id", "rows", F.element_at(keys, 1).alias("used_key"),
                    F.slice(keys, 2, F.size(keys) - 1).alias("other_keys"))


def options_missing_skus(t: Tables) -> DataFrame:
    options = t.raw("product_options").select(strip_ws(F.col("option_ref")).alias("option_key")).distinct()
    named = t.raw("skus").where(strip_ws(F.col("sku_label")) != F.lit("")).select(
        strip_ws(F.col("sku_ref")).alias("sku_key"), F.lit(True).alias("named")).distinct()
    links = t.raw("option_skus").select(
        strip_ws(F.col("option_ref")).alias("option_key"), strip_ws(F.col("sku_ref")).alias("sku_key"))
    per = links.join(named, "sku_key", "left").groupBy("option_key").agg(
        F.count(F.lit(1)).alias("links"), F.max(F.coalesce(F.col("named"), F.lit(False))).alias("any_named"))
    joined = options.join(per, "option_key", "left")
    reason = F.when(F.col("links").isNull(), F.lit("no_link")).when(~F.col("any_named"), F.lit("no_named_sku"))
    return joined.select("option_key", reason.alias("reason"),
                         F.coalesce(F.col("links"), F.lit(0)).alias("links")).where(F.col("reason").isNotNull())


def shared_sku_names(t: Tables) -> DataFrame:
    skus = t.raw("skus").select(strip_ws(F.col("sku_label")).alias("sku_name"), strip_ws(F.col("sku_ref")).alias("sku_key"))
    g = skus.where(F.col("sku_name") != F.lit("")).groupBy("sku_name").agg(
        F.count_distinct("sku_key").alias("keys"), F.array_sort(F.collect_set("sku_key")).alias("sku_keys"))
    return g.where(F.col("keys") >= 2)


# Sheet history -----------------------------------------------------------


def _paired_sides(t: Tables):
    """Delivery rows and order rows tagged with their delivery batch time, plus the pairing."""
    d = sheet_deliveries(t.raw("delivery_sheet"))
    o = sheet_orders(t.raw("order_sheet"))
    pairs = pair_batches(d, o)
    d_t = d.join(pairs.select(F.col("delivery_logged_at").alias("logged_at"), "batch_recorded_at"), "logged_at")
    o_t = o.join(pairs.where(F.col("order_logged_at").isNotNull()).select(
        F.col("order_logged_at").alias("logged_at"), "batch_recorded_at"), "logged_at")
    o_unpaired = o.join(pairs.where(F.col("order_logged_at").isNotNull()).select(
        F.col("order_logged_at").alias("logged_at")).distinct(), "logged_at", "left_anti")
    return d, o, pairs, d_t, o_t, o_unpaired


def orders_missing_delivery(t: Tables) -> DataFrame:
    """Order lines without a delivery line and delivery lines without an order line, per upload."""
    _, _, _, d_t, o_t, o_unpaired = _paired_sides(t)
    on = ["batch_recorded_at", "order_key", "line_no"]
    dn = number_lines(d_t, ["batch_recorded_at", "order_key"])
    on_ = number_lines(o_t, ["batch_recorded_at", "order_key"])
    lonely_d = dn.join(on_.select(*on), on, "left_anti").select(
        F.lit("delivery").alias("side"), "sheet_row", "order_key", "logged_at")
    lonely_o = on_.join(dn.select(*on), on, "left_anti").select(
        F.lit("order").alias("side"), "sheet_row", "order_key", "logged_at")
    unpaired = o_unpaired.select(F.lit("order").alias("side"), "sheet_row", "order_key", "logged_at")
    rows = lonely_d.unionByName(lonely_o).unionByName(unpaired).distinct()
    return rows.select("side", "sheet_row", "order_key", sheet_time(F.col("logged_at")).alias("recorded_at"))


def line_alignment_check(t: Tables) -> DataFrame:
    """Per upload and order key, line counts on both sheets and whether they agree."""
    _, _, _, d_t, o_t, o_unpaired = _paired_sides(t)
    dc = d_t.groupBy("batch_recorded_at", "order_key").agg(F.count(F.lit(1)).alias("delivery_lines"))
    oc = o_t.groupBy("batch_recorded_at", "order_key").agg(F.count(F.lit(1)).alias("order_lines"))
    paired = dc.join(oc, ["batch_recorded_at", "order_key"], "full")
    lone = o_unpaired.groupBy(sheet_time(F.col("logged_at")).alias("batch_recorded_at"), "order_key").agg(
        F.count(F.lit(1)).alias("order_lines")).withColumn("delivery_lines", F.lit(None).cast("bigint"))
    rows = paired.unionByName(lone)
    ol = F.coalesce(F.col("order_lines"), F.lit(0))
    dl = F.coalesce(F.col("delivery_lines"), F.lit(0))
    return rows.select("batch_recorded_at", "order_key", ol.alias("order_lines"), dl.alias("delivery_lines"),
                       (ol == dl).alias("aligned"))


def batch_inventory(t: Tables) -> DataFrame:
    """Each stored delivery batch with its order batch, row counts, customers added and repeats."""
    d, o, pairs, _, _, _ = _paired_sides(t)
    d_counts = d.groupBy(F.col("logged_at").alias("delivery_logged_at")).agg(
        F.count(F.lit(1)).alias("delivery_rows"))
    o_counts = o.groupBy(F.col("logged_at").alias("order_logged_at")).agg(F.count(F.lit(1)).alias("order_rows"))
    inv = pairs.join(d_counts, "delivery_logged_at").join(o_counts, "order_logged_at", "left")
    inv = inv.withColumn("ref_at", F.coalesce(F.col("order_batch_at"), F.col("batch_recorded_at")))

    # Customers stamped in [ref - 10 s, ref]: an equi-join on 10-second buckets.
    cust = t.raw("customer_sheet").select(sheet_time(clean(F.col("logged_at"))).alias("ts")).groupBy("ts").agg(
        F.count(F.lit(1)).alias("n"))
    secs = lambda c: clock_seconds(F.col(c))
    cust_b = cust.withColumn("bucket", F.floor(secs("ts") / PAIRING_WINDOW_SECONDS))
    refs = inv.select("delivery_logged_at", "ref_at").withColumn("bucket", F.explode(F.array(
        F.floor(secs("ref_at") / PAIRING_WINDOW_SECONDS), F.floor(secs("ref_at") / PAIRING_WINDOW_SECONDS) - 1)))
    added = refs.join(cust_b, "bucket").where(
        (F.col("ts") <= F.col("ref_at")) & (secs("ref_at") - secs("ts") <= PAIRING_WINDOW_SECONDS)
    ).groupBy("delivery_logged_at").agg(F.sum("n").alias("customers_added"))

    # Repeats: batches with the same multiset of delivery rows share a fingerprint.
    raw = t.raw("delivery_sheet")
    content = [c for c in raw.columns if c not in ("sheet_row", "logged_at")]
    prints = raw.groupBy(F.col("logged_at").alias("delivery_logged_at")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.xxhash64(*content).cast("decimal(38,0)")).alias("_h1"),
        F.sum(F.hash(*content).cast("decimal(38,0)")).alias("_h2"),
    ).join(pairs.select("delivery_logged_at", "batch_recorded_at"), "delivery_logged_at")
    firsts = prints.groupBy("_n", "_h1", "_h2").agg(F.min("batch_recorded_at").alias("_first"))
    repeats = prints.join(firsts, ["_n", "_h1", "_h2"]).select(
        "delivery_logged_at",
        F.when(F.col("_first") < F.col("batch_recorded_at"), F.col("_first")).alias("repeat_of"))

    out = inv.join(added, "delivery_logged_at", "left").join(repeats, "delivery_logged_at", "left")
    return out.select(
        "batch_recorded_at", "order_batch_at", "delivery_rows",
        F.coalesce(F.col("order_rows"), F.lit(0)).alias("order_rows"),
        F.coalesce(F.col("customers_added"), F.lit(0)).alias("customers_added"),
        "repeat_of")


# The record time's header, as the sheet tables and as exports of the sheets themselves spell it.
RECORD_TIME_HEADERS = ("logged_at", "기록날짜", "기록 날짜")
MONEY_CELLS = ("sale_amount", "discount_amount", "platform_fee", "settlement_amount", "shipping_fee", "freight_fee")
DATE_CELLS = ("dispatch_on", "pickup_on")


def typed_sheet(raw: DataFrame) -> DataFrame:
    """Rows of the order or the delivery sheet with typed cells, line numbers and a status.

    Amounts become decimals and dates dates, NULL where they cannot be read;
    other cells are cleaned text. The status names the first of: a key that is
    blank or broken, an order quantity or a record time that cannot be read.
    """
    header = next(c for c in RECORD_TIME_HEADERS if c in raw.columns)
    has_quantity = "order_qty" in raw.columns

    def typed(c: str) -> Column:
        text = clean(F.col(c))
        return copy_amount(text) if c in MONEY_CELLS else text.try_cast("date") if c in DATE_CELLS else text

    others = [c for c in raw.columns if c not in ("sheet_row", "order_ref", "order_qty", header)]
    rows = number_lines(raw.select(
        "sheet_row",
        clean(F.col("order_ref")).alias("order_key"),
        clean(F.col(header)).alias("logged_at"),
        (parse_amount(clean(F.col("order_qty"))) if has_quantity else F.lit(None).cast("bigint")).alias("quantity"),
        *[typed(c).alias(c) for c in others],
    ), ["order_key", "logged_at"])
    recorded = sheet_time(F.col("logged_at"))
    status = (
        F.when((F.col("order_key") == F.lit("")) | F.col("order_key").startswith("nan_"), F.lit("bad_key"))
        .when(F.lit(has_quantity) & F.col("quantity").isNull(), F.lit("bad_quantity"))
        .when(recorded.isNull(), F.lit("bad_time"))
        .otherwise(F.lit("ok"))
    )
    return rows.select("sheet_row", "order_key", recorded.alias("recorded_at"),
                       F.col("line_no").cast("bigint").alias("line_no"), "quantity", status.alias("status"), *others)


def import_sheet_history(t: Tables, out_root: str) -> DataFrame:
    """Write the stored sheets as typed tables and return the status of each order and delivery row.

    Rows with another status than 'ok' go to the quarantine tables, not to the typed ones.
    """
    stored_customers(t.raw("customer_sheet")).write.parquet(f"{out_root}/customers")
    report = []
    for sheet, table in (("order_sheet", "orders"), ("delivery_sheet", "deliveries")):
        rows = typed_sheet(t.raw(sheet))
        rows.write.parquet(f"{out_root}/checked/{table}")
        rows = t.spark.read.schema(rows.schema).parquet(f"{out_root}/checked/{table}")
        rows.where("status = 'ok'").drop("status").write.parquet(f"{out_root}/{table}")
        rows.where("status != 'ok'").write.parquet(f"{out_root}/quarantine/{table}")
        report.append(rows.select(F.lit(sheet).alias("sheet"), "sheet_row", "order_key", "recorded_at", "line_no",
                                  "quantity", "status"))
    return report[0].unionByName(report[1])
