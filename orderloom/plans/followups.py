"""Reports that someone acts on: numbers to call, orders to rescue, catalogue gaps to close, buyers to know."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.text import WHITESPACE_CLASS, clean, composed
from orderloom.operators.catalogue import Tables
from orderloom.operators.components import connected_components
from orderloom.operators.customers import customer_fields
from orderloom.operators.lines import export_lines, union_all
from orderloom.operators.orders import platform_orders
from orderloom.plans.exports import customer_registry, deliveries, orders, raw_exports, timed_lines
from orderloom.plans.reconcile import stored_orders
from orderloom.platforms import PLATFORMS, PlatformSpec

HEAVY_BUYERS = 10
LATE_AFTER = "interval 14 days"
RELAY_PREFIX = "0504"


# Deliveries --------------------------------------------------------------


def relay_number_recipients(t: Tables) -> DataFrame:
    """Naver deliveries whose first contact is a relay number, with the number to use instead ('' if none)."""
    rows = deliveries(t, "naver").where(F.col("recipient_mobile").startswith(RELAY_PREFIX))
    return rows.select("src_file", "src_row", "delivery_key", "dispatch_date", "recipient_name",
                       F.col("recipient_mobile").alias("relay_number"), F.col("recipient_tel").alias("courier_number"))


def late_uploads(t: Tables) -> DataFrame:
    """Per marketplace and upload day, the files with lines ordered two weeks or more before they arrived."""
    late = F.col("ordered_ts") <= F.col("uploaded_at") - F.expr(LATE_AFTER)
    days = timed_lines(t).groupBy("platform", F.to_date("uploaded_at").alias("day")).agg(
        F.array_sort(F.collect_set(F.when(late, F.col("src_file")))).alias("late_files"),
        F.count_if(late).alias("late_lines"), F.count("*").alias("lines"),
        F.min(F.when(late, F.col("ordered_ts"))).alias("oldest_ordered_ts"))
    return days.where("late_lines > 0")


# Stored orders -----------------------------------------------------------


def _sold_lines(raw: DataFrame, spec: PlatformSpec) -> DataFrame:
    """Lines of one marketplace, those without an order number included, totals rows not."""
    cells = [c for c in raw.columns if c not in ("src_file", "src_row", "uploaded_at")]
    lines = raw.select("src_file", "src_row", "uploaded_at", *[clean(c).alias(c) for c in cells])
    filled = F.concat(*[c for c in cells if c != spec.quantity]) != ""
    number = F.col(spec.order_no)
    return lines.where(filled).dropDuplicates(["src_file", "src_row"]).select(
        "src_file", "src_row", F.lit(spec.tag).alias("platform"),
        F.when(number == "", "").otherwise(F.concat(number, F.lit(f"_{spec.tag}"))).alias("order_key"),
        *customer_fields(spec), "uploaded_at")


def lost_orders(t: Tables) -> DataFrame:
    """Export lines missing from the stored orders, with the reason and the buyer to contact."""
    raw = raw_exports(t)
    lines = union_all([_sold_lines(raw[s.name], s) for s in PLATFORMS])
    per_file = lines.where("order_key != ''").groupBy("src_file", "order_key").agg(F.count("*").alias("sold"))
    stored = stored_orders(t).groupBy("order_key", "logged_at").agg(F.count("*").alias("n")).groupBy("order_key").agg(
        F.max("n").alias("stored"))
    judged = lines.join(per_file.join(stored, "order_key", "left"), ["src_file", "order_key"], "left")
    reason = (F.when(F.col("order_key") == "", "no_order_number").when(F.col("stored").isNull(), "not_stored")
              .when(F.col("stored") < F.col("sold"), "stored_short"))
    return judged.withColumn("reason", reason).where("reason is not null").select(
        "src_file", "src_row", "platform", "reason", "order_key", "customer_name",
        F.col("mobile").alias("customer_mobile"), "uploaded_at")


# Catalogue and buyers ----------------------------------------------------


def option_match_suggestions(t: Tables) -> DataFrame:
    """For each sold option without a catalogue entry, the most similar option of the same product."""
    raw = raw_exports(t)
    lines = union_all([export_lines(raw[s.name], s).select(
        "platform", F.col(s.product_id).alias("product_id"), F.col(s.option_name).alias("option_name")) for s in PLATFORMS])
    sold = lines.groupBy("platform", "product_id", "option_name").agg(F.count("*").alias("lines"))
    sold = sold.withColumn("option_id", F.concat("product_id", F.lit("_"), "option_name")).join(
        t.option_keys.select("option_id", "option_key"), "option_id", "left").where("coalesce(option_key, '') = ''")

    def plain(c: str) -> Column:
        return F.regexp_replace(F.lower(composed(c)), f"[{WHITESPACE_CLASS}]", "")

    known = t.raw("product_options").select(
        clean("product_code").alias("product_id"), clean("option_ref").alias("key"),
        clean("option_label").alias("label"), "sheet_row").where("key != ''").withColumn("known_text", plain("label"))
    pairs = sold.withColumn("sold_text", plain("option_name")).join(known, "product_id", "left")
    distance = F.levenshtein("sold_text", "known_text").cast("long")
    longer = F.greatest(F.length("sold_text"), F.length("known_text"))
    best = F.when(F.col("key").isNotNull(), F.struct(distance.alias("distance"), "sheet_row", "key", "label", longer.alias("longer")))
    found = pairs.groupBy("platform", "product_id", "option_name").agg(F.first("lines").alias("lines"), F.min(best).alias("b"))
    similarity = F.when(F.col("b.longer") == 0, 1.0).otherwise(1 - F.try_divide("b.distance", "b.longer"))
    return found.select("platform", "product_id", "option_name", "lines", F.col("b.key").alias("suggested_option_key"),
                        F.col("b.label").alias("suggested_label"), "b.distance", similarity.alias("similarity"))


def customer_identities(t: Tables) -> DataFrame:
    """One person key for all customer keys that share a mobile number, or a landline and a name.

    Every key is linked with the smallest key of its number, so a number that
    very many records share gives one link each and not all pairs.
    """
    records = customer_registry(t)

    def digits(c: str) -> Column:
        return F.regexp_replace(c, "[^0-9]", "")

    mobile = records.select("customer_key", digits("customer_mobile").alias("number"), F.lit("").alias("name"))
    landline = records.where("customer_name != ''").select(
        "customer_key", digits("customer_tel").alias("number"), composed("customer_name").alias("name"))
    reached = mobile.union(landline).where("number != ''").distinct()
    least = reached.groupBy("number", "name").agg(F.min("customer_key").alias("b"))
    links = reached.join(least, ["number", "name"]).select(F.col("customer_key").alias("a"), "b")
    persons = connected_components(links).withColumnsRenamed({"node": "customer_key", "component": "person_key"})
    keys = records.select("customer_key", "platform").distinct().join(persons, "customer_key", "left").withColumn(
        "person_key", F.coalesce("person_key", "customer_key"))
    sizes = keys.groupBy("person_key").agg(
        F.count_distinct("customer_key").alias("keys"), F.count_distinct("platform").alias("platforms"))
    return keys.select("customer_key", "person_key").distinct().join(sizes, "person_key").select(
        "customer_key", "person_key", "keys", "platforms")


def skus_ordered_together(t: Tables) -> DataFrame:
    """Pairs of stock items found in one order, and how much more often than by chance.

    Orders with the same items are counted before their pairs are formed.
    """
    items = orders(t).where("option_key != ''").select("order_key", "option_key").distinct().join(
        t.option_links.where("sku_key != ''").select("option_key", "sku_key"), "option_key")
    baskets = items.groupBy("order_key").agg(F.array_sort(F.collect_set("sku_key")).alias("skus")).groupBy("skus").agg(
        F.count("*").alias("n"))
    single = baskets.select(F.explode("skus").alias("sku"), "n").groupBy("sku").agg(F.sum("n").alias("orders"))
    single = single.join(t.sku_names.withColumnRenamed("sku_key", "sku"), "sku", "left")
    pairs = baskets.select("skus", "n", F.posexplode("skus").alias("at", "sku_a")).select(
        "sku_a", F.explode(F.expr("slice(skus, at + 2, size(skus))")).alias("sku_b"), "n").groupBy("sku_a", "sku_b").agg(
        F.sum("n").alias("orders_both"))
    for side in "ab":
        pairs = pairs.join(single.select(F.col("sku").alias(f"sku_{side}"), F.col("orders").alias(f"orders_{side}"),
                                         F.col("sku_name").alias(f"name_{side}")), f"sku_{side}")
    total = baskets.agg(F.sum("n")).scalar()
    lift = (F.col("orders_both") * total).cast("double") / (F.col("orders_a") * F.col("orders_b"))
    return pairs.select("sku_a", "sku_b", "name_a", "name_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


def bulk_buyer_share(t: Tables) -> DataFrame:
    """Share of each month's lines, units and settlement that its heaviest buyers take, per marketplace."""
    month = ["platform", "month"]
    buyers = platform_orders(t, raw_exports(t), whole=True).groupBy(
        "platform", F.trunc("recorded_at", "month").alias("month"), F.col("customer.mobile").alias("mobile")).agg(
        F.count("*").alias("line"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("unit"),
        F.coalesce(F.sum("settlement_amount"), F.lit(0)).alias("settlement"))
    order = Window.partitionBy(month).orderBy(F.desc("unit"), "mobile")
    heavy = buyers.where("mobile != ''").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= HEAVY_BUYERS)
    parts = ("line", "unit", "settlement")
    heavy = heavy.groupBy(month).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "mobile"))), lambda b: b["mobile"]).alias("heavy_mobiles"),
        *[F.sum(c).alias(f"heavy_{c}") for c in parts])
    every = buyers.groupBy(month).agg(F.count_if(F.col("mobile") != "").alias("buyers"), *[F.sum(c).alias(c) for c in parts])
    shares = [F.try_divide(F.coalesce(f"heavy_{c}", F.lit(0)).cast("double"), F.col(c).cast("double")).alias(f"{c}_share")
              for c in parts]
    return every.join(heavy, month, "left").select(
        *month, "buyers", F.coalesce("heavy_mobiles", F.array().cast("array<string>")).alias("heavy_mobiles"), *shares)
