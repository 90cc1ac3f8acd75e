"""The packing list: from delivery and order lines to what goes in each box.

The chain, for one or many batches at once (``batch`` columns are carried
through every grouping, so all batches are built by the same jobs):

1. ``match_lines``: deliveries matched to order lines by order key and
   line number (the n-th delivery line of an order takes its n-th order
   line).
2. ``base_groups``: ordered quantity per delivery and option.
3. ``with_customers`` + ``explode_skus``: bill-of-materials expansion into
   stock items, units = units per option x ordered quantity.
4. ``consolidate``: one row per address and stock-item name.
5. ``manifest``: rows regrouped by their key lists, items listed by name
   (descending), positioned by the 15 key columns.

Unusable lines (no order line, no stock item, no customer, unreadable
quantity) are kept out and reported by ``rejects``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.amounts import parse_amount
from orderloom.operators.ordering import with_position
from orderloom.operators.sheets import number_lines

# Grouping keys of the ordered-quantity step, in their listed order.
BASE_KEYS = ["address", "delivery_key", "order_key", "order_id", "customer_key", "option_key", "recipient_name",
             "recipient_mobile", "recipient_tel", "freight_terms", "message", "dispatch_date"]
DELIVERY_SIDE = ["address", "delivery_key", "order_key", "recipient_name", "recipient_mobile", "recipient_tel",
                 "freight_terms", "message", "dispatch_date"]
ORDER_SIDE = ["order_id", "customer_key", "option_key"]

# Published manifest columns; the first 15 are its grouping keys.
MANIFEST_KEYS = ["delivery_key", "order_key", "customer_key", "recipient_name", "customer_name", "address",
                 "recipient_mobile", "recipient_tel", "customer_mobile", "freight_terms", "message", "order_id",
                 "platform", "dispatch_date", "delivery_round"]
MANIFEST_COLUMNS = MANIFEST_KEYS + ["sku_names", "sku_quantities"]

CONSOLIDATED_COLUMNS = ["address", "sku_name", "delivery_keys", "order_keys", "order_ids", "customer_key",
                        "customer_name", "customer_mobile", "recipient_name", "recipient_mobile", "recipient_tel",
                        "freight_terms", "message", "platform", "dispatch_date", "delivery_round", "sku_quantity"]

EXPLODED_COLUMNS = BASE_KEYS + ["quantity", "delivery_round", "customer_name", "customer_mobile", "platform",
                                "link_row", "sku_key", "sku_name", "sku_quantity"]

# Per-order packing list columns; all but the two lists are grouping keys.
ORDER_MANIFEST_COLUMNS = ["delivery_key", "order_key", "customer_key", "recipient_name", "customer_name", "address",
                          "recipient_mobile", "recipient_tel", "customer_mobile", "quantity", "freight_terms",
                          "sku_names", "sku_quantities", "message", "order_id", "platform", "dispatch_date",
                          "delivery_round"]

FIRST_ROUND = "1"


def match_lines(deliveries: DataFrame, orders: DataFrame, batch: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Match each delivery row to the order row with the same order key and line number.

    Lines are numbered per (batch, order_key) by sheet_row on both sides.
    Returns (matched lines, unmatched deliveries). Matched lines carry
    ``delivery_row`` (the delivery's sheet_row), the 12 base keys,
    ``platform`` (the order's) and ``quantity``.
    """
    group = [*batch, "order_key"]
    d = number_lines(deliveries, group)
    o = number_lines(orders, group).select(*group, "line_no", *ORDER_SIDE, F.col("platform").alias("order_platform"),
                                           "quantity")
    on = [*group, "line_no"]
    matched = d.join(o, on, "inner").select(
        *batch, F.col("sheet_row").alias("delivery_row"), *BASE_KEYS,
        F.col("order_platform").alias("platform"), "quantity")
    unmatched = d.join(o.select(*on), on, "left_anti")
    return matched, unmatched


def base_groups(lines: DataFrame, batch: Sequence[str] = (), extra_keys: Sequence[str] = ()) -> DataFrame:
    """Ordered quantity per delivery and option: one row per distinct key combination.

    NULL quantities are ignored in the sum; a group with none readable is NULL.
    """
    return lines.groupBy(*batch, *BASE_KEYS, *extra_keys).agg(
        F.sum("quantity").alias("quantity"),
        F.min("delivery_row").alias("delivery_row"),
    ).withColumn("delivery_round", F.lit(FIRST_ROUND))


def legacy_base_groups(deliveries: DataFrame, orders: DataFrame, batch: Sequence[str] = ()) -> DataFrame:
    """Base groups when deliveries join orders on order key alone.

    Every delivery row of an order meets every order row of that order, so
    a group's quantity is (delivery rows in the group) x (summed quantity of
    the order rows in the group). Computed from per-side aggregates, so no
    delivery-by-order pairs are ever materialised.
    """
    d = deliveries.groupBy(*batch, *DELIVERY_SIDE).agg(
        F.count(F.lit(1)).alias("_n"), F.min("sheet_row").alias("delivery_row"))
    o = orders.groupBy(*batch, "order_key", *ORDER_SIDE).agg(F.sum("quantity").alias("_q"))
    joined = d.join(o, [*batch, "order_key"], "inner")
    return joined.select(
        *batch, *BASE_KEYS, (F.col("_n") * F.col("_q")).alias("quantity"), "delivery_row",
    ).withColumn("delivery_round", F.lit(FIRST_ROUND))


def with_customers(base: DataFrame, details: DataFrame, keep_platform: bool = False) -> DataFrame:
    """Attach customer name, mobile and (unless ``keep_platform``) platform by customer key."""
    cols = ["customer_key", "customer_name", "customer_mobile"] + ([] if keep_platform else ["platform"])
    return base.join(details.select(*cols), "customer_key", "left")


def explode_skus(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Repeat each row once per stock-item link of its option; a row without links stays once.

    sku_quantity = (units per option, NULL as 0) x (quantity, NULL as 0).
    """
    joined = rows.join(links.withColumnRenamed("option_key", "_opt"), F.col("option_key") == F.col("_opt"), "left")
    units = F.coalesce(parse_amount(F.coalesce(F.col("units_text"), F.lit(""))), F.lit(0))
    units = F.when(F.col("link_row").isNull(), F.lit(0)).otherwise(units)
    return joined.drop("_opt").withColumn(
        "sku_quantity", (units * F.coalesce(F.col("quantity"), F.lit(0))).cast("bigint"))


def _first_non_null(c: str, order) -> F.Column:
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order))


def _keys_in_order(value: str, *before: str) -> F.Column:
    """Distinct values of ``value`` newline-joined by first appearance under (before..., value) order."""
    pairs = F.array_sort(F.collect_set(F.struct(*[F.col(b) for b in before], F.col(value).alias("_v"))))
    return F.array_join(F.array_distinct(F.transform(pairs, lambda p: p["_v"])), "\n")


def consolidate(exploded: DataFrame, batch: Sequence[str] = ()) -> DataFrame:
    """Units per (address, stock-item name) with the keys and recipient details of the group.

    Rows are ordered by the 12 base keys (address first); key lists hold
    distinct values in order of first appearance, customer fields are each
    the first non-NULL value, recipient fields the code-point maximum.
    """
    usable = exploded.where(F.col("sku_name").isNotNull() & (F.col("sku_name") != F.lit("")))
    order = F.struct(*[F.col(k) for k in BASE_KEYS])
    return usable.groupBy(*batch, "address", "sku_name").agg(
        F.array_join(F.array_sort(F.collect_set("delivery_key")), "\n").alias("delivery_keys"),
        _keys_in_order("order_key", "delivery_key").alias("order_keys"),
        _keys_in_order("order_id", "delivery_key", "order_key").alias("order_ids"),
        _first_non_null("customer_key", order).alias("customer_key"),
        _first_non_null("customer_name", order).alias("customer_name"),
        _first_non_null("customer_mobile", order).alias("customer_mobile"),
        F.max("recipient_name").alias("recipient_name"),
        F.max("recipient_mobile").alias("recipient_mobile"),
        F.max("recipient_tel").alias("recipient_tel"),
        F.max("freight_terms").alias("freight_terms"),
        F.max("message").alias("message"),
        F.max("platform").alias("platform"),
        F.max("dispatch_date").alias("dispatch_date"),
        F.max("delivery_round").alias("delivery_round"),
        F.sum("sku_quantity").alias("sku_quantity"),
    )


def manifest(consolidated: DataFrame, batch: Sequence[str] = (), position: bool = True) -> DataFrame:
    """The packing list: consolidated rows with a customer, regrouped by the 15 key columns.

    Within a row, items are listed by stock-item name descending, with their
    units in the same order. ``position`` ranks rows by the 15 keys within
    each batch.
    """
    with_customer = consolidated.where(F.col("customer_name").isNotNull())
    source = {"delivery_key": "delivery_keys", "order_key": "order_keys", "order_id": "order_ids"}
    # Addresses are never missing; taken as they are, rows that lie together by address stay so.
    keyed = with_customer.select(
        *batch,
        *[F.col(k) if k == "address" else F.coalesce(F.col(source.get(k, k)), F.lit("")).alias(k) for k in MANIFEST_KEYS],
        "sku_name", "sku_quantity",
    )
    grouped = keyed.groupBy(*batch, *MANIFEST_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("sku_name", "sku_quantity")), asc=False).alias("_items"))
    result = grouped.select(
        *batch, *MANIFEST_KEYS,
        F.array_join(F.transform("_items", lambda i: i["sku_name"]), "\n").alias("sku_names"),
        F.array_join(F.transform("_items", lambda i: i["sku_quantity"].cast("string")), "\n").alias("sku_quantities"),
    )
    if position:
        result = with_position(result, MANIFEST_KEYS, within=batch)
    return result


def rejects(unmatched: DataFrame, base: DataFrame, exploded: DataFrame, consolidated: DataFrame,
            batch: Sequence[str] = ()) -> DataFrame:
    """Lines kept out of the packing list, one row per reason.

    'no_order': a delivery row without an order line; 'no_sku': an exploded
    row without a usable stock-item name; 'no_customer': an exploded row
    whose address group has no customer; 'bad_quantity': a base group whose
    quantity could not be read (still packed as 0).
    """
    no_order = unmatched.select(
        *batch, "sheet_row", F.lit("no_order").alias("reason"), "delivery_key", "order_key",
        F.lit(None).cast("string").alias("sku_key"), F.lit(None).cast("bigint").alias("units"))
    bad_name = F.col("sku_name").isNull() | (F.col("sku_name") == F.lit(""))
    no_sku = exploded.where(bad_name).select(
        *batch, F.col("delivery_row").alias("sheet_row"), F.lit("no_sku").alias("reason"), "delivery_key",
        "order_key", "sku_key", F.col("sku_quantity").alias("units"))
    orphan_groups = consolidated.where(F.col("customer_name").isNull()).select(*batch, "address", "sku_name")
    no_customer = exploded.where(~bad_name).join(orphan_groups, [*batch, "address", "sku_name"], "left_semi").select(
        *batch, F.col("delivery_row").alias("sheet_row"), F.lit("no_customer").alias("reason"), "delivery_key",
        "order_key", "sku_key", F.col("sku_quantity").alias("units"))
    bad_quantity = base.where(F.col("quantity").isNull()).select(
        *batch, F.col("delivery_row").alias("sheet_row"), F.lit("bad_quantity").alias("reason"), "delivery_key",
        "order_key", F.lit(None).cast("string").alias("sku_key"), F.lit(None).cast("bigint").alias("units"))
    return no_order.unionByName(no_sku).unionByName(no_customer).unionByName(bad_quantity)


def order_manifest(exploded: DataFrame, batch: Sequence[str] = ()) -> DataFrame:
    """Per-order packing list: exploded rows with a stock item and a customer, grouped by 16 columns.

    Items are listed by option key, then stock-item key.
    """
    usable = exploded.where(
        F.col("sku_name").isNotNull() & (F.col("sku_name") != F.lit("")) & F.col("customer_name").isNotNull())
    keys = [k for k in ORDER_MANIFEST_COLUMNS if k not in ("sku_names", "sku_quantities")]
    text_keys = [k for k in keys if k != "quantity"]
    keyed = usable.select(
        *batch, *[F.coalesce(F.col(k), F.lit("")).alias(k) for k in text_keys], "quantity",
        "option_key", "sku_key", "sku_name", "sku_quantity")
    grouped = keyed.groupBy(*batch, *keys).agg(
        F.sort_array(F.collect_list(F.struct("option_key", "sku_key", "sku_name", "sku_quantity"))).alias("_items"))
    return grouped.select(
        *batch, *[
            F.array_join(F.transform("_items", lambda i: i["sku_name"]), "\n").alias(c) if c == "sku_names" else
            F.array_join(F.transform("_items", lambda i: i["sku_quantity"].cast("string")), "\n").alias(c)
            if c == "sku_quantities" else F.col(c)
            for c in ORDER_MANIFEST_COLUMNS
        ])
