"""Order lines from marketplace exports.

Every line becomes one order row keyed ``{order id}_{tag}``, with its option
and customer keys looked up and its money columns derived the way the
marketplace defines them. The five exports are first projected to one
shape and unioned, so each lookup is joined once for all marketplaces.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.amounts import MONEY, copies, copy_amount, money, parse_amount, parses
from orderloom.operators.catalogue import Tables
from orderloom.operators.customers import customer_fields
from orderloom.operators.deliveries import delivery_fields
from orderloom.operators.lines import export_lines, field, union_all
from orderloom.platforms import COUPANG, PLATFORMS, PlatformSpec

# Coupang's sales commission: 11.66% of the paid amount, kept unrounded.
COUPANG_FEE_RATE = Decimal("0.1166")

ORDER_COLUMNS = ["src_file", "src_row", "order_key", "option_key", "customer_key", "order_id", "ordered_at",
                 "paid_at", "sale_amount", "discount_amount", "platform_fee", "settlement_amount", "shipping_fee",
                 "quantity", "gift", "total_weight", "order_status", "platform", "recorded_at"]


def _null_money() -> Column:
    return F.lit(None).cast(MONEY)


def _p(c: str) -> Column:
    return parse_amount(F.col(c))


def _sum(*columns: str) -> Column:
    """Sum of parsed cells; NULL when one is unreadable or the sum has too many digits."""
    return reduce(F.try_add, map(_p, columns))


def _c(c: str) -> Column:
    return copy_amount(F.col(c))


def _money_columns(spec: PlatformSpec) -> dict[str, Column]:
    """Money columns computable from the line alone; lookups fill the rest later.

    ``discount_from_option`` marks marketplaces whose discount comes from the
    matched catalogue option; ``paid`` carries Coupang's parsed paid amount
    for its settlement.
    """
    none = dict(discount_from_option=F.lit(False), paid=_null_money())
    if spec.name == "eleven":
        return dict(none, sale_amount=_c("order_amount"),
                    discount_amount=money(_sum("seller_base_discount", "seller_extra_discount")),
                    platform_fee=_c("service_fee"), settlement_amount=_c("settlement_amount"),
                    shipping_fee=_c("shipping_fee"))
    if spec.name == "naver":
        # Product price plus option price times quantity, with that precedence.
        return dict(none, sale_amount=money(F.try_add(_p("product_price"), F.try_multiply(_p("option_price"), _p("quantity")))),
                    discount_amount=_null_money(), discount_from_option=F.lit(True),
                    platform_fee=money(_sum("pay_order_fee", "sales_link_fee")),
                    settlement_amount=_c("settlement_amount"), shipping_fee=_c("shipping_fee"))
    if spec.name == "coupang":
        paid = money(_p("paid_amount"))
        fee = (paid.cast("decimal(18,0)") * F.lit(COUPANG_FEE_RATE)).cast(MONEY)
        return dict(sale_amount=_c("paid_amount"), discount_amount=_null_money(), discount_from_option=F.lit(True),
                    platform_fee=fee, settlement_amount=_null_money(), shipping_fee=_c("shipping_fee"), paid=paid)
    if spec.name == "always":
        return dict(none, sale_amount=_c("product_price"),
                    discount_amount=money(_sum("platform_coupon_discount", "seller_coupon_discount")),
                    platform_fee=money(F.lit(0)), settlement_amount=_c("settlement_base_amount"),
                    shipping_fee=_c("shipping_fee"))
    if spec.name == "auction":
        return dict(none, sale_amount=_c("sale_amount"),
                    discount_amount=money(_sum("seller_coupon_discount", "buyer_coupon_amount", "member_discount")),
                    platform_fee=_c("service_fee"), settlement_amount=_c("settlement_amount"),
                    shipping_fee=_c("shipping_fee"))
    raise ValueError(spec.name)


def order_candidates(raw: DataFrame, spec: PlatformSpec, whole: bool = False, dedupe: bool = True) -> DataFrame:
    """One marketplace's lines in the shared pre-lookup shape.

    ``whole`` adds what else a line says, as the structs ``delivery`` and
    ``customer`` and the ``export_status`` ('' on marketplaces without one), so that
    one cleaning serves all tables. ``dedupe=False`` is for rows without copies.
    """
    lines = export_lines(raw, spec, dedupe)
    more = [F.struct(*delivery_fields(spec)).alias("delivery"), F.struct(*customer_fields(spec)).alias("customer"),
            field("order_status" if "order_status" in lines.columns else None).alias("export_status")]
    m = _money_columns(spec)
    return lines.select(
        "src_file", "src_row", "uploaded_at", "as_of", "platform",
        F.col(spec.order_no).alias("order_id"),
        F.concat(F.col(spec.product_id), F.lit("_"), F.col(spec.option_name)).alias("option_id"),
        (F.col(spec.product_id) if spec.name == "coupang" else F.lit(None).cast("string")).alias("product_key"),
        F.col(spec.mobile).alias("mobile"),
        F.col(spec.ordered_at).alias("ordered_at"),
        F.col(spec.paid_at).alias("paid_at"),
        m["sale_amount"].alias("sale_amount"),
        m["discount_amount"].alias("discount_cells"),
        m["discount_from_option"].alias("discount_from_option"),
        m["platform_fee"].alias("platform_fee"),
        m["settlement_amount"].alias("settlement_cells"),
        m["paid"].alias("paid"),
        m["shipping_fee"].alias("shipping_fee"),
        _p(spec.quantity).alias("quantity"),
        field(spec.gift).alias("gift"),
        F.lit("").alias("total_weight"),
        field(spec.order_status).alias("order_status"),
        *(more if whole else []),
    )


def unit_prices(raw: DataFrame, spec: PlatformSpec) -> DataFrame:
    """What one unit cost on each line with a quantity above 0, and the line's option, known or not.

    Naver exports the price of a unit, the others that of the line. NULL if it cannot be read.
    """
    quantity = F.col("quantity").cast("double")
    if spec.name == "naver":
        lines = export_lines(raw, spec).select(
            "src_file", "src_row", "platform", F.concat(F.col(spec.product_id), F.lit("_"), F.col(spec.option_name)).alias("option_id"),
            _p(spec.quantity).alias("quantity"), _p("product_price").cast("double").alias("unit_price"))
    else:
        lines = order_candidates(raw, spec).withColumn("unit_price", F.try_divide(F.col("sale_amount").cast("double"), quantity))
    return lines.where("quantity > 0").select("src_file", "src_row", "platform", "option_id", "unit_price")


def orders_with_lookups(candidates: DataFrame, t: Tables, buyers: bool = True) -> DataFrame:
    """Join option, customer and product lookups and finish the money columns.

    Without ``buyers`` there is no customer_key, and no line is shuffled to find it.
    """
    products = t.product_discounts.select(
        F.col("product_id").alias("product_key"), F.col("option_discount").alias("product_discount"),
        F.lit(True).alias("product_found"))
    # Lines without a product get a key of their own that no product has, so they spread over all tasks.
    own_key = F.concat(F.lit("\n"), F.col("src_file"), F.lit("\n"), F.col("src_row"))
    candidates = candidates.withColumn("product_key", F.coalesce(F.col("product_key"), own_key))
    joined = candidates.join(t.option_keys, "option_id", "left").join(products, "product_key", "left")
    customer_key = []
    if buyers:
        joined = joined.join(t.customer_keys_by_mobile, ["platform", "mobile"], "left")
        own = F.concat(F.col("mobile"), F.lit("_"), F.col("platform"))
        customer_key = [F.coalesce(F.col("stored_key"), own).alias("customer_key")]
    option_key = F.coalesce(F.col("option_key"), F.lit(""))
    option_discount = F.when(option_key == F.lit(""), F.lit(0)).otherwise(
        parse_amount(F.coalesce(F.col("option_discount_text"), F.lit(""))))
    discount = F.when(F.col("discount_from_option"), money(option_discount)).otherwise(F.col("discount_cells"))
    product_discount = F.when(F.col("product_found").isNull(), F.lit(0).cast(MONEY)).otherwise(F.col("product_discount"))
    settlement = F.when(
        F.col("platform") == F.lit(COUPANG.tag),
        money(F.col("paid") - product_discount - F.col("platform_fee")),
    ).otherwise(F.col("settlement_cells"))
    return joined.select(
        "src_file", "src_row",
        F.concat(F.col("order_id"), F.lit("_"), F.col("platform")).alias("order_key"),
        option_key.alias("option_key"),
        *customer_key,
        "order_id", "ordered_at", "paid_at", "sale_amount",
        discount.alias("discount_amount"),
        "platform_fee",
        settlement.alias("settlement_amount"),
        "shipping_fee", "quantity", "gift", "total_weight", "order_status", "platform",
        F.col("as_of").alias("recorded_at"),
        "uploaded_at", "option_id",
        *[c for c in ("delivery", "customer", "export_status") if c in candidates.columns],
    )


def platform_orders(t: Tables, raw_by_spec: dict[str, DataFrame], specs=PLATFORMS, whole: bool = False,
                    buyers: bool = True) -> DataFrame:
    """Order rows of the given marketplaces (all five by default), with ``uploaded_at`` and ``option_id``."""
    candidates = union_all([order_candidates(raw_by_spec[s.name], s, whole) for s in specs])
    return orders_with_lookups(candidates, t, buyers)


def amount_cells(raw: DataFrame, spec: PlatformSpec) -> DataFrame:
    """Every parsed or copied money/quantity cell of the kept lines, one row per (line, column).

    Columns: src_file, src_row, platform, column, value, mode ('parse' or 'copy').
    """
    lines = export_lines(raw, spec)
    cells = [F.struct(F.lit(c).alias("column"), F.col(c).alias("value"), F.lit("parse").alias("mode"))
             for c in spec.parsed_cells]
    cells += [F.struct(F.lit(c).alias("column"), F.col(c).alias("value"), F.lit("copy").alias("mode"))
              for c in spec.copied_cells]
    return lines.select("src_file", "src_row", "platform", F.explode(F.array(*cells)).alias("cell")).select(
        "src_file", "src_row", "platform", "cell.column", "cell.value", "cell.mode")


def readable(value: Column, mode: Column) -> Column:
    """Whether a cleaned cell passes the reading its column uses."""
    fits = parses(value) & ((value == F.lit("")) | money(parse_amount(value)).isNotNull())
    return F.when(mode == F.lit("parse"), fits).otherwise(copies(value))
