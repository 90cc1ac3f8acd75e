"""Lookups derived from the stored sheets and the catalogue.

Each lookup is reduced to one row per key before it is joined, so a
duplicated key in a sheet never multiplies order lines. Where several rows
share a key, the rule of the original spreadsheets applies: the first row
(lowest ``sheet_row``) wins, except for per-product discounts where the
last row wins. Reductions are aggregations with map-side partial
aggregation, so a popular key costs no more than any other.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.amounts import MONEY, parse_amount
from orderloom.functions.text import clean
from orderloom.operators.joins import bounded_broadcast
from orderloom.sources.tables import read_table, source_rows


class Tables:
    """The tables under one root folder, with lazily built lookups."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._rows: dict[str, int] = {}

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def rows(self, name: str) -> int:
        if name not in self._rows:
            self._rows[name] = source_rows(self.spark, self.root, name)
        return self._rows[name]

    # Catalogue -----------------------------------------------------------

    @cached_property
    def option_keys(self) -> DataFrame:
        """option_id -> option_key and its option_discount text, from the lowest-row option."""
        po = self.raw("product_options")
        first = po.groupBy(clean(F.col("option_code")).alias("option_id")).agg(
            F.min_by(
                F.struct(clean(F.col("option_ref")).alias("option_key"),
                         clean(F.col("option_discount")).alias("option_discount_text")),
                F.col("sheet_row"),
            ).alias("o")
        )
        lookup = first.select("option_id", "o.option_key", "o.option_discount_text")
        return bounded_broadcast(lookup, self.rows("product_options"))

    @cached_property
    def product_discounts(self) -> DataFrame:
        """product_id -> parsed discount of the highest-row option of that product, and row count."""
        po = self.raw("product_options")
        last = po.groupBy(clean(F.col("product_code")).alias("product_id")).agg(
            F.max_by(clean(F.col("option_discount")), F.col("sheet_row")).alias("discount_text"),
            F.count(F.lit(1)).alias("option_rows"),
        )
        lookup = last.select(
            "product_id",
            parse_amount(F.col("discount_text")).cast(MONEY).alias("option_discount"),
            "option_rows",
        )
        return bounded_broadcast(lookup, self.rows("product_options"))

    @cached_property
    def sku_names(self) -> DataFrame:
        """sku_key -> cleaned sku_label of the lowest-row SKU with that key."""
        skus = self.raw("skus")
        lookup = skus.groupBy(clean(F.col("sku_ref")).alias("sku_key")).agg(
            F.min_by(clean(F.col("sku_label")), F.col("sheet_row")).alias("sku_name")
        )
        return bounded_broadcast(lookup, self.rows("skus"))

    @cached_property
    def option_links(self) -> DataFrame:
        """Bill of materials: one row per option_skus row, with its SKU name.

        Columns: option_key, link_row, sku_key, units_text, sku_name.
        """
        links = self.raw("option_skus").select(
            clean(F.col("option_ref")).alias("option_key"),
            F.col("sheet_row").alias("link_row"),
            clean(F.col("sku_ref")).alias("sku_key"),
            clean(F.col("sku_units")).alias("units_text"),
        )
        named = links.join(self.sku_names, "sku_key", "left")
        return bounded_broadcast(named, self.rows("option_skus"))

    # Stored customers ----------------------------------------------------

    @cached_property
    def customer_details(self) -> DataFrame:
        """customer_key -> name, mobile and platform of the lowest-row stored customer."""
        cs = self.raw("customer_sheet")
        first = cs.groupBy(clean(F.col("cust_key")).alias("customer_key")).agg(
            F.min_by(
                F.struct(clean(F.col("cust_name")).alias("customer_name"),
                         clean(F.col("cust_mobile")).alias("customer_mobile"),
                         clean(F.col("platform_tag")).alias("platform")),
                F.col("sheet_row"),
            ).alias("c")
        )
        lookup = first.select("customer_key", "c.customer_name", "c.customer_mobile", "c.platform")
        return bounded_broadcast(lookup, self.rows("customer_sheet"))

    @cached_property
    def customer_keys_by_mobile(self) -> DataFrame:
        """(platform, mobile) -> cust_key of the lowest-row stored customer."""
        cs = self.raw("customer_sheet")
        first = cs.groupBy(
            clean(F.col("platform_tag")).alias("platform"),
            clean(F.col("cust_mobile")).alias("mobile"),
        ).agg(F.min_by(clean(F.col("cust_key")), F.col("sheet_row")).alias("stored_key"))
        return bounded_broadcast(first, self.rows("customer_sheet"))

    @cached_property
    def stored_mobiles(self) -> DataFrame:
        """Distinct (platform, mobile) pairs already in the customer sheet."""
        cs = self.raw("customer_sheet")
        pairs = cs.select(
            clean(F.col("platform_tag")).alias("platform"),
            clean(F.col("cust_mobile")).alias("mobile"),
        ).distinct()
        return bounded_broadcast(pairs, self.rows("customer_sheet"))
