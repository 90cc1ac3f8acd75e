"""New customers from marketplace exports, and the customer registry.

A customer is a (platform, cleaned mobile) pair; the first record is kept
and never updated. Loading files one at a time in upload order is the same
as keeping, for every pair, its first line over all files in
(uploaded_at, src_file, src_row) order, unless the pair is already stored.
That set form runs as one aggregation with map-side partial aggregation,
so a bulk buyer whose mobile holds a large share of all lines is reduced
inside each task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import sheet_time
from orderloom.functions.text import clean
from orderloom.operators.lines import export_lines, field, union_all
from orderloom.platforms import PLATFORMS, PlatformSpec

CUSTOMER_COLUMNS = ["customer_key", "customer_id", "customer_name", "customer_mobile", "customer_tel",
                    "platform", "recorded_at"]


def customer_fields(spec: PlatformSpec) -> list[Column]:
    """Who bought, from one marketplace's cleaned lines."""
    return [
        F.col(spec.mobile).alias("mobile"),
        field(spec.customer_id).alias("customer_id"),
        F.col(spec.customer_name).alias("customer_name"),
        field(spec.customer_tel).alias("customer_tel"),
    ]


def customer_lines(raw: DataFrame, spec: PlatformSpec) -> DataFrame:
    """Candidate customer records, one per export line (copies harmless)."""
    lines = export_lines(raw, spec, dedupe=False)
    return lines.select("platform", "uploaded_at", "src_file", "src_row", "as_of", *customer_fields(spec))


def first_records(candidates: DataFrame) -> DataFrame:
    """The first line per (platform, mobile) in upload order."""
    first = candidates.groupBy("platform", "mobile").agg(
        F.min(F.struct("uploaded_at", "src_file", "src_row", "customer_id", "customer_name", "customer_tel",
                       "as_of")).alias("f")
    )
    return first.select(
        F.concat(F.col("mobile"), F.lit("_"), F.col("platform")).alias("customer_key"),
        F.col("f.customer_id").alias("customer_id"),
        F.col("f.customer_name").alias("customer_name"),
        F.col("mobile").alias("customer_mobile"),
        F.col("f.customer_tel").alias("customer_tel"),
        "platform",
        F.col("f.as_of").alias("recorded_at"),
        F.col("f.src_file").alias("src_file"),
        F.col("f.uploaded_at").alias("uploaded_at"),
    )


def new_customers(candidates: DataFrame, stored_mobiles: DataFrame) -> DataFrame:
    """First records whose (platform, mobile) is not stored yet, with their ``src_file``.

    ``stored_mobiles`` has columns platform, mobile.
    """
    first = first_records(candidates)
    stored = stored_mobiles.select(F.col("platform"), F.col("mobile").alias("customer_mobile"))
    return first.join(stored, ["platform", "customer_mobile"], "left_anti")


def all_customer_lines(raw_by_spec: dict[str, DataFrame], specs=PLATFORMS) -> DataFrame:
    return union_all([customer_lines(raw_by_spec[s.name], s) for s in specs])


def stored_customers(customer_sheet: DataFrame) -> DataFrame:
    """The customer sheet, cleaned and typed, with its row number."""
    return customer_sheet.select(
        clean(F.col("cust_key")).alias("customer_key"),
        clean(F.col("cust_id")).alias("customer_id"),
        clean(F.col("cust_name")).alias("customer_name"),
        clean(F.col("cust_mobile")).alias("customer_mobile"),
        clean(F.col("cust_tel")).alias("customer_tel"),
        clean(F.col("platform_tag")).alias("platform"),
        sheet_time(clean(F.col("logged_at"))).alias("recorded_at"),
        F.col("sheet_row"),
    )


def customer_registry(customer_sheet: DataFrame, added: DataFrame) -> DataFrame:
    """Stored customers unchanged, followed by every newly added customer, with ``origin``."""
    stored = stored_customers(customer_sheet).select(*CUSTOMER_COLUMNS).withColumn("origin", F.lit("stored"))
    new = added.select(*CUSTOMER_COLUMNS).withColumn("origin", F.lit("export"))
    return stored.unionByName(new)


def registry_details(customer_sheet: DataFrame, added: DataFrame) -> DataFrame:
    """customer_key -> name, mobile, platform: the lowest-row stored record, else the new customer."""
    stored = stored_customers(customer_sheet).select(
        "customer_key", F.lit(0).alias("_origin"), F.col("sheet_row").alias("_row"),
        "customer_name", "customer_mobile", "platform")
    new = added.select(
        "customer_key", F.lit(1).alias("_origin"), F.lit(0).cast("bigint").alias("_row"),
        "customer_name", "customer_mobile", "platform")
    both = stored.unionByName(new)
    first = both.groupBy("customer_key").agg(
        F.min_by(F.struct("customer_name", "customer_mobile", "platform"), F.struct("_origin", "_row")).alias("c"))
    return first.select("customer_key", "c.customer_name", "c.customer_mobile", "c.platform")
