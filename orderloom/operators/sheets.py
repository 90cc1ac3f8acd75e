"""The stored order and delivery sheets: cleaning, batches and batch pairing.

An upload is stored as one batch per sheet: its rows share one record time
(``logged_at``). The order rows of an upload are stamped up to a few seconds
before its delivery rows, so a delivery batch at time t pairs with the
latest order batch at u <= t with t - u <= 10 seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.amounts import parse_amount
from orderloom.functions.dates import clock_seconds, sheet_time
from orderloom.functions.text import clean

# Longest gap between an upload's order rows and its delivery rows.
PAIRING_WINDOW_SECONDS = 10


def sheet_deliveries(delivery_sheet: DataFrame) -> DataFrame:
    """Cleaned delivery rows in the shared delivery vocabulary."""
    return delivery_sheet.select(
        "sheet_row",
        clean(F.col("delivery_ref")).alias("delivery_key"),
        clean(F.col("order_ref")).alias("order_key"),
        clean(F.col("ship_address")).alias("address"),
        clean(F.col("ship_postcode")).alias("postcode"),
        clean(F.col("ship_message")).alias("message"),
        clean(F.col("dispatch_on")).alias("dispatch_date"),
        clean(F.col("receiver_name")).alias("recipient_name"),
        clean(F.col("receiver_mobile")).alias("recipient_mobile"),
        clean(F.col("receiver_tel")).alias("recipient_tel"),
        clean(F.col("freight_flag")).alias("freight_terms"),
        clean(F.col("logged_at")).alias("logged_at"),
    )


def sheet_orders(order_sheet: DataFrame) -> DataFrame:
    """Cleaned order rows with the ordered quantity parsed."""
    return order_sheet.select(
        "sheet_row",
        clean(F.col("order_ref")).alias("order_key"),
        clean(F.col("option_ref")).alias("option_key"),
        clean(F.col("cust_key")).alias("customer_key"),
        clean(F.col("order_no")).alias("order_id"),
        clean(F.col("platform_tag")).alias("platform"),
        parse_amount(clean(F.col("order_qty"))).alias("quantity"),
        clean(F.col("logged_at")).alias("logged_at"),
    )


def newest_batch(sheet: DataFrame) -> DataFrame:
    """Raw rows of the upload with the greatest cleaned ``logged_at``, ties included.

    Only the time column is read to find it. Its spellings in the sheet (one,
    but for stray blanks) then filter the raw column, so the scan can skip the
    row groups of older uploads.
    """
    times = sheet.select("logged_at").distinct().groupBy(clean(F.col("logged_at")).alias("t"))
    top = times.agg(F.collect_list("logged_at").alias("spellings")).orderBy(F.desc("t")).limit(1).collect()
    return sheet.where(F.col("logged_at").isin(top[0]["spellings"] if top else []))


def number_lines(rows: DataFrame, group_cols: list[str], name: str = "line_no") -> DataFrame:
    """1-based position of each row within ``group_cols`` by sheet_row."""
    w = Window.partitionBy(*group_cols).orderBy("sheet_row")
    return rows.withColumn(name, F.row_number().over(w))


def batch_times(rows: DataFrame) -> DataFrame:
    """Distinct record times of a sheet as (logged_at text, ts)."""
    return rows.select("logged_at").distinct().withColumn("ts", sheet_time(F.col("logged_at")))


def pair_batches(delivery_rows: DataFrame, order_rows: DataFrame) -> DataFrame:
    """For each delivery batch time t, the paired order batch time u, or NULL.

    u is the largest order time with u <= t and t - u <= 10 s. The range
    condition is answered with an equi-join on 10-second buckets (t's
    bucket and the one before), so no batch is compared with all others.
    Columns: delivery_logged_at, batch_recorded_at (t), order_logged_at, order_batch_at (u).
    """
    d = batch_times(delivery_rows).select(F.col("logged_at").alias("delivery_logged_at"),
                                          F.col("ts").alias("batch_recorded_at"))
    o = batch_times(order_rows).select(F.col("logged_at").alias("order_logged_at"), F.col("ts").alias("order_batch_at"))
    secs = lambda c: clock_seconds(F.col(c))
    d_b = d.withColumn("bucket", F.explode(F.array(
        F.floor(secs("batch_recorded_at") / PAIRING_WINDOW_SECONDS),
        F.floor(secs("batch_recorded_at") / PAIRING_WINDOW_SECONDS) - 1)))
    o_b = o.withColumn("bucket", F.floor(secs("order_batch_at") / PAIRING_WINDOW_SECONDS))
    cand = d_b.join(o_b, "bucket").where(
        (F.col("order_batch_at") <= F.col("batch_recorded_at"))
        & (secs("batch_recorded_at") - secs("order_batch_at") <= PAIRING_WINDOW_SECONDS)
    )
    best = cand.groupBy("delivery_logged_at").agg(
        F.max_by("order_logged_at", "order_batch_at").alias("order_logged_at"),
        F.max("order_batch_at").alias("order_batch_at"),
    )
    return d.join(best, "delivery_logged_at", "left")
