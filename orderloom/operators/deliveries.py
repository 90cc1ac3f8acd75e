"""Delivery rows from marketplace exports: one per order line.

Deliveries need no lookup; each line is projected with its keys, recipient
and a dispatch date derived from the file's upload time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import dispatch_date
from orderloom.operators.lines import export_lines, field, union_all
from orderloom.platforms import PLATFORMS, PlatformSpec

DELIVERY_COLUMNS = ["src_file", "src_row", "delivery_key", "order_key", "address", "postcode", "message",
                    "dispatch_date", "delivery_round", "pickup_method", "pickup_date", "recipient_mobile",
                    "recipient_tel", "recipient_name", "freight_terms", "freight_amount", "recorded_at"]

# The delivery-round label of a first shipment.
FIRST_ROUND = "1"


def delivery_fields(spec: PlatformSpec) -> list[Column]:
    """The delivery columns of one marketplace's cleaned lines, without the line's file and row."""
    d = spec.delivery
    order_id = F.col(spec.order_no)
    return [
        F.concat(F.lit("배송_"), order_id, F.lit("_"), F.col("platform")).alias("delivery_key"),
        F.concat(order_id, F.lit("_"), F.col("platform")).alias("order_key"),
        field(d["address"]).alias("address"),
        field(d["postcode"]).alias("postcode"),
        field(d["message"]).alias("message"),
        dispatch_date(F.col("as_of")).alias("dispatch_date"),
        F.lit(FIRST_ROUND).alias("delivery_round"),
        field(d["pickup_method"]).alias("pickup_method"),
        F.lit("").alias("pickup_date"),
        field(d["recipient_mobile"]).alias("recipient_mobile"),
        field(d["recipient_tel"]).alias("recipient_tel"),
        field(d["recipient_name"]).alias("recipient_name"),
        F.lit("").alias("freight_terms"),
        F.lit("").alias("freight_amount"),
        F.col("as_of").alias("recorded_at"),
    ]


def delivery_rows(raw: DataFrame, spec: PlatformSpec) -> DataFrame:
    """One marketplace's delivery rows, with ``uploaded_at`` and ``platform`` kept for callers."""
    return export_lines(raw, spec).select("src_file", "src_row", *delivery_fields(spec), "uploaded_at", "platform")


def platform_deliveries(raw_by_spec: dict[str, DataFrame], specs=PLATFORMS) -> DataFrame:
    return union_all([delivery_rows(raw_by_spec[s.name], s) for s in specs])
