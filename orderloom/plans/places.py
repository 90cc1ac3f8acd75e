"""Delivery addresses that are one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import WHITESPACE_CLASS, composed
from orderloom.operators.catalogue import Tables
from orderloom.operators.components import connected_components
from orderloom.operators.deliveries import platform_deliveries
from orderloom.operators.spellings import close_texts
from orderloom.plans.exports import raw_exports
from orderloom.plans.ingest import read_workbooks
from orderloom.session import scratch_root
from orderloom.sources.tables import written

# Slips of the pen within which two spellings are one address.
MOST_EDITS = 3


def address_variants(t: Tables) -> DataFrame:
    """Every delivery address with the place that it is, so that one place's goods can travel in one parcel.

    Addresses of the exports and of workbooks sent again are taken. Two are one
    place when they share a postcode, have the same numbers in the same order and
    differ in at most three letters, upper and lower case, blanks and punctuation
    aside; so are all that a chain of such pairs connects. Another door number is
    another place. A place goes by its most frequent address.
    """
    _, resent = read_workbooks(t, "resent_workbooks", scratch_root(t.spark, "resent-workbooks"))
    sent = [platform_deliveries(raw).select("address", "postcode") for raw in (raw_exports(t), resent)]
    counted = sent[0].union(sent[1]).where("address != ''").groupBy("address", "postcode").agg(F.count("*").alias("lines"))
    counted = written("addresses", counted.withColumn("address", composed("address")))
    addresses = counted.groupBy("address").agg(F.sum("lines").alias("lines"))
    letters = F.regexp_replace(F.lower("address"), rf"[{WHITESPACE_CLASS}\p{{P}}]", "")
    numbers = F.array_join(F.regexp_extract_all("address", F.lit("[0-9]+"), F.lit(0)), " ")
    spelled = counted.where("postcode != ''").select("address", "postcode", numbers.alias("numbers"), letters.alias("letters"))
    links = close_texts(spelled, ["postcode", "numbers"], "address", "letters", MOST_EDITS)
    found = connected_components(links).withColumnRenamed("node", "address")
    known = addresses.join(found, "address", "left").withColumn("component", F.coalesce("component", "address"))
    best = known.groupBy("component").agg(
        F.min(F.struct((-F.col("lines")).alias("fewest"), "address")).alias("best"), F.count("*").alias("spellings"))
    return known.join(best, "component").select("address", F.col("best.address").alias("place"), "lines", "spellings")
