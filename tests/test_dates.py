"""The 18:00 dispatch rule and the marketplace time formats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderloom.functions.dates import as_of, clock_seconds, dispatch_date, hours_between, parse_local_time, sheet_time
from orderloom.platforms import PLATFORMS


def test_dispatch_cutoff(spark):
    times = [dt.datetime(2026, 3, 2, 17, 59, 59, 999000), dt.datetime(2026, 3, 2, 18, 0, 0),
             dt.datetime(2025, 12, 31, 23, 59, 59), dt.datetime(2026, 2, 28, 0, 0, 0)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, t timestamp_ntz")
    got = [r["d"] for r in df.select("i", dispatch_date(as_of(F.col("t"))).alias("d")).orderBy("i").collect()]
    assert got == [dt.date(2026, 3, 2), dt.date(2026, 3, 3), dt.date(2026, 1, 1), dt.date(2026, 2, 28)]


def test_as_of_truncates_to_second(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 5, 9, 30, 15, 987654),)], "t timestamp_ntz")
    assert df.select(as_of(F.col("t")).alias("a")).first()["a"] == dt.datetime(2026, 1, 5, 9, 30, 15)


def test_sheet_time_rejects_malformed(spark):
    df = spark.createDataFrame([("2025-08-01 10:00:05",), ("2025-08-01",), ("",), (None,)], "s string")
    got = [r["t"] for r in df.select(sheet_time(F.col("s")).alias("t")).collect()]
    assert got == [dt.datetime(2025, 8, 1, 10, 0, 5), None, None, None]


def test_no_zone_shifts_a_time(spark):
    """New York's clocks skip from 02:00 to 03:00 on this day."""
    texts = ["2026-03-08 02:30:05", "2026.03.08 02:30:05", "2026-03-08T02:30:05", "2026/03/08 02:30", "2026-02-30 02:30:05"]
    upload = dt.datetime(2026, 3, 8, 2, 30, 5, 987654)
    df = spark.createDataFrame([(t, upload) for t in texts], "s string, t timestamp_ntz")
    parsed = F.coalesce(*[parse_local_time(F.col("s"), p.time_pattern) for p in PLATFORMS])
    midnight = F.lit("2026-03-08 00:00:00").cast("timestamp_ntz")
    rows = df.select(parsed.cast("string").alias("p"), sheet_time(F.col("s")).cast("string").alias("sheet"), as_of(F.col("t")).cast("string").alias("a"),
                     hours_between(midnight, F.col("t")).alias("h"), (clock_seconds(F.col("t")) - clock_seconds(midnight)).alias("n"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = rows.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.p for r in got] == ["2026-03-08 02:30:05"] * 3 + ["2026-03-08 02:30:00", None]
    assert [r.sheet for r in got] == ["2026-03-08 02:30:05", None, None, None, None]
    assert {(r.a, r.n) for r in got} == {("2026-03-08 02:30:05", 9005)} and abs(got[0].h - 9005.987654 / 3600) < 1e-12
