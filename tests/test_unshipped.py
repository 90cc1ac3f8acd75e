"""The alert stream: arrival in several parts, a restart in between, and an alert that only time brings."""

from __future__ import annotations

import time
from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

import pytest

from orderloom.operators.catalogue import Tables
from orderloom.platforms import PLATFORMS
from orderloom.plans import queries as q
from orderloom.streaming.unshipped import ZONE, order_alerts, read_alerts, start_alerts
from tests.conftest import rows_of

NINE = datetime(2026, 1, 5, 9)


def line(order, row=1, file="a.xlsx", at=NINE):  # made-up orders
    return dict(src_file=file, src_row=row, uploaded_at=at, order_no=order)


def stored(order, at):
    return dict(sheet_row=1, order_ref=f"{order}_11st", logged_at=at if isinstance(at, str) else f"{at:%Y-%m-%d %H:%M:%S}")


@pytest.fixture()
def arrive(spark, tables):
    """Add a file to a table, as an upload does."""
    tables.empty(*[s.table for s in PLATFORMS], "order_sheet_2026")

    def add(name, rows):
        path = f"{tables.root}/{name}.parquet"
        schema = spark.read.parquet(path).schema
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("append").parquet(path)

    add.root = tables.root
    return add


def test_any_order_of_arrival_gives_the_same_alerts(spark, arrive, tmp_path):
    late = NINE + timedelta(hours=3)
    lines = [line("none"), line("none", 2), line("none", 2), line("none", 1, "b.xlsx"), line("in time"), line("at once"), line("last second"),
             line("late"), line("before"), line("again", 1, "c.xlsx", late), line("again", 7), line(" ")]
    rows = [stored("in time", NINE + timedelta(minutes=30)), stored("at once", NINE), stored("last second", NINE + timedelta(hours=1)),
            stored("late", NINE + timedelta(hours=5)), stored("late", NINE + timedelta(hours=2)), stored("before", NINE - timedelta(seconds=1)),
            stored("again", late), stored("none", "yesterday")]
    due = NINE + timedelta(hours=1)
    expected = sorted([
        ("none_11st", "11st", "a.xlsx", 2, NINE, due, None), ("late_11st", "11st", "a.xlsx", 1, NINE, due, NINE + timedelta(hours=2)),
        ("before_11st", "11st", "a.xlsx", 1, NINE, due, None), ("again_11st", "11st", "a.xlsx", 1, NINE, due, late)], key=repr)
    out = str(tmp_path / "out")
    arrive("eleven_export", lines[::2])
    arrive("order_sheet_2026", rows[4:])
    assert "in time_11st" in [r.order_key for r in q.unshipped_alerts(spark, arrive.root, out).collect()]  # not known to be stored yet
    arrive("order_sheet_2026", rows[:4])
    arrive("eleven_export", lines[1::2])
    assert rows_of(q.unshipped_alerts(spark, arrive.root, out)) == expected  # the stream goes on where it stopped
    assert rows_of(q.unshipped_alerts(spark, arrive.root)) == expected  # all at once


def test_alerts_follow_without_a_call_to_python_for_each_order(spark):
    events = spark.createDataFrame(  # made-up orders; the file's rows carry two upload times
        [("a_11st", "11st", (20, "a.xlsx", 1), None), ("a_11st", "11st", (10, "a.xlsx", 2), None),
         ("a_11st", "11st", (15, "b.xlsx", 3), None), ("a_11st", None, None, 9), ("a_11st", None, None, 80), ("b_11st", None, None, 5)],
        "order_key string, platform string, line struct<at: long, src_file: string, src_row: long>, stored long")
    alerts = order_alerts(events, wait=60)
    assert rows_of(alerts) == [("a_11st", "11st", "a.xlsx", 2, 10, 70, 80, True)]
    assert "Python" not in alerts._jdf.queryExecution().toString()


def test_an_alert_comes_when_the_time_is_over(spark, arrive, tmp_path):
    out, now = str(tmp_path / "out"), datetime.now(ZoneInfo(ZONE)).replace(tzinfo=None)
    arrive("eleven_export", [line("waiting", at=now)])
    stream = start_alerts(Tables(spark, arrive.root), out, wait=25, every="1 second")
    try:
        deadline = time.monotonic() + 90
        while not (found := read_alerts(spark, out).collect()) and time.monotonic() < deadline:
            time.sleep(1)
        waited = datetime.now(ZoneInfo(ZONE)).replace(tzinfo=None) - now
    finally:
        stream.stop()
    assert [r.order_key for r in found] == ["waiting_11st"] and waited > timedelta(seconds=25)
