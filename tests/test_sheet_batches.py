"""Newest-batch selection, line numbering and pairing of delivery and order batches."""

from __future__ import annotations

import datetime as dt
import random


from orderloom.operators.sheets import newest_batch, number_lines, pair_batches

FMT = "%Y-%m-%d %H:%M:%S"


def test_newest_batch_keeps_ties_and_stray_blanks(spark):
    df = spark.createDataFrame(
        [(1, "2025-12-01 10:00:00"), (2, "2025-12-31 09:00:00"), (3, " 2025-12-31 09:00:00"), (4, "2025-12-30 23:59:59")],
        "sheet_row long, logged_at string")
    assert sorted(r["sheet_row"] for r in newest_batch(df).collect()) == [2, 3]


def test_number_lines_by_sheet_row(spark):
    df = spark.createDataFrame([(5, "A"), (2, "A"), (9, "B"), (7, "A")], "sheet_row long, order_key string")
    got = {r["sheet_row"]: r["line_no"] for r in number_lines(df, ["order_key"]).collect()}
    assert got == {2: 1, 5: 2, 7: 3, 9: 1}


def _brute_pairs(d_times, o_times):
    out = {}
    for t in d_times:
        cands = [u for u in o_times if u <= t and (t - u).total_seconds() <= 10]
        out[t] = max(cands) if cands else None
    return out


def test_pairing_matches_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2025, 7, 1)
    d_times, o_times = set(), set()
    for i in range(200):
        t = base + dt.timedelta(minutes=37 * i, seconds=rng.randint(0, 59))
        d_times.add(t)
        gap = rng.choice([0, 1, 3, 6, 9, 10, 11, 25, None])
        if gap is not None:
            o_times.add(t - dt.timedelta(seconds=gap))
        if rng.random() < 0.1:  # a second order batch close behind
            o_times.add(t - dt.timedelta(seconds=rng.randint(0, 12)))
    d = spark.createDataFrame([(t.strftime(FMT),) for t in d_times], "logged_at string")
    o = spark.createDataFrame([(t.strftime(FMT),) for t in o_times], "logged_at string")
    got = {r["batch_recorded_at"]: r["order_batch_at"] for r in pair_batches(d, o).collect()}
    assert got == _brute_pairs(d_times, o_times)


def test_pairing_without_orders(spark):
    d = spark.createDataFrame([("2025-07-01 00:00:05",)], "logged_at string")
    o = spark.createDataFrame([], "logged_at string")
    got = pair_batches(d, o).select("order_logged_at").collect()
    assert [r[0] for r in got] == [None]
