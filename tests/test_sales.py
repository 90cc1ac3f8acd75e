"""Parcels to stop, picking rounds and sales reports over made-up export lines, with rows worked out by hand."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta

import pytest

from orderloom.operators.catalogue import Tables
from orderloom.plans import parcels
from orderloom.plans import queries as q
from tests.conftest import rows_of

TAG = "네이버"


def line(row, order, option, quantity, mobile="010-1", uploaded=datetime(2026, 3, 20, 10), **more):
    return dict(src_file=f"smartstore_{uploaded:%m%d}.xlsx", src_row=row, uploaded_at=uploaded, order_no=order, product_no="P",
                option_name=option, quantity=quantity, buyer_mobile=mobile, address="Street 1", recipient_name="Kim",
                product_price="100", settlement_amount="90") | more


@pytest.fixture()
def shop(tables):
    tables.empty("eleven_export", "coupang_export", "always_export", "auction_export", "order_sheet", "customer_sheet")
    tables("product_options", [dict(sheet_row=2, option_ref="K1", product_code="P", option_code="P_red"),
                               dict(sheet_row=3, option_ref="K2", product_code="P", option_code="P_blue"),
                               dict(sheet_row=4, option_ref="K3", product_code="P", option_code="P_free")])
    tables("option_skus", [dict(sheet_row=2, option_ref="K1", sku_ref="S1", sku_units="1"),
                           dict(sheet_row=3, option_ref="K1", sku_ref="S2", sku_units="2"),
                           dict(sheet_row=4, option_ref="K2", sku_ref="S1", sku_units="1"),
                           dict(sheet_row=5, option_ref="K3", sku_ref="S2", sku_units="-1")])
    tables("skus", [dict(sheet_row=2, sku_ref="S1", sku_label="one", bin_location="B"),
                    dict(sheet_row=3, sku_ref="S2", sku_label="two", bin_location="A")])
    return tables


def test_cancelled_goods_leave_their_parcels(spark, shop):
    stop = dict(order_status=" 취소요청 ")
    root = shop("naver_export", [
        line(1, "1", "red", "2", **stop), line(2, "1", "blue", "1"), line(3, "2", "unknown", "1", **stop),
        line(4, "3", "blue", "4", address="Street 2", **stop), line(5, "4", "blue", "4", address="Street 3"),
        line(6, "5", "unknown", None, address=None, **stop)])
    one, two = (dict(sku_key=f"S{i}", sku_name=name) for i, name in ((1, "one"), (2, "two")))
    found = [r.asDict(recursive=True) for r in q.parcel_stops(spark, root).orderBy("address").collect()]
    assert [(r["address"], r["action"], r["order_keys"], r["cancelled_lines"], r["lines"], r["take_out"], r["remaining"])
            for r in found] == [
        ("", "stop", [f"5_{TAG}"], 1, 1, [], []),
        ("Street 1", "take_out", [f"1_{TAG}", f"2_{TAG}"], 2, 3, [one | dict(units=2), two | dict(units=4)], [one | dict(units=1)]),
        ("Street 2", "stop", [f"3_{TAG}"], 1, 1, [one | dict(units=4)], [])]


def kept(monkeypatch, module):
    """The row counts of all that a module writes on the way to its result."""
    counts, write = {}, module.written

    def count(name, rows):
        out = write(name, rows)
        counts[name] = out.count()
        return out

    monkeypatch.setattr(module, "written", count)
    return counts


def test_only_parcels_with_cancelled_goods_are_kept(spark, shop, monkeypatch):
    counts = kept(monkeypatch, parcels)
    cancelled = line(1, "9", "red", "1", address="Street 9", order_status="취소요청")
    root = shop("eleven_export", [cancelled | dict(src_file="11st.xlsx")] * 2)
    shop("naver_export", [line(n, "1", "red", "1") for n in range(1, 6)] + [line(6, "9", "red", "2", address="Street 9")] * 2)
    assert [(r.address, r.action, r.cancelled_lines, r.lines) for r in q.parcel_stops(spark, root).collect()] == [
        ("Street 9", "take_out", 1, 2)]
    assert sum(counts.values()) == 2


def test_picking_sums_lines_before_items_are_looked_up(spark, shop):
    root = shop("naver_export", [line(1, "1", "red", "1")])
    plan = parcels.picking_rounds(Tables(spark, root))._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Aggregate \[dispatch_date#\d+, option_key#\d+\]", plan)


def test_rounds_take_every_unit_once(spark, shop):
    root = shop("naver_export", [line(1, "1", "red", "3"), line(2, "2", "blue", "2"), line(3, "3", "free", "1")])
    day = date(2026, 3, 20)  # 5 units of S2 in bin A (one is taken back), then 5 of S1 in bin B
    assert rows_of(parcels.picking_rounds(Tables(spark, root), carried=4)) == [
        (day, 1, 1, "A", "S2", 4), (day, 2, 1, "A", "S2", 1), (day, 2, 2, "B", "S1", 3), (day, 3, 1, "B", "S1", 2)]
    shop.empty("naver_export")
    assert parcels.picking_rounds(Tables(spark, root)).count() == 0
