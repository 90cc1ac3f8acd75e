"""Follow-up reports over a few made-up export lines, with rows worked out by hand."""

from __future__ import annotations

import unicodedata
from datetime import date, datetime
from decimal import Decimal

import pytest

from orderloom.operators.catalogue import Tables
from orderloom.plans import queries as q
from orderloom.plans.parcels import parcel_lines
from tests.conftest import rows_of

FILE, TAG, COURIER = "smartstore_a.xlsx", "네이버", "택배,등기,소포"
UPLOADED = datetime(2026, 3, 20, 10)


@pytest.fixture()
def root(tables):
    def line(row, order, option, quantity, mobile, ordered, settlement, **more):
        return dict(src_file=FILE, src_row=row, uploaded_at=UPLOADED, order_no=order, product_no="P", option_name=option,
                    quantity=quantity, buyer_mobile=mobile, buyer_name="Buyer", ordered_at=ordered,
                    settlement_amount=settlement, address="Street 1", recipient_name="Kim", delivery_method=COURIER) | more

    tables.empty("eleven_export", "coupang_export", "always_export", "auction_export", "order_sheet_2026")
    tables("naver_export", [
        line(1, "1", "Red L", "2", "010-1", "2026.03.01 09:00:00", "100", recipient_contact1="0504-1", recipient_contact2="02-5"),
        line(2, "1", "blue", "1", None, "2026.03.10 09:00:00", "50", recipient_contact1="010-9", postcode="123"),
        line(3, "2", "blue2", "5", "010-2", "2026.03.06 10:00:00", "50", delivery_method="방문수령"),
        line(4, " ", "Red L", "1", "010-3", None, None),
        dict(src_file=FILE, src_row=5, uploaded_at=UPLOADED, quantity="9"),
    ])
    tables("product_options", [
        dict(sheet_row=2, option_ref="K1", product_code="P", option_code="P_Red L", option_label="Red L"),
        dict(sheet_row=3, option_ref="K2", product_code="P", option_code="P_blue2", option_label="B lue2"),
    ])
    tables("option_skus", [
        dict(sheet_row=2, option_ref="K1", sku_ref="S1", sku_units="1"),
        dict(sheet_row=3, option_ref="K1", sku_ref="S2", sku_units="3"),
        dict(sheet_row=4, option_ref="K2", sku_ref="S1", sku_units="1"),
    ])
    tables("skus", [dict(sheet_row=2, sku_ref="S1", sku_label="one"), dict(sheet_row=3, sku_ref="S2", sku_label="two")])
    tables("order_sheet", [
        dict(sheet_row=2, order_ref=f"1_{TAG}", platform_tag=TAG, settlement_amount="90", logged_at="2026-03-20 10:00:05"),
        dict(sheet_row=3, order_ref=f"1_{TAG}", platform_tag=TAG, settlement_amount="90", logged_at="2026-03-19 10:00:05"),
        dict(sheet_row=4, order_ref=f"1_{TAG}", platform_tag=TAG, settlement_amount="100", logged_at="2026-03-21 10:00:05"),
    ])
    stored = dict(cust_mobile="", cust_tel="", cust_name="", platform_tag="11st", logged_at="2026-01-01 00:00:00")
    return tables("customer_sheet", [
        stored | dict(sheet_row=2, cust_key="c1", cust_mobile="0101"),
        stored | dict(sheet_row=3, cust_key="c2", cust_mobile="0777", cust_tel="02-9", cust_name=unicodedata.normalize("NFD", "각")),
        stored | dict(sheet_row=4, cust_key="c3", cust_mobile="0888", cust_tel="029", cust_name="각", platform_tag="옥션"),
        stored | dict(sheet_row=5, cust_key="c4", cust_mobile="08 88"),
    ])


def test_parcels(spark, root):
    assert rows_of(q.relay_number_recipients(spark, root), "src_row", "relay_number", "courier_number") == [(1, "0504-1", "02-5")]
    (parcel,) = q.courier_bookings(spark, root).collect()
    assert parcel.asDict(recursive=True) == dict(
        dispatch_date=date(2026, 3, 20), address="Street 1", recipient_name="Kim", postcode="123", recipient_mobile="0504-1",
        recipient_tel="02-5", message="", order_keys=[f"1_{TAG}"], lines=2, unlisted_lines=1,
        contents=[dict(sku_key="S1", sku_name="one", units=2), dict(sku_key="S2", sku_name="two", units=6)])


def test_late_and_lost_lines(spark, root):
    assert rows_of(q.late_uploads(spark, root)) == [
        (TAG, date(2026, 3, 20), [FILE], 2, 3, datetime(2026, 3, 1, 9))]
    assert rows_of(q.lost_orders(spark, root), "src_row", "reason", "order_key", "customer_mobile") == [
        (1, "stored_short", f"1_{TAG}", "010-1"), (2, "stored_short", f"1_{TAG}", ""),
        (3, "not_stored", f"2_{TAG}", "010-2"), (4, "no_order_number", "", "010-3")]


def test_settlement_beside_the_stored_one(spark, root):
    rows = rows_of(q.settlement_vs_stored(spark, root), "sheet_row", "src_row", "derived_settlement", "difference", "status")
    assert rows == [(2, 1, Decimal(100), Decimal(-10), "unaligned"), (3, None, None, None, "no_export"),
                    (4, 1, Decimal(100), Decimal(0), "unaligned")]


def test_options_and_items(spark, root):
    assert rows_of(q.option_match_suggestions(spark, root)) == [(TAG, "P", "blue", 1, "K2", "B lue2", 1, 0.8)]
    assert rows_of(q.skus_ordered_together(spark, root)) == [("S1", "S2", "one", "two", 1, 2, 1, 1.0)]


def test_buyers(spark, root):
    assert rows_of(q.bulk_buyer_share(spark, root)) == [
        (TAG, date(2026, 3, 1), 2, ["010-2", "010-1"], 2 / 3, 7 / 8, 3 / 4)]
    assert rows_of(q.customer_identities(spark, root)) == sorted([
        (f"010-1_{TAG}", f"010-1_{TAG}", 2, 2), ("c1", f"010-1_{TAG}", 2, 2), (f"010-2_{TAG}", f"010-2_{TAG}", 1, 1),
        (f"_{TAG}", f"_{TAG}", 1, 1), ("c2", "c2", 3, 2), ("c3", "c2", 3, 2), ("c4", "c2", 3, 2)], key=repr)


def test_parcels_do_not_look_up_buyers(spark, tables, root):
    tables.empty("customer_sheet")
    assert "customer_sheet" not in parcel_lines(Tables(spark, root))._jdf.queryExecution().toString()
