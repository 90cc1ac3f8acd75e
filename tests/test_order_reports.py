"""Times, unknown options, buyers and stored uploads over made-up rows, worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

from orderloom.plans import queries as q
from tests.conftest import rows_of

TAG = "네이버"


def test_reports_on_export_lines(spark, tables):
    tables.empty("eleven_export", "coupang_export", "always_export", "auction_export", "customer_sheet", "option_skus", "skus")
    tables("product_options", [dict(sheet_row=2, option_ref="K", product_code="P", option_code="P_known")])
    first, second = datetime(2026, 3, 20, 10), datetime(2026, 3, 21, 10)

    def line(row, uploaded, order, option, quantity, mobile, ordered=None):
        return dict(src_file=f"smartstore_{uploaded:%d}", src_row=row, uploaded_at=uploaded, order_no=order, product_no="P",
                    option_name=option, quantity=quantity, buyer_mobile=mobile, ordered_at=ordered)

    root = tables("naver_export", [
        line(1, first, "1", "new", "2", "010-1", "2026.03.01 09:00:00"), line(2, first, "1", "known", "1", "010-1", "yesterday"),
        line(1, second, "2", "new", "?", "010-2"), line(2, second, " ", "new", "9", "010-3")])
    assert rows_of(q.order_times(spark, root)) == sorted([
        ("smartstore_20", 1, datetime(2026, 3, 1, 9), None, 457.0), ("smartstore_20", 2, None, None, None),
        ("smartstore_21", 1, None, None, None)], key=repr)
    assert rows_of(q.unmapped_options(spark, root)) == [(TAG, "P_new", 2, 2, first, second)]
    assert rows_of(q.approx_buyers_by_platform_month(spark, root)) == [(TAG, date(2026, 3, 1), 2, 2)]


def test_inventory_of_stored_uploads(spark, tables):
    deliveries = [dict(sheet_row=2 + i, order_ref=f"{i % 2}_{TAG}", logged_at=f"2026-03-{20 + i // 2} 09:00:05") for i in range(4)]
    tables("delivery_sheet", deliveries)
    tables("order_sheet", [dict(sheet_row=2, order_ref=f"0_{TAG}", order_qty="1", logged_at="2026-03-20 09:00:00")])
    root = tables("customer_sheet", [dict(sheet_row=2, cust_key="a", logged_at="2026-03-20 08:59:55"),
                                     dict(sheet_row=3, cust_key="b", logged_at="2026-03-20 08:59:40")])
    stored = datetime(2026, 3, 20, 9, 0, 5)
    assert rows_of(q.batch_inventory(spark, root)) == sorted([
        (stored, datetime(2026, 3, 20, 9), 2, 1, 1, None), (datetime(2026, 3, 21, 9, 0, 5), None, 2, 0, 0, stored)], key=repr)
