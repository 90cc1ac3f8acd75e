"""New customers from small built exports, including odd rows."""

from __future__ import annotations

import datetime as dt

from orderloom.plans import queries as q
from tests.conftest import rows_of

T1 = dt.datetime(2026, 1, 3, 9, 0, 0, 250000)
T2 = dt.datetime(2026, 1, 4, 19, 30, 0)


def _eleven(src_file, src_row, at, order_no, mobile, name, buyer_id="id1", tel=None):
    return {"src_file": src_file, "src_row": src_row, "uploaded_at": at, "order_no": order_no,
            "buyer_mobile": mobile, "buyer_name": name, "buyer_id": buyer_id, "buyer_tel": tel, "quantity": "1"}


def _build(tables, eleven_rows, stored_rows=()):
    tables("eleven_export", eleven_rows)
    tables("customer_sheet", list(stored_rows))
    tables.empty("naver_export", "coupang_export", "always_export", "auction_export")
    return tables.root


def test_first_line_per_mobile_in_upload_order(spark, tables):
    root = _build(tables, [
        # Made-up buyers for the test.
        _eleven("b.xlsx", 1, T2, "O-9", "010-1111-2222", "later name"),
        _eleven("a.xlsx", 2, T1, "O-2", " 010-1111-2222　", "first name", tel="nan"),
        _eleven("a.xlsx", 1, T1, "O-1", "010-3333-4444", "홍길동"),
        _eleven("a.xlsx", 1, T1, "O-1", "010-3333-4444", "홍길동"),  # identical copy
        _eleven("a.xlsx", 3, T1, None, "010-5555-6666", "no order number"),
        _eleven("a.xlsx", 4, T1, "  ", "010-7777-8888", "blank order number"),
        _eleven("a.xlsx", 5, T1, "O-5", "01033334444", "no dashes"),
        _eleven("b.xlsx", 2, T2, "O-10", None, "no mobile"),
        _eleven("b.xlsx", 3, T2, "O-11", "", "blank mobile"),
        _eleven("b.xlsx", 4, T2, "O-12", "010-9999-0000", "stored already"),
    ], stored_rows=[{"sheet_row": 2, "cust_key": "010-9999-0000_11st", "cust_id": "x", "cust_name": "s",
                     "cust_mobile": "010-9999-0000 ", "cust_tel": "", "platform_tag": "11st",
                     "logged_at": "2025-12-01 10:00:00"}])
    got = rows_of(q.eleven_customers(spark, root), "customer_key", "customer_name", "customer_tel", "recorded_at")
    a_of = dt.datetime(2026, 1, 3, 9, 0, 0)
    assert got == sorted([
        ("010-1111-2222_11st", "first name", "", a_of),
        ("010-3333-4444_11st", "홍길동", "", a_of),
        ("01033334444_11st", "no dashes", "", a_of),
        ("_11st", "no mobile", "", dt.datetime(2026, 1, 4, 19, 30, 0)),
    ], key=repr)
    counts = {r["src_file"]: r["new_customers"] for r in q.count_new_customers(spark, root).collect()}
    assert counts == {"a.xlsx": 3, "b.xlsx": 1}


def test_reuploaded_file_adds_nobody(spark, tables):
    rows = [_eleven("a.xlsx", 1, T1, "O-1", "010-1", "n")]
    again = [_eleven("a (1).xlsx", 1, T2, "O-1", "010-1", "n")]
    root = _build(tables, rows + again)
    got = q.eleven_customers(spark, root).collect()
    assert [(r["customer_key"], r["recorded_at"]) for r in got] == [("010-1_11st", dt.datetime(2026, 1, 3, 9, 0, 0))]
    repeats = q.repeated_export_files(spark, root).collect()
    assert [(r["src_file"], r["original"]) for r in repeats] == [("a (1).xlsx", "a.xlsx")]


def test_registry_keeps_stored_first(spark, tables):
    stored = [{"sheet_row": 2, "cust_key": "010-1_11st", "cust_id": "old", "cust_name": "stored", "cust_mobile": "010-1",
               "cust_tel": "", "platform_tag": "11st", "logged_at": "2025-12-01 10:00:00"}]
    root = _build(tables, [_eleven("a.xlsx", 1, T1, "O-1", "010-1", "new"),
                           _eleven("a.xlsx", 2, T1, "O-2", "010-2", "new2")], stored)
    reg = rows_of(q.customer_registry(spark, root), "customer_key", "customer_name")
    assert reg == [("010-1_11st", "stored"), ("010-2_11st", "new2")]
