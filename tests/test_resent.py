"""Workbooks that arrive again in a later version. All names and numbers are made up for the test."""

from __future__ import annotations

from datetime import datetime

from orderloom.plans import queries as q
from orderloom.platforms import ELEVEN
from tests.conftest import rows_of
from tests.test_workbooks import xlsx


def book(path, day, *lines):
    """A workbook of (order number, mobile, quantity), or one that cannot be opened."""
    rows = [[dict(order_no=o, buyer_mobile=m, quantity=n).get(c) for c in ELEVEN.columns] for o, m, n in lines]
    content = xlsx([("Sheet1", [["title"], list(ELEVEN.header_names), *rows])]) if lines else b"broken"
    return dict(path=path, modified_at=datetime(2026, 3, day, 9), length=len(content), content=bytearray(content))


def test_later_versions_replace_earlier_ones(spark, tables, tmp_path):
    tables.empty("customer_sheet", "product_options", "option_skus", "skus")
    first, other, new, odd = (f"inbox/11st/11st_{n}.xlsx" for n in ("first", "other", "new", "odd"))
    tables("export_workbooks", [
        book(first, 1, ("A", "010-1", 1), ("B", "010-2", 1), ("C", "010-1", 1), ("C", "010-1", 1), ("D", "010-1", 1), ("D", "010-1", 2)),
        book(other, 2, ("E", "010-3", 1))])
    root = tables("resent_workbooks", [
        book(first, 3, ("D", "010-1", 2), ("D", "010-1", 1), ("A", "010-1", 5), ("C", "010-1", 1), ("F", "010-4", 1)),
        book(other, 3), book(new, 4, ("G", "010-4", 1)), book("inbox/etc/shop.xlsx", 4, ("H", "010-5", 1)), book(odd, 5)])
    out = str(tmp_path / "out")
    for _ in range(2):  # everything again leaves the same rows and tables
        report = q.apply_resent_workbooks(spark, root, out)
        assert rows_of(report, "src_file", "status", "added_orders", "removed_orders", "changed_orders") == sorted([
            (first, "loaded", ["F_11st"], ["B_11st"], ["A_11st", "C_11st"]), (other, "unreadable", [], [], []),
            (new, "loaded", ["G_11st"], [], []), ("inbox/etc/shop.xlsx", "unknown_platform", [], [], []),
            (odd, "unreadable", [], [], [])], key=repr)
        read = spark.read.parquet
        assert rows_of(read(f"{out}/customers"), "customer_key", "batch") == [
            ("010-1_11st", first), ("010-2_11st", first), ("010-3_11st", other), ("010-4_11st", first)]
        for table in ("orders", "deliveries"):
            assert rows_of(read(f"{out}/{table}"), "order_key") == [(f"{o}_11st",) for o in "ACDDEFG"]


def test_a_refused_workbook_is_reported_and_holds_no_rows(spark, tables, tmp_path):
    tables.empty("customer_sheet", "product_options", "option_skus", "skus")
    one, two, out = "inbox/11st/11st_1.xlsx", "inbox/11st/11st_2.xlsx", str(tmp_path / "out")
    lines = [("A", "010-1", 1), ("B", "010-2", 2)]
    counts = ["src_file", "status", "new_customers", "order_rows", "delivery_rows", "manifest_rows"]
    root = tables("export_workbooks", [book(one, 1, *lines), book(two, 2, *lines)])
    assert [r[:5] for r in rows_of(q.ingest_workbooks(spark, root, out), *counts)] == [(one, "loaded", 2, 2, 2), (two, "loaded", 0, 2, 2)]
    tables("export_workbooks", [book(one, 1), book(two, 2, *lines)])
    assert [r[:5] for r in rows_of(q.ingest_workbooks(spark, root, out), *counts)] == [(one, "unreadable", 0, 0, 0), (two, "loaded", 2, 2, 2)]
    assert rows_of(spark.read.parquet(f"{out}/orders"), "batch") == [(two,), (two,)]
