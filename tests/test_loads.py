"""Loading export files and stored sheets into tables, with rows worked out by hand.

All names, numbers and addresses are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderloom.operators.catalogue import Tables
from orderloom.plans import audits, ingest
from orderloom.plans import queries as q
from orderloom.platforms import BY_NAME, PLATFORMS
from tests.conftest import rows_of

SPEC = BY_NAME["eleven"]


def _line(file, row, hour, order_no, mobile, quantity="1"):
    return {"src_file": file, "src_row": row, "uploaded_at": datetime(2026, 1, 5, hour), SPEC.order_no: order_no,
            SPEC.product_id: "P1", SPEC.option_name: "red", SPEC.mobile: mobile, SPEC.customer_name: f"buyer {mobile}",
            SPEC.quantity: quantity, SPEC.delivery["address"]: f"street {mobile}"}


@pytest.fixture()
def shop(spark, tables):
    """Two uploads: the second brings one known buyer, one new one and a totals line."""
    tables.empty("customer_sheet", *[s.table for s in PLATFORMS if s is not SPEC])
    tables(SPEC.table, [
        _line("one.xlsx", 1, 9, "A", "010-1", "2"), _line("one.xlsx", 1, 9, "A", "010-1", "2"),
        _line("two.xlsx", 1, 19, "B", "010-1"), _line("two.xlsx", 2, 19, "C", "010-2", "3"),
        _line("two.xlsx", 3, 19, "", ""),
    ])
    tables("product_options", [{"sheet_row": 2, "option_code": "P1_red", "option_ref": "RED"}])
    tables("option_skus", [{"sheet_row": 2, "option_ref": "RED", "sku_ref": "S1", "sku_units": "5"}])
    tables("skus", [{"sheet_row": 2, "sku_ref": "S1", "sku_label": "apple"}])
    return Tables(spark, tables.root)


COUNTS = ["src_file", "new_customers", "order_rows", "delivery_rows", "manifest_rows"]


def test_backfill_and_a_second_run(shop, tmp_path):
    out = str(tmp_path / "out")
    expected = [("one.xlsx", 1, 1, 1, 1), ("two.xlsx", 1, 2, 2, 2)]
    assert rows_of(ingest.backfill_exports(shop, out), *COUNTS) == expected
    assert rows_of(ingest.backfill_exports(shop, out), *COUNTS) == expected
    read = shop.spark.read.parquet
    assert rows_of(read(f"{out}/customers"), "customer_key", "batch") == [
        ("010-1_11st", "one.xlsx"), ("010-2_11st", "two.xlsx")]
    assert rows_of(read(f"{out}/deliveries"), "order_key", "dispatch_date") == [
        ("A_11st", date(2026, 1, 5)), ("B_11st", date(2026, 1, 6)), ("C_11st", date(2026, 1, 6))]


def test_an_older_file_that_arrives_late_takes_its_customer(shop, tables, tmp_path):
    out = str(tmp_path / "out")
    late = [_line("one.xlsx", 1, 9, "A", "010-1")]
    tables(SPEC.table, [_line("two.xlsx", 1, 19, "B", "010-1")])
    assert rows_of(ingest.backfill_exports(shop, out), *COUNTS) == [("two.xlsx", 1, 1, 1, 1)]
    tables(SPEC.table, [*late, _line("two.xlsx", 1, 19, "B", "010-1")])
    assert rows_of(ingest.backfill_exports(shop, out), *COUNTS) == [("one.xlsx", 1, 1, 1, 1), ("two.xlsx", 0, 1, 1, 1)]
    read = shop.spark.read.parquet
    assert rows_of(read(f"{out}/customers"), "customer_key", "batch") == [("010-1_11st", "one.xlsx")]


def test_a_batch_that_becomes_empty_leaves_no_rows(shop, tables, tmp_path):
    out, name = str(tmp_path / "out"), "a 100% = [주문] (1).xlsx"
    tables(SPEC.table, [_line(name, 1, 9, "A", "010-1"), _line("two.xlsx", 1, 19, "B", "010-2")])
    ingest.backfill_exports(shop, out)
    tables(SPEC.table, [_line(name, 1, 9, "", "010-1"), _line("two.xlsx", 1, 19, "B", "010-2")])
    kept = [("two.xlsx", 1, 1, 1, 1)]
    raw = {SPEC.name: shop.raw(SPEC.table).where(~F.col("src_file").startswith("two"))}
    loads = [lambda: ingest.load_exports(shop, raw, out, [name]), lambda: ingest.backfill_exports(shop, out)]
    for load, others in zip(loads, ([], kept)):  # one micro-batch of a stream, then everything again
        assert rows_of(load(), *COUNTS) == sorted([(name, 0, 0, 0, 0), *others], key=repr)
        for table in ("customers", "orders", "deliveries", "manifest"):
            assert rows_of(shop.spark.read.parquet(f"{out}/{table}"), "batch") == [("two.xlsx",)]


def test_one_upload_knows_the_customers_of_earlier_ones(shop, tmp_path):
    out = str(tmp_path / "out")
    ingest.load_earlier_customers(shop, "two.xlsx", SPEC.tag, out)
    expected = [("customers", 1), ("deliveries", 2), ("manifest", 2), ("orders", 2)]
    for _ in range(2):  # the same file again leaves the tables as they were
        assert rows_of(ingest.ingest_export_batch(shop, "two.xlsx", SPEC.tag, out)) == expected
    assert ingest.customer_table(shop, out).count() == 2


def test_packing_list_of_each_file(shop):
    rows = rows_of(q.export_batch_manifest(shop.spark, shop.root), "src_file", "order_key", "customer_name",
                   "sku_names", "sku_quantities", "position")
    assert rows == [("one.xlsx", "A_11st", "buyer 010-1", "apple", "10", 1),
                    ("two.xlsx", "B_11st", "buyer 010-1", "apple", "5", 1),
                    ("two.xlsx", "C_11st", "buyer 010-2", "apple", "15", 2)]


def test_export_lines_are_not_joined_with_themselves(shop):
    plan = ingest.export_batch_manifest(shop)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join" in line and "src_row" in line]


def test_sheet_history_is_typed_and_bad_rows_are_kept_apart(spark, tables, tmp_path):
    time = "2026-01-05 09:00:00"
    order = {"order_ref": "A_11st", "order_qty": "2", "logged_at": time, "sale_amount": "1,500"}
    tables("order_sheet", [
        {**order, "sheet_row": 2}, {**order, "sheet_row": 3, "order_qty": "two"},
        {**order, "sheet_row": 4, "order_ref": "nan_11st"}, {**order, "sheet_row": 5, "logged_at": "yesterday"}])
    tables("delivery_sheet", [{"sheet_row": 2, "order_ref": "A_11st", "dispatch_on": "2026-01-06", "logged_at": time}])
    tables.empty("customer_sheet")
    out = str(tmp_path / "out")
    report = audits.import_sheet_history(Tables(spark, tables.root), out)
    assert rows_of(report, "sheet", "sheet_row", "line_no", "quantity", "status") == [
        ("delivery_sheet", 2, 1, None, "ok"), ("order_sheet", 2, 1, 2, "ok"), ("order_sheet", 3, 2, None, "bad_quantity"),
        ("order_sheet", 4, 1, 2, "bad_key"), ("order_sheet", 5, 1, 2, "bad_time")]
    assert rows_of(spark.read.parquet(f"{out}/orders"), "sheet_row", "sale_amount") == [(2, Decimal("1500.0000"))]
    assert rows_of(spark.read.parquet(f"{out}/deliveries"), "dispatch_on") == [(date(2026, 1, 6),)]
    assert rows_of(spark.read.parquet(f"{out}/quarantine/orders"), "sheet_row") == [(3,), (4,), (5,)]


def test_record_time_header_may_hold_a_blank(spark):
    rows = spark.createDataFrame([(2, "A", "2026-01-05 09:00:00")], "sheet_row long, order_ref string, `기록 날짜` string")
    assert rows_of(audits.typed_sheet(rows), "recorded_at", "status") == [(datetime(2026, 1, 5, 9), "ok")]
