"""The packing-list chain on small built sheets, checked by hand-worked totals."""

from __future__ import annotations

from orderloom.operators.manifest import MANIFEST_COLUMNS
from orderloom.plans import queries as q
from tests.conftest import rows_of

NEW_D = "2025-12-31 10:00:05"
NEW_O = "2025-12-31 10:00:02"
OLD = "2025-12-30 09:00:00"
ADDRESS = "서울시 가상구 시험로 1"  # made-up address for the test


def _delivery(row, order_no, logged_at, address=ADDRESS):
    return {"sheet_row": row, "delivery_ref": f"배송_{order_no}_11st", "order_ref": f"{order_no}_11st",
            "ship_address": address, "ship_postcode": "01234", "ship_message": "nan", "dispatch_on": "2025-12-31",
            "delivery_round_no": "1", "pickup_flag": "", "pickup_on": "", "receiver_mobile": "010-1",
            "receiver_tel": "nan", "receiver_name": "수령인", "freight_flag": "", "freight_fee": "",
            "logged_at": logged_at}


def _order(row, order_no, option, qty, logged_at, cust="010-1_11st"):
    return {"sheet_row": row, "order_ref": f"{order_no}_11st", "option_ref": option, "cust_key": cust,
            "order_no": order_no, "ordered_at": "", "paid_at": "", "sale_amount": "0", "discount_amount": "0",
            "platform_fee": "0", "settlement_amount": "0", "shipping_fee": "0", "order_qty": qty, "gift": "",
            "total_weight": "", "order_status": "", "platform_tag": "11st", "logged_at": logged_at}


def _build(tables):
    tables("delivery_sheet", [
        _delivery(2, "OLD", OLD),
        _delivery(10, "A", NEW_D), _delivery(11, "A", NEW_D), _delivery(12, "B", NEW_D),
        _delivery(13, "C", NEW_D),
    ])
    tables("order_sheet", [
        _order(2, "OLD", "OPT-1", "5", OLD),
        _order(20, "A", "OPT-1", "2", NEW_O), _order(21, "A", "OPT-2", "1", NEW_O),
        _order(22, "B", "OPT-1", "2.0", NEW_O),
    ])
    tables("customer_sheet", [{"sheet_row": 2, "cust_key": "010-1_11st", "cust_id": "c", "cust_name": "고객",
                               "cust_mobile": "010-1", "cust_tel": "", "platform_tag": "11st", "logged_at": OLD}])
    tables("option_skus", [{"sheet_row": 2, "option_ref": "OPT-1", "sku_ref": "SKU-1", "sku_units": "2"},
                           {"sheet_row": 3, "option_ref": "OPT-2 ", "sku_ref": "SKU-2", "sku_units": "3"}])
    tables("skus", [{"sheet_row": 2, "sku_ref": "SKU-1", "sku_label": "사과", "barcode": "", "bin_location": ""},
                    {"sheet_row": 3, "sku_ref": "SKU-2", "sku_label": "배", "barcode": "", "bin_location": ""}])
    tables.empty("product_options")
    return tables.root


def _units(manifest_rows):
    out = {}
    for r in manifest_rows:
        for name, qty in zip(r["sku_names"].split("\n"), r["sku_quantities"].split("\n")):
            out[name] = out.get(name, 0) + int(qty)
    return out


def test_newest_batch_manifest(spark, tables):
    root = _build(tables)
    rows = q.shipping_manifest(spark, root).collect()
    assert _units(rows) == {"사과": 8, "배": 3}
    by_name = {r["sku_names"]: r for r in rows}
    assert by_name["사과"]["delivery_key"] == "배송_A_11st\n배송_B_11st"
    assert by_name["사과"]["order_key"] == "A_11st\nB_11st"
    assert by_name["배"]["order_key"] == "A_11st"
    assert by_name["배"]["message"] == "" and by_name["배"]["recipient_tel"] == ""
    assert sorted(r["position"] for r in rows) == [1, 2]
    assert by_name["배"]["position"] == 1  # '배송_A_11st' sorts before '배송_A_11st\n배송_B_11st'


def test_rejects_account_for_every_line(spark, tables):
    root = _build(tables)
    rejects = [(r["sheet_row"], r["reason"]) for r in q.manifest_rejects(spark, root).collect()]
    assert rejects == [(13, "no_order")]
    base = {(r["delivery_key"], r["option_key"]): r["quantity"] for r in q.delivery_order_base(spark, root).collect()}
    assert base == {("배송_A_11st", "OPT-1"): 2, ("배송_A_11st", "OPT-2"): 1, ("배송_B_11st", "OPT-1"): 2}


def test_legacy_fanout_multiplies_multi_line_orders(spark, tables):
    root = _build(tables)
    # Order A has two delivery lines and two order lines; joined on the key alone each meets both.
    assert _units(q.shipping_manifest_legacy_fanout(spark, root).collect()) == {"사과": 12, "배": 6}


def test_all_batches_include_older_upload(spark, tables):
    root = _build(tables)
    rows = q.manifest_all_batches(spark, root).collect()
    per_batch = {}
    for r in rows:
        per_batch.setdefault(str(r["batch_recorded_at"]), []).append(r)
    assert {k: _units(v) for k, v in per_batch.items()} == {
        "2025-12-30 09:00:00": {"사과": 10}, "2025-12-31 10:00:05": {"사과": 8, "배": 3}}


def test_steps_of_the_newest_batch(spark, tables):
    root = _build(tables)
    assert rows_of(q.explode_skus(spark, root), "order_key", "option_key", "sku_name", "sku_quantity") == [
        ("A_11st", "OPT-1", "사과", 4), ("A_11st", "OPT-2", "배", 3), ("B_11st", "OPT-1", "사과", 4)]
    assert rows_of(q.consolidate_by_address(spark, root), "order_keys", "sku_name", "sku_quantity") == [
        ("A_11st", "배", 3), ("A_11st\nB_11st", "사과", 8)]
    assert rows_of(q.order_manifest(spark, root), "order_key", "quantity", "sku_names", "sku_quantities") == [
        ("A_11st", 1, "배", "3"), ("A_11st", 2, "사과", "4"), ("B_11st", 2, "사과", "4")]


def test_arrays_over_all_batches_keep_deliveries_without_an_order(spark, tables):
    rows = rows_of(q.order_manifest_arrays(spark, _build(tables)), "order_key", "quantity", "sku_names", "sku_quantities")
    assert rows == [("A_11st", 1, ["배"], ["3"]), ("A_11st", 2, ["사과"], ["2"]), ("B_11st", 2, ["사과"], ["2"]),
                    ("C_11st", None, [None], [None]), ("OLD_11st", 5, ["사과"], ["2"])]


def test_audits_of_paired_batches(spark, tables):
    root = _build(tables)
    assert rows_of(q.orders_missing_delivery(spark, root), "side", "sheet_row", "order_key") == [("delivery", 13, "C_11st")]
    assert rows_of(q.line_alignment_check(spark, root), "order_key", "order_lines", "delivery_lines", "aligned") == [
        ("A_11st", 2, 2, True), ("B_11st", 1, 1, True), ("C_11st", 0, 1, False), ("OLD_11st", 1, 1, True)]


def test_lists_of_two_days_stand_in_one_table(spark, tables, tmp_path):
    out = str(tmp_path / "out")
    root = _build(tables)
    first = q.shipping_manifest(spark, root, out)
    listed = rows_of(first, *MANIFEST_COLUMNS)
    assert listed and rows_of(q.publish_manifest(spark, root, out)) == listed  # again: replaced, not repeated
    for sheet in ("order_sheet", "delivery_sheet"):  # the same goods once more, stored a month later
        rows = [r.asDict() | {"logged_at": r.logged_at.replace("2025-12", "2026-01")} for r in spark.read.parquet(f"{root}/{sheet}.parquet").collect()]
        tables(sheet, rows)
    assert rows_of(q.publish_manifest(spark, root, out)) == sorted(listed * 2, key=repr)
    table = spark.read.parquet(f"{out}/manifest")
    assert table.select("batch").distinct().count() == 2
    assert rows_of(spark.read.parquet(f"{out}/rejects"), "reason", "order_key") == rows_of(q.manifest_rejects(spark, root), "reason", "order_key")
    text = spark.read.options(header=True, multiLine=True).csv(f"{out}/manifest_text")
    assert text.count() == 2 * len(listed)
