"""Line alignment and spelling variants against searches of all possibilities."""

from __future__ import annotations

import random
from datetime import datetime
from decimal import Decimal
from itertools import combinations

from orderloom.operators.alignment import align
from orderloom.operators.spellings import close_texts
from orderloom.plans import queries as q
from tests.conftest import rows_of


def test_no_alignment_is_better() -> None:
    draw = random.Random(1)
    for _ in range(400):
        short = [draw.choices("ab", k=2) for _ in range(draw.randrange(4))]
        long = [draw.choices("ab", k=2) for _ in range(len(short) + draw.randrange(1, 4))]
        unlike = lambda a, b: sum(x != y for x, y in zip(a, b))
        ways = []
        for alone in combinations(range(len(long)), len(long) - len(short)):
            kept = [i for i in range(len(long)) if i not in alone]
            ways.append((sum(unlike(long[i], s) for i, s in zip(kept, short)), [-i for i in alone]))
        best = min(ways)
        for turned in (False, True):
            got = list(align(short, long, unlike) if turned else align(long, short, unlike))
            places = [(j, i, d) if turned else (i, j, d) for i, j, d in got]
            assert (sum(d or 0 for *_, d in places), [-i for i, j, _ in places if j is None]) == best
            assert [i for i, _, _ in places] == list(range(len(long)))
            assert [j for _, j, _ in places if j is not None] == list(range(len(short)))


def test_missing_and_surplus_lines(spark, tables) -> None:
    def line(row, order, quantity, amount, file="a.xlsx", hour=9):  # made-up orders
        return dict(src_file=file, src_row=row, uploaded_at=datetime(2026, 1, 5, hour), order_no=order, quantity=quantity,
                    order_amount=amount, settlement_amount=amount, shipping_fee=None)

    def row(at, order, quantity, amount, time="09:00:02"):
        return dict(sheet_row=at, order_ref=f"{order}_11st ", logged_at=f"2026-01-05 {time}", order_qty=quantity, sale_amount=amount,
                    settlement_amount=amount, shipping_fee="", platform_tag="11st")

    tables.empty("naver_export", "coupang_export", "always_export", "auction_export", "product_options", "customer_sheet")
    tables("eleven_export", [
        line(1, "A", "1", "100"), line(2, "A", "2", "200"), line(3, "A", "3", "300"), line(4, "B", "1", "50"), line(5, "C", "1", "7"),
        line(1, "A", "9", "900", "late.xlsx", 12)])
    tables("order_sheet", [
        row(2, "A", "1.0", "100.00001"), row(3, "A", "3", "301"), row(4, "B", "1", "50"), row(5, "B", "1", "50"), row(6, "C", "1", "8"),
        row(7, "D", "1", "8"), row(8, "B", "1", "50", "08:00:00"), row(9, "B", "1", "50", "08:00:00")])
    root = tables("order_sheet_2026", [row(2, "A", "9", "900", "12:00:01"), row(3, "A", "9", "9", "12:00:01")])
    got = q.stored_line_alignment(spark, root)
    assert rows_of(got, "source", "order_key", "sheet_row", "src_file", "src_row", "status", "differences") == sorted([
        ("order_sheet", "A_11st", 2, "a.xlsx", 1, "paired", 0), ("order_sheet", "A_11st", None, "a.xlsx", 2, "not_stored", None),
        ("order_sheet", "A_11st", 3, "a.xlsx", 3, "paired", 2), ("order_sheet", "B_11st", 4, "a.xlsx", 4, "paired", 0),
        ("order_sheet", "B_11st", 5, "a.xlsx", None, "not_exported", None),
        ("order_sheet_2026", "A_11st", 2, "late.xlsx", 1, "paired", 0),
        ("order_sheet_2026", "A_11st", 3, "late.xlsx", None, "not_exported", None)], key=repr)
    assert {r.recorded_at for r in got.collect()} == {datetime(2026, 1, 5, 9, 0, 2), datetime(2026, 1, 5, 12, 0, 1)}
    again = rows_of(q.settlement_vs_stored(spark, root), "order_key", "sheet_row", "status", "difference")
    assert ("C_11st", 6, "differs", Decimal(1)) in again and ("D_11st", 7, "no_export", None) in again


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_close_texts_equal_all_pairs(spark) -> None:
    draw = random.Random(2)
    texts = ["", "가", "가나", "aaaaaaaaaa"]
    for _ in range(60):
        text = "".join(draw.choices("가나다ab", k=draw.randrange(0, 25)))
        texts.append(text)
        for _ in range(draw.randrange(4)):  # the same with a few slips
            at = draw.randrange(len(text) + 1)
            text = text[:at] + draw.choice(["", "x", "가"]) + text[at + draw.randrange(2):]
            texts.append(text)
    rows = [(f"{i:03}", t, "xy"[i % 2]) for i, t in enumerate(texts)]
    got = {tuple(r) for r in close_texts(spark.createDataFrame(rows, "id string, t string, k string"), ["k"], "id", "t").collect()}
    expected = {(a, b) for (a, s, k), (b, t, m) in combinations(rows, 2) if k == m and edits(s, t) <= 3}
    assert got == expected and len(expected) > 100


def test_places(spark, tables) -> None:
    def line(row, address, postcode):  # made-up addresses
        return dict(src_file="a.xlsx", src_row=row, uploaded_at=datetime(2026, 1, 5), order_no=str(row), address=address, postcode=postcode)

    tables.empty("naver_export", "coupang_export", "always_export", "auction_export", "resent_workbooks")
    written = ["Oak Street 12, door 3", "Oak Street 12, door 3", "oak-street 12 door 3", "Oak Stret 12, dor 3", "Ok Stret 12, dr 3",
               "Oak Street 12, door 4", " ", "Oak Street 12, door 3!"]
    root = tables("eleven_export", [line(i, a, "999" if a.endswith("!") else "123") for i, a in enumerate(written)])
    place = written[0]
    assert rows_of(q.address_variants(spark, root)) == sorted([
        (place, place, 2, 4), (written[2], place, 1, 4), (written[3], place, 1, 4), (written[4], place, 1, 4),
        (written[5], written[5], 1, 1), (written[7], written[7], 1, 1)], key=repr)
