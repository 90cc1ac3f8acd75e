"""Workbook scanning and header promotion on small workbooks built in the test."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from xml.sax.saxutils import escape

from orderloom.platforms import ELEVEN, NAVER
from orderloom.sources.workbooks import promote_header, read_workbook, scan_workbooks, workbook_exports

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _sheet_xml(rows) -> str:
    out = []
    for r, cells in enumerate(rows, start=1):
        cs = []
        for i, v in enumerate(cells):
            if v is None:
                continue  # empty cells are absent, as in real exports
            ref = f"{_col(i)}{r}"
            if isinstance(v, (int, float)):
                cs.append(f'<c r="{ref}"><v>{v}</v></c>')
            else:
                cs.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
        if cs:
            out.append(f'<row r="{r}">{"".join(cs)}</row>')
    return f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(out)}</sheetData></worksheet>'


def xlsx(sheets: list[tuple[str, list[list]]]) -> bytes:
    """A minimal .xlsx: one worksheet part per (name, rows)."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        entries = "".join(f'<sheet name="{escape(n)}" sheetId="{i}" r:id="rId{i}"/>'
                          for i, (n, _) in enumerate(sheets, start=1))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{entries}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i}" Type="{REL}/worksheet" Target="worksheets/sheet{i}.xml"/>'
                       for i in range(1, len(sheets) + 1))
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{rels}</Relationships>')
        for i, (_, rows) in enumerate(sheets, start=1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", _sheet_xml(rows))
    return buf.getvalue()


def _eleven_line(order_no, postcode, amount):
    values = {"order_no": order_no, "postcode": postcode, "order_amount": amount, "buyer_name": "가상 구매자",
              "quantity": 2, "buyer_mobile": "010-0000-0000"}
    return [values.get(c) for c in ELEVEN.columns]


def test_read_workbook_cells():
    content = xlsx([("안내", [["읽어 주세요"]]), ("발주발송관리", [["제목"], ["a", None, "c"], [], ["01234", 12900.0, "홍길동"]])])
    assert read_workbook(content) == [(0, ["제목"]), (1, ["a", None, "c"]), (3, ["01234", "12900", "홍길동"])]


def test_scan_and_promote(spark):
    header = list(ELEVEN.header_names)
    good = xlsx([("Sheet1", [["11번가 주문 내역"], header, _eleven_line("O-1", "01234", 12900),
                             _eleven_line("O-2", "00501", "1,500"), [None, None, None, "합계"]])])
    renamed = [h + "_" if i == 0 else h for i, h in enumerate(header)]
    bad = xlsx([("Sheet1", [["title"], renamed, _eleven_line("O-3", "11111", 1)])])
    when = dt.datetime(2026, 2, 1, 18, 30)
    listing = spark.createDataFrame(
        [("inbox/11st/11st_a.xlsx", when, len(good), bytearray(good)),
         ("inbox/11st/11st_b.xlsx", when, len(bad), bytearray(bad))],
        "path string, modified_at timestamp_ntz, length long, content binary")
    scanned = scan_workbooks(listing)
    assert scanned.count() == 8
    promoted = promote_header(scanned)
    missing = {r["src_file"]: r["missing"] for r in promoted.collect()}
    assert missing["inbox/11st/11st_a.xlsx"] == []
    assert missing["inbox/11st/11st_b.xlsx"] == [header[0]]
    rows = sorted(workbook_exports(promoted, listing, ELEVEN).collect(), key=lambda r: r["src_row"])
    assert [(r["src_file"], r["src_row"], r["order_no"], r["postcode"], r["order_amount"], r["quantity"])
            for r in rows] == [("11st_a.xlsx", 1, "O-1", "01234", "12900", "2"),
                               ("11st_a.xlsx", 2, "O-2", "00501", "1,500", "2"),
                               ("11st_a.xlsx", 3, None, None, None, "합계")]
    assert all(r["uploaded_at"] == when for r in rows)
    assert NAVER.header_row == 1
