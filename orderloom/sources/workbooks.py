"""Reading uploaded ``.xlsx`` order exports with Spark.

Spark has no spreadsheet source, so each workbook is opened inside a task
with the standard library (an ``.xlsx`` file is a zip of XML parts). Files
cannot be split; the listing is range-partitioned by path so every file
gets its own task, and Arrow carries the cell rows back to the JVM. Header
promotion and the conversion to export-table rows are plain DataFrame
operations on the scanned cells.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.platforms import PLATFORMS, PlatformSpec
from orderloom.session import ship_package

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# The sheet holding order lines in workbooks that carry more than one sheet.
ORDER_SHEET_NAME = "발주발송관리"

SCAN_SCHEMA = "src_file string, src_row bigint, cells array<string>, error string"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    """Text of a string item: its own text or its formatted runs, never the phonetic reading."""
    texts = [*node.findall(f"{_MAIN}t"), *node.findall(f"{_MAIN}r/{_MAIN}t")]
    return "".join(t.text for t in texts if t.text)


def _number_text(v: str) -> str:
    """Shortest decimal text of a numeric cell, written out in full; integers without '.0'."""
    if re.fullmatch(r"[+-]?[0-9]+", v):
        return str(int(v))
    shortest = Decimal(repr(float(v)))
    return str(int(shortest)) if shortest == shortest.to_integral_value() else format(shortest, "f")


def read_workbook(content: bytes, preferred_sheet: str = ORDER_SHEET_NAME) -> list[tuple[int, list[str | None]]]:
    """(0-based row index, cells from column A to the last non-empty cell) per non-empty row."""
    z = zipfile.ZipFile(io.BytesIO(content))
    names = set(z.namelist())
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheets = [(s.get("name"), s.get(f"{_REL}id")) for s in wb.iter(f"{_MAIN}sheet")]
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    rid = next((r for n, r in sheets if n == preferred_sheet), sheets[0][1])
    target = targets[rid]
    path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    shared: list[str] = []
    if "xl/sharedStrings.xml" in names:
        sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text_of(si) for si in sst.iter(f"{_MAIN}si")]
    ws = ElementTree.fromstring(z.read(path))
    out = []
    next_row = 0
    for row in ws.iter(f"{_MAIN}row"):
        r = int(row.get("r")) - 1 if row.get("r") else next_row
        next_row = r + 1
        cells: dict[int, str] = {}
        next_col = 0
        for c in row.iter(f"{_MAIN}c"):
            ref = c.get("r")
            col = _column_index(ref) if ref else next_col
            next_col = col + 1
            kind = c.get("t")
            v = c.find(f"{_MAIN}v")
            if kind == "inlineStr":
                is_node = c.find(f"{_MAIN}is")
                value = _text_of(is_node) if is_node is not None else None
            elif v is None or v.text is None:
                value = None
            elif kind == "s":
                value = shared[int(v.text)]
            elif kind in ("str", "e", "b", "d"):
                value = v.text
            else:
                value = _number_text(v.text)
            if value is not None and value != "":
                cells[col] = value
        if cells:
            out.append((r, [cells.get(i) for i in range(max(cells) + 1)]))
    return out


def _scan_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                for r, cells in read_workbook(bytes(content)):
                    rows.append((path, r, cells, None))
            except Exception as exc:  # an unreadable upload is reported, not fatal
                rows.append((path, None, None, f"{type(exc).__name__}: {exc}"))
        yield pd.DataFrame(rows, columns=["src_file", "src_row", "cells", "error"])


def scan_with_errors(listing: DataFrame, files: int | None = None) -> DataFrame:
    """Cell rows of every workbook in ``listing`` (path, content), plus one error row per unreadable file."""
    ship_package(listing.sparkSession)
    n = files if files is not None else listing.count()
    spread = listing.select("path", "content").repartitionByRange(max(n, 1), "path")
    return spread.mapInPandas(_scan_batches, SCAN_SCHEMA)


def scan_workbooks(listing: DataFrame, files: int | None = None) -> DataFrame:
    return scan_with_errors(listing, files).where(F.col("error").isNull()).select("src_file", "src_row", "cells")


def unreadable_workbooks(listing: DataFrame, files: int | None = None) -> DataFrame:
    return scan_with_errors(listing, files).where(F.col("error").isNotNull()).select("src_file", "error")


def _file_name(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def _by_platform(values: dict[str, Column], name: Column, unknown: Column) -> Column:
    """The value of the marketplace that a file name belongs to, else ``unknown``."""
    expr = F
    for spec in PLATFORMS:
        expr = expr.when(name.startswith(spec.file_prefix), values[spec.name])
    return expr.otherwise(unknown)


def platform_tag(path: Column) -> Column:
    """Tag of the marketplace that a workbook comes from, NULL for an unknown file name."""
    return _by_platform({s.name: F.lit(s.tag) for s in PLATFORMS}, _file_name(path), F.lit(None).cast("string"))


def missing_headers(path: Column, header: Column) -> Column:
    """Headers that the file's marketplace needs and ``header`` lacks; none for an unknown file name."""
    required = {s.name: F.array(*[F.lit(h) for h in s.header_names]) for s in PLATFORMS}
    return F.filter(_by_platform(required, _file_name(path), F.array().cast("array<string>")),
                    lambda h: ~F.coalesce(F.array_contains(header, h), F.lit(False)))


def header_row(path: Column) -> Column:
    """0-based sheet row of the headers; unknown files have them on top."""
    return _by_platform({s.name: F.lit(s.header_row) for s in PLATFORMS}, _file_name(path), F.lit(0))


def promote_header(scanned: DataFrame) -> DataFrame:
    """Data rows as maps from header name to cell text, with the platform's missing headers.

    The header is the file's row 1 for 11st and Naver files (a title row
    sits above it), else row 0. ``src_row`` becomes the 1-based position
    below the header. Files of an unknown marketplace keep their rows.
    """
    named = scanned
    named = named.withColumn("_header_row", header_row(F.col("src_file")))
    headers = named.where(F.col("src_row") == F.col("_header_row")).select(
        "src_file", F.col("cells").alias("_header"))
    data = named.where(F.col("src_row") > F.col("_header_row")).join(headers, "src_file", "left")
    idx = F.sequence(F.lit(1), F.greatest(F.size(F.coalesce(F.col("_header"), F.array())), F.lit(1)))
    entries = F.transform(idx, lambda i: F.struct(
        F.get(F.col("_header"), i - 1).alias("k"), F.get(F.col("cells"), i - 1).alias("v"), i.alias("i")))
    usable = F.filter(entries, lambda e: e["k"].isNotNull() & (e["k"] != F.lit(""))
                      & (F.array_position(F.col("_header"), e["k"]) == e["i"]))
    cells_map = F.map_from_entries(F.transform(usable, lambda e: F.struct(e["k"], e["v"])))
    missing = missing_headers(F.col("src_file"), F.col("_header"))
    return data.select(
        "src_file",
        (F.col("src_row") - F.col("_header_row")).cast("bigint").alias("src_row"),
        cells_map.alias("cells"),
        missing.alias("missing"),
    )


def workbook_exports(promoted: DataFrame, listing: DataFrame, spec: PlatformSpec, full_path: bool = False) -> DataFrame:
    """Rows of one marketplace's complete workbooks in that export table's shape.

    Files lacking a required header are left out (see ``promote_header``'s
    ``missing``). ``uploaded_at`` is the file's arrival time; ``src_file`` is its
    name, or with ``full_path`` its path.
    """
    times = listing.select(F.col("path").alias("src_file"), F.col("modified_at").alias("uploaded_at"))
    mine = promoted.where(_file_name(F.col("src_file")).startswith(spec.file_prefix) & (F.size("missing") == 0))
    rows = mine.join(times, "src_file")
    return rows.select(
        F.col("src_file") if full_path else _file_name(F.col("src_file")).alias("src_file"), "src_row", "uploaded_at",
        *[F.col("cells").getItem(h).alias(c) for c, h in spec.headers])
