"""Decode uploaded ``.xlsx`` sales workbooks on the executors.

Spark has no spreadsheet source, so each file's first sheet is unpacked by
a small Python helper inside an Arrow-batched ``mapInPandas``: the task that
holds a file's bytes opens the zip, streams the sheet XML and emits one row
per non-empty sheet row with the raw cells it needs.  Everything after
that - turning day serials and text into timestamps, validation,
de-duplication - is Spark expressions.

Only what the sales log needs is read: shared and inline strings, plain
values, the 1900 or 1904 date system, and which columns of row 1 hold the
exact header texts ``timestamp`` and ``menu``.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Functions of this module run inside Python tasks; pickling them by value
# lets executors run them without the package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

TIME_HEADER = "timestamp"
ITEM_HEADER = "menu"
#: Sheet rows that leave a task together, about.
PIECE_ROWS = 10_000

CELLS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("header_ok", T.BooleanType()),
        T.StructField("date1904", T.BooleanType()),
        T.StructField("row_number", T.IntegerType()),
        T.StructField("ts_kind", T.StringType()),
        T.StructField("ts_raw", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def _column_of(ref: str) -> int:
    """A cell reference's column, counted from 0."""
    column = 0
    for letter in re.match(r"[A-Z]+", ref).group(0):
        column = column * 26 + ord(letter) - ord("A") + 1
    return column - 1


def _text(node) -> str:
    """A string's own text: plain or in formatted runs, without phonetic hints."""
    runs = [node, *node.findall(f"{_NS}r")]
    return "".join(t.text or "" for run in runs for t in run.findall(f"{_NS}t"))


def _first_sheet(z: zipfile.ZipFile) -> tuple[str, bool]:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    pr = book.find(f"{_NS}workbookPr")
    date1904 = pr is not None and pr.get("date1904", "0").lower() in ("1", "true")
    sheet = book.find(f"{_NS}sheets/{_NS}sheet")
    target = "worksheets/sheet1.xml"
    if sheet is not None and "xl/_rels/workbook.xml.rels" in z.namelist():
        rid = sheet.get(f"{_REL_NS}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.iter(f"{_PKG_REL_NS}Relationship"):
            if rel.get("Id") == rid:
                target = rel.get("Target")
    target = target.lstrip("/")
    return (target if target.startswith("xl/") else f"xl/{target}"), date1904


def _cell_value(cell, shared: list[str]) -> tuple[str | None, str | None]:
    """``(kind, text)``: kind ``"s"`` for text, ``"n"`` for a number, ``"b"`` for true or false, or empty."""
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        node = cell.find(f"{_NS}is")
        return ("s", _text(node)) if node is not None else (None, None)
    v = cell.find(f"{_NS}v")
    if v is None or v.text is None:
        return None, None
    if kind == "s":
        return "s", shared[int(v.text)]
    if kind in ("str", "e"):
        return "s", v.text
    # The rest are numbers, dates as serials among them.
    return ("b" if kind == "b" else "n"), v.text


def decode_workbook(path: str, content: bytes) -> list[tuple]:
    """Rows of ``CELLS_SCHEMA`` for one file (header failures give one row)."""
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        sheet_path, date1904 = _first_sheet(z)
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.iter(f"{_NS}si")]
        time_col = item_col = None
        out = []
        header_seen = False
        number = 0
        with z.open(sheet_path) as fh:
            for _, row in ET.iterparse(fh):
                if row.tag != f"{_NS}row":
                    continue
                # References are optional; without one, a row or cell follows the last.
                number = int(row.get("r") or number + 1)
                cells, column = {}, -1
                for c in row.iter(f"{_NS}c"):
                    column = _column_of(c.get("r")) if c.get("r") else column + 1
                    kind, text = _cell_value(c, shared)
                    if kind is not None and text != "":
                        cells[column] = (kind, text)
                row.clear()
                if number == 1:
                    header_seen = True
                    for col, (kind, text) in cells.items():
                        if kind == "s" and text == TIME_HEADER and time_col is None:
                            time_col = col
                        if kind == "s" and text == ITEM_HEADER and item_col is None:
                            item_col = col
                    if time_col is None or item_col is None:
                        return [(path, False, date1904, None, None, None, None, "header")]
                    continue
                if not header_seen or not cells:
                    continue
                ts_kind, ts_raw = cells.get(time_col, (None, None))
                item_kind, item = cells.get(item_col, (None, None))
                if item_kind == "b":  # true or false is no name
                    item = None
                out.append((path, True, date1904, number, ts_kind, ts_raw, item, None))
        if not header_seen:
            return [(path, False, date1904, None, None, None, None, "header")]
        return out
    except Exception as exc:  # a damaged file can fail anywhere; its reason goes to the quarantine
        return [(path, False, False, None, None, None, None, f"unreadable: {type(exc).__name__}")]


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sheet rows in pieces of whole files, so that a task never holds the rows of all its files."""
    cols = [f.name for f in CELLS_SCHEMA.fields]
    rows = []
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            rows.extend(decode_workbook(path, bytes(content)))
            if len(rows) >= PIECE_ROWS:
                yield pd.DataFrame(rows, columns=cols)
                rows = []
    if rows:
        yield pd.DataFrame(rows, columns=cols)


def workbook_cells(files: DataFrame) -> DataFrame:
    """Decode files (``path, content``) into raw sheet rows of ``CELLS_SCHEMA``."""
    return files.select("path", "content").mapInPandas(_decode_batches, CELLS_SCHEMA)


_TEXT_TIME = r"^[0-9]{4}([-/])[0-9]{2}\1[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_TEXT_TIME_PARTS = r"^([0-9]{4})[-/]([0-9]{2})[-/]([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def cell_timestamp(kind: Column, raw: Column, date1904: Column) -> Column:
    """The sale time of a timestamp cell, or null when it names no real time.

    A number is a day serial in the file's date system, rounded to the
    nearest second; text must read ``yyyy-MM-dd HH:mm:ss`` or
    ``yyyy/MM/dd HH:mm:ss`` and name a real date and time.
    """
    serial = raw.try_cast("double")
    base = F.when(date1904, F.lit("1904-01-01 00:00:00")).otherwise(F.lit("1899-12-30 00:00:00"))
    seconds = F.round(serial * F.lit(86400.0)).cast("long")
    numeric = F.when(
        serial.isNotNull() & (serial >= 0) & (serial < 2958466),
        F.timestamp_add("SECOND", seconds, F.to_timestamp_ntz(base)),
    )
    parts = [F.regexp_extract(raw, _TEXT_TIME_PARTS, i).try_cast("int") for i in range(1, 7)]
    # Built field by field with no time zone; an impossible date such as
    # 2024-02-30 gives null rather than rolling over.
    textual = F.when(raw.rlike(_TEXT_TIME), F.try_make_timestamp_ntz(*parts))
    return F.when(kind == "n", numeric).when(kind == "s", textual)


def sales_rows(cells: DataFrame, *keep: str) -> DataFrame:
    """Typed sheet rows: ``path, row_number, ts_text, ts, item`` and the columns ``keep``."""
    rows = cells.where(F.col("header_ok"))
    return rows.select(
        "path",
        "row_number",
        F.when(F.col("ts_kind") == "s", F.col("ts_raw")).alias("ts_text"),
        cell_timestamp(F.col("ts_kind"), F.col("ts_raw"), F.col("date1904")).alias("ts"),
        "item",
        *keep,
    )
