"""Forecast CSV parsing and workbook decoding, on made-up files and the samples."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
import zipfile

import pandas as pd
import pytest
from pyspark.sql import types as T
from spark_demand.plans import ingest_jobs as IJ
from spark_demand.sources import workbooks as WB
from spark_demand.sources.commit_log import CommitLog

HEADER = "menu_id,time_idx,predicted_quantity,p10,p90,menu,date"

_INT = re.compile(r"^-?[0-9]+$")
_FLOAT = re.compile(r"^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$")
_DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def brute_force(path: str, text: str) -> list[tuple]:
    """Brute-force parse with the csv module, one line at a time."""
    text = text.lstrip("\ufeff").replace("\r\n", "\n")
    out = []
    for n, line in enumerate(text.split("\n"), start=1):
        if n == 1 or line == "":
            continue
        fields = next(csv.reader([line], strict=True), []) if line.count('"') % 2 == 0 else []
        if len(fields) != 7:
            continue
        mid, tid, q, lo, hi, menu, date = fields
        try:
            ok_date = bool(_DATE.match(date)) and dt.date.fromisoformat(date)
        except ValueError:
            ok_date = False
        if not (_INT.match(mid) and _INT.match(tid) and _FLOAT.match(lo) and _FLOAT.match(hi) and ok_date):
            continue
        if q != "" and not _FLOAT.match(q):
            continue
        out.append(
            (path, n, int(mid), int(tid), float(q) if q != "" else None, float(lo), float(hi), menu, ok_date)
        )
    return out


def _workbook(rows: list[list], date1904: bool = False, header=("timestamp", "menu")) -> bytes:
    """A minimal made-up xlsx: row 1 header, then rows of (kind, value) cells."""
    shared: list[str] = []

    def cell(ref: str, kind: str, value) -> str:
        if kind == "s":
            shared.append(value)
            return f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>'
        if kind == "inline":
            return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'
        if kind == "n":
            return f'<c r="{ref}"><v>{value}</v></c>'
        if kind == "b":
            return f'<c r="{ref}" t="b"><v>{value}</v></c>'
        return f'<c r="{ref}"/>'

    xml_rows = ['<row r="1">' + cell("A1", "s", header[0]) + cell("B1", "s", header[1]) + "</row>"]
    for i, (ts, item) in enumerate(rows, start=2):
        xml_rows.append(f'<row r="{i}">' + cell(f"A{i}", *ts) + cell(f"B{i}", *item) + "</row>")
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    sheet = f"<worksheet {ns}><sheetData>{''.join(xml_rows)}</sheetData></worksheet>"
    pr = '<workbookPr date1904="1"/>' if date1904 else "<workbookPr/>"
    book = f'<workbook {ns} {rel_ns}>{pr}<sheets><sheet name="s" sheetId="1" r:id="rId1"/></sheets></workbook>'
    rels = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>'
    )
    sst = f"<sst {ns}>" + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/sharedStrings.xml", sst)
    return buf.getvalue()


def test_decoding_made_up_workbooks(spark):
    noon = 45352.5  # 2024-03-01 12:00:00 in the 1900 system
    good = _workbook(
        [
            [("n", noon), ("s", "tea")],
            [("s", "2024/03/01 13:30:05"), ("inline", "bun")],
            [("s", "2024-02-30 12:00:00"), ("s", "tea")],
            [("empty", None), ("s", "tea")],
            [("n", noon), ("empty", None)],
            [("empty", None), ("empty", None)],
        ]
    )
    old = _workbook([[("n", noon - 1462), ("s", "Tea ")]], date1904=True)
    bad = _workbook([[("n", noon), ("s", "tea")]], header=("Timestamp", "Menu "))
    files = spark.createDataFrame(
        [("good.xlsx", bytearray(good)), ("old.xlsx", bytearray(old)), ("bad.xlsx", bytearray(bad))],
        "path string, content binary",
    )
    rows = sorted(
        (r.path, r.row_number, r.ts_text, r.ts, r.item) for r in WB.sales_rows(WB.workbook_cells(files)).collect()
    )
    t = dt.datetime
    assert rows == [
        ("good.xlsx", 2, None, t(2024, 3, 1, 12, 0, 0), "tea"),
        ("good.xlsx", 3, "2024/03/01 13:30:05", t(2024, 3, 1, 13, 30, 5), "bun"),
        ("good.xlsx", 4, "2024-02-30 12:00:00", None, "tea"),
        ("good.xlsx", 5, None, None, "tea"),
        ("good.xlsx", 6, None, t(2024, 3, 1, 12, 0, 0), None),
        ("old.xlsx", 2, None, t(2024, 3, 1, 12, 0, 0), "Tea "),
    ]


def test_ingest_loads_each_distinct_file_once(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.01"
    files = IJ._workbook_files(spark, root)
    first = IJ.ingest_workbooks(spark, files, scratch_dir).count()
    again = IJ.ingest_workbooks(spark, files, scratch_dir).count()
    assert first == again > 0
    raw = IJ.read_sales_workbooks(spark, root)
    manifest = CommitLog(spark, f"{scratch_dir}/manifest", IJ.MANIFEST_SCHEMA).read()
    kept = {r.path for r in manifest.collect() if r.status == "loaded"}
    assert manifest.count() == manifest.select("file_sha", "path").distinct().count()
    expected = {
        (r.path, r.row_number)
        for r in raw.collect()
        if r.path in kept and r.ts is not None and r.item is not None
    }
    got = {(r.path, r.row_number) for r in IJ.ingest_workbooks(spark, files, scratch_dir).collect()}
    assert got == expected
    assert not any(p.endswith(" (1).xlsx") for p in kept)


def test_damaged_workbooks_and_later_copies(spark, scratch_dir):
    good = _workbook([[("n", 45352.5), ("s", "tea")]])
    # Made up for the test: the same workbook without cell references, and one with broken bytes.
    plain = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(good)) as old, zipfile.ZipFile(plain, "w", zipfile.ZIP_DEFLATED) as new:
        for name in old.namelist():
            text = old.read(name).decode()
            new.writestr(name, re.sub(r' r="[A-Z]*[0-9]+"', "", text) if "sheet1" in name else text)
    damaged = bytearray(plain.getvalue())
    at = plain.getvalue().index(b"sheet1.xml") + 10
    damaged[at : at + 40] = b"\xff" * 40
    schema = "path string, modification_time timestamp_ntz, content binary"
    when = dt.datetime(2024, 4, 1)
    files = [("/b.xlsx", when, bytearray(plain.getvalue())), ("/c.xlsx", when, damaged)]
    log = IJ.ingest_workbooks(spark, spark.createDataFrame(files, schema), scratch_dir)
    assert [(r.path, r.row_number, r.item) for r in log.collect()] == [("/b.xlsx", 2, "tea")]
    files.append(("/a.xlsx", when, bytearray(plain.getvalue())))
    assert IJ.ingest_workbooks(spark, spark.createDataFrame(files, schema), scratch_dir).count() == 1
    manifest = CommitLog(spark, f"{scratch_dir}/manifest", IJ.MANIFEST_SCHEMA).read()
    assert {r.path: r.status for r in manifest.collect()} == {
        "/a.xlsx": "skipped_copy", "/b.xlsx": "loaded", "/c.xlsx": "quarantined",
    }


def test_phonetic_hints_and_true_or_false_cells():
    # Made-up cells: a name with its reading, one in formatted runs with theirs.
    tea = '茶</t><rPh sb="0" eb="1"><t>チャ</t></rPh><phoneticPr fontId="1"/><t>'
    runs = "<r><t>green </t></r><r><t>tea</t></r><rPh sb='0' eb='1'><t>x</t></rPh>"
    content = _workbook(
        [
            [("n", 45352.5), ("s", tea)],
            [("n", 45352.5), ("inline", f"</t>{runs}<t>")],
            [("b", 1), ("s", "bun")],
            [("n", 45352.5), ("b", 0)],
        ]
    )
    rows = [(kind, item) for *_, kind, _, item, _ in WB.decode_workbook("a.xlsx", content)]
    assert rows == [("n", "茶"), ("n", "green tea"), ("b", "bun"), ("n", None)]


def test_true_is_no_sale_time(spark):
    files = [("a.xlsx", _workbook([[("b", 1), ("s", "bun")], [("n", 45352.5), ("s", "bun")]]))]
    rows = WB.sales_rows(WB.workbook_cells(spark.createDataFrame(files, "path string, content binary"))).collect()
    assert [(r.row_number, r.ts_text, r.ts) for r in rows] == [(2, None, None), (3, None, dt.datetime(2024, 3, 1, 12))]


def test_decoded_sheets_leave_a_task_file_by_file():
    content = _workbook([[("n", 45352.5), ("s", "bun")]] * 3000)
    files = pd.DataFrame({"path": [f"{k}.xlsx" for k in range(12)], "content": [content] * 12})
    pieces = list(WB._decode_batches(iter([files])))
    assert max(map(len, pieces)) <= WB.PIECE_ROWS + 3000
    assert [*pd.concat(pieces)["path"].value_counts(sort=False).items()] == [(f"{k}.xlsx", 3000) for k in range(12)]
