"""Word tables: a round trip through .docx bytes built here, merged cells, unreadable files."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from xml.sax.saxutils import escape

from conftest import scale_dir
from maillard.plans.extracts import ExtractPlan
from maillard.sources import word

NS = 'xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/2006/main"'


def para(text: str) -> str:
    runs = []
    for i, part in enumerate(text.split("\t")):
        if i:
            runs.append("<w:r><w:tab/></w:r>")
        runs.append(f'<w:r><w:t xml:space="preserve">{escape(part)}</w:t></w:r>')
    return "<w:p>" + "".join(runs) + "</w:p>"


def cell(text="", span=1, merge=None, extra="") -> str:
    pr = ""
    if span > 1:
        pr += f'<w:gridSpan w:val="{span}"/>'
    if merge == "restart":
        pr += '<w:vMerge w:val="restart"/>'
    elif merge == "continue":
        pr += "<w:vMerge/>"
    paras = "".join(para(p) for p in text.split("\n")) if text else "<w:p/>"
    return f"<w:tc><w:tcPr>{pr}</w:tcPr>{paras}{extra}</w:tc>"


def table(rows: list[str]) -> str:
    return "<w:tbl>" + "".join(f"<w:tr>{r}</w:tr>" for r in rows) + "</w:tbl>"


def docx(body: str) -> bytes:
    xml = f'<?xml version="1.0" encoding="UTF-8"?><w:document {NS}><w:body>{body}</w:body></w:document>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("word/document.xml", xml)
    return buf.getvalue()


HEADER = ["Food", "Specification", "CML", "CEL", "GOLD", "G-H1", "MOLD", "MG-H2", "MG-H1/3",
          "Pentosidine", "Argpyrimidine"]


def sample_document() -> bytes:
    # A made-up supplementary table: caption, a merged category, a two-paragraph
    # name, a tab, a nested table, a short row padded by a spanning empty cell,
    # and a second table.
    nested = table([cell("inner")])
    rows = [
        "".join(cell(h) for h in HEADER),
        cell("Meat", merge="restart") + cell("Beef (roasted)") + "".join(cell(v) for v in ["10", "8", "2", "4", "1", "3", "10", "1", "1"]),
        cell(merge="continue") + cell("Pork\n(roasted)", extra=nested) + "".join(cell(v) for v in ["6", "4", "1", "2", "1", "1", "5", "0", "0"]),
        cell("Dairy") + cell("Milk\t(UHT) & <cream>") + "".join(cell(v) for v in ["3", "2", "0", "1", "0", "1", "3", "0"]) + cell(""),
        cell("Eggs") + cell("Egg (raw)") + "".join(cell(v) for v in ["1", "1", "1", "1", "1", "1", "1"]) + cell("", span=2),
    ]
    legend = table([cell("Abbreviation") + cell("Meaning")])
    return docx(para("Supplementary Table S1") + table(rows) + para("Notes") + legend)


def listing(spark, files: dict[str, bytes]):
    t = dt.datetime(2025, 3, 1)
    return spark.createDataFrame(
        [(p, t, len(b), bytearray(b)) for p, b in files.items()],
        "path string, modification_time timestamp, length bigint, content binary",
    )


def test_read_tables_handles_merges_and_nesting():
    tables = word.read_tables(sample_document())
    assert len(tables) == 2
    rows = tables[0]
    assert rows[0] == HEADER
    assert rows[2][0] == "Meat" and rows[2][1] == "Pork\n(roasted)"
    assert rows[3][1] == "Milk\t(UHT) & <cream>"
    assert rows[4][-2:] == ["", ""] and len(rows[4]) == 11
    assert tables[1] == [["Abbreviation", "Meaning"]]


def test_unreadable_reasons():
    good = sample_document()
    cases = {
        "not_zip": b"plain text, not an archive",
        "truncated": good[: len(good) // 2],
        "no_document": _zip_without_document(),
        "bad_xml": _zip_with_document(b"<w:document><unclosed>"),
        "no_table": docx(para("only text")),
    }
    reasons = {}
    for k, v in cases.items():
        try:
            word.read_tables(v)
            reasons[k] = None
        except word.Unreadable as e:
            reasons[k] = e.reason
    assert reasons == {"not_zip": "not_zip", "truncated": "not_zip", "no_document": "no_document",
                       "bad_xml": "no_document", "no_table": "no_table"}


def _zip_without_document() -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
    return buf.getvalue()


def _zip_with_document(xml: bytes) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("word/document.xml", xml)
    return buf.getvalue()


def test_scan_and_score_word_files(spark):
    doc = sample_document()
    files = {"/up/a.docx": doc, "/up/copy.DOCX": doc, "/up/~$lock.docx": b"junk", "/up/readme.txt": b"x"}
    scan = word.scan_word_files(listing(spark, files))
    rows = word.table_scan(scan)
    assert rows.where("path = '/up/a.docx'").count() == 6
    assert sorted((r["path"], r["reason"]) for r in word.unreadable_files(scan).collect()) == [("/up/~$lock.docx", "not_zip")]
    plan = ExtractPlan(spark, scale_dir("sf0.001"), current=rows)
    checks = {r["path"]: r["reason"] for r in plan.checks.collect()}
    # Padded rows keep one cell per grid column; their empty measure cells are malformed.
    assert checks == {"/up/a.docx": "bad_measure", "/up/copy.DOCX": "bad_measure"}


def test_word_file_round_trip_scores(spark):
    rows = [
        "".join(cell(h) for h in HEADER),
        cell("Meat", merge="restart") + cell("Beef (roasted)") + "".join(cell(v) for v in ["10", "8", "2", "4", "1", "3", "10", "1", "1"]),
        cell(merge="continue") + cell("Pork (roasted)") + "".join(cell(v) for v in ["6", "4", "1", "2", "1", "1", "5", "0", "0"]),
    ]
    scan = word.scan_word_files(listing(spark, {"/up/t.docx": docx(table(rows))}))
    plan = ExtractPlan(spark, scale_dir("sf0.001"), current=word.table_scan(scan))
    got = sorted((r["Category"], r["Food"], r["Total"]) for r in plan.scored.collect())
    assert got == [("Meat", "Beef (roasted)", 40.0), ("Meat", "Pork (roasted)", 20.0)]


def test_tab_stops_are_not_text():
    from xml.etree import ElementTree

    w = 'xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/2006/main"'
    stops = '<w:pPr><w:tabs><w:tab w:val="left" w:pos="720"/></w:tabs></w:pPr>'
    p = ElementTree.fromstring(f"<w:p {w}>{stops}<w:r><w:t>Beef</w:t><w:tab/><w:t>raw</w:t></w:r></w:p>")
    assert word._paragraph_text(p) == "Beef\traw"
