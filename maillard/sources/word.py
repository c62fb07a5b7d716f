"""Reading the tables of uploaded Word (.docx) files.

A .docx file is a zip archive whose ``word/document.xml`` holds the body.
Each file is parsed on an executor inside ``mapInPandas`` with the standard
library only (``zipfile``, ``xml.etree``); Spark spreads the files over tasks.
Every top-level table row becomes one output row, so a file's table never
has to be collected anywhere. Files that cannot be read produce one row with
the reason instead.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

W = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"
DOCUMENT_PART = "word/document.xml"

SCAN_SCHEMA = "path string, table_index int, row_index int, cells array<string>, reason string"

# Reasons a file is unreadable, in the order they are checked.
UNREADABLE_REASONS = ("not_zip", "no_document", "no_table")


class Unreadable(Exception):
    def __init__(self, reason: str):
        super().__init__(reason)
        self.reason = reason


def _paragraph_text(p: ElementTree.Element) -> str:
    parts = []
    # The paragraph's properties hold definitions of tab stops, not characters.
    for el in (x for child in p if child.tag != W + "pPr" for x in child.iter()):
        if el.tag == W + "t":
            parts.append(el.text or "")
        elif el.tag == W + "tab":
            parts.append("\t")
        elif el.tag in (W + "br", W + "cr"):
            parts.append("\n")
    return "".join(parts)


def _cell_text(tc: ElementTree.Element) -> str:
    # Only the cell's own paragraphs: nested tables are not part of its text.
    return "\n".join(_paragraph_text(p) for p in tc.findall(W + "p"))


def _cell_props(tc: ElementTree.Element) -> tuple[int, str | None]:
    """(grid span, vertical merge: 'restart', 'continue' or None)."""
    span, merge = 1, None
    pr = tc.find(W + "tcPr")
    if pr is not None:
        gs = pr.find(W + "gridSpan")
        if gs is not None:
            try:
                span = max(1, int(gs.get(W + "val", "1")))
            except ValueError:
                span = 1
        vm = pr.find(W + "vMerge")
        if vm is not None:
            merge = "restart" if vm.get(W + "val") == "restart" else "continue"
    return span, merge


def table_rows(tbl: ElementTree.Element) -> list[list[str]]:
    """Rows of one table, one text per grid column.

    A cell spanning several grid columns repeats its text in each; a vertical
    merge continuation repeats the text of the cell the merge started in.
    """
    rows: list[list[str]] = []
    above: dict[int, str] = {}
    for tr in tbl.findall(W + "tr"):
        cells: list[str] = []
        for tc in tr.findall(W + "tc"):
            span, merge = _cell_props(tc)
            col = len(cells)
            text = above.get(col, "") if merge == "continue" else _cell_text(tc)
            for k in range(span):
                cells.append(text)
                above[col + k] = text
        rows.append(cells)
    return rows


def read_tables(content: bytes) -> list[list[list[str]]]:
    """The top-level tables of a .docx file; raises ``Unreadable`` with a reason."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        if archive.testzip() is not None:
            raise Unreadable("not_zip")
        names = set(archive.namelist())
    except Unreadable:
        raise
    except Exception:
        raise Unreadable("not_zip") from None
    if DOCUMENT_PART not in names:
        raise Unreadable("no_document")
    try:
        xml = archive.read(DOCUMENT_PART)
    except Exception:
        raise Unreadable("not_zip") from None
    try:
        root = ElementTree.fromstring(xml)
    except ElementTree.ParseError:
        raise Unreadable("no_document") from None
    body = root.find(W + "body")
    tables = body.findall(W + "tbl") if body is not None else []
    if not tables:
        raise Unreadable("no_table")
    return [table_rows(t) for t in tables]


def _scan_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = {"path": [], "table_index": [], "row_index": [], "cells": [], "reason": []}
        for path, content in zip(batch["path"], batch["content"]):
            try:
                tables = read_tables(bytes(content) if content is not None else b"")
            except Unreadable as e:
                for key, value in (("path", path), ("table_index", None), ("row_index", None),
                                   ("cells", None), ("reason", e.reason)):
                    out[key].append(value)
                continue
            for t, rows in enumerate(tables):
                for r, cells in enumerate(rows):
                    out["path"].append(path)
                    out["table_index"].append(t)
                    out["row_index"].append(r)
                    out["cells"].append(cells)
                    out["reason"].append(None)
        frame = pd.DataFrame(out)
        frame["table_index"] = frame["table_index"].astype("Int32")
        frame["row_index"] = frame["row_index"].astype("Int32")
        yield frame


def docx_files(listing: DataFrame) -> DataFrame:
    """Rows of a folder listing whose path ends in '.docx', ignoring case."""
    return listing.where(F.lower(F.col("path")).endswith(".docx"))


def scan_word_files(listing: DataFrame) -> DataFrame:
    """(path, table_index, row_index, cells, reason) for every .docx file.

    Readable files give one row per table row (reason null); unreadable files
    give a single row with the reason and null table fields.
    """
    return docx_files(listing).select("path", "content").mapInPandas(_scan_batches, SCAN_SCHEMA)


def table_scan(scan: DataFrame) -> DataFrame:
    return scan.where(F.col("reason").isNull()).select("path", "table_index", "row_index", "cells")


def unreadable_files(scan: DataFrame) -> DataFrame:
    return scan.where(F.col("reason").isNotNull()).select("path", "reason")
