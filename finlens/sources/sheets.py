"""Spreadsheet workbooks (.xlsx) as rows of header-to-cell maps.

Workbooks are read with Spark's ``binaryFile`` source and decoded one file
per row inside ``mapInPandas``: an .xlsx file is a zip of XML parts, so the
standard library's ``zipfile`` and ``xml.etree`` are enough for plain cell
values.  Rows come out as maps from cleaned header to cell text, the same
shape the CSV export path produces, so typing and cleaning are shared.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_name

SHEET_CELLS_SCHEMA = "path string, modified_at timestamp, row_no long, cells map<string,string>"

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def sheet_rows(data: bytes, sheet: int) -> list[list[str | None]]:
    """Cell texts of the workbook's ``sheet``-th sheet (0-based, workbook order)."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", _NS)}
        sheets = book.findall("m:sheets/m:sheet", _NS)
        rid = sheets[sheet].get(f"{{{_NS['r']}}}id")
        part = targets[rid].lstrip("/")
        part = part if part.startswith("xl/") else f"xl/{part}"
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in sst.findall("m:si", _NS)]
        ws = ElementTree.fromstring(z.read(part))
    rows = []
    for row in ws.findall("m:sheetData/m:row", _NS):
        cells: dict[int, str | None] = {}
        for c in row.findall("m:c", _NS):
            kind, v = c.get("t"), c.find("m:v", _NS)
            if kind == "s" and v is not None:
                text = shared[int(v.text)]
            elif kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            else:
                text = v.text if v is not None else None
            cells[_column_index(c.get("r"))] = text
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def _decode(sheet: int, skip: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for rec in batch.itertuples(index=False):
                rows = sheet_rows(bytes(rec.content), sheet)[skip:]
                if not rows:
                    continue
                names = [clean_name((h or "").strip(), "no_parens") for h in rows[0]]
                for i, row in enumerate(rows[1:]):
                    out.append((rec.path, rec.modificationTime, i,
                                {n: (row[j] if j < len(row) else None) for j, n in enumerate(names)}))
            yield pd.DataFrame(out, columns=["path", "modified_at", "row_no", "cells"])
    return run


def read_sheets(spark: SparkSession, path: str, sheet: int = 1, skip: int = 1) -> DataFrame:
    """Rows of each workbook's ``sheet`` (0-based; default the second) after ``skip`` banner rows."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
             .select("path", "modificationTime", "content"))
    return files.mapInPandas(_decode(sheet, skip), SHEET_CELLS_SCHEMA)


def with_file_date(cells: DataFrame) -> DataFrame:
    """Sheet rows with the file's UTC modification date, for the post cleaning step."""
    return cells.select(F.col("path").alias("filename"), F.to_date("modified_at").alias("file_date"),
                        "row_no", "cells")
