"""Spreadsheet workbooks (.xlsx) read on the executors.

A workbook is a zip of XML parts, and a sheet cannot be split, so each file
is decoded whole by one task: ``binaryFile`` lists the files and
``mapInPandas`` turns each into rows with the standard library's ``zipfile``
and ``xml.etree``. A first pass reads only the header rows, which fixes the
output schema; the second pass emits the data rows.
"""

from __future__ import annotations

import io
import re
import zipfile
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..errors import QuarryError

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"([A-Z]+)(\d+)")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _sheet_part(z: zipfile.ZipFile, sheet) -> str | None:
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheets = wb.findall("m:sheets/m:sheet", _NS)
    chosen = None
    if isinstance(sheet, int):
        chosen = sheets[sheet] if 0 <= sheet < len(sheets) else None
    else:
        chosen = next((s for s in sheets if s.get("name") == sheet), None)
    if chosen is None:
        return None
    rid = chosen.get(f"{{{_NS['r']}}}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("p:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else "xl/" + target
    return None


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def read_sheet_rows(content: bytes, sheet) -> list[dict[int, str]] | None:
    """Rows of one sheet as {column index: text}, in sheet order; None if the sheet is absent."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        part = _sheet_part(z, sheet)
        if part is None:
            return None
        strings = _shared_strings(z)
        root = ElementTree.fromstring(z.read(part))
    rows: dict[int, dict[int, str]] = {}
    for row in root.iter(f"{{{_NS['m']}}}row"):
        r = int(row.get("r")) - 1
        cells = rows.setdefault(r, {})
        for pos, c in enumerate(row.findall("m:c", _NS)):
            ref = c.get("r")
            col = _col_index(_REF.match(ref).group(1)) if ref else pos
            kind = c.get("t")
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            else:
                v = c.find("m:v", _NS)
                if v is None or v.text is None:
                    continue
                text = strings[int(v.text)] if kind == "s" else v.text
            cells[col] = text
    if not rows:
        return []
    return [rows.get(i, {}) for i in range(max(rows) + 1)]


def _header(cells: dict[int, str]) -> list[str]:
    return [cells[i] for i in sorted(cells)]


def scan_workbooks(spark: SparkSession, folder: str, sheet="Despesas", header_row: int = 0,
                   file_column: str = "workbook") -> DataFrame:
    """One sheet of every ``.xlsx`` file in ``folder``, cells as text, empty cells null.

    ``header_row`` is 0-based; rows above it are skipped. The file name goes
    in ``file_column``. A file without the sheet fails with
    ``workbook_sheet_not_found`` naming it; ``sheet=None`` is refused.
    """
    if sheet is None:
        raise QuarryError("workbook_sheet_required")
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
             .select(F.element_at(F.split(F.col("path"), "/"), -1).alias("file"), "content"))

    def headers(batches):
        for pdf in batches:
            out = []
            for name, content in zip(pdf["file"], pdf["content"]):
                rows = read_sheet_rows(bytes(content), sheet)
                if rows is None:
                    out.append((name, None, False))
                else:
                    head = rows[header_row] if header_row < len(rows) else {}
                    out.append((name, "\u0001".join(_header(head)), True))
            yield pd.DataFrame(out, columns=["file", "header", "found"])

    found = files.mapInPandas(headers, "file string, header string, found boolean").collect()
    missing = [r["file"] for r in found if not r["found"]]
    if missing:
        raise QuarryError("workbook_sheet_not_found", file=sorted(missing)[0], sheet=str(sheet))
    columns: list[str] = []
    for r in sorted(found, key=lambda r: r["file"]):
        for name in (r["header"].split("\u0001") if r["header"] else []):
            if name not in columns and name != file_column:
                columns.append(name)
    schema = ", ".join([f"`{file_column}` string"] + [f"`{c}` string" for c in columns])

    def data(batches):
        for pdf in batches:
            out = []
            for name, content in zip(pdf["file"], pdf["content"]):
                rows = read_sheet_rows(bytes(content), sheet)
                head = rows[header_row] if header_row < len(rows) else {}
                positions = {i: head[i] for i in head}
                for cells in rows[header_row + 1:]:
                    if not cells:
                        continue
                    rec = {file_column: name}
                    for i, col in positions.items():
                        text = cells.get(i)
                        rec[col] = text if text not in (None, "") else None
                    out.append(rec)
            yield pd.DataFrame(out, columns=[file_column] + columns)

    return files.mapInPandas(data, schema)
