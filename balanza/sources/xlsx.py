"""Workbook files to raw sheet rows ``(archivo, hoja, fila, celdas)``.

Files are read with Spark's ``binaryFile`` source and decoded one workbook per task with
``mapInPandas``. Only cell values are read (shared strings, inline strings, numbers, booleans and
date-formatted numbers as ISO dates); styles, formulas and layout are ignored. Sheets are streamed
with ``iterparse`` and emitted in chunks, so a large sheet never sits in memory whole. The rows then
go through the same header detection as any other sheet rows (:mod:`balanza.sources.workbook`).
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHEET_ROWS_SCHEMA = "archivo string, hoja string, fila int, celdas array<string>"

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_M = "{%s}" % _NS["m"]
# Built-in number formats that display dates.
_DATE_FORMAT_IDS = set(range(14, 23)) | set(range(45, 48))
_EPOCH = dt.date(1899, 12, 30)
_CHUNK = 5000


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{_M}t")) for si in root.findall("m:si", _NS)]


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ET.fromstring(zf.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")) for f in root.findall("m:numFmts/m:numFmt", _NS)
              if re.search(r"[dy]", re.sub(r'"[^"]*"|\[[^\]]*\]', "", f.get("formatCode", "").lower()))}
    xfs = root.findall("m:cellXfs/m:xf", _NS)
    return {i for i, xf in enumerate(xfs) if int(xf.get("numFmtId", 0)) in (_DATE_FORMAT_IDS | custom)}


def _sheets(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", _NS)}
    out = []
    for s in book.findall("m:sheets/m:sheet", _NS):
        t = target[s.get(f"{{{_NS['r']}}}id")].lstrip("/")
        out.append((s.get("name"), t if t.startswith("xl/") else f"xl/{t}"))
    return out


def _cell_text(c, strings: list[str], date_styles: set[int]) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in c.iter(f"{_M}t"))
    v = c.find(f"{_M}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    if kind in (None, "n") and int(c.get("s", 0)) in date_styles:
        try:
            return (_EPOCH + dt.timedelta(days=int(float(v.text)))).isoformat()
        except (ValueError, OverflowError):
            return v.text
    return v.text


def sheet_rows_of(archivo: str, content: bytes) -> Iterator[pd.DataFrame]:
    """Rows of every sheet of one workbook, in chunks."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        strings, date_styles = _shared_strings(zf), _date_styles(zf)
        for name, part in _sheets(zf):
            batch = []
            with zf.open(part) as fh:
                for _, el in ET.iterparse(fh):
                    if el.tag != f"{_M}row":
                        continue
                    cells: dict[int, str | None] = {}
                    for c in el.findall(f"{_M}c"):
                        ref = c.get("r")
                        idx = _column_index(ref) if ref else len(cells)
                        cells[idx] = _cell_text(c, strings, date_styles)
                    width = max(cells) + 1 if cells else 0
                    batch.append((archivo, name, int(el.get("r")), [cells.get(i) for i in range(width)]))
                    el.clear()
                    if len(batch) >= _CHUNK:
                        yield pd.DataFrame(batch, columns=["archivo", "hoja", "fila", "celdas"])
                        batch = []
            if batch:
                yield pd.DataFrame(batch, columns=["archivo", "hoja", "fila", "celdas"])


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for archivo, content in zip(batch["archivo"], batch["content"]):
            yield from sheet_rows_of(archivo, bytes(content))


def read_workbooks(spark: SparkSession, root: str, pattern: str = "*.xlsx") -> DataFrame:
    """Sheet rows of every workbook under ``root`` (recursively) whose name matches ``pattern``.

    ``archivo`` is the path relative to ``root`` (for example ``2025/cartera/CARTERA_2025.xlsx``), so
    the year and kind folders stay visible to the loaders.
    """
    base = root.rstrip("/")
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(base))
    rel = F.regexp_replace(F.col("path"), r"^.*?" + re.escape(base.split("://")[-1]) + "/", "")
    return files.select(rel.alias("archivo"), "content").mapInPandas(_decode, SHEET_ROWS_SCHEMA)
