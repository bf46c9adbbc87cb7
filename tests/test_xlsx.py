"""Workbook decoding on a small workbook written here; its content is made up for the test."""

import os
import uuid
import zipfile

from balanza.plans.warehouse import Warehouse
from balanza.sources.xlsx import read_workbooks

WORKBOOK = """<?xml version="1.0" encoding="UTF-8"?>
<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"
 xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">
<sheets><sheet name="BASE B PRIVADA CONSUMO" sheetId="1" r:id="rId1"/><sheet name="NOTAS" sheetId="2" r:id="rId2"/></sheets>
</workbook>"""
RELS = """<?xml version="1.0" encoding="UTF-8"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>
<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/>
</Relationships>"""
STRINGS = """<?xml version="1.0" encoding="UTF-8"?>
<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<si><t>FECHA</t></si><si><t>ENTIDAD</t></si><si><t>TOTAL SALDO</t></si><si><t>BANCO  UNO S.A.</t></si><si><t>TITULO</t></si>
</sst>"""
STYLES = """<?xml version="1.0" encoding="UTF-8"?>
<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>"""
SHEET1 = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="s"><v>4</v></c></row>
<row r="3"><c r="A3" t="s"><v>0</v></c><c r="B3" t="s"><v>1</v></c><c r="C3" t="s"><v>2</v></c></row>
<row r="4"><c r="A4" s="1"><v>45688</v></c><c r="B4" t="s"><v>3</v></c><c r="C4"><v>10.5</v></c></row>
<row r="5"><c r="A5" t="inlineStr"><is><t>28/02/2025</t></is></c><c r="B5" t="s"><v>3</v></c></row>
</sheetData></worksheet>"""
SHEET2 = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="inlineStr"><is><t>nota</t></is></c></row></sheetData></worksheet>"""


def write_workbook(path):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", WORKBOOK)
        zf.writestr("xl/_rels/workbook.xml.rels", RELS)
        zf.writestr("xl/sharedStrings.xml", STRINGS)
        zf.writestr("xl/styles.xml", STYLES)
        zf.writestr("xl/worksheets/sheet1.xml", SHEET1)
        zf.writestr("xl/worksheets/sheet2.xml", SHEET2)


def test_workbook_to_sheet_rows_to_loans(spark, scratch):
    root = f"{scratch}/books-{uuid.uuid4().hex[:8]}"
    write_workbook(f"{root}/2025/cartera/CARTERA_202501.xlsx")
    rows = sorted((r["archivo"], r["hoja"], r["fila"], tuple(r["celdas"])) for r in read_workbooks(spark, root).collect())
    assert rows == [
        ("2025/cartera/CARTERA_202501.xlsx", "BASE B PRIVADA CONSUMO", 1, ("TITULO",)),
        ("2025/cartera/CARTERA_202501.xlsx", "BASE B PRIVADA CONSUMO", 3, ("FECHA", "ENTIDAD", "TOTAL SALDO")),
        ("2025/cartera/CARTERA_202501.xlsx", "BASE B PRIVADA CONSUMO", 4, ("2025-01-31", "BANCO  UNO S.A.", "10.5")),
        ("2025/cartera/CARTERA_202501.xlsx", "BASE B PRIVADA CONSUMO", 5, ("28/02/2025", "BANCO  UNO S.A.")),
        ("2025/cartera/CARTERA_202501.xlsx", "NOTAS", 1, ("nota",)),
    ]
    empty = spark.createDataFrame([], "id_registro long")
    loans = Warehouse(spark, empty, empty, read_workbooks(spark, root)).workbook_loans
    got = sorted((str(r["fecha_corte"]), r["entidad"], str(r["total_saldo"]), r["segmento"]) for r in loans.collect())
    assert got == [("2025-01-31", "BANCO UNO S.A.", "10.50", "CONSUMO"), ("2025-02-28", "BANCO UNO S.A.", "None", "CONSUMO")]
