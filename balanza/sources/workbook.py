"""Workbook sheets to typed rows.

Workbooks arrive as raw sheet rows ``(archivo, hoja, fila, celdas)``. Only the ``BASE`` sheets hold
data; the others carry subtotals. In each sheet the header is the first row with a cell ``FECHA``
(after trim and upper-case); rows above it are filler and rows with every cell empty are skipped.

The header is found with one aggregate per sheet and joined back to the rows, so a sheet of any
size is spread over many tasks; the per-sheet header table is small and is broadcast at run time
by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balanza.functions.dates import parse_sheet_date
from balanza.functions.text import clean_text

# Loan sheet name (trimmed, upper-case) to credit segment, as published by the regulator.
LOAN_SHEET_SEGMENTS = {
    "BASE B PRIVADA CONSUMO": "CONSUMO",
    "BASE B PRIVADA EDUCATIVO": "EDUCATIVO",
    "BASE B PRIVADA MICROCREDITO": "MICROCREDITO",
    "BASE B PRIVADA PRODUCTIVO": "PRODUCTIVO",
    "BASE B PRIVADA INMOBILIARIO": "INMOBILIARIO",
    "BASE B PRIVADA VIVIENDA INTERES": "VIVIENDA INTERES PUBLICO",
}

DEPOSIT_SHEET = "BASE BANCA PRIVADA"


def in_folder(path: Column, folder: str) -> Column:
    """True when ``folder`` is one of the folders of ``path``."""
    return path.rlike(f"(^|/){folder}/")


def base_name(path: Column) -> Column:
    return F.regexp_extract(path, r"[^/]+$", 0)


def year_folder(path: Column) -> Column:
    return F.split(path, "/").getItem(0).try_cast("smallint")


def data_rows(sheet_rows: DataFrame) -> DataFrame:
    """Data rows of the given sheets with their normalised header.

    Adds ``cabecera`` (header cells trimmed and upper-cased) and keeps rows below the header that
    have at least one non-null cell. The per-row tests are native expressions (a pattern over the
    joined cells, the size of the non-null cells); only the header rows are normalised cell by cell.
    """
    joined = F.concat_ws("\u0001", "celdas")
    has_date_header = joined.rlike("(?i)(^|\u0001) *FECHA *(\u0001|$)")
    headers = (sheet_rows
               .filter(has_date_header)
               .groupBy("archivo", "hoja")
               .agg(F.min("fila").alias("fila_cabecera"),
                    F.min_by(F.col("celdas"), F.col("fila")).alias("_cab")))
    headers = headers.select("archivo", "hoja", "fila_cabecera",
                             F.transform("_cab", lambda x: F.upper(F.trim(x))).alias("cabecera"))
    return (sheet_rows.join(headers, ["archivo", "hoja"])
            .filter(F.col("fila") > F.col("fila_cabecera"))
            .filter(F.size(F.array_compact("celdas")) > 0)
            .drop("fila_cabecera"))


def cell(name: str) -> Column:
    """The cell under header ``name`` (null when the sheet has no such column)."""
    pos = F.array_position(F.col("cabecera"), name)
    return F.get(F.col("celdas"), (pos - 1).cast("int"))


def _money(name: str) -> Column:
    return cell(name).try_cast("decimal(20,2)")


def for_years(sheet_rows: DataFrame, years) -> DataFrame:
    """Only the workbooks whose year folder is in ``years`` (all when ``years`` is None)."""
    if years is None:
        return sheet_rows
    return sheet_rows.filter(year_folder(F.col("archivo")).isin(*[int(y) for y in years]))


def loan_sheet_rows(sheet_rows: DataFrame, years=None) -> DataFrame:
    """Loan rows of every ``BASE`` sheet of the loan workbooks (folder ``cartera``), optionally only
    of the given year folders.

    The segment comes from the sheet name; an unmapped sheet passes its own name.
    """
    sheets = for_years(sheet_rows, years).filter(is_loan_sheet())
    key = F.upper(F.trim(F.col("hoja")))
    segment = F.col("hoja")
    for sheet, seg in LOAN_SHEET_SEGMENTS.items():
        segment = F.when(key == sheet, F.lit(seg)).otherwise(segment)
    return data_rows(sheets).select(
        base_name(F.col("archivo")).alias("archivo_origen"),
        "hoja",
        "fila",
        parse_sheet_date(cell("FECHA")).alias("fecha_corte"),
        clean_text(cell("ENTIDAD")).alias("entidad"),
        clean_text(cell("PROVINCIA")).alias("provincia"),
        clean_text(cell("CANTON")).alias("canton"),
        segment.alias("segmento"),
        _money("POR VENCER").alias("por_vencer"),
        _money("NO DEVENGA INTERESES").alias("no_devenga_intereses"),
        _money("VENCIDA").alias("vencida"),
        _money("TOTAL SALDO").alias("total_saldo"),
        year_folder(F.col("archivo")).alias("anio_archivo"),
    )


def is_loan_sheet() -> Column:
    return in_folder(F.col("archivo"), "cartera") & F.upper(F.col("hoja")).startswith("BASE")


def is_deposit_sheet() -> Column:
    return in_folder(F.col("archivo"), "captaciones") & (F.upper(F.trim(F.col("hoja"))) == DEPOSIT_SHEET)


def raw_places(sheet_rows: DataFrame) -> DataFrame:
    """Province and canton of every data row, exactly as its cells hold them."""
    return data_rows(sheet_rows.filter(is_loan_sheet() | is_deposit_sheet())).select(
        cell("PROVINCIA").alias("provincia"), cell("CANTON").alias("canton"))


def deposit_sheet_rows(sheet_rows: DataFrame, years=None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Deposit rows of the ``BASE BANCA PRIVADA`` sheet of each deposit workbook (folder
    ``captaciones``), optionally only of the given year folders. ``carry`` names columns of the
    sheet rows to keep besides."""
    return data_rows(for_years(sheet_rows, years).filter(is_deposit_sheet())).select(
        *carry,
        base_name(F.col("archivo")).alias("archivo_origen"),
        "hoja",
        "fila",
        parse_sheet_date(cell("FECHA")).alias("fecha_corte"),
        clean_text(cell("ENTIDAD")).alias("entidad"),
        clean_text(cell("REGION")).alias("region"),
        clean_text(cell("PROVINCIA")).alias("provincia"),
        clean_text(cell("CANTON")).alias("canton"),
        cell("CUENTA").alias("cuenta_contable"),
        clean_text(cell("TIPO DE DEPOSITO")).alias("tipo_deposito"),
        cell("NUMERO DE CUENTAS").try_cast("decimal(38,6)").try_cast("bigint").alias("numero_cuentas"),
        cell("NUMERO DE CLIENTES").try_cast("decimal(38,6)").try_cast("bigint").alias("numero_clientes"),
        _money("SALDO").alias("saldo"),
        year_folder(F.col("archivo")).alias("anio_archivo"),
    )
