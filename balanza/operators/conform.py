"""Conforming the balance sources into one row shape.

Loans come from workbook sheets (source ``F3_EXCEL``) and from the CSV (``F4_CSV``); deposits from
the staging table (``F1_POSTGRES``). Every row keeps its raw bank name and gets the cleaned name,
trade name, legal status, business keys, the quality verdict and the derived measures, all as
native expressions evaluated in one pass over the scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balanza.functions.text import business_key, clean_text, legal_status, place_key, trade_name

ACTIVO, PASIVO = "ACTIVO", "PASIVO"
SOURCE_DEPOSITS, SOURCE_CATALOGS, SOURCE_WORKBOOK, SOURCE_CSV = "F1_POSTGRES", "F2_MYSQL", "F3_EXCEL", "F4_CSV"
NO_REGION = "NO DEFINIDA"

LOAN_AMOUNTS = ("por_vencer", "no_devenga_intereses", "vencida", "total_saldo")


def bank_name_columns(raw: Column, trade: Column) -> list[Column]:
    """Cleaned name, trade name, legal status and bank key of a raw bank name; ``trade`` is its trade name."""
    return [
        clean_text(raw).alias("nombre_entidad"),
        trade.alias("nombre_comercial"),
        legal_status(raw).alias("estado_entidad"),
        business_key(trade).alias("cod_entidad"),
    ]


def rejection_reason(date: Column, bank_key: Column, balance: Column) -> Column:
    """First failed quality rule: no date, no bank key, or a null or negative balance."""
    return (F.when(date.isNull(), F.lit("sin_fecha"))
            .when(bank_key.isNull() | (bank_key == ""), F.lit("sin_entidad"))
            .when(balance.isNull() | (balance < 0), F.lit("saldo_invalido")))


def nonperforming(no_devenga: Column, vencida: Column) -> Column:
    """Non-accruing plus overdue; null when either part is null."""
    return (no_devenga + vencida).cast("decimal(20,2)")


def average_per_client(balance: Column, clients: Column) -> Column:
    """Balance per client rounded half-even to cents; null at zero or null clients."""
    return F.when(clients != 0, F.bround(F.try_divide(balance, clients.cast("decimal(20,0)")), 2)
                  ).cast("decimal(20,2)")


def loan_sources(workbook_loans: DataFrame, csv_loans: DataFrame) -> DataFrame:
    """Bag union of workbook and CSV loans with their source code."""
    cols = ["fecha_corte", "entidad", "provincia", "canton", "segmento", *LOAN_AMOUNTS, "archivo_origen"]
    return (workbook_loans.select(F.lit(SOURCE_WORKBOOK).alias("cod_fuente"), *cols)
            .unionByName(csv_loans.select(F.lit(SOURCE_CSV).alias("cod_fuente"), *cols)))


def raw_rows(loans: DataFrame, deposits: DataFrame) -> DataFrame:
    """Loans and deposits in one row shape with raw names (``producto_raw``: segment or deposit type)."""
    loan_side = loans.select(
        F.lit(ACTIVO).alias("naturaleza"), "cod_fuente", "fecha_corte", "entidad",
        F.lit(None).cast("string").alias("region_raw"), "provincia", "canton",
        F.col("segmento").alias("producto_raw"),
        F.lit(None).cast("string").alias("cuenta_contable"),
        F.col("total_saldo").alias("saldo_total"),
        F.col("por_vencer").alias("saldo_por_vencer"),
        F.col("no_devenga_intereses").alias("saldo_no_devenga"),
        F.col("vencida").alias("saldo_vencido"),
        F.lit(None).cast("bigint").alias("numero_cuentas"),
        F.lit(None).cast("bigint").alias("numero_clientes"),
        F.lit(None).cast("bigint").alias("id_registro"),
        "archivo_origen")
    deposit_side = deposits.select(
        F.lit(PASIVO).alias("naturaleza"), F.lit(SOURCE_DEPOSITS).alias("cod_fuente"), "fecha_corte",
        "entidad", F.col("region").alias("region_raw"), "provincia", "canton",
        F.col("tipo_deposito").alias("producto_raw"),
        "cuenta_contable",
        F.col("saldo").alias("saldo_total"),
        F.lit(None).cast("decimal(20,2)").alias("saldo_por_vencer"),
        F.lit(None).cast("decimal(20,2)").alias("saldo_no_devenga"),
        F.lit(None).cast("decimal(20,2)").alias("saldo_vencido"),
        "numero_cuentas", "numero_clientes", "id_registro", "archivo_origen")
    return loan_side.unionByName(deposit_side)


def balance_rows(loans: DataFrame, deposits: DataFrame) -> DataFrame:
    """Loans and deposits in one conformed shape, every input row kept (a bag).

    ``loans`` is the output of :func:`loan_sources`; ``deposits`` has the staging-table columns.
    The name rules run per row as native expressions in one projection: one pass over the sources.
    """
    product = (F.when(F.col("naturaleza") == ACTIVO, F.trim("producto_raw"))
               .otherwise(clean_text("producto_raw")))
    # The trade name is a column of its own, as the key needs it again.
    rows = raw_rows(loans, deposits).withColumns({"producto": product, "nombre_comercial": trade_name("entidad")})
    rows = rows.select(
        "naturaleza", "cod_fuente", "fecha_corte", "entidad",
        *bank_name_columns(F.col("entidad"), F.col("nombre_comercial")),
        clean_text("region_raw").alias("region"),
        clean_text("provincia").alias("provincia"),
        clean_text("canton").alias("canton"),
        place_key(F.col("provincia"), F.col("canton")).alias("cod_geografia"),
        "producto",
        F.concat(F.when(F.col("naturaleza") == ACTIVO, F.lit("CRED_")).otherwise(F.lit("DEP_")),
                 business_key(F.col("producto"))).alias("cod_producto"),
        "cuenta_contable", "saldo_total", "saldo_por_vencer", "saldo_no_devenga", "saldo_vencido",
        "numero_cuentas", "numero_clientes", "id_registro", "archivo_origen")
    return rows.select(
        "*",
        rejection_reason(F.col("fecha_corte"), F.col("cod_entidad"), F.col("saldo_total")).alias("motivo_rechazo"),
        nonperforming(F.col("saldo_no_devenga"), F.col("saldo_vencido")).alias("saldo_improductivo"),
        average_per_client(F.col("saldo_total"), F.col("numero_clientes")).alias("saldo_promedio_cliente"),
    )


def balance_rows_by_dictionary(loans: DataFrame, deposits: DataFrame,
                               keep: Callable[[DataFrame, str], DataFrame] = lambda table, name: table) -> DataFrame:
    """The same conformed rows as :func:`balance_rows`, computed another way: the name, place,
    product and region rules run once per distinct raw value and join back to the rows (null-safe).

    The rules cost far more than a join, so this is the way for large loads. The inputs are scanned
    once more for each of the four dictionaries. ``keep`` gets each with its name and may return a
    written copy: its size is then known before the join, which can thus leave the rows where they are.
    """
    base = balance_rows(loans, deposits).columns
    raw = raw_rows(loans, deposits)
    names = (raw.select("entidad").filter(F.col("entidad").isNotNull()).distinct()
             .select("entidad", *bank_name_columns(F.col("entidad"), trade_name("entidad"))))
    places = raw.select("provincia", "canton").distinct().select(
        "provincia", "canton", clean_text("provincia").alias("provincia_limpia"),
        clean_text("canton").alias("canton_limpio"), place_key(F.col("provincia"), F.col("canton")).alias("cod_geografia"))
    name = F.when(F.col("naturaleza") == ACTIVO, F.trim("producto_raw")).otherwise(clean_text("producto_raw"))
    prefix = F.when(F.col("naturaleza") == ACTIVO, F.lit("CRED_")).otherwise(F.lit("DEP_"))
    products = raw.select("naturaleza", "producto_raw").distinct().select(
        "naturaleza", "producto_raw", name.alias("producto"), F.concat(prefix, business_key(name)).alias("cod_producto"))
    regions = raw.select("region_raw").distinct().select("region_raw", clean_text("region_raw").alias("region"))
    rows = _lookup(raw, keep(names, "names"), ["entidad"])
    rows = _lookup(rows, keep(places, "places"), ["provincia", "canton"])
    rows = _lookup(rows, keep(products, "products"), ["naturaleza", "producto_raw"])
    rows = _lookup(rows, keep(regions, "regions"), ["region_raw"])
    rows = rows.drop("provincia", "canton").withColumnRenamed("provincia_limpia", "provincia") \
        .withColumnRenamed("canton_limpio", "canton")
    rows = rows.select(
        "*",
        rejection_reason(F.col("fecha_corte"), F.col("cod_entidad"), F.col("saldo_total")).alias("motivo_rechazo"),
        nonperforming(F.col("saldo_no_devenga"), F.col("saldo_vencido")).alias("saldo_improductivo"),
        average_per_client(F.col("saldo_total"), F.col("numero_clientes")).alias("saldo_promedio_cliente"))
    return rows.select(*base)


def _lookup(df: DataFrame, dictionary: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys`` where null matches null, keeping the row's own key columns."""
    d = dictionary.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                          *[c for c in dictionary.columns if c not in keys])
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(d[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return df.join(d, cond, "left").drop(*[f"_k_{k}" for k in keys])
