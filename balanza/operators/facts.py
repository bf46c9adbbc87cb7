"""Fact assembly: point-in-time bank versions, orphan handling and the denormalised cube.

Dimension tables are small (one row per bank version, place, product or date) and join the fact
rows by hash; adaptive execution broadcasts them once their measured size is known, and falls back
to a shuffle join (with skew splitting) beyond the broadcast threshold. Fact rows are never
windowed or collected.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FACT_COLUMNS = [
    "naturaleza", "cod_fuente", "fecha", "cod_entidad", "version", "cod_geografia", "cod_producto",
    "saldo_total", "saldo_por_vencer", "saldo_no_devenga", "saldo_vencido", "saldo_improductivo",
    "saldo_promedio_cliente", "numero_cuentas", "numero_clientes",
]


def accepted(rows: DataFrame) -> DataFrame:
    """Rows that pass the quality rules."""
    return rows.filter(F.col("motivo_rechazo").isNull())


def point_in_time(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Attach the bank version valid on each row's date (both ends inclusive).

    An equi-join on the bank key with a residual range condition; rows that no version covers
    stay once with a null version. Empty intervals (end before start) match nothing.
    """
    v = versions.select(F.col("cod_entidad").alias("_cod"), F.col("version"),
                        F.col("fecha_inicio_vig").alias("_ini"), F.col("fecha_fin_vig").alias("_fin"))
    cond = ((rows["cod_entidad"] == v["_cod"]) & (rows["fecha_corte"] >= v["_ini"])
            & (rows["fecha_corte"] <= v["_fin"]))
    return rows.join(v, cond, "left").drop("_cod", "_ini", "_fin").withColumn("sin_version", F.col("version").isNull())


def _codes(df: DataFrame, col: str, flag: str) -> DataFrame:
    return df.select(col).filter(F.col(col).isNotNull()).distinct().withColumn(flag, F.lit(True))


def fact_candidates(rows: DataFrame, versions: DataFrame, geography: DataFrame, products: DataFrame) -> DataFrame:
    """Accepted rows with their bank version and a flag per missing dimension key."""
    c = point_in_time(accepted(rows), versions)
    c = c.join(_codes(geography, "cod_geografia", "_geo"), "cod_geografia", "left")
    c = c.join(_codes(products, "cod_producto", "_prod"), "cod_producto", "left")
    return c.select(
        "*",
        F.col("version").isNull().alias("falta_entidad"),
        F.col("_geo").isNull().alias("falta_geografia"),
        F.col("_prod").isNull().alias("falta_producto")).drop("_geo", "_prod")


def orphan_counts(candidates: DataFrame, calendar: DataFrame) -> DataFrame:
    """Candidates per (nature, missing key); a row missing several keys counts under each.

    The calendar holds the dates of the fact, so a date on which no row found all its keys is missing.
    """
    dates = calendar.select(F.col("fecha").alias("fecha_corte"), F.lit(False).alias("falta_tiempo"))
    candidates = candidates.join(dates, "fecha_corte", "left").fillna(True, ["falta_tiempo"])
    keys = [("entidad", "falta_entidad"), ("geografia", "falta_geografia"),
            ("producto", "falta_producto"), ("tiempo", "falta_tiempo")]
    stacked = F.explode(F.array(*[F.when(F.col(flag), F.lit(name)) for name, flag in keys]))
    return (candidates.select("naturaleza", stacked.alias("clave_faltante"))
            .filter(F.col("clave_faltante").isNotNull())
            .groupBy("naturaleza", "clave_faltante").agg(F.count(F.lit(1)).alias("n_filas")))


def rejects_by_reason(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Rows that don't reach the fact, per nature, source and reason (quality rule or missing key)."""
    quality = rows.filter(F.col("motivo_rechazo").isNotNull()).select("naturaleza", "cod_fuente", F.col("motivo_rechazo").alias("motivo"))
    missing = candidates.filter(F.col("falta_entidad") | F.col("falta_geografia") | F.col("falta_producto")).select(
        "naturaleza", "cod_fuente",
        F.when(F.col("falta_entidad"), F.lit("sin_version")).when(F.col("falta_geografia"), F.lit("sin_geografia"))
        .otherwise(F.lit("sin_producto")).alias("motivo"))
    return quality.unionByName(missing).groupBy("naturaleza", "cod_fuente", "motivo").agg(F.count(F.lit(1)).alias("filas"))


def facts(candidates: DataFrame) -> DataFrame:
    """The monthly balance fact: candidates with every dimension key, in the fact's columns."""
    ok = ~(F.col("falta_entidad") | F.col("falta_geografia") | F.col("falta_producto"))
    return candidates.filter(ok).withColumnRenamed("fecha_corte", "fecha").select(*FACT_COLUMNS)


def first_per_code(dim: DataFrame, code: str, *order: str) -> DataFrame:
    """One dimension row per business code: the one first in ``order`` when a cut code repeats."""
    w = Window.partitionBy(code).orderBy(*order)
    return dim.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


# The cube: each dimension's columns, then the keys and measures of the fact.
CUBE_COLUMNS = [
    "fecha", "anio", "semestre", "trimestre", "mes", "nombre_mes", "anio_mes", "etiqueta_trim", "es_fin_trimestre",
    "cod_entidad", "entidad", "estado_entidad", "grupo_tamanio", "perfil_negocio", "cobertura_geo",
    "region", "provincia", "canton", "nivel_bancarizacion",
    "familia", "subfamilia", "nombre_producto", "cuenta_contable", "es_a_la_vista",
    "nombre_operacion", "naturaleza", "cod_fuente", "fuente_tecnologia", "nombre_fuente",
    "saldo_total", "saldo_por_vencer", "saldo_no_devenga", "saldo_vencido", "saldo_improductivo",
    "numero_cuentas", "numero_clientes", "saldo_promedio_cliente",
]

DIMENSION_KEYS = ["tiempo_sk", "entidad_sk", "geografia_sk", "producto_sk", "tipo_operacion_sk", "fuente_sk"]
MEASURES = CUBE_COLUMNS[CUBE_COLUMNS.index("saldo_total"):]


def with_dimensions(fact: DataFrame, calendar: DataFrame, versions: DataFrame, geography: DataFrame, products: DataFrame,
                    operations: DataFrame, sources: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Every fact row once, with the columns of its six dimension rows, their integer keys included.

    With ``columns`` only those come back, and only the dimensions that hold one of them are joined:
    every fact row has a row in each dimension, so leaving one out changes nothing else.
    """
    ver = versions.select("entidad_sk", "cod_entidad", "version", F.col("nombre_comercial").alias("entidad"),
                          "estado_entidad", "grupo_tamanio", "perfil_negocio", "cobertura_geo")
    geo = first_per_code(geography, "cod_geografia", "geografia_sk").select(
        "geografia_sk", "cod_geografia", "region", "provincia", "canton", "nivel_bancarizacion")
    dimensions = [
        (calendar, ["fecha"]), (ver, ["cod_entidad", "version"]), (geo, ["cod_geografia"]),
        (first_per_code(products, "cod_producto", "es_a_la_vista", "orden_presentacion"), ["cod_producto"]),
        (operations.select("tipo_operacion_sk", "naturaleza", "nombre_operacion"), ["naturaleza"]),
        (sources.select("fuente_sk", "cod_fuente", "fuente_tecnologia", "nombre_fuente"), ["cod_fuente"])]
    wanted = None if columns is None else list(columns)
    for dimension, key in dimensions:
        if wanted is None or set(wanted) & (set(dimension.columns) - set(key)):
            fact = fact.join(dimension, key)
    return fact if wanted is None else fact.select(*wanted)


#: Equal rows that one task numbers.
RUN = 1_000_000


def with_row_key(df: DataFrame, name: str) -> DataFrame:
    """Give every row a positive key that depends on its content alone.

    The key is a hash of all columns and of the row's number among its equals. So a reload gives
    equal tables equal keys, and a new row changes no other row's key. Rows are dealt out by content
    before equal ones are counted: nearly all differ, so counting them where they are read would hold
    a task's whole input in memory. A row repeated very often is one counted row until several tasks
    write it out again. Two of a billion rows share a key by chance about once in 20 loads.
    """
    columns = df.columns
    counted = df.repartition(*columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    few = counted.where(F.col("_n") <= RUN).withColumn("_run", F.lit(0).cast("long"))
    many = (counted.where(F.col("_n") > RUN).withColumn("_run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / RUN))))
            .repartition("_run", *columns))
    first = F.col("_run") * RUN + 1
    rows = few.unionByName(many).withColumn("_i", F.explode(F.sequence(first, F.least("_n", first + (RUN - 1)))))
    # The hash skips nulls, so where they are has to count as well.
    nulls = F.concat(*(F.when(F.col(c).isNull(), "0").otherwise("1") for c in columns))
    key = F.xxhash64(nulls, "_i", *columns).bitwiseAND(F.lit(2**63 - 1))
    return rows.select(*columns, F.greatest(key, F.lit(1).cast("long")).alias(name))
