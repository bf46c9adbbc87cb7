"""Dimension builders.

Each builder aggregates the conformed balance rows first (partial aggregation runs map-side, so a
bank holding a large share of the rows costs no more than any other), and only the aggregated,
dimension-sized result meets a window. Windows without a partition key are used only on such
results (one row per bank, per place or per product), never on fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balanza.functions.dates import date_key
from balanza.functions.rules import band
from balanza.functions.text import business_key, place_key, strip_accents
from balanza.operators.conform import (ACTIVO, NO_REGION, PASIVO, SOURCE_CATALOGS, SOURCE_CSV,
                                       SOURCE_DEPOSITS, SOURCE_WORKBOOK)

# Spanish month names, January to December, as printed in reports.
MONTH_NAMES = ["Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio", "Agosto",
               "Septiembre", "Octubre", "Noviembre", "Diciembre"]

# Term-deposit labels (accents stripped, exact case) and their day ranges; other deposit types are
# demand deposits.
TERM_DEPOSIT_DAYS = {
    "De 1 a 30 dias": (1, 30),
    "De 31 a 90 dias": (31, 90),
    "De 91 a 180 dias": (91, 180),
    "De 181 A 360 dias": (181, 360),
    "De mas De 361 dias": (361, None),
}

# Credit segments grouped into business profiles, in tie-break order; EDUCATIVO counts only in the total.
PROFILE_GROUPS = [
    ("MICROFINANZAS", ["MICROCREDITO"]),
    ("CONSUMO", ["CONSUMO"]),
    ("COMERCIAL", ["PRODUCTIVO"]),
    ("VIVIENDA", ["INMOBILIARIO", "VIVIENDA INTERES PUBLICO"]),
]

END_OF_TIME = "9999-12-31"


def _has_key(c: str = "cod_entidad") -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def bank_stats(rows: DataFrame) -> DataFrame:
    """One pass over the balance rows: per bank, all-period deposit volume, loan sums per profile
    group and in total, and distinct provinces and canton names. Size class, profile and coverage
    are all derived from this one aggregate."""
    seg = F.col("producto")
    loan = F.col("naturaleza") == ACTIVO
    group_sums = [F.sum(F.when(loan & seg.isin(*members), F.col("saldo_total"))).alias(f"_g_{name}")
                  for name, members in PROFILE_GROUPS]
    return (rows.filter(_has_key()).groupBy("cod_entidad").agg(
        F.sum(F.when(F.col("naturaleza") == PASIVO, F.col("saldo_total"))).alias("volumen"),
        *group_sums,
        F.sum(F.when(loan, F.col("saldo_total"))).alias("_loans"),
        F.countDistinct("provincia").alias("_np"),
        F.countDistinct("canton").alias("_nc")))


def size_class(stats: DataFrame) -> DataFrame:
    """Pareto size class from all-period deposits (``stats`` from :func:`bank_stats`): the running
    share (including the bank itself, banks sorted by volume descending, then by key) up to 0.70 is
    GRANDE, up to 0.90 MEDIANO, otherwise, or without deposits (of its own or of any bank), PEQUENO."""
    ordered = Window.orderBy(F.col("volumen").desc(), F.col("cod_entidad"))
    running = F.sum("volumen").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("volumen").over(Window.partitionBy(F.lit(1)))
    ranked = (stats.filter(F.col("volumen").isNotNull()).select("cod_entidad", "volumen")
              .withColumn("participacion_acum", F.try_divide(running.cast("double"), total.cast("double"))))
    out = stats.select("cod_entidad").join(ranked, "cod_entidad", "left")
    share = F.col("participacion_acum")
    return out.select(
        "cod_entidad",
        F.col("volumen").cast("decimal(38,2)").alias("volumen"),
        share.alias("participacion_acum"),
        F.when(share <= 0.70, "GRANDE").when(share <= 0.90, "MEDIANO").otherwise("PEQUENO").alias("grupo_tamanio"))


def business_profile(stats: DataFrame) -> DataFrame:
    """Dominant loan segment group at a share of at least one half, else MIXTO (``stats`` from
    :func:`bank_stats`)."""
    total = F.col("_loans")
    shares = {name: F.col(f"_g_{name}").cast("double") / total.cast("double") for name, _ in PROFILE_GROUPS}
    best = F.greatest(*shares.values())
    choice = F.lit("MIXTO")
    for name, _ in reversed(PROFILE_GROUPS):
        choice = F.when(shares[name] == best, F.lit(name)).otherwise(choice)
    profile = F.when(total.isNull() | (total == 0), "MIXTO").when(best >= 0.5, choice).otherwise("MIXTO")
    return stats.select("cod_entidad", F.coalesce(profile, F.lit("MIXTO")).alias("perfil_negocio"))


def coverage(stats: DataFrame) -> DataFrame:
    """Distinct provinces and canton names per bank; up to 4 provinces LOCAL, up to 14 REGIONAL,
    else NACIONAL (``stats`` from :func:`bank_stats`)."""
    n_prov = F.coalesce("_np", F.lit(0))
    return stats.select(
        "cod_entidad",
        n_prov.cast("smallint").alias("num_provincias"),
        F.coalesce("_nc", F.lit(0)).cast("smallint").alias("num_cantones"),
        band(n_prov, [4, 14], ["LOCAL", "REGIONAL", "NACIONAL"]).alias("cobertura_geo"))


BANK_NAME = ["cod_entidad", "nombre_entidad", "nombre_comercial", "estado_entidad"]


def name_starts(rows: DataFrame) -> DataFrame:
    """First date on which each (trade name, status, cleaned raw name) of a bank is observed."""
    return (rows.filter(_has_key() & F.col("fecha_corte").isNotNull() & F.col("entidad").isNotNull())
            .groupBy(*BANK_NAME).agg(F.min("fecha_corte").alias("fecha_inicio_vig")))


def version_intervals(starts: DataFrame) -> DataFrame:
    """Numbered versions with their validity, from the first dates of a bank's names.

    Within a bank, versions are numbered by start date, then name; a version ends the day before
    the next starts (an equal start gives an empty interval) and the last runs to 9999-12-31.
    """
    w = Window.partitionBy("cod_entidad").orderBy("fecha_inicio_vig", "nombre_entidad")
    nxt = F.lead("fecha_inicio_vig").over(w)
    return starts.select(
        "*",
        F.row_number().over(w).cast("smallint").alias("version"),
        F.coalesce(F.date_sub(nxt, 1), F.lit(END_OF_TIME).cast("date")).alias("fecha_fin_vig"),
        nxt.isNull().alias("es_vigente"))


def bank_versions(rows: DataFrame, sizes: DataFrame, profiles: DataFrame, cover: DataFrame) -> DataFrame:
    """Type 2 bank dimension: a version per first-seen name (``name_starts``, ``version_intervals``).

    Size, profile and coverage are shared by all versions of a bank.
    """
    attrs = sizes.select("cod_entidad", "grupo_tamanio").join(profiles, "cod_entidad").join(cover, "cod_entidad")
    out = version_intervals(name_starts(rows)).join(attrs, "cod_entidad", "left")
    return out.select(
        F.row_number().over(Window.orderBy("cod_entidad", "version")).cast("int").alias("entidad_sk"),
        "cod_entidad", "version", "nombre_entidad", "nombre_comercial", "estado_entidad",
        "fecha_inicio_vig", "fecha_fin_vig", "es_vigente", "grupo_tamanio", "perfil_negocio",
        "cobertura_geo", "num_provincias", "num_cantones")


def region_by_province(rows: DataFrame) -> DataFrame:
    """Most frequent reported region per province (deposit rows, repeats counted; ties to the
    smallest name), or NO DEFINIDA with the unknown-member flag when none is reported."""
    provinces = rows.filter(F.col("provincia").isNotNull()).select("provincia").distinct()
    votes = (rows.filter((F.col("naturaleza") == PASIVO) & F.col("provincia").isNotNull()
                         & F.col("region").isNotNull())
             .groupBy("provincia", "region").count()
             .groupBy("provincia")
             .agg(F.min_by("region", F.struct((-F.col("count")).alias("n"), F.col("region").alias("r")))
                  .alias("moda")))
    out = provinces.join(votes, "provincia", "left")
    return out.select("provincia", F.coalesce("moda", F.lit(NO_REGION)).alias("region"),
                      F.col("moda").isNull().alias("es_registro_desconocido"))


def place_stats(rows: DataFrame) -> DataFrame:
    """One pass per (province, canton): loans plus deposits volume, all months, and the number of
    distinct cleaned raw bank names seen there."""
    return (rows.filter(F.col("provincia").isNotNull() & F.col("canton").isNotNull())
            .groupBy("provincia", "canton")
            .agg(F.sum("saldo_total").cast("decimal(38,2)").alias("volumen"),
                 F.countDistinct("nombre_entidad").alias("n_ent")))


def principal_canton(stats: DataFrame) -> DataFrame:
    """Exactly one principal canton per province: the largest volume, ties to the smallest canton
    name (``stats`` from :func:`place_stats`)."""
    w = Window.partitionBy("provincia").orderBy(F.col("volumen").desc_nulls_last(), F.col("canton"))
    return stats.select("provincia", "canton", "volumen", (F.row_number().over(w) == 1).alias("es_canton_principal"))


def geography(stats: DataFrame, regions: DataFrame, principal: DataFrame) -> DataFrame:
    """Geography dimension: one row per cleaned (province, canton) of ``stats``."""
    out = (stats.select("provincia", "canton", "n_ent").join(regions, "provincia", "left")
           .join(principal.select("provincia", "canton", "es_canton_principal"), ["provincia", "canton"], "left"))
    code = place_key(F.col("provincia"), F.col("canton"))
    out = out.select("*", code.alias("cod_geografia"))
    return out.select(
        F.row_number().over(Window.orderBy("cod_geografia", "provincia", "canton")).cast("int").alias("geografia_sk"),
        "cod_geografia", "provincia", "canton", "region",
        band(F.col("n_ent"), [3, 9], ["BAJA", "MEDIA", "ALTA"]).alias("nivel_bancarizacion"),
        F.col("n_ent").cast("smallint").alias("num_entidades_presentes"),
        F.coalesce("es_canton_principal", F.lit(False)).alias("es_canton_principal"),
        "es_registro_desconocido")


def products(rows: DataFrame) -> DataFrame:
    """Product dimension: loan segments ordered from 1, deposit types ordered from 100. ``producto_sk``
    numbers all products in that order, loans first where it ties."""
    loans = (rows.filter((F.col("naturaleza") == ACTIVO) & F.col("producto").isNotNull())
             .select("producto").distinct())
    loan_products = loans.select(
        F.concat(F.lit("CRED_"), business_key("producto")).alias("cod_producto"),
        F.col("producto").alias("nombre_producto"),
        F.lit("CARTERA").alias("familia"),
        F.concat(F.lit("CREDITO "), F.col("producto")).alias("subfamilia"),
        F.lit(None).cast("string").alias("cuenta_contable"),
        F.lit(False).alias("es_a_la_vista"),
        F.lit(None).cast("smallint").alias("plazo_dias_min"),
        F.lit(None).cast("smallint").alias("plazo_dias_max"),
        F.row_number().over(Window.orderBy("producto")).cast("smallint").alias("orden_presentacion"))
    deposits = (rows.filter((F.col("naturaleza") == PASIVO) & F.col("producto").isNotNull())
                .groupBy("producto").agg(F.min("cuenta_contable").alias("cuenta_contable")))
    label = strip_accents("producto")
    lo, hi = F.lit(None).cast("smallint"), F.lit(None).cast("smallint")
    for name, (a, b) in TERM_DEPOSIT_DAYS.items():
        lo = F.when(label == name, F.lit(a).cast("smallint")).otherwise(lo)
        hi = F.when(label == name, F.lit(b).cast("smallint")).otherwise(hi)
    is_term = label.isin(*TERM_DEPOSIT_DAYS)
    deposit_products = deposits.select(
        F.concat(F.lit("DEP_"), business_key("producto")).alias("cod_producto"),
        F.col("producto").alias("nombre_producto"),
        F.lit("DEPOSITO").alias("familia"),
        F.when(is_term, "PLAZO FIJO").otherwise("A LA VISTA").alias("subfamilia"),
        "cuenta_contable",
        (~is_term).alias("es_a_la_vista"),
        lo.alias("plazo_dias_min"), hi.alias("plazo_dias_max"),
        (F.row_number().over(Window.orderBy("producto")) + 99).cast("smallint").alias("orden_presentacion"))
    return loan_products.unionByName(deposit_products).withColumn(
        "producto_sk", F.row_number().over(Window.orderBy("orden_presentacion", "familia", "nombre_producto")))


def calendar(dates: DataFrame, date_col: str = "fecha") -> DataFrame:
    """Time dimension: one row per distinct observed date. Quarter-end, year-end and fiscal-close
    flags test the month only."""
    d = F.col("fecha")
    month = F.month(d)
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    name = F.element_at(names, month)
    return (dates.select(F.col(date_col).alias("fecha")).filter(d.isNotNull()).distinct().select(
        date_key(d).alias("tiempo_sk"),
        d.alias("fecha"),
        F.year(d).cast("smallint").alias("anio"),
        F.when(month <= 6, 1).otherwise(2).cast("smallint").alias("semestre"),
        F.quarter(d).cast("smallint").alias("trimestre"),
        month.cast("smallint").alias("mes"),
        F.dayofmonth(d).cast("smallint").alias("dia_del_mes"),
        name.alias("nombre_mes"),
        F.substring(name, 1, 3).alias("nombre_mes_corto"),
        F.date_format(d, "yyyy-MM").alias("anio_mes"),
        F.concat(F.year(d).cast("string"), F.lit("-T"), F.quarter(d).cast("string")).alias("etiqueta_trim"),
        month.isin(3, 6, 9, 12).alias("es_fin_trimestre"),
        (month == 12).alias("es_fin_anio"),
        (month == 12).alias("es_cierre_fiscal")))


def static_dims(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """The two operation types and the four data sources, marked for broadcast.

    Their size is unknown to the planner, which would else deal all fact rows by one of these few keys.
    """
    operations = spark.createDataFrame(
        [(1, "COL", "COLOCACION", ACTIVO, "Cartera de credito (activo)"),
         (2, "CAP", "CAPTACION", PASIVO, "Depositos del publico (pasivo)")],
        "tipo_operacion_sk int, cod_operacion string, nombre_operacion string, naturaleza string, descripcion string")
    sources = spark.createDataFrame(
        [(1, SOURCE_DEPOSITS, "Captaciones banca privada", "RELACIONAL", "PostgreSQL", "TABLA", "Depositos por canton"),
         (2, SOURCE_CATALOGS, "Catalogos maestros", "RELACIONAL", "MySQL", "TABLA", "Entidades, geografia y productos"),
         (3, SOURCE_WORKBOOK, "Colocaciones 2024-2025", "ARCHIVO", "Excel XLSX", "XLSX", "Cartera por segmento"),
         (4, SOURCE_CSV, "Colocaciones 2026", "ARCHIVO", "CSV", "CSV", "Cartera por segmento, separada por ;")],
        "fuente_sk int, cod_fuente string, nombre_fuente string, tipo_tecnologia string, fuente_tecnologia string, "
        "formato_archivo string, descripcion string")
    return F.broadcast(operations), F.broadcast(sources)


def current_snapshot(versions: DataFrame) -> DataFrame:
    """Current bank versions as the enrichment dictionary: key to size class and profile."""
    return (versions.filter(F.col("es_vigente"))
            .select("cod_entidad", "grupo_tamanio", "perfil_negocio"))
