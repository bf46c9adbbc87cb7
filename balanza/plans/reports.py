"""Report jobs: long-format figures for a person to read (section, label, measure, value)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balanza.operators import checks, olap
from balanza.operators.conform import PASIVO
from balanza.plans import loads
from balanza.plans.warehouse import Warehouse, loaded_events_path, loaded_warehouse
from balanza.session import run_dir
from balanza.sources.keyed import KeyedSet
from balanza.sources.tables import read_table
from balanza.streaming import analytics

REPORT_MONTH = "2026-05"
REPORT_YEAR = 2026
REPORT_COLUMNS = ["seccion", "etiqueta", "medida", "valor"]


def _long(df: DataFrame, section: str, label: Column, measures: list[str]) -> DataFrame:
    """Unpivot ``measures`` of ``df`` into (seccion, etiqueta, medida, valor)."""
    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("medida"), F.col(m).cast("double").alias("valor"))
                                for m in measures]))
    return df.select(F.lit(section).alias("seccion"), label.cast("string").alias("etiqueta"), pairs.alias("p")).select(
        "seccion", "etiqueta", "p.medida", "p.valor")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def olap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Period-end balances, delinquency by segment and year, size concentration and top banks."""
    wh = loaded_warehouse(spark, folder)
    cube = wh.cube
    kpi = olap.kpi_delinquency(cube)
    seg = olap.delinquency_by_segment_year(kpi, REPORT_YEAR)
    return _union([
        _long(olap.quarter_end_pivot(cube), "cierre_trimestral", F.col("etiqueta_trim"), ["activo_mm", "pasivo_mm"]),
        _long(seg, "morosidad", F.coalesce(F.col("segmento"), F.col("anio").cast("string")),
              ["cartera_improductiva", "cartera_bruta", "pct"]),
        _long(olap.size_concentration(cube, REPORT_MONTH), "concentracion", F.col("grupo_tamanio"),
              ["bancos", "pct_mercado"]),
        _long(olap.top_depositors(cube, REPORT_MONTH), "top_entidades",
              F.concat(F.col("rango").cast("string"), F.lit(" "), F.col("entidad")), ["captaciones_musd", "clientes"]),
    ])


def warehouse_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The post-load checks: table counts, orphans, source contribution, deposit reconciliation,
    bank history, hierarchy, time coverage, balance identity, constraints and agreement with a
    second build of the warehouse."""
    wh = loaded_warehouse(spark, folder)
    fact = wh.fact
    recon = checks.load_reconciliation(wh.rows, fact).filter(F.col("naturaleza") == PASIVO)
    history = checks.scd2_history(wh.versions).agg(
        F.countDistinct("cod_entidad").alias("entidades"), F.count(F.lit(1)).alias("versiones"))
    return _union([
        _long(checks.table_counts(wh.tables()), "01_conteos", F.col("tabla"), ["filas"]),
        _long(checks.fact_orphan_counts(fact, wh.calendar, wh.versions, wh.geography, wh.products,
                                        wh.operations, wh.sources), "02_huerfanos", F.col("clave"), ["huerfanos"]),
        _long(checks.source_contribution(fact, wh.sources, wh.catalog_rows()), "03_fuentes", F.col("cod_fuente"),
              ["filas", "saldo"]),
        _long(recon, "04_conciliacion_captaciones", F.col("extremo"), ["filas", "saldo"]),
        _long(history, "05_historia_scd2", F.lit("dim_entidad"), ["entidades", "versiones"]),
        _long(checks.hierarchy_profile(wh.geography), "06_jerarquia", F.col("region"), ["provincias", "cantones"]),
        _long(checks.time_coverage(wh.calendar), "07_cobertura_tiempo",
              F.concat_ws(" .. ", "primer_mes", "ultimo_mes"), ["cortes", "anios"]),
        _long(checks.balance_identity(fact), "08_cuadre_cartera", F.lit("ACTIVO"),
              ["filas_activo", "descuadradas", "diferencia_max"]),
        _long(checks.constraint_check(wh.versions, wh.geography, wh.products, wh.calendar, fact),
              "09_restricciones", F.concat_ws(".", "tabla", "regla"), ["violaciones"]),
        _long(implementation_diff(spark, folder), "10_otra_construccion", F.concat_ws(".", "comparacion", "clave"),
              ["valor_a", "valor_b"]),
    ])


def compare_builds(a: Warehouse, b: Warehouse) -> DataFrame:
    """Row counts per table and balance sums per nature of two warehouses, side by side."""
    counts = checks.compare_counts(checks.table_counts(a.tables()), checks.table_counts(b.tables()))
    amounts = checks.compare_amounts(a.fact, b.fact)
    return (counts.select(F.lit("filas").alias("comparacion"), F.col("tabla").alias("clave"),
                          F.col("filas_a").cast("decimal(38,2)").alias("valor_a"),
                          F.col("filas_b").cast("decimal(38,2)").alias("valor_b"), "estado")
            .unionByName(amounts.select(F.lit("saldo").alias("comparacion"), F.col("naturaleza").alias("clave"),
                                        F.col("saldo_a").alias("valor_a"), F.col("saldo_b").alias("valor_b"), "estado")))


def implementation_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the loaded warehouse, which conforms each distinct raw value once and joins the result
    back, with a second build that conforms names row by row. Counts and sums must agree exactly."""
    return compare_builds(loaded_warehouse(spark, folder),
                          Warehouse.from_folder(spark, folder, stage=True, conform_by_row=True))


def event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Event ingest report: totals, latency percentiles, top banks and channels by events, top banks
    by amount, hourly throughput."""
    events = spark.read.parquet(loaded_events_path(spark, folder))
    summary = analytics.event_summary(events)
    hourly = (events.filter(F.col("event_time").isNotNull())
              .groupBy(F.date_trunc("hour", "event_time").alias("hora")).agg(F.count(F.lit(1)).alias("eventos")))
    terms = analytics.top_terms(events, (("cod_entidad", 10), ("canal", 10)))
    amounts = analytics.top_terms(events, (("cod_entidad", 10),), by="monto")
    return _union([
        _long(summary, "totales", F.lit("eventos"),
              ["n_eventos", "n_invalidos", "monto_total", "rechazadas", "alertas", "sin_catalogo", "eventos_por_segundo"]),
        _long(analytics.latency_percentiles(events), "latencia_ms", F.concat(F.lit("p"), F.col("p").cast("string")),
              ["valor_ms", "n"]),
        _long(terms, "top", F.concat_ws(":", "campo", "valor"), ["n", "share"]),
        _long(amounts, "top_monto", F.concat_ws(":", "campo", "valor"), ["n", "share"]),
        _long(hourly, "throughput_hora", F.date_format("hora", "yyyy-MM-dd HH:00"), ["eventos"]),
    ])


def _ends(name: str, source: DataFrame, stored: DataFrame) -> DataFrame:
    """One control: the only value of ``source`` beside the only value of ``stored``."""
    both = source.toDF("origen").crossJoin(stored.toDF("destino"))  # one row each
    return both.select(F.lit(name).alias("control"), *(F.coalesce(c, F.lit(0)).cast("decimal(38,2)").alias(c) for c in both.columns))


def verify_ingest(deposits: DataFrame, fact: DataFrame, rejected: DataFrame, loans: DataFrame, documents: DataFrame,
                  lines: DataFrame, events: DataFrame) -> DataFrame:
    """Rows and balances of each source against what its store holds.

    ``rejected`` are the deposits that the fact load left out, for a failed rule or a missing key;
    ``documents`` hold the number of loan rows folded into them. ``estado`` is ``OK`` where both ends agree.
    """
    rows, balance = F.count(F.lit(1)), F.sum("saldo_total")
    kept = fact.select("saldo_total").unionByName(rejected.select("saldo_total"))
    out = _union([
        _ends("captaciones_filas", deposits.agg(rows), kept.agg(rows)),
        _ends("captaciones_saldo", deposits.agg(balance), kept.agg(balance)),
        _ends("cartera_csv_filas", loans.agg(rows), documents.agg(F.sum("n_copies"))),
        _ends("cartera_csv_saldo", loans.agg(F.sum("total_saldo")),
              documents.agg(F.sum(F.col("total_saldo") * F.col("n_copies").cast("decimal(18,0)")))),
        _ends("transacciones_filas", lines.agg(rows), events.agg(rows)),
        _ends("eventos_enriquecidos", events.agg(F.count_if(F.col("raw_line").isNull())),
              events.agg(F.count_if(F.col("raw_line").isNull() & ~F.array_contains("tags", "sin_catalogo")))),
    ])
    return out.withColumn("estado", F.when(F.col("origen") == F.col("destino"), "OK").otherwise("DIFIERE"))


def ingest_verification(spark: SparkSession, folder: str) -> DataFrame:
    """Check that rows and balances agree between the sources and the ingested stores, and how many
    events found their bank in the dictionary."""
    wh = loaded_warehouse(spark, folder)
    of_deposits = F.col("cod_fuente") == "F1_POSTGRES"
    orphans = wh.candidates.where("falta_entidad OR falta_geografia OR falta_producto")
    rejected = wh.rows.where("motivo_rechazo IS NOT NULL").select("cod_fuente", "saldo_total").unionByName(
        orphans.select("cod_fuente", "saldo_total"))
    loans = read_table(spark, folder, "loan_rows")
    documents = KeyedSet(spark, run_dir(spark, "ingest_verification"), ["doc_id"]).upsert(loads.loan_documents(loans))
    return verify_ingest(
        read_table(spark, folder, "deposit_rows").withColumnRenamed("saldo", "saldo_total"), wh.fact.where(of_deposits),
        rejected.where(of_deposits), loans, documents, read_table(spark, folder, "tx_lines"),
        spark.read.parquet(loaded_events_path(spark, folder)))
