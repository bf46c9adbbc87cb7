"""Runnable jobs: each takes a session and the folder holding the input tables and returns a DataFrame.

Jobs that publish data (staging loads, the fact, catalogs, keyed sets, streams) write under a new
run folder inside the shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balanza.functions.formats import ratio_half_up
from balanza.functions.text import bank_key, clean_text, legal_status, place_key, trade_name
from balanza.operators import checks, dimensions, facts, olap
from balanza.operators.conform import ACTIVO, NO_REGION, rejection_reason
from balanza.plans.warehouse import Warehouse, loaded_events_path, loaded_warehouse
from balanza.session import run_dir
from balanza.sources import storage
from balanza.sources.tables import read_table, table_path
from balanza.sources.workbook import raw_places
from balanza.streaming import analytics
from balanza.streaming.events import invalid_lines, utc_day, valid_events
from balanza.streaming.ingest import run_ingest
from balanza.streaming.ledger import read_ledger, start_ledger
from balanza.streaming.merge import finished
from balanza.streaming.poll import AuditLogPoller, health_summary
from balanza.streaming.windows import latency_by_period, read_windows, start_windowed_counts, start_windowed_latency

# Report parameters: the snapshot month of the monthly reports, the year of the segment view and
# the slice of the cube shown on the regional dashboard.
REPORT_MONTH = "2026-05"
REPORT_YEAR = 2026
TOP_K = 6
SLICE = {"region": "SIERRA", "etiqueta_trim": "2025-T4", "naturaleza": ACTIVO}
SEARCH_QUERY = "rio ñandu"
RETENTION_AS_OF = dt.datetime(2026, 5, 12, 12, 0, 0, tzinfo=dt.timezone.utc)
RETENTION_DAYS = 7


def _wh(spark: SparkSession, folder: str) -> Warehouse:
    """The staged warehouse of these inputs (loaded on first use in the session)."""
    return loaded_warehouse(spark, folder)


# ---------------------------------------------------------------- conforming and quality


def bank_name_conform(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw bank name seen in loans and deposits with its trade name, legal status and key."""
    wh = _wh(spark, folder)
    raw = (wh.deposits_raw.select("entidad").unionByName(wh.loan_csv.select("entidad"))
           .unionByName(wh.workbook_loans.select("entidad")).unionByName(wh.workbook_deposits.select("entidad"))
           .filter(F.col("entidad").isNotNull()).distinct())
    return raw.select(F.col("entidad").alias("nombre_entidad"), trade_name("entidad").alias("nombre_comercial"),
                      legal_status("entidad").alias("estado_entidad"), bank_key("entidad").alias("cod_entidad"))


def place_conform(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw (province, canton) pair with its cleaned names and geography code."""
    wh = _wh(spark, folder)
    cols = ["provincia", "canton"]
    raw = (wh.deposits_raw.select(*cols).unionByName(wh.loan_csv.select(*cols)).unionByName(raw_places(wh.sheets))
           .filter(F.col("provincia").isNotNull() & F.col("canton").isNotNull()).distinct())
    return raw.select("provincia", "canton", clean_text("provincia").alias("provincia_limpia"),
                      clean_text("canton").alias("canton_limpio"),
                      place_key(F.col("provincia"), F.col("canton")).alias("cod_geografia"))


def deposit_quality_split(spark: SparkSession, folder: str) -> DataFrame:
    """Staged deposits split into accepted rows (with average balance per client) and rejects."""
    d = read_table(spark, folder, "deposit_rows").withColumn("cod_entidad", bank_key("entidad"))
    d = d.withColumn("motivo_rechazo", rejection_reason(F.col("fecha_corte"), F.col("cod_entidad"), F.col("saldo")))
    avg = F.when(F.col("motivo_rechazo").isNull() & (F.col("numero_clientes") != 0),
                 F.bround(F.try_divide(F.col("saldo"), F.col("numero_clientes").cast("decimal(20,0)")), 2))
    return d.select("id_registro", "cod_entidad", "motivo_rechazo",
                    avg.cast("decimal(20,2)").alias("saldo_promedio_cliente"))


def loan_quality_split(spark: SparkSession, folder: str) -> DataFrame:
    """CSV loan rows with the rejection reason and the non-performing balance."""
    d = read_table(spark, folder, "loan_rows")
    return d.select("*", rejection_reason(F.col("fecha_corte"), bank_key("entidad"), F.col("total_saldo")).alias("motivo_rechazo"),
                    (F.col("no_devenga_intereses") + F.col("vencida")).cast("decimal(20,2)").alias("saldo_improductivo"))


def loan_row_delinquency(spark: SparkSession, folder: str) -> DataFrame:
    """Delinquency percentage of each accepted CSV loan row with a positive balance."""
    d = loan_quality_split(spark, folder).filter(F.col("motivo_rechazo").isNull() & (F.col("total_saldo") > 0))
    bad = F.coalesce("no_devenga_intereses", F.lit(0)) + F.coalesce("vencida", F.lit(0))
    return d.select("fecha_corte", "entidad", "provincia", "canton", "segmento", "total_saldo",
                    ratio_half_up(bad, F.col("total_saldo"), 4, 100).cast("double").alias("morosidad_pct"))


# ---------------------------------------------------------------- dimensions


def calendar_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Time dimension over the snapshot dates of the fact."""
    return _wh(spark, folder).calendar


def bank_size_class(spark: SparkSession, folder: str) -> DataFrame:
    """Pareto size class of every bank from all-period deposits."""
    return _wh(spark, folder).sizes


def bank_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Business profile of every bank from its dominant loan segment."""
    return _wh(spark, folder).profiles


def bank_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Provinces, cantons and coverage class of every bank."""
    return _wh(spark, folder).coverage


def bank_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 bank dimension."""
    return _wh(spark, folder).versions


def region_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Region of every province by majority of reported regions."""
    return _wh(spark, folder).regions


def principal_canton(spark: SparkSession, folder: str) -> DataFrame:
    """Principal canton flag per province by loan plus deposit volume."""
    return _wh(spark, folder).principal


def geography_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Geography dimension."""
    return _wh(spark, folder).geography


def product_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension."""
    return _wh(spark, folder).products.drop("producto_sk")


def enrichment_snapshot(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish the stream's enrichment dictionary from the current bank versions.

    ``target`` is the folder that the ingest stream reads its dictionary from. Each dictionary is a
    new version there: a running stream finishes its batch with the old one and takes the new one for
    the next. Without any current bank version the job fails, and the published dictionary stays.
    """
    snap = dimensions.current_snapshot(_wh(spark, folder).versions)
    if snap.isEmpty():
        raise RuntimeError("no current bank version: the enrichment dictionary would be empty")
    version = storage.new_version(spark, target or run_dir(spark, "enrichment_snapshot"))
    snap.coalesce(1).write.parquet(version)
    return spark.read.parquet(version)


def published_dictionary_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the current bank classes where the ingest stream reads them, then run the stream; returns
    the valid events with the classes they got."""
    root = run_dir(spark, "published_dictionary_enrichment")
    enrichment_snapshot(spark, folder, f"{root}/dictionary")
    found = run_ingest(spark, table_path(folder, "tx_lines"), f"{root}/dictionary", f"{root}/events", f"{root}/_checkpoint")
    return valid_events(found).select("path", "offset", "shipped_at", "id_tx", "cod_entidad", "grupo_tamanio", "perfil_negocio")


# ---------------------------------------------------------------- keys and facts


def _loans_with_region(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    loans = wh.loan_csv.withColumn("cod_geografia", place_key(F.col("provincia"), F.col("canton")))
    geo = wh.geography_by_code.select("cod_geografia", F.col("region").alias("_region"), F.lit(True).alias("_hit"))
    return loans.join(geo, "cod_geografia", "left")


def loan_region_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """CSV loan rows with their geography code and region (NO DEFINIDA when unmatched)."""
    return _loans_with_region(spark, folder).select(
        "fecha_corte", "entidad", "provincia", "canton", "segmento", "total_saldo", "cod_geografia",
        F.coalesce("_region", F.lit(NO_REGION)).alias("region"))


def point_in_time_bank(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted balance rows with the bank version valid on their date (or flagged without one)."""
    wh = _wh(spark, folder)
    pit = facts.point_in_time(facts.accepted(wh.rows), wh.versions)
    return pit.select("naturaleza", "fecha_corte", "cod_entidad", "nombre_entidad", "version",
                      "nombre_comercial", "sin_version")


def orphan_split(spark: SparkSession, folder: str) -> DataFrame:
    """Fact candidates lacking a time, bank, place or product key, per nature and missing key."""
    return facts.orphan_counts(_wh(spark, folder).candidates, _wh(spark, folder).calendar)


def star_cube(spark: SparkSession, folder: str) -> DataFrame:
    """The denormalised cube."""
    return _wh(spark, folder).cube


# ---------------------------------------------------------------- OLAP


def kpi_delinquency(spark: SparkSession, folder: str) -> DataFrame:
    """Gross and non-performing loans and delinquency percentage by year, month, bank, size and segment."""
    cube = _wh(spark, folder).cube_of("anio", "anio_mes", "entidad", "grupo_tamanio", "subfamilia", "naturaleza", "saldo_total",
                                      "saldo_improductivo")
    return olap.kpi_delinquency(cube)


def kpi_intermediation(spark: SparkSession, folder: str) -> DataFrame:
    """Loans, deposits and loan-to-deposit ratio by year, month, bank, region and province."""
    cube = _wh(spark, folder).cube_of("anio", "anio_mes", "entidad", "region", "provincia", "naturaleza", "saldo_total")
    return olap.kpi_intermediation(cube)


def kpi_market_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share and rank of each bank-province balance within its month and nature."""
    cube = _wh(spark, folder).cube_of("anio_mes", "naturaleza", "region", "provincia", "entidad", "saldo_total")
    return olap.kpi_market_share(cube)


def kpi_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """System balance per month and nature with the previous month's balance and the change."""
    cube = _wh(spark, folder).cube_of("anio_mes", "naturaleza", "saldo_total")
    return olap.kpi_evolution(cube)


def hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Loans and deposits of the report month by canton, with province, region and grand totals."""
    cube = _wh(spark, folder).cube_of("anio_mes", "region", "provincia", "canton", "naturaleza", "saldo_total")
    return olap.hierarchy_rollup(cube, REPORT_MONTH)


def quarter_end_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Quarter-end balances in billions, one column per nature."""
    cube = _wh(spark, folder).cube_of("es_fin_trimestre", "etiqueta_trim", "naturaleza", "saldo_total")
    return olap.quarter_end_pivot(cube)


def delinquency_by_segment_year(spark: SparkSession, folder: str) -> DataFrame:
    """Delinquency as a ratio of sums per credit segment for the report year, and per year."""
    return olap.delinquency_by_segment_year(kpi_delinquency(spark, folder), REPORT_YEAR)


def size_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Banks and share of deposits per size class in the report month."""
    cube = _wh(spark, folder).cube_of("anio_mes", "naturaleza", "grupo_tamanio", "entidad", "saldo_total")
    return olap.size_concentration(cube, REPORT_MONTH)


def top_depositors(spark: SparkSession, folder: str) -> DataFrame:
    """The banks with the largest deposits in the report month, with client totals."""
    cube = _wh(spark, folder).cube_of("anio_mes", "naturaleza", "entidad", "grupo_tamanio", "saldo_total", "numero_clientes")
    return olap.top_depositors(cube, REPORT_MONTH, TOP_K)


def cube_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Gross and non-performing loans per month and bank for one region and quarter."""
    cube = _wh(spark, folder).cube_of(*SLICE, "anio_mes", "entidad", "saldo_total", "saldo_improductivo")
    return olap.cube_slice(cube, **SLICE)


def monthly_balance_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Balance and rows per calendar month, empty months kept."""
    cube = _wh(spark, folder).cube_of("fecha", "saldo_total")
    return olap.monthly_balance_histogram(cube)


def nonperforming_by_family(spark: SparkSession, folder: str) -> DataFrame:
    """Non-performing balance per product family over all months, largest first."""
    cube = _wh(spark, folder).cube_of("familia", "saldo_improductivo")
    return olap.nonperforming_by_family(cube)


def amount_format_report(spark: SparkSession, folder: str) -> DataFrame:
    """Deposits per region at the latest snapshot, in millions, formatted for a Spanish report."""
    wh = _wh(spark, folder)
    return olap.deposits_by_region_report(wh.fact, wh.geography_by_code)


# ---------------------------------------------------------------- checks


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each warehouse table."""
    return checks.table_counts(_wh(spark, folder).tables())


def fact_orphan_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose key matches no dimension row, per key."""
    wh = _wh(spark, folder)
    return checks.fact_orphan_counts(wh.fact, wh.calendar, wh.versions, wh.geography, wh.products,
                                     wh.operations, wh.sources)


def source_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows and balance per data source; the catalog source reports its catalog rows."""
    wh = _wh(spark, folder)
    return checks.source_contribution(wh.fact, wh.sources, wh.catalog_rows())


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and balance per nature at the source end, the fact end and their difference."""
    wh = _wh(spark, folder)
    return checks.load_reconciliation(wh.rows, wh.fact)


def scd2_history(spark: SparkSession, folder: str) -> DataFrame:
    """All versions of banks that have more than one."""
    return checks.scd2_history(_wh(spark, folder).versions)


def hierarchy_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct provinces and cantons per region of the geography dimension."""
    return checks.hierarchy_profile(_wh(spark, folder).geography)


def time_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """First and last month, snapshots and distinct years of the time dimension."""
    return checks.time_coverage(_wh(spark, folder).calendar)


def balance_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Loan fact rows whose total differs from the sum of its parts by more than five cents."""
    return checks.balance_identity(_wh(spark, folder).fact)


def constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Not-null, unique and non-negative rule violations of the warehouse tables."""
    wh = _wh(spark, folder)
    return checks.constraint_check(wh.versions, wh.geography, wh.products, wh.calendar, wh.fact)


# ---------------------------------------------------------------- events


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tx_lines")


def events(spark: SparkSession, folder: str) -> DataFrame:
    """The event table built from all shipped lines (same transform as the stream), written once
    per session and input snapshot and read back."""
    return spark.read.parquet(loaded_events_path(spark, folder))


def transaction_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the checkpointed ingest stream over every shipped line and return the event table."""
    root = run_dir(spark, "transaction_stream_ingest")
    return run_ingest(spark, table_path(folder, "tx_lines"), table_path(folder, "bank_lookup"),
                      f"{root}/events", f"{root}/_checkpoint")


def followed_ledger(spark: SparkSession, source: str, root: str) -> str:
    """Bring the ledger under ``root`` up to date with the shipped lines in ``source``; returns its folder."""
    finished(start_ledger(spark, table_path(source, "tx_lines"), f"{root}/ledger", f"{root}/_checkpoint"))
    return f"{root}/ledger"


def transaction_ledger(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every transaction once, with its first delivery. Runs over the same ``root`` continue one ledger."""
    return read_ledger(spark, followed_ledger(spark, folder, root or run_dir(spark, "transaction_ledger")))


def stream_invalid_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the quarantine table of invalid lines."""
    target = run_dir(spark, "stream_invalid_lines")
    invalid_lines(_lines(spark, folder)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def event_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary of the event table: counts, amount, alerts, span and rate."""
    return analytics.event_summary(events(spark, folder))


def event_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Top channels, size classes, transaction types and banks by event count, with shares."""
    return analytics.top_terms(events(spark, folder))


def latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest latency p50, p90, p95 and p99 over valid events, with the exact count."""
    return analytics.latency_percentiles(events(spark, folder))


def events_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Events per UTC minute of event time, empty minutes kept."""
    return analytics.events_per_minute(events(spark, folder))


def windowed_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming 10-second window counts with a checkpoint; returns the final result table."""
    root = run_dir(spark, "windowed_throughput")
    finished(start_windowed_counts(spark, loaded_events_path(spark, folder), f"{root}/result", f"{root}/_checkpoint"))
    return read_windows(spark, f"{root}/result")


def latency_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Ingest latency percentiles of every UTC hour and day, from stored sketches of each minute.

    The sketches outlive the events. Runs over the same ``root`` continue one history.
    """
    root = root or run_dir(spark, "latency_history")
    finished(start_windowed_latency(spark, loaded_events_path(spark, folder), f"{root}/minutes", f"{root}/_checkpoint"))
    return latency_by_period(read_windows(spark, f"{root}/minutes"), {"hora": 3600, "dia": 86400}, (50, 95, 99))


def windowed_latency_p95(spark: SparkSession, folder: str) -> DataFrame:
    """p95 ingest latency per one-minute event-time window."""
    return analytics.windowed_latency(events(spark, folder))


def enrichment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events per size class and how many miss the bank dictionary."""
    return analytics.enrichment_coverage(events(spark, folder))


def folded_place_search(spark: SparkSession, folder: str) -> DataFrame:
    """Events whose province or canton matches the search tokens, ignoring case and accents."""
    return analytics.place_search(events(spark, folder), SEARCH_QUERY)


def event_time_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Event times read as ISO-8601 with offset or as local Guayaquil time, with the rule used."""
    return analytics.event_times(events(spark, folder))


def high_amount_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """High-value alerts per UTC day and bank: count, amount and rejected."""
    return analytics.high_amount_alerts(events(spark, folder))


def event_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid events partitioned by UTC day, drop the day partitions past retention, count the rest.

    A day rolls over at the next midnight and expires ``RETENTION_DAYS`` later.
    """
    root = run_dir(spark, "event_retention")
    timed = valid_events(events(spark, folder)).filter(F.col("event_time").isNotNull())
    timed.withColumn("dia", utc_day("event_time")).write.mode("overwrite").partitionBy("dia").parquet(root)
    for name in storage.list_children(spark, root):
        if name.startswith("dia="):
            day = dt.date.fromisoformat(name[4:])
            expires = dt.datetime.combine(day + dt.timedelta(days=RETENTION_DAYS + 1), dt.time(0), dt.timezone.utc)
            if expires <= RETENTION_AS_OF:
                storage.remove_own_folder(spark, f"{root}/{name}")
    if not any(n.startswith("dia=") for n in storage.list_children(spark, root)):
        return spark.createDataFrame([], "dia date, n_events long")
    kept = spark.read.parquet(root)
    return kept.groupBy("dia").agg(F.count(F.lit(1)).alias("n_events"))


# ---------------------------------------------------------------- audit log


def audit_log_poll(spark: SparkSession, folder: str) -> DataFrame:
    """Poll the audit log from an empty mark until caught up; returns the upserted runs."""
    poller = AuditLogPoller(spark, run_dir(spark, "audit_log_poll"))
    return poller.poll_until_caught_up(read_table(spark, folder, "audit_runs"))


def load_health_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Runs per process and load health with rows read and rejected and total duration."""
    return health_summary(audit_log_poll(spark, folder))


# ---------------------------------------------------------------- load figures


def fact_rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the fact load rejects, per nature, source and reason (quality rule or missing key).

    Together with the fact's row count this accounts for every input row: read = written + rejected.
    """
    return facts.rejects_by_reason(_wh(spark, folder).rows, _wh(spark, folder).candidates)


def deposit_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted and rejected staged deposits, rejects per reason."""
    split = deposit_quality_split(spark, folder)
    return split.groupBy(F.coalesce("motivo_rechazo", F.lit("aceptada")).alias("resultado")).agg(
        F.count(F.lit(1)).alias("filas"))


def unmatched_loan_places(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (province, canton) of CSV loans whose geography code is null or matches no geography row."""
    return (_loans_with_region(spark, folder).filter(F.col("_hit").isNull())
            .select("provincia", "canton").distinct())


def bank_version_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Per bank and month, the version the fact used, its trade name and legal status, and its rows:
    shows when a bank changed name or entered liquidation and which facts carry each version."""
    wh = _wh(spark, folder)
    used = wh.fact.groupBy("cod_entidad", "version", F.date_format("fecha", "yyyy-MM").alias("anio_mes")).agg(
        F.count(F.lit(1)).alias("filas"), F.sum("saldo_total").cast("decimal(38,2)").alias("saldo"))
    names = wh.versions.select("cod_entidad", "version", "nombre_comercial", "estado_entidad")
    return used.join(names, ["cod_entidad", "version"], "left").select(
        "cod_entidad", "anio_mes", "version", "nombre_comercial", "estado_entidad", "filas", "saldo")


def alert_rate_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and channel: valid events, share alerted as high value and share rejected."""
    valid = valid_events(events(spark, folder)).filter(F.col("event_time").isNotNull())
    g = valid.groupBy(utc_day("event_time").alias("dia"), "canal").agg(
        F.count(F.lit(1)).alias("eventos"),
        F.count_if(F.col("alerta").isNotNull()).alias("alertas"),
        F.count_if(F.col("estado") == "RECHAZADA").alias("rechazadas"))
    return g.select("dia", "canal", "eventos", (F.col("alertas") / F.col("eventos")).alias("tasa_alerta"),
                    (F.col("rechazadas") / F.col("eventos")).alias("tasa_rechazo"))
