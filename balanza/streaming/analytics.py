"""Aggregations over the event table: summaries, top terms, percentiles, time buckets.

Everything is a grouped aggregate with map-side partial aggregation; the only windows run on
already-aggregated counts. Percentiles use ``percentile_approx`` (mergeable sketches, relative
rank error 1/10000 by default) so no group is ever sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balanza.functions.dates import parse_event_time, seconds_between
from balanza.functions.text import fold_tokens, fold_tokens_py
from balanza.streaming.events import utc_day, utc_minute, valid_events

PERCENTILES = (50, 90, 95, 99)

# Dashboard top lists: field and how many values to show.
TOP_TERMS = (("canal", 10), ("grupo_tamanio", 5), ("tipo_transaccion", 10), ("cod_entidad", 10))


def event_summary(events: DataFrame) -> DataFrame:
    """One row: counts, amount, rejected, alerted, uncatalogued, first/last event time and rate."""
    g = events.agg(
        F.count(F.lit(1)).alias("n_eventos"),
        F.count_if(F.array_contains("tags", "_json_invalido")).alias("n_invalidos"),
        F.sum("monto").alias("monto_total"),
        F.count_if(F.col("estado") == "RECHAZADA").alias("rechazadas"),
        F.count_if(F.col("alerta").isNotNull()).alias("alertas"),
        F.count_if(F.array_contains("tags", "sin_catalogo")).alias("sin_catalogo"),
        F.min("event_time").alias("inicio"),
        F.max("event_time").alias("fin"))
    span = F.greatest(F.coalesce(seconds_between("inicio", "fin"), F.lit(0.0)), F.lit(1.0))
    return g.withColumn("eventos_por_segundo", F.col("n_eventos") / span)


def top_terms(events: DataFrame, fields: Sequence[tuple[str, int]] = TOP_TERMS, by: str | None = None) -> DataFrame:
    """Top values of several fields (ties by value) with their share of the field's total.

    Ranked by event count, or by the sum of column ``by`` when given (``n`` then holds that sum);
    null values are ignored.
    """
    measure = F.lit(1).cast("double") if by else F.lit(1)
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("campo"), F.col(f).cast("string").alias("valor"))
                                for f, _ in fields]))
    rows = valid_events(events).select(pairs.alias("p"), (F.col(by) if by else measure).alias("_m")).select("p.*", "_m")
    counts = (rows.filter(F.col("valor").isNotNull()).groupBy("campo", "valor")
              .agg((F.sum("_m") if by else F.count(F.lit(1))).alias("n")))
    limits = F.create_map(*[x for f, k in fields for x in (F.lit(f), F.lit(k))])
    by_field = Window.partitionBy("campo")
    ranked = counts.select("*", F.row_number().over(by_field.orderBy(F.col("n").desc_nulls_last(), F.col("valor"))).alias("rango"),
                           (F.col("n") / F.sum("n").over(by_field)).alias("share"))
    return (ranked.filter(F.col("rango") <= limits[F.col("campo")])
            .select("campo", F.col("rango").cast("int"), "valor", "n", "share"))


def latency_percentiles(events: DataFrame, ps: Sequence[int] = PERCENTILES, accuracy: int = 10000) -> DataFrame:
    """Latency percentiles over valid events, with the exact number of latencies."""
    lat = valid_events(events).filter(F.col("latencia_ingesta_ms").isNotNull())
    fractions = F.array(*[F.lit(p / 100.0) for p in ps])
    g = lat.agg(F.percentile_approx(F.col("latencia_ingesta_ms").cast("double"), fractions, accuracy).alias("v"),
                F.count(F.lit(1)).alias("n"))
    return g.select(F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("v").alias("valor_ms"))).alias("z"),
                    "n").select(F.col("z.p").cast("int").alias("p"), F.col("z.valor_ms").cast("double").alias("valor_ms"), "n")


def events_per_minute(events: DataFrame) -> DataFrame:
    """Events per UTC minute from the first to the last minute, empty minutes kept."""
    timed = events.filter(F.col("event_time").isNotNull())
    counts = timed.groupBy(utc_minute("event_time").alias("minuto")).agg(F.count(F.lit(1)).alias("n"))
    bounds = timed.agg(F.min(F.unix_seconds("event_time")).alias("a"), F.max(F.unix_seconds("event_time")).alias("b"))
    days = bounds.select(F.explode(F.sequence(F.floor(F.col("a") / 86400), F.floor(F.col("b") / 86400))).alias("d"), "a", "b")
    spine = (days.repartition("d").select(F.explode(F.sequence(F.col("d") * 1440, F.col("d") * 1440 + 1439)).alias("m"), "a", "b")
             .where("m >= floor(a / 60) AND m <= floor(b / 60)").select(F.timestamp_seconds(F.col("m") * 60).alias("minuto")))
    return spine.join(counts, "minuto", "left").select("minuto", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def windowed_latency(events: DataFrame, size: str = "1 minute", p: float = 0.95, accuracy: int = 10000) -> DataFrame:
    """Latency percentile per tumbling event-time window, with the exact count."""
    lat = valid_events(events).filter(F.col("event_time").isNotNull() & F.col("latencia_ingesta_ms").isNotNull())
    g = lat.groupBy(F.window("event_time", size).alias("w")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("latencia_ingesta_ms").cast("double"), p, accuracy).alias("p95_ms"))
    return g.select(F.col("w.start").alias("inicio_ventana"), "n", F.col("p95_ms").cast("double"))


def enrichment_coverage(events: DataFrame) -> DataFrame:
    """Valid events per size class and how many of them miss the bank dictionary."""
    return (valid_events(events).groupBy("grupo_tamanio")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.array_contains("tags", "sin_catalogo")).alias("sin_catalogo")))


def high_amount_alerts(events: DataFrame) -> DataFrame:
    """High-value alerts per UTC day and bank: count, amount and how many were rejected."""
    alerts = valid_events(events).filter((F.col("alerta") == "MONTO_ALTO") & F.col("event_time").isNotNull())
    return (alerts.groupBy(utc_day("event_time").alias("dia"), "cod_entidad")
            .agg(F.count(F.lit(1)).alias("n_alertas"), F.sum("monto").alias("monto_total"),
                 F.count_if(F.col("estado") == "RECHAZADA").alias("n_rechazadas")))


def event_times(events: DataFrame) -> DataFrame:
    """Event time read as ISO-8601 with offset, or as local time in Guayaquil, with the rule used."""
    instant, rule = parse_event_time("ts_origen")
    return valid_events(events).select("path", "offset", "shipped_at", "ts_origen",
                                       instant.alias("event_time"), rule.alias("formato"))


def place_search(events: DataFrame, query: str) -> DataFrame:
    """Valid events whose province or canton shares a token with ``query``, ignoring case and accents."""
    wanted = fold_tokens_py(query)
    tokens = F.concat(F.coalesce(fold_tokens("provincia"), F.array().cast("array<string>")),
                      F.coalesce(fold_tokens("canton"), F.array().cast("array<string>")))
    hit = F.arrays_overlap(tokens, F.array(*[F.lit(t) for t in wanted]).cast("array<string>")) if wanted else F.lit(False)
    return (valid_events(events).filter(F.coalesce(hit, F.lit(False)))
            .select("path", "offset", "shipped_at", "id_tx", "provincia", "canton"))
