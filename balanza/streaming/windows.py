"""Counts and latency summaries of event-time windows, kept by a stream in one part per UTC day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from balanza.sources.parts import PartTable
from balanza.streaming.events import utc_day
from balanza.streaming.merge import start_merge

#: Size parameter of the latency sketches: ranks are off by less than 0.4 % with 99 % confidence, at up to 30 KB a window.
SKETCH = 1000
_WINDOW = ["inicio_ventana", "fin_ventana"]


def _follow(spark: SparkSession, events_path: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(spark.read.parquet(events_path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(events_path).where("event_time IS NOT NULL")


def _start(rows: DataFrame, result: str, size: str, measures: dict[str, Column], combine: dict[str, Column], checkpoint: str,
           available_now: bool, processing_time: str | None) -> StreamingQuery:
    def summarise(batch: DataFrame) -> DataFrame:
        found = batch.groupBy(F.window("event_time", size).alias("w")).agg(*(how.alias(c) for c, how in measures.items()))
        return found.select(F.col("w.start").alias(_WINDOW[0]), F.col("w.end").alias(_WINDOW[1]), *measures)

    return start_merge(rows, PartTable(rows.sparkSession, result), summarise, _WINDOW, combine, utc_day(_WINDOW[0]).cast("string"),
                       checkpoint, available_now, processing_time)


def start_windowed_counts(spark: SparkSession, events_path: str, result: str, checkpoint: str, size: str = "10 seconds",
                          available_now: bool = True, processing_time: str | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Event counts per tumbling event-time window (column ``n``)."""
    rows = _follow(spark, events_path, max_files_per_trigger)
    return _start(rows, result, size, {"n": F.count(F.lit(1))}, {"n": F.sum("n")}, checkpoint, available_now, processing_time)


def start_windowed_latency(spark: SparkSession, events_path: str, result: str, checkpoint: str, size: str = "1 minute",
                           available_now: bool = True, processing_time: str | None = None,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """A mergeable sketch of the ingest latencies of valid events per window, with their number ``n``.

    The sketches are small and stay when the events are deleted.
    """
    rows = _follow(spark, events_path, max_files_per_trigger).where("raw_line IS NULL AND latencia_ingesta_ms IS NOT NULL")
    measures = {"n": F.count(F.lit(1)), "latencias": F.kll_sketch_agg_bigint(F.col("latencia_ingesta_ms").cast("long"), SKETCH)}
    combine = {"n": F.sum("n"), "latencias": F.kll_merge_agg_bigint("latencias", SKETCH)}
    return _start(rows, result, size, measures, combine, checkpoint, available_now, processing_time)


def read_windows(spark: SparkSession, result: str) -> DataFrame:
    """The windows kept so far; before the first batch none, with a count column."""
    found = PartTable(spark, result).read()
    return spark.createDataFrame([], "inicio_ventana timestamp, fin_ventana timestamp, n long") if found is None else found


def latency_by_period(windows: DataFrame, periods: dict[str, int], ps: Sequence[int]) -> DataFrame:
    """Latency percentiles of longer periods, answered from window sketches alone.

    ``periods`` gives each level's name and length in seconds, counted from the UTC epoch. One row
    per (nivel, inicio, p) with the exact number of latencies ``n`` and ``valor_ms``.
    """
    level = F.explode(F.array(*(F.struct(F.lit(name).alias("nivel"), F.lit(s).alias("s")) for name, s in periods.items())))
    start = F.timestamp_seconds(F.floor(F.unix_seconds("inicio_ventana") / F.col("l.s")) * F.col("l.s"))
    merged = (windows.withColumn("l", level).groupBy(F.col("l.nivel").alias("nivel"), start.alias("inicio"))
              .agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("latencias", SKETCH).alias("latencias")))
    values = F.explode(F.array(*(F.struct(
        F.lit(p).alias("p"), F.kll_sketch_get_quantile_bigint("latencias", F.lit(p / 100)).cast("double").alias("valor_ms")) for p in ps)))
    return merged.withColumn("v", values).select("nivel", "inicio", "v.p", "n", "v.valor_ms")
