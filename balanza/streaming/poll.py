"""Incremental polling of the audit log by id cursor.

Each poll reads only runs with an id above the stored mark (the filter is pushed to the scan),
derives duration and load health, upserts the runs by id into a keyed set, and only after that
commit stores the new mark, so a crash between the two repeats a poll instead of losing one.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balanza.functions.dates import seconds_between
from balanza.sources import storage
from balanza.sources.keyed import KeyedSet

POLLED_SCHEMA = ("id_ejecucion long, proceso string, fuente string, objeto_destino string, filas_leidas long, filas_escritas long, "
                 "filas_rechazadas long, estado string, estado_carga string, duracion_s double, inicio timestamp_ntz, fin timestamp_ntz")
POLLED_COLUMNS = [c.split()[0] for c in POLLED_SCHEMA.split(", ")]


def load_health(estado: Column, rejected: Column) -> Column:
    """``ERROR`` unless the status is exactly ``OK`` (null included); then ``CON_RECHAZOS`` when
    rejects are above zero (null counts as zero), else ``OK``."""
    ok = F.coalesce(estado == F.lit("OK"), F.lit(False))
    return (F.when(~ok, F.lit("ERROR"))
            .when(F.coalesce(rejected, F.lit(0)) > 0, F.lit("CON_RECHAZOS"))
            .otherwise(F.lit("OK")))


def with_health(runs: DataFrame) -> DataFrame:
    return runs.select(
        "id_ejecucion", "proceso", "fuente", "objeto_destino", "filas_leidas", "filas_escritas",
        "filas_rechazadas", "estado",
        load_health(F.col("estado"), F.col("filas_rechazadas")).alias("estado_carga"),
        seconds_between("inicio", "fin").alias("duracion_s"), "inicio", "fin")


class AuditLogPoller:
    """State of one poller: the keyed run set and the id mark, both under ``root``."""

    def __init__(self, spark: SparkSession, root: str, id_col: str = "id_ejecucion"):
        self.spark, self.root, self.id_col = spark, root.rstrip("/"), id_col
        self.runs = KeyedSet(spark, f"{self.root}/runs", [id_col])

    @property
    def _mark_path(self) -> str:
        return f"{self.root}/_MARK"

    def mark(self) -> int | None:
        text = storage.read_text(self.spark, self._mark_path)
        return int(text) if text else None

    def poll(self, source: DataFrame, max_rows: int | None = None) -> int:
        """One poll; returns the number of runs read."""
        mark = self.mark()
        fresh = source if mark is None else source.filter(F.col(self.id_col) > mark)
        if max_rows:
            fresh = fresh.orderBy(self.id_col).limit(max_rows)
        stats = fresh.agg(F.count(F.lit(1)).alias("n"), F.max(self.id_col).alias("top")).first()
        if not stats["n"]:
            return 0
        batch = with_health(fresh.filter(F.col(self.id_col) <= stats["top"]))
        self.runs.upsert(batch)
        storage.write_text(self.spark, self._mark_path, str(int(stats["top"])))
        return int(stats["n"])

    def poll_until_caught_up(self, source: DataFrame, max_rows: int | None = None) -> DataFrame:
        while self.poll(source, max_rows):
            pass
        return self.read()

    def follow(self, load_source, interval_seconds: float = 15.0, rounds: int | None = None,
               max_rows: int | None = None) -> DataFrame:
        """Poll on a schedule: every ``interval_seconds`` re-read the source through ``load_source()``
        (so new rows and files are seen) and catch up from the stored mark; stop after ``rounds``
        rounds, or run until interrupted when ``rounds`` is None. Returns the run set."""
        done = 0
        while rounds is None or done < rounds:
            started = time.monotonic()
            self.poll_until_caught_up(load_source(), max_rows)
            done += 1
            if rounds is None or done < rounds:
                time.sleep(max(0.0, interval_seconds - (time.monotonic() - started)))
        return self.read()

    def read(self) -> DataFrame:
        current = self.runs.read()
        if current is None:
            return self.spark.createDataFrame([], POLLED_SCHEMA)
        return current.select(*POLLED_COLUMNS)


def health_summary(polled: DataFrame) -> DataFrame:
    """Runs per (process, load health): rows read and rejected, total duration, runs without an end."""
    return (polled.groupBy(F.lower(F.trim("proceso")).alias("proceso"), "estado_carga")
            .agg(F.count(F.lit(1)).alias("corridas"),
                 F.sum("filas_leidas").cast("long").alias("filas_leidas"),
                 F.sum("filas_rechazadas").cast("long").alias("filas_rechazadas"),
                 F.sum("duracion_s").alias("duracion_total_s"),
                 F.count_if(F.col("fin").isNull()).alias("sin_fin")))
