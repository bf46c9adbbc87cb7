"""Audit rows of loads: rows read, written and rejected.

With the setting ``spark.balanza.auditLog`` all jobs of all sessions write to the one log that it
names. Otherwise a job's rows lie beside its output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balanza.sources import storage

LOG_SETTING = "spark.balanza.auditLog"
AUDIT_SCHEMA = (
    "proceso string, fuente string, objeto_destino string, filas_leidas long, filas_escritas long, "
    "filas_rechazadas long, estado string, mensaje string, inicio timestamp, fin timestamp"
)


def audit_log(spark: SparkSession, own: str) -> str:
    """The log that all jobs share, or ``own`` where the session names none."""
    return spark.conf.get(LOG_SETTING, None) or own


def audit_row(spark: SparkSession, proceso: str, fuente: str, objeto: str, read: int, written: int,
              started: dt.datetime, ended: dt.datetime, mensaje: str | None = None) -> DataFrame:
    rejected = read - written
    estado = "OK" if rejected == 0 else "CON_RECHAZOS"
    return spark.createDataFrame(
        [(proceso, fuente, objeto, read, written, rejected, estado, mensaje, started, ended)], AUDIT_SCHEMA)


def append_audit(df: DataFrame, own: str, log: str | None = None) -> None:
    """Append the few audit rows of one run to ``log``: the shared one by default, or else ``own``.

    Ids count on from the highest. Earlier rows are never rewritten. Jobs that share a log append one after the other.
    """
    spark = df.sparkSession
    log = log or audit_log(spark, own)
    known = spark.read.parquet(log) if storage.exists(spark, f"{log}/_SUCCESS") else None
    last = known.agg(F.max("id_ejecucion")).first()[0] if known is not None else None
    rows = spark.createDataFrame([(i, *r) for i, r in enumerate(df.collect(), (last or 0) + 1)], f"id_ejecucion long, {AUDIT_SCHEMA}")
    if known is not None:
        rows = rows.select(*(F.col(f.name).cast(f.dataType) for f in known.schema))
    rows.coalesce(1).write.mode("append").parquet(log)
