"""An event store in generations, each closed at a size or an age and deleted some days after.

Lines are stored in the order of their shipping. Where a generation ends depends on where the one
before it ended, so the ends are found one after the other. That needs no pass over the lines: they lie
in ranges whose sizes are known, and only the range that holds an end is looked at.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balanza.sources import storage

_ORDER = ["shipped_at", "path", "offset", "line"]
_DAY = 86_400_000_000  # microseconds


@dataclass
class Generation:
    """A run of lines: those from ``first`` to before ``end``, counted from 0. Times are in microseconds."""

    first: int
    end: int
    size: int
    opened: int
    closed: int | None
    reason: str | None


def order_lines(lines: DataFrame, folder: str, range_bytes: int) -> DataFrame:
    """Write the lines in ranges of about ``range_bytes``, each with its number ``fila`` in its range
    and the bytes up to it, ``hasta``; returns them read back."""
    spark = lines.sparkSession
    total = lines.agg(F.sum(F.octet_length("line"))).first()[0] or 0
    ranges = lines.repartitionByRange(total // range_bytes + 1, *_ORDER).withColumn("tramo", F.spark_partition_id())
    ranges.write.parquet(f"{folder}/ranges")
    so_far = Window.partitionBy("tramo").orderBy(*_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    numbered = spark.read.parquet(f"{folder}/ranges").withColumns({
        "fila": F.count(F.lit(1)).over(so_far), "hasta": F.sum(F.octet_length("line")).over(so_far)})
    numbered.write.parquet(f"{folder}/ordered")
    return spark.read.parquet(f"{folder}/ordered")


def _range_sizes(ordered: DataFrame) -> list:
    return ordered.groupBy("tramo").agg(F.max("fila").alias("filas"), F.max("hasta").alias("bytes"),
                                        F.max(F.unix_micros("shipped_at")).alias("ultima")).orderBy("tramo").collect()


def find_generations(ordered: DataFrame, max_bytes: int, max_age: int, as_of: int) -> list[Generation]:
    """Where each generation ends; the last one is open if it is neither full nor old at ``as_of``."""
    ranges = _range_sizes(ordered)
    lines_to, bytes_to = [0], [0]
    for r in ranges:
        lines_to.append(lines_to[-1] + r.filas)
        bytes_to.append(bytes_to[-1] + r.bytes)
    last_times = [r.ultima for r in ranges]

    def first_line(place: int, condition) -> tuple[int, int, int]:
        """Number, bytes before it and time of the first line in a range that meets a condition."""
        row = ordered.where((F.col("tramo") == ranges[place].tramo) & condition).agg(F.min(F.struct(
            "fila", (F.col("hasta") - F.octet_length("line")).alias("antes"), F.octet_length("line").alias("largo"),
            F.unix_micros("shipped_at").alias("t"))).alias("m")).first().m
        return lines_to[place] + row.fila - 1, bytes_to[place] + row.antes, row.largo, row.t

    found, first, before = [], 0, 0
    opened = ordered.agg(F.min(F.unix_micros("shipped_at"))).first()[0] if ranges else None
    while first < lines_to[-1]:
        limit, too_old = before + max_bytes, opened + max_age
        by_size = bisect_left(bytes_to, limit, 1) - 1
        by_age = bisect_left(last_times, too_old)
        full = None
        if by_size < len(ranges) and by_size <= by_age:
            full = first_line(by_size, F.col("hasta") >= limit - bytes_to[by_size])
        if full and full[3] < too_old:
            end, size, closed, reason = full[0] + 1, full[1] + full[2] - before, full[3], "tamano"
        else:
            old = first_line(by_age, F.unix_micros("shipped_at") >= too_old) if by_age < len(ranges) else None
            end, size = (old[0], old[1] - before) if old else (lines_to[-1], bytes_to[-1] - before)
            closed, reason = (too_old, "edad") if old or too_old <= as_of else (None, None)
        found.append(Generation(first, end, size, opened, closed, reason))
        first, before = end, before + size
        if first < lines_to[-1]:
            place = bisect_left(lines_to, first + 1) - 1
            opened = first_line(place, F.col("fila") == first - lines_to[place] + 1)[3]
    return found


def _by_generation(ordered: DataFrame, generations: list[Generation]) -> DataFrame:
    """The lines with their generation's number, from the few ends that lie in each range."""
    starts, rows, base = [g.first for g in generations], [], 0
    for r in _range_sizes(ordered):
        low, high = bisect_left(starts, base + 1), bisect_left(starts, base + r.filas)
        rows.append((r.tramo, low, [s - base for s in starts[low:high]]))
        base += r.filas
    cuts = ordered.sparkSession.createDataFrame(rows, "tramo int, antes int, cortes array<long>")
    number = F.col("antes") + F.size(F.filter("cortes", lambda c: c < F.col("fila")))
    return ordered.join(cuts, "tramo").withColumn("generacion", number).drop("tramo", "antes", "cortes", "fila", "hasta")


def store_generations(spark: SparkSession, lines: DataFrame, folder: str, as_of: dt.datetime, max_bytes: int = 1 << 30,
                      max_age_days: int = 1, keep_days: int = 7, range_bytes: int = 256 << 20) -> DataFrame:
    """Store shipped lines under ``folder/events`` by generation and delete those that closed ``keep_days`` ago.

    A generation closes with the line that brings it to ``max_bytes`` of text, or at ``max_age_days``
    after its first line. Returns one row per generation, deleted ones included; no lines give no rows.
    """
    now = int(as_of.timestamp()) * 1_000_000
    ordered = order_lines(lines, folder, range_bytes)
    found = find_generations(ordered, max_bytes, max_age_days * _DAY, now)
    if found:
        _by_generation(ordered, found).hint("rebalance", F.col("generacion")).write.partitionBy("generacion").parquet(f"{folder}/events")
    rows = []
    for number, g in enumerate(found, 1):
        expired = g.closed is not None and now >= g.closed + keep_days * _DAY
        if expired:
            storage.remove_own_folder(spark, f"{folder}/events/generacion={number}")
        rows.append((number, g.opened, g.closed, g.reason, g.end - g.first, g.size, expired))
    for part in ("ranges", "ordered"):
        storage.remove_own_folder(spark, f"{folder}/{part}")
    table = spark.createDataFrame(rows, "generacion int, a long, c long, motivo string, lineas long, bytes long, borrada boolean")
    return table.select("generacion", F.timestamp_micros("a").alias("apertura"), F.timestamp_micros("c").alias("cierre"),
                        "motivo", "lineas", "bytes", "borrada")
