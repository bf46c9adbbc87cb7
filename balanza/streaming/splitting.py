"""Clients who stay below the high-value alert by splitting an amount into smaller transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balanza.streaming.events import ALERT_THRESHOLD

_DAY = 86_400_000_000  # microseconds


def split_amounts(ledger: DataFrame, limit: float = ALERT_THRESHOLD, blocks: int = 96) -> DataFrame:
    """Small transactions that reach ``limit`` together with those of the client's 24 hours before.

    ``ledger`` has one row per transaction. Rejected transactions and those without a time or client
    are left out. A client's time is cut into ``blocks`` a day: whole blocks count by their sums, and
    only the two blocks at the ends of the 24 hours are looked at row by row. So a very busy client
    spreads over as many tasks as it has blocks, and no transaction is compared with all others.
    """
    length = _DAY // blocks
    amount = F.col("monto").try_cast("decimal(20,2)")
    small = ledger.where("(estado IS NULL OR estado <> 'RECHAZADA') AND event_time IS NOT NULL AND id_cliente <> ''").select(
        "id_tx", "id_cliente", "cod_entidad", amount.alias("importe"), F.unix_micros("event_time").alias("t"))
    small = small.where((F.col("importe") > 0) & (F.col("importe") < limit)).withColumn("bloque", F.floor(F.col("t") / length))

    sums = small.groupBy("id_cliente", "bloque").agg(
        F.sum("importe").alias("s"), F.count(F.lit(1)).alias("n"), F.collect_set("cod_entidad").alias("e"))
    between = Window.partitionBy("id_cliente").orderBy("bloque").rangeBetween(1 - blocks, -1)
    whole = sums.select("id_cliente", "bloque", F.sum("s").over(between).alias("s"), F.sum("n").over(between).alias("n"),
                        F.array_distinct(F.flatten(F.collect_list("e").over(between))).alias("e"))

    # The block a day earlier is laid over the own one: of it count the rows after the own time. Only
    # own rows need their id and are returned.
    own = small.withColumn("propia", F.lit(True))
    earlier = small.withColumns({"id_tx": F.lit(None).cast("string"), "t": F.col("t") + _DAY, "bloque": F.col("bloque") + blocks,
                                 "propia": F.lit(False)})
    block = Window.partitionBy("id_cliente", "bloque")
    ends = {True: block.orderBy("t").rangeBetween(Window.unboundedPreceding, 0),
            False: block.orderBy(F.desc("t")).rangeBetween(Window.unboundedPreceding, -1)}
    edges = own.unionByName(earlier)
    for mine, window in ends.items():
        counted = F.col("propia") == mine
        edges = edges.withColumns({
            f"s_{mine}": F.sum(F.when(counted, F.col("importe"))).over(window),
            f"n_{mine}": F.count(F.when(counted, F.lit(1))).over(window),
            f"e_{mine}": F.collect_set(F.when(counted, F.col("cod_entidad"))).over(window)})
    found = edges.where("propia").join(whole, ["id_cliente", "bloque"])
    total = sum((F.coalesce(c, F.lit(0)) for c in ("s_False", "s")), F.col("s_True")).cast("decimal(38,2)")
    return found.select(
        "id_tx", "id_cliente", F.timestamp_micros("t").alias("event_time"), total.alias("monto_24h"),
        (F.col("n_True") + F.col("n_False") + F.coalesce("n", F.lit(0))).cast("long").alias("transacciones_24h"),
        F.size(F.array_distinct(F.concat("e_True", "e_False", "e"))).cast("long").alias("entidades_24h")).where(F.col("monto_24h") >= limit)
