"""Stateless event transforms, shared by the batch reader and the streaming job.

A shipped line is valid when it is a JSON object with a non-empty ``id_tx``. Invalid lines stay in
the event table with their raw text and the tag ``_json_invalido``. Valid lines are timed
(ISO-8601, no offset means Guayaquil time), measured for ingest latency against the shipping time, enriched
from the bank dictionary (a miss gives ``NO_DEFINIDO`` and the tag ``sin_catalogo``), alerted at
3000 or more and tagged. All of it is native Column work plus one join to a small dictionary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from balanza.functions.dates import iso_instant, millis_between

# The twelve fields of a transaction line.
TX_FIELDS = ["id_tx", "ts", "cod_entidad", "entidad", "canal", "tipo", "provincia", "canton", "monto",
             "moneda", "estado", "id_cliente"]

TX_LINES_SCHEMA = "path string, offset long, line string, shipped_at timestamp"

# A line is read as the first of two elements of an array. Text that follows the line's own object
# breaks the array or hides the second element.
_END = '{"id_tx":"fin de linea"}'
_JSON_SCHEMA = ArrayType(StructType([StructField(f, StringType()) for f in TX_FIELDS]))
_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

ALERT_THRESHOLD = 3000.0
# A decimal number; a cast alone also takes NaN, Infinity and a type suffix such as 3000d.
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
UNKNOWN_CLASS = "NO_DEFINIDO"

EVENT_COLUMNS = [
    "path", "offset", "shipped_at", "id_tx", "ts_origen", "event_time", "cod_entidad", "entidad", "canal",
    "tipo_transaccion", "provincia", "canton", "monto", "moneda", "estado", "id_cliente", "grupo_tamanio",
    "perfil_negocio", "alerta", "latencia_ingesta_ms", "tags", "raw_line",
]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse shipped lines; adds the JSON fields (as text), ``motivo`` (null when valid) and ``valido``.

    ``motivo`` is ``vacia`` for an empty or blank line, ``json_roto`` when the line is not a JSON
    object, ``sin_id_tx`` when ``id_tx`` is missing, null or empty.
    """
    line = F.col("line")
    whole = F.from_json(F.concat(F.lit("["), line, F.lit(f",{_END}]")), _JSON_SCHEMA, _JSON_OPTIONS)
    parsed = lines.withColumn("_w", whole).withColumn("_j", F.get("_w", F.lit(0)))
    blank = line.isNull() | line.rlike(r"^(?U)\s*$")
    is_object = (line.rlike(r"^(?U)\s*\{") & F.col("_j").isNotNull()
                 & F.coalesce((F.size("_w") == 2) & (F.get("_w", F.lit(1))["id_tx"] == "fin de linea"), F.lit(False)))
    id_tx = F.col("_j.id_tx")
    motivo = (F.when(blank, F.lit("vacia")).when(~is_object, F.lit("json_roto"))
              .when(id_tx.isNull() | (id_tx == ""), F.lit("sin_id_tx")))
    return (parsed.withColumn("motivo", motivo).drop("_w")
            .withColumn("valido", F.col("motivo").isNull()))


def _field(name: str) -> Column:
    return F.when(F.col("valido"), F.col(f"_j.{name}"))


def typed_fields(parsed: DataFrame) -> DataFrame:
    """Parsed lines with their fields under the event table's names, the amount as a number and the event time."""
    base = parsed.select(
        "path", "offset", "shipped_at", "line", "valido",
        _field("id_tx").alias("id_tx"), _field("ts").alias("ts_origen"),
        _field("cod_entidad").alias("cod_entidad"), _field("entidad").alias("entidad"),
        _field("canal").alias("canal"), _field("tipo").alias("tipo_transaccion"),
        _field("provincia").alias("provincia"), _field("canton").alias("canton"),
        F.when(_field("monto").rlike(_NUMBER), _field("monto").try_cast("double")).alias("monto"), _field("moneda").alias("moneda"),
        _field("estado").alias("estado"), _field("id_cliente").alias("id_cliente"))
    return base.withColumn("event_time", iso_instant("ts_origen"))


def enrich(parsed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Events in the event-table shape from parsed lines and the bank dictionary
    ``(cod_entidad, grupo_tamanio, perfil_negocio)``."""
    base = typed_fields(parsed)
    dictionary = lookup.select(F.col("cod_entidad").alias("_lk"), F.col("grupo_tamanio").alias("_g"),
                               F.col("perfil_negocio").alias("_p"), F.lit(True).alias("_hit"))
    joined = base.join(dictionary, base["cod_entidad"] == dictionary["_lk"], "left")
    valid = F.col("valido")
    miss = F.col("_hit").isNull()
    tags = F.when(~valid, F.array(F.lit("_json_invalido"))).otherwise(F.array_compact(F.array(
        F.when(F.col("event_time").isNull(), F.lit("_dateparsefailure")),
        F.when(miss, F.lit("sin_catalogo")),
        F.when(F.col("estado") == "RECHAZADA", F.lit("rechazada")))))
    return joined.select(
        "path", "offset", "shipped_at", "id_tx", "ts_origen", "event_time", "cod_entidad", "entidad", "canal",
        "tipo_transaccion", "provincia", "canton", "monto", "moneda", "estado", "id_cliente",
        F.when(valid, F.coalesce("_g", F.lit(UNKNOWN_CLASS))).alias("grupo_tamanio"),
        F.when(valid, F.coalesce("_p", F.lit(UNKNOWN_CLASS))).alias("perfil_negocio"),
        F.when(valid & (F.col("monto") >= ALERT_THRESHOLD), F.lit("MONTO_ALTO")).alias("alerta"),
        millis_between("event_time", "shipped_at").alias("latencia_ingesta_ms"),
        tags.alias("tags"),
        F.when(~valid, F.col("line")).alias("raw_line"))


def events_from_lines(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Parse and enrich in one step (batch or streaming input)."""
    return enrich(parse_lines(lines), lookup)


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Quarantine rows: lines that are blank, not a JSON object, or lack ``id_tx``, with the reason."""
    return (parse_lines(lines).filter(~F.col("valido"))
            .select("path", "offset", "shipped_at", "motivo", "line"))


def valid_events(events: DataFrame) -> DataFrame:
    return events.filter(F.col("raw_line").isNull())


def utc_day(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_minute(ts: Column | str) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 60) * 60)
