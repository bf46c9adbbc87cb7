"""Column functions on small rows built here, including odd ones (nulls, tabs, no-break spaces)."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from balanza.functions.dates import iso_instant, parse_event_time, parse_sheet_date
from balanza.functions.rules import band, rule_column
from balanza.operators.dimensions import size_class
from balanza.sources.csv_io import LOAN_CSV_SCHEMA, read_loan_csv, write_loan_csv
from balanza.streaming.events import enrich, parse_lines


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("y")).first()["y"]


def test_band_is_right_closed(spark):
    df = spark.createDataFrame([(4,), (5,), (14,), (15,), (None,)], "n int")
    got = [r["c"] for r in df.select(band("n", [4, 14], ["LOCAL", "REGIONAL", "NACIONAL"]).alias("c")).collect()]
    assert got == ["LOCAL", "REGIONAL", "REGIONAL", "NACIONAL", None]


def test_rule_column_first_match_wins(spark):
    df = spark.createDataFrame([(1,), (5,), (None,)], "n int")
    rule = rule_column([(F.col("n") > 3, "big"), (F.col("n") > 0, "small"), (F.col("n").isNull(), "missing")], "other")
    assert [r["r"] for r in df.select(rule.alias("r")).collect()] == ["small", "big", "missing"]


def test_sheet_dates(spark):
    df = spark.createDataFrame([("2025-05-31",), ("31/05/2025",), (" 2025-05-31 ",), ("N/D",), (None,)], "x string")
    got = [str(r["d"]) for r in df.select(parse_sheet_date("x").alias("d")).collect()]
    assert got == ["2025-05-31", "2025-05-31", "2025-05-31", "None", "None"]


def test_event_times(spark):
    df = spark.createDataFrame([("2026-05-01T00:01:01.897+00:00",), ("2026-05-01 10:00:00",), ("01/05/2026 10:00:00",),
                                ("junk",)], "x string")
    instant, rule = parse_event_time("x")
    rows = df.select(F.unix_millis(instant).alias("ms"), rule.alias("r"), F.unix_millis(iso_instant("x")).alias("iso")).collect()
    assert [r["r"] for r in rows] == ["iso", "local_iso", "local_dmy", None]
    assert rows[1]["ms"] == rows[2]["ms"] == 1777647600000  # 10:00 at UTC-5 is 15:00 UTC
    assert rows[1]["iso"] == 1777647600000  # without an offset the ingest reads Guayaquil time
    assert rows[2]["iso"] is None and rows[3]["iso"] is None


def test_load_health(spark):
    from balanza.streaming.poll import load_health
    df = spark.createDataFrame([("OK", 0), ("OK", 3), ("OK", None), ("ok", 0), ("OK ", 0), (None, 0), ("ERROR", 0)],
                               "estado string, r long")
    got = [r["h"] for r in df.select(load_health(F.col("estado"), F.col("r")).alias("h")).collect()]
    assert got == ["OK", "CON_RECHAZOS", "OK", "ERROR", "ERROR", "ERROR", "ERROR"]


def test_event_times_in_all_iso_forms(spark):
    forms = ["2026-05-01T12:00Z", "2026-05-01T12:00:00+00", "2026-05-01 07:00:00,000-0500", "2026-05-01T12:00:00.000Z", "2026-05-01T07:00"]
    df = spark.createDataFrame([(x,) for x in forms], "t string").select(F.unix_seconds(iso_instant("t")))
    assert {r[0] for r in df.collect()} == {1777636800}


def test_event_lines_are_strict(spark):
    """Made-up lines: text after the object is no JSON object, and only numbers are amounts."""
    lines = ['{"id_tx":"1"} garbage', '{"id_tx":"1"},{"id_tx":"2"}', '{"id_tx":"1","monto":"NaN"}', '{"id_tx":"1","monto":"3000d"}',
             '{"id_tx":"1","monto":"3000.5"}']
    df = parse_lines(spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string"))
    assert [r.motivo for r in df.orderBy("i").collect()] == ["json_roto", "json_roto", None, None, None]
    events = df.selectExpr("*", "'p' path", "0L offset", "timestamp'2026-05-01' shipped_at")
    lookup = spark.createDataFrame([], "cod_entidad string, grupo_tamanio string, perfil_negocio string")
    got = {r.monto for r in enrich(events, lookup).collect()}
    assert got == {None, 3000.5}


def test_bank_sizes_without_any_deposits(spark):
    stats = spark.createDataFrame([("A", Decimal("0.00")), ("B", None)], "cod_entidad string, volumen decimal(38,2)")
    assert {r.grupo_tamanio for r in size_class(stats).collect()} == {"PEQUENO"}


def test_loan_csv_keeps_empty_texts_and_line_breaks(spark, tmp_path):
    row = (None, "", 'A "B";\nC', None, " x ", None, None, None, Decimal("1.50"), "f")
    write_loan_csv(spark.createDataFrame([row], LOAN_CSV_SCHEMA), str(tmp_path / "csv"))
    assert [tuple(r) for r in read_loan_csv(spark, str(tmp_path / "csv")).collect()] == [row]


def test_sheet_dates_of_either_layout(spark):
    cells = [(" 2025-01-31", "2025-01-31"), ("31/01/2025 ", "2025-01-31"), ("2025/01/31", None), ("31-01-2025", None), ("", None), (None, None)]
    found = spark.createDataFrame(cells, "v string, expected string").select(parse_sheet_date("v").cast("string").alias("found"), "expected")
    assert "coalesce" not in found._jdf.queryExecution().analyzed().toString()  # a failed attempt is slow
    assert all(r.found == r.expected for r in found.collect())
