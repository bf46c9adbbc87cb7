"""Warehouse rules on small made-up inputs: size classes, profiles, versions, point-in-time lookup,
region defaults and the quality rules. Bank and place names here are made up for the test."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from balanza.operators import facts
from balanza.plans.warehouse import Warehouse

DEPOSIT_SCHEMA = ("id_registro long, fecha_corte date, entidad string, region string, provincia string, canton string, "
                  "cuenta_contable string, tipo_deposito string, numero_cuentas long, numero_clientes long, "
                  "saldo decimal(20,2), archivo_origen string, anio_archivo short, fecha_carga timestamp")
LOAN_SCHEMA = ("fecha_corte date, entidad string, provincia string, canton string, segmento string, "
               "por_vencer decimal(20,2), no_devenga_intereses decimal(20,2), vencida decimal(20,2), "
               "total_saldo decimal(20,2), archivo_origen string")
SHEET_SCHEMA = "archivo string, hoja string, fila int, celdas array<string>"

D = dt.date


def dep(i, fecha, entidad, saldo, prov="PROV A", canton="CANTON A", region="SIERRA", clientes=1, tipo="Depósitos de ahorro"):
    return (i, fecha, entidad, region, prov, canton, "2103", tipo, 1, clientes,
            None if saldo is None else Decimal(saldo), "2025/captaciones/x.xlsx", 2025, dt.datetime(2025, 1, 1))


def loan(fecha, entidad, segmento, total, prov="PROV A", canton="CANTON A", nd="0", v="0"):
    return (fecha, entidad, prov, canton, segmento, Decimal(total), Decimal(nd), Decimal(v),
            None if total is None else Decimal(total), "2025/cartera/x.csv")


def wh(spark, deposits, loans, sheets=()):
    return Warehouse(spark, spark.createDataFrame(deposits, DEPOSIT_SCHEMA), spark.createDataFrame(loans, LOAN_SCHEMA),
                     spark.createDataFrame(list(sheets), SHEET_SCHEMA))


def by_key(df, key, col):
    return {r[key]: r[col] for r in df.collect()}


def test_pareto_size_classes(spark):
    w = wh(spark, [dep(1, D(2025, 1, 31), "BANCO UNO", "70"), dep(2, D(2025, 1, 31), "BANCO DOS", "20"),
                   dep(3, D(2025, 1, 31), "BANCO TRES", "10")], [loan(D(2025, 1, 31), "BANCO CUATRO", "CONSUMO", "5")])
    assert by_key(w.sizes, "cod_entidad", "grupo_tamanio") == {
        "UNO": "GRANDE", "DOS": "MEDIANO", "TRES": "PEQUENO", "CUATRO": "PEQUENO"}
    w2 = wh(spark, [dep(1, D(2025, 1, 31), "BANCO UNO", "80"), dep(2, D(2025, 1, 31), "BANCO DOS", "20")], [])
    assert by_key(w2.sizes, "cod_entidad", "grupo_tamanio") == {"UNO": "MEDIANO", "DOS": "PEQUENO"}


def test_dominant_profile(spark):
    w = wh(spark, [], [loan(D(2025, 1, 31), "BANCO UNO", "CONSUMO", "50"), loan(D(2025, 1, 31), "BANCO UNO", "MICROCREDITO", "50"),
                       loan(D(2025, 1, 31), "BANCO DOS", "EDUCATIVO", "10"),
                       loan(D(2025, 1, 31), "BANCO TRES", "INMOBILIARIO", "30"),
                       loan(D(2025, 1, 31), "BANCO TRES", "VIVIENDA INTERES PUBLICO ", "30"),
                       loan(D(2025, 1, 31), "BANCO TRES", "CONSUMO", "40")])
    assert by_key(w.profiles, "cod_entidad", "perfil_negocio") == {"UNO": "MICROFINANZAS", "DOS": "MIXTO", "TRES": "VIVIENDA"}


def test_coverage_bands(spark):
    rows = []
    for bank, n in (("BANCO A", 4), ("BANCO B", 5), ("BANCO C", 14), ("BANCO D", 15)):
        rows += [loan(D(2025, 1, 31), bank, "CONSUMO", "1", prov=f"P{i}") for i in range(n)]
    w = wh(spark, [], rows)
    assert by_key(w.coverage, "cod_entidad", "cobertura_geo") == {"A": "LOCAL", "B": "REGIONAL", "C": "REGIONAL", "D": "NACIONAL"}


def test_equal_starts_give_an_empty_interval(spark):
    w = wh(spark, [dep(1, D(2025, 1, 31), "BANCO ÁGUA", "10"), dep(2, D(2025, 1, 31), "BANCO AGUA", "10")], [])
    v = sorted(w.versions.collect(), key=lambda r: r["version"])
    assert v[0]["fecha_fin_vig"] < v[0]["fecha_inicio_vig"]
    assert facts.point_in_time(facts.accepted(w.rows), w.versions).filter("version = 1").count() == 0


def test_region_default_for_loan_only_province(spark):
    w = wh(spark, [dep(1, D(2025, 1, 31), "BANCO UNO", "10", prov="NORTE", region="COSTA"),
                   dep(2, D(2025, 1, 31), "BANCO UNO", "10", prov="NORTE", region="SIERRA"),
                   dep(3, D(2025, 1, 31), "BANCO UNO", "10", prov="NORTE", region="SIERRA"),
                   dep(4, D(2025, 1, 31), "BANCO UNO", "10", prov="SUR", region=None)],
           [loan(D(2025, 1, 31), "BANCO UNO", "CONSUMO", "5", prov="ZONA NO DELIMITADA", canton="LAS GOLONDRINAS")])
    regions = {r["provincia"]: (r["region"], r["es_registro_desconocido"]) for r in w.regions.collect()}
    assert regions == {"NORTE": ("SIERRA", False), "SUR": ("NO DEFINIDA", True), "ZONA NO DELIMITADA": ("NO DEFINIDA", True)}
    # The loan in the unknown place stays in the fact.
    assert w.fact.filter(F.col("cod_geografia") == "ZONA_NO_DELIMITADA_LAS_GOLONDRINAS").count() == 1


def test_quality_rules_and_average(spark):
    w = wh(spark, [dep(1, D(2025, 1, 31), "BANCO UNO", "0", clientes=0), dep(2, D(2025, 1, 31), "BANCO UNO", "-1"),
                   dep(3, D(2025, 1, 31), "BANCO UNO", None), dep(4, None, "BANCO UNO", "5"),
                   dep(5, D(2025, 1, 31), "  ", "5"), dep(6, D(2025, 1, 31), "BANCO UNO", "10.05", clientes=2)], [])
    reasons = {r["id_registro"]: (r["motivo_rechazo"], r["saldo_promedio_cliente"]) for r in w.rows.collect()}
    assert reasons == {1: (None, None), 2: ("saldo_invalido", Decimal("-1.00")), 3: ("saldo_invalido", None), 4: ("sin_fecha", Decimal("5.00")),
                       5: ("sin_entidad", Decimal("5.00")), 6: (None, Decimal("5.02"))}
    assert w.fact.count() == 2


def test_workbook_header_detection(spark):
    sheets = [
        ("2025/cartera/L.xlsx", "BASE B PRIVADA CONSUMO", 1, ["TITULO", None, None]),
        ("2025/cartera/L.xlsx", "BASE B PRIVADA CONSUMO", 2, [None, None, None]),
        ("2025/cartera/L.xlsx", "BASE B PRIVADA CONSUMO", 3, ["Fecha ", "ENTIDAD", "TOTAL SALDO", None]),
        ("2025/cartera/L.xlsx", "BASE B PRIVADA CONSUMO", 4, ["31/01/2025", "BANCO  UNO", "10.00", "x"]),
        ("2025/cartera/L.xlsx", "BASE B PRIVADA CONSUMO", 5, [None, None, None, None]),
        ("2025/cartera/L.xlsx", "BASE B PRIVADA CONSUMO", 6, ["2025-01-31", "BANCO DOS", "N/D", None]),
        ("2025/cartera/L.xlsx", "RESUMEN", 1, ["FECHA", "TOTAL"]),
        ("2025/cartera/L.xlsx", "RESUMEN", 2, ["2025-01-31", "10"]),
    ]
    w = wh(spark, [], [], sheets)
    rows = sorted((r["fila"], r["fecha_corte"], r["entidad"], r["segmento"], r["total_saldo"], r["anio_archivo"],
                   r["archivo_origen"]) for r in w.workbook_loans.collect())
    assert rows == [(4, D(2025, 1, 31), "BANCO UNO", "CONSUMO", Decimal("10.00"), 2025, "L.xlsx"),
                    (6, D(2025, 1, 31), "BANCO DOS", "CONSUMO", None, 2025, "L.xlsx")]


def test_dictionary_conforming_gives_the_same_rows(spark, odd):
    from balanza.operators.conform import balance_rows, balance_rows_by_dictionary
    from tests.compare import assert_same_bag
    w = Warehouse.from_folder(spark, odd)
    a = balance_rows(w.loans, w.deposits_raw)
    b = balance_rows_by_dictionary(w.loans, w.deposits_raw)
    assert a.columns == b.columns
    assert_same_bag(a.collect(), b.collect())


def test_workbook_year_filter(spark, tiny):
    from balanza.sources.workbook import loan_sheet_rows
    sheets = spark.read.parquet(f"{tiny}/sheet_rows.parquet")
    every = loan_sheet_rows(sheets)
    only = loan_sheet_rows(sheets, years=[2025])
    assert only.count() == every.filter("anio_archivo = 2025").count() > 0
