"""Jobs without expected-result SQL, checked against the queries they are built from."""

from pyspark.sql import functions as F

from balanza.plans import jobs, reports


def _figures(df, section):
    return {(r["etiqueta"], r["medida"]): r["valor"] for r in df.filter(F.col("seccion") == section).collect()}


def test_warehouse_checks_agree_with_checks(spark, tiny):
    figures = reports.warehouse_checks(spark, tiny)
    counts = _figures(figures, "01_conteos")
    assert counts == {(r["tabla"], "filas"): float(r["filas"]) for r in jobs.table_counts(spark, tiny).collect()}
    orphans = _figures(figures, "02_huerfanos")
    assert set(orphans.values()) == {0.0}
    identity = jobs.balance_identity(spark, tiny).first()
    assert _figures(figures, "08_cuadre_cartera")[("ACTIVO", "descuadradas")] == identity["descuadradas"]


def test_implementation_diff_all_ok(spark, tiny):
    rows = reports.implementation_diff(spark, tiny).collect()
    assert rows and all(r["estado"] == "OK" for r in rows)


def test_olap_report_sections(spark, tiny):
    report = reports.olap_report(spark, tiny)
    top = _figures(report, "top_entidades")
    direct = jobs.top_depositors(spark, tiny).collect()
    assert {k[0] for k in top} == {f"{r['rango']} {r['entidad']}" for r in direct}
    assert set(report.select("seccion").distinct().toPandas()["seccion"]) == {
        "cierre_trimestral", "morosidad", "concentracion", "top_entidades"}


def test_event_report_and_ingest_verification(spark, tiny):
    totals = _figures(reports.event_report(spark, tiny), "totales")
    summary = jobs.event_summary(spark, tiny).first()
    assert totals[("eventos", "n_eventos")] == summary["n_eventos"]
    checks = {r["control"]: r["estado"] for r in reports.ingest_verification(spark, tiny).collect()}
    assert checks["captaciones_filas"] == checks["cartera_csv_filas"] == checks["transacciones_filas"] == "OK"
