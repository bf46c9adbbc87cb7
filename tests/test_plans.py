"""Plan shape: no Python in the warehouse path, filters and columns pushed to the scans."""

from balanza.plans.warehouse import Warehouse, loaded_warehouse
from balanza.sources.tables import read_table
from pyspark.sql import functions as F

from balanza.operators import facts
from balanza.operators.dimensions import static_dims


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_poll_filter_reaches_the_scan(spark, tiny):
    runs = read_table(spark, tiny, "audit_runs").filter(F.col("id_ejecucion") > 100).select("id_ejecucion", "estado")
    text = plan(runs)
    assert "PushedFilters: [IsNotNull(id_ejecucion), GreaterThan(id_ejecucion,100)]" in text
    assert "ReadSchema: struct<id_ejecucion:bigint,estado:string>" in text


def test_sizes_aggregate_before_the_window(spark, tiny):
    text = plan(Warehouse.from_folder(spark, tiny).sizes)
    assert text.index("Window") < text.rindex("HashAggregate")


def test_reports_join_only_the_dimensions_they_name(spark, tiny):
    wh = loaded_warehouse(spark, tiny)
    evolution, whole = (plan(df).count("Join") for df in (wh.cube_of("anio_mes", "naturaleza", "saldo_total"), wh.cube))
    assert evolution < whole
    assert wh.cube_of("cod_fuente", "saldo_total").count() == wh.fact.count() == wh.cube.count()


def test_facts_are_not_dealt_by_nature_or_source(spark):
    """With two natures and four sources, few tasks would hold all rows."""
    operations, sources = static_dims(spark)
    facts = spark.range(10).selectExpr("repeat('ACTIVO', int(id)) AS naturaleza", "repeat('F4_CSV', int(id)) AS cod_fuente")
    plan = facts.join(operations, "naturaleza").join(sources, "cod_fuente")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and plan.count("BroadcastHashJoin") == 2


def test_keyed_rows_are_dealt_out_before_equal_ones_are_counted(spark):
    """Counted where they are read, rows that all differ would fill a task's memory."""
    text = plan(facts.with_row_key(spark.range(10).toDF("v"), "sk"))
    assert 0 < text.rindex("HashAggregate") < text.rindex("Exchange")


def test_staged_loads_apply_the_name_rules_to_distinct_values(spark, tiny, monkeypatch):
    """On every row these rules would cost more than the rest of the load."""
    plans, staged = {}, Warehouse._staged

    def recorded(self, df, name, partition_by=None):
        plans[name] = plan(df)
        return staged(self, df, name, partition_by)

    monkeypatch.setattr(Warehouse, "_staged", recorded)
    whole = Warehouse.from_folder(spark, tiny, stage=True).rows
    assert "dictionaries/names" in plans and "regexp_replace" not in plans["rows"]
    assert "hashpartitioning" not in plans["rows"] and plans["rows"].count("BroadcastHashJoin") == 4
    assert whole.exceptAll(Warehouse.from_folder(spark, tiny).rows).isEmpty()
