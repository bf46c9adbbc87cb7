"""Keyed upserts, audit polling, CSV round trips and the written warehouse."""

import os
import uuid

import pytest

from pyspark.sql import functions as F

from balanza.operators import facts
from balanza.plans import jobs
from balanza.sources.keyed import KeyedSet
from balanza.sources.tables import read_table
from balanza.streaming.poll import AuditLogPoller
from tests.compare import assert_same_bag


def test_keyed_upsert_replaces_by_key_and_rerun_is_stable(spark, scratch):
    root = f"{scratch}/keyed-{uuid.uuid4().hex[:8]}"
    ks = KeyedSet(spark, root, ["k"])
    ks.upsert(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"))
    ks.upsert(spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string"))
    assert sorted(map(tuple, ks.read().collect())) == [(1, "a"), (2, "c"), (3, "d")]
    ks.upsert(spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string"))
    assert sorted(map(tuple, ks.read().collect())) == [(1, "a"), (2, "c"), (3, "d")]


def test_poll_in_pieces_equals_one_poll_and_resumes(spark, scratch, odd):
    runs = read_table(spark, odd, "audit_runs")
    whole = AuditLogPoller(spark, f"{scratch}/poll-{uuid.uuid4().hex[:8]}").poll_until_caught_up(runs)
    root = f"{scratch}/poll-{uuid.uuid4().hex[:8]}"
    first = AuditLogPoller(spark, root)
    assert first.poll(runs, max_rows=7) == 7
    mark = first.mark()
    restarted = AuditLogPoller(spark, root)
    assert restarted.mark() == mark
    pieces = restarted.poll_until_caught_up(runs, max_rows=50)
    assert_same_bag(pieces.collect(), whole.collect())
    assert whole.count() == runs.count()


def test_a_new_row_changes_the_keys_of_no_other_row(spark, monkeypatch):
    monkeypatch.setattr(facts, "RUN", 7)
    df = spark.range(0, 1000, 1, 7).select((F.col("id") % 13).alias("v"), F.when(F.col("id") % 2 == 0, F.col("id") % 5).alias("w"))
    once = sorted(map(str, facts.with_row_key(df, "sk").collect()))
    more = df.repartition(3).union(spark.createDataFrame([(1, None), (None, 1)], "v long, w long"))
    again = facts.with_row_key(more, "sk").collect()
    assert set(once) < set(map(str, again)) and len(again) == 1002 == len({r.sk for r in again}) and min(r.sk for r in again) > 0


def all_keys_fit(tables, rows):
    fact = tables["fact_saldos_financieros"]
    assert fact.count() == rows == fact.select("saldo_sk").distinct().count()
    for key, name in (("tiempo_sk", "dim_tiempo"), ("entidad_sk", "dim_entidad"), ("geografia_sk", "dim_geografia"),
                      ("producto_sk", "dim_producto"), ("tipo_operacion_sk", "dim_tipo_operacion"), ("fuente_sk", "dim_fuente_datos")):
        dim = tables[name].select(key)
        assert dim.count() == dim.distinct().count() and fact.join(dim, key).count() == rows


def test_verification_reports_a_lost_row(spark, tiny):
    from balanza.plans.reports import verify_ingest
    money = "saldo_total decimal(20,2)"
    deposits = spark.createDataFrame([(5,), (7,), (None,)], "v int").select(F.col("v").cast("decimal(20,2)").alias("saldo_total"))
    loans = spark.createDataFrame([(3,), (3,)], "v int").select(F.col("v").cast("decimal(20,2)").alias("total_saldo"))
    events = jobs.events(spark, tiny)

    def states(fact, copies, kept_events):
        documents = loans.limit(1).withColumn("n_copies", F.lit(copies))
        found = verify_ingest(deposits, fact, deposits.where("saldo_total IS NULL"), loans, documents, events, kept_events)
        return {r["control"] for r in found.collect() if r["estado"] != "OK"} - {"eventos_enriquecidos"}

    whole = deposits.where("saldo_total IS NOT NULL")
    assert states(whole, 2, events) == set()
    assert states(whole.where("saldo_total > 5"), 1, events.where("offset > 0")) == {
        "captaciones_filas", "captaciones_saldo", "cartera_csv_filas", "cartera_csv_saldo", "transacciones_filas"}
    assert states(spark.createDataFrame([], money), 2, events) == {"captaciones_filas", "captaciones_saldo"}


def test_follow_sees_rows_arriving_between_polls(spark, scratch, tiny):
    runs = read_table(spark, tiny, "audit_runs").orderBy("id_ejecucion")
    ids = [r["id_ejecucion"] for r in runs.select("id_ejecucion").collect()]
    cut = ids[len(ids) // 2]
    src = f"{scratch}/audit-src-{uuid.uuid4().hex[:8]}"
    runs.filter(F.col("id_ejecucion") <= cut).write.parquet(f"{src}/part=1")
    poller = AuditLogPoller(spark, f"{scratch}/follow-{uuid.uuid4().hex[:8]}")
    first = poller.follow(lambda: spark.read.parquet(src).drop("part"), interval_seconds=0, rounds=1)
    assert first.count() == len([i for i in ids if i <= cut]) and poller.mark() == cut
    runs.filter(F.col("id_ejecucion") > cut).write.parquet(f"{src}/part=2")
    final = poller.follow(lambda: spark.read.parquet(src).drop("part"), interval_seconds=0, rounds=2)
    assert final.count() == len(ids) and poller.mark() == max(ids)


def test_half_written_version_and_lost_mark_are_survived(spark, scratch):
    from balanza.sources import storage
    root = f"{scratch}/crash-{uuid.uuid4().hex[:8]}"
    ks = KeyedSet(spark, root, ["k"])
    ks.upsert(spark.createDataFrame([(1, "a")], "k int, v string"))
    bucket = next(iter(ks.table.parts()))  # the write of the next version never completed
    spark.createDataFrame([(9, "x")], "k int, v string").write.parquet(f"{root}/data/000000002/_part={bucket}")
    assert ks.current_version() == 1
    assert sorted(map(tuple, ks.read().collect())) == [(1, "a")]
    ks.upsert(spark.createDataFrame([(2, "b")], "k int, v string"))
    assert sorted(map(tuple, ks.read().collect())) == [(1, "a"), (2, "b")]
    mark = f"{root}/_MARK"
    storage.write_text(spark, mark, "41")
    with open(mark + ".tmp", "w") as fh:  # the new mark was written, the old one removed, the move lost
        fh.write("42")
    os.remove(mark)
    assert storage.read_text(spark, mark) == "42"
