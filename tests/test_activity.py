"""Generations of the event store and split amounts against plain Python on small rows."""

import datetime as dt
import random
import uuid

from balanza.streaming.events import TX_LINES_SCHEMA
from balanza.streaming.generations import store_generations
from balanza.streaming.splitting import split_amounts

UTC = dt.timezone.utc
START = dt.datetime(2026, 5, 1, tzinfo=UTC)
DAY = dt.timedelta(days=1)


def _expected(rows, max_bytes, as_of):
    found = []
    for path, offset, line, shipped in sorted(rows, key=lambda r: (r[3], r[0], r[1], r[2])):
        g = found[-1] if found else None
        if g and not g[2] and shipped >= g[0] + DAY:
            g[1:3] = g[0] + DAY, "edad"
        if not g or g[2]:
            g = [shipped, None, None, 0, 0]
            found.append(g)
        g[3] += 1
        g[4] += len(line.encode())
        if g[4] >= max_bytes:
            g[1:3] = shipped, "tamano"
    if found and not found[-1][2] and as_of >= found[-1][0] + DAY:
        found[-1][1:3] = found[-1][0] + DAY, "edad"
    return [(i, *g, g[1] is not None and as_of >= g[1] + 7 * DAY) for i, g in enumerate(found, 1)]


def _stored(spark, rows, folder, as_of, **limits):
    table = store_generations(spark, spark.createDataFrame(rows, TX_LINES_SCHEMA), folder, as_of, **limits)
    return [tuple(v.astimezone(UTC) if isinstance(v, dt.datetime) else v for v in r) for r in table.orderBy("generacion").collect()]


def test_generations_close_at_a_size_or_an_age(spark, scratch):
    rng = random.Random(5)
    rows = [(f"f{rng.randrange(3)}", rng.randrange(50), "ñ" * rng.randrange(0, 40), START + dt.timedelta(hours=rng.choice([1, 5, 30, 31, 90, 200, 201])))
            for _ in range(120)]
    rows += rows[:20] + [("f", 0, "x" * 5000, START + dt.timedelta(hours=31))]
    as_of = START + dt.timedelta(hours=210)
    for max_bytes, range_bytes in ((700, 300), (2000, 900), (10**6, 10**6)):
        folder = f"{scratch}/generations-{uuid.uuid4().hex[:8]}"
        got = _stored(spark, rows, folder, as_of, max_bytes=max_bytes, range_bytes=range_bytes)
        assert got == _expected(rows, max_bytes, as_of)
        kept = spark.read.parquet(f"{folder}/events").groupBy("generacion").count().collect()
        assert {r.generacion: r["count"] for r in kept} == {g[0]: g[4] for g in got if not g[6]}


def test_no_lines_give_no_generation(spark, scratch):
    assert _stored(spark, [], f"{scratch}/generations-{uuid.uuid4().hex[:8]}", START) == []


def test_split_amounts_against_all_pairs(spark):
    rng = random.Random(9)
    hours = [0, 0.25, 1, 23.99, 24, 24.25, 47, 48, 60]
    rows = [(f"t{i}", rng.choice(["a", "a", "a", "b", "", None]), START + dt.timedelta(hours=rng.choice(hours) + rng.choice([0, 0, 0.1])),
             rng.choice(["x", "y", None]), rng.choice([0.005, 400.0, 999.995, 2999.994, 2999.995, 3000.0, -5.0, None]),
             rng.choice(["APROBADA", None, "RECHAZADA"])) for i in range(150)]
    ledger = spark.createDataFrame(rows, "id_tx string, id_cliente string, event_time timestamp, cod_entidad string, monto double, estado string")
    cents = {0.005: 1, 400.0: 40000, 999.995: 100000, 2999.994: 299999}
    small = [(r, cents[r[4]]) for r in rows if r[1] and r[5] != "RECHAZADA" and r[4] in cents]
    expected = {}
    for row, _ in small:
        near = [(o, c) for o, c in small if o[1] == row[1] and dt.timedelta(0) <= row[2] - o[2] < DAY]
        if sum(c for _, c in near) >= 300000:
            expected[row[0]] = (sum(c for _, c in near), len(near), len({o[3] for o, _ in near} - {None}))
    for blocks in (96, 4, 1):
        got = split_amounts(ledger, blocks=blocks).collect()
        assert {r.id_tx: (int(r.monto_24h * 100), r.transacciones_24h, r.entidades_24h) for r in got} == expected
        assert len(got) == len(expected) > 10


def test_only_own_transactions_are_shuffled_with_their_id(spark):
    """Each transaction also counts a day later, where its id would only add to what is shuffled."""
    rows = [(f"t{i}", "a", START + dt.timedelta(hours=i, microseconds=7), "x", 2000.0, None) for i in range(3)]
    found = split_amounts(spark.createDataFrame(rows, "id_tx string, id_cliente string, event_time timestamp, cod_entidad string, monto double, estado string"))
    assert "null AS id_tx" in found._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.id_tx, r.event_time.astimezone(UTC)) for r in found.collect()} == {(r[0], r[2]) for r in rows[1:]}
