"""History on two time axes, and alerts for unpaid orders, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from tables import D, linea, pago, pedido, tables
from vivero.operators.known import KnownVersions, versions_as_known
from vivero.session import new_work_dir
from vivero.sources.schemas import EXTRACT_SCHEMAS
from vivero.streaming.alerts import UnpaidOrderAlerts
from vivero.streaming.feeds import run_to_end

START = dt.date(1900, 1, 1)


def _history(values: dict) -> set:
    """Versions of one key from its value for each day."""
    days = sorted(values)
    starts = [d for i, d in enumerate(days) if i == 0 or values[d] != values[days[i - 1]]]
    return {(d, e, values[d]) for d, e in zip(starts, [*starts[1:], None])}


def test_every_moment_has_the_history_known_then():
    rng = random.Random(3)
    for _ in range(200):
        known, values, spans, moments = KnownVersions(), {}, [], [None]
        spans += known.learn(None, {START: (0,)})
        values[START] = (0,)
        wanted = {None: _history(values)}
        for i in range(rng.randint(0, 12)):
            moment = dt.datetime(2020, 1, 1) + dt.timedelta(hours=i)
            changes = {START + dt.timedelta(days=rng.randint(0, 6)): (rng.randint(0, 2),) for _ in range(rng.randint(1, 3))}
            spans += known.learn(moment, changes)
            values.update(changes)
            moments.append(moment)
            wanted[moment] = _history(values)
        spans += known.known_now()
        early, late = dt.datetime.min, dt.datetime.max
        for moment in moments:
            t = moment or early
            got = [(ini, fin, v) for ini, fin, v, since, until in spans if (since or early) <= t < (until or late)]
            assert len(got) == len(set(got)) and set(got) == wanted[moment]


def test_history_of_a_key_with_many_changes(spark):
    first = spark.createDataFrame([(1, "a"), (2, "a")], "k int, v string")
    changes = spark.range(20_000).selectExpr("1 as k", "date_add(date'2000-01-01', int(id % 500)) as fecha_efectiva",
                                             "timestamp_ntz'2020-01-01' + make_interval(0,0,0,0,0,0,id) as registrado",
                                             "id as id_cambio", "string(id) as v")
    got = versions_as_known(first, changes, "k", ["v"], START)
    assert got.where("k = 2").count() == 1
    assert got.where("k = 1 and conocido_hasta is null").count() == 501


def test_alerts_are_raised_corrected_and_withdrawn(spark):
    work = new_work_dir(spark, "test-alerts")
    src = tables(spark, detalle_pedido=[linea(i, 1, "A", 1, "100.00") for i in (1, 2, 3, 4)])
    alerts = UnpaidOrderAlerts(spark, src.detalle_pedido, f"{work}/table", dias=30)

    def deliver(orders=(), payments=()) -> dict:
        for name, rows in (("pedido", orders), ("pago", payments)):
            spark.createDataFrame(list(rows), EXTRACT_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{work}/{name}")
        run_to_end(alerts.start(f"{work}/pedido", f"{work}/pago", f"{work}/checkpoint"))
        return {r.codigo_pedido: int(r.pendiente) for r in alerts.current().collect()}

    orders = [pedido(1, 7, "2020-01-01", "2020-01-01 10:00:00"), pedido(2, 7, "2020-01-05", "2020-01-05 10:00:00"),
              pedido(3, 8, "2020-01-20", "2020-01-20 10:00:00"), pedido(4, 9, "2020-01-01", "2020-01-01 10:00:00", " rechazado")]
    assert deliver(orders, [pago("P1", 7, "2020-01-10", "130.00", "2020-01-10 12:00:00")]) == {}
    # Terms end although only another customer pays.
    assert deliver(payments=[pago("P2", 5, "2020-03-01", "1.00", "2020-03-01 12:00:00")]) == {2: 70, 3: 100}
    # A payment made in time arrives late; one made after the term doesn't count; an order turns out to be another's.
    assert deliver([pedido(3, 7, "2020-01-20", "2020-03-02 10:00:00")],
                   [pago("P3", 7, "2020-02-04", "50.00", "2020-03-02 12:00:00"),
                    pago("P4", 7, "2020-02-25", "500.00", "2020-03-02 12:00:00")]) == {2: 20, 3: 100}
    assert {r.codigo_cliente for r in alerts.current().collect()} == {7}
    assert deliver([pedido(2, 7, "2020-01-05", "2020-03-03 10:00:00", "Rechazado")]) == {3: 20}
    assert alerts.current().first().vence == D("2020-02-19")
