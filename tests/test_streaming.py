"""Streaming jobs over small feeds written by the tests (made-up rows)."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from tables import cambio, cliente, pago, tables
from vivero.plans import history
from vivero.session import new_work_dir
from vivero.sources.schemas import EXTRACT_SCHEMAS
from vivero.streaming import payments
from vivero.streaming.feeds import run_to_end
from vivero.streaming.orders import HistoryStream

CUSTOMERS = [cliente(1, "Vivero Sol", "Madrid", "Spain", "3000.00"),
             cliente(2, "Flores Ana", "Lyon", "France", "100.00")]


def _versions(df):
    return {(r.codigo_cliente, r.fecha_ini): (r.ciudad, r.fecha_fin, r.cliente_sk) for r in df.collect()}


def _without_keys(versions):
    return Counter((k, v[:2]) for k, v in versions.items())


def test_late_change_splits_the_version_in_force_and_keeps_other_keys(spark):
    cli = spark.createDataFrame(CUSTOMERS, EXTRACT_SCHEMAS["cliente"])
    hs = HistoryStream(spark, cli, new_work_dir(spark, "test-history"))
    on_time = [cambio(1, 1, "2009-06-01", "Vivero Sol", "Sevilla", "Spain", "3000.00", "2009-06-02 00:00:00")]
    late = [cambio(2, 1, "2009-03-01", "Vivero Sol", "Valencia", "Spain", "3000.00", "2009-07-01 00:00:00"),
            cambio(3, 2, "2009-05-01", "Flores Ana", "Lyon", "France", "100.00", "2009-07-01 00:00:00")]
    hs.apply(spark.createDataFrame(on_time, EXTRACT_SCHEMAS["cliente_cambio"]), 0)
    before = _versions(hs.current())
    hs.apply(spark.createDataFrame(late, EXTRACT_SCHEMAS["cliente_cambio"]), 1)
    after = _versions(hs.current())
    d = dt.date.fromisoformat
    assert {k: v[:2] for k, v in after.items() if k[0] == 1} == {
        (1, d("1900-01-01")): ("Madrid", d("2009-03-01")),
        (1, d("2009-03-01")): ("Valencia", d("2009-06-01")),
        (1, d("2009-06-01")): ("Sevilla", None)}
    # A change with the values in force opens no version.
    assert [k for k in after if k[0] == 2] == [(2, d("1900-01-01"))]
    # Versions the late change did not alter keep their keys; new ones get fresh keys.
    assert after[(1, d("2009-06-01"))][2] == before[(1, d("2009-06-01"))][2]
    assert after[(2, d("1900-01-01"))][2] == before[(2, d("1900-01-01"))][2]
    keys = [v[2] for v in after.values()]
    assert len(set(keys)) == len(keys)
    # Same versions as applying the whole feed at once.
    src = tables(spark, cliente=CUSTOMERS, cliente_cambio=on_time + late)
    batch = history.apply_customer_changes(src)
    assert _without_keys(after) == _without_keys(_versions(batch))
    # Replaying a micro-batch changes nothing.
    hs.apply(spark.createDataFrame(late, EXTRACT_SCHEMAS["cliente_cambio"]), 1)
    assert _versions(hs.current()) == after


def test_payment_intake_writes_each_transaction_once_across_restarts(spark):
    work = new_work_dir(spark, "test-intake")
    feed, out, ckpt = f"{work}/feed", f"{work}/pagos", f"{work}/checkpoint"
    first = [pago("T1", 1, "2024-01-01", "10.00", "2024-01-01 10:00:00"),
             pago("T2", 2, "2024-01-01", "-3.00", "2024-01-01 11:00:00")]
    second = [pago("T1", 1, "2024-01-01", "10.00", "2024-01-09 10:00:00"),
              pago("T3", 1, None, None, "2024-01-09 12:00:00"),
              pago("T2", 2, "2024-01-01", "-3.00", "2024-01-10 11:00:00")]
    spark.createDataFrame(first, EXTRACT_SCHEMAS["pago"]).coalesce(1).write.mode("append").parquet(feed)
    run_to_end(payments.start_payment_intake(spark, feed, out, ckpt))
    spark.createDataFrame(second, EXTRACT_SCHEMAS["pago"]).coalesce(1).write.mode("append").parquet(feed)
    run_to_end(payments.start_payment_intake(spark, feed, out, ckpt))
    run_to_end(payments.start_payment_intake(spark, feed, out, ckpt))
    rows = payments.read_payment_intake(spark, out).collect()
    assert sorted(r.id_transaccion for r in rows) == ["T1", "T2", "T3"]
    assert {r.id_transaccion: r.recibido.day for r in rows} == {"T1": 1, "T2": 1, "T3": 9}


def test_lateness_counts_rows_that_arrive_days_out_of_order(spark, tmp_path):
    feed, table = str(tmp_path / "feed"), str(tmp_path / "table")
    days = ["2024-05-09 03:00:00", "2024-05-01 23:59:00", "2024-05-09 22:00:00", "2024-05-02 00:00:00"]
    for i, day in enumerate(days):
        spark.sql(f"""select 'T{i}' id_transaccion, 1L codigo_cliente, 'Cheque' forma_pago, date'2024-05-01' fecha_pago,
                      cast(1 as decimal(15,2)) total, timestamp_ntz'{day}' recibido""").write.mode("append").parquet(feed)
    run_to_end(payments.start_payment_lateness(spark, feed, table, str(tmp_path / "progress")))
    rows = payments.read_payment_lateness(spark, table).collect()
    assert {(str(r.dia_recepcion), r.recibidos) for r in rows} == {("2024-05-01", 1), ("2024-05-02", 1), ("2024-05-09", 2)}
