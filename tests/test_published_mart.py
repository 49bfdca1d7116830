"""Reports and checks that read the published mart, and refreshing it."""

from __future__ import annotations

from pyspark.sql import functions as F

from tables import hand_fixture
from vivero.__main__ import main
from vivero.jobs import mart as jobs
from vivero.plans import published, refresh
from vivero.plans.mart import published_mart
from vivero.session import new_work_dir
from vivero.sources.extracts import Tables
from vivero.sources.schemas import EXTRACTS
from vivero.sources.storage import TableSet


def _extracts(src: Tables, folder: str) -> str:
    for name in EXTRACTS:
        src[name].write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def test_reports_and_checks_share_one_mart(spark, tmp_path, monkeypatch):
    folder = _extracts(hand_fixture(spark), str(tmp_path / "extracts"))
    before = jobs.report_from_published_mart(spark, folder).collect()
    assert before and jobs.check_row_counts(spark, folder).where("not ok").count() == 0
    monkeypatch.setattr(jobs, "run_etl", None)
    _extracts(Tables(spark, {**{n: hand_fixture(spark)[n] for n in EXTRACTS}, "pago": hand_fixture(spark).pago.limit(0)}), folder)
    assert sorted(map(str, jobs.report_from_published_mart(spark, folder).collect())) == sorted(map(str, before))
    # The checks notice that the source has changed since.
    assert [r.check_name for r in jobs.check_row_counts(spark, folder).where("not ok").collect()] == ["staging_pago"]


def test_years_of_a_report_limit_what_is_read(spark, small_dir):
    _, mart = jobs.shared_mart(spark, small_dir)
    some, every = published.sales_and_payments_by_quarter(mart, [2020, 2021]), published.sales_and_payments_by_quarter(mart)
    # Both facts are stored by year, and only the wanted years are scanned.
    assert some._jdf.queryExecution().executedPlan().toString().count("PartitionFilters: [anio") == 2
    assert sorted(map(str, some.collect())) == sorted(map(str, every.where("anio in (2020, 2021)").collect()))


def test_command_line_builds_and_refreshes_a_mart(spark, tmp_path):
    folder, out = _extracts(hand_fixture(spark), str(tmp_path / "extracts")), str(tmp_path / "mart")
    assert main(["run_etl", folder, "--out", out, "--no-strict"]) == 0
    assert TableSet(spark, f"{out}/mart").read("dim_cliente").count() == 3
    assert main(["refresh_mart", folder, "--out", out]) == 0
    assert TableSet(spark, f"{out}/mart").read("dim_cliente").count() == 4


def test_a_retired_key_is_never_given_again(spark):
    src, root = hand_fixture(spark), new_work_dir(spark, "test-retired")

    def keys(*products: str) -> dict[str, int]:
        rows = src.producto.where(F.upper(F.trim("codigo_producto")).isin(*products))
        new = src.producto.limit(1).withColumn("codigo_producto", F.lit("ZZ-1"))
        part = Tables(spark, {**{n: src[n] for n in EXTRACTS}, "producto": rows.union(new) if "ZZ-1" in products else rows})
        _, tables = refresh.refresh_mart(part, root)
        return {r.codigo_producto: r.producto_sk for r in published_mart(tables)["dim_producto"].collect()}

    first = keys("FR-1", "HE-1")
    top = max(first, key=first.get)
    rest = min(first, key=first.get)
    assert keys(rest) == {rest: first[rest]}
    assert keys(rest, "ZZ-1")["ZZ-1"] > first[top]
