"""The command line lists the jobs and writes a job's result."""

from __future__ import annotations

from vivero.__main__ import main


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    names = set(capsys.readouterr().out.split())
    assert {"run_etl", "fact_ventas", "sales_by_time_rollup", "product_pair_affinity"} <= names


def test_job_writes_its_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "rollup")
    assert main(["payments_by_time_rollup", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).where("nivel = 3").count() == 1
