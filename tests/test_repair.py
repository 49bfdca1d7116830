"""Staging that differs from its source is found and mended, as bags of rows."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vivero.plans import repair
from vivero.sources.extracts import Source
from vivero.sources.schemas import EXTRACTS
from vivero.sources.staging import stage_extracts
from vivero.sources.storage import TableSet

bag = lambda df: Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("broadcast", [10, 0])
def test_tables_against_counted_rows(spark, tmp_path, monkeypatch, broadcast):
    monkeypatch.setattr(repair, "ROWS_PER_GROUP", 20)
    monkeypatch.setattr(repair, "BROADCAST_ROWS", broadcast)
    rng = random.Random(3)
    rows = [(rng.choice([None, 1, 2]), rng.choice([None, "", "a", "A", "a "]), i % 50) for i in range(600)]
    # Values that moved to another column, repeats in other numbers, and changes of case and white space.
    wrong = rows[9:] + rows[20:23] * 2 + [(None, "a", 7), (1, None, 7)]
    table = lambda x: spark.createDataFrame(x, "a int, b string, c int")
    missing, surplus, mended = repair.repair_table(table(rows), table(wrong), str(tmp_path / "r"))
    want, have = Counter(rows), Counter(wrong)
    assert (missing, surplus) == ((want - have).total(), (have - want).total())
    assert bag(mended) == want
    found = {tuple(r)[:3]: r.times for r in spark.read.parquet(str(tmp_path / "r/differences")).collect()}
    assert found == {x: want[x] - have[x] for x in want | have if want[x] != have[x]}


def test_moved_values_and_empty_tables(spark, tmp_path):
    table = lambda *x: spark.createDataFrame(list(x), "a string, b string")
    assert repair.repair_table(table(("x", None)), table((None, "x")), str(tmp_path / "1"))[:2] == (1, 1)
    assert repair.repair_table(table(), table(), str(tmp_path / "2")) == (0, 0, None)
    missing, surplus, mended = repair.repair_table(table(), table(("x", None), ("x", None)), str(tmp_path / "3"))
    assert (missing, surplus, mended.count()) == (0, 2, 0)


def test_staging_is_mended_once(spark, odd_dir, tmp_path):
    source, root = Source(spark, odd_dir), str(tmp_path / "staging")
    stage_extracts(spark, odd_dir, root)
    staging = TableSet(spark, root)
    paths, _ = staging.manifest()
    source.pedido.where(F.col("codigo_pedido") % 10 != 7).write.parquet(f"{root}/faulty")
    staging.publish(paths | {"pedido": f"{root}/faulty"})
    lost = source.pedido.where(F.col("codigo_pedido") % 10 == 7).count()
    report = {r.table_name: tuple(r)[1:] for r in repair.repair_staging(source, staging).collect()}
    assert report == {t: (lost if t == "pedido" else 0, 0, source[t].count()) for t in EXTRACTS} and lost
    assert all(bag(staging.read(t)) == bag(source[t]) for t in EXTRACTS)
    version = staging.version()
    assert all(r.missing_rows == r.surplus_rows == 0 for r in repair.repair_staging(source, staging).collect())
    assert staging.version() == version
