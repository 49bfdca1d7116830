"""Operators checked against brute-force versions on small made-up rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F

from vivero.operators.keys import assign_surrogate_keys, count_smaller
from vivero.operators.latest import earliest_by, latest_by
from vivero.operators.sketches import heavy_hitters, relative_quantiles
from vivero.operators.skew import hot_keys, salted_join
from vivero.sources.extracts import SchemaMismatch, read_extract


def test_count_smaller_equals_rank_across_many_ranges(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(0, 50) if i % 17 else None) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, v int")
    got = count_smaller(df, "v", "s", rows_per_range=100)
    want = df.where("v IS NOT NULL").withColumn("r", F.rank().over(Window.orderBy("v")) - 1)
    joined = got.join(want, "id", "left").collect()
    assert all((r.s is None and r.r is None) or r.s == r.r for r in joined)


def test_surrogate_keys_are_consecutive_and_repeatable(spark):
    df = spark.createDataFrame([(k,) for k in random.Random(5).sample(range(10**6), 3000)], "k long")
    a = assign_surrogate_keys(df.repartition(7), "k", "sk", start=10, rows_per_range=200)
    b = assign_surrogate_keys(df.repartition(3), "k", "sk", start=10, rows_per_range=200)
    ra = sorted((r.k, r.sk) for r in a.collect())
    assert [sk for _, sk in ra] == list(range(10, 3010))
    assert ra == sorted((r.k, r.sk) for r in b.collect())


@pytest.mark.parametrize("rows", [[(1,), (2,), (2,)], [(1,), (None,)]])
def test_surrogate_keys_fail_on_repeated_or_null_keys(spark, rows):
    df = spark.createDataFrame(rows, "k long")
    with pytest.raises(PySparkException):
        assign_surrogate_keys(df, "k", "sk").collect()


def test_salted_join_equals_plain_join(spark):
    rnd = random.Random(9)
    # One key holds about a third of the rows.
    left = spark.createDataFrame([(i, 0 if i % 3 == 0 else rnd.randint(1, 40)) for i in range(3000)],
                                 "id long, k int")
    right = spark.createDataFrame([(k, f"name-{k}") for k in range(0, 30)], "k int, name string")
    hot = hot_keys(left, "k", 0.05)
    assert hot == [0]
    salted = salted_join(left, right, "k", "left", hot=hot, salts=8, seed_cols=["id"])
    plain = left.join(right, "k", "left")
    assert sorted(salted.select("id", "k", "name").collect()) == sorted(plain.select("id", "k", "name").collect())


def test_latest_and_earliest_pick_by_order_column(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 3, "c"), (1, 2, "b"), (2, 5, "x"), (2, 5, "x")],
                               "k int, t int, v string")
    assert sorted(tuple(r) for r in latest_by(df, "k", "t").select("k", "t", "v").collect()) == \
        [(1, 3, "c"), (2, 5, "x")]
    assert sorted(tuple(r) for r in earliest_by(df, "k", "t").select("k", "t", "v").collect()) == \
        [(1, 1, "a"), (2, 5, "x")]


def _exact_quantile(values, q):
    values = sorted(values)
    need = q * len(values)
    for i, v in enumerate(values, 1):
        if i >= need:
            return v
    return values[-1]


def test_relative_quantiles_within_error(spark):
    rnd = random.Random(11)
    rows = [("a" if i % 2 else "b", round(rnd.lognormvariate(3, 2) * (1 if i % 9 else -1), 2))
            for i in range(5000)] + [("a", 0.0)] * 30
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in relative_quantiles(df, ["g"], "v", [0.5, 0.9, 0.99], ["p50", "p90", "p99"]).collect()}
    for g in ("a", "b"):
        vals = [v for gg, v in rows if gg == g]
        assert got[g].n == len(vals)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = _exact_quantile(vals, q)
            assert math.isclose(getattr(got[g], name), exact, rel_tol=0.01, abs_tol=1e-9)


def test_heavy_hitters_threshold(spark):
    rows = [("hot",)] * 300 + [("warm",)] * 20 + [(f"c{i}",) for i in range(680)] + [(None,)] * 50
    got = {r.k: r.lineas for r in heavy_hitters(spark.createDataFrame(rows, "k string"), "k", 0.01).collect()}
    assert got == {"hot": 300.0, "warm": 20.0}


def test_approx_distinct_within_five_percent(spark):
    from vivero.operators.sketches import approx_distinct
    df = spark.createDataFrame([(i % 7, i) for i in range(70000)], "g int, v long")
    for r in df.groupBy("g").agg(approx_distinct("v").alias("n")).collect():
        assert abs(r.n - 10000) / 10000 <= 0.05


def test_schema_mismatch_fails(spark, tmp_path):
    path = str(tmp_path)
    spark.createDataFrame([(1, "x")], "codigo_pedido string, numero_linea string") \
        .write.parquet(f"{path}/detalle_pedido.parquet")
    with pytest.raises(SchemaMismatch):
        read_extract(spark, path, "detalle_pedido")


def test_conform_columns_renames_casts_and_fills(spark):
    from pyspark.sql import types as T
    from vivero.operators.conform import conform_columns
    df = spark.createDataFrame([("7", "2.50", "x"), ("not a number", None, "y")], "a string, b string, c string")
    target = T.StructType([T.StructField("id", T.LongType()), T.StructField("price", T.DecimalType(15, 2)),
                           T.StructField("missing", T.DateType())])
    rows = conform_columns(df, {"id": "a", "price": "b"}, target).collect()
    assert [tuple(r) for r in rows] == [(7, __import__("decimal").Decimal("2.50"), None), (None, None, None)]


def test_clean_and_correct_columns(spark):
    from vivero.plans.cleaning import clean_columns, correct_values
    df = spark.createDataFrame([(" a\t", -5, None), ("  ", 3, "b")], "s string, n int, t string")
    cleaned = clean_columns(df)
    assert [tuple(r) for r in cleaned.collect()] == [("a", -5, None), (None, 3, "b")]
    fixed = correct_values(cleaned, defaults={"t": "DESCONOCIDO"}, rules={"n": (F.col("n") < 0, 0)})
    assert [tuple(r) for r in fixed.collect()] == [("a", 0, "DESCONOCIDO"), (None, 3, "b")]


def test_lookup_keys_keeps_unmatched_rows(spark):
    from vivero.operators.skew import lookup_keys
    fact = spark.createDataFrame([(i, "h" if i % 2 else f"k{i % 5}") for i in range(400)] + [(999, None)],
                                 "id int, code string")
    dim = spark.createDataFrame([("h", 1), ("k0", 2), ("k2", 3)], "code string, sk int")
    got = {r.id: r.sk for r in lookup_keys(fact, dim, "code", "sk", seed_cols=["id"]).collect()}
    want = {r.id: r.sk for r in fact.join(dim, "code", "left").collect()}
    assert got == want and len(got) == 401


def test_jdbc_extract_round_trip(spark):
    from vivero.sources.extracts import read_jdbc_extract
    from vivero.sources.schemas import EXTRACT_SCHEMAS
    url = "jdbc:derby:memory:vivero_test;create=true"
    rows = [(i, 1 + i % 3, f"SU-{i:07d}", i % 4 - 1, None if i % 5 == 0 else __import__("decimal").Decimal("2.25"))
            for i in range(1, 61)]
    src = spark.createDataFrame(rows, EXTRACT_SCHEMAS["detalle_pedido"])
    try:
        src.write.format("jdbc").option("url", url).option("dbtable", "DETALLE").mode("overwrite").save()
    except Exception as exc:  # the embedded database is optional
        pytest.skip(f"embedded JDBC database unavailable: {exc}")
    back = read_jdbc_extract(spark, url, "detalle_pedido", table="DETALLE", partition_column="codigo_pedido",
                             lower_bound=1, upper_bound=61, num_partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert back.schema == EXTRACT_SCHEMAS["detalle_pedido"]
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == rows


def test_database_tables_must_have_the_declared_columns(spark):
    from vivero.sources.extracts import SchemaMismatch, as_declared
    table = spark.sql("SELECT 'A' AS CATEGORIA, 'b' AS DESCRIPCION_TEXTO, NULL AS DESCRIPCION_HTML, 'c' AS IMAGEN")
    assert as_declared(table, "categoria").first().asDict() == {
        "categoria": "A", "descripcion_texto": "b", "descripcion_html": None, "imagen": "c"}
    for wrong in (table.drop("IMAGEN"), table.selectExpr("*", "1 AS extra")):
        with pytest.raises(SchemaMismatch):
            as_declared(wrong, "categoria")
    lines = "SELECT {} AS codigo_pedido, 1 AS numero_linea, 'X' AS codigo_producto, '2' AS cantidad, 1.5 AS precio_unidad"
    assert as_declared(spark.sql(lines.format(7)), "detalle_pedido").first().cantidad == 2
    with pytest.raises(SchemaMismatch):
        as_declared(spark.sql(lines.format("array(7)")), "detalle_pedido")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        as_declared(spark.sql(lines.format("'seven'")), "detalle_pedido").collect()


def test_rank_by_value_equals_rank_with_a_hot_value(spark):
    from vivero.operators.keys import rank_by_value
    rnd = random.Random(21)
    # A third of the rows share one value.
    rows = [(i, 7 if i % 3 == 0 else (None if i % 29 == 0 else rnd.randint(0, 300))) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, v int")
    got = {r.id: r.s for r in rank_by_value(df, "v", "s", rows_per_range=50).collect()}
    want = {r.id: r.r for r in df.where("v IS NOT NULL")
            .withColumn("r", F.rank().over(Window.orderBy("v")) - 1).collect()}
    assert got == {i: want.get(i) for i in got} and len(got) == 3000


@pytest.mark.parametrize("inclusive", [False, True])
def test_running_sum_equals_window_with_a_hot_group(spark, inclusive):
    from vivero.operators.keys import running_sum
    rnd = random.Random(33)
    # Group 0 holds a third of the rows.
    rows = [(i, 0 if i % 3 == 0 else rnd.randint(1, 20), rnd.randint(0, 50), i, rnd.randint(-5, 100))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, g int, d int, k long, v long")
    got = {r.id: r.s for r in running_sum(df, "g", ["d", "k"], "v", "s", inclusive=inclusive,
                                           rows_per_range=100).collect()}
    upto = 0 if inclusive else -1
    w = Window.partitionBy("g").orderBy("d", "k").rowsBetween(Window.unboundedPreceding, upto)
    want = {r.id: r.s for r in df.withColumn("s", F.coalesce(F.sum("v").over(w), F.lit(0))).collect()}
    assert got == want
