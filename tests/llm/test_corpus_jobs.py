"""Corpus operators against brute-force versions and exact round trips, with odd rows."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import brute
import corpus_pipeline
from vivero.llm import line_quality, mixing, personal_data, phrase_index, secret_formats, token_rollups, warc
from vivero.llm.wavelet import WaveletMatrix

ODD = [None, "", " \t\n", "one", "É " * 50, "a b c d e f g h " * 30, "x" * 5000, "#tag $1 | <b>\n\nsame line here\nsame line here"]


def documents(spark, texts, source=lambda i: f"s{i % 3}"):
    rows = [(i, t, "en", source(i), None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def random_texts(seed, n=80):
    rng = random.Random(seed)
    return [" ".join(rng.choice(["the", "Of", "x1", "réf", "a-b", "end."]) for _ in range(rng.randint(0, 60))) for _ in range(n)]


def test_benchmark_phrases(spark):
    texts = ODD + random_texts(1)
    items = [(i, t) for i, t in enumerate([None, "", "the of", "x1 x1 a b", *random_texts(2, 10)])]
    got = phrase_index.benchmark_hits(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"), 5)
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.n_items, brute.sha(",".join(r.item_ids)), r.n_hit > 0) for r in got.collect()) \
        == sorted(brute.contamination(list(enumerate(texts)), items, 5))


def test_tasks_do_not_index_and_search_at_once(spark):
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    got = phrase_index.benchmark_hits(documents(spark, ODD), items)
    assert got._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1


def test_near_phrases(spark):
    docs = documents(spark, ["red x x green x blue", "red " + "x " * 30 + "green blue"])
    items = spark.createDataFrame([(1, "blue green red")], "item_id long, text string")
    got = phrase_index.search(phrase_index.build_index(docs), items, 3, near_distance=6).collect()
    assert sorted((r.doc_id, r.n_hit, r.n_near) for r in got) == [(0, 0, 1), (1, 0, 0)]


def test_quality_counts_and_frequent_lines(spark):
    texts = ODD + random_texts(3)
    got = line_quality.judge(documents(spark, texts)).collect()
    assert sorted(tuple(r)[:7] for r in got) == sorted(brute.quality_counts(list(enumerate(texts))))
    shared = " ".join(f"menu{i}" for i in range(30))
    own = lambda i: " ".join(f"w{i}_{k}" for k in range(25))
    docs = documents(spark, [f"{shared}\n{i}" for i in range(6)] + [f"{shared}\n{own(i)}" for i in range(3)], lambda i: "host")
    kept = {r.doc_id: r.kept for r in line_quality.judge(docs, most_documents=5).collect()}
    assert kept == {0: True, 1: False, 2: False, 3: False, 4: False, 5: False, 6: True, 7: True, 8: True}


def test_frequent_lines_follow_the_size_of_the_host(spark):
    shared = " ".join(f"menu{i}" for i in range(30))
    own = lambda i: " ".join(f"w{i}_{k}" for k in range(25))
    # Eight documents of each host hold the line: a fifth of the small one, a twenty-fifth of the large one.
    hosts = ["small"] * 40 + ["large"] * 200
    held = {*range(8), *range(40, 48)}
    docs = documents(spark, [f"{shared}\n{i}" if i in held else own(i) for i in range(240)], lambda i: hosts[i])
    assert {r.doc_id for r in line_quality.judge(docs).collect() if not r.kept} == set(range(1, 8))


def test_mix_reaches_targets(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "b", "c", None]), rng.randint(0, 50)) for i in range(3000)] + [(9999, "empty", 0)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.mix(df).toPandas()
    assert len(got) == len(rows) and got.copies.max() <= 2
    by = got.assign(taken=got.copies * got["size"]).groupby("source", dropna=False).agg(t=("target", "first"), k=("taken", "sum"))
    assert (by.t - by.k).abs().max() <= 50
    assert by.t.sum() == pytest.approx(1.5 * got["size"].sum())
    again = mixing.mix(df.repartition(7)).toPandas()
    assert got.sort_values("doc_id").copies.tolist() == again.sort_values("doc_id").copies.tolist()


def test_mix_repeats_long_documents_more_often(spark):
    df = spark.range(4000).selectExpr("id as doc_id", "'a' as source", "if(id % 2 = 0, 10, 190) as size")
    got = mixing.mix(df, share=1.5).toPandas()
    short, long = (got[got["size"] == n]["copies"].mean() for n in (10, 190))
    assert 1 < short < 1.3 and 1.5 < long < 1.6
    assert abs((got["copies"] * got["size"]).sum() - 1.5 * got["size"].sum()) <= 190


def test_archives_round_trip(spark, tmp_path):
    big = "WARC/1.1\r\n\r\n" + "é" * 100_000
    rows = [(1, "http://a\n", big), (2, None, big), (3, "u", None), (4, "u", ""), (None, "u", "x"), (6, "u", "x"), (7, "u", big + "."), (7, "u", big + ".")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    got = warc.read_captures(spark, str(tmp_path / "w")).collect()
    assert all(r.complete for r in got)
    assert sorted((r.page_id or 0, r.record_type, r.refers_to, r.payload_bytes) for r in got) == [
        (0, "revisit", 6, 1), (1, "revisit", 2, 200_012), (2, "response", None, 200_012), (3, "revisit", 4, 0),
        (4, "response", None, 0), (6, "response", None, 1), (7, "response", None, 200_013), (7, "response", None, 200_013)]
    assert {bytes(r.payload).decode() for r in got if r.page_id in (2, 7) and r.payload} == {big, big + "."}


def test_wavelet_matrix():
    ids = np.random.default_rng(1).integers(0, 50, 1000).astype(np.uint32)
    matrix, about = WaveletMatrix.from_bytes(WaveletMatrix.of(ids).to_bytes({"name": "x"}))
    assert about["name"] == "x" and matrix.to_array().tolist() == ids.tolist()
    assert [matrix[i] for i in range(0, 1000, 37)] == ids[::37].tolist()
    for value in (0, 7, 49, 63, 4000):
        at = np.flatnonzero(ids == value).tolist()
        assert matrix.count(value) == len(at) and matrix.count(value, 500) == sum(i < 500 for i in at)
        assert [matrix.find(value, k) for k in range(len(at) + 1)] == at + [-1]
    assert WaveletMatrix.of(np.zeros(0, np.uint32)).to_array().tolist() == []


def test_shapes_and_formats_are_learned():
    # Made-up addresses and credentials.
    lines = [(f"write to user{i}@mail.example today".split(), [0, 0, 1, 0]) for i in range(40)]
    field = personal_data.ShapeField.train(lines)
    found = personal_data.field_spans(field, pa.array(["é see bob77@host.test now", None]))
    assert found == [[("email", 6, 21)], []]
    rng = random.Random(1)
    known = ["key-" + "".join(rng.choice("0123456789") for _ in range(16)) for _ in range(100)]
    automaton = secret_formats.FormatAutomaton(known)
    assert automaton.score("key-0000111122223333") >= automaton.least > automaton.score("a-plain-old-word-2024")


def test_token_totals_ignore_repeated_batches(spark, tmp_path):
    counts = spark.createDataFrame([("a", "en", "v1", 5, 3), ("a", "en", "v1", 7, 7), (None, "en", "v1", 1, 1)],
                                   "source string, lang string, tokenizer string, tokens long, old_tokens long")
    totals = token_rollups.TokenTotals(spark, str(tmp_path / "t"))
    assert totals.apply("1", token_rollups.added(counts)) and not totals.apply("1", token_rollups.added(counts))
    totals.apply("2", token_rollups.withdrawn(counts.where("source is null")))
    totals.apply("3", token_rollups.recounted(counts))
    assert [tuple(r) for r in totals.read().collect()] == [("a", "en", "v1", 2, 14)]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary")
def test_pipeline_on_odd_rows(spark, tmp_path):
    spark.createDataFrame([(1, "nothing like it")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    body = " ".join(f"word{i}" for i in range(40))
    docs = documents(spark, ODD + [body, body, body + " more"]).withColumn("key", F.lit(1))
    docs = docs.union(docs.where(F.col("text") == body))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
    assert corpus_pipeline.write_tokens(spark, docs, str(tmp_path)).count() == docs.count() in (1, 2)
