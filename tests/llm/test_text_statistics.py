"""Periodic runs, the source audit and language-model scores against plain versions, with odd rows."""

import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

import brute
from oracle import rows_of_spark, rows_of_sql
from vivero.llm import ngram_scores, periodic_runs, source_audit, tokens
from vivero.llm.packing import pack, unpack

ODD = [None, "", " \t\n", "one", "É " * 50, "a b c d e f g h " * 30, "x" * 5000, "A a A a A a a\n" * 9]
COLUMNS = "doc_id long, text string, lang string, source string, held_out boolean, n bigint, runs int, term string, block int"


def documents(spark, texts, langs=("en", "de", None), sources=("a", "b", None, "")):
    rows = [(i, t, langs[i % len(langs)], sources[i % len(sources)], i % 4 == 1, 7, 7, "x", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def random_texts(seed, n):
    rng = random.Random(seed)
    return [" ".join(rng.choice(["the", "The", "x1", "réf", "a-b", "end."]) for _ in range(rng.randint(0, 60))) for _ in range(n)]


def plain_runs(words, least):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - q:
            end = at
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            if end > at and end - at + q >= max(least, 2 * q):
                # The first period found for a stretch is its smallest.
                found.setdefault((at, end - at + q), q)
            at = end + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def test_runs_of_short_sequences():
    rng = random.Random(5)
    for _ in range(500):
        symbols = [rng.randint(1, rng.choice([1, 2, 4])) for _ in range(rng.randint(1, 40))]
        assert [tuple(r) for r in periodic_runs.runs_of(symbols).tolist()] == plain_runs(symbols, 2)


def test_collapsed_texts(spark):
    rng = random.Random(6)
    piece = [f"w{rng.randint(0, 9)}" for _ in range(40)]
    texts = ODD + random_texts(7, 40) + [" ".join(["start", *piece * 3, *piece[:7], "end", *piece]), "no " * 3000, "one", "one"]
    got = {r.doc_id: r for r in periodic_runs.collapse_runs(documents(spark, texts)).collect()}
    assert sorted(got) == list(range(len(texts)))
    for doc_id, text in enumerate(texts):
        words = brute.SPACED.findall(text or "")
        runs = plain_runs(words, 12)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in got[doc_id].runs] == runs
        assert got[doc_id].n_words == len(words)
        assert got[doc_id].text == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_source_audit_matches_reference_sql(spark):
    docs = documents(spark, ODD + random_texts(8, 60))
    con = duckdb.connect()
    con.register("documents", docs.select("doc_id", "text", "lang", "source").toArrow())
    assert rows_of_spark(source_audit.audit_sources(docs)) == rows_of_sql(con, source_audit.SOURCE_AUDIT_SQL)


def test_source_audit_cuts_equal_values_in_order_of_terms(spark):
    docs = documents(spark, ["d c b a É"] * 3 + ["other " * 50] * 3, ["en"], ["s"])
    docs = docs.selectExpr("text", "lang", "if(text like 'd%', 's', 't') as source")
    got = source_audit.leading_terms(source_audit.count_terms(docs), 3).where("source = 's'").collect()
    assert sorted((r["rank"], r["item"]) for r in got) == [(1, "a"), (2, "b"), (3, "c")]


def plain_base_scores(texts, held_out):
    tokens_of = [[*re.findall(brute.SPACED, brute.fold(t)), None] for t in texts]
    known = Counter(t for words, held in zip(tokens_of, held_out) if not held for t in words)
    total = sum(known.values())
    return [(len(words), sum(known[t] > 0 for t in words), total,
             sum(math.log10((known[t] + 1) / (total + len(known) + 1)) for t in words)) for words in tokens_of]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores(spark, order):
    rng = random.Random(9)
    pairs = [f"left{i} right{i}" for i in range(40)]
    texts = ODD + [" ".join(rng.choice(pairs) for _ in range(50)) for _ in range(60)]
    docs = documents(spark, texts)
    blocks = ngram_scores.encode(docs)
    model = ngram_scores.train(blocks, order, part_keys=900)
    assert model.count() > 1
    got = {r.doc_id: r for r in ngram_scores.score(blocks, model).collect()}
    want = plain_base_scores(texts, [i % 4 == 1 for i in range(len(texts))])
    for doc_id, (n_tokens, n_known, total, base) in enumerate(want):
        row = got[doc_id]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (doc_id % 4 == 1, n_tokens, n_known, total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        if order == 1:
            assert math.isclose(row.score, base, rel_tol=1e-9)
        elif row.held_out and doc_id >= len(ODD):
            # The second word of each pair follows from the first.
            assert row.score > 0.7 * base
    # The same scores without a broadcast.
    assert {r.doc_id: r for r in ngram_scores.score(blocks, model, most_broadcast=-1).collect()} == got


def test_count_filter_never_loses_a_count():
    keys = tokens.mix(np.arange(20_000, dtype=np.uint64))
    counts = np.random.default_rng(1).zipf(1.5, 10_000) % 5000 + 1
    known = ngram_scores.CountFilter.holding(keys[:10_000], counts)
    levels = known.levels(keys)
    exact = np.frexp(counts.astype(float))[1]
    assert (levels[:10_000] >= exact).all()
    assert (levels[:10_000] > exact).mean() < 0.01 and (levels[10_000:] > 0).mean() < 0.01


def test_empty_tables(spark):
    docs = documents(spark, ["a"]).limit(0)
    assert periodic_runs.collapse_runs(docs).count() == 0
    assert source_audit.audit_sources(docs).count() == 0
    assert ngram_scores.score_texts(docs).count() == 0


def test_word_hashes_tell_mirrored_words_apart():
    word = "a"
    for _ in range(12):
        # Thue-Morse words, which defeat hashes that weigh letters by powers of a number.
        word += word.translate(str.maketrans("ab", "ba"))
    other = word.translate(str.maketrans("ab", "ba"))
    data, offsets = tokens.text_buffer(pa.array([f"{word} {other} {word}"]))
    starts, ends, _ = tokens.find_words(data, offsets, tokens.SPACED_WORD)
    first, second, third = tokens.hash_words(data, starts, ends)
    assert first == third != second


def test_packed_arrays_come_back():
    arrays = [np.array([], np.int64), np.array([5, -3, 1 << 62, -(1 << 63), (1 << 63) - 1]), np.arange(9)]
    assert all((a == b).all() and len(a) == len(b) for a, b in zip(arrays, unpack(pack(*arrays)), strict=True))
