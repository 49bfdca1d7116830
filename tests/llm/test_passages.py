"""Passage removal against a brute-force version, over many small blocks and odd rows."""

import random

import pytest

import brute
from vivero.llm import passages


def corpus(seed, n=120):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)]
    shared = [[rng.choice(words) for _ in range(rng.randint(8, 40))] for _ in range(12)]
    texts = []
    for _ in range(n):
        parts = [rng.choice([rng.choice(shared), [rng.choice(words) for _ in range(rng.randint(0, 25))]])
                 for _ in range(rng.randint(0, 5))]
        texts.append(rng.choice([" ", "\n", "  "]).join(w for p in parts for w in p))
    return texts


@pytest.mark.parametrize("block_bytes", [300, 5000, 8 << 20])
def test_equals_brute_force(spark, block_bytes):
    texts = corpus(1) + [None, "", "   ", "á" * 3000, "one", "x " * 4000, "x " * 4000]
    ids = random.Random(2).sample(range(-50, 5000), len(texts))
    rows = list(zip(ids, texts))
    got = passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), block_bytes=block_bytes)
    assert sorted((r.doc_id, r.n_words, r.n_removed, brute.sha(r.text)) for r in got.collect()) == \
        sorted(brute.repeated_passages(rows))


def test_repeated_and_null_ids(spark):
    text = " ".join(f"w{i}" for i in range(20))
    rows = [(5, text, "a"), (5, text, "b"), (None, text, "c"), (None, text + " z", "d")]
    got = passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, factors string"))
    assert sorted((r.doc_id or -1, r.n_removed) for r in got.collect()) == [(-1, 20), (-1, 20), (5, 0), (5, 0)]


def test_factors_name_their_source(spark):
    a, b = ([f"{x}{i}" for i in range(20)] for x in "ab")
    rows = [(1, " ".join(a)), (2, " ".join(b)), (3, " ".join(["new", *a, *b]))]
    found = {r.doc_id: r.factors for r in passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(f) for f in found[3]] == [(1, 20, 1, 0), (21, 20, 2, 0)]


def test_empty_table(spark):
    assert passages.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
