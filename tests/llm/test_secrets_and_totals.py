"""Secrets, token totals, boilerplate without ids, and tables that are empty or have further columns.

All credentials here are made up for the test.
"""

import hashlib
import os
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vivero.llm import line_quality, mixing, personal_data, phrase_index, secret_formats, token_rollups, vocabulary
from vivero.llm.tokens import text_buffer

DOCUMENT = "doc_id long, text string, lang string, source string"


def plain_secrets(text):
    """What the patterns should find, written down without any shortcut."""
    found = []
    for m in re.finditer(r"""([A-Za-z_]+)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", text):
        word = re.search(r"(password|passwd|secret|token|api_?key)$", m[1].lower())
        if word and len(m[2]) >= 8:
            found.append((m.start() + word.start(), 0, f"assign:{m.start() + word.start()}:{m.end()}"))
    for number, (kind, pattern, least) in enumerate([("access", "AKIA[A-Z0-9]+", 16), ("hex", "[0-9a-f]+", 32)], 1):
        found += [(m.start(), number, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[0]) >= least]
    return ",".join(x for *_, x in sorted(found))


def test_secrets_of_every_length_that_known_ones_have(spark):
    rng = random.Random(5)
    some = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    credential = lambda: some("GHJKLMNPQRSTUVWXYZ", 4) + some("ghjkmnpqrstuvwxyz", 6)
    words = lambda n: " ".join(some("abcdeghiklmnoprstu", rng.randint(3, 12)) for _ in range(n))
    texts = [f"é {words(20)} password: {credential()} {words(5)} {some('0123456789abcdef', 40)}" for _ in range(200)]
    bare = [f"{words(10)} {credential()} {words(10)}" for _ in range(100)]
    clean = [f"{words(30)}. {rng.randint(10**15, 10**16)}" for _ in range(100)]
    odd = [None, "", "AKIA" + "Z9" * 7, "secret=short token = 'abcdefgh'", "xy-z " * 30_000]
    rows = [(i, t, "en", "s") for i, t in enumerate(texts + bare + clean + odd)]
    docs = spark.createDataFrame(rows, DOCUMENT).withColumn("spans", F.lit(1)).withColumn("kind", F.lit(2))
    got = {r.doc_id: r for r in secret_formats.find_secrets(docs, secret_formats.labelled_values(docs)).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        base = plain_secrets(text or "")
        assert got[i].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert set(filter(None, base.split(","))) <= set(got[i].spans.split(","))
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex) == tuple(base.count(k + ":") for k in secret_formats.KINDS)
    assert sum(f":{t.index(t.split()[10])}:" in got[i].spans for i, t in enumerate(bare, len(texts))) >= 85
    assert sum(got[i].spans != "" for i in range(300, 400)) <= 5


def test_boilerplate_without_ids(spark):
    shared = " ".join(f"menu{i}" for i in range(30))
    own = [" ".join(f"w{i}_{k}" for k in range(25)) for i in range(20)]
    texts = [f"{shared}\n{i}" for i in range(8)] + own
    for ids in (lambda i: i, lambda i: None, lambda i: 7):
        docs = spark.createDataFrame([(ids(i), t, "en", "host") for i, t in enumerate(texts)], DOCUMENT)
        judged = line_quality.judge(docs).collect()
        kept = sum(r.kept for r in judged)
        # One id for all: every row is the first document that holds the line.
        assert (len(judged), kept) == (28, 28 if ids(0) == 7 else 21)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary")
def test_token_counts_against_the_tokenizer(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", " \n", "Hello hello, wörld! 123", "x" * 3000, "a b " * 50]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], DOCUMENT).withColumn("tokens", F.lit("?"))
    got = sorted((r.doc_id, r.old_tokens, r.tokens) for r in token_rollups.count_tokens(docs, path, "v").collect())
    plain = Tokenizer.from_file(path)
    assert got == [(i, -(-len(t or "") // 4), len(plain.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary")
def test_new_words_are_encoded_together():
    coder = vocabulary.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    plain, given = coder.tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.append(len(texts))
            return plain.encode_batch_fast(texts, **options)

        def encode(self, words, **options):
            given.append(len(words))
            return plain.encode(words, **options)

    coder.tokenizer = Counting()
    # The last text, made up for the test, holds the character that is put between words.
    for text, most in ((" ".join(f"Wörd{i}, it's" for i in range(2000)), 30), ("a\x01b \x01 c", 10)):
        given.clear()
        ids, per_row = coder.encode(*text_buffer(pa.array([text])))
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids and per_row.tolist() == [len(ids)]
        assert sum(given) <= most


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCUMENT)
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert phrase_index.benchmark_hits(docs, items).isEmpty()
    assert line_quality.judge(docs).isEmpty()
    assert secret_formats.find_secrets(docs, secret_formats.labelled_values(docs)).isEmpty()
    assert personal_data.find_personal_data(docs, personal_data.labelled_lines(docs)).isEmpty()
    assert mixing.mix(mixing.document_sizes(docs)).isEmpty()
    full = spark.createDataFrame([(1, "a b c", "en", "s"), (None, None, None, None)], DOCUMENT)
    assert [r.n_hit for r in phrase_index.benchmark_hits(full, items.limit(0)).collect()] == [0, 0]


def test_items_in_several_passes(spark, monkeypatch):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(30)]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(words, k=60)), "en", "s") for i in range(40)], DOCUMENT)
    items = spark.createDataFrame([(i, " ".join(rng.choices(words, k=4))) for i in range(300)], "item_id long, text string")
    search = lambda: sorted(map(str, phrase_index.search(phrase_index.build_index(docs), items, 2, near_distance=4).collect()))
    at_once = search()
    monkeypatch.setattr(phrase_index, "CHARS_PER_PASS", 1000)
    assert search() == at_once
