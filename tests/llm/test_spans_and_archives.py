"""Spans beside each other, marks around them, and archives that other programs write."""

import base64
import gzip
import hashlib
import random

import numpy as np
import pyarrow as pa

from vivero.llm import personal_data, spans, warc
from vivero.llm.wavelet import WaveletMatrix


def test_spans_apart_from_others():
    rng = random.Random(4)
    some = lambda n: [("x", a, a + rng.randint(1, 9)) for a in (rng.randint(0, 200) for _ in range(n))]
    for _ in range(100):
        mine, others = some(20), some(rng.randint(0, 15))
        assert spans.apart_from(mine, others) == [s for s in mine if all(s[2] <= a or s[1] >= b for _, a, b in others)]


def test_marks_are_no_part_of_learned_spans():
    # Made-up addresses.
    field = personal_data.ShapeField.train([(f"write to user{i}@mail.example today".split(), [0, 0, 1, 0]) for i in range(40)])
    for before, after in ((">", ""), (")", ","), ("]", "]"), ("(", ")."), ("é <", ">")):
        text = f"é see {before}bob77@host.test{after} now"
        at = text.index("bob77")
        assert personal_data.field_spans(field, pa.array(["one", text])) == [[], [("email", at, at + 15)]]


def record(kind, block, **fields):
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:x:{kind}>", **fields, "Content-Length": len(block)}
    return "\r\n".join(["WARC/1.0", *(f"{k}:{' ' * (k != 'WARC-Type')}{v}" for k, v in head.items())]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_archives_of_other_programs(spark, tmp_path):
    page = "<p>é</p>".encode()
    digest = "sha1:" + base64.b32encode(hashlib.sha1(page).digest()).decode()
    http = b"HTTP/1.1 200 OK\r\nServer:x\r\nno colon here\r\n\r\n" + page
    with gzip.open(tmp_path / "a.warc.gz", "wb") as out:
        out.write(record("warcinfo", b"software: made up\r\nplain line") + record("request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n")
                  + record("response", http, **{"WARC-Target-URI": "http://a/", "WARC-Payload-Digest": digest})
                  + record("response", http, **{"WARC-Target-URI": "http://b/"}))
    got = warc.read_captures(spark, str(tmp_path)).orderBy("url").collect()
    assert [(r.url, bytes(r.payload), r.payload_digest, r.complete) for r in got] == [
        (url, page, digest.removeprefix("sha1:"), True) for url in ("http://a/", "http://b/")]


def test_wavelet_ranks_are_small_and_kept_in_the_file():
    ids = np.random.default_rng(2).integers(0, 5, 20_000).astype(np.uint32)
    matrix, _ = WaveletMatrix.from_bytes(WaveletMatrix.of(ids).to_bytes({}))
    assert sum(r.nbytes for r in matrix.ranks) < 0.07 * sum(p.nbytes for p in matrix.planes)
    for value in range(5):
        at = np.flatnonzero(ids == value)
        assert [matrix.find(value, k) for k in range(0, len(at), 97)] == at[::97].tolist()
        assert matrix.count(value, 7777) == (at < 7777).sum()
