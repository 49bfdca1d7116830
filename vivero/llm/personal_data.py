"""Find personal data with patterns and a conditional random field over word shapes.

Patterns find what is written in the usual way.  A linear-chain CRF, trained on
a small table of labelled lines, adds what has the shape and the surroundings
of such data but not the exact form.  It sees each word as its shape only
(letters, digits and marks), so a batch of texts has few distinct words; their
scores are computed once, and Viterbi runs over many lines at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivero.llm.spans import Span, apart_from, digest, in_order, written
from vivero.llm.tokens import SPACED_WORD, byte_set, chunks, find_words, hash_words, text_buffer

KINDS = ("email", "ip", "card", "phone")
TAGS = ("other", *KINDS)
#: Labelled lines that the model is trained on, at most.
TRAINING_LINES = 1500

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind keeps the search from starting again inside a long number.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

RESULT_SCHEMA = ("doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, "
                 "spans string")


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = at - (len(before) - len(before.rstrip(_LOCAL)))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find: e-mail and IP addresses, card numbers and international phone numbers."""
    found = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or "0") <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return in_order(found, KINDS)


# Word shapes: letters become a or A, digits 0, other ASCII characters stay.
SHAPE = np.arange(256, dtype=np.uint8)
SHAPE[byte_set([(0x61, 0x7A), (0x80, 0xFF)])] = ord("a")
SHAPE[byte_set([(0x41, 0x5A)])] = ord("A")
SHAPE[byte_set([(0x30, 0x39)])] = ord("0")
_SHAPE_BYTES = SHAPE.tobytes()


def shape_features(shape: bytes) -> list[str]:
    """Features of a word shape: the shape with runs shortened, its marks, and how many digits it has."""
    text = shape.decode("ascii")
    runs = re.sub(r"(.)\1+", r"\1+", text)
    core = runs.strip(".,;:!?()\"'")
    digits = text.count("0")
    return ["bias", f"runs={core[:24]}", f"marks={''.join(sorted(set(core) - set('aA0+')))}",
            f"digits={min(digits, 20)}", f"all digits={digits == len(text)}", f"first={core[:1]}"]


class ShapeField:
    """A linear-chain CRF whose words are known by their shape only."""

    def __init__(self, weights: dict[str, np.ndarray], moves: np.ndarray):
        self.weights, self.moves = weights, moves

    def scores(self, shape: bytes) -> np.ndarray:
        """The score of each tag for a word of this shape."""
        zero = np.zeros(len(TAGS))
        return sum((self.weights.get(f, zero) for f in shape_features(shape)), zero)

    @classmethod
    def train(cls, lines: list[tuple[list[str], list[int]]], rounds: int = 6, rate: float = 0.2) -> ShapeField:
        """Fit to labelled lines (words, tags) by gradient steps on the conditional log-likelihood."""
        k = len(TAGS)
        weights: dict[str, np.ndarray] = {}
        moves = np.zeros((k, k))
        shaped = [([shape_features(w.encode().translate(_SHAPE_BYTES)) for w in words], np.array(tags))
                  for words, tags in lines if words]
        for turn in range(rounds):
            step = rate / (1 + turn)
            for words, tags in shaped:
                score = np.array([sum(weights.setdefault(f, np.zeros(k)) for f in w) for w in words])
                forward, back = score.copy(), np.zeros_like(score)
                for t in range(1, len(words)):
                    forward[t] += np.logaddexp.reduce(forward[t - 1][:, None] + moves, axis=0)
                for t in reversed(range(len(words) - 1)):
                    back[t] = np.logaddexp.reduce(moves + score[t + 1] + back[t + 1], axis=1)
                total = np.logaddexp.reduce(forward[-1])
                wrong = -np.exp(forward + back - total)
                wrong[np.arange(len(words)), tags] += 1
                for features, change in zip(words, wrong):
                    for f in features:
                        weights[f] += step * change
                if len(words) > 1:
                    pairs = np.exp(forward[:-1, :, None] + moves + (score + back)[1:, None, :] - total)
                    change = -pairs.sum(axis=0)
                    np.add.at(change, (tags[:-1], tags[1:]), 1)
                    moves = moves + step * change
        return cls(weights, moves)

    def decode(self, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The best tags for many lines at once: scores of all words in turn, and each line's first word."""
        size = np.diff(first)
        by_size = np.argsort(-size, kind="stable")
        begin, size = first[:-1][by_size], size[by_size]
        tags = np.zeros(len(scores), dtype=np.int8)
        if not len(size) or not size[0]:
            return tags
        active = np.searchsorted(-size, -np.arange(size[0]), side="left")  # lines longer than t
        came = np.zeros((len(scores), len(TAGS)), dtype=np.int8)
        best = scores[begin[:active[0]]]
        last = np.zeros(active[0], dtype=np.int64)
        last[size[:active[0]] == 1] = best[size[:active[0]] == 1].argmax(axis=1)
        for t in range(1, size[0]):
            n = active[t]
            ways = best[:n, :, None] + self.moves
            came[begin[:n] + t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[begin[:n] + t]
            ends = np.flatnonzero(size[:n] == t + 1)
            last[ends] = best[ends].argmax(axis=1)
        for t in reversed(range(size[0])):
            n = active[t]
            tags[begin[:n] + t] = last[:n]
            last[:n] = came[begin[:n] + t, last[:n]]
        return tags


def labelled_lines(docs: DataFrame, most: int = TRAINING_LINES) -> list[tuple[list[str], list[int]]]:
    """A training table from the documents themselves: lines with their words tagged by the patterns.

    Lines with a digit or an @ are of use, also those where the patterns find
    nothing, such as version numbers.  Of the distinct ones the ``most`` with
    the smallest hashes are taken, so that reruns agree.
    """

    marked = re.compile("[0-9@]")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, tags = [], []
            for text in batch.column("text").to_pylist():
                for line in text.split("\n"):
                    if marked.search(line) and len(line) < 2000:
                        spans = pattern_spans(line)
                        lines.append(line)
                        tags.append([next((TAGS.index(k) for k, a, b in spans if a < m.end() and b > m.start()), 0)
                                     for m in re.finditer(r"[^\x20\x09-\x0D]+", line)])
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.string()), pa.array(tags, pa.list_(pa.int32()))],
                                             names=["line", "tags"])

    rows = (docs.where("text is not null").select("text").mapInArrow(label, "line string, tags array<int>")
            .dropDuplicates(["line"]).orderBy(F.xxhash64("line"), "line").limit(most).collect())
    return [(re.findall(r"[^\x20\x09-\x0D]+", r.line), list(r.tags)) for r in rows]


#: What may stand around a span without being part of it.
MARKS = b".,;:!?()\"'<>[]"


def field_spans(field: ShapeField, column: pa.Array) -> list[list[Span]]:
    """For each text, the runs of words to which the CRF gives one kind, without marks around them."""
    data, offsets = text_buffer(column)
    starts, ends, first_word = find_words(data, offsets, SPACED_WORD)
    found: list[list[Span]] = [[] for _ in range(len(column))]
    if not len(starts):
        return found
    shapes, sample, which = np.unique(hash_words(data, starts, ends, SHAPE), return_index=True, return_inverse=True)
    scores = np.array([field.scores(SHAPE[data[starts[i]:ends[i]]].tobytes()) for i in sample])
    lines = np.unique(np.concatenate([first_word, np.searchsorted(starts, np.flatnonzero(data == 0x0A))]))
    tags = field.decode(scores[which], lines)
    # Code points before each byte: all bytes but those that continue a character.
    points = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
    begins = np.zeros(len(tags) + 1, dtype=bool)
    begins[lines] = True
    hits = np.flatnonzero(tags)
    for at in hits[(begins[hits]) | (tags[hits] != tags[hits - 1])].tolist():
        end = at + 1
        while end < len(tags) and tags[end] == tags[at] and not begins[end]:
            end += 1
        row = int(np.searchsorted(first_word, at, side="right")) - 1
        low, word = offsets[row], data[starts[at]:ends[end - 1]].tobytes()
        start = int(points[starts[at]] - points[low]) + len(word) - len(word.lstrip(MARKS))
        inner = word.strip(MARKS).decode()
        if inner:
            found[row].append((TAGS[tags[at]], start, start + len(inner)))
    return found


def find_personal_data(docs: DataFrame, labelled: list[tuple[list[str], list[int]]]) -> DataFrame:
    """Personal data in each document (doc_id, text), one row per row.

    Counts and ``base_sha256`` cover what the patterns find; ``spans`` lists
    these and, where they don't touch one of them, the spans of a CRF trained
    on ``labelled`` lines (words, tags as numbers of ``TAGS``).  Offsets count
    code points.  Null and empty texts have no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ShapeField.train(labelled))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            rows = []
            more = field_spans(shared.value, batch.column("text"))
            for text, extra in zip(batch.column("text"), more):
                text = text.as_py() or ""
                base = pattern_spans(text)
                kinds = [kind for kind, _, _ in base]
                rows.append((*(kinds.count(k) for k in KINDS), digest(base),
                             written(in_order(base + apart_from(extra, base), KINDS))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c) for c in zip(*rows))],
                                             names=[x.split()[0] for x in RESULT_SCHEMA.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, RESULT_SCHEMA)
