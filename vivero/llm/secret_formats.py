"""Find secrets with patterns and with automata inferred from known credentials.

Patterns find values behind words like ``password`` and well-known forms.
Their values are labelled credentials, from which a probabilistic automaton is
inferred for each kind: the values form a prefix tree, and states whose
continuations are statistically compatible are merged (Carrasco and Oncina's
ALERGIA).  One more automaton comes from ordinary strings.  Every other string
that could be a credential is then scored: its format must be as likely and as
long as that of known credentials, and likelier than among ordinary strings.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivero.llm.spans import Span, apart_from, digest, in_order, written
from vivero.llm.tokens import chunks
from vivero.session import stored

KINDS = ("assign", "access", "hex")
#: The label of strings that are no credentials.
ORDINARY = "ordinary"
#: Labelled credentials of each kind that an automaton is inferred from, at most.
TRAINING_VALUES = 400
#: A format counts as known if it is at least as likely, and as long, as this share of the labelled values.
LEAST_RANK = 0.05

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}+")
#: Strings to score: what a value behind ``password`` may look like.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{8,}+")
#: Scored strings whose result a task remembers.
_REMEMBERED = 1 << 16

RESULT_SCHEMA = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"


def pattern_spans(text: str) -> list[tuple[Span, str]]:
    """What the patterns find, with the secret value of each."""
    found = []
    lower = text.lower()
    if any(word in lower for word in ("password", "passwd", "secret", "token", "api")):
        found += [(("assign", *m.span()), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [(("access", *m.span()), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(("hex", *m.span()), m[0]) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[0][1], KINDS.index(x[0][0])))


_CLASSES = str.maketrans({**{c: "0" for c in "0123456789"}, **{c: "f" for c in "abcdef"},
                          **{c: "z" for c in "ghijklmnopqrstuvwxyz"}, **{c: "A" for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}})


class FormatAutomaton:
    """A deterministic probabilistic automaton over character classes.

    ``counts[s]`` says how many values reached state s, ``ends[s]`` how many
    ended there, ``moves[s]`` the next state and its count for each class.
    """

    def __init__(self, values: list[str], confidence: float = 0.05):
        self.counts, self.ends, self.moves = [0], [0], [{}]
        for value in values:
            state = 0
            self.counts[0] += 1
            for symbol in value.translate(_CLASSES):
                if symbol not in self.moves[state]:
                    self.moves[state][symbol] = [len(self.counts), 0]
                    self.counts.append(0)
                    self.ends.append(0)
                    self.moves.append({})
                step = self.moves[state][symbol]
                step[1] += 1
                state = step[0]
                self.counts[state] += 1
            self.ends[state] += 1
        self.bound = math.sqrt(0.5 * math.log(2 / confidence))
        self._merge_states()
        scores, lengths = sorted(self.score(v) for v in values), sorted(map(len, values))
        self.least = scores[int(LEAST_RANK * len(scores))] if scores else math.inf
        # Merged states no longer tell how long a value may be.
        self.lengths = range(lengths[int(LEAST_RANK * len(lengths))], lengths[-1] + 1) if lengths else range(0)

    def _differ(self, a: int, n: int, b: int, m: int) -> bool:
        """Whether a of n and b of m are too far apart to be one probability (Hoeffding's bound)."""
        return abs(a / n - b / m) > self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))

    def _compatible(self, one: int, two: int) -> bool:
        open_pairs = [(one, two)]
        while open_pairs:
            a, b = open_pairs.pop()
            n, m = self.counts[a], self.counts[b]
            if self._differ(self.ends[a], n, self.ends[b], m):
                return False
            for symbol in self.moves[a].keys() | self.moves[b].keys():
                x, y = self.moves[a].get(symbol), self.moves[b].get(symbol)
                if self._differ(x[1] if x else 0, n, y[1] if y else 0, m):
                    return False
                if x and y:
                    open_pairs.append((x[0], y[0]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a state that still heads a tree to another state, and so on below."""
        open_pairs = [(into, tree)]
        while open_pairs:
            a, b = open_pairs.pop()
            self.counts[a] += self.counts[b]
            self.ends[a] += self.ends[b]
            for symbol, (state, n) in self.moves[b].items():
                if symbol in self.moves[a]:
                    self.moves[a][symbol][1] += n
                    open_pairs.append((self.moves[a][symbol][0], state))
                else:
                    self.moves[a][symbol] = [state, n]

    def _merge_states(self) -> None:
        kept = [0]
        while True:
            edge = next(((s, symbol) for s in kept for symbol in sorted(self.moves[s])
                         if self.moves[s][symbol][0] not in kept), None)
            if edge is None:
                return
            state = self.moves[edge[0]][edge[1]][0]
            same = next((k for k in kept if self._compatible(k, state)), None)
            if same is None:
                kept.append(state)
            else:
                self.moves[edge[0]][edge[1]][0] = same
                self._fold(same, state)

    def score(self, value: str) -> float:
        """The mean log-likelihood of a value's characters and its end; minus infinity if it can't occur."""
        state, total = 0, 0.0
        for symbol in value.translate(_CLASSES):
            step = self.moves[state].get(symbol)
            if step is None:
                return -math.inf
            total += math.log(step[1] / self.counts[state])
            state = step[0]
        return (total + math.log(self.ends[state] / self.counts[state])) / (len(value) + 1) if self.ends[state] else -math.inf


def labelled_values(docs: DataFrame, most: int = TRAINING_VALUES) -> dict[str, list[str]]:
    """Distinct credentials that the patterns find, by kind, and ordinary strings.

    Of each kind these are the ``most`` with the smallest hashes.  Each
    document offers one ordinary string, picked by hash from those that could
    be credentials but that no pattern touches.
    """

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                credentials = pattern_spans(text)
                found += [(span[0], value) for span, value in credentials]
                others = apart_from(((ORDINARY, *m.span()) for m in _CANDIDATE.finditer(text)), [span for span, _ in credentials])
                found += [(ORDINARY, min({text[a:b] for _, a, b in others}, key=lambda x: (zlib.crc32(x.encode()), x)))] if others else []
            found = [x for x in found if len(x[1]) <= 200]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.string()) for i in (0, 1)], names=["kind", "value"])

    found = stored(docs.where("text is not null").select("text").mapInArrow(values, "kind string, value string").distinct(),
                   "credentials")
    return {kind: [r.value for r in found.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(most).collect()]
            for kind in (*KINDS, ORDINARY)}


def find_secrets(docs: DataFrame, labelled: dict[str, list[str]]) -> DataFrame:
    """Secrets in each document (doc_id, text), one row per row.

    Counts and ``base_sha256`` cover what the patterns find; ``spans`` lists
    these and the other strings whose format is likely under the automaton of a
    kind and less likely among the ``ordinary`` strings of ``labelled``.
    Offsets count code points.  Null and empty texts have no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        {kind: FormatAutomaton(values) for kind, values in labelled.items() if values})

    def kind_of(value: str) -> str | None:
        scores = {kind: a.score(value) for kind, a in shared.value.items()}
        usual = scores.pop(ORDINARY, -math.inf)
        likely = {kind: x for kind, x in scores.items()
                  if len(value) in shared.value[kind].lengths and x >= shared.value[kind].least and x > usual}
        return max(likely, key=likely.get, default=None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = lru_cache(_REMEMBERED)(kind_of)
        by_format = lambda text: ((kind(m[0]), *m.span()) for m in _CANDIDATE.finditer(text) if kind(m[0]))
        for batch in chunks(batches):
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                base = [span for span, _ in pattern_spans(text)]
                kinds = [kind for kind, _, _ in base]
                rows.append((*(kinds.count(k) for k in KINDS), digest(base),
                             written(in_order(base + apart_from(by_format(text), base), KINDS))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c) for c in zip(*rows))],
                                             names=[x.split()[0] for x in RESULT_SCHEMA.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, RESULT_SCHEMA)
