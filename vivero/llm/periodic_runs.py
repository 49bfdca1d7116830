"""Find stretches of words that repeat with a period, and reduce each to one copy.

A run is a maximal stretch with smallest period q and a length of at least 2q.
Each run holds a Lyndon root: the longest Lyndon word that starts at some place,
in the order of the words or in the reverse order.  So a text of n words has at
most 2n candidates.  Each is extended in both directions as far as the period
holds, by longest-common-extension queries: the depth of the lowest common
ancestor of two leaves in a suffix tree, found in constant time on the tree's
Euler tour.  The tree of the text answers to the right, that of its reversal to
the left.  Both are built by Ukkonen's algorithm.

Most texts hold no runs.  A run of at least m words repeats phrases of m/2
words within half its length, so trees are built only over the stretches that
such phrases cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivero.llm.tokens import SPACED_WORD, chunks, find_words, hash_phrases, hash_words, row_of, text_buffer, within_rows

LEAST_WORDS = 12

RUN = "struct<start: bigint, length: bigint, period: bigint>"
RUNS_SCHEMA = f"doc_id bigint, n_words bigint, runs array<{RUN}>, text string"


class SuffixTree:
    """The suffix tree of a list of whole numbers above 0, ready for longest-common-prefix queries.

    ``rank`` is the place of each suffix among all sorted suffixes; the empty
    suffix comes first.
    """

    def __init__(self, symbols: list[int]):
        self.size = len(symbols) + 1
        self._build([*symbols, 0], max(symbols, default=0) + 1)
        self._tour()

    def _build(self, text: list[int], width: int) -> None:
        """Ukkonen's algorithm: add the symbols from left to right, in time proportional to their number.

        An edge is kept under its upper node and first symbol. Node 0 is the
        root; the leaf of the suffix from place i is node -1 - i.
        """
        edges: dict[int, int] = {}
        depth, link = [0], [0]
        # Where the label of the edge above each inner node and each leaf begins.
        begin, leaf_begin = [0], []
        node = length = edge = waiting = 0
        for at, symbol in enumerate(text):
            above = 0
            waiting += 1
            while waiting:
                if not length:
                    edge = at
                key = node * width + text[edge]
                below = edges.get(key)
                if below is None:
                    fork = node
                    edges[key] = -1 - len(leaf_begin)
                else:
                    if below < 0:
                        middle = leaf_begin[-1 - below] + length
                    elif length >= (step := depth[below] - depth[node]):
                        edge += step
                        length -= step
                        node = below
                        continue
                    else:
                        middle = begin[below] + length
                    other = text[middle]
                    if other == symbol:
                        length += 1
                        if above:
                            link[above] = node
                        break
                    fork = len(begin)
                    begin.append(middle - length)
                    depth.append(waiting - 1)
                    link.append(0)
                    edges[key] = fork
                    if below < 0:
                        leaf_begin[-1 - below] = middle
                    else:
                        begin[below] = middle
                    edges[fork * width + other] = below
                    edges[fork * width + symbol] = -1 - len(leaf_begin)
                leaf_begin.append(at)
                if above:
                    link[above] = fork
                above = fork
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = at - waiting + 1
        self._edges, self._width, self._depth = edges, width, np.array(depth)

    def _tour(self) -> None:
        """Walk around the tree and keep, between neighbouring leaves, the depth of the node where the walk turned."""
        keys = np.fromiter(self._edges, dtype=np.int64, count=len(self._edges))
        below = np.fromiter(self._edges.values(), dtype=np.int64, count=len(self._edges))
        # Descending by node and symbol, so that a node's least child is on top of the stack.
        order = np.argsort(-keys)
        upper, below = keys[order] // self._width, below[order]
        many = np.bincount(upper, minlength=len(self._depth))
        first = len(order) - np.cumsum(many)
        first, last, lower, numbers = first.tolist(), (first + many).tolist(), below.tolist(), range(len(order))
        visited, stack = [], [*numbers[first[0]:last[0]]]
        while stack:
            edge = stack.pop()
            visited.append(edge)
            if (node := lower[edge]) > 0:
                stack += numbers[first[node]:last[node]]
        del self._edges
        walk = np.array(visited, dtype=np.int64)
        leaves = np.flatnonzero(below[walk] < 0)
        self.rank = np.empty(self.size, dtype=np.int64)
        self.rank[-1 - below[walk[leaves]]] = np.arange(self.size)
        # After a leaf the walk turns at the upper node of the next edge.
        self._least = [self._depth[upper[walk[leaves[:-1] + 1]]].astype(np.int32)]
        while len(row := self._least[-1]) > (half := 1 << len(self._least) - 1):
            self._least.append(np.minimum(row[:-half], row[half:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes from each place in ``a`` and from that in ``b`` share; a and b differ."""
        low, high = np.minimum(self.rank[a], self.rank[b]), np.maximum(self.rank[a], self.rank[b])
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(low), dtype=np.int64)
        for k in np.unique(level).tolist():
            on = level == k
            out[on] = np.minimum(self._least[k][low[on]], self._least[k][high[on] - (1 << k)])
        return out


def next_smaller(values: list[int]) -> list[int]:
    """For each place, the next one with a smaller value, or -1."""
    out, open_places = [-1] * len(values), []
    for at, value in enumerate(values):
        while open_places and values[open_places[-1]] > value:
            out[open_places.pop()] = at
        open_places.append(at)
    return out


def runs_of(symbols: list[int], least: int = 2) -> np.ndarray:
    """All runs of at least ``least`` symbols, as rows (start, length, period) in ascending order."""
    n = len(symbols)
    ahead, back = SuffixTree(symbols), SuffixTree(symbols[::-1])
    places, ends = np.arange(n), []
    for rank in (ahead.rank, -ahead.rank):
        ends.append(np.array(next_smaller(rank.tolist())[:n], dtype=np.int64))
    start, end = np.tile(places, 2), np.concatenate(ends)
    # A root that reaches the end of the text has nothing after it to repeat; one before it may have.
    start, end = start[end > 0], end[end > 0]
    period = end - start
    right = ahead.common(start, end)
    left = back.common(n - start, n - end)
    length = left + period + right
    found = (length >= 2 * period) & (length >= least)
    rows = np.stack([start - left, length, period], axis=1)[found]
    return np.unique(rows, axis=0) if len(rows) else rows


def _near_repeats(phrases: np.ndarray, place: np.ndarray, row: np.ndarray) -> np.ndarray:
    """How far each phrase is from its nearest copy in the same row (the largest number where there is none)."""
    far = np.iinfo(np.int64).max
    order = np.lexsort((place, phrases, row))
    same = (phrases[order][1:] == phrases[order][:-1]) & (row[order][1:] == row[order][:-1])
    gap = np.where(same, np.diff(place[order]), far)
    nearest = np.full(len(order), far)
    nearest[order[1:]] = gap
    nearest[order[:-1]] = np.minimum(nearest[order[:-1]], gap)
    return nearest


def stretches_with_repeats(words: np.ndarray, first_word: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Stretches (row, first word, end) outside which no row can hold a run of ``least`` words.

    ``words`` are hashes. A run of q-periodic words repeats its phrases at the
    distance q, which is at most half of the stretch that they cover.
    """
    size = (least + 1) // 2
    place = np.flatnonzero(within_rows(first_word, size))
    row = row_of(first_word)[place]
    nearest = _near_repeats(hash_phrases(words, size)[place], place, row)
    on = nearest < np.iinfo(np.int64).max
    place, row, nearest = place[on], row[on], nearest[on]
    while len(place):
        new = np.ones(len(place), dtype=bool)
        new[1:] = (place[1:] > place[:-1] + size) | (row[1:] != row[:-1])
        begin = np.flatnonzero(new)
        end = place[np.append(begin[1:], len(place)) - 1] + size
        length = np.repeat(end - place[begin], np.diff(np.append(begin, len(place))))
        on = (2 * nearest <= length) & (length >= least)
        if on.all():
            return list(zip(row[begin].tolist(), place[begin].tolist(), end.tolist()))
        place, row, nearest = place[on], row[on], nearest[on]
    return []


def _collapse(least: int):

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            data, offsets = text_buffer(batch.column("text"))
            starts, ends, first_word = find_words(data, offsets, SPACED_WORD)
            where: dict[int, list[tuple[int, int]]] = {}
            for row, begin, end in stretches_with_repeats(hash_words(data, starts, ends), first_word, least):
                where.setdefault(row, []).append((begin - int(first_word[row]), end - int(first_word[row])))
            raw, texts, runs = data.tobytes(), [], []
            for row in range(batch.num_rows):
                words = raw[offsets[row]:offsets[row + 1]].split()
                found = []
                for begin, end in where.get(row, ()):
                    number: dict[bytes, int] = {}
                    symbols = [number.setdefault(word, len(number) + 1) for word in words[begin:end]]
                    found.append(runs_of(symbols, least) + [begin, 0, 0])
                found = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
                if len(found):
                    edge = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(edge, found[:, 0] + found[:, 2], 1)
                    np.add.at(edge, found[:, 0] + found[:, 1], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()]
                texts.append(b" ".join(words))
                runs.append(found)
            sizes = np.cumsum([0, *map(len, runs)], dtype=np.int32)
            columns = np.concatenate(runs).T if runs else np.zeros((3, 0), np.int64)
            structs = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns],
                                                 names=["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(first_word)), pa.ListArray.from_arrays(pa.array(sizes), structs),
                 pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "runs", "text"])

    return run


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Find all runs of at least ``least`` words in each document (doc_id, text) and keep one period of each.

    The result has a row for each row of ``docs``: doc_id, n_words, runs (start
    is the number of the first word, from 0; in ascending order by start, then
    period) and text.  A word is left out of the text if any run holds it after
    that run's first period; the rest is joined by one space.  Words are split
    at ASCII white space and compared as they are.  Null and empty texts have no
    words; null ids and repeated rows stay as they are.  Time grows with
    n log n of a text's words and memory likewise, for one text at a time.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_collapse(least), RUNS_SCHEMA)
