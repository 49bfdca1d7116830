"""Find benchmark phrases in training texts with a positional inverted index.

The index is distributed by document: each row of the index table covers a
block of documents and holds the sorted distinct terms, and for each term the
positions where it stands.  A phrase is looked up in a block from its rarest
term: that term's positions, less its place in the phrase, are the candidates.
They are intersected with the postings of the next rarest terms, adjusted in
the same way.  The index can be written as a table and searched again; documents never
move, only the phrases are sent to the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivero.llm.tokens import (LOWER_ASCII, PLAIN_WORD, chunks, covered, find_words, hash_words, row_of,
                               text_buffer)
from vivero.session import stored

INDEX_SCHEMA = "doc_ids array<bigint>, first_word array<bigint>, terms binary, counts binary, postings binary"
MATCH_SCHEMA = "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, item_ids array<string>, n_near bigint"

#: Characters of items sent to the tasks at a time (some 50 bytes of phrase hashes for each).
CHARS_PER_PASS = 4_000_000
#: Candidate positions held at a time while a block is searched.
CANDIDATES = 1 << 20


def _pack(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(values.tobytes())


def _unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=kind)


def build_index(docs: DataFrame) -> DataFrame:
    """The positional inverted index of ``docs`` (doc_id, text), one row per block of about 4 MB of text.

    Terms are hashes of words after mapping A-Z to a-z.  Null texts and texts
    without words stay in the index as documents without postings.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_ids", pa.list_(pa.int64())), ("first_word", pa.list_(pa.int64())),
                            ("terms", pa.binary()), ("counts", pa.binary()), ("postings", pa.binary())])
        for batch in chunks(batches):
            data, offsets = text_buffer(batch.column("text"))
            starts, ends, first_word = find_words(data, offsets, PLAIN_WORD)
            words = hash_words(data, starts, ends, LOWER_ASCII)
            order = np.argsort(words, kind="stable")
            terms, counts = np.unique(words, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch.column("doc_id").to_pylist()], schema[0].type), pa.array([first_word], schema[1].type),
                 pa.array([_pack(terms)], pa.binary()), pa.array([_pack(counts.astype(np.uint32))], pa.binary()),
                 pa.array([_pack(order.astype(np.uint32))], pa.binary())], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(blocks, INDEX_SCHEMA)


def item_phrases(item_ids: list, texts: list[str | None], length: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Distinct phrases of the items: their term hashes, and the pairs (phrase, item) that hold.

    A phrase is ``length`` consecutive words of an item; an item with fewer
    words, but not none, is one phrase.
    """
    numbers: dict[bytes, int] = {}
    phrases, pairs = [], set()
    for item, text in enumerate(texts):
        column = pa.array([text or ""])
        data, offsets = text_buffer(column)
        starts, ends, _ = find_words(data, offsets, PLAIN_WORD)
        words = hash_words(data, starts, ends, LOWER_ASCII)
        size = min(length, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            phrase = words[at:at + size]
            number = numbers.setdefault(phrase.tobytes(), len(phrases))
            if number == len(phrases):
                phrases.append(phrase)
            pairs.add((number, item))
    pairs = np.array(sorted(pairs), dtype=np.int64).reshape(-1, 2)
    return phrases, pairs[:, 0], pairs[:, 1]


class _Block:
    """One row of the index, ready to be searched."""

    def __init__(self, first_word: np.ndarray, terms: np.ndarray, counts: np.ndarray, postings: np.ndarray):
        self.first_word, self.terms, self.counts, self.postings = first_word, terms, counts.astype(np.int64), postings
        self.begin = np.concatenate([[0], np.cumsum(self.counts)])
        # All lists in one ascending sequence: term number first, position second.
        self.width = len(postings) + 1
        self.keys = np.repeat(np.arange(len(terms)) * self.width, self.counts) + postings
        self.row = row_of(first_word)

    def next_posting(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """The first posting of each term at or after a position; a position beyond the block if there is none."""
        at = np.searchsorted(self.keys, terms * self.width + positions)
        found = self.keys[np.minimum(at, len(self.keys) - 1)] - terms * self.width
        return np.where((at < len(self.keys)) & (found < self.width), found, self.width)

    def look_up(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For phrases of one length: the number of each term here, and which phrases have all terms here."""
        at = np.searchsorted(self.terms, phrases)
        at[at == len(self.terms)] = 0
        return at, (self.terms[at] == phrases).all(axis=1) if len(self.terms) else np.zeros(len(phrases), bool)

    def positions(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All postings of the terms, with the index of the term each belongs to."""
        counts = self.counts[terms]
        owner = np.repeat(np.arange(len(terms)), counts)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        return self.postings[self.begin[terms][owner] + inner].astype(np.int64), owner

    def passes(self, terms: np.ndarray) -> Iterator[slice]:
        """Ranges of phrases whose rarest terms have a bounded number of postings together."""
        total = np.cumsum(self.counts[terms])
        low = 0
        while low < len(terms):
            high = max(low + 1, int(np.searchsorted(total, (total[low - 1] if low else 0) + CANDIDATES, side="right")))
            yield slice(low, high)
            low = high

    def exact(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each phrase occurs word for word: first word, index of the phrase."""
        terms, known = self.look_up(phrases)
        which, terms = np.flatnonzero(known), terms[known]
        order = np.argsort(self.counts[terms], axis=1, kind="stable")
        size = phrases.shape[1]
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        rarest = terms[np.arange(len(terms)), order[:, 0]]
        for part in self.passes(rarest):
            position, owner = self.positions(rarest[part])
            owner += part.start
            start = position - order[owner, 0]
            keep = (start >= 0) & (start + size <= len(self.postings))
            start, owner = start[keep], owner[keep]
            for k in range(1, size):
                offset = order[owner, k]
                keep = self.next_posting(terms[owner, offset], start + offset) == start + offset
                start, owner = start[keep], owner[keep]
            keep = self.row[start] == self.row[start + size - 1] if len(start) else np.zeros(0, bool)
            found.append((start[keep], which[owner[keep]]))
        return tuple(np.concatenate(x) for x in zip(*found))

    def near(self, phrases: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Where all words of a phrase stand within ``distance`` words of its rarest one, in any order."""
        terms, known = self.look_up(phrases)
        which, terms = np.flatnonzero(known), terms[known]
        order = np.argsort(self.counts[terms], axis=1, kind="stable")
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        rarest = terms[np.arange(len(terms)), order[:, 0]]
        for part in self.passes(rarest):
            position, owner = self.positions(rarest[part])
            owner += part.start
            low = np.maximum(position - distance, self.first_word[self.row[position]])
            high = np.minimum(position + distance, self.first_word[self.row[position] + 1] - 1)
            for k in range(1, phrases.shape[1]):
                keep = self.next_posting(terms[owner, order[owner, k]], low) <= high
                position, owner, low, high = position[keep], owner[keep], low[keep], high[keep]
            found.append((position, which[owner]))
        return tuple(np.concatenate(x) for x in zip(*found))


def _search_pass(index: DataFrame, item_ids: list, texts: list[str | None], length: int, near_distance: int | None,
                 last: bool) -> DataFrame:
    """Search all blocks for some items, adding to what earlier passes found."""
    phrases, phrase, item = item_phrases(item_ids, texts, length)
    sizes = np.array([len(x) for x in phrases], dtype=np.int64)
    groups = [(np.flatnonzero(sizes == n), np.array([phrases[i] for i in np.flatnonzero(sizes == n)]))
              for n in np.unique(sizes)]
    shared = index.sparkSession.sparkContext.broadcast(
        (groups, item, np.searchsorted(phrase, np.arange(len(phrases) + 1)), [str(x) for x in item_ids]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, item, item_begin, names = shared.value
        for row in (row for batch in batches for row in batch.to_pylist()):
            block = _Block(np.array(row["first_word"]), _unpack(row["terms"], np.uint64),
                           _unpack(row["counts"], np.uint32), _unpack(row["postings"], np.uint32))
            total, n_docs = len(block.postings), len(row["doc_ids"])
            hit = _unpack(row["hits"], np.bool_).copy() if row.get("hits") else np.zeros(total, dtype=bool)
            items = [set(x) for x in row.get("items") or [()] * n_docs]
            close = _unpack(row["near"], np.bool_).copy() if row.get("near") else np.zeros(total, dtype=bool)
            for which, same_size in groups:
                start, found = block.exact(same_size)
                hit |= covered(start, same_size.shape[1], total)
                found = np.unique(block.row[start] * len(item_begin) + which[found])
                for doc, number in zip(*(x.tolist() for x in np.divmod(found, len(item_begin)))):
                    items[doc].update(names[i] for i in item[item_begin[number]:item_begin[number + 1]])
                if near_distance is not None:
                    close[block.near(same_size, near_distance)[0]] = True
            ids = pa.array([sorted(x) for x in items], pa.list_(pa.string()))
            if last:
                hits, places = (np.diff(np.concatenate([[0], np.cumsum(x)])[block.first_word]) for x in (hit, close))
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(np.diff(block.first_word)), pa.array(hits),
                    pa.array([len(x) for x in items], pa.int64()), ids,
                    pa.array([None] * n_docs if near_distance is None else places, pa.int64()),
                ], names=["doc_id", "n_words", "n_hit", "n_items", "item_ids", "n_near"])
            else:
                yield pa.RecordBatch.from_pylist(
                    [row | {"hits": _pack(hit), "items": ids.to_pylist(), "near": _pack(close)}], schema=carried)

    carried = pa.schema([("doc_ids", pa.list_(pa.int64())), ("first_word", pa.list_(pa.int64())), ("terms", pa.binary()),
                         ("counts", pa.binary()), ("postings", pa.binary()), ("hits", pa.binary()),
                         ("items", pa.list_(pa.list_(pa.string()))), ("near", pa.binary())])
    return index.mapInArrow(find, MATCH_SCHEMA if last else INDEX_SCHEMA + ", hits binary, items array<array<string>>, "
                                                                          "near binary")


def search(index: DataFrame, items: DataFrame, length: int = 10, near_distance: int | None = None) -> DataFrame:
    """Search the index for all phrases of ``items`` (item_id, text), one row per document.

    n_words counts the document's words, n_hit those that lie in an occurrence
    of a phrase; item_ids lists the items with such occurrences (as strings,
    sorted) and n_items counts them.  With ``near_distance``, n_near counts the
    words that are the rarest of a phrase whose other words all stand that
    close, in any order; else it is null.

    The items are the queries.  They are sent to the tasks about
    ``CHARS_PER_PASS`` characters at a time, and no more of them are held at
    once; each further pass reads the written blocks again and adds to what the
    earlier ones found.
    """
    item_ids, texts, held = [], [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        if held > CHARS_PER_PASS:
            index = stored(_search_pass(index, item_ids, texts, length, near_distance, last=False), "searched-index")
            item_ids, texts, held = [], [], 0
        item_ids.append(row.item_id)
        texts.append(row.text)
        held += len(row.text or "")
    return _search_pass(index, item_ids, texts, length, near_distance, last=True)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Which documents (doc_id, text) hold phrases of the benchmark's items: see ``search``.

    The index is written before it is searched, so that no task holds the memory
    for both at once.
    Null and empty texts have no words and no hits; without items nothing is
    hit.  Every row of ``docs`` gives one row, repeated ids too.
    """
    return search(stored(build_index(docs), "phrase-index"), benchmark, length).drop("n_near")
