"""Score texts by an n-gram language model whose counts are kept in a log-frequency Bloom filter.

A sequence of words seen c times is entered under the levels 1 to 1 + log2(c).
To read its count, the levels are probed in turn until one is missing.  The
filter never gives too small a count, and rarely one that is too large.

Texts are encoded once, in blocks of many documents.  Each block sends its
distinct words and word sequences to the parts of the model that their hashes
name, where the counts from all blocks meet: single words keep exact counts,
sequences go into that part's filter.  The number of parts follows the number
of tokens.  For scoring, the filters of all parts are broadcast while they fit
into a fixed size.  Beyond it, each block asks the parts for what it needs, as
it always does for the counts of single words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivero.llm.packing import pack, unpack
from vivero.llm.tokens import LOWER_ASCII, SPACED_WORD, chunks, find_words, hash_words, mix, text_buffer
from vivero.session import stored

ORDER = 2
BLOCK_BYTES = 8 << 20
#: Words and sequences, with repeats in other blocks, that one part of the model is meant for.
PART_KEYS = 4_000_000
BITS_PER_ENTRY = 12
PROBES = 6
#: Filters are broadcast up to this size in all.
MOST_BROADCAST_BYTES = 128 << 20
#: How many sightings of a context the estimate from a shorter context is worth.
PRIOR = 20.0

END = np.uint64(0x5851F42D4C957F2D)
_STEP = np.uint64(0xD6E8FEB86659FD93)
#: The middle of the counts that share a level, by level.
_COUNT = np.concatenate([[0.0], (3.0 * 2.0 ** np.arange(64) - 1) / 2])

BLOCK_SCHEMA = "block bigint, doc_ids array<bigint>, held_out array<boolean>, sizes array<bigint>, words binary, codes binary"
MESSAGE_SCHEMA = "part int, block bigint, keys binary, counts binary, bits binary"
MODEL_SCHEMA = f"{MESSAGE_SCHEMA}, n_tokens bigint, n_words bigint"
SCORE_SCHEMA = ("doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
                "base_score double, score double")


def _rows(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


_MESSAGE = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary()),
                      ("bits", pa.binary())])
_MODEL = pa.schema([*_MESSAGE, ("n_tokens", pa.int64()), ("n_words", pa.int64())])


class CountFilter:
    """A Bloom filter over pairs of a 64-bit key and a level of its count."""

    def __init__(self, bits: bytes):
        self.bits = np.frombuffer(bits, dtype=np.uint8)

    @staticmethod
    def _probes(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the search for each key starts, and how far it steps."""
        hashed = mix(keys + np.array([level], dtype=np.uint64) * _STEP)
        return hashed >> np.uint64(32), hashed & np.uint64(0xFFFFFFFF) | np.uint64(1)

    @classmethod
    def holding(cls, keys: np.ndarray, counts: np.ndarray) -> CountFilter:
        """A filter with each key of a count above 0; its size follows the number of entries."""
        levels = np.frexp(counts.astype(np.float64))[1]
        bits = np.zeros(max(8, -(-int(levels.sum()) * BITS_PER_ENTRY // 8) * 8), dtype=bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            place, step = cls._probes(keys[levels >= level], level)
            for k in range(PROBES):
                bits[(place + np.uint64(k) * step) % np.uint64(len(bits))] = True
        return cls(np.packbits(bits).tobytes())

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each key's count, 0 for keys that aren't there."""
        out, left = np.zeros(len(keys), dtype=np.int64), np.arange(len(keys))
        size = np.uint64(8 * len(self.bits))
        for level in range(1, len(_COUNT)):
            place, step = self._probes(keys[left], level)
            for _ in range(PROBES):
                at = place % size
                found = self.bits[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8) & 1 > 0
                left, place, step = left[found], place[found] + step[found], step[found]
            if not len(left):
                break
            out[left] = level
        return out


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block of documents: its distinct tokens, and the number of each token in the order of the texts."""
    schema = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
                        ("sizes", pa.list_(pa.int64())), ("words", pa.binary()), ("codes", pa.binary())])
    block = TaskContext.get().partitionId() << 32
    for batch in chunks(batches, size=BLOCK_BYTES):
        data, offsets = text_buffer(batch.column("text"))
        starts, ends, first_word = find_words(data, offsets, SPACED_WORD)
        tokens = np.insert(hash_words(data, starts, ends, LOWER_ASCII), first_word[1:], END)
        words, codes = np.unique(tokens, return_inverse=True)
        yield _rows(schema, [(block, batch.column("doc_id").to_pylist(), batch.column("held_out").to_pylist(),
                              np.diff(first_word) + 1, pack(words), pack(codes))])
        block += 1


def _sequences(words: np.ndarray, codes: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` tokens up to each token; end tokens stand before a document's first one."""
    tokens, first = words[codes], np.repeat(np.cumsum(sizes) - sizes, sizes)
    at, keys = np.arange(len(codes)), tokens * _STEP
    for back in range(1, length):
        keys = mix(keys + np.where(at - back >= first, tokens[at - back], END)) * _STEP
    return mix(keys)


def _open(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words, codes = unpack(row["words"])[0], unpack(row["codes"])[0]
    return words.view(np.uint64), codes, np.array(row["sizes"], dtype=np.int64)


def _cuts(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where the keys of each part begin among ``keys`` in ascending order, and where the last ones end."""
    part = (keys >> np.uint64(40)) * np.uint64(parts) >> np.uint64(24)
    return np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))


def _counts_of_blocks(order: int, parts: int):
    """Send the counts of each block's words and sequences, in its training documents alone, to the parts of the model."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            words, codes, sizes = _open(row)
            trained = np.repeat(~np.array(row["held_out"], dtype=bool), sizes)
            counts = np.bincount(codes[trained], minlength=len(words))
            sent = [(words[counts > 0], counts[counts > 0])]
            found = [_sequences(words, codes, sizes, n)[trained] for n in range(2, order + 1)]
            sent.append(np.unique(np.concatenate([*found, words[:0]]), return_counts=True))
            cuts = [_cuts(keys, parts) for keys, _ in sent]
            out = []
            for part in range(parts):
                (w, c), (s, d) = ((keys[cut[part]:cut[part + 1]], many[cut[part]:cut[part + 1]])
                                  for (keys, many), cut in zip(sent, cuts))
                if len(w) or len(s):
                    out.append((part, row["block"], pack(w, s), pack(c, d), None))
            if out:
                yield _rows(_MESSAGE, out)

    return run


def _total(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with the sums of their counts."""
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    keys, counts = np.concatenate(keys).view(np.uint64), np.concatenate(counts)
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([keys[:1] == keys[:1], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _build_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up what all blocks counted for one part of the model."""
    found = [], [], [], []
    part = None
    for row in (row for batch in batches for row in batch.to_pylist()):
        part = row["part"]
        for held, array in zip(found, [*unpack(row["keys"]), *unpack(row["counts"])]):
            held.append(array)
    if part is not None:
        words, counts = _total(found[0], found[2])
        bits = CountFilter.holding(*_total(found[1], found[3])).bits.tobytes()
        yield _rows(_MODEL, [(part, -1, pack(words), pack(counts), bits, int(counts.sum()), len(words))])


def _ask(order: int, parts: int):
    """Send the keys that each block wants to know about to the parts of the model: words, and sequences if ``order`` > 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            words, codes, sizes = _open(row)
            sequences = np.unique(np.concatenate([words[:0], *(_sequences(words, codes, sizes, n) for n in range(2, order + 1))]))
            a, b = _cuts(words, parts), _cuts(sequences, parts)
            yield _rows(_MESSAGE, [(part, row["block"], pack(words[a[part]:a[part + 1]], sequences[b[part]:b[part + 1]]), None, None)
                                   for part in range(parts) if a[part] < a[part + 1] or b[part] < b[part + 1]])

    return run


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answer the blocks that ask one part of the model, whose own row comes first."""
    words, counts, known = np.zeros(0, np.uint64), np.zeros(0, np.int64), CountFilter(b"\0")
    for row in (row for batch in batches for row in batch.to_pylist()):
        keys = unpack(row["keys"])
        if row["block"] < 0:
            words, counts, known = keys[0].view(np.uint64), unpack(row["counts"])[0], CountFilter(row["bits"])
            continue
        wanted, sequences = (k.view(np.uint64) for k in keys)
        at = np.minimum(np.searchsorted(words, wanted), max(len(words) - 1, 0))
        found = np.where(words[at] == wanted, counts[at], 0) if len(words) else np.zeros(len(wanted), np.int64)
        yield _rows(_MESSAGE, [(row["part"], row["block"], None, pack(found, known.levels(sequences)), None)])


def _score(order: int, parts: int, total: int, distinct: int, filters):
    """Score the documents of one block from the answers to it, and from the filters if they were broadcast."""

    def run(group: pa.Table) -> pa.Table:
        rows = sorted(group.to_pylist(), key=lambda row: row["part"])
        words, codes, sizes = _open(rows[0])
        answers = [unpack(row["counts"]) for row in rows[1:]]
        counts = np.concatenate([a[0] for a in answers])[codes].astype(np.float64)
        first = np.cumsum(sizes) - sizes
        chance = (counts + 1) / (total + distinct + 1)
        base, context, ends = np.log10(chance), counts, counts[first + sizes - 1]
        keys = [_sequences(words, codes, sizes, n) for n in range(2, order + 1)]
        if keys:
            keys, place = np.unique(np.concatenate(keys), return_inverse=True)
            if filters is None:
                levels = np.concatenate([a[1] for a in answers])
            else:
                cuts, levels = _cuts(keys, parts), np.zeros(len(keys), np.int64)
                for part, bits in filters.value.items():
                    levels[cuts[part]:cuts[part + 1]] = CountFilter(bits).levels(keys[cuts[part]:cuts[part + 1]])
            for seen in _COUNT[levels][place].reshape(order - 1, -1):
                before = np.roll(context, 1)
                before[first] = ends
                context = np.minimum(seen, before)
                chance = (context + PRIOR * chance) / (before + PRIOR)
        of_documents = lambda x: np.add.reduceat(x, first)
        return pa.table({
            "doc_id": pa.array(rows[0]["doc_ids"], pa.int64()), "held_out": pa.array(rows[0]["held_out"], pa.bool_()),
            "n_tokens": pa.array(sizes), "n_known": pa.array(of_documents((counts > 0).astype(np.int64))),
            "train_tokens": pa.array(np.full(len(sizes), total, np.int64)),
            "base_score": pa.array(of_documents(base)), "score": pa.array(of_documents(np.log10(chance)))})

    return run


def encode(docs: DataFrame) -> DataFrame:
    """Write documents (doc_id, text, held_out) as blocks of token numbers."""
    return stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                              F.coalesce("held_out", F.lit(False)).alias("held_out")).mapInArrow(_encode, BLOCK_SCHEMA),
                  "encoded-texts")


def train(blocks: DataFrame, order: int = ORDER, part_keys: int = PART_KEYS) -> DataFrame:
    """Write a model of the training documents in ``blocks``: a row for each part, with its word counts and its filter."""
    tokens = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x))).first()[0] or 0
    parts = -(-tokens * order // part_keys) or 1
    return stored(blocks.mapInArrow(_counts_of_blocks(order, parts), MESSAGE_SCHEMA)
                  .repartitionById(parts, F.col("part")).mapInArrow(_build_part, MODEL_SCHEMA)
                  .withColumns({"parts": F.lit(parts), "order": F.lit(order)}), "language-model")


def score(blocks: DataFrame, model: DataFrame, most_broadcast: int = MOST_BROADCAST_BYTES) -> DataFrame:
    """Score the documents in ``blocks`` by a model from ``train``."""
    spark = blocks.sparkSession
    about = model.agg(F.max("parts").alias("parts"), F.max("order").alias("order"), F.sum("n_tokens").alias("tokens"),
                      F.sum("n_words").alias("words"), F.sum(F.length("bits")).alias("size")).first()
    parts, order = about.parts or 1, about.order or 1
    filters = None
    if (about.size or 0) <= most_broadcast:
        filters = spark.sparkContext.broadcast({r.part: bytes(r.bits) for r in model.select("part", "bits").toLocalIterator()})
    asked = blocks.mapInArrow(_ask(1 if filters else order, parts), MESSAGE_SCHEMA)
    answers = (asked.union(model.select(*asked.columns)).repartitionById(parts, F.col("part"))
               .sortWithinPartitions("part", "block").mapInArrow(_answer, MESSAGE_SCHEMA))
    both = blocks.withColumn("part", F.lit(-1)).unionByName(answers.select("part", "block", "counts"), allowMissingColumns=True)
    return both.groupBy("block").applyInArrow(_score(order, parts, about.tokens or 0, about.words or 0, filters), SCORE_SCHEMA)


def score_texts(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Score all documents (doc_id, text, held_out) by a model of those that aren't held out.

    The result has a row for each row of ``docs``: doc_id, held_out, n_tokens,
    n_known (tokens that the training documents hold), train_tokens, and log10
    probabilities: base_score by single words with one added to each count,
    score by sequences of up to ``order`` tokens, each smoothed with the estimate
    from the shorter context.  Tokens are words, split at ASCII white space with
    A-Z in lower case, and one end token for each text.  A null or empty text
    has the end token alone; a null in held_out counts as false.  Words are told
    apart by 64 bits of their hashes.  A block holds whole texts, so a very long
    text takes a task's memory in proportion to its length.
    """
    blocks = encode(docs)
    return score(blocks, train(blocks, order))
