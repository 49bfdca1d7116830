"""Remove passages that earlier documents hold, by relative Lempel-Ziv parsing.

A document is parsed against everything with a smaller doc_id.  A factor is the
longest run of words that stands in one earlier document too; runs shorter than
a phrase (13 words) don't count.  Each phrase at which a factor ends is looked
up again, so that a passage which is copied from two places is found whole.

The reference is the corpus itself.  It is indexed in blocks of whole documents
and by phrase: a block finds the phrases that its own documents repeat, and
sends every other phrase once to the part of the index that the phrase's hash
names.  There the copies from all blocks meet, the earliest document becomes
the source, and the blocks that hold later copies are told where it stands.
A phrase that is in a third of all documents is sent once by each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivero.llm.packing import pack, unpack
from vivero.llm.tokens import (SPACED_WORD, chunks, find_words, hash_phrases, hash_words, row_of, text_buffer,
                               within_rows)

PHRASE_WORDS = 13
BLOCK_BYTES = 8 << 20
#: The id of documents without one; they count as later than all others.
NO_ID = np.iinfo(np.int64).max

MESSAGE_SCHEMA = "part int, block bigint, own boolean, hashes binary, rest binary"
FACTOR = "struct<start: int, length: int, source_id: bigint, source_start: int>"
FACTOR_SCHEMA = f"own_id bigint, own_content bigint, factors array<{FACTOR}>"


def _messages(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int64(), pa.bool_(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      names=["part", "block", "own", "hashes", "rest"])


def _index_blocks(parts: int, length: int, block_bytes: int):
    """Send each block's phrases to the parts of the index, and what it knows by itself to its own place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in chunks(batches, size=block_bytes):
            batch = batch.take(pc.sort_indices(batch.column("doc_id"), null_placement="at_end"))
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
            data, offsets = text_buffer(batch.column("text"))
            starts, ends, first_word = find_words(data, offsets, SPACED_WORD)
            phrases = hash_phrases(hash_words(data, starts, ends), length)
            at = np.flatnonzero(within_rows(first_word, length))
            phrases, row = phrases[at], row_of(first_word)[at]
            place = at - first_word[row]
            # Documents stand in ascending order, so the first of equal phrases is the earliest.
            order = np.argsort(phrases, kind="stable")
            ordered = phrases[order]
            begins = np.ones(len(order), dtype=bool)
            begins[1:] = ordered[1:] != ordered[:-1]
            source = np.empty_like(order)
            source[order] = order[np.flatnonzero(begins)][np.cumsum(begins) - 1] if len(order) else order
            later = ids[row] > ids[row[source]]
            copy, origin = np.flatnonzero(later), source[later]
            content = batch.column("content").to_numpy(zero_copy_only=False)
            yield _messages([(block % parts, block, True, content.tobytes(),
                              pack(ids, row[copy], place[copy], ids[row[origin]], place[origin] - place[copy]))])
            sent = np.flatnonzero(~later)
            part = ((phrases[sent] >> np.uint64(40)) * np.uint64(parts) >> np.uint64(24)).astype(np.int64)
            sent = sent[np.argsort(part, kind="stable")]
            cuts = np.concatenate([[0], np.cumsum(np.bincount(part, minlength=parts))])
            rows = []
            for p in range(parts):
                mine = sent[cuts[p]:cuts[p + 1]]
                if len(mine):
                    # The part says what the highest byte would, so seven bytes are sent.
                    short = phrases[mine].view(np.uint8).reshape(-1, 8)[:, :7]
                    held, many = np.unique(row[mine], return_counts=True)
                    rows.append((p, block, False, short.tobytes(), pack(held, ids[held], many, place[mine])))
            if rows:
                yield _messages(rows)
            block += 1

    return run


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In one part of the index, find the source of each phrase and answer the blocks with later copies."""
    blocks, hashes, columns = [], [], []
    for message in (x for batch in batches for x in batch.to_pylist()):
        if message["own"]:
            yield _messages([tuple(message.values())])
            continue
        short = np.frombuffer(message["hashes"], dtype=np.uint8).reshape(-1, 7)
        full = np.zeros((len(short), 8), dtype=np.uint8)
        full[:, :7] = short
        held, ids, many, place = unpack(message["rest"])
        blocks.append(message["block"])
        hashes.append(full.view(np.uint64).reshape(-1))
        columns.append((np.repeat(held, many).astype(np.int32), np.repeat(ids, many), place.astype(np.int32)))
    if not blocks:
        return
    sizes = [len(x) for x in hashes]
    phrases = np.concatenate(hashes)
    hashes.clear()
    row, ids, place = (np.concatenate(x) for x in zip(*columns))
    columns.clear()
    order = np.argsort(phrases)
    ordered = phrases[order]
    begins = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    many = np.diff(np.append(begins, len(order)))
    shared = np.repeat(many > 1, many)
    order, group = order[shared], np.repeat(np.arange(len(begins)), many)[shared]
    # Within a group by document, then place: the first is the source of all later documents.
    order = order[np.lexsort((place[order], ids[order], group))]
    first = np.concatenate([[True], group[1:] != group[:-1]]) if len(group) else np.zeros(0, bool)
    source = np.repeat(order[first], np.diff(np.append(np.flatnonzero(first), len(order))))
    later = ids[order] > ids[source]
    copy, source = order[later], source[later]
    by_place = np.argsort(copy)
    copy, source = copy[by_place], source[by_place]
    cuts = np.searchsorted(copy, np.concatenate([[0], np.cumsum(sizes)]))
    for number, block in enumerate(blocks):
        c, s = copy[cuts[number]:cuts[number + 1]], source[cuts[number]:cuts[number + 1]]
        if len(c):
            yield _messages([(0, block, False, b"", pack(row[c], place[c], ids[s], place[s] - place[c]))])


def parse_factors(place: np.ndarray, source_id: np.ndarray, shift: np.ndarray, length: int) -> list[dict]:
    """Factors of one document from its known phrases in ascending order.

    A factor runs on while the next phrase continues it in the same source.
    Where the next factor starts before the last one ends, the words go to the
    earlier one.
    """
    breaks = np.ones(len(place), dtype=bool)
    breaks[1:] = (np.diff(place) != 1) | (np.diff(source_id) != 0) | (np.diff(shift) != 0)
    begin = np.flatnonzero(breaks)
    start = place[begin]
    end = place[np.append(begin[1:], len(place)) - 1] + length
    cut = np.maximum(start, np.concatenate([[0], end[:-1]]))
    return [{"start": a, "length": b - a, "source_id": i, "source_start": a + s}
            for a, b, i, s in zip(cut.tolist(), end.tolist(), source_id[begin].tolist(), shift[begin].tolist()) if b > a]


def _gather(length: int):
    """Put the answers for one block together and parse its documents."""

    def run(group: pa.Table) -> pa.Table:
        found = []
        for message in group.to_pylist():
            arrays = unpack(message["rest"])
            if message["own"]:
                ids, *arrays = arrays
                content = np.frombuffer(message["hashes"], dtype=np.int64)
            found.append(arrays)
        row, place, source_id, shift = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((place, row))
        row, place, source_id, shift = row[order], place[order], source_id[order], shift[order]
        held = np.unique(row)
        cuts = np.searchsorted(row, np.append(held, len(ids)))
        factors = [parse_factors(place[a:b], source_id[a:b], shift[a:b], length) for a, b in zip(cuts[:-1], cuts[1:])]
        kind = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("source_id", pa.int64()),
                                   ("source_start", pa.int32())]))
        return pa.table({"own_id": pa.array(ids[held]), "own_content": pa.array(content[held]),
                         "factors": pa.array(factors, kind)})

    return run


def find_factors(docs: DataFrame, length: int = PHRASE_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The factors of all documents that repeat a phrase of an earlier one.

    ``docs`` has doc_id, text and content (a hash that tells rows with equal ids
    apart).  own_id and own_content name the document; a null id is NO_ID.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (docs.mapInArrow(_index_blocks(parts, length, block_bytes), MESSAGE_SCHEMA)
            .repartitionById(parts, F.col("part")).mapInArrow(_match, MESSAGE_SCHEMA)
            .groupBy("block").applyInArrow(_gather(length), FACTOR_SCHEMA))


def remove_repeats(docs: DataFrame, length: int = PHRASE_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Remove from each document (doc_id, text) the passages that earlier documents hold.

    The result has a row for each row of ``docs``: doc_id, n_words, n_removed,
    text (the words that are left, joined by one space) and factors (null if
    nothing is removed).  Words are split at ASCII white space and compared as
    they are.  Rows with equal ids never count as earlier than each other; null
    ids come after all others; null texts have no words.

    Phrases are compared by 56 bits of their hashes and the part of the index
    they fall in.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").withColumn("content", F.xxhash64("text"))
    same = (F.coalesce("doc_id", F.lit(int(NO_ID))) == F.col("own_id")) & (F.col("content") == F.col("own_content"))
    factors = find_factors(docs, length, block_bytes).dropDuplicates(["own_id", "own_content"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            n_words, n_removed, texts = [], [], []
            for text, found in zip(batch.column("text"), batch.column("factors").to_pylist()):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                n_words.append(len(words))
                if found:
                    kept, at = [], 0
                    for factor in found:
                        kept += words[at:factor["start"]]
                        at = factor["start"] + factor["length"]
                    words = kept + words[at:]
                n_removed.append(n_words[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string()), batch.column("factors")],
                names=["doc_id", "n_words", "n_removed", "text", "factors"])

    return docs.join(factors, same, "left").select("doc_id", "text", "factors").mapInArrow(
        cut, f"doc_id bigint, n_words bigint, n_removed bigint, text string, factors array<{FACTOR}>")
