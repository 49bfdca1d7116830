"""Token ids as wavelet matrices, one compressed file for each shard.

A wavelet matrix stores a sequence as bit planes, highest bit first.  Each
plane holds one bit of every id, in the order that results from moving the ids
with a 0 in the plane before to the front.  With counts of ones up to each
position (rank) the planes answer which id stands at a position, how often an
id occurs before one, and where its k-th occurrence is, without the sequence.

A shard file holds documents in ascending doc_id order; shards follow each
other in that order too.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vivero.llm.files import read_files, write_records
from vivero.llm.tokens import chunks, text_buffer
from vivero.llm.vocabulary import encoder

MAGIC = b"WVM2"
#: Ones are counted up to every block of so many bytes of a plane.
BLOCK = 64
#: Ids in one shard, up to the end of the document that reaches it.
SHARD_IDS = 2_000_000
#: Text encoded at a time.
CHUNK_BYTES = 1 << 20
TOKEN_SCHEMA = "doc_id bigint, shard bigint, at bigint, n_tokens bigint, ids_crc32 bigint, shard_tokens bigint"


class WaveletMatrix:
    """Bit planes of a sequence of ids.

    ``ranks`` has the ones before each block of a plane, and all ones at the
    end; within a block the bits are counted as needed.  It takes a sixteenth of
    the planes' size.
    """

    def __init__(self, planes: list[np.ndarray], ranks: list[np.ndarray], n: int):
        self.n = n
        self.planes, self.ranks = planes, ranks
        self.width = len(planes)
        self.zeros = [n - int(r[-1]) for r in ranks]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        width, planes = max(1, int(ids.max(initial=0)).bit_length()), []
        rest = ids.astype(np.uint16) if width <= 16 else ids
        for level in reversed(range(width)):
            one = (rest >> rest.dtype.type(level)) & rest.dtype.type(1) == 1
            planes.append(np.packbits(one))
            rest = np.concatenate([rest[np.flatnonzero(~one)], rest[np.flatnonzero(one)]])
        ones = [np.add.reduceat(np.bitwise_count(p), np.arange(0, len(p), BLOCK), dtype=np.uint32) if len(p) else [] for p in planes]
        return cls(planes, [np.concatenate([[0], np.cumsum(x)]).astype("<u4") for x in ones], len(ids))

    def _ones(self, level: int, i: int) -> int:
        """Ones among the first ``i`` bits of a plane."""
        (byte, bit), plane = divmod(i, 8), self.planes[level]
        block = byte // BLOCK
        whole = int(self.ranks[level][block]) + int(np.bitwise_count(plane[block * BLOCK:byte]).sum())
        return whole + ((int(plane[byte]) >> (8 - bit)).bit_count() if bit else 0)

    def __getitem__(self, i: int) -> int:
        """The id at position ``i``."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        value = 0
        for level in range(self.width):
            one = int(self.planes[level][i >> 3]) >> (7 - (i & 7)) & 1
            before = self._ones(level, i)
            i = self.zeros[level] + before if one else i - before
            value = value << 1 | one
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before ``end`` stand after the last plane."""
        low, high = 0, end
        for level in range(self.width):
            a, b = self._ones(level, low), self._ones(level, high)
            if value >> (self.width - 1 - level) & 1:
                low, high = self.zeros[level] + a, self.zeros[level] + b
            else:
                low, high = low - a, high - b
        return low, high

    def count(self, value: int, end: int | None = None) -> int:
        """How often ``value`` occurs among the first ``end`` ids (default: all)."""
        if value >> self.width:
            return 0
        low, high = self._range(value, self.n if end is None else end)
        return high - low

    def find(self, value: int, k: int = 0) -> int:
        """The position of the ``k``-th occurrence of ``value``, counted from 0; -1 if there is none."""
        if k >= self.count(value):
            return -1
        at = self._range(value, self.n)[0] + k
        for level in reversed(range(self.width)):
            one = value >> (self.width - 1 - level) & 1
            at = self._select(level, one, at - self.zeros[level] if one else at)
        return at

    def _select(self, level: int, bit: int, k: int) -> int:
        """The position of the ``k``-th bit of a plane that equals ``bit``."""
        # Binary search for the last block with at most k such bits before it.
        ones, low, high = self.ranks[level], 0, len(self.ranks[level]) - 1
        before = lambda block: int(ones[block]) if bit else 8 * BLOCK * block - int(ones[block])
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if before(middle) <= k else (low, middle)
        bits = np.unpackbits(self.planes[level][low * BLOCK:(low + 1) * BLOCK])
        return low * BLOCK * 8 + int(np.flatnonzero(bits == bit)[k - before(low)])

    def to_array(self) -> np.ndarray:
        """The whole sequence, from the last plane back to the first."""
        kind = np.uint16 if self.width <= 16 else np.uint32
        ids = np.zeros(self.n, dtype=kind)
        for level in reversed(range(self.width)):
            one = np.unpackbits(self.planes[level], count=self.n).view(bool)
            back = np.empty_like(ids)
            back[np.flatnonzero(~one)] = ids[:self.zeros[level]]
            back[np.flatnonzero(one)] = ids[self.zeros[level]:] | kind(1 << (self.width - 1 - level))
            ids = back
        return ids.astype(np.uint32)

    def to_bytes(self, about: dict) -> bytes:
        """A file: a JSON header with ``about`` and the sizes of what follows, then each plane and its ranks, compressed."""
        packed = [zstandard.ZstdCompressor(level=1).compress(x.tobytes()) for both in zip(self.planes, self.ranks) for x in both]
        header = zstandard.compress(json.dumps(about | {"n": self.n, "parts": [len(p) for p in packed]}).encode())
        return MAGIC + struct.pack("<I", len(header)) + header + b"".join(packed)

    @classmethod
    def from_bytes(cls, data: bytes) -> tuple[WaveletMatrix, dict]:
        """Read ``to_bytes`` back: the matrix and the header."""
        if data[:4] != MAGIC:
            raise ValueError("not a wavelet matrix file")
        at = 8 + struct.unpack("<I", data[4:8])[0]
        about, parts = json.loads(zstandard.decompress(data[8:at])), []
        for size in about["parts"]:
            parts.append(zstandard.decompress(data[at:at + size]))
            at += size
        return cls([np.frombuffer(p, dtype=np.uint8) for p in parts[::2]], [np.frombuffer(r, dtype="<u4") for r in parts[1::2]],
                   about["n"]), about


def write_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode ``docs`` (doc_id, text) and write them as shard files in ascending doc_id order.

    ``tokenizer`` is a file of the ``tokenizers`` library that all executors
    can read, for a vocabulary that splits at white space.  Every document ends
    with ``end_id``; null and empty texts consist of it alone.  Null ids come
    first, and rows with equal ids stand together in any order.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, place = encoder(tokenizer), TaskContext.get().partitionId() << 32
        doc_ids: list[int | None] = []
        counts: list[np.ndarray] = []
        ids: list[np.ndarray] = []

        def shard() -> pa.RecordBatch:
            about = {"shard": place, "doc_ids": doc_ids, "counts": np.concatenate(counts).tolist()}
            data = WaveletMatrix.of(np.concatenate(ids)).to_bytes(about)
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], names=["file"])

        for batch in chunks(batches, size=CHUNK_BYTES):
            found, per_row = code.encode(*text_buffer(batch.column("text")))
            ids.append(np.insert(found, np.cumsum(per_row), end_id))
            counts.append(per_row + 1)
            doc_ids += batch.column("doc_id").to_pylist()
            if sum(map(len, ids)) >= SHARD_IDS:
                yield shard()
                place += 1
                doc_ids, counts, ids = [], [], []
        if doc_ids:
            yield shard()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    write_records(ordered.mapInArrow(encode, "file binary"), path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Each document in the shard files under ``path``, read from the bit planes.

    start counts the ids of all documents before it, n_tokens its own with the
    end id; ids_crc32 is the CRC-32 of the ids as little-endian 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (x for batch in batches for x in batch.column("content")):
            matrix, about = WaveletMatrix.from_bytes(content.as_py())
            ids, counts = matrix.to_array().astype("<u4"), np.array(about["counts"], dtype=np.int64)
            begin = np.cumsum(counts) - counts
            data, n = memoryview(ids).cast("B"), len(counts)
            sums = [zlib.crc32(data[4 * a:4 * (a + c)]) for a, c in zip(begin.tolist(), counts.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(about["doc_ids"], pa.int64()), pa.array([about["shard"]] * n, pa.int64()), pa.array(begin),
                 pa.array(counts), pa.array(sums, pa.int64()), pa.array([matrix.n] * n, pa.int64())],
                names=["doc_id", "shard", "at", "n_tokens", "ids_crc32", "shard_tokens"])

    return read_files(spark, path).mapInArrow(decode, TOKEN_SCHEMA)


def with_starts(documents: DataFrame) -> DataFrame:
    """Replace each document's place in its shard by ``start``, its place among the ids of all shards.

    There is one row per shard to add up, so the ordered window is small.
    """
    before = Window.orderBy("of_shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (documents.groupBy(F.col("shard").alias("of_shard")).agg(F.max("shard_tokens").alias("tokens"))
              .select("of_shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before")))
    return (documents.join(shards, F.col("shard") == F.col("of_shard"))
            .select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"))
