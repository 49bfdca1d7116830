"""Words of many texts as numpy arrays of 64-bit hashes.

Arrow hands a task its texts as one UTF-8 buffer with offsets.  The functions
here find the words of that buffer and hash them without making a Python
string for each, a bounded number of bytes at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18
CHUNK_BYTES = 4 << 20

_STEP = np.uint64(0xD6E8FEB86659FD93)


def byte_set(ranges: list[tuple[int, int]]) -> np.ndarray:
    """A table that is true for the bytes in the closed ranges."""
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


#: Words are runs of anything but the ASCII white space that ``bytes.split`` knows.
SPACED_WORD = ~byte_set([(0x09, 0x0D), (0x20, 0x20)])
#: Words are runs of ASCII letters, ASCII digits and everything beyond ASCII.
PLAIN_WORD = byte_set([(0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)])
#: Maps A-Z to a-z and leaves every other byte alone.
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that equal inputs stay equal and others look random."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    x ^= x >> np.uint64(33)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
_factors = np.zeros(0, dtype=np.uint64)


def _place_factors(n: int) -> np.ndarray:
    """At least ``n`` odd numbers without a rule between them, one for each place in a word."""
    global _factors
    if len(_factors) < n:
        _factors = mix(np.arange(1 << 32, (1 << 32) + 2 * n, dtype=np.uint64)) | np.uint64(1)
    return _factors


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each row; null rows are empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    kind = np.int64 if wide else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, dtype=kind, count=len(column) + 1, offset=column.offset * kind().itemsize).astype(np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]], at - at[0]


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of one hold about ``size`` bytes (a longer text stands alone)."""
    for batch in batches:
        _, offsets = text_buffer(batch.column(text))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def find_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and for each row the index of its first word (one entry more than rows).

    Words never reach across two rows.
    """
    n = len(data)
    if n == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = is_word[data]
    joined = np.zeros(n + 1, dtype=bool)
    joined[1:n] = inside[1:] & inside[:-1]
    joined[offsets] = False
    starts = np.flatnonzero(inside & ~joined[:n])
    ends = np.flatnonzero(inside & ~joined[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of each word's bytes, after mapping each byte by ``fold`` if given.

    Each byte is scrambled together with its place in the word before the sum
    is taken, so words made of the same letters in another order stay apart.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + PIECE_BYTES, side="right")))
        low, high = starts[first], ends[last - 1]
        piece = data[low:high] if fold is None else fold[data[low:high]]
        a, b = starts[first:last] - low, ends[first:last] - low
        # Counts up from 0 in each word; what lies between two words is not used.
        place = np.arange(len(piece), dtype=np.int64) - np.repeat(a, np.diff(np.append(a, len(piece))))
        parts = _BYTE_VALUE[piece] * _place_factors(int(place.max()) + 1)[place]
        parts ^= parts >> np.uint64(32)
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(parts, out=sums[1:])
        out[first:last] = sums[b] - sums[a] + (b - a).astype(np.uint64)
        first = last
    return mix(out)


def hash_phrases(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive word hashes, by its first word."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = words[length - 1:].copy()
    for k in range(length - 2, -1, -1):
        out *= _STEP
        out += words[k:k + n]
    return mix(out)


def within_rows(first_word: np.ndarray, length: int) -> np.ndarray:
    """Which of the phrases of ``hash_phrases`` lie inside one row."""
    total = int(first_word[-1])
    valid = np.ones(max(0, total - length + 1), dtype=bool)
    for back in range(1, length):
        at = first_word[1:-1] - back
        valid[at[(at >= 0) & (at < len(valid))]] = False
    return valid


def row_of(first_word: np.ndarray) -> np.ndarray:
    """The row that each word belongs to."""
    return np.repeat(np.arange(len(first_word) - 1), np.diff(first_word))


def covered(starts: np.ndarray, length: int | np.ndarray, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a run of ``length`` words from one of ``starts``."""
    edge = np.bincount(starts, minlength=total + 1) - np.bincount(starts + length, minlength=total + 1)
    return np.cumsum(edge[:total]) > 0
