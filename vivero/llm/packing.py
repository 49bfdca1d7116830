"""Arrays of whole numbers as small byte strings, to send between tasks."""

from __future__ import annotations

import numpy as np
import zstandard


def pack(*arrays: np.ndarray) -> bytes:
    """Compress arrays of 64-bit numbers: sizes first, then each as differences of neighbours, byte by byte.

    Differences are folded to start from 0 (0, -1, 1, -2, ...), so that small
    ones leave all but the lowest bytes empty.
    """
    parts = [np.array([len(arrays), *map(len, arrays)], dtype=np.int64).tobytes()]
    for x in arrays:
        steps = np.diff(x.astype(np.int64), prepend=np.int64(0))
        steps = (steps << 1) ^ (steps >> 63)
        parts.append(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes())
    return zstandard.ZstdCompressor(level=1).compress(b"".join(parts))


def unpack(data: bytes) -> list[np.ndarray]:
    """The arrays given to ``pack``, as signed numbers."""
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=np.uint8)
    n = int(raw[:8].view(np.int64)[0])
    sizes, at, out = raw[8:8 + 8 * n].view(np.int64), 8 + 8 * n, []
    for size in sizes.tolist():
        steps = np.ascontiguousarray(raw[at:at + 8 * size].reshape(8, size).T).view(np.uint64).reshape(size)
        out.append(np.cumsum((steps >> np.uint64(1)).view(np.int64) ^ -(steps & np.uint64(1)).view(np.int64)))
        at += 8 * size
    return out
