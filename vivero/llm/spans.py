"""Spans found in texts: a common order and a common way to write them."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from itertools import accumulate

Span = tuple[str, int, int]


def in_order(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    """Spans (kind, start, end) by start, at one start in the order of ``kinds``."""
    return sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))


def written(spans: Iterable[Span]) -> str:
    """``kind:start:end`` for each span, comma-joined."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def digest(spans: Iterable[Span]) -> str:
    return hashlib.sha256(written(spans).encode()).hexdigest()


def apart_from(spans: Iterable[Span], others: Sequence[Span]) -> list[Span]:
    """The spans that touch none of ``others``."""
    bounds = sorted((start, end) for _, start, end in others)
    starts, ends = [start for start, _ in bounds], list(accumulate((end for _, end in bounds), max))
    # Of the others that start before a span's end, none may reach beyond its start.
    return [s for s in spans if not (before := bisect_left(starts, s[2])) or ends[before - 1] <= s[1]]
