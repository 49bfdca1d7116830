"""Near-duplicate classes against all pairs by force, and the components they rest on."""

import itertools
import random

import numpy as np
import pytest

import brute
from vivero.llm.components import components


def shingle_set(text):
    words = brute.SPACED.findall(text or "")
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def classes(rows):
    """Class of each (id, text) by comparing all pairs."""
    sets = [(i, shingle_set(t), t) for i, t in rows]
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for (i, a, s), (j, b, t) in itertools.combinations(sets, 2):
        if (s is not None and s == t) or a and len(a & b) >= 0.8 * len(a | b):
            i, j = sorted((find(i), find(j)))
            root[j] = i
    return {i: find(i) for i in root}


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return words


@pytest.mark.parametrize("seed", [1, 2])
def test_components(spark, seed):
    rng = np.random.default_rng(seed)
    pairs = {tuple(sorted(x)) for x in rng.integers(0, 200, (110, 2)).tolist() if x[0] != x[1]} | {(i, i + 1) for i in range(300, 330)}
    root = {i: i for p in pairs for i in p}
    for _ in root:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    got = {r.node: r.root for r in components(spark.createDataFrame(sorted(pairs), "a long, b long")).collect()}
    assert got == {i: r for i, r in root.items() if i != r}
