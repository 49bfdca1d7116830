"""Encode texts to token ids, each distinct word once.

For a tokenizer that never joins text across white space, a text's ids are
those of its words in turn.  Corpora repeat their words, so a task asks the
tokenizer only for words that it hasn't met and keeps the answers in arrays
that later tasks of the same Python process use too.
"""

from __future__ import annotations

import os

import numpy as np

from vivero.llm.tokens import SPACED_WORD, find_words, hash_words

#: Words kept per process (some 25 bytes each); beyond it the store starts anew.
KEPT_WORDS = 2_000_000
_BATCH = 20_000
#: Words are encoded so many at a time, as one text, with a mark after each.
_TEXT_WORDS = 100
_MARK = "\x01"


def ragged(begin: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices begin[i], begin[i] + 1, ... for ``counts[i]`` steps, for each i in turn."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(begin - (ends - counts), counts)


class WordEncoder:
    """Token ids of texts by a ``tokenizers`` file whose pre-tokenizer splits at white space."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self.tokenizer.encode(_MARK, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self.words = np.zeros(0, np.uint64)
        self.begin = np.zeros(0, np.int32)
        self.counts = np.zeros(0, np.int32)
        # Has room for more ids than the ``used`` first ones.
        self.ids, self.used = np.zeros(0, np.uint32), 0

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in turn, and the number of ids of each word."""
        if len(self.mark) == 1:
            between = f" {_MARK} "
            texts = [between.join(words[i:i + _TEXT_WORDS]) + between for i in range(0, len(words), _TEXT_WORDS)]
            codes = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ids = np.concatenate([np.array(code.ids, dtype=np.uint32) for code in codes])
            marks = np.flatnonzero(ids == self.mark[0])
            # There are more if a word holds what the mark is made of.
            if len(marks) == len(words):
                return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1
        code = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        return np.array(code.ids, dtype=np.uint32), np.bincount(np.array(code.word_ids, dtype=np.int64), minlength=len(words))

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode new words and merge them into the sorted store."""
        ids, counts = (np.concatenate(x) for x in zip(*(self._encode(words[low:low + _BATCH]) for low in range(0, len(words), _BATCH))))
        begin, end = self.used + np.cumsum(counts) - counts, self.used + len(ids)
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids[:self.used], np.empty(max(self.used, 2 * len(ids)), np.uint32)])
        self.ids[self.used:end], self.used = ids, end
        at = np.searchsorted(self.words, hashes)
        self.words = np.insert(self.words, at, hashes)
        self.begin, self.counts = np.insert(self.begin, at, begin), np.insert(self.counts, at, counts)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows of a text buffer in turn, and the number of ids of each row."""
        starts, ends, first_word = find_words(data, offsets, SPACED_WORD)
        distinct, sample, which = np.unique(hash_words(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.words) > KEPT_WORDS:
            self._forget()
        at = np.searchsorted(self.words, distinct)
        new = np.ones(len(distinct), dtype=bool)
        inside = at < len(self.words)
        new[inside] = self.words[at[inside]] != distinct[inside]
        if new.any():
            raw = data.tobytes()
            self._learn(distinct[new], [raw[a:b].decode() for a, b in zip(starts[sample[new]].tolist(),
                                                                          ends[sample[new]].tolist())])
            at = np.searchsorted(self.words, distinct)
        at = at[which]
        counts = self.counts[at]
        per_row = np.diff(np.concatenate([[0], np.cumsum(counts)])[first_word])
        return self.ids[ragged(self.begin[at], counts)], per_row


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This process's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
