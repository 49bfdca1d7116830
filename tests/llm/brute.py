"""Plain versions of the corpus jobs over lists of rows, to compare the jobs with."""

import hashlib
import re
from collections import Counter

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def contamination(docs, items, length=10):
    """docs: (doc_id, text); items: (item_id, text)."""
    phrases = {}
    for item_id, text in items:
        words = PLAIN.findall(fold(text))
        for i in range(max(len(words) - length, 0) + 1 if words else 0):
            phrases.setdefault(tuple(words[i:i + length]), set()).add(str(item_id))
    sizes = {len(p) for p in phrases}
    out = []
    for doc_id, text in docs:
        words, found, hit = PLAIN.findall(fold(text)), set(), set()
        for n in sizes:
            for i in range(len(words) - n + 1):
                if ids := phrases.get(tuple(words[i:i + n])):
                    found |= ids
                    hit.update(range(i, i + n))
        out.append((doc_id, len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)))
    return out


def quality_counts(docs):
    """docs: (doc_id, text); without the verdict of the line rule."""
    out = []
    for doc_id, text in docs:
        words = SPACED.findall(text or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        lines = [x for x in (text or "").split("\n") if SPACED.search(x)]
        out.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                    len(lines) - len(set(lines)), len(repeated),
                    len(words) < 20 or 100 * len(repeated) > 30 * len(words)))
    return out


def repeated_passages(docs, length=13):
    """docs: (doc_id, text) with distinct ids."""
    first = {}
    words_of = {doc_id: SPACED.findall(text or "") for doc_id, text in docs}
    for doc_id in sorted(words_of):
        words = words_of[doc_id]
        for i in range(len(words) - length + 1):
            first.setdefault(tuple(words[i:i + length]), doc_id)
    out = []
    for doc_id, words in words_of.items():
        gone = set()
        for i in range(len(words) - length + 1):
            if first[tuple(words[i:i + length])] < doc_id:
                gone.update(range(i, i + length))
        out.append((doc_id, len(words), len(gone), sha(" ".join(w for i, w in enumerate(words) if i not in gone))))
    return out
