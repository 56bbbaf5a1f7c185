"""Small document tables and plain-Python versions of what the operators compute."""

import re
from itertools import combinations

import numpy as np

#: Rows that every operator has to take: null, empty, blank, one word, repeated and very long texts.
ODD_DOCUMENTS = [
    (1, None, "en", "a"),
    (2, "", None, "a"),
    (3, " \n\t ", "en", None),
    (4, "word", "en", "b"),
    (4, "word", "en", "b"),
    (5, "\x00 \x85 caf\xe9 \U0001f600 stra\xdfe", None, None),
    (None, "A text without an id, but with words", "en", "a"),
    (6, "long " * 60_000, "en", "a"),
]
COLUMNS = "doc_id long, text string, lang string, source string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def random_documents(n, seed, words=400, longest=60):
    """Made-up texts, of which many are edited copies of an earlier one."""
    random = np.random.default_rng(seed)
    texts = []
    for k in range(n):
        if k and random.random() < 0.6:
            own = texts[random.integers(k)].split()
            for _ in range(random.integers(0, 4)):
                own[random.integers(len(own))] = f"w{random.integers(words)}"
        else:
            own = [f"w{w}" for w in random.integers(0, words, random.integers(1, longest))]
        texts.append(" ".join(own))
    return list(enumerate(texts))


def similar_classes(rows, size, percent):
    """(id, set size, component, links) of each row, by comparing all pairs."""
    sets, root, links = {}, {i: i for i, _ in rows}, dict.fromkeys((i for i, _ in rows), 0)
    for i, text in rows:
        words = spaced_words(text)
        sets[i] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
            links[a], links[b] = links[a] + 1, links[b] + 1
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {(i, len(sets[i]), find(i), links[i]) for i in sets}
