"""Fingerprints against the generalised Jaccard similarity of word counts."""

from collections import Counter

import numpy as np
from corpus_rows import COLUMNS, ODD_DOCUMENTS, random_documents, spaced_words

from trajframe.llm.fingerprints import SAMPLES, add_fingerprints, add_likeness


def similarity(a, b):
    a, b = Counter(spaced_words(a)), Counter(spaced_words(b))
    return sum((a & b).values()) / sum((a | b).values())


def test_equal_places_estimate_the_similarity_of_weighted_words(spark):
    texts = [text for _, text in random_documents(400, seed=5, words=60, longest=200)]
    pairs = [(a, b) for a, b in zip(texts, texts[1:], strict=False)] + [(a, a + " " + a) for a in texts[:50]]
    # Each pair has words of its own, so that the errors of pairs are independent.
    pairs = [tuple(text.replace("w", f"w{k}x") for text in pair) for k, pair in enumerate(pairs)]
    df = spark.createDataFrame(pairs, "a string, b string")
    df = add_likeness(add_fingerprints(add_fingerprints(df, "a", into="fa"), "b", into="fb"), "fa", "fb", into="near")
    rows = df.collect()
    errors = np.array([r.near - similarity(r.a, r.b) for r in rows])
    assert abs(errors.mean()) < 0.01
    assert np.sqrt((errors**2).mean()) < 0.6 / np.sqrt(SAMPLES)


def test_long_text_has_the_fingerprint_of_its_word_counts(spark):
    words = [f"w{k}" for k in range(30_000)]
    df = spark.createDataFrame([(" ".join(words),), ("\n".join(reversed(words)),)], "text string")
    a, b = [r.fingerprint for r in add_fingerprints(df).collect()]
    assert a == b and len(a) == 3 * SAMPLES


def test_odd_documents_have_defined_fingerprints(spark):
    df = spark.createDataFrame([(*r, "old") for r in ODD_DOCUMENTS], COLUMNS + ", fingerprint string")
    rows = add_fingerprints(df).collect()
    assert [(r.doc_id, r.lang) for r in rows] == [(r[0], r[2]) for r in ODD_DOCUMENTS]
    assert all(bool(r.fingerprint) == bool(spaced_words(r.text)) for r in rows)
    assert len({r.fingerprint for r in rows if r.text == "word"}) == 1
    assert add_fingerprints(df.limit(0)).count() == 0
    likeness = spark.createDataFrame([("", "", ), ("", "abc"), (None, ""), ("abc", "abc")], "a string, b string")
    assert [r.near for r in add_likeness(likeness, "a", "b", into="near").collect()] == [1.0, 0.0, 0.0, 1.0]
