"""Hard negatives against scoring every pair."""

import math

import numpy as np
from pyspark.sql import functions as F

from trajframe.llm.hard_negatives import hard_negatives


def brute_force(rows, every, positives=5, negatives=3):
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, (label, anchor) in whole.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(anchor, v, strict=True)), i, other) for i, (other, v) in whole.items() if i != a)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            hard = [s for s in scored if s[2] != label and -50 * score <= -100 * s[0] <= -95 * score][:negatives]
            out |= {(a, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(hard, 1)}
    return out


def test_equals_scoring_every_pair(spark):
    random = np.random.default_rng(8)
    centres = random.normal(size=(6, 12))
    # Coarse values make many ties.
    rows = [(i, (np.round(centres[i % 6] + random.normal(size=12), 1) / 4).tolist(), int(i % 6 if random.random() < 0.7 else random.integers(6))) for i in range(9000)]
    rows += [(9001, None, 1), (9050, [0.5] * 12, None), (9100, [float("nan")] * 12, 2), (9150, [None, *[0.1] * 11], 2), (9200, [0.0] * 12, 3)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(7)
    found = [tuple(r) for r in hard_negatives(vectors, F.col("vec_id") % 450 == 0).collect()]
    expected = brute_force([(i, v and [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows], 450)
    assert len(found) == len(set(found)) and set(found) == expected


def test_repeated_rows_and_small_tables(spark):
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.75, 0.5], 2), (2, [0.75, 0.5], 2), (3, [0.8], 2)]
    vectors = spark.createDataFrame([(*r, 9) for r in rows], "vec_id long, embedding array<float>, label int, block int")
    found = sorted(tuple(r) for r in hard_negatives(vectors, F.col("vec_id") == 0).collect())
    assert found == [(0, 1, 1, 3, 65536, 256 * 204), (0, 1, 2, 2, 65536, 256 * 192)]
    assert hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
    assert hard_negatives(vectors, F.lit(False)).count() == 0
