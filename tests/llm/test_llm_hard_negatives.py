"""Hard negatives against a brute-force search over small vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesstar.llm import hard_negatives as module
from salesstar.llm.hard_negatives import hard_negatives, inner_products

SCHEMA = "vec_id long, embedding array<double>, label int, score string, slot int"


def _rows(seed, n=150, size=6):
    """Clustered vectors with many equal scores, and some odd rows that take no part."""
    rng = random.Random(seed)
    centres = [[rng.choice([-0.5, 0.5, 1.0]) for _ in range(size)] for _ in range(3)]
    rows = [(i, [round(x + rng.choice([0.0, 0.0, 0.125, -0.3]), 3) for x in rng.choice(centres)], rng.randrange(3)) for i in range(n)]
    odd = [(1000, None, 1), (1005, [], 1), (1010, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (1015, [math.nan] * size, 1),
           (1020, [math.inf] * size, 0), (1025, [1.0] * size, None), (None, [1.0] * size, 1), (1030, [0.0] * size, 1),
           (1035, [3.0, 1.0], 0), (1036, [2.0, 1.0], 0), (1037, [2.5, 1.0], 1)]
    return rows + odd + rows[:4]


def _expected(rows, every):
    whole = {}
    for i, vector, label in rows:
        if i is not None and label is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            whole[i] = (label, [math.floor(256 * x) for x in vector])
    out = []
    for anchor, (label, vector) in whole.items():
        if anchor % every:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, other)), i, kind) for i, (kind, other) in whole.items()
                        if i != anchor and len(other) == len(vector))
        for best, positive, _ in [r for r in ranked if r[2] == label][:5]:
            near = [r for r in ranked if r[2] != label and 80 * -best <= 100 * -r[0] <= 100 * -best]
            out += [(anchor, positive, rank, i, -best, -score) for rank, (score, i, _) in enumerate(near[:5], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [16384, 20])
def test_hard_negatives_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK_ROWS", block)
    monkeypatch.setattr(module, "BLOCK_ANCHORS", block)
    rows = _rows(block)
    embeddings = spark.createDataFrame([(*r, "x", 7) for r in rows], SCHEMA)
    found = hard_negatives(embeddings, F.col("vec_id") % 5 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = sorted(map(tuple, found.collect()))
    assert got == _expected(rows, 5)
    assert len(got) > 100


def test_no_vectors_have_no_negatives(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).collect() == []


def test_inner_products_stay_exact_for_large_components():
    one, two = np.array([[2**30 + 1, 3]]), np.array([[2**30 + 1, 1]])
    assert inner_products(one, two)[0, 0] == (2**30 + 1) ** 2 + 3
