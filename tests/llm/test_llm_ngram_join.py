"""The exact n-gram join against a comparison of all pairs of small texts."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesstar.llm.ngram_join import region_choice, similar_documents, spared_marks, taken_marks
from salesstar.llm.shingle_regions import SharedElements

SCHEMA = "doc_id long, text string, region string, n int, mark int"


def _texts(seed):
    """Made-up texts: edited copies of a few bases, a passage that many share, and odd texts."""
    rng = random.Random(seed)
    passage = [f"p{i}" for i in range(12)]
    texts = {}
    for _ in range(8):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([8, 40, 90]))]
        for _ in range(rng.randrange(3, 12)):
            copy = list(base)
            for _ in range(rng.randrange(0, 3)):
                copy[rng.randrange(len(copy))] = f"edit{rng.randrange(3)}"
            texts[len(texts)] = " ".join(copy + (passage if rng.random() < 0.5 else []))
    odd = [None, "", " \n", "Two words", "two WORDS", "é two words", "a b c", "A b\tc", "a b c d", "same " * 3000]
    return texts | {500 + i: t for i, t in enumerate(odd)}


def _expected(texts, percent, words):
    sets = {}
    for i, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[k:k + words]) for k in range(len(found) - words + 1)} or {tuple(found)} - {()}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if (root[a] < root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])):
                    root[b], changed = root[a], True
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("percent, words, region_size", [(90, 3, 1000), (90, 3, 4), (60, 2, 6)])
def test_similar_documents_match_brute_force(spark, percent, words, region_size):
    texts = _texts(region_size)
    documents = spark.createDataFrame([(i, t, "x", 7, 7) for i, t in texts.items()], SCHEMA)
    found = similar_documents(documents, percent, words, region_size).collect()
    assert len(found) == len(texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in found}
    assert got == _expected(texts, percent, words)
    assert len({c for _, c in got.values()}) < len(got) - 10


def test_repeated_rows_and_missing_ids_stay(spark):
    rows = [(1, "a b c d", "x", 1, 1), (1, "a b c d", "x", 1, 1), (None, "a b c d", "x", 1, 1), (3, "a b c d", "x", 1, 1)]
    found = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (1, 1), (1, 1), (3, 1)]


def test_rows_with_one_id_share_the_links_of_all_their_texts(spark):
    long = " ".join(f"x{i}" for i in range(40))
    texts = [(3, "a b c d"), (5, "a b c d"), (5, long), (9, long + " y"), (21, "e f g"), (22, "h i j"), (23, "e f g"), (23, "h i j")]
    found = similar_documents(spark.createDataFrame([(i, t, "x", 1, 1) for i, t in texts], SCHEMA)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == [
        (3, 2, 3), (5, 2, 3), (5, 38, 3), (9, 39, 3), (21, 1, 21), (22, 1, 21), (23, 1, 21), (23, 1, 21)]


def test_repeated_rows_in_large_regions_change_nothing(spark):
    base = [f"w{i}" for i in range(60)]
    texts = {i: " ".join(base[:i] + [f"edit{i}"] + base[i + 1:]) for i in range(40)}
    rows = [(i, t, "x", 1, 1) for i, t in texts.items()] * 2
    found = similar_documents(spark.createDataFrame(rows, SCHEMA), region_size=4).collect()
    expected = _expected(texts, 90, 3)
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == sorted((i, *v) for i, v in expected.items() for _ in range(2))


def test_no_documents_give_no_rows(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("percent", [60, 75, 90, 100])
def test_similar_sets_share_a_first_shingle_that_neither_gives_up(spark, percent):
    rng = random.Random(percent)
    spared = [r[0] for r in spark.range(1000).select(spared_marks(F.col("id"), percent)).collect()]
    for _ in range(400):
        size = rng.choice([rng.randrange(1, 120), rng.randrange(300)+1])
        one = set(rng.sample(range(10**6), size))
        two = set(one)
        while 100 * len(one & two) >= percent * len(one | two):
            kept = []
            for elements in (one, two):
                kept.append((sorted(elements)[:taken_marks(len(elements), percent)], spared[len(elements)]))
            common = set(kept[0][0]) & set(kept[1][0])
            # At worst, the shingles given up are all shared ones.
            assert len(common) > max(kept[0][1], kept[1][1])
            if rng.random() < 0.5 and len(two) > 1:
                two.remove(min(two & one, default=min(two)))
            else:
                two.add(rng.randrange(10**6))


def test_close_documents_always_have_a_region_in_common():
    rng = np.random.default_rng(7)
    sets = [set(rng.choice(60, size=rng.integers(5, 40), replace=False)) for _ in range(150)]
    sets += [s ^ {int(rng.integers(0, 60))} for s in sets]

    def distance(a, b):
        return 1 - len(a & b) / len(a | b)

    for radius in (0.1, 0.25):
        choice = region_choice(np.array([[distance(s, p) for p in sets[:5]] for s in sets]), radius)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if distance(a, b) <= radius:
                    assert (choice[i] & choice[j]).any()
        assert choice.sum() < choice.size


def test_shared_elements_are_counted_exactly():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 400, rng.integers(1, 80)).astype(np.uint64)) for _ in range(60)]
    counter = SharedElements(sets)
    for i, one in enumerate(sets):
        assert counter.counts(i).tolist() == [len(np.intersect1d(one, two)) for two in sets]
    assert math.isclose(counter.sizes.sum(), sum(map(len, sets)))
