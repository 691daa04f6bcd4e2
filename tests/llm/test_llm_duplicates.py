"""Near duplicates, repeated bytes and repeated sentence spans against brute force on small rows."""

import hashlib
import random
import re
from collections import Counter

import pytest

from salesstar.llm import near_duplicates as near
from salesstar.llm.components import component_labels
from salesstar.llm.repeated_bytes import front_code, merge_runs, remove_repeated_bytes
from salesstar.llm.sentence_spans import remove_repeated_spans

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, size string, label int"


def _frame(spark, texts):
    """Documents with two extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 7) for i, t in texts.items()], SCHEMA)


def _words(rng, n):
    return [f"w{rng.randrange(400)}" for _ in range(n)]


def _near_copies(seed=1):
    rng = random.Random(seed)
    texts, number = {}, 0
    for _ in range(6):
        base = _words(rng, 60)
        for _ in range(rng.randrange(2, 14)):
            copy = list(base)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(60)] = "edited"
            texts[number] = " ".join(copy)
            number += 1
    return texts | {900: None, 901: "", 902: " \n\t", 903: "Two words", 904: "two WORDS", 905: "two  words é", 906: "one " * 3000}


def _components(texts, percent=75):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


@pytest.mark.parametrize("region_size", [4, 1000])
def test_near_duplicates_match_brute_force(spark, region_size):
    texts = _near_copies()
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near.near_duplicates(_frame(spark, texts), region_size=region_size).collect()}
    assert found == _components(texts)


@pytest.mark.parametrize("text", ["one", "one two", "one two three", "one two three four"])
def test_a_table_with_a_single_short_text(spark, text):
    found = near.near_duplicates(_frame(spark, {1: text})).collect()
    assert [(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found] == [(1, 1, 1, True)]


def test_near_duplicates_of_an_empty_table(spark):
    assert near.near_duplicates(_frame(spark, {1: "a"}).limit(0)).collect() == []


def test_component_labels_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(60, 50), (50, 60)], "a long, b long")
    labels = {r.id: r.label for r in component_labels(links).collect()}
    assert labels == {i: 1 for i in range(1, 41)} | {50: 50, 60: 50}


def test_merge_of_front_coded_runs_is_sorted():
    rng = random.Random(2)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randrange(12))) for _ in range(rng.randrange(25))) for _ in range(5)]
    merged = list(merge_runs([front_code(run) for run in runs]))
    strings = [m[2] for m in merged]
    assert strings == sorted(sum(runs, []))
    for (_, _, before, _), (_, _, after, shared) in zip(merged, merged[1:], strict=False):
        assert before[:shared] == after[:shared]
        assert before[shared:shared + 1] != after[shared:shared + 1] or shared == min(len(before), len(after))


def _kept_bytes(texts, length):
    plain = {i: (t or "").encode() for i, t in texts.items()}
    counts = Counter(t[i:i + length] for t in plain.values() for i in range(len(t) - length + 1))
    result = {}
    for doc, text in plain.items():
        gone = bytearray(len(text) + 1)
        for i in range(len(text) - length + 1):
            if counts[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone, strict=False) if not g)
        spans = sum(g and not before for before, g in zip(b"\0" + gone, gone, strict=False))
        result[doc] = len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()
    return result


@pytest.mark.parametrize("options", [{}, {"block_limit": 2}])
def test_repeated_bytes_match_brute_force(spark, options):
    rng = random.Random(4)
    base = "".join(rng.choices("abcd ", k=500))
    texts = {}
    for i in range(70):
        copy = list(base)
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(500)] = "é"
        start = rng.randrange(250)
        texts[i] = "".join(rng.choices("efgh", k=rng.randrange(60))) + "".join(copy[start:start + rng.randrange(300)])
    texts |= {100: None, 101: "", 102: "ab" * 150, 103: "x" * 90}
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
             for r in remove_repeated_bytes(_frame(spark, texts), 48, **options).collect()}
    assert found == _kept_bytes(texts, 48)


def test_repeated_bytes_of_an_empty_table(spark):
    assert remove_repeated_bytes(_frame(spark, {1: "a"}).limit(0)).collect() == []


def test_passages_copied_from_within_long_sentences_go(spark):
    rng = random.Random(7)
    texts, passages = {}, {}
    for i in range(0, 120, 2):
        passage = [f"p{i}x{rng.randrange(10**6)}" for _ in range(50)]
        for place in rng.sample(range(50), rng.randrange(4)):
            passage[place] += "."
        for doc in (i, i + 1):
            around = [[f"own{doc}x{rng.randrange(10**6)}" for _ in range(rng.randrange(1, 40))] for _ in range(2)]
            texts[doc], passages[doc] = " ".join(around[0] + passage + around[1]), set(passage)
    found = {r.doc_id: r.text for r in remove_repeated_spans(_frame(spark, texts)).collect()}
    for doc, text in texts.items():
        gone = set(text.split()) - set(found[doc].split())
        assert gone <= passages[doc] and (len(gone) >= 20 if doc % 2 else not gone), doc


def test_phrases_within_sentences_stay(spark):
    rng = random.Random(8)
    phrase = " ".join(_words(rng, 12))
    texts = {i: f"own{i} {phrase} rest{i} of it." for i in range(5)}
    assert {r.doc_id: r.text for r in remove_repeated_spans(_frame(spark, texts)).collect()} == texts


def test_a_copied_passage_stays_only_where_it_occurs_first(spark):
    rng = random.Random(6)

    def sentences(n):
        return " ".join(" ".join(_words(rng, 9)) + "." for _ in range(n))

    passage, own = sentences(6), [sentences(4) for _ in range(4)]
    texts = {5: f"{own[0]}\n{passage}\n{own[1]}", 7: f"{passage} {own[2]}", 9: own[3], 11: None, 12: "", 13: "Yes. No. Yes.",
             14: "Yes. No. Yes.", 15: passage}
    found = {r.doc_id: r for r in remove_repeated_spans(_frame(spark, texts)).collect()}
    assert {i: found[i].text for i in (5, 9, 11, 12, 13)} == {i: texts[i] for i in (5, 9, 11, 12, 13)}
    assert (found[14].text, found[14].n_removed) == ("", 3)
    assert (found[7].text, found[7].n_removed) == (own[2], 6)
    assert found[15].text == ""
    assert remove_repeated_spans(_frame(spark, texts).limit(0)).collect() == []
