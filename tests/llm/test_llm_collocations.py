"""Collocations against a brute-force count over small texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from salesstar.llm import collocations as module
from salesstar.llm.collocations import collocations, merged_summary

SCHEMA = "doc_id long, text string, lang string, n string, phrase int"


def _texts(seed=5):
    """Made-up texts with frequent phrases, breaks between words, odd languages and repeated rows."""
    rng = random.Random(seed)
    fixed = ["alpha beta", "gamma delta epsilon", "one two three four", "Émile zola"]
    rows = []
    for _ in range(120):
        words = []
        for _ in range(rng.randrange(0, 30)):
            words.append(rng.choice(fixed) if rng.random() < 0.4 else f"w{rng.randrange(25)}")
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", "; "]) for w in words)
        rows.append((text, rng.choice(["en", "de", None, "und"])))
    rows += [(None, "en"), ("", None), (" . \n", "de"), ("LOUD WORDS", "en"), ("x" * 3000 + " y", "en")]
    return rows + rows[:15] + [("again and again and again " * 40, "en")]


def _expected(rows, threshold, top):
    seen, total = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 5):
                seen.update((lang, tuple(words[i:i + k])) for i in range(len(words) - k + 1))
    often = {key: a for key, a in seen.items() if a >= threshold and len(key[1]) > 1}
    ranked = defaultdict(list)
    for (lang, phrase), a in often.items():
        if any(other == lang and len(longer) > len(phrase) and 100 * b >= 80 * a
               and any(longer[i:i + len(phrase)] == phrase for i in range(len(longer)))
               for (other, longer), b in often.items()):
            continue
        parts = [(seen[lang, phrase[:k]], seen[lang, phrase[k:]]) for k in range(1, len(phrase))]
        score, k = min((2000000 * a // (left + right), k) for k, (left, right) in enumerate(parts))
        ranked[lang].append((-score, -a, " ".join(phrase).encode(), *parts[k]))
    return sorted((lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
                  for lang, found in ranked.items()
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1))


@pytest.mark.parametrize("threshold, top", [(3, 2000), (10, 5)])
def test_collocations_match_brute_force(spark, threshold, top):
    rows = _texts()
    documents = spark.createDataFrame([(i, t, lang, "x", 7) for i, (t, lang) in enumerate(rows)], SCHEMA)
    got = sorted(map(tuple, collocations(documents.repartition(7), threshold, top).collect()))
    assert got == _expected(rows, threshold, top)
    assert len(got) > 10


def test_summaries_of_a_few_phrases_at_a_time_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(module, "SUMMARY_ENTRIES", 50)
    rows = _texts(6)
    documents = spark.createDataFrame([(i, t, lang, "x", 7) for i, (t, lang) in enumerate(rows)], SCHEMA)
    assert sorted(map(tuple, collocations(documents, 5).collect())) == _expected(rows, 5, 2000)


def test_no_documents_have_no_collocations(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_merged_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(3)
    parts = [np.where(rng.random(4000) < 0.3, rng.integers(0, 20, 4000), rng.integers(20, 10**6, 4000)) for _ in range(12)]
    everything = np.concatenate(parts)
    threshold = 400
    capacity = len(everything) // threshold + 1
    keys, counts, missed = merged_summary((np.unique(p.astype(np.uint64), return_counts=True) for p in parts), capacity)
    assert len(keys) <= capacity and missed < threshold
    kept = dict(zip(keys.tolist(), counts.tolist()))
    for key, n in Counter(everything.tolist()).items():
        if n >= threshold:
            assert kept[key] <= n <= kept[key] + missed
