"""Sampling chances, fingerprints of regular texts and secret scans of texts with very many matches."""

import random
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salesstar.llm.fingerprints import fingerprints
from salesstar.llm.mixing import chance, mix_sources, preference
from salesstar.llm.secret_scan import scan_secrets


def test_each_document_is_sampled_as_often_as_intended(spark):
    """Many sources with texts of the same lengths stand for many draws from one of them."""
    rng = random.Random(4)
    sizes = [rng.choice([5, 20, 80, 400]) for _ in range(120)]
    draws = 150
    documents = (spark.createDataFrame(list(enumerate(sizes)), "place int, size int").crossJoin(spark.range(draws).withColumnRenamed("id", "draw"))
                 .select((F.col("draw") * 1000 + F.col("place")).alias("doc_id"), F.concat(F.lit("s"), "draw").alias("source"),
                         F.repeat(F.lit("word "), F.col("size")).alias("text")))
    fraction = 0.4
    mix = mix_sources(documents, weights=(1.0,), share=fraction)
    # A document taken in part counts by that part.
    seen = {r.size: r.share for r in mix.groupBy("size").agg(F.avg(F.col("taken") / F.col("size")).alias("share")).collect()}
    mean = sum(s * (s * 1000 // (s + 100)) for s in sizes) / sum(sizes)
    intended = {r.size: r.chance for r in spark.createDataFrame([(s,) for s in set(sizes)], "size int").select(
        "size", chance(F.lit(fraction), (preference(F.col("size")) - mean) / 1000).alias("chance")).collect()}
    assert max(intended.values()) > 1.3 * min(intended.values())
    for size, share in intended.items():
        assert seen[size] == pytest.approx(share, abs=0.035)
    per_source = mix.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect()
    assert all(abs(r.taken - r.target) <= 1 for r in per_source)


def test_regular_texts_have_fingerprints_of_their_own():
    """The two letters alternate by the number of ones in the position, and the other way round."""
    bits = [bin(i).count("1") % 2 for i in range(4096)]
    texts = ["".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)]
    exact, _ = fingerprints(pa.array(texts))
    assert (exact[0] != exact[1]).all()


def test_texts_with_very_many_matches(spark):
    """Made-up assignments, none of them a credential."""
    piece, count = "token=abcdef1 ", 30_000
    start = time.monotonic()
    row = scan_secrets(spark.createDataFrame([(1, "x " + piece * count)], "doc_id long, text string")).collect()[0]
    assert len(row.base) == count
    assert [tuple(row.base[i]) for i in (0, 300, count - 1)] == [(2 + len(piece) * i, 0, 15 + len(piece) * i) for i in (0, 300, count - 1)]
    # Adding spans one by one to a single array took over half a minute.
    assert time.monotonic() - start < 20
