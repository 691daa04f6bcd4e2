"""Document fingerprints that add up: homomorphic multiset hashes of paragraphs.

Every paragraph hashes to a wide vector, and a document's fingerprint is the sum
of its paragraphs' vectors, each lane modulo a power of two.  The order of
paragraphs does not matter, and a paragraph is added or removed by adding or
subtracting its vector.  Four 64-bit lanes are random numbers drawn from the
whole paragraph; they decide equality.  The 256 lanes of 16 bits that follow
receive +1 or -1 for each short run of words within the paragraph; the distance
of two such sums estimates how many of these runs differ, which gives the
likeness of two documents.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.llm.bytetext import RangeHasher, mix, text_slices, word_bounds, word_hashes

EXACT_LANES, LIKENESS_LANES = 4, 256
RUN_WORDS = 3
# Most ranges of document ids that are put in order on their own.
RANGES = 1000
NEWLINE = 0x0A


def fingerprints(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(exact, likeness)`` lanes per text: uint64 sums and int16 sums; a NULL text is empty."""
    exact = np.zeros((len(column), EXACT_LANES), dtype=np.uint64)
    likeness = np.zeros((len(column), LIKENESS_LANES), dtype=np.int16)
    hashers = RangeHasher(1), RangeHasher(2)
    for first, end, data, offsets in text_slices(column):
        rows = end - first
        breaks = np.flatnonzero(data == NEWLINE)
        # A paragraph starts with each text and after each line break.
        starts = np.concatenate([offsets[:-1], breaks + 1])
        ends = np.concatenate([offsets[1:], breaks])
        owner = np.concatenate([np.arange(rows), np.searchsorted(offsets, breaks, side="right") - 1])
        ends = ends[np.lexsort((ends, owner))]
        order = np.lexsort((starts, owner))
        starts, owner = starts[order], owner[order]
        sums = [hasher.prefix(data) for hasher in hashers]
        hashed = [word_hashes(hasher, data, starts, ends, prefix) for hasher, prefix in zip(hashers, sums)]
        for lane in range(EXACT_LANES):
            values = mix(hashed[lane % 2] ^ np.uint64(lane + 1)) + (ends - starts).astype(np.uint64) * np.uint64(2 * lane + 1)
            exact[first:end, lane] = np.add.reduceat(values, np.searchsorted(owner, np.arange(rows)))

        word_starts, word_ends, of = word_bounds(data, offsets)
        if not len(word_starts):
            continue
        words = word_hashes(hashers[0], data, word_starts, word_ends, sums[0])
        paragraph = np.searchsorted(starts, word_starts, side="right")
        runs = words
        for step in range(1, RUN_WORDS):
            # A run ends with its paragraph; words beyond it count as 0.
            later = np.zeros_like(words)
            later[:-step] = np.where(paragraph[step:] == paragraph[:-step], words[step:], np.uint64(0))
            runs = mix(runs * np.uint64(3) + later)
        row = np.repeat(np.arange(rows), np.diff(of))
        lane = (runs >> np.uint64(8)).astype(np.int64) % LIKENESS_LANES
        sign = (runs & np.uint64(1)).astype(np.float64) * 2 - 1
        added = np.bincount(row * LIKENESS_LANES + lane, weights=sign, minlength=rows * LIKENESS_LANES)
        likeness[first:end] = added.astype(np.int64).astype(np.int16).reshape(rows, LIKENESS_LANES)
    return exact, likeness


def likeness_of(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """From 0 (nothing in common) to 1 (equal) for each pair of rows."""
    a, b = one[1].astype(np.float64), two[1].astype(np.float64)
    apart = ((one[1] - two[1]).astype(np.float64) ** 2).sum(axis=1)
    size = (a * a).sum(axis=1) + (b * b).sum(axis=1)
    equal = (one[0] == two[0]).all(axis=1)
    return np.where(equal, 1.0, np.clip(1 - apart / np.maximum(size, 1), 0, 1) * (size > 0))


def encoded(prints: tuple[np.ndarray, np.ndarray]) -> list[str]:
    """Each fingerprint as text (base64 of its lanes)."""
    return [base64.b64encode(e.tobytes() + s.tobytes()).decode() for e, s in zip(*prints, strict=True)]


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every document; equal texts have equal fingerprints."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def batches(read: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in read:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(encoded(fingerprints(batch.column("text"))), pa.string())],
                                             ["doc_id", "fingerprint"])
    return documents.select("doc_id", "text").mapInArrow(batches, f"doc_id {kind}, fingerprint string")


def with_next_document(documents: DataFrame, compare: Callable[[pa.Table, pa.Array], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``compare(rows, next_texts)`` to every document and the text that follows it.

    Documents follow each other by falling ``doc_id`` (NULL last), the first
    after the last.  Ids are cut into ranges; each range is sorted on its own and
    also receives the document that follows its last one, so texts move once.
    """
    key = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))
    ids = documents.select("doc_id").where("doc_id is not null")
    cuts = ids.select(F.percentile_approx(F.col("doc_id").cast("double"), [i / RANGES for i in range(1, RANGES)], 10 * RANGES)).head()[0]
    splits = [float("-inf"), *sorted(set(cuts or [0.0])), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="key", outputCol="range", handleInvalid="keep")
    # At most one row per range: its highest id, which follows the last document of the next filled range.
    tops = [tuple(r) for r in ranged.transform(documents.select("doc_id", key.alias("key")))
            .groupBy("range").agg(F.max("doc_id")).orderBy("range").collect()]
    follows = [(top, tops[(i + 1) % len(tops)][0]) for i, (_, top) in enumerate(tops)]
    spark = documents.sparkSession
    kind = documents.schema["doc_id"].dataType.simpleString()
    guests = F.broadcast(spark.createDataFrame(follows, f"top {kind}, guest_of double"))
    placed = (ranged.transform(documents.select("doc_id", "text").withColumn("key", key))
              .join(guests, F.col("doc_id").eqNullSafe(F.col("top")), "left")
              .withColumn("place", F.explode(F.when(F.col("guest_of").isNull(), F.array(F.struct("range", F.lit(False).alias("guest"))))
                                             .otherwise(F.array(F.struct("range", F.lit(False).alias("guest")),
                                                                F.struct(F.col("guest_of").alias("range"), F.lit(True).alias("guest"))))))
              .select("doc_id", "text", "place.range", "place.guest"))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            table = (pa.concat_tables([held, table]) if held is not None else table).combine_chunks()
            held = table.slice(table.num_rows - 1)
            if table.num_rows > 1:
                rows, after = table.slice(0, table.num_rows - 1), table.slice(1)
                own = pa.compute.invert(rows.column("guest"))
                if pa.compute.any(own).as_py():
                    yield compare(rows.filter(own), after.column("text").filter(own).combine_chunks())

    return (placed.repartition("range").sortWithinPartitions("range", "guest", F.col("doc_id").desc_nulls_last(), "text")
            .mapInArrow(pairs, schema))


def edited_text(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many characters from the start of ``following``, or all of them."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """How fingerprints follow an edit: each document beside an edited copy and beside the next document.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``.  A NULL text is empty; a single document follows
    itself.  Extra columns are ignored; an empty table gives an empty result.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")

    def compare(rows: pa.Table, following: pa.Array) -> pa.RecordBatch:
        texts = [t or "" for t in rows.column("text").to_pylist()]
        edited = [edited_text(t, n or "") for t, n in zip(texts, following.to_pylist(), strict=True)]
        own, changed = fingerprints(pa.array(texts, pa.large_string())), fingerprints(pa.array(edited, pa.large_string()))
        return pa.RecordBatch.from_arrays([
            rows.column("doc_id").combine_chunks(), pa.array([len(t) for t in texts], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            pa.array(encoded(own), pa.string()), pa.array(encoded(changed), pa.string()),
            pa.array(likeness_of(own, changed)), pa.array(likeness_of(own, fingerprints(following)))],
            [part.split()[0] for part in schema.split(", ")])

    if documents.isEmpty():
        return documents.sparkSession.createDataFrame([], schema)
    return with_next_document(documents, compare, schema)
