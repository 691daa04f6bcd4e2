"""Near-duplicate documents: SetSketch registers propose pairs, full shingle sets confirm them.

A document's set holds its distinct runs of five lower-cased words.  Each set
is sketched into registers: exponentially spaced, truncated minima of hashed
elements, ``K = floor(1 - log_b(x))`` for the smallest exponential variate ``x``
of a register.  Registers of two sets merge by maximum and agree with a
probability close to the sets' similarity, so four neighbouring registers form
a band and documents that share a band are compared.

Copies never become all pairs.  Documents with equal sets collapse to one
first.  The smallest document of a band is its pivot, and all documents that
share a band with a pivot form a region, which one task looks at.  There each
proposed pair gets a joint likelihood estimate of its similarity from both
registers; pairs within reach of the threshold are confirmed on their full
sets, unless a link found before connects them already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.llm.bytetext import LOWER, RangeHasher, mix, text_slices, word_bounds, word_hashes
from salesstar.llm.components import component_labels
from salesstar.llm.shingle_regions import REGION_DOCUMENTS, labelled, packed, pivots, region_links
from salesstar.session import checkpointed

SHINGLE_WORDS = 5
BANDS, ROWS = 32, 4
# Sketch parameters: base, rate and largest register value (16 bits hold any set size).
SKETCH_BASE, SKETCH_RATE, SKETCH_LIMIT = 1.001, 20.0, 65534
# Pairs whose estimate lies this far below the threshold are not confirmed: over five
# standard errors of an estimate from 128 registers.
ESTIMATE_MARGIN = 0.22


def shingle_sets(column: pa.Array, words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each text's set as sorted distinct 64-bit hashes; empty without words or text."""
    hasher = RangeHasher()
    for first, end, data, offsets in text_slices(column):
        starts, ends, of = word_bounds(data, offsets)
        each = word_hashes(hasher, LOWER[data], starts, ends)
        hashes = each.copy()
        for step in range(1, min(words, len(each))):
            hashes[:len(each) - step] = mix(hashes[:len(each) - step] * np.uint64(0x9E3779B97F4A7C15) + each[step:])
        for row in range(end - first):
            lo, hi = int(of[row]), int(of[row + 1])
            if hi - lo >= words:
                yield np.unique(hashes[lo:hi - words + 1])
            elif hi > lo:
                whole = np.full(1, hi - lo, dtype=np.uint64)
                for at in range(lo, hi):
                    whole = mix(whole * np.uint64(31) + each[at:at + 1])
                yield whole
            else:
                yield each[:0]


def registers(sets: list[np.ndarray], count: int = BANDS * ROWS) -> np.ndarray:
    """SetSketch registers, one row of ``count`` 16-bit values per (non-empty) set."""
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    seeds = mix(np.arange(1, 2 * count + 1, dtype=np.uint64))
    factors = (seeds[:count] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    shifts = (seeds[count:] >> np.uint64(32)).astype(np.uint32)
    least = np.empty((len(sets), count), dtype=np.uint32)
    block = 1 << 16
    bounds = np.append(starts, len(flat))
    row = 0
    while row < len(sets):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + block, side="right")) - 1)
        part, at = flat[bounds[row]:bounds[stop]], bounds[row:stop] - bounds[row]
        for j in range(count):
            values = (part ^ shifts[j]) * factors[j]
            values ^= values >> np.uint32(15)
            values *= np.uint32(0x2C1B3C6D)
            least[row:stop, j] = np.minimum.reduceat(values, at)
        row = stop
    variates = -np.log1p(-(least + 0.5) / 2.0**32) / SKETCH_RATE
    levels = np.floor(1 - np.log(variates) / np.log(SKETCH_BASE))
    return np.clip(levels, 0, SKETCH_LIMIT + 1).astype(np.uint16)


def estimate_similarity(regs_a: np.ndarray, regs_b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity per pair, from how often either register is larger and the set sizes."""
    more = (regs_a > regs_b).sum(axis=1)[:, None]
    less = (regs_a < regs_b).sum(axis=1)[:, None]
    same = regs_a.shape[1] - more - less
    share_a = (size_a / (size_a + size_b))[:, None]
    share_b = 1 - share_a
    top = np.minimum(share_a / share_b, share_b / share_a)
    grid = top * np.linspace(0, 1, 65)[None, :]

    def larger(x):
        return -np.log1p(-np.clip(x, 1e-12, 1) * (SKETCH_BASE - 1) / SKETCH_BASE) / np.log(SKETCH_BASE)

    p_more, p_less = larger(share_a - share_b * grid), larger(share_b - share_a * grid)
    p_same = np.clip(1 - p_more - p_less, 1e-12, 1)
    score = more * np.log(p_more) + less * np.log(p_less) + same * np.log(p_same)
    return grid[np.arange(len(grid)), score.argmax(axis=1)]


def set_digest(elements: np.ndarray) -> bytes:
    """Bytes that equal sets have in common and others don't."""
    return np.array([elements.sum(dtype=np.uint64), mix(elements ^ np.uint64(7)).sum(dtype=np.uint64)]).tobytes()


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    salt = mix(np.arange(101, 101 + BANDS, dtype=np.uint64))
    for batch in batches:
        sets = list(shingle_sets(batch.column("text")))
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        filled = np.flatnonzero(sizes)
        bands: list = [None] * len(sets)
        keys: list = [None] * len(sets)
        if len(filled):
            regs = registers([sets[i] for i in filled])
            mixed = mix(regs.view(np.uint64).reshape(len(filled), BANDS) ^ salt).view(np.int64)
            for row, i in enumerate(filled):
                bands[i] = mixed[row]
                keys[i] = set_digest(sets[i])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_key", "bands"])


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch.column("text")))
        regs = [r.tobytes() for r in registers(sets)] if sets else []
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(regs, pa.binary()), pa.array([packed(s) for s in sets], pa.binary())],
            ["doc_id", "regs", "elements"])


def _proposed(threshold_percent: int):
    """Within a region: the documents that share a band with one document and look similar enough by their registers."""

    def of_region(table: pa.Table, sizes: np.ndarray):
        regs = np.frombuffer(b"".join(table.column("regs").to_pylist()), dtype=np.uint16).reshape(len(sizes), -1)
        bands = np.ascontiguousarray(regs.view(np.uint64).T)

        def of_document(i: int, open_rows: np.ndarray) -> np.ndarray:
            at = np.flatnonzero(open_rows)
            at = at[(bands[:, at] == bands[:, i:i + 1]).any(axis=0)]
            # Too different in size to be similar, whatever the registers say.
            at = at[100 * np.minimum(sizes[at], sizes[i]) >= threshold_percent * np.maximum(sizes[at], sizes[i])]
            chosen = np.zeros_like(open_rows)
            if len(at):
                likely = estimate_similarity(regs[at], regs[i], sizes[at].astype(float), float(sizes[i]))
                chosen[at[likely >= threshold_percent / 100 - ESTIMATE_MARGIN]] = True
            return chosen
        return of_document
    return of_region


def near_duplicates(documents: DataFrame, threshold_percent: int = 75, region_size: int = REGION_DOCUMENTS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest document id reachable over links, a link
    being a pair with ``100 * |intersection| >= threshold_percent * |union|``;
    ``kept`` marks the document that carries its component's id.  Documents
    without words (NULL and empty texts too) have an empty set and link with
    nothing.  Extra columns are ignored; an empty table gives an empty result.
    Ids must be distinct; a document with a NULL id has no component and is kept.
    """
    texts = documents.select("doc_id", "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    sketches = checkpointed(texts.mapInArrow(
        _sketch_batches, f"doc_id {kind}, n_shingles long, set_key binary, bands array<long>"))
    usable = sketches.where("doc_id is not null and n_shingles > 0")
    originals = usable.groupBy("set_key").agg(F.min("doc_id").alias("original"), F.count("*").alias("copies")).where("copies > 1")
    copies = checkpointed(usable.select("doc_id", "set_key").join(originals, "set_key").where("doc_id != original")
                          .groupBy("doc_id").agg(F.min("original").alias("original")))

    bands = (usable.join(copies.select("doc_id"), "doc_id", "left_anti")
             .select("doc_id", F.explode("bands").alias("mark")))
    members = checkpointed(bands.join(pivots(bands), "mark").select(F.xxhash64("pivot").alias("region"), "doc_id").distinct())
    sets = checkpointed(texts.join(members.select("doc_id").distinct(), "doc_id").mapInArrow(
        _set_batches, f"doc_id {kind}, regs binary, elements binary"))
    links = region_links(members, sets, threshold_percent, _proposed(threshold_percent), region_size)
    return (labelled(sketches.select("doc_id", "n_shingles"), copies, component_labels(links))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept")))
