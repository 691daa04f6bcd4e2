"""Hard negatives: rows of another label that score almost as high against an anchor as its positives do.

Each positive allows negatives up to its own score, so an anchor with several
positives asks for several overlapping windows of scores.  The positives'
scores cut the scores into disjoint slots instead.  Blocks of rows meet blocks
of anchors and keep only the best few rows of each slot, which is all that any
window can need; the slots below a positive's score, merged in descending
order, then answer its window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesstar.session import checkpointed

BLOCK_ROWS = 16384
BLOCK_ANCHORS = 4096


def quantised_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """``(vec_id, label, vector)`` with every component as ``floor(scale * x)``, one row per id.

    Rows without an id or label and vectors that are NULL, empty or hold NULL or non-finite components are left out.
    Of several rows with one id, the one with the smallest label, then vector, counts.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0)
    whole = F.transform(vector, lambda x: F.floor(x * scale))
    return (embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
            .groupBy("vec_id").agg(F.min(F.struct("label", whole.alias("vector"))).alias("row"))
            .select("vec_id", "row.label", "row.vector"))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def inner_products(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Exact integer inner products of all rows of ``one`` with all rows of ``two``."""
    largest = float(np.abs(one).max(initial=0)) * float(np.abs(two).max(initial=0)) * one.shape[1]
    if largest < 2**53:
        return (one.astype(np.float64) @ two.T.astype(np.float64)).astype(np.int64)
    return one @ two.T


def _best_per_slot(count: int, same_label: bool):
    """The ``count`` best rows per anchor and slot; slot i ends at the anchor's i-th limit (all rows without limits)."""

    def best(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = [[np.zeros(0, dtype=np.int64)] * 4]
        if asked.num_rows and held.num_rows:
            anchors, anchor_labels = asked.column("anchor_id").to_numpy(), asked.column("anchor_label").to_numpy()
            limits = [np.array(x, dtype=np.int64) for x in asked.column("limits").to_pylist()]
            ids, labels, rows = held.column("vec_id").to_numpy(), held.column("label").to_numpy(), _matrix(held.column("vector"))
            wanted = _matrix(asked.column("anchor"))
            for lo in range(0, len(wanted), 256):
                for i, scores in enumerate(inner_products(wanted[lo:lo + 256], rows), start=lo):
                    usable = ((labels == anchor_labels[i]) == same_label) & (ids != anchors[i])
                    if len(limits[i]):
                        usable &= scores <= limits[i][0]
                    near = np.flatnonzero(usable)
                    # Limits descend: a score lies in the slot of the last limit that is not below it.
                    slots = (np.searchsorted(-limits[i], -scores[near], side="right") - 1 if len(limits[i])
                             else np.zeros(len(near), dtype=np.int64))
                    for slot in np.unique(slots):
                        at = near[slots == slot]
                        if len(at) > count:
                            at = at[scores[at] >= np.partition(scores[at], len(at) - count)[len(at) - count]]
                        at = at[np.lexsort((ids[at], -scores[at]))[:count]]
                        out.append([np.full(len(at), anchors[i]), np.full(len(at), slot), ids[at], scores[at]])
        return pa.table(dict(zip(("anchor_id", "slot", "vec_id", "score"), map(np.concatenate, zip(*out)))))
    return best


def _best_rows(anchors: DataFrame, blocks: DataFrame, anchor_parts: int, row_parts: int, count: int,
               same_label: bool) -> DataFrame:
    """``(anchor_id, slot, vec_id, score, place)``: the best rows of every slot over all blocks, best first."""
    asked = (anchors.withColumn("anchor_part", F.pmod(F.xxhash64("anchor_id"), F.lit(anchor_parts)))
             .withColumn("row_part", F.explode(F.sequence(F.lit(0), F.lit(row_parts - 1)).cast("array<long>"))))
    held = blocks.withColumn("anchor_part", F.explode(F.sequence(F.lit(0), F.lit(anchor_parts - 1)).cast("array<long>")))
    parts = ["row_part", "anchor_part"]
    found = asked.groupBy(F.size("anchor"), *parts).cogroup(held.groupBy(F.size("vector"), *parts)).applyInArrow(
        _best_per_slot(count, same_label), "anchor_id long, slot long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)


def hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, scale: int = 256) -> DataFrame:
    """The best rows of other labels that score at most as high as a positive and at least ``least_percent`` of it.

    ``is_anchor`` picks the anchors among the rows by ``vec_id``.  A score is the inner product of the vectors'
    components ``floor(scale * x)``, so it is exact.  An anchor's positives are its ``positives`` best other rows of
    the same label.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``
    and ``negative_score``; higher scores come first, then smaller ids.  A positive without such negatives gives no
    row.  Vectors are compared with those of their own length; see :func:`quantised_vectors` for the rows that take
    part.  Other columns are ignored.
    """
    vectors = checkpointed(quantised_vectors(embeddings, scale))
    anchors = vectors.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"),
                                              F.col("vector").alias("anchor"))
    row_parts = max(1, -(-vectors.count() // BLOCK_ROWS))
    anchor_parts = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    blocks = vectors.withColumn("row_part", F.pmod(F.xxhash64("vec_id"), F.lit(row_parts)))

    unlimited = anchors.withColumn("limits", F.array().cast("array<long>"))
    near = checkpointed(_best_rows(unlimited, blocks, anchor_parts, row_parts, positives, True)
                        .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    limits = near.groupBy("anchor_id").agg(F.sort_array(F.collect_set("positive_score"), asc=False).alias("limits"))
    slots = _best_rows(anchors.join(limits, "anchor_id"), blocks, anchor_parts, row_parts, negatives, False)
    # A few rows per slot; sorted by descending score, each window starts somewhere and runs on through lower slots.
    ranked = slots.groupBy("anchor_id").agg(F.sort_array(F.collect_list(
        F.struct((-F.col("score")).alias("order"), F.col("vec_id").alias("negative_id"), "score"))).alias("ranked"))

    def allowed(row: Column) -> Column:
        return (row["score"] <= F.col("positive_score")) & (100 * row["score"] >= least_percent * F.col("positive_score"))

    return (near.join(ranked, "anchor_id")
            .select("anchor_id", "positive_id", "positive_score",
                    F.posexplode(F.slice(F.filter("ranked", allowed), 1, negatives)).alias("place", "row"))
            .select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), "row.negative_id", "positive_score",
                    F.col("row.score").alias("negative_score")))
