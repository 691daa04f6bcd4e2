"""Similar sets found region by region: pivots divide the documents, tasks compare only within regions.

Documents that may be similar share a mark, such as a rare shingle or a band of
sketch registers.  The smallest document that holds a mark is its pivot, and
all documents with a mark of one pivot form its region, so a document lies in a
few regions however many marks it shares.  Within a region a task counts the
shared elements of its documents and puts out one link for each pair of groups
that it joins, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ELEMENT_BYTES = 6
REGION_DOCUMENTS = 1000


def packed(values: np.ndarray) -> bytes:
    """Sorted 64-bit hashes as the bytes that tell them apart."""
    return values.view(np.uint8).reshape(-1, 8)[:, :ELEMENT_BYTES].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // ELEMENT_BYTES, 8), dtype=np.uint8)
    wide[:, :ELEMENT_BYTES] = np.frombuffer(data, dtype=np.uint8).reshape(-1, ELEMENT_BYTES)
    return wide.view(np.uint64).ravel()


# Elements that at least one in so many sets holds are counted as columns of a table of at most so many columns.
COLUMN_SHARE, MOST_COLUMNS = 8, 4096


class SharedElements:
    """How many elements a set shares with each of many sets.

    Rare elements are looked up by the sets that hold them, widespread ones are
    columns of a table with a row per set.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        _, local, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        wide = np.flatnonzero(times >= max(2, len(sets) // COLUMN_SHARE))
        wide = wide[np.argsort(-times[wide], kind="stable")[:MOST_COLUMNS]]
        column = np.full(len(times), -1)
        column[wide] = np.arange(len(wide))
        self.table = np.zeros((len(sets), len(wide)), dtype=np.float32)
        inside = column[local] >= 0
        self.table[owner[inside], column[local[inside]]] = 1
        self.holders = owner[np.argsort(local, kind="stable")]
        self.first, self.times = np.cumsum(times) - times, times
        rare = (times[local] > 1) & ~inside
        self.elements = np.split(local[rare], np.cumsum(np.bincount(owner[rare], minlength=len(sets)))[:-1])

    def counts(self, i: int) -> np.ndarray:
        shared = (self.table @ self.table[i]).astype(np.int64)
        of = self.elements[i]
        if len(of):
            times = self.times[of]
            at = np.arange(times.sum()) + np.repeat(self.first[of] - np.cumsum(times) + times, times)
            shared += np.bincount(self.holders[at], minlength=len(shared))
        shared[i] = self.sizes[i]
        return shared

    def similar(self, i: int, percent: int) -> np.ndarray:
        """Whether each set's similarity with set ``i`` is ``percent`` or more."""
        shared = self.counts(i)
        return 100 * shared >= percent * (self.sizes + self.sizes[i] - shared)


def pivots(marks: DataFrame) -> DataFrame:
    """``(mark, pivot, holders)`` of the marks ``(doc_id, mark)`` that several documents hold."""
    return (marks.groupBy("mark").agg(F.min("doc_id").alias("pivot"), F.count("*").alias("holders"))
            .where("holders > 1"))


def region_links(members: DataFrame, sets: DataFrame, percent: int, candidates: Callable | None = None,
                 size: int = REGION_DOCUMENTS) -> DataFrame:
    """Links ``(a, b)`` that connect all similar documents of each region.

    ``members`` holds ``(region, doc_id)`` and ``sets`` the packed ``elements`` of
    each document, besides columns for ``candidates``: called with a region's
    table it returns a function from a row to the rows worth comparing with it.
    A region of more than ``size`` documents is cut into blocks, and each task
    compares two of them.
    """
    kind = sets.schema["doc_id"].dataType.simpleString()
    sizes = members.groupBy("region").agg(F.count("*").alias("n")).where("n > 1")
    placed = (members.join(sizes.select("region", F.ceil(F.col("n") / size).alias("blocks")), "region")
              .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("region", "doc_id", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
              .join(sets, "doc_id"))

    def compare(table: pa.Table) -> pa.Table:
        block, found = table.column("block").to_numpy(), []
        across = table.column("low")[0].as_py() != table.column("high")[0].as_py()
        if len(block) > 1:
            shared = SharedElements([unpacked(e) for e in table.column("elements").to_pylist()])
            worthwhile = candidates(table, shared.sizes) if candidates else None
            group = np.arange(len(block))
            for i in range(len(block)):
                # Groups that a link found before has joined need no other.
                open_rows = group != group[i]
                if not open_rows.any():
                    break
                open_rows &= block != block[i] if across else np.arange(len(block)) > i
                if worthwhile and open_rows.any():
                    open_rows = worthwhile(i, open_rows)
                if open_rows.any():
                    near = np.flatnonzero(open_rows & shared.similar(i, percent))
                    for j in near[np.unique(group[near], return_index=True)[1]]:
                        found.append((i, j))
                        group[group == group[j]] = group[i]
        ids = table.column("doc_id").combine_chunks()
        pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": ids.take(pa.array(pairs[:, 0])), "b": ids.take(pa.array(pairs[:, 1]))})

    return placed.groupBy("region", "low", "high").applyInArrow(compare, f"a {kind}, b {kind}")


def labelled(documents: DataFrame, copies: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with ``component_id``: that of a copy's original, or the document's own.

    ``copies`` holds ``(doc_id, original)`` and ``labels`` the smallest id of each linked document's component.
    """
    own = F.coalesce("original", "doc_id")
    return (documents.join(copies, "doc_id", "left").withColumn("original", own)
            .join(labels.withColumnRenamed("id", "original"), "original", "left")
            .withColumn("component_id", F.coalesce("label", "original")).drop("original", "label"))
