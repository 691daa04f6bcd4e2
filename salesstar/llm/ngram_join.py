"""Exact similarity join of documents by their word n-grams, as a join in the metric space of Jaccard distances.

Three steps keep the join exact without comparing all documents:

1. Marks.  Similar sets share several of their first shingles in one random
   order of all shingles.  Each document gives up the most frequent of its
   first shingles, as many as any similar partner shares more than one of, so
   wide-spread passages don't bring documents together, yet similar ones still
   share a mark.  Documents without a shared mark are similar to none.
2. Regions.  Marks lead to pivots, and pivots to regions.  Similar sets are also
   of similar size, so a region holds one class of sizes and, from the class
   below, those that may reach into it.  A region with too
   many documents is divided further: its documents are measured against
   several pivots of the region and go to the nearest, and by the triangle
   inequality a document near a boundary also goes to every region where a
   similar one may be.  Documents far from all pivots form a region of their own.
   This is repeated until regions are small or can't be divided.
3. Tasks join the documents of one region, or of two blocks of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesstar.llm.components import component_labels
from salesstar.llm.near_duplicates import set_digest, shingle_sets
from salesstar.llm.shingle_regions import REGION_DOCUMENTS, labelled, packed, pivots, region_links, unpacked
from salesstar.plans.storage import write_version
from salesstar.session import checkpointed

# Size of the bitmap that tells which documents have a shared mark.
PLACES = 1 << 26
PIVOTS_PER_REGION = 8
# A document farther than this from all pivots of its region belongs to none of them.
REACH = 0.5
# A region is divided only if that leaves less than this share of its pairs to compare.
PROGRESS = 0.75


def _common(size):
    """How many of the first shingles taken a set shares with any similar set of this ``size`` or more."""
    return 1 + size // 8


def taken_marks(size: int, percent: int) -> int:
    """How many first shingles a set of ``size`` takes as marks.

    Similar sets share at least ``size * percent / 100`` elements, so all but the remainder of a set's elements, and
    ``_common`` ones more, include that many shared elements.
    """
    return min(size, size - -(-size * percent // 100) + _common(size))


def spared_marks(size: Column, percent: int) -> Column:
    """How many of its most frequent marks a set of ``size`` gives up: fewer than it shares with its smallest similar partner."""
    return F.floor(F.ceil(size * percent / 100) / 8).cast("int")


def size_classes(size: Column, percent: int) -> Column:
    """The class of a set's ``size`` and the next one: a similar larger set is in one of them."""
    # Sizes of a class differ by a little more than those of similar sets, so rounding can't part these.
    own = F.floor(F.log(size.cast("double")) / (F.log(F.lit(100.0 / percent)) + 1e-6) + 1e-9)
    return F.array(F.struct(own.alias("class"), F.lit(True).alias("own")), F.struct((own + 1).alias("class"), F.lit(False).alias("own")))


def _mark_batches(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, marks = [], [], []
            for elements in shingle_sets(batch.column("text"), words):
                sizes.append(len(elements))
                keys.append(set_digest(elements))
                marks.append(elements[:taken_marks(len(elements), percent)].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(marks, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "marks"])
    return run


def _place() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(PLACES))


def _set_batches(words: int, wanted: Broadcast):
    """The full sets of the documents whose ``place`` is marked in a bitmap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(wanted.value, dtype=np.uint8)
        for batch in batches:
            place = batch.column("place").to_numpy()
            batch = batch.filter(pa.array((bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1))
            sets = [packed(s) for s in shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "elements"])
    return run


def _bitmap(ids: DataFrame) -> Broadcast:
    """A bitmap of fixed size with the places of all ``doc_id``; other documents may share a place."""
    place = _place() + 1
    bits = np.zeros(PLACES >> 3, dtype=np.uint8)
    stretches = ids.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    for row in stretches.collect():
        # Buckets are numbered from 1 and hold the values from 1 on.
        start = (row["bucket"] - 1) * len(row["bits"])
        bits[start:start + len(row["bits"])] = np.frombuffer(row["bits"], dtype=np.uint8)
    return ids.sparkSession.sparkContext.broadcast(bits.tobytes())


def region_choice(distances: np.ndarray, radius: float) -> np.ndarray:
    """Which regions each document (row) joins: one per pivot (column), and a last one far from all pivots.

    Documents at most ``radius`` apart always have a region in common.
    """
    nearest = distances.min(axis=1, keepdims=True)
    slack = radius + 1e-9
    near = (distances <= nearest + 2 * slack) & (distances <= REACH + slack)
    return np.concatenate([near, nearest > REACH - slack], axis=1)


def _measured(radius: float):
    """Send each document of a large region to the regions of its pivots."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            distances = np.ones((batch.num_rows, PIVOTS_PER_REGION))
            regions, pivot_sets = batch.column("region").to_pylist(), batch.column("pivots")
            for row, data in enumerate(batch.column("elements").to_pylist()):
                if regions[row] not in known:
                    known = {regions[row]: [unpacked(p) for p in pivot_sets[row].as_py()]}
                one = unpacked(data)
                for column, two in enumerate(known[regions[row]]):
                    shared = int(np.isin(one, two, assume_unique=True).sum())
                    distances[row, column] = 1 - shared / (len(one) + len(two) - shared)
            row, choice = np.nonzero(region_choice(distances, radius))
            rows = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column("region").take(rows), pa.array(choice), batch.column("doc_id").take(rows)],
                ["whole", "choice", "doc_id"])
    return run


def divided_regions(members: DataFrame, sets: DataFrame, percent: int, size: int) -> DataFrame:
    """``(region, doc_id)`` with regions of over ``size`` documents divided by pivots, as far as that saves comparisons."""
    kind = sets.schema["doc_id"].dataType.simpleString()
    current, finished = members, []
    while True:
        sizes = current.groupBy("region").agg(F.count("*").alias("n"))
        large = write_version(sizes.where(F.col("n") > size), "join_large_regions")
        finished.append(current.join(large, "region", "left_anti"))
        if large.isEmpty():
            break
        whole = current.join(large.select("region"), "region")
        turn = F.xxhash64("doc_id", "region")
        chosen = (whole.groupBy("region", F.pmod(turn, F.lit(PIVOTS_PER_REGION)).alias("slot"))
                  .agg(F.min(F.struct(turn.alias("turn"), "doc_id")).alias("first")).select("region", "first.doc_id"))
        # An id with several rows brings several sets; any eight will do, if all documents are measured against the same.
        chosen = (chosen.join(sets, "doc_id").groupBy("region")
                  .agg(F.slice(F.sort_array(F.collect_set("elements")), 1, PIVOTS_PER_REGION).alias("pivots")))
        parts = write_version(
            whole.join(sets, "doc_id").join(chosen, "region").select("region", "doc_id", "elements", "pivots")
            .mapInArrow(_measured(1 - percent / 100), f"whole long, choice long, doc_id {kind}")
            .select("whole", F.xxhash64("whole", "choice").alias("region"), "doc_id"), "join_regions")
        left = (parts.groupBy("whole", "region").agg(F.count("*").alias("n"))
                .groupBy("whole").agg(F.sum(F.col("n") * F.col("n")).alias("pairs")))
        better = write_version(left.join(large.withColumnRenamed("region", "whole"), "whole")
                               .where(F.col("pairs") < PROGRESS * F.col("n") * F.col("n")).select("whole"), "join_divided")
        finished.append(whole.join(better.withColumnRenamed("whole", "region"), "region", "left_anti"))
        current = parts.join(better, "whole", "left_semi").select("region", "doc_id")
    out = finished[0]
    for more in finished[1:]:
        out = out.union(more)
    return out


def similar_documents(documents: DataFrame, percent: int = 90, words: int = 3, region_size: int = REGION_DOCUMENTS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    A document's set holds its distinct runs of ``words`` lower-cased words, or its whole text as one run if that is
    shorter.  Documents link when ``100 * |intersection| >= percent * |union|``; ``component_id`` is the smallest id
    reachable over links.  No link between different texts is lost.  Documents without words, NULL texts included, have
    an empty set and link with nothing.  Rows with one id keep their own ``n_shingles``, but share the links of all their
    texts.  Other columns are ignored; an empty table gives an empty result.
    """
    texts = documents.select("doc_id", "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    marked = checkpointed(texts.mapInArrow(_mark_batches(words, percent),
                                           f"doc_id {kind}, n_shingles long, set_key binary, marks array<long>"))
    usable = marked.where("doc_id is not null and n_shingles > 0")
    originals = usable.groupBy("set_key").agg(F.min("doc_id").alias("original"), F.count("*").alias("copies")).where("copies > 1")
    # An id with several texts may be a copy by one of them and have links by another, so it is compared in full.
    key = F.xxhash64("set_key")
    several = usable.groupBy("doc_id").agg(F.min(key).alias("least"), F.max(key).alias("most")).where("least != most")
    copies = checkpointed(usable.select("doc_id", "set_key").join(originals, "set_key").where("doc_id != original")
                          .groupBy("doc_id").agg(F.min("original").alias("original")).join(several, "doc_id", "left_anti"))

    # Dealt by mark once, for the pivots and for the join with them.
    marks = (usable.join(copies.select("doc_id"), "doc_id", "left_anti")
             .select("doc_id", F.explode("marks").alias("mark")).repartition("mark"))
    shared = F.sort_array(F.collect_list(F.struct("holders", "mark", "pivot")), asc=False)
    kept = F.slice("shared", F.col("spared") + 1, F.greatest(F.size("shared") - F.col("spared"), F.lit(0)))
    members = write_version(
        marks.join(pivots(marks), "mark").groupBy("doc_id").agg(shared.alias("shared"))
        .join(usable.select("doc_id", "n_shingles"), "doc_id").withColumn("spared", spared_marks(F.col("n_shingles"), percent))
        .select("doc_id", "n_shingles", F.explode(F.array_distinct(F.transform(kept, lambda m: m["pivot"]))).alias("pivot"))
        .select("doc_id", "pivot", F.explode(size_classes(F.col("n_shingles"), percent)).alias("size"))
        .select(F.xxhash64("pivot", "size.class").alias("region"), "doc_id", "size.own"), "join_members")
    # A region needs two documents, one of them of its own class.
    met = members.groupBy("region").agg(F.count("*").alias("n"), F.max("own").alias("own")).where("n > 1 and own").select("region")
    members = write_version(members.join(met, "region").select("region", "doc_id"), "join_members")
    sets = checkpointed(texts.where("doc_id is not null").withColumn("place", _place())
                        .mapInArrow(_set_batches(words, _bitmap(members)), f"doc_id {kind}, elements binary"))
    links = region_links(divided_regions(members, sets, percent, region_size), sets, percent, size=region_size)
    return labelled(marked.select("doc_id", "n_shingles"), copies, component_labels(links)).select("doc_id", "n_shingles", "component_id")
