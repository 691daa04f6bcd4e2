"""Nearest vectors by inner product with an inverted multi-index.

Vectors are cut into two halves and each half is quantised with its own
codebook, so a few dozen centroids per half span about a thousand cells.  A
query walks pairs of centroids by the sum of both halves' distances, with a
heap, until the cells on its way hold enough vectors; these are ranked again by
their exact inner products.

Cells are gathered into blocks of bounded size, a crowded cell being split over
several, and a query goes once to each block that holds one of its cells.  Each
block returns its best few per query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesstar.session import checkpointed

CENTROIDS = 32
# Vectors that the codebooks are fitted on, at most about so many.
TRAINING_VECTORS = 20_000
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 4_096
# Share of all vectors that a query's cells must hold before its walk ends.
VISITED_SHARE = 0.5


def fit_codebook(vectors: np.ndarray, count: int = CENTROIDS, steps: int = 25, seed: int = 5) -> np.ndarray:
    """k-means centroids; fewer if there are fewer distinct vectors."""
    distinct = np.unique(vectors, axis=0)
    rng = np.random.default_rng(seed)
    centroids = distinct[rng.permutation(len(distinct))[:count]].copy()
    for _ in range(steps):
        nearest = nearest_centroid(vectors, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        sizes = np.bincount(nearest, minlength=len(centroids))
        moved = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
        if np.allclose(moved, centroids):
            break
        centroids = moved
    return centroids


def nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids ** 2).sum(axis=1) - 2 * vectors @ centroids.T).argmin(axis=1)


def visited_cells(one: np.ndarray, two: np.ndarray, sizes: np.ndarray, enough: int) -> list[int]:
    """Cells in the order of ``one[i] + two[j]`` until they hold ``enough`` vectors; ``sizes[i, j]`` counts a cell's."""
    order_one, order_two = one.argsort(kind="stable"), two.argsort(kind="stable")
    heap = [(one[order_one[0]] + two[order_two[0]], 0, 0)]
    cells, held = [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        cell = order_one[i], order_two[j]
        if sizes[cell]:
            cells.append(int(cell[0]) * sizes.shape[1] + int(cell[1]))
            held += int(sizes[cell])
        if j + 1 < len(order_two):
            heapq.heappush(heap, (one[order_one[i]] + two[order_two[j + 1]], i, j + 1))
        # Each pair is reached once: a new row of pairs opens from its first column only.
        if j == 0 and i + 1 < len(order_one):
            heapq.heappush(heap, (one[order_one[i + 1]] + two[order_two[0]], i + 1, 0))
    return cells


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``(vec_id, vector)`` of rows with an id and a finite vector of the usual length that isn't all zero."""
    vector = F.col("embedding").cast("array<double>")
    sound = (F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
             & F.exists(vector, lambda x: x != 0))
    rows = embeddings.where(F.col("vec_id").isNotNull() & sound).select("vec_id", vector.alias("vector"))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return rows.where(F.size("vector") == (usual[0]["n"] if usual else 0))


def nearest_vectors(embeddings: DataFrame, is_query: Column, k: int = 20, visited_share: float = VISITED_SHARE) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest inner products found for each query row.

    ``is_query`` picks the queries among the rows; a row is no neighbour of
    itself.  Ties go to the smaller id.  NULL, zero and non-finite vectors, and
    those of an unusual length, take no part.  Ids must be distinct.  Extra
    columns are ignored; without vectors the result is empty.
    """
    spark = embeddings.sparkSession
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    vectors = checkpointed(usable_vectors(embeddings))
    total = vectors.count()
    result = f"query_id {kind}, vec_id {kind}, score double"
    if not total:
        return spark.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")
    share = min(1.0, TRAINING_VECTORS / total)
    sample = _matrix(vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) <= share * (1 << 20)).select("vector").toArrow().column(0)
                     if total > 1 else vectors.select("vector").toArrow().column(0))
    half = max(1, sample.shape[1] // 2)
    books = [fit_codebook(part) if part.shape[1] else np.zeros((1, 0)) for part in (sample[:, :half], sample[:, half:])]
    shape = len(books[0]), len(books[1])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.zeros(0, dtype=np.int64)
            if batch.num_rows:
                x = _matrix(batch.column("vector"))
                cells = nearest_centroid(x[:, :half], books[0]) * shape[1] + nearest_centroid(x[:, half:], books[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int64())], ["vec_id", "vector", "cell"])

    indexed = checkpointed(vectors.mapInArrow(assign, f"vec_id {kind}, vector array<double>, cell long"))
    # At most one row per pair of centroids.
    sizes = np.zeros(shape[0] * shape[1], dtype=np.int64)
    for row in indexed.groupBy("cell").count().collect():
        sizes[row["cell"]] = row["count"]
    # Cells share blocks in order; a cell beyond the block size has several blocks of its own.
    first, splits, block, room = np.zeros(len(sizes), dtype=np.int64), np.ones(len(sizes), dtype=np.int64), 0, BLOCK_VECTORS
    for cell, size in enumerate(sizes.tolist()):
        if size > room and room < BLOCK_VECTORS:
            block, room = block + 1, BLOCK_VECTORS
        first[cell], splits[cell] = block, -(-size // BLOCK_VECTORS) or 1
        if splits[cell] > 1:
            block, room = block + int(splits[cell]), BLOCK_VECTORS
        else:
            room -= size
    places = F.broadcast(spark.createDataFrame(
        [(c, int(first[c]), int(splits[c])) for c in np.flatnonzero(sizes).tolist()], "cell long, first long, splits long"))
    enough = max(int(np.ceil(total * visited_share)), 20 * k)
    query_parts = max(1, -(-vectors.where(is_query).count() // BLOCK_QUERIES))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, blocks, cells = [], [], []
            x = _matrix(batch.column("vector")) if batch.num_rows else np.zeros((0, 2))
            for row, vector in enumerate(x):
                found = np.array(visited_cells(-books[0] @ vector[:half], -books[1] @ vector[half:], sizes.reshape(shape), enough))
                spread = np.repeat(found, splits[found])
                step = np.arange(len(spread)) - np.repeat(np.cumsum(splits[found]) - splits[found], splits[found])
                where = first[spread] + step
                for b in np.unique(where):
                    at.append(row)
                    blocks.append(int(b))
                    cells.append(spread[where == b])
            take = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(take), batch.column("vector").take(take), pa.array(blocks, pa.int64()),
                 pa.array(cells, pa.list_(pa.int64()))], ["query_id", "query", "block", "cells"])

    part = F.pmod(F.xxhash64("query_id"), F.lit(query_parts)).alias("part")
    queries = (vectors.where(is_query)
               .mapInArrow(walk, f"query_id {kind}, query array<double>, block long, cells array<long>").select("*", part))
    entries = (indexed.join(places, "cell")
               .withColumn("block", F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("splits")))
               .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1)).cast("array<long>")))
               .select("vec_id", "vector", "cell", "block", "part"))

    def rerank(asked: pa.Table, held: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if asked.num_rows and held.num_rows:
            x, ids, cell = _matrix(held.column("vector")), held.column("vec_id").to_numpy(), held.column("cell").to_numpy()
            names, q, wanted = asked.column("query_id").to_numpy(), _matrix(asked.column("query")), asked.column("cells").to_pylist()
            for lo in range(0, len(q), 256):
                rough = q[lo:lo + 256] @ x.T
                for i, scores in enumerate(rough, start=lo):
                    usable = np.zeros(len(sizes), dtype=bool)
                    usable[wanted[i]] = True
                    near = np.flatnonzero(usable[cell] & (ids != names[i]))
                    if len(near) > k:
                        least = np.partition(scores[near], len(near) - k)[len(near) - k]
                        near = near[scores[near] >= least - 1e-9 * max(1.0, abs(least))]
                    exact = (x[near] * q[i]).sum(axis=1)
                    best = np.lexsort((ids[near], -exact))[:k]
                    out.append((np.full(len(best), names[i]), ids[near][best], exact[best]))
        parts = [np.concatenate(p) for p in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), parts, strict=True)))

    found = queries.groupBy("block", "part").cogroup(entries.groupBy("block", "part")).applyInArrow(rerank, result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
