"""Token counts of flat token files that have no index.

Such a file is nothing but token ids of a fixed width, one document after the
other, each ended by a separator id.  Spark cuts files of any size into blocks;
each block is searched for the separator's bytes as one array.  A block knows
neither where it starts in the file nor which bytes begin a token, so it reports
its size and its finds for every alignment.  Adding up the sizes of the blocks
before it gives its start, which settles the alignment, and documents that begin
in one block and end in another are put together from the same scan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesstar.session import checkpointed


def _finds(pattern: bytes):
    """Map rows (file, block, chunk) to one row per stretch of a block: its size and the ends of all separators in it."""
    width = len(pattern)
    codes = np.frombuffer(pattern, dtype=np.uint8)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            files, blocks = batch.column("file"), batch.column("block").to_numpy()
            names = files.dictionary_encode()
            which = names.indices.to_numpy()
            edges = np.flatnonzero((np.diff(which) != 0) | (np.diff(blocks) != 0)) + 1
            for lo, hi in zip([0, *edges], [*edges, batch.num_rows], strict=True):
                chunk = batch.column("chunk").slice(lo, hi - lo)
                bounds = np.frombuffer(chunk.buffers()[1], dtype=np.int32)[chunk.offset:chunk.offset + len(chunk) + 1].astype(np.int64)
                data = np.frombuffer(chunk.buffers()[2] or b"", dtype=np.uint8)[bounds[0]:bounds[-1]]
                bounds -= bounds[0]
                hits = np.flatnonzero(data[:len(data) - width + 1] == codes[0]) if len(data) >= width else np.zeros(0, np.int64)
                for step in range(1, width):
                    hits = hits[data[hits + step] == codes[step]]
                # Each row ends with the cutting byte, which no separator holds; a find across it is none.
                row = np.searchsorted(bounds, hits, side="right") - 1
                sound = hits + width <= bounds[row + 1]
                ends = hits[sound] + row[sound] + width
                last, count = [None] * width, [0] * width
                for shift in range(width):
                    mine = ends[ends % width == shift]
                    last[shift], count[shift] = (int(mine[-1]) if len(mine) else None), len(mine)
                yield pa.RecordBatch.from_arrays(
                    [files.slice(lo, 1), pa.array([int(blocks[lo])]), pa.array([stretch]), pa.array([int(bounds[-1]) + hi - int(lo)]),
                     pa.array([ends], pa.list_(pa.int64())), pa.array([last], pa.list_(pa.int64())), pa.array([count], pa.list_(pa.int64()))],
                    ["file", "block", "stretch", "size", "ends", "last", "count"])
                stretch += 1
    return search


def document_tokens(spark: SparkSession, path: str, separator: int, width: int = 2, byte_order: str = "little") -> DataFrame:
    """``file, document, first_token, n_tokens`` of every document in the token files at ``path``.

    ``document`` counts from 0 within its file; ``n_tokens`` leaves the
    separator out and may be 0.  Tokens after a file's last separator form an
    unfinished document of their own.  An empty file has no documents.
    """
    pattern = separator.to_bytes(width, byte_order)
    # Blocks are cut after a byte that the separator's own bytes don't contain.
    cut = next(chr(c) for c in (0x0A, 0x0D, 0x20, 0x2C) if c not in pattern)
    chunks = (spark.read.option("lineSep", cut).text(path)
              .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                      F.col("value").cast("binary").alias("chunk")))
    found = checkpointed(chunks.mapInArrow(
        _finds(pattern), "file string, block long, stretch long, size long, ends array<long>, last array<long>, count array<long>"))

    order = Window.partitionBy("file").orderBy("block", "stretch")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    scan = (found.drop("ends").withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
            .withColumn("shift", F.pmod(-F.col("start"), F.lit(width)).cast("int"))
            .withColumn("end", F.col("start") + F.element_at("last", F.col("shift") + 1))
            .withColumn("count", F.element_at("count", F.col("shift") + 1))
            .withColumn("opened", F.coalesce(F.last("end", ignorenulls=True).over(before), F.lit(0)))
            .withColumn("documents", F.coalesce(F.sum("count").over(before), F.lit(0))))
    scan = checkpointed(scan)
    ends = F.transform(F.filter("ends", lambda e: e % width == F.col("shift")), lambda e: e + F.col("start"))
    begins = F.concat(F.array("opened"), F.slice("ends", F.lit(1), F.size("ends") - 1))
    closed = (found.select("file", "block", "stretch", "ends")
              .join(scan.where("count > 0").select("file", "block", "stretch", "start", "shift", "opened", "documents"),
                    ["file", "block", "stretch"])
              .withColumn("ends", ends)
              .select("file", "documents", F.posexplode(F.arrays_zip(begins.alias("begin"), F.col("ends").alias("end"))).alias("at", "x"))
              .select("file", (F.col("documents") + F.col("at")).alias("document"), (F.col("x.begin") / width).cast("long").alias("first_token"),
                      ((F.col("x.end") - F.col("x.begin")) / width - 1).cast("long").alias("n_tokens")))
    # The last row of a file may lack its cutting byte, which is less than a token.
    rest = (scan.groupBy("file").agg(F.sum("size").alias("size"), F.coalesce(F.max("end"), F.lit(0)).alias("begin"),
                                     F.sum("count").alias("document"))
            .withColumn("n_tokens", F.floor((F.col("size") - F.col("begin")) / width)).where("n_tokens > 0")
            .select("file", "document", (F.col("begin") / width).cast("long").alias("first_token"), "n_tokens"))
    return closed.union(rest)
