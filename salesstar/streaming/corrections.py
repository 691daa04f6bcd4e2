"""Order lines that replace their earlier version.

A line that is sent again with the same order and product corrects the earlier
one.  Running totals must then lose the old amount, which only a state with the
counting version of every line can tell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

KEYS = ["order_id", "product_id"]
# What decides between two versions of a line, in this order; the greatest counts and NULL is lowest.
VERSION = ["loaded_at", "cents", "order_date", "customer_id"]
# Dates and times are compared as ISO text, which has their order.
LINE = pa.schema([(c, pa.int64() if c == "cents" else pa.string()) for c in KEYS + VERSION])
# Lines share a row of the state, since a call of the state function costs far more than a line in it.
STATE_ROWS = 256
LINES_PER_STATE_ROW = 2000
# Lines of one state row that are gathered before those replaced among them are dropped.
GATHERED_LINES = 100_000
CHANGES = "product_id string, customer_id string, cents long, lines int"


def _sorted_versions(lines: pa.Table, *more: str) -> tuple[pa.Table, np.ndarray]:
    """The lines in order of key and version, and which of them is the last of its key."""
    order = pc.sort_indices(lines, sort_keys=[(c, "ascending") for c in (*LINE.names, *more)], null_placement="at_start")
    lines = lines.take(order).combine_chunks()
    last = np.ones(len(lines), dtype=bool)
    if len(lines) > 1:
        same = [pc.equal(lines[c].slice(1), lines[c].slice(0, len(lines) - 1)) for c in KEYS]
        last[:-1] = ~pc.and_(*same).to_numpy()
    return lines, last


def _latest(lines: pa.Table) -> pa.Table:
    """The version of each line that counts."""
    lines, last = _sorted_versions(lines)
    return lines.filter(pa.array(last))


def _latest_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per line and Arrow batch, so a line sent very often reaches the state as a few rows."""
    for batch in batches:
        yield from _latest(pa.Table.from_batches([batch]).cast(LINE)).to_batches()


def _packed(lines: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, LINE, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(lines)
    return sink.getvalue().to_pybytes()


def _replace(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Store the versions that count from now on; withdraw the ones they replace."""
    arrived, waiting, kept = [], 0, 0
    for frame in frames:
        arrived.append(pa.Table.from_pandas(frame[LINE.names], LINE, preserve_index=False))
        waiting += len(frame)
        # Waiting for as many lines as were kept last time makes the work grow with the lines only.
        if waiting > max(GATHERED_LINES, kept):
            arrived = [_latest(pa.concat_tables(arrived))]
            waiting, kept = 0, len(arrived[0])
    stored = pa.ipc.open_stream(bytes(state.get[0])).read_all() if state.exists else LINE.empty_table()
    # Of equal versions the stored one comes last, so a copy changes nothing.
    both = pa.concat_tables([t.append_column("stored", pa.array(np.full(len(t), old)))
                             for t, old in [(stored, 1), *[(t, 0) for t in arrived]]])
    both, last = _sorted_versions(both, "stored")
    old = both["stored"].to_numpy() == 1
    added, withdrawn = last & ~old, old & ~last
    if added.any():
        state.update((_packed(both.filter(pa.array(last)).select(LINE.names)),))
        changed = both.filter(pa.array(added | withdrawn)).select(["product_id", "customer_id", "cents"]).to_pandas(
            types_mapper={pa.int64(): pd.Int64Dtype()}.get)
        sign = np.where(added, 1, -1)[added | withdrawn].astype("int32")
        yield changed.assign(cents=changed["cents"] * sign, lines=sign)


def state_rows_for(lines: int) -> int:
    """Number of state rows for a stream of about so many ``lines``."""
    return max(STATE_ROWS, -(-lines // LINES_PER_STATE_ROW))


def line_changes(lines: DataFrame, state_rows: int = STATE_ROWS) -> DataFrame:
    """A stream of order lines as changes: each counting line with ``lines`` 1, each withdrawn one with -1 and its amount negated.

    Lines without an order or product never count.  The state holds one version
    per line, packed into ``state_rows`` rows.  A row is rewritten when one of its
    lines changes, so give about a row per one or two thousand lines expected
    (:func:`state_rows_for`), and keep the number for the life of a checkpoint.
    Use the RocksDB state store for large tables.
    """
    versions = (lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
                .select(*KEYS, F.col("loaded_at").cast("string"), (F.col("sales") * 100).cast("long").alias("cents"),
                        F.col("order_date").cast("string"), "customer_id"))
    changes = (versions.mapInArrow(_latest_of_each, versions.schema)
               .withColumn("state_row", F.pmod(F.xxhash64(*KEYS), F.lit(state_rows))).groupBy("state_row")
               .applyInPandasWithState(_replace, CHANGES, "lines binary", "update", GroupStateTimeout.NoTimeout))
    return changes.select("product_id", "customer_id", (F.col("cents").cast("decimal(12,0)") / 100).cast("decimal(10,2)").alias("sales"), "lines")
