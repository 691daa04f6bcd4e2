"""Pack documents into training sequences of several permitted lengths.

Variable-capacity best fit: pieces go, longest first, into the open sequence
that they fill best.  Where none has room, the permitted length with the least
cost is opened: its price less the value of the room that the shorter pieces
still to come can fill.  In the end every sequence is cut down to the shortest
permitted length that holds its contents.

Pieces are dealt by hash into groups of bounded size that pack on their own, so
the work spreads over the cluster; a group of tens of thousands of pieces packs
as tightly as the whole.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesstar.session import checkpointed

SEQUENCE_LENGTHS = (1024, 2048, 4096, 8192)
GROUP_PIECES = 20_000


def sequence_price(length: int) -> float:
    """Cost of training on one sequence, in tokens: its tokens, a fixed part and attention, which grows with the square."""
    return length + 64 + length * length / 65536


def byte_tokens(text: Column) -> Column:
    """Tokens of a byte-level model: one per UTF-8 byte and one that ends the document."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def best_fit(lengths: np.ndarray, capacities: Sequence[int],
             price: Callable[[int], float] = sequence_price) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(sequence, offset, capacity)`` for each piece; ``lengths`` in falling order, none above the largest capacity."""
    sizes = sorted(int(c) for c in capacities)
    prices = {c: price(c) for c in sizes}
    rate = min(prices[c] / c for c in sizes)
    # to_come[l]: tokens in pieces of at most l tokens that are still unplaced.
    to_come = np.cumsum(np.bincount(lengths, weights=lengths, minlength=sizes[-1] + 1))
    sequence = np.empty(len(lengths), dtype=np.int64)
    offset = np.empty(len(lengths), dtype=np.int64)
    used: list[int] = []
    open_by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while a sequence with r free tokens is open
    placed = 0
    last = -1
    for i, length in enumerate(lengths.tolist()):
        placed = placed + length if length == last else length
        last = length
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            stack = open_by_room[room]
            target = stack.pop()
            if not stack:
                rooms ^= 1 << room
        else:
            target, best = len(used), None
            for size in sizes:
                if size >= length:
                    left = size - length
                    waiting = to_come[min(left, length)] - (placed if left >= length else 0)
                    cost = prices[size] - rate * min(left, waiting)
                    if best is None or cost < best:
                        best, room = cost, size
            used.append(0)
        sequence[i], offset[i] = target, used[target]
        used[target] += length
        left = room - length
        if left:
            open_by_room.setdefault(left, []).append(target)
            rooms |= 1 << left
    totals = np.array(used, dtype=np.int64)
    final = np.array(sizes)[np.searchsorted(sizes, totals)] if used else totals
    return sequence, offset, final[sequence]


def pack_documents(documents: DataFrame, length: Column | None = None,
                   capacities: Sequence[int] = SEQUENCE_LENGTHS) -> DataFrame:
    """One row per piece: ``doc_id, piece_start, piece_length, sequence_id, sequence_length, sequence_offset``.

    ``length`` gives a document's tokens (by default those of a byte-level
    model); a document longer than the largest capacity is cut into pieces.
    NULL and empty texts take one token, their end.  A document repeated in the
    table is packed as often.  Other columns are ignored; an empty table gives
    an empty result.
    """
    largest = max(capacities)
    tokens = documents.select("doc_id", (byte_tokens(F.col("text")) if length is None else length).alias("tokens"))
    pieces = checkpointed(
        tokens.where("tokens > 0")
        .select("doc_id", "tokens", F.explode(F.sequence(F.lit(0), F.col("tokens") - 1, F.lit(largest))).alias("piece_start"))
        .select("doc_id", "piece_start", F.least(F.lit(largest), F.col("tokens") - F.col("piece_start")).alias("piece_length"),
                F.monotonically_increasing_id().alias("row")))
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    kind = documents.schema["doc_id"].dataType.simpleString()

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("piece_length", "descending"), ("doc_id", "ascending"), ("piece_start", "ascending")])
        sequence, offset, size = best_fit(table.column("piece_length").to_numpy(), capacities)
        ids = sequence + table.column("part").to_numpy() * 2**32
        return pa.table({"doc_id": table.column("doc_id"), "piece_start": table.column("piece_start"),
                         "piece_length": table.column("piece_length"), "sequence_id": ids,
                         "sequence_length": size, "sequence_offset": offset})

    return (pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece_start", "row"), F.lit(groups)))
            .drop("row").groupBy("part").applyInArrow(
                pack, f"doc_id {kind}, piece_start long, piece_length long, sequence_id long, "
                      "sequence_length long, sequence_offset long"))
