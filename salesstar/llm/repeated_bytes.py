"""Remove every byte that a long string covers which also starts anywhere else.

This is suffix-array deduplication at the scale of a corpus.  Sorting every
suffix would move hundreds of times the text, so suffixes are sorted only where
order decides something.

1. Every window of ``length`` bytes picks an anchor: the position near its start
   with the smallest hash.  Equal windows pick the same anchor, so neighbouring
   windows form ranges by anchor, about one per hundred bytes.
2. An anchor's block is the text that all its windows share.  Where no other
   block is equal, no window repeats.  Where the text of a whole range occurs
   twice, all its windows repeat.  Both are settled by counting hashes.
3. What is left lies at the ends of copies and around edits.  There, suffixes
   from the anchors are sorted: each task sorts its own into runs, which are sent
   front-coded (each suffix as the length of the prefix it shares with the one
   before, and the rest).  Loser trees merge the runs; they know how much of a
   suffix equals the last one put out and compare only what follows.  Shared
   prefixes of neighbours then tell which windows have equal right parts, and
   only left parts are looked up.

Blocks with a great many different surroundings, such as a phrase that a large
share of all documents holds, are counted window by window instead, so no task
receives them whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.llm.bytetext import RangeHasher, text_slices
from salesstar.session import checkpointed

REPEAT_BYTES = 400
GRAM = 16
# Windows choose among this share of their positions, at most 256.
ANCHOR_SHARE = 0.4
PART_SUFFIXES = 20_000
# Suffixes of one block that a single task may receive.
BLOCK_LIMIT = 50_000
PIECE = 1 << 22


def anchor_ranges(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``(row, low, high, anchor, block, whole)``: ranges of window starts with one anchor, and hashes of their block and whole text.

    Positions count from the start of ``data``.
    """
    reach = choices(length)
    hasher = RangeHasher()
    bits = np.uint64((1 << 23) - 1)
    valid = np.zeros(len(data) + 2, dtype=np.int8)
    long_enough = np.diff(offsets) >= length
    valid[offsets[:-1][long_enough]] += 1
    valid[offsets[1:][long_enough] - length + 1] -= 1
    starts = np.flatnonzero(np.cumsum(valid, dtype=np.int8)[:len(data)] > 0)
    while len(starts):
        base = int(starts[0])
        here = int(np.searchsorted(starts, base + PIECE))
        part, s = data[base:base + PIECE + length], starts[:here] - base
        starts = starts[here:]
        prefix = hasher.prefix(part)
        grams = np.arange(len(part) - min(GRAM, length) + 1)
        order = (hasher.ranges(prefix, grams, grams + min(GRAM, length)) & ~bits) | grams.astype(np.uint64)
        width = 1
        while width * 2 <= reach:
            order = np.minimum(order[:len(order) - width], order[width:])
            width *= 2
        if reach > width:
            order = np.minimum(order[:len(order) - (reach - width)], order[reach - width:])
        anchor = (order[s] & bits).astype(np.int64)
        edges = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(s) != 1)) + 1
        low, high, anchor = s[np.r_[0, edges]], s[np.r_[edges - 1, len(s) - 1]], anchor[np.r_[0, edges]]
        yield (np.searchsorted(offsets, low + base, side="right") - 1, low + base, high + base, anchor + base,
               hasher.ranges(prefix, anchor, anchor + length - reach + 1), hasher.ranges(prefix, low, high + length))


def choices(length: int) -> int:
    """Positions among which a window of ``length`` bytes chooses its anchor."""
    return max(1, min(256, int(length * ANCHOR_SHARE), length - GRAM + 1))


def _shared(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that agree on their first ``known`` bytes."""
    n = min(len(a), len(b))
    if a[known:n] == b[known:n]:
        return n
    differing = int.from_bytes(a[known:n]) ^ int.from_bytes(b[known:n])
    return n - (differing.bit_length() + 7) // 8


def front_code(strings: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Each string of a sorted run as its common prefix with the one before and the rest."""
    shared = [0] + [_shared(a, b, 0) for a, b in zip(strings, strings[1:], strict=False)] if strings else []
    return shared, [s[n:] for s, n in zip(strings, shared, strict=True)]


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, bytes, int]]:
    """Merge front-coded sorted runs; yields ``(run, place, string, shared)`` with the prefix shared with the one before.

    A loser tree: each inner node keeps the loser of its last match.  Every
    waiting string carries its common prefix with the last winner, so a match
    is decided by these lengths or by the bytes after them.
    """
    size = 1
    while size < len(runs):
        size *= 2
    place = [0] * size
    current: list[bytes | None] = [runs[r][1][0] if r < len(runs) and runs[r][1] else None for r in range(size)]
    known = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's known prefix becomes the one it shares with the winner."""
        one, two = current[a], current[b]
        if one is None or two is None:
            return (b, a) if one is None else (a, b)
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        shared = _shared(one, two, known[a])
        winner, loser = (a, b) if one[shared:shared + 1] <= two[shared:shared + 1] else (b, a)
        known[loser] = shared
        return winner, loser

    losers = [0] * size
    level = list(range(size))
    at = size // 2
    while len(level) > 1:
        played = [play(a, b) for a, b in zip(level[::2], level[1::2], strict=True)]
        losers[at:at + len(played)] = [loser for _, loser in played]
        level = [winner for winner, _ in played]
        at //= 2
    winner = level[0]
    while current[winner] is not None:
        string = current[winner]
        yield winner, place[winner], string, known[winner]
        place[winner] += 1
        shared, rests = runs[winner]
        if place[winner] < len(rests):
            known[winner] = shared[place[winner]]
            current[winner] = string[:known[winner]] + rests[place[winner]]
        else:
            current[winner] = None
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def repeated_windows(merged: Iterator[tuple[int, bytes, bytes, int]], length: int) -> dict[int, set[int]]:
    """Which windows of each suffix occur in another one, as distances before the anchor.

    ``merged`` gives ``(name, left, right, shared)`` in sorted order: the text
    before and from the anchor.  A suffix has a window for each distance that
    leaves its window within both.
    """
    reach = choices(length)
    block = length - reach + 1
    found: dict[int, set[int]] = {}
    same_right: list[int] = [0] * reach
    seen: dict[tuple, tuple[int, int]] = {}
    for number, (name, left, right, shared) in enumerate(merged):
        if shared < block:
            seen = {}
        # Windows whose right part is longer than the shared prefix start a class of their own.
        fresh = min(reach, max(0, length - shared))
        same_right[:fresh] = [number] * fresh
        for back in range(length - len(right), len(left) + 1):
            key = back, same_right[back], left[len(left) - back:]
            first = seen.setdefault(key, (name, back))
            if first[0] != name:
                found.setdefault(name, set()).add(back)
                found.setdefault(first[0], set()).add(back)
    return found


def _packed(low: np.ndarray, high: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    return (low << 16) | ((anchor - low) << 8) | (high - low)


def _unpacked(place: int) -> tuple[int, int, int]:
    low = place >> 16
    return low, low + (place & 255), low + (place >> 8 & 255)


def _covered(ranges: list[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    """Maximal byte runs covered by windows starting in ``ranges`` (both ends included)."""
    runs: list[tuple[int, int]] = []
    for low, high in sorted(ranges):
        if runs and low <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(runs[-1][1], high + length)
        else:
            runs.append((low, high + length))
    return runs


def remove_repeated_bytes(documents: DataFrame, length: int = REPEAT_BYTES, block_limit: int = BLOCK_LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, removed`` for every document.

    A byte goes if a string of ``length`` bytes that covers it also starts at
    another place, in this or another document; all occurrences go.  Strings
    are judged on the input as UTF-8 bytes and never cross documents.
    ``removed`` lists the maximal runs ``(start, end)``, ``kept_sha256`` hashes
    the other bytes.  NULL texts are empty.  Ids must be distinct.  Extra columns
    are ignored; an empty table gives an empty result.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", "text")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text_slices(batch.column("text")):
                for row, low, high, anchor, block, whole in anchor_ranges(data, offsets, length):
                    start = offsets[row]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(block.view(np.int64)), pa.array(whole.view(np.int64)), batch.column("doc_id").take(pa.array(row + first)),
                         pa.array(_packed(low - start, high - start, anchor - start))], ["block", "whole", "doc_id", "place"])

    ranges = texts.mapInArrow(anchors, f"block long, whole long, doc_id {kind}, place long")
    blocks = (ranges.groupBy("block").agg(F.count("*").alias("n"), F.min("whole").alias("least"), F.max("whole").alias("most"))
              .where("n > 1").select("block", (F.col("least") != F.col("most")).alias("mixed")))
    near = checkpointed(ranges.join(blocks, "block"))
    mixed = near.where("mixed")
    # first() takes both columns from the same row, any one of the class.
    classes = checkpointed(mixed.groupBy("block", "whole").agg(
        F.count("*").alias("n"), F.first("doc_id").alias("doc_id"), F.first("place").alias("place")))
    settled = (near.where("not mixed").select("doc_id", "place")
               .union(mixed.join(classes.where("n > 1").select("block", "whole"), ["block", "whole"]).select("doc_id", "place"))
               .groupBy("doc_id").agg(F.collect_list("place").alias("settled")))
    crowded = classes.groupBy("block").count().where(F.col("count") > block_limit).select("block", F.lit(True).alias("crowded"))
    parts = max(1, -(-classes.count() // PART_SUFFIXES))
    open_places = (classes.join(crowded, "block", "left")
                   .groupBy("doc_id").agg(F.collect_list(F.struct(
                       "place", F.pmod("block", F.lit(parts)).cast("int").alias("part"),
                       F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("open")))

    def sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_part: dict[int, list[tuple]] = {}
            plain = batch.column("text").cast(pa.large_binary())
            for row in np.flatnonzero(batch.column("open").is_valid().to_numpy(zero_copy_only=False)):
                text, name = plain[row].as_py(), batch.column("doc_id")[row].as_py()
                for x in batch.column("open")[row].as_py():
                    if not x["crowded"]:
                        low, high, anchor = _unpacked(x["place"])
                        by_part.setdefault(x["part"], []).append((text[anchor:high + length], text[low:anchor], name, anchor))
            rows = []
            for part, suffixes in by_part.items():
                suffixes.sort(key=lambda x: x[0])
                shared, rests = front_code([x[0] for x in suffixes])
                rows.append({"part": part, "shared": shared, "rests": rests, "lefts": [x[1] for x in suffixes],
                             "docs": [x[2] for x in suffixes], "anchors": [x[3] for x in suffixes]})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("part", pa.int32()), ("shared", pa.list_(pa.int32())), ("rests", pa.list_(pa.binary())),
                ("lefts", pa.list_(pa.binary())), ("docs", pa.list_(batch.schema.field("doc_id").type)), ("anchors", pa.list_(pa.int64()))]))

    def merge(table: pa.Table) -> pa.Table:
        runs = table.drop_columns(["part"]).to_pylist()
        merged = merge_runs([(r["shared"], r["rests"]) for r in runs])
        found = repeated_windows((((run, at), runs[run]["lefts"][at], right, shared) for run, at, right, shared in merged), length)
        out = [(runs[run]["docs"][at], runs[run]["anchors"][at] - back) for (run, at), backs in found.items() for back in backs]
        # Neighbouring windows go out as one range.
        out.sort()
        joined: list[list] = []
        for doc, start in out:
            if joined and joined[-1][0] == doc and start <= joined[-1][2] + 1:
                joined[-1][2] = start
            else:
                joined.append([doc, start, start])
        return pa.table({"doc_id": pa.array([x[0] for x in joined], table.schema.field("docs").type.value_type),
                         "low": pa.array([x[1] for x in joined], pa.int64()), "high": pa.array([x[2] for x in joined], pa.int64())})

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain = batch.column("text").cast(pa.large_binary())
            rows = []
            for row in np.flatnonzero(batch.column("open").is_valid().to_numpy(zero_copy_only=False)):
                text, name = plain[row].as_py(), batch.column("doc_id")[row].as_py()
                for x in batch.column("open")[row].as_py():
                    if x["crowded"]:
                        low, high, _ = _unpacked(x["place"])
                        rows += [(hashlib.blake2b(text[s:s + length], digest_size=16).digest(), name, s) for s in range(low, high + 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], batch.schema.field("doc_id").type),
                 pa.array([r[2] for r in rows], pa.int64())], ["window", "doc_id", "low"])

    # Both joins read the same shuffled texts, which Spark then moves only once.
    dealt = texts.repartition("doc_id")
    opened = dealt.join(open_places, "doc_id", "left")
    exact = (opened.mapInArrow(sorted_runs, "part int, shared array<int>, rests array<binary>, lefts array<binary>, "
                                            f"docs array<{kind}>, anchors array<long>")
             .groupBy("part").applyInArrow(merge, f"doc_id {kind}, low long, high long"))
    if not crowded.isEmpty():
        single = opened.mapInArrow(windows, f"window binary, doc_id {kind}, low long")
        repeated = single.groupBy("window").count().where("count > 1").select("window")
        exact = exact.union(single.join(repeated, "window").select("doc_id", "low", F.col("low").alias("high")))
    resolved = exact.groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("resolved"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, settled_at, resolved_at in zip(batch.column("text").cast(pa.large_binary()), batch.column("settled"),
                                                     batch.column("resolved"), strict=True):
                text = text.as_py() or b""
                starts = [_unpacked(p)[:2] for p in settled_at.as_py() or []]
                starts += [(r["low"], r["high"]) for r in resolved_at.as_py() or []]
                gone = _covered(starts, length)
                kept, done = hashlib.sha256(), 0
                for low, high in gone:
                    kept.update(text[done:low])
                    done = high
                kept.update(text[done:])
                rows.append({"n_bytes": len(text), "n_removed": sum(b - a for a, b in gone), "n_spans": len(gone),
                             "kept_sha256": kept.hexdigest(), "removed": [{"start": a, "end": b} for a, b in gone]})
            result = pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()),
                ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *result.columns], ["doc_id", *result.schema.names])

    return (dealt.join(settled, "doc_id", "left").join(resolved, "doc_id", "left").select("doc_id", "text", "settled", "resolved")
            .mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
                             "removed array<struct<start:long,end:long>>"))
