"""Collocations: word sequences that occur together far more often than their parts do apart.

Every phrase of one to four words that occurs often enough has to be counted,
without shuffling every word sequence of the corpus as text.  So phrases are
first summarised by their hashes: each hash partition holds a Misra-Gries
summary, and summaries of different tasks merge.  With more counters than the
partition's mass divided by the threshold, every phrase that reaches the
threshold keeps a counter.  The survivors set bits in a bitmap of fixed size,
so what the tasks receive does not grow with the corpus; as it fills up, more
rare phrases pass, which costs time but changes no result.  Words and pairs
come first, and longer phrases are summarised only where all their pairs
survived.  A last pass counts the surviving phrases exactly, by their text.
"""

from __future__ import annotations

import hashlib
import io
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesstar.llm.bytetext import LOWER, RangeHasher, mix, text_slices, word_bounds, word_hashes
from salesstar.session import checkpointed

# Bytes that end a piece of text (no phrase runs across them) and those that separate words.
BREAKS = np.zeros(256, dtype=bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
GAPS = BREAKS.copy()
GAPS[[0x20, 0x09]] = True

LONGEST = 4
BITMAP_BITS = 26
KEY_BYTES = 5
SUMMARY_ENTRIES = 1 << 22
TEXT_BYTES_PER_PARTITION = 1 << 23
FEWEST_PARTITIONS, MOST_PARTITIONS = 64, 1 << 20


class Phrases:
    """The phrases of one slice of texts: hashes per length and start word, and their text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: list[str], hasher: RangeHasher):
        self.data = LOWER[data]
        self.starts, self.ends, self.of = word_bounds(self.data, offsets, GAPS)
        self.words = word_hashes(hasher, self.data, self.starts, self.ends)
        row = np.repeat(np.arange(len(langs)), np.diff(self.of))
        seeds = {lang: hashlib.blake2b(lang.encode(), digest_size=8).digest() for lang in set(langs)}
        seed = np.frombuffer(b"".join(seeds[lang] for lang in langs), dtype=np.uint64)
        breaks = np.cumsum(BREAKS[self.data])[self.starts] if len(self.starts) else self.starts
        # joined[i]: the next word follows in the same piece.
        self.joined = np.append((breaks[1:] == breaks[:-1]) & (row[1:] == row[:-1]), False)[:len(row)]
        self.row = row
        self.hashes = [mix(self.words ^ seed[row])]
        self.whole = [np.ones(len(row), dtype=bool)]

    def extend(self) -> None:
        """Add hashes of the phrases that are one word longer."""
        n = len(self.hashes)
        longer, whole = self.hashes[-1].copy(), self.whole[-1].copy()
        if len(longer) > n:
            longer[:-n] = mix(longer[:-n] * np.uint64(0x9E3779B97F4A7C15) + self.words[n:])
            whole[:-n] &= self.joined[n - 1:-1]
        whole[-n:] = False
        self.hashes.append(longer)
        self.whole.append(whole)

    def text(self, start: int, words: int) -> str:
        return b" ".join(self.data[self.starts[i]:self.ends[i]].tobytes()
                         for i in range(start, start + words)).decode("utf-8", "replace")


def _slices(batch: pa.RecordBatch, hasher: RangeHasher) -> Iterator[tuple[Phrases, list[str]]]:
    langs = batch.column("lang").to_pylist()
    for first, end, data, offsets in text_slices(batch.column("text")):
        yield Phrases(data, offsets, langs[first:end], hasher), langs[first:end]


def _marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - BITMAP_BITS)
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _candidates(phrases: Phrases, bitmaps: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """``(words, start positions)`` of the phrases that the summaries so far leave possible.

    Without a bitmap, all words and pairs; with the one of pairs, longer phrases made of surviving pairs;
    with both, the survivors of every length.
    """
    phrases.extend()
    if not bitmaps:
        yield 1, np.arange(len(phrases.row))
        yield 2, np.flatnonzero(phrases.whole[1])
        return
    pairs = phrases.whole[1].copy()
    pairs[pairs] = _marked(bitmaps[0], phrases.hashes[1][pairs])
    if len(bitmaps) > 1:
        yield 1, np.flatnonzero(_marked(bitmaps[0], phrases.hashes[0]))
        yield 2, np.flatnonzero(pairs)
    chain = pairs
    for words in range(3, LONGEST + 1):
        phrases.extend()
        chain = chain & _ahead(pairs, words - 2)
        starts = np.flatnonzero(chain & phrases.whole[words - 1])
        if len(bitmaps) > 1:
            starts = starts[_marked(bitmaps[1], phrases.hashes[words - 1][starts])]
        yield words, starts


def _ahead(mask: np.ndarray, by: int) -> np.ndarray:
    out = np.zeros_like(mask)
    out[:max(0, len(mask) - by)] = mask[by:]
    return out


def _opened(bitmaps: list[Broadcast]) -> list[np.ndarray]:
    return [np.frombuffer(b.value, dtype=np.uint8) for b in bitmaps]


def _summaries(partitions: int, bitmaps: list[Broadcast]):
    """Summarise the phrases of each task: sorted hashes with their counts, cut at the partition bounds."""
    shift = np.uint64(64 - partitions.bit_length() + 1)

    def summary(parts: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(parts), return_counts=True)
        owner = keys >> shift
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        last = np.append(first[1:], len(keys))
        packed = keys.view(np.uint8).reshape(-1, 8)[:, 8 - KEY_BYTES:]
        counts = counts.astype(np.uint32)
        return pa.RecordBatch.from_arrays(
            [pa.array(owner[first].astype(np.int64)),
             pa.array([packed[i:j].tobytes() for i, j in zip(first, last)], pa.binary()),
             pa.array([counts[i:j].tobytes() for i, j in zip(first, last)], pa.binary())], ["part", "keys", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, marks, held, size = RangeHasher(), _opened(bitmaps), [], 0
        for batch in batches:
            for phrases, _ in _slices(batch, hasher):
                for words, starts in _candidates(phrases, marks):
                    if len(starts):
                        # The lowest bytes are not sent, so they must not tell keys apart here either.
                        held.append(phrases.hashes[words - 1][starts] >> np.uint64(64 - 8 * KEY_BYTES)
                                    << np.uint64(64 - 8 * KEY_BYTES))
                        size += len(starts)
                if size > SUMMARY_ENTRIES:
                    yield summary(held)
                    held, size = [], 0
        if held:
            yield summary(held)
    return run


def merged_summary(summaries: Iterator[tuple[np.ndarray, np.ndarray]], capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """``(keys, counts, missed)`` of merged Misra-Gries summaries with at most ``capacity`` counters.

    A key without a counter occurs at most ``missed`` times, and one with a counter at most ``missed`` times more
    than it says; ``missed`` stays below the mass of all summaries divided by ``capacity``.
    """
    keys, counts, missed = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), 0
    for more, of in summaries:
        keys, at = np.unique(np.concatenate([keys, more]), return_inverse=True)
        counts = np.bincount(at, weights=np.concatenate([counts, of]), minlength=len(keys)).astype(np.int64)
        if len(keys) > capacity:
            cut = int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1])
            missed += cut
            keys, counts = keys[counts > cut], counts[counts > cut] - cut
    return keys, counts, missed


def _surviving_bits(partitions: int, threshold: int):
    """Merge a partition's summaries; its survivors set bits in the partition's stretch of the bitmap."""
    stretch = max(8, (1 << BITMAP_BITS) // partitions)

    def unpacked(keys: bytes) -> np.ndarray:
        wide = np.zeros((len(keys) // KEY_BYTES, 8), dtype=np.uint8)
        wide[:, 8 - KEY_BYTES:] = np.frombuffer(keys, dtype=np.uint8).reshape(-1, KEY_BYTES)
        return wide.view(np.uint64).ravel()

    def merge(table: pa.Table) -> pa.Table:
        counts = [np.frombuffer(c, dtype=np.uint32) for c in table.column("counts").to_pylist()]
        capacity = sum(int(c.sum(dtype=np.int64)) for c in counts) // threshold + 1
        keys = (unpacked(k.as_py()) for k in table.column("keys"))
        keys, counts, missed = merged_summary(zip(keys, counts), capacity)
        bits = np.zeros(stretch, dtype=bool)
        at = keys[counts + missed >= threshold] >> np.uint64(64 - BITMAP_BITS)
        part = table.column("part")[0].as_py()
        offset = part * (1 << BITMAP_BITS) // partitions // 8 * 8
        bits[(at - np.uint64(offset)).astype(np.int64)] = True
        return pa.table({"offset": [offset // 8], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})
    return merge


def _survivors(texts: DataFrame, partitions: int, threshold: int, bitmaps: list[Broadcast]) -> Broadcast:
    """The bitmap of all phrases that may reach the threshold, of those that ``bitmaps`` leave possible."""
    stretches = (texts.mapInArrow(_summaries(partitions, bitmaps), "part long, keys binary, counts binary")
                 .groupBy("part").applyInArrow(_surviving_bits(partitions, threshold), "offset long, bits binary"))
    bitmap = np.zeros((1 << BITMAP_BITS) // 8, dtype=np.uint8)
    # All stretches together are the bitmap, whose size is fixed.
    for row in stretches.collect():
        bitmap[row.offset:row.offset + len(row.bits)] |= np.frombuffer(row.bits, dtype=np.uint8)
    return texts.sparkSession.sparkContext.broadcast(bitmap.tobytes())


def _exact_counts(partitions: int, bitmaps: list[Broadcast]):
    """Count the surviving phrases of each task by their text, one list of counts per partition.

    A phrase of no words stands for all words of a language.
    """
    shift = 64 - partitions.bit_length() + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, marks = RangeHasher(), _opened(bitmaps)
        counts: dict[int, int] = {}
        names: dict[int, tuple] = {}
        totals: Counter = Counter()

        def lists() -> pa.RecordBatch:
            parts: dict[int, list] = defaultdict(list)
            for key, n in counts.items():
                parts[key >> shift].append((*names[key], n))
            parts[0] += [(lang, "", n) for lang, n in totals.items()]
            return pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int64()), pa.array([_shrunk(p) for p in parts.values()], pa.binary())],
                                              ["part", "counts"])

        for batch in batches:
            for phrases, langs in _slices(batch, hasher):
                for lang, size in zip(langs, np.diff(phrases.of).tolist()):
                    totals[lang] += size
                for words, starts in _candidates(phrases, marks):
                    keys, first, times = np.unique(phrases.hashes[words - 1][starts], return_index=True, return_counts=True)
                    for key, at, n in zip(keys.tolist(), starts[first].tolist(), times.tolist()):
                        if key in counts:
                            counts[key] += n
                        else:
                            counts[key] = n
                            names[key] = (langs[phrases.row[at]], phrases.text(at, words))
                if len(counts) > SUMMARY_ENTRIES // 8:
                    yield lists()
                    counts, names, totals = {}, {}, Counter()
        if totals:
            yield lists()
    return run


COUNTS = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])


def _shrunk(rows: list[tuple]) -> bytes:
    """Counts as a compressed table; in order, phrases share most of their text with their neighbours."""
    out = io.BytesIO()
    columns = [pa.array(c, kind) for c, kind in zip(zip(*sorted(rows)), COUNTS.types)]
    with pa.ipc.new_stream(out, COUNTS, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(pa.RecordBatch.from_arrays(columns, schema=COUNTS))
    return out.getvalue()


def _added_up(threshold: int):
    """Add up a partition's tables of counts; phrases below the threshold end here."""

    def add(table: pa.Table) -> pa.Table:
        counts = pa.concat_tables(pa.ipc.open_stream(c.as_buffer()).read_all() for c in table.column("counts"))
        sums = counts.group_by(["lang", "phrase"]).aggregate([("n", "sum")]).rename_columns(COUNTS.names)
        words = pc.add(pc.count_substring(sums["phrase"], " "), pc.cast(pc.not_equal(sums["phrase"], ""), pa.int32()))
        sums = sums.append_column("words", words)
        return sums.filter(pc.or_(pc.greater_equal(sums["n"], threshold), pc.equal(sums["phrase"], "")))
    return add


def frequent_phrases(documents: DataFrame, threshold: int) -> DataFrame:
    """``(lang, words, phrase, n)``: exact counts of all phrases that occur ``threshold`` times or more in a language.

    A row with 0 words counts all words of the language.
    """
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = 1 << max(0, size // TEXT_BYTES_PER_PARTITION).bit_length()
    partitions = min(MOST_PARTITIONS, max(FEWEST_PARTITIONS, partitions))
    bitmaps = [_survivors(texts, partitions, threshold, [])]
    bitmaps.append(_survivors(texts, partitions, threshold, bitmaps))
    lists = texts.mapInArrow(_exact_counts(partitions, bitmaps), "part long, counts binary")
    return checkpointed(lists.groupBy("part").applyInArrow(_added_up(threshold), "lang string, phrase string, n long, words int"))


def _exact(column: str | int):
    """A whole number wide enough for products of counts."""
    return (F.lit(column) if isinstance(column, int) else F.col(column)).cast("decimal(19,0)")


def collocations(documents: DataFrame, threshold: int = 30, top: int = 2000, covered_percent: int = 80) -> DataFrame:
    """The ``top`` phrases of two to four words per language that belong together most.

    Texts are lower-cased (A-Z) and split into pieces at ``. , ; : ! ?`` and line breaks, and those into words at
    spaces and tabs.  Phrases that occur ``threshold`` times are cut in two where that makes the score
    ``floor(2000000 * a / (l + r))`` lowest, from the phrase's count ``a`` and those of its parts ``l`` and ``r``
    (the smallest first part on ties).  A phrase is left out if a longer one of them contains it and occurs at
    least ``covered_percent`` percent as often.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``
    (all words of the language) and ``score``, ranked by score, then count, then phrase.

    Rows count as often as they occur; a NULL text is empty and a NULL language is ``und``.  Other columns are ignored.
    """
    counts = frequent_phrases(documents, threshold)
    totals = counts.where("words = 0").select("lang", F.col("n").alias("total"))
    known = counts.where("words > 0").select("lang", "phrase", "n")
    found = (counts.where("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"))
             .withColumn("split", F.split("phrase", " ")))

    def joined(start, length):
        return F.array_join(F.slice("split", start, length), " ")

    cuts = (found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("head"),
                    joined(F.col("k") + 1, F.col("words") - F.col("k")).alias("rest")))
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + cast(r as decimal(19,0)))")
    scored = (cuts.join(known.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
              .join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    inner = (found.where("words > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
             .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)))
             .groupBy("lang", joined(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer")))
    covered = _exact(100) * _exact("longer") >= _exact(covered_percent) * _exact("a")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(inner, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))
