"""Language identification by prediction with partial matching over bytes.

Each language is a variable-order context tree: counts of the byte that follows
the last three, two, one or no bytes.  A byte not yet seen in a context escapes
to the shorter one, where the bytes already seen are excluded.  Training freezes
these statistics into one table of code lengths, so the exact number of bits
that a language needs for a whole text is a sum of table entries.  The language
with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.llm.bytetext import LOWER, text_slices

ORDER = 3
# The most frequent bytes keep a symbol of their own; all others share the last one.
SYMBOLS = 32
# About so many labelled documents of each language are counted for training.
TRAINING_DOCUMENTS = 4000
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``bits[context and byte, language]`` for contexts of ``ORDER`` symbols.

    ``byte_bits`` tells, for each byte of the shared symbol, the bits that single it out; it is 0 for others.
    """

    languages: tuple[str, ...]
    symbol: np.ndarray
    bits: np.ndarray
    byte_bits: np.ndarray


def _contexts(symbols: np.ndarray, offsets: np.ndarray, blank: int) -> np.ndarray:
    """Table row of each byte: its symbol and the ``ORDER`` before it; a text starts after blanks."""
    index = symbols.astype(np.int64)
    starts = offsets[:-1]
    for back in range(1, ORDER + 1):
        before = np.empty_like(symbols)
        before[back:] = symbols[:-back]
        before[:back] = blank
        for step in range(back):
            at = starts + step
            before[at[at < offsets[1:]]] = blank
        index += before.astype(np.int64) * SYMBOLS ** back
    return index


def _byte_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(256, dtype=np.int64)
    for batch in batches:
        for _, _, data, _ in text_slices(batch.column("text")):
            total += np.bincount(LOWER[data], minlength=256)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(total)], ["byte", "n"])


def _context_counts(symbol: np.ndarray, blank: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").to_numpy(zero_copy_only=False)
            for first, end, data, offsets in text_slices(batch.column("text")):
                names, which = np.unique(langs[first:end].astype(str), return_inverse=True)
                index = _contexts(symbol[data], offsets, blank) + np.repeat(which, np.diff(offsets)) * SYMBOLS ** (ORDER + 1)
                keys, n = np.unique(index, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[keys // SYMBOLS ** (ORDER + 1)].tolist(), pa.string()),
                     pa.array(keys % SYMBOLS ** (ORDER + 1)), pa.array(n)], ["lang", "context", "n"])
    return count


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits of each symbol after each context, from how often the pair was seen (escape method C with exclusion)."""
    chance = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(ORDER + 1):
        seen = counts.reshape(-1, SYMBOLS ** order, SYMBOLS).sum(axis=0).astype(np.float64)
        shorter = np.broadcast_to(chance.reshape(-1, SYMBOLS), (SYMBOLS ** order, SYMBOLS)) if order == 0 else \
            np.tile(chance.reshape(-1, SYMBOLS), (SYMBOLS, 1))
        total, kinds = seen.sum(axis=1, keepdims=True), (seen > 0).sum(axis=1, keepdims=True)
        unseen = np.where(seen > 0, 0, shorter)
        left = unseen.sum(axis=1, keepdims=True)
        escape = np.where(left > 0, kinds / np.maximum(total + kinds, 1), 0)
        escape = np.where(total > 0, escape, 1)
        chance = np.where(seen > 0, seen / np.maximum(total, 1) * (1 - escape), escape * unseen / np.where(left > 0, left, 1))
    return -np.log2(np.maximum(chance, 1e-30)).ravel()


def train(labelled: DataFrame, documents_per_language: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit on ``labelled(text, lang)``; rows with a NULL text or language are left out.

    At most about ``documents_per_language`` documents of each language, chosen
    by a hash of their text, are counted.
    """
    usable = labelled.where("lang is not null and text is not null and text != ''").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), np.zeros(256, dtype=np.uint8), np.zeros((1, 0), dtype=np.float32), np.zeros(256))
    spark = labelled.sparkSession
    shares = F.broadcast(spark.createDataFrame(
        [(k, min(1.0, documents_per_language / n)) for k, n in sizes.items()], "lang string, share double"))
    sample = (usable.join(shares, "lang")
              .where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20)).select("text", "lang"))
    by_byte = np.zeros(256, dtype=np.int64)
    for row in sample.select("text").mapInArrow(_byte_counts, "byte long, n long").groupBy("byte").agg(F.sum("n").alias("n")).collect():
        by_byte[row["byte"]] = row["n"]
    frequent = np.argsort(-by_byte, kind="stable")[:SYMBOLS - 1]
    symbol = np.full(256, SYMBOLS - 1, dtype=np.uint8)
    symbol[frequent] = np.arange(SYMBOLS - 1)
    # Half the chance by frequency, half evenly, so that a byte never seen has its price too.
    rare = symbol == SYMBOLS - 1
    chance = by_byte / max(1, by_byte[rare].sum()) / 2 + 1 / rare.sum() / 2
    byte_bits = np.where(rare, -np.log2(chance), 0)[LOWER]
    symbol = symbol[LOWER]
    blank = int(symbol[0x20])
    found = (sample.mapInArrow(_context_counts(symbol, blank), "lang string, context long, n long")
             .groupBy("lang", "context").agg(F.sum("n").alias("n")).toArrow())
    named = found.column("lang").combine_chunks().dictionary_encode()
    names, which = named.dictionary.to_pylist(), named.indices.to_numpy()
    contexts, n = found.column("context").to_numpy(), found.column("n").to_numpy()
    bits = np.empty((SYMBOLS ** (ORDER + 1), len(languages)), dtype=np.float32)
    for place, name in enumerate(languages):
        counts = np.zeros(len(bits), dtype=np.int32)
        if name in names:
            own = which == names.index(name)
            counts[contexts[own]] = n[own]
        bits[:, place] = code_lengths(counts)
    return LanguageModel(languages, symbol, bits, byte_bits)


def code_bits(model: LanguageModel, column: pa.Array) -> np.ndarray:
    """Bits that each language (column) needs for each whole text (row)."""
    total = np.zeros((len(column), len(model.languages)))
    blank = int(model.symbol[0x20])
    for first, end, data, offsets in text_slices(column):
        filled = np.flatnonzero(np.diff(offsets))
        if len(filled):
            bits = model.bits[_contexts(model.symbol[data], offsets, blank)]
            shared = np.add.reduceat(model.byte_bits[data], offsets[filled])
            for k in range(bits.shape[1]):
                total[first + filled, k] = np.add.reduceat(bits[:, k], offsets[filled], dtype=np.float64) + shared
    return total


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``documents`` and ``lang_pred``, ``score`` and ``bits_per_byte``.

    ``score`` is the probability of the predicted language if all are equally
    likely beforehand.  A text that is NULL or has no letter, or any text when
    no language was learned, gives ``und`` with score 0.
    """
    columns = [c for c in documents.columns if c not in ("lang_pred", "score", "bits_per_byte")]
    schema = documents.select(*columns).schema.add("lang_pred", "string").add("score", "double").add("bits_per_byte", "double")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, rates = [None] * batch.num_rows, np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            if model.languages and batch.num_rows:
                letters = batch.column("has_letter").to_numpy(zero_copy_only=False)
                bits = code_bits(model, batch.column("text"))
                best = bits.argmin(axis=1)
                least = bits.min(axis=1)
                scores = np.where(letters, 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1), 0)
                length = pa.compute.fill_null(pa.compute.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
                rates = least / np.maximum(length, 1)
                names = [model.languages[b] if has else UNDETERMINED for b, has in zip(best, letters, strict=True)]
            else:
                names = [UNDETERMINED] * batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in columns] + [pa.array(names, pa.string()), pa.array(scores), pa.array(rates)],
                [*columns, "lang_pred", "score", "bits_per_byte"])

    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    return documents.select(*columns, letter).mapInArrow(predict, schema)


def held_out():
    """True for the fifth of documents that training leaves out, by a checksum of the id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
