"""Substring deduplication by sliding spans of sentences.

Every run of three consecutive sentences is hashed and the hashes are joined
over all documents.  A run that occurs more than once is kept where it occurs
first, by document id and position; sentences covered by any later occurrence
are removed.  Copied passages go this way wherever they stand, while the text
around them stays.

Long sentences are cut into pieces that count as sentences.  The words choose the
cuts, so a passage is cut alike in every sentence that holds it, and copies of 50
words share a run wherever they begin.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.llm.bytetext import RangeHasher, mix, text_slices, word_bounds

SPAN_SENTENCES = 3
# A sentence of more words is cut into pieces of at most this many, which count as sentences.
LONGEST_PIECE = 8
# Repeated stretches without a run of whole sentences stay if they have fewer words: they are phrases, not copied passages.
LEAST_WORDS = 20
ENDS = np.zeros(256, dtype=bool)
ENDS[[ord(c) for c in ".!?"]] = True
NEWLINE = 0x0A


def piece_starts(words: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Words at which long sentences are cut, from the hashes of all words and the marks of those that begin a sentence.

    Of any ``LONGEST_PIECE`` successive words after a sentence's first, the one
    with the least hash begins a piece, the last one of equals.
    """
    windows = len(words) - LONGEST_PIECE + 1
    if windows < 1:
        return np.zeros(0, dtype=np.int64)
    least, at = words[:windows].copy(), np.arange(windows)
    for step in range(1, LONGEST_PIECE):
        other = words[step:step + windows]
        lower = other <= least
        least[lower] = other[lower]
        at[lower] = np.flatnonzero(lower) + step
    begun = np.concatenate([[0], np.cumsum(begins)])
    return at[begun[LONGEST_PIECE:] == begun[:windows]]


def sentence_words(data: np.ndarray, offsets: np.ndarray, hasher: RangeHasher) -> tuple[np.ndarray, ...]:
    """``(starts, ends, words, first_word, whole, first)`` of all words and sentences.

    ``starts`` and ``ends`` are the words' byte ranges, ``words`` their hashes;
    ``first_word`` has the words that begin a sentence or piece, ``whole`` tells
    which of them begin a sentence, and ``first`` is the first sentence of each
    row.  A sentence ends with ``.``, ``!`` or ``?`` before white space or with
    its line.  The last three end with a closing entry.
    """
    starts, ends, of = word_bounds(data, offsets)
    words = hasher.ranges(hasher.prefix(data), starts, ends)
    if not len(starts):
        return starts, ends, words, np.zeros(1, dtype=np.int64), np.ones(1, dtype=bool), np.zeros(len(offsets), dtype=np.int64)
    begins = np.zeros(len(starts), dtype=bool)
    begins[1:] = ENDS[data[ends[:-1] - 1]]
    lines = np.flatnonzero(data == NEWLINE)
    after = np.searchsorted(starts, lines)
    begins[after[after < len(starts)]] = True
    begins[of[:-1][of[:-1] < of[1:]]] = True
    pieces = begins.copy()
    pieces[piece_starts(words, begins)] = True
    first_word = np.flatnonzero(pieces)
    return (starts, ends, words, np.append(first_word, len(starts)), np.append(begins[first_word], True),
            np.searchsorted(first_word, of))


def span_hashes(data: np.ndarray, offsets: np.ndarray, sentences: int,
                hasher: RangeHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, position, hash)`` of every run of ``sentences`` sentences; white space between words doesn't matter."""
    _, _, words, first_word, _, first = sentence_words(data, offsets, hasher)
    # Sum of each word's hash times an odd factor per place in its sentence.
    place = np.arange(len(words)) - np.repeat(first_word[:-1], np.diff(first_word))
    each = mix(np.add.reduceat(mix(words + place.astype(np.uint64)), first_word[:-1])) if len(words) else words
    spans = max(0, len(each) - sentences + 1)
    hashes = each[:spans].copy()
    for step in range(1, sentences):
        hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + each[step:step + spans])
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    inside = row[:spans] == row[sentences - 1:sentences - 1 + spans] if spans else np.zeros(0, dtype=bool)
    at = np.flatnonzero(inside)
    return row[at], at - first[row[at]], hashes[at]


def _without(text: bytes, gone: np.ndarray, sentences: int, least_words: int, hasher: RangeHasher) -> tuple[bytes, int, int]:
    """The text less its marked stretches of enough whole sentences or words, its sentences, and those removed at least in part."""
    data = np.frombuffer(text, dtype=np.uint8)
    starts, _, _, first_word, whole, _ = sentence_words(data, np.array([0, len(data)]), hasher)
    marked = np.zeros(len(first_word) + 1, dtype=np.int8)
    marked[1:-1][gone] = 1
    edges = np.flatnonzero(np.diff(marked))
    sentence, cut = np.cumsum(whole), np.zeros(len(whole), dtype=bool)
    kept, done = [], 0
    for lo, hi in zip(edges[::2], edges[1::2], strict=True):
        if whole[lo:hi + 1].sum() > sentences or first_word[hi] - first_word[lo] >= least_words:
            start = int(starts[first_word[lo]])
            # White space after the stretch goes with it.
            end = int(starts[first_word[hi]]) if first_word[hi] < len(starts) else len(text)
            kept.append(text[done:start])
            done, cut[lo:hi] = end, True
    kept.append(text[done:])
    return b"".join(kept), int(sentence[-1]) - 1, len(np.unique(sentence[cut]))


def remove_repeated_spans(documents: DataFrame, sentences: int = SPAN_SENTENCES, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id, text, n_sentences, n_removed``: every document without the passages that occur earlier.

    ``n_removed`` counts sentences that lost at least a part.  A NULL text stays
    NULL.  A document made up of earlier passages keeps an empty text.  Ids must
    be distinct and tell which occurrence is first.  Other columns are ignored; an
    empty table gives an empty result.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", "text")

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for batch in batches:
            for first, _, data, offsets in text_slices(batch.column("text")):
                row, position, hashed = span_hashes(data, offsets, sentences, hasher)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashed.view(np.int64)), batch.column("doc_id").take(pa.array(row + first)),
                     pa.array(position.astype(np.int32))], ["span", "doc_id", "position"])

    spans = texts.where("doc_id is not null").mapInArrow(hashes, f"span long, doc_id {kind}, position int")
    firsts = (spans.groupBy("span").agg(F.count("*").alias("n"),
                                  F.min(F.struct("doc_id", "position")).alias("first"))
              .where("n > 1").select("span", "first"))
    later = (spans.join(firsts, "span").where(F.struct("doc_id", "position") != F.col("first"))
             .groupBy("doc_id").agg(F.collect_set("position").alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for batch in batches:
            texts_out, total, removed = [], [], []
            plain = batch.column("text").cast(pa.large_binary())
            for text, found in zip(plain, batch.column("spans"), strict=True):
                starts = np.array(found.as_py() or [], dtype=np.int64)
                gone = np.unique((starts[:, None] + np.arange(sentences)).ravel())
                result = _without(text.as_py(), gone, sentences, least_words, hasher) if text.is_valid else (None, 0, 0)
                texts_out.append(result[0])
                total.append(result[1])
                removed.append(result[2])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts_out, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()),
                 pa.array(removed, pa.int64())], ["doc_id", "text", "n_sentences", "n_removed"])

    return (texts.join(later, "doc_id", "left").select("doc_id", "text", "spans")
            .mapInArrow(cut, f"doc_id {kind}, text string, n_sentences long, n_removed long"))
