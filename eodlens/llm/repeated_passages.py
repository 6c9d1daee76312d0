"""Long runs of words that stand in the corpus more than once, wherever they start.

Looking up every window of 35 words would take a row for each word of the
corpus. Instead, shorter anchors of 15 words are looked up, and only at places
whose number modulo 21 is in a difference cover: a few residues whose
differences are all residues. Two equal windows, wherever they stand, hold a
pair of equal anchors that are both at such places. Only windows around
repeated anchors are then looked up in full.

Before anything is shuffled, each task folds what it holds itself: of equal
windows in about two megabytes of text, one row travels. So the most frequent
window of any corpus has at most one row for each such slice of text, and no
group needs splitting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from eodlens.llm.text_bytes import PLACE, Words, joined, mix, slices, utf8

PERIOD = 21
COVER = np.isin(np.arange(PERIOD), (0, 1, 6, 8, 18))

#: Rows travel in this order, in which those of a text differ least and compress best.
ROWS = "more int, key bigint, first int, hash bigint"


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` words from each word on, made from hashes of halves."""
    size = 1
    while len(hashes) and size < width:
        step = min(size, width - size)
        hashes = mix(hashes[:-step] + hashes[step:] * PLACE[step % len(PLACE)])
        size += step
    return hashes


def ranges(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each unbroken row of marks."""
    edges = np.diff(np.concatenate([[0], marked.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1


def covered(n: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Marks on ``n`` places that some range from ``first`` to ``last`` covers."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, last + 1, -1)
    return np.cumsum(change[:-1]) > 0


def folded(words: Words, chosen: np.ndarray, width: int, keys: np.ndarray) -> pa.RecordBatch:
    """Rows that tell where windows of ``width`` words stand, for the ``chosen`` first words.

    A window without equal in these texts is a row with its hash and place. Of
    equal windows, one row has their hash and no place; their places are known
    to be repeated and are given as ranges: a first place and how many ``more``
    follow it.
    """
    counts = np.diff(words.bounds)
    at = np.flatnonzero(chosen[:max(len(chosen) - width + 1, 0)])
    text = np.searchsorted(words.bounds, at, "right") - 1
    inside = at + width <= words.bounds[text + 1]
    at, text = at[inside], text[inside]
    hashes = window_hashes(words.hashes(), width)[at]
    order = np.argsort(hashes)
    later = np.zeros(len(order), bool)
    later[1:] = hashes[order[1:]] == hashes[order[:-1]]
    again = later.copy()
    again[:-1] |= later[1:]
    single, repeated = np.sort(order[~again]), order[again & ~later]
    known = np.zeros(len(chosen) + len(counts), bool)  # a gap after each text keeps ranges apart
    known[at[order[again]] + text[order[again]]] = True
    first, last = ranges(known)
    of = np.searchsorted(words.bounds[1:] + np.arange(len(counts)), first, "right")
    begin = words.bounds[of] + of
    sizes = [len(single), len(repeated), len(first)]
    column = lambda kind, single, repeated, ranges: pa.array(
        np.concatenate([np.broadcast_to(0 if part is None else part, n) for part, n in zip(
            (single, repeated, ranges), sizes)]), kind,
        mask=np.repeat([part is None for part in (single, repeated, ranges)], sizes))
    return pa.RecordBatch.from_arrays([
        column(pa.int32(), None, None, last - first),
        column(pa.int64(), keys[text[single]], None, keys[of]),
        column(pa.int32(), at[single] - words.bounds[text[single]], None, first - begin),
        column(pa.int64(), hashes[single].view(np.int64), hashes[repeated].view(np.int64), keys[of]),
    ], names=["more", "key", "first", "hash"])


def text_slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, Words]]:
    raw, offsets = utf8(batch.column("text"))
    for first, last in slices(offsets):
        yield batch.slice(first, last - first), Words(
            raw[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])


def marked_words(part: pa.RecordBatch, words: Words, before: int = 0, after: int = 0) -> np.ndarray:
    """Marks on the words within the texts' ranges, widened on both sides."""
    first, more = part.column("first"), part.column("more")
    sizes = np.diff(first.offsets.to_numpy()) * first.is_valid().to_numpy(zero_copy_only=False)
    begin = words.bounds[np.repeat(np.arange(len(first)), sizes)]
    at = first.flatten().to_numpy() + begin
    return covered(len(words.starts), np.maximum(at - before, begin), at + more.flatten().to_numpy() + after)


def repeated_windows(windows: DataFrame) -> DataFrame:
    """``key, first, more``: where each text's repeated windows start, from rows of ``folded``."""
    return (windows.withColumn("n", F.count("*").over(Window.partitionBy("hash")))
            .where("key IS NOT NULL AND (more IS NOT NULL OR n > 1)").groupBy("key")
            .agg(F.collect_list("first").alias("first"), F.collect_list(F.coalesce("more", F.lit(0))).alias("more")))


def without_repeated_passages(docs: DataFrame, min_words: int = 35) -> DataFrame:
    """Every document without the words of passages that the corpus holds more than once.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    parted by ASCII white space and compared as they are, case included. A word
    goes if it is in any ``min_words`` (25 or more) consecutive words that also
    start anywhere else, in the same document or another; no occurrence stays.
    Returns ``doc_id, n_words, n_removed, text``, one row for each row of
    ``docs``, with the remaining words joined by single blanks. Null and empty
    texts have no words. Rows with null or repeated doc_ids are documents like
    all others, so rows that repeat a long text lose it. Windows are compared by
    64-bit hashes.
    """
    if min_words < PERIOD + 4:
        raise ValueError(f"min_words must be {PERIOD + 4} or more")
    anchor = min_words - PERIOD + 1
    texts = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").cast("bigint"),
                        F.col("text").cast("string"))

    def mapped(df: DataFrame, function: Callable, schema: str) -> DataFrame:
        def run(batches):
            for batch in batches:
                for part, words in text_slices(batch):
                    yield function(part, words)
        return df.mapInArrow(run, schema)

    def anchors(part, words):
        counts = np.diff(words.bounds)
        place = np.arange(len(words.starts)) - np.repeat(words.bounds[:-1], counts)
        return folded(words, COVER[place % PERIOD] & np.repeat(counts >= min_words, counts), anchor, part.column("key").to_numpy())

    def windows(part, words):
        return folded(words, marked_words(part, words, before=PERIOD - 1), min_words, part.column("key").to_numpy())

    def remaining(part, words):
        gone = marked_words(part, words, after=min_words - 1)
        total = np.append(0, np.cumsum(gone))
        return pa.RecordBatch.from_arrays([
            part.column("doc_id"), pa.array(np.diff(words.bounds)), pa.array(np.diff(total[words.bounds])),
            joined(words, ~gone).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "text"])

    near = texts.join(repeated_windows(mapped(texts, anchors, ROWS)), "key")
    found = texts.join(repeated_windows(mapped(near, windows, ROWS)), "key", "left")
    return mapped(found, remaining, "doc_id bigint, n_words bigint, n_removed bigint, text string")
