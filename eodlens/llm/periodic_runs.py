"""Runs of words that repeat with a fixed period, as stuck generators and loops leave them.

Each text is searched by itself. Its suffixes (the texts from each word on) are
sorted, and neighbours are united by decreasing length of their common
beginning. The classes are ordered sets of word numbers. Two numbers that
become neighbours in a class at a distance well within the common beginning
start a run: its period is the distance, and its length the distance plus the
common beginning. Neighbours have no member between them, so the period is the
run's smallest.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from eodlens.llm.text_bytes import STEP, Words, joined, mix, shingles, slices, utf8

REPEATS = 4    # a run holds its period at least that often ...
MIN_WORDS = 6  # ... and at least so many words
SHORTEST = 5   # what the two ends of any such run have in common, in words

RUNS = "array<struct<start bigint, length bigint, period bigint>>"


def repetitive_words(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Marks the words of texts in which some ``SHORTEST`` words occur twice; only those can hold runs."""
    parts, at = shingles(symbols, bounds, SHORTEST)
    order = np.argsort(parts)
    again = order[1:][parts[order[1:]] == parts[order[:-1]]]
    rows = np.zeros(len(bounds) - 1, bool)
    rows[np.searchsorted(at, again, "right") - 1] = True
    return np.repeat(rows, np.diff(bounds))


def common_beginnings(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in suffix order and the length of what they share, longest first.

    ``ranks[i]`` tells suffixes apart by their first 2^i symbols; a tie of s
    suffixes owns s ranks and uses the first. Pairs that share fewer than
    ``SHORTEST`` symbols are left out.
    """
    n = len(symbols)
    _, rank, counts = np.unique(symbols, return_inverse=True, return_counts=True)
    ranks = [(np.cumsum(counts) - counts)[rank]]
    while len(tied := np.flatnonzero(np.bincount(ranks[-1], minlength=n)[ranks[-1]] > 1)):
        rank, width = ranks[-1], 1 << len(ranks) - 1
        after = np.where(tied + width < n, rank[np.minimum(tied + width, n - 1)] + 1, 0)
        order = np.lexsort((after, rank[tied]))
        head, tail, place = rank[tied][order], after[order], np.arange(len(tied))
        new_head = np.append(True, head[1:] != head[:-1])
        new_rank = new_head | np.append(True, tail[1:] != tail[:-1])
        begin = [np.maximum.accumulate(np.where(new, place, 0)) for new in (new_head, new_rank)]
        finer = rank.copy()
        finer[tied[order]] = head + begin[1] - begin[0]
        ranks.append(finer)
    order = np.argsort(ranks[-1])
    a, b = order[:-1], order[1:]
    shared = np.zeros(len(a), np.int64)
    for i in reversed(range(len(ranks))):
        x, y = a + shared, b + shared
        same = (x < n) & (y < n) & (ranks[i][np.minimum(x, n - 1)] == ranks[i][np.minimum(y, n - 1)])
        shared += same * (1 << i)
    chosen = np.flatnonzero(shared >= SHORTEST)
    chosen = chosen[np.argsort(-shared[chosen])]
    return a[chosen], b[chosen], shared[chosen]


def find_runs(symbols: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a sequence of integers, in order."""
    owner: dict[int, int] = {}
    members: dict[int, list[int]] = {}
    runs = []

    def root(x: int) -> int:
        top = owner.setdefault(x, x)
        while top != owner[top]:
            owner[x] = top = owner[top]
        return top

    def meet(x: int, y: int, shared: int) -> None:
        period = y - x
        if (REPEATS - 1) * period <= shared and period + shared >= MIN_WORDS and (
                x == 0 or symbols[x - 1] != symbols[y - 1]):
            runs.append((x, period + shared, period))

    for a, b, shared in zip(*(part.tolist() for part in common_beginnings(symbols))):
        a, b = root(a), root(b)
        large, small = members.pop(a, None) or [a], members.pop(b, None) or [b]
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        owner[b] = a
        places = [bisect_left(large, x) for x in small]
        for i, (x, place) in enumerate(zip(small, places)):
            if place and (i == 0 or places[i - 1] < place):
                meet(large[place - 1], x, shared)
            if place < len(large) and (i + 1 == len(small) or places[i + 1] > place):
                meet(x, large[place], shared)
        if len(small) == 1:
            large.insert(places[0], small[0])
        else:
            large = sorted(large + small)
        members[a] = large
    return sorted(runs, key=lambda run: (run[0], run[2]))


def runs_of_texts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """All runs as rows of (first word, length, period), and each text's bounds in them.

    Words are numbered through all texts. A word's symbol depends on its text,
    so nothing is shared between texts.
    """
    text = np.repeat(np.arange(len(words.bounds) - 1, dtype=np.uint64), np.diff(words.bounds))
    symbols = mix(words.hashes() + text * STEP)
    at = np.flatnonzero(repetitive_words(symbols, words.bounds))
    runs = np.array(find_runs(symbols[at]), np.int64).reshape(-1, 3)
    runs[:, 0] = at[runs[:, 0]]
    return runs, np.searchsorted(runs[:, 0], words.bounds)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every document's periodic runs, and its text with each run cut to one period.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    parted by ASCII white space and numbered from 0. A run is a stretch of words
    that repeats with its smallest period four times or more, is at least six
    words long and can't be extended. Returns ``doc_id, n_words, runs, text``,
    one row for each row of ``docs``: ``runs`` lists (start, length, period) in
    order of start and period, ``text`` holds the remaining words joined by
    single blanks. Null and empty texts have no words and no runs. Words are
    compared by 64-bit hashes within a text.
    """
    def run(batches):
        for batch in batches:
            raw, offsets = utf8(batch.column("text"))
            for first, last in slices(offsets):
                words = Words(raw[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
                runs, bounds = runs_of_texts(words)
                at, length, period = runs.T
                start = at - np.repeat(words.bounds[:-1], np.diff(bounds))
                repeats = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(repeats, at + period, 1)
                np.add.at(repeats, at + length, -1)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, last - first),
                    pa.array(np.diff(words.bounds)),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(
                        [pa.array(part) for part in (start, length, period)], ["start", "length", "period"])),
                    joined(words, np.cumsum(repeats[:-1]) == 0).cast(pa.string()),
                ], names=["doc_id", "n_words", "runs", "text"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(run, f"doc_id bigint, n_words bigint, runs {RUNS}, text string"))


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document the number of its runs, the most repetitive one, and digests.

    The most repetitive run has the greatest exact length / period; ties go to
    the smaller start, then the smaller period. ``runs_sha256`` covers a line
    ``start,length,period`` for each run, ``collapsed_sha256`` the text without
    the repeats.
    """
    best = F.expr("""aggregate(runs, runs[0], (best, run) ->
        IF(run.length * best.period > best.length * run.period, run, best))""")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return (periodic_runs(docs).withColumn("best", F.when(F.size("runs") > 0, best)).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")))
