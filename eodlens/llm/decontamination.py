"""Benchmark passages in documents, reworded ones included.

Passages are compared in a latent space: TF-IDF vectors over hashed words,
weighted by all documents' frequencies, projected on the directions that a
randomised singular value decomposition of the benchmark's passages finds.
Windows of every document, about as long as the item, that come close to a
benchmark item there are then read in order: the longest common subsequence of
words with the item, and with its closing sentence (the answer), decides.
Word-for-word copies are also found by hashes of runs of words, whatever the
latent space holds of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from eodlens.llm.tables import map_groups
from eodlens.llm.text_bytes import IS_SIGN, Words, slices, utf8

TERMS = 1 << 16          # hashed words
LATENT = 256             # directions kept
WINDOWS = (10, 20, 40)   # words; an item has the first that holds it, or the last; they move on by half
HEADS = (1, 2, 4, 8, 16, 32)  # words at an item's start that a copy is looked up by
CLOSE = 0.4              # cosine from which a window is read
BLOCK_ITEMS = 20_000     # benchmark items that are held in memory at a time
SHARE, ANSWER_SHARE, WHOLE = 0.7, 0.5, 0.9


def word_ids(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found = Words(raw, offsets, IS_SIGN)
    return found.hashes(lower=True), found.bounds


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many documents each hashed word occurs, and the number of documents."""
    def run(batches):
        counts, rows = np.zeros(TERMS, np.int64), 0
        for batch in batches:
            raw, offsets = utf8(batch.column("text"))
            rows += len(offsets) - 1
            for first, last in slices(offsets):
                at = offsets[first:last + 1]
                hashes, bounds = word_ids(raw[at[0]:at[-1]], at - at[0])
                row = np.repeat(np.arange(last - first), np.diff(bounds))
                seen = np.unique(row * TERMS + (hashes % np.uint64(TERMS)).astype(np.int64))
                counts += np.bincount(seen % TERMS, minlength=TERMS)
        terms = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(terms, -1)), pa.array(np.append(counts[terms], rows))], names=["term", "n"])

    sums = (docs.select(F.col("text").cast("string")).mapInArrow(run, "term bigint, n bigint")
            .groupBy("term").agg(F.sum("n").alias("n")).toPandas())  # TERMS + 1 rows at most
    counts = np.zeros(TERMS + 1, np.int64)
    counts[sums.term] = sums.n
    return counts[:-1], int(counts[-1])


def vectors(texts: pa.Array, weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Unit TF-IDF vectors as (terms, values)."""
    raw, offsets = utf8(texts)
    hashes, bounds = word_ids(raw, offsets)
    terms = (hashes % np.uint64(TERMS)).astype(np.int64)
    out = []
    for a, b in zip(bounds, bounds[1:]):
        term, times = np.unique(terms[a:b], return_counts=True)
        value = times * weights[term]
        out.append((term, value / max(np.linalg.norm(value), 1e-12)))
    return out


def latent_space(passages: DataFrame, weights: np.ndarray, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Terms of the passages and an orthonormal basis (terms x LATENT) of their main directions.

    Randomised range finder: random directions go through the passages'
    matrix and back twice. The passages stay distributed; what returns is a
    row for each term.
    """
    basis = np.random.default_rng(seed).standard_normal((TERMS, LATENT)).astype(np.float32)
    shared = passages.sparkSession.sparkContext
    terms = np.zeros(0, np.int64)
    for _ in range(2):
        directions = shared.broadcast((terms, basis))

        def run(batches):
            known, values = directions.value
            place = np.arange(TERMS) if len(known) == 0 else np.zeros(TERMS, np.int64)
            place[known] = np.arange(len(known))
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for term, value in vectors(batch.column("text"), weights):
                    row = value.astype(np.float32) @ values[place[term]]
                    for t, v in zip(term.tolist(), value.tolist()):
                        sums[t] = sums.get(t, 0) + v * row
            if sums:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(sums), pa.int64()),
                     pa.array([x.astype(np.float32).tobytes() for x in sums.values()], pa.binary())],
                    names=["term", "part"])

        def add(pdf: pd.DataFrame) -> pd.DataFrame:
            total = np.sum([np.frombuffer(x, np.float32) for x in pdf.part], axis=0, dtype=np.float32)
            return pd.DataFrame({"term": pdf.term.iloc[:1].to_numpy(), "part": [total.tobytes()]})

        parts = passages.mapInArrow(run, "term bigint, part binary")
        rows = map_groups(parts, ["term"], "term bigint, part binary", add).toPandas().sort_values("term")
        terms = rows.term.to_numpy(np.int64)
        if not len(terms):
            return terms, np.zeros((0, LATENT), np.float32)
        matrix = np.frombuffer(b"".join(rows.part), np.float32).reshape(len(terms), -1)
        left, strength, _ = np.linalg.svd(matrix, full_matrices=False)
        basis = (left * (strength > 1e-5 * strength[0])).astype(np.float32)
    return terms, basis


def common_words(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence (bit-parallel)."""
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b:
        met = row & places.get(x, 0)
        row = (row + met | row - met) & full
    return len(a) - row.bit_count()


class Copies:
    """Finds items word for word: their first words by a table, then the whole by its hash."""

    BASE = 0x9E3779B97F4A7C15
    BACK = pow(BASE, -1, 1 << 64)

    def __init__(self, items: list[list[int]]):
        self.sizes = np.array([len(x) for x in items], np.int64)
        runs = [self.run_hashes(np.array(x, np.uint64)) for x in items]
        self.whole = np.array([run(0, len(x)) for run, x in zip(runs, items)], np.uint64)
        self.heads = []
        for size, longer in zip(HEADS, (*HEADS[1:], np.inf)):
            which = np.flatnonzero((self.sizes >= size) & (self.sizes < longer))
            if len(which):
                head = np.array([runs[i](0, size) for i in which], np.uint64)
                order = np.argsort(head)
                some = np.zeros(1 << 20, bool)
                some[head >> np.uint64(44)] = True
                self.heads.append((size, head[order], which[order], some))

    @classmethod
    def run_hashes(cls, hashes: np.ndarray):
        """A function of start and size that gives the hash of any run of words."""
        def powers(base):
            out = np.full(len(hashes) + 1, base, np.uint64)
            out[0] = 1
            return np.multiply.accumulate(out)

        sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * powers(cls.BASE)[:-1], out=sums[1:])
        back = powers(cls.BACK)
        return lambda start, size: (sums[start + size] - sums[start]) * back[start]

    def find(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(row, item, first word) of all copies."""
        run = self.run_hashes(hashes)
        for size, heads, which, some in self.heads:
            head = run(np.arange(max(0, len(hashes) - size + 1)), size)
            start = np.flatnonzero(some[head >> np.uint64(44)])
            low, high = (np.searchsorted(heads, head[start], side) for side in ("left", "right"))
            times = high - low
            item = which[np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())]
            start = np.repeat(start, times)
            row = np.searchsorted(bounds, start, "right") - 1
            inside = start + self.sizes[item] <= bounds[row + 1]
            row, item, start = row[inside], item[inside], start[inside]
            same = run(start, self.sizes[item]) == self.whole[item]
            yield from zip(row[same].tolist(), item[same].tolist(), start[same].tolist())


def answer_of(text: str) -> str:
    """The closing sentence of a passage."""
    parts = [p for p in text.replace("?", ".").replace("!", ".").split(".") if any(c.isalnum() for c in p)]
    return parts[-1] if parts else text


def _hashes(text: str) -> list[int]:
    return word_ids(*utf8(pa.array([text])))[0].tolist()


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item, word for word or reworded.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored. Case and ASCII punctuation don't
    count. Returns one row per document and item found: ``doc_id, item_id,
    word`` (where a copy starts, or the window), ``cosine``, ``share`` (of the item's
    words that the document has in order) and ``answer_share`` (the same for
    the item's closing sentence). A pair is reported from a share of SHARE
    with ANSWER_SHARE of the answer, or from WHOLE on. Null and empty texts
    match nothing, nor do rows with a null id; repeated rows count once.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    items = (benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string"))
             .where("item_id IS NOT NULL AND text IS NOT NULL"))
    counts, total = document_frequencies(docs)
    weights = np.log((total + 1) / (counts + 0.5)).clip(0).astype(np.float32)
    terms, basis = latent_space(items, weights)
    blocks = max(1, ceil(items.count() / BLOCK_ITEMS))
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toPandas()
        one = _search(docs, part, weights, terms, basis)
        found = one if found is None else found.union(one)
    best = F.max(F.struct("share", "answer_share", "cosine", -F.col("word"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.col4")).alias("word"), "best.cosine", "best.share", "best.answer_share")


def _close(term: np.ndarray, bounds: np.ndarray, mass: np.ndarray, known: np.ndarray, place: np.ndarray,
           scaled: np.ndarray, classes: list) -> Iterator[tuple[int, int, int, int, float]]:
    """(row, item, first word, window, cosine) of windows near an item in the latent space.

    Words are projected once, in blocks that windows of all lengths are made of.
    The latent space holds only a part of each item when there are many. Of a
    copy it holds the same part, so products are divided by that part of the
    item's length, or by the projected window's length where that is larger.
    A window's length leaves repetitions out, so that it is never too large.
    """
    step = min(window for window, *_ in classes) // 2
    blocks = -(-np.diff(bounds) // step)
    row = np.repeat(np.arange(len(blocks)), blocks)
    number = np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    start, stop = bounds[row] + step * number, bounds[row + 1]
    chosen = []
    for window, *_ in classes:
        end = np.minimum(start + window, stop)
        full = mass[end] - mass[start]
        # a cosine is at most the benchmark words' share in the window's length
        near = (full > 0) & (known[end] - known[start] >= CLOSE**2 * full)
        near &= (number % (window // 2 // step) == 0) & ((number == 0) | (start + window // 2 < stop))
        chosen.append((np.flatnonzero(near), np.sqrt(np.maximum(full, 0))))
    most = max(window for window, *_ in classes) // step
    for at in range(0, len(row), 1024):
        here = slice(at, at + 1024 + most)
        inside = start[here, None] + np.arange(step)
        words = place[term[np.minimum(inside, len(term) - 1)]]
        words[inside >= stop[here, None]] = -1  # the last row of `scaled` is zero
        sums = np.vstack([scaled[words].sum(axis=1), np.zeros((1, scaled.shape[1]), np.float32)])
        for (window, which, points, held), (near, full) in zip(classes, chosen):
            k = near[slice(*np.searchsorted(near, [at, at + 1024]))]
            if not len(k):
                continue
            parts = k[:, None] + np.arange(window // step)
            last = np.minimum(parts, len(row) - 1)
            projected = sums[np.where((parts == last) & (row[last] == row[k, None]), parts - at, -1)].sum(axis=1)
            length = np.maximum(np.linalg.norm(projected, axis=1)[:, None], full[k, None] * held)
            cosines = projected @ points.T / np.maximum(length, 1e-12)
            for x, i in zip(*np.nonzero(cosines >= CLOSE)):
                yield int(row[k[x]]), int(which[i]), int(start[k[x]]), window, min(1.0, float(cosines[x, i]))


def _search(docs: DataFrame, items: pd.DataFrame, weights: np.ndarray, terms: np.ndarray,
            basis: np.ndarray) -> DataFrame:
    place = np.full(TERMS, -1)
    place[terms] = np.arange(len(terms))
    points = np.zeros((len(items), basis.shape[1]), np.float32)
    for i, (term, value) in enumerate(vectors(pa.array(items.text, pa.string()), weights)):
        points[i] = value.astype(np.float32) @ basis[place[term]]
    held = np.linalg.norm(points, axis=1)
    points /= np.maximum(held, 1e-12)[:, None]
    words = [_hashes(t) for t in items.text]
    answers = [_hashes(answer_of(t)) for t in items.text]
    ids = items.item_id.tolist()
    fitting = np.minimum(np.searchsorted(WINDOWS, [len(x) for x in words]), len(WINDOWS) - 1)
    classes = [(window, which, points[which], held[which]) for k, window in enumerate(WINDOWS)
               if len(which := np.flatnonzero((fitting == k) & (held > 0)))]
    shared = docs.sparkSession.sparkContext.broadcast(
        (weights, place, basis, classes, Copies(words), words, answers, ids))
    names = ["doc_id", "item_id", "word", "cosine", "share", "answer_share"]

    def run(batches):
        weights, place, basis, classes, copies, words, answers, ids = shared.value
        weight = weights.astype(np.float64)
        scaled = np.vstack([basis * weights[place >= 0][:, None], np.zeros((1, basis.shape[1]), np.float32)])
        for batch in batches:
            raw, offsets = utf8(batch.column("text"))
            doc_ids, rows = batch.column("doc_id").to_pylist(), []
            for first, last in slices(offsets):
                at = offsets[first:last + 1]
                hashes, bounds = word_ids(raw[at[0]:at[-1]], at - at[0])
                copied = set()
                for r, i, a in copies.find(hashes, bounds):
                    if (r, i) not in copied:
                        copied.add((r, i))
                        rows.append((doc_ids[first + r], ids[i], a - int(bounds[r]), 1.0, 1.0, 1.0))
                if not classes:
                    continue
                term = (hashes % np.uint64(TERMS)).astype(np.int64)
                mass = np.concatenate([[0], np.cumsum(weight[term] ** 2)])
                known = np.concatenate([[0], np.cumsum(weight[term] ** 2 * (place[term] >= 0))])
                checked: set[tuple[int, int, int]] = set()
                for r, i, a, window, cosine in _close(term, bounds, mass, known, place, scaled, classes):
                    if (r, i) in copied or (r, i, a - window // 2) in checked:  # the window before took this one in
                        continue
                    checked.add((r, i, a))
                    span = hashes[max(bounds[r], a - len(words[i])):
                                  min(bounds[r + 1], a + window + window // 2 + len(words[i]))].tolist()
                    share = common_words(words[i], span) / max(1, len(words[i]))
                    if share < SHARE:
                        continue
                    answer = common_words(answers[i], span) / max(1, len(answers[i]))
                    if answer >= ANSWER_SHARE or share >= WHOLE:
                        rows.append((doc_ids[first + r], ids[i], a - int(bounds[r]), cosine, share, answer))
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    return docs.mapInArrow(
        run, "doc_id bigint, item_id bigint, word bigint, cosine double, share double, answer_share double")
