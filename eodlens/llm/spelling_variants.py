"""Words that differ by one letter, and the common spelling that each may stand for.

The vocabulary is matched with itself as finite automata: an acceptor of the
words, a transducer that makes one edit, and the acceptor again. Up to the edit
both acceptors read the same letters, and after it they do so again, so the
words within one edit are those that some pair of states still has in common.
Acceptors are minimised: states with the same continuations are one state, and
what two states have in common is worked out once.

No task needs the whole vocabulary. Two words within one edit agree in their
first or in their second half, so words meet in one group for each half: those
whose acceptors are in the same state after reading it. Groups that are still
large are halved again.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from itertools import combinations, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from eodlens.llm.tables import stored

LETTERS = re.compile(r"[A-Za-zÀ-ÿ]+")
LOWER = {a: a + 32 for a in range(ord("A"), ord("Z") + 1)}
GROUP_WORDS = 20_000  # groups above this size are halved again


def word_counts(docs: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """``word, n``: how often each word stands in ``text``, over all documents.

    Words are runs of Latin letters (A to Z and U+00C0 to U+00FF) with A to Z in
    lower case. Shorter and rarer ones are left out, as are null texts.
    """
    def run(batches):
        for batch in batches:
            found = Counter()
            for text in batch.column("text").to_pylist():
                found.update(LETTERS.findall(text or ""))
            words = [word.translate(LOWER) for word in found if len(word) >= min_letters]
            counts = [n for word, n in found.items() if len(word) >= min_letters]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts, pa.int64())], ["word", "n"])

    return (docs.select(F.col("text").cast("string")).mapInArrow(run, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


class Acceptors:
    """Minimal acceptors of sets of equally long words, in one pool of states.

    A state is a number; ``steps[state]`` maps a letter to the next state and to
    the number of words that earlier letters lead to. These numbers add up to a
    word's place in its sorted set.
    """

    def __init__(self):
        self.steps: list[dict[str, tuple[int, int]]] = [{}]
        self.sizes = [1]
        self.known: dict[tuple, int] = {(): 0}
        self.shared: dict[tuple[int, int], list[tuple[int, int]]] = {(0, 0): [(0, 0)]}

    def add(self, words: list[str]) -> int | None:
        """The first state of an acceptor of ``words``, which are sorted and distinct."""
        if not words:
            return None
        states = [0] * len(words)  # of the rest of each word, or of the first word of those that agree so far
        firsts = list(range(len(words)))
        common = [0] + [next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a)) for a, b in zip(words, words[1:])]
        for depth in range(len(words[0]) - 1, -1, -1):
            merged, steps = [], []
            for at in firsts:
                if common[at] < depth or not merged:
                    merged.append(at)
                    steps.append([])
                steps[-1].append((words[at][depth], states[at]))
            for at, taken in zip(merged, steps):
                states[at] = self._state(tuple(taken))
            firsts = merged
        return states[0]

    def _state(self, steps: tuple) -> int:
        state = self.known.get(steps)
        if state is None:
            state = self.known[steps] = len(self.steps)
            size, numbered = 0, {}
            for letter, after in steps:
                numbered[letter] = after, size
                size += self.sizes[after]
            self.steps.append(numbered)
            self.sizes.append(size)
        return state

    def in_common(self, a: int, b: int) -> list[tuple[int, int]]:
        """The words that both states accept, by their places in each."""
        found = self.shared.get((a, b))
        if found is None:
            found = self.shared[a, b] = []
            other = self.steps[b]
            for letter, (after, i) in self.steps[a].items():
                if letter in other:
                    to, j = other[letter]
                    found += [(i + x, j + y) for x, y in self.in_common(after, to)]
        return found

    def one_edit(self, short: int | None, long: int | None, at_end: bool) -> Iterator[tuple[bool, int, int]]:
        """Pairs of words one edit apart: (whether a letter is added, place, place).

        A letter is replaced within the words of ``short``, or added to give one
        of ``long``. Letters are added as late as possible, so each pair comes
        once; ``at_end`` allows one after the last letter.
        """
        waiting = [(short, long, 0, 0)] if short is not None else []
        while waiting:
            a, b, i, j = waiting.pop()
            here, there = self.steps[a], self.steps[b] if b is not None else {}
            for (x, p), (y, q) in combinations(here.values(), 2):
                yield from ((False, i + p + m, i + q + n) for m, n in self.in_common(x, y))
            for added, (after, q) in there.items():
                if a == after == 0 and at_end:
                    yield True, i, j + q
                for letter, (x, p) in here.items():
                    if letter != added and letter in self.steps[after]:
                        y, r = self.steps[after][letter]
                        yield from ((True, i + p + m, j + q + r + n) for m, n in self.in_common(x, y))
            for letter, (x, p) in here.items():
                y, q = there.get(letter, (None, 0))
                if x or y is not None:
                    waiting.append((x, y, i + p, j + q))


def nearest(members: list[tuple]) -> list[tuple]:
    """``(word, near words, most frequent near word, its n)`` for a group's words that have near ones.

    ``members`` are tuples of (rest that may differ, word, n), then the length of
    the shorter rests and whether a letter may be added at their end.
    """
    length, at_end = members[0][3:]
    ordered = sorted(members)
    sets = [[m for m in ordered if len(m[0]) == size] for size in (length, length + 1)]
    limit = sys.getrecursionlimit()
    sys.setrecursionlimit(max(limit, length * 2 + 1000))
    try:
        pool = Acceptors()
        starts = [pool.add([m[0] for m in part]) for part in sets]
        found: dict[str, list] = {}
        for added, i, j in pool.one_edit(*starts, at_end):
            pair = sets[0][i], sets[added][j]
            for (_, word, *_), (_, near, n, *_) in (pair, pair[::-1]):
                best = found.setdefault(word, [0, near, n])
                best[0] += 1
                if (-n, near) < (-best[2], best[1]):
                    best[1:] = near, n
    finally:
        sys.setrecursionlimit(limit)
    return [(word, *best) for word, best in found.items()]


def halved(groups: DataFrame) -> DataFrame:
    """Each row twice: grouped by the first half of ``rest``, and by the second.

    ``length`` is that of the group's shorter rests; the longer have one letter
    more. If the first halves agree, the rests' other halves may differ;
    otherwise the second halves agree and the edit is within the first.
    """
    half = F.expr("length div 2")
    part = lambda side, agreed, rest, length, at_end: F.struct(
        F.md5(F.concat("path", F.lit(side), agreed).cast("binary")).alias("path"), rest.alias("rest"),
        length.cast("int").alias("length"), at_end.alias("at_end"))
    first = part("<", F.expr("left(rest, length div 2)"), F.expr("substr(rest, length div 2 + 1)"),
                 F.col("length") - half, F.col("at_end"))
    second = part(">", F.expr("right(rest, length - length div 2)"),
                  F.expr("left(rest, char_length(rest) - length + length div 2)"), half, F.lit(False))
    return groups.select("word", "n", F.inline(F.array(first, second)))


def meeting_groups(words: DataFrame) -> DataFrame:
    """``word, n, path, rest, length, at_end``: groups in which all words one edit apart meet."""
    lengths = F.explode(F.array(F.char_length("word") - 1, F.char_length("word")))
    groups = halved(words.select("word", "n", lengths.alias("length"), F.col("word").alias("rest"), F.lit(True).alias("at_end"))
                    .withColumn("path", F.col("length").cast("string")))
    while True:
        groups = stored(groups, "spelling-groups")
        large = groups.where("length > 1").groupBy("path").count().where(F.col("count") > GROUP_WORDS).select("path")
        if large.isEmpty():
            return groups
        groups = groups.join(large, "path", "left_anti").select(groups.columns).union(
            halved(groups.join(large, "path", "left_semi")).select(groups.columns))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, form, form_n``: how many words are one edit away, and the most frequent."""
    def run(batches):
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        ready = []
        for _, members in groupby(rows, itemgetter(0)):
            members = [row[1:] for row in members]
            ready += nearest(members) if len(members) > 1 else []
            if len(ready) > 10_000:
                yield batch_of(ready)
                ready = []
        yield batch_of(ready)

    def batch_of(rows):
        columns = zip(*rows) if rows else ([], [], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, (pa.string(), pa.int64(), pa.string(), pa.int64()))], ["word", "n_near", "form", "form_n"])

    found = (meeting_groups(words).select("path", "rest", "word", "n", "length", "at_end")
             .repartition("path").sortWithinPartitions("path")
             .mapInArrow(run, "word string, n_near bigint, form string, form_n bigint"))
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", "best.form", (-F.col("best.order")).alias("form_n")))


def with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` with ``root``: where following ``form`` from word to word ends.

    Forms are at least twice as frequent as their words, so there are no
    circles. Each round doubles the steps taken; a word has few near words, so
    no key of the join is frequent.
    """
    reached = stored(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = stored(reached.join(further, "root", "left")
                       .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                       "spelling-roots")
        reached = after.select("word", "root")
        if after.where("moved").isEmpty():
            return forms.join(reached, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, min_letters: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Every word of the corpus with the more common spelling it is close to.

    ``docs`` needs ``text``; other columns are ignored. For words and counts see
    ``word_counts``. Words are near if they differ by one letter that is added,
    left out or replaced. A word's ``form`` is its most frequent near word (ties:
    the first in code-point order) if that is at least ``ratio`` (2 or more) times
    as frequent, else null; ``root`` follows forms to the last one and is the
    word itself if it has none. Returns ``word, form, root, n, n_near, form_n``;
    an empty table gives no rows, and repeated rows count each time.
    """
    words = stored(word_counts(docs, min_letters, min_count), "words")
    common = F.col("form_n") >= ratio * F.col("n")
    forms = stored(words.join(near_words(words), "word", "left").select(
        "word", F.when(common, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("form_n")).alias("form_n")), "spelling-forms")
    return with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")
