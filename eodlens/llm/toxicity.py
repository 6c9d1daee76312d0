"""Toxic documents, found by a learned lexicon that tolerates misspelling.

From labelled documents come the words, and the word stems, that occur in
toxic texts and hardly in others. All of them stand in one trie. A text's
words run through the trie together with Levenshtein automata of one edit, so
a wrong, missing or added letter doesn't hide a word; stems match whatever ends follow. Misspellings that harmless texts use as words
of their own don't count. Each find counts by its weight and by its context:
inside quotation marks it counts for less than as plain speech. A logistic
regression over these sums gives the score.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log
from zlib import crc32

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, functions as F

from eodlens.llm.tables import stored

WORD = re.compile(r"[^\W_]+")
QUOTES = '"“”„«»'
QUOTED_SHARE = 0.25     # of a find's weight, inside quotation marks
CONTEXT = 80            # characters to either side in which a quotation opens and closes
FUZZY_LETTERS = 5       # words of fewer letters must match exactly
STEM_LETTERS = range(4, 9)
REMEMBERED = 500_000    # looked-up words that a task keeps at a time
FLUSH = 300_000


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, toxic, clean, contexts``: labelled texts of either kind with the word.

    ``contexts`` has a bit for each kind (a hash) of word that follows in toxic
    texts: copies of one text repeat a word often, but in one context.
    """
    names = ["word", "toxic", "clean", "contexts"]

    def run(batches):
        toxic, clean, contexts = Counter(), Counter(), {}

        def rows():
            words = list(toxic.keys() | clean.keys())
            return pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array([toxic[w] for w in words], pa.int64()),
                 pa.array([clean[w] for w in words], pa.int64()),
                 pa.array([contexts.get(w, 0) for w in words], pa.int64())], names=names)

        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = WORD.findall((text or "").lower())
                (toxic if label else clean).update(set(words))
                if label:
                    for word, after in zip(words, [*words[1:], ""]):
                        contexts[word] = contexts.get(word, 0) | 1 << crc32(after.encode()) % 63
                if len(toxic) + len(clean) > FLUSH:
                    yield rows()
                    toxic, clean, contexts = Counter(), Counter(), {}
        yield rows()

    return (texts.mapInArrow(run, "word string, toxic bigint, clean bigint, contexts bigint").groupBy("word")
            .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.bit_or("contexts").alias("contexts")))


def learn_lexicon(texts: DataFrame, size: int = 2000, least: int = 3, least_contexts: int = 3,
                  odds: float = 3.0) -> dict[str, float]:
    """Words and stems (`stem*`) of toxic texts with their log-odds weights.

    ``texts`` has ``text`` and ``toxic`` (0 or 1). At most ``size`` words and
    as many stems are kept, those of the most toxic texts first.
    """
    totals = texts.groupBy("toxic").count().collect()
    toxic, clean = (sum(r["count"] for r in totals if r["toxic"] == k) for k in (1, 0))
    if not toxic:
        return {}
    least = max(least, toxic // 200)
    words = stored(word_counts(texts), "words")
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))

    def best(table: DataFrame, name: str) -> list:
        varied = F.bit_count("contexts") >= F.greatest(F.lit(least_contexts), F.least(F.lit(16), F.col("toxic") / 2))
        return (table.withColumn("weight", weight)
                .where((F.col("toxic") >= least) & (F.col("weight") >= odds) & varied)
                .orderBy(F.desc("toxic"), name).limit(size).collect())

    lexicon = {r["word"]: r["weight"] for r in best(words, "word")}
    ends = F.array(*(F.when(F.length("word") > n, F.substring("word", 1, n)) for n in STEM_LETTERS))
    stems = (words.select(F.explode(F.array_compact(ends)).alias("stem"), "toxic", "clean", "contexts")
             .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"),
                                  F.bit_or("contexts").alias("contexts"), F.max("toxic").alias("most"),
                                  F.count_if(F.col("toxic") > 0).alias("forms"))
             .where("forms >= 4 AND 2 * most <= toxic"))  # more than one word and its misprints
    kept: dict[str, float] = {}
    for row in sorted(best(stems, "stem"), key=lambda r: len(r["stem"])):
        if not any(row["stem"][:n] in kept for n in STEM_LETTERS):
            kept[row["stem"]] = row["weight"]
    lexicon = {w: x for w, x in lexicon.items() if not any(w[:n] in kept for n in STEM_LETTERS)}
    return lexicon | {f"{s}*": x for s, x in kept.items()}


class Lexicon:
    """The lexicon's trie, walked by words with up to one edit.

    A state is the set of (trie node, edits so far) that a word's beginning
    can reach; states and their transitions are made when first needed.
    """

    def __init__(self, weights: dict[str, float]):
        self.children: list[dict[str, int]] = [{}]
        self.word: dict[int, tuple[str, float]] = {}
        self.stem: dict[int, tuple[str, float]] = {}
        for entry, weight in weights.items():
            node = 0
            for char in entry.rstrip("*"):
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                node = self.children[node][char]
            (self.stem if entry.endswith("*") else self.word)[node] = (entry, weight)
        self.states: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.start = self._state({(0, 0)})

    def _state(self, reached: set[tuple[int, int]]) -> int:
        reached = reached | {(child, 1) for node, edits in reached if edits == 0
                             for child in self.children[node].values()}  # a letter left out
        key = frozenset((n, e) for n, e in reached if e == 0 or (n, 0) not in reached)
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(key)
            self.moves.append({})
        return self.states[key]

    def _move(self, state: int, char: str) -> int:
        after = set()
        for node, edits in self.sets[state]:
            if char in self.children[node]:
                after.add((self.children[node][char], edits))
            if edits == 0:
                after.add((node, 1))  # a letter too many
                after |= {(child, 1) for child in self.children[node].values()}  # another letter
        self.moves[state][char] = made = self._state(after) if after else -1
        return made

    def find(self, word: str) -> tuple[str, float, int] | None:
        """The entry that a lower-case word matches, its weight and the edits."""
        node = 0
        for char in word:
            node = self.children[node].get(char, -1)
            if node < 0:
                break
            if node in self.stem:
                return (*self.stem[node], 0)
        if node in self.word:
            return (*self.word[node], 0)
        if len(word) < FUZZY_LETTERS:
            return None
        state = self.start
        for char in word:
            moves = self.moves[state]
            state = moves[char] if char in moves else self._move(state, char)
            if state < 0:
                return None
        ends = [self.word[node] for node, _ in self.sets[state]
                if node in self.word and len(self.word[node][0]) >= FUZZY_LETTERS]
        return (*max(ends, key=lambda x: (x[1], x[0])), 1) if ends else None


def quoted(text: str, start: int, end: int) -> bool:
    """Whether a quotation that is open at ``start`` closes after ``end``."""
    before, after = text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]
    return sum(map(before.count, QUOTES)) % 2 == 1 and any(q in after for q in QUOTES)


def evidence(docs: DataFrame, keys: list[str], weights: dict[str, float], harmless: set[str]) -> DataFrame:
    """``keys`` and ``found``, the summed weights of each text's finds."""
    shared = docs.sparkSession.sparkContext.broadcast((weights, harmless))

    def run(batches):
        weights, harmless = shared.value
        lexicon, known = Lexicon(weights), {}
        for batch in batches:
            sums = []
            for text in batch.column("text").to_pylist():
                total, lower = 0.0, (text or "").lower()
                words = set(WORD.findall(lower))
                if len(known) > REMEMBERED:
                    known = {}
                for word in words.difference(known):
                    known[word] = None if word in harmless else lexicon.find(word)
                if any(map(known.__getitem__, words)):
                    for match in WORD.finditer(lower):
                        if hit := known.get(match[0]):
                            total += hit[1] * (QUOTED_SHARE if quoted(lower, *match.span()) else 1.0)
                sums.append(total)
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keys), pa.array(sums, pa.float64())],
                                             names=[*keys, "found"])

    schema = ", ".join(f"`{k}` {docs.schema[k].dataType.simpleString()}" for k in keys)
    return docs.select(*keys, "text").mapInArrow(run, f"{schema}, found double")


def harmless_neighbours(texts: DataFrame, weights: dict[str, float], size: int = 20_000) -> set[str]:
    """Words one edit from the lexicon that texts without toxicity use."""
    lexicon = Lexicon(weights)

    def run(batches):
        for pdf in batches:
            yield pdf[[(hit := lexicon.find(w)) is not None and hit[2] == 1 for w in pdf.word]]

    near = word_counts(texts).where("clean > 0").mapInPandas(run, "word string, toxic bigint, clean bigint, contexts bigint")
    return {r["word"] for r in near.orderBy(F.desc("clean"), "word").limit(size).collect()}


def score_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = 20_000) -> DataFrame:
    """Toxicity of every document, learned from ``labels`` (doc_id, toxic).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and
    only the text is scored. One document in five, by crc32 of its id, is held
    out of learning. Of the others, about ``fit_rows`` labelled ones (chosen
    by a hash of the id) are used. Returns one row per input row: ``doc_id,
    held_out, score, predicted``. Null and empty texts get the score of a text
    without finds; without labels of both kinds, the score follows the
    labels' smoothed share. Rows without id are scored and not held out.
    """
    part = F.crc32(F.col("doc_id").cast("string")) % 5
    usable = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL")
              .select(F.col("doc_id").cast("bigint"), (F.col("toxic") > 0).cast("int").alias("toxic"))
              .where(part != 0))
    share = min(1.0, fit_rows / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    sample = stored(texts.join(chosen, "doc_id").select("text", "toxic"), "labelled")
    weights = learn_lexicon(sample)
    harmless = harmless_neighbours(sample, weights) if weights else set()
    slope, level = _fit(sample, weights, harmless)
    found = evidence(texts, ["doc_id"], weights, harmless)
    score = 1 / (1 + F.exp(-(F.log1p("found") * slope + level)))
    return found.select("doc_id", F.coalesce(part == 0, F.lit(False)).alias("held_out"), score.alias("score"),
                        (score >= 0.5).cast("int").alias("predicted"))


def _fit(sample: DataFrame, weights: dict[str, float], harmless: set[str]) -> tuple[float, float]:
    """Slope and level of the logistic curve over the logarithm of the finds' weight."""
    counts = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not weights or len(counts) < 2:
        toxic = counts.get(1, 0)
        return 1.0, log((toxic + 0.5) / (sum(counts.values()) - toxic + 1.5))
    points = stored(evidence(sample, ["toxic"], weights, harmless)
                    .select("toxic", F.array(F.log1p("found")).alias("x")), "evidence")
    model = LogisticRegression(labelCol="toxic", regParam=1e-3, maxIter=50).fit(
        points.select("toxic", array_to_vector("x").alias("features")))
    return max(0.0, float(model.coefficients[0])), float(model.intercept)
