"""Licence notices in documents, found through their rarest words.

Each known notice is a run of words. The notice's rarest word over the whole
corpus is its anchor; the positions of anchors in a text, less the anchor's
offset in the notice, say where the notice would have to start, and there its
words are compared one by one. Texts are never searched word by word for
every notice. Longer notices may carry several key phrases that must all be
present.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Short names as they stand in texts: phrase and label.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Key phrases of longer public notices. A label needs all phrases of its row.
NOTICES = {
    "agpl": ["gnu affero general public license"],
    "apache-2.0": ["apache license version 2 0"],
    "bsd": ["redistribution and use in source and binary forms",
            "redistributions of source code must retain the above copyright notice"],
    "cc-by-nc": ["cc by nc"],
    "cc-by-nd": ["cc by nd"],
    "cc-by-sa": ["cc by sa"],
    "cc0": ["cc0 1 0 universal"],
    "gpl-3": ["gnu general public license version 3"],
    "isc": ["permission to use copy modify and or distribute this software for any purpose"],
    "lgpl": ["gnu lesser general public license"],
    "mit-notice": ["permission is hereby granted free of charge to any person obtaining a copy",
                   "the above copyright notice and this permission notice shall be included"],
    "mpl": ["mozilla public license"],
    "unlicense": ["free and unencumbered software released into the public domain"],
}


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def word_documents(docs: DataFrame, words: list[str]) -> dict[str, int]:
    """In how many documents each of a fixed list of words occurs."""
    found = F.array_intersect(words_of(F.col("text")), F.lit(words))
    rows = docs.select(F.explode(found).alias("word")).groupBy("word").count().collect()
    return {w: 0 for w in words} | {r["word"]: r["count"] for r in rows}


def scan_licenses(docs: DataFrame, names: dict[str, str] = NAMES,
                  notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """Licence names and notices in every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, a null
    text counts as empty. Returns a row per input row:

    ``n_words``; ``n_base``, the places where a phrase of ``names`` stands;
    ``first_word`` and ``last_word``, the least and greatest start of these
    (null without any); ``base_labels`` and ``labels``, sorted and
    comma-joined, the latter with the notices; ``score``, the share of the
    rarest found phrase's weight in the weight of the rarest phrase known,
    0 without any; and ``spans``, every place found as (label, start, length).
    """
    phrases = list(dict.fromkeys([*names, *(p for parts in notices.values() for p in parts)]))
    split = {p: p.split(" ") for p in phrases}
    vocabulary = sorted({w for parts in split.values() for w in parts})
    seen = word_documents(docs, vocabulary)
    total = docs.count()
    weight = {w: _idf(total, n) for w, n in seen.items()}
    rarity = {p: sum(weight[w] for w in split[p]) for p in phrases}
    anchor = {p: max(range(len(split[p])), key=lambda i: (weight[split[p][i]], -i)) for p in phrases}

    anchors = sorted({split[p][anchor[p]] for p in phrases})
    words = F.col("words")
    places = F.filter(F.transform(words, lambda w, i: F.when(w.isin(anchors), i)), lambda i: i.isNotNull())

    def starts(phrase: str) -> Column:
        """Where the phrase stands: postings of its anchor, shifted and verified."""
        parts, offset = split[phrase], anchor[phrase]

        def stands(i: Column) -> Column:
            return reduce(lambda a, b: a & b, (
                F.coalesce(F.get(words, i - offset + j) == w, F.lit(False))
                for j, w in sorted(enumerate(parts), key=lambda x: abs(x[0] - offset))))

        return F.transform(F.filter("places", stands), lambda i: i - offset)

    found = (docs.select("doc_id", words_of(F.col("text")).alias("words"))
             .withColumn("places", places)
             .select("doc_id", F.size("words").cast("bigint").alias("n_words"),
                     F.when(F.size("places") > 0, F.struct(*(
                         starts(p).alias(f"p{k}") for k, p in enumerate(phrases)))).alias("at")))

    def at(phrase: str) -> Column:
        return F.coalesce(F.col(f"at.p{phrases.index(phrase)}"), F.array().cast("array<int>"))

    def has(phrase: str) -> Column:
        return F.size(at(phrase)) > 0

    def joined(tests: list[tuple[str, Column]]) -> Column:
        found_labels = F.array(*(F.when(test, F.lit(label)) for label, test in tests))
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(found_labels))), ",")

    base = F.concat(*(at(p) for p in names))
    base_tests = [(label, has(p)) for p, label in names.items()]
    more_tests = [(label, reduce(lambda a, b: a & b, map(has, parts))) for label, parts in notices.items()]
    top = max(rarity.values()) or 1.0
    label_of = {p: label for label, parts in notices.items() for p in parts} | names

    def spans(phrase: str) -> Column:
        return F.transform(at(phrase), lambda i: F.struct(
            F.lit(label_of[phrase]).alias("label"), i.alias("start"), F.lit(len(split[phrase])).alias("length")))

    return found.select(
        "doc_id", "n_words", F.size(base).cast("bigint").alias("n_base"),
        F.array_min(base).cast("bigint").alias("first_word"),
        F.array_max(base).cast("bigint").alias("last_word"),
        joined(base_tests).alias("base_labels"), joined(base_tests + more_tests).alias("labels"),
        F.greatest(*(F.when(has(p), F.lit(rarity[p] / top)).otherwise(F.lit(0.0)) for p in phrases)).alias("score"),
        F.array_sort(F.concat(*map(spans, phrases))).alias("spans"))


def _idf(documents: int, having: int) -> float:
    from math import log
    return log((documents + 1) / (having + 0.5))
