"""Sampling a corpus to target shares of sources, languages and topics.

Documents are counted into cells of equal source, language and topic. Raking
(iterative proportional fitting) scales the cells' tokens until every margin
has its target share. The sample's size in tokens is set next, and each document
is kept with the probability that its cell then needs. No document is drawn
twice: cells with too few tokens for their share are kept whole.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from eodlens.llm.tables import stored

MARGINS = ["source", "lang", "topic"]
SCARCE = 0.01  # share of the wanted tokens whose cells may fall short


def n_tokens(text: Column) -> Column:
    """Words of a text, cut at ASCII white space; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def form_of(text: Column) -> Column:
    """A topic by form, for corpora without one: what kind of text a document is."""
    marks = F.length(text) - F.length(F.translate(text, "|{}<>=;#*$%&0123456789", ""))
    lines = F.length(text) - F.length(F.translate(text, "\n", "")) + 1
    return (F.when(F.coalesce(F.length(text), F.lit(0)) == 0, "empty")
            .when(marks * 20 > F.length(text), "tabular")
            .when(F.length(text) < 1000, "note")
            .when(F.length(text) > lines * 400, "prose")
            .otherwise("listing"))


def tempered(cells: DataFrame, margin: str, power: float) -> DataFrame:
    """Target shares of a margin: its own token shares, raised to ``power`` to lift small ones."""
    sums = cells.groupBy(margin).agg(F.sum("tokens").alias("tokens"))
    return sums.select(margin, F.pow(F.col("tokens").cast("double"), F.lit(power)).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], rounds: int = 20, tolerance: float = 1e-3) -> DataFrame:
    """Add ``wanted``, tokens by cell whose margins have the targets' shares.

    ``cells`` has the margins' columns and ``tokens`` > 0; each target has its
    margin's column and ``target``, in any unit. Rounds end when no margin's
    factor moves by more than ``tolerance``, or after ``rounds`` where
    targets contradict each other or the empty cells.
    """
    fitted = cells.withColumn("wanted", F.col("tokens") / F.lit(float(cells.agg(F.sum("tokens")).first()[0] or 1)))
    targets = {m: stored(t, "targets") for m, t in targets.items()}
    sums = {m: float(t.agg(F.sum("target")).first()[0] or 1) for m, t in targets.items()}
    for _ in range(rounds):
        fitted = fitted.withColumn("moved", F.lit(0.0))
        for margin, target in targets.items():
            factors = (fitted.groupBy(margin).agg(F.sum("wanted").alias("now")).join(target, margin)
                       .select(margin, (F.col("target") / sums[margin] / F.col("now")).alias("factor")))
            fitted = (fitted.join(factors, margin)
                      .withColumn("wanted", F.col("wanted") * F.col("factor"))
                      .withColumn("moved", F.greatest("moved", F.abs(F.col("factor") - 1))).drop("factor"))
        fitted = stored(fitted, "raked")
        if (fitted.agg(F.max("moved")).first()[0] or 0) <= tolerance:
            break
    return fitted.drop("moved")


def sample_size(raked: DataFrame) -> float:
    """Tokens of the largest sample that all cells but the scarcest can fill.

    Those hold SCARCE of the wanted tokens at most, so a few documents of a rare
    kind don't make the sample smaller. Rates are counted in steps of one percent.
    """
    rate = F.col("wanted") / F.col("tokens")
    steps = (raked.groupBy(F.floor(F.log(rate) * 100).alias("step"))
             .agg(F.max(rate).alias("rate"), F.sum("wanted").alias("wanted")).orderBy(F.desc("step")).collect())
    allowed = SCARCE * sum(s.wanted for s in steps)
    for step in steps:
        allowed -= step.wanted
        if allowed < 0:
            return 1 / step.rate
    return 1.0


def mixed_sample(docs: DataFrame, power: float = 0.9, topic: Column | None = None, seed: int = 0,
                 targets: dict[str, DataFrame] | None = None, tokens: int | None = None) -> DataFrame:
    """Keep documents so that tokens have target shares by source, language and topic.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other
    columns are ignored. ``topic`` is an expression over the documents'
    columns, by default :func:`form_of` the text. ``targets`` gives a frame
    (margin, target) for any of `source`, `lang` and `topic`; a missing one
    is the corpus's own share raised to ``power``. ``tokens`` is the size of the
    sample, by default :func:`sample_size`; cells that have less than their share
    of it are kept whole. Returns the kept documents:
    ``doc_id, source, lang, topic, n_tokens, probability``. Null languages and
    sources are kinds of their own, written as empty text. Documents without
    tokens weigh nothing and stay. Whether a document is kept depends on a
    hash of its id, text and ``seed``; repeated rows are kept or left together.
    """
    text = F.col("text")
    counted = stored(docs.select(
        F.col("doc_id").cast("bigint"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in MARGINS[:2]),
        (form_of(text) if topic is None else F.coalesce(topic.cast("string"), F.lit(""))).alias("topic"),
        n_tokens(text).alias("n_tokens"), F.xxhash64("doc_id", "text", F.lit(seed)).alias("draw")), "counted")
    cells = stored(counted.where("n_tokens > 0").groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")), "cells")
    own = {m: tempered(cells, m, power) for m in MARGINS}
    raked = rake(cells, own | (targets or {}))
    size = float(tokens) if tokens is not None else sample_size(raked)
    rates = raked.select(*MARGINS, F.least(F.lit(1.0), F.col("wanted") / F.col("tokens") * size).alias("probability"))
    drawn = (F.shiftrightunsigned("draw", 11) / F.lit(float(1 << 53)))
    return (counted.join(rates, MARGINS, "left")
            .withColumn("probability", F.when(F.col("n_tokens") == 0, 1.0).otherwise(F.coalesce("probability", F.lit(0.0))))
            .where(drawn < F.col("probability"))
            .select("doc_id", *MARGINS, "n_tokens", "probability"))
