"""Document statistics and the documents whose statistics don't belong.

Simple counts give fixed rules. Beyond these, every document's transformed
statistics are a point, and the points of one language and source have a
robust centre and covariance: those of the three quarters of its documents
that lie closest together (minimum covariance determinant, found by repeated
concentration steps over all documents). Documents far from their centre in
Mahalanobis distance are rejected, however many of them there are.
"""

from __future__ import annotations

from functools import reduce
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from eodlens.llm.tables import stored
from eodlens.llm.text_bytes import Words, shingles, slices, utf8

SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

FEATURES = 4          # see `features`
CORE_SHARE = 0.75     # of a group's documents, for its centre and covariance
STEPS = 4             # concentration steps
PRIOR_DOCUMENTS = 50  # weight of the whole corpus in each group's estimate
FLOOR = 0.1           # standard deviation that is added to every feature's own
CHANCE = 1e-8         # of rejecting a document whose features are normal


def repeated_words(hashes: np.ndarray, bounds: np.ndarray) -> list[int]:
    """Per row, the words inside three-word runs that the row has twice or more."""
    runs, cuts = shingles(hashes, bounds, 3)
    out = []
    for first, last, a, b in zip(bounds, bounds[1:], cuts, cuts[1:]):
        if last - first < 4:
            out.append(0)
            continue
        _, which, times = np.unique(runs[a:b], return_inverse=True, return_counts=True)
        at = np.flatnonzero(times[which] > 1)
        covered = np.zeros(last - first, bool)
        for shift in range(3):
            covered[at + shift] = True
        out.append(int(covered.sum()))
    return out


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\v\f")]
    return len(lines) - len(set(lines))


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the counts of every document's whole text."""
    def run(batches):
        for batch in batches:
            raw, offsets = utf8(batch.column("text"))
            counts = {name: [] for name in COUNTS}
            for first, last in slices(offsets):
                at = offsets[first:last + 1]
                part, at = raw[at[0]:at[-1]], at - at[0]
                found = Words(part, at)
                per_row = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[at]).tolist()
                counts["n_words"] += np.diff(found.bounds).tolist()
                counts["word_chars"] += per_row(found.inside & ((part & 0xC0) != 0x80))
                counts["n_symbols"] += per_row(SYMBOLS[part])
                counts["n_repeat_words"] += repeated_words(found.hashes(), found.bounds)
            counts["n_dup_lines"] = [repeated_lines(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "lang", "source")),
                 *(pa.array(counts[c], pa.int64()) for c in COUNTS)],
                names=["doc_id", "lang", "source", *COUNTS])

    columns = [F.col("doc_id").cast("bigint"), *(F.col(c).cast("string") for c in ("text", "lang", "source"))]
    return docs.select(*columns).mapInArrow(
        run, "doc_id bigint, lang string, source string, " + ", ".join(f"{c} bigint" for c in COUNTS))


def features() -> list[Column]:
    """Word length, symbols, repeated lines and repeated words, on scales that are near normal."""
    words = F.col("n_words") + 1
    return [F.log((F.col("word_chars") + 5) / words), F.log1p(F.col("n_symbols") * 10 / words),
            F.sqrt(F.col("n_dup_lines") * 10 / words), F.sqrt(F.col("n_repeat_words") / words)]


def _moments() -> list[Column]:
    xs = [F.col(f"x{i}") for i in range(FEATURES)]
    return [F.count("*").alias("n"), F.array(*(F.avg(x) for x in xs)).alias("centre"),
            F.array(*(F.covar_pop(x, y) for x in xs for y in xs)).alias("spread")]


def _inverse(estimates: DataFrame) -> DataFrame:
    """Add ``inverse``, of the covariance with a floor under its variances."""
    def run(batches):
        for pdf in batches:
            spread = np.array(pdf.spread.tolist(), float).reshape(-1, FEATURES, FEATURES)
            pdf["inverse"] = list(np.linalg.inv(spread + np.eye(FEATURES) * FLOOR**2).reshape(-1, FEATURES**2))
            yield pdf
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in estimates.schema)
    return estimates.mapInPandas(run, f"{schema}, inverse array<double>")


def _with(points: DataFrame, table: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Add a group table's columns to its points; without keys it has one row."""
    if keys:
        return points.join(table.select(*keys, *columns), keys)
    row = table.first()
    literal = lambda v: F.array(*map(F.lit, v)) if isinstance(v, list) else F.lit(v)
    return points.withColumns({c: literal(row[c]) for c in columns})


def _distance() -> Column:
    """Squared Mahalanobis distance of x0.. from ``centre`` under ``inverse``."""
    apart = [F.col(f"x{i}") - F.col("centre")[i] for i in range(FEATURES)]
    return reduce(lambda a, b: a + b, (apart[i] * apart[j] * F.col("inverse")[i * FEATURES + j]
                                       for i in range(FEATURES) for j in range(FEATURES)))


def robust_estimates(points: DataFrame, keys: list[str], prior: DataFrame | None = None) -> DataFrame:
    """Minimum-covariance-determinant ``centre``, ``spread`` and ``inverse`` per key.

    The start is the coordinates' medians and median deviations; each step
    takes the moments of the CORE_SHARE of a group's points that are nearest
    under the last estimate. With ``prior`` (one row), every group's moments
    are averaged with it at the weight of PRIOR_DOCUMENTS documents, so small
    groups need no other rule.
    """
    middle = points.groupBy(*keys).agg(F.array(*(
        F.percentile_approx(f"x{i}", 0.5, 1000) for i in range(FEATURES))).alias("centre"))
    away = _with(points, middle, keys, ["centre"]).groupBy(*keys).agg(
        F.first("centre").alias("centre"), F.array(*(
            F.percentile_approx(F.abs(F.col(f"x{i}") - F.col("centre")[i]), 0.5, 1000)
            for i in range(FEATURES))).alias("deviation"))
    diagonal = [F.pow(F.col("deviation")[i] * 1.4826 + FLOOR, F.lit(-2)) if i == j else F.lit(0.0)
                for i in range(FEATURES) for j in range(FEATURES)]
    estimate = stored(away.select(*keys, "centre", F.array(*diagonal).alias("inverse")), "estimates")
    for _ in range(STEPS):
        placed = _with(points, estimate, keys, ["centre", "inverse"]).withColumn("d", _distance())
        limit = placed.groupBy(*keys).agg(F.percentile_approx("d", CORE_SHARE, 1000).alias("limit"))
        core = _with(placed.drop("centre", "inverse"), limit, keys, ["limit"]).where("d <= `limit`")
        moments = core.groupBy(*keys).agg(*_moments())
        if prior is not None:
            own = F.col("n") / (F.col("n") + PRIOR_DOCUMENTS)
            row = prior.first()
            blend = lambda column, values: F.zip_with(
                column, F.array(*map(F.lit, values)), lambda a, b: a * own + b * (1 - own)).alias(column)
            moments = moments.select(*keys, "n", blend("centre", row["centre"]), blend("spread", row["spread"]))
        estimate = stored(_inverse(moments), "estimates")
    return estimate


def cutoff(share: float) -> float:
    """The squared distance that a normal point of four features exceeds with chance ``share``."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if exp(-middle / 2) * (1 + middle / 2) > share else (low, middle)
    return low


def quality_verdicts(docs: DataFrame, min_words: int = 50, max_repeated_percent: int = 50,
                     chance: float = CHANCE) -> DataFrame:
    """Counts, fixed rules and outlier verdict of every document.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other
    columns are ignored. Words are cut at ASCII white space; a null text has
    none. Returns one row per input row: ``doc_id, n_words``, ``word_chars``
    (characters in words), ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines``
    (lines equal to an earlier one), ``n_repeat_words`` (words in three-word
    runs that occur twice or more), ``base_failed`` (too few words, or too
    many of them repeated), ``kept`` and ``distance``, the squared Mahalanobis
    distance from the document's language and source. Documents with null
    language or source form groups of their own. Documents that fail the
    fixed rules take no part in the estimates; ``distance`` is null when no
    document of a group passes them.
    """
    counts = text_counts(docs).withColumn("base_failed", (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")))
    keys = ["lang_key", "source_key"]
    points = stored(counts.select(
        "doc_id", *COUNTS, "base_failed", *(x.alias(f"x{i}") for i, x in enumerate(features())),
        *(F.concat(F.lit("="), F.col(c)).alias(k) for c, k in zip(["lang", "source"], keys)))
        .fillna("", keys), "points")
    usable = points.where("NOT base_failed")
    if usable.isEmpty():
        judged = points.withColumn("distance", F.lit(None).cast("double"))
    else:
        estimates = robust_estimates(usable, keys, prior=robust_estimates(usable, []))
        judged = (points.join(estimates.select(*keys, "centre", "inverse"), keys, "left")
                  .withColumn("distance", _distance()))
    return judged.select(
        "doc_id", *COUNTS, "base_failed",
        F.coalesce(~F.col("base_failed") & (F.col("distance") <= cutoff(chance)), F.lit(False)).alias("kept"),
        "distance")
