"""The value screen over the fundamentals history, now and point-in-time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from eodlens.operators.calendar import day_numbers
from eodlens.operators.cleaning import keep_latest, threshold_condition, threshold_filter
from eodlens.operators.joins import carry_forward_asof
from eodlens.operators.ranking import rank_within

# The value screen: EPS growth above 10%, ROE above 15%, P/E below 20 and
# P/B below 2, all strict; NULL and NaN fail; EPS is shown but not tested.
VALUE_SCREEN = [("eps_growth", ">", 0.1), ("roe", ">", 0.15), ("pe", "<", 20.0), ("pb", "<", 2.0)]


def passes_screen(rules=VALUE_SCREEN):
    return threshold_condition(rules)


def latest_fundamentals(funds: DataFrame) -> DataFrame:
    """Each security's row of the latest publication (ties: larger file)."""
    return keep_latest(funds, ["security_code"],
                       [F.col("published_on").desc(), F.col("file_id").desc()])


def value_screen(funds: DataFrame, rules=VALUE_SCREEN) -> DataFrame:
    """Securities whose latest fundamentals pass the screen, whole rows."""
    latest = latest_fundamentals(funds)
    return threshold_filter(latest, rules).select(
        "security_code", "security_name", "eps", "eps_growth", "roe", "pe", "pb",
        "published_on", "file_id")


def value_screen_history(funds: DataFrame, rules=VALUE_SCREEN) -> DataFrame:
    """The screen re-run as of every publication date D: per security, the
    row of the latest publication on or before D (ties: larger file_id).

    Without a cross join of dates and securities: publication dates are
    numbered (a small, date-bounded table); each security's row is valid
    from its date's number up to the number before its next row's, and is
    exploded over exactly those numbers. Work is proportional to the
    output.
    """
    per_day = keep_latest(funds, ["security_code", "published_on"], [F.col("file_id").desc()])
    dates = day_numbers(funds, "published_on", "_d")
    last_no = dates.agg(F.max("_d")).first()[0] or 0
    numbered = per_day.join(dates, "published_on", "inner")
    w = Window.partitionBy("security_code").orderBy("_d")
    spans = numbered.withColumn("_until", F.coalesce(F.lead("_d").over(w) - 1, F.lit(last_no)))
    passing = spans.where(passes_screen(rules))
    exploded = passing.select("*", F.explode(F.sequence("_d", "_until")).alias("_asof_no"))
    as_of = dates.select(F.col("_d").alias("_asof_no"), F.col("published_on").alias("as_of"))
    out = exploded.join(as_of, "_asof_no", "inner")
    return out.select("as_of", "security_code", "eps_growth", "roe", "pe", "pb", "file_id")


def screen_entries_exits(history: DataFrame, funds: DataFrame) -> DataFrame:
    """Securities entering or leaving the screen between consecutive
    publication dates, from the per-date pass list."""
    dates = day_numbers(funds, "published_on", "_d").withColumnRenamed("published_on", "as_of")
    last_no = dates.agg(F.max("_d")).first()[0] or 0
    numbered = history.select("as_of", "security_code").join(dates, "as_of", "inner")
    w = Window.partitionBy("security_code").orderBy("_d")
    staged = (numbered.withColumn("_prev", F.lag("_d").over(w))
                      .withColumn("_next", F.lead("_d").over(w))
                      .withColumn("_last", F.lit(last_no)))
    entries = staged.where((F.col("_d") > 1)
                           & (F.col("_prev").isNull() | (F.col("_prev") != F.col("_d") - 1))).select(
        "security_code", F.col("_d").alias("_at"), F.lit("entry").alias("change"))
    exits = staged.where((F.col("_d") < F.col("_last"))
                         & (F.col("_next").isNull() | (F.col("_next") != F.col("_d") + 1))).select(
        "security_code", (F.col("_d") + 1).alias("_at"), F.lit("exit").alias("change"))
    changes = entries.unionByName(exits)
    at = dates.select(F.col("_d").alias("_at"), "as_of")
    prev = dates.select((F.col("_d") + 1).alias("_at"), F.col("as_of").alias("prev_as_of"))
    return (changes.join(at, "_at", "inner").join(prev, "_at", "inner")
            .select("as_of", "security_code", "change", "prev_as_of"))


def screened_common_buys(common: DataFrame, funds: DataFrame, rules=VALUE_SCREEN) -> DataFrame:
    """Common buys of securities passing the screen on the fundamentals
    published by that day (point-in-time, no look-ahead), re-ranked."""
    per_day = keep_latest(funds, ["security_code", "published_on"], [F.col("file_id").desc()])
    facts = per_day.select("security_code", "published_on", "file_id", "eps_growth", "roe", "pe", "pb")
    joined = carry_forward_asof(
        common.drop("rank"), facts, key="security_code", event_time="trade_date",
        fact_time="published_on", fact_cols=["published_on", "eps_growth", "roe", "pe", "pb"])
    kept = joined.where(F.col("published_on").isNotNull() & passes_screen(rules))
    ranked = rank_within(kept, ["trade_date"], [F.col("trust_net").desc(), F.col("security_code").asc()])
    return ranked.select("trade_date", "security_code", "security_name", "foreign_net", "trust_net",
                         "rank", "published_on")
