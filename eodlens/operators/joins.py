"""Join operators: the flows equi-join and as-of (point-in-time) lookups.

As-of lookups are written without range joins: a range predicate makes
Spark compare every pair of rows sharing a key (or plan a nested loop), so
instead either the few candidate dates are exploded and equi-joined, or
both sides are unioned and the latest earlier value is carried forward with
a window in one sort per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def join_flows(left: DataFrame, right: DataFrame,
               keys: Sequence[str] = ("trade_date", "security_code")) -> DataFrame:
    """Inner equi-join of two flow lists, keeping the left list's name.

    Duplicate keys multiply (two by two gives four), like any equi-join.
    """
    right = right.drop("security_name") if "security_name" in right.columns else right
    return left.join(right, list(keys), "inner")


def latest_within(as_of: DataFrame, as_of_col: str, dates: DataFrame, date_col: str,
                  window_days: int, out_col: str | None = None) -> DataFrame:
    """For each ``as_of`` row, the latest ``date_col`` value d with
    ``as_of - (window_days - 1) <= d <= as_of``, NULL when none.

    Each as_of explodes into its ``window_days`` candidate dates, which are
    equi-joined to the distinct dates and reduced with ``max``: a hash join
    and a partial aggregation, never a nested loop.
    """
    out_col = out_col or date_col
    candidates = as_of.select(
        F.col(as_of_col),
        F.explode(F.sequence(F.date_sub(F.col(as_of_col), window_days - 1),
                             F.col(as_of_col))).alias("_candidate"))
    hits = dates.select(F.col(date_col).alias("_candidate")).distinct()
    found = (candidates.join(hits, "_candidate", "inner")
             .groupBy(as_of_col).agg(F.max("_candidate").alias(out_col)))
    return as_of.join(found, as_of_col, "left")


def carry_forward_asof(events: DataFrame, facts: DataFrame, key: str, event_time: str,
                       fact_time: str, fact_cols: Sequence[str],
                       fact_tiebreak: Sequence[str] = ()) -> DataFrame:
    """Point-in-time join: attach to each event the key's latest fact with
    ``fact_time <= event_time`` (ties broken by ``fact_tiebreak``, larger
    wins), or NULLs when there is none.

    Both sides are unioned per key and ordered by time, facts before events
    at equal times; ``last(..., ignorenulls=True)`` then carries the latest
    fact forward. Work is one shuffle by key and one sort, linear in the
    rows of the key, however many facts and events a key has.
    """
    ev_cols = events.columns
    fact_struct = F.struct(*[F.col(c) for c in fact_cols])
    ev = events.select(*[F.col(c) for c in ev_cols],
                       F.col(key).alias("_k"), F.col(event_time).cast("date").alias("_t"),
                       F.lit(1).alias("_kind"), F.lit(None).cast(facts.select(fact_struct.alias("s")).schema[0].dataType).alias("_fact"),
                       *[F.lit(None).alias(f"_tb{i}") for i, _ in enumerate(fact_tiebreak)])
    fa = facts.select(*[F.lit(None).cast(events.schema[c].dataType).alias(c) for c in ev_cols],
                      F.col(key).alias("_k"), F.col(fact_time).cast("date").alias("_t"),
                      F.lit(0).alias("_kind"), fact_struct.alias("_fact"),
                      *[F.col(c).alias(f"_tb{i}") for i, c in enumerate(fact_tiebreak)])
    both = ev.unionByName(fa)
    order = [F.col("_t"), F.col("_kind")] + [F.col(f"_tb{i}").asc_nulls_first()
                                             for i, _ in enumerate(fact_tiebreak)]
    w = (Window.partitionBy("_k").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = both.withColumn("_asof", F.last("_fact", ignorenulls=True).over(w))
    out = carried.where(F.col("_kind") == 1)
    return out.select(*[F.col(c) for c in ev_cols],
                      *[F.col("_asof")[c].alias(c if c not in ev_cols else f"fact_{c}")
                        for c in fact_cols])
