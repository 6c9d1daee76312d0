"""Row filters and the choice of the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from eodlens.functions.numbers import finite_or_null


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first by ``order`` (give descending columns).

    Written as ``row_number() == 1`` so Spark plans a WindowGroupLimit that
    trims each key to one row *before* the shuffle as well as after it; a
    key repeated many times costs one row per map partition on the wire.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_keep_rank", F.row_number().over(w))
              .where(F.col("_keep_rank") == 1)
              .drop("_keep_rank"))


def nonzero_filter(df: DataFrame, c: str) -> DataFrame:
    """Drop rows whose value is NULL or zero."""
    return df.where(F.col(c).isNotNull() & (F.col(c) != 0))


def product_filter(df: DataFrame, product: str, c: str = "product") -> DataFrame:
    """Keep rows of one product, matched exactly."""
    return df.where(F.col(c) == F.lit(product))


def threshold_filter(df: DataFrame, rules: Sequence[tuple[str, str, float]]) -> DataFrame:
    """Keep rows passing every ``(column, op, constant)`` rule.

    NaN is turned into NULL first, so a NaN or NULL fails the rule (Spark
    orders NaN above every number, which would let ``NaN > 0.15`` pass).
    """
    return df.where(threshold_condition(rules))


def threshold_condition(rules: Sequence[tuple[str, str, float]]) -> Column:
    ops = {">": Column.__gt__, ">=": Column.__ge__, "<": Column.__lt__,
           "<=": Column.__le__, "==": Column.__eq__}
    cond = F.lit(True)
    for name, op, value in rules:
        cond = cond & F.coalesce(ops[op](finite_or_null(F.col(name).cast("double")), F.lit(value)),
                                 F.lit(False))
    return cond


def require_element(rows: DataFrame, elements: str, tag: str) -> DataFrame:
    """Keep parsed HTML rows holding at least one element with ``tag``."""
    return rows.where(F.exists(F.col(elements), lambda e: e["tag"] == F.lit(tag)))
