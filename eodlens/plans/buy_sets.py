"""Groups of securities that are common buys on the same days."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

from eodlens.operators.blocks import block_pairs
from eodlens.operators.calendar import day_numbers

# Tasks carry this module's functions by value, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_DAYS = 3
ONE_DAY_IN = 50  # of the days with common buys
BLOCK_SECURITIES = 512
SETS_PER_BATCH = 10_000


def frequent_pairs(block: pd.DataFrame, total: int, least: int) -> pd.DataFrame:
    """The pairs of one block pair bought together on enough days, and those days."""
    codes, blk = block["security_code"].to_numpy(), block["_blk"].to_numpy()
    bought = np.zeros((len(block), total), dtype=np.float32)
    for row, days in zip(bought, block["days"]):
        row[days] = 1
    left, right = (np.flatnonzero(blk == block[side].iat[0]) for side in ("_bi", "_bj"))
    i, j = np.nonzero(bought[left] @ bought[right].T >= least)
    pairs = [(*sorted((codes[a], codes[b])), np.flatnonzero(bought[a] * bought[b]))
             for a, b in zip(left[i], right[j]) if blk[a] != blk[b] or codes[a] < codes[b]]
    return pd.DataFrame(pairs, columns=["first", "second", "days"])


def larger_sets(items: tuple, names: np.ndarray, bought: np.ndarray, least: int) -> Iterator[tuple[tuple, int]]:
    """``items`` with each of ``names``, and all larger sets bought on enough days.
    ``bought`` has a row per name and a column per day on which all ``items`` were."""
    for k, name in enumerate(names):
        yield (*items, name), int(bought[k].sum())
        common = bought[k + 1:, bought[k]]
        enough = common.sum(axis=1) >= least
        if enough.any():
            yield from larger_sets((*items, name), names[k + 1:][enough], common[enough], least)


def common_buy_sets(common: DataFrame) -> DataFrame:
    """Every set of securities bought together on at least three days and 2 % of
    the days with common buys, and how much more often than chance.

    Securities are compared block by block to find the pairs bought together
    often enough. Only these, with their common days, are gathered by their first
    security and grown to larger sets, so a task holds one security's partners
    and never the lists of all days. ``lift`` is the set's share of days over the
    product of its securities' own shares.
    """
    days = day_numbers(common, "trade_date")
    total = days.count()
    least = max(MIN_DAYS, -(-total // ONE_DAY_IN))
    alone = (common.where("security_code IS NOT NULL").join(days, "trade_date").groupBy("security_code")
             .agg(F.collect_set(F.col("day_no") - 1).alias("days")).where(F.size("days") >= least)).checkpoint(eager=True)
    blocks = max(1, -(-alone.count() // BLOCK_SECURITIES))

    def pairs_of(block: pd.DataFrame) -> pd.DataFrame:
        return frequent_pairs(block, total, least)

    def grown(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, names, lists in zip(batch["first"], batch["names"], batch["lists"]):
                bought = np.zeros((len(names), total), dtype=bool)
                for row, found in zip(bought, lists):
                    row[found] = True
                sets = larger_sets((first,), np.asarray(names, dtype=object), bought, least)
                while some := list(islice(sets, SETS_PER_BATCH)):
                    yield pd.DataFrame(some, columns=["items", "days"])

    pairs = block_pairs(alone, "security_code", blocks).groupBy("_bi", "_bj").applyInPandas(
        pairs_of, "first STRING, second STRING, days ARRAY<INT>")
    partners = pairs.groupBy("first").agg(F.sort_array(F.collect_list(F.struct("second", "days"))).alias("with")).select(
        "first", F.col("with.second").alias("names"), F.col("with.days").alias("lists"))
    sets = alone.select(F.array("security_code").alias("items"), F.size("days").cast("bigint").alias("days")).union(
        partners.mapInPandas(grown, "items ARRAY<STRING>, days BIGINT")).select(
        F.array_join("items", " ").alias("securities"), F.size("items").alias("size"), "days", "items")
    support = F.col("days") / F.lit(total)
    own = alone.select(F.col("security_code").alias("item"), (F.size("days") / F.lit(total)).alias("own"))
    chance = (sets.select("securities", F.explode("items").alias("item")).join(own, "item")
              .groupBy("securities").agg(F.product("own").alias("chance")))
    return sets.join(chance, "securities").select(
        "securities", "size", "days", support.alias("support"),
        F.when(F.col("size") == 1, 1.0).otherwise(support / F.col("chance")).alias("lift"))
