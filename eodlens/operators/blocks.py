"""Comparing every row with every other, block by block."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def block_pairs(rows: DataFrame, key: str, blocks: int) -> DataFrame:
    """Deal rows by ``key`` into blocks and send each to all pairs of its block.

    Grouped by ``_bi`` and ``_bj``, every two rows meet in one group: those of
    block ``_bi`` on one side, those of ``_bj`` on the other, as ``_blk`` tells.
    """
    dealt = rows.withColumn("_blk", F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int"))
    others = dealt.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_other"))
    return others.select(*dealt.columns, F.least("_blk", "_other").alias("_bi"),
                         F.greatest("_blk", "_other").alias("_bj"))
