"""Futures open-interest reports over ``futures_positions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from eodlens.operators.cleaning import product_filter
from eodlens.plans.page_ingest import MAIN_INDEX_FUTURE


def futures_open_interest(positions: DataFrame, product: str = MAIN_INDEX_FUTURE) -> DataFrame:
    """Per day, net open interest (lots and value) of dealers, trusts and
    foreign investors in one product, matched exactly."""
    return product_filter(positions, product).select(
        "trade_date", "investor", "net_oi_lots", "net_oi_value")


def futures_oi_changes(positions: DataFrame) -> DataFrame:
    """Day-over-day change of net open interest per product and investor
    class; gaps (quarantined days) bridge to the last available day."""
    w = Window.partitionBy("product", "investor").orderBy("trade_date")
    prev_date = F.lag("trade_date").over(w)
    return positions.select(
        "trade_date", "product", "investor", "net_oi_lots",
        prev_date.alias("prev_trade_date"),
        (F.col("net_oi_lots") - F.lag("net_oi_lots").over(w)).cast("bigint").alias("change_lots"),
        (F.col("net_oi_value") - F.lag("net_oi_value").over(w)).cast("bigint").alias("change_value"))
