"""The research table: everything known about a security on each trading day."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from eodlens.functions.text import strip_ws
from eodlens.operators.joins import carry_forward_asof

VALUATION = ["eps", "eps_growth", "roe", "pe", "pb", "published_on"]


def security_day_panel(flows: DataFrame, summary: DataFrame, funds: DataFrame, master: DataFrame) -> DataFrame:
    """One row per flow row, with sector, price, volume and the valuation known that day.

    The valuation comes whole from the security's latest publication up to the
    day (of several on one date, the file with the larger id), so a later
    publication never changes an earlier day. What has no match is NULL.
    """
    sector = strip_ws("sector")
    sectors = master.select("security_code", F.when(sector != "", sector).alias("sector"))
    prices = summary.select("trade_date", "security_code", "close", "change_pct", "total_volume")
    known = carry_forward_asof(
        flows.select("trade_date", "security_code", "security_name", "foreign_net", "trust_net"),
        funds.where("security_code IS NOT NULL"), "security_code", "trade_date", "published_on", VALUATION, ["file_id"])
    return (known.join(prices, ["trade_date", "security_code"], "left").join(sectors, "security_code", "left")
            .select("trade_date", "security_code", "security_name", "sector", "foreign_net", "trust_net",
                    "close", "change_pct", "total_volume", (F.col("foreign_net") * F.col("close")).alias("foreign_value"),
                    (F.col("trust_net") * F.col("close")).alias("trust_value"), *VALUATION))
