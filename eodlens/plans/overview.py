"""Cross-feed views: the dashboard front page and daily positioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from eodlens.plans.fx import fx_history
from eodlens.plans.market import investor_summary
from eodlens.plans.page_ingest import MAIN_INDEX_FUTURE
from eodlens.plans.positions import futures_open_interest

# Label of foreign investors in the investor totals feed.
FOREIGN_LABEL = "外資"

OVERVIEW_COLUMNS = ["section", "trade_date", "label", "metric", "value"]


def _latest_on_or_before(df: DataFrame, as_of) -> DataFrame:
    """Rows of the latest trade_date on or before ``as_of``.

    A window max rather than an aggregate joined back, so the input (parsed
    pages) is computed once; the sections hold a few rows per trading day.
    """
    day = F.to_date(F.lit(str(as_of)))
    upto = df.where(F.col("trade_date") <= day)
    latest = F.max("trade_date").over(Window.partitionBy())
    return upto.withColumn("_latest", latest).where(F.col("trade_date") == F.col("_latest")).drop("_latest")


def _long(df: DataFrame, section: str, label: str, metrics) -> DataFrame:
    """Unpivot metric columns to ``(section, trade_date, label, metric, value)``."""
    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                                for m in metrics]))
    return df.select(F.lit(section).alias("section"), "trade_date", F.col(label).alias("label"),
                     pairs.alias("_p")).select("section", "trade_date", "label", "_p.metric", "_p.value")


def daily_overview(totals: DataFrame, positions: DataFrame, rates: DataFrame, as_of) -> DataFrame:
    """The front page as one long table: investor net amounts and main-future
    open interest of their own latest day on or before ``as_of``, and six
    months of USD cash rates up to ``as_of``. Sections are not aligned."""
    inv = _latest_on_or_before(investor_summary(totals), as_of)
    fut = _latest_on_or_before(futures_open_interest(positions, MAIN_INDEX_FUTURE), as_of)
    fx = fx_history(rates, as_of, "USD", 6).withColumnRenamed("rate_date", "trade_date") \
        .withColumn("label", F.lit("USD"))
    return (_long(inv, "investors", "investor", ["net_100m"])
            .unionByName(_long(fut, "futures", "investor", ["net_oi_lots", "net_oi_value"]))
            .unionByName(_long(fx, "fx", "label", ["buy_rate", "sell_rate"])))


def daily_positioning(flows: DataFrame, totals: DataFrame, positions: DataFrame) -> DataFrame:
    """Per trading day: foreign spot net shares (sum over securities), the
    foreign class's stated net amount, and its net open interest in the
    main index future. Each side is reduced to one row per day before the
    full outer joins, so the joins are tiny."""
    shares = flows.groupBy("trade_date").agg(F.sum("foreign_net").cast("bigint").alias("foreign_net_shares"))
    amount = (totals.where(F.trim(F.col("investor")) == FOREIGN_LABEL)
              .groupBy("trade_date").agg(F.max("net_amount").alias("foreign_net_amount")))
    oi = (positions.where((F.col("product") == MAIN_INDEX_FUTURE) & (F.col("investor") == "foreign"))
          .groupBy("trade_date").agg(F.max("net_oi_lots").alias("foreign_net_oi_lots"),
                                     F.max("net_oi_value").alias("foreign_net_oi_value")))
    days = (flows.select("trade_date").unionByName(totals.select("trade_date"))
            .unionByName(positions.select("trade_date")).distinct())
    out = days.join(shares, "trade_date", "left").join(amount, "trade_date", "left").join(oi, "trade_date", "left")
    return out.select("trade_date", "foreign_net_shares", "foreign_net_amount",
                      "foreign_net_oi_lots", "foreign_net_oi_value")


def spot_futures_divergence(positioning: DataFrame) -> DataFrame:
    """Per day with both figures: foreign investors' stated spot net amount
    and the day-over-day change of their net open interest in the main
    index future, flagged ``divergent`` when the two point in opposite
    directions (for example buying shares while adding short futures, a
    hedge). The change is against the previous day that has a futures
    figure; the daily table has one row per day, so its window is small."""
    w = Window.orderBy("trade_date")
    with_oi = positioning.where(F.col("foreign_net_oi_lots").isNotNull())
    changes = with_oi.select(
        "trade_date", "foreign_net_amount", "foreign_net_oi_lots",
        (F.col("foreign_net_oi_lots") - F.lag("foreign_net_oi_lots").over(w)).alias("oi_change_lots"))
    out = changes.where(F.col("foreign_net_amount").isNotNull() & F.col("oi_change_lots").isNotNull())
    return out.withColumn(
        "divergent",
        ((F.col("foreign_net_amount") > 0) & (F.col("oi_change_lots") < 0))
        | ((F.col("foreign_net_amount") < 0) & (F.col("oi_change_lots") > 0)))
