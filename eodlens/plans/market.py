"""Market-wide reports: investor class totals, turnover, calendar, checks.

These tables grow only with the span of the archive (a handful of rows per
trading day), so per-class windows and the calendar window over them are
small, however many securities the flow tables hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from eodlens.functions.numbers import to_hundred_millions

# Label of the total row in the investor totals feed ("grand total").
TOTAL_LABEL = "合計"


def investor_summary(totals: DataFrame) -> DataFrame:
    """Net amount of each investor class per day in units of 100 million,
    as stated by the feed (never recomputed), total row included."""
    return totals.select("trade_date", "investor",
                         to_hundred_millions("net_amount").alias("net_100m"))


def market_turnover(daily: DataFrame) -> DataFrame:
    """Per day, traded value in units of 100 million (the feed labels it
    volume) and the index change as ingested."""
    return daily.select("trade_date", to_hundred_millions("traded_value").alias("traded_value_100m"),
                        "index_change")


def investor_totals_check(totals: DataFrame) -> DataFrame:
    """Findings on the investor totals feed: rows whose stated net is not
    buy minus sell (``net_mismatch``), and days whose total row disagrees
    with the sum of the other rows per measure (``total_mismatch``); a day
    without a total row gives one ``total`` finding with NULL values."""
    cols = ["trade_date", "investor", "finding", "measure", "expected", "actual"]
    net = totals.where(F.col("net_amount") != F.col("buy_amount") - F.col("sell_amount")).select(
        "trade_date", "investor", F.lit("net_mismatch").alias("finding"), F.lit("net").alias("measure"),
        (F.col("buy_amount") - F.col("sell_amount")).alias("expected"),
        F.col("net_amount").alias("actual"))
    is_total = F.col("investor") == TOTAL_LABEL
    per_day = totals.groupBy("trade_date").agg(
        F.max(is_total.cast("int")).alias("_has_total"),
        *[F.sum(F.when(~is_total, F.col(f"{m}_amount"))).alias(f"_sum_{m}") for m in ("buy", "sell", "net")],
        *[F.max(F.when(is_total, F.col(f"{m}_amount"))).alias(f"_tot_{m}") for m in ("buy", "sell", "net")])
    measures = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"_sum_{m}").cast("bigint").alias("expected"),
                 F.col(f"_tot_{m}").cast("bigint").alias("actual")) for m in ("buy", "sell", "net")]))
    with_total = per_day.where(F.col("_has_total") == 1).select("trade_date", measures.alias("_m"))
    total = with_total.where(~F.col("_m.expected").eqNullSafe(F.col("_m.actual"))).select(
        "trade_date", F.lit(TOTAL_LABEL).alias("investor"), F.lit("total_mismatch").alias("finding"),
        "_m.measure", "_m.expected", "_m.actual")
    absent = per_day.where(F.col("_has_total") == 0).select(
        "trade_date", F.lit(TOTAL_LABEL).alias("investor"), F.lit("total_mismatch").alias("finding"),
        F.lit("total").alias("measure"), F.lit(None).cast("bigint").alias("expected"),
        F.lit(None).cast("bigint").alias("actual"))
    return net.select(*cols).unionByName(total.select(*cols)).unionByName(absent.select(*cols))


def _by_date():
    """Window over the whole daily market table in date order. The table
    has one row per trading day, so it is small at any archive size."""
    return Window.partitionBy().orderBy("trade_date")


def turnover_index_check(daily: DataFrame) -> DataFrame:
    """Days whose reported index change disagrees (by more than 0.005) with
    the difference of consecutive closes, or is missing; never the first."""
    w = _by_date()
    staged = daily.select("trade_date", "index_close", "index_change",
                          F.lag("index_close").over(w).alias("prev_close"),
                          F.row_number().over(w).alias("_n"))
    staged = staged.withColumn("expected_change", F.round(F.col("index_close") - F.col("prev_close"), 2))
    bad = F.col("index_change").isNull() | (F.abs(F.col("index_change") - F.col("expected_change")) > 0.005)
    return staged.where((F.col("_n") > 1) & F.coalesce(bad, F.lit(False))).select(
        "trade_date", "index_close", "prev_close", "index_change", "expected_change")


def investor_net_cumulative(totals: DataFrame) -> DataFrame:
    """Running total of each investor label's stated net across days."""
    w = (Window.partitionBy("investor").orderBy("trade_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return totals.select("trade_date", "investor", "net_amount",
                         F.sum("net_amount").over(w).cast("bigint").alias("cumulative_net"))


def turnover_rolling_average(daily: DataFrame) -> DataFrame:
    """Traded value with its 5- and 20-trading-day trailing means (NULL
    until that many days exist)."""
    def avg(n):
        w = _by_date().rowsBetween(-(n - 1), 0)
        return F.when(F.count(F.lit(1)).over(w) == n, F.avg(F.col("traded_value").cast("double")).over(w))
    return daily.select("trade_date", "traded_value", avg(5).alias("avg_5d"), avg(20).alias("avg_20d"))


def trading_calendar(daily: DataFrame) -> DataFrame:
    """Every calendar date from the first to the last trade_date, whether
    it traded, and its previous and next trading dates."""
    days = daily.select("trade_date").distinct()
    bounds = days.agg(F.min("trade_date").alias("lo"), F.max("trade_date").alias("hi"))
    cal = bounds.select(F.explode(F.sequence("lo", "hi")).alias("cal_date"))
    marked = cal.join(days.withColumnRenamed("trade_date", "cal_date")
                                  .withColumn("is_trading", F.lit(True)), "cal_date", "left")
    marked = marked.withColumn("is_trading", F.coalesce("is_trading", F.lit(False)))
    trade = F.when(F.col("is_trading"), F.col("cal_date"))
    before = Window.orderBy("cal_date").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("cal_date").rowsBetween(1, Window.unboundedFollowing)
    return marked.select("cal_date", "is_trading",
                         F.max(trade).over(before).alias("prev_trading_date"),
                         F.min(trade).over(after).alias("next_trading_date"))
