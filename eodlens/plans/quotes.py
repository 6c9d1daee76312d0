"""Reports over typed quotes and raw quote ticks.

The tick archive is the largest table and one security holds a large share
of it, so every report here aggregates with partially-combinable functions
(``min_by``/``max_by``, sums, counts, sketches) keyed by security *and*
minute or day: map tasks combine their rows before the shuffle, and no
single task ever gathers one security's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from eodlens.functions.dates import compact_date, minute_start
from eodlens.operators.ranking import bottom_k, top_k

QUOTE_COLUMNS = ["market", "security_code", "security_name", "last_price", "trade_volume",
                 "total_volume", "open_price", "high_price", "low_price", "prev_close", "quote_time"]


def _priced_time():
    """The quote time of updates that carry a last price, else NULL, so
    ``min_by``/``max_by`` over it skip unpriced updates."""
    return F.when(F.col("last_price").isNotNull(), F.col("quote_time"))


def quote_minute_bars(quotes: DataFrame) -> DataFrame:
    """One-minute OHLC bars with volume per security.

    Prices come from the minute's priced updates (open = earliest, close =
    latest). Volume is the minute's largest cumulative volume minus the
    largest earlier that day (0 before the first), so it is exact whatever
    the polling rate. Bars are a partial aggregation; the volume difference
    is a window over bars (at most one row per minute) per security-day.
    """
    q = quotes.withColumn("bar_start", minute_start("quote_time"))
    bars = q.groupBy("security_code", "bar_start").agg(
        F.min_by("last_price", _priced_time()).alias("open"),
        F.max("last_price").alias("high"),
        F.min("last_price").alias("low"),
        F.max_by("last_price", _priced_time()).alias("close"),
        F.max("total_volume").alias("_maxvol"),
        F.count(F.lit(1)).cast("int").alias("updates"))
    day = Window.partitionBy("security_code", F.to_date("bar_start")).orderBy("bar_start") \
        .rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.max("_maxvol").over(day), F.lit(0))
    return bars.select("security_code", "bar_start", "open", "high", "low", "close",
                       F.when(F.col("_maxvol").isNotNull(), F.col("_maxvol") - earlier)
                        .cast("bigint").alias("volume"),
                       "updates")


def quote_daily_summary(quotes: DataFrame) -> DataFrame:
    """Per security and day: the latest update's open, high, low, previous
    close and cumulative volume, the last traded price as close, the
    percentage change and the update count. One partial aggregation."""
    q = quotes.withColumn("trade_date", F.to_date("quote_time"))
    latest = F.max_by(F.struct("open_price", "high_price", "low_price", "prev_close", "total_volume"),
                      F.col("quote_time"))
    agg = q.groupBy("security_code", "trade_date").agg(
        latest.alias("_l"),
        F.max_by("last_price", _priced_time()).alias("close"),
        F.count(F.lit(1)).cast("int").alias("updates"))
    prev = F.col("_l.prev_close")
    change = F.when(prev.isNotNull() & (prev != 0) & F.col("close").isNotNull(),
                    (F.col("close") - prev) / prev * 100)
    return agg.select("security_code", "trade_date",
                      F.col("_l.open_price").alias("open_price"),
                      F.col("_l.high_price").alias("high_price"),
                      F.col("_l.low_price").alias("low_price"),
                      "close", prev.alias("prev_close"),
                      F.col("_l.total_volume").alias("total_volume"),
                      change.alias("change_pct"), "updates")


def top_movers(summary: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the k largest percentage gainers and losers (no sign
    filter); ties by code. WindowGroupLimit keeps k rows per task per day
    before the shuffle."""
    base = summary.where(F.col("change_pct").isNotNull())
    cols = ["trade_date", "side", "rank", "security_code", "close", "prev_close", "change_pct"]
    gain = top_k(base, "change_pct", k, ["trade_date"], "security_code")
    loss = bottom_k(base, "change_pct", k, ["trade_date"], "security_code")
    return (gain.withColumn("side", F.lit("gain")).select(*cols)
            .unionByName(loss.withColumn("side", F.lit("loss")).select(*cols)))


def quote_vwap(quotes: DataFrame) -> DataFrame:
    """Per security and day, the volume-weighted average price of observed
    trades (priced updates with a positive trade size)."""
    q = quotes.withColumn("trade_date", F.to_date("quote_time"))
    counts = F.col("last_price").isNotNull() & (F.col("trade_volume") > 0)
    agg = q.groupBy("security_code", "trade_date").agg(
        F.sum(F.when(counts, F.col("last_price") * F.col("trade_volume"))).alias("_pv"),
        F.sum(F.when(counts, F.col("trade_volume"))).alias("_v"))
    return agg.select("security_code", "trade_date",
                      (F.col("_pv") / F.col("_v")).alias("vwap"),
                      F.coalesce(F.col("_v"), F.lit(0)).cast("bigint").alias("traded_lots"))


def quote_latest_state(quotes: DataFrame) -> DataFrame:
    """Each security's most recent update (greatest quote_time). A
    ``max_by`` aggregate, so arrival order never matters and a hot
    security is combined map-side."""
    others = [c for c in QUOTE_COLUMNS if c not in ("security_code",)]
    latest = quotes.groupBy("security_code").agg(
        F.max_by(F.struct(*others), F.col("quote_time")).alias("_s"))
    return latest.select(*[F.col("security_code") if c == "security_code" else F.col(f"_s.{c}").alias(c)
                           for c in QUOTE_COLUMNS])


def watchlist_quotes(quotes: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Quote updates of watched codes, with the watchlist's market
    (trimmed, lower case) overriding the quote's own.

    The watchlist is a small dimension: adaptive execution broadcasts it
    when its measured size is under the broadcast threshold and falls back
    to a shuffle join otherwise.
    """
    watched = watchlist.select("security_code", F.lower(F.trim("market")).alias("_wm"))
    joined = quotes.join(watched, "security_code", "inner")
    return joined.select(*[F.col("_wm").alias("market") if c == "market" else F.col(c)
                           for c in QUOTE_COLUMNS])


# ----------------------------------------------------------- raw ticks

def quote_poll_gaps(ticks: DataFrame, threshold_seconds: float = 300.0) -> DataFrame:
    """Collector outages: consecutive distinct poll times of a day more than
    ``threshold_seconds`` apart.

    Two levels, so no task orders a whole day of polls: consecutive polls
    within each hour of a day, then the step from each non-empty hour's
    last poll to the next non-empty hour's first (at most 24 rows a day).
    Repeated and late rows collapse in a map-side distinct first.
    """
    polls = ticks.select(F.to_date("polled_at").alias("poll_date"),
                         F.hour("polled_at").alias("_h"), "polled_at").distinct()
    within = polls.select(
        "poll_date", F.col("polled_at").alias("gap_start"),
        F.lead("polled_at").over(Window.partitionBy("poll_date", "_h").orderBy("polled_at")).alias("gap_end"))
    hours = polls.groupBy("poll_date", "_h").agg(F.min("polled_at").alias("_first"),
                                                  F.max("polled_at").alias("_last"))
    across = hours.select(
        "poll_date", F.col("_last").alias("gap_start"),
        F.lead("_first").over(Window.partitionBy("poll_date").orderBy("_h")).alias("gap_end"))
    pairs = within.unionByName(across).where(F.col("gap_end").isNotNull())
    secs = F.timestamp_diff("MICROSECOND", F.col("gap_start"), F.col("gap_end")) / F.lit(1e6)
    return pairs.select("poll_date", "gap_start", "gap_end", secs.alias("gap_seconds")) \
        .where(F.col("gap_seconds") > threshold_seconds)


TICK_COLUMNS = ["received_at", "polled_at", "ex", "c", "n", "z", "tv", "v", "o", "h", "l",
                "y", "tlong", "d", "t"]
ROWS_PER_TASK = 200_000


def quote_delivery_lag(ticks: DataFrame, late_after_seconds: int = 600) -> DataFrame:
    """Per arrival day: rows, exact re-deliveries (rows minus distinct rows,
    all columns compared with NULLs equal), late rows and the largest lag.
    Grouping by every column makes each group one distinct row, so groups
    stay tiny however the data is skewed. As nearly all rows are distinct, they
    are first dealt to so many tasks that each holds a bounded number."""
    lag = F.timestamp_diff("MICROSECOND", F.col("polled_at"), F.col("received_at")) / F.lit(1e6)
    tasks = max(ticks.sparkSession.sparkContext.defaultParallelism, -(-ticks.count() // ROWS_PER_TASK))
    per_row = ticks.repartition(tasks, "received_at", "c").groupBy(*TICK_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_row = per_row.withColumn("_lag", lag)
    return per_row.groupBy(F.to_date("received_at").alias("received_date")).agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
        F.sum(F.when(F.col("_lag") > late_after_seconds, F.col("_copies")).otherwise(0))
         .cast("bigint").alias("late_rows"),
        F.max("_lag").alias("max_lag_seconds"))


def approx_distinct_quoted_securities(ticks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per update date, a HyperLogLog++ estimate of distinct codes quoted
    (relative standard deviation ``rsd``); sketches merge map-side."""
    d = compact_date("d")
    return (ticks.where(d.isNotNull()).groupBy(d.alias("quote_date"))
            .agg(F.approx_count_distinct("c", rsd).cast("double").alias("approx_securities")))


def approx_tick_heavy_hitters(ticks: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Codes holding at least ``min_share`` of all tick rows, in one scan.

    Per-code counts are a partial aggregation (map tasks pre-combine, so
    the hottest code costs one row per task); the total comes from the files'
    row counts.
    """
    counts = ticks.groupBy(F.col("c").alias("security_code")).agg(F.count(F.lit(1)).alias("_n"))
    total = ticks.count()
    shares = counts.select("security_code", F.col("_n").cast("double").alias("approx_rows"),
                           (F.col("_n") / total).alias("approx_share"))
    return shares.where(F.col("approx_share") >= min_share)


def approx_trade_size_percentiles(quotes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per security, approximate median and 90th percentile trade size over
    the whole archive, from mergeable percentile sketches."""
    q = F.percentile_approx("trade_volume", [0.5, 0.9], accuracy)
    agg = (quotes.where(F.col("trade_volume").isNotNull()).groupBy("security_code")
           .agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    return agg.select("security_code", "n", F.col("_q")[0].cast("bigint").alias("p50_lots"),
                      F.col("_q")[1].cast("bigint").alias("p90_lots"))
