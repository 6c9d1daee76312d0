"""Reports over ``security_flows``: institutional net buying and selling.

Every report keeps ``trade_date`` in its partitioning and ranking keys, so a
multi-year archive is processed as many independent days in parallel; a
single day is the special case the dashboard shows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from eodlens.functions.dates import compact_date
from eodlens.functions.text import strip_ws
from eodlens.operators.calendar import with_day_numbers
from eodlens.operators.cleaning import nonzero_filter
from eodlens.operators.joins import join_flows as _join_flows, latest_within
from eodlens.operators.ranking import paginate as _paginate, rank_within, table_search as _search

COMMON_COLUMNS = ["trade_date", "security_code", "security_name", "foreign_net", "trust_net", "rank"]


def ranked_lists(flows: DataFrame, value: str, k: int = 50,
                 sides=("all", "buy", "sell"), by: str = "trade_date",
                 key: str = "security_code", side_names=("all", "buy", "sell"),
                 keep=("security_name",)) -> DataFrame:
    """The all/buy/sell lists of one net column per day.

    NULL and zero nets are dropped. ``all`` ranks every security by the net
    descending, ``buy`` is its first k, ``sell`` the k smallest (rank 1 =
    most negative); ties by code ascending. No sign filter, so with fewer
    than k buyers the buy list includes sellers. Both orders are computed
    over one shuffle by day; the three lists come from one narrow explode.
    """
    base = nonzero_filter(flows, value)
    desc_w = Window.partitionBy(by).orderBy(F.col(value).desc(), F.col(key).asc())
    asc_w = Window.partitionBy(by).orderBy(F.col(value).asc(), F.col(key).asc())
    ranked = (base.withColumn("_rd", F.row_number().over(desc_w))
                  .withColumn("_ra", F.row_number().over(asc_w)))
    all_name, buy_name, sell_name = side_names
    entries = []
    if "all" in sides:
        entries.append(F.struct(F.lit(all_name).alias("side"), F.col("_rd").alias("rank")))
    if "buy" in sides:
        entries.append(F.when(F.col("_rd") <= k, F.struct(F.lit(buy_name).alias("side"),
                                                          F.col("_rd").alias("rank"))))
    if "sell" in sides:
        entries.append(F.when(F.col("_ra") <= k, F.struct(F.lit(sell_name).alias("side"),
                                                          F.col("_ra").alias("rank"))))
    exploded = ranked.select("*", F.explode(F.array(*entries)).alias("_e")).where(F.col("_e").isNotNull())
    return exploded.select(by, F.col("_e.side").alias("side"), F.col("_e.rank").cast("int").alias("rank"),
                           key, *keep, value)


def foreign_flows(flows: DataFrame, k: int = 50) -> DataFrame:
    """Per day, securities foreign investors net-bought or net-sold:
    the full ranking (side ``all``) and the top-k buy and sell lists."""
    return ranked_lists(flows, "foreign_net", k)


def trust_flows(flows: DataFrame, k: int = 50) -> DataFrame:
    """The :func:`foreign_flows` lists for investment trusts."""
    return ranked_lists(flows, "trust_net", k)


def common_buys(flows: DataFrame) -> DataFrame:
    """Per day, securities both foreign investors and trusts net-bought,
    ranked by trust net descending (ties by code), with no limit.

    One scan and a filter: both nets live in the same row, so no self-join
    is needed (a NULL in either net excludes the row).
    """
    both = flows.where((F.col("foreign_net") > 0) & (F.col("trust_net") > 0))
    ranked = rank_within(both, ["trade_date"],
                         [F.col("trust_net").desc(), F.col("security_code").asc()])
    return ranked.select(*COMMON_COLUMNS)


def common_sells(flows: DataFrame) -> DataFrame:
    """Per day, securities both classes net-sold, most sold by trusts first."""
    both = flows.where((F.col("foreign_net") < 0) & (F.col("trust_net") < 0))
    ranked = rank_within(both, ["trade_date"],
                         [F.col("trust_net").asc(), F.col("security_code").asc()])
    return ranked.select(*COMMON_COLUMNS)


def join_flows(flows: DataFrame) -> DataFrame:
    """The foreign and trust net lists of each day inner-joined on code,
    keeping the foreign list's name; no sign filter."""
    left = nonzero_filter(flows, "foreign_net").select(
        "trade_date", "security_code", "security_name", "foreign_net")
    right = nonzero_filter(flows, "trust_net").select("trade_date", "security_code", "trust_net")
    return _join_flows(left, right).select(
        "trade_date", "security_code", "security_name", "foreign_net", "trust_net")


def request_calendar(flow_reports: DataFrame) -> DataFrame:
    """Every calendar date from the first to the last request_date landed."""
    d = compact_date("request_date")
    bounds = flow_reports.select(F.min(d).alias("lo"), F.max(d).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias("as_of")).where(F.col("as_of").isNotNull())


def latest_snapshot(flows: DataFrame, calendar: DataFrame, max_attempts: int = 5) -> DataFrame:
    """For each ``as_of`` date, the latest trade_date with flow rows at most
    ``max_attempts - 1`` days earlier, NULL when none: the dashboard's
    step-back lookup as an exploded equi-join, not a range join."""
    return latest_within(calendar.select("as_of"), "as_of", flows, "trade_date", max_attempts)


def latest_common_buys(flows: DataFrame, as_of, max_attempts: int = 5) -> DataFrame:
    """The common buys of the latest trading day on or before ``as_of``
    within the step-back window; empty when there is none."""
    day = F.to_date(F.lit(str(as_of)))
    window_flows = flows.where((F.col("trade_date") <= day)
                               & (F.col("trade_date") >= F.date_sub(day, max_attempts - 1)))
    latest = window_flows.agg(F.max("trade_date").alias("trade_date"))
    picked = window_flows.join(latest, "trade_date", "left_semi")
    return common_buys(picked)


def paginate_common_buys(common: DataFrame, trade_date, page: int, size: int = 10) -> DataFrame:
    """One page of a day's ranked common-buys list."""
    day = common.where(F.col("trade_date") == F.to_date(F.lit(str(trade_date))))
    return _paginate(day, page, size)


def search_common_buys(common: DataFrame, query: str | None) -> DataFrame:
    """The grid search box over common buys: every word must occur."""
    return _search(common, query, ["security_code", "security_name", "foreign_net", "trust_net"])


# ---------------------------------------------------------------- history

def rolling_net_flows(flows: DataFrame, n: int = 5, keep=()) -> DataFrame:
    """For each security and trading day, foreign and trust net shares
    summed over the n latest market dates ending that day.

    Market dates are numbered once (a broadcast calendar); the frame is a
    RANGE over those numbers per security, so dates a security missed still
    count towards the n days but contribute nothing.
    """
    numbered = with_day_numbers(flows, "trade_date")
    w = Window.partitionBy("security_code").orderBy("day_no").rangeBetween(-(n - 1), 0)
    return numbered.select(
        "trade_date", "security_code", *keep,
        F.sum("foreign_net").over(w).cast("bigint").alias("foreign_net_nd"),
        F.sum("trust_net").over(w).cast("bigint").alias("trust_net_nd"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_present"))


def multi_day_top_flows(flows: DataFrame, n: int = 5, k: int = 50) -> DataFrame:
    """Per day, investor class and side, the top-k of n-day accumulated net."""
    rolled = rolling_net_flows(flows, n, keep=["security_name"])
    long = rolled.select(
        "trade_date", "security_code", "security_name",
        F.explode(F.array(
            F.struct(F.lit("foreign").alias("investor"), F.col("foreign_net_nd").alias("net_nd")),
            F.struct(F.lit("trust").alias("investor"), F.col("trust_net_nd").alias("net_nd")))).alias("_u"))
    long = long.select("trade_date", "security_code", "security_name", "_u.investor", "_u.net_nd")
    base = nonzero_filter(long, "net_nd")
    keys = ["trade_date", "investor"]
    desc_w = Window.partitionBy(*keys).orderBy(F.col("net_nd").desc(), F.col("security_code").asc())
    asc_w = Window.partitionBy(*keys).orderBy(F.col("net_nd").asc(), F.col("security_code").asc())
    ranked = (base.withColumn("_rd", F.row_number().over(desc_w))
                  .withColumn("_ra", F.row_number().over(asc_w))
                  .where((F.col("_rd") <= k) | (F.col("_ra") <= k)))
    sides = F.array(
        F.when(F.col("_rd") <= k, F.struct(F.lit("buy").alias("side"), F.col("_rd").alias("rank"))),
        F.when(F.col("_ra") <= k, F.struct(F.lit("sell").alias("side"), F.col("_ra").alias("rank"))))
    out = ranked.select("*", F.explode(sides).alias("_e")).where(F.col("_e").isNotNull())
    return out.select("trade_date", "investor", F.col("_e.side").alias("side"),
                      F.col("_e.rank").cast("int").alias("rank"), "security_code",
                      "security_name", F.col("net_nd").cast("bigint").alias("net_nd"))


def segment_net_flows(flows: DataFrame) -> DataFrame:
    """Per day and feed segment: net totals and how many securities
    contributed, buyers and sellers. A plain partial aggregation."""
    return flows.groupBy("trade_date", "segment").agg(
        F.sum("foreign_net").cast("bigint").alias("foreign_net_total"),
        F.sum("trust_net").cast("bigint").alias("trust_net_total"),
        F.count(F.lit(1)).alias("securities"),
        F.count(F.when(F.col("foreign_net") > 0, 1)).alias("foreign_buyers"),
        F.count(F.when(F.col("foreign_net") < 0, 1)).alias("foreign_sellers"))


def _streak(net: str):
    """Consecutive market days with net > 0 ending at each row.

    Within one security ordered by market day number, ``day_no - running
    count of positive days`` is constant exactly across an unbroken run of
    positive days; a non-positive day or a missed market date changes it.
    """
    positive = F.coalesce(F.col(net) > 0, F.lit(False))
    w = (Window.partitionBy("security_code").orderBy("day_no")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    island = F.col("day_no") - F.sum(positive.cast("int")).over(w)
    return positive, island


def flow_streaks(flows: DataFrame) -> DataFrame:
    """For each security and day, how many consecutive market days foreign
    investors and trusts have each been net buyers (0 when not today)."""
    numbered = with_day_numbers(flows, "trade_date")
    fpos, fisl = _streak("foreign_net")
    tpos, tisl = _streak("trust_net")
    staged = numbered.select("trade_date", "security_code", "day_no",
                             fpos.alias("_fp"), fisl.alias("_fi"), tpos.alias("_tp"), tisl.alias("_ti"))
    # Partitioning by (security_code, island) is satisfied by the existing
    # hash partitioning on security_code, so these windows add sorts, not shuffles.
    fw = (Window.partitionBy("security_code", "_fi", "_fp").orderBy("day_no")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    tw = (Window.partitionBy("security_code", "_ti", "_tp").orderBy("day_no")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return staged.select(
        "trade_date", "security_code",
        F.when(F.col("_fp"), F.count(F.lit(1)).over(fw)).otherwise(0).cast("int").alias("foreign_streak"),
        F.when(F.col("_tp"), F.count(F.lit(1)).over(tw)).otherwise(0).cast("int").alias("trust_streak"))


def security_name_history(flows: DataFrame) -> DataFrame:
    """Slowly changing dimension of names: each code's successive names with
    the dates they were reported. A run is a maximal sequence of a code's
    consecutive rows with the same name (exact compare); a NULL name never
    equals its neighbour, so each such row is a run of its own."""
    w = Window.partitionBy("security_code").orderBy("trade_date")
    prev = F.lag("security_name").over(w)
    starts = flows.select("security_code", "security_name", "trade_date",
                          F.coalesce(prev != F.col("security_name"), F.lit(True)).alias("_new"))
    runs = starts.where("_new")
    nw = Window.partitionBy("security_code").orderBy("trade_date")
    return runs.select(
        "security_code", "security_name", F.col("trade_date").alias("valid_from"),
        F.date_sub(F.lead("trade_date").over(nw), 1).alias("valid_to"))


def approx_flow_quantiles(flows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day, approximate 10th/50th/90th percentiles of non-zero foreign
    net shares and their exact count. ``percentile_approx`` merges partial
    sketches, so a huge day never gathers its values in one task."""
    base = nonzero_filter(flows, "foreign_net")
    q = F.percentile_approx("foreign_net", [0.1, 0.5, 0.9], accuracy)
    agg = base.groupBy("trade_date").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("trade_date", "n",
                      F.col("_q")[0].cast("bigint").alias("q10"),
                      F.col("_q")[1].cast("bigint").alias("q50"),
                      F.col("_q")[2].cast("bigint").alias("q90"))


def foreign_trust_agreement(flows: DataFrame) -> DataFrame:
    """Per day, how the two institutional classes' directions line up over
    securities where both have a non-zero net: both bought, both sold, or
    opposite, and the share that agreed. One partial aggregation by day."""
    f, t = F.col("foreign_net"), F.col("trust_net")
    both = flows.where(f.isNotNull() & t.isNotNull() & (f != 0) & (t != 0))
    agg = both.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("securities"),
        F.count(F.when((f > 0) & (t > 0), 1)).alias("both_bought"),
        F.count(F.when((f < 0) & (t < 0), 1)).alias("both_sold"),
        F.count(F.when((f > 0) & (t < 0), 1)).alias("foreign_bought_trust_sold"),
        F.count(F.when((f < 0) & (t > 0), 1)).alias("foreign_sold_trust_bought"))
    return agg.withColumn("agreement_share",
                          (F.col("both_bought") + F.col("both_sold")) / F.col("securities"))


NO_SECTOR = "未分類"


def sector_net_flows(flows: DataFrame, master: DataFrame) -> DataFrame:
    """Per trading day and industry sector, net shares bought by foreign investors and trusts.

    Securities without a master row or a sector count under NO_SECTOR, so a
    day's sectors add up to all its securities.
    """
    sectors = master.select("security_code", strip_ws("sector").alias("sector"))
    joined = flows.join(sectors, "security_code", "left")
    sector = F.coalesce(F.when(F.col("sector") != "", F.col("sector")), F.lit(NO_SECTOR))
    return joined.groupBy("trade_date", sector.alias("sector")).agg(
        F.sum("foreign_net").cast("bigint").alias("foreign_net_total"),
        F.sum("trust_net").cast("bigint").alias("trust_net_total"), F.count("*").alias("securities"))


def investor_flow_contribution(flows: DataFrame) -> DataFrame:
    """Per day, each net-bought security's share of foreign investors' total net buying."""
    day = Window.partitionBy("trade_date")
    ranked = day.orderBy(F.desc("foreign_net"), "security_code")
    total = F.sum("foreign_net").over(day)
    so_far = F.sum("foreign_net").over(ranked.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return flows.where("foreign_net > 0").select(
        "trade_date", "security_code", "security_name", "foreign_net", (F.col("foreign_net") / total).alias("share"),
        F.row_number().over(ranked).alias("rank"), (so_far / total).alias("cumulative_share"))


def flow_cube(flows: DataFrame, master: DataFrame) -> DataFrame:
    """Net flows at 24 levels: by day, month or all time, and by market, sector
    and segment, each kept or totalled (shown as ``all``).

    A security has one row a day, so days are summed and counted like any total,
    first to their market, sector and segment and from there to the levels above.
    For months and all time, each security is first added up, and distinct
    securities are counted anew at each level, as these counts can't be added up.
    """
    parts = ["market", "sector", "segment"]
    named = lambda c: F.coalesce(F.when(c != "", c), F.lit(NO_SECTOR))
    places = master.select("security_code", named(F.lower(strip_ws("market"))).alias("market"),
                           named(strip_ws("sector")).alias("sector"))
    days = flows.join(places, "security_code", "left").select(
        F.lit("day").alias("kind"), F.date_format("trade_date", "yyyy-MM-dd").alias("period"),
        F.coalesce("market", F.lit(NO_SECTOR)).alias("market"), F.coalesce("sector", F.lit(NO_SECTOR)).alias("sector"),
        "segment", "security_code", "foreign_net", "trust_net")

    nets = [F.sum(net).alias(net) for net in ("foreign_net", "trust_net")]

    def added_up(rows: DataFrame, kind: str, period: Column) -> DataFrame:
        return rows.groupBy(F.lit(kind).alias("kind"), period.alias("period"), *parts, "security_code").agg(*nets)

    sets = [["kind", "period", *(part for i, part in enumerate(parts) if kept >> i & 1)] for kept in range(8)]
    level = F.array_join(F.array_compact(F.array(
        F.when(F.col("kind") != "", F.col("kind")), *(F.when(F.grouping(part) == 0, F.lit(part)) for part in parts))), "+")

    def levels(rows: DataFrame, securities: Column) -> DataFrame:
        return rows.groupingSets(sets, "kind", "period", *parts).agg(
            level.alias("level"), F.sum("foreign_net").alias("foreign_net_total"),
            F.sum("trust_net").alias("trust_net_total"), securities.alias("securities"))

    day_sums = days.groupBy("kind", "period", *parts).agg(*nets, F.count("security_code").alias("n"))
    months = added_up(days, "month", F.left("period", F.lit(7)))
    longer = months.union(added_up(months, "", F.lit("all")))
    cube = levels(day_sums, F.sum("n")).union(levels(longer, F.count_distinct("security_code")))
    return cube.select(F.when(F.col("level") != "", F.col("level")).otherwise("total").alias("level"), "period",
                       *(F.coalesce(part, F.lit("all")).alias(part) for part in parts),
                       "foreign_net_total", "trust_net_total", "securities")
