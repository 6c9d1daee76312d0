"""Runnable jobs: each takes a session and an archive root and returns a
DataFrame, reading the landed tables under that root.

These are the entry points a scheduler or notebook calls; the transforms
they compose live in the other ``plans`` modules and take DataFrames, so
they also run over tables already written by :mod:`eodlens.plans.refresh`.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from eodlens.plans import envelope_ingest as env_ingest
from eodlens.plans import backtest, buy_sets, change_points, file_ingest, fx, listings, market, overview, page_ingest, panel, positions
from eodlens.plans import quality, revisions, screens
from eodlens.plans import flows as flow_reports_mod
from eodlens.plans import quotes as quotes_mod
from eodlens.plans import flow_table, models, refresh
from eodlens.session import checkpoint_dir, scratch_path
from eodlens.sources import sinks
from eodlens.sources.envelopes import envelope_long_rows
from eodlens.sources.files import valuation_files
from eodlens.sources.landed import landed_stream_path, read_landed
from eodlens.streaming import flows as stream_flows
from eodlens.streaming import outages as stream_outages
from eodlens.streaming import quotes as stream_quotes

# Defaults of the dashboard views.
DEFAULT_TOP_K = 50
DEFAULT_ROLLING_DAYS = 5
DEFAULT_PAGE_SIZE = 10
DEFAULT_STEP_BACK_ATTEMPTS = 5


def _flow_fetches(spark: SparkSession, root: str) -> DataFrame:
    return env_ingest.dealt_fetches(read_landed(spark, root, "flow_reports"))


def _flows(spark: SparkSession, root: str) -> DataFrame:
    return env_ingest.security_flows(_flow_fetches(spark, root))


def _flows_reused(spark: SparkSession, root: str) -> DataFrame:
    """The ingested flows, materialized once in the shared checkpoint folder
    for jobs that read them more than once: different column needs of the
    branches would otherwise defeat exchange reuse and parse every envelope
    once per branch."""
    checkpoint_dir(spark)
    return _flows(spark, root).checkpoint(eager=True)


def _newest_with_rows(landed: DataFrame, column: str, as_of, transform: Callable[[DataFrame], DataFrame],
                      days: int = 8) -> DataFrame:
    """``transform`` of the documents of the latest ``days`` days up to
    ``as_of``, or of twice as many days, and so on, until it gives a row or
    has every earlier document. ``column`` is a date, or text as yyyyMMdd."""
    end = datetime.date.fromisoformat(str(as_of))
    form = (lambda d: d.strftime("%Y%m%d")) if landed.schema[column].dataType.typeName() == "string" else (lambda d: d)
    landed = landed.where(F.col(column) <= F.lit(form(end)))
    oldest = landed.agg(F.min(column)).first()[0]
    while True:
        start = form(end - datetime.timedelta(days=min(days, end.toordinal() - 1)))
        found = transform(landed.where(F.col(column) > F.lit(start)))
        if oldest is None or start < oldest or not found.isEmpty():
            return found
        days *= 2


def _written(spark: SparkSession, table: DataFrame, name: str, out: str | None,
             partition_by: str | None = None, quarantine: DataFrame | None = None) -> DataFrame:
    """Write a typed table, and what its ingest rejected beside it as
    ``{name}_quarantine``, under ``out`` (a fresh shared folder by default);
    return the table as read from there."""
    folder = out or _fresh_folder(spark, name)
    path = f"{folder}/{name}"
    if partition_by:
        sinks.write_partitioned(table, path, [partition_by])
    else:
        sinks.write_table(table, path)
    if quarantine is not None:
        sinks.write_table(quarantine, f"{path}_quarantine")
    return spark.read.schema(table.schema).parquet(path).select(*table.columns)


# --------------------------------------------------------------- ingest

# Each ingest writes its table and quarantine under ``out``; running it again
# over the same documents leaves the same tables.

def ingest_flow_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed security_flows: foreign and trust net shares per security and trading day."""
    result = env_ingest.ingest_flow_reports(_flow_fetches(spark, root))
    return _written(spark, result.table, "security_flows", out, "trade_date", result.quarantine)


def ingest_investor_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed investor_totals: buy, sell and net amounts per investor class and day."""
    result = env_ingest.ingest_investor_reports(read_landed(spark, root, "investor_reports"))
    return _written(spark, result.table, "investor_totals", out, quarantine=result.quarantine)


def ingest_turnover_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed market_daily: shares, value, trades, index level and change per day."""
    result = env_ingest.ingest_turnover_reports(read_landed(spark, root, "turnover_reports"))
    return _written(spark, result.table, "market_daily", out, quarantine=result.quarantine)


def envelope_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every landed envelope of the three JSON feeds as (source, id, row, field, cell) rows."""
    parts = [envelope_long_rows(read_landed(spark, root, name), name)
             for name in ("flow_reports", "investor_reports", "turnover_reports")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------- flows

def foreign_flows(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the foreign net ranking and its top-k buy and sell lists."""
    return flow_reports_mod.foreign_flows(_flows(spark, root), DEFAULT_TOP_K)


def trust_flows(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the investment-trust net ranking and its top-k buy and sell lists."""
    return flow_reports_mod.trust_flows(_flows(spark, root), DEFAULT_TOP_K)


def common_buys(spark: SparkSession, root: str) -> DataFrame:
    """Per day, securities both foreign investors and trusts net-bought, ranked by trust net."""
    return flow_reports_mod.common_buys(_flows(spark, root))


def common_sells(spark: SparkSession, root: str) -> DataFrame:
    """Per day, securities both classes net-sold, most sold by trusts first."""
    return flow_reports_mod.common_sells(_flows(spark, root))


def join_flows(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the non-zero foreign list joined with the non-zero trust list on code."""
    return flow_reports_mod.join_flows(_flows(spark, root))


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """For each calendar date, the latest trading day with flows at most four days back."""
    landed = read_landed(spark, root, "flow_reports")
    flows = env_ingest.security_flows(landed)
    return flow_reports_mod.latest_snapshot(flows, flow_reports_mod.request_calendar(landed),
                                            DEFAULT_STEP_BACK_ATTEMPTS)


def latest_common_buys(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Common buys of the latest trading day on or before ``as_of`` (default: the
    newest landed request date), within the five-day step-back window."""
    as_of = as_of or _latest_landed_day(spark, root, "flow_reports", "request_date", "yyyyMMdd")
    end = datetime.date.fromisoformat(str(as_of))
    first = end - datetime.timedelta(days=DEFAULT_STEP_BACK_ATTEMPTS - 1)
    landed = read_landed(spark, root, "flow_reports").where(
        F.col("request_date").between(first.strftime("%Y%m%d"), end.strftime("%Y%m%d")))
    return flow_reports_mod.latest_common_buys(env_ingest.security_flows(landed), as_of, DEFAULT_STEP_BACK_ATTEMPTS)


def paginate(spark: SparkSession, root: str, trade_date=None, page: int = 0,
             size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One page of a day's ranked common buys (default: page 0 of the newest
    trading day, ten rows a page)."""
    landed = read_landed(spark, root, "flow_reports")
    if trade_date is None:
        newest = _latest_landed_day(spark, root, "flow_reports", "request_date", "yyyyMMdd")
        row = _newest_with_rows(landed, "request_date", newest, env_ingest.security_flows).agg(F.max("trade_date")).first()
        trade_date = row[0] or newest
    day = datetime.date.fromisoformat(str(trade_date)).strftime("%Y%m%d")
    flows = env_ingest.security_flows(landed.where(F.col("request_date") == day))
    return flow_reports_mod.paginate_common_buys(flow_reports_mod.common_buys(flows),
                                                 trade_date, page, size)


def table_search(spark: SparkSession, root: str, query: str = "00") -> DataFrame:
    """Common buys in which every word of ``query`` occurs, ignoring case."""
    return flow_reports_mod.search_common_buys(flow_reports_mod.common_buys(_flows(spark, root)), query)


def rolling_net_flows(spark: SparkSession, root: str) -> DataFrame:
    """Per security and day, net shares summed over the last five market days."""
    return flow_reports_mod.rolling_net_flows(_flows_reused(spark, root), DEFAULT_ROLLING_DAYS)


def multi_day_top_flows(spark: SparkSession, root: str) -> DataFrame:
    """Per day, top-k lists of five-day accumulated net shares per investor class."""
    return flow_reports_mod.multi_day_top_flows(_flows_reused(spark, root), DEFAULT_ROLLING_DAYS, DEFAULT_TOP_K)


def segment_net_flows(spark: SparkSession, root: str) -> DataFrame:
    """Per day and feed segment, net totals and buyer and seller counts."""
    return flow_reports_mod.segment_net_flows(_flows(spark, root))


def flow_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Per security and day, consecutive market days of net buying per class."""
    return flow_reports_mod.flow_streaks(_flows_reused(spark, root))


def security_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Each code's successive names with the dates they were reported, as a written dimension."""
    return _written(spark, flow_reports_mod.security_name_history(_flows(spark, root)), "security_name_history", None)


def approx_flow_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per day, approximate 10th, 50th and 90th percentiles of foreign net shares."""
    return flow_reports_mod.approx_flow_quantiles(_flows(spark, root))


# --------------------------------------------------- pages, files, ticks

def _positions(spark: SparkSession, root: str) -> DataFrame:
    return page_ingest.futures_positions(read_landed(spark, root, "futures_pages"))


def _rates(spark: SparkSession, root: str, currency: str | None = None) -> DataFrame:
    """Typed rates; with ``currency``, other currencies' pages aren't parsed."""
    pages = read_landed(spark, root, "rate_pages")
    return page_ingest.fx_rates(pages.where(F.col("currency") == currency) if currency else pages)


def _board(spark: SparkSession, root: str) -> DataFrame:
    return page_ingest.fx_board(read_landed(spark, root, "rate_pages"))


def _totals(spark: SparkSession, root: str) -> DataFrame:
    return env_ingest.investor_totals(read_landed(spark, root, "investor_reports"))


def _daily(spark: SparkSession, root: str) -> DataFrame:
    return env_ingest.market_daily(read_landed(spark, root, "turnover_reports"))


def _funds(spark: SparkSession, root: str) -> DataFrame:
    return file_ingest.fundamentals(read_landed(spark, root, "fundamentals_files"))


def _quotes(spark: SparkSession, root: str) -> DataFrame:
    return file_ingest.quotes(read_landed(spark, root, "quote_ticks"))


def _ticks(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "quote_ticks")


def _latest_landed_day(spark: SparkSession, root: str, table: str, column: str,
                       fmt: str | None = None) -> str:
    """The newest date among a landed table's metadata column: a scan of one
    small column, so default dates never parse documents."""
    df = read_landed(spark, root, table)
    day = F.try_to_date(F.col(column), fmt) if fmt else F.to_date(F.col(column))
    row = df.agg(F.max(day)).first()
    return str(row[0]) if row and row[0] is not None else "1970-01-01"


def ingest_futures_pages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed futures_positions: net open interest per day, product and investor class."""
    checkpoint_dir(spark)
    # Table and quarantine are written from the same grids, so pages are parsed once.
    grids = page_ingest.parsed_futures_pages(read_landed(spark, root, "futures_pages")).checkpoint(eager=True)
    result = page_ingest.futures_grid_positions(grids)
    return _written(spark, result.table, "futures_positions", out, quarantine=result.quarantine)


def ingest_rate_history_pages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed fx_rates: cash buy and sell rate per currency and date."""
    result = page_ingest.ingest_rate_history_pages(read_landed(spark, root, "rate_pages"))
    return _written(spark, result.table, "fx_rates", out, quarantine=result.quarantine)


def ingest_rate_board_pages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed fx_board: per board page and row, currency, cash rates and history link."""
    return _written(spark, _board(spark, root), "fx_board", out)


def ingest_fundamentals_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed fundamentals history: EPS, growth, ROE, P/E and P/B per file and security."""
    result = file_ingest.ingest_fundamentals_files(read_landed(spark, root, "fundamentals_files"))
    return _written(spark, result.table, "fundamentals", out, quarantine=result.quarantine)


def csv_scan(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed fundamentals history from a storage folder of valuation CSV files,
    named ``<published_on>_<file_id>.csv``. Files that give no rows are listed by
    name, with the reason, in ``fundamentals_quarantine`` beside the table."""
    result = file_ingest.ingest_valuation_folder(valuation_files(spark, folder))
    return _written(spark, result.table, "fundamentals", out, quarantine=result.quarantine)


def ingest_quote_ticks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed quotes: one row per distinct security update, repeats collapsed."""
    result = file_ingest.ingest_quote_ticks(_ticks(spark, root))
    dated = result.table.withColumn("quote_date", F.to_date("quote_time"))
    return _written(spark, dated, "quotes", out, "quote_date", result.quarantine).drop("quote_date")


def html_table_grid(spark: SparkSession, root: str, table_index: int = 2) -> DataFrame:
    """The n-th table of every futures page as a grid of cell texts."""
    return page_ingest.futures_grids(read_landed(spark, root, "futures_pages"), table_index)


def html_table_rows(spark: SparkSession, root: str, title: str | None = None) -> DataFrame:
    """Body rows of the table titled ``title`` (default: the page's rate table)
    of every rate page, as element lists."""
    return page_ingest.rate_table_rows(read_landed(spark, root, "rate_pages"), title)


# ---------------------------------------------------------------- market

def investor_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each investor class's stated net amount per day in units of 100 million."""
    return market.investor_summary(_totals(spark, root))


def market_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Per day, traded value in units of 100 million and the index change."""
    return market.market_turnover(_daily(spark, root))


def investor_totals_check(spark: SparkSession, root: str) -> DataFrame:
    """Investor totals whose net is not buy minus sell, and days whose total row disagrees."""
    return market.investor_totals_check(_totals(spark, root))


def turnover_index_check(spark: SparkSession, root: str) -> DataFrame:
    """Days whose index change disagrees with the difference of consecutive closes."""
    return market.turnover_index_check(_daily(spark, root))


def investor_net_cumulative(spark: SparkSession, root: str) -> DataFrame:
    """Running total of each investor class's stated net amount."""
    return market.investor_net_cumulative(_totals(spark, root))


def turnover_rolling_average(spark: SparkSession, root: str) -> DataFrame:
    """Per day, traded value with its 5- and 20-day trailing averages."""
    return market.turnover_rolling_average(_daily(spark, root))


def trading_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Every calendar date, whether it traded, and its neighbouring trading days."""
    return market.trading_calendar(_daily(spark, root))


# -------------------------------------------------------------------- fx

def fx_history(spark: SparkSession, root: str, as_of=None, currency: str = "USD",
               months: int = 6) -> DataFrame:
    """Cash rates of one currency over the months up to ``as_of`` (default: the
    newest rate-page fetch date), ascending."""
    as_of = as_of or _latest_landed_day(spark, root, "rate_pages", "fetched_at")
    return fx.fx_history(_rates(spark, root, currency), as_of, currency, months)


def fx_spot(spark: SparkSession, root: str) -> DataFrame:
    """From each board page, the first listed currency with its cash rates and history link."""
    return fx.fx_spot(_board(spark, root))


def fx_ewma(spark: SparkSession, root: str) -> DataFrame:
    """Per currency and date, the exponentially weighted moving average of the mid rate."""
    return fx.fx_ewma(_rates(spark, root))


def fx_month_end_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per currency and month, the rates of the last quoted date."""
    return fx.fx_month_end_rates(_rates(spark, root))


def fx_spread_history(spark: SparkSession, root: str) -> DataFrame:
    """Per currency and date, mid rate, cash spread and spread in basis points."""
    return fx.fx_spread_history(_rates(spark, root))


def fx_board_history_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Board cash rates that disagree with, or lack, the history rate of the same day."""
    pages = read_landed(spark, root, "rate_pages")
    fetched = pages.where("kind = 'board'").select("page_id", "fetched_at")
    return fx.fx_board_history_reconcile(page_ingest.fx_board(pages), fetched, page_ingest.fx_rates(pages))


# --------------------------------------------------------------- futures

def futures_open_interest(spark: SparkSession, root: str) -> DataFrame:
    """Per day, net open interest of dealers, trusts and foreign investors in one product."""
    return positions.futures_open_interest(_positions(spark, root))


def futures_oi_changes(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day change of net open interest per product and investor class."""
    return positions.futures_oi_changes(_positions(spark, root))


# ---------------------------------------------------------------- screens

def value_screen(spark: SparkSession, root: str) -> DataFrame:
    """Securities whose latest fundamentals pass the value screen."""
    return screens.value_screen(_funds(spark, root))


def value_screen_history(spark: SparkSession, root: str) -> DataFrame:
    """The value screen re-run as of every publication date."""
    return screens.value_screen_history(_funds(spark, root))


def screen_entries_exits(spark: SparkSession, root: str) -> DataFrame:
    """Securities entering or leaving the screen between publication dates."""
    funds = _funds(spark, root)
    return screens.screen_entries_exits(screens.value_screen_history(funds), funds)


def screened_common_buys(spark: SparkSession, root: str) -> DataFrame:
    """Common buys of securities passing the screen on fundamentals known that day."""
    return screens.screened_common_buys(flow_reports_mod.common_buys(_flows(spark, root)), _funds(spark, root))


# --------------------------------------------------------------- overview

def daily_overview(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The front page as one long table for ``as_of`` (default: the newest
    landed investor request date)."""
    as_of = as_of or _latest_landed_day(spark, root, "investor_reports", "request_date", "yyyyMMdd")
    main_future = _newest_with_rows(
        read_landed(spark, root, "futures_pages"), "page_date", as_of,
        lambda pages: page_ingest.futures_positions(pages).where(F.col("product") == page_ingest.MAIN_INDEX_FUTURE))
    return overview.daily_overview(_totals(spark, root), main_future, _rates(spark, root, "USD"), as_of)


def daily_positioning(spark: SparkSession, root: str) -> DataFrame:
    """Per day, foreign spot net shares and amount and main-future net open interest."""
    return overview.daily_positioning(_flows(spark, root), _totals(spark, root), _positions(spark, root))


# ---------------------------------------------------------------- quality

def flow_report_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per landed flow fetch, its status, row count and unparsable net cells."""
    return quality.flow_report_quality(read_landed(spark, root, "flow_reports"))


def flow_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Trading days on which a flow segment has no usable data, and rows on non-trading days."""
    return quality.flow_coverage_gaps(read_landed(spark, root, "flow_reports"), _daily(spark, root))


# ----------------------------------------------------------------- quotes

def quote_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """One-minute OHLC bars with volume per security."""
    return quotes_mod.quote_minute_bars(_quotes(spark, root))


def quote_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per security and day, open, high, low, close, previous close, volume and change."""
    return quotes_mod.quote_daily_summary(_quotes(spark, root))


def top_movers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per day, the largest percentage gainers and losers."""
    return quotes_mod.top_movers(quotes_mod.quote_daily_summary(_quotes(spark, root)), k)


def quote_vwap(spark: SparkSession, root: str) -> DataFrame:
    """Per security and day, the volume-weighted average price of observed trades."""
    return quotes_mod.quote_vwap(_quotes(spark, root))


def quote_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Each security's most recent quote update, upserted into a table keyed by security."""
    table = _fresh_folder(spark, "quote-latest-state")
    stream_quotes.upsert_latest_state(spark, _quotes(spark, root), table, 0, checkpoint_dir(spark))
    return stream_quotes.read_latest_state(spark, table)


def watchlist_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Quote updates of watched securities with the watchlist's market."""
    watchlist = read_landed(spark, root, "watchlist")
    watched = _ticks(spark, root).join(watchlist.select(F.col("security_code").alias("c")), "c", "left_semi")
    return quotes_mod.watchlist_quotes(file_ingest.quotes(watched), watchlist)


def quote_poll_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Intervals of a day with no poll for more than five minutes."""
    return quotes_mod.quote_poll_gaps(_ticks(spark, root))


def quote_delivery_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day, rows, re-deliveries, late rows and the largest lag."""
    return quotes_mod.quote_delivery_lag(_ticks(spark, root))


def approx_distinct_quoted_securities(spark: SparkSession, root: str) -> DataFrame:
    """Per update date, an estimate of the number of quoted securities."""
    return quotes_mod.approx_distinct_quoted_securities(_ticks(spark, root))


def approx_tick_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """Securities holding at least 5% of all tick rows, with their counts."""
    return quotes_mod.approx_tick_heavy_hitters(_ticks(spark, root))


def approx_trade_size_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Per security, approximate median and 90th percentile trade size."""
    return quotes_mod.approx_trade_size_percentiles(_quotes(spark, root))


# ------------------------------------------- maintained tables and streams

def _fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the session's shared checkpoint folder."""
    return scratch_path(spark, f"{name}-{uuid.uuid4().hex}")


def flow_upsert_merge(spark: SparkSession, root: str, split_at=None) -> DataFrame:
    """Build the table from fetches landed before ``split_at``, then merge
    the later fetches into it in place; the result equals a full ingest.
    ``split_at`` defaults to two weeks before the newest fetch."""
    landed = read_landed(spark, root, "flow_reports")
    if split_at is None:
        newest = landed.agg({"fetched_at": "max"}).first()[0]
        split_at = (newest - datetime.timedelta(days=14)) if newest else datetime.datetime(1970, 1, 1)
    table = _fresh_folder(spark, "security-flows")
    staging = checkpoint_dir(spark)
    cut = F.lit(str(split_at)).cast("timestamp_ntz")
    flow_table.merge_fetches(spark, landed.where(F.col("fetched_at") < cut), table, staging)
    flow_table.merge_fetches(spark, landed.where(F.col("fetched_at") >= cut), table, staging)
    return flow_table.read_security_flows(spark, table)


def flow_reports_stream_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the flow stream over the landed fetches and return the table."""
    work = _fresh_folder(spark, "flow-stream")
    stream_flows.run_flow_refresh(spark, landed_stream_path(spark, root, "flow_reports"),
                                  f"{work}/security_flows", f"{work}/checkpoint", checkpoint_dir(spark))
    return flow_table.read_security_flows(spark, f"{work}/security_flows")


def _run_quote_stream(spark: SparkSession, root: str, with_bars: bool) -> str:
    work = _fresh_folder(spark, "quote-stream")
    stream_quotes.run_quote_stream(
        spark, landed_stream_path(spark, root, "quote_ticks"), f"{work}/quotes", f"{work}/late_ticks",
        f"{work}/checkpoint",
        checkpoint_dir(spark), bars_table=f"{work}/bars" if with_bars else None)
    if with_bars:
        stream_quotes.flush_bars(spark, f"{work}/quotes", f"{work}/bars")
    return work


def quote_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Run the quote stream over the landed ticks and return the quotes table."""
    work = _run_quote_stream(spark, root, with_bars=False)
    return stream_quotes.read_quotes(spark, f"{work}/quotes")


def quote_stream_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """Run the quote stream with bar emission and return the bars table."""
    work = _run_quote_stream(spark, root, with_bars=True)
    return stream_quotes.read_bars(spark, f"{work}/bars")


def json_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each day's common buys as one ordered JSON array; also written as one
    document per day under ``out`` (a fresh shared folder by default)."""
    common = flow_reports_mod.common_buys(_flows(spark, root))
    records = sinks.json_records(common, "trade_date", "rank",
                                 ["security_code", "security_name", "foreign_net", "trust_net"])
    target = out or _fresh_folder(spark, "common-buys-json")
    sinks.write_json_documents(records, "trade_date", target)
    return records  # not read back: without common buys, no document is written


def report_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The dashboard's other lists as ordered JSON arrays: per trading day,
    investor totals, open interest in the main future and both investor
    classes' top buys and sells, and each month's USD cash rates. Also written,
    one document per report and date, under ``out`` (a fresh shared folder by
    default)."""
    flows = _flows_reused(spark, root)
    order = F.array_position(F.array(*map(F.lit, page_ingest.INVESTOR_ORDER)), F.col("investor"))
    usd = _rates(spark, root, "USD").withColumn("trade_date", F.trunc("rate_date", "month"))
    lists = {
        "investor_totals": (market.investor_summary(_totals(spark, root)), "investor", ["investor", "net_100m"]),
        "futures_open_interest": (
            positions.futures_open_interest(_positions(spark, root)).withColumn("position", order),
            "position", ["investor", "net_oi_lots", "net_oi_value"]),
        "usd_rates": (usd, "rate_date", ["rate_date", "buy_rate", "sell_rate"]),
    }
    for name, column in (("foreign", "foreign_net"), ("trust", "trust_net")):
        ranked = flow_reports_mod.ranked_lists(flows, column, DEFAULT_TOP_K, sides=("buy", "sell"))
        for side in ("buy", "sell"):
            lists[f"{name}_top_{side}s"] = (ranked.where(F.col("side") == side), "rank",
                                            ["security_code", "security_name", column])
    parts = [sinks.json_records(rows, "trade_date", by, fields).select(F.lit(name).alias("report"), "trade_date", "records")
             for name, (rows, by, fields) in lists.items()]
    documents = reduce(DataFrame.unionByName, parts).checkpoint(eager=True)
    sinks.write_json_documents(documents, ["report", "trade_date"], out or _fresh_folder(spark, "report-documents"))
    return documents


# ------------------------------------------------------------- statistics

def flow_correlation_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of securities whose daily foreign net flows move together."""
    return models.flow_correlation_components(spark, _flows_reused(spark, root))


def flow_profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    """K-means clusters of securities by foreign and trust flow profile."""
    return models.flow_profile_clusters(_flows(spark, root))


def flow_direction_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Next-day foreign net-buying predictions from a time-split logistic model."""
    flows = _flows_reused(spark, root)
    return models.flow_direction_classifier(
        flows, flow_reports_mod.rolling_net_flows(flows, DEFAULT_ROLLING_DAYS),
        flow_reports_mod.flow_streaks(flows))


def turnover_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Traded value forecasts for the next five trading days, from turnover history and flows."""
    return models.turnover_forecast(_daily(spark, root), _totals(spark, root), _flows(spark, root))


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily refresh over the landed tables into a fresh warehouse
    folder; returns the row count of every table it maintains."""
    work = _fresh_folder(spark, "warehouse")
    return refresh.daily_refresh(spark, root, f"{work}/tables", f"{work}/checkpoints",
                                 checkpoint_dir(spark))


def foreign_trust_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per day, how often foreign investors and trusts traded in the same direction."""
    return flow_reports_mod.foreign_trust_agreement(_flows(spark, root))


def spot_futures_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Days when foreign spot buying and main-future positioning point opposite ways."""
    positioning = overview.daily_positioning(_flows(spark, root), _totals(spark, root), _positions(spark, root))
    return overview.spot_futures_divergence(positioning)


def quote_stream_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Run the quote stream with the current-state upsert and return the
    state table: one row per security, its most recent update."""
    work = _fresh_folder(spark, "quote-state")
    stream_quotes.run_quote_stream(
        spark, landed_stream_path(spark, root, "quote_ticks"), f"{work}/quotes", f"{work}/late_ticks",
        f"{work}/checkpoint",
        checkpoint_dir(spark), latest_table=f"{work}/latest")
    return stream_quotes.read_latest_state(spark, f"{work}/latest")


def sector_net_flows(spark: SparkSession, root: str) -> DataFrame:
    """Net shares bought per trading day and industry sector."""
    return flow_reports_mod.sector_net_flows(_flows(spark, root), read_landed(spark, root, "security_master"))


def investor_flow_contribution(spark: SparkSession, root: str) -> DataFrame:
    """How concentrated foreign net buying was on each trading day."""
    return flow_reports_mod.investor_flow_contribution(_flows(spark, root))


def flow_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Audit trail of net figures that changed when a day's segment was fetched again."""
    return revisions.flow_revisions(read_landed(spark, root, "flow_reports"))


def listing_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Spans of trading days with flows missing for listed securities, or present for others."""
    return listings.listing_coverage_gaps(_flows_reused(spark, root), read_landed(spark, root, "security_master"),
                                          _daily(spark, root))


def common_buys_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How each day's common buys did over the following 1, 5 and 20 trading days."""
    return backtest.common_buys_backtest(common_buys(spark, root), quote_daily_summary(spark, root), _daily(spark, root))


def security_day_panel(spark: SparkSession, root: str, name: str | None = None, buckets: int | None = None) -> DataFrame:
    """Flows, sector, price and known valuation per trading day and security, as
    a catalog table in buckets by security: later joins and groupings by
    security need no shuffle. ``name`` is new by default, as is its folder;
    ``buckets`` defaults to the session's shuffle partitions."""
    name = name or f"security_day_panel_{uuid.uuid4().hex}"
    rows = panel.security_day_panel(_flows(spark, root), quote_daily_summary(spark, root), _funds(spark, root),
                                    read_landed(spark, root, "security_master"))
    return sinks.write_bucketed(rows, name, _fresh_folder(spark, name), "security_code",
                                buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))


def quote_stream_outages(spark: SparkSession, root: str) -> DataFrame:
    """Run the outage stream over the landed ticks, judge every session and return the outages table."""
    work = _fresh_folder(spark, "quote-outages")
    stream_outages.run_outage_stream(spark, root, f"{work}/polls", f"{work}/outages", f"{work}/checkpoint")
    stream_outages.judge_open_sessions(spark, root, f"{work}/polls", f"{work}/outages")
    return stream_outages.read_outages(spark, f"{work}/outages")


def flow_cube(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Net flows by day, month or all time, market, sector and feed segment, with totals at every level."""
    cube = flow_reports_mod.flow_cube(_flows(spark, root), read_landed(spark, root, "security_master"))
    return _written(spark, cube, "flow_cube", out)


def flow_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Periods of steady foreign and trust buying or selling of each security."""
    return change_points.flow_change_points(_flows(spark, root))


def common_buy_sets(spark: SparkSession, root: str) -> DataFrame:
    """Groups of securities that are common buys on the same days, and their lift."""
    checkpoint_dir(spark)
    return buy_sets.common_buy_sets(common_buys(spark, root).checkpoint(eager=True))
