"""The daily refresh: ingest newly landed documents, update every typed
table and the per-day reports, and resume cleanly after a stop.

Layout under ``warehouse``: one folder per typed table and report.

* Flow fetches and quote snapshots, the large and growing feeds, go through
  Structured Streaming with ``availableNow``: the checkpoint records which
  landed files were processed, so a run only reads new files, and a run
  stopped part-way resumes from the last committed batch. Their merges are
  idempotent, so a replayed batch cannot duplicate rows.
* The market-wide feeds (investor totals, turnover, futures, rates,
  fundamentals) grow with the span of the archive only, a few rows per
  day, and are rebuilt from all landed documents each run: a rerun gives
  the same tables.
* Flow reports lie in one partition per month, so a long history stays at few
  files, and only the months of the trade dates that flow merges changed are
  rewritten, with dynamic partition overwrite. Merges log these dates
  before they change them, and a log entry counts as finished only once all
  reports are written: dates of a stopped run are refreshed by the next one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from eodlens.plans import (envelope_ingest, file_ingest, flow_table, flows, fx, market, page_ingest, positions,
                           screens)
from eodlens.sources import sinks
from eodlens.sources.landed import landed_stream_path, read_landed
from eodlens.streaming import flows as stream_flows
from eodlens.streaming import quotes as stream_quotes


def _table(warehouse: str, name: str) -> str:
    return os.path.join(warehouse, name)


def refresh_market_tables(spark: SparkSession, landing_root: str, warehouse: str) -> dict[str, tuple]:
    """Rebuild the market-wide typed tables (and their quarantines).
    Returns ``{table: (path, schema)}``."""
    written = {}
    jobs = {
        "investor_totals": (envelope_ingest.ingest_investor_reports, "investor_reports"),
        "market_daily": (envelope_ingest.ingest_turnover_reports, "turnover_reports"),
        "futures_positions": (page_ingest.ingest_futures_pages, "futures_pages"),
        "fx_rates": (page_ingest.ingest_rate_history_pages, "rate_pages"),
        "fundamentals": (file_ingest.ingest_fundamentals_files, "fundamentals_files"),
    }
    for table, (job, source) in jobs.items():
        result = job(read_landed(spark, landing_root, source))
        path = _table(warehouse, table)
        sinks.write_table(result.table, path)
        sinks.write_table(result.quarantine, _table(warehouse, f"{table}_quarantine"))
        written[table] = (path, result.table.schema)
    board = page_ingest.fx_board(read_landed(spark, landing_root, "rate_pages"))
    sinks.write_table(board, _table(warehouse, "fx_board"))
    written["fx_board"] = (_table(warehouse, "fx_board"), board.schema)
    return written


def _read_back(spark: SparkSession, written: dict, name: str) -> DataFrame:
    path, schema = written[name]
    return spark.read.schema(schema).parquet(path)


CHANGE_SCHEMA = "trade_date DATE, change_id STRING"


def unfinished_changes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Logged changes of trade dates whose reports are not all written yet."""
    log, finished = _table(warehouse, "_flow_changes"), _table(warehouse, "_flow_changes_finished")
    changes, done = (spark.read.schema(CHANGE_SCHEMA).parquet(path) if _has_files(spark, path)
                     else spark.createDataFrame([], CHANGE_SCHEMA) for path in (log, finished))
    return changes.join(done, ["trade_date", "change_id"], "left_anti")


def refresh_changed_dates(spark: SparkSession, warehouse: str, fundamentals: DataFrame,
                          staging_root: str) -> dict[str, tuple]:
    """Refresh all that depends on changed trade dates, then mark them finished."""
    # Fixed here, since a merge may log more dates meanwhile. At most one row
    # per calendar day and merge.
    changes = unfinished_changes(spark, warehouse).collect()
    if not changes:
        return {}
    dates = sorted({r["trade_date"] for r in changes})
    written = refresh_flow_reports(spark, warehouse, dates, fundamentals, staging_root)
    written.update(refresh_name_history(spark, warehouse, dates, staging_root))
    (spark.createDataFrame(changes, CHANGE_SCHEMA).coalesce(1)
     .write.mode("append").parquet(_table(warehouse, "_flow_changes_finished")))
    return written


def refresh_flow_reports(spark: SparkSession, warehouse: str, dates: list,
                         fundamentals: DataFrame, staging_root: str) -> dict[str, tuple]:
    """Rewrite the flow reports of the months of ``dates``, and the JSON
    documents of ``dates`` themselves."""
    month = F.trunc("trade_date", "month")
    months = sorted({day.replace(day=1) for day in dates})
    table = flow_table.read_security_flows(spark, _table(warehouse, "security_flows"))
    stage = os.path.join(staging_root, f"flow-reports-{uuid.uuid4().hex}")
    try:
        # All reports read the same settled rows, so they are settled once.
        table.where((F.col("trade_date") >= months[0]) & month.isin(months)).write.parquet(f"{stage}/flows")
        rows = spark.read.schema(table.schema).parquet(f"{stage}/flows")
        common = flows.common_buys(rows)
        reports = {
            "common_buys": common,
            "common_sells": flows.common_sells(rows),
            "foreign_flows": flows.foreign_flows(rows),
            "trust_flows": flows.trust_flows(rows),
            "segment_net_flows": flows.segment_net_flows(rows),
            "foreign_trust_agreement": flows.foreign_trust_agreement(rows),
            "investor_flow_contribution": flows.investor_flow_contribution(rows),
            "approx_flow_quantiles": flows.approx_flow_quantiles(rows),
            "screened_common_buys": screens.screened_common_buys(common, fundamentals),
        }
        written = {}
        for name, df in reports.items():
            path = _table(warehouse, name)
            sinks.write_partitioned(df.withColumn("trade_month", month), path, ["trade_month"])
            written[name] = (path, df.schema)
        records = sinks.json_records(common.where(F.col("trade_date").isin(dates)), "trade_date", "rank",
                                     ["security_code", "security_name", "foreign_net", "trust_net"])
        sinks.write_json_documents(records, "trade_date", _table(warehouse, "common_buys_json"))
        return written
    finally:
        _delete_own(spark, stage)


NAME_BUCKETS = 64


def refresh_name_history(spark: SparkSession, warehouse: str, dates: list,
                         staging_root: str) -> dict[str, tuple]:
    """Merge the security-name dimension: recompute the name runs of every
    code that appears on one of ``dates``, and replace only the code-hash
    buckets holding those codes (dynamic partition overwrite)."""
    table = flow_table.read_security_flows(spark, _table(warehouse, "security_flows"))
    bucket = F.pmod(F.xxhash64("security_code"), F.lit(NAME_BUCKETS)).cast("int")
    buckets = (table.where(F.col("trade_date").isin(dates))
               .select(bucket.alias("code_bucket")).distinct())
    codes = table.withColumn("code_bucket", bucket).join(buckets, "code_bucket", "left_semi")
    history = flows.security_name_history(codes).withColumn("code_bucket", bucket)
    path = _table(warehouse, "security_name_history")
    stage = os.path.join(staging_root, f"names-{uuid.uuid4().hex}")
    history.write.parquet(stage)
    sinks.write_partitioned(spark.read.parquet(stage), path, ["code_bucket"])
    _delete_own(spark, stage)
    return {"security_name_history": (path, history.schema)}


def daily_refresh(spark: SparkSession, landing_root: str, warehouse: str, checkpoint_root: str,
                  staging_root: str) -> DataFrame:
    """Run the whole refresh; returns (table, path, rows) for every table."""
    stream_flows.run_flow_refresh(
        spark, landed_stream_path(spark, landing_root, "flow_reports"), _table(warehouse, "security_flows"),
        os.path.join(checkpoint_root, "flows"),
        staging_root,
        change_log=_table(warehouse, "_flow_changes"))
    stream_quotes.run_quote_stream(
        spark, landed_stream_path(spark, landing_root, "quote_ticks"), _table(warehouse, "quotes"),
        _table(warehouse, "late_quote_ticks"),
        os.path.join(checkpoint_root, "quotes"), staging_root,
        bars_table=_table(warehouse, "minute_bars"),
        latest_table=_table(warehouse, "quote_latest_state"))
    written = refresh_market_tables(spark, landing_root, warehouse)
    daily = _read_back(spark, written, "market_daily")
    totals = _read_back(spark, written, "investor_totals")
    funds = _read_back(spark, written, "fundamentals")
    futures = _read_back(spark, written, "futures_positions")
    rates = _read_back(spark, written, "fx_rates")
    for name, df in (("investor_summary", market.investor_summary(totals)),
                     ("investor_net_cumulative", market.investor_net_cumulative(totals)),
                     ("investor_totals_check", market.investor_totals_check(totals)),
                     ("market_turnover", market.market_turnover(daily)),
                     ("turnover_rolling_average", market.turnover_rolling_average(daily)),
                     ("turnover_index_check", market.turnover_index_check(daily)),
                     ("trading_calendar", market.trading_calendar(daily)),
                     ("futures_open_interest", positions.futures_open_interest(futures)),
                     ("futures_oi_changes", positions.futures_oi_changes(futures)),
                     ("fx_month_end_rates", fx.fx_month_end_rates(rates)),
                     ("fx_spread_history", fx.fx_spread_history(rates)),
                     ("value_screen", screens.value_screen(funds))):
        sinks.write_table(df, _table(warehouse, name))
        written[name] = (_table(warehouse, name), df.schema)
    written.update(refresh_changed_dates(spark, warehouse, funds, staging_root))
    counts = [(name, path, _read_back(spark, written, name).count())
              for name, (path, _) in sorted(written.items())]
    counts.append(("security_flows", _table(warehouse, "security_flows"),
                   flow_table.read_security_flows(spark, _table(warehouse, "security_flows")).count()))
    counts.append(("quotes", _table(warehouse, "quotes"),
                   stream_quotes.read_quotes(spark, _table(warehouse, "quotes")).count()))
    counts.append(("minute_bars", _table(warehouse, "minute_bars"),
                   stream_quotes.read_bars(spark, _table(warehouse, "minute_bars")).count()))
    counts.append(("quote_latest_state", _table(warehouse, "quote_latest_state"),
                   stream_quotes.read_latest_state(spark, _table(warehouse, "quote_latest_state")).count()))
    return spark.createDataFrame([(n, p, int(c)) for n, p, c in counts],
                                 "table STRING, path STRING, rows BIGINT")


def _has_files(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def _delete_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created in the same run."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark._jsc.hadoopConfiguration()).delete(p, True)
