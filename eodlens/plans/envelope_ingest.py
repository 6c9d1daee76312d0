"""Ingest jobs for the three JSON envelope feeds.

Each job picks the fetch that counts per request (latest ``fetched_at``,
ties to the larger id), parses its envelope on the executors, resolves
columns by name within each document, and returns the typed table together
with a quarantine of rejected envelopes (id and reason).

Shape of the jobs: the fetch that counts is chosen before documents are
parsed, and repeated output keys are settled by a window that keeps rank 1
(pre-trimmed per map task by WindowGroupLimit). Of the flow envelopes, the
large feed, only ids are shuffled for the choice; documents are parsed where
they are read, so only typed rows travel.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, functions as F

from eodlens.functions.dates import compact_date, minguo_date
from eodlens.functions.numbers import decimal_or_null, lenient_long
from eodlens.functions.text import strip_ws
from eodlens.operators.cleaning import keep_latest
from eodlens.sources.envelopes import (
    field_index,
    has_no_data,
    is_bad_json,
    missing_field,
    parse_envelope,
)

# Source field names of the daily institutional flow report (security code,
# security name, foreign net shares excluding foreign dealers, trust net shares).
FLOW_FIELDS = {
    "security_code": "證券代號",
    "security_name": "證券名稱",
    "foreign_net": "外陸資買賣超股數(不含外資自營商)",
    "trust_net": "投信買賣超股數",
}

# Source field names of the market-wide investor totals (class label, buy,
# sell and net amounts in NTD).
INVESTOR_FIELDS = {
    "investor": "單位名稱",
    "buy_amount": "買進金額",
    "sell_amount": "賣出金額",
    "net_amount": "買賣差額",
}

# Source field names of the monthly turnover report (date in the Minguo
# calendar, traded shares, traded value, trade count, index close, change).
TURNOVER_FIELDS = {
    "trade_date": "日期",
    "traded_shares": "成交股數",
    "traded_value": "成交金額",
    "trade_count": "成交筆數",
    "index_close": "發行量加權股價指數",
    "index_change": "漲跌點數",
}

SECURITY_FLOWS_COLUMNS = ["trade_date", "security_code", "security_name", "foreign_net",
                          "trust_net", "segment", "report_id"]


class Ingested(NamedTuple):
    """A typed table and the quarantine of documents it rejected."""
    table: DataFrame
    quarantine: DataFrame


def _latest_fetch(df: DataFrame, keys, id_col: str = "report_id") -> DataFrame:
    return keep_latest(df, keys, [F.col("fetched_at").desc(), F.col(id_col).desc()])


def _cell(env: str, name: str) -> Column:
    return F.get(F.col("row"), field_index(env, name))


# ------------------------------------------------------------------ flows

def flow_fetch_status(env: str = "env") -> Column:
    """Status of one flow fetch before the choice of fetch: bad_json,
    no_data, missing_field or ok."""
    return (F.when(is_bad_json(env), F.lit("bad_json"))
             .when(has_no_data(env), F.lit("no_data"))
             .when(missing_field(env, FLOW_FIELDS.values()).isNotNull(), F.lit("missing_field"))
             .otherwise(F.lit("ok")))


def dealt_fetches(fetches: DataFrame) -> DataFrame:
    """The fetches of a small archive or batch, which one task would read and
    parse alone, dealt to all cores."""
    if fetches.rdd.getNumPartitions() > 1:
        return fetches
    return fetches.repartition(fetches.sparkSession.sparkContext.defaultParallelism, "report_id")


def parse_flow_fetches(fetches: DataFrame) -> DataFrame:
    """Per fetch: its ids, the parsed envelope and its status."""
    return (fetches
            .select("report_id", "request_date", "segment", "fetched_at",
                    parse_envelope("body").alias("env"))
            .withColumn("status", flow_fetch_status("env")))


def flow_rows(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed rows of every fetch, with the fetch's ordering columns (and ``keep``) kept.

    A fetch that is empty or rejected gives one row without ``row_pos``, so
    that it can still supersede an earlier fetch.
    """
    # Fields are found once per document, so its rows don't carry the envelope along.
    places = [field_index("env", field).alias(f"{name}_at") for name, field in FLOW_FIELDS.items()]
    data = F.when(F.col("status") == "ok", F.col("env.data"))
    rows = parsed.select("report_id", "request_date", "segment", "fetched_at", *keep, *places,
                         F.posexplode_outer(data).alias("row_pos", "row"))
    cell = lambda name: F.get("row", F.col(f"{name}_at"))
    return rows.select(
        compact_date("request_date").alias("trade_date"), "request_date",
        cell("security_code").alias("security_code"), strip_ws(cell("security_name")).alias("security_name"),
        lenient_long(cell("foreign_net")).alias("foreign_net"), lenient_long(cell("trust_net")).alias("trust_net"),
        "segment", "report_id", "fetched_at", "row_pos", *keep)


def rejection_reason() -> Column:
    """Why a parsed flow fetch is rejected: unparsable, or with data rows but
    lacking a required field; NULL when accepted."""
    lacking = (F.col("status") == "missing_field") & (F.size(F.col("env.data")) > 0)
    return (F.when(F.col("status") == "bad_json", F.lit("bad_json"))
             .when(lacking, F.concat(F.lit("missing_field:"), missing_field("env", FLOW_FIELDS.values()))))


def superseded_fetches(flow_reports: DataFrame) -> DataFrame:
    """Ids of the fetches that a later one of the same day and segment replaces.

    Found from the small columns alone. They are few, so leaving them out is
    a broadcast join where documents are read, before any is parsed.
    """
    newest = Window.partitionBy("request_date", "segment").orderBy(F.col("fetched_at").desc(), F.col("report_id").desc())
    return (flow_reports.select("report_id", F.row_number().over(newest).alias("place"))
            .where("place > 1").select("report_id"))


def ingest_flow_reports(flow_reports: DataFrame) -> Ingested:
    """Landed flow envelopes -> ``security_flows`` and its quarantine.

    Per (request_date, segment) only the latest fetch counts; columns are
    found by name; net cells are read leniently (NULL when not an integer);
    a code repeated within a day keeps the later fetch, then the later row.
    """
    parsed = parse_flow_fetches(flow_reports.join(superseded_fetches(flow_reports), "report_id", "left_anti"))
    settled = keep_latest(flow_rows(parsed).where("row_pos IS NOT NULL"), ["trade_date", "security_code"],
                          [F.col("fetched_at").desc(), F.col("report_id").desc(), F.col("row_pos").desc()])
    quarantine = (parsed.select("report_id", "request_date", "segment", rejection_reason().alias("reason"))
                  .where("reason IS NOT NULL"))
    return Ingested(settled.select(*SECURITY_FLOWS_COLUMNS), quarantine)


def security_flows(flow_reports: DataFrame) -> DataFrame:
    """The typed ``security_flows`` table from landed flow envelopes."""
    return ingest_flow_reports(flow_reports).table


# -------------------------------------------------------------- investors

def ingest_investor_reports(investor_reports: DataFrame) -> Ingested:
    """Landed market-wide envelopes -> ``investor_totals`` and quarantine.

    Strict: an envelope with an amount that is not an integer, a missing
    field or a bad date gives no rows and is quarantined. Amounts are taken
    as stated, never recomputed.
    """
    chosen = _latest_fetch(investor_reports, ["request_date"])
    parsed = chosen.select("report_id", "request_date", "fetched_at",
                           parse_envelope("body").alias("env"))
    idx = {k: field_index("env", v) for k, v in INVESTOR_FIELDS.items()}
    amounts = ["buy_amount", "sell_amount", "net_amount"]
    bad_amount = F.exists(F.col("env.data"), lambda r: (
        lenient_long(F.get(r, idx[amounts[0]])).isNull()
        | lenient_long(F.get(r, idx[amounts[1]])).isNull()
        | lenient_long(F.get(r, idx[amounts[2]])).isNull()))
    reason = (F.when(is_bad_json("env"), F.lit("bad_json"))
               .when(has_no_data("env"), F.lit(None))
               .when(missing_field("env", INVESTOR_FIELDS.values()).isNotNull(),
                     F.concat(F.lit("missing_field:"), missing_field("env", INVESTOR_FIELDS.values())))
               .when(compact_date(F.col("env.date")).isNull(), F.lit("bad_date"))
               .when(bad_amount, F.lit("bad_amount")))
    parsed = parsed.withColumn("reason", reason).withColumn("no_data", has_no_data("env"))
    good = parsed.where(F.col("reason").isNull() & ~F.col("no_data"))
    rows = good.select("report_id", "fetched_at", "env",
                       F.posexplode("env.data").alias("row_pos", "row"))
    typed = rows.select(
        compact_date(F.col("env.date")).alias("trade_date"),
        strip_ws(_cell("env", INVESTOR_FIELDS["investor"])).alias("investor"),
        *[lenient_long(_cell("env", INVESTOR_FIELDS[a])).alias(a) for a in amounts],
        "report_id", "fetched_at", "row_pos")
    table = keep_latest(typed, ["trade_date", "investor"],
                        [F.col("fetched_at").desc(), F.col("report_id").desc(),
                         F.col("row_pos").desc()])
    table = table.select("trade_date", "investor", *amounts)
    quarantine = parsed.where(F.col("reason").isNotNull()).select("report_id", "request_date", "reason")
    return Ingested(table, quarantine)


def investor_totals(investor_reports: DataFrame) -> DataFrame:
    return ingest_investor_reports(investor_reports).table


# --------------------------------------------------------------- turnover

def ingest_turnover_reports(turnover_reports: DataFrame) -> Ingested:
    """Landed monthly turnover envelopes -> ``market_daily`` and quarantine.

    The latest fetch of a month supersedes earlier partial ones. Dates are
    Minguo ``yyy/MM/dd``; counts are strict integers (one bad count or date
    rejects the envelope); index level and change are lenient decimals.
    """
    chosen = _latest_fetch(turnover_reports, ["request_date"])
    parsed = chosen.select("report_id", "request_date", "fetched_at",
                           parse_envelope("body").alias("env"))
    idx = {k: field_index("env", v) for k, v in TURNOVER_FIELDS.items()}
    counts = ["traded_shares", "traded_value", "trade_count"]
    bad_row = F.exists(F.col("env.data"), lambda r: (
        minguo_date(F.get(r, idx["trade_date"])).isNull()
        | lenient_long(F.get(r, idx[counts[0]])).isNull()
        | lenient_long(F.get(r, idx[counts[1]])).isNull()
        | lenient_long(F.get(r, idx[counts[2]])).isNull()))
    reason = (F.when(is_bad_json("env"), F.lit("bad_json"))
               .when(has_no_data("env"), F.lit(None))
               .when(missing_field("env", TURNOVER_FIELDS.values()).isNotNull(),
                     F.concat(F.lit("missing_field:"), missing_field("env", TURNOVER_FIELDS.values())))
               .when(bad_row, F.lit("bad_date_or_count")))
    parsed = parsed.withColumn("reason", reason).withColumn("no_data", has_no_data("env"))
    good = parsed.where(F.col("reason").isNull() & ~F.col("no_data"))
    rows = good.select("report_id", "fetched_at", "env",
                       F.posexplode("env.data").alias("row_pos", "row"))
    typed = rows.select(
        minguo_date(_cell("env", TURNOVER_FIELDS["trade_date"])).alias("trade_date"),
        *[lenient_long(_cell("env", TURNOVER_FIELDS[c])).alias(c) for c in counts],
        decimal_or_null(_cell("env", TURNOVER_FIELDS["index_close"])).alias("index_close"),
        decimal_or_null(_cell("env", TURNOVER_FIELDS["index_change"])).alias("index_change"),
        "report_id", "fetched_at", "row_pos")
    table = keep_latest(typed, ["trade_date"],
                        [F.col("fetched_at").desc(), F.col("report_id").desc(),
                         F.col("row_pos").desc()])
    table = table.select("trade_date", *counts, "index_close", "index_change")
    quarantine = parsed.where(F.col("reason").isNotNull()).select("report_id", "request_date", "reason")
    return Ingested(table, quarantine)


def market_daily(turnover_reports: DataFrame) -> DataFrame:
    return ingest_turnover_reports(turnover_reports).table
