"""Feed monitoring: per-fetch quality of the flow feed and coverage gaps.

Each landed envelope is parsed and reduced to one small summary row on the
executor that reads it (status, row and bad-cell counts); only those
summaries are shuffled, never the bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from eodlens.functions.dates import compact_date
from eodlens.functions.numbers import lenient_long
from eodlens.plans.envelope_ingest import FLOW_FIELDS, parse_flow_fetches
from eodlens.sources.envelopes import field_index


def _bad_cells(field: str) -> F.Column:
    idx = field_index("env", field)
    count = F.size(F.filter(F.col("env.data"), lambda r: lenient_long(F.get(r, idx)).isNull()))
    return F.when((idx >= 0) & F.col("env.data").isNotNull(), count).otherwise(0).cast("int")


def flow_fetch_summaries(flow_reports: DataFrame) -> DataFrame:
    """One row per landed flow fetch: parse status before and after the
    choice of fetch, data rows, unparsable net cells and total check."""
    parsed = parse_flow_fetches(flow_reports)
    data_rows = F.coalesce(F.size(F.col("env.data")), F.lit(0))
    data_rows = F.when(F.col("env.data").isNull(), 0).otherwise(data_rows).cast("int")
    summary = parsed.select(
        "report_id", "request_date", "segment", "fetched_at",
        F.col("status").alias("_parse_status"),
        data_rows.alias("data_rows"),
        _bad_cells(FLOW_FIELDS["foreign_net"]).alias("bad_foreign"),
        _bad_cells(FLOW_FIELDS["trust_net"]).alias("bad_trust"),
        F.when(F.col("env.total").isNotNull(), F.col("env.total") == data_rows).alias("total_matches"))
    slice_w = Window.partitionBy("request_date", "segment")
    newest = F.max(F.struct("fetched_at", "report_id")).over(slice_w)
    summary = summary.withColumn("_chosen", newest == F.struct("fetched_at", "report_id"))
    status = (F.when(F.col("_parse_status") != "ok", F.col("_parse_status"))
               .when(~F.col("_chosen"), F.lit("superseded"))
               .otherwise(F.lit("ok")))
    return summary.withColumn("status", status)


def flow_report_quality(flow_reports: DataFrame) -> DataFrame:
    """Per landed flow fetch: status (bad_json, no_data, missing_field,
    superseded, ok), data rows, unparsable foreign and trust net cells and
    whether the stated total matches the rows."""
    return flow_fetch_summaries(flow_reports).select(
        "report_id", "request_date", "segment", "status", "data_rows", "bad_foreign", "bad_trust",
        "total_matches")


def flow_coverage_gaps(flow_reports: DataFrame, daily: DataFrame) -> DataFrame:
    """Trading days on which a flow segment has no usable data (``missing``,
    ``empty`` or ``rejected``), and fetches with rows on non-trading days
    (``unexpected``).

    Each segment's span of request dates is exploded into its days and
    kept on trading days (a broadcast calendar, one row per trading day),
    so the expected grid is built without a range join.
    """
    summaries = flow_fetch_summaries(flow_reports).withColumn(
        "trade_date", compact_date("request_date"))
    chosen = summaries.where("_chosen")
    has_rows = (F.col("_parse_status") == "ok") & (F.col("data_rows") > 0)
    rejected = (F.col("_parse_status") == "bad_json") | (
        (F.col("_parse_status") == "missing_field") & (F.col("data_rows") > 0))
    chosen = chosen.select("trade_date", "segment",
                           F.when(has_rows, F.lit(None))
                            .when(rejected, F.lit("rejected"))
                            .otherwise(F.lit("empty")).alias("_gap"),
                           has_rows.alias("_has_rows"))
    trading = daily.select("trade_date").distinct()
    spans = summaries.groupBy("segment").agg(F.min("trade_date").alias("_lo"), F.max("trade_date").alias("_hi"))
    expected = spans.select("segment", F.explode(F.sequence("_lo", "_hi")).alias("trade_date"))
    expected = expected.join(trading, "trade_date", "left_semi")
    gaps = expected.join(chosen, ["trade_date", "segment"], "left").select(
        "trade_date", "segment", F.coalesce(F.col("_gap"), F.when(F.col("_has_rows").isNull(), F.lit("missing")))
        .alias("reason")).where(F.col("reason").isNotNull())
    unexpected = chosen.where("_has_rows").join(trading, "trade_date", "left_anti").select(
        "trade_date", "segment", F.lit("unexpected").alias("reason"))
    return gaps.unionByName(unexpected)
