"""Corrections of the flow feed: what changed when a day's segment was fetched again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from eodlens.operators.cleaning import keep_latest
from eodlens.plans.envelope_ingest import flow_rows, parse_flow_fetches


def flow_revisions(flow_reports: DataFrame) -> DataFrame:
    """Every net figure that a later fetch of the same day and segment changed,
    added or removed, compared with the fetch before it.

    Only slices that were fetched more than once are parsed; they are found
    from the small columns. A fetch without rows (no data, unreadable or
    lacking a field) is passed over, so the fetches around it are compared with
    each other. Each row then stands on both sides: as the new figure of its
    own fetch and as the old figure of the next one, so that one grouping
    brings the two versions of a security together, without joining the table
    with itself.
    """
    slice_keys = ["request_date", "segment"]
    repeated = flow_reports.groupBy(*slice_keys).count().where("count > 1").select(*slice_keys)
    rows = flow_rows(parse_flow_fetches(flow_reports.join(repeated, slice_keys, "left_semi")))
    rows = keep_latest(rows.where("row_pos IS NOT NULL"), ["report_id", "security_code"], [F.desc("row_pos")])

    fetch = F.struct("fetched_at", "report_id")
    fetches = F.sort_array(F.collect_set(fetch).over(Window.partitionBy(*slice_keys)))
    rows = rows.withColumn("fetches", fetches).withColumn("place", F.array_position("fetches", fetch).cast("int"))
    earlier, later = F.get("fetches", F.col("place") - 2), F.get("fetches", F.col("place"))
    side = lambda new, old, is_new: F.struct(
        new.alias("report_id"), old.alias("prev_report_id"), F.lit(is_new).alias("is_new"))
    sides = F.inline(F.array(side(F.col("report_id"), earlier["report_id"], True),
                             side(later["report_id"], F.col("report_id"), False)))
    compared = (rows.select("trade_date", "segment", "security_code", "foreign_net", "trust_net", sides)
                .where("report_id IS NOT NULL AND prev_report_id IS NOT NULL"))

    values = lambda is_new: F.max(F.when(F.col("is_new") == is_new, F.struct("foreign_net", "trust_net")))
    pairs = compared.groupBy("report_id", "security_code", "prev_report_id", "trade_date", "segment").agg(
        values(False).alias("old"), values(True).alias("new"))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~F.col("old").eqNullSafe(F.col("new")), "revised"))
    return pairs.withColumn("change", change).where("change IS NOT NULL").select(
        "report_id", "security_code", "prev_report_id", "trade_date", "segment", "change",
        F.col("old.foreign_net").alias("old_foreign_net"), F.col("new.foreign_net").alias("new_foreign_net"),
        F.col("old.trust_net").alias("old_trust_net"), F.col("new.trust_net").alias("new_trust_net"))
