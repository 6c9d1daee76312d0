"""Outages of the quote collector per watched security, from the quote stream.

Each micro-batch adds its polls to a table, in a partition of its own, so that a
repeated batch writes the same rows again. A session is judged once no poll of
it can be on time any more: its end and the lateness limit have passed by
arrival time. Its outages are then written as one partition of the outages
table, each of them once, however often the stream stops and goes on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from eodlens.sources.landed import landed_stream_path, read_landed
from eodlens.sources.sinks import write_partitioned
from eodlens.streaming.quotes import FILES_PER_BATCH, LATE_AFTER_SECONDS, _read, is_late, quote_tick_stream

OPENS, CLOSES = dt.time(9, 0), dt.time(13, 30)
MAX_PAUSE_SECONDS = 300
POLL_SCHEMA = "security_code STRING, polled_at TIMESTAMP_NTZ, session_date DATE, batch_id BIGINT"
OUTAGE_COLUMNS = ["security_code", "gap_start", "gap_end", "gap_seconds", "recovered"]
OUTAGE_SCHEMA = ("security_code STRING, gap_start TIMESTAMP_NTZ, gap_end TIMESTAMP_NTZ, gap_seconds DOUBLE, "
                 "recovered BOOLEAN, session_date DATE")


def session_polls(ticks: DataFrame) -> DataFrame:
    """Distinct on-time polls within the session, its first and last moment included."""
    time = F.date_format("polled_at", "HH:mm:ss.SSSSSS")
    inside = time.between(f"{OPENS}.000000", f"{CLOSES}.000000")
    return (ticks.where(~is_late() & inside)
            .select(F.col("c").alias("security_code"), "polled_at", F.to_date("polled_at").alias("session_date")).distinct())


def session_outages(polls: DataFrame, watchlist: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Pauses of more than five minutes between a watched security's polls on
    ``dates``, the session's start and its end; all of it without any poll."""
    watched = (watchlist.select("security_code", "added_on", F.explode(F.array(*map(F.lit, dates))).alias("session_date"))
               .where("added_on <= session_date"))
    moment = lambda time: F.to_timestamp_ntz(F.concat(F.col("session_date").cast("string"), F.lit(f" {time}")))
    edges = watched.select("security_code", "session_date", F.explode(F.array(moment(OPENS), moment(CLOSES))).alias("at"),
                           F.lit(False).alias("polled"))
    seen = polls.join(watched, ["security_code", "session_date"], "left_semi").select(
        "security_code", "session_date", F.col("polled_at").alias("at"), F.lit(True).alias("polled"))
    moments = edges.union(seen).groupBy("security_code", "session_date", "at").agg(F.max("polled").alias("polled"))
    following = F.lead(F.struct("at", "polled")).over(Window.partitionBy("security_code", "session_date").orderBy("at"))
    pause = F.timestamp_diff("MICROSECOND", F.col("at"), F.col("next.at"))
    return (moments.withColumn("next", following).where(pause > MAX_PAUSE_SECONDS * 1_000_000)
            .select("security_code", F.col("at").alias("gap_start"), F.col("next.at").alias("gap_end"),
                    (pause / 1_000_000).alias("gap_seconds"), F.col("next.polled").alias("recovered"), "session_date"))


def judge_sessions(spark: SparkSession, polls_table: str, outages_table: str, watchlist: DataFrame,
                   dates: list[dt.date]) -> None:
    """Write the outages of whole sessions, replacing what was written of them."""
    if dates:
        polls = _read(spark, polls_table, POLL_SCHEMA).where(F.col("session_date").isin(dates))
        write_partitioned(session_outages(polls, watchlist, dates), outages_table, ["session_date"])


def run_outage_stream(spark: SparkSession, landing_root: str, polls_table: str, outages_table: str,
                      checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Take in all landed quote files that are new, judge the sessions that are over, then stop."""
    watchlist = read_landed(spark, landing_root, "watchlist")

    def process(batch: DataFrame, batch_id: int) -> None:
        polls = session_polls(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        write_partitioned(polls, polls_table, ["session_date", "batch_id"])
        latest = batch.agg(F.max("received_at")).first()[0]
        if latest is None:
            return
        # A session is due in the batch that first sees it over, or that still brings polls of it.
        over = lambda date, now: dt.datetime.combine(date, CLOSES) + dt.timedelta(seconds=LATE_AFTER_SECONDS) < now
        known = _read(spark, polls_table, POLL_SCHEMA).where(F.col("batch_id") <= batch_id)
        last_batch = {r[0]: r[1] for r in known.groupBy("session_date").agg(F.max("batch_id")).collect()}
        judged = {r[0] for r in _read(spark, f"{outages_table}_judged", "session_date DATE, batch_id BIGINT")
                  .where(F.col("batch_id") < batch_id).select("session_date").distinct().collect()}
        due = [d for d, b in last_batch.items() if over(d, latest) and (b == batch_id or d not in judged)]
        judge_sessions(spark, polls_table, outages_table, watchlist, due)
        if due:
            write_partitioned(spark.createDataFrame([(d, batch_id) for d in due], "session_date DATE, batch_id BIGINT"),
                              f"{outages_table}_judged", ["batch_id"])

    (quote_tick_stream(spark, landed_stream_path(spark, landing_root, "quote_ticks"), files_per_batch=files_per_batch)
     .writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True)
     .start().awaitTermination())


def judge_open_sessions(spark: SparkSession, landing_root: str, polls_table: str, outages_table: str) -> None:
    """Judge the sessions that are still open, once it is known that nothing more will arrive."""
    judged = _read(spark, f"{outages_table}_judged", "session_date DATE, batch_id BIGINT").select("session_date")
    left = _read(spark, polls_table, POLL_SCHEMA).select("session_date").distinct().join(judged, "session_date", "left_anti")
    judge_sessions(spark, polls_table, outages_table, read_landed(spark, landing_root, "watchlist"), [r[0] for r in left.collect()])


def read_outages(spark: SparkSession, outages_table: str) -> DataFrame:
    return _read(spark, outages_table, OUTAGE_SCHEMA).select(*OUTAGE_COLUMNS)
