"""Continuous quote ingestion and one-minute bars.

State lives in the output tables, not in executor memory: an update is new
when its (code, update time) is not yet in the quotes table, so duplicates
are caught however far apart they arrive, with no unbounded state store.
Every table is partitioned by micro-batch id (and by date), and each batch
overwrites only its own partitions, so a batch replayed after a stop
rewrites the same rows instead of appending them twice.

Bars are emitted once complete and never revised. A minute M of security s
is complete when the stream holds an on-time poll of s at time P >= M + 1
minute and every poll up to P has had time to arrive (P is at most the
latest arrival minus the lateness limit). Polls show the latest update as
of the poll, so an update of minute M not seen by then can never appear
later. After the last batch, :func:`flush_bars` emits the remaining bars.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from eodlens.functions.dates import epoch_millis_local, minute_start
from eodlens.operators.cleaning import keep_latest
from eodlens.plans.file_ingest import QUOTE_COLUMNS, tick_millis, type_quotes
from eodlens.plans.quotes import quote_minute_bars
from eodlens.sources.landed import LANDED_SCHEMAS
from eodlens.sources.sinks import write_partitioned

LATE_AFTER_SECONDS = 600
BAR_COLUMNS = ["security_code", "bar_start", "open", "high", "low", "close", "volume", "updates"]
STORED_QUOTE_SCHEMA = (
    "market STRING, security_code STRING, security_name STRING, last_price DOUBLE, "
    "trade_volume BIGINT, total_volume BIGINT, open_price DOUBLE, high_price DOUBLE, "
    "low_price DOUBLE, prev_close DOUBLE, quote_time TIMESTAMP_NTZ, polled_at TIMESTAMP_NTZ, "
    "received_at TIMESTAMP_NTZ, quote_date DATE, batch_id BIGINT")
BAR_SCHEMA = ("security_code STRING, bar_start TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, low DOUBLE, "
              "close DOUBLE, volume BIGINT, updates INT, bar_date DATE, batch_id BIGINT")


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if _exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _batch_ids(spark: SparkSession, table: str) -> list[int]:
    """The batches that have a folder in ``table``."""
    if not _exists(spark, table):
        return []
    p = spark._jvm.org.apache.hadoop.fs.Path(table)
    names = [f.getPath().getName() for f in p.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(p)]
    return [int(name.removeprefix("batch_id=")) for name in names if name.startswith("batch_id=")]


def _delete_own(spark: SparkSession, path: str) -> None:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark._jsc.hadoopConfiguration()).delete(p, True)


def _write_via(spark: SparkSession, df: DataFrame, stage: str, table: str, partition_by) -> None:
    """Write ``df`` to a staging folder first, then into ``table``: a query
    may not overwrite partitions of a table it also reads."""
    df.write.parquet(stage)
    write_partitioned(spark.read.parquet(stage), table, partition_by)


def _write_batch(df: DataFrame, table: str, batch_id: int, partition_by=()) -> None:
    """Write a batch's rows into its own folder of ``table``, in one go.

    The rows may come from earlier batches of the same table: only this
    batch's folder is replaced, and none of its files are read.
    """
    rows = df.hint("rebalance", *partition_by) if partition_by else df
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{table}/batch_id={batch_id}")


def is_late(received="received_at", polled="polled_at") -> F.Column:
    lag = F.timestamp_diff("MICROSECOND", F.col(polled), F.col(received))
    return lag > F.lit(LATE_AFTER_SECONDS * 1_000_000)


FILES_PER_BATCH = 200  # landed files that one micro-batch takes at most


def quote_tick_stream(spark: SparkSession, landing_dir: str, file_glob: str = "*.parquet",
                      files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A streaming DataFrame of landed quote snapshots."""
    return (spark.readStream.schema(LANDED_SCHEMAS["quote_ticks"])
            .option("pathGlobFilter", file_glob)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


def ingest_quote_batch(spark: SparkSession, batch: DataFrame, batch_id: int, quotes_table: str,
                       late_table: str, staging_root: str) -> None:
    """One micro-batch: late rows to the side table unchanged; on-time rows
    deduplicated within the batch (earliest arrival) and against every
    earlier batch already in the quotes table; new updates appended.

    The landed files are read twice, once for each table."""
    # A batch spans few quote dates; naming them prunes the table read to those
    # partitions. They are gathered while the late rows are picked out.
    quote_date = F.when(~is_late(), F.to_date(epoch_millis_local("tlong")))
    gathered = Observation()
    late = (batch.observe(gathered, F.collect_set(quote_date).alias("dates"))
            .where(is_late()).withColumn("batch_id", F.lit(batch_id).cast("bigint")))
    stage = f"{staging_root}/late-ticks-{uuid.uuid4().hex}"
    try:
        _write_via(spark, late, stage, late_table, ["batch_id"])
    finally:
        _delete_own(spark, stage)
    dates = gathered.get["dates"]

    on_time = batch.where(~is_late()).withColumn("_ms", tick_millis("tlong"))
    on_time = on_time.where(F.col("_ms").isNotNull())
    first = keep_latest(on_time, ["c", "_ms"], [F.col("received_at").asc()])
    typed = type_quotes(first, keep=["polled_at", "received_at"])
    typed = typed.withColumn("quote_date", F.to_date("quote_time"))
    seen = (_read(spark, quotes_table, STORED_QUOTE_SCHEMA)
            .where((F.col("batch_id") < batch_id) & F.col("quote_date").isin(dates))
            .select("security_code", "quote_time"))
    new = typed.join(seen, ["security_code", "quote_time"], "left_anti")
    _write_batch(new, quotes_table, batch_id, ["quote_date"])


OPEN_SCHEMA = "security_code STRING, open_from DATE, batch_id BIGINT"


def _open_state(spark: SparkSession, bars_table: str, before: int) -> tuple[int, DataFrame]:
    """The latest batch before ``before`` that emitted bars (-1 if none did), and
    per security the first quote date that could still hold open bars after it.

    The state has one row per security and one version per batch, so a
    replayed batch reads exactly what it read the first time."""
    state = _read(spark, f"{bars_table}_open", OPEN_SCHEMA).where(F.col("batch_id") < before)
    last = state.agg(F.max("batch_id")).first()[0]
    last = -1 if last is None else last
    return last, state.where(F.col("batch_id") == last).select("security_code", "open_from")


def _save_open(spark: SparkSession, bars_table: str, state: DataFrame, batch_id: int) -> None:
    stage = f"{bars_table}-open-staging-{uuid.uuid4().hex}"
    try:
        _write_via(spark, state.withColumn("batch_id", F.lit(batch_id).cast("bigint")), stage,
                   f"{bars_table}_open", ["batch_id"])
    finally:
        _delete_own(spark, stage)


def _write_bars(spark: SparkSession, quotes: DataFrame, bars_table: str, batch_id: int, oldest) -> None:
    """Append the bars of ``quotes``, which start on ``oldest`` or later, that
    no earlier batch has emitted."""
    bars = quote_minute_bars(quotes.select(*QUOTE_COLUMNS))
    emitted = (_read(spark, bars_table, BAR_SCHEMA)
               .where((F.col("batch_id") < batch_id) & (F.col("bar_date") >= F.lit(oldest)))
               .select("security_code", "bar_start"))
    out = bars.join(emitted, ["security_code", "bar_start"], "left_anti").select(*BAR_COLUMNS)
    _write_batch(out.withColumn("bar_date", F.to_date("bar_start")), bars_table, batch_id)


def emit_complete_bars(spark: SparkSession, quotes_table: str, bars_table: str, batch_id: int) -> None:
    """Append the bars that became complete with this batch.

    Which minutes are complete follows from each security's polls, so it is
    settled first, in one row per security. Then only quotes of complete minutes
    are made into bars. Quotes without a code are no one's polls: their bars
    wait for :func:`flush_bars`.
    """
    quotes = _read(spark, quotes_table, STORED_QUOTE_SCHEMA).where(F.col("batch_id") <= batch_id)
    last, left_open = _open_state(spark, bars_table, batch_id)
    is_new = F.col("batch_id") > last
    # Latest arrival seen, from the new quotes only: an earlier batch can only
    # hold a later arrival if files landed out of order, and then a smaller
    # horizon merely delays emission, never emits a bar too early.
    horizon, oldest = quotes.where(is_new).agg(F.max("received_at"), F.min("quote_date")).first()
    if horizon is None:
        return
    # Wall-clock text, so no time zone is applied on the way in.
    latest = F.lit(horizon.isoformat(sep=" ")).cast("timestamp_ntz")
    safe = F.timestamp_add("SECOND", F.lit(-LATE_AFTER_SECONDS), latest)
    oldest_left = left_open.where("security_code IS NOT NULL").agg(F.min("open_from")).first()[0]
    oldest = min(oldest, oldest_left or oldest)
    # Polls after an open bar observed updates no older than it, so the
    # frontier only needs the partitions from the oldest open day on.
    recent = quotes.where(F.col("quote_date") >= F.lit(oldest))
    counts = F.col("security_code").isNotNull() & (F.col("polled_at") <= safe)
    polls = recent.groupBy("security_code").agg(
        F.min(F.when(is_new, F.col("quote_date"))).alias("open_from"),
        F.max(F.when(counts, F.col("polled_at"))).alias("frontier"))
    judged = (polls.unionByName(left_open, allowMissingColumns=True).groupBy("security_code")
              .agg(F.min("open_from").alias("open_from"), F.max("frontier").alias("frontier")))
    stage = f"{bars_table}-frontier-{uuid.uuid4().hex}"
    try:
        judged.write.parquet(stage)
        judged = spark.read.schema(judged.schema).parquet(stage)
        minute_end = F.timestamp_add("MINUTE", F.lit(1), minute_start("quote_time"))
        complete = recent.join(judged, "security_code").where(
            (F.col("quote_date") >= F.col("open_from")) & (minute_end <= F.col("frontier")))
        _write_bars(spark, complete, bars_table, batch_id, oldest)
        # Every minute that ended by the frontier is emitted now.
        first_open = F.to_date(F.timestamp_add("MINUTE", F.lit(-1), F.col("frontier")))
        _save_open(spark, bars_table, judged.select(
            "security_code", F.greatest("open_from", first_open).alias("open_from")), batch_id)
    finally:
        _delete_own(spark, stage)


def flush_bars(spark: SparkSession, quotes_table: str, bars_table: str) -> None:
    """Emit every remaining bar once the whole input has arrived, from the days
    that could still hold some."""
    flush_id = max([-1, *_batch_ids(spark, quotes_table), *_batch_ids(spark, bars_table)]) + 1
    quotes = _read(spark, quotes_table, STORED_QUOTE_SCHEMA)
    last, left_open = _open_state(spark, bars_table, flush_id)
    new = quotes.where(F.col("batch_id") > last).select("security_code", F.col("quote_date").alias("open_from"))
    days = left_open.unionByName(new).groupBy(F.col("security_code").alias("_code")).agg(F.min("open_from").alias("open_from"))
    oldest = days.agg(F.min("open_from")).first()[0]
    rest = quotes.where(F.col("quote_date") >= F.lit(oldest)).join(
        days, F.col("security_code").eqNullSafe(F.col("_code")) & (F.col("quote_date") >= F.col("open_from")))
    _write_bars(spark, rest, bars_table, flush_id, oldest)


def run_quote_stream(spark: SparkSession, landing_dir: str, quotes_table: str, late_table: str,
                     checkpoint: str, staging_root: str, bars_table: str | None = None,
                     file_glob: str = "*.parquet", latest_table: str | None = None,
                     files_per_batch: int = FILES_PER_BATCH) -> None:
    """Ingest every landed quote file not yet processed (emitting complete
    bars when ``bars_table`` is given and upserting the current state when
    ``latest_table`` is given), then stop."""
    def process(batch_df, epoch_id):
        ingest_quote_batch(spark, batch_df, epoch_id, quotes_table, late_table, staging_root)
        if bars_table:
            emit_complete_bars(spark, quotes_table, bars_table, epoch_id)
        if latest_table:
            new = _read(spark, quotes_table, STORED_QUOTE_SCHEMA).where(F.col("batch_id") == epoch_id)
            upsert_latest_state(spark, new, latest_table, epoch_id, staging_root)

    query = (quote_tick_stream(spark, landing_dir, file_glob, files_per_batch)
             .writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_quotes(spark: SparkSession, quotes_table: str) -> DataFrame:
    return _read(spark, quotes_table, STORED_QUOTE_SCHEMA).select(*QUOTE_COLUMNS)


def read_bars(spark: SparkSession, bars_table: str) -> DataFrame:
    return _read(spark, bars_table, BAR_SCHEMA).select(*BAR_COLUMNS)


LATEST_SCHEMA = ("market STRING, security_code STRING, security_name STRING, last_price DOUBLE, "
                 "trade_volume BIGINT, total_volume BIGINT, open_price DOUBLE, high_price DOUBLE, "
                 "low_price DOUBLE, prev_close DOUBLE, quote_time TIMESTAMP_NTZ, batch_id BIGINT")


def read_latest_state(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """Each security's most recent update, from the newest version of the state
    table (with ``before``, from the newest one of an earlier batch)."""
    state = _read(spark, table, LATEST_SCHEMA)
    if before is not None:
        state = state.where(F.col("batch_id") < before)
    newest = state.agg(F.max("batch_id")).first()[0]
    return state.where(F.col("batch_id") == newest).select(*QUOTE_COLUMNS)


def upsert_latest_state(spark: SparkSession, updates: DataFrame, table: str, batch_id: int, staging_root: str) -> None:
    """Upsert a batch of quote updates into a current-state table keyed by security.

    The state has one row per security, and each batch writes a version of its
    own: the newest earlier version merged with the batch's updates, keeping the
    greatest quote_time per security (``max_by``, combined map-side). Earlier
    versions are never touched, so a stop while writing loses nothing: readers
    go on with the version before, and the repeated batch starts from it again.
    An older update that arrives late never wins.
    """
    from eodlens.plans.quotes import quote_latest_state

    current = read_latest_state(spark, table, before=batch_id)
    merged = quote_latest_state(current.unionByName(updates.select(*QUOTE_COLUMNS)))
    stage = f"{staging_root}/latest-state-{uuid.uuid4().hex}"
    try:
        _write_via(spark, merged.withColumn("batch_id", F.lit(batch_id).cast("bigint")), stage, table, ["batch_id"])
    finally:
        _delete_own(spark, stage)
