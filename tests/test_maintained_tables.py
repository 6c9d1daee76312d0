"""Merges and streams end with exactly what the batch ingest gives."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import Window, functions as F

from compare import data_root, normalized
from eodlens.plans import catalog, file_ingest, flow_table
from eodlens.plans.envelope_ingest import FLOW_FIELDS
from eodlens.plans.quotes import quote_minute_bars
from eodlens.sources.landed import LANDED_SCHEMAS, landed_stream_path, read_landed
from eodlens.streaming import flows as stream_flows
from eodlens.streaming import quotes as stream_quotes

ROOT = "sf0.001"


def rows(df, cols=None):
    cols = cols or df.columns
    return normalized([tuple(r[c] for c in cols) for r in df.select(*cols).collect()])


def test_upsert_merge_equals_full_ingest(spark):
    root = data_root(ROOT)
    expected = rows(catalog.ingest_flow_reports(spark, root))
    assert rows(catalog.flow_upsert_merge(spark, root)) == expected


def test_merge_is_idempotent_and_ignores_stale_fetches(spark):
    root = data_root(ROOT)
    landed = read_landed(spark, root, "flow_reports")
    table = tempfile.mkdtemp(prefix="flows-", dir=spark.conf.get("spark.checkpoint.dir"))
    staging = spark.conf.get("spark.checkpoint.dir")
    cut = landed.approxQuantile("report_id", [0.5], 0.0)[0]
    newer = landed.where(F.col("report_id") >= cut)
    older = landed.where(F.col("report_id") < cut)
    # Newer half first, then the older half landing late: only slices whose
    # newest fetch is in the late batch may change.
    flow_table.merge_fetches(spark, newer, table, staging)
    flow_table.merge_fetches(spark, older, table, staging)
    once = rows(flow_table.read_security_flows(spark, table))
    assert flow_table.merge_fetches(spark, older, table, staging) == 0
    assert flow_table.merge_fetches(spark, newer, table, staging) == 0
    assert rows(flow_table.read_security_flows(spark, table)) == once
    assert once == rows(catalog.ingest_flow_reports(spark, root))


def parquet_files(folder):
    return [name for _, _, names in os.walk(folder) for name in names if name.endswith(".parquet")]


def test_a_merge_writes_few_files_however_many_slices(spark, tmp_path):
    landed = read_landed(spark, data_root(ROOT), "flow_reports")
    slices = landed.select("request_date", "segment").distinct().count()
    assert flow_table.merge_fetches(spark, landed, str(tmp_path / "table"), str(tmp_path)) == slices > 50
    assert len(parquet_files(tmp_path)) <= 2 * spark.sparkContext.defaultParallelism


def test_the_flow_stream_writes_few_files_however_many_slices(spark, tmp_path):
    landing = landed_stream_path(spark, data_root(ROOT), "flow_reports")
    stream_flows.run_flow_refresh(spark, landing, str(tmp_path / "table"), str(tmp_path / "checkpoint"), str(tmp_path))
    assert 0 < len(parquet_files(tmp_path)) <= 2 * spark.sparkContext.defaultParallelism


def test_a_stopped_merge_changes_nothing_until_it_is_redone(spark, tmp_path, monkeypatch):
    fetch = lambda number, code: (number, "20240502", "0001", f"2024-05-0{number} 18:00:00", json.dumps(  # made-up fetches
        {"stat": "OK", "fields": list(FLOW_FIELDS.values()), "data": [[code, code, "5", "6"]]}))
    batch = lambda *fetches: spark.createDataFrame(
        fetches, "report_id BIGINT, request_date STRING, segment STRING, fetched_at STRING, body STRING").withColumn(
            "fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    table = str(tmp_path / "table")
    codes = lambda: [r.security_code for r in flow_table.read_security_flows(spark, table).collect()]
    merge = lambda *fetches: flow_table.merge_fetches(spark, batch(*fetches), table, str(tmp_path))
    assert merge(fetch(2, "A")) == 1

    def stopped(*_, **__):
        raise InterruptedError("stopped before the registry")

    with monkeypatch.context() as patch:
        patch.setattr(flow_table, "register_slices", stopped)
        with pytest.raises(InterruptedError):
            merge(fetch(3, "B"))
    assert codes() == ["A"]
    # Another fetch lands before the merge is redone: nothing of the stopped one stays.
    assert merge(fetch(3, "B"), fetch(4, "C")) == 1
    assert codes() == ["C"]
    assert merge(fetch(3, "B")) == 0 and codes() == ["C"]


def test_flow_stream_restart_gives_full_ingest(spark):
    root = data_root(ROOT)
    work = tempfile.mkdtemp(prefix="flow-stream-", dir=spark.conf.get("spark.checkpoint.dir"))
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    staging = spark.conf.get("spark.checkpoint.dir")
    df = read_landed(spark, root, "flow_reports")
    ordered = df.withColumn("_p", F.ntile(3).over(
        Window.orderBy("fetched_at", "report_id")))
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    for i in (1, 2, 3):
        ordered.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(
            os.path.join(landing, f"batch{i}"))
        # A stop after every landing: each run resumes from the checkpoint.
        stream_flows.run_flow_refresh(spark, landing + "/*", table, ckpt, staging)
    got = rows(flow_table.read_security_flows(spark, table))
    assert got == rows(catalog.ingest_flow_reports(spark, root))


def test_quote_stream_equals_batch_over_on_time_rows(spark):
    root = data_root(ROOT)
    work = tempfile.mkdtemp(prefix="quote-stream-", dir=spark.conf.get("spark.checkpoint.dir"))
    landing = os.path.join(work, "landing")
    staging = spark.conf.get("spark.checkpoint.dir")
    ticks = read_landed(spark, root, "quote_ticks")
    ordered = ticks.withColumn("_p", F.ntile(3).over(
        Window.orderBy("received_at")))
    quotes_t, late_t = os.path.join(work, "quotes"), os.path.join(work, "late")
    bars_t, ckpt = os.path.join(work, "bars"), os.path.join(work, "ckpt")
    for i in (1, 2, 3):
        ordered.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(
            os.path.join(landing, f"batch{i}"))
        stream_quotes.run_quote_stream(spark, landing + "/*", quotes_t, late_t, ckpt, staging,
                                       bars_table=bars_t)
    stream_quotes.flush_bars(spark, quotes_t, bars_t)
    # Every batch is written once, into a folder of its own.
    assert all(name.startswith("batch_id=") for name in os.listdir(quotes_t) if "=" in name)
    on_time = ticks.where(~stream_quotes.is_late())
    expected = file_ingest.quotes(on_time)
    got = stream_quotes.read_quotes(spark, quotes_t)
    assert rows(got) == rows(expected)
    late = spark.read.parquet(late_t)
    assert late.count() == ticks.where(stream_quotes.is_late()).count()
    assert rows(stream_quotes.read_bars(spark, bars_t)) == rows(quote_minute_bars(expected))


def land_ticks(spark, folder, ticks):
    """Land made-up snapshots (code, second of the update, seconds until its poll, price) as one file; the first day starts at second 0."""
    start = dt.datetime(2024, 5, 2, 9)
    rows = [(polled + dt.timedelta(seconds=1), polled, "tse", code, code, price, "1", str(second), "1", "1", "1", "1",
             str(int((start + dt.timedelta(seconds=second) - dt.datetime(1970, 1, 1, 8)).total_seconds() * 1000)), None, None)
            for code, second, wait, price in ticks for polled in [start + dt.timedelta(seconds=second + wait)]]
    spark.createDataFrame(rows, LANDED_SCHEMAS["quote_ticks"]).coalesce(1).write.mode("append").parquet(folder)


DAY = 86400


def test_bars_of_finished_days_are_not_computed_again(spark, tmp_path, monkeypatch):
    landing, quotes_t, bars_t = (str(tmp_path / name) for name in ("landing", "quotes", "bars"))
    computed = []
    monkeypatch.setattr(stream_quotes, "quote_minute_bars", lambda quotes: computed.append(
        {r[0] for r in quotes.select(F.dayofmonth("quote_time")).distinct().collect()}) or quote_minute_bars(quotes))
    run = lambda: stream_quotes.run_quote_stream(spark, landing, quotes_t, str(tmp_path / "late"), str(tmp_path / "ckpt"),
                                                 str(tmp_path), bars_table=bars_t)
    land_ticks(spark, landing, [(code, day * DAY + s, 2, "5") for code in "AB" for day in range(3) for s in range(0, 3600, 20)])
    run()
    stream_quotes.flush_bars(spark, quotes_t, bars_t)
    assert computed == [{2, 3, 4}, {4}]
    assert rows(stream_quotes.read_bars(spark, bars_t)) == rows(quote_minute_bars(stream_quotes.read_quotes(spark, quotes_t)))


def test_bars_of_odd_quotes_and_of_a_table_that_had_none(spark, tmp_path):
    landing, quotes_t, bars_t = (str(tmp_path / name) for name in ("landing", "quotes", "bars"))
    for i, bars_table in enumerate((None, bars_t, bars_t, bars_t)):
        # A is quoted on, B stops after the first landing, and some quotes have no code or price or come twice.
        ticks = [(code, i * DAY + s, 2, None if s % 7 == 0 else str(s)) for code in ("A", None, *"B"[i:]) for s in range(0, 1500, 50)]
        land_ticks(spark, landing, ticks + ticks[:5] + [("A", (i - 1) * DAY + 1501, DAY, "3")])
        stream_quotes.run_quote_stream(spark, landing, quotes_t, str(tmp_path / "late"), str(tmp_path / "ckpt"), str(tmp_path),
                                       bars_table=bars_table)
    early = stream_quotes.read_bars(spark, bars_t).groupBy("security_code").count().collect()
    assert {r[0]: r[1] for r in early}["A"] > 75
    stream_quotes.flush_bars(spark, quotes_t, bars_t)
    assert rows(stream_quotes.read_bars(spark, bars_t)) == rows(quote_minute_bars(stream_quotes.read_quotes(spark, quotes_t)))


def test_a_quote_batch_copies_only_its_late_rows(spark, tmp_path, monkeypatch):
    landing, quotes_t, late_t = (str(tmp_path / name) for name in ("landing", "quotes", "late"))
    # Made-up ticks: some polled twice, late ones, and some that lack a code, price, update time or poll time.
    land_ticks(spark, landing, [(code, s, wait, None if s == 50 else "5") for code in ("A", "B", None) for s in range(0, 500, 50) for wait in (1, 3)])
    ticks = spark.read.schema(LANDED_SCHEMAS["quote_ticks"]).parquet(landing)
    late = ticks.where("c = 'B'").limit(3).withColumn("received_at", F.expr("received_at + INTERVAL 1 HOUR"))
    odd = ticks.limit(2).withColumn("tlong", F.lit("-")).union(ticks.limit(2).withColumn("polled_at", F.lit(None).cast("timestamp_ntz")))
    ticks = ticks.union(late).union(odd).localCheckpoint()
    copied, delete = [], stream_quotes._delete_own
    monkeypatch.setattr(stream_quotes, "_delete_own", lambda spark, path: (
        copied.append(spark.read.option("recursiveFileLookup", True).parquet(path).count()), delete(spark, path)))
    expected = file_ingest.quotes(ticks.where(~stream_quotes.is_late()).where("c IS NOT NULL"))
    for batch_id, batch in enumerate((ticks, ticks, ticks.where("false"), ticks)):
        if batch_id == 3:  # repeated after a stop
            batch_id = 1
        stream_quotes.ingest_quote_batch(spark, batch, batch_id, quotes_t, late_t, str(tmp_path))
    assert copied == [3, 3, 0, 3]
    assert rows(stream_quotes.read_quotes(spark, quotes_t).where("security_code IS NOT NULL")) == rows(expected)
    assert spark.read.parquet(late_t).groupBy("batch_id").count().orderBy("batch_id").collect() == [(0, 3), (1, 3)]


def test_latest_state_upsert_ignores_arrival_order(spark):
    root = data_root(ROOT)
    quotes = file_ingest.quotes(read_landed(spark, root, "quote_ticks"))
    expected = rows(catalog.quote_latest_state(spark, root))
    staging = spark.conf.get("spark.checkpoint.dir")
    table = tempfile.mkdtemp(prefix="latest-", dir=staging)
    newer = quotes.where(F.col("quote_time") >= F.lit("2024-12-25").cast("timestamp_ntz"))
    older = quotes.where(F.col("quote_time") < F.lit("2024-12-25").cast("timestamp_ntz"))
    # Newer updates first, then older ones arriving late, then a replay.
    for batch_id, part in enumerate((newer, older, older)):
        stream_quotes.upsert_latest_state(spark, part, table, batch_id, staging)
    assert rows(stream_quotes.read_latest_state(spark, table)) == expected


def test_a_stop_while_writing_the_state_loses_no_security(spark, monkeypatch):
    staging = spark.conf.get("spark.checkpoint.dir")
    table = tempfile.mkdtemp(prefix="latest-", dir=staging)
    update = lambda code, second: spark.createDataFrame(  # made-up quotes
        [("tse", code, code, 1.0, 1, 1, 1.0, 1.0, 1.0, 1.0, f"2024-05-02 09:00:{second}")],
        stream_quotes.LATEST_SCHEMA.replace("TIMESTAMP_NTZ, batch_id BIGINT", "STRING")).withColumn(
            "quote_time", F.col("quote_time").cast("timestamp_ntz"))
    state = lambda: {(r.security_code, r.quote_time.second) for r in stream_quotes.read_latest_state(spark, table).collect()}
    stream_quotes.upsert_latest_state(spark, update("A", 10).union(update("B", 10)), table, 0, staging)

    written = stream_quotes.write_partitioned

    def stopped(df, path, by):
        written(df.limit(1), os.path.join(path, ".spark-staging-stopped"), by)
        raise InterruptedError("stopped while writing")

    monkeypatch.setattr(stream_quotes, "write_partitioned", stopped)
    try:
        stream_quotes.upsert_latest_state(spark, update("A", 20), table, 1, staging)
    except InterruptedError:
        pass
    assert state() == {("A", 10), ("B", 10)}
    monkeypatch.undo()
    for _ in range(2):  # the repeated batch, and once more
        stream_quotes.upsert_latest_state(spark, update("A", 20), table, 1, staging)
        assert state() == {("A", 20), ("B", 10)}


def test_stream_latest_state_equals_batch_over_on_time_rows(spark):
    root = data_root(ROOT)
    ticks = read_landed(spark, root, "quote_ticks")
    from eodlens.plans.quotes import quote_latest_state
    expected = rows(quote_latest_state(file_ingest.quotes(ticks.where(~stream_quotes.is_late()))))
    assert rows(catalog.quote_stream_latest_state(spark, root)) == expected
