"""Landed tables as one file and as a folder of files; strict envelope parsing."""

import os

import pytest
from pyspark.sql import functions as F

from eodlens.plans import catalog, market
from eodlens.sources.envelopes import envelope_long_rows
from eodlens.sources.html_parse import table_grid
from eodlens.sources.landed import landed_stream_path, read_landed

ARCHIVE = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_streams_read_folders_of_files(spark, tmp_path):
    for name in ("flow_reports", "quote_ticks"):
        read_landed(spark, ARCHIVE, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = lambda df: sorted(map(str, df.collect()))
    for job, batch in ((catalog.flow_reports_stream_refresh, catalog.ingest_flow_reports),
                       (catalog.quote_stream_latest_state, catalog.quote_latest_state)):
        assert rows(job(spark, str(tmp_path))) == rows(batch(spark, str(tmp_path))) != []


def test_stream_without_files_is_an_error(spark, tmp_path):
    (tmp_path / "flow_reports.parquet").mkdir()
    with pytest.raises(FileNotFoundError):
        landed_stream_path(spark, str(tmp_path), "flow_reports")


def test_only_valid_json_gives_rows(spark):
    good = '{"stat":"OK","total":"1","fields":["a"],"data":[["1"]]}'  # made-up envelopes
    bodies = [good, good + " x", good + "}", good + "," + good, good.replace('"', "'"), "nope", "", None, "[]", "null"]
    rows = spark.createDataFrame(list(enumerate(bodies)), "report_id bigint, body string")
    assert [tuple(r) for r in envelope_long_rows(rows, "x").collect()] == [("x", 0, 0, "a", "1")]


def test_spans_fill_every_position_of_the_table():
    grid = table_grid("<table><tr><td colspan='1500' rowspan='99999999'>a</td></tr><tr><td>b</td></tr></table>", 0)
    assert [len(r) for r in grid] == [1501, 1501] and grid[1][0] == "a" and grid[1][1500] == "b"


def test_index_check_skips_days_without_a_close(spark):
    days = [("2024-01-02", 10.0, 0.0), ("2024-01-03", None, 1.0), ("2024-01-04", 12.0, 2.0),
            ("2024-01-05", 13.0, None), ("2024-01-08", 14.0, 1.0), ("2024-01-09", 15.0, 2.0)]
    daily = spark.createDataFrame(days, "d string, index_close double, index_change double").select(
        F.to_date("d").alias("trade_date"), "index_close", "index_change")
    assert [str(r[0]) for r in market.turnover_index_check(daily).collect()] == ["2024-01-05", "2024-01-09"]
