"""Ingest jobs write their tables, and a stopped refresh loses nothing."""

import json
import os

import pytest
from pyspark.sql import functions as F

from compare import data_root, normalized
from eodlens.plans import catalog, flows, page_ingest, refresh
from eodlens.plans.envelope_ingest import security_flows
from eodlens.sources.landed import LANDED_SCHEMAS, read_landed
from eodlens.streaming import flows as stream_flows


def rows(df):
    return normalized([tuple(r) for r in df.select(*sorted(df.columns)).collect()])


def test_flow_ingest_writes_partitions_and_quarantine_and_can_be_repeated(spark, tmp_path):
    root = data_root("sf0.001")
    out = str(tmp_path)
    first = rows(catalog.ingest_flow_reports(spark, root, out))
    assert any(name.startswith("trade_date=") for name in os.listdir(f"{out}/security_flows"))
    quarantine = spark.read.parquet(f"{out}/security_flows_quarantine")
    assert {"report_id", "reason"} <= set(quarantine.columns)
    assert rows(catalog.ingest_flow_reports(spark, root, out)) == first == rows(catalog._flows(spark, root))


def test_ticks_without_usable_time_are_quarantined(spark, tmp_path):
    # Made-up ticks: one good update, one whose update time is no number.
    names = [field.split()[0] for field in LANDED_SCHEMAS["quote_ticks"].split(", ")]
    tick = dict.fromkeys(names, "1") | {"received_at": None, "polled_at": None, "tlong": "1735520400000"}
    ticks = spark.createDataFrame([tuple(t[n] for n in names) for t in (tick, tick | {"tlong": "-"})],
                                  LANDED_SCHEMAS["quote_ticks"])
    ticks.write.parquet(str(tmp_path / "in/quote_ticks.parquet"))
    got = catalog.ingest_quote_ticks(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert got.count() == 1
    assert os.listdir(tmp_path / "out/quotes/quote_date=2024-12-30")
    assert [r.tlong for r in spark.read.parquet(str(tmp_path / "out/quotes_quarantine")).collect()] == ["-"]


@pytest.mark.parametrize("stop_at", ["refresh_flow_reports", "refresh_name_history"])
def test_dates_of_a_stopped_refresh_are_refreshed_by_the_next(spark, tmp_path, monkeypatch, stop_at):
    landing = str(tmp_path / "landing")
    (read_landed(spark, data_root("sf0.001"), "flow_reports").where(F.col("request_date") >= "20241216")
     .write.parquet(landing))
    funds = catalog._funds(spark, data_root("sf0.001"))

    def run(name):
        warehouse = str(tmp_path / name)
        stream_flows.run_flow_refresh(spark, landing, f"{warehouse}/security_flows", f"{warehouse}-checkpoint",
                                      str(tmp_path), change_log=f"{warehouse}/_flow_changes")
        return refresh.refresh_changed_dates(spark, warehouse, funds, str(tmp_path))

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(refresh, stop_at, stopped)
        with pytest.raises(RuntimeError):
            run("stopped")
    resumed, clean = run("stopped"), run("clean")
    assert resumed.keys() == clean.keys()
    for name in ("common_buys", "foreign_flows", "security_name_history"):
        expected = rows(refresh._read_back(spark, clean, name))
        assert expected and rows(refresh._read_back(spark, resumed, name)) == expected
    assert run("stopped") == {}


def test_flow_reports_lie_in_months_and_keep_the_days_that_did_not_change(spark, tmp_path):
    landed = read_landed(spark, data_root("sf0.001"), "flow_reports").where("request_date >= '20241127'")
    funds = catalog._funds(spark, data_root("sf0.001"))
    warehouse, landing = str(tmp_path / "tables"), str(tmp_path / "landing")
    for days in ("request_date <> '20241212'", "request_date = '20241212'"):
        landed.where(days).write.mode("append").parquet(landing)
        stream_flows.run_flow_refresh(spark, landing, f"{warehouse}/security_flows", str(tmp_path / "checkpoint"),
                                      str(tmp_path), change_log=f"{warehouse}/_flow_changes")
        written = refresh.refresh_changed_dates(spark, warehouse, funds, str(tmp_path))
    folders = {name for name in os.listdir(f"{warehouse}/common_buys") if "=" in name}
    assert folders == {"trade_month=2024-11-01", "trade_month=2024-12-01"}
    expected = flows.common_buys(security_flows(landed))
    got = refresh._read_back(spark, written, "common_buys").select(*expected.columns)
    assert rows(got) == rows(expected)


def test_report_documents_hold_the_ranked_lists(spark, tmp_path):
    root = data_root("sf0.001")
    got = {(r["report"], r["trade_date"]): json.loads(r["records"])
           for r in catalog.report_documents(spark, root, str(tmp_path)).collect()}
    assert {report for report, _ in got} == {"investor_totals", "futures_open_interest", "usd_rates", "foreign_top_buys",
                                             "foreign_top_sells", "trust_top_buys", "trust_top_sells"}
    listed = catalog.foreign_flows(spark, root).where("side = 'sell'").orderBy("rank").toPandas()
    for day, rows in listed.groupby("trade_date"):
        assert [r["security_code"] for r in got["foreign_top_sells", day]] == rows.security_code.tolist()
    positions = catalog.futures_open_interest(spark, root).collect()
    for row in positions:
        assert [r["investor"] for r in got["futures_open_interest", row["trade_date"]]] == ["dealer", "trust", "foreign"]
        assert {"investor": row["investor"], "net_oi_lots": row["net_oi_lots"],
                "net_oi_value": row["net_oi_value"]} in got["futures_open_interest", row["trade_date"]]
    assert len(os.listdir(tmp_path / "report=usd_rates")) == sum(report == "usd_rates" for report, _ in got)


def test_both_kinds_of_rate_page_give_rows(spark):
    root = data_root("sf0.001")
    assert {r["kind"] for r in catalog.html_table_rows(spark, root).select("kind").distinct().collect()} == {"board", "history"}
    board = catalog.html_table_rows(spark, root, page_ingest.BOARD_TITLE)
    assert {r["kind"] for r in board.select("kind").distinct().collect()} == {"board"}
    assert board.count() == catalog.ingest_rate_board_pages(spark, root).count()
