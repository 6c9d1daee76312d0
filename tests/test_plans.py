"""Physical plan shapes that matter at scale."""

import re

import pytest

from compare import data_root
from eodlens.plans import catalog, envelope_ingest, flows, quotes
from eodlens.sources.sinks import write_table

PYTHON_NODES = ("MapInPandas", "FlatMapGroupsInPandas", "ArrowEvalPython", "BatchEvalPython")
JVM_ONLY = ["_flows", "foreign_flows", "trust_flows", "common_buys", "common_sells",
            "latest_snapshot", "rolling_net_flows", "segment_net_flows", "_totals",
            "investor_summary", "_daily", "market_turnover", "_quotes",
            "quote_minute_bars", "quote_daily_summary", "watchlist_quotes", "_funds",
            "value_screen", "envelope_rows", "flow_report_quality"]
ALL_BATCH = JVM_ONLY + ["_positions", "_rates", "fx_history",
                        "daily_overview", "screened_common_buys", "value_screen_history",
                        "daily_positioning", "flow_coverage_gaps", "multi_day_top_flows"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_stage(spark, name):
    plan = plan_of(getattr(catalog, name)(spark, data_root("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ALL_BATCH)
def test_no_nested_loop_or_cartesian_join(spark, name):
    plan = plan_of(getattr(catalog, name)(spark, data_root("sf0.001")))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_flow_ingest_shuffles_ids_and_typed_rows(spark):
    flows = envelope_ingest.security_flows(catalog.read_landed(spark, data_root("sf0.001"), "flow_reports"))
    plan = plan_of(flows)
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(exchanges) == 2 and "security_code" in exchanges[0] and "segment" in exchanges[1]
    # Superseded fetches are left out by a broadcast where documents are read.
    assert "LeftAnti" in plan and "SortMergeJoin" not in plan
    # Neither texts nor envelopes are in what the exchanges take in.
    formatted = flows._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    taken = re.findall(r"\) Exchange\s*\nInput \[\d+\]: \[([^\]]*)\]", formatted)
    assert len(taken) == 2 and not any("body#" in columns or "env#" in columns for columns in taken)


def test_one_day_is_parsed_from_its_own_fetches(spark):
    plan = plan_of(catalog.latest_common_buys(spark, data_root("sf0.001"), "2024-12-30"))
    assert "GreaterThanOrEqual(request_date,20241226)" in plan


def test_watched_ticks_are_chosen_before_repeats_are_dropped(spark):
    plan = catalog.watchlist_quotes(spark, data_root("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window [") < plan.index("LeftSemi")


def test_page_parsing_is_the_only_python_in_page_jobs(spark):
    plan = plan_of(catalog._positions(spark, data_root("sf0.001")))
    assert plan.count("MapInPandas") == 1


def test_the_cube_expands_no_securities_of_single_days(spark):
    root = data_root("sf0.001")
    plan = plan_of(flows.flow_cube(catalog._flows(spark, root), catalog.read_landed(spark, root, "security_master")))
    assert any("security_code" not in line for line in plan.splitlines() if "Expand" in line)


def test_delivery_lag_deals_rows_to_more_tasks_when_there_are_more(spark, monkeypatch):
    ticks = catalog.read_landed(spark, data_root("sf0.001"), "quote_ticks")
    monkeypatch.setattr(quotes, "ROWS_PER_TASK", ticks.count() // 37)
    plan = quotes.quote_delivery_lag(ticks)._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [received_at" in plan and ", 38" in plan
