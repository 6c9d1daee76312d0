"""Properties that must hold for any input."""

import functools

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from compare import data_root, normalized
from eodlens.functions.numbers import to_hundred_millions
from eodlens.plans import catalog, flows as flow_reports

amounts = st.one_of(
    st.integers(min_value=-(10**15), max_value=10**15),
    # exact halves of a tenth and their neighbours
    st.builds(lambda q, s, d: s * ((2 * q + 1) * 5_000_000 + d),
              st.integers(0, 10**7), st.sampled_from([1, -1]), st.sampled_from([-1, 0, 1])),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(amounts, min_size=1, max_size=200))
def test_rounding_equals_python_round(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "n BIGINT")
    got = [r[0] for r in df.select(to_hundred_millions("n")).collect()]
    assert got == [round(v / 1e8, 1) + 0.0 for v in values]


def rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_many_days_equal_union_of_single_days(spark):
    flows = catalog._flows(spark, data_root("sf0.001"))
    days = [r[0] for r in flows.select("trade_date").distinct().orderBy("trade_date").limit(6).collect()]
    subset = flows.where(F.col("trade_date").isin(days))
    together = rows(flow_reports.foreign_flows(subset, 5))
    apart = functools.reduce(lambda a, b: a.unionByName(b),
                             [flow_reports.foreign_flows(subset.where(F.col("trade_date") == d), 5) for d in days])
    assert together == rows(apart)


def test_common_buys_equal_positive_join_and_ignore_partitioning(spark):
    flows = catalog._flows(spark, data_root("sf0.001"))
    common = flow_reports.common_buys(flows)
    joined = flow_reports.join_flows(flows).where((F.col("foreign_net") > 0) & (F.col("trust_net") > 0))
    cols = ["trade_date", "security_code", "security_name", "foreign_net", "trust_net"]
    assert rows(common.select(cols)) == rows(joined.select(cols))
    shuffled = flows.repartition(7, "security_code")
    assert rows(flow_reports.common_buys(shuffled)) == rows(common)


FLOW_FIELDS = ["證券代號", "證券名稱", "外陸資買賣超股數(不含外資自營商)", "投信買賣超股數"]

fetch = st.tuples(
    st.sampled_from(["20240105", "20240108"]),          # request date
    st.sampled_from(["0001", "0002"]),                  # segment
    st.integers(0, 3),                                  # fetch time (minutes), ties allowed
    st.lists(st.tuples(st.sampled_from(["000001", "000002", "000003"]),
                       st.integers(-5, 5)), min_size=0, max_size=4),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(fetch, min_size=1, max_size=6))
def test_flow_ingest_selection_rules(spark, fetches):
    import datetime as dt
    import json

    import pandas as pd

    from eodlens.plans.envelope_ingest import security_flows

    # Made-up fetches: re-fetches of a slice, equal fetch times, codes that
    # repeat within a fetch and across segments.
    docs = []
    for i, (day, seg, minute, rows) in enumerate(fetches):
        data = [[code, f"n{i}", f"{net:,}", "1"] for code, net in rows]
        body = json.dumps({"total": len(data), "fields": FLOW_FIELDS, "data": data}, ensure_ascii=False)
        docs.append((i + 1, day, seg, dt.datetime(2024, 1, 9, 12, minute), body))
    df = spark.createDataFrame(docs, "report_id BIGINT, request_date STRING, segment STRING, "
                                     "fetched_at TIMESTAMP_NTZ, body STRING")
    got = sorted((str(r["trade_date"]), r["security_code"], r["security_name"], r["foreign_net"], r["report_id"])
                 for r in security_flows(df).collect())

    frame = pd.DataFrame(docs, columns=["report_id", "request_date", "segment", "fetched_at", "body"])
    chosen = frame.sort_values(["fetched_at", "report_id"]).groupby(["request_date", "segment"]).tail(1)
    rows = []
    for r in chosen.itertuples():
        for pos, (code, name, f, _) in enumerate(json.loads(r.body)["data"]):
            rows.append((r.request_date, code, name, int(f.replace(",", "")), r.report_id, r.fetched_at, pos))
    exp = pd.DataFrame(rows, columns=["day", "code", "name", "net", "rid", "fa", "pos"])
    if len(exp):
        exp = exp.sort_values(["fa", "rid", "pos"]).groupby(["day", "code"]).tail(1)
    expected = sorted((f"{d[:4]}-{d[4:6]}-{d[6:]}", c, n, v, rid)
                      for d, c, n, v, rid in exp[["day", "code", "name", "net", "rid"]].itertuples(index=False))
    assert got == expected
