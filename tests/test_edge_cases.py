"""Edge cases on small hand-written inputs. Every document and row here is
made up for the tests."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from eodlens.functions.dates import minguo_date, slash_date
from eodlens.functions.numbers import decimal_or_null, lenient_long, to_hundred_millions
from eodlens.functions.text import strip_ws
from eodlens.plans import envelope_ingest, file_ingest, flows, page_ingest, screens
from eodlens.plans.market import market_turnover
from eodlens.sources.envelopes import envelope_long_rows

FLOW_FIELDS = ["證券代號", "證券名稱", "外陸資買賣超股數(不含外資自營商)", "投信買賣超股數"]
SAMPLE_ROWS = [["0001", "Alpha", "1,200,000", "3,000"],
               ["0002", "Beta", "5,000", "9,000"],
               ["0003", "Gamma", "0", "7,000"],
               ["0004", "Delta", "-8,000", "2,000"],
               ["0005", "Epsilon", "--", "-1,000"],
               ["0006", "Zeta", "5,000", "0"]]
LANDED_FLOWS = "report_id BIGINT, request_date STRING, segment STRING, fetched_at TIMESTAMP_NTZ, body STRING"


def envelope(fields=FLOW_FIELDS, rows=SAMPLE_ROWS, **extra):
    return json.dumps({"total": len(rows), "fields": fields, "data": rows, **extra}, ensure_ascii=False)


def landed_flows(spark, docs):
    """docs: (report_id, request_date, segment, fetched_at, body)."""
    return spark.createDataFrame(docs, LANDED_FLOWS)


def sample_flows(spark):
    return envelope_ingest.security_flows(landed_flows(
        spark, [(1, "20240105", "0001", dt.datetime(2024, 1, 5, 17), envelope())]))


def codes(df, order="rank"):
    return [r["security_code"] for r in df.orderBy(order).collect()]


# --------------------------------------------------------------- functions

def test_lenient_integers(spark):
    cells = ["1,234", "-1,000", "+5", "--", "", "12.5", " 7 ", None]
    df = spark.createDataFrame([(c,) for c in cells], "c STRING")
    got = [r[0] for r in df.select(lenient_long("c")).collect()]
    assert got == [1234, -1000, 5, None, None, None, 7, None]


def test_decimals_null_out_non_numbers(spark):
    cells = ["3.71", "N/A", "", "nan", "--", "-", "1,234.5", "-0.25", "Infinity"]
    df = spark.createDataFrame([(c,) for c in cells], "c STRING")
    got = [r[0] for r in df.select(decimal_or_null("c")).collect()]
    assert got == [3.71, None, None, None, None, None, 1234.5, -0.25, None]


def test_hundred_millions_rounds_like_python(spark):
    fixed = [15_000_000, 25_000_000, 35_000_000, 45_000_000, -25_000_000, -4_000_000,
             312_345_678_901]
    rng = random.Random(11)
    halves = [(2 * rng.randrange(0, 10**6) + 1) * 5_000_000 * rng.choice([1, -1]) for _ in range(300)]
    near = [h + d for h in halves[:100] for d in (-1, 1)]
    values = fixed + halves + near + [rng.randrange(-10**14, 10**14) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "n BIGINT")
    got = [r[0] for r in df.select(to_hundred_millions("n")).collect()]
    expected = [round(v / 1e8, 1) + 0.0 for v in values]
    assert got[:7] == [0.1, 0.2, 0.3, 0.5, -0.2, 0.0, 3123.5]
    assert got == expected
    assert all(str(g) != "-0.0" for g in got)


def test_dates(spark):
    df = spark.createDataFrame([("2024/1/5", "113/01/05"), ("2024/02/30", "113/2/29"),
                                ("2024/01/05", "abc"), (None, None)], "s STRING, m STRING")
    got = [(r[0], r[1]) for r in df.select(slash_date("s"), minguo_date("m")).collect()]
    assert got == [(dt.date(2024, 1, 5), dt.date(2024, 1, 5)), (None, dt.date(2024, 2, 29)),
                   (dt.date(2024, 1, 5), None), (None, None)]


def test_strip_unicode_white_space(spark):
    df = spark.createDataFrame([("晶群　　 ",), (" a b ",)], "s STRING")
    assert [r[0] for r in df.select(strip_ws("s")).collect()] == ["晶群", "a b"]


# ------------------------------------------------------------------ flows

def test_sample_lists(spark):
    sf = sample_flows(spark)
    ff = flows.foreign_flows(sf, k=2)
    assert codes(ff.where("side = 'all'")) == ["0001", "0002", "0006", "0004"]
    assert codes(ff.where("side = 'buy'")) == ["0001", "0002"]
    assert codes(ff.where("side = 'sell'")) == ["0004", "0002"]
    tf = flows.trust_flows(sf, k=50)
    assert codes(tf.where("side = 'all'")) == ["0002", "0003", "0001", "0004", "0005"]
    assert codes(flows.common_buys(sf)) == ["0002", "0001"]


def test_column_order_does_not_matter(spark):
    order = [2, 0, 3, 1]
    fields = [FLOW_FIELDS[i] for i in order]
    rows = [[r[i] for i in order] for r in SAMPLE_ROWS]
    permuted = envelope_ingest.security_flows(landed_flows(
        spark, [(1, "20240105", "0001", dt.datetime(2024, 1, 5, 17), envelope(fields, rows))]))
    cols = ["security_code", "security_name", "foreign_net", "trust_net"]
    assert sorted(permuted.select(cols).collect()) == sorted(sample_flows(spark).select(cols).collect())
    long_a = envelope_long_rows(landed_flows(spark, [(1, "20240105", "0001", dt.datetime(2024, 1, 5),
                                                      envelope())]), "flow_reports")
    long_b = envelope_long_rows(landed_flows(spark, [(1, "20240105", "0001", dt.datetime(2024, 1, 5),
                                                      envelope(fields, rows))]), "flow_reports")
    assert sorted(long_a.collect()) == sorted(long_b.collect())


def test_empty_broken_and_superseded_envelopes(spark):
    t = dt.datetime(2024, 1, 5, 17)
    docs = [
        (1, "20240105", "0001", t, '{"stat":"NO_DATA","total":0}'),
        (2, "20240105", "0002", t, '{"fields": ["x"], "data": [["1"]]}'),  # lacks fields
        (3, "20240105", "0003", t, '{"total": 3, "data": [['),  # truncated text
        (4, "20240108", "0001", t, envelope()),
        (5, "20240108", "0001", t + dt.timedelta(hours=1), envelope(rows=SAMPLE_ROWS[:2])),
    ]
    result = envelope_ingest.ingest_flow_reports(landed_flows(spark, docs))
    assert sorted(r["security_code"] for r in result.table.collect()) == ["0001", "0002"]
    assert {r["report_id"] for r in result.table.collect()} == {5}
    reasons = {r["report_id"]: r["reason"] for r in result.quarantine.collect()}
    assert reasons[3] == "bad_json" and reasons[2].startswith("missing_field")
    assert 1 not in reasons


def test_repeated_code_keeps_later_fetch_then_later_row(spark):
    t = dt.datetime(2024, 1, 5, 17)
    rows_a = [["0001", "Old", "1", "1"]]
    rows_b = [["0001", "New", "2", "2"], ["0001", "Newer", "3", "3"]]
    docs = [(1, "20240105", "0001", t, envelope(rows=rows_a)),
            (2, "20240105", "0002", t + dt.timedelta(minutes=5), envelope(rows=rows_b))]
    got = envelope_ingest.security_flows(landed_flows(spark, docs)).collect()
    assert [(r["security_name"], r["foreign_net"]) for r in got] == [("Newer", 3)]


def test_join_flows_multiplies_duplicates(spark):
    schema = "trade_date DATE, security_code STRING, security_name STRING, foreign_net BIGINT, trust_net BIGINT"
    d = dt.date(2024, 1, 5)
    df = spark.createDataFrame([(d, "1", "a", 1, 2), (d, "1", "b", 3, 4)], schema)
    assert flows.join_flows(df).count() == 4


def test_latest_snapshot_steps_back_at_most_four_days(spark):
    days = [dt.date(2024, 1, d) for d in (1, 2, 3, 4, 5, 8, 9, 10, 11, 12)]
    sf = spark.createDataFrame([(d, "0001") for d in days], "trade_date DATE, security_code STRING")
    cal = spark.createDataFrame([(dt.date(2024, 1, d),) for d in (7, 14, 16, 17)], "as_of DATE")
    got = {r["as_of"].day: r["trade_date"] for r in flows.latest_snapshot(sf, cal).collect()}
    assert got == {7: dt.date(2024, 1, 5), 14: dt.date(2024, 1, 12), 16: dt.date(2024, 1, 12), 17: None}


def test_table_search_and_paginate(spark):
    sf = sample_flows(spark)
    common = flows.common_buys(sf)
    assert codes(flows.search_common_buys(common, "BETA 9000")) == ["0002"]
    assert flows.search_common_buys(common, "").count() == 2
    assert flows.search_common_buys(common, "alpha beta").count() == 0
    pages = [codes(flows.paginate_common_buys(common, "2024-01-05", p, 1)) for p in range(3)]
    assert pages == [["0002"], ["0001"], []]


# ------------------------------------------------------------ market feeds

def test_turnover_value_in_hundred_millions(spark):
    daily = spark.createDataFrame([(dt.date(2024, 1, 5), 312_345_678_901, None)],
                                  "trade_date DATE, traded_value BIGINT, index_change DOUBLE")
    assert market_turnover(daily).first()["traded_value_100m"] == 3123.5


def test_investor_envelope_is_strict(spark):
    fields = ["單位名稱", "買進金額", "賣出金額", "買賣差額"]
    good = json.dumps({"date": "20240105", "fields": fields,
                       "data": [["外資 ", "10", "4", "7"], ["合計", "10", "4", "6"]]}, ensure_ascii=False)
    bad = json.dumps({"date": "20240108", "fields": fields,
                      "data": [["外資", "1.5", "4", "7"]]}, ensure_ascii=False)
    docs = spark.createDataFrame([(1, "20240105", dt.datetime(2024, 1, 5), good),
                                  (2, "20240108", dt.datetime(2024, 1, 8), bad)],
                                 "report_id BIGINT, request_date STRING, fetched_at TIMESTAMP_NTZ, body STRING")
    result = envelope_ingest.ingest_investor_reports(docs)
    rows = sorted((r["investor"], r["net_amount"]) for r in result.table.collect())
    assert rows == [("合計", 6), ("外資", 7)]
    assert [r["reason"] for r in result.quarantine.collect()] == ["bad_amount"]


# ------------------------------------------------------------------- grids


def futures_page(products):
    """A made-up futures page: two decoy tables, then the positions table
    with five heading rows, spans, an empty row, an empty column and
    total rows."""
    head = "".join(f"<tr>{''.join(f'<td>h{r}-{c}</td>' for c in range(15))}<td></td></tr>" for r in range(5))
    body = ""
    for seq, (name, rows) in enumerate(products, start=1):
        for i, inv in enumerate(rows):
            lead = (f'<td rowspan="{len(rows)}">{seq}</td><td rowspan="{len(rows)}">{name}</td>' if i == 0 else "")
            cells = "".join(f"<td>{seq * 1000 + i * 100 + c:,}</td>" for c in range(12))
            body += f"<tr>{lead}<td>{inv}</td>{cells}<td></td></tr>"
        body += "<tr><td></td><td></td><td></td>" + "<td></td>" * 13 + "</tr>"
    body += '<tr><td colspan="3">期貨合計</td>' + "<td>1</td>" * 12 + "<td></td></tr>"
    body += "<tr><td>序 號</td>" + "<td>x</td>" * 14 + "<td></td></tr>"
    return ("<html><body><table><tr><td>nav</td></tr></table><table><tr><th>d</th></tr></table>"
            f"<table>{head}{body}</table></body></html>")


def test_futures_pages_parse_and_quarantine(spark):
    page = futures_page([("臺股期貨", ["自營商", "投信", "外資"]), ("小型臺指期貨", ["投信", "外資"])])
    pages = spark.createDataFrame([(10, dt.date(2024, 1, 5), dt.datetime(2024, 1, 5, 16), page),
                                   (11, dt.date(2024, 1, 8), dt.datetime(2024, 1, 8, 16), "<html>no data</html>")],
                                  "page_id BIGINT, page_date DATE, fetched_at TIMESTAMP_NTZ, html STRING")
    result = page_ingest.ingest_futures_pages(pages)
    rows = sorted((r["product"], r["investor"], r["net_oi_lots"], r["net_oi_value"]) for r in result.table.collect())
    assert rows == [("臺股期貨", "dealer", 1010, 1011), ("臺股期貨", "foreign", 1210, 1211),
                    ("臺股期貨", "trust", 1110, 1111)]
    q = {(r["page_id"], r["product"], r["reason"]) for r in result.quarantine.collect()}
    assert q == {(11, None, "missing_table"), (10, "小型臺指期貨", "product_rows_2")}


# ------------------------------------------------------------ fundamentals

def test_fundamentals_csv_quirks_and_screen(spark):
    body1 = ("\ufeffcode,name,EPS,EPS_growth,ROE,P/E,P/B\r\n"
             "000001,\"Alpha, pref\",1.0,0.2,0.2,10,1.0\r\n"
             "000002,Beta,1.0,0.2,0.15,10,1.0\r\n"
             "000003,Gamma,1.0,0.2,nan,10,1.0\r\n"
             "000004,Delta,N/A,0.2,0.2,-3,1.0\r\n\r\n")
    body2 = "name,code,P/B,P/E,ROE,EPS_growth,EPS\n Epsilon ,000005,1.5,5,0.3,0.5,--\n"
    body3 = "code,name,EPS\n000006,Zeta,1\n"
    files = spark.createDataFrame([(1, dt.date(2024, 1, 5), body1), (2, dt.date(2024, 1, 5), body2),
                                   (3, dt.date(2024, 1, 6), body3)],
                                  "file_id BIGINT, published_on DATE, body STRING")
    result = file_ingest.ingest_fundamentals_files(files)
    rows = {r["security_code"]: r for r in result.table.collect()}
    assert rows["000001"]["security_name"] == "Alpha, pref"
    assert rows["000004"]["eps"] is None and rows["000003"]["roe"] is None
    assert rows["000005"]["security_name"] == "Epsilon" and rows["000005"]["pb"] == 1.5
    assert [(r["file_id"], r["reason"]) for r in result.quarantine.collect()] == [(3, "missing_header:EPS_growth")]
    passed = sorted(r["security_code"] for r in screens.value_screen(result.table).collect())
    assert passed == ["000001", "000004", "000005"]


# ------------------------------------------------------------------ quotes

def test_quote_ticks_collapse_to_first_observation(spark):
    schema = ("received_at TIMESTAMP_NTZ, polled_at TIMESTAMP_NTZ, ex STRING, c STRING, n STRING, z STRING, "
              "tv STRING, v STRING, o STRING, h STRING, l STRING, y STRING, tlong STRING, d STRING, t STRING")
    t0 = dt.datetime(2024, 12, 20, 9, 0, 5)
    base = ["TSE ", "009901", "晶群 ", "580.0000", "36", "36", "580.0000", "580.0000", "580.0000",
            "575.0000", "1734656402572", "20241220", "09:00:02"]
    later = base[:3] + ["-", "1", "37"] + base[6:]
    rows = [(t0, t0, *base), (t0 + dt.timedelta(seconds=60), t0, *later),
            (t0, t0, *base[:10], "x1", "20241220", "09:00:02")]
    result = file_ingest.ingest_quote_ticks(spark.createDataFrame(rows, schema))
    got = result.table.collect()
    assert len(got) == 1 and got[0]["market"] == "tse" and got[0]["security_name"] == "晶群"
    assert got[0]["last_price"] == 580.0 and got[0]["trade_volume"] == 36
    assert got[0]["quote_time"] == dt.datetime(2024, 12, 20, 9, 0, 2, 572000)
    assert result.quarantine.count() == 1


# ------------------------------------------------------- generic operators

def test_strict_cast_fails_on_bad_text(spark):
    from eodlens.functions.numbers import strict_cast
    ok = spark.createDataFrame([("1.5",), (None,)], "c STRING").select(strict_cast("c", "double")).collect()
    assert [r[0] for r in ok] == [1.5, None]
    with pytest.raises(Exception):
        spark.createDataFrame([("--",)], "c STRING").select(strict_cast("c", "double")).collect()


def test_poll_gaps_across_hours_and_repeats(spark):
    from eodlens.plans.quotes import quote_poll_gaps
    base = dt.datetime(2024, 12, 20, 9, 0, 0)
    # Made-up poll times: every 30 s, an outage from 9:55 to 11:40, a
    # repeated poll time, and a gap of exactly the threshold (not reported).
    times = [base + dt.timedelta(seconds=30 * i) for i in range(0, 111)]
    times += [dt.datetime(2024, 12, 20, 11, 40, 0), dt.datetime(2024, 12, 20, 11, 40, 0),
              dt.datetime(2024, 12, 20, 11, 45, 0)]
    schema = "received_at TIMESTAMP_NTZ, polled_at TIMESTAMP_NTZ, c STRING"
    ticks = spark.createDataFrame([(t, t, "x") for t in times], schema)
    got = [(r["gap_start"], r["gap_end"], r["gap_seconds"]) for r in quote_poll_gaps(ticks).collect()]
    assert got == [(dt.datetime(2024, 12, 20, 9, 55, 0), dt.datetime(2024, 12, 20, 11, 40, 0), 6300.0)]
