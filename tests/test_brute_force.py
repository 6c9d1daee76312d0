"""Reports without reference SQL, checked against straightforward pandas
versions computed from the same typed tables (whose ingest is itself
checked against SQL elsewhere)."""

import json
import math

import numpy as np
import pandas as pd
import pytest

from compare import data_root, normalized
from eodlens.plans import catalog, flows as flow_reports, market, positions, quality, quotes, screens
from eodlens.sources.landed import read_landed

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def typed(spark):
    root = data_root(SCALE)
    return {
        "root": root,
        "flows": catalog._flows(spark, root).toPandas(),
        "funds": catalog._funds(spark, root).toPandas(),
        "totals": catalog._totals(spark, root).toPandas(),
        "daily": catalog._daily(spark, root).toPandas(),
        "positions": catalog._positions(spark, root).toPandas(),
        "rates": catalog._rates(spark, root).toPandas(),
        "quotes": catalog._quotes(spark, root).toPandas(),
    }


def as_rows(df, cols):
    return normalized([tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in r)
                       for r in df[cols].itertuples(index=False, name=None)])


def spark_rows(sdf, cols):
    return normalized([tuple(r[c] for c in cols) for r in sdf.select(*cols).collect()])


def passes(row):
    vals = [row["eps_growth"], row["roe"], row["pe"], row["pb"]]
    if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in vals):
        return False
    return row["eps_growth"] > 0.1 and row["roe"] > 0.15 and row["pe"] < 20 and row["pb"] < 2


def latest_rows_by(funds, as_of):
    f = funds[funds.published_on <= as_of].sort_values(["published_on", "file_id"])
    return f.groupby("security_code").tail(1)


def test_value_screen_history_and_changes(spark, typed):
    funds = typed["funds"]
    dates = sorted(funds.published_on.unique())
    expected = []
    passing = {}
    for d in dates:
        latest = latest_rows_by(funds, d)
        ok = latest[latest.apply(passes, axis=1)]
        passing[d] = set(ok.security_code)
        for _, r in ok.iterrows():
            expected.append((d, r.security_code, r.eps_growth, r.roe, r.pe, r.pb, r.file_id))
    got_hist = screens.value_screen_history(spark.createDataFrame(funds))
    cols = ["as_of", "security_code", "eps_growth", "roe", "pe", "pb", "file_id"]
    assert spark_rows(got_hist, cols) == normalized(expected)
    changes = []
    for p, d in zip(dates, dates[1:]):
        changes += [(d, c, "entry", p) for c in passing[d] - passing[p]]
        changes += [(d, c, "exit", p) for c in passing[p] - passing[d]]
    got = screens.screen_entries_exits(got_hist, spark.createDataFrame(funds))
    assert spark_rows(got, ["as_of", "security_code", "change", "prev_as_of"]) == normalized(changes)


def test_screened_common_buys_point_in_time(spark, typed):
    fl, funds = typed["flows"], typed["funds"]
    common = fl[(fl.foreign_net > 0) & (fl.trust_net > 0)]
    kept = []
    for _, r in common.iterrows():
        latest = latest_rows_by(funds[funds.security_code == r.security_code], r.trade_date)
        if len(latest) and passes(latest.iloc[0]):
            kept.append((r.trade_date, r.security_code, r.security_name, r.foreign_net, r.trust_net,
                         latest.iloc[0].published_on))
    kept = pd.DataFrame(kept, columns=["trade_date", "security_code", "security_name", "foreign_net",
                                       "trust_net", "published_on"])
    kept = kept.sort_values(["trade_date", "trust_net", "security_code"], ascending=[True, False, True])
    kept["rank"] = kept.groupby("trade_date").cumcount() + 1
    got = screens.screened_common_buys(flow_reports.common_buys(spark.createDataFrame(fl)),
                                       spark.createDataFrame(funds))
    cols = ["trade_date", "security_code", "security_name", "foreign_net", "trust_net", "rank", "published_on"]
    assert spark_rows(got, cols) == as_rows(kept, cols)


def test_multi_day_top_flows(spark, typed):
    fl = typed["flows"]
    days = sorted(fl.trade_date.unique())
    num = {d: i for i, d in enumerate(days)}
    fl = fl.assign(day_no=fl.trade_date.map(num))
    expected = []
    for d in days:
        window = fl[(fl.day_no <= num[d]) & (fl.day_no > num[d] - 5)]
        today = fl[fl.trade_date == d]
        for inv in ("foreign", "trust"):
            sums = window.groupby("security_code")[f"{inv}_net"].sum(min_count=1)
            cand = today[["security_code", "security_name"]].assign(net=today.security_code.map(sums))
            cand = cand[cand.net.notna() & (cand.net != 0)]
            for side, asc in (("buy", False), ("sell", True)):
                ranked = cand.sort_values(["net", "security_code"], ascending=[asc, True]).head(50)
                for rank, r in enumerate(ranked.itertuples(), start=1):
                    expected.append((d, inv, side, rank, r.security_code, r.security_name, int(r.net)))
    got = flow_reports.multi_day_top_flows(spark.createDataFrame(typed["flows"]), 5, 50)
    cols = ["trade_date", "investor", "side", "rank", "security_code", "security_name", "net_nd"]
    assert spark_rows(got, cols) == normalized(expected)


def test_security_name_history(spark, typed):
    fl = typed["flows"].sort_values(["security_code", "trade_date"])
    runs = []
    for code, g in fl.groupby("security_code"):
        prev = object()
        starts = []
        for r in g.itertuples():
            if r.security_name is None or prev is None or r.security_name != prev:
                starts.append((r.trade_date, r.security_name))
            prev = r.security_name
        for i, (d, name) in enumerate(starts):
            end = starts[i + 1][0] - pd.Timedelta(days=1) if i + 1 < len(starts) else None
            runs.append((code, name, d, end.date() if end is not None and hasattr(end, "date") else end))
    got = flow_reports.security_name_history(spark.createDataFrame(typed["flows"]))
    assert spark_rows(got, ["security_code", "security_name", "valid_from", "valid_to"]) == normalized(runs)


def test_investor_totals_and_turnover_checks(spark, typed):
    t = typed["totals"]
    expected = [(r.trade_date, r.investor, "net_mismatch", "net", r.buy_amount - r.sell_amount, r.net_amount)
                for r in t.itertuples() if r.net_amount != r.buy_amount - r.sell_amount]
    for d, g in t.groupby("trade_date"):
        tot = g[g.investor == "合計"]
        if not len(tot):
            expected.append((d, "合計", "total_mismatch", "total", None, None))
            continue
        others = g[g.investor != "合計"]
        for m in ("buy", "sell", "net"):
            s = int(others[f"{m}_amount"].sum()) if len(others) else None
            a = int(tot.iloc[0][f"{m}_amount"])
            if s != a:
                expected.append((d, "合計", "total_mismatch", m, s, a))
    got = market.investor_totals_check(spark.createDataFrame(t))
    assert spark_rows(got, ["trade_date", "investor", "finding", "measure", "expected", "actual"]) == \
        normalized(expected)

    daily = typed["daily"].sort_values("trade_date").reset_index(drop=True)
    rows = []
    for i in range(1, len(daily)):
        r, p = daily.iloc[i], daily.iloc[i - 1]
        exp = None if pd.isna(r.index_close) or pd.isna(p.index_close) else \
            float(np.round(np.float64(r.index_close) - np.float64(p.index_close), 2))
        change = None if pd.isna(r.index_change) else r.index_change
        if change is None or exp is None or abs(change - exp) > 0.005:
            rows.append((r.trade_date, r.index_close, p.index_close, change, exp))
    got = market.turnover_index_check(spark.createDataFrame(typed["daily"]))
    cols = ["trade_date", "index_close", "prev_close", "index_change", "expected_change"]
    assert len(spark_rows(got, cols)) == len(rows)


def test_flow_report_quality(spark, typed):
    landed = read_landed(spark, typed["root"], "flow_reports").toPandas()
    fields = ["證券代號", "證券名稱", "外陸資買賣超股數(不含外資自營商)", "投信買賣超股數"]

    def lenient_bad(cell):
        if cell is None:
            return True
        t = str(cell).replace(",", "").strip(" ")
        return not (t.lstrip("+-").isdigit() and t[:1] in "+-0123456789" and t.count("+") + t.count("-") <= 1)

    newest = landed.sort_values(["fetched_at", "report_id"]).groupby(["request_date", "segment"]).tail(1)
    chosen = set(newest.report_id)
    expected = []
    for r in landed.itertuples():
        try:
            env = json.loads(r.body)
            ok = isinstance(env, dict)
        except (TypeError, ValueError):
            ok = False
        if not ok:
            expected.append((r.report_id, "bad_json", 0, 0, 0, None))
            continue
        data = env.get("data")
        rows = len(data) if isinstance(data, list) else 0
        f = env.get("fields") or []
        total = env.get("total")
        tm = None if total is None else (total == rows)

        def bad(name):
            if name not in f or not isinstance(data, list):
                return 0
            i = f.index(name)
            return sum(1 for row in data if lenient_bad(row[i] if i < len(row) else None))
        if env.get("total") == 0 or not isinstance(data, list):
            status = "no_data"
        elif any(x not in f for x in fields):
            status = "missing_field"
        elif r.report_id not in chosen:
            status = "superseded"
        else:
            status = "ok"
        expected.append((r.report_id, status, rows, bad(fields[2]), bad(fields[3]), tm))
    got = quality.flow_report_quality(read_landed(spark, typed["root"], "flow_reports"))
    cols = ["report_id", "status", "data_rows", "bad_foreign", "bad_trust", "total_matches"]
    assert spark_rows(got, cols) == normalized(expected)


def test_approximate_reports_within_tolerance(spark, typed):
    fl = typed["flows"]
    got = {r["trade_date"]: r for r in flow_reports.approx_flow_quantiles(spark.createDataFrame(fl)).collect()}
    for d, g in fl.groupby("trade_date"):
        v = np.sort(g.foreign_net.dropna()[g.foreign_net.dropna() != 0].to_numpy())
        n = len(v)
        if n == 0:
            assert d not in got
            continue
        r = got[d]
        assert r["n"] == n
        for p, q in ((0.1, r["q10"]), (0.5, r["q50"]), (0.9, r["q90"])):
            positions_of = np.nonzero(v == q)[0] + 1
            target = math.ceil(p * n)
            assert len(positions_of) and min(abs(positions_of - target)) <= 0.01 * n + 1

    ticks = read_landed(spark, typed["root"], "quote_ticks")
    raw = ticks.toPandas()
    shares = raw.c.value_counts() / len(raw)
    hh = {r["security_code"]: r for r in quotes.approx_tick_heavy_hitters(ticks).collect()}
    assert set(shares[shares >= 0.05].index) <= set(hh) and all(shares[c] >= 0.04 for c in hh)
    for c, r in hh.items():
        assert abs(r["approx_rows"] - shares[c] * len(raw)) <= 0.005 * len(raw)
    exact = raw.assign(qd=pd.to_datetime(raw.d, format="%Y%m%d", errors="coerce").dt.date).dropna(subset=["qd"])
    exact = exact.groupby("qd").c.nunique()
    est = {r["quote_date"]: r["approx_securities"] for r in quotes.approx_distinct_quoted_securities(ticks).collect()}
    assert set(est) == set(exact.index)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact.index)


def test_top_movers(spark, typed):
    summary = quotes.quote_daily_summary(spark.createDataFrame(typed["quotes"])).toPandas()
    s = summary.dropna(subset=["change_pct"])
    expected = []
    for d, g in s.groupby("trade_date"):
        for side, asc in (("gain", False), ("loss", True)):
            ranked = g.sort_values(["change_pct", "security_code"], ascending=[asc, True]).head(10)
            for rank, r in enumerate(ranked.itertuples(), start=1):
                expected.append((d, side, rank, r.security_code, r.close, r.prev_close, r.change_pct))
    got = quotes.top_movers(spark.createDataFrame(summary))
    cols = ["trade_date", "side", "rank", "security_code", "close", "prev_close", "change_pct"]
    assert spark_rows(got, cols) == normalized(expected)


def test_json_records_round_trip(spark, typed, tmp_path):
    from eodlens.sources import sinks
    fl = typed["flows"]
    common = flow_reports.common_buys(spark.createDataFrame(fl))
    records = sinks.json_records(common, "trade_date", "rank",
                                 ["security_code", "security_name", "foreign_net", "trust_net"])
    sinks.write_json_documents(records, "trade_date", str(tmp_path / "docs"))
    back = spark.read.text(str(tmp_path / "docs")).collect()
    by_day = {str(r["trade_date"]): json.loads(r["value"]) for r in back}
    expected = common.toPandas().sort_values(["trade_date", "rank"])
    assert set(by_day) == {str(d) for d in expected.trade_date.unique()}
    for d, g in expected.groupby("trade_date"):
        objs = by_day[str(d)]
        assert [set(o) for o in objs] == [{"security_code", "security_name", "foreign_net", "trust_net"}] * len(g)
        assert [(o["security_code"], o["foreign_net"], o["trust_net"]) for o in objs] == \
            list(zip(g.security_code, g.foreign_net, g.trust_net))


def test_latest_common_buys_and_positioning(spark, typed):
    fl = typed["flows"]
    days = sorted(fl.trade_date.unique())
    sfl = spark.createDataFrame(fl)
    for as_of in (days[3], days[3] + pd.Timedelta(days=2).to_pytimedelta(), days[-1]):
        cands = [d for d in days if as_of - pd.Timedelta(days=4).to_pytimedelta() <= d <= as_of]
        got = flow_reports.latest_common_buys(sfl, as_of).toPandas()
        if not cands:
            assert got.empty
            continue
        t = max(cands)
        exp = fl[(fl.trade_date == t) & (fl.foreign_net > 0) & (fl.trust_net > 0)]
        assert sorted(got.security_code) == sorted(exp.security_code)
        assert set(got.trade_date) <= {t}

    from eodlens.plans.overview import daily_positioning
    got = {r["trade_date"]: r for r in daily_positioning(
        sfl, spark.createDataFrame(typed["totals"]), spark.createDataFrame(typed["positions"])).collect()}
    all_days = set(fl.trade_date) | set(typed["totals"].trade_date) | set(typed["positions"].trade_date)
    assert set(got) == all_days
    sums = fl.groupby("trade_date").foreign_net.sum(min_count=1)
    for d in list(all_days)[:50]:
        s = sums.get(d)
        assert got[d]["foreign_net_shares"] == (None if s is None or pd.isna(s) else int(s))


def test_spot_futures_divergence(spark, typed):
    from eodlens.plans.overview import daily_positioning, spot_futures_divergence
    pos = daily_positioning(spark.createDataFrame(typed["flows"]), spark.createDataFrame(typed["totals"]),
                            spark.createDataFrame(typed["positions"])).toPandas()
    pos = pos[pos.foreign_net_oi_lots.notna()].sort_values("trade_date")
    pos["chg"] = pos.foreign_net_oi_lots.diff()
    exp = pos[pos.foreign_net_amount.notna() & pos.chg.notna()]
    expected = [(r.trade_date, bool((r.foreign_net_amount > 0 and r.chg < 0) or (r.foreign_net_amount < 0 and r.chg > 0)))
                for r in exp.itertuples()]
    got = spot_futures_divergence(spark.createDataFrame(pos.drop(columns=["chg"])))
    assert spark_rows(got, ["trade_date", "divergent"]) == normalized(expected)


def test_flow_coverage_gaps(spark, typed):
    landed = read_landed(spark, typed["root"], "flow_reports").toPandas()
    trading = set(typed["daily"].trade_date)
    fields = ["證券代號", "證券名稱", "外陸資買賣超股數(不含外資自營商)", "投信買賣超股數"]
    landed["day"] = pd.to_datetime(landed.request_date, format="%Y%m%d").dt.date
    chosen = landed.sort_values(["fetched_at", "report_id"]).groupby(["request_date", "segment"]).tail(1)

    def outcome(body):
        try:
            env = json.loads(body)
        except (TypeError, ValueError):
            return "rejected"
        if not isinstance(env, dict):
            return "rejected"
        data = env.get("data")
        if env.get("total") == 0 or not isinstance(data, list):
            return "empty"
        if any(f not in (env.get("fields") or []) for f in fields):
            return "rejected" if data else "empty"
        return "rows" if data else "empty"

    status = {(r.day, r.segment): outcome(r.body) for r in chosen.itertuples()}
    expected = []
    for seg, g in landed.groupby("segment"):
        for d in sorted(trading):
            if g.day.min() <= d <= g.day.max():
                s = status.get((d, seg))
                if s is None:
                    expected.append((d, seg, "missing"))
                elif s != "rows":
                    expected.append((d, seg, s))
    expected += [(d, seg, "unexpected") for (d, seg), s in status.items() if s == "rows" and d not in trading]
    got = quality.flow_coverage_gaps(read_landed(spark, typed["root"], "flow_reports"),
                                     spark.createDataFrame(typed["daily"]))
    assert spark_rows(got, ["trade_date", "segment", "reason"]) == normalized(expected)


def test_value_screen_and_trade_size_percentiles(spark, typed):
    funds = typed["funds"]
    latest = funds.sort_values(["published_on", "file_id"]).groupby("security_code").tail(1)
    expected = sorted(latest[latest.apply(passes, axis=1)].security_code)
    got = sorted(r["security_code"] for r in screens.value_screen(spark.createDataFrame(funds)).collect())
    assert got == expected

    q = typed["quotes"]
    rows = {r["security_code"]: r for r in quotes.approx_trade_size_percentiles(spark.createDataFrame(q)).collect()}
    for code, g in q.dropna(subset=["trade_volume"]).groupby("security_code"):
        v = np.sort(g.trade_volume.to_numpy())
        n = len(v)
        assert rows[code]["n"] == n
        for p, val in ((0.5, rows[code]["p50_lots"]), (0.9, rows[code]["p90_lots"])):
            pos = np.nonzero(v == val)[0] + 1
            assert len(pos) and min(abs(pos - math.ceil(p * n))) <= 0.01 * n + 1


def test_daily_overview_sections(spark, typed):
    from eodlens.plans.overview import daily_overview
    totals, posd, rates = typed["totals"], typed["positions"], typed["rates"]
    as_of = sorted(totals.trade_date.unique())[len(totals.trade_date.unique()) // 2]
    got = daily_overview(spark.createDataFrame(totals), spark.createDataFrame(posd),
                         spark.createDataFrame(rates), as_of).toPandas()
    inv_day = max(d for d in totals.trade_date if d <= as_of)
    inv = got[got.section == "investors"]
    assert set(inv.trade_date) == {inv_day} and len(inv) == len(totals[totals.trade_date == inv_day])
    main = posd[posd["product"] == "臺股期貨"]
    fut_day = max(d for d in main.trade_date if d <= as_of)
    fut = got[got.section == "futures"]
    assert set(fut.trade_date) == {fut_day} and len(fut) == 2 * len(main[main.trade_date == fut_day])
    lo = (pd.Timestamp(as_of) - pd.DateOffset(months=6)).date()
    usd = rates[(rates.currency == "USD") & (rates.rate_date >= lo) & (rates.rate_date <= as_of)]
    assert len(got[got.section == "fx"]) == 2 * len(usd)
