"""The research panel against a row-by-row version, and joins that use its buckets."""


import pytest
from pyspark.sql import functions as F

from compare import data_root, normalized
from eodlens.plans import catalog


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_panel_rows(spark, scale):
    root = data_root(scale)
    got = catalog.security_day_panel(spark, root)
    valuations = {}
    for row in catalog._funds(spark, root).collect():
        valuations.setdefault(row.security_code, []).append(row)
    prices = {(r.trade_date, r.security_code): r for r in catalog.quote_daily_summary(spark, root).collect()}
    sectors = {r.security_code: (r.sector or "").strip() or None
               for r in spark.read.parquet(f"{root}/security_master.parquet").collect()}
    product = lambda a, b: None if a is None or b is None else a * b
    expected = []
    for row in catalog._flows(spark, root).collect():
        known = [v for v in valuations.get(row.security_code, []) if row.trade_date and v.published_on <= row.trade_date]
        value = max(known, key=lambda v: (v.published_on, v.file_id), default=None)
        price = prices.get((row.trade_date, row.security_code))
        close, change, volume = (price.close, price.change_pct, price.total_volume) if price else (None,) * 3
        expected.append((row.trade_date, row.security_code, row.security_name, sectors.get(row.security_code),
                         row.foreign_net, row.trust_net, close, change, volume,
                         product(row.foreign_net, close), product(row.trust_net, close),
                         *((value.eps, value.eps_growth, value.roe, value.pe, value.pb, value.published_on)
                           if value else (None,) * 6)))
    assert expected and normalized(tuple(r) for r in got.collect()) == normalized(expected)


def test_joins_by_security_read_the_panel_as_it_lies(spark):
    panel = catalog.security_day_panel(spark, data_root("sf0.001"), buckets=4)
    other = catalog.security_day_panel(spark, data_root("sf0.001"), buckets=4)
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        totals = other.groupBy("security_code").agg(F.sum("foreign_net").alias("total"))
        assert "Exchange" not in plan(panel.join(totals, "security_code"))
        loose = spark.read.parquet(*panel.inputFiles())  # the same files without their buckets
        assert "Exchange" in plan(loose.join(totals, "security_code"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
