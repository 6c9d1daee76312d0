"""Results must not depend on the session's time zone: every time in the
archive is a wall-clock TIMESTAMP_NTZ."""

import pytest

from compare import data_root, normalized
from eodlens.plans import catalog

NAMES = ["ingest_quote_ticks", "quote_minute_bars", "quote_daily_summary", "quote_poll_gaps",
         "quote_delivery_lag", "ingest_rate_board_pages", "latest_snapshot", "trading_calendar",
         "fx_month_end_rates", "quote_stream_minute_bars"]


def rows(df):
    return normalized([tuple(r) for r in df.collect()])


@pytest.mark.parametrize("name", NAMES)
def test_same_rows_in_another_time_zone(spark, name):
    root = data_root("sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = rows(getattr(catalog, name)(spark, root))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = rows(getattr(catalog, name)(spark, root))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other
