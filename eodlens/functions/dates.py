"""Date expressions for the feeds' three date layouts and quote times."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Years in the Minguo (Republic of China) calendar count from 1912, so the
# Gregorian year is the Minguo year plus 1911.
MINGUO_OFFSET = 1911


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compact_date(c) -> Column:
    """``yyyyMMdd`` text to DATE; NULL when it is not a valid date."""
    text = F.trim(_col(c))
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def _ymd(year: Column, month: Column, day: Column) -> Column:
    """A DATE from integer parts, NULL for an impossible date."""
    return F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)).cast("date")


def slash_date(c) -> Column:
    """``yyyy/M/d`` text, zero padding optional, to DATE; NULL when invalid."""
    text = F.trim(_col(c))
    ok = text.rlike(r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$")
    y = F.split(text, "/").getItem(0).cast("int")
    m = F.split(text, "/").getItem(1).cast("int")
    d = F.split(text, "/").getItem(2).cast("int")
    return F.when(ok, _ymd(y, m, d))


def minguo_date(c) -> Column:
    """Minguo ``yyy/MM/dd`` text (``113/01/05`` is 2024-01-05) to DATE."""
    text = F.trim(_col(c))
    ok = text.rlike(r"^[0-9]{1,3}/[0-9]{1,2}/[0-9]{1,2}$")
    y = F.split(text, "/").getItem(0).cast("int") + F.lit(MINGUO_OFFSET)
    m = F.split(text, "/").getItem(1).cast("int")
    d = F.split(text, "/").getItem(2).cast("int")
    return F.when(ok, _ymd(y, m, d))


def lookback_dates(as_of, n: int) -> Column:
    """The n calendar dates ending at ``as_of``, newest last."""
    d = _col(as_of)
    return F.sequence(F.date_sub(d, n - 1), d)


def epoch_millis_local(c, utc_offset_hours: int = 8) -> Column:
    """Epoch milliseconds (integer text) to a wall-clock TIMESTAMP_NTZ at a
    fixed UTC offset, with millisecond precision; NULL when not an integer."""
    text = F.trim(_col(c))
    ms = F.when(text.rlike(r"^[+-]?[0-9]{1,18}$"), text.try_cast("bigint"))
    base = F.lit(f"1970-01-01 {utc_offset_hours:02d}:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MILLISECOND", ms, base)


def minute_start(c) -> Column:
    """A TIMESTAMP_NTZ truncated to its minute, kept as TIMESTAMP_NTZ.

    ``date_trunc`` would turn a wall-clock time into a zoned timestamp
    through the session time zone; rebuilding it from its parts does not.
    """
    t = _col(c)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.lit(0))
