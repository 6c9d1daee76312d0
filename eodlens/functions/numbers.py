"""Number parsing and the dashboard's rounding to units of 100 million."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits(c) -> Column:
    """Cell text with thousands separators and outer spaces removed."""
    return F.trim(F.replace(_col(c), F.lit(","), F.lit("")))


def lenient_long(c) -> Column:
    """Comma-grouped integer text to BIGINT; anything else becomes NULL.

    ``--``, empty text and fractional text such as ``12.5`` are NULL.
    """
    text = digits(c)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def strict_cast(c, type_name: str) -> Column:
    """Cast text to ``type_name``, failing the query on a value that does
    not convert (whatever the session's ANSI setting); NULL stays NULL."""
    c = _col(c)
    converted = c.try_cast(type_name)
    return F.when(c.isNotNull() & converted.isNull(),
                  F.raise_error(F.concat(F.lit(f"not a valid {type_name}: "), c.cast("string")))
                  ).otherwise(converted)


_MAX_DOUBLE = 1.7976931348623157e308


def finite_or_null(x: Column) -> Column:
    """NULL out NaN and infinities so comparisons follow SQL NULL logic.

    One range test: Spark orders NaN above every number, so NaN and both
    infinities fall outside the finite range.
    """
    return F.when(x.between(-_MAX_DOUBLE, _MAX_DOUBLE), x)


def decimal_or_null(c) -> Column:
    """Decimal text (commas allowed) to a finite DOUBLE, else NULL.

    ``N/A``, ``--``, ``-``, empty text, ``nan`` and infinities are NULL.
    """
    text = digits(c)
    return finite_or_null(F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double")))


def to_hundred_millions(amount) -> Column:
    """An integer amount in units of 10^8, rounded to one decimal.

    The value is the double nearest amount / 1e8, rounded by its exact
    binary value to the nearest tenth with exact halves going to the even
    tenth (Python's ``round(x, 1)``): 15,000,000 -> 0.1, 25,000,000 -> 0.2,
    45,000,000 -> 0.5. Negative zero is written 0.0.

    Spark's ``round``/``bround`` round the shortest decimal form of the
    double instead, so the side of the half is decided here exactly. With
    q whole tenths and remainder m of |amount|, only m == 5e6 sits on a
    half in exact arithmetic; there ``e = (16x - (2q + 1)) + 4x`` equals
    ``20x - (2q + 1)`` without rounding error (both steps are exact by
    Sterbenz's lemma), so its sign says on which side of the half the
    double x fell.
    """
    n = _col(amount).cast("bigint")
    a = F.abs(n)
    m = F.pmod(a, F.lit(10_000_000))
    q = ((a - m) / F.lit(10_000_000)).cast("bigint")
    x = a.cast("double") / F.lit(1e8)
    e = (F.lit(16.0) * x - (F.lit(2) * q + 1).cast("double")) + F.lit(4.0) * x
    t = q + (F.when(m > 5_000_000, 1)
             .when(m < 5_000_000, 0)
             .when(e > 0, 1)
             .when(e < 0, 0)
             .otherwise(F.pmod(q, F.lit(2)))).cast("bigint")
    # t is an integer, so -t is never negative zero.
    return F.when(n < 0, -t).otherwise(t).cast("double") / F.lit(10.0)
