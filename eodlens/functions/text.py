"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# (?U) makes \s match every Unicode white space character, including the
# ideographic space U+3000 that pads names in the feeds.
_OUTER_WS = r"(?U)^\s+|\s+$"
_ANY_WS = r"(?U)\s+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), _OUTER_WS, "")


def remove_ws(c) -> Column:
    """Remove every Unicode white space character."""
    return F.regexp_replace(_col(c), _ANY_WS, "")
