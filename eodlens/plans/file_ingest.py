"""Ingest of landed valuation CSV files and raw quote snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from eodlens.functions.dates import epoch_millis_local
from eodlens.functions.numbers import decimal_or_null, lenient_long
from eodlens.functions.text import strip_ws
from eodlens.operators.cleaning import keep_latest
from eodlens.plans.envelope_ingest import Ingested

# Header names of the valuation files and our column names.
FUNDAMENTAL_HEADERS = {
    "security_code": "code",
    "security_name": "name",
    "eps": "EPS",
    "eps_growth": "EPS_growth",
    "roe": "ROE",
    "pe": "P/E",
    "pb": "P/B",
}
FUNDAMENTALS_COLUMNS = ["file_id", "published_on", "security_code", "security_name",
                        "eps", "eps_growth", "roe", "pe", "pb"]


def _csv_cells(line, width: int) -> F.Column:
    """A CSV line as an array of ``width`` cell texts (quotes and inner
    commas handled by Spark's CSV reader, not by splitting on commas)."""
    schema = ", ".join(f"c{i} STRING" for i in range(width))
    parsed = F.from_csv(line, schema, {"mode": "PERMISSIVE"})
    return F.array(*[parsed[f"c{i}"] for i in range(width)])


def ingest_fundamentals_files(files: DataFrame) -> Ingested:
    """Landed valuation CSVs -> ``fundamentals`` history and quarantine.

    A leading byte-order mark and CR LF line ends are ignored; columns are
    found by header name, so files may order them differently; a file
    lacking one of the seven headers gives no rows and is quarantined.
    Values that are not finite numbers (``N/A``, empty, ``nan``, ``--``)
    are NULL. Everything runs on the JVM: split into lines, ``from_csv``,
    then a by-name lookup per file.
    """
    text = F.regexp_replace(F.col("body"), r"^\uFEFF", "")
    # The header travels with every line of its own file (no join), so a
    # very large file is split across tasks like any other input.
    per_file = files.select("file_id", "published_on", F.split(text, "\r?\n").alias("_lines"))
    # Cells are read up to the widest header (commas counted, an upper
    # bound even with quoted commas): every named column is within it.
    first_line = F.substring_index(text, "\n", 1)
    widest = files.agg(F.max(F.size(F.split(first_line, ",")))).first()[0]
    width = max(len(FUNDAMENTAL_HEADERS), int(widest or 0))
    per_file = per_file.withColumn(
        "header", F.transform(_csv_cells(F.get(F.col("_lines"), 0), width),
                              lambda h: F.coalesce(F.trim(h), F.lit(""))))
    present = F.lit(True)
    missing = F.lit(None).cast("string")
    for name in reversed(list(FUNDAMENTAL_HEADERS.values())):
        has = F.array_contains(F.col("header"), F.lit(name))
        present = present & has
        missing = F.when(~has, F.lit(name)).otherwise(missing)
    per_file = per_file.withColumn("_ok", F.coalesce(present, F.lit(False))).withColumn("_missing", missing)

    quarantine = per_file.where(~F.col("_ok")).select(
        "file_id", "published_on",
        F.when(F.col("_missing").isNotNull(), F.concat(F.lit("missing_header:"), F.col("_missing")))
         .otherwise(F.lit("empty_file")).alias("reason"))

    lines = per_file.where("_ok").select("file_id", "published_on", "header",
                                         F.posexplode("_lines").alias("line_no", "line"))
    data = lines.where((F.col("line_no") > 0) & (F.trim(F.col("line")) != ""))
    cells = data.select("file_id", "published_on", "line_no", "header",
                        _csv_cells(F.col("line"), width).alias("cells"))

    def by_name(name):
        idx = (F.array_position(F.col("header"), F.lit(name)) - 1).cast("int")
        return F.get(F.col("cells"), idx)

    typed = cells.select(
        "file_id", "published_on", "line_no",
        by_name(FUNDAMENTAL_HEADERS["security_code"]).alias("security_code"),
        strip_ws(by_name(FUNDAMENTAL_HEADERS["security_name"])).alias("security_name"),
        *[decimal_or_null(by_name(FUNDAMENTAL_HEADERS[c])).alias(c)
          for c in ("eps", "eps_growth", "roe", "pe", "pb")])
    table = keep_latest(typed, ["file_id", "security_code"], [F.col("line_no").desc()])
    return Ingested(table.select(*FUNDAMENTALS_COLUMNS), quarantine)


def ingest_valuation_folder(files: DataFrame) -> Ingested:
    """Valuation CSV files from storage -> ``fundamentals`` history and quarantine.

    ``files`` are those of :func:`eodlens.sources.files.valuation_files`; the
    rules are those of :func:`ingest_fundamentals_files`. The quarantine names
    each file that gave no rows: its name has no id and date, or it lacks a
    header.
    """
    named = files.where("file_id IS NOT NULL")
    result = ingest_fundamentals_files(named)
    lacking = result.quarantine.join(named.select("file_name", "file_id", "published_on"), ["file_id", "published_on"])
    unnamed = files.where("file_id IS NULL").select("file_name", F.lit("bad_file_name").alias("reason"))
    return Ingested(result.table, lacking.select("file_name", "reason").unionByName(unnamed))


def fundamentals(files: DataFrame) -> DataFrame:
    return ingest_fundamentals_files(files).table


# ------------------------------------------------------------------ quotes

QUOTE_COLUMNS = ["market", "security_code", "security_name", "last_price", "trade_volume",
                 "total_volume", "open_price", "high_price", "low_price", "prev_close", "quote_time"]


def tick_millis(c="tlong") -> F.Column:
    """The update time of a tick in epoch milliseconds, NULL when unusable."""
    text = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(text.rlike(r"^[+-]?[0-9]{1,18}$"), text.try_cast("bigint"))


def type_quotes(ticks: DataFrame, keep=()) -> DataFrame:
    """Raw quote fields to typed columns (no deduplication), plus the raw
    columns named in ``keep``."""
    return ticks.select(
        *[F.col(c) for c in keep],
        F.lower(F.trim("ex")).alias("market"),
        F.col("c").alias("security_code"),
        strip_ws("n").alias("security_name"),
        decimal_or_null("z").alias("last_price"),
        lenient_long("tv").alias("trade_volume"),
        lenient_long("v").alias("total_volume"),
        decimal_or_null("o").alias("open_price"),
        decimal_or_null("h").alias("high_price"),
        decimal_or_null("l").alias("low_price"),
        decimal_or_null("y").alias("prev_close"),
        epoch_millis_local(F.col("tlong")).alias("quote_time"))


def ingest_quote_ticks(ticks: DataFrame) -> Ingested:
    """Raw polled snapshots -> ``quotes``: one row per distinct (c, tlong).

    Every poll repeats the current update, and some rows are re-delivered,
    so the same update arrives many times; the observation received first
    is kept. The dedup is a ``row_number() == 1`` per (code, update time),
    which Spark trims per map task before the shuffle, so repeats mostly
    never cross the network. A hot security does not skew it: the key
    includes the update time. Rows with an unusable tlong are quarantined.
    """
    with_ms = ticks.withColumn("_ms", tick_millis("tlong"))
    quarantine = with_ms.where(F.col("_ms").isNull()).drop("_ms")
    usable = with_ms.where(F.col("_ms").isNotNull())
    first_seen = keep_latest(usable, ["c", "_ms"], [F.col("received_at").asc()])
    return Ingested(type_quotes(first_seen).select(*QUOTE_COLUMNS), quarantine)


def quotes(ticks: DataFrame) -> DataFrame:
    return ingest_quote_ticks(ticks).table
