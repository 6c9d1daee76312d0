"""JSON envelopes: ``{"stat", "date", "total", "fields": [...], "data": [[...]]}``.

The exchange feeds return column names in ``fields`` and positional rows in
``data``. Envelopes are parsed with ``from_json`` against a declared schema
on the executors, and columns are resolved *by name within each document*
(``array_position`` over that document's ``fields``), because an archive
mixes column orders. Malformed text gives a NULL envelope in the same parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

ENVELOPE_SCHEMA = ("ARRAY<STRUCT<stat: STRING, date: STRING, title: STRING, total: STRING, "
                   "fields: ARRAY<STRING>, data: ARRAY<ARRAY<STRING>>>>")
_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}


def parse_envelope(body) -> Column:
    """The parsed envelope struct of a JSON text column, NULL if it is no JSON object.

    The JSON reader stops after the first value, so the text is read as the
    only element of an array: anything after the object then breaks it.
    ``total`` may be a number or its text.
    """
    body = F.col(body) if isinstance(body, str) else body
    parsed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), ENVELOPE_SCHEMA, _JSON_OPTIONS)

    def only(elements: Column) -> Column:
        env = elements[0]
        return F.when((F.size(elements) == 1) & env.isNotNull(), F.struct(
            env["stat"].alias("stat"), env["date"].alias("date"), env["title"].alias("title"),
            env["total"].try_cast("bigint").alias("total"), env["fields"].alias("fields"), env["data"].alias("data")))

    return F.transform(F.array(parsed), only)[0]


def is_bad_json(env) -> Column:
    """True when the text was not a JSON object."""
    env = F.col(env) if isinstance(env, str) else env
    return env.isNull()


def has_no_data(env) -> Column:
    """True for an empty day: ``total`` is 0 or there is no ``data`` array."""
    env = F.col(env) if isinstance(env, str) else env
    return F.coalesce(env["total"] == 0, F.lit(False)) | env["data"].isNull()


def field_index(env, name: str) -> Column:
    """0-based position of a field name in the envelope, -1 when absent."""
    env = F.col(env) if isinstance(env, str) else env
    return (F.coalesce(F.array_position(env["fields"], F.lit(name)), F.lit(0)) - 1).cast("int")


def missing_field(env, names) -> Column:
    """The first required field name the envelope lacks, else NULL."""
    env = F.col(env) if isinstance(env, str) else env
    out = F.lit(None).cast("string")
    for name in reversed(list(names)):
        present = F.coalesce(F.array_contains(env["fields"], F.lit(name)), F.lit(False))
        out = F.when(~present, F.lit(name)).otherwise(out)
    return out


def cell(row, index) -> Column:
    """The cell at a 0-based index of a row array; NULL when out of range."""
    row = F.col(row) if isinstance(row, str) else row
    return F.get(row, index)


def envelope_long_rows(df: DataFrame, source: str, id_col: str = "report_id",
                       body: str = "body") -> DataFrame:
    """Flatten envelopes to ``(source, report_id, row_pos, field, value)``.

    For each data row and each name in ``fields``, one row holding the cell
    at that name's position (NULL when the row is shorter). Bodies without
    fields or data, with ``total`` 0, or not valid JSON give no rows.
    Reordering ``fields`` and every row's cells alike leaves the output
    unchanged, since cells are paired with names by position.
    """
    env = parse_envelope(body)
    parsed = df.select(F.col(id_col).alias("report_id"), env.alias("env"))
    usable = parsed.where(~is_bad_json("env") & ~has_no_data("env") & F.col("env.fields").isNotNull())
    rows = usable.select("report_id", "env.fields",
                         F.posexplode("env.data").alias("row_pos", "row"))
    cells = rows.select("report_id", "row_pos", "row",
                        F.posexplode("fields").alias("i", "field"))
    return cells.select(F.lit(source).alias("source"), "report_id",
                        F.col("row_pos").cast("int").alias("row_pos"), "field",
                        F.get(F.col("row"), F.col("i")).alias("value"))
