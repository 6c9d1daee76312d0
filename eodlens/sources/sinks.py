"""Sinks: typed tables to Parquet, and per-day JSON documents.

Writers replace only the partitions present in the data they write
(dynamic partition overwrite), so re-running a day's job replaces that day
and leaves the rest of the table alone; a rerun over the same input gives
the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str],
                      mode: str = "overwrite") -> None:
    """Write a table partitioned by ``partition_by``, replacing only the
    partitions present in ``df``.

    The ``rebalance`` hint clusters rows by the partition columns so each
    partition gets few files, while adaptive execution splits a skewed
    partition (one very large day) over several tasks and merges small
    ones; a plain ``repartition`` would write each day from one task.
    """
    (df.hint("rebalance", *partition_by)
       .write.mode(mode)
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write an unpartitioned table."""
    df.write.mode(mode).parquet(path)


def write_bucketed(df: DataFrame, name: str, path: str, key: str, buckets: int) -> DataFrame:
    """Save a catalog table whose rows are dealt and sorted by ``key``; return it.

    Joins and groupings by ``key`` then read it as it lies, without a shuffle,
    and so do joins with other tables dealt into as many buckets.
    """
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
       .option("path", path).saveAsTable(name))
    return df.sparkSession.table(name)


def json_records(df: DataFrame, by: str, order: str, fields: Sequence[str],
                 out: str = "records") -> DataFrame:
    """One row per ``by`` value holding a JSON array of objects, one per
    input row in ``order``, with exactly ``fields`` as keys (NULL values
    written as ``null``, never omitted).

    Each group is one day's ranked list, whose size is bounded by the
    number of listed securities; rows are gathered with ``collect_list`` of
    (order, object) pairs and sorted inside the array, so no global sort
    is needed.
    """
    obj = F.struct(*[F.col(f) for f in fields])
    grouped = df.groupBy(by).agg(
        F.sort_array(F.collect_list(F.struct(F.col(order).alias("_o"), obj.alias("_v")))).alias("_l"))
    return grouped.select(
        by, F.to_json(F.transform("_l", lambda x: x["_v"]),
                      {"ignoreNullFields": "false"}).alias(out))


def write_json_documents(records: DataFrame, by: str | Sequence[str], path: str, column: str = "records") -> None:
    """Write one JSON document per combination of ``by`` values (one text file
    in each ``by=value`` folder), replacing only the values written."""
    by = [by] if isinstance(by, str) else by
    (records.hint("rebalance", *by)
            .select(*by, column)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*by)
            .text(path))
