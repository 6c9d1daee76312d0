"""A maintained ``security_flows`` table, updated by merging new fetches.

Layout under the table folder (all Parquet). Each merge adds a folder of its
own to both parts, so it writes only the slices it replaces, in a few files
however many slices there are, and touches no other:

* ``rows/<merge>``    the typed rows of the fetches it chose, with the fetch's
                      ``fetched_at`` and the row position kept so that repeated
                      codes can be settled exactly at read time; an empty or
                      rejected fetch has one row without position;
* ``slices/<merge>``  the registry: the chosen fetches, including empty ones,
                      with the reason when the fetch was rejected.

A slice (request date and segment) holds the rows of its newest registered
fetch. Readers leave out those of the fetches it superseded, found from the
registry alone. A merge compares the batch with the registry and adds a fetch
only when it is newer. The registry comes last, and rows count only once it is
complete: a merge stopped half-way changes nothing and is redone by merging
again, and merging a batch that was already merged changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from eodlens.functions.dates import compact_date
from eodlens.operators.cleaning import keep_latest
from eodlens.plans.envelope_ingest import (
    SECURITY_FLOWS_COLUMNS,
    dealt_fetches,
    flow_rows,
    parse_flow_fetches,
    rejection_reason,
    superseded_fetches,
)

FETCH_COLUMNS = ["report_id", "request_date", "segment", "fetched_at"]
ROW_SCHEMA = ("trade_date DATE, security_code STRING, security_name STRING, foreign_net BIGINT, "
              "trust_net BIGINT, segment STRING, report_id BIGINT, fetched_at TIMESTAMP_NTZ, row_pos INT, "
              "request_date STRING, reason STRING")
SLICE_SCHEMA = ("trade_date DATE, segment STRING, report_id BIGINT, fetched_at TIMESTAMP_NTZ, "
                "request_date STRING, reason STRING")


def _delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this module created in the same merge."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark._jsc.hadoopConfiguration()).delete(p, True)


def _finished_merges(spark: SparkSession, table: str) -> list[str]:
    """The merges whose registry is complete: Spark marks a finished write."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/slices/*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(status.getPath().getParent().getName() for status in found or [])


def _read(spark: SparkSession, table: str, part: str, schema: str) -> DataFrame:
    merges = _finished_merges(spark, table)
    if merges:
        return spark.read.schema(schema).parquet(*(f"{table}/{part}/{merge}" for merge in merges))
    return spark.createDataFrame([], schema)


def read_security_flows(spark: SparkSession, table: str) -> DataFrame:
    """The settled table: one row per (trade_date, security_code), the later
    fetch winning, then the later row."""
    superseded = superseded_fetches(_read(spark, table, "slices", SLICE_SCHEMA))
    rows = (_read(spark, table, "rows", ROW_SCHEMA).where(F.col("row_pos").isNotNull())
            .join(superseded, "report_id", "left_anti"))
    settled = keep_latest(rows, ["trade_date", "security_code"],
                          [F.col("fetched_at").desc(), F.col("report_id").desc(), F.col("row_pos").desc()])
    return settled.select(*SECURITY_FLOWS_COLUMNS)


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Chosen fetches that were rejected, with the reason."""
    slices = _read(spark, table, "slices", SLICE_SCHEMA)
    return (slices.join(superseded_fetches(slices), "report_id", "left_anti").where(F.col("reason").isNotNull())
            .select("trade_date", "segment", "report_id", "request_date", "reason"))


def _compared(spark: SparkSession, batch: DataFrame, table: str) -> DataFrame:
    """The ids of the batch's fetches, and whether each is its slice's newest
    and not registered yet."""
    newest = Window.partitionBy("request_date", "segment").orderBy(
        F.col("fetched_at").desc(), F.col("report_id").desc(), "landed")
    known = _read(spark, table, "slices", SLICE_SCHEMA).select(*FETCH_COLUMNS, F.lit(False).alias("landed"))
    landed = batch.where(compact_date("request_date").isNotNull()).select(*FETCH_COLUMNS, F.lit(True).alias("landed"))
    return (known.union(landed).withColumn("newer", F.rank().over(newest) == 1)
            .where("landed").select("report_id", "request_date", "newer"))


def register_slices(spark: SparkSession, table: str, merge: str) -> int:
    """Write the registry of a merge from its rows, which makes them count;
    return the number of slices."""
    # A fetch's first row, or the only one of a fetch without data, stands for its slice.
    (spark.read.schema(ROW_SCHEMA).parquet(f"{table}/rows/{merge}").where("row_pos IS NULL OR row_pos = 0")
     .select("trade_date", "segment", "report_id", "fetched_at", "request_date", "reason").distinct()
     .write.parquet(f"{table}/slices/{merge}"))
    return spark.read.schema(SLICE_SCHEMA).parquet(f"{table}/slices/{merge}").count()


def merge_fetches(spark: SparkSession, batch: DataFrame, table: str, staging_root: str,
                  change_log: str | None = None) -> int:
    """Merge landed flow fetches into the table at ``table``.

    Returns the number of slices replaced. ``staging_root`` is a folder on
    shared storage (the session's checkpoint folder) for the choice of fetches,
    made from the small columns before any document is parsed. With
    ``change_log``, the trade dates to be rewritten are first appended to the
    small table at that path, so downstream reports can refresh just those
    dates; dates logged by a merge that then stopped are logged again when it
    is redone.
    """
    merge = uuid.uuid4().hex
    stage = f"{staging_root}/flow-merge-{merge}"
    try:
        _compared(spark, batch, table).write.parquet(stage)
        compared = spark.read.parquet(stage)
        newer = compared.where("newer")
        if newer.isEmpty():
            return 0
        if change_log:
            (newer.select(compact_date("request_date").alias("trade_date")).distinct()
             .withColumn("change_id", F.lit(merge)).coalesce(1).write.mode("append").parquet(change_log))
        # Few fetches are left out of a batch that is new, so documents are
        # parsed where they are read and only typed rows travel.
        chosen = (dealt_fetches(batch).where(compact_date("request_date").isNotNull())
                  .join(compared.where("NOT newer").select("report_id"), "report_id", "left_anti"))
        parsed = parse_flow_fetches(chosen).withColumn("reason", rejection_reason())
        flow_rows(parsed, keep=["reason"]).write.parquet(f"{table}/rows/{merge}")
        return register_slices(spark, table, merge)
    finally:
        _delete_own(spark, stage)
