"""Keep ``security_flows`` current as flow fetches land.

A file stream over the landing folder feeds each micro-batch to the
table merge (:func:`eodlens.plans.flow_table.merge_fetches`). The merge is
idempotent, adds a few files per batch however many slices the batch holds,
and replaces a slice only when the batch holds its newest fetch,
so late fetches for old dates are applied, stale ones change nothing, and a
batch replayed after a stop (Structured Streaming re-runs the last
uncommitted batch from its checkpoint) leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from eodlens.plans.flow_table import merge_fetches
from eodlens.sources.landed import LANDED_SCHEMAS


FILES_PER_BATCH = 200  # landed files that one micro-batch takes at most


def flow_reports_stream(spark: SparkSession, landing_dir: str, file_glob: str = "*.parquet",
                        files_per_batch: int = FILES_PER_BATCH):
    """A streaming DataFrame of landed flow fetches."""
    return (spark.readStream.schema(LANDED_SCHEMAS["flow_reports"])
            .option("pathGlobFilter", file_glob)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


def run_flow_refresh(spark: SparkSession, landing_dir: str, table: str, checkpoint: str,
                     staging_root: str, file_glob: str = "*.parquet",
                     change_log: str | None = None,
                     files_per_batch: int = FILES_PER_BATCH) -> None:
    """Process every landed file not yet processed, then stop.

    ``trigger(availableNow=True)`` makes this a restartable batch job: the
    checkpoint remembers which files were merged, so the next run picks up
    only newly landed files.
    """
    def merge_batch(batch_df, epoch_id):
        merge_fetches(spark, batch_df, table, staging_root, change_log)

    query = (flow_reports_stream(spark, landing_dir, file_glob, files_per_batch)
             .writeStream.foreachBatch(merge_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
