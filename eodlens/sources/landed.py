"""Readers for the landed (raw, as-fetched) tables, with declared schemas.

Every landed table is one Parquet dataset under an archive root; readers
take the root as an argument and never infer a schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LANDED_SCHEMAS = {
    "flow_reports": "report_id BIGINT, request_date STRING, segment STRING, "
                    "fetched_at TIMESTAMP_NTZ, body STRING",
    "investor_reports": "report_id BIGINT, request_date STRING, fetched_at TIMESTAMP_NTZ, body STRING",
    "turnover_reports": "report_id BIGINT, request_date STRING, fetched_at TIMESTAMP_NTZ, body STRING",
    "futures_pages": "page_id BIGINT, page_date DATE, fetched_at TIMESTAMP_NTZ, html STRING",
    "rate_pages": "page_id BIGINT, kind STRING, currency STRING, fetched_at TIMESTAMP_NTZ, html STRING",
    "fundamentals_files": "file_id BIGINT, published_on DATE, body STRING",
    "quote_ticks": "received_at TIMESTAMP_NTZ, polled_at TIMESTAMP_NTZ, ex STRING, c STRING, "
                   "n STRING, z STRING, tv STRING, v STRING, o STRING, h STRING, l STRING, "
                   "y STRING, tlong STRING, d STRING, t STRING",
    "watchlist": "security_code STRING, market STRING, added_on DATE, note STRING",
    "security_master": "security_code STRING, security_name STRING, market STRING, sector STRING, "
                       "listed_on DATE, delisted_on DATE",
}


def landed_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def landed_stream_path(spark: SparkSession, root: str, name: str) -> str:
    """A path for file streams over a landed table, be it one file or a folder of files.

    Streams take folders and patterns but no single file, so the path is a
    pattern that only the table matches. Raises when the table has no files.
    """
    path = landed_path(root, name)
    if not spark.read.schema(LANDED_SCHEMAS[name]).parquet(path).inputFiles():
        raise FileNotFoundError(f"no landed files in {path}")
    return f"{path[:-1]}[{path[-1]}]"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table from ``root`` with its declared schema."""
    return spark.read.schema(LANDED_SCHEMAS[name]).parquet(landed_path(root, name))
