"""Valuation CSV files that lie in a storage folder, one row per file.

Each file keeps its own header and so its own column order, which is why files
are read whole and not through one header for the folder. A file holds one
publication, a few thousand lines at most; many files are read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

# <publication date>_<file id>.csv
FILE_NAME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{1,18})\.csv$"


def valuation_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, file_id, published_on, body`` of every file in ``folder``.

    Id and publication date come from the file's name; both are NULL when it
    isn't made of them.
    """
    name = F.col("_metadata.file_name")
    published_on = F.try_to_date(F.regexp_extract(name, FILE_NAME, 1), "yyyy-MM-dd")
    file_id = F.regexp_extract(name, FILE_NAME, 2).try_cast("bigint")
    return spark.read.text(folder, wholetext=True).select(
        name.alias("file_name"), F.when(published_on.isNotNull(), file_id).alias("file_id"),
        F.when(file_id.isNotNull(), published_on).alias("published_on"), F.col("value").alias("body"))
