"""Intermediate tables in the cluster's shared folder, and sorted group maps."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from eodlens.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared scratch space and read it back.

    This cuts the lineage: later steps read the files, also after executors
    are lost.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared scratch space that nothing else uses."""
    return scratch_path(spark, f"{name}-{uuid.uuid4().hex}")


def map_groups(df: DataFrame, keys: Sequence[str], schema: str,
               function: Callable[[pd.DataFrame], pd.DataFrame | None]) -> DataFrame:
    """Apply ``function`` to the rows of each key, many small groups per batch.

    Rows are shuffled and sorted by the (integer) keys and then streamed, so a
    task holds one group and one Arrow batch at a time. Callers bound the size
    of a group by adding block numbers to the keys.
    """
    keys = list(keys)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: list[pd.DataFrame] = []

        def results(parts):
            made = [out for part in parts if (out := function(part)) is not None and len(out)]
            if made:
                yield pd.concat(made, ignore_index=True)

        for pdf in batches:
            if not len(pdf):
                continue
            values = pdf[keys].to_numpy()
            cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
            if rest and (rest[-1][keys].iloc[-1].to_numpy() != values[0]).any():
                yield from results([pd.concat(rest, ignore_index=True)])
                rest = []
            bounds = [0, *cuts.tolist(), len(pdf)]
            parts = [pdf.iloc[a:b] for a, b in zip(bounds, bounds[1:])]
            if len(parts) > 1:
                first = pd.concat([*rest, parts[0]], ignore_index=True) if rest else parts[0]
                yield from results([first, *parts[1:-1]])
                rest = []
            rest.append(parts[-1])
        if rest:
            yield from results([pd.concat(rest, ignore_index=True)])

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, schema)
