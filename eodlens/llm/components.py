"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from eodlens.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for each vertex of ``edges`` (a bigint, b bigint).

    ``component`` is the smallest vertex that can be reached. Each round takes
    the least label among a vertex and its neighbours and then follows the
    label's own label, so paths halve; rounds go on until nothing changes.
    Rounds are written to the shared scratch folder.
    """
    both = stored(
        edges.where("a <> b").select("a", "b").union(edges.where("a <> b").select("b", "a")).distinct(),
        "edges")
    labels = stored(both.groupBy(F.col("a").alias("id"))
                    .agg(F.least(F.col("id"), F.min("b")).alias("component")), "labels")
    while True:
        near = (both.join(labels, both.b == labels.id).groupBy("a")
                .agg(F.min("component").alias("near")))
        lower = (labels.join(near, labels.id == near.a)
                 .select("id", "component", F.least("component", "near").alias("lower")))
        jump = labels.select(F.col("id").alias("lower"), F.col("component").alias("jump"))
        after = stored(lower.join(jump, "lower", "left")
                       .select("id", F.least("lower", "jump").alias("component"),
                               (F.least("lower", "jump") < F.col("component")).alias("moved")),
                       "labels")
        labels = after.select("id", "component")
        if after.where("moved").isEmpty():
            return labels
