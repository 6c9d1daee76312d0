"""From raw documents to token files: five stages over a folder of corpus tables.

Each stage takes the documents that the one before it kept. All but the last
return documents with their columns unchanged. Documents without an id are judged
like all others, each text by itself. Different texts that share an id stay apart
but share their verdicts. Rows that repeat both id and text are cut to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eodlens.llm.decontamination import benchmark_leaks
from eodlens.llm.mixing import mixed_sample
from eodlens.llm.near_duplicates import near_duplicate_groups
from eodlens.llm.queries import tokenizer_definition
from eodlens.llm.tables import new_folder, stored
from eodlens.llm.token_files import token_index, write_token_files
from eodlens.llm.toxicity import score_toxicity


#: The document's id or, without one, a number made from its text, larger than usual ids.
IDENTITY = "coalesce(cast(doc_id AS bigint), shiftrightunsigned(xxhash64(text), 2) | shiftleft(1L, 62))"


def _named(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", F.expr(IDENTITY))


def _joined(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return (docs.withColumn("_id", F.expr(IDENTITY))
            .join(ids.select(F.col("doc_id").alias("_id")), "_id", how).select(docs.columns))


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    return _joined(docs, chosen, "left_semi")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return _joined(docs, dropped, "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    scores = score_toxicity(_named(docs), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _without(docs, scores.where("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return _without(docs, near_duplicate_groups(_named(docs), words=5, percent=80).where("NOT kept")).dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return _without(docs, benchmark_leaks(_named(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample in which small sources, languages and kinds of text weigh more."""
    return _only(docs, mixed_sample(_named(docs)))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the documents; returns their index."""
    path = new_folder(spark, "tokens")
    write_token_files(docs, path, tokenizer_definition())
    return token_index(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
