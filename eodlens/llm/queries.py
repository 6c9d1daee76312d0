"""Runnable jobs over a folder of corpus tables, one for each operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from eodlens.llm.decontamination import benchmark_leaks
from eodlens.llm.licenses import scan_licenses
from eodlens.llm.mixing import mixed_sample
from eodlens.llm.near_duplicates import near_duplicate_groups
from eodlens.llm.quality_outliers import quality_verdicts
from eodlens.llm.repeated_chunks import repeated_chunks
from eodlens.llm.repeated_passages import without_repeated_passages
from eodlens.llm.tables import new_folder
from eodlens.llm.token_files import token_index, write_token_files
from eodlens.llm.toxicity import score_toxicity
from eodlens.llm.wordpiece import token_counts


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents and the document kept of each."""
    return near_duplicate_groups(table(spark, root, "documents"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence names and notices in every document."""
    return scan_licenses(table(spark, root, "documents"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether they are in order."""
    return quality_verdicts(table(spark, root, "documents"))


def tokenizer_definition(folder: str | None = None) -> str:
    """The byte-level tokenizer of ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def token_output(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids to ORC files and return the index read from them."""
    path = new_folder(spark, "tokens")
    write_token_files(table(spark, root, "documents"), path, tokenizer_definition())
    return token_index(spark, path)


def word_piece_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and word pieces of every document."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return token_counts(table(spark, root, "documents"), pieces)


def repeated_line_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Passages of several lines that repeat an earlier passage of the corpus."""
    return repeated_chunks(table(spark, root, "documents"))


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or reworded."""
    return benchmark_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_toxicity(table(spark, root, "documents"), table(spark, root, "labels"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The documents of a sample with evened-out sources, languages and kinds of text."""
    return mixed_sample(table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand elsewhere too, and a digest of the rest."""
    return without_repeated_passages(table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
