"""Passages of several lines that documents repeat.

A rolling hash runs over the hashes of a text's lines and covers two lines at a
time. Where its values also occur elsewhere, and where that ends, are the
bounds of a chunk: they depend on the chunk's own lines alone, so a passage of
any length is found whatever stands around it. Lines are compared byte by byte
with their first occurrence, and all but that one go. A few words that happen
to repeat are no passage: neighbouring repeats count together.
"""

from __future__ import annotations

from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from eodlens.llm.tables import stored

LONG_LINE = 25  # words; such a line also counts by itself
MASK = (1 << 64) - 1
STEP = 0x9E3779B97F4A7C15


def rolling_hashes(text: str) -> list[tuple[int, int, int]]:
    """``(first line, lines, hash)`` of every two lines, and of every long line."""
    lines = text.split("\n")
    own = [int.from_bytes(blake2b(line.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little")
           if line and not line.isspace() else 0 for line in lines]
    found = [(i, 2, (x * STEP ^ y) * STEP & MASK) for i, (x, y) in enumerate(zip(own, own[1:])) if x or y]
    return found + [(i, 1, own[i]) for i, line in enumerate(lines)
                    if len(line) > LONG_LINE and line.count(" ") >= LONG_LINE - 1]


def line_hashes(docs: DataFrame) -> DataFrame:
    """``doc_id, first_line, n_lines, digest`` for the rolling hashes of all texts."""
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.uint64()]
    names = ["doc_id", "first_line", "n_lines", "digest"]

    def run(batches):
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            for begin in range(0, len(ids), 1000):
                rows = [(doc_id, *found) for doc_id, text in zip(ids[begin:begin + 1000], texts[begin:begin + 1000])
                        for found in rolling_hashes(text or "")]
                if rows:
                    columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]
                    yield pa.RecordBatch.from_arrays([*columns[:3], columns[3].view(pa.int64())], names=names)

    return docs.mapInArrow(run, "doc_id bigint, first_line int, n_lines int, digest bigint")


def repeated_chunks(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Every chunk of lines that repeats an earlier one, and where that one stands.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. The
    earliest place is the smallest (doc_id, line), so repeats inside one text
    count too. Returns ``doc_id, first_line, n_lines, of_doc_id,
    of_first_line``, lines counted from 0. Repeated chunks that stand next to
    each other must have ``min_words`` words together. Texts that are null, empty or of
    one short line have no chunks. Rows with a null doc_id are not examined;
    a repeated row repeats nothing but itself and its chunks are not listed.
    """
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    place = F.struct("doc_id", "first_line")
    hashes = line_hashes(texts)
    again = (hashes.groupBy("digest", "n_lines").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .where("first <> last").select("digest", "n_lines", "first"))
    met = hashes.join(again, ["digest", "n_lines"])

    # Texts go to the places, so only lines that seem to be repeated are sent on for comparison.
    places = met.groupBy("doc_id").agg(F.collect_set(F.struct("first_line", "n_lines", "first")).alias("places"))
    line = F.split("text", "\n")
    chunks = stored(texts.join(places, "doc_id").withColumn("lines", line).select("doc_id", F.inline(F.transform(
        "places", lambda p: F.struct(p["first_line"].alias("first_line"), p["n_lines"].alias("n_lines"), p["first"].alias("first"),
                                     F.slice("lines", p["first_line"] + 1, p["n_lines"]).alias("chunk"))))), "repeated")
    origin = chunks.where(place == F.col("first")).select("first", "n_lines", F.col("chunk").alias("original"))
    same = chunks.where(place != F.col("first")).join(origin, ["first", "n_lines"]).where("chunk = original")

    # Line by line: its earliest original, then runs of lines whose originals follow each other too.
    lines = same.select("doc_id", F.col("first.doc_id").alias("of_doc_id"), "first_line", F.col("first.first_line").alias("of_line"),
                        F.posexplode("chunk").alias("i", "text"))
    lines = (lines.groupBy("doc_id", (F.col("first_line") + F.col("i")).alias("line")).agg(
        F.min(F.struct("of_doc_id", (F.col("of_line") + F.col("i")).alias("of_line"))).alias("of"),
        F.max(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))).alias("words")).select("doc_id", "line", "of.*", "words"))
    shift = Window.partitionBy("doc_id", "of_doc_id", F.col("line") - F.col("of_line")).orderBy("line")
    repeats = (lines.withColumn("run", F.col("line") - F.row_number().over(shift))
               .groupBy("doc_id", "of_doc_id", (F.col("line") - F.col("of_line")).alias("shift"), "run").agg(
                   F.min("line").alias("first_line"), F.count("*").cast("int").alias("n_lines"),
                   F.min("of_line").alias("of_first_line"), F.sum("words").alias("words"))
               .select("doc_id", "first_line", "n_lines", "of_doc_id", "of_first_line", "words"))

    in_order = Window.partitionBy("doc_id").orderBy("first_line")
    apart = F.coalesce(F.lag(F.col("first_line") + F.col("n_lines")).over(in_order) < F.col("first_line"), F.lit(True))
    return (repeats.withColumn("apart", apart.cast("int")).withColumn("passage", F.sum("apart").over(in_order))
            .withColumn("words", F.sum("words").over(Window.partitionBy("doc_id", "passage")))
            .where(F.col("words") >= min_words).drop("apart", "passage", "words"))


def without_repeated_chunks(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """``docs`` with the lines of repeated chunks taken out of ``text``."""
    lines = F.flatten(F.collect_list(F.expr("sequence(first_line, first_line + n_lines - 1)")))
    gone = repeated_chunks(docs, min_words).groupBy("doc_id").agg(lines.alias("gone")).alias("found")
    all_docs, cut = docs.alias("docs"), F.col("found.gone")
    kept = F.filter(F.transform(F.split("docs.text", "\n"), lambda line, i: F.when(
        ~F.array_contains(cut, i), line)), lambda line: line.isNotNull())
    text = F.when(cut.isNull(), F.col("docs.text")).otherwise(F.array_join(kept, "\n")).alias("text")
    return all_docs.join(gone, F.col("docs.doc_id") == F.col("found.doc_id"), "left").select(
        *(text if name == "text" else F.col(f"docs.`{name}`") for name in docs.columns))
