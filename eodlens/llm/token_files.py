"""Token ids of documents as ORC files, in ascending order of document id.

ORC suits token ids: integers are run-length encoded and packed to the bits
they need, every stripe can be read by a task of its own, and row indexes and
Bloom filters on the document id let a reader skip stripes and row groups.
"""

from __future__ import annotations

import codecs
import itertools
import json
import re
import string
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from eodlens.llm.tables import stored

END_ID = 0
TEXT_BYTES = 8 << 20  # of texts that are cut into pieces at a time

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.stripe.size": str(16 << 20),
}

# Kinds of characters. OTHER is visible, but may be a letter, digit or mark;
# UNSURE may be a blank as well.
BLANK, BREAK, LETTER, DIGIT, MARK, QUOTE, OTHER, UNSURE = range(8)


def _first_byte_kinds() -> np.ndarray:
    """Kind of a character by its first UTF-8 byte."""
    kinds = np.full(256, UNSURE, "u1")
    kinds[33:127] = MARK
    kinds[[*b"0123456789"]] = DIGIT
    kinds[[*string.ascii_letters.encode()]] = LETTER
    kinds[[*b"\t\n\v\f\r"]] = BREAK
    kinds[ord(" ")], kinds[ord("'")] = BLANK, QUOTE
    kinds[0xC3:0xCA] = kinds[0xD0:0xD2] = LETTER  # Latin (but see character_kinds) and Cyrillic
    kinds[0xCA:0xD0] = kinds[0xD2:0xE1] = kinds[0xE4:0xF5] = OTHER
    return kinds


def _certain_cuts() -> np.ndarray:
    """Whether a byte-level tokenizer always cuts between two kinds of characters."""
    cuts = np.zeros((8, 8), bool)
    cuts[LETTER:UNSURE, [BLANK, BREAK]] = True
    cuts[BREAK, LETTER:UNSURE] = True
    cuts[LETTER:QUOTE, LETTER:QUOTE] = ~np.eye(3, dtype=bool)
    cuts[[LETTER, DIGIT], QUOTE] = True
    return cuts


def _byte_letters() -> str:
    """The visible character that stands for each byte in a byte-level vocabulary."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = itertools.count(256)
    return "".join(chr(b if b in visible else next(others)) for b in range(256))


KINDS, CUTS, BYTE_LETTERS = _first_byte_kinds(), _certain_cuts(), _byte_letters()


def character_kinds(data: np.ndarray) -> np.ndarray:
    """For each byte of UTF-8 text, the kind of the character it belongs to."""
    kinds = KINDS[data]
    later = np.flatnonzero((data & 0xC0) == 0x80)
    for _ in range(3):
        kinds[later] = kinds[later - 1]
    last, middle = data[later], data[later - 1]
    signs = later[(middle == 0xC3) & ((last == 0x97) | (last == 0xB7))]  # times and divided by
    kinds[signs] = kinds[signs - 1] = MARK
    # Dashes and curly quotes.
    dashes = later[(data[later - 2] == 0xE2) & (middle == 0x80) & (last >= 0x90) & (last <= 0xA7)]
    kinds[dashes] = kinds[dashes - 1] = kinds[dashes - 2] = MARK
    return kinds


class TextEncoder:
    """Encodes whole texts with a byte-level tokenizer, each distinct piece once.

    Such a tokenizer cuts a text into words, numbers, marks and white space
    before it merges bytes. Where it is certain to cut, texts are cut for many
    documents at once. Pieces of one kind go straight to the tokenizer's merging
    model; the others, such as contractions and scripts whose letters are not
    told apart here, take its whole way. Texts with a special token, and all
    texts if the tokenizer cuts by other rules, stay in one piece.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = "|".join(map(re.escape, special))
        rules = json.loads(definition)
        cutter = rules.get("pre_tokenizer") or {}
        self.usual_cuts = (rules.get("normalizer") is None and cutter.get("type") == "ByteLevel"
                           and cutter.get("use_regex", True) and not cutter.get("add_prefix_space", True))

    def _uncut(self, texts: pa.Array) -> np.ndarray:
        """Which texts only the tokenizer itself may cut."""
        if not self.usual_cuts or not self.special:
            return np.full(len(texts), not self.usual_cuts)
        return pc.match_substring_regex(texts, self.special).to_numpy(zero_copy_only=False)

    def _cuts(self, data: np.ndarray, at: np.ndarray, uncut: np.ndarray) -> np.ndarray:
        """Where pieces start, and the end of the last; texts start and end at ``at``."""
        kinds = character_kinds(data)
        for i in np.flatnonzero(uncut):
            kinds[at[i]:at[i + 1]] = UNSURE
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = CUTS.ravel()[kinds[:-1] * np.uint8(8) + kinds[1:]]
        # Of several blanks before a visible character, the last stands apart.
        last = np.flatnonzero((kinds[:-1] <= BREAK) & (kinds[1:] <= BREAK)) + 1
        after = np.append(kinds, np.uint8(UNSURE))[last + 1]
        cut[last] = (after > BREAK) & (after < UNSURE) & ~np.isin(last + 1, at)
        cut[at] = True
        return np.flatnonzero(cut)

    def _piece_ids(self, pieces: pa.Array) -> list[list[int]]:
        at, data = _offsets_and_bytes(pieces)
        mixed = np.logical_or.reduceat(character_kinds(data) >= QUOTE, at[:-1]) | self._uncut(pieces)
        letters, merge = codecs.charmap_decode(data, "strict", BYTE_LETTERS)[0], self.tokenizer.model.tokenize
        bounds = at.tolist()
        return [self.tokenizer.encode_batch_fast([bytes(data[a:b]).decode()], add_special_tokens=False)[0].ids
                if whole else [token.id for token in merge(letters[a:b])]
                for a, b, whole in zip(bounds, bounds[1:], mixed.tolist())]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Each text's ids and the end id."""
        at, data = _offsets_and_bytes(texts)
        if not len(data):
            return pa.array([[END_ID]] * len(texts), pa.list_(pa.int32()))
        starts = self._cuts(data, at, self._uncut(texts))
        pieces = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [
            None, pa.py_buffer(starts.astype("i4")), pa.py_buffer(data)]).dictionary_encode()
        ids = pa.array(self._piece_ids(pieces.dictionary), pa.list_(pa.int32())).take(pieces.indices)
        ends = ids.offsets.to_numpy()[np.searchsorted(starts, at)]
        return pa.ListArray.from_arrays(
            pa.array(ends + np.arange(len(ends)), pa.int32()),
            pa.array(np.insert(ids.values.to_numpy(), ends[1:], END_ID)))


def _offsets_and_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each text starts, with the end of the last, and the bytes of all."""
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, "<i4")[texts.offset:texts.offset + len(texts) + 1]
    return at - at[0], np.frombuffer(data or b"", "u1")[at[0]:at[-1]]


def worker_encoder(definition: str) -> TextEncoder:
    """The Python worker's encoder, which later tasks use again.

    It is kept on the tokenizers module, which lives as long as the worker.
    """
    import tokenizers
    kept = getattr(tokenizers, "_text_encoder", None)
    if kept is None or kept[0] != definition:
        kept = tokenizers._text_encoder = (definition, TextEncoder(definition))
    return kept[1]


def tokenize(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id, tokens array<int>, shard, row``: range-partitioned, in ascending doc_id order."""
    def run(batches):
        encoder, row = worker_encoder(definition), 0
        for batch in batches:
            texts = batch.column("text").cast(pa.string()).fill_null("")
            parts = np.cumsum(pc.binary_length(texts).to_numpy(), dtype="i8") // TEXT_BYTES
            bounds = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(batch)]
            for a, b in zip(bounds, bounds[1:]):
                if a < b:
                    yield pa.RecordBatch.from_arrays([
                        batch.column("doc_id").slice(a, b - a),
                        encoder.encode(texts.slice(a, b - a)),
                        batch.column("shard").slice(a, b - a),
                        pa.array(np.arange(row, row + b - a), pa.int64()),
                    ], names=["doc_id", "tokens", "shard", "row"])
                    row += b - a

    ordered = (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
               .withColumn("shard", F.spark_partition_id()))
    return ordered.mapInArrow(run, "doc_id bigint, tokens array<int>, shard int, row bigint")


def write_token_files(docs: DataFrame, path: str, definition: str) -> None:
    """Encode every document's text and write the ids to ORC files in ``path``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``definition`` is the JSON text of a byte-level tokenizer. A null text
    counts as empty; every document ends with id 0, so none is without ids.
    Null doc_ids come first; rows that repeat a doc_id are all written.
    """
    tokenize(docs, definition).write.options(**ORC_OPTIONS).orc(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of token files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it: the sum over earlier
    shards, which are few, plus a running sum within the shard. ``ids_crc32``
    is taken over the ids as little-endian unsigned 32-bit integers.
    """
    def run(batches):
        for batch in batches:
            tokens = batch.column("tokens")
            at = tokens.offsets.to_numpy()
            data = tokens.values.to_numpy(zero_copy_only=False).astype("<u4")
            yield pa.RecordBatch.from_arrays([
                *(batch.column(c) for c in ("doc_id", "shard", "row")), pa.array(np.diff(at), pa.int64()),
                pa.array([zlib.crc32(data[a:b].tobytes()) for a, b in zip(at, at[1:])], pa.int64()),
            ], names=["doc_id", "shard", "row", "n_tokens", "ids_crc32"])

    index = stored(spark.read.orc(path).mapInArrow(
        run, "doc_id bigint, shard int, row bigint, n_tokens bigint, ids_crc32 bigint"), "token-index")
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = shards.select("shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("before"))
    earlier = F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("row")) - F.col("n_tokens")
    return index.withColumn("earlier", earlier).join(before, "shard").select(
        "doc_id", (F.col("before") + F.col("earlier")).alias("start"), "n_tokens", "ids_crc32")
