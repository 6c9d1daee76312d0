"""Near-duplicate documents: SetSketch registers, bands, exact check.

1. Each text becomes its set of word shingles, and the set a row of SetSketch
   registers: for every register, the smallest of its members' exponential
   variates, kept as the truncated logarithm of that minimum. Registers of a
   union are the maxima of the parts' registers, and the share of equal
   registers follows the Jaccard similarity.
2. Texts with the same set are folded into one. The others meet in buckets of
   equal register bands. Within a bucket, a joint maximum-likelihood estimate
   over two texts' registers and set sizes decides whether they can be similar
   enough; what can is gathered into clusters.
3. Within a cluster the full shingle sets are compared, and connected
   components of the confirmed links are the groups.

Buckets and clusters of any size are split into blocks of bounded size which
are compared block against block; a block comparison gives a spanning forest
and not its pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from eodlens.llm.components import components
from eodlens.llm.tables import map_groups, stored
from eodlens.llm.text_bytes import Words, mix, shingles, slices, utf8

BANDS, BAND_ROWS = 24, 5
REGISTERS = BANDS * BAND_ROWS
BASE, RATE, TOP = 1.001, 20.0, 65534  # registers are floor(1 - log_BASE(minimum)), in 0..TOP + 1

_seeds = np.random.default_rng(7)
FLIP = _seeds.integers(0, 1 << 32, REGISTERS, dtype=np.uint32)
FACTOR = _seeds.integers(0, 1 << 31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

BUCKET_BLOCK = 1000       # texts of one bucket that meet in a task, twice at most
CLUSTER_BLOCK = 1000      # the same for the exact comparison ...
CLUSTER_BYTES = 16 << 20  # ... which also bounds the bytes of text
DOUBT = 12.5              # log-likelihood ratio (five standard deviations) that rules a pair out


def registers(hashes: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of 64-bit hashes, as unsigned 16-bit."""
    low = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 1024):
        np.minimum(low, ((short[i:i + 1024, None] ^ FLIP) * FACTOR).min(axis=0), out=low)
    variates = -np.log1p(-(low + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(variates) / np.log(BASE)), 0, TOP + 1).astype(np.uint16)


def band_keys(rows: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each row of registers."""
    parts = rows.reshape(len(rows), BANDS, BAND_ROWS).astype(np.uint64)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for j in range(BAND_ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, j])
    return key


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """Per document: set size, two hashes of the whole set, registers and band keys."""
    schema = ("doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, "
              "registers binary, bands array<bigint>")

    def run(batches):
        for batch in batches:
            raw, offsets = utf8(batch.column("text"))
            ids = batch.column("doc_id")
            for first, last in slices(offsets):
                at = offsets[first:last + 1]
                found = Words(raw[at[0]:at[-1]], at - at[0])
                hashes, bounds = shingles(found.hashes(lower=True), found.bounds, words)
                sets = [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]
                rows = np.stack([registers(s) for s in sets])
                keys = band_keys(rows).view(np.int64)
                digests = np.array([[s.sum(dtype=np.uint64), mix(s ^ np.uint64(len(s))).sum(dtype=np.uint64)]
                                    for s in sets], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    ids.slice(first, last - first),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(digests[:, 0]), pa.array(digests[:, 1]),
                    pa.array([r.tobytes() for r in rows], pa.binary()),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(len(sets) + 1) * BANDS, pa.int32()), pa.array(keys.ravel())),
                ], names=["doc_id", "n_shingles", "set_a", "set_b", "registers", "bands"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, schema)


def may_reach(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray,
              share: float) -> np.ndarray:
    """For all rows of ``a`` against all of ``b``: can their similarity be ``share``?

    The joint likelihood of a similarity J, given how many registers of the
    two sets are larger, smaller and equal, is maximised below ``share``; a pair
    is ruled out when J = share is far less likely than that best J.
    """
    more = np.empty((len(a), len(b)), np.int16)
    equal = np.empty_like(more)
    for i in range(len(a)):
        more[i] = (a[i] > b).sum(axis=1)
        equal[i] = (a[i] == b).sum(axis=1)
    possible = equal >= REGISTERS * share / 2
    i, j = np.nonzero(possible)
    up, same = more[i, j].astype(float), equal[i, j].astype(float)
    down = REGISTERS - up - same
    u = size_a[i] / (size_a[i] + size_b[j])
    v = 1 - u
    bound = np.minimum(u / v, v / u)  # no two sets of these sizes are more similar

    def chance(x):
        return -np.log(1 - np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    def likelihood(similarity):
        similarity = np.minimum(similarity, bound)
        p, q = (np.clip(chance(x), 1e-9, 1) for x in (u - v * similarity, v - u * similarity))
        return up * np.log(p) + down * np.log(q) + same * np.log(np.clip(1 - p - q, 1e-9, 1))

    at_share = likelihood(np.full(len(u), share))
    best = at_share.copy()
    for shift in (-0.03, 0, 0.03):  # the maximum lies near the share of equal registers
        np.maximum(best, likelihood(np.clip(same / REGISTERS + shift, 0, share)), out=best)
    possible[i, j] = (best - at_share <= DOUBT) & (bound >= share - 1e-9)
    return possible


def forest(linked: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray) -> pd.DataFrame | None:
    """Star edges that connect what the block's links connect."""
    i, j = np.nonzero(linked)
    if not len(i):
        return None
    ids = np.unique(np.concatenate([ids_a[i], ids_b[j]]))
    x, y = np.searchsorted(ids, ids_a[i]), np.searchsorted(ids, ids_b[j])
    label = np.arange(len(ids))
    while True:
        after = label.copy()
        np.minimum.at(after, x, label[y])
        np.minimum.at(after, y, label[x])
        after = after[after]
        if (after == label).all():
            break
        label = after
    out = pd.DataFrame({"a": ids[label], "b": ids})
    return out[out.a != out.b]


def in_blocks(df: DataFrame, blocks: str, node: str) -> DataFrame:
    """Deal a group's rows into ``blocks`` blocks and pair every two blocks.

    Adds ``side`` (the row's block) and ``low <= high`` (the two blocks that
    meet); a row goes to as many pairs as its group has blocks.
    """
    return (df.withColumn("side", F.pmod(F.xxhash64(node), F.col(blocks)))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(blocks) - 1)))
            .withColumn("low", F.least("side", "other")).withColumn("high", F.greatest("side", "other"))
            .drop("other"))


def sides(pdf: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    if pdf.low.iloc[0] == pdf.high.iloc[0]:
        return pdf, pdf
    first = (pdf.side == pdf.low).to_numpy()
    return pdf[first], pdf[~first]


def clusters(sets: DataFrame, share: float) -> DataFrame:
    """``(id, component)`` of the texts that the registers can't tell apart."""

    def compare(pdf: pd.DataFrame) -> pd.DataFrame | None:
        if len(pdf) < 2:
            return None
        a, b = sides(pdf)
        rows_a, rows_b = (np.frombuffer(b"".join(x.registers), np.uint16).reshape(len(x), -1) for x in (a, b))
        possible = may_reach(rows_a, rows_b, a.n_shingles.to_numpy(), b.n_shingles.to_numpy(), share)
        return forest(possible, a.doc_id.to_numpy(), b.doc_id.to_numpy())

    bands = sets.select("doc_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").count().where("`count` > 1")
    met = (bands.join(shared, "band")
           .select("band", "doc_id", F.ceil(F.col("count") / BUCKET_BLOCK).alias("blocks"))
           .join(sets.select("doc_id", "n_shingles", "registers"), "doc_id"))
    edges = map_groups(in_blocks(met, "blocks", "doc_id")
                       .select("band", "low", "high", "side", "doc_id", "n_shingles", "registers"),
                       ["band", "low", "high"], "a bigint, b bigint", compare)
    return components(edges)


def links(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Spanning edges of the texts (cluster, doc_id, text) whose full sets are similar enough."""

    def compare(pdf: pd.DataFrame) -> pd.DataFrame | None:
        if len(pdf) < 2:
            return None
        raw, offsets = utf8(pa.array(pdf.text, pa.string()))
        rows, hashes = [], []
        for first, last in slices(offsets):
            at = offsets[first:last + 1]
            found = Words(raw[at[0]:at[-1]], at - at[0])
            made, bounds = shingles(found.hashes(lower=True), found.bounds, words)
            for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
                hashes.append(np.unique(made[a:b]))
                rows.append(np.full(len(hashes[-1]), first + i))
        size = np.array([len(h) for h in hashes])
        _, column, times = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        row = np.concatenate(rows)
        shared = times[column] > 1
        row, column = row[shared], (np.cumsum(times > 1) - 1)[column[shared]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        a, b = (np.flatnonzero(pdf.side == pdf[x].iloc[0]) for x in ("low", "high"))
        common = np.zeros((len(a), len(b)), np.float32)
        for start in range(0, int(times[times > 1].size), 4096):  # exact: counts stay below 2 ** 24
            low, high = np.searchsorted(column, [start, start + 4096])
            part = np.zeros((len(pdf), 4096), np.float32)
            part[row[low:high], column[low:high] - start] = 1
            common += part[a] @ part[b].T
        union = size[a][:, None] + size[b][None, :] - common
        ids = pdf.doc_id.to_numpy()
        return forest((100 * common >= percent * union) & (union > 0), ids[a], ids[b])

    sized = texts.groupBy("cluster").agg(
        F.ceil(F.greatest(F.count("*") / CLUSTER_BLOCK,
                          F.sum(F.octet_length("text")) / CLUSTER_BYTES)).alias("blocks"))
    return map_groups(in_blocks(texts.join(sized, "cluster"), "blocks", "doc_id")
                      .select("cluster", "low", "high", "side", "doc_id", "text"),
                      ["cluster", "low", "high"], "a bigint, b bigint", compare)


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 85) -> DataFrame:
    """Group documents whose word-shingle sets overlap by at least ``percent`` percent.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id, n_shingles, component_id, kept``, where
    ``component_id`` is the smallest doc_id that similar pairs lead to and
    ``kept`` marks that document. A document without text or words is linked
    with nothing and kept. Rows that repeat a doc_id each get a row; a row
    with a null doc_id is never linked, has a null component and is kept.
    """
    sketches = stored(sketch(docs, words), "sketches")
    linkable = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = stored(linkable.groupBy("n_shingles", "set_a", "set_b").agg(
        F.min("doc_id").alias("doc_id"), F.first("registers").alias("registers"),
        F.first("bands").alias("bands")), "sets")
    rough = clusters(sets, percent / 100)
    texts = (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
             .join(rough.select(F.col("id").alias("doc_id"), F.col("component").alias("cluster")), "doc_id"))
    groups = components(links(texts, words, percent))
    first = (sets.select("n_shingles", "set_a", "set_b", F.col("doc_id").alias("id"))
             .join(groups, "id", "left")
             .select("n_shingles", "set_a", "set_b", F.coalesce("component", "id").alias("component_id")))
    return (sketches.select("doc_id", "n_shingles", "set_a", "set_b")
            .join(first, ["n_shingles", "set_a", "set_b"], "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                        .otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))
