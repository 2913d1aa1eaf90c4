"""Near-duplicate documents: circulant MinHash, banding, exact Jaccard check.

A document's set holds its distinct five-word shingles.  Two permutations
give all signature coordinates: one scatters the shingles, the other, shifted
circularly by k, orders them for coordinate k.  Documents that agree on a band
of coordinates are candidates; a candidate pair is linked only when the full
sets are similar enough.

Documents with equal sets are one node, and 128 bits of the signature sort out
most unlikely pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.llm.candidate_links import joined_items, linked_groups
from audiencekit.llm.hashing import mixed, text_bytes, word_hashes
from audiencekit.llm.tables import table
from audiencekit.operators.sizing import reliable_checkpoint

SHINGLE_WORDS = 5
COORDINATES = 128
# A pair of similarity 0.85 shares no band once in two million pairs, one of
# 0.8 once in 20,000.
BANDS, ROWS = 25, 5
_COEFFICIENTS = np.random.default_rng(5).integers(0, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = np.arange(COORDINATES, dtype=np.uint32)[:, None]


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of the 5-word shingles; of the whole sequence if it is shorter."""
    n = min(len(words), SHINGLE_WORDS)
    if n == 0:
        return np.empty(0, np.uint64)
    total = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        total += words[k : len(words) - n + 1 + k] * _COEFFICIENTS[k]
    return np.unique(mixed(total))


def _permuted(x: np.ndarray) -> np.ndarray:
    """A permutation of the 32-bit integers."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def signature(shingles: np.ndarray) -> np.ndarray:
    """The circulant MinHash coordinates of a set of at least one shingle hash."""
    scattered = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(COORDINATES, 2**32 - 1, np.uint32)
    for lo in range(0, len(scattered), 1024):
        np.minimum(least, _permuted(scattered[None, lo : lo + 1024] + _SHIFTS).min(axis=1), out=least)
    return least


def _band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each row."""
    rows = coordinates[:, : BANDS * ROWS].astype(np.uint64).reshape(-1, BANDS, ROWS)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for k in range(ROWS):
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
    return key.view(np.int64)


def _shingle_sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    words, first = word_hashes(*text_bytes(batch.column(1)))
    for i in range(len(first) - 1):
        yield shingle_hashes(words[first[i] : first[i + 1]])


def _sliced(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo in range(0, batch.num_rows, rows):
            yield batch.slice(lo, rows)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: set size, two hashes of the set, two sketch words and the band keys."""
    for batch in _sliced(batches):
        n = batch.num_rows
        size, low, high = np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint64)
        least = np.zeros((n, COORDINATES), np.uint32)
        for i, s in enumerate(_shingle_sets(batch)):
            if len(s):
                size[i], low[i], high[i] = len(s), s.sum(), mixed(s + np.uint64(1)).sum()
                least[i] = signature(s)
        bits = np.packbits((least >> np.uint32(7)) & np.uint32(1) > 0, axis=1).view(np.int64)
        keys = pa.FixedSizeListArray.from_arrays(pa.array(_band_keys(least).ravel()), BANDS).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(size), pa.array(low.view(np.int64)), pa.array(high.view(np.int64)),
             pa.array(bits[:, 0].copy()), pa.array(bits[:, 1].copy()), keys],
            ["doc_id", "n_shingles", "set_low", "set_high", "bits_low", "bits_high", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _sliced(batches):
        sets = [s.view(np.int64) for s in _shingle_sets(batch)]
        ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(ends, np.concatenate(sets or [np.empty(0, np.int64)]))],
            ["node", "shingles"])


def _most_sketch_bits(percent: int) -> int:
    """Sketch bits in which a pair of this similarity may differ: six standard deviations above the mean."""
    differ = (1 - percent / 100) / 2
    return round(COORDINATES * differ + 6 * math.sqrt(COORDINATES * differ * (1 - differ)))


def _compare_sets(percent: int, group: pa.Table) -> pa.Table:
    """Link the sets of one table; a matrix product counts the shingles that any two share."""
    lists = group.column("shingles").combine_chunks()
    sizes, n = np.diff(lists.offsets.to_numpy()), len(lists)
    shared = np.zeros((n, n), np.float32)
    rows = np.repeat(np.arange(n), sizes)
    _, column, times = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    rows, column = rows[times[column] > 1], column[times[column] > 1]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], np.unique(column[order], return_inverse=True)[1]
    for lo in range(0, int(column.max(initial=-1)) + 1, 4096):
        part = slice(*np.searchsorted(column, [lo, lo + 4096]))
        has = np.zeros((n, 4096), np.float32)
        has[rows[part], column[part] - lo] = 1
        shared += has @ has.T
    return joined_items(group.column("node").to_numpy(), 100 * shared >= percent * (sizes[:, None] + sizes - shared))


def duplicate_groups(docs: DataFrame, percent: int = 80, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Documents are linked when 100 * intersection >= percent * union of their
    shingle sets; ``component_id`` is the smallest id reachable over links.
    Null, empty and blank texts have no shingles and are linked with nothing.
    Rows with a null id are left out; rows that repeat an id need equal texts,
    and each gets a row.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sketches = reliable_checkpoint(texts.mapInArrow(
        _sketches, "doc_id bigint, n_shingles bigint, set_low bigint, set_high bigint, "
                   "bits_low bigint, bits_high bigint, bands array<bigint>"))
    same = ["n_shingles", "set_low", "set_high"]
    first = sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("node"))
    members = sketches.select("doc_id", *same).join(first, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("node", "doc_id").alias("node"))
    members = reliable_checkpoint(members)
    nodes = sketches.join(first.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    traits = nodes.select(F.col("doc_id").alias("node"), "n_shingles", "bits_low", "bits_high")

    def with_sets(wanted: DataFrame) -> DataFrame:
        named = wanted.select(F.col("node").alias("doc_id"))
        held = texts.join(named, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("doc_id", "text")
        return traits.join(held.mapInArrow(_sets, "node bigint, shingles array<bigint>"), "node")

    likely = (f"100 * least(x.n_shingles, y.n_shingles) >= {percent} * greatest(x.n_shingles, y.n_shingles) AND "
              "bit_count(x.bits_low ^ y.bits_low) + bit_count(x.bits_high ^ y.bits_high) "
              f"<= {_most_sketch_bits(percent)}")
    shared = F.size(F.array_intersect("x.shingles", "y.shingles"))
    confirm = lambda pairs: pairs.withColumn("shared", shared).where(
        f"100 * shared >= {percent} * (x.n_shingles + y.n_shingles - shared)")
    groups = linked_groups(nodes.select(F.explode("bands").alias("key"), F.col("doc_id").alias("node")),
                           with_sets, likely, confirm, lambda group: _compare_sets(percent, group))
    return members.join(groups, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))


def keep_first_of_groups(docs: DataFrame, percent: int = 80, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the documents that resemble one with a smaller id, directly or through others.

    Of rows that repeat an id one stays; all rows with a null id do.
    """
    groups = duplicate_groups(docs, percent, id_col=id_col).groupBy(F.col("doc_id").alias(id_col)).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("component_id").alias("_first"))
    odd = reliable_checkpoint(groups.where(f"_rows > 1 OR `{id_col}` != _first"))
    again = odd.where(f"`{id_col}` = _first").select(id_col)
    once = docs.join(again, id_col, "left_semi").dropDuplicates([id_col])
    return docs.join(odd.select(id_col), id_col, "left_anti").unionByName(once).select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group of near-duplicates (similarity 0.85 or more) of every document of the corpus."""
    groups = duplicate_groups(table(spark, root, "documents"), percent=85)
    return groups.withColumn("kept", F.expr("doc_id = component_id"))
