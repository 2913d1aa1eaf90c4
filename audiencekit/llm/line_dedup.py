"""Lines that repeat across a corpus, exactly or with a few edited bytes.

A line that differs from another by at most k edits contains one of that
line's k + 1 segments unchanged, at a place that the two lengths and k leave
open by a few bytes.  Each line therefore names the hashes of its own segments
and of the stretches that could be a segment of a line of its length or up to
k shorter; lines that name a common hash are compared.  Parities of their byte
pairs rule most of them out, and a banded bit-parallel edit distance decides.
In short lines a few edits make another line, so these have to be equal.

The first line of each group of linked lines stays, the others are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.llm.candidate_links import joined_items, linked_groups
from audiencekit.llm.hashing import SLICE_BYTES, StretchHashes, mixed, stretches, text_bytes
from audiencekit.llm.tables import table
from audiencekit.operators.sizing import reliable_checkpoint

_NEWLINE = np.arange(256) == 10


def edits_within(a: bytes, b: bytes, most: int) -> bool:
    """Whether at most ``most`` insertions, deletions and replacements turn ``a`` into ``b``.

    The column of the edit matrix around the diagonal is held as two integers,
    the rows where it rises and where it falls, and moves one row per byte.
    """
    if abs(len(a) - len(b)) > most:
        return False
    if a == b:
        return True
    a, b = bytes(most) + a, bytes(most) + b  # so that no string is shorter than the band
    bottom = 2 * most + 1  # the band has a spare row at the top
    whole = (2 << bottom) - 1
    rise, fall = whole >> most + 1 << most + 1, 0
    where: dict[int, int] = {}  # for each byte, the rows of the band that hold it
    for k, x in enumerate(a[:most]):
        where[x] = where.get(x, 0) | 2 << most + 1 + k
    edits = most
    for j, y in enumerate(b):
        # Rows are numbered from the first band on; only bits from j on matter now.
        if j + most < len(a):
            x = a[j + most]
            where[x] = where.get(x, 0) | 2 << bottom + j
        same = where.get(y, 0) >> j + 1 & whole
        level = ((same & rise) + rise ^ rise | same | fall) & whole
        right, left = fall | ~(level | rise) & whole, level & rise
        if j + most < len(a):
            edits += not level >> bottom & 1
            if edits > 3 * most:  # the band is too narrow for more to be made good
                return False
        else:
            last = len(a) - j + most
            edits += (right >> last & 1) - (left >> last & 1)
        rise, fall = (left | ~(level >> 1 | right)) & whole, level >> 1 & right
    return edits <= most


def _lines(data: np.ndarray, at: np.ndarray, least_bytes: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, text and number within it) of every line that is long enough."""
    starts, ends = stretches(data, _NEWLINE, at[(at > 0) & (at < len(data))])
    long = ends - starts >= least_bytes
    starts, ends = starts[long], ends[long]
    row = np.searchsorted(at, starts, side="right") - 1
    breaks = np.flatnonzero(_NEWLINE[data])
    return starts, ends, row, np.searchsorted(breaks, starts) - np.searchsorted(breaks, at[row])


def _line_ids(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for the content of each line.

    The hashes that find segments are sums, which repetitive lines of two bytes can be built to share; these aren't.
    """
    held = data.tobytes()
    return np.array([xxhash.xxh3_64_intdigest(held[a:b]) for a, b in zip(starts.tolist(), ends.tolist())], np.uint64).view(np.int64)


def _by_slice(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[slice, StretchHashes, np.ndarray, np.ndarray]]:
    """Consecutive lines of about a megabyte in all, with the hashes of their bytes and their places there."""
    lo = 0
    while lo < len(starts):
        hi = max(int(np.searchsorted(ends, starts[lo] + SLICE_BYTES, side="right")), lo + 1)
        part, base = slice(lo, hi), starts[lo]
        yield part, StretchHashes(data[base : ends[hi - 1]]), starts[part] - base, ends[part] - base
        lo = hi


def segment_keys(hashes: StretchHashes, starts: np.ndarray, ends: np.ndarray, edits: int) -> np.ndarray:
    """For each line the hashes under which it meets all lines within ``edits``; one row a line."""
    parts, keys = edits + 1, []
    for shorter in range(parts):
        length = ends - starts - shorter
        size, longer = length // parts, length % parts
        for i in range(parts):
            extra = np.maximum(i - (parts - longer), 0)
            place, width = starts + i * size + extra, size + (i >= parts - longer)
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                lo = np.clip(place + shift, starts, ends)
                keys.append(mixed(hashes.of(lo, np.minimum(lo + width, ends)) + (length * parts + i).astype(np.uint64)))
    return np.stack(keys, axis=1).view(np.int64)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo in range(0, batch.num_rows, 500):
            yield batch.slice(lo, 500)


def _parities(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For 128 classes of byte pairs, whether each text has an odd number of pairs of the class."""
    data, at = text_bytes(texts)
    pair = (data[:-1].astype(np.int64) * 37 + data[1:] * 101) & 127
    bit = np.uint64(1) << (pair & 63).astype(np.uint64)
    halves = []
    for side in (0, 1):
        running = np.zeros(len(pair) + 1, np.uint64)
        np.bitwise_xor.accumulate(np.where(pair >> 6 == side, bit, np.uint64(0)), out=running[1:])
        ends = np.maximum(at[1:] - 1, at[:-1])
        halves.append((running[np.minimum(ends, len(running) - 1)] ^ running[np.minimum(at[:-1], len(running) - 1)]).view(np.int64))
    return halves[0], halves[1]


def _with_parities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        low, high = _parities(batch.column(1))
        sizes = np.diff(text_bytes(batch.column(1))[1])
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes), pa.array(low), pa.array(high)],
                                         ["node", "line_text", "n_bytes", "odd_low", "odd_high"])


def line_groups(docs: DataFrame, edits: int = 2, least_bytes: int = 20, text_col: str = "text",
                id_col: str = "doc_id") -> DataFrame:
    """(doc_id, line, group_id, first_doc_id, first_line) of every line that isn't empty.

    Lines are numbered from 0 between line feeds.  Equal lines, and lines of at
    least ``least_bytes`` bytes that ``edits`` edits or fewer turn into each
    other, directly or through others, form a group; the first line of a group
    is the earliest in the document with the smallest id.  Null texts and rows
    with a null id have no lines.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            data, at = text_bytes(batch.column(1))
            starts, ends, row, line = _lines(data, at)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(line.astype(np.int32)), pa.array(_line_ids(data, starts, ends))],
                ["doc_id", "line", "node"])

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            data, at = text_bytes(batch.column(1))
            starts, ends, _, _ = _lines(data, at, least_bytes)
            ids = _line_ids(data, starts, ends)
            for part, hashes, lo, hi in _by_slice(data, starts, ends):
                node, first = np.unique(ids[part], return_index=True)
                found = segment_keys(hashes, lo[first], hi[first], edits)
                yield pa.RecordBatch.from_arrays([pa.array(found.ravel()), pa.array(np.repeat(node, found.shape[1]))], ["key", "node"])

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            data, at = text_bytes(batch.column(1))
            starts, ends, _, _ = _lines(data, at, least_bytes)
            node, first = np.unique(_line_ids(data, starts, ends), return_index=True)
            held = data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(node), pa.array([held[a:b] for a, b in zip(starts[first], ends[first])], pa.binary()).cast(pa.string())],
                ["node", "line_text"])

    def with_texts(wanted: DataFrame) -> DataFrame:
        found = texts.mapInArrow(contents, "node bigint, line_text string").join(wanted, "node", "left_semi").dropDuplicates(["node"])
        return found.select("node", "line_text").mapInArrow(
            _with_parities, "node bigint, line_text string, n_bytes bigint, odd_low bigint, odd_high bigint")

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
            yield batch.select(["a", "b"]).filter(pa.array([edits_within(x.encode(), y.encode(), edits) for x, y in pairs], pa.bool_()))

    def compare(group: pa.Table) -> pa.Table:
        items, lines = group.column("node").to_numpy(), [x.encode() for x in group.column("line_text").to_pylist()]
        low, high = (group.column(name).to_numpy().view(np.uint64) for name in ("odd_low", "odd_high"))
        odd = np.bitwise_count(low[:, None] ^ low) + np.bitwise_count(high[:, None] ^ high)
        linked = np.zeros((len(items), len(items)), bool)
        for i, j in zip(*np.nonzero(np.triu(odd <= 4 * edits, 1))):
            linked[i, j] = linked[j, i] = edits_within(lines[i], lines[j], edits)
        return joined_items(items, linked)

    # An edit changes at most two byte pairs into at most two others.
    likely = (f"abs(x.n_bytes - y.n_bytes) <= {edits} AND "
              f"bit_count(x.odd_low ^ y.odd_low) + bit_count(x.odd_high ^ y.odd_high) <= {4 * edits}")
    confirm = lambda pairs: pairs.select("a", "b", "x.line_text", F.col("y.line_text").alias("other")).mapInArrow(close, "a bigint, b bigint")
    found = reliable_checkpoint(texts.mapInArrow(occurrences, "doc_id bigint, line int, node bigint"))
    groups = linked_groups(texts.mapInArrow(keys, "key bigint, node bigint"), with_texts, likely, confirm, compare)
    placed = found.join(groups, "node", "left").select("doc_id", "line", F.coalesce("component", "node").alias("group_id"))
    first = placed.groupBy("group_id").agg(F.min(F.struct("doc_id", "line")).alias("first"))
    return placed.join(first, "group_id").select(
        "doc_id", "line", "group_id", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line").alias("first_line"))


def repeated_lines(groups: DataFrame) -> DataFrame:
    """The rows of ``line_groups`` that aren't the first of their group."""
    return groups.where("doc_id != first_doc_id OR line != first_line")


def without_repeated_lines(docs: DataFrame, edits: int = 2, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with repeated lines cut from the texts; a text of repeats only becomes empty.

    All other columns and the number of rows stay as they are.
    """
    cut = repeated_lines(line_groups(docs, edits, text_col=text_col, id_col=id_col)).groupBy("doc_id").agg(
        F.collect_set("line").alias("_cut_lines"))

    names, schema = docs.columns, docs.schema

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, lines in zip(batch.column(text_col).to_pylist(), batch.column("_cut_lines").to_pylist()):
                if lines:
                    gone = set(lines)
                    text = "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone)
                texts.append(text)
            columns = [pa.array(texts, pa.string()) if name == text_col else batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays(columns, names)

    joined = docs.join(cut.withColumnRenamed("doc_id", id_col), id_col, "left").select(*names, "_cut_lines")
    return joined.mapInArrow(rewrite, schema)


def repeated_lines_by_document(spark: SparkSession, root: str) -> DataFrame:
    """For every document the number of its lines that aren't empty, and which of them repeat earlier lines."""
    docs = table(spark, root, "documents")
    # A row without a line for each document, so that those without lines are there too.
    rows = line_groups(docs).unionByName(
        docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id")), allowMissingColumns=True)
    repeat = F.expr("doc_id != first_doc_id OR line != first_line")
    return rows.groupBy("doc_id").agg(
        F.count("line").alias("n_lines"), F.count_if(repeat).alias("n_repeated"),
        F.array_sort(F.collect_list(F.when(repeat, F.col("line")))).alias("repeated"))
