"""Benchmark passages in documents, also with small edits.

Texts are compared by their letters and digits, without case.  A stretch that
matches a passage of m characters with at most k edits shares at least
m - q + 1 - k*q character q-grams with it, and these lie on diagonals (place in
the text minus place in the passage) within k of each other.  So shared
q-grams are counted in overlapping diagonal bands, bands that reach the bound
are kept, and a banded alignment finds the true number of edits.

Besides whole items, short overlapping windows of them are looked up, so that a
document that quotes only part of an item is found too.

The benchmark is looked up in blocks of bounded size, each of which is read
against all documents; documents are never compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.llm.hashing import text_bytes
from audiencekit.llm.tables import table

Q = 8
#: Longer items are looked up in passages of about this many bytes.
PASSAGE_BYTES = 400
#: Longer items are also looked up in windows of this size, or half the item if that is less, each half a window after the last.
WINDOW_BYTES = 100
#: Bytes of benchmark text that are looked up at once.
BLOCK_BYTES = 8_000_000
MATCHES = "doc_id bigint, item_id bigint, edits int, passage_bytes int"

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_COUNTS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def normalised(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters, digits and bytes beyond ASCII, in lower case, and where each text starts among them."""
    kept = _COUNTS[data]
    return _FOLDED[data[kept]], np.concatenate([[0], np.cumsum(kept)])[at]


def qgrams(data: np.ndarray) -> np.ndarray:
    """Each run of 8 bytes as one integer."""
    grams = data.astype(np.uint64)
    for width in (1, 2, 4):
        grams = grams[: max(len(grams) - width, 0)] | (grams[width:] << np.uint64(8 * width))
    return grams


class PassageIndex:
    """The q-grams of a block of benchmark items, and the edits that each passage of them allows.

    Passages are first the adjoining parts of all items, then the overlapping
    windows of those longer than a window.
    """

    def __init__(self, items: list[tuple[int, str]], edit_rate: float):
        data, at = normalised(*text_bytes(pa.array([text for _, text in items], pa.large_string())))
        parts, windows = [], []
        for k, (lo, hi) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
            count = -(-(hi - lo) // PASSAGE_BYTES) or 1
            size, longer = divmod(hi - lo, count)
            cuts = [lo + i * size + min(i, longer) for i in range(count + 1)]
            parts += [(k, a, b - a) for a, b in zip(cuts, cuts[1:]) if b - a >= 2 * Q]
            if hi - lo > WINDOW_BYTES:
                size = min(WINDOW_BYTES, (hi - lo) // 2)
                windows += [(k, a, size) for a in [*range(lo, hi - size, size // 2), hi - size]]
        owner, self.starts, self.sizes = np.array(parts + windows, np.int64).reshape(-1, 3).T.copy()
        self.items = np.array([item for item, _ in items], np.int64)[owner]
        self.kinds = [slice(0, len(parts)), slice(len(parts), len(owner))]
        # At least one q-gram has to survive the edits.
        self.edits = np.minimum((self.sizes * edit_rate).astype(np.int64), (self.sizes - Q) // Q)
        self.least = self.sizes - Q + 1 - self.edits * Q
        self.text = np.zeros((len(owner), int(self.sizes.max(initial=0))), np.uint8)
        for k, (lo, size) in enumerate(zip(self.starts, self.sizes)):
            self.text[k, :size] = data[lo : lo + size]
        gram = qgrams(data)
        order = np.argsort(gram, kind="stable")
        self.gram, self.place = gram[order], order.astype(np.int32)
        self.bits = max(16, int(len(gram)).bit_length() + 6)

    def _slot(self, grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)

    def filter(self) -> np.ndarray:
        """For each hash slot, whether a q-gram of the block falls into it."""
        seen = np.zeros(1 << self.bits, bool)
        seen[self._slot(self.gram)] = True
        return seen

    def shared(self, data: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place in ``data``, passage, place in the passage) of every q-gram that both have."""
        places = []
        for lo in range(0, len(data), 1 << 20):
            grams = qgrams(data[lo : lo + (1 << 20) + Q - 1])
            likely = np.flatnonzero(seen[self._slot(grams)])
            first = np.searchsorted(self.gram, grams[likely], side="left")
            times = np.searchsorted(self.gram, grams[likely], side="right") - first
            held = times > 0
            places.append((likely[held] + lo, first[held], times[held]))
        at, first, times = (np.concatenate(x or [np.empty(0, np.int64)]) for x in (list(zip(*places)) or ([], [], [])))
        entry = np.repeat(first - np.cumsum(times) + times, times) + np.arange(int(times.sum()))
        at, held = np.repeat(at, times), self.place[entry].astype(np.int64)
        found = []
        for kind in self.kinds:
            # Starts and ends both ascend, so the passages around a q-gram are consecutive.
            starts, ends = self.starts[kind], self.starts[kind] + self.sizes[kind]
            first = np.searchsorted(ends, held + Q, side="left")
            times = np.maximum(np.searchsorted(starts, held, side="right") - first, 0)
            passage = np.repeat(first - np.cumsum(times) + times, times) + np.arange(int(times.sum())) + kind.start
            found.append((np.repeat(at, times), passage, np.repeat(held, times) - self.starts[passage]))
        at, passage, inside = (np.concatenate(x) for x in zip(*found))
        return at, passage, inside


def least_edits(passages: np.ndarray, sizes: np.ndarray, data: np.ndarray, diagonals: np.ndarray, width: int) -> np.ndarray:
    """Fewest edits that turn each passage into some stretch of ``data`` on ``width`` diagonals.

    Row k of ``passages`` is aligned from ``diagonals[k]`` on.  All rows are
    aligned at once, one passage byte a step.
    """
    steps = np.arange(width, dtype=np.int32)
    cost = np.zeros((len(sizes), width), np.int32)
    result = np.full(len(sizes), np.iinfo(np.int32).max, np.int32)
    padded = np.concatenate([np.zeros(1, np.uint8), data])  # 0 stands for what lies outside
    for i in range(int(sizes.max(initial=0))):
        place = diagonals[:, None] + steps + i + 1
        there = padded[np.where((place > 0) & (place < len(padded)), place, 0)]
        new = cost + (there != passages[:, i, None])
        new[:, :-1] = np.minimum(new[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(new - steps, axis=1) + steps
        ends = sizes == i + 1
        if ends.any():
            result[ends] = cost[ends].min(axis=1)
    return result


def _matches(index: PassageIndex, seen: np.ndarray, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, passage, edits) of every passage found in the texts."""
    place, passage, inside = index.shared(data, seen)
    row = np.searchsorted(at, place, side="right") - 1
    held = place + Q <= at[row + 1]  # not across two texts
    place, passage, inside, row = place[held], passage[held], inside[held], row[held]
    wide = index.edits[passage] + 1
    band = (place - inside + PASSAGE_BYTES * 2) // wide  # counted from before the first text
    # Each q-gram counts for two bands, so that any k + 1 diagonals share one.
    keys = np.concatenate([np.stack([row, passage, band]), np.stack([row, passage, band - 1])], axis=1)
    keys = keys[:, np.lexsort(keys[::-1])]
    new = np.append(True, (np.diff(keys, axis=1) != 0).any(axis=0)) if keys.shape[1] else np.empty(0, bool)
    first = np.flatnonzero(new)
    times = np.diff(np.append(first, keys.shape[1]))
    row, passage, band = keys[:, first]
    enough = times >= index.least[passage]
    row, passage, band = row[enough], passage[enough], band[enough]
    edits = np.zeros(len(row), np.int64)
    for lo in range(0, len(row), 1024):
        part = slice(lo, lo + 1024)
        wide = index.edits[passage[part]] + 1
        edits[part] = least_edits(index.text[passage[part]], index.sizes[passage[part]], data,
                                  band[part] * wide - PASSAGE_BYTES * 2, 2 * int(wide.max()))
    good = edits <= index.edits[passage]
    return row[good], passage[good], edits[good]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.1, text_col: str = "text",
                      id_col: str = "doc_id") -> DataFrame:
    """One row per document and benchmark item that it holds: doc_id, item_id, edits, passage_bytes.

    ``benchmark`` has (item_id, text).  An item counts as held when a stretch
    of the document equals it, or one passage of a longer item, but for at most
    ``edit_rate`` edits per character.  Any quote of 150 bytes of letters and
    digits holds such a passage, as does one of three quarters of an item of
    101 to 200.  ``edits`` is the least number, of a window only if neither the
    item nor a larger part of it is held.  Null texts and items of under 16
    letters and digits match nothing.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def look_up(items: list[tuple[int, str]]) -> DataFrame:
        index = PassageIndex(items, edit_rate)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = index.filter()
            for batch in batches:
                for lo in range(0, batch.num_rows, 500):
                    rows = batch.slice(lo, 500)
                    row, passage, edits = _matches(index, seen, *normalised(*text_bytes(rows.column(1))))
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(0).take(pa.array(row)), pa.array(index.items[passage]), pa.array(edits.astype(np.int32)),
                         pa.array(index.sizes[passage].astype(np.int32))], ["doc_id", "item_id", "edits", "passage_bytes"])

        return texts.mapInArrow(search, MATCHES)

    found, block, size = docs.sparkSession.createDataFrame([], MATCHES), [], 0
    for item in benchmark.where("text IS NOT NULL AND item_id IS NOT NULL").select("item_id", "text").distinct().toLocalIterator():
        block.append((item["item_id"], item["text"]))
        size += len(item["text"])
        if size >= BLOCK_BYTES:
            found, block, size = found.unionByName(look_up(block)), [], 0
    if block:
        found = found.unionByName(look_up(block))
    window = F.expr(f"passage_bytes <= {WINDOW_BYTES}").alias("window")
    best = found.groupBy("doc_id", "item_id").agg(F.min(F.struct(window, "edits", "passage_bytes")).alias("best"))
    return best.select("doc_id", "item_id", "best.edits", "best.passage_bytes")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows with a null id stay."""
    held = benchmark_matches(docs, benchmark, id_col=id_col).select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(held, id_col, "left_anti").select(*docs.columns)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents of the corpus."""
    return benchmark_matches(table(spark, root, "documents"), table(spark, root, "benchmark"))
