"""Packing documents into training sequences of a fixed number of tokens.

How many pieces there are of each length says all that a packing needs, and
that histogram has at most one bin per token of a sequence however large the
corpus.  On it the configuration linear program is solved: a configuration is
a set of lengths that fit one sequence, and as few as possible must cover the
histogram.  Multiplicative weights price the lengths that are still short of
cover, a knapsack dynamic program finds the configuration worth most, and the
fractional result is rounded down; a best fit places the few pieces left over.

Spark then deals the pieces out: the rank of a piece among those of its length
tells its configuration, sequence and offset.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.llm.tables import table
from audiencekit.llm.tokenizing import tokenizer, tokenizer_content
from audiencekit.operators.sizing import global_rank, reliable_checkpoint

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(docs: DataFrame, content: str, capacity: int, end_id: int = 0, text_col: str = "text",
                 id_col: str = "doc_id") -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length and CRC-32 of the ids.

    A document's ids are those of its text (null: empty) and ``end_id``.  A
    document longer than ``capacity`` is cut so that all pieces but the first
    are full.  Repeated rows each give their pieces.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(content)
        for batch in batches:
            for lo in range(0, batch.num_rows, 200):
                rows = batch.slice(lo, 200)
                out = []
                for doc, ids in zip(rows.column(0).to_pylist(), encode(rows.column(1).to_pylist())):
                    ids += end
                    n = len(ids) // 4
                    at, piece = 0, 0
                    while at < n:
                        size = (n - at - 1) % capacity + 1 if piece == 0 else capacity
                        out.append((doc, piece, at, size, zlib.crc32(memoryview(ids)[4 * at : 4 * (at + size)])))
                        at, piece = at + size, piece + 1
                columns = list(zip(*out))
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string")).mapInArrow(cut, PIECES)


def best_configuration(values: np.ndarray, capacity: int) -> Counter:
    """Lengths, with repeats, that fit ``capacity`` and have the largest total value.

    ``values`` holds the value of each length from 0 to ``capacity``; those not
    above 0 are never chosen.
    """
    best = np.zeros(capacity + 1)
    last = np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        totals = values[1 : room + 1] + best[room - 1 :: -1]
        k = int(totals.argmax())
        if values[k + 1] > 0 and totals[k] > best[room - 1]:
            best[room], last[room] = totals[k], k + 1
        else:
            best[room], last[room] = best[room - 1], 0
    chosen, room = Counter(), capacity
    while room > 0:
        if last[room]:
            chosen[int(last[room])] += 1
        room -= max(int(last[room]), 1)
    return chosen


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[Counter, int]]:
    """Pack what is left: from the largest length down, each time with the largest that still fits."""
    left, packed = left.copy(), []
    while left.any():
        room, chosen = capacity, Counter()
        while (fits := np.flatnonzero(left[: room + 1])).size:
            size = int(fits[-1])
            left[size] -= 1
            chosen[size] += 1
            room -= size
        times = min([int(left[size]) // n for size, n in chosen.items()])
        for size, n in chosen.items():
            left[size] -= times * n
        packed.append((chosen, times + 1))
    return packed


def configurations(histogram: np.ndarray, capacity: int, steps: int = 400, rate: float = 4.0) -> list[tuple[Counter, int]]:
    """Configurations and how often each is used, covering ``histogram`` exactly.

    ``histogram[n]`` is the number of pieces of length n, up to ``capacity``.
    """
    left = histogram.astype(np.int64)
    packed: list[tuple[Counter, int]] = []
    if left[capacity]:
        packed.append((Counter({capacity: 1}), int(left[capacity])))
        left[capacity] = 0
    lengths = np.flatnonzero(left)
    if not len(lengths):
        return packed
    want = left[lengths] / left[lengths].sum()
    sizes = np.arange(capacity + 1, dtype=float)
    cover, weights, found = np.zeros(capacity + 1), np.zeros(capacity + 1), Counter()
    for step in range(1, steps + 1):
        # Each length should have had its share of the places so far.
        weights[lengths] = np.exp(rate * np.clip(1 - cover[lengths] / (want * max(cover.sum(), 1)), -1, 1) / np.sqrt(step))
        chosen = best_configuration(weights * sizes, capacity)
        found[tuple(sorted(chosen.items()))] += 1
        for size, n in chosen.items():
            cover[size] += n
    scale = left.sum() / cover.sum()
    for key, times in found.most_common():
        times = min([int(times * scale)] + [int(left[size]) // n for size, n in key])
        if times:
            packed.append((Counter(dict(key)), times))
            for size, n in key:
                left[size] -= times * n
    return packed + _best_fit(left, capacity)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with the sequence_id and offset of each piece.

    ``pieces`` holds doc_id, piece and length.  Sequences have no gaps, and no
    sequence is longer than ``capacity``.  An empty table gives an empty one.
    """
    spark = pieces.sparkSession
    pieces = reliable_checkpoint(pieces)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most one row per length
        histogram[length] = n
    taken = np.cumsum(histogram) - histogram
    slots, sequences = [], 0
    for chosen, times in configurations(histogram, capacity):
        offset = 0
        for size, n in sorted(chosen.items(), reverse=True):
            slots.append((size, int(taken[size]), int(taken[size] + n * times), sequences, n, offset))
            taken[size] += n * times
            offset += n * size
        sequences += times
    places = spark.createDataFrame(slots, "length bigint, lo bigint, hi bigint, first bigint, each bigint, base bigint")
    ranked = global_rank(pieces, ["length", "doc_id", "piece"], "_rank").withColumn("_rank", F.col("_rank") - 1)
    placed = ranked.join(F.broadcast(places), "length").where("_rank >= lo AND _rank < hi")
    return placed.select(
        *pieces.columns,
        F.expr("first + (_rank - lo) div each").alias("sequence_id"),
        F.expr("base + (_rank - lo) % each * length").alias("offset"))


def packed_documents(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document of the corpus packed into sequences of at most 2048 tokens, one row per piece."""
    content = tokenizer_content("byte_bpe_50k.json", tokenizer_file)
    return pack(token_pieces(table(spark, root, "documents"), content, 2048), 2048)
