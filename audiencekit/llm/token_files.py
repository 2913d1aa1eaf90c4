"""Token ids of a corpus as compact, checksummed files, and their reader.

A file holds frames: a run of whole documents, about a million ids, cut into
blocks of 1,024 ids.  Each block is range-coded on its own and has a CRC-32 of
its ids, so damage is found and stays in its block.  A frame also lists its
documents and their numbers of ids.  Frames are rows of Parquet files, which
Spark commits as a whole: a task that dies leaves nothing half-written.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiencekit.llm.range_coder import decode_blocks, encode_blocks
from audiencekit.llm.tables import table
from audiencekit.llm.tokenizing import tokenizer, tokenizer_content
from audiencekit.operators.sizing import small_side
from audiencekit.sinks.writers import run_location

BLOCK_IDS, FRAME_IDS = 1024, 1 << 20
FRAMES = ("part int, frame int, n_ids bigint, doc_ids array<bigint>, n_tokens array<bigint>, "
          "blocks array<binary>, checksums array<bigint>")


def _block_sizes(n_ids: int) -> np.ndarray:
    return np.diff(np.append(np.arange(0, n_ids, BLOCK_IDS), n_ids))


def _checksums(ids: np.ndarray) -> list[int]:
    held = memoryview(ids.astype("<u4").tobytes())
    return [zlib.crc32(held[lo : lo + 4 * BLOCK_IDS]) for lo in range(0, len(held), 4 * BLOCK_IDS)]


def _halves(ids: np.ndarray) -> list[np.ndarray]:
    """The lower 16 bits of the ids and, only if some id needs them, the upper ones."""
    return [ids & 0xFFFF, ids >> 16] if len(ids) and int(ids.max()) >> 16 else [ids]


def _frame(part: int, number: int, docs: list[int], coded: list[bytes]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(coded), "<u4")
    row = [part, number, len(ids), docs, [len(c) // 4 for c in coded],
           [b for half in _halves(ids) for b in encode_blocks(half, _block_sizes(len(ids)))], _checksums(ids)]
    types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary()),
             pa.list_(pa.int64())]
    names = ["part", "frame", "n_ids", "doc_ids", "n_tokens", "blocks", "checksums"]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)


def write_token_files(docs: DataFrame, content: str, path: str, end_id: int, text_col: str = "text",
                      id_col: str = "doc_id") -> None:
    """Write the ids of every text and ``end_id`` after each to ``path``, in ascending order of document id.

    A null text is empty.  Rows with a null id come first, and rows with the same id are ordered by their texts.
    """
    end = np.array([end_id], "<u4").tobytes()

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = tokenizer(content), TaskContext.get().partitionId()
        number, size, ids, coded = 0, 0, [], []
        for batch in batches:
            for lo in range(0, batch.num_rows, 200):
                rows = batch.slice(lo, 200)
                for doc, found in zip(rows.column(0).to_pylist(), encode(rows.column(1).to_pylist())):
                    ids.append(doc)
                    coded.append(found + end)
                    size += len(coded[-1]) // 4
                    if size >= FRAME_IDS:
                        yield _frame(part, number, ids, coded)
                        number, size, ids, coded = number + 1, 0, [], []
        if ids:
            yield _frame(part, number, ids, coded)

    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    texts.repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(frames, FRAMES).write.option(
        "compression", "none").parquet(path)


def decode_frame(n_ids: int, blocks: list[bytes], checksums: list[int]) -> np.ndarray:
    """The ids of a frame; raises if a block's ids don't match its checksum."""
    sizes = _block_sizes(n_ids)
    ids = decode_blocks(blocks[: len(sizes)], sizes)
    if len(blocks) > len(sizes):
        ids |= decode_blocks(blocks[len(sizes):], sizes) << 16
    if bad := [k for k, (a, b) in enumerate(zip(_checksums(ids), checksums)) if a != b]:
        raise ValueError(f"damaged blocks: {bad}")
    return ids


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of each document; ``start`` counts the ids of all documents before it."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                held = decode_frame(row["n_ids"], row["blocks"], row["checksums"]).astype("<u4").tobytes()
                sizes = np.array(row["n_tokens"], np.int64)
                starts = np.cumsum(sizes) - sizes
                ids = [held[4 * lo : 4 * (lo + size)] for lo, size in zip(starts, sizes)]
                same = lambda v: pa.array(np.full(len(sizes), v, np.int32))
                yield pa.RecordBatch.from_arrays(
                    [same(row["part"]), same(row["frame"]), pa.array(row["doc_ids"], pa.int64()), pa.array(starts),
                     pa.array(sizes), pa.array(ids, pa.binary())],
                    ["part", "frame", "doc_id", "at", "n_tokens", "ids"])

    files = spark.read.schema(FRAMES).parquet(path)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n")).select(  # one row per write task
        "part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("part_at"))
    frames = files.select("part", "frame", F.coalesce(
        F.sum("n_ids").over(before.partitionBy("part").orderBy("frame")), F.lit(0)).alias("frame_at"))
    offsets = frames.join(parts, "part").select("part", "frame", (F.col("part_at") + F.col("frame_at")).alias("offset"))
    found = files.mapInArrow(documents, "part int, frame int, doc_id bigint, at bigint, n_tokens bigint, ids binary")
    return found.join(small_side(offsets), ["part", "frame"]).select(
        "doc_id", (F.col("offset") + F.col("at")).alias("start"), "n_tokens", "ids")


def token_file_index(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the corpus as token files, read them back and list each document's place, size and CRC-32."""
    path = run_location(spark, "token_files")
    write_token_files(table(spark, root, "documents"), tokenizer_content("word_bpe_49k.json", tokenizer_file), path, end_id=1)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
