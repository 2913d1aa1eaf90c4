"""The documents that match benchmark items best by their words, exactly.

A document's score for an item sums, over the item's words that it holds, the
word's rarity times a gain that grows with its occurrences and falls with the
document's length.  Spark counts words, finds rarities and gains, and deals
the matches into blocks of documents.  Within a block the documents of an item
are grouped by the set of its words that they hold, a bit mask.  No document
can score more than its mask allows, so masks are taken from the highest such
bound down, and the rest is left alone once it can't reach the best k.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiencekit.llm.tables import table
from audiencekit.operators.sizing import reliable_checkpoint

#: Documents of a block, about, and items that are ranked together.
BLOCK_DOCS, BLOCK_ITEMS = 8192, 256
#: Letters and digits of ASCII and every byte of other characters.
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def word_counts(texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(row, id, n, word, times): the distinct words of each row, as UTF-8, with A-Z lower-cased.

    ``n`` is the row's number of words.  It also stands in a row of its own
    with an empty word.  A text without words has no row.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = TaskContext.get().partitionId() << 33
        for batch in batches:
            for lo in range(0, batch.num_rows, 1000):
                part = batch.slice(lo, 1000)
                words, times, sizes, totals = [], [], [], []
                for text in part.column(1):
                    held = Counter(_WORD.findall((text.as_py() or b"").lower()))
                    total = held.total()
                    if total:
                        held[b""] = total
                    words += held.keys()
                    times += held.values()
                    sizes.append(len(held))
                    totals.append(total)
                row = np.repeat(np.arange(at, at + part.num_rows), sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row), part.column(0).take(pa.array(row - at)), pa.array(np.repeat(totals, sizes), pa.int64()),
                     pa.array(words, pa.binary()), pa.array(times, pa.int64())], ["row", "id", "n", "word", "times"])
                at += part.num_rows

    read = texts.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    return read.mapInArrow(count, "row bigint, id bigint, n bigint, word binary, times bigint")


def _masks(held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(one column of ``held`` for each distinct one, number of the distinct one that each column equals)."""
    bits = np.packbits(held, axis=0)
    wide = np.zeros((held.shape[1], -(-len(bits) // 8) * 8), np.uint8)
    wide[:, : len(bits)] = bits.T
    keys = wide.view(np.uint64)
    if keys.shape[1] == 1:
        _, first, group = np.unique(keys[:, 0], return_index=True, return_inverse=True)
    else:
        _, first, group = np.unique(keys, axis=0, return_index=True, return_inverse=True)
    return held[:, first], group.reshape(-1)


def best_by_masks(gains: np.ndarray, held: np.ndarray, weights: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(documents, scores) of the k best; gains[j, d] counts where held[j, d].  Equal scores go by ``ids``."""
    masks, group = _masks(held)
    bounds = (weights * gains.max(axis=1)) @ masks
    members = np.argsort(group, kind="stable")
    ends = np.cumsum(np.bincount(group, minlength=len(bounds)))
    docs, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    order, at = np.argsort(-bounds, kind="stable"), 0
    while at < len(order) and (len(docs) < k or bounds[order[at]] >= scores[-1]):
        taken, n = [], 0
        while at < len(order) and n < 4 * k:  # small groups are summed together
            mask = order[at]
            taken.append(members[ends[mask - 1] if mask else 0 : ends[mask]])
            n, at = n + len(taken[-1]), at + 1
        new = np.concatenate(taken)
        docs, scores = np.append(docs, new), np.append(scores, weights @ gains[:, new])
        best = np.lexsort((ids[docs], -scores))[:k]
        docs, scores = docs[best], scores[best]
    return docs[scores > 0], scores[scores > 0]


def _best_of_block(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def rank(matches: pa.Table, items: pa.Table) -> pa.Table:
        matches, items = matches.sort_by("word_id"), items.sort_by("item_id")
        rows, first, doc = np.unique(matches["row"].to_numpy(), return_index=True, return_inverse=True)
        ids, word, gain = matches["id"].to_numpy()[first], matches["word_id"].to_numpy(), matches["gain"].to_numpy()
        item_ids, item_words, weights = (items[c].to_numpy() for c in ("item_id", "word_id", "weight"))
        starts, ends = np.searchsorted(word, item_words), np.searchsorted(word, item_words, side="right")
        found = []
        cuts = [*np.flatnonzero(np.diff(item_ids, prepend=item_ids[:1] - 1)), len(item_ids)] if len(rows) else []
        for lo, hi in zip(cuts, cuts[1:]):
            gains, held = np.zeros((hi - lo, len(rows)), np.int64), np.zeros((hi - lo, len(rows)), bool)
            for j in range(lo, hi):
                at = slice(starts[j], ends[j])
                gains[j - lo, doc[at]], held[j - lo, doc[at]] = gain[at], True
            docs, scores = best_by_masks(gains, held, weights[lo:hi], ids, k)
            found.append((np.full(len(docs), item_ids[lo]), ids[docs], scores))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(["item_id", "doc_id", "score"], columns)))

    return rank


def best_documents(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents of ``docs`` (doc_id, text) that match each item best.

    ``items`` holds (item_id, text); rows that share an item_id are one item.
    Ids are integers; rows without one are left out, though documents still
    count towards the rarity of words.  Rows that repeat a doc_id are ranked
    each.  Null texts have no words.  Scores are above 0, and equal ones are
    ranked by the smaller doc_id.
    """
    asked = reliable_checkpoint(word_counts(items, "item_id", "text").where("id IS NOT NULL AND word != X''").select(
        F.col("id").alias("item_id"), "word").distinct())
    words = reliable_checkpoint(asked.select("word").distinct()).withColumn("word_id", F.monotonically_increasing_id())
    words = reliable_checkpoint(words.unionByName(docs.sparkSession.range(1).selectExpr("X'' AS word", "-1L AS word_id")))
    found = reliable_checkpoint(word_counts(docs, "doc_id", "text").join(words, "word").drop("word"))
    held = reliable_checkpoint(found.groupBy("word_id").agg(F.count(F.lit(1)).alias("docs"), F.sum("times").alias("times")))
    n_docs, n_words = held.where("word_id = -1").select("docs", "times").first() or (0, 1)

    blocks, item_blocks = n_docs // BLOCK_DOCS + 1, asked.select("item_id").distinct().count() // BLOCK_ITEMS + 1
    weighed = asked.join(words, "word").join(held, "word_id").select(
        "item_id", "word_id", F.expr(f"floor(1000 * ln(double(2 * {n_docs}L + 2) / (2 * docs + 1)))").alias("weight"),
        F.expr(f"int(pmod(xxhash64(item_id), {item_blocks}))").alias("items"))
    weighed = reliable_checkpoint(weighed)
    matches = found.where("word_id >= 0 AND id IS NOT NULL").withColumn(
        "m", F.expr(f"10 + (90 * n * {n_docs}L) div {n_words}L")).select(
        "row", "id", "word_id", F.expr("(1000000000 * times) div (1000 * times + 8 * m)").alias("gain"),
        F.expr(f"int(pmod(xxhash64(row), {blocks}))").alias("docs"))
    wanted = weighed.select("word_id", F.col("items").alias("items")).distinct()  # an item block may lack a word
    matches = matches.join(wanted, "word_id").groupBy("docs", "items")
    everywhere = weighed.withColumn("docs", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("docs", "items")
    best = matches.cogroup(everywhere).applyInArrow(_best_of_block(k), "item_id bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 10 documents of the corpus that match each benchmark item best."""
    return best_documents(table(spark, root, "documents"), table(spark, root, "benchmark"), 10)
