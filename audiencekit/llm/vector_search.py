"""Exact nearest vectors of many queries by selecting on histograms of scores.

Every candidate is scored against every query, in pairs of blocks of bounded
size.  No scores are kept: each pair of blocks counts them into a few ranges,
and the sums over all blocks show in which range a query's k-th highest score
lies.  Counting again within that range narrows it down until it is a single
score.  A last pass then emits the scores from there up, at most k a query and
block, and equal scores are settled by the smaller id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiencekit.llm.tables import table
from audiencekit.operators.sizing import reliable_checkpoint

#: Ranges that the scores of a query are counted into at a time.
RANGES = 1024
#: Numbers that a block of vectors holds, about: 4,096 vectors of 64.
BLOCK_NUMBERS = 1 << 18
#: Vectors of whole numbers have to be shorter than this, so that scores and their differences fit 64 bits.
MOST_LENGTH = 1.5e9


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _scores(queries: pa.Table, rows: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """(index of the first query, scores of a few queries with all rows), as exact integers."""
    a, b = _matrix(queries["vector"]), _matrix(rows["vector"])
    most = float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1]
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64  # sums are exact in it
    a, b = a.astype(kind), b.astype(kind).T
    own = rows["vec_id"].to_numpy()
    step = max(1, (1 << 22) // len(own))
    for lo in range(0, len(a), step):
        yield lo, (a[lo : lo + step] @ b).astype(np.int64)


def _joined(found: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * len(names)
    return pa.table(dict(zip(names, columns)))


def _counts(queries: pa.Table, rows: pa.Table) -> pa.Table:
    """(query_id, range, n): how many scores with other rows fall into each range of a query."""
    ids, own = queries["query_id"].to_numpy(), rows["vec_id"].to_numpy()
    low, width = queries["low"].to_numpy(), queries["width"].to_numpy()
    found = []
    for lo, scores in _scores(queries, rows) if len(ids) and len(own) else ():
        at = slice(lo, lo + len(scores))
        place = (scores - low[at, None]) // width[at, None]
        place[(place < 0) | (place >= RANGES) | (ids[at, None] == own)] = RANGES
        place += np.arange(len(scores))[:, None] * (RANGES + 1)
        n = np.bincount(place.reshape(-1), minlength=len(scores) * (RANGES + 1)).reshape(-1, RANGES + 1)[:, :RANGES]
        query, held = np.nonzero(n)
        found.append((ids[at][query], held, n[query, held]))
    return _joined(found, ["query_id", "range", "n"])


def _from_low_up(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def pick(queries: pa.Table, rows: pa.Table) -> pa.Table:
        """Scores above each query's ``low``, and the k smallest ids of those equal to it."""
        rows = rows.sort_by("vec_id")
        ids, own, low = queries["query_id"].to_numpy(), rows["vec_id"].to_numpy(), queries["low"].to_numpy()
        found = []
        for lo, scores in _scores(queries, rows) if len(ids) and len(own) else ():
            at = slice(lo, lo + len(scores))
            other = ids[at, None] != own
            equal = (scores == low[at, None]) & other
            equal &= np.cumsum(equal, axis=1) <= k
            query, row = np.nonzero((scores > low[at, None]) & other | equal)
            found.append((ids[at][query], own[row], scores[query, row]))
        return _joined(found, ["query_id", "vec_id", "score"])

    return pick


def whole_vectors(vectors: DataFrame, vector_col: str = "embedding", id_col: str = "vec_id", scale: int = 256) -> DataFrame:
    """(vec_id, vector): each component x as floor(scale * x).

    Rows without an id are left out, and so are vectors that are null or
    empty, hold a null or no finite number, or are too long for 64-bit scores.
    """
    finite = f"{vector_col} IS NOT NULL AND size({vector_col}) > 0 AND forall({vector_col}, x -> x IS NOT NULL AND abs(double(x)) < double('Infinity'))"
    whole = vectors.where(F.col(id_col).isNotNull()).where(finite).select(
        F.col(id_col).cast("bigint").alias("vec_id"),
        F.expr(f"transform({vector_col}, x -> floor({scale} * double(x)))").alias("vector"))
    return whole.where(f"{_LENGTH} < {MOST_LENGTH}")


_LENGTH = "sqrt(aggregate(vector, 0D, (s, x) -> s + double(x) * double(x)))"


def _blocks(vectors: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """(one row per vec_id; per size of vectors, the number of blocks and the greatest length)."""
    vectors = vectors.groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("size", F.size("vector"))
    vectors = reliable_checkpoint(vectors)
    return vectors, vectors.groupBy("size").agg(
        F.expr(f"int(ceil(count(1) * first(size) / {BLOCK_NUMBERS}))").alias(f"{name}_blocks"),
        F.expr(f"max({_LENGTH})").alias(f"longest_{name}"))


def highest_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of each query with other vectors.

    Both tables hold (vec_id, vector), as ``whole_vectors`` makes them.  Equal
    scores are ranked by the smaller vec_id.  A query isn't compared with its
    own vec_id, nor with vectors of another size.  Of rows with the same
    vec_id the one with the smallest vector counts.  A query with fewer than k
    candidates gets all of them, and no row if there are none.
    """
    queries, query_sizes = _blocks(queries, "queries")
    vectors, row_sizes = _blocks(vectors, "rows")
    sizes = reliable_checkpoint(query_sizes.join(row_sizes, "size"))
    keys = ["size", "queries", "rows"]

    def dealt(df: DataFrame, own: str, other: str, key: str) -> DataFrame:
        return df.join(sizes.select("size", "queries_blocks", "rows_blocks"), "size").select(
            *df.columns, F.expr(f"pmod(xxhash64({key}), {own}_blocks)").cast("int").alias(own),
            F.expr(f"explode(sequence(0, {other}_blocks - 1))").alias(other))

    rows = dealt(vectors, "rows", "queries", "vec_id").groupBy(*keys)
    queries = queries.withColumnRenamed("vec_id", "query_id")

    def compared(state: DataFrame, each: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        asked = queries.join(state.select("query_id", "low", "width"), "query_id")
        return dealt(asked, "queries", "rows", "query_id").groupBy(*keys).cogroup(rows).applyInArrow(each, schema)

    # All scores lie within the product of the greatest lengths.  Widths are powers of RANGES, so that the next
    # ranges fill the chosen one; ``above`` counts the scores beyond it.
    state = queries.join(sizes, "size").withColumn("most", F.expr("ceil(longest_rows * longest_queries) + 1")).selectExpr(
        "query_id", "-most AS low", f"bigint(pow({RANGES}, ceil(log({RANGES}, 2 * most + 1)) - 1)) AS width", "0L AS above", "true AS open")
    down = Window.partitionBy("query_id").orderBy(F.desc("range"))  # at most RANGES rows
    state = reliable_checkpoint(state)
    while state.where("open").limit(1).count():
        counts = compared(state.where("open"), _counts, "query_id bigint, range bigint, n bigint").groupBy(
            "query_id", "range").agg(F.sum("n").alias("n")).withColumn("reached", F.sum("n").over(down))
        holds = counts.join(state.select("query_id", "above"), "query_id").where(f"above + reached >= {k}").groupBy(
            "query_id").agg(F.max(F.struct("range", (F.col("reached") - F.col("n")).alias("higher"))).alias("at"))
        # Without k candidates there is no such range, and all scores from ``low`` up count.
        state = reliable_checkpoint(state.join(holds, "query_id", "left").selectExpr(
            "query_id", "low + if(open, coalesce(at.range, 0), 0) * width AS low", f"greatest(width div {RANGES}, 1) AS width",
            "above + coalesce(at.higher, 0) AS above", "open AND at IS NOT NULL AND width > 1 AS open"))
    best = compared(state, _from_low_up(k), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 vectors nearest to every fiftieth one of the corpus."""
    vectors = whole_vectors(table(spark, root, "embeddings"))
    return highest_products(vectors.where("vec_id % 50 = 0"), vectors, 5)
