"""Groups of similar items from candidate buckets, without a row for each pair.

Items that share a bucket may be similar.  Each is first compared with the
smallest item of its bucket only, and linked items are put into components.
Buckets that still hold several components are then compared in full: small
ones pair by pair, crowded ones in blocks of bounded size, of which a task
compares two and gives about one row per item.  So a group of any size costs
rows in proportion to its items, and no link between two items is lost.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.operators.components import connected_components
from audiencekit.operators.sizing import reliable_checkpoint

# Items of a bucket that are compared pair by pair, and items of a block of a larger one.
SMALL_BUCKET, BLOCK_ITEMS = 16, 512


def joined_items(items: np.ndarray, linked: np.ndarray) -> pa.Table:
    """(a, b): each item and the smallest one it is linked with, directly or through others here, where they differ."""
    np.fill_diagonal(linked, True)
    least = items.copy()
    while True:
        new = np.where(linked, least[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (new == least).all():
            return pa.table({"a": items[least != items], "b": least[least != items]})
        least = new


def _in_blocks(members: DataFrame, payload: DataFrame, compare: Callable[[pa.Table], pa.Table]) -> DataFrame:
    dealt = members.withColumn("blocks", F.expr(f"int(ceil(n / {BLOCK_ITEMS}))"))
    dealt = dealt.withColumn("own", F.expr("int(pmod(xxhash64(node), blocks))"))
    dealt = dealt.select("key", "node", "own", F.expr("explode(sequence(0, blocks - 1))").alias("other"))
    dealt = dealt.select("key", "node", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    return dealt.join(payload, "node").groupBy("key", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def linked_groups(keyed: DataFrame, payload: Callable[[DataFrame], DataFrame], likely: str,
                  confirm: Callable[[DataFrame], DataFrame], compare: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """(node, component) of every item that is linked with another.

    ``keyed`` holds (key, node): the buckets of each item; rows may repeat.
    ``payload`` gives, for a table of nodes, their traits and contents, one
    row each.  ``likely`` is a condition on the traits of x and y that every
    similar pair meets.  ``confirm`` takes rows with structs x and y and keeps
    those that are similar; ``compare`` does the same for all rows of a table
    and returns what ``joined_items`` does.
    """
    keyed = keyed.repartition("key")
    least = keyed.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    shared = reliable_checkpoint(keyed.join(least.select("key", "least"), "key").distinct())
    held = reliable_checkpoint(payload(shared.select("node").distinct()))
    x = held.select(F.col("node").alias("a"), F.struct(*held.columns).alias("x"))
    y = held.select(F.col("node").alias("b"), F.struct(*held.columns).alias("y"))
    similar = lambda pairs: confirm(pairs.join(x, "a").join(y, "b").where(likely)).select("a", "b")

    stars = shared.where("node != least").select(F.col("node").alias("a"), F.col("least").alias("b")).distinct()
    links = reliable_checkpoint(similar(stars))
    groups = connected_components(links, "a", "b")

    placed = shared.select("key", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = reliable_checkpoint(placed)
    mixed = placed.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("who"),
        F.min("component").alias("c0"), F.max("component").alias("c1")).where("c0 < c1")
    # Several buckets often hold the same items; one of them is enough.
    mixed = reliable_checkpoint(placed.join(mixed.groupBy("n", "who").agg(F.min("key").alias("key")).drop("who"), "key"))
    small = mixed.where(f"n <= {SMALL_BUCKET}")
    pairs = small.alias("s").join(small.alias("t"), F.expr("s.key = t.key AND s.component < t.component"))
    pairs = pairs.select(F.greatest("s.node", "t.node").alias("a"), F.least("s.node", "t.node").alias("b")).distinct()
    pairs = pairs.join(stars, ["a", "b"], "left_anti")
    crowded = mixed.where(f"n > {SMALL_BUCKET}").select("key", "node", "n")
    rest = reliable_checkpoint(similar(pairs).unionByName(_in_blocks(crowded, held, compare)))
    return connected_components(links.unionByName(rest), "a", "b")
