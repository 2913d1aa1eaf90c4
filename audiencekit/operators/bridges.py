"""Identifiers that alone hold an identity cluster together.

People and identifiers form a graph in which a link joins a person to each of
their identifiers.  Every cluster gets a spanning tree, grown level by level
from its smallest person, and every person and identifier knows its path from
there.  Without an identifier, the people below it in the tree fall off unless
a link outside the tree leads around it.  Where the paths of a link's two ends
part tells which identifiers it leads around, so all identifiers are judged at
once, from sums and minima over the tree.

Levels, and the lengths of paths, follow from how many steps apart the people
of a cluster are, not from how many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.operators.components import connected_components
from audiencekit.operators.identity import identity_clusters, person_keys
from audiencekit.operators.sizing import reliable_checkpoint


def _next_level(level: DataFrame, links: DataFrame, here: str, there: str, before: DataFrame | None) -> DataFrame:
    """Paths to all ``there`` ends next to a level, except those of the level before, which are the only known ones."""
    reached = level.join(links, here)
    if before is not None:
        reached = reached.join(before.select(there), there, "left_anti")
    nearest = reached.groupBy(there).agg(F.min("path").alias("path"))
    return reliable_checkpoint(nearest.withColumn("path", F.concat("path", F.array(there))))


def tree_paths(roots: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(person, path) and (key, path) of all that ``roots`` (person) reach over ``links`` (person, key).

    Paths start with the root and alternate between persons and keys.
    """
    people = [reliable_checkpoint(roots.select("person", F.array("person").alias("path")))]
    keys: list[DataFrame] = []
    while people[-1].limit(1).count():
        keys.append(_next_level(people[-1], links, "person", "key", keys[-1] if keys else None))
        people.append(_next_level(keys[-1], links, "key", "person", people[-1]))
    return _together(people), _together(keys) if keys else links.select("key", F.array("person").alias("path")).limit(0)


def _together(levels: list[DataFrame]) -> DataFrame:
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return reliable_checkpoint(out)


def identity_bridges(mappings: DataFrame) -> DataFrame:
    """Identifier keys without which the people of their cluster are no longer connected.

    One row per such key: the key, its cluster, owners (people who have it),
    parts (connected groups left without it) and largest_part (people in the
    largest).  Repeated links change nothing.
    """
    clusters = reliable_checkpoint(identity_clusters(mappings).where("cluster_size > 1"))
    links = person_keys(mappings).where("k_type IS NOT NULL AND k_value IS NOT NULL")
    shared = links.groupBy("k_type", "k_value").agg(F.count(F.lit(1)).alias("owners")).where("owners > 1")
    shared = reliable_checkpoint(shared.withColumn("key", F.monotonically_increasing_id()))
    links = reliable_checkpoint(links.join(shared, ["k_type", "k_value"]).select(F.col("individual_id").alias("person"), "key"))
    people, keys = tree_paths(clusters.select(F.col("cluster_id").alias("person")).distinct(), links)

    # Positions up to which the two ends of each link share their path; a tree link shares all but its last step.
    ends = links.join(people.withColumnRenamed("path", "p"), "person").join(keys.withColumnRenamed("path", "k"), "key")
    ends = ends.where("abs(size(p) - size(k)) != 1 OR slice(greatest(p, k), 1, least(size(p), size(k))) != least(p, k)")
    ends = reliable_checkpoint(ends.withColumn("common", F.expr("size(filter(zip_with(p, k, (x, y) -> x <=> y), same -> same))")))
    around = ends.groupBy("person").agg(F.min("common").alias("common"))
    around_keys = ends.groupBy("key").agg(F.min("common").alias("common"))

    # Keys stand at the odd positions of a path, counted from 0, each followed by a person below it.
    nodes = people.join(around, "person", "left").select("path", "common", F.lit(1).alias("people")).unionByName(
        keys.join(around_keys, "key", "left").select("path", "common", F.lit(0).alias("people")))
    below = nodes.where("size(path) > 2").withColumn("at", F.explode(F.expr("sequence(2, size(path) - 1, 2)")))
    below = below.groupBy(F.expr("path[at]").alias("person")).agg(
        F.min(F.expr("path[at - 1]")).alias("key"), F.sum("people").alias("people"),
        F.max(F.expr("coalesce(common < at, false)")).alias("held"))
    # Links between people below the same key keep those together, though not with the rest.
    beside = ends.where("common % 2 = 0 AND common < least(size(p), size(k))").selectExpr("p[common] AS a", "k[common] AS b").distinct()
    groups = connected_components(beside, "a", "b").withColumnRenamed("node", "person")
    lost = below.join(groups, "person", "left").groupBy("key", F.coalesce("component", "person").alias("part")).agg(
        F.sum("people").alias("people"), F.max("held").alias("held")).where("NOT held")
    lost = lost.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.sum("people").alias("people"), F.max("people").alias("most"))
    sizes = clusters.select("cluster_id", "cluster_size").distinct()
    return lost.join(keys.select("key", F.expr("path[0]").alias("cluster_id")), "key").join(sizes, "cluster_id").join(shared, "key").select(
        F.col("k_type").alias("identifier_type"), F.col("k_value").alias("identifier_value"), "cluster_id", "cluster_size", "owners",
        (F.col("n") + 1).alias("parts"), F.greatest("most", F.col("cluster_size") - F.col("people")).alias("largest_part"))
