"""Identity resolution over cross-device identifier links.

Identifier keys are (type, value), each trimmed and lower-cased.  Owners of a
key come from one hash aggregate per key; raw signals join to that table by
key (AQE splits a key that carries many signals).  Identity clusters are the
connected components of people linked by shared keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.functions import labels as LB
from audiencekit.operators.components import connected_components
from audiencekit.operators.sizing import reliable_checkpoint
from audiencekit.sources.canonical import responses_once


def identifier_key(df: DataFrame) -> DataFrame:
    return df.withColumn("k_type", LB.folded("identifier_type")).withColumn("k_value", LB.folded("identifier_value"))


def person_keys(mappings: DataFrame) -> DataFrame:
    """Distinct (individual_id, k_type, k_value) links."""
    return (identifier_key(mappings).where(F.col("individual_id").isNotNull())
            .select("individual_id", "k_type", "k_value").distinct())


def resolve_identity(signals: DataFrame, mappings: DataFrame) -> DataFrame:
    """Owner of each raw signal's identifier: matched, ambiguous or unmatched."""
    owners = person_keys(mappings).groupBy("k_type", "k_value").agg(
        F.count(F.lit(1)).alias("owners"), F.min("individual_id").alias("owner"))
    s = identifier_key(signals).select("signal_id", "k_type", "k_value")
    j = s.join(owners, ["k_type", "k_value"], "left")
    n = F.coalesce(F.col("owners"), F.lit(0))
    status = F.when(n == 1, F.lit("matched")).when(n > 1, F.lit("ambiguous")).otherwise(F.lit("unmatched"))
    return j.select("signal_id", F.when(n == 1, F.col("owner")).alias("individual_id"),
                    status.alias("match_status"), n.cast("int").alias("owners"))


def converter_devices(responses: DataFrame, mappings: DataFrame, signals: DataFrame) -> DataFrame:
    """Signals per identifier owned by each converter, zeros included."""
    converters = (responses_once(responses, ["individual_id", "response_type"])
                  .where(LB.is_conversion("response_type") & F.col("individual_id").isNotNull())
                  .select("individual_id").distinct())
    keys = person_keys(mappings).join(converters, "individual_id", "left_semi")
    counts = identifier_key(signals).groupBy("k_type", "k_value").agg(F.count(F.lit(1)).alias("signal_count"))
    j = keys.join(counts, ["k_type", "k_value"], "left")
    return j.select("individual_id", F.col("k_type").alias("identifier_type"),
                    F.col("k_value").alias("identifier_value"),
                    F.coalesce(F.col("signal_count"), F.lit(0)).alias("signal_count"))


def identity_clusters(mappings: DataFrame) -> DataFrame:
    """Connected components of people sharing an identifier key.

    cluster_id is the smallest individual_id of the component.  The owners of
    a key are linked with its smallest owner only, so a key shared by many
    people gives one edge per owner.
    """
    links = reliable_checkpoint(person_keys(mappings))
    least = links.groupBy("k_type", "k_value").agg(F.min("individual_id").alias("least"))
    edges = links.join(least, ["k_type", "k_value"]).where("individual_id != least")
    found = connected_components(edges, "individual_id", "least").withColumnRenamed("node", "individual_id")
    labels = links.select("individual_id").distinct().join(found, "individual_id", "left").select(
        "individual_id", F.coalesce("component", "individual_id").alias("cluster_id"))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("individual_id", "cluster_id", "cluster_size")


def cluster_size_distribution(clusters: DataFrame) -> DataFrame:
    """Clusters and people per cluster size, from ``identity_clusters`` output."""
    sizes = clusters.select("cluster_id", "cluster_size").distinct()
    return sizes.groupBy("cluster_size").agg(
        F.count(F.lit(1)).alias("clusters"), F.sum("cluster_size").cast("long").alias("people"))
