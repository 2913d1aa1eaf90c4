"""Jobs on inputs beyond what the given tables hold: long chains, many campaigns and cities, uneven partitions."""

import pytest
from pyspark.sql import functions as F

from audiencekit.jobs.generation import market_weights
from audiencekit.operators import components
from audiencekit.operators.components import connected_components
from audiencekit.operators.identity import identity_clusters
from audiencekit.plans import generate as G
from audiencekit.plans.dataset import generate_dataset
from audiencekit.plans.params import GenerationParams, from_config, validate
from audiencekit.sinks import writers as W

HOUSEHOLDS = "household_id bigint, location_city string, location_state string, location_zip string"


def test_long_chain_is_one_cluster_in_few_rounds(spark, monkeypatch):
    rounds = []
    fingerprint = components._fingerprint
    monkeypatch.setattr(components, "_fingerprint", lambda edges: rounds.append(1) or fingerprint(edges))
    # Neighbours share a cookie, and ids fall along the chain.
    links = [(500 - k, "cookie_id", f"c{k + d}") for k in range(500) for d in (0, 1)] + [(900, "cookie_id", "alone")]
    found = identity_clusters(spark.createDataFrame(links, "individual_id bigint, identifier_type string, identifier_value string"))
    assert {(r.cluster_id, r.cluster_size) for r in found.collect()} == {(1, 500), (900, 1)}
    assert len(rounds) <= 14


def test_components_of_no_edges(spark):
    edges = spark.createDataFrame([(1, 1), (None, 2)], "a bigint, b bigint")
    assert connected_components(edges, "a", "b").count() == 0


def test_append_to_partitioned_table(spark, scratch):
    rows = spark.range(10).select(F.col("id"), (F.col("id") % 2).alias("part"), F.lit("x").alias("note"))
    for mode in ("overwrite", "append"):
        W.write_table(rows, "growth", "parted", f"{scratch}/growth_parted", mode, ["part"])
    assert {tuple(r) for r in spark.table("growth.parted").groupBy("part").count().collect()} == {(0, 10), (1, 10)}


@pytest.mark.parametrize("rows,target", [(10_007, 100), (0, 5), (40, 1000)])
def test_compaction_of_uneven_partitions(spark, scratch, rows, target):
    uneven = spark.range(rows).repartition(7, (F.col("id") > rows * 0.9)).union(spark.range(rows, rows + 3))
    location = f"{scratch}/compacted_{rows}"
    W.write_compacted(uneven, location, target_rows=target)
    sizes = [r["count"] for r in spark.read.parquet(location).groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == rows + 3 and max(sizes) <= target and len(sizes) == -(-(rows + 3) // target)


def test_more_than_a_thousand_campaigns(spark):
    assert G.gen_campaigns(spark, validate(GenerationParams(num_campaigns=1001))).count() == 1001


def test_every_city_is_a_market(spark):
    rows = [(k, f"City {k % 9} ", "TX", "75001") for k in range(18)] + [(0, "City 0 ", "TX", "75002"), (99, "Nowhere", "xx", "1")]
    weights = market_weights(spark.createDataFrame(rows, HOUSEHOLDS))
    assert weights == pytest.approx({f"City {k}": 1 / 9 for k in range(9)})


def test_events_are_made_in_many_tasks(spark):
    people = spark.range(4000).select(F.col("id").alias("individual_id"))
    sizes = G.gen_engagements(people, GenerationParams()).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) >= 8 and max(r["count"] for r in sizes) < 60_000


def test_sectioned_config():
    p = validate(from_config({
        "seed": 7, "catalog_name": "main",
        "household_config": {"num_households": 500, "size_distribution": {"mean": 3, "std_dev": 1}, "location_distribution": {}},
        "demographics_config": {"age_range": {"min": 20, "max": 70}},
        "engagement_config": {"num_events_per_person": {"min": 10, "max": 30}, "duration_range": {"min": 5, "max": 60}},
        "campaign_config": {"num_campaigns": 3, "channels": ["email"], "campaign_duration_days": {"min": 7, "max": 9}, "conversion_rate": 0.2},
    }))
    assert (p.seed, p.num_households, p.size_mean, p.age_min, p.age_max) == (7, 500, 3, 20, 70)
    assert (p.events_mean, p.events_std, p.duration_max, p.campaign_max_days, p.channels) == (20, 10, 60, 9, ("email",))
    assert p.response_type_weights["conversion"] == 0.2 and sum(p.response_type_weights.values()) == pytest.approx(1)
    for wrong in ({"num_housholds": 5}, {"age_range": {"least": 3}}):
        with pytest.raises(ValueError, match="unknown"):
            from_config(wrong)


def test_killed_rerun_shows_no_success(spark, scratch, monkeypatch):
    location = f"{scratch}/killed_rerun"
    places = spark.createDataFrame([(1, "Austin", "TX", "75001")], HOUSEHOLDS)
    p = GenerationParams(num_households=20, num_campaigns=2)
    assert {r["status"] for r in generate_dataset(spark, places, p, location).collect()} == {"written"}

    def killed(*_):
        raise KeyboardInterrupt  # stands for the end of the process: nothing after it runs

    monkeypatch.setattr(G, "gen_individuals", killed)
    with pytest.raises(KeyboardInterrupt):
        generate_dataset(spark, places, p, location)
    assert {r["status"] for r in spark.read.parquet(f"{location}/_run").collect()} == {"running"}
