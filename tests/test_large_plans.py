"""Generators with more cities and campaigns than a few."""

import datetime as dt
import time

from pyspark.sql import functions as F

from audiencekit.functions.draws import uniform, weighted_choice, weighted_lookup
from audiencekit.plans import generate as G
from audiencekit.plans.params import GenerationParams


def test_lookup_draws_the_same_labels_as_the_choice(spark):
    rows = spark.range(5000).withColumn("other", F.lit(1))
    for weights in ({"a": 1.0}, {"a": 0.5, "b": 0.25, "c": 0.25}, {"rare": 0.001, "x": 0.0, "often": 0.9, "some": 0.099}):
        u = uniform(1, "city", "id")
        found = weighted_lookup(rows, u, weights, "label").withColumn("same", F.col("label") == weighted_choice(u, weights))
        assert found.count() == 5000 and found.where("NOT same").count() == 0


def test_households_in_twenty_thousand_cities(spark):
    places = spark.createDataFrame([(0, "x", "TX", "73301"), (1, "y", "NY", "10001")],
                                   "place_idx long, location_city string, location_state string, location_zip string")
    cities = {f"city {i}": 1 / 20_000 for i in range(20_000)}
    start = time.perf_counter()
    found = G.gen_households(spark, places, GenerationParams(num_households=50_000, location_distribution=cities))
    homes, distinct = found.agg(F.count("location_city"), F.count_distinct("location_city")).first()
    assert homes == 50_000 and 18_000 < distinct <= 20_000
    assert time.perf_counter() - start < 120


def test_exposures_of_large_plans_and_ids(spark):
    day = dt.date(2024, 1, 1)
    schema = "campaign_id long, start_date date, end_date date, target_segment array<string>, channels array<string>"
    people = spark.createDataFrame([(1, "Learner"), (2, "Learner"), (3, "Finance")], "individual_id long, segment_primary string")
    for targeting, pairs in (("all", 3 * 12_000), ("segment", 2 * 12_000)):
        plan = spark.createDataFrame([((1 << 50) + 7 * i, day, day, ["learner "], ["Email"]) for i in range(12_000)], schema)
        found = G.gen_exposures(people, plan, GenerationParams(targeting=targeting, reach=0.3))
        rows, ids, distinct_pairs = found.agg(F.count("*"), F.count_distinct("exposure_id"), F.count_distinct("individual_id", "campaign_id")).first()
        assert rows == ids == distinct_pairs and abs(rows / pairs - 0.3) < 0.02
    assert G.gen_exposures(people, plan.limit(0), GenerationParams(targeting="all")).count() == 0
