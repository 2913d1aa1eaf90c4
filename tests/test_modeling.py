import datetime as dt

from pyspark.sql import Observation
from pyspark.sql import functions as F

from audiencekit.jobs import campaigns as J
from audiencekit.operators import modeling as M
from audiencekit.operators.profiles import person_profiles
from audiencekit.sources.tables import RAW_SCHEMAS, read_table
from tests.conftest import data_root


def _auc(rows):
    pos = [p for p, y in rows if y == 1]
    neg = [p for p, y in rows if y == 0]
    wins = 0.0
    neg_sorted = sorted(neg)
    import bisect
    for p in pos:
        lo = bisect.bisect_left(neg_sorted, p)
        hi = bisect.bisect_right(neg_sorted, p)
        wins += lo + 0.5 * (hi - lo)
    return wins / (len(pos) * len(neg))


def test_propensity_model_holdout_quality(spark):
    root = data_root("sf0.1")
    seen = Observation("rows")  # from now on the session can't be sent to tasks
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    scores = J.response_propensity_model(spark, root)
    ex = read_table(spark, root, "campaign_exposures").select("exposure_id", "frequency").distinct()
    labels = read_table(spark, root, "response_events").where(F.col("exposure_id").isNotNull()).select(
        "exposure_id").distinct().withColumn("y", F.lit(1))
    j = scores.join(ex, "exposure_id").join(labels, "exposure_id", "left").fillna(0, ["y"])
    assert scores.count() == ex.select("exposure_id").distinct().count()
    assert j.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    hold = j.where(F.pmod("exposure_id", 5) == 0).cache()
    mean_p, rate = hold.agg(F.avg("probability"), F.avg("y")).collect()[0]
    assert abs(mean_p - rate) <= 0.10 * rate
    assert _auc([(r.probability, r.y) for r in hold.select("probability", "y").collect()]) > 0.5
    for f, n, mp, r in hold.groupBy("frequency").agg(F.count("*"), F.avg("probability"), F.avg("y")).collect():
        if n >= 1000:
            assert abs(mp - r) <= 0.25 * r


def test_lookalikes_are_unexposed_and_ranked(spark):
    root = data_root("sf0.01")
    df = J.lookalike_audience(spark, root).cache()
    ex = read_table(spark, root, "campaign_exposures").select("campaign_id", "individual_id").distinct()
    assert df.join(ex, ["campaign_id", "individual_id"]).count() == 0
    assert df.groupBy("campaign_id").agg(F.max("rank").alias("m"), F.count("*").alias("n")).where(
        (F.col("m") != F.col("n")) | (F.col("n") > 100)).count() == 0


def test_lookalikes_are_the_best_of_all_people(spark):
    people, campaigns, k = range(1, 401), (1, 2), 7
    mix = {p: [("News", p % 4), ("Sports", p % 3), ("Finance", 1)] for p in people}
    events = [(p, c) for p in people for c, n in mix[p] for _ in range(n)]
    at = dt.datetime(2024, 1, 1)
    individuals = spark.createDataFrame([(p, 1, 30, "female", None, None, None, at) for p in people],
                                        RAW_SCHEMAS["individuals"])
    engagements = spark.createDataFrame(
        [(e, p, "content_1", at, "view", 5, c, "tablet", None, at) for e, (p, c) in enumerate(events)],
        RAW_SCHEMAS["content_engagements"])
    exposed = {(c, p) for c in campaigns for p in people if p % 5 == c or p == 10 + c}
    exposures = spark.createDataFrame([(e, p, c) for e, (c, p) in enumerate(sorted(exposed))],
                                      "exposure_id long, individual_id long, campaign_id long")
    converters = {c: 10 + c for c in campaigns}
    responses = spark.createDataFrame([(c, p, c, "conversion") for c, p in converters.items()],
                                      "response_id long, individual_id long, campaign_id long, response_type string")
    found = M.lookalike_audience(exposures, responses, individuals, engagements, k)

    segment = {r.individual_id: r.segment_primary for r in person_profiles(individuals, engagements).collect()}
    share = {p: {c: n / sum(m for _, m in mix[p]) for c, n in mix[p]} for p in people}
    expected = []
    for c, model in converters.items():
        scores = sorted((-round(sum(share[p][x] * share[model][x] for x in share[p]), 9), p) for p in people
                        if segment[p] == segment[model] and (c, p) not in exposed)
        assert len(scores) > 2 * k
        expected += [(c, rank, p) for rank, (_, p) in enumerate(scores[:k], start=1)]
    assert sorted((r.campaign_id, r.rank, r.individual_id) for r in found.collect()) == expected
    # Leaving out the exposed must not move every pair of a person and a campaign.
    assert "LeftAnti" not in found._jdf.queryExecution().optimizedPlan().toString()
