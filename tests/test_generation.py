"""Laws of the generators: exact counts, bounds, shares, keys and
repeatability under another partitioning."""

import pytest
from pyspark.sql import functions as F

from audiencekit.jobs import generation as J
from audiencekit.plans import generate as G
from audiencekit.plans.params import GenerationParams, from_config, validate
from audiencekit.sources.tables import read_table
from tests.conftest import data_root

@pytest.fixture(scope="module")
def root():
    return data_root("sf0.01")


def shares(df, col):
    total = df.count()
    return {r[0]: r[1] / total for r in df.groupBy(col).count().collect()}


def assert_shares(df, col, weights, tol=0.10):
    got = shares(df, col)
    total = sum(weights.values())
    for k, w in weights.items():
        assert abs(got.get(k, 0.0) - w / total) < tol, (col, k, got.get(k), w)
    assert set(got) <= set(weights)


def no_nulls(df):
    row = df.select([F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]).collect()[0]
    return all(v == 0 for v in row)


def test_households(spark, root):
    df = J.gen_households(spark, root).cache()
    assert df.count() == 10_000
    assert df.select("household_id").distinct().count() == 10_000
    assert df.agg(F.min("household_id"), F.max("household_id")).collect()[0] == (1, 10_000)
    assert no_nulls(df)
    mean = df.agg(F.avg("household_size")).collect()[0][0]
    assert abs(mean - 2.55) <= 0.05
    assert df.where(~F.col("household_size").between(1, 10)).count() == 0
    p = GenerationParams()
    assert_shares(df, "income_bracket", p.income_weights)
    assert_shares(df, "housing_type", p.housing_weights)
    given = read_table(spark, root, "households").select("location_city", "location_state", "location_zip")
    assert df.join(given.distinct(), ["location_city", "location_state", "location_zip"],
                   "left_anti").count() == 0
    assert df.where(~F.col("location_state").rlike("^[A-Z]{2}$") | ~F.col("location_zip").rlike("^[0-9]{5}$")
                    ).count() == 0


def test_households_repeatable_and_seeded(spark, root):
    a = J.gen_households(spark, root)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = J.gen_households(spark, root)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    c = J.gen_households(spark, root, GenerationParams(seed=7))
    assert a.exceptAll(c).count() > 0


def test_households_by_market(spark, root):
    plain = J.gen_households(spark, root)
    df = J.gen_households_by_market(spark, root)
    weights = J.market_weights(read_table(spark, root, "households"))
    assert df.count() == 10_000
    assert_shares(df, "location_city", weights)
    others = [c for c in df.columns if c != "location_city"]
    assert df.select(others).exceptAll(plain.select(others)).count() == 0


def test_individuals(spark, root):
    hh = read_table(spark, root, "households").select("household_id", "household_size").distinct()
    df = J.gen_individuals(spark, root).cache()
    expected = hh.where(F.col("household_size").between(1, 10)).agg(F.sum("household_size")).collect()[0][0]
    assert df.count() == expected
    assert df.select("individual_id").distinct().count() == expected
    per = df.groupBy("household_id").count().join(hh, "household_id")
    assert per.where(F.col("count") != F.col("household_size")).count() == 0
    assert no_nulls(df)
    assert df.where(~F.col("age").between(18, 85)).count() == 0
    p = GenerationParams()
    assert_shares(df, "gender", p.gender_weights)
    assert_shares(df, "education", p.education_weights)
    assert_shares(df, "employment_status", p.employment_weights)


def test_identity_mappings(spark, root):
    import hashlib
    df = J.gen_identity_mappings(spark, root).cache()
    per = df.groupBy("individual_id").count()
    lo, hi, mean = per.agg(F.min("count"), F.max("count"), F.avg("count")).collect()[0]
    assert lo >= 2 and hi <= 15 and abs(mean - 4) <= 0.3
    assert df.select("mapping_id").distinct().count() == df.count()
    assert no_nulls(df)
    assert_shares(df, "identifier_type", GenerationParams().identifier_type_weights)
    r = df.limit(1).collect()[0]
    assert r.identifier_value == hashlib.md5(f"{r.mapping_id}42{r.identifier_type}".encode()).hexdigest()


def test_engagements(spark, root):
    df = J.gen_engagements(spark, root).cache()
    per = df.groupBy("individual_id").count()
    lo, hi, mean = per.agg(F.min("count"), F.max("count"), F.avg("count")).collect()[0]
    assert lo >= 30 and hi <= 70 and abs(mean - 50) <= 2
    people = read_table(spark, root, "individuals").select("individual_id").distinct().count()
    assert per.count() == people
    assert df.select("event_id").distinct().count() == df.count()
    as_of = 1711929600
    m = F.unix_timestamp("timestamp")
    assert df.where((m < as_of - 30 * 86400) | (m >= as_of)).count() == 0
    evening = df.where(F.hour("timestamp") >= 18).count() / df.count()
    assert abs(evening - 0.625) <= 0.05
    views = df.where(F.col("engagement_type") == "view")
    assert views.where(~F.col("duration_seconds").between(10, 3600)).count() == 0
    assert df.where((F.col("engagement_type") != "view") & F.col("duration_seconds").isNotNull()).count() == 0
    assert df.where(~F.col("content_id").rlike("^content_[0-9]{10}$")).count() == 0
    assert df.select("content_id").distinct().count() <= min(100_000, df.count() // 10)
    p = GenerationParams()
    assert_shares(df, "engagement_type", p.event_type_weights)
    assert_shares(df, "content_category", p.category_weights)
    assert_shares(df, "device_type", p.device_weights)
    assert df.where(F.col("session_id").isNotNull()).count() == 0


def test_engagements_with_preferences(spark, root):
    plain = J.gen_engagements(spark, root)
    df = J.gen_engagements_with_preferences(spark, root)
    others = [c for c in df.columns if c != "content_category"]
    assert df.select(others).exceptAll(plain.select(others)).count() == 0
    prefs = G.preferred_categories(read_table(spark, root, "individuals"),
                                   read_table(spark, root, "content_engagements"))
    j = df.join(prefs, "individual_id")
    weights = GenerationParams().category_weights
    for cat, share in j.groupBy("preferred_category").agg(
            F.avg((F.col("content_category") == F.col("preferred_category")).cast("double"))).collect():
        if j.where(F.col("preferred_category") == cat).count() > 2000:
            assert abs(share - (0.7 + 0.3 * weights.get(cat, 0.0))) <= 0.05


def test_campaigns(spark, root):
    df = J.gen_campaigns(spark, root).cache()
    c = read_table(spark, root, "campaigns").select("campaign_id").distinct().count()
    assert df.count() == c and no_nulls(df)
    for r in df.collect():
        assert r.campaign_name.endswith(f" Campaign {r.campaign_id}")
        assert 14 <= (r.end_date - r.start_date).days <= 90
        assert 1 <= len(r.channels) <= 3 and len(set(r.channels)) == len(r.channels)
        assert 1 <= len(r.target_segment) <= 2
        assert r.budget % 1000 == 0 and 10_000 <= r.budget <= 500_000


def test_exposures(spark, root):
    df = J.gen_exposures(spark, root).cache()
    assert df.select("exposure_id").distinct().count() == df.count()
    assert df.groupBy("individual_id", "campaign_id").count().where(F.col("count") > 1).count() == 0
    camp = read_table(spark, root, "campaigns")
    j = df.join(camp.select("campaign_id", "start_date", "end_date", "channels"), "campaign_id")
    assert j.where((F.col("exposure_timestamp") < F.col("start_date").cast("timestamp"))
                   | (F.col("exposure_timestamp") >= F.date_add("end_date", 1).cast("timestamp"))).count() == 0
    assert j.where(F.col("end_date") < F.col("start_date")).count() == 0
    assert df.where(~F.col("frequency").between(1, 10)).count() == 0
    assert df.where(F.col("cost").isNull()).count() == 0


def test_responses_and_outcomes(spark, root):
    df = J.gen_responses(spark, root).cache()
    assert df.select("response_id").distinct().count() == df.count()
    assert df.where(F.col("response_timestamp") < F.col("exposure_timestamp")).count() == 0
    diff = (F.unix_micros("response_timestamp") - F.unix_micros("exposure_timestamp")) / 3.6e9
    assert df.where(F.abs(F.col("time_to_conversion_hours") - diff) > 1e-9).count() == 0
    conv = df.where(F.col("response_type") == "conversion")
    assert conv.where(~F.col("value").between(10, 500)).count() == 0
    assert df.where((F.col("response_type") != "conversion") & F.col("value").isNotNull()).count() == 0
    om = J.outcome_metrics(spark, root)
    n = read_table(spark, root, "response_events").select("response_id").distinct().count()
    assert om.count() == n and om.select("outcome_id").distinct().count() == n
    assert om.where(~F.col("engagement_score").between(0, 1) | ~F.col("attribution_weight").between(0, 1)).count() == 0


def test_outcome_boundaries(spark):
    rows = [(1, 1, "conversion", 24.0, 100.0), (2, 1, "engagement", 48.0, None),
            (3, 1, "click", 120.0, None), (4, 1, "visit", 121.0, None)]
    df = spark.createDataFrame(rows, "response_id long, campaign_id long, response_type string, "
                                     "time_to_conversion_hours double, value double")
    df = df.withColumn("value", F.col("value").cast("decimal(10,2)"))
    got = {r.response_id: (r.conversion_status, r.revenue, round(r.engagement_score, 2))
           for r in G.outcome_metrics(df, GenerationParams()).collect()}
    assert got[1] == ("converted", 100, 1.0)
    assert got[2] == ("engaged", None, 0.63)
    assert got[3] == ("engaged", None, 0.28)
    assert got[4] == ("no_action", None, 0.1)


@pytest.mark.parametrize("shape", ["normal", "power_law", "exponential"])
def test_fan_out_shapes(spark, shape):
    people = spark.range(1, 20_001).select(F.col("id").alias("individual_id"))
    df = G.fan_out_counts(people, GenerationParams(), shape).cache()
    mean = df.agg(F.avg("child_count")).collect()[0][0]
    assert abs(mean - 50) <= 2.5
    assert df.where(~F.col("child_count").between(1, 5000)).count() == 0
    if shape == "power_law":
        tail = df.where(F.col("child_count") > 150).count() / df.count()
        assert abs(tail - 0.2 ** 2.5) <= 0.2 * 0.2 ** 2.5


def test_time_seasonal_months(spark):
    ev = spark.range(1, 200_001).select(F.col("id").alias("event_id"))
    p = GenerationParams()
    df = G.time_seasonal(ev, p)
    first, cum = G.seasonal_day_weights(p, 365)
    import datetime as dt
    expected = {}
    prev = 0.0
    for i, c in enumerate(cum):
        d = dt.date(1970, 1, 1) + dt.timedelta(days=first + i)
        expected[(d.year, d.month)] = expected.get((d.year, d.month), 0.0) + c - prev
        prev = c
    got = {(r[0], r[1]): r[2] / 200_000 for r in df.groupBy(F.year("timestamp"), F.month("timestamp")).count().collect()}
    for k, v in expected.items():
        assert abs(got.get(k, 0) - v) <= 0.05 * v


def test_correlated_income(spark, root):
    df = J.correlated_income(spark, root)
    ind = read_table(spark, root, "individuals").select("individual_id", "employment_status").distinct()
    j = df.join(ind, "individual_id")
    assert df.count() == ind.count()
    assert j.where(F.lower(F.trim("employment_status")).isin("student", "unemployed")
                   & F.col("income_individual").isNotNull()).count() == 0
    assert df.where(F.col("income_individual") < 0).count() == 0
    people = spark.range(1, 40_001).select(F.col("id").alias("individual_id"), F.lit(30).alias("age"),
                                           F.lit("Bachelor").alias("education"),
                                           F.lit("Retired").alias("employment_status"))
    big = G.correlated_income(people, GenerationParams())
    base = 25000 * (1 + 0.2 * 4) * (1 + 0.02 * 12)
    med = big.select((F.col("income_individual") / base).alias("r")).agg(F.median("r")).collect()[0][0]
    assert abs(float(med) - 1) <= 0.05


def test_identifier_lifecycle(spark, root):
    df = J.identifier_lifecycle(spark, root).cache()
    n = read_table(spark, root, "identity_mappings").select("mapping_id").distinct().count()
    assert df.count() == n
    assert df.where(F.col("first_seen") > F.col("last_seen")).count() == 0
    prim = df.groupBy("individual_id").agg(F.count_if("is_primary").alias("k"))
    assert prim.where(F.col("k") != 1).count() == 0
    as_of = 1711929600
    assert df.where(F.col("active") != (F.unix_timestamp("last_seen") >= as_of - 90 * 86400)).count() == 0


def test_config_validation():
    with pytest.raises(ValueError):
        validate(GenerationParams(num_households=0))
    with pytest.raises(ValueError):
        validate(GenerationParams(income_weights={"<30K": 0.5, "30-60K": 0.4}))
    with pytest.raises(ValueError):
        validate(GenerationParams(age_min=17))
    p = from_config({"exposure_rate": 0.5, "events_per_person": 20})
    assert p.reach == 0.5 and p.events_mean == 20


@pytest.mark.parametrize("pattern", ["uniform", "weekly", "seasonal"])
def test_event_time_patterns(spark, pattern):
    people = spark.range(1, 3001).select((F.col("id") * 16).alias("individual_id"))
    p = GenerationParams(temporal_pattern=pattern, time_period_days=28)
    df = G.gen_engagements(people, p)
    as_of = 1711929600
    m = F.unix_timestamp("timestamp")
    assert df.where((m < as_of - 28 * 86400) | (m >= as_of)).count() == 0
    if pattern == "weekly":
        weekend = df.where(F.dayofweek("timestamp").isin(1, 7)).count() / df.count()
        assert abs(weekend - 0.4) <= 0.02
    if pattern == "uniform":
        days = df.groupBy(F.to_date("timestamp")).count().collect()
        assert len(days) in (28, 29)


def test_range_filter_keeps_bounds(spark):
    from audiencekit.operators.audits import range_filter
    df = spark.createDataFrame([(v,) for v in (0, 1, 5, 10, 11, None)], "v int")
    assert sorted(r.v for r in range_filter(df, "v", 1, 10).collect()) == [1, 5, 10]


def test_chain_repeatable_under_other_partitioning(spark, root):
    """People, links, events, exposures and responses come out the same with
    a different number of input partitions and shuffle partitions."""
    from audiencekit.plans.dataset import same_rows

    def chain(parts):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        p = GenerationParams(num_households=400)
        hh = G.gen_households(spark, G.valid_places(read_table(spark, root, "households")), p).repartition(parts)
        ind = G.gen_individuals(hh, p)
        ev = G.gen_engagements(ind.repartition(parts), p)
        seg = ind.select("individual_id", F.lit("Sports Fan").alias("segment_primary"))
        ex = G.gen_exposures(seg, read_table(spark, root, "campaigns"), p.with_(targeting="all"))
        props = ind.select("individual_id", F.lit(0.5).alias("propensity_to_convert"))
        rs = G.gen_responses(ex, props, p)
        return [df.cache() for df in (hh, ind, G.gen_identity_mappings(ind, p), ev, ex, rs)]

    try:
        a = chain(3)
        b = chain(11)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for x, y in zip(a, b):
        assert x.count() == y.count() and same_rows(x, y)
    assert b[4].count() > 0 and b[5].count() > 0
