import pytest

from audiencekit.jobs import campaigns as J
from tests.conftest import data_root
from tests.helpers import compare_with_sql, duck, spark_rows

CASES = [
    (J.campaign_funnel, J.CAMPAIGN_FUNNEL_SQL),
    (J.campaign_pacing, J.CAMPAIGN_PACING_SQL),
    (J.channel_cost_efficiency, J.CHANNEL_COST_EFFICIENCY_SQL),
    (J.reach_frequency, J.REACH_FREQUENCY_SQL),
    (J.out_of_flight, J.OUT_OF_FLIGHT_SQL),
    (J.campaign_performance_by_segment, J.CAMPAIGN_PERFORMANCE_BY_SEGMENT_SQL),
    (J.time_to_conversion_stats, J.TIME_TO_CONVERSION_STATS_SQL),
    (J.audience_overlap, J.AUDIENCE_OVERLAP_SQL),
    (J.target_audience, J.TARGET_AUDIENCE_SQL),
    (J.multi_touch_attribution, J.MULTI_TOUCH_ATTRIBUTION_SQL),
    (J.attributed_revenue_by_campaign, J.ATTRIBUTED_REVENUE_BY_CAMPAIGN_SQL),
    (J.household_rollup, J.HOUSEHOLD_ROLLUP_SQL),
    (J.segment_demographics, J.SEGMENT_DEMOGRAPHICS_SQL),
    (J.incremental_reach_curve, J.INCREMENTAL_REACH_CURVE_SQL),
    (J.frequency_cap_violations, J.FREQUENCY_CAP_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_campaign_job_matches_sql(spark, job, sql, sf):
    root = data_root(sf)
    compare_with_sql(job(spark, root), duck(root), sql)


def test_credits_sum_to_one_per_conversion_and_model(spark):
    from pyspark.sql import functions as F
    df = J.multi_touch_attribution(spark, data_root("sf0.01"))
    sums = df.groupBy("response_id", "model").agg(F.sum("credit").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_approx_reach_within_tolerance(spark):
    root = data_root("sf0.01")
    got = {r[0]: (r[1], r[2]) for r in spark_rows(J.approx_campaign_reach(spark, root))}
    want = duck(root).execute(
        "SELECT campaign_id, count(DISTINCT individual_id), count(DISTINCT exposure_id) "
        "FROM campaign_exposures GROUP BY 1").fetchall()
    assert len(got) == len(want)
    for cid, reach, exposures in want:
        r, e = got[cid]
        assert e == exposures
        assert abs(r - reach) <= (0.05 * reach if reach >= 1000 else 50)
