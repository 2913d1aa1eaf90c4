"""Hand-worked profile and outcome cases on small rows built here.

Four people; person 4 has no events.  Expected values are worked out by hand
from the documented rules (ties go to the smaller value, counts descending)."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from audiencekit.operators import profiles as P

EVENTS = [
    (1, 1, "2024-01-01 08:00:00", "Sports", "mobile"),
    (2, 1, "2024-01-01 20:00:00", "Sports", "ctv"),
    (3, 1, "2024-01-02 20:30:00", "News", "ctv"),
    (4, 1, "2024-01-02 21:00:00", "Technology", "ctv"),
    (5, 1, "2024-01-03 08:00:00", "Finance", "mobile"),
    (6, 2, "2024-01-05 23:00:00", "Finance", "desktop"),
    (7, 3, "2024-01-01 07:00:00", "Education", "tablet"),
    (8, 3, "2024-01-11 07:00:00", "Education", "desktop"),
    # a redelivered copy arriving later, and a row with an unknown category and device
    (8, 3, "2024-01-11 07:00:00", "education ", "DESKTOP"),
]


@pytest.fixture(scope="module")
def frames(spark):
    rows = []
    for i, (eid, pid, ts, cat, dev) in enumerate(EVENTS):
        rows.append((eid, pid, "content_0000000001", datetime.fromisoformat(ts), "view", 60, cat, dev, None,
                     datetime.fromisoformat(ts).replace(minute=59, second=i)))
    events = spark.createDataFrame(rows, "event_id long, individual_id long, content_id string, timestamp timestamp, "
                                         "engagement_type string, duration_seconds int, content_category string, "
                                         "device_type string, session_id string, ingested_at timestamp")
    people = spark.createDataFrame([(i, 1) for i in (1, 2, 3, 4)], "individual_id long, household_id long")
    return people, events


def test_viewership(frames):
    people, events = frames
    got = {r.individual_id: r for r in P.viewership_patterns(people, events).collect()}
    assert got[1].total_engagements == 5 and got[1].frequency_daily_avg == pytest.approx(5 / (48 / 24))
    assert got[1].preferred_categories == ["Sports", "Finance", "News"]
    assert got[1].preferred_device == "ctv" and got[1].peak_hour == 8
    assert got[2].preferred_categories == ["Finance"] and got[2].peak_hour == 23
    assert got[3].total_engagements == 2 and got[3].frequency_daily_avg == pytest.approx(0.2)
    assert got[3].preferred_device == "desktop" and got[3].peak_hour == 7
    assert got[4].total_engagements == 0 and got[4].preferred_categories == ["General"]
    assert got[4].preferred_device == "mobile" and got[4].peak_hour == 20
    assert got[4].recency_last_engagement == datetime(2024, 4, 1)


def test_attributes(frames):
    people, events = frames
    got = {r.individual_id: r for r in P.audience_attributes(people, events).collect()}
    assert (got[1].behavioral_classification, got[1].segment_primary) == ("Moderate User", "Sports Fan")
    assert got[1].segment_secondary == ["Finance", "News"]
    assert got[1].affinity_scores == pytest.approx({"Sports": 0.4, "Finance": 0.2, "News": 0.2, "Technology": 0.2})
    assert (got[2].behavioral_classification, got[2].segment_primary, got[2].segment_secondary) == \
        ("Light User", "Finance", None)
    assert (got[3].behavioral_classification, got[3].segment_primary) == ("Churned", "Learner")
    assert (got[4].behavioral_classification, got[4].segment_primary) == ("Churned", "Casual User")
    assert got[4].affinity_scores == {"General": 1.0}
    lo, hi = P.PROPENSITY_BANDS["Moderate User"]
    assert lo <= got[1].propensity_to_convert <= hi
    assert float(got[1].lifetime_value_estimate) == pytest.approx(round(5 * got[1].propensity_to_convert * 2.5, 2))


def test_tier_thresholds_are_inclusive(spark):
    df = spark.createDataFrame([(10.0,), (9.999,), (2.0,), (0.5,), (0.4999,)], "f double")
    got = [r[0] for r in df.select(P.behavior_tier(F.col("f"))).collect()]
    assert got == ["Heavy User", "Moderate User", "Moderate User", "Light User", "Churned"]
