"""Timelines, rolling frequency caps and campaign lift over the raw tables under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audiencekit.jobs.sqlparts import EVENTS_ONCE, EXPOSURES_ONCE, PEOPLE, PERSON_EVENTS, PROFILE, RESPONSES_ONCE
from audiencekit.operators import journeys as J
from audiencekit.sources.tables import read_table


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in names]


def frequency_cap_rolling(spark: SparkSession, root: str) -> DataFrame:
    """People shown a campaign more than 10 times within any 24 hours."""
    return J.frequency_cap_rolling(*_tables(spark, root, "campaign_exposures"))


FREQUENCY_CAP_ROLLING_SQL = f"""
WITH {EXPOSURES_ONCE},
h AS (SELECT campaign_id, individual_id, exposure_timestamp,
             sum(greatest(frequency, 0)) OVER (PARTITION BY campaign_id, individual_id ORDER BY epoch_us(exposure_timestamp)
                                               RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW) AS held
      FROM exposures_once)
SELECT campaign_id, individual_id, max(held) AS peak_impressions, min(exposure_timestamp) AS first_exceeded_at
FROM h WHERE held > 10 GROUP BY 1, 2
"""


def campaign_lift(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign: converters among exposed people beyond what similar unexposed people suggest."""
    return J.campaign_lift(*_tables(spark, root, "campaigns", "individuals", "content_engagements", "campaign_exposures",
                                    "response_events"))


CAMPAIGN_LIFT_SQL = f"""
WITH {EVENTS_ONCE}, {PERSON_EVENTS}, {PEOPLE}, {PROFILE}, {EXPOSURES_ONCE}, {RESPONSES_ONCE},
p AS (SELECT individual_id, segment_primary || '/' || behavioral_classification AS kind FROM profile2),
c AS (SELECT DISTINCT campaign_id FROM campaigns),
e AS (SELECT DISTINCT campaign_id, individual_id FROM exposures_once),
v AS (SELECT DISTINCT campaign_id, individual_id FROM responses_once WHERE lower(trim(response_type)) = 'conversion'),
a AS (SELECT c.campaign_id, p.kind, e.individual_id IS NOT NULL AS exposed, v.individual_id IS NOT NULL AS converted
      FROM c CROSS JOIN p LEFT JOIN e USING (campaign_id, individual_id) LEFT JOIN v USING (campaign_id, individual_id)),
k AS (SELECT campaign_id, kind, avg(CAST(converted AS INT)) AS share FROM a WHERE NOT exposed GROUP BY 1, 2),
u AS (SELECT campaign_id, avg(CAST(converted AS INT)) AS share FROM a WHERE NOT exposed GROUP BY 1),
s AS (SELECT campaign_id, count(*) AS n, count(*) FILTER (WHERE converted) AS m, sum(coalesce(k.share, u.share)) AS x
      FROM a LEFT JOIN k USING (campaign_id, kind) LEFT JOIN u USING (campaign_id) WHERE exposed GROUP BY 1),
r AS (SELECT campaign_id, coalesce(n, 0) AS n, coalesce(m, 0) AS m, CASE WHEN n IS NULL THEN 0.0 ELSE x END AS x
      FROM c LEFT JOIN s USING (campaign_id))
SELECT campaign_id, n AS exposed_people, m AS exposed_converters, CAST(x AS DOUBLE) AS expected_converters,
       CAST(m - x AS DOUBLE) AS incremental_converters, CASE WHEN x > 0 THEN (m - x) / x END AS lift
FROM r
"""


def customer_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each person's content events, device signals, exposures and responses in order of time."""
    return J.customer_timeline(*_tables(spark, root, "content_engagements", "device_events", "identity_mappings",
                                        "campaign_exposures", "response_events"))


CUSTOMER_TIMELINE_SQL = f"""
WITH {EVENTS_ONCE}, {EXPOSURES_ONCE}, {RESPONSES_ONCE},
o AS (SELECT lower(trim(identifier_type)) AS kt, lower(trim(identifier_value)) AS kv, min(individual_id) AS individual_id
      FROM identity_mappings GROUP BY 1, 2 HAVING count(DISTINCT individual_id) = 1),
i AS (SELECT individual_id, timestamp AS happened_at, 'content' AS source, event_id AS source_id,
             lower(trim(engagement_type)) AS activity, CAST(NULL AS BIGINT) AS campaign_id FROM events_once
      UNION ALL
      SELECT individual_id, timestamp, 'signal', signal_id, lower(trim(engagement_type)), NULL
      FROM device_events JOIN o ON lower(trim(identifier_type)) = kt AND lower(trim(identifier_value)) = kv
      UNION ALL
      SELECT individual_id, exposure_timestamp, 'exposure', exposure_id, lower(trim(channel)), campaign_id FROM exposures_once
      UNION ALL
      SELECT individual_id, response_timestamp, 'response', response_id, lower(trim(response_type)), campaign_id FROM responses_once)
SELECT individual_id, row_number() OVER (PARTITION BY individual_id ORDER BY happened_at, source, source_id) AS step,
       happened_at, source, source_id, activity, campaign_id
FROM i WHERE individual_id IS NOT NULL
"""
