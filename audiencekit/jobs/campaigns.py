"""Campaign and attribution jobs over the raw tables under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.jobs.sqlparts import (CONVERSIONS, EVENTS_ONCE, EXPOSURES_ONCE, PEOPLE, PERSON_EVENTS,
                                       PROFILE, RESPONSES_ONCE, utc_date_sql)
from audiencekit.operators import attribution as A
from audiencekit.operators import campaigns as C
from audiencekit.operators import modeling as M
from audiencekit.operators import profiles as P
from audiencekit.operators import reports as R
from audiencekit.sources.tables import read_table


def _t(spark, root, name):
    return read_table(spark, root, name)


def campaign_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign: reach, exposures, frequency, responses, conversions, revenue."""
    return C.campaign_funnel(_t(spark, root, "campaigns"), _t(spark, root, "campaign_exposures"),
                             _t(spark, root, "response_events"))


CAMPAIGN_FUNNEL_SQL = f"""
WITH {EXPOSURES_ONCE}, {RESPONSES_ONCE},
e AS (SELECT campaign_id, count(DISTINCT individual_id) AS reach, count(*) AS exposures,
             avg(frequency) AS avg_frequency FROM exposures_once GROUP BY 1),
r AS (SELECT campaign_id, count(*) AS responses,
             count(*) FILTER (WHERE lower(trim(response_type)) = 'conversion') AS conversions,
             sum(value) FILTER (WHERE lower(trim(response_type)) = 'conversion') AS revenue
      FROM responses_once GROUP BY 1)
SELECT c.campaign_id, coalesce(reach, 0) AS reach, coalesce(exposures, 0) AS exposures, avg_frequency,
       coalesce(responses, 0) AS responses,
       CASE WHEN coalesce(exposures, 0) > 0 THEN coalesce(responses, 0) / exposures END AS response_rate,
       coalesce(conversions, 0) AS conversions, CAST(revenue AS DECIMAL(20,2)) AS revenue
FROM (SELECT DISTINCT campaign_id FROM campaigns) c LEFT JOIN e USING (campaign_id) LEFT JOIN r USING (campaign_id)
"""


def campaign_pacing(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign and flight day: spend, cumulative spend and budget used."""
    return C.campaign_pacing(_t(spark, root, "campaigns"), _t(spark, root, "campaign_exposures"))


CAMPAIGN_PACING_SQL = f"""
WITH {EXPOSURES_ONCE},
days AS (SELECT campaign_id, budget, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day
         FROM campaigns WHERE end_date >= start_date),
s AS (SELECT campaign_id, {utc_date_sql('exposure_timestamp')} AS day, sum(cost) AS spend
      FROM exposures_once GROUP BY 1, 2),
j AS (SELECT d.campaign_id, d.day, d.budget, CAST(coalesce(s.spend, 0) AS DECIMAL(20,4)) AS day_spend
      FROM days d LEFT JOIN s USING (campaign_id, day))
SELECT campaign_id, day, day_spend,
       CAST(sum(day_spend) OVER (PARTITION BY campaign_id ORDER BY day) AS DECIMAL(20,4)) AS cumulative_spend,
       CAST(sum(day_spend) OVER (PARTITION BY campaign_id ORDER BY day) AS DOUBLE) / CAST(budget AS DOUBLE)
           AS budget_used
FROM j
"""


def channel_cost_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign and channel: exposures, spend, conversions, revenue, CPA, ROAS."""
    return C.channel_cost_efficiency(_t(spark, root, "campaign_exposures"), _t(spark, root, "response_events"))


CHANNEL_COST_EFFICIENCY_SQL = f"""
WITH {EXPOSURES_ONCE}, {RESPONSES_ONCE}, {CONVERSIONS},
e AS (SELECT exposure_id, campaign_id, lower(trim(channel)) AS channel, cost FROM exposures_once),
a AS (SELECT campaign_id, channel, count(*) AS exposures, CAST(coalesce(sum(cost), 0) AS DECIMAL(20,4)) AS spend
      FROM e GROUP BY 1, 2),
c AS (SELECT e.campaign_id, e.channel, count(DISTINCT v.response_id) AS conversions,
             CAST(coalesce(sum(v.value), 0) AS DECIMAL(20,2)) AS revenue
      FROM e JOIN conversions v ON v.exposure_id = e.exposure_id GROUP BY 1, 2)
SELECT a.campaign_id, a.channel, a.exposures, a.spend, coalesce(c.conversions, 0) AS conversions,
       coalesce(c.revenue, CAST(0 AS DECIMAL(20,2))) AS revenue,
       CASE WHEN coalesce(c.conversions, 0) > 0 THEN CAST(a.spend AS DOUBLE) / c.conversions END AS cost_per_conversion,
       CASE WHEN a.spend > 0 THEN CAST(coalesce(c.revenue, 0) AS DOUBLE) / CAST(a.spend AS DOUBLE) END AS roas
FROM a LEFT JOIN c USING (campaign_id, channel)
"""


def reach_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign, people by total impressions 1-9 and 10 or more."""
    return C.reach_frequency(_t(spark, root, "campaign_exposures"))


REACH_FREQUENCY_SQL = f"""
WITH {EXPOSURES_ONCE},
p AS (SELECT campaign_id, individual_id, sum(frequency) AS imp FROM exposures_once GROUP BY 1, 2),
b AS (SELECT campaign_id, CAST(least(imp, 10) AS INTEGER) AS impressions, count(*) AS people
      FROM p WHERE imp >= 1 GROUP BY 1, 2)
SELECT campaign_id, impressions, people, people / sum(people) OVER (PARTITION BY campaign_id) AS reach_share FROM b
"""


def approx_campaign_reach(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct people per campaign by HyperLogLog++."""
    return C.approx_campaign_reach(_t(spark, root, "campaign_exposures"))


def out_of_flight(spark: SparkSession, root: str) -> DataFrame:
    """Exposures before their campaign started or more than a day after it ended."""
    return C.out_of_flight(_t(spark, root, "campaign_exposures"), _t(spark, root, "campaigns"))


OUT_OF_FLIGHT_SQL = f"""
WITH {EXPOSURES_ONCE}
SELECT e.exposure_id, e.campaign_id, e.exposure_timestamp, c.start_date, c.end_date
FROM exposures_once e JOIN campaigns c USING (campaign_id)
WHERE epoch_us(e.exposure_timestamp) < epoch_us(CAST(c.start_date AS TIMESTAMP))
   OR epoch_us(e.exposure_timestamp) > epoch_us(CAST(c.end_date AS TIMESTAMP)) + 86400000000
"""


def _segments(spark, root):
    return P.person_segments(_t(spark, root, "individuals"), _t(spark, root, "content_engagements"))


_SEGMENTS = f"""{EVENTS_ONCE}, {PERSON_EVENTS}, {PEOPLE}, {PROFILE}"""


def campaign_performance_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign and audience segment: exposed, responders, converters, revenue."""
    return C.campaign_performance_by_segment(
        _t(spark, root, "campaign_exposures"), _t(spark, root, "response_events"), _segments(spark, root))


CAMPAIGN_PERFORMANCE_BY_SEGMENT_SQL = f"""
WITH {_SEGMENTS}, {EXPOSURES_ONCE}, {RESPONSES_ONCE},
x AS (SELECT DISTINCT campaign_id, individual_id FROM exposures_once),
r AS (SELECT individual_id, campaign_id, count(*) AS resp_n,
             count(*) FILTER (WHERE lower(trim(response_type)) = 'conversion') AS conv_n,
             sum(value) FILTER (WHERE lower(trim(response_type)) = 'conversion') AS conv_value
      FROM responses_once GROUP BY 1, 2)
SELECT x.campaign_id, coalesce(s.segment_primary, 'Casual User') AS segment_primary, count(*) AS exposed,
       count(*) FILTER (WHERE r.resp_n > 0) AS responders, count(*) FILTER (WHERE r.conv_n > 0) AS converters,
       CAST(coalesce(sum(r.conv_value), 0) AS DECIMAL(20,2)) AS revenue
FROM x LEFT JOIN r USING (individual_id, campaign_id) LEFT JOIN profile2 s USING (individual_id)
GROUP BY 1, 2
"""


def time_to_conversion_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign: count, min, median, mean and max hours to conversion."""
    return C.time_to_conversion_stats(_t(spark, root, "response_events"))


TIME_TO_CONVERSION_STATS_SQL = f"""
WITH {RESPONSES_ONCE}, {CONVERSIONS},
h AS (SELECT campaign_id, (epoch_us(response_timestamp) - epoch_us(exposure_timestamp)) / 3600000000.0 AS hours
      FROM conversions WHERE exposure_timestamp IS NOT NULL AND exposure_timestamp <= response_timestamp)
SELECT campaign_id, count(*) AS conversions, min(hours) AS min_hours, median(hours) AS median_hours,
       avg(hours) AS mean_hours, max(hours) AS max_hours
FROM h GROUP BY 1
"""


def audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    """For every pair of campaigns: people in both, in either, and Jaccard."""
    return C.audience_overlap(_t(spark, root, "campaign_exposures"))


AUDIENCE_OVERLAP_SQL = f"""
WITH {EXPOSURES_ONCE},
a AS (SELECT DISTINCT campaign_id, individual_id FROM exposures_once WHERE individual_id IS NOT NULL),
r AS (SELECT campaign_id, count(*) AS reach FROM a GROUP BY 1),
b AS (SELECT x.campaign_id AS campaign_a, y.campaign_id AS campaign_b, count(*) AS n_both
      FROM a x JOIN a y ON x.individual_id = y.individual_id AND x.campaign_id < y.campaign_id GROUP BY 1, 2)
SELECT campaign_a, campaign_b, n_both AS "both", ra.reach + rb.reach - n_both AS either,
       n_both / (ra.reach + rb.reach - n_both) AS jaccard
FROM b JOIN r ra ON ra.campaign_id = campaign_a JOIN r rb ON rb.campaign_id = campaign_b
"""


def target_audience(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign, the people whose primary segment it targets."""
    return C.target_audience(_t(spark, root, "campaigns"), _segments(spark, root))


TARGET_AUDIENCE_SQL = f"""
WITH {_SEGMENTS},
t AS (SELECT DISTINCT campaign_id, lower(trim(unnest(target_segment))) AS seg_key FROM campaigns)
SELECT t.campaign_id, p.individual_id, p.segment_primary
FROM profile2 p JOIN t ON lower(p.segment_primary) = t.seg_key
"""


def multi_touch_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Credits of every touch of every conversion under four models."""
    return A.multi_touch_attribution(_t(spark, root, "campaign_exposures"), _t(spark, root, "response_events"))


_TOUCHES = f"""{EXPOSURES_ONCE}, {RESPONSES_ONCE}, {CONVERSIONS},
t AS (SELECT c.response_id, c.value, e.exposure_id, e.campaign_id, e.exposure_timestamp,
             (epoch_us(c.response_timestamp) - epoch_us(e.exposure_timestamp)) / 3600000000.0 AS hours
      FROM conversions c JOIN exposures_once e ON e.individual_id = c.individual_id
      AND epoch_us(e.exposure_timestamp) <= epoch_us(c.response_timestamp)
      AND epoch_us(e.exposure_timestamp) >= epoch_us(c.response_timestamp) - 288 * 3600000000),
s AS (SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY exposure_timestamp, exposure_id) AS rk,
             count(*) OVER (PARTITION BY response_id) AS n,
             pow(0.5, hours / 168.0) AS decay,
             sum(pow(0.5, hours / 168.0)) OVER (PARTITION BY response_id) AS decay_sum FROM t),
m AS (
    SELECT response_id, 'first_touch' AS model, exposure_id, campaign_id, CASE WHEN rk = 1 THEN 1.0 ELSE 0.0 END AS credit, value FROM s
    UNION ALL SELECT response_id, 'last_touch', exposure_id, campaign_id, CASE WHEN rk = n THEN 1.0 ELSE 0.0 END, value FROM s
    UNION ALL SELECT response_id, 'linear', exposure_id, campaign_id, 1.0 / n, value FROM s
    UNION ALL SELECT response_id, 'time_decay', exposure_id, campaign_id, decay / decay_sum, value FROM s)"""

MULTI_TOUCH_ATTRIBUTION_SQL = f"""
WITH {_TOUCHES}
SELECT response_id, model, exposure_id, campaign_id, credit FROM m
"""


def attributed_revenue_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign and attribution model: credited conversions and revenue."""
    return A.attributed_revenue_by_campaign(_t(spark, root, "campaign_exposures"),
                                            _t(spark, root, "response_events"))


ATTRIBUTED_REVENUE_BY_CAMPAIGN_SQL = f"""
WITH {_TOUCHES}
SELECT campaign_id, model, sum(credit) AS attributed_conversions,
       sum(credit * coalesce(CAST(value AS DOUBLE), 0.0)) AS attributed_revenue
FROM m GROUP BY 1, 2
"""


def household_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per household: distinct members, their distinct events and conversions."""
    return R.household_rollup(_t(spark, root, "households"), _t(spark, root, "individuals"),
                               _t(spark, root, "content_engagements"), _t(spark, root, "response_events"))


HOUSEHOLD_ROLLUP_SQL = f"""
WITH {EVENTS_ONCE}, {RESPONSES_ONCE}, {CONVERSIONS},
m AS (SELECT DISTINCT household_id, individual_id FROM individuals
      WHERE individual_id IS NOT NULL AND household_id IS NOT NULL),
e AS (SELECT individual_id, count(*) AS ev_n FROM events_once WHERE individual_id IS NOT NULL GROUP BY 1),
c AS (SELECT individual_id, count(*) AS conv_n FROM conversions GROUP BY 1),
ph AS (SELECT household_id, count(*) AS members, coalesce(sum(ev_n), 0) AS engagements,
              coalesce(sum(conv_n), 0) AS conversions
       FROM m LEFT JOIN e USING (individual_id) LEFT JOIN c USING (individual_id) GROUP BY 1)
SELECT h.household_id, coalesce(members, 0) AS members, coalesce(engagements, 0) AS engagements,
       coalesce(conversions, 0) AS conversions
FROM (SELECT DISTINCT household_id FROM households WHERE household_id IS NOT NULL) h LEFT JOIN ph USING (household_id)
"""


def segment_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Per segment and household income bracket: people, mean age and share."""
    return R.segment_demographics(_t(spark, root, "individuals"), _t(spark, root, "households"),
                                   _t(spark, root, "content_engagements"))


SEGMENT_DEMOGRAPHICS_SQL = f"""
WITH {_SEGMENTS},
pi AS (SELECT DISTINCT individual_id, household_id, age FROM individuals WHERE individual_id IS NOT NULL),
hb AS (SELECT DISTINCT household_id, income_bracket FROM households),
r AS (SELECT s.segment_primary, hb.income_bracket, pi.age
      FROM profile2 s LEFT JOIN pi USING (individual_id) LEFT JOIN hb USING (household_id)),
a AS (SELECT segment_primary, income_bracket, count(*) AS people,
             avg(CASE WHEN age BETWEEN 18 AND 100 THEN age END) AS avg_age FROM r GROUP BY 1, 2)
SELECT *, people / sum(people) OVER (PARTITION BY segment_primary) AS share_in_segment FROM a
"""


def response_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each exposure draws a response, from a logistic
    regression trained on all exposures except the holdout (exposure_id
    divisible by 5), which is scored like every other exposure."""
    holdout = F.pmod(F.col("exposure_id"), F.lit(5)) == 0
    return M.response_propensity(_t(spark, root, "campaign_exposures"), _t(spark, root, "response_events"),
                                 _t(spark, root, "campaigns"), _t(spark, root, "individuals"),
                                 _t(spark, root, "content_engagements"), holdout)


def lookalike_audience(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign, the 100 unexposed people most like its converters."""
    return M.lookalike_audience(_t(spark, root, "campaign_exposures"), _t(spark, root, "response_events"),
                                _t(spark, root, "individuals"), _t(spark, root, "content_engagements"))


def incremental_reach_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign and flight day: new people reached and cumulative reach."""
    return C.incremental_reach_curve(_t(spark, root, "campaigns"), _t(spark, root, "campaign_exposures"))


INCREMENTAL_REACH_CURVE_SQL = f"""
WITH {EXPOSURES_ONCE},
days AS (SELECT campaign_id, start_date,
                CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day
         FROM campaigns WHERE end_date >= start_date),
f AS (SELECT campaign_id, {utc_date_sql('min(exposure_timestamp)')} AS first_day
      FROM exposures_once WHERE individual_id IS NOT NULL GROUP BY campaign_id, individual_id),
n AS (SELECT f.campaign_id, greatest(f.first_day, s.start_date) AS day, count(*) AS new_people
      FROM f JOIN (SELECT DISTINCT campaign_id, start_date FROM days) s USING (campaign_id) GROUP BY 1, 2)
SELECT d.campaign_id, d.day, coalesce(n.new_people, 0) AS new_people,
       sum(coalesce(n.new_people, 0)) OVER (PARTITION BY d.campaign_id ORDER BY d.day) AS cumulative_reach
FROM days d LEFT JOIN n USING (campaign_id, day)
"""


def frequency_cap_violations(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign and day: people over a daily cap of 10 impressions."""
    return C.frequency_cap_violations(_t(spark, root, "campaign_exposures"))


FREQUENCY_CAP_VIOLATIONS_SQL = f"""
WITH {EXPOSURES_ONCE},
p AS (SELECT campaign_id, {utc_date_sql('exposure_timestamp')} AS day, individual_id, sum(frequency) AS imp
      FROM exposures_once WHERE individual_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT campaign_id, day, count(*) AS people_over_cap, sum(imp - 10) AS impressions_over_cap
FROM p WHERE imp > 10 GROUP BY 1, 2
"""
