"""Population, activity, session and identity report jobs over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audiencekit.jobs.sqlparts import (EVENTS_ONCE, PERIOD_END_US, PERIOD_START_US, RESPONSES_ONCE,
                                       category_sql, day_number_sql, utc_hour_sql, week_start_sql)
from audiencekit.operators import identity as I
from audiencekit.operators import reports as R
from audiencekit.operators import sessions as S
from audiencekit.sources.tables import read_table


def _t(spark, root, name):
    return read_table(spark, root, name)


_IN_PERIOD = f"epoch_us(timestamp) >= {PERIOD_START_US} AND epoch_us(timestamp) < {PERIOD_END_US}"


def bucket_counts(spark: SparkSession, root: str) -> DataFrame:
    """People per age band."""
    return R.bucket_counts(_t(spark, root, "individuals"))


BUCKET_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT individual_id, age FROM individuals WHERE individual_id IS NOT NULL),
b AS (SELECT CASE WHEN age BETWEEN 18 AND 24 THEN '18-24' WHEN age BETWEEN 25 AND 34 THEN '25-34'
                  WHEN age BETWEEN 35 AND 44 THEN '35-44' WHEN age BETWEEN 45 AND 54 THEN '45-54'
                  WHEN age BETWEEN 55 AND 64 THEN '55-64' WHEN age BETWEEN 65 AND 100 THEN '65-100'
                  ELSE 'Other' END AS age_band FROM p)
SELECT age_band, count(*) AS people FROM b GROUP BY 1
ORDER BY CASE age_band WHEN 'Other' THEN 'zz' ELSE age_band END
"""


def identifiers_per_person(spark: SparkSession, root: str) -> DataFrame:
    """Mean, min and max identifier links per person."""
    return R.identifiers_per_person(_t(spark, root, "identity_mappings"))


IDENTIFIERS_PER_PERSON_SQL = """
WITH l AS (SELECT DISTINCT mapping_id, individual_id FROM identity_mappings WHERE individual_id IS NOT NULL),
p AS (SELECT individual_id, count(*) AS n FROM l GROUP BY 1)
SELECT count(*) AS people, avg(n) AS avg_identifiers, min(n) AS min_identifiers, max(n) AS max_identifiers FROM p
"""


def share_of_total(spark: SparkSession, root: str) -> DataFrame:
    """Households and percentage per income bracket."""
    return R.share_of_total(_t(spark, root, "households"))


SHARE_OF_TOTAL_SQL = """
WITH h AS (SELECT DISTINCT household_id, income_bracket FROM households),
c AS (SELECT income_bracket, count(*) AS households FROM h GROUP BY 1)
SELECT income_bracket, households, 100.0 * households / sum(households) OVER () AS percentage FROM c
"""


def daily_activity_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per day: events, active people and people active over seven days."""
    return R.daily_activity_trend(_t(spark, root, "content_engagements"))


DAILY_ACTIVITY_TREND_SQL = f"""
WITH {EVENTS_ONCE},
e AS (SELECT individual_id, {day_number_sql('timestamp')} AS d FROM events_once
      WHERE individual_id IS NOT NULL AND {_IN_PERIOD}),
days AS (SELECT CAST(d AS INTEGER) AS d FROM range(19723, 19814) t(d)),
daily AS (SELECT d, count(*) AS events, count(DISTINCT individual_id) AS active_people FROM e GROUP BY 1),
w AS (SELECT days.d, count(DISTINCT e.individual_id) AS active_7d FROM days
      JOIN e ON e.d BETWEEN days.d - 6 AND days.d GROUP BY 1)
SELECT DATE '1970-01-01' + days.d AS day, coalesce(events, 0) AS events,
       coalesce(active_people, 0) AS active_people, coalesce(active_7d, 0) AS active_7d
FROM days LEFT JOIN daily USING (d) LEFT JOIN w USING (d)
"""


def temporal_pattern_profile(spark: SparkSession, root: str) -> DataFrame:
    """Share of events by ISO weekday and UTC hour."""
    return R.temporal_pattern_profile(_t(spark, root, "content_engagements"))


TEMPORAL_PATTERN_PROFILE_SQL = f"""
WITH {EVENTS_ONCE},
c AS (SELECT CAST((({day_number_sql('timestamp')} + 3) % 7) + 1 AS INTEGER) AS weekday,
             {utc_hour_sql('timestamp')} AS hour, count(*) AS events
      FROM events_once WHERE {_IN_PERIOD} GROUP BY 1, 2)
SELECT weekday, hour, events, events / sum(events) OVER () AS share FROM c
"""


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Weekly retention of people by the week they were first seen."""
    return R.cohort_retention(_t(spark, root, "content_engagements"))


COHORT_RETENTION_SQL = f"""
WITH {EVENTS_ONCE},
w AS (SELECT DISTINCT individual_id, {week_start_sql('timestamp')} AS week FROM events_once
      WHERE individual_id IS NOT NULL AND {_IN_PERIOD}),
c AS (SELECT individual_id, min(week) AS cohort_week FROM w GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1),
a AS (SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS weeks_since, count(*) AS active_people
      FROM w JOIN c USING (individual_id) GROUP BY 1, 2)
SELECT a.cohort_week, weeks_since, cohort_size, active_people, active_people / cohort_size AS retention
FROM a JOIN s USING (cohort_week)
"""


def content_top_k(spark: SparkSession, root: str) -> DataFrame:
    """The ten most-viewed items per category by distinct viewers."""
    return R.content_top_k(_t(spark, root, "content_engagements"))


CONTENT_TOP_K_SQL = f"""
WITH {EVENTS_ONCE},
v AS (SELECT {category_sql()} AS content_category, content_id, individual_id FROM events_once
      WHERE individual_id IS NOT NULL AND lower(trim(engagement_type)) = 'view'),
i AS (SELECT content_category, content_id, count(DISTINCT individual_id) AS viewers, count(*) AS views
      FROM v WHERE content_category IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY content_category ORDER BY viewers DESC, views DESC, content_id) AS rank
      FROM i)
SELECT content_category, CAST(rank AS INTEGER) AS rank, content_id, viewers, views FROM r WHERE rank <= 10
"""


def dense_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events numbered 1..N in time order."""
    return R.dense_ids(_t(spark, root, "content_engagements"))


DENSE_IDS_SQL = f"""
WITH {EVENTS_ONCE}
SELECT event_id, row_number() OVER (ORDER BY timestamp, event_id) AS row_num FROM events_once
"""


def zip_by_rank(spark: SparkSession, root: str) -> DataFrame:
    """The n-th person paired with the n-th household, each in id order."""
    return R.zip_by_rank(_t(spark, root, "individuals"), "individual_id", _t(spark, root, "households"),
                         "household_id")


ZIP_BY_RANK_SQL = """
WITH l AS (SELECT individual_id, row_number() OVER (ORDER BY individual_id) AS rank
           FROM (SELECT DISTINCT individual_id FROM individuals WHERE individual_id IS NOT NULL)),
r AS (SELECT household_id, row_number() OVER (ORDER BY household_id) AS rank
      FROM (SELECT DISTINCT household_id FROM households WHERE household_id IS NOT NULL))
SELECT rank, individual_id, household_id FROM l JOIN r USING (rank)
"""


def distribution_drift(spark: SparkSession, root: str) -> DataFrame:
    """Weekly population stability index of the category mix."""
    return R.distribution_drift(_t(spark, root, "content_engagements"))


DISTRIBUTION_DRIFT_SQL = f"""
WITH {EVENTS_ONCE},
e AS (SELECT {week_start_sql('timestamp')} AS week_start, {category_sql()} AS cat FROM events_once
      WHERE {_IN_PERIOD}),
c AS (SELECT week_start, cat, count(*) AS n FROM e WHERE cat IS NOT NULL GROUP BY 1, 2),
wk AS (SELECT week_start, sum(n) AS events FROM c GROUP BY 1),
cats AS (SELECT unnest(['Technology','Sports','Entertainment','News','Lifestyle','Finance','Education']) AS cat),
g AS (SELECT wk.week_start, wk.events, cats.cat,
             CASE WHEN coalesce(c.n, 0) = 0 THEN 0.0001 ELSE c.n / wk.events END AS p
      FROM wk CROSS JOIN cats LEFT JOIN c ON c.week_start = wk.week_start AND c.cat = cats.cat),
b AS (SELECT cat, p AS q FROM g WHERE week_start = DATE '2024-01-01')
SELECT week_start, events, sum((p - coalesce(q, 0.0001)) * ln(p / coalesce(q, 0.0001))) AS psi
FROM g LEFT JOIN b USING (cat) GROUP BY 1, 2
"""


def approx_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90 and p99 of view duration per category."""
    return R.approx_duration_percentiles(_t(spark, root, "content_engagements"))


def sessionize(spark: SparkSession, root: str) -> DataFrame:
    """Each person's events grouped into sessions split by 30-minute gaps."""
    return S.sessionize(_t(spark, root, "content_engagements"))


SESSIONIZE_SQL = f"""
WITH {EVENTS_ONCE},
e AS (SELECT event_id, individual_id, timestamp,
             CASE WHEN lag(timestamp) OVER w IS NULL
                    OR epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w) > 1800000000 THEN 1 ELSE 0 END AS s
      FROM events_once WHERE individual_id IS NOT NULL
      WINDOW w AS (PARTITION BY individual_id ORDER BY timestamp, event_id)),
x AS (SELECT event_id, individual_id, timestamp,
             CAST(sum(s) OVER (PARTITION BY individual_id ORDER BY timestamp, event_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS session_index FROM e)
SELECT event_id, individual_id, timestamp, session_index,
       CAST(individual_id AS VARCHAR) || '-' || CAST(session_index AS VARCHAR) AS session_id FROM x
"""


def resolve_identity(spark: SparkSession, root: str) -> DataFrame:
    """Each raw device signal tied to the owner of its identifier."""
    return I.resolve_identity(_t(spark, root, "device_events"), _t(spark, root, "identity_mappings"))


_KEYS = """k AS (SELECT DISTINCT individual_id, lower(trim(identifier_type)) AS kt, lower(trim(identifier_value)) AS kv
      FROM identity_mappings WHERE individual_id IS NOT NULL)"""

RESOLVE_IDENTITY_SQL = f"""
WITH {_KEYS},
o AS (SELECT kt, kv, count(*) AS owners, min(individual_id) AS owner FROM k GROUP BY 1, 2),
s AS (SELECT signal_id, lower(trim(identifier_type)) AS kt, lower(trim(identifier_value)) AS kv FROM device_events)
SELECT signal_id, CASE WHEN owners = 1 THEN owner END AS individual_id,
       CASE WHEN owners = 1 THEN 'matched' WHEN owners > 1 THEN 'ambiguous' ELSE 'unmatched' END AS match_status,
       CAST(coalesce(owners, 0) AS INTEGER) AS owners
FROM s LEFT JOIN o USING (kt, kv)
"""


def converter_devices(spark: SparkSession, root: str) -> DataFrame:
    """Signals per identifier owned by each converter, zeros included."""
    return I.converter_devices(_t(spark, root, "response_events"), _t(spark, root, "identity_mappings"),
                               _t(spark, root, "device_events"))


CONVERTER_DEVICES_SQL = f"""
WITH {RESPONSES_ONCE}, {_KEYS},
cv AS (SELECT DISTINCT individual_id FROM responses_once
       WHERE lower(trim(response_type)) = 'conversion' AND individual_id IS NOT NULL),
s AS (SELECT lower(trim(identifier_type)) AS kt, lower(trim(identifier_value)) AS kv, count(*) AS n
      FROM device_events GROUP BY 1, 2)
SELECT k.individual_id, k.kt AS identifier_type, k.kv AS identifier_value, coalesce(s.n, 0) AS signal_count
FROM k JOIN cv USING (individual_id) LEFT JOIN s USING (kt, kv)
"""


def identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """People grouped into clusters linked by shared identifiers."""
    return I.identity_clusters(_t(spark, root, "identity_mappings"))


IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE {_KEYS},
edges AS (SELECT DISTINCT a.individual_id AS src, b.individual_id AS dst FROM k a JOIN k b USING (kt, kv)),
reach(src, dst) AS (SELECT src, dst FROM edges
                    UNION SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src),
lab AS (SELECT src AS individual_id, min(dst) AS cluster_id FROM reach GROUP BY 1)
SELECT individual_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM lab
"""


def identity_graph_stats(spark: SparkSession, root: str) -> DataFrame:
    """How many identity clusters (and people) there are of each size."""
    return I.cluster_size_distribution(I.identity_clusters(_t(spark, root, "identity_mappings")))


IDENTITY_GRAPH_STATS_SQL = IDENTITY_CLUSTERS_SQL.replace(
    "SELECT individual_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM lab",
    """, c AS (SELECT cluster_id, count(*) AS cluster_size FROM lab GROUP BY cluster_id)
SELECT cluster_size, count(*) AS clusters, sum(cluster_size) AS people FROM c GROUP BY cluster_size""")
