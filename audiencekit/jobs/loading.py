"""Load jobs: clean each raw table into a new run folder and return the
clean table as written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audiencekit.jobs.sqlparts import PERIOD_END_US, PERIOD_START_US, category_sql, device_sql
from audiencekit.sinks.writers import run_location
from audiencekit.sources import loaders as L
from audiencekit.sources.tables import read_table


def _t(spark, root, name):
    return read_table(spark, root, name)


def load_households(spark: SparkSession, root: str) -> DataFrame:
    """Clean households written to a new folder; returns the clean table."""
    return L.load_households(_t(spark, root, "households"), run_location(spark, "load_households"))[0]


LOAD_HOUSEHOLDS_SQL = """
SELECT DISTINCT household_id, regexp_replace(trim(location_city), '\\s+', ' ', 'g') AS location_city,
       upper(trim(location_state)) AS location_state,
       CASE WHEN regexp_full_match(location_zip, '[0-9]{5}') THEN location_zip
            WHEN regexp_full_match(location_zip, '[0-9]{5}-[0-9]{4}') THEN substr(location_zip, 1, 5)
       END AS location_zip,
       CASE WHEN trim(income_bracket) IN ('<30K', '30-60K', '60-100K', '100-150K', '150K+') THEN trim(income_bracket) END
           AS income_bracket,
       household_size,
       CASE WHEN trim(housing_type) IN ('house', 'apartment', 'condo', 'other') THEN trim(housing_type) END
           AS housing_type,
       created_at
FROM households WHERE household_size BETWEEN 1 AND 10
"""


def load_individuals(spark: SparkSession, root: str) -> DataFrame:
    """Clean people written to a new folder; returns the clean table."""
    return L.load_individuals(_t(spark, root, "individuals"), _t(spark, root, "households"),
                              run_location(spark, "load_individuals"))[0]


def _canon(col, labels):
    whens = " ".join(f"WHEN '{x.lower()}' THEN '{x}'" for x in labels)
    return f"(CASE lower(trim({col})) {whens} END)"


LOAD_INDIVIDUALS_SQL = f"""
SELECT DISTINCT individual_id, household_id, age,
       CASE lower(trim(gender)) WHEN 'm' THEN 'Male' WHEN 'male' THEN 'Male' WHEN 'f' THEN 'Female'
            WHEN 'female' THEN 'Female' WHEN 'non-binary' THEN 'Non-Binary'
            WHEN 'prefer not to say' THEN 'Prefer not to say' END AS gender,
       {_canon('education', ['Less than High School', 'High School', 'Some College', 'Associate', 'Bachelor', 'Master', 'Doctorate'])} AS education,
       {_canon('employment_status', ['Employed Full-Time', 'Employed Part-Time', 'Self-Employed', 'Unemployed', 'Retired', 'Student'])} AS employment_status,
       income_individual, created_at
FROM individuals
WHERE household_id IN (SELECT household_id FROM households WHERE household_id IS NOT NULL)
  AND (age IS NULL OR age BETWEEN 18 AND 100)
"""


def load_identity_mappings(spark: SparkSession, root: str) -> DataFrame:
    """Clean identifier links written to a new folder; returns the clean table."""
    return L.load_identity_mappings(_t(spark, root, "identity_mappings"), _t(spark, root, "individuals"),
                                    run_location(spark, "load_identity_mappings"))[0]


LOAD_IDENTITY_MAPPINGS_SQL = """
SELECT DISTINCT mapping_id, individual_id, lower(trim(identifier_type)) AS identifier_type,
       lower(trim(identifier_value)) AS identifier_value, first_seen, last_seen, active
FROM identity_mappings
WHERE individual_id IN (SELECT individual_id FROM individuals WHERE individual_id IS NOT NULL)
  AND lower(trim(identifier_type)) IN ('email_hash', 'cookie_id', 'mobile_ad_id', 'device_id', 'ctv_id', 'hashed_phone')
  AND NOT (last_seen < first_seen)
"""


def load_engagements(spark: SparkSession, root: str) -> DataFrame:
    """Clean, deduplicated events written partitioned by event date."""
    return L.load_engagements(_t(spark, root, "content_engagements"), _t(spark, root, "individuals"),
                              run_location(spark, "load_engagements"))[0]


LOAD_ENGAGEMENTS_SQL = f"""
WITH e AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn FROM content_engagements)
    WHERE rn = 1)
SELECT event_id, individual_id, content_id, timestamp, lower(trim(engagement_type)) AS engagement_type,
       CASE WHEN lower(trim(engagement_type)) = 'view' THEN duration_seconds END AS duration_seconds,
       {category_sql()} AS content_category, {device_sql()} AS device_type, session_id, ingested_at,
       DATE '1970-01-01' + CAST(floor(epoch_us(timestamp) / 86400000000.0) AS INTEGER) AS event_date
FROM e
WHERE individual_id IN (SELECT individual_id FROM individuals WHERE individual_id IS NOT NULL)
  AND epoch_us(timestamp) >= {PERIOD_START_US} AND epoch_us(timestamp) < {PERIOD_END_US}
  AND lower(trim(engagement_type)) IN ('view', 'click', 'share', 'like', 'comment')
  AND NOT coalesce(duration_seconds < 0, false)
"""


def load_exposures(spark: SparkSession, root: str) -> DataFrame:
    """Clean exposures written partitioned by exposure date."""
    return L.load_exposures(_t(spark, root, "campaign_exposures"), _t(spark, root, "campaigns"),
                            _t(spark, root, "individuals"), run_location(spark, "load_exposures"))[0]


LOAD_EXPOSURES_SQL = """
WITH c AS (SELECT campaign_id, start_date, end_date,
                  CASE WHEN len(channels) > 0 THEN list_transform(channels, lambda x: lower(trim(x))) ELSE ['email'] END
                      AS allowed FROM campaigns),
x AS (SELECT DISTINCT * FROM campaign_exposures)
SELECT x.exposure_id, x.individual_id, x.campaign_id, x.exposure_timestamp, lower(trim(x.channel)) AS channel,
       x.frequency, x.placement, x.cost,
       DATE '1970-01-01' + CAST(floor(epoch_us(x.exposure_timestamp) / 86400000000.0) AS INTEGER) AS exposure_date
FROM x JOIN c USING (campaign_id)
WHERE x.individual_id IN (SELECT individual_id FROM individuals WHERE individual_id IS NOT NULL)
  AND c.end_date >= c.start_date
  AND epoch_us(x.exposure_timestamp) >= epoch_us(CAST(c.start_date AS TIMESTAMP))
  AND epoch_us(x.exposure_timestamp) < epoch_us(CAST(c.end_date AS TIMESTAMP)) + 86400000000
  AND list_contains(c.allowed, lower(trim(x.channel)))
  AND x.frequency >= 1
"""


def load_responses(spark: SparkSession, root: str) -> DataFrame:
    """Clean responses with recomputed hours, written partitioned by response date."""
    return L.load_responses(_t(spark, root, "response_events"), _t(spark, root, "campaign_exposures"),
                            run_location(spark, "load_responses"))[0]


LOAD_RESPONSES_SQL = """
WITH r AS (SELECT DISTINCT * FROM response_events),
x AS (SELECT DISTINCT exposure_id, individual_id, campaign_id FROM campaign_exposures)
SELECT r.response_id, r.individual_id, r.campaign_id, r.exposure_id, lower(trim(r.response_type)) AS response_type,
       r.response_timestamp, r.exposure_timestamp,
       CASE WHEN r.exposure_id IS NOT NULL AND r.exposure_timestamp IS NOT NULL
            THEN (epoch_us(r.response_timestamp) - epoch_us(r.exposure_timestamp)) / 3600000000.0 END
           AS time_to_conversion_hours,
       r.value
FROM r
WHERE lower(trim(r.response_type)) IN ('click', 'engagement', 'conversion', 'visit')
  AND (r.exposure_id IS NULL OR EXISTS (SELECT 1 FROM x WHERE x.exposure_id = r.exposure_id
                                        AND x.individual_id = r.individual_id AND x.campaign_id = r.campaign_id))
  AND NOT coalesce(r.response_timestamp < r.exposure_timestamp, false)
  AND NOT coalesce(r.value < 0, false)
"""
