"""Shared fragments of the DuckDB SQL that states each job's expected result.

Each job module keeps, beside its Spark job, a SQL statement that states the
same result over the raw tables registered as views under their names; the
tests compare the two.  Calendar values are computed from epoch microseconds,
as in the Spark jobs, so neither engine's session time zone matters.
"""

from __future__ import annotations

from audiencekit.functions import labels as LB


def _case(expr: str, pairs: dict) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in pairs.items())
    return f"(CASE {expr} {whens} END)"


def canonical_sql(col: str, labels, aliases: dict | None = None) -> str:
    pairs = {x.lower(): x for x in labels}
    if aliases:
        pairs.update(aliases)
    return _case(f"lower(trim({col}))", pairs)


def category_sql(col: str = "content_category") -> str:
    return canonical_sql(col, LB.CATEGORIES)


def device_sql(col: str = "device_type") -> str:
    return canonical_sql(col, LB.DEVICES)


def segment_sql(top: str) -> str:
    return f"coalesce({_case(top, LB.SEGMENT_OF_CATEGORY)}, {top}, '{LB.NO_CATEGORY_SEGMENT}')"


def utc_hour_sql(col: str) -> str:
    return f"CAST((epoch_us({col}) // 3600000000) % 24 AS INTEGER)"


def day_number_sql(col: str) -> str:
    return f"CAST(floor(epoch_us({col}) / 86400000000.0) AS INTEGER)"


def utc_date_sql(col: str) -> str:
    return f"(DATE '1970-01-01' + {day_number_sql(col)})"


def week_start_sql(col: str) -> str:
    d = day_number_sql(col)
    return f"(DATE '1970-01-01' + ({d} - (({d} + 3) % 7)))"


def whole_seconds_sql(col: str) -> str:
    return f"(epoch_us({col}) // 1000000)"


def frequency_sql(total: str, first: str, last: str) -> str:
    return (f"({total} / greatest(1.0, ({whole_seconds_sql(last)} - {whole_seconds_sql(first)}) / 86400.0))")


# Micros of 2024-01-01 and 2024-04-01 00:00 UTC: the event period.
PERIOD_START_US = 1704067200000000
PERIOD_END_US = 1711929600000000
AS_OF_US = PERIOD_END_US

# One row per event_id: the first-arrived copy.
EVENTS_ONCE = """events_once AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn
        FROM content_engagements) WHERE rn = 1)"""

PERSON_EVENTS = f"""person_events AS (
    SELECT event_id, individual_id, timestamp, {category_sql()} AS category,
           {device_sql()} AS device, {utc_hour_sql('timestamp')} AS hour
    FROM events_once WHERE individual_id IS NOT NULL)"""

PEOPLE = """people AS (SELECT DISTINCT individual_id FROM individuals WHERE individual_id IS NOT NULL)"""

# Per person: count, times, top category and segment (ties to the name).
PROFILE = f"""activity AS (
    SELECT individual_id, count(*) AS total, min(timestamp) AS first_ts, max(timestamp) AS last_ts
    FROM person_events GROUP BY individual_id),
cat_counts AS (
    SELECT individual_id, category, count(*) AS n FROM person_events
    WHERE category IS NOT NULL GROUP BY individual_id, category),
cat_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY individual_id ORDER BY n DESC, category) AS r FROM cat_counts),
profile AS (
    SELECT p.individual_id,
           coalesce(a.total, 0) AS total_engagements,
           CASE WHEN a.total IS NULL THEN 0.0 ELSE {frequency_sql('a.total', 'a.first_ts', 'a.last_ts')} END
               AS frequency_daily_avg,
           c.category AS top_category
    FROM people p LEFT JOIN activity a USING (individual_id)
    LEFT JOIN (SELECT individual_id, category FROM cat_ranked WHERE r = 1) c USING (individual_id)),
profile2 AS (
    SELECT *, {segment_sql('top_category')} AS segment_primary,
           CASE WHEN frequency_daily_avg >= 10 THEN 'Heavy User'
                WHEN frequency_daily_avg >= 2 THEN 'Moderate User'
                WHEN frequency_daily_avg >= 0.5 THEN 'Light User' ELSE 'Churned' END
               AS behavioral_classification
    FROM profile)"""

EXPOSURES_ONCE = "exposures_once AS (SELECT DISTINCT * FROM campaign_exposures)"
RESPONSES_ONCE = "responses_once AS (SELECT DISTINCT * FROM response_events)"
CONVERSIONS = ("conversions AS (SELECT * FROM responses_once "
               "WHERE lower(trim(response_type)) = 'conversion')")
