"""One copy per key.

Raw tables arrive at least once.  Rows that share the key of households,
individuals, identity links, exposures and responses are identical copies, so
``distinct`` over the needed columns keeps one; Spark plans it as a hash
aggregate that removes copies map-side before the shuffle.

Content events can also be redelivered later with the same ``event_id``; the
first arrival (earliest ``ingested_at``) is the copy that counts.  Labels are
turned into small integer codes before that dedupe so the aggregation buffer
stays fixed-width and the dedupe runs as a partial + final hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencekit.functions import labels as LB


def first_arrivals(df: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    """Per ``key``, the values of the row with the smallest ``order``.

    Rows tied on the smallest ``order`` must be copies; each column is taken
    with ``min_by`` so fixed-width columns keep a hash aggregate.
    """
    aggs = [F.expr(f"min_by(`{c}`, `{order}`) AS `{c}`") for c in columns]
    return df.groupBy(key).agg(*aggs, F.expr(f"min(`{order}`) AS `{order}`"))


def coded_events(events: DataFrame) -> DataFrame:
    """Content events with labels as codes: 0 = NULL or unknown, else the
    1-based position in the documented list."""
    return events.selectExpr(
        "*",
        f"CAST({LB.code_sql('content_category', LB.CATEGORIES)} AS INT) AS category_code",
        f"CAST({LB.code_sql('device_type', LB.DEVICES)} AS INT) AS device_code",
        f"CAST({LB.code_sql('engagement_type', LB.ENGAGEMENT_TYPES)} AS INT) AS type_code",
    )


EVENT_CODED_COLUMNS = ["individual_id", "timestamp", "duration_seconds",
                       "category_code", "device_code", "type_code"]


def events_once(events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per event_id: the first-arrived copy, with coded labels.

    Returns event_id, ingested_at and ``columns`` (default: person, time,
    duration and the three label codes).
    """
    cols = columns or EVENT_CODED_COLUMNS
    return first_arrivals(coded_events(events), "event_id", "ingested_at", cols)


def decode(code_col: str, labels: list[str]) -> Column:
    """Documented label of a code, NULL for 0."""
    return F.expr(LB.case_sql(f"`{code_col}`", {i: x for i, x in enumerate(labels, start=1)}))


def person_events(events: DataFrame, unique: bool = False) -> DataFrame:
    """First-arrived events that name a person.

    ``unique=True`` states that every event_id occurs once (as in generated
    tables), so the dedupe shuffle is skipped."""
    once = coded_events(events) if unique else events_once(events)
    return once.where(F.col("individual_id").isNotNull())


def people(individuals: DataFrame) -> DataFrame:
    """Distinct non-NULL individual_id of a people table."""
    return individuals.select("individual_id").where(F.col("individual_id").isNotNull()).distinct()


def exposures_once(exposures: DataFrame, columns: list[str]) -> DataFrame:
    cols = ["exposure_id"] + [c for c in columns if c != "exposure_id"]
    return exposures.select(*cols).distinct()


def responses_once(responses: DataFrame, columns: list[str]) -> DataFrame:
    cols = ["response_id"] + [c for c in columns if c != "response_id"]
    return responses.select(*cols).distinct()
