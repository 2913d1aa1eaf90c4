"""Loaders for raw tables: read with the declared schema, drop repeats,
normalise labels, quarantine rule breakers, write the clean table.

Each loader tags every row with the first quarantine reason that applies
(NULL when it passes) and writes all rows in one job, partitioned by
``outcome`` (``clean`` or ``quarantine``) and the table's own partition
columns.  The source is scanned once, both outputs commit together, and a
rerun overwrites the whole location, so no row is ever loaded twice.  The
clean table is the ``outcome=clean`` folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencekit.functions import labels as LB
from audiencekit.functions.timeutil import MICROS_PER_DAY, date_start_micros, in_period, utc_date
from audiencekit.operators.sizing import small_side
from audiencekit.sinks.writers import path_exists
from audiencekit.sources.canonical import first_arrivals


def first_reason(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition holds, else NULL."""
    expr = None
    for name, cond in rules:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def write_split(tagged: DataFrame, location: str, key: str, columns: list[str],
                partition_by: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Write clean and quarantined rows in one job; return both read back.

    ``tagged`` has ``columns`` plus ``reason``; rows with a NULL reason are
    clean.  Returns (clean rows with ``columns``, quarantine rows with
    ``key`` and ``reason``).
    """
    parts = partition_by or []
    out = tagged.select(*columns, "reason",
                        F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
                        .alias("outcome"))
    # Rebalance on the partition columns: each task writes few folders, and
    # AQE splits a large partition value across tasks instead of one task.
    out = out.hint("rebalance", "outcome", *parts)
    out.write.mode("overwrite").partitionBy("outcome", *parts).parquet(location)
    spark = tagged.sparkSession
    schema = tagged.select(*columns, "reason").schema
    read = spark.read.schema(schema).option("basePath", location)
    clean = read.parquet(f"{location}/outcome=clean") if path_exists(spark, f"{location}/outcome=clean") \
        else spark.createDataFrame([], schema)
    bad = read.parquet(f"{location}/outcome=quarantine") if path_exists(spark, f"{location}/outcome=quarantine") \
        else spark.createDataFrame([], schema)
    return clean.select(*columns), bad.select(key, "reason")


def _keys(df: DataFrame, col: str) -> DataFrame:
    return df.select(col).where(F.col(col).isNotNull()).distinct().withColumn("_present", F.lit(True))


HOUSEHOLD_COLUMNS = ["household_id", "location_city", "location_state", "location_zip", "income_bracket",
                     "household_size", "housing_type", "created_at"]


def clean_zip(c: Column) -> Column:
    """Exactly five digits, or the first five of ZIP+4; anything else, blanks around it included, is NULL."""
    return (F.when(c.rlike("\\A[0-9]{5}\\z"), c)
            .when(c.rlike("\\A[0-9]{5}-[0-9]{4}\\z"), F.substring(c, 1, 5)))


def exact_label(c: Column, labels: list[str]) -> Column:
    t = F.trim(c)
    return F.when(t.isin(*labels), t)


def households_tagged(households: DataFrame) -> DataFrame:
    hh = households.distinct()
    return hh.select(
        "household_id",
        F.regexp_replace(F.trim("location_city"), r"\s+", " ").alias("location_city"),
        F.upper(F.trim("location_state")).alias("location_state"),
        clean_zip(F.col("location_zip")).alias("location_zip"),
        exact_label(F.col("income_bracket"), LB.INCOME_BRACKETS).alias("income_bracket"),
        "household_size",
        exact_label(F.col("housing_type"), LB.HOUSING_TYPES).alias("housing_type"),
        "created_at",
        first_reason([("bad_size", ~F.col("household_size").between(1, 10))]).alias("reason"))


def load_households(households: DataFrame, location: str):
    return write_split(households_tagged(households), location, "household_id", HOUSEHOLD_COLUMNS)


INDIVIDUAL_COLUMNS = ["individual_id", "household_id", "age", "gender", "education", "employment_status",
                      "income_individual", "created_at"]


def individuals_tagged(individuals: DataFrame, households: DataFrame) -> DataFrame:
    ind = individuals.distinct().join(_keys(households, "household_id"), "household_id", "left")
    reason = first_reason([
        ("orphan", F.col("_present").isNull()),
        ("bad_age", F.col("age").isNotNull() & ~F.col("age").between(18, 100)),
    ])
    return ind.select(
        "individual_id", "household_id", "age", LB.gender().alias("gender"),
        LB.canonical("education", LB.EDUCATION_LEVELS).alias("education"),
        LB.canonical("employment_status", LB.EMPLOYMENT_STATUSES).alias("employment_status"),
        "income_individual", "created_at", reason.alias("reason"))


def load_individuals(individuals: DataFrame, households: DataFrame, location: str):
    return write_split(individuals_tagged(individuals, households), location, "individual_id",
                       INDIVIDUAL_COLUMNS)


MAPPING_COLUMNS = ["mapping_id", "individual_id", "identifier_type", "identifier_value", "first_seen",
                   "last_seen", "active"]


def mappings_tagged(mappings: DataFrame, individuals: DataFrame) -> DataFrame:
    m = mappings.distinct().join(_keys(individuals, "individual_id"), "individual_id", "left")
    kind = LB.folded("identifier_type")
    reason = first_reason([
        ("orphan", F.col("_present").isNull()),
        ("bad_type", ~kind.isin(*LB.IDENTIFIER_TYPES)),
        ("bad_interval", F.col("last_seen") < F.col("first_seen")),
    ])
    return m.select("mapping_id", "individual_id", kind.alias("identifier_type"),
                    LB.folded("identifier_value").alias("identifier_value"), "first_seen", "last_seen", "active",
                    reason.alias("reason"))


def load_identity_mappings(mappings: DataFrame, individuals: DataFrame, location: str):
    return write_split(mappings_tagged(mappings, individuals), location, "mapping_id", MAPPING_COLUMNS)


ENGAGEMENT_COLUMNS = ["event_id", "individual_id", "content_id", "timestamp", "engagement_type",
                      "duration_seconds", "content_category", "device_type", "session_id", "ingested_at",
                      "event_date"]
_RAW_EVENT_COLUMNS = ["individual_id", "content_id", "timestamp", "engagement_type", "duration_seconds",
                      "content_category", "device_type", "session_id"]


def engagements_tagged(events: DataFrame, individuals: DataFrame) -> DataFrame:
    """First arrival per event_id, normalised and tagged."""
    ev = first_arrivals(events, "event_id", "ingested_at", _RAW_EVENT_COLUMNS)
    ev = ev.join(_keys(individuals, "individual_id"), "individual_id", "left")
    etype = LB.folded("engagement_type")
    reason = first_reason([
        ("no_person", F.col("individual_id").isNull() | F.col("_present").isNull()),
        ("bad_time", ~in_period("timestamp")),
        ("bad_type", ~etype.isin(*LB.ENGAGEMENT_TYPES)),
        ("bad_duration", F.col("duration_seconds") < 0),
    ])
    return ev.select(
        "event_id", "individual_id", "content_id", "timestamp", etype.alias("engagement_type"),
        F.when(etype == F.lit("view"), F.col("duration_seconds")).alias("duration_seconds"),
        LB.category().alias("content_category"), LB.device().alias("device_type"), "session_id",
        "ingested_at", utc_date("timestamp").alias("event_date"), reason.alias("reason"))


def load_engagements(events: DataFrame, individuals: DataFrame, location: str):
    return write_split(engagements_tagged(events, individuals), location, "event_id", ENGAGEMENT_COLUMNS,
                       ["event_date"])


EXPOSURE_COLUMNS = ["exposure_id", "individual_id", "campaign_id", "exposure_timestamp", "channel", "frequency",
                    "placement", "cost", "exposure_date"]


def exposures_tagged(exposures: DataFrame, campaigns: DataFrame, individuals: DataFrame) -> DataFrame:
    plan = campaigns.select(
        "campaign_id", "start_date", "end_date",
        F.when(F.size("channels") > 0, F.transform("channels", lambda c: F.lower(F.trim(c))))
        .otherwise(F.array(F.lit("email"))).alias("allowed"),
        F.lit(True).alias("_plan"))
    ex = (exposures.distinct()
          .join(_keys(individuals, "individual_id"), "individual_id", "left")
          .join(small_side(plan), "campaign_id", "left"))
    channel = LB.folded("channel")
    m = F.unix_micros("exposure_timestamp")
    reason = first_reason([
        ("orphan", F.col("_present").isNull() | F.col("_plan").isNull()),
        ("out_of_flight", (F.col("end_date") < F.col("start_date")) | (m < date_start_micros("start_date"))
         | (m >= date_start_micros("end_date") + F.lit(MICROS_PER_DAY))),
        ("bad_channel", ~F.array_contains(F.col("allowed"), channel)),
        ("bad_frequency", F.col("frequency") < 1),
    ])
    return ex.select("exposure_id", "individual_id", "campaign_id", "exposure_timestamp", channel.alias("channel"),
                     "frequency", "placement", "cost", utc_date("exposure_timestamp").alias("exposure_date"),
                     reason.alias("reason"))


def load_exposures(exposures: DataFrame, campaigns: DataFrame, individuals: DataFrame, location: str):
    return write_split(exposures_tagged(exposures, campaigns, individuals), location, "exposure_id",
                       EXPOSURE_COLUMNS, ["exposure_date"])


RESPONSE_COLUMNS = ["response_id", "individual_id", "campaign_id", "exposure_id", "response_type",
                    "response_timestamp", "exposure_timestamp", "time_to_conversion_hours", "value"]


def responses_tagged(responses: DataFrame, exposures: DataFrame) -> DataFrame:
    keys = exposures.select("exposure_id", F.col("individual_id").alias("_xp"),
                            F.col("campaign_id").alias("_xc")).distinct().withColumn("_match", F.lit(True))
    r = responses.distinct()
    j = r.join(keys, (r["exposure_id"] == keys["exposure_id"]) & (r["individual_id"] == keys["_xp"])
               & (r["campaign_id"] == keys["_xc"]), "left").drop(keys["exposure_id"])
    rtype = LB.folded("response_type")
    reason = first_reason([
        ("bad_type", ~rtype.isin(*LB.RESPONSE_TYPES)),
        ("bad_exposure", F.col("exposure_id").isNotNull() & F.col("_match").isNull()),
        ("before_exposure", F.col("response_timestamp") < F.col("exposure_timestamp")),
        ("bad_value", F.col("value") < 0),
    ])
    has_exposure = F.col("exposure_id").isNotNull() & F.col("exposure_timestamp").isNotNull()
    hours = (F.unix_micros("response_timestamp") - F.unix_micros("exposure_timestamp")) / F.lit(3_600_000_000.0)
    return j.select("response_id", "individual_id", "campaign_id", "exposure_id", rtype.alias("response_type"),
                    "response_timestamp", "exposure_timestamp",
                    F.when(has_exposure, hours).alias("time_to_conversion_hours"), "value",
                    utc_date("response_timestamp").alias("response_date"), reason.alias("reason"))


def load_responses(responses: DataFrame, exposures: DataFrame, location: str):
    clean, bad = write_split(responses_tagged(responses, exposures), location, "response_id",
                             RESPONSE_COLUMNS + ["response_date"], ["response_date"])
    return clean.select(*RESPONSE_COLUMNS), bad
