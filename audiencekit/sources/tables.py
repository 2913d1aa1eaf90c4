"""Declared schemas of the raw tables and readers that apply them.

Tables are read with their declared schema, never inferred, so a file whose
types drift fails at the scan instead of deep inside a job.  Readers return
lazy DataFrames: column pruning and filters of later steps reach the Parquet
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, S, TS, D, B, DB = (T.LongType(), T.IntegerType(), T.StringType(), T.TimestampType(),
                         T.DateType(), T.BooleanType(), T.DoubleType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "households": _schema(
        ("household_id", L), ("location_city", S), ("location_state", S), ("location_zip", S),
        ("income_bracket", S), ("household_size", I), ("housing_type", S), ("created_at", TS)),
    "individuals": _schema(
        ("individual_id", L), ("household_id", L), ("age", I), ("gender", S), ("education", S),
        ("employment_status", S), ("income_individual", T.DecimalType(10, 2)), ("created_at", TS)),
    "identity_mappings": _schema(
        ("mapping_id", L), ("individual_id", L), ("identifier_type", S), ("identifier_value", S),
        ("first_seen", TS), ("last_seen", TS), ("active", B)),
    "content_engagements": _schema(
        ("event_id", L), ("individual_id", L), ("content_id", S), ("timestamp", TS),
        ("engagement_type", S), ("duration_seconds", I), ("content_category", S),
        ("device_type", S), ("session_id", S), ("ingested_at", TS)),
    "campaigns": _schema(
        ("campaign_id", L), ("campaign_name", S), ("start_date", D), ("end_date", D),
        ("target_segment", T.ArrayType(S)), ("channels", T.ArrayType(S)),
        ("budget", T.DecimalType(12, 2)), ("goal", S), ("created_at", TS)),
    "campaign_exposures": _schema(
        ("exposure_id", L), ("individual_id", L), ("campaign_id", L), ("exposure_timestamp", TS),
        ("channel", S), ("frequency", I), ("placement", S), ("cost", T.DecimalType(8, 4))),
    "response_events": _schema(
        ("response_id", L), ("individual_id", L), ("campaign_id", L), ("exposure_id", L),
        ("response_type", S), ("response_timestamp", TS), ("exposure_timestamp", TS),
        ("time_to_conversion_hours", DB), ("value", T.DecimalType(10, 2))),
    "device_events": _schema(
        ("signal_id", L), ("identifier_type", S), ("identifier_value", S), ("timestamp", TS),
        ("engagement_type", S), ("content_id", S)),
}

# First column of each table: its key.
KEY_OF = {name: schema.fields[0].name for name, schema in RAW_SCHEMAS.items()}

TABLE_NAMES = list(RAW_SCHEMAS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table under ``root`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]
