"""Datasets that later runs replace, without touching what readers hold open.

Each run writes a folder of its own.  Once it is complete, a row in the job's
list of versions makes it the current one.  A run that fails or is stopped
leaves the earlier version in place, and can simply be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.sinks.writers import output_root, path_exists

VERSIONS = "location string, since timestamp"


def _versions(spark: SparkSession, job: str) -> str:
    return f"{output_root(spark)}/{job}/versions"


def make_current(spark: SparkSession, job: str, location: str) -> None:
    """From now on ``location`` is the job's dataset."""
    spark.range(1, numPartitions=1).select(F.lit(location).alias("location"), F.current_timestamp().alias("since")).write.mode(
        "append").parquet(_versions(spark, job))


def current_location(spark: SparkSession, job: str) -> str:
    """Folder of the job's dataset; raises ``LookupError`` if no run has finished."""
    path = _versions(spark, job)
    latest = spark.read.schema(VERSIONS).parquet(path).orderBy(F.desc("since"), "location").first() if path_exists(spark, path) else None
    if latest is None:
        raise LookupError(f"no finished run of {job}")
    return latest["location"]


def current_table(spark: SparkSession, job: str, table: str) -> DataFrame:
    """A table of the job's dataset."""
    return spark.read.parquet(f"{current_location(spark, job)}/{table}")
