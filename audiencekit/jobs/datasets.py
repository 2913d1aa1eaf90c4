"""Jobs that write tables: dataset runs, profile refreshes, save modes,
clustered and compacted layouts, manifests and table statistics.

Each writes under a new folder from ``sinks.writers.run_location`` and
returns what it wrote, read back from storage.  Runs that replace a dataset
then make theirs the current one (see ``sinks.versions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.functions.timeutil import utc_date
from audiencekit.operators import profiles as P
from audiencekit.operators.sizing import reliable_checkpoint
from audiencekit.plans.customers import durable_customer_ids as assign_customer_ids
from audiencekit.plans.dataset import generate_dataset
from audiencekit.plans.params import GenerationParams, validate
from audiencekit.plans.publish import KEYS
from audiencekit.plans.publish import publish_clean_dataset as publish
from audiencekit.plans.twin import synthetic_twin
from audiencekit.sinks import writers as W
from audiencekit.sinks.versions import make_current
from audiencekit.sources.tables import TABLE_NAMES, read_table

ENGAGEMENT_SCHEMA_NAME = "audience"


def _t(spark, root, name):
    return read_table(spark, root, name)


def generate_dataset_run(spark: SparkSession, root: str, params: GenerationParams = GenerationParams()) -> DataFrame:
    """Generate and write the ten linked tables from the given places and plan size."""
    validate(params)
    c = _t(spark, root, "campaigns").select("campaign_id").distinct().count()
    p = params.with_(num_campaigns=max(1, c))
    location = W.run_location(spark, "generate_dataset_run")
    written = generate_dataset(spark, _t(spark, root, "households"), p, location)
    make_current(spark, "generate_dataset_run", location)
    return written


def publish_clean_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Clean all raw tables in one run and publish them; rows that arrived, repeated, were rejected and published."""
    location = W.run_location(spark, "publish_clean_dataset")
    report = reliable_checkpoint(publish({name: _t(spark, root, name) for name in KEYS}, location))
    make_current(spark, "publish_clean_dataset", location)
    return report


def durable_customer_ids(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids that outlast merging identity clusters, one quarter of new links after the other."""
    return assign_customer_ids(_t(spark, root, "identity_mappings"), W.run_location(spark, "durable_customer_ids"))


def synthetic_twin_run(spark: SparkSession, root: str) -> DataFrame:
    """Generate a dataset that mirrors the given tables; shares and means of both, side by side."""
    location = W.run_location(spark, "synthetic_twin_run")
    names = ("households", "individuals", "identity_mappings", "content_engagements", "campaigns")
    report = synthetic_twin(spark, {name: _t(spark, root, name) for name in names}, location)
    make_current(spark, "synthetic_twin_run", location)
    return report


def refresh_audience_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Write both profile tables in full; return the per-person summary read back."""
    ind, ev = _t(spark, root, "individuals"), _t(spark, root, "content_engagements")
    loc = W.run_location(spark, "refresh_audience_profiles")
    profiles = reliable_checkpoint(P.person_profiles(ind, ev))
    P.viewership_from_profiles(profiles).write.mode("overwrite").parquet(f"{loc}/viewership_patterns")
    P.attributes_from_profiles(profiles).write.mode("overwrite").parquet(f"{loc}/audience_attributes")
    make_current(spark, "refresh_audience_profiles", loc)
    vp = spark.read.parquet(f"{loc}/viewership_patterns")
    aa = spark.read.parquet(f"{loc}/audience_attributes")
    top = F.try_element_at(F.col("preferred_categories"), F.lit(1))
    summary = vp.select("individual_id", "total_engagements", "frequency_daily_avg",
                        F.when(F.col("total_engagements") > 0, F.when(top != "General", top)).alias("top_category"))
    return summary.join(aa.select("individual_id", "segment_primary", "behavioral_classification"), "individual_id")


def write_table(spark: SparkSession, root: str) -> DataFrame:
    """Save content events as audience.content_engagements partitioned by
    event_date (overwrite); return the saved table."""
    ev = _t(spark, root, "content_engagements").withColumn("event_date", utc_date("timestamp"))
    name = "content_engagements"
    W.write_table(ev, ENGAGEMENT_SCHEMA_NAME, name, W.run_location(spark, "write_table"), "overwrite",
                  ["event_date"])
    return spark.table(f"`{ENGAGEMENT_SCHEMA_NAME}`.`{name}`")


def write_clustered(spark: SparkSession, root: str) -> DataFrame:
    """Exposures saved Z-ordered on campaign_id and individual_id into files of about 128 MB, at least 16."""
    loc, exposures = W.run_location(spark, "write_clustered"), _t(spark, root, "campaign_exposures")
    W.write_clustered(exposures, ["campaign_id", "individual_id"], loc, files=max(16, W.files_bytes(exposures) >> 27))
    return spark.read.parquet(loc)


def write_compacted(spark: SparkSession, root: str, target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Content events rewritten into files of about 128 MB."""
    ev = _t(spark, root, "content_engagements")
    loc = W.run_location(spark, "write_compacted")
    W.write_compacted(ev, loc, target_bytes=target_bytes, source_bytes=W.files_bytes(ev))
    return spark.read.parquet(loc)


def write_dataset(spark: SparkSession, root: str) -> DataFrame:
    """All eight raw tables saved in overwrite mode with a manifest."""
    tables = {n: _t(spark, root, n) for n in TABLE_NAMES}
    location = W.run_location(spark, "write_dataset")
    written = W.write_dataset(tables, location, {"source": root})
    make_current(spark, "write_dataset", location)
    return written


def table_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows, bytes, files, format and location of content events once saved."""
    loc = W.run_location(spark, "table_stats")
    _t(spark, root, "content_engagements").write.mode("errorifexists").parquet(loc)
    return W.table_stats(spark, loc)
