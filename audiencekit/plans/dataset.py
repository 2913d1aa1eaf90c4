"""Building, writing, appending and comparing whole generated datasets.

A run validates its config before any Spark work, then writes the ten
tables in dependency order.  Each table is written once and its children
are generated from the written copy, so no plan recomputes its parents and
a lost executor recomputes at most the table being written.  Row counts come
from ``observe`` on the write itself.  A run record (config, status, counts)
says ``running`` before the first table, and ``written`` or ``failed`` at the end.

Because every draw is keyed, rerunning a config and seed reproduces each
table exactly, so restarting a stopped run simply rewrites every table.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audiencekit.operators.profiles import attributes_from_profiles, person_profiles, viewership_from_profiles
from audiencekit.operators.sizing import reliable_checkpoint
from audiencekit.plans import generate as G
from audiencekit.plans.params import GenerationParams, validate

TABLES = ["households", "individuals", "identity_mappings", "content_engagements", "viewership_patterns",
          "audience_attributes", "campaigns", "campaign_exposures", "response_events", "outcome_metrics"]

# Keys of the tables that grow with each appended batch, and how their
# foreign keys follow: table -> (key, [(fk column, parent table)]).
BATCH_KEYS = {
    "households": ("household_id", []),
    "individuals": ("individual_id", [("household_id", "households")]),
    "identity_mappings": ("mapping_id", [("individual_id", "individuals")]),
    "content_engagements": ("event_id", [("individual_id", "individuals")]),
}


def _save(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path), int(obs.get["rows"])


def _record(spark: SparkSession, location: str, p: GenerationParams | dict, status: str,
            counts: dict[str, int], error: str | None = None) -> None:
    cfg = json.dumps(p.to_dict() if isinstance(p, GenerationParams) else p, sort_keys=True, default=str)
    rows = [(t, counts.get(t), status, cfg, error) for t in TABLES]
    schema = "table_name string, row_count bigint, status string, config string, error string"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{location}/_run")


def generate_dataset(spark: SparkSession, places_source: DataFrame, params: GenerationParams,
                     location: str) -> DataFrame:
    """Generate and write the ten tables under ``location``; return the run
    record (table_name, row_count, status)."""
    p = validate(params)
    counts: dict[str, int] = {}
    _record(spark, location, p, "running", counts)  # so that a killed run never shows an earlier success
    try:
        hh, counts["households"] = _save(G.gen_households(spark, G.valid_places(places_source), p),
                                         f"{location}/households")
        ind, counts["individuals"] = _save(G.gen_individuals(hh, p), f"{location}/individuals")
        _, counts["identity_mappings"] = _save(G.gen_identity_mappings(ind, p), f"{location}/identity_mappings")
        ev, counts["content_engagements"] = _save(G.gen_engagements(ind, p), f"{location}/content_engagements")
        prof = reliable_checkpoint(person_profiles(ind, G.as_raw_events(ev), p.thresholds, unique_events=True))
        _, counts["viewership_patterns"] = _save(viewership_from_profiles(prof, p.as_of),
                                                 f"{location}/viewership_patterns")
        aa, counts["audience_attributes"] = _save(attributes_from_profiles(prof, p.seed, p.as_of),
                                                  f"{location}/audience_attributes")
        cp, counts["campaigns"] = _save(G.gen_campaigns(spark, p), f"{location}/campaigns")
        ex, counts["campaign_exposures"] = _save(
            G.gen_exposures(aa.select("individual_id", "segment_primary"), cp, p), f"{location}/campaign_exposures")
        rs, counts["response_events"] = _save(
            G.gen_responses(ex, aa.select("individual_id", "propensity_to_convert"), p),
            f"{location}/response_events")
        _, counts["outcome_metrics"] = _save(G.outcome_metrics(rs, p), f"{location}/outcome_metrics")
    except Exception as exc:
        _record(spark, location, p, "failed", counts, f"{type(exc).__name__}: {exc}")
        raise
    _record(spark, location, p, "written", counts)
    return spark.read.parquet(f"{location}/_run").select("table_name", "row_count", "status")


def comparable(df: DataFrame) -> DataFrame:
    """Rows with map columns as sorted entry arrays, so sets of rows can be
    compared with ``exceptAll``."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.MapType):
            cols.append(F.array_sort(F.map_entries(F.col(f.name))).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold the same multiset of rows."""
    ca, cb = comparable(a), comparable(b.select(*a.columns))
    return ca.exceptAll(cb).limit(1).count() == 0 and cb.exceptAll(ca).limit(1).count() == 0


def max_keys(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Largest key of each batch table (0 when empty), in one aggregate each."""
    out = {}
    for name, (key, _) in BATCH_KEYS.items():
        v = tables[name].agg(F.max(key)).collect()[0][0]
        out[name] = int(v or 0)
    return out


def generate_batch(spark: SparkSession, places_source: DataFrame, params: GenerationParams,
                   after: dict[str, int]) -> dict[str, DataFrame]:
    """A batch of new households and their people, links and events whose
    keys all lie above ``after`` (the largest key of each table so far).

    Rows are generated with local ids, then every key and foreign key is
    shifted by the largest key of its table, so children refer only to new
    parents and no key can clash with an earlier batch.
    """
    p = validate(params)
    hh = G.gen_households(spark, G.valid_places(places_source), p)
    ind = G.gen_individuals(hh, p)
    im = G.gen_identity_mappings(ind, p)
    ev = G.gen_engagements(ind, p)
    local = {"households": hh, "individuals": ind, "identity_mappings": im, "content_engagements": ev}
    out = {}
    for name, df in local.items():
        key, fks = BATCH_KEYS[name]
        shifted = df.withColumn(key, F.col(key) + F.lit(after[name]))
        for fk, parent in fks:
            shifted = shifted.withColumn(fk, F.col(fk) + F.lit(after[parent]))
        if name == "identity_mappings":
            shifted = shifted.withColumn("identifier_value", F.md5(F.concat(
                F.col("mapping_id").cast("string"), F.lit(str(p.seed)), F.col("identifier_type"))))
        out[name] = shifted
    return out


def write_batch(tables: dict[str, DataFrame], location: str, batch_id: int, first: bool = False) -> None:
    """Write each table's rows under ``batch_id``.

    The first batch creates the tables; later batches append a new
    ``batch_id`` partition and leave earlier partitions untouched.
    """
    for name, df in tables.items():
        tagged = df.withColumn("batch_id", F.lit(batch_id).cast("int"))
        writer = tagged.write.partitionBy("batch_id")
        if first:
            writer.mode("overwrite").parquet(f"{location}/{name}")
        else:
            writer.mode("append").parquet(f"{location}/{name}")


def batch_counts(spark: SparkSession, location: str, names: list[str]) -> DataFrame:
    """Rows and distinct keys per (table, batch)."""
    parts = []
    for name in names:
        key = BATCH_KEYS[name][0]
        t = spark.read.parquet(f"{location}/{name}")
        parts.append(t.groupBy("batch_id").agg(F.count(F.lit(1)).alias("row_count"),
                                               F.countDistinct(key).alias("distinct_keys"))
                     .select(F.lit(name).alias("table_name"), F.col("batch_id").cast("int"), "row_count",
                             "distinct_keys"))
    out = parts[0]
    for df in parts[1:]:
        out = out.unionByName(df)
    return out


def read_as_of_batch(spark: SparkSession, location: str, table: str, batch_id: int) -> DataFrame:
    """A batched table as it stood after batch ``batch_id``: a partition
    filter on batch_id, so later batches are never read."""
    return spark.read.parquet(f"{location}/{table}").where(F.col("batch_id") <= F.lit(batch_id))
