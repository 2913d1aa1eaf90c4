"""Cleaning all raw tables together, so that every link in the result holds.

Tables are cleaned from parents to children.  A child is checked against the
rows of its parents that were published, not against all that arrived, so
whatever hangs on a rejected row is rejected with it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.sources import loaders as L

#: Order of publication, the key of each table and how it is stored.
KEYS = {"households": "household_id", "individuals": "individual_id", "identity_mappings": "mapping_id",
        "content_engagements": "event_id", "campaigns": "campaign_id", "campaign_exposures": "exposure_id",
        "response_events": "response_id"}
PARTITIONS = {"content_engagements": ["event_date"], "campaign_exposures": ["exposure_date"], "response_events": ["response_date"]}


def one_per_key(tagged: DataFrame, key: str) -> DataFrame:
    """One row per key: one that passes if there is any, and the smallest of several."""
    rest = [c for c in tagged.columns if c != key]
    best = tagged.groupBy(key).agg(F.min(F.struct(F.col("reason").isNotNull().alias("bad"), *rest)).alias("row"))
    return best.select(key, "row.*").select(*tagged.columns)


def campaigns_tagged(campaigns: DataFrame) -> DataFrame:
    return campaigns.withColumn("reason", L.first_reason([
        ("bad_dates", F.col("end_date") < F.col("start_date")),
        ("bad_budget", ~F.coalesce(F.col("budget") > 0, F.lit(False)))]))


def _responses_tagged(responses: DataFrame, exposures: DataFrame, individuals: DataFrame, campaigns: DataFrame) -> DataFrame:
    tagged = L.responses_tagged(responses, exposures)
    person = individuals.select("individual_id").distinct().withColumn("_person", F.lit(True))
    plan = campaigns.select("campaign_id").distinct().withColumn("_plan", F.lit(True))
    known = tagged.join(person, "individual_id", "left").join(plan, "campaign_id", "left")
    orphan = F.col("_person").isNull() | F.col("_plan").isNull()
    return known.withColumn("reason", F.coalesce("reason", F.when(orphan, F.lit("orphan")))).select(*tagged.columns)


def publish_clean_dataset(raw: dict[str, DataFrame], location: str) -> DataFrame:
    """Write the clean tables and a table of rejected rows under ``location``.

    Each table's folder holds its published rows under ``outcome=clean``;
    ``rejected`` lists table_name, key and reason.  Returns, per table, the
    rows that arrived, that repeated a key, that were rejected and published.
    """
    clean: dict[str, DataFrame] = {}
    rejected = {}
    rules = {
        "households": lambda t: L.households_tagged(t),
        "individuals": lambda t: L.individuals_tagged(t, clean["households"]),
        "identity_mappings": lambda t: L.mappings_tagged(t, clean["individuals"]),
        "content_engagements": lambda t: L.engagements_tagged(t, clean["individuals"]),
        "campaigns": campaigns_tagged,
        "campaign_exposures": lambda t: L.exposures_tagged(t, clean["campaigns"], clean["individuals"]),
        "response_events": lambda t: _responses_tagged(t, clean["campaign_exposures"], clean["individuals"], clean["campaigns"]),
    }
    for name, key in KEYS.items():
        tagged = rules[name](raw[name])
        if name != "content_engagements":  # which is reduced to the first arrival of each event already
            tagged = one_per_key(tagged, key)
        columns = [c for c in tagged.columns if c != "reason"]
        clean[name], rejected[name] = L.write_split(tagged, f"{location}/{name}", key, columns, PARTITIONS.get(name))
    together = reduce(DataFrame.unionByName, [
        bad.select(F.lit(name).alias("table_name"), F.col(KEYS[name]).alias("key"), "reason") for name, bad in rejected.items()])
    together.write.mode("errorifexists").parquet(f"{location}/rejected")
    counts = [("raw", raw), ("rejected", rejected), ("published", clean)]
    rows = reduce(DataFrame.unionByName, [
        tables[name].agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), F.lit(kind).alias("kind"), "n")
        for kind, tables in counts for name in KEYS])
    return rows.groupBy("table_name").pivot("kind", ["raw", "rejected", "published"]).agg(F.sum("n")).selectExpr(
        "table_name", "raw AS raw_rows", "raw - rejected - published AS repeated_rows", "rejected AS rejected_rows",
        "published AS published_rows")
