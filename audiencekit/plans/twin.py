"""A generated dataset that mirrors given tables: measure them, set up the generator, run it and compare.

The measures are label shares and a few means, sums over each table, so a
market of any size comes down to some fifty numbers.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.functions import labels as LB
from audiencekit.plans.dataset import generate_dataset
from audiencekit.plans.generate import as_raw_events
from audiencekit.plans.params import from_config
from audiencekit.sources.canonical import first_arrivals
from audiencekit.sources.loaders import exact_label

#: Section of the config that each measured setting belongs to.
SECTION_OF = {
    "income_brackets": "household_config", "size_distribution": "household_config", "gender_distribution": "demographics_config",
    "education_distribution": "demographics_config", "employment_distribution": "demographics_config", "age_range": "demographics_config",
    "identifier_types": "demographics_config", "identifiers_per_person": "demographics_config", "event_types": "engagement_config",
    "content_categories": "engagement_config", "num_events_per_person": "engagement_config"}
REPORT = "setting string, label string, given_value double, generated_value double"


def _once(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per key; of several the one with the smallest values."""
    return df.groupBy(key).agg(F.min(F.struct(*columns)).alias("row")).select(key, "row.*")


def _shares(df: DataFrame, settings: dict[str, tuple[Column, list[str]]], numbers: dict[str, Column]) -> dict:
    """Shares of each setting's labels, and mean and spread of each number, in one pass.  Other labels don't count."""
    counts = [F.count_if(value == label) for value, labels in settings.values() for label in labels]
    moments = [f(value) for value in numbers.values() for f in (F.avg, F.stddev_pop)]
    row, out = [x or 0 for x in df.agg(*counts, *moments).first()], {}
    for name, (_, labels) in settings.items():
        held, row = row[: len(labels)], row[len(labels):]
        out[name] = {label: n / max(1, sum(held)) for label, n in zip(labels, held)}
    for name in numbers:
        out[name], row = {"mean": float(row[0]), "std_dev": float(row[1])}, row[2:]
    return out


def measures(tables: dict[str, DataFrame]) -> dict[str, dict[str, float]]:
    """Shares by label, or mean and standard deviation, of every setting that a twin copies.

    Each key counts once and labels are cleaned as when loading; no row is
    rejected.  Figures per person are over people with any.
    """
    homes = _once(tables["households"], "household_id", ["income_bracket", "household_size"])
    people = _once(tables["individuals"], "individual_id", ["age", "gender", "education", "employment_status"])
    links = _once(tables["identity_mappings"], "mapping_id", ["individual_id", "identifier_type"])
    events = first_arrivals(tables["content_engagements"], "event_id", "ingested_at", ["individual_id", "engagement_type", "content_category"])
    within = lambda name, lo, hi: F.when(F.col(name).between(lo, hi), F.col(name))
    per_person = lambda df: df.where("individual_id IS NOT NULL").groupBy("individual_id").agg(F.count(F.lit(1)).alias("n"))
    return {
        **_shares(homes, {"income_brackets": (exact_label(F.col("income_bracket"), LB.INCOME_BRACKETS), LB.INCOME_BRACKETS)},
                  {"size_distribution": within("household_size", 1, 10)}),
        **_shares(people, {
            "gender_distribution": (LB.gender(), LB.GENDERS),
            "education_distribution": (LB.canonical("education", LB.EDUCATION_LEVELS), LB.EDUCATION_LEVELS),
            "employment_distribution": (LB.canonical("employment_status", LB.EMPLOYMENT_STATUSES), LB.EMPLOYMENT_STATUSES)},
            {"age_range": within("age", 18, 100)}),
        **_shares(links, {"identifier_types": (LB.folded("identifier_type"), LB.IDENTIFIER_TYPES)}, {}),
        **_shares(per_person(links), {}, {"identifiers_per_person": F.col("n")}),
        **_shares(events, {"event_types": (LB.folded("engagement_type"), LB.ENGAGEMENT_TYPES),
                           "content_categories": (LB.category(), LB.CATEGORIES)}, {}),
        **_shares(per_person(events), {}, {"num_events_per_person": F.col("n")}),
    }


def _clamped_mean(mean: float, std: float, low: int, high: int) -> float:
    """Mean of a normal value that is rounded and then held between two bounds."""
    below = lambda x: (1 + math.erf((x - mean) / (std * math.sqrt(2)))) / 2
    return low + sum(1 - below(k - 0.5) for k in range(low + 1, high + 1))


def _size_setting(seen: dict[str, float]) -> dict[str, float]:
    """Household sizes are held between 1 and 10, which shifts their mean; aim so that it lands on the measured one."""
    std, low, high = min(2.0, max(0.5, seen["std_dev"])), 1.0, 6.0
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (middle, high) if _clamped_mean(middle, std, 1, 10) < seen["mean"] else (low, middle)
    return {"mean": low, "std_dev": std}


def _count_setting(seen: dict[str, float], least: int, most: float = math.inf) -> dict[str, float]:
    """Counts are even over mean +- std_dev, which has to stay within the bounds to keep the mean."""
    mean = min(most, max(float(least), seen["mean"]))
    return {"mean": mean, "std_dev": max(0.0, min(seen["std_dev"] * math.sqrt(3), mean - least, most - mean))}


def _age_setting(seen: dict[str, float]) -> dict[str, int]:
    """Ages lie evenly around the middle of their range, three standard deviations to each side."""
    mean = min(99.0, max(19.0, seen["mean"]))
    half = max(1.0, min(3 * seen["std_dev"], mean - 18, 100 - mean))
    return {"min": max(18, round(mean - half)), "max": min(100, round(mean + half))}


def twin_config(seen: dict[str, dict[str, float]], households: int, campaigns: int, seed: int = 42) -> dict:
    """A generation config in sections that reproduces the measures."""
    fitted = {"size_distribution": _size_setting, "age_range": _age_setting,
              "identifiers_per_person": lambda m: _count_setting(m, 2, 15), "num_events_per_person": lambda m: _count_setting(m, 1)}
    names = {"identifiers_per_person": "identity_mappings", "identifier_types": "identifier_type_distribution"}
    config: dict = {"seed": seed, "num_households": max(1, households), "campaign_config": {"num_campaigns": max(1, campaigns)}}
    for setting, values in seen.items():
        if any(values.values()):  # without a single value the default stays
            config.setdefault(SECTION_OF[setting], {})[names.get(setting, setting)] = fitted.get(setting, dict)(values)
    return config


def synthetic_twin(spark: SparkSession, tables: dict[str, DataFrame], location: str, seed: int = 42) -> DataFrame:
    """Write a generated dataset like ``tables``, and its config as JSON, under ``location``.

    Returns (setting, label, given_value, generated_value): shares for each
    documented label, and means with the label ``mean``.
    """
    given = measures(tables)
    counts = [tables[name].select(key).distinct().count() for name, key in (("households", "household_id"), ("campaigns", "campaign_id"))]
    spark.createDataFrame([(json.dumps(twin_config(given, *counts, seed)),)], "value string").coalesce(1).write.text(f"{location}/config")
    params = from_config(json.loads(spark.read.text(f"{location}/config", wholetext=True).first()[0]))
    generate_dataset(spark, tables["households"], params, location)
    read = {name: spark.read.parquet(f"{location}/{name}") for name in ("households", "individuals", "identity_mappings", "content_engagements")}
    made = measures(read | {"content_engagements": as_raw_events(read["content_engagements"])})
    rows = [(setting, label, value, made[setting][label]) for setting, values in given.items()
            for label, value in values.items() if label != "std_dev"]
    return spark.createDataFrame(rows, REPORT)
