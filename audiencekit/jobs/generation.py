"""Generation jobs: each reads the given tables for its inputs (places,
people, events, the campaign plan) and generates new rows from them with the
documented defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.operators.profiles import person_segments
from audiencekit.plans import generate as G
from audiencekit.plans.params import GenerationParams, validate
from audiencekit.sources.tables import read_table

DEFAULTS = GenerationParams()


def _t(spark, root, name):
    return read_table(spark, root, name)


def gen_households(spark: SparkSession, root: str, params: GenerationParams = DEFAULTS) -> DataFrame:
    """10,000 households placed on the well-formed places of the given households."""
    p = validate(params)
    return G.gen_households(spark, G.valid_places(_t(spark, root, "households")), p)


def market_weights(households: DataFrame) -> dict[str, float]:
    """Each city of the well-formed places, weighted by its share of their households (one entry per city)."""
    cities = (G.at_valid_place(households).groupBy(F.trim("location_city").alias("city"))
              .agg(F.count_distinct("household_id").alias("n")).orderBy("city").collect())
    total = sum(r["n"] for r in cities)
    return {r["city"]: r["n"] / total for r in cities}


def gen_households_by_market(spark: SparkSession, root: str, params: GenerationParams = DEFAULTS) -> DataFrame:
    """Households whose city follows market weights from the given households."""
    hh = _t(spark, root, "households")
    p = validate(params.with_(location_distribution=market_weights(hh)))
    return G.gen_households(spark, G.valid_places(hh), p)


def gen_individuals(spark: SparkSession, root: str, params: GenerationParams = DEFAULTS) -> DataFrame:
    """household_size people for each given household."""
    return G.gen_individuals(_t(spark, root, "households"), validate(params))


def gen_identity_mappings(spark: SparkSession, root: str, params: GenerationParams = DEFAULTS) -> DataFrame:
    """2-15 hashed identifiers for each given person."""
    return G.gen_identity_mappings(_t(spark, root, "individuals"), validate(params))


def gen_engagements(spark: SparkSession, root: str, params: GenerationParams = DEFAULTS) -> DataFrame:
    """Content events for each given person, daily pattern over 30 days."""
    return G.gen_engagements(_t(spark, root, "individuals"), validate(params))


def gen_engagements_with_preferences(spark: SparkSession, root: str,
                                     params: GenerationParams = DEFAULTS) -> DataFrame:
    """Content events biased toward each person's most frequent given category."""
    ind = _t(spark, root, "individuals")
    prefs = G.preferred_categories(ind, _t(spark, root, "content_engagements"))
    return G.gen_engagements(ind, validate(params), prefs)


def gen_campaigns(spark: SparkSession, root: str, params: GenerationParams = DEFAULTS) -> DataFrame:
    """As many campaigns as the given plan holds."""
    c = _t(spark, root, "campaigns").select("campaign_id").distinct().count()
    return G.gen_campaigns(spark, validate(params.with_(num_campaigns=max(1, c))))


def gen_exposures(spark: SparkSession, root: str, params: GenerationParams = DEFAULTS) -> DataFrame:
    """Sampled exposures of the given people to the given campaigns, by segment."""
    seg = person_segments(_t(spark, root, "individuals"), _t(spark, root, "content_engagements"))
    return G.gen_exposures(seg, _t(spark, root, "campaigns"), validate(params))


def gen_responses(spark: SparkSession, root: str, params: GenerationParams = DEFAULTS) -> DataFrame:
    """Responses to the given exposures, lifted by propensity."""
    p = validate(params)
    props = G.propensities(_t(spark, root, "individuals"), _t(spark, root, "content_engagements"), p)
    return G.gen_responses(_t(spark, root, "campaign_exposures"), props, p)


def outcome_metrics(spark: SparkSession, root: str, params: GenerationParams = DEFAULTS) -> DataFrame:
    """Status, revenue, engagement score and attribution label per given response."""
    return G.outcome_metrics(_t(spark, root, "response_events"), validate(params))


def fan_out_skewed(spark: SparkSession, root: str, params: GenerationParams = DEFAULTS) -> DataFrame:
    """Power-law child-row counts (mean 50) for each given person."""
    return G.fan_out_counts(_t(spark, root, "individuals"), validate(params), "power_law")


def time_seasonal(spark: SparkSession, root: str, params: GenerationParams = DEFAULTS) -> DataFrame:
    """Event times redrawn over a year with a late-December peak."""
    return G.time_seasonal(_t(spark, root, "content_engagements"), validate(params))


def correlated_income(spark: SparkSession, root: str, params: GenerationParams = DEFAULTS) -> DataFrame:
    """Personal income rising with age and education for each given person."""
    return G.correlated_income(_t(spark, root, "individuals"), validate(params))


def identifier_lifecycle(spark: SparkSession, root: str, params: GenerationParams = DEFAULTS) -> DataFrame:
    """Seen interval, activity, confidence and primary flag per given link."""
    return G.identifier_lifecycle(_t(spark, root, "identity_mappings"), validate(params))
