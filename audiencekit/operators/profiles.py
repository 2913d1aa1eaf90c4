"""Viewing profiles, segments and activity scores derived from content events.

All per-person figures come from one aggregation: after the event dedupe,
``groupBy(individual_id)`` computes the count, first and last time and a
``count_if`` per category, device and hour.  Those are fixed-width partial
aggregates, so a person holding a large share of all events is combined
map-side and never lands whole in one task.  Rankings (top categories,
preferred device, peak hour) are then sorts of tiny literal-sized arrays per
row, not windows over the events.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencekit.functions import draws
from audiencekit.functions import labels as LB
from audiencekit.functions.timeutil import (DEFAULT_AS_OF, MICROS_PER_DAY, epoch_micros,
                                            ts_lit, utc_date, utc_hour, whole_seconds)
from audiencekit.sources.canonical import people, person_events

# Activity tier thresholds on daily frequency: Heavy, Moderate and Light User.
DEFAULT_THRESHOLDS = (10.0, 2.0, 0.5)
# Propensity band of each tier: (low, high).
PROPENSITY_BANDS = {
    "Heavy User": (0.6, 0.9),
    "Moderate User": (0.3, 0.6),
    "Light User": (0.1, 0.3),
    "Churned": (0.0, 0.1),
}
# Profile defaults for a person without events.
DEFAULT_DEVICE = "mobile"
DEFAULT_PEAK_HOUR = 20
DEFAULT_CATEGORY = "General"
LIFETIME_VALUE_FACTOR = 2.5


def _rank_sql(prefix: str, labels: list, value_field: str) -> str:
    """SQL text of the non-empty (count desc, label asc) ranking of per-label
    count columns, as an array of struct<neg, label, n>."""
    items = ", ".join(
        f"named_struct('neg', -{prefix}{i}, '{value_field}', {lab if isinstance(lab, int) else repr(lab)}, "
        f"'n', {prefix}{i})" for i, lab in enumerate(labels, start=1))
    return f"filter(array_sort(array({items})), x -> x.n > 0)"


def activity_aggregate(events: DataFrame, unique: bool = False) -> DataFrame:
    """Per person with events: counts, times and label rankings.

    ``events`` is raw content events; they are deduplicated first.  Output:
    individual_id, total_engagements, first_engagement, last_engagement,
    categorised (events with a known category), categories (ranked
    struct<neg,category,n>), devices (ranked struct<neg,device,n>) and hours
    (ranked struct<neg,hour,n>).
    """
    ev = person_events(events, unique).select(
        "individual_id", "timestamp", "category_code", "device_code",
        utc_hour("timestamp").alias("hour"))
    aggs = ["count(1) AS total_engagements", "min(timestamp) AS first_engagement",
            "max(timestamp) AS last_engagement"]
    aggs += [f"count_if(category_code = {i}) AS c{i}" for i in range(1, len(LB.CATEGORIES) + 1)]
    aggs += [f"count_if(device_code = {i}) AS d{i}" for i in range(1, len(LB.DEVICES) + 1)]
    aggs += [f"count_if(hour = {h}) AS h{h + 1}" for h in range(24)]
    agg = ev.groupBy("individual_id").agg(*[F.expr(a) for a in aggs])
    categorised = " + ".join(f"c{i}" for i in range(1, len(LB.CATEGORIES) + 1))
    return agg.selectExpr(
        "individual_id", "total_engagements", "first_engagement", "last_engagement",
        f"{categorised} AS categorised",
        f"{_rank_sql('c', LB.CATEGORIES, 'category')} AS categories",
        f"{_rank_sql('d', LB.DEVICES, 'device')} AS devices",
        f"{_rank_sql('h', list(range(24)), 'hour')} AS hours",
    )


def daily_frequency(total: Column, first: Column, last: Column) -> Column:
    """total / max(1, whole seconds from first to last / 86400)."""
    days = (whole_seconds(last) - whole_seconds(first)) / F.lit(86400.0)
    return total / F.greatest(F.lit(1.0), days)


def behavior_tier(freq: Column, thresholds=DEFAULT_THRESHOLDS) -> Column:
    heavy, moderate, light = thresholds
    return (F.when(freq >= F.lit(heavy), F.lit("Heavy User"))
            .when(freq >= F.lit(moderate), F.lit("Moderate User"))
            .when(freq >= F.lit(light), F.lit("Light User"))
            .otherwise(F.lit("Churned")))


def top_category_names(categories: Column, k: int) -> Column:
    return F.transform(F.slice(categories, 1, k), lambda x: x["category"])


def person_profiles(individuals: DataFrame, events: DataFrame,
                    thresholds=DEFAULT_THRESHOLDS, unique_events: bool = False) -> DataFrame:
    """Every distinct person, with activity figures and defaults for people
    without events: individual_id, total_engagements, frequency_daily_avg,
    first/last_engagement (NULL without events), categorised, categories,
    devices, hours, top_category, segment_primary, behavioral_classification.
    """
    agg = activity_aggregate(events, unique_events)
    joined = people(individuals).join(agg, "individual_id", "left")
    heavy, moderate, light = thresholds
    days = "((floor(unix_micros(last_engagement) / 1000000) - floor(unix_micros(first_engagement) / 1000000)) / 86400D)"
    base = joined.selectExpr(
        "individual_id",
        "CAST(coalesce(total_engagements, 0) AS BIGINT) AS total_engagements",
        f"CASE WHEN total_engagements IS NULL THEN 0.0D ELSE total_engagements / greatest(1.0D, {days}) END"
        " AS frequency_daily_avg",
        "first_engagement", "last_engagement",
        "coalesce(categorised, 0) AS categorised",
        "coalesce(categories, CAST(array() AS array<struct<neg:bigint,category:string,n:bigint>>)) AS categories",
        "devices", "hours")
    return base.selectExpr(
        "*", "try_element_at(categories, 1).category AS top_category").selectExpr(
        "*", f"{LB.segment_sql('top_category')} AS segment_primary",
        f"CASE WHEN frequency_daily_avg >= {float(heavy)}D THEN 'Heavy User' "
        f"WHEN frequency_daily_avg >= {float(moderate)}D THEN 'Moderate User' "
        f"WHEN frequency_daily_avg >= {float(light)}D THEN 'Light User' ELSE 'Churned' END"
        " AS behavioral_classification")


def viewership_patterns(individuals: DataFrame, events: DataFrame,
                        as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One viewing profile per person, with documented defaults."""
    return viewership_from_profiles(person_profiles(individuals, events), as_of)


def viewership_from_profiles(p: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Viewing profiles from ``person_profiles`` output."""
    names = top_category_names(F.col("categories"), 3)
    return p.select(
        F.col("individual_id").alias("pattern_id"),
        "individual_id",
        "total_engagements",
        "frequency_daily_avg",
        F.coalesce(F.col("last_engagement"), ts_lit(as_of)).alias("recency_last_engagement"),
        F.when(F.size(names) > 0, names).otherwise(F.array(F.lit(DEFAULT_CATEGORY))).alias("preferred_categories"),
        F.coalesce(F.try_element_at(F.col("devices"), F.lit(1))["device"], F.lit(DEFAULT_DEVICE)).alias("preferred_device"),
        F.coalesce(F.try_element_at(F.col("hours"), F.lit(1))["hour"], F.lit(DEFAULT_PEAK_HOUR)).cast("int").alias("peak_hour"),
        ts_lit(as_of).alias("computed_at"),
    )


def propensity(tier: Column, u: Column) -> Column:
    """Uniform draw within the tier's propensity band."""
    expr = None
    for name, (lo, hi) in PROPENSITY_BANDS.items():
        v = F.lit(lo) + u * F.lit(hi - lo)
        expr = F.when(tier == F.lit(name), v) if expr is None else expr.when(tier == F.lit(name), v)
    return expr


def round_cents(x: Column, precision: int = 10) -> Column:
    """Round half up to cents as decimal(precision, 2), via whole cents."""
    cents = F.floor(x * F.lit(100.0) + F.lit(0.5))
    return (cents.cast(f"decimal({precision + 2},0)") / F.lit(100)).cast(f"decimal({precision},2)")


def affinity_map(categories: Column, categorised: Column) -> Column:
    entries = F.transform(categories, lambda x: F.struct(x["category"].alias("key"),
                                                         (x["n"] / categorised).alias("value")))
    default = F.create_map(F.lit(DEFAULT_CATEGORY), F.lit(1.0))
    return F.when(F.size(categories) > 0, F.map_from_entries(entries)).otherwise(default)


def audience_attributes(individuals: DataFrame, events: DataFrame, seed: int = 42,
                        as_of: datetime = DEFAULT_AS_OF, thresholds=DEFAULT_THRESHOLDS) -> DataFrame:
    """One audience record per person: tier, segments, affinities, propensity
    and lifetime value."""
    return attributes_from_profiles(person_profiles(individuals, events, thresholds), seed, as_of)


def attributes_from_profiles(p: DataFrame, seed: int = 42, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Audience records from ``person_profiles`` output."""
    u = draws.uniform(seed, "propensity", F.col("individual_id"))
    prop = propensity(F.col("behavioral_classification"), u)
    cats = F.col("categories")
    secondary = F.when(F.size(cats) >= 2, F.transform(F.slice(cats, 2, 2), lambda x: x["category"]))
    return p.select(
        F.col("individual_id").alias("attribute_id"),
        "individual_id",
        "segment_primary",
        secondary.alias("segment_secondary"),
        affinity_map(cats, F.col("categorised")).alias("affinity_scores"),
        "behavioral_classification",
        prop.alias("propensity_to_convert"),
        round_cents(F.col("total_engagements") * prop * F.lit(LIFETIME_VALUE_FACTOR)).alias("lifetime_value_estimate"),
        ts_lit(as_of).alias("computed_at"),
    )


def activity_summary(events: DataFrame) -> DataFrame:
    ev = person_events(events)
    agg = ev.groupBy("individual_id").agg(
        F.count(F.lit(1)).alias("total_engagements"),
        F.min("timestamp").alias("first_engagement"),
        F.max("timestamp").alias("last_engagement"))
    return agg.withColumn("frequency_daily_avg", daily_frequency(
        F.col("total_engagements"), F.col("first_engagement"), F.col("last_engagement")))


def category_affinity(events: DataFrame) -> DataFrame:
    agg = activity_aggregate(events).where(F.col("categorised") > 0)
    return agg.select("individual_id", "categorised", F.explode("categories").alias("c")).select(
        "individual_id",
        F.col("c.category").alias("content_category"),
        F.col("c.n").alias("event_count"),
        (F.col("c.n") / F.col("categorised")).alias("share"))


def top_categories(events: DataFrame, k: int = 3) -> DataFrame:
    agg = activity_aggregate(events).where(F.col("categorised") > 0)
    return agg.select("individual_id", top_category_names(F.col("categories"), k).alias("top_categories"))


def preferred_device(events: DataFrame) -> DataFrame:
    agg = activity_aggregate(events).where(F.size("devices") > 0)
    first = F.try_element_at(F.col("devices"), F.lit(1))
    return agg.select("individual_id", first["device"].alias("preferred_device"),
                      first["n"].alias("device_events"))


def peak_hour(events: DataFrame) -> DataFrame:
    agg = activity_aggregate(events)
    first = F.try_element_at(F.col("hours"), F.lit(1))
    return agg.select("individual_id", first["hour"].cast("int").alias("peak_hour"),
                      first["n"].alias("hour_events"))


def trailing_activity(individuals: DataFrame, events: DataFrame,
                      as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Events in the 7 and 30 days before as_of and days since the latest."""
    cut = epoch_micros(as_of)
    ev = person_events(events).where(F.unix_micros("timestamp") < F.lit(cut))
    m = F.unix_micros("timestamp")
    agg = ev.groupBy("individual_id").agg(
        F.count_if(m >= F.lit(cut - 7 * MICROS_PER_DAY)).alias("frequency_7d"),
        F.count_if(m >= F.lit(cut - 30 * MICROS_PER_DAY)).alias("frequency_30d"),
        F.max("timestamp").alias("latest"))
    out = people(individuals).join(agg, "individual_id", "left")
    return out.select(
        "individual_id",
        F.coalesce(F.col("frequency_7d"), F.lit(0)).cast("long").alias("frequency_7d"),
        F.coalesce(F.col("frequency_30d"), F.lit(0)).cast("long").alias("frequency_30d"),
        F.datediff(utc_date(ts_lit(as_of)), utc_date("latest")).cast("int").alias("recency_days"))


def recency_frequency_score(individuals: DataFrame, events: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                            recency_weight: float = 0.3, frequency_weight: float = 0.7) -> DataFrame:
    """Blend of recency and 30-day frequency in 0-1.

    The largest 30-day frequency is a scalar subquery: Spark computes it once
    and inlines the value, with no single-partition window.
    """
    t = trailing_activity(individuals, events, as_of)
    m = t.select(F.max("frequency_30d")).scalar()
    rec = F.when(F.col("recency_days").isNull(), F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), F.lit(1.0) - F.col("recency_days") / F.lit(30.0)))
    freq = F.when(m > F.lit(0), F.col("frequency_30d") / m).otherwise(F.lit(0.0))
    return t.select("individual_id", "frequency_30d", "recency_days",
                    (F.lit(recency_weight) * rec + F.lit(frequency_weight) * freq).alias("score"))


def segment_membership(events: DataFrame, threshold: float = 0.3) -> DataFrame:
    aff = category_affinity(events).where(F.col("share") >= F.lit(threshold))
    return aff.select("individual_id", LB.segment_of(F.col("content_category")).alias("segment"),
                      F.col("share").alias("affinity_score"))


def refresh_profiles_summary(individuals: DataFrame, events: DataFrame,
                             thresholds=DEFAULT_THRESHOLDS) -> DataFrame:
    p = person_profiles(individuals, events, thresholds)
    return p.select("individual_id", "total_engagements", "frequency_daily_avg", "top_category",
                    "segment_primary", "behavioral_classification")


def segment_tier_summary(individuals: DataFrame, events: DataFrame,
                         thresholds=DEFAULT_THRESHOLDS) -> DataFrame:
    """People, summed events and mean frequency per (segment, tier)."""
    p = person_profiles(individuals, events, thresholds)
    return p.groupBy("segment_primary", "behavioral_classification").agg(
        F.count(F.lit(1)).alias("people"),
        F.sum("total_engagements").alias("total_engagements"),
        F.avg("frequency_daily_avg").alias("avg_frequency"))


def person_segments(individuals: DataFrame, events: DataFrame) -> DataFrame:
    """individual_id and segment_primary for every distinct person."""
    return person_profiles(individuals, events).select("individual_id", "segment_primary")
