"""What happened to people over time: their timelines, rolling ad pressure, and the lift of campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiencekit.functions import labels as LB
from audiencekit.functions.timeutil import MICROS_PER_HOUR
from audiencekit.operators.identity import resolve_identity
from audiencekit.operators.profiles import person_profiles
from audiencekit.operators.sizing import global_rank
from audiencekit.sources.canonical import exposures_once, first_arrivals, responses_once


def frequency_cap_rolling(exposures: DataFrame, cap: int = 10, hours: int = 24) -> DataFrame:
    """People with more than ``cap`` impressions of a campaign within some span of ``hours`` hours.

    peak_impressions is the most in any such span; first_exceeded_at the
    earliest exposure by which a span that ends there holds more than ``cap``.
    """
    each = exposures_once(exposures, ["campaign_id", "individual_id", "exposure_timestamp", "frequency"])
    each = each.withColumn("at", F.unix_micros("exposure_timestamp"))
    span = (Window.partitionBy("campaign_id", "individual_id").orderBy("at")
            .rangeBetween(1 - hours * MICROS_PER_HOUR, Window.currentRow))
    held = each.withColumn("held", F.sum(F.greatest("frequency", F.lit(0))).over(span)).where(F.col("held") > cap)
    return held.groupBy("campaign_id", "individual_id").agg(
        F.max("held").alias("peak_impressions"), F.min("exposure_timestamp").alias("first_exceeded_at"))


def campaign_lift(campaigns: DataFrame, individuals: DataFrame, events: DataFrame, exposures: DataFrame,
                  responses: DataFrame) -> DataFrame:
    """Converters among the people each campaign reached, against those that similar unexposed people suggest.

    Similar people share their segment and activity tier.  Counts by campaign
    and kind of people are all that is compared, never people with people.
    """
    kind = ["segment_primary", "behavioral_classification"]
    people = person_profiles(individuals, events).select("individual_id", *kind)
    kinds = people.groupBy(*kind).agg(F.count(F.lit(1)).alias("n"))
    everyone = kinds.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    exposed = exposures_once(exposures, ["campaign_id", "individual_id"]).select(
        "campaign_id", "individual_id", F.lit(1).alias("exposed"), F.lit(0).alias("converted"))
    converted = responses_once(responses, ["campaign_id", "individual_id", "response_type"]).where(
        LB.is_conversion("response_type")).select(
        "campaign_id", "individual_id", F.lit(0).alias("exposed"), F.lit(1).alias("converted"))
    met = exposed.unionByName(converted).groupBy("campaign_id", "individual_id").agg(
        F.max("exposed").alias("exposed"), F.max("converted").alias("converted"))
    by_kind = met.join(people, "individual_id").groupBy("campaign_id", *kind).agg(
        F.sum("exposed").alias("e"), F.sum(F.col("exposed") * F.col("converted")).alias("ec"),
        F.sum("converted").alias("c")).join(kinds, kind)
    totals = by_kind.groupBy("campaign_id").agg(
        F.sum("e").alias("exposed_people"), F.sum("ec").alias("exposed_converters"),
        F.expr(f"try_divide(sum(c - ec), {everyone} - sum(e))").alias("any_share"))
    expected = by_kind.join(totals.select("campaign_id", "any_share"), "campaign_id").where("e > 0").groupBy("campaign_id").agg(
        F.sum(F.expr("e * if(n > e, (c - ec) / (n - e), any_share)")).alias("expected_converters"))
    out = campaigns.select("campaign_id").distinct().join(totals, "campaign_id", "left").join(expected, "campaign_id", "left")
    out = out.select(
        "campaign_id", F.coalesce("exposed_people", F.lit(0)).alias("exposed_people"),
        F.coalesce("exposed_converters", F.lit(0)).alias("exposed_converters"),
        F.when(F.coalesce("exposed_people", F.lit(0)) == 0, 0.0).otherwise(F.col("expected_converters")).alias("expected_converters"))
    out = out.withColumn("incremental_converters", F.col("exposed_converters") - F.col("expected_converters"))
    return out.withColumn("lift", F.expr("try_divide(incremental_converters, expected_converters)"))


def customer_timeline(events: DataFrame, signals: DataFrame, mappings: DataFrame, exposures: DataFrame,
                      responses: DataFrame) -> DataFrame:
    """Everything known about each person in order of time, numbered from 1.

    Steps come from one global order of all items, so a person with a large
    share of them is numbered by many tasks.
    """
    none = F.lit(None).cast("bigint").alias("campaign_id")

    def items(df: DataFrame, source: str, key: str, at: str, activity: str, campaign=F.col("campaign_id")) -> DataFrame:
        return df.select("individual_id", F.col(at).alias("happened_at"), F.lit(source).alias("source"),
                         F.col(key).alias("source_id"), LB.folded(activity).alias("activity"), campaign)

    seen = first_arrivals(events, "event_id", "ingested_at", ["individual_id", "timestamp", "engagement_type"])
    owned = resolve_identity(signals, mappings).where("match_status = 'matched'").select("signal_id", "individual_id")
    owned = signals.select("signal_id", "timestamp", "engagement_type").join(owned, "signal_id")
    shown = exposures_once(exposures, ["individual_id", "campaign_id", "exposure_timestamp", "channel"])
    answered = responses_once(responses, ["individual_id", "campaign_id", "response_timestamp", "response_type"])
    all_items = (items(seen, "content", "event_id", "timestamp", "engagement_type", none)
                 .unionByName(items(owned, "signal", "signal_id", "timestamp", "engagement_type", none))
                 .unionByName(items(shown, "exposure", "exposure_id", "exposure_timestamp", "channel"))
                 .unionByName(items(answered, "response", "response_id", "response_timestamp", "response_type"))
                 .where("individual_id IS NOT NULL"))
    ranked = global_rank(all_items, ["individual_id", "happened_at", "source", "source_id"], "rank")
    first = ranked.groupBy("individual_id").agg(F.min("rank").alias("first"))
    return ranked.join(first, "individual_id").select(
        "individual_id", (F.col("rank") - F.col("first") + 1).alias("step"), "happened_at", "source", "source_id",
        "activity", "campaign_id")
