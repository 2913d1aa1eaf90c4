"""Campaign reporting: funnel, pacing, cost efficiency, reach and overlap.

Exposure and response tables grow with the data; the campaign plan does not.
Per-campaign figures are partial + final hash aggregates, so a campaign with
a large share of exposures is combined map-side.  The plan is joined as a
broadcast only after its row count is checked (``sizing.small_side``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from audiencekit.functions import labels as LB
from audiencekit.functions.timeutil import MICROS_PER_DAY, date_start_micros, hours_between, utc_date
from audiencekit.operators.sizing import global_rank, small_side
from audiencekit.sources.canonical import exposures_once, responses_once


def _responses(responses: DataFrame, cols: list[str]) -> DataFrame:
    return responses_once(responses, cols)


def campaign_funnel(campaigns: DataFrame, exposures: DataFrame, responses: DataFrame) -> DataFrame:
    """Per campaign: reach, exposures, mean frequency, responses, response
    rate, conversions and revenue; campaigns without activity included."""
    ex = exposures_once(exposures, ["campaign_id", "individual_id", "frequency"]).groupBy("campaign_id").agg(
        F.countDistinct("individual_id").alias("reach"),
        F.count(F.lit(1)).alias("exposures"),
        F.avg("frequency").alias("avg_frequency"))
    conv = LB.is_conversion("response_type")
    rs = _responses(responses, ["campaign_id", "response_type", "value"]).groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(conv).alias("conversions"),
        F.sum(F.when(conv, F.col("value"))).alias("revenue"))
    plan = campaigns.select("campaign_id").distinct()
    out = plan.join(ex, "campaign_id", "left").join(rs, "campaign_id", "left")
    exposures_n = F.coalesce(F.col("exposures"), F.lit(0))
    responses_n = F.coalesce(F.col("responses"), F.lit(0))
    return out.select(
        "campaign_id",
        F.coalesce(F.col("reach"), F.lit(0)).alias("reach"),
        exposures_n.alias("exposures"),
        "avg_frequency",
        responses_n.alias("responses"),
        F.when(exposures_n > 0, responses_n / exposures_n).alias("response_rate"),
        F.coalesce(F.col("conversions"), F.lit(0)).alias("conversions"),
        F.col("revenue").cast("decimal(20,2)").alias("revenue"))


def campaign_pacing(campaigns: DataFrame, exposures: DataFrame) -> DataFrame:
    """Per campaign and flight day: spend, cumulative spend, budget used."""
    days = campaigns.where(F.col("end_date") >= F.col("start_date")).select(
        "campaign_id", "budget", F.explode(F.sequence("start_date", "end_date")).alias("day"))
    spend = (exposures_once(exposures, ["campaign_id", "exposure_timestamp", "cost"])
             .select("campaign_id", utc_date("exposure_timestamp").alias("day"), "cost")
             .groupBy("campaign_id", "day").agg(F.sum("cost").alias("day_spend")))
    joined = days.join(spend, ["campaign_id", "day"], "left")
    w = Window.partitionBy("campaign_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    day_spend = F.coalesce(F.col("day_spend"), F.lit(0)).cast("decimal(20,4)")
    cumulative = F.sum(day_spend).over(w).cast("decimal(20,4)")
    return joined.select(
        "campaign_id", "day", day_spend.alias("day_spend"), cumulative.alias("cumulative_spend"),
        (cumulative.cast("double") / F.col("budget").cast("double")).alias("budget_used"))


def channel_cost_efficiency(exposures: DataFrame, responses: DataFrame) -> DataFrame:
    """Per campaign and channel: exposures, spend, conversions tied to those
    exposures, revenue, cost per conversion and return on spend."""
    ex = exposures_once(exposures, ["campaign_id", "channel", "cost"]).select(
        "exposure_id", "campaign_id", LB.folded("channel").alias("channel"), "cost")
    conv = (_responses(responses, ["exposure_id", "response_type", "value"])
            .where(LB.is_conversion("response_type") & F.col("exposure_id").isNotNull())
            .groupBy("exposure_id").agg(F.count(F.lit(1)).alias("conv_n"), F.sum("value").alias("conv_value")))
    joined = ex.join(conv, "exposure_id", "left")
    agg = joined.groupBy("campaign_id", "channel").agg(
        F.count(F.lit(1)).alias("exposures"),
        F.sum("cost").alias("spend"),
        F.sum("conv_n").alias("conversions"),
        F.sum("conv_value").alias("revenue"))
    spend = F.coalesce(F.col("spend"), F.lit(0)).cast("decimal(20,4)")
    conversions = F.coalesce(F.col("conversions"), F.lit(0)).cast("long")
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(20,2)")
    return agg.select(
        "campaign_id", "channel", "exposures", spend.alias("spend"), conversions.alias("conversions"),
        revenue.alias("revenue"),
        F.when(conversions > 0, spend.cast("double") / conversions).alias("cost_per_conversion"),
        F.when(spend > 0, revenue.cast("double") / spend.cast("double")).alias("roas"))


def reach_frequency(exposures: DataFrame, cap: int = 10) -> DataFrame:
    """Per campaign, people by total impressions 1..cap-1 and cap-or-more."""
    per_person = (exposures_once(exposures, ["campaign_id", "individual_id", "frequency"])
                  .groupBy("campaign_id", "individual_id").agg(F.sum("frequency").alias("imp"))
                  .where(F.col("imp") >= 1))
    buckets = per_person.groupBy("campaign_id", F.least(F.col("imp"), F.lit(cap)).cast("int").alias("impressions")
                                 ).agg(F.count(F.lit(1)).alias("people"))
    total = F.sum("people").over(Window.partitionBy("campaign_id"))
    return buckets.select("campaign_id", "impressions", "people", (F.col("people") / total).alias("reach_share"))


def approx_campaign_reach(exposures: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct people per campaign by HyperLogLog++ (relative sd ``rsd``);
    exposures exact."""
    ex = exposures_once(exposures, ["campaign_id", "individual_id"])
    return ex.groupBy("campaign_id").agg(
        F.approx_count_distinct("individual_id", rsd).cast("long").alias("reach"),
        F.count(F.lit(1)).alias("exposures"))


def out_of_flight(exposures: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Exposures before their campaign's start or after end_date + 1 day."""
    plan = small_side(campaigns.select("campaign_id", "start_date", "end_date"))
    ex = exposures_once(exposures, ["campaign_id", "exposure_timestamp"])
    m = F.unix_micros("exposure_timestamp")
    bad = (m < date_start_micros("start_date")) | (m > date_start_micros("end_date") + F.lit(MICROS_PER_DAY))
    return ex.join(plan, "campaign_id").where(bad).select(
        "exposure_id", "campaign_id", "exposure_timestamp", "start_date", "end_date")


def campaign_performance_by_segment(exposures: DataFrame, responses: DataFrame,
                                    segments: DataFrame) -> DataFrame:
    """Per campaign and segment: exposed people, responders, converters, revenue.

    ``segments`` holds (individual_id, segment_primary); exposed people
    missing from it are Casual User.
    """
    exposed = exposures_once(exposures, ["individual_id", "campaign_id"]).select(
        "campaign_id", "individual_id").distinct()
    conv = LB.is_conversion("response_type")
    per_pair = (_responses(responses, ["individual_id", "campaign_id", "response_type", "value"])
                .groupBy("individual_id", "campaign_id").agg(
                    F.count(F.lit(1)).alias("resp_n"),
                    F.count_if(conv).alias("conv_n"),
                    F.sum(F.when(conv, F.col("value"))).alias("conv_value")))
    joined = (exposed.join(per_pair, ["individual_id", "campaign_id"], "left")
              .join(segments, "individual_id", "left"))
    seg = F.coalesce(F.col("segment_primary"), F.lit(LB.NO_CATEGORY_SEGMENT))
    return joined.groupBy("campaign_id", seg.alias("segment_primary")).agg(
        F.count(F.lit(1)).alias("exposed"),
        F.count_if(F.col("resp_n") > 0).alias("responders"),
        F.count_if(F.col("conv_n") > 0).alias("converters"),
        F.coalesce(F.sum("conv_value"), F.lit(0)).cast("decimal(20,2)").alias("revenue"))


def time_to_conversion_stats(responses: DataFrame) -> DataFrame:
    """Per campaign: count, min, exact median, mean and max hours from
    exposure to conversion.

    The median is exact without gathering a campaign's values in one task:
    conversions get a global rank in (campaign, hours) order, and each
    campaign's middle ranks are looked up by equi-join.
    """
    conv = (_responses(responses, ["campaign_id", "response_type", "response_timestamp", "exposure_timestamp"])
            .where(LB.is_conversion("response_type") & F.col("exposure_timestamp").isNotNull()
                   & (F.col("exposure_timestamp") <= F.col("response_timestamp")))
            .select("response_id", "campaign_id",
                    hours_between("response_timestamp", "exposure_timestamp").alias("hours")))
    stats = conv.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("conversions"), F.min("hours").alias("min_hours"),
        F.avg("hours").alias("mean_hours"), F.max("hours").alias("max_hours"))
    ranked = global_rank(conv, ["campaign_id", "hours", "response_id"], "r")
    first = ranked.groupBy("campaign_id").agg(F.min("r").alias("r0"))
    mids = stats.join(first, "campaign_id").select(
        "campaign_id",
        (F.col("r0") + F.floor((F.col("conversions") - 1) / 2)).cast("long").alias("lo"),
        (F.col("r0") + F.floor(F.col("conversions") / 2)).cast("long").alias("hi"))
    picks = mids.select("campaign_id", F.explode(F.array_distinct(F.array("lo", "hi"))).alias("r"))
    med = (picks.join(ranked.select("r", "hours"), "r")
           .groupBy("campaign_id").agg(F.sum("hours").alias("s"), F.count(F.lit(1)).alias("k")))
    mid = mids.join(med, "campaign_id").select(
        "campaign_id",
        F.when(F.col("lo") == F.col("hi"), F.col("s")).otherwise(F.col("s") / F.lit(2.0)).alias("median_hours"))
    return stats.join(mid, "campaign_id").select(
        "campaign_id", "conversions", "min_hours", "median_hours", "mean_hours", "max_hours")


def audience_overlap(exposures: DataFrame) -> DataFrame:
    """For every pair of campaigns a < b sharing people: both, either, jaccard.

    People who saw the same campaigns are counted together, so pairs are formed
    once per distinct set of campaigns, and only pairs that the result holds.
    """
    seen = exposures.select("individual_id", "campaign_id").where("individual_id IS NOT NULL AND campaign_id IS NOT NULL")
    sets = seen.groupBy("individual_id").agg(F.array_sort(F.collect_set("campaign_id")).alias("seen"))
    sets = sets.groupBy("seen").agg(F.count(F.lit(1)).alias("people"))
    members = sets.select("people", "seen", F.posexplode("seen").alias("at", "campaign_a"))
    reach = members.groupBy("campaign_a").agg(F.sum("people").alias("reach"))
    both = members.select("people", "campaign_a", F.explode(F.expr("slice(seen, at + 2, size(seen))")).alias("campaign_b")).groupBy(
        "campaign_a", "campaign_b").agg(F.sum("people").alias("both"))
    out = both.join(reach.withColumnRenamed("reach", "reach_a"), "campaign_a").join(
        reach.select(F.col("campaign_a").alias("campaign_b"), F.col("reach").alias("reach_b")), "campaign_b")
    either = F.col("reach_a") + F.col("reach_b") - F.col("both")
    return out.select("campaign_a", "campaign_b", "both", either.alias("either"), (F.col("both") / either).alias("jaccard"))


def target_audience(campaigns: DataFrame, segments: DataFrame) -> DataFrame:
    """(campaign, person) where the person's segment is one of the campaign's
    targets, compared trimmed and without case."""
    targets = small_side(campaigns.select("campaign_id", F.explode("target_segment").alias("t"))
                         .select("campaign_id", LB.folded("t").alias("seg_key")).distinct())
    people = segments.select("individual_id", "segment_primary",
                             F.lower(F.col("segment_primary")).alias("seg_key"))
    return people.join(targets, "seg_key").select("campaign_id", "individual_id", "segment_primary")


def incremental_reach_curve(campaigns: DataFrame, exposures: DataFrame) -> DataFrame:
    """Per campaign and flight day: people reached for the first time that
    day and distinct people reached up to and including it.

    Each (campaign, person) contributes its first exposure date once (a hash
    aggregate), so the running sum over the plan's days counts distinct
    people without any distinct-count window."""
    days = campaigns.where(F.col("end_date") >= F.col("start_date")).select(
        "campaign_id", "start_date", F.explode(F.sequence("start_date", "end_date")).alias("day"))
    first = (exposures_once(exposures, ["campaign_id", "individual_id", "exposure_timestamp"])
             .where(F.col("individual_id").isNotNull())
             .groupBy("campaign_id", "individual_id").agg(F.min("exposure_timestamp").alias("t"))
             .select("campaign_id", utc_date("t").alias("first_day")))
    plan = small_side(days.select("campaign_id", "start_date").distinct())
    dated = first.join(plan, "campaign_id").select(
        "campaign_id", F.greatest(F.col("first_day"), F.col("start_date")).alias("day"))
    new = dated.groupBy("campaign_id", "day").agg(F.count(F.lit(1)).alias("new_people"))
    j = days.join(new, ["campaign_id", "day"], "left")
    w = Window.partitionBy("campaign_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    n = F.coalesce(F.col("new_people"), F.lit(0)).cast("long")
    return j.select("campaign_id", "day", n.alias("new_people"), F.sum(n).over(w).cast("long").alias("cumulative_reach"))


def frequency_cap_violations(exposures: DataFrame, daily_cap: int = 10) -> DataFrame:
    """Per campaign and UTC day: people who received more than ``daily_cap``
    impressions (summed frequency) of the campaign that day, and the
    impressions above the cap."""
    per = (exposures_once(exposures, ["campaign_id", "individual_id", "exposure_timestamp", "frequency"])
           .where(F.col("individual_id").isNotNull())
           .groupBy("campaign_id", utc_date("exposure_timestamp").alias("day"), "individual_id")
           .agg(F.sum("frequency").alias("impressions")))
    over = per.where(F.col("impressions") > F.lit(daily_cap))
    return over.groupBy("campaign_id", "day").agg(
        F.count(F.lit(1)).alias("people_over_cap"),
        F.sum(F.col("impressions") - F.lit(daily_cap)).cast("long").alias("impressions_over_cap"))
