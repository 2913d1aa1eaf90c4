"""Generators of linked audience and campaign tables.

Every random value is a keyed draw (``functions.draws``), so a table is the
same under any partitioning, after task retries and after executor loss.
Keys are arithmetic: a child's id is its parent's id times a fixed slot
width plus its index, so no generator needs a global numbering, a window or
a shuffle; fan-out is ``explode(sequence(...))`` on the parent row.

Slot widths: 16 people per household, 16 identifier links per person and
2^20 events per person; exposure ids put the campaign id, or its number in a
plan with larger ids, in the low bits.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.functions import draws as D
from audiencekit.functions import labels as LB
from audiencekit.functions.timeutil import MICROS_PER_DAY, MICROS_PER_HOUR, date_start_micros, epoch_micros, ts_lit
from audiencekit.operators.profiles import audience_attributes, person_profiles
from audiencekit.operators.sizing import global_rank, row_count_at_most, small_side
from audiencekit.plans.params import GenerationParams

PEOPLE_SLOT = 16
LINK_SLOT = 16
EVENT_SLOT = 1 << 20
CAMPAIGN_SLOT = 1 << 20

# Campaign name themes.
THEMES = ["Spring", "Summer", "Fall", "Winter", "Holiday", "Back to School", "Product Launch",
          "Brand Awareness", "Customer Retention"]


def _u(p: GenerationParams, tag: str, *keys) -> Column:
    return D.uniform(p.seed, tag, *keys)


def _partitions_for(spark: SparkSession, rows: int, rows_per_partition: int = 200_000) -> int:
    return max(1, math.ceil(rows / rows_per_partition))


def _spread(spark: SparkSession, parents: DataFrame, rows: int) -> DataFrame:
    """``parents`` dealt to enough tasks for the ``rows`` rows that they fan out to.

    Sized by the parents alone, the fan-out would land in a few tasks.
    """
    cores = min(spark.sparkContext.defaultParallelism, math.ceil(rows / 1_000))
    return parents.repartition(max(_partitions_for(spark, rows), cores), "individual_id")


# ---------------------------------------------------------------- households

def at_valid_place(households: DataFrame) -> DataFrame:
    """The households whose city, state and ZIP are well formed."""
    return households.where((F.length(F.trim("location_city")) > 0) & F.col("location_state").rlike("^[A-Z]{2}$")
                            & F.col("location_zip").rlike("^[0-9]{5}$"))


def valid_places(households: DataFrame) -> DataFrame:
    """Distinct stored (city, state, ZIP) triples that are well formed,
    numbered 0..P-1 in a fixed order."""
    triples = at_valid_place(households).select("location_city", "location_state", "location_zip").distinct()
    ranked = global_rank(triples, ["location_city", "location_state", "location_zip"], "place_rank")
    return ranked.select((F.col("place_rank") - 1).alias("place_idx"), "location_city", "location_state",
                         "location_zip")


def gen_households(spark: SparkSession, places: DataFrame, p: GenerationParams, id_offset: int = 0) -> DataFrame:
    """``num_households`` households with ids id_offset+1 .. id_offset+N.

    ``places`` comes from ``valid_places``; each household takes one place
    uniformly.  Size is a rounded, clamped normal; labels are weighted.
    """
    n_places = places.count()
    if n_places == 0:
        raise ValueError("no well-formed places to assign")
    n = p.num_households
    base = spark.range(1, n + 1, numPartitions=_partitions_for(spark, n * 125)).select(
        F.col("id").alias("local_id"))
    hid = F.col("local_id")
    z = D.standard_normal(p.seed, "hh_size", hid)
    rows = base.select(
        (hid + F.lit(id_offset)).alias("household_id"),
        F.floor(_u(p, "hh_place", hid) * F.lit(n_places)).cast("long").alias("place_idx"),
        D.weighted_choice(_u(p, "hh_income", hid), p.income_weights).alias("income_bracket"),
        D.bounded_normal_int(z, p.size_mean, p.size_std, 1, 10).alias("household_size"),
        D.weighted_choice(_u(p, "hh_housing", hid), p.housing_weights).alias("housing_type"),
        "local_id")
    joined = rows.join(small_side(places), "place_idx")
    if p.location_distribution:
        joined = D.weighted_lookup(joined.drop("location_city"), _u(p, "hh_market", F.col("local_id")), p.location_distribution,
                                   "location_city")
    return joined.select(
        "household_id", "location_city", "location_state", "location_zip", "income_bracket",
        "household_size", "housing_type", ts_lit(p.as_of).alias("created_at"))


# ---------------------------------------------------------------- people

def gen_individuals(households: DataFrame, p: GenerationParams) -> DataFrame:
    """Exactly household_size people per household (sizes 1-10)."""
    hh = households.select("household_id", "household_size").where(
        F.col("household_size").between(1, 10)).distinct()
    people = hh.select("household_id", F.explode(F.sequence(F.lit(0), F.col("household_size") - 1)).alias("i"))
    iid = F.col("household_id") * F.lit(PEOPLE_SLOT) + F.col("i")
    people = people.select("household_id", iid.alias("individual_id"))
    key = F.col("individual_id")
    mean = (p.age_min + p.age_max) / 2.0
    sd = (p.age_max - p.age_min) / 6.0
    return people.select(
        "individual_id", "household_id",
        D.bounded_normal_int(D.standard_normal(p.seed, "age", key), mean, sd, p.age_min, p.age_max).alias("age"),
        D.weighted_choice(_u(p, "gender", key), p.gender_weights).alias("gender"),
        D.weighted_choice(_u(p, "education", key), p.education_weights).alias("education"),
        D.weighted_choice(_u(p, "employment", key), p.employment_weights).alias("employment_status"),
        ts_lit(p.as_of).alias("created_at"))


def uniform_count(u: Column, mean: float, sd: float, lo: int, hi: int | None = None) -> Column:
    """Count uniform on [mean - sd, mean + sd], rounded, clamped to [lo, hi]."""
    x = F.floor(F.lit(mean - sd) + F.lit(2.0 * sd) * u + F.lit(0.5))
    x = F.greatest(x, F.lit(lo))
    if hi is not None:
        x = F.least(x, F.lit(hi))
    return x.cast("int")


def gen_identity_mappings(individuals: DataFrame, p: GenerationParams) -> DataFrame:
    """2-15 hashed identifiers per person with weighted types."""
    people = individuals.select("individual_id").where(F.col("individual_id").isNotNull()).distinct()
    people = _spread(individuals.sparkSession, people, math.ceil(people.count() * p.identifiers_mean))
    n = uniform_count(_u(p, "links", F.col("individual_id")), p.identifiers_mean, p.identifiers_std, 2, 15)
    links = people.select("individual_id", F.explode(F.sequence(F.lit(0), n - 1)).alias("i"))
    mid = F.col("individual_id") * F.lit(LINK_SLOT) + F.col("i")
    links = links.select(mid.alias("mapping_id"), "individual_id")
    kind = D.weighted_choice(_u(p, "link_type", F.col("mapping_id")), p.identifier_type_weights)
    links = links.select("mapping_id", "individual_id", kind.alias("identifier_type"))
    value = F.md5(F.concat(F.col("mapping_id").cast("string"), F.lit(str(p.seed)), F.col("identifier_type")))
    return links.select("mapping_id", "individual_id", "identifier_type", value.alias("identifier_value"),
                        ts_lit(p.as_of).alias("first_seen"), ts_lit(p.as_of).alias("last_seen"))


# ---------------------------------------------------------------- events

def _event_time(p: GenerationParams, key: Column) -> Column:
    """Event time in [as_of - days, as_of) by the configured pattern."""
    end = epoch_micros(p.as_of)
    days = p.time_period_days
    start = end - days * MICROS_PER_DAY
    u_day, u_hour, u_half, u_sec = (_u(p, f"ev_{t}", key) for t in ("day", "hour", "half", "sec"))
    sec_in_hour = F.floor(u_sec * F.lit(float(MICROS_PER_HOUR)))
    if p.temporal_pattern == "uniform":
        t = F.lit(end - 1) - F.floor(u_day * F.lit(float(days * MICROS_PER_DAY)))
    elif p.temporal_pattern == "daily":
        day = F.floor(u_day * F.lit(days))
        hour = F.when(u_half < 0.5, F.lit(18) + F.floor(u_hour * 6)).otherwise(F.floor(u_hour * 24))
        t = F.lit(start) + day * F.lit(MICROS_PER_DAY) + hour * F.lit(MICROS_PER_HOUR) + sec_in_hour
    elif p.temporal_pattern == "weekly":
        t = _weekly_time(p, start, u_day, u_half, u_sec)
    else:
        t = seasonal_time(p, u_day, u_sec)
    return F.timestamp_micros(t.cast("long"))


def _weekly_time(p: GenerationParams, start: int, u_day, u_half, u_sec) -> Column:
    """40% of events on weekend days, 60% on weekdays, uniform within each."""
    first_day = start // MICROS_PER_DAY
    days = list(range(first_day, first_day + p.time_period_days))
    weekend = [d for d in days if ((d + 3) % 7) + 1 >= 6]
    weekday = [d for d in days if ((d + 3) % 7) + 1 < 6]
    we = F.array(*[F.lit(d) for d in weekend]) if weekend else None
    wd = F.array(*[F.lit(d) for d in weekday])
    pick_wd = F.element_at(wd, (F.floor(u_day * len(weekday)) + 1).cast("int"))
    if we is not None:
        pick_we = F.element_at(we, (F.floor(u_day * len(weekend)) + 1).cast("int"))
        day = F.when(u_half < 0.4, pick_we).otherwise(pick_wd)
    else:
        day = pick_wd
    return day.cast("long") * F.lit(MICROS_PER_DAY) + F.floor(u_sec * F.lit(float(MICROS_PER_DAY)))


def seasonal_day_weights(p: GenerationParams, days: int) -> tuple[int, list[float]]:
    """(first day number, cumulative shares) of the days before as_of, each
    weighted 1 + 0.3 cos(2 pi (dayofyear - 355) / 365)."""
    end_day = epoch_micros(p.as_of) // MICROS_PER_DAY
    first = end_day - days
    weights = []
    for d in range(first, end_day):
        date = p.as_of.date() - timedelta(days=end_day - d)
        doy = date.timetuple().tm_yday
        weights.append(1.0 + 0.3 * math.cos(2.0 * math.pi * (doy - 355) / 365.0))
    total = sum(weights)
    acc, cum = 0.0, []
    for w in weights:
        acc += w / total
        cum.append(acc)
    return first, cum


def seasonal_time(p: GenerationParams, u_day: Column, u_sec: Column, days: int | None = None) -> Column:
    """Micros of a time whose day follows the yearly cycle (inverse CDF)."""
    first, cum = seasonal_day_weights(p, days or p.time_period_days)
    bounds = F.array(*[F.lit(c) for c in cum[:-1]])
    idx = F.size(F.filter(bounds, lambda b: b <= u_day))
    return (F.lit(first) + idx).cast("long") * F.lit(MICROS_PER_DAY) + F.floor(u_sec * F.lit(float(MICROS_PER_DAY)))


def _content_pool(people_count: int, p: GenerationParams) -> int:
    min_events = max(1, int(math.floor(p.events_mean - p.events_std + 0.5)))
    return max(1, min(100_000, (people_count * min_events) // 10))


def gen_engagements(individuals: DataFrame, p: GenerationParams,
                    preferences: DataFrame | None = None) -> DataFrame:
    """Content events per person: count uniform within mean +- sd (at least 1).

    With ``preferences`` (individual_id, preferred_category) each event of a
    person with a preference takes it with ``preference_probability``.
    """
    people = individuals.select("individual_id").where(F.col("individual_id").isNotNull()).distinct()
    n_people = people.count()
    pool = _content_pool(n_people, p)
    if math.floor(p.events_mean + p.events_std + 0.5) >= EVENT_SLOT:
        raise ValueError("events per person exceed the event id slot")
    if preferences is not None:
        people = people.join(preferences, "individual_id", "left")
    else:
        people = people.withColumn("preferred_category", F.lit(None).cast("string"))
    people = _spread(individuals.sparkSession, people, math.ceil(n_people * p.events_mean))
    n = uniform_count(_u(p, "events", F.col("individual_id")), p.events_mean, p.events_std, 1)
    ev = people.select("individual_id", "preferred_category",
                       F.explode(F.sequence(F.lit(0), n - 1)).alias("i"))
    eid = F.col("individual_id") * F.lit(EVENT_SLOT) + F.col("i")
    ev = ev.select(eid.alias("event_id"), "individual_id", "preferred_category")
    key = F.col("event_id")
    etype = D.weighted_choice(_u(p, "ev_type", key), p.event_type_weights)
    plain_cat = D.weighted_choice(_u(p, "ev_category", key), p.category_weights)
    cat = F.when(F.col("preferred_category").isNotNull() & (_u(p, "ev_prefer", key) < F.lit(p.preference_probability)),
                 F.col("preferred_category")).otherwise(plain_cat)
    g = F.lit(-2.0) * F.log(_u(p, "ev_dur1", key) * _u(p, "ev_dur2", key))
    duration = (F.lit(p.duration_min) + F.floor(F.least(g / F.lit(20.0), F.lit(1.0))
                                               * F.lit(p.duration_max - p.duration_min))).cast("int")
    ev = ev.select(
        "event_id", "individual_id",
        F.concat(F.lit("content_"), F.lpad(F.floor(_u(p, "ev_content", key) * F.lit(pool)).cast("string"), 10, "0"))
        .alias("content_id"),
        _event_time(p, key).alias("timestamp"),
        etype.alias("engagement_type"),
        cat.alias("content_category"))
    return ev.select(
        "event_id", "individual_id", "content_id", "timestamp", "engagement_type",
        F.when(F.col("engagement_type") == "view", duration).alias("duration_seconds"),
        "content_category",
        D.weighted_choice(_u(p, "ev_device", F.col("event_id")), p.device_weights).alias("device_type"),
        F.lit(None).cast("string").alias("session_id"))


def preferred_categories(individuals: DataFrame, events: DataFrame) -> DataFrame:
    """Each person's most frequent documented category (ties alphabetical)."""
    prof = person_profiles(individuals, events)
    return prof.where(F.col("top_category").isNotNull()).select(
        "individual_id", F.col("top_category").alias("preferred_category"))


def as_raw_events(events: DataFrame) -> DataFrame:
    """Generated events in the raw event layout (arrival = event time)."""
    return events.withColumn("ingested_at", F.col("timestamp"))


# ---------------------------------------------------------------- campaigns

def sample_subset(items: list[str], k: Column, u_key) -> Column:
    """k distinct items, ordered by a keyed hash per item."""
    arr = F.array(*[F.lit(x) for x in items])
    keyed = F.transform(arr, lambda x: F.struct(F.xxhash64(u_key, x).alias("h"), x.alias("v")))
    return F.transform(F.slice(F.array_sort(keyed), 1, k), lambda s: s["v"])


def gen_campaigns(spark: SparkSession, p: GenerationParams) -> DataFrame:
    c = p.num_campaigns
    base = spark.range(1, c + 1, numPartitions=1).select(F.col("id").alias("campaign_id"))
    key = F.col("campaign_id")
    theme = F.element_at(F.array(*[F.lit(t) for t in THEMES]),
                         (F.floor(_u(p, "cp_theme", key) * len(THEMES)) + 1).cast("int"))
    start = F.date_add(F.lit(p.campaign_base_date), D.uniform_int(_u(p, "cp_start", key), 0, 364).cast("int"))
    length = D.uniform_int(_u(p, "cp_length", key), p.campaign_min_days, p.campaign_max_days).cast("int")
    n_ch = F.least((D.weighted_index(_u(p, "cp_nch", key), list(p.channel_count_weights)) + 1),
                   F.lit(len(p.channels)))
    n_seg = F.least(F.floor(_u(p, "cp_nseg", key) * 2) + 1, F.lit(len(p.segments))).cast("int")
    budget = D.bounded_normal_int(D.standard_normal(p.seed, "cp_budget", key), 100, 50, 10, 500)
    return base.select(
        "campaign_id",
        F.concat_ws(" ", theme, F.lit("Campaign"), key.cast("string")).alias("campaign_name"),
        start.alias("start_date"),
        F.date_add(start, length).alias("end_date"),
        sample_subset(list(p.segments), n_seg, F.xxhash64(F.lit(p.seed), F.lit("cp_seg"), key)).alias("target_segment"),
        sample_subset(list(p.channels), n_ch, F.xxhash64(F.lit(p.seed), F.lit("cp_ch"), key)).alias("channels"),
        (budget.cast("decimal(12,2)") * F.lit(1000)).cast("decimal(12,2)").alias("budget"),
        D.weighted_choice(_u(p, "cp_goal", key), p.goal_weights).alias("goal"),
        ts_lit(p.as_of).alias("created_at"))


def _placement(channel: Column, u: Column) -> Column:
    m = F.create_map(*[x for ch, opts in LB.PLACEMENTS.items()
                       for x in (F.lit(ch), F.array(*[F.lit(o) for o in opts]))])
    opts = F.try_element_at(m, channel)
    return F.coalesce(F.try_element_at(opts, (F.floor(u * 3) + 1).cast("int")), F.lit("Standard"))


def _cost(channel: Column) -> Column:
    m = F.create_map(*[x for ch, v in LB.COST_PER_EXPOSURE.items()
                       for x in (F.lit(ch), F.lit(v).cast("decimal(8,4)"))])
    return F.try_element_at(m, channel)


def gen_exposures(segments: DataFrame, campaigns: DataFrame, p: GenerationParams) -> DataFrame:
    """Sampled (person, campaign) pairs with time, frequency, channel, placement, cost.

    ``segments`` holds (individual_id, segment_primary).  With segment
    targeting each person meets only the campaigns that target their
    segment: a broadcast equi-join on the segment against the plan (its size
    checked).  With ``targeting="all"`` every person may meet every campaign;
    their campaigns are drawn before there is a row for each.
    """
    plan = campaigns.where(F.col("end_date") >= F.col("start_date")).select(
        "campaign_id", "start_date", "end_date", "target_segment",
        F.when(F.size("channels") > 0, F.transform("channels", lambda c: F.lower(F.trim(c))))
        .otherwise(F.array(F.lit("email"))).alias("chans"))
    ranked = p.targeting == "all" or not row_count_at_most(plan.where(f"campaign_id NOT BETWEEN 0 AND {CAMPAIGN_SLOT - 1}"), 0)
    plan = global_rank(plan, ["campaign_id"], "number") if ranked else plan.withColumn("number", F.col("campaign_id"))
    people = segments.select("individual_id", F.lower(F.trim("segment_primary")).alias("seg_key"))
    met = lambda number: _u(p, "ex_keep", F.col("individual_id"), number) < F.lit(p.reach)
    slot = CAMPAIGN_SLOT
    if p.targeting == "all":
        campaigns_in_plan = plan.count()
        slot = max(slot, campaigns_in_plan + 1)
        numbers = F.filter(F.sequence(F.lit(1).cast("long"), F.lit(campaigns_in_plan).cast("long")), met) if campaigns_in_plan else F.array().cast("array<bigint>")
        kept = people.select("individual_id", F.explode(numbers).alias("number")).join(small_side(plan.drop("target_segment")), "number")
    else:
        if ranked:
            slot = max(slot, plan.count() + 1)
        targets = plan.select("campaign_id", "number", "start_date", "end_date", "chans",
                              F.explode(F.array_distinct(F.transform("target_segment",
                                                                     lambda s: F.lower(F.trim(s))))).alias("seg_key"))
        kept = people.join(small_side(targets), "seg_key").where(met(F.col("campaign_id")))
    kept = kept.select((F.col("individual_id") * F.lit(slot) + F.col("number")).alias("exposure_id"),
                       "individual_id", "campaign_id", "start_date", "end_date", "chans")
    key = F.col("exposure_id")
    span = (F.datediff("end_date", "start_date") + 1).cast("long") * F.lit(MICROS_PER_DAY)
    t = date_start_micros("start_date") + F.floor(_u(p, "ex_time", key) * span).cast("long")
    band = D.weighted_index(_u(p, "ex_freq", key), list(p.frequency_weights))
    freq = F.when(band < 3, band + 1).otherwise(D.uniform_int(_u(p, "ex_tail", key), 4, 10)).cast("int")
    chan = F.element_at(F.col("chans"), (F.floor(_u(p, "ex_chan", key) * F.size("chans")) + 1).cast("int"))
    out = kept.select("exposure_id", "individual_id", "campaign_id", F.timestamp_micros(t).alias("exposure_timestamp"),
                      chan.alias("channel"), freq.alias("frequency"))
    return out.select("exposure_id", "individual_id", "campaign_id", "exposure_timestamp", "channel", "frequency",
                      _placement(F.col("channel"), _u(p, "ex_place", F.col("exposure_id"))).alias("placement"),
                      _cost(F.col("channel")).alias("cost"))


# ---------------------------------------------------------------- responses

def gen_responses(exposures: DataFrame, propensities: DataFrame, p: GenerationParams) -> DataFrame:
    """At most one response per exposure, kept with probability r(1 + propensity).

    ``propensities`` holds (individual_id, propensity_to_convert); people
    without one use 0.05.  response_id equals the exposure_id it answers.
    """
    ex = exposures.select("exposure_id", "individual_id", "campaign_id", "exposure_timestamp").distinct()
    j = ex.join(propensities.select("individual_id", "propensity_to_convert"), "individual_id", "left")
    prop = F.coalesce(F.col("propensity_to_convert"), F.lit(0.05))
    key = F.col("exposure_id")
    kept = j.where(_u(p, "rs_keep", key) < F.lit(p.response_rate) * (F.lit(1.0) + prop))
    rtype = D.weighted_choice(_u(p, "rs_type", key), p.response_type_weights)
    band = D.weighted_index(_u(p, "rs_band", key), list(p.delay_band_weights))
    lo = F.when(band == 0, F.lit(0)).when(band == 1, F.lit(48 * 3600)).otherwise(F.lit(168 * 3600))
    hi = F.when(band == 0, F.lit(48 * 3600)).when(band == 1, F.lit(168 * 3600)).otherwise(F.lit(288 * 3600))
    delay = (lo + F.floor(_u(p, "rs_delay", key) * (hi - lo))).cast("long")
    cents = D.uniform_int(_u(p, "rs_value", key), 1000, 50000)
    out = kept.select("exposure_id", "individual_id", "campaign_id", "exposure_timestamp",
                      rtype.alias("response_type"), delay.alias("delay"), cents.alias("cents"))
    return out.select(
        F.col("exposure_id").alias("response_id"), "individual_id", "campaign_id", "exposure_id",
        "response_type",
        F.timestamp_micros(F.unix_micros("exposure_timestamp") + F.col("delay") * F.lit(1_000_000))
        .alias("response_timestamp"),
        "exposure_timestamp",
        (F.col("delay") / F.lit(3600.0)).alias("time_to_conversion_hours"),
        F.when(F.col("response_type") == "conversion",
               (F.col("cents").cast("decimal(12,0)") / F.lit(100)).cast("decimal(10,2)")).alias("value"))


def outcome_metrics(responses: DataFrame, p: GenerationParams) -> DataFrame:
    """Status, revenue, engagement score and an attribution label per response."""
    r = responses.select("response_id", "campaign_id", "response_type", "time_to_conversion_hours",
                         "value").distinct()
    t = LB.folded("response_type")
    status = (F.when(t == "conversion", F.lit("converted"))
              .when(t.isin("click", "engagement"), F.lit("engaged")).otherwise(F.lit("no_action")))
    base = (F.when(t == "conversion", F.lit(1.0)).when(t == "engagement", F.lit(0.7))
            .when(t == "click", F.lit(0.4)).otherwise(F.lit(0.2)))
    h = F.col("time_to_conversion_hours")
    recency = (F.when(h <= 24, F.lit(1.0)).when(h <= 48, F.lit(0.9)).when(h <= 120, F.lit(0.7))
               .otherwise(F.lit(0.5)))
    key = F.col("response_id")
    model = D.weighted_choice(_u(p, "om_model", key), p.attribution_weights)
    w = _u(p, "om_weight", key)
    weight = (F.when(model.isin("first_touch", "last_touch"), F.lit(1.0))
              .when(model == "linear", F.lit(0.3) + w * F.lit(0.4))
              .otherwise(F.lit(0.2) + w * F.lit(0.5)))
    return r.select(
        F.col("response_id").alias("outcome_id"), "response_id", "campaign_id",
        status.alias("conversion_status"),
        F.when(t == "conversion", F.col("value")).alias("revenue"),
        F.round(base * recency, 10).alias("engagement_score"),
        model.alias("attribution_model"), weight.alias("attribution_weight"),
        ts_lit(p.as_of).alias("computed_at"))


# ---------------------------------------------------------------- specified shapes

def fan_out_counts(people: DataFrame, p: GenerationParams, shape: str = "power_law",
                   mean: float = 50.0, sd: float = 20.0, cap_factor: float = 100.0) -> DataFrame:
    """Child-row count per person from a normal, power-law or exponential shape.

    power_law is Pareto with minimum 0.6 mean and tail index 2.5, so its mean
    is the given mean.  Counts are rounded and clamped to 1..cap.
    """
    key = F.col("individual_id")
    u = _u(p, f"fan_{shape}", key)
    if shape == "normal":
        x = F.lit(mean) + F.lit(sd) * D.standard_normal(p.seed, "fan_normal", key)
    elif shape == "power_law":
        x = F.lit(0.6 * mean) * F.pow(u, F.lit(-1.0 / 2.5))
    elif shape == "exponential":
        x = F.lit(-mean) * F.log(u)
    else:
        raise ValueError("shape must be normal, power_law or exponential")
    cap = int(cap_factor * mean)
    count = F.least(F.greatest(F.floor(x + F.lit(0.5)), F.lit(1)), F.lit(cap)).cast("int")
    return people.select("individual_id").where(key.isNotNull()).distinct().select(
        "individual_id", count.alias("child_count"))


def time_seasonal(events: DataFrame, p: GenerationParams, days: int = 365) -> DataFrame:
    """New event times over the last ``days`` days following the yearly cycle."""
    ev = events.select("event_id").where(F.col("event_id").isNotNull()).distinct()
    key = F.col("event_id")
    t = seasonal_time(p, _u(p, "season_day", key), _u(p, "season_sec", key), days)
    return ev.select("event_id", F.timestamp_micros(t).alias("timestamp"))


# Education rank 0-6, from Less than High School to Doctorate.
EDUCATION_RANK = {label: i for i, label in enumerate(LB.EDUCATION_LEVELS)}


def correlated_income(individuals: DataFrame, p: GenerationParams) -> DataFrame:
    """Personal income rising with age and education; NULL for students and
    the unemployed.  Lognormal noise with median 1 and log-sd 0.4."""
    people = individuals.select("individual_id", "age", "education", "employment_status").where(
        F.col("individual_id").isNotNull()).distinct()
    rank = F.coalesce(F.try_element_at(LB.literal_map({k.lower(): v for k, v in EDUCATION_RANK.items()}),
                                       LB.folded("education")), F.lit(0))
    a = F.least(F.greatest(F.coalesce(F.col("age"), F.lit(18)), F.lit(18)), F.lit(55))
    z = D.standard_normal(p.seed, "income", F.col("individual_id"))
    x = F.lit(25000.0) * (F.lit(1.0) + F.lit(0.2) * rank) * (F.lit(1.0) + F.lit(0.02) * (a - F.lit(18))) \
        * F.exp(F.lit(0.4) * z)
    cents = F.floor(x * F.lit(100.0) + F.lit(0.5))
    income = (cents.cast("decimal(14,0)") / F.lit(100)).cast("decimal(10,2)")
    no_income = LB.folded("employment_status").isin("student", "unemployed")
    return people.select("individual_id", F.when(no_income, F.lit(None)).otherwise(income)
                         .cast("decimal(10,2)").alias("income_individual"))


def identifier_lifecycle(mappings: DataFrame, p: GenerationParams, window_days: int = 365,
                         active_days: int = 90) -> DataFrame:
    """Seen interval, active flag, confidence and one primary link per person.

    The primary link is found by a per-person aggregate (``max_by`` on
    (confidence, -mapping_id)), which combines map-side, then an equi-join.
    """
    links = mappings.select("mapping_id", "individual_id", "identifier_type").where(
        F.col("mapping_id").isNotNull()).distinct()
    end = epoch_micros(p.as_of)
    span = float(window_days * MICROS_PER_DAY)
    key = F.col("mapping_id")
    t1 = F.lit(end - window_days * MICROS_PER_DAY) + F.floor(_u(p, "life_a", key) * F.lit(span))
    t2 = F.lit(end - window_days * MICROS_PER_DAY) + F.floor(_u(p, "life_b", key) * F.lit(span))
    conf = F.when(LB.folded("identifier_type") == "email_hash", F.lit(1.0)).otherwise(
        F.lit(0.70) + _u(p, "life_conf", key) * F.lit(0.25))
    rows = links.select("mapping_id", "individual_id",
                        F.timestamp_micros(F.least(t1, t2).cast("long")).alias("first_seen"),
                        F.timestamp_micros(F.greatest(t1, t2).cast("long")).alias("last_seen"),
                        conf.alias("confidence"))
    rows = rows.withColumn("active", F.unix_micros("last_seen") >= F.lit(end - active_days * MICROS_PER_DAY))
    primary = rows.groupBy("individual_id").agg(
        F.max_by("mapping_id", F.struct(F.col("confidence"), (-F.col("mapping_id")))).alias("primary_id"))
    out = rows.join(primary, "individual_id", "left")
    return out.select("mapping_id", "individual_id", "first_seen", "last_seen", "active", "confidence",
                      (F.col("mapping_id") == F.col("primary_id")).alias("is_primary"))


def propensities(individuals: DataFrame, events: DataFrame, p: GenerationParams) -> DataFrame:
    """(individual_id, propensity_to_convert) as in the audience attributes."""
    return audience_attributes(individuals, events, p.seed, p.as_of, p.thresholds).select(
        "individual_id", "propensity_to_convert")

