"""How quickly exposures are answered, and which channels conversions hang on."""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiencekit.functions import labels as LB
from audiencekit.functions.timeutil import DEFAULT_AS_OF, MICROS_PER_HOUR, epoch_micros
from audiencekit.operators.sizing import global_rank
from audiencekit.sources.canonical import exposures_once, responses_once


def response_survival(exposures: DataFrame, responses: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Share of each campaign's exposures answered within so many hours, as far as that can be known by ``as_of``.

    An exposure waits for its first response, or still waits at ``as_of``.  An
    hour's chance of a response is taken among the exposures that had waited
    as long, so recent ones count for as long as they have been watched.  One
    row per campaign and hour with responses.
    """
    end = epoch_micros(as_of)
    shown = exposures_once(exposures, ["campaign_id", "exposure_timestamp"]).withColumn("at", F.unix_micros("exposure_timestamp"))
    answers = responses.where("exposure_id IS NOT NULL").select("exposure_id", F.unix_micros("response_timestamp").alias("answered"))
    waits = shown.where(F.col("at") < end).join(answers.where(F.col("answered") < end).distinct(), "exposure_id", "left")
    waits = waits.groupBy("exposure_id", "campaign_id", "at").agg(F.min(F.expr("if(answered >= at, answered, NULL)")).alias("first"))
    waits = waits.select("campaign_id", F.col("first").isNotNull().cast("int").alias("answered"),
                         F.expr(f"int((coalesce(first, {end}L) - at) div {MICROS_PER_HOUR})").alias("hours"))
    # From here on there is a row per campaign and hour, however many exposures there are.
    by_hour = waits.groupBy("campaign_id", "hours").agg(F.count(F.lit(1)).alias("n"), F.sum("answered").alias("responses"))
    longest_first = Window.partitionBy("campaign_id").orderBy(F.desc("hours"))
    still = by_hour.withColumn("waiting", F.sum("n").over(longest_first)).where("responses > 0")
    unanswered = F.product(1 - F.col("responses") / F.col("waiting")).over(Window.partitionBy("campaign_id").orderBy("hours"))
    return still.select("campaign_id", "hours", "waiting", "responses", (1 - unanswered).alias("response_share"))


def channel_moves(exposures: DataFrame, responses: DataFrame) -> DataFrame:
    """(source, target, n): how often people moved between the places of their journeys.

    Places are channels, as structs with a name, and ``start``, ``converted``
    and ``unconverted``.  A conversion ends a journey, which includes exposures
    at its very instant.  All steps stand in one global order and each is
    joined with the next, so a person with very many is no burden to one task.
    """
    shown = exposures_once(exposures, ["individual_id", "exposure_timestamp", "channel"]).select(
        "individual_id", F.col("exposure_timestamp").alias("at"), F.lit(0).alias("converts"), F.col("exposure_id").alias("id"),
        LB.folded("channel").alias("channel"))
    bought = responses_once(responses, ["individual_id", "response_type", "response_timestamp"]).where(LB.is_conversion("response_type")).select(
        "individual_id", F.col("response_timestamp").alias("at"), F.lit(1).alias("converts"), F.col("response_id").alias("id"),
        F.lit(None).cast("string").alias("channel"))
    steps = global_rank(shown.unionByName(bought).where("individual_id IS NOT NULL"), ["individual_id", "at", "converts", "id"], "rank")
    a = steps.select("rank", F.struct("individual_id", "converts", "channel").alias("a"))
    b = steps.select((F.col("rank") - 1).alias("rank"), F.struct("individual_id", "converts", "channel").alias("b"))
    pairs = a.join(b, "rank", "full").withColumn("same", F.expr("coalesce(a.individual_id = b.individual_id, false)"))
    place = lambda kind, name="NULL": f"struct('{kind}' AS kind, string({name}) AS channel)"
    left = F.expr(f"""CASE WHEN a.converts = 0 THEN array(struct({place('channel', 'a.channel')} AS source,
        CASE WHEN NOT same THEN {place('unconverted')} WHEN b.converts = 1 THEN {place('converted')} ELSE {place('channel', 'b.channel')} END AS target))
        ELSE array() END""")
    begun = F.expr(f"""CASE WHEN b.converts = 0 AND (NOT same OR a.converts = 1)
        THEN array(struct({place('start')} AS source, {place('channel', 'b.channel')} AS target)) ELSE array() END""")
    return pairs.select(F.explode(F.concat(left, begun)).alias("move")).groupBy("move").agg(F.count(F.lit(1)).alias("n")).select("move.*", "n")


def removal_attribution(exposures: DataFrame, responses: DataFrame) -> DataFrame:
    """(channel, removal_effect, conversions): conversions credited to channels by how many would be lost without them.

    A journey is a chain of moves whose chances depend on the last place only.
    Without a channel, every move to it ends unconverted.
    """
    moves = channel_moves(exposures, responses).collect()  # a row per pair of channels
    channels = sorted({p.channel for r in moves for p in (r.source, r.target) if p.kind == "channel"}, key=str)
    at = {name: k + 1 for k, name in enumerate(channels)}  # the start is place 0
    onward, ends = np.zeros((len(at) + 1, len(at) + 1)), np.zeros((len(at) + 1, 2))
    for r in moves:
        source = at[r.source.channel] if r.source.kind == "channel" else 0
        if r.target.kind == "channel":
            onward[source, at[r.target.channel]] += r.n
        else:
            ends[source, int(r.target.kind == "converted")] += r.n
    schema, converted = "channel string, removal_effect double, conversions double", ends[:, 1].sum()
    if not converted:
        return exposures.sparkSession.createDataFrame([], schema)
    leaving = onward.sum(axis=1) + ends.sum(axis=1)
    onward, bought = onward / leaving[:, None], ends[:, 1] / leaving

    def chance(without: int | None = None) -> float:
        kept = onward.copy()
        if without is not None:
            kept[:, without] = 0
        return float(np.linalg.solve(np.eye(len(kept)) - kept, bought)[0])

    effects = [1 - chance(at[name]) / chance() for name in channels]
    rows = [(name, effect, float(converted * effect / sum(effects))) for name, effect in zip(channels, effects)]
    return exposures.sparkSession.createDataFrame(rows, schema)
