"""Multi-touch attribution of conversions to earlier ad exposures.

A conversion's touches are the same person's exposures in the lookback
window [t - L, t].  The join is an equi-join on (person, time bucket) with
buckets L wide: a touch of a conversion in bucket k lies in bucket k or k-1,
so each conversion is sent to those two buckets and the range predicate keeps
the true touches.  Candidate pairs are therefore bounded by the exposures
near each conversion, not by the person's whole history, and AQE's skew-join
splits a (person, bucket) that holds many rows.

Credits per conversion need the touch count, first and last touch and the
decay sum: one window over ``response_id`` with an unordered frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from audiencekit.functions import labels as LB
from audiencekit.functions.timeutil import MICROS_PER_HOUR
from audiencekit.sources.canonical import exposures_once, responses_once

MODELS = ["first_touch", "last_touch", "linear", "time_decay"]
DEFAULT_LOOKBACK_HOURS = 288
DEFAULT_HALF_LIFE_HOURS = 168


def conversion_touches(exposures: DataFrame, responses: DataFrame,
                       lookback_hours: int = DEFAULT_LOOKBACK_HOURS) -> DataFrame:
    """(response_id, value, exposure_id, campaign_id, hours) for every touch."""
    width = lookback_hours * MICROS_PER_HOUR
    conv = (responses_once(responses, ["individual_id", "response_type", "response_timestamp", "value"])
            .where(LB.is_conversion("response_type") & F.col("individual_id").isNotNull())
            .select("response_id", "individual_id", "value",
                    F.unix_micros("response_timestamp").alias("t")))
    conv = conv.withColumn("bucket", F.explode(F.array(
        F.floor(F.col("t") / F.lit(width)), F.floor(F.col("t") / F.lit(width)) - F.lit(1))))
    ex = (exposures_once(exposures, ["individual_id", "campaign_id", "exposure_timestamp"])
          .where(F.col("individual_id").isNotNull())
          .select("exposure_id", "individual_id", "campaign_id",
                  F.unix_micros("exposure_timestamp").alias("e")))
    ex = ex.withColumn("bucket", F.floor(F.col("e") / F.lit(width)))
    pairs = conv.join(ex, ["individual_id", "bucket"]).where(
        (F.col("e") <= F.col("t")) & (F.col("e") >= F.col("t") - F.lit(width)))
    return pairs.select("response_id", "value", "exposure_id", "campaign_id", "e",
                        ((F.col("t") - F.col("e")) / F.lit(float(MICROS_PER_HOUR))).alias("hours"))


def multi_touch_attribution(exposures: DataFrame, responses: DataFrame,
                            lookback_hours: int = DEFAULT_LOOKBACK_HOURS,
                            half_life_hours: float = DEFAULT_HALF_LIFE_HOURS,
                            with_value: bool = False) -> DataFrame:
    """One row per (response_id, model, exposure_id) with its credit."""
    t = conversion_touches(exposures, responses, lookback_hours)
    w = Window.partitionBy("response_id")
    order_key = F.struct("e", "exposure_id")
    decay = F.pow(F.lit(0.5), F.col("hours") / F.lit(float(half_life_hours)))
    scored = t.select(
        "*",
        F.count(F.lit(1)).over(w).alias("n"),
        F.min(order_key).over(w).alias("first_key"),
        F.max(order_key).over(w).alias("last_key"),
        decay.alias("decay"),
        F.sum(decay).over(w).alias("decay_sum"))
    key = F.struct("e", "exposure_id")
    credits = F.array(
        F.struct(F.lit("first_touch").alias("model"),
                 F.when(key == F.col("first_key"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("credit")),
        F.struct(F.lit("last_touch").alias("model"),
                 F.when(key == F.col("last_key"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("credit")),
        F.struct(F.lit("linear").alias("model"), (F.lit(1.0) / F.col("n")).alias("credit")),
        F.struct(F.lit("time_decay").alias("model"), (F.col("decay") / F.col("decay_sum")).alias("credit")),
    )
    out = scored.select("response_id", "exposure_id", "campaign_id", "value", F.explode(credits).alias("c"))
    cols = ["response_id", F.col("c.model").alias("model"), "exposure_id", "campaign_id",
            F.col("c.credit").alias("credit")]
    if with_value:
        cols.append("value")
    return out.select(*cols)


def attributed_revenue_by_campaign(exposures: DataFrame, responses: DataFrame,
                                   lookback_hours: int = DEFAULT_LOOKBACK_HOURS) -> DataFrame:
    """Per (campaign, model): credited conversions and revenue."""
    mta = multi_touch_attribution(exposures, responses, lookback_hours, with_value=True)
    return mta.groupBy("campaign_id", "model").agg(
        F.sum("credit").alias("attributed_conversions"),
        F.sum(F.col("credit") * F.coalesce(F.col("value").cast("double"), F.lit(0.0))).alias("attributed_revenue"))
