"""Response propensity scoring and lookalike audiences.

The propensity model is a Spark ML logistic regression over exposure,
campaign, person and activity features; training runs as distributed
L-BFGS over the examples (one tree-aggregate per iteration), and scoring is
a projection.  Categorical features are one-hot encoded, so the fitted
intercepts keep the mean predicted probability equal to the response rate
within every level of a categorical feature on the training rows.

Lookalikes: for each campaign, the converters' mean category-affinity vector
is its profile; unexposed people who share a converter segment are scored by
the dot product of their affinities with that profile, and the top k per
campaign are kept (the limit is the feature: a ranked list).  Candidates
come from an equi-join on segment, so no person is ever paired with a
campaign whose converters share nothing with them.  Every person is scored,
but only those who may still be in the top k are moved and sorted: a part of
the people is ranked first, and whoever comes after the k-th of these can't be
among the k best of all.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from audiencekit.functions import labels as LB
from audiencekit.functions.timeutil import utc_hour, utc_weekday
from audiencekit.operators.profiles import person_profiles
from audiencekit.operators.sizing import ensure_checkpoint_dir, reliable_checkpoint, small_side
from audiencekit.sources.canonical import exposures_once, responses_once

CATEGORICAL = ["channel_f", "placement_f", "frequency_f", "campaign_f", "goal_f", "hour_f", "weekday_f",
               "gender_f", "age_f", "tier_f", "segment_f"]
NUMERIC = ["log_events", "log_freq_daily"]


def exposure_features(exposures: DataFrame, campaigns: DataFrame, individuals: DataFrame,
                      events: DataFrame) -> DataFrame:
    """One row per exposure_id with model features (no response columns)."""
    ex = exposures_once(exposures, ["individual_id", "campaign_id", "exposure_timestamp", "channel", "frequency",
                                    "placement"])
    plan = small_side(campaigns.select("campaign_id", "goal").distinct())
    prof = person_profiles(individuals, events).select(
        "individual_id", "total_engagements", "frequency_daily_avg", "behavioral_classification", "segment_primary")
    person = individuals.select("individual_id", "gender", "age").where(
        F.col("individual_id").isNotNull()).distinct()
    j = ex.join(plan, "campaign_id", "left").join(prof, "individual_id", "left").join(person, "individual_id", "left")

    def text(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit("unknown"))

    age_band = F.when(F.col("age").between(18, 100), F.floor(F.col("age") / 10) * 10)
    return j.select(
        "exposure_id",
        text(LB.folded("channel")).alias("channel_f"),
        text(F.col("placement")).alias("placement_f"),
        text(F.least(F.col("frequency"), F.lit(10))).alias("frequency_f"),
        text(F.col("campaign_id")).alias("campaign_f"),
        text(F.col("goal")).alias("goal_f"),
        text(utc_hour("exposure_timestamp")).alias("hour_f"),
        text(utc_weekday("exposure_timestamp")).alias("weekday_f"),
        text(LB.gender()).alias("gender_f"),
        text(age_band).alias("age_f"),
        text(F.col("behavioral_classification")).alias("tier_f"),
        text(F.col("segment_primary")).alias("segment_f"),
        F.log1p(F.coalesce(F.col("total_engagements"), F.lit(0)).cast("double")).alias("log_events"),
        F.log1p(F.coalesce(F.col("frequency_daily_avg"), F.lit(0.0))).alias("log_freq_daily"))


def response_labels(responses: DataFrame) -> DataFrame:
    """exposure_id values that drew at least one response."""
    return (responses_once(responses, ["exposure_id"]).where(F.col("exposure_id").isNotNull())
            .select("exposure_id").distinct().withColumn("label", F.lit(1.0)))


def _without_summary(model: PipelineModel, spark: SparkSession) -> PipelineModel:
    """The model as read back from storage.

    A model just fitted holds a summary of its training and so the session,
    which can't always be sent to tasks.
    """
    path = f"{ensure_checkpoint_dir(spark)}/model-{uuid.uuid4().hex}"
    model.save(path)
    return PipelineModel.load(path)


def response_propensity(exposures: DataFrame, responses: DataFrame, campaigns: DataFrame, individuals: DataFrame,
                        events: DataFrame, holdout: Column, reg: float = 1e-3, max_iter: int = 100) -> DataFrame:
    """Probability that each exposure draws a response.

    ``holdout`` marks examples kept out of training (they are still scored).
    """
    feats = exposure_features(exposures, campaigns, individuals, events)
    data = feats.join(response_labels(responses), "exposure_id", "left").withColumn(
        "label", F.coalesce(F.col("label"), F.lit(0.0))).withColumn("holdout", holdout)
    data = reliable_checkpoint(data)
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[c + "_i" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[c + "_i" for c in CATEGORICAL], outputCols=[c + "_v" for c in CATEGORICAL],
                            handleInvalid="keep", dropLast=True)
    assembler = VectorAssembler(inputCols=[c + "_v" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0,
                            maxIter=max_iter, standardization=False)
    model = Pipeline(stages=[indexer, encoder, assembler, lr]).fit(data.where(~F.col("holdout")))
    scored = _without_summary(model, data.sparkSession).transform(data)
    return scored.select("exposure_id", vector_to_array("probability")[1].alias("probability"))


def lookalike_audience(exposures: DataFrame, responses: DataFrame, individuals: DataFrame, events: DataFrame,
                       k: int = 100) -> DataFrame:
    """Top-k unexposed people per campaign by similarity to its converters.

    Output: campaign_id, rank, individual_id, segment_primary, similarity.
    """
    spark = individuals.sparkSession
    prof = person_profiles(individuals, events)
    n = len(LB.CATEGORIES)
    shares = [(F.coalesce(F.try_element_at(F.map_from_entries(F.transform(
        F.col("categories"), lambda x: F.struct(x["category"], x["n"]))), F.lit(c)), F.lit(0))
        / F.greatest(F.col("categorised"), F.lit(1))).alias(f"v{i}") for i, c in enumerate(LB.CATEGORIES)]
    seen = exposures_once(exposures, ["campaign_id", "individual_id"]).groupBy("individual_id").agg(
        F.collect_set("campaign_id").alias("seen"))
    people = prof.select("individual_id", "segment_primary", *shares).join(seen, "individual_id", "left")
    # Each task pairs its people with all campaigns, so few bytes are still much work.
    people = reliable_checkpoint(people.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "individual_id"))
    conv = (responses_once(responses, ["individual_id", "campaign_id", "response_type"])
            .where(LB.is_conversion("response_type")).select("campaign_id", "individual_id").distinct())
    conv_people = conv.join(people, "individual_id")
    centroid = conv_people.groupBy("campaign_id").agg(
        *[F.avg(f"v{i}").alias(f"c{i}") for i in range(n)])
    segs = conv_people.select("campaign_id", "segment_primary").distinct()
    profile = reliable_checkpoint(segs.join(centroid, "campaign_id"))  # both passes have to score alike to the last bit
    sim = sum((F.col(f"v{i}") * F.col(f"c{i}") for i in range(1, n)), F.col("v0") * F.col("c0"))
    w = Window.partitionBy("campaign_id").orderBy(F.col("similarity").desc(), F.col("individual_id"))

    def best(some: DataFrame, profile: DataFrame, may_rank: str = "true") -> DataFrame:
        scored = some.join(small_side(profile), "segment_primary").withColumn("similarity", sim).where(may_rank).where(
            "NOT coalesce(array_contains(seen, campaign_id), false)")
        return scored.select("campaign_id", "individual_id", "segment_primary", "similarity").withColumn(
            "rank", F.row_number().over(w)).where(F.col("rank") <= k)

    part = max(1, int((people.count() / k) ** 0.5))  # the first pass then sorts about as many pairs as the second
    last = best(people.where(F.pmod(F.xxhash64("individual_id"), F.lit(part)) == 0), profile).where(F.col("rank") == k).select(
        "campaign_id", F.col("similarity").alias("least"), F.col("individual_id").alias("last_id"))
    ranked = best(people, reliable_checkpoint(profile.join(last, "campaign_id", "left")),
                  "coalesce(similarity >= least, true) AND coalesce(similarity > least OR individual_id <= last_id, true)")
    return ranked.select("campaign_id", F.col("rank").cast("int"), "individual_id", "segment_primary", "similarity")
