"""Frequency caps kept while exposures stream in.

Each batch is dealt out by campaign and person and decided in one ordered pass
over its rows, after the exposures that were decided in the 24 hours before.
Those are kept next to the stream's progress, one version per batch, so a
batch needs no older ones and a replayed batch decides the same again.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.functions.timeutil import MICROS_PER_HOUR
from audiencekit.streaming.jobs import _run

DECISIONS = ("exposure_id bigint, campaign_id bigint, individual_id bigint, prior_impressions bigint, shown boolean, "
             "at bigint, asked bigint")
DECIDED = "campaign_id bigint, individual_id bigint, at bigint, exposure_id bigint, asked bigint, shown boolean"
_DECISION_TYPES = pa.schema([(c, pa.bool_() if c == "shown" else pa.int64()) for c in
                             (column.split()[0] for column in DECISIONS.split(", "))])


def frequency_cap(stream: DataFrame, sink: str, checkpoint: str, cap: int = 10, hours: int = 24) -> None:
    """Decide for each exposure whether it may be shown, so that nobody gets more than ``cap`` impressions in ``hours`` hours.

    Exposures have to arrive by exposure_timestamp, then exposure_id; within a
    batch they may stand in any order.  One that doesn't come after the last one
    decided for its campaign and person is a repeat and is passed over, and so
    is one more than an hour older than the latest of the batches before.  An
    exposure that would break the cap is held back whole and counts for nothing
    later.  ``sink`` gets one folder of decisions per batch.
    """
    spark = stream.sparkSession
    span = hours * MICROS_PER_HOUR

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, recent, held, last = None, deque(), 0, None
        for batch in batches:
            decisions = []
            for campaign, person, at, exposure, asked, shown in zip(*(c.to_pylist() for c in batch.columns)):
                if (campaign, person) != pair:
                    pair, recent, held, last = (campaign, person), deque(), 0, None
                if shown is None and last is not None and (at, exposure) <= last:
                    continue
                while recent and recent[0][0] <= at - span:
                    held -= recent.popleft()[1]
                if shown is None:
                    shown = held + asked <= cap
                    decisions.append((exposure, campaign, person, held, shown, at, asked))
                if shown and asked:
                    recent.append((at, asked))
                    held += asked
                last = at, exposure
            columns = zip(*decisions) if decisions else [()] * len(_DECISION_TYPES)
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(columns, _DECISION_TYPES)],
                                             schema=_DECISION_TYPES)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "campaign_id", "individual_id", F.unix_micros("exposure_timestamp").alias("at"), "exposure_id",
            F.expr("bigint(greatest(frequency, 0))").alias("asked"), F.lit(None).cast("boolean").alias("shown"))
        earlier = None
        if batch_id:
            earlier = spark.read.schema(DECIDED).parquet(f"{checkpoint}/decided/{batch_id - 1}")
            latest = earlier.agg(F.max("at")).first()[0]
            if latest is not None:
                rows = rows.where(F.col("at") >= latest - MICROS_PER_HOUR)
            rows = earlier.union(rows)
        ordered = rows.repartition("campaign_id", "individual_id").sortWithinPartitions(
            "campaign_id", "individual_id", F.col("shown").isNull(), "at", "exposure_id")
        decisions = f"{sink}/batch={batch_id}"
        ordered.mapInArrow(decide, DECISIONS).write.mode("overwrite").parquet(decisions)

        decided = spark.read.schema(DECISIONS).parquet(decisions).select(*rows.columns)
        decided = earlier.union(decided) if earlier is not None else decided
        latest = decided.agg(F.max("at")).first()[0]
        decided.where(F.col("at") > (latest or 0) - span - MICROS_PER_HOUR).write.mode("overwrite").parquet(
            f"{checkpoint}/decided/{batch_id}")

    _run(stream.writeStream.foreachBatch(write_batch), checkpoint)
