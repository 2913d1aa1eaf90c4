"""Size-checked broadcasts, reliable checkpoints and global ranks.

A broadcast hint skips Spark's own size estimate, so the jobs only hint a
side after counting that it holds at most ``max_rows`` rows; a larger side
joins by shuffle.  Checkpoints go to the session's ``spark.checkpoint.dir``
(a shared folder on a cluster), never to local scratch space.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

# Largest number of rows a dimension side may hold and still be broadcast.
BROADCAST_MAX_ROWS = 200_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if its row count is proven small."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir``.

    When the session names none, a local session uses ``_checkpoints`` under
    its SQL warehouse folder; any other session fails, as its executors may
    not share that folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        conf = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir()


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def global_rank(df: DataFrame, order_cols: list[str], rank_col: str = "row_num",
                partitions: int | None = None) -> DataFrame:
    """Number rows 1..N in the global order of ``order_cols`` without a
    single-partition window.

    Rows are range-partitioned and sorted within partitions, tagged with
    their partition and position, and checkpointed so both uses see the same
    rows.  Each partition's offset is the running sum of the sizes of the
    partitions before it: a table with one row per partition, broadcast back.
    ``order_cols`` must order rows totally (end with a unique column).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id()))
    ordered = reliable_checkpoint(ordered)
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    offsets = sizes.select(
        "_pid", "_first",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    ranked = ordered.join(F.broadcast(offsets), "_pid")
    return ranked.select(
        *[c for c in df.columns],
        (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_pos") - F.col("_first") + F.lit(1)).alias(rank_col))
