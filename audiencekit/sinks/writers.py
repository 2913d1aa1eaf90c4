"""Writing tables: save modes, partitions, clustering, compaction, manifests.

Every writer goes through Spark's file committer, so a failed job leaves no
visible partial output; rewrites go to a new location and never touch the
input until they are complete.  Output folders come from ``run_location``:
a fresh folder per run under the session's output root.
"""

from __future__ import annotations

import json
import math
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from audiencekit.operators.sizing import reliable_checkpoint

OUTPUT_ROOT_CONF = "audiencekit.output.root"


def output_root(spark: SparkSession) -> str:
    """Root folder for written tables: ``audiencekit.output.root`` if set,
    else ``audiencekit`` under the SQL warehouse folder."""
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/audiencekit"


def run_location(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def write_table(df: DataFrame, schema: str, table: str, location: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> bool:
    """Save ``df`` as ``schema.table`` at ``location`` in a save mode.

    Creates the schema when missing; returns whether the table existed.
    Modes: overwrite, append, error (fails if the table exists) and ignore.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    name = f"`{schema}`.`{table}`"
    existed = spark.catalog.tableExists(f"{schema}.{table}")
    if existed and mode in ("error", "errorifexists"):
        raise ValueError(f"table {schema}.{table} already exists")
    if existed and mode == "ignore":
        return existed
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    if existed and mode == "append":
        df.select(*spark.table(name).columns).write.insertInto(name)  # the table knows its partitions
        return existed
    writer = df.write.mode("overwrite" if mode == "overwrite" else "append").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.option("path", location).saveAsTable(name)
    return existed


def _quantile_buckets(df: DataFrame, column: str, buckets: int) -> list:
    probs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(F.col(column), probs, 10_000).alias("q")).collect()[0]
    return sorted(set(v for v in (row["q"] or []) if v is not None))


def _bucket_rank(column: str, bounds: list, bits: int) -> F.Column:
    """Bucket of the value (boundaries at or below it), scaled to 0..2^bits-1
    so a column with few distinct values still fills the high bits."""
    if not bounds:
        return F.lit(0).cast("long")
    arr = F.array(*[F.lit(b) for b in bounds])
    value = F.col(column)
    rank = F.size(F.filter(arr, lambda b: b <= value))
    return F.floor(rank * F.lit(float(1 << bits)) / F.lit(len(bounds) + 1)).cast("long")


def z_value(columns: list[str], bounds: dict[str, list], bits: int) -> F.Column:
    """Bit-interleaved bucket numbers of several columns (a Z-order key)."""
    ranks = [_bucket_rank(c, bounds[c], bits) for c in columns]
    z = F.lit(0).cast("long")
    n = len(columns)
    for bit in range(bits):
        for j, r in enumerate(ranks):
            src = F.shiftright(r, bit).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(src, bit * n + j))
    return z


def write_clustered(df: DataFrame, columns: list[str], location: str, files: int = 16,
                    bits: int = 8) -> None:
    """Write rows ordered on a Z-curve over ``columns`` into ``files`` files.

    Each column is cut into 2^bits quantile buckets (boundaries from one
    approximate-percentile pass, a bounded list per column); the Z-key
    interleaves the bucket bits.  Range partitioning on the key gives each
    file a compact box of values, so Parquet min/max statistics let an
    equality filter on any clustering column skip most files.
    """
    bounds = {c: _quantile_buckets(df, c, 1 << bits) for c in columns}
    keyed = df.withColumn("_z", z_value(columns, bounds, bits))
    out = keyed.repartitionByRange(files, "_z", *columns).sortWithinPartitions("_z", *columns).drop("_z")
    out.write.mode("errorifexists").parquet(location)


def write_compacted(df: DataFrame, location: str, target_rows: int | None = None,
                    target_bytes: int | None = None, source_bytes: int | None = None) -> int:
    """Rewrite ``df`` into about ceil(size / target) files at a new location.

    With a row target no file holds more than ``target_rows`` rows; with a
    byte target the file count comes from the source's bytes on disk.
    Returns the number of output partitions.
    """
    if target_rows:
        numbered = reliable_checkpoint(df.select("*", F.spark_partition_id().alias("_part"),
                                                 F.monotonically_increasing_id().alias("_at")))
        parts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_from"))
        before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        parts = parts.select("_part", (F.coalesce(before, F.lit(0)) - F.col("_from")).alias("_shift"), "_n")
        n = max(1, math.ceil((parts.agg(F.sum("_n")).first()[0] or 0) / target_rows))
        file = F.floor((F.col("_at") + F.col("_shift")) / F.lit(target_rows)).cast("int")
        placed = numbered.join(F.broadcast(parts.drop("_n")), "_part").repartitionById(n, file)
        placed.select(*df.columns).write.mode("errorifexists").parquet(location)
        return n
    if not target_bytes or source_bytes is None:
        raise ValueError("give target_rows, or target_bytes with source_bytes")
    n = max(1, math.ceil(source_bytes / target_bytes))
    df.repartition(n).write.mode("errorifexists").parquet(location)
    return n


def files_bytes(df: DataFrame) -> int:
    """Bytes of the files a scan reads, from the scan's own file metadata."""
    files = df.select(F.col("_metadata.file_path").alias("p"), F.col("_metadata.file_size").alias("s")).distinct()
    return int(files.agg(F.coalesce(F.sum("s"), F.lit(0))).collect()[0][0])


def table_stats(spark: SparkSession, location: str) -> DataFrame:
    """Rows, bytes on disk, file count, format and location of a Parquet table."""
    t = spark.read.parquet(location)
    per_file = t.groupBy(F.col("_metadata.file_path").alias("p")).agg(
        F.count(F.lit(1)).alias("n"), F.max("_metadata.file_size").alias("s"))
    return per_file.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("num_rows"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("size_bytes"),
        F.count(F.lit(1)).alias("num_files")).select(
        "num_rows", "size_bytes", "num_files", F.lit("parquet").alias("format"), F.lit(location).alias("location"))


def write_dataset(tables: dict[str, DataFrame], location: str, config: dict | None = None,
                  partition_by: dict[str, list[str]] | None = None) -> DataFrame:
    """Overwrite every table under ``location`` (empty ones too) and write a
    manifest of row counts.

    Counts come from ``DataFrame.observe`` on the write itself, so the source
    is not read a second time.  The manifest (one row per table, with the run
    config as JSON and the status) is written last, under ``_manifest``.
    """
    spark = next(iter(tables.values())).sparkSession
    counts = {}
    for name, df in tables.items():
        obs = Observation(f"rows_{name}_{uuid.uuid4().hex[:6]}")
        parts = (partition_by or {}).get(name)
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        if parts:
            observed = observed.hint("rebalance", *parts)
        writer = observed.write.mode("overwrite")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(f"{location}/{name}")
        counts[name] = int(obs.get["rows"])
    run_at = datetime.now(timezone.utc).isoformat()
    cfg = json.dumps(config or {}, sort_keys=True, default=str)
    manifest = spark.createDataFrame(
        [(name, counts[name], "written", cfg, run_at) for name in tables],
        "table_name string, row_count bigint, status string, config string, written_at string")
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{location}/_manifest")
    return spark.read.parquet(f"{location}/_manifest").select("table_name", "row_count", "status")
