"""Customer ids that last while identifier links arrive and clusters of people merge.

Links come in loads, one per calendar quarter.  After each load every person's
customer id is stored, and the next load continues from there: earlier
customers count as single nodes, so only they, new people and new links are
compared, however many links came before.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.functions.timeutil import utc_date
from audiencekit.operators.components import connected_components
from audiencekit.operators.identity import person_keys
from audiencekit.operators.sizing import reliable_checkpoint
from audiencekit.sinks.writers import path_exists

PEOPLE = "individual_id bigint, customer_id bigint"
IDS = "customer_id bigint, issued_quarter date, retired_quarter date, current_id bigint"
KEYS = "k_type string, k_value string, individual_id bigint"


def add_load(links: DataFrame, location: str, quarter: date, previous: date | None) -> None:
    """Bring the customers stored after ``previous`` up to date with the links of ``quarter``.

    A finished load is left as it is; one that stopped partway is done again
    from the customers before it.
    """
    spark, folder = links.sparkSession, lambda kind, load: f"{location}/{kind}/load={load}"
    if path_exists(spark, f"{folder('ids', quarter)}/_SUCCESS"):
        return
    before = lambda kind, schema: (spark.read.schema(schema).parquet(folder(kind, previous)) if previous
                                   else spark.createDataFrame([], schema))
    people, ids = before("people", PEOPLE), before("ids", IDS)
    keys = (spark.read.schema(f"{KEYS}, load date").parquet(f"{location}/keys").where(F.col("load") <= F.lit(previous)).drop("load")
            if previous else spark.createDataFrame([], KEYS))

    # A node is an earlier customer or a new person; an id is that of its smallest person, so the two never clash.
    links = person_keys(links)
    held = reliable_checkpoint(links.join(people, "individual_id", "left").withColumn("node", F.coalesce("customer_id", "individual_id")))
    earlier = keys.join(links.select("k_type", "k_value").distinct(), ["k_type", "k_value"], "left_semi").join(people, "individual_id")
    holders = held.select("k_type", "k_value", "node").unionByName(earlier.select("k_type", "k_value", F.col("customer_id").alias("node")))
    least = holders.groupBy("k_type", "k_value").agg(F.min("node").alias("least"))
    merged = connected_components(holders.join(least, ["k_type", "k_value"]), "node", "least")

    newcomers = held.where("customer_id IS NULL").select("individual_id").distinct()
    nodes = ids.where("retired_quarter IS NULL").select(F.col("customer_id").alias("node"), "issued_quarter").unionByName(
        newcomers.select(F.col("individual_id").alias("node"), F.lit(None).cast("date").alias("issued_quarter")))
    nodes = nodes.join(merged, "node", "left").withColumn("component", F.coalesce("component", "node"))
    kept = nodes.groupBy("component").agg(F.min(F.struct(F.col("issued_quarter").isNull().alias("new"), "issued_quarter", "node")).alias("kept"))
    now = reliable_checkpoint(nodes.join(kept, "component").select("node", F.col("kept.node").alias("now"), F.col("kept.new").alias("new")))

    first_owners = links.groupBy("k_type", "k_value").agg(F.min("individual_id").alias("individual_id")).join(
        keys, ["k_type", "k_value"], "left_anti")
    first_owners.write.mode("overwrite").parquet(folder("keys", quarter))
    people.unionByName(newcomers.withColumn("customer_id", F.col("individual_id"))).join(now, F.col("customer_id") == F.col("node")).select(
        "individual_id", F.col("now").alias("customer_id")).write.mode("overwrite").parquet(folder("people", quarter))
    retired = F.when(F.col("customer_id") == F.col("now"), None).otherwise(F.coalesce("retired_quarter", F.lit(quarter)))
    issued = now.where("new AND node = now").select(
        F.col("now").alias("customer_id"), F.lit(quarter).alias("issued_quarter"), F.lit(None).cast("date").alias("retired_quarter"),
        F.col("now").alias("current_id"))
    ids.join(now, F.col("current_id") == F.col("node")).select(
        "customer_id", "issued_quarter", retired.alias("retired_quarter"), F.col("now").alias("current_id")).unionByName(
        issued).write.mode("overwrite").parquet(folder("ids", quarter))


def durable_customer_ids(mappings: DataFrame, location: str) -> DataFrame:
    """Load all links by quarter of first_seen, as far as not yet done; every id ever issued and what became of it.

    ``people`` counts those who bear the id now, and ``current_id`` is the id
    that replaced a retired one.
    """
    spark, quarter = mappings.sparkSession, F.trunc(utc_date("first_seen"), "quarter")
    quarters = [r[0] for r in mappings.select(quarter.alias("q")).distinct().orderBy("q").collect()]
    for previous, q in zip([None, *quarters], quarters):
        add_load(mappings.where(quarter == F.lit(q)), location, q, previous)
    if not quarters:
        return spark.createDataFrame([], f"{IDS}, people bigint")
    ids = spark.read.schema(IDS).parquet(f"{location}/ids/load={quarters[-1]}")
    counts = spark.read.schema(PEOPLE).parquet(f"{location}/people/load={quarters[-1]}").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("people"))
    return ids.join(counts, "customer_id", "left").withColumn("people", F.coalesce("people", F.lit(0)))
