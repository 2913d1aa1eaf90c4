"""Erasing people from every table that holds something of theirs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.operators.identity import identifier_key, person_keys
from audiencekit.operators.sizing import small_side

#: Tables whose rows name the person they belong to.
PERSONAL = ("individuals", "identity_mappings", "content_engagements", "campaign_exposures", "response_events")


def erase_people(tables: dict[str, DataFrame], requests: DataFrame, location: str) -> DataFrame:
    """Write all tables to ``location`` without the people in ``requests`` (individual_id).

    Besides rows that name them, this erases households of which every member
    asked for it, and raw device signals of identifiers that only such people
    own.  All other rows stay as they are, repeated ones too.  The input isn't
    touched, so a run that stopped can be repeated; whoever keeps the tables
    deletes the old ones once the new ones are in use.  Returns rows before,
    erased and left per table.
    """
    asked = small_side(requests.select("individual_id").distinct().withColumn("asked", F.lit(True)))

    def all_asked(members: DataFrame, *group: str) -> DataFrame:
        marked = members.join(asked, "individual_id", "left")
        return marked.groupBy(*group).agg(F.bool_and(F.coalesce("asked", F.lit(False))).alias("all")).where("all").select(*group)

    kept = {name: tables[name].join(asked, "individual_id", "left_anti") for name in PERSONAL}
    kept["households"] = tables["households"].join(all_asked(tables["individuals"], "household_id"), "household_id", "left_anti")
    owned = all_asked(person_keys(tables["identity_mappings"]), "k_type", "k_value")
    kept["device_events"] = identifier_key(tables["device_events"]).join(owned, ["k_type", "k_value"], "left_anti")
    spark, counts = requests.sparkSession, []
    for name, rows in kept.items():
        rows.select(*tables[name].columns).write.mode("overwrite").parquet(f"{location}/{name}.parquet")
        left = spark.read.schema(tables[name].schema).parquet(f"{location}/{name}.parquet")
        for kind, table in (("before", tables[name]), ("after", left)):
            counts.append(table.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), F.lit(kind).alias("kind"), "n"))
    by_table = reduce(DataFrame.unionByName, counts).groupBy("table_name").pivot("kind", ["before", "after"]).agg(F.sum("n"))
    return by_table.selectExpr("table_name", "before AS rows_before", "before - after AS erased_rows", "after AS rows_after")
