"""Audits that return their findings as DataFrames.

Each audit reads a table once per check family: one global aggregate of
``count_if``, ``min`` and ``max`` per table, keyed aggregates for duplicates,
and anti-joins against pre-aggregated child keys for orphans.  Findings are
small; the scans are distributed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql import types as T

from audiencekit.functions import labels as LB
from audiencekit.functions.timeutil import MICROS_PER_DAY, PERIOD_END, PERIOD_START, epoch_micros
from audiencekit.operators.sizing import small_side
from audiencekit.sources.canonical import events_once, exposures_once, responses_once


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _utc_text(ts: Column) -> Column:
    """Timestamp as 'YYYY-MM-DD HH:MM:SS.ffffff' in UTC."""
    us = F.unix_micros(ts)
    day = F.floor(us / F.lit(MICROS_PER_DAY))
    rest = us - day * F.lit(MICROS_PER_DAY)
    return F.format_string(
        "%s %02d:%02d:%02d.%06d",
        F.date_from_unix_date(day.cast("int")).cast("string"),
        F.floor(rest / F.lit(3_600_000_000)).cast("int"),
        F.pmod(F.floor(rest / F.lit(60_000_000)), F.lit(60)).cast("int"),
        F.pmod(F.floor(rest / F.lit(1_000_000)), F.lit(60)).cast("int"),
        F.pmod(rest, F.lit(1_000_000)).cast("int"))


def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        return _utc_text(c)
    return c.cast("string")


def column_profile(df: DataFrame, declared: T.StructType) -> DataFrame:
    """Per declared column: present, type match, NULL count, min and max as text."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for f in declared.fields:
        if f.name in actual:
            c = F.col(f"`{f.name}`")
            aggs += [F.count_if(c.isNull()).alias(f"n_{f.name}"),
                     F.min(c).alias(f"lo_{f.name}"), F.max(c).alias(f"hi_{f.name}")]
    stats = df.agg(*aggs) if aggs else df.sparkSession.range(1).select(F.lit(0).alias("_"))
    rows = []
    for f in declared.fields:
        present = f.name in actual
        if present:
            dtype = actual[f.name]
            rows.append(F.struct(
                F.lit(f.name).alias("column_name"), F.lit(True).alias("present"),
                F.lit(dtype == f.dataType).alias("type_matches"),
                F.col(f"n_{f.name}").cast("long").alias("null_count"),
                _as_text(F.col(f"lo_{f.name}"), dtype).alias("min_value"),
                _as_text(F.col(f"hi_{f.name}"), dtype).alias("max_value")))
        else:
            rows.append(F.struct(
                F.lit(f.name).alias("column_name"), F.lit(False).alias("present"),
                F.lit(False).alias("type_matches"), F.lit(None).cast("long").alias("null_count"),
                F.lit(None).cast("string").alias("min_value"), F.lit(None).cast("string").alias("max_value")))
    return stats.select(F.inline(F.array(*rows)))


# Keys checked for duplicates: (table, key columns).
DUPLICATE_KEYS = [
    ("households", ["household_id"]),
    ("individuals", ["individual_id"]),
    ("identity_mappings", ["mapping_id"]),
    ("identity_mappings", ["identifier_type", "identifier_value"]),
    ("content_engagements", ["event_id"]),
    ("campaign_exposures", ["exposure_id"]),
    ("response_events", ["response_id"]),
]


def duplicate_keys(tables: dict[str, DataFrame], keys=DUPLICATE_KEYS) -> DataFrame:
    """Key values carried by more than one row, exactly as stored."""
    parts = []
    for table, cols in keys:
        df = tables[table]
        not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        counted = df.where(not_null).groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
        parts.append(counted.where(F.col("occurrences") > 1).select(
            F.lit(table).alias("table_name"), F.lit("|".join(cols)).alias("key_name"),
            F.concat_ws("|", *[F.col(c).cast("string") for c in cols]).alias("key_value"),
            "occurrences"))
    return union_all(parts)


def table_checksum(tables: dict[str, DataFrame], spec: list[tuple[str, str, str]]) -> DataFrame:
    """Row count and exact sums of the key and one measure per table.

    Sums are taken as decimal(38,0), which is exact in any order."""
    parts = []
    for table, key, measure in spec:
        df = tables[table]
        parts.append(df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sum(F.col(key).cast("decimal(38,0)")).cast("decimal(38,0)").alias("id_sum"),
            F.sum(F.col(measure).cast("decimal(38,0)")).cast("decimal(38,0)").alias("measure_sum"),
        ).select(F.lit(table).alias("table_name"), "row_count", "id_sum", "measure_sum"))
    return union_all(parts)


def distribution_fit(checks: list[tuple[str, DataFrame, str, dict[str, float]]],
                     tolerance: float = 0.10) -> DataFrame:
    """Observed against expected label shares.

    ``checks`` holds (column_name, one-row-per-unit DataFrame, label column,
    expected weights).  Labels are taken as stored; NULL is its own label."""
    parts = []
    for name, df, col, weights in checks:
        obs = df.groupBy(F.col(col).alias("label")).agg(F.count(F.lit(1)).cast("double").alias("n"))
        obs = obs.select(F.lit(name).alias("column_name"), "label", "n", F.lit(0.0).alias("expected"))
        exp = df.sparkSession.createDataFrame([(name, k, 0.0, float(v)) for k, v in weights.items()],
                                              "column_name string, label string, n double, expected double")
        parts += [obs, exp]
    merged = union_all(parts).groupBy("column_name", "label").agg(
        F.sum("n").alias("n"), F.sum("expected").alias("expected"))
    total = F.sum("n").over(Window.partitionBy("column_name"))
    out = merged.select("column_name", "label", (F.col("n") / total).alias("observed"), "expected")
    return out.select("column_name", "label", "observed", "expected",
                      (F.abs(F.col("observed") - F.col("expected")) < F.lit(tolerance)).alias("passes"))


def temporal_violations(responses: DataFrame) -> DataFrame:
    r = responses_once(responses, ["response_timestamp", "exposure_timestamp"])
    both = F.col("response_timestamp").isNotNull() & F.col("exposure_timestamp").isNotNull()
    return r.agg(F.count_if(both).alias("checked"),
                 F.count_if(both & (F.col("response_timestamp") < F.col("exposure_timestamp"))).alias("violations"))


def violation_sample(responses: DataFrame, n: int = 10) -> DataFrame:
    """The n offending responses with the smallest response_id."""
    cols = ["individual_id", "campaign_id", "exposure_id", "response_timestamp", "exposure_timestamp"]
    r = responses_once(responses, cols)
    bad = r.where(F.col("response_timestamp") < F.col("exposure_timestamp"))
    return bad.orderBy("response_id").limit(n).select("response_id", *cols)


# Foreign keys: (child table, column, parent table, parent key).
FOREIGN_KEYS = [
    ("individuals", "household_id", "households", "household_id"),
    ("identity_mappings", "individual_id", "individuals", "individual_id"),
    ("content_engagements", "individual_id", "individuals", "individual_id"),
    ("campaign_exposures", "individual_id", "individuals", "individual_id"),
    ("response_events", "individual_id", "individuals", "individual_id"),
    ("campaign_exposures", "campaign_id", "campaigns", "campaign_id"),
    ("response_events", "campaign_id", "campaigns", "campaign_id"),
    ("response_events", "exposure_id", "campaign_exposures", "exposure_id"),
]


def orphan_rows(tables: dict[str, DataFrame], fks=FOREIGN_KEYS) -> DataFrame:
    """Child rows and distinct keys pointing to no parent, per foreign key.

    Child keys are counted first (a hash aggregate), so the anti-join moves
    one row per distinct key, not one per child row."""
    parts = []
    for child, col, parent, pk in fks:
        keys = (tables[child].where(F.col(col).isNotNull())
                .groupBy(F.col(col).alias("k")).agg(F.count(F.lit(1)).alias("rows")))
        parents = tables[parent].select(F.col(pk).alias("k")).where(F.col("k").isNotNull()).distinct()
        if parent == "campaigns":
            parents = small_side(parents)
        orphans = keys.join(parents, "k", "left_anti")
        parts.append(orphans.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count(F.lit(1)).alias("orphan_keys")).select(
            F.lit(child).alias("child_table"), F.lit(col).alias("fk_column"), "orphan_rows", "orphan_keys"))
    return union_all(parts)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()])


def dataset_diff(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows whose number of copies differs between two versions.

    One shuffle: both sides are tagged, unioned and counted per full row
    (grouping treats NULL as equal to NULL)."""
    cols = a.columns
    tagged = a.select(*cols, F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        b.select(*cols, F.lit(0).alias("_a"), F.lit(1).alias("_b")))
    counted = tagged.groupBy(*cols).agg(F.sum("_a").cast("long").alias("count_a"),
                                        F.sum("_b").cast("long").alias("count_b"))
    return counted.where(F.col("count_a") != F.col("count_b"))


def orphan_rate_estimate(events: DataFrame, individuals: DataFrame, fraction: float = 0.01,
                         seed: int = 42) -> DataFrame:
    """Share of events whose person is missing, from an independent row sample."""
    sampled = events.select("individual_id").sample(withReplacement=False, fraction=fraction, seed=seed)
    known = individuals.select("individual_id").where(F.col("individual_id").isNotNull()).distinct()
    flagged = sampled.join(known.withColumn("_known", F.lit(True)), "individual_id", "left")
    orphan = F.col("individual_id").isNotNull() & F.col("_known").isNull()
    agg = flagged.agg(F.count(F.lit(1)).alias("sampled_rows"), F.count_if(orphan).alias("orphan_rows"))
    return agg.select("sampled_rows", "orphan_rows",
                      F.when(F.col("sampled_rows") > 0, F.col("orphan_rows") / F.col("sampled_rows"))
                      .alias("estimated_rate"))


def _rules_agg(df: DataFrame, table: str, rules: list[tuple[str, str]]) -> DataFrame:
    """One aggregate counting the rows that break each rule (a SQL condition;
    a NULL condition counts as passing), reshaped to one row per rule."""
    aggs = [F.expr("count(1) AS checked")]
    aggs += [F.expr(f"count_if(coalesce({bad}, false)) AS v{i}") for i, (_, bad) in enumerate(rules)]
    stats = df.agg(*aggs)
    rows = ", ".join(f"{LB._quote(table)}, {LB._quote(name)}, checked, v{i}" for i, (name, _) in enumerate(rules))
    return stats.selectExpr(f"stack({len(rules)}, {rows}) AS (table_name, rule, checked_rows, violations)")


def _unknown(column: str, labels) -> str:
    return f"({column} IS NULL OR {column} NOT IN ({', '.join(LB._quote(x) for x in labels)}))"


def constraint_audit(t: dict[str, DataFrame]) -> DataFrame:
    """Violations per documented row rule and cross-table rule.

    Row rules of a table are one aggregate over one copy per key; cross-table
    rules are equi-joins.  Output: table_name, rule, checked_rows, violations.
    """
    day = MICROS_PER_DAY
    parts = [_rules_agg(t["households"].distinct(), "households", [
        ("household_id not null", "household_id IS NULL"),
        ("household_size in 1-10", "NOT household_size BETWEEN 1 AND 10"),
        ("known income_bracket", _unknown("income_bracket", LB.INCOME_BRACKETS)),
        ("known housing_type", _unknown("housing_type", LB.HOUSING_TYPES)),
        ("two-letter state", "NOT coalesce(location_state RLIKE '^[A-Z]{2}$', false)"),
        ("five-digit zip", "NOT coalesce(location_zip RLIKE '^[0-9]{5}$', false)"),
    ])]
    parts.append(_rules_agg(t["individuals"].distinct(), "individuals", [
        ("individual_id not null", "individual_id IS NULL"),
        ("age in 18-100", "age IS NULL OR NOT age BETWEEN 18 AND 100"),
        ("known gender", _unknown("gender", LB.GENDERS)),
        ("known education", _unknown("education", LB.EDUCATION_LEVELS)),
        ("known employment_status", _unknown("employment_status", LB.EMPLOYMENT_STATUSES)),
    ]))
    im = t["identity_mappings"].distinct()
    parts.append(_rules_agg(im, "identity_mappings", [
        ("known identifier_type", _unknown("identifier_type", LB.IDENTIFIER_TYPES)),
        ("last_seen >= first_seen", "last_seen < first_seen"),
    ]))
    per_person = im.groupBy("individual_id").agg(F.expr("count(DISTINCT mapping_id) AS links"))
    parts.append(_rules_agg(per_person, "identity_mappings", [("2-15 links per person", "NOT links BETWEEN 2 AND 15")]))
    pair = im.groupBy("identifier_type", "identifier_value").agg(F.expr("count(DISTINCT mapping_id) AS links"))
    parts.append(_rules_agg(pair, "identity_mappings", [("unique (type, value)", "links > 1")]))
    start, end = epoch_micros(PERIOD_START), epoch_micros(PERIOD_END)
    parts.append(_rules_agg(events_once(t["content_engagements"]), "content_engagements", [
        ("known engagement_type", "type_code = 0"),
        ("known device_type", "device_code = 0"),
        ("known content_category", "category_code = 0"),
        ("individual_id not null", "individual_id IS NULL"),
        ("timestamp within period", f"NOT (unix_micros(timestamp) >= {start} AND unix_micros(timestamp) < {end})"),
        ("duration >= 0", "duration_seconds < 0"),
        ("duration present exactly for views",
         "(type_code = 1 AND duration_seconds IS NULL) OR (type_code <> 1 AND duration_seconds IS NOT NULL)"),
    ]))
    cp = t["campaigns"]
    known_segments = LB.DEFAULT_SEGMENTS + ["Lifestyle Enthusiast", "Learner", "Finance"]
    segs = ", ".join(LB._quote(x) for x in known_segments)
    chans = ", ".join(LB._quote(x) for x in LB.CHANNELS)
    parts.append(_rules_agg(cp, "campaigns", [
        ("end_date >= start_date", "end_date < start_date"),
        ("budget > 0", "budget <= 0"),
        ("known target segments", f"exists(target_segment, s -> NOT s IN ({segs}))"),
        ("at least one channel", "size(channels) < 1"),
        ("known channels", f"exists(channels, s -> NOT s IN ({chans}))"),
    ]))
    ex = exposures_once(t["campaign_exposures"], ["individual_id", "campaign_id", "exposure_timestamp",
                                                   "channel", "frequency", "cost"])
    plan = small_side(cp.select("campaign_id", "start_date", "end_date", "channels"))
    flight = (f"start_date IS NOT NULL AND (unix_micros(exposure_timestamp) < unix_date(start_date) * {day}L "
              f"OR unix_micros(exposure_timestamp) >= (unix_date(end_date) + 1) * {day}L)")
    parts.append(_rules_agg(ex.join(plan, "campaign_id", "left"), "campaign_exposures", [
        ("frequency > 0", "frequency <= 0"),
        ("cost >= 0", "cost < 0"),
        ("cost present", "cost IS NULL"),
        ("within campaign flight", flight),
        ("channel is one of the campaign's",
         "start_date IS NOT NULL AND NOT coalesce(array_contains(channels, channel), false)"),
    ]))
    rs = responses_once(t["response_events"], ["individual_id", "campaign_id", "exposure_id", "response_type",
                                                "response_timestamp", "exposure_timestamp",
                                                "time_to_conversion_hours", "value"])
    exk = ex.selectExpr("exposure_id AS x_id", "individual_id AS x_person", "campaign_id AS x_campaign")
    rj = rs.join(exk, rs["exposure_id"] == exk["x_id"], "left")
    hours = "(unix_micros(response_timestamp) - unix_micros(exposure_timestamp)) / 3600000000D"
    parts.append(_rules_agg(rj, "response_events", [
        ("known response_type", _unknown("response_type", LB.RESPONSE_TYPES)),
        ("value >= 0", "value < 0"),
        ("not before exposure", "response_timestamp < exposure_timestamp"),
        ("same person and campaign as exposure",
         "exposure_id IS NOT NULL AND (x_id IS NULL OR x_person <> individual_id OR x_campaign <> campaign_id)"),
        ("hours equal the time difference",
         f"exposure_timestamp IS NOT NULL AND (time_to_conversion_hours IS NULL "
         f"OR abs(time_to_conversion_hours - {hours}) > 1e-6D)"),
    ]))
    return union_all(parts)


def range_filter(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Rows whose ``column`` lies within [lo, hi], bounds included; a pushed
    filter, so Parquet scans skip row groups outside the range."""
    return df.where(F.col(column).between(lo, hi))
