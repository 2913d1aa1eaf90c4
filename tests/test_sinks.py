"""Round trips and layout laws of the writers, dataset runs and batches."""

import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from audiencekit.jobs import datasets as J
from audiencekit.plans import dataset as DS
from audiencekit.plans.params import GenerationParams
from audiencekit.sinks import writers as W
from audiencekit.sources.tables import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.01")


def _files(path):
    out = []
    for d, _, names in os.walk(path):
        out += [os.path.join(d, n) for n in names if n.endswith(".parquet")]
    return out


def test_write_table_round_trip_and_modes(spark, root, scratch):
    ev = read_table(spark, root, "content_engagements")
    saved = J.write_table(spark, root)
    assert DS.same_rows(saved.drop("event_date"), ev)
    loc = os.path.join(scratch, "modes")
    small = ev.limit(10)
    assert W.write_table(small, "modes", "t", loc, "overwrite") is False
    assert W.write_table(small, "modes", "t", loc, "append") is True
    assert spark.table("modes.t").count() == 20
    with pytest.raises(ValueError):
        W.write_table(small, "modes", "t", loc, "error")
    W.write_table(small.limit(1), "modes", "t", loc, "ignore")
    assert spark.table("modes.t").count() == 20
    W.write_table(small.limit(3), "modes", "t", loc, "overwrite")
    assert spark.table("modes.t").count() == 3
    W.write_table(small.limit(0), "modes", "empty", os.path.join(scratch, "empty"), "overwrite")
    assert spark.table("modes.empty").count() == 0


def test_write_clustered_skips_files(spark, root):
    df = J.write_clustered(spark, root)
    src = read_table(spark, root, "campaign_exposures")
    assert DS.same_rows(df, src)
    location = df.inputFiles()[0].rsplit("/", 1)[0].replace("file:", "")
    files = _files(location)
    assert len(files) >= 16
    stats = []
    for f in files:
        meta = pq.ParquetFile(f).metadata
        cols = {meta.schema.column(i).name: i for i in range(meta.num_columns)}
        lo, hi = {}, {}
        for g in range(meta.num_row_groups):
            for c in ("campaign_id", "individual_id"):
                s = meta.row_group(g).column(cols[c]).statistics
                lo[c] = min(lo.get(c, s.min), s.min)
                hi[c] = max(hi.get(c, s.max), s.max)
        stats.append((lo, hi))
    for c in ("campaign_id", "individual_id"):
        values = [r[0] for r in src.select(c).where(F.col(c).isNotNull()).distinct().collect()]
        covered = [sum(1 for lo, hi in stats if lo[c] <= v <= hi[c]) for v in values]
        assert sum(covered) / len(covered) <= len(files) / 2


def test_write_compacted_rows_target(spark, root, scratch):
    ev = read_table(spark, root, "content_engagements")
    loc = os.path.join(scratch, "compacted")
    W.write_compacted(ev, loc, target_rows=5000)
    back = spark.read.parquet(loc)
    assert DS.same_rows(back, ev)
    files = _files(loc)
    total = ev.count()
    assert len(files) <= math.ceil(total / 5000) + 1
    assert max(pq.ParquetFile(f).metadata.num_rows for f in files) <= 5000


def test_write_dataset_manifest(spark, root):
    m = {r.table_name: r.row_count for r in J.write_dataset(spark, root).collect()}
    for name, n in m.items():
        assert read_table(spark, root, name).count() == n
    assert len(m) == 8


def test_table_stats(spark, root):
    r = J.table_stats(spark, root).collect()[0]
    assert r.num_rows == read_table(spark, root, "content_engagements").count()
    files = _files(r.location.replace("file:", ""))
    assert r.num_files == len(files) and r.size_bytes == sum(os.path.getsize(f) for f in files)
    assert r.format == "parquet"


def test_invalid_config_writes_nothing(spark, root, scratch):
    loc = os.path.join(scratch, "bad-run")
    with pytest.raises(ValueError):
        DS.generate_dataset(spark, read_table(spark, root, "households"), GenerationParams(age_min=10), loc)
    assert not os.path.exists(loc)


def test_batches_append_above_keys(spark, root, scratch):
    loc = os.path.join(scratch, "batches")
    names = list(DS.BATCH_KEYS)
    given = {n: read_table(spark, root, n) for n in names}
    DS.write_batch(given, loc, 1, first=True)
    new = DS.generate_batch(spark, given["households"], GenerationParams(seed=1002, num_households=500),
                            DS.max_keys(given))
    DS.write_batch(new, loc, 2)
    counts = {(r.table_name, r.batch_id): (r.row_count, r.distinct_keys)
              for r in DS.batch_counts(spark, loc, names).collect()}
    assert counts[("households", 2)] == (500, 500)
    for n in names:
        assert counts[(n, 1)][0] == given[n].count()
        key = DS.BATCH_KEYS[n][0]
        b2 = spark.read.parquet(f"{loc}/{n}").where("batch_id = 2")
        assert b2.agg(F.min(key)).collect()[0][0] > given[n].agg(F.max(key)).collect()[0][0]
    ind2 = spark.read.parquet(f"{loc}/individuals").where("batch_id = 2")
    hh2 = spark.read.parquet(f"{loc}/households").where("batch_id = 2")
    assert ind2.join(hh2, "household_id", "left_anti").count() == 0
    first = DS.read_as_of_batch(spark, loc, "households", 1).drop("batch_id")
    assert DS.same_rows(first, given["households"])
