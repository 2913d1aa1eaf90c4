import pytest

from audiencekit.jobs import loading as J
from tests.conftest import data_root
from tests.helpers import compare_with_sql, duck

CASES = [
    (J.load_households, J.LOAD_HOUSEHOLDS_SQL),
    (J.load_individuals, J.LOAD_INDIVIDUALS_SQL),
    (J.load_identity_mappings, J.LOAD_IDENTITY_MAPPINGS_SQL),
    (J.load_engagements, J.LOAD_ENGAGEMENTS_SQL),
    (J.load_exposures, J.LOAD_EXPOSURES_SQL),
    (J.load_responses, J.LOAD_RESPONSES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_loader_matches_sql(spark, job, sql, sf):
    root = data_root(sf)
    compare_with_sql(job(spark, root), duck(root), sql)


def test_engagement_loader_splits_every_event_once(spark, scratch):
    import os
    from pyspark.sql import functions as F
    from audiencekit.sources import loaders as L
    from audiencekit.sources.tables import read_table
    root = data_root("sf0.01")
    loc = os.path.join(scratch, "load-engagements")
    ev = read_table(spark, root, "content_engagements")
    clean, bad = L.load_engagements(ev, read_table(spark, root, "individuals"), loc)
    distinct = ev.select("event_id").distinct().count()
    n_clean = clean.count()
    assert n_clean + bad.count() == distinct
    assert clean.select("event_id").distinct().count() == n_clean
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= {
        "no_person", "bad_time", "bad_type", "bad_duration"}
    # rerunning into the same location replaces, never duplicates
    clean2, _ = L.load_engagements(ev, read_table(spark, root, "individuals"), loc)
    assert clean2.count() == n_clean
    assert clean2.where(F.col("event_date").isNull()).count() == 0
