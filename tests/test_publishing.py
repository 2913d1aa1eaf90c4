"""Publishing all tables together, replacing versions, and rules of the derived tables."""

import datetime as dt

import pytest

from audiencekit.jobs import datasets
from audiencekit.jobs import loading as J
from audiencekit.operators.profiles import audience_attributes, viewership_patterns
from audiencekit.plans.generate import outcome_metrics
from audiencekit.plans.params import GenerationParams
from audiencekit.plans.publish import KEYS
from audiencekit.sinks.versions import current_location, current_table
from tests.conftest import data_root
from tests.helpers import duck

PARENTS = [("individuals", "household_id", "households"), ("identity_mappings", "individual_id", "individuals"),
           ("content_engagements", "individual_id", "individuals"), ("campaign_exposures", "individual_id", "individuals"),
           ("campaign_exposures", "campaign_id", "campaigns"), ("response_events", "individual_id", "individuals"),
           ("response_events", "campaign_id", "campaigns"), ("response_events", "exposure_id", "campaign_exposures")]
CAMPAIGNS_SQL = "SELECT DISTINCT * FROM campaigns WHERE budget > 0 AND NOT coalesce(end_date < start_date, false)"


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_published_tables_hang_together(spark, sf):
    root = data_root(sf)
    report = {r.table_name: tuple(r)[1:] for r in datasets.publish_clean_dataset(spark, root).collect()}
    con = duck(root)
    raw = {name: con.execute(f"SELECT count(*), count(DISTINCT {key}) FROM {name}").fetchone() for name, key in KEYS.items()}
    # The loaders' own SQL, with each parent replaced by what was published of it.
    steps = {"households": J.LOAD_HOUSEHOLDS_SQL, "individuals": J.LOAD_INDIVIDUALS_SQL, "identity_mappings": J.LOAD_IDENTITY_MAPPINGS_SQL,
             "content_engagements": J.LOAD_ENGAGEMENTS_SQL, "campaigns": CAMPAIGNS_SQL, "campaign_exposures": J.LOAD_EXPOSURES_SQL,
             "response_events": f"SELECT * FROM ({J.LOAD_RESPONSES_SQL}) WHERE individual_id IN (FROM p_individuals SELECT individual_id)"
                                " AND campaign_id IN (FROM p_campaigns SELECT campaign_id)"}
    for name, key in KEYS.items():
        con.execute(f"CREATE TABLE p_{name} AS {steps[name]}")
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM p_{name}")
        rows, keys = raw[name]
        published = con.execute(f"SELECT count(DISTINCT {key}) FROM p_{name}").fetchone()[0]
        assert report[name] == (rows, rows - keys, keys - published, published), name
    held = {name: current_table(spark, "publish_clean_dataset", name).where("outcome = 'clean'") for name in KEYS}
    for child, key, parent in PARENTS:
        assert held[child].where(f"{key} IS NOT NULL").join(held[parent], key, "left_anti").count() == 0, (child, parent)
    rejected = current_table(spark, "publish_clean_dataset", "rejected")
    assert rejected.where("reason IS NULL").count() == 0
    assert {r.table_name: r["count"] for r in rejected.groupBy("table_name").count().collect()} == {k: v[2] for k, v in report.items() if v[2]}


def test_later_run_replaces_the_dataset(spark):
    root = data_root("sf0.001")
    seen = []
    for households in (30, 20):
        datasets.generate_dataset_run(spark, root, GenerationParams(num_households=households))
        seen.append(current_location(spark, "generate_dataset_run"))
        assert current_table(spark, "generate_dataset_run", "households").count() == households
    with pytest.raises(ValueError):
        datasets.generate_dataset_run(spark, root, GenerationParams(num_households=0))
    assert seen[0] != seen[1] == current_location(spark, "generate_dataset_run")
    with pytest.raises(LookupError):
        current_location(spark, "never_run")
