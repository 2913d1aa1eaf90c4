"""A generated twin has the shares and means of the tables that it mirrors."""

import math

import pytest

from audiencekit.jobs import datasets
from audiencekit.plans.params import from_config, validate
from audiencekit.plans.twin import _clamped_mean, twin_config
from audiencekit.sinks.versions import current_table
from tests.conftest import data_root
from tests.helpers import duck

TABLE_OF = {"income_brackets": "households", "gender_distribution": "individuals", "education_distribution": "individuals",
            "employment_distribution": "individuals", "identifier_types": "identity_mappings", "event_types": "content_engagements",
            "content_categories": "content_engagements"}


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
def test_twin_mirrors_the_given_tables(spark, sf):
    rows = {(r.setting, r.label): r for r in datasets.synthetic_twin_run(spark, data_root(sf)).collect()}
    made = {name: current_table(spark, "synthetic_twin_run", name).count() for name in {*TABLE_OF.values()}}
    assert len(rows) == 5 + 4 + 7 + 6 + 6 + 5 + 7 + 4
    for (setting, label), r in rows.items():
        if label == "mean":
            assert r.generated_value == pytest.approx(r.given_value, rel=0.1), setting
        else:
            assert abs(r.given_value - r.generated_value) <= 0.01 + 2.5 / math.sqrt(made[TABLE_OF[setting]]), (setting, label)
    con = duck(data_root(sf))
    assert made["households"] == con.execute("SELECT count(DISTINCT household_id) FROM households").fetchone()[0]
    sizes = "SELECT avg(s) FROM (SELECT household_id, min(household_size) s FROM households GROUP BY 1) WHERE s BETWEEN 1 AND 10"
    assert rows["size_distribution", "mean"].given_value == pytest.approx(con.execute(sizes).fetchone()[0])
    events = """SELECT count(p) / count(DISTINCT p) FROM (
        SELECT arg_min_null(individual_id, ingested_at) AS p FROM content_engagements GROUP BY event_id)"""
    assert rows["num_events_per_person", "mean"].given_value == pytest.approx(con.execute(events).fetchone()[0])


def test_configs_of_unusual_measures_are_valid():
    none = {"mean": 0.0, "std_dev": 0.0}
    odd = {"size_distribution": {"mean": 1.0, "std_dev": 0.0}, "age_range": {"mean": 99.5, "std_dev": 30.0},
           "identifiers_per_person": {"mean": 1.2, "std_dev": 9.0}, "num_events_per_person": {"mean": 1e5, "std_dev": 3e5}}
    for seen in (odd, {name: none for name in odd}, {}):
        validate(from_config(twin_config(seen, 0, 0)))
    assert _clamped_mean(5.5, 0.5, 1, 10) == pytest.approx(5.5, abs=1e-3)
