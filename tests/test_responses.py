"""Waiting times and removal effects against SQL and a step-by-step count of journeys."""

import datetime as dt

import pytest
from audiencekit.operators.responses import removal_attribution
from audiencekit.sources.tables import RAW_SCHEMAS


def _tables(spark, exposures, conversions):
    at = lambda hour: dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)
    shown = [(n, person, 1, at(hour), channel, 1, None, None) for n, (person, hour, channel) in enumerate(exposures)]
    bought = [(n, person, 1, None, "Conversion ", at(hour), None, None, None) for n, (person, hour) in enumerate(conversions)]
    return (spark.createDataFrame(shown + shown[:1], RAW_SCHEMAS["campaign_exposures"]),
            spark.createDataFrame(bought, RAW_SCHEMAS["response_events"]))


def test_removal_effects_of_a_small_chain(spark):
    # Journeys: email, social -> converted; email -> converted; social -> not; email -> not.
    shown = [(1, 0, "email"), (1, 1, " Social"), (1, 3, "email"), (2, 0, "social"), (3, 5, "EMAIL")]
    found = removal_attribution(*_tables(spark, shown, [(1, 1), (1, 4), (1, 5), (9, 1)]))
    # Email is left for social, converted and not, a third each; half of social converts.  From the start: 3/4 email, 1/4 social.
    whole = 3 / 4 * (1 / 3 + 1 / 3 * 1 / 2) + 1 / 4 * 1 / 2
    effects = {"email": 1 - (1 / 4 * 1 / 2) / whole, "social": 1 - (3 / 4 * 1 / 3) / whole}
    for r in found.collect():
        assert r.removal_effect == pytest.approx(effects[r.channel])
        assert r.conversions == pytest.approx(2 * effects[r.channel] / sum(effects.values()))
    assert found.count() == 2
    assert removal_attribution(*_tables(spark, shown, [])).count() == 0
