import pytest

from audiencekit.jobs import journeys as J
from tests.conftest import data_root
from tests.helpers import compare_with_sql, duck

CASES = [
    (J.frequency_cap_rolling, J.FREQUENCY_CAP_ROLLING_SQL),
    (J.campaign_lift, J.CAMPAIGN_LIFT_SQL),
    (J.customer_timeline, J.CUSTOMER_TIMELINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, sf):
    root = data_root(sf)
    compare_with_sql(job(spark, root), duck(root), sql)
