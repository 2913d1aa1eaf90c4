"""Campaign overlap against SQL, and with more campaigns than any plan lists by name."""

import pytest
from pyspark.sql import functions as F

from audiencekit.jobs import campaigns
from audiencekit.operators.campaigns import audience_overlap
from tests.conftest import data_root
from tests.helpers import compare_with_sql, duck


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_overlap_matches_sql(spark, sf):
    root = data_root(sf)
    compare_with_sql(campaigns.audience_overlap(spark, root), duck(root), campaigns.AUDIENCE_OVERLAP_SQL)


def test_overlap_of_very_many_campaigns(spark):
    # Person p sees campaigns p and p + 1, each twice.
    seen = spark.range(150_000).select(F.col("id").alias("individual_id"), F.explode(F.expr("array(id, id + 1, id, id + 1)")).alias("campaign_id"))
    found = audience_overlap(seen)
    assert found.count() == 150_000 and found.where("campaign_b != campaign_a + 1 OR both != 1").count() == 0
