import pytest
from audiencekit.jobs import reports as JR
from tests.conftest import data_root
from tests.helpers import duck, spark_rows


def test_approx_percentiles_rank_error(spark):
    root = data_root("sf0.01")
    got = {r[0]: r for r in spark_rows(JR.approx_duration_percentiles(spark, root))}
    con = duck(root)
    rows = con.execute("""
        WITH e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) rn
                                  FROM content_engagements) WHERE rn = 1)
        SELECT CASE lower(trim(content_category)) WHEN 'technology' THEN 'Technology' WHEN 'sports' THEN 'Sports'
               WHEN 'entertainment' THEN 'Entertainment' WHEN 'news' THEN 'News' WHEN 'lifestyle' THEN 'Lifestyle'
               WHEN 'finance' THEN 'Finance' WHEN 'education' THEN 'Education' END AS c, list(duration_seconds)
        FROM e WHERE lower(trim(engagement_type)) = 'view' AND duration_seconds >= 0 GROUP BY 1""").fetchall()
    import math
    for cat, values in rows:
        if cat is None:
            continue
        values = sorted(values)
        n = len(values)
        _, views, p50, p90, p99 = got[cat]
        assert views == n
        for q, v in ((0.5, p50), (0.9, p90), (0.99, p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
