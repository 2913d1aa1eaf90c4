"""Identity bridges and audience groups against plain versions."""

import random
from collections import Counter

import numpy as np
import pytest
from audiencekit.operators.bridges import identity_bridges
from audiencekit.sources.tables import RAW_SCHEMAS


def _groups(people, owners_of):
    """Sizes of the groups of ``people`` that share keys."""
    head = {p: p for p in people}

    def find(p):
        while head[p] != p:
            head[p] = p = head[head[p]]
        return p

    for owners in owners_of:
        for other in owners[1:]:
            head[find(other)] = find(owners[0])
    return Counter(find(p) for p in people), find


def _bridges_one_by_one(links):
    """Takes each key away in turn."""
    owners = {}
    for person, key in sorted(set(links)):
        owners.setdefault(key, []).append(person)
    people = {p for p, _ in links}
    sizes, find = _groups(people, owners.values())
    clusters = {}
    for p in people:
        clusters.setdefault(find(p), set()).add(p)
    keys = {}
    for key, held in owners.items():
        keys.setdefault(find(held[0]), []).append(key)
    out = []
    for key, held in owners.items():
        cluster = clusters[find(held[0])]
        left, _ = _groups(cluster, [owners[k] for k in keys[find(held[0])] if k != key])
        if len(left) > 1:
            out.append((*key, min(cluster), len(cluster), len(held), len(left), max(left.values())))
    return sorted(out)


@pytest.mark.parametrize("seed", range(4))
def test_bridges_equal_removing_each_key(spark, seed):
    draw = random.Random(seed)
    links = [(draw.randrange(60), ("cookie_id", f"c{draw.randrange(45)}")) for _ in range(110 + 15 * seed)]
    links += [(100 + i, ("email_hash", f"e{j}")) for i in range(12) for j in (i, i + 1)]  # a chain
    links += [(200 + i, ("ctv_id", f"t{j}")) for i in range(6) for j in (i, (i + 1) % 6)]  # a ring
    links += [(200, ("ctv_id", "hub")), *[(300 + i, ("ctv_id", "hub")) for i in range(9)], (None, ("ctv_id", "hub"))]
    rows = [(n, p, f" {t.upper()}", v + " ", None, None, None) for n, (p, (t, v)) in enumerate(links + links[:9])]
    got = identity_bridges(spark.createDataFrame(rows, RAW_SCHEMAS["identity_mappings"])).collect()
    assert sorted(map(tuple, got)) == _bridges_one_by_one([x for x in links if x[0] is not None])


def test_audience_groups_without_events(spark):
    from audiencekit.operators.grouping import audience_groups
    assert audience_groups(spark.createDataFrame([], RAW_SCHEMAS["content_engagements"])).count() == 0
