"""Customer ids against a plain replay of all loads, and erasure against row-by-row rules."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from audiencekit.plans.customers import durable_customer_ids
from audiencekit.plans.erasure import PERSONAL, erase_people
from audiencekit.sources.tables import RAW_SCHEMAS, read_table
from tests.conftest import data_root


def _clusters(links):
    """Groups of people connected by shared identifiers."""
    group, owner = {}, {}
    for person, key in links:
        group.setdefault(person, {person})
        other = group[owner.setdefault(key, person)] if key[0] is not None and key[1] is not None else group[person]
        if other is not group[person]:
            other |= group[person]
            for p in list(group[person]):
                group[p] = other
    return {id(g): g for g in group.values()}.values()


def replay(rows):
    """Customer ids after loading (person, type, value, first_seen) by quarter, all clusters found anew each time."""
    fold = lambda x: None if x is None else x.strip().lower()
    loads = defaultdict(set)
    for person, kind, value, seen in rows:
        loads[dt.date(seen.year, (seen.month - 1) // 3 * 3 + 1, 1)].add((person, (fold(kind), fold(value))))
    issued, retired, bears, links = {}, {}, {}, set()
    for quarter in sorted(loads):
        links |= loads[quarter]
        after = {}
        for people in _clusters(links):
            ids = {bears[p] for p in people if p in bears}
            kept = min(ids, key=lambda i: (issued[i], i)) if ids else min(people)
            issued.setdefault(kept, quarter)
            retired |= {i: quarter for i in ids - {kept}}
            after |= dict.fromkeys(people, kept)
        bears = after
    sizes = defaultdict(int)
    for i in bears.values():
        sizes[i] += 1
    return {(i, issued[i], retired.get(i), bears[i], sizes[i]) for i in issued}


def test_merging_customers(spark, scratch):
    at = [dt.datetime(2024, month, 5) for month in (1, 4, 7, 10)]
    rows = [(5, "cookie", "a", at[0]), (6, "cookie", "b", at[0]), (3, "cookie", "c", at[1]), (5, "cookie", "c", at[2]),
            (6, "cookie", " A ", at[3]), (2, "cookie", "b", at[3]), (1, "cookie", None, at[3])]
    links = spark.createDataFrame(rows + rows[:2], "individual_id bigint, identifier_type string, identifier_value string, first_seen timestamp")
    q = [dt.date(2024, month, 1) for month in (1, 4, 7, 10)]
    want = {(5, q[0], None, 5, 4), (6, q[0], q[3], 5, 0), (3, q[1], q[2], 5, 0), (1, q[3], None, 1, 1)}
    assert replay(rows) == want
    location = f"{scratch}/customers"
    durable_customer_ids(links.where(F.col("first_seen") < F.lit(at[2])), location)
    for _ in range(2):  # continues after the second load; then finds nothing to do
        assert {tuple(r) for r in durable_customer_ids(links, location).collect()} == want


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_customers_of_given_links(spark, scratch, sf):
    links = read_table(spark, data_root(sf), "identity_mappings")
    rows = [tuple(r) for r in links.select("individual_id", "identifier_type", "identifier_value", "first_seen").collect()]
    assert {tuple(r) for r in durable_customer_ids(links, f"{scratch}/customers_{sf}").collect()} == replay(rows)


def test_erasure(spark, scratch):
    tables = {name: read_table(spark, data_root("odd"), name) for name in (*PERSONAL, "households", "device_events")}
    asked = {p for name in PERSONAL for (p,) in tables[name].select("individual_id").distinct().collect() if p is not None and p % 3 == 1}
    requests = spark.createDataFrame([(p,) for p in asked], "individual_id bigint")
    before = {name: [tuple(r) for r in t.collect()] for name, t in tables.items()}
    report = {r.table_name: r for r in erase_people(tables, requests, f"{scratch}/erased").collect()}

    fold = lambda *key: tuple(None if x is None else x.strip().lower() for x in key)
    owners, members = defaultdict(set), defaultdict(set)
    for r in tables["identity_mappings"].collect():
        owners[fold(r.identifier_type, r.identifier_value)].add(r.individual_id)
    for r in tables["individuals"].collect():
        members[r.household_id].add(r.individual_id)
    gone = {name: (lambda row, at=RAW_SCHEMAS[name].names.index("individual_id"): row[at] in asked) for name in PERSONAL}
    gone["households"] = lambda row: bool(members[row[0]]) and members[row[0]] <= asked
    gone["device_events"] = lambda row: bool(owners[fold(row[1], row[2])]) and owners[fold(row[1], row[2])] <= asked
    left = {name: spark.read.parquet(f"{scratch}/erased/{name}.parquet") for name in tables}
    for name, rows in before.items():
        want = [r for r in rows if not gone[name](r)]
        assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in left[name].collect())
        assert tuple(report[name])[1:] == (len(rows), len(rows) - len(want), len(want)) and len(want) < len(rows)
    assert {r.erased_rows for r in erase_people(left, requests, f"{scratch}/erased_again").collect()} == {0}
