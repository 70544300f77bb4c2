"""Shared partners, single contacts and network changes against plain versions."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from helpers import norm
from plain import as_list, clean
from rostra.operators import partners, skew
from rostra.plans import graphs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    folder = str(data_root / request.param)
    rows = pq.read_table(f"{folder}/export_rows.parquet").to_pylist()
    return folder, lambda export: {r["line_no"]: r for r in rows if r["export_id"] == export}.values()


def test_divisions_overlap_in_organizations(spark, case):
    folder, lines = case
    orgs = defaultdict(set)
    for r in lines(12):
        if clean(r["division"]) is not None:
            orgs[clean(r["division"])] |= set(as_list(r["org_name"]))
    wanted = {
        (a, b, len(orgs[a] & orgs[b]), len(orgs[a] | orgs[b]), norm(len(orgs[a] & orgs[b]) / len(orgs[a] | orgs[b])))
        for a, b in combinations(sorted(orgs), 2)
        if orgs[a] & orgs[b]
    }
    assert wanted and {tuple(map(norm, r)) for r in graphs.division_overlap(spark, folder).collect()} == wanted


def test_a_frequent_key_is_split_and_keeps_all_pairs(spark):
    left = spark.range(90).selectExpr("if(id < 80, 'hot', 'rare') AS org", "id AS a")
    right = spark.range(70).selectExpr("if(id < 60, 'hot', null) AS org", "id AS b")
    joined = skew.join_spread(left, right, ["org"], part=10)
    assert joined.count() == joined.distinct().count() == 80 * 60
    # One organization of all divisions.
    links = spark.range(60).selectExpr("concat('d', id) AS division", "'everyone' AS org")
    assert partners.division_overlap(links).where("n_shared = 1 AND n_either = 1").count() == 60 * 59 // 2


def test_items_with_one_contact(spark, case):
    folder, lines = case
    people = defaultdict(dict)
    for r in lines(12):
        person = (clean(r["contact"]) or "").split("@")[0].strip()
        if person:
            for kind, column in (("organization", "org_name"), ("field", "science_fields")):
                for item in as_list(r[column]):
                    people[kind, item][r["line_no"]] = person
    wanted = {(*k, *set(v.values()), len(v)) for k, v in people.items() if len(set(v.values())) == 1}
    assert wanted and {tuple(r) for r in graphs.single_contact_partners(spark, folder).collect()} == wanted


def plain_network(lines):
    """Both graphs' nodes and edges with their weights, line by line."""
    found = defaultdict(int)
    for r in lines:
        division, contact = clean(r["division"]), clean(r["contact"])
        if division is None:
            continue
        for org in as_list(r["org_name"]):
            found["bipartite", "edge", "division_org", division, org] += max(1, len(as_list(r["org_type"])))
            found["bipartite", "node", "division", division, None] = None
            found["bipartite", "node", "organization", org, None] = None
        for field in as_list(r["science_fields"]) if contact is not None else []:
            found["tripartite", "edge", "field_staff", field, contact] = None
            found["tripartite", "edge", "staff_division", contact, division] = None
            for layer, name in (("field", field), ("staff", contact), ("division", division)):
                found["tripartite", "node", layer, name, None] = None
    return found


def test_networks_are_compared_both_ways(spark, case, data_root):
    folder, _ = case
    rows = pq.read_table(f"{folder}/export_rows.parquet").to_pylist()
    old, new = (plain_network([r for r in rows if r["export_id"] == e]) for e in (11, 12))
    wanted = {}
    for k in old.keys() | new.keys():
        weights = (old.get(k, 0), new.get(k, 0)) if k[2] == "division_org" else (None, None)
        change = "new" if k not in old else "removed" if k not in new else "changed" if weights[0] != weights[1] else "same"
        wanted[k] = (*weights, change)
    found = graphs.network_changes(spark, folder).collect()
    assert {tuple(r[:5]): tuple(r[5:]) for r in found} == wanted and len(found) == len(wanted)
    swap = {"new": "removed", "removed": "new"}
    back = {tuple(r[:5]): tuple(r[5:]) for r in graphs.network_changes(spark, folder, 12, 11).collect()}
    assert back == {k: (b, a, swap.get(c, c)) for k, (a, b, c) in wanted.items()}
    assert {r.change for r in graphs.network_changes(spark, folder, 12, 12).select("change").distinct().collect()} == {"same"}
