"""Names typed in different ways against plain versions."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from helpers import norm
from plain import as_list, clean, list_items
from rostra.operators import names as n
from rostra.plans import names


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def key(name):
    return "".join(c for c in name if not c.isspace() and unicodedata.category(c)[0] != "P").lower()


def mentions(*tables):
    found = defaultdict(list)
    for row in (r for table in tables for r in table):
        for name in as_list(row["org_name"]):
            if key(name):
                found[name].append(row["export_id"])
    return found


def test_variants_share_a_key(spark, folder):
    found = mentions(rows(folder, "export_rows"), rows(folder, "office_rows"))
    sizes = Counter(map(key, found))
    wanted = {(key(k), k, len(v), min(v), max(v)) for k, v in found.items() if sizes[key(k)] > 1}
    assert wanted and {tuple(r) for r in names.org_name_variants(spark, folder).collect()} == wanted


def test_accents_count_and_typing_does_not(spark):
    typed = ["Blue Creek Group, Inc.", "BLUE\xa0CREEK Group Inc", "Blue Creek Grp", "Café (North)", "Cafe North", "CAFÉ NORTH", "—", "A+B", "AB"]
    df = spark.createDataFrame([(1, t) for t in typed], "export_id bigint, org_name string")
    found = {r.name for r in n.variants(n.organization_names(df)).collect()}
    assert found == {typed[0], typed[1], typed[3], typed[5]}


def test_office_lists_are_matched(spark, folder):
    known, by_key = set(mentions(rows(folder, "export_rows"))), defaultdict(list)
    for name in known:
        by_key[key(name)].append(name)
    pieces = lambda k: {k[i : i + 3] for i in range(max(1, len(k) - 2))}
    cut = {k: pieces(k) for k in by_key}
    offices = defaultdict(set)
    for row in rows(folder, "office_rows"):
        for name in as_list(row["org_name"]):
            if key(name):
                offices[name] |= {clean(row["office"])}
    wanted = {}
    for name, lists in offices.items():
        own = pieces(key(name))
        near = [(-len(own & p) / len(own | p), min(by_key[k])) for k, p in cut.items() if own & p]
        best = min((x for x in near if -x[0] >= 0.6), default=None)
        if name in known:
            match = "same", name, 1.0
        elif key(name) in by_key:
            match = "spelling", min(by_key[key(name)]), 1.0
        else:
            match = ("similar", best[1], norm(-best[0])) if best else ("missing", None, None)
        wanted[name] = (tuple(sorted(lists - {None})), *match)
    found = names.office_partner_match(spark, folder).collect()
    assert {r.name: (tuple(r.offices), r.match, r.org, norm(r.similarity)) for r in found} == wanted
    assert len(found) == len(wanted) and {m[1] for m in wanted.values()} >= {"same", "spelling", "similar"}


def test_the_most_similar_name_is_found_among_many_alike(spark):
    # Names made up for the test: each differs from many others by a single word.
    places, topics, kinds = ("oak", "pine", "blue", "upper", "mesa"), ("river", "marsh", "soil", "canal"), ("trust", "council", "agency")
    known = [f"greater{p}{t}{k}" for p in places for t in topics for k in kinds]
    asked = ["thegreateroakrivertrust", "greateroakriver", "greaterelmmarshcouncil", "bluesoil", "ab", "zebra"]
    cut = lambda k: {k[i : i + 3] for i in range(max(1, len(k) - 2))}
    like = lambda a, b: len(cut(a) & cut(b)) / len(cut(a) | cut(b))
    keys = spark.createDataFrame([(a,) for a in asked], "key string")
    names_of = spark.createDataFrame([(k, k.title()) for k in known], "key string, spelled string")
    for least in (0.3, 0.6, 0.9):
        wanted = {a: min((-like(a, k), k.title()) for k in known if like(a, k) >= least) for a in asked if any(like(a, k) >= least for k in known)}
        found = {r.key: (norm(-r.similarity), r.spelled) for r in n.most_similar(keys, names_of, least).collect()}
        assert found == {a: (norm(s), name) for a, (s, name) in wanted.items()}


def test_unlike_names_do_not_leave_the_join(spark):
    keys = spark.createDataFrame([("oakrivertrust",), ("pinemarshcouncil",)], "key string")
    plan = n.similar_keys(keys, keys)._jdf.queryExecution().executedPlan().toString()
    assert "bit_count" in next(line for line in plan.splitlines() if "Join" in line)


def test_field_aliases(spark, folder):
    written = defaultdict(list)
    for row in rows(folder, "export_rows"):
        text = clean(row["science_fields"])
        if text:
            for item in [row["science_fields"]] if list_items(text) is None else eval(text):
                written[item].append(row["export_id"])
    fields = {r["field"] for r in rows(folder, "taxonomy_rows") if (r["field"] or "").strip() and (r["category"] or "").strip()}
    wanted = {
        (item, field, "white space" if item.strip() == field.strip() else "case", len(seen), max(seen))
        for item, seen in written.items()
        for field in fields
        if item not in fields and item.strip().lower() == field.strip().lower()
    }
    assert {w[2] for w in wanted} == {"white space", "case"}
    assert {tuple(r) for r in names.field_alias_candidates(spark, folder).collect()} == wanted
