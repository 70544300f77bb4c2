"""Profiles of whole exports and missing taxonomy entries against plain versions."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from helpers import norm
from plain import as_id, as_list, canonical
from rostra.plans import coverage, records


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    folder = str(data_root / request.param)
    return folder, pq.read_table(f"{folder}/export_rows.parquet").to_pylist()


def test_every_column_of_every_export_is_profiled(spark, case):
    folder, rows = case
    cells = defaultdict(list)
    for row in rows:
        for column in row.keys() - {"export_id", "line_no"}:
            cells[row["export_id"], column].append(canonical(row[column]))
    exports, wanted = sorted({r["export_id"] for r in rows}), {}
    share = lambda forms: norm(sum(f != ("L", ()) for f in forms) / len(forms))
    for (export, column), forms in cells.items():
        distinct = set(forms) - {("L", ())}
        at = exports.index(export)
        before = cells[exports[at - 1], column] if at else None
        wanted[export, column] = (
            len(forms), forms.count(("L", ())), sum(f[0] == "L" and f[1] != () for f in forms), len(distinct),
            None if before is None else len(distinct - set(before)), share(forms), before and share(before),
        )
    assert {tuple(r[:2]): tuple(map(norm, r[2:])) for r in records.export_profile(spark, folder).collect()} == wanted


def test_quarantined_shares_follow_each_other(spark, case):
    folder, rows = case
    lines, by_id, seen, bad = Counter(r["export_id"] for r in rows), defaultdict(set), set(), Counter()
    for r in rows:
        by_id[r["export_id"], as_id(r["id"])].add(r["line_no"])
    for r in rows:
        place, i = (r["export_id"], r["line_no"]), as_id(r["id"])
        reason = "null_id" if i is None else "repeated_line" if place in seen else "duplicate_id" if len(by_id[r["export_id"], i]) > 1 else None
        seen.add(place)
        bad[r["export_id"], reason] += 1
    exports, wanted = sorted(lines), {}
    for n, e in enumerate(exports):
        for reason in ("null_id", "repeated_line", "duplicate_id"):
            before = exports[n - 1] if n else None
            wanted[e, reason] = (lines[e], bad[e, reason], norm(bad[e, reason] / lines[e]), before and norm(bad[before, reason] / lines[before]))
    assert {tuple(r[:2]): tuple(map(norm, r[2:])) for r in records.quarantine_trend(spark, folder).collect()} == wanted


def test_unknown_fields_are_listed_with_categories(spark, case):
    folder, rows = case
    category = {r.field: r.category for r in coverage.taxonomy_lookup(spark, folder).collect()}
    listings = {(as_id(r["id"]), frozenset(as_list(r["science_fields"]))) for r in rows if as_id(r["id"]) is not None}
    listings = [fields for _, fields in listings if fields]
    total, together, usual = Counter(), Counter(), Counter()
    for fields in listings:
        known, unknown = {category[f] for f in fields if f in category}, [f for f in fields if f not in category]
        total.update(unknown)
        usual.update(known)
        together.update((f, c) for f in unknown for c in known)
    wanted = {k: (total[k[0]], n, norm(n / total[k[0]]), norm(usual[k[1]] / len(listings))) for k, n in together.items()}
    found = coverage.taxonomy_additions(spark, folder).collect()
    assert wanted and {tuple(r[:2]): tuple(map(norm, r[2:])) for r in found} == wanted
