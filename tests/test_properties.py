"""Properties over many generated cells and over re-partitioned input."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from plain import as_list, canonical, render
from rostra.functions import text as T
from rostra.operators import coverage as cov
from rostra.operators import graph as g
from rostra.plans import records

ALPHABET = "abcXYZ ,'\"-\\é\t"


def _item(rng):
    return "".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 6)))


def _cell(rng):
    """A made-up cell: a list literal in either quote style, padded, or text."""
    items = [_item(rng) for _ in range(rng.randint(0, 4))]
    kind = rng.random()
    if kind < 0.4:
        body = json.dumps(items, ensure_ascii=rng.random() < 0.5)
    elif kind < 0.7:
        body = repr(items)
    elif kind < 0.8:
        body = "[" + ", ".join(items) + "]"
    else:
        body = _item(rng)
    pad = rng.choice(["", " ", "\xa0", "\t ", "　"])
    return pad + body + rng.choice(["", " ", "\r\n"])


def test_generated_cells_parse_like_plain_rules(spark):
    rng = random.Random(7)
    cells = [_cell(rng) for _ in range(3000)]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    got = df.select(
        "i",
        T.parse_list(T.clean_sql("`c`")).alias("lst"),
        T.canonical("c").alias("cv"),
        T.render_value("c").alias("shown"),
    ).collect()
    for r in got:
        c = cells[r.i]
        assert r.lst == as_list(c), c
        want = canonical(c)
        assert (("L", tuple(r.cv["items"])) if r.cv["is_list"] else ("T", r.cv["text"])) == want, c
        if not any(("'" in x and '"' in x) for x in (as_list(c) or [])):
            assert r.shown == render(c), c


def test_list_order_and_padding_never_change_the_key(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(500):
        items = [_item(rng).replace("\\", "") for _ in range(rng.randint(0, 4))]
        shuffled = items[:]
        rng.shuffle(shuffled)
        rows.append((json.dumps(items), "  " + repr(shuffled) + " "))
    df = spark.createDataFrame(rows, "a string, b string")
    assert df.where(T.canonical_key("a") != T.canonical_key("b")).count() == 0


def test_results_survive_repartitioning(spark, sf001):
    recs = records.export_records(spark, sf001)
    catalog = spark.read.parquet(f"{sf001}/taxonomy_rows.parquet")
    from rostra.operators import taxonomy as tax

    cat = tax.catalog(catalog)
    a = cov.coverage(recs, cat)
    b = cov.coverage(recs.repartition(13, "line_no"), cat.repartition(3))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    e1 = g.edge_weights(recs)
    e2 = g.edge_weights(recs.repartition(17))
    assert e1.exceptAll(e2).count() == 0
    assert e1.agg(F.sum("weight")).first()[0] == g.bipartite_facts(recs).count()
