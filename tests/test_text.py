"""Cell cleaning, list parsing, comparison and display forms."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plain import as_id, as_list, canonical, clean, render
from rostra.functions import text as T

# Made-up cells for the test, covering padding, markers and both quote styles.
CELLS = [
    None,
    "",
    "   ",
    "NA",
    " NA ",
    "N/A",
    "#N/A",
    "nan",
    "Hydrology",
    "  Hydrology\xa0\r\n",
    '["A", "B"]',
    "['A', 'B']",
    "[ ' A ' , 'B', '' ]",
    '["B", "A", "A"]',
    "[]",
    "[  ]",
    '["O\'Brien"]',
    "['x'] y",
    "[not a list]",
    "[1, 2]",
    " Em spaced　",
    "Şahin, Ilse",
    "['it\\'s', \"x\"]",
    '["a\\"b", "c"]',
    "['A', 'B',]",
    "[1, 2.50]",
    "[-3, 'x', 0.5]",
    "[1, 2], [3]",
    "['it\\'s \"x\"', 'y']",
]


@pytest.fixture(scope="module")
def cells(spark):
    return spark.createDataFrame([(i, c) for i, c in enumerate(CELLS)], "i int, c string")


def test_clean_text_matches_markers_before_trimming(cells):
    got = {r.i: r.v for r in cells.select("i", T.clean_text("c").alias("v")).collect()}
    assert got == {i: clean(c) for i, c in enumerate(CELLS)}
    assert got[CELLS.index(" NA ")] == "NA"
    assert got[CELLS.index("   ")] == ""


def test_parse_list(cells):
    got = {r.i: r.v for r in cells.select("i", T.parse_list(T.clean_sql("`c`")).alias("v")).collect()}
    assert got == {i: as_list(c) for i, c in enumerate(CELLS)}
    assert got[CELLS.index("['A', 'B']")] == ["A", "B"]
    assert got[CELLS.index("Hydrology")] == ["Hydrology"]
    assert got[CELLS.index("[ ' A ' , 'B', '' ]")] == ["A", "B"]


def test_lists_of_any_length(spark):
    # Made up: far more items than a cell usually holds.
    cell = "[" + "'item', \"it's\", 'a\\nb', " * 30_000 + "'end']"
    df = spark.createDataFrame([(cell,)], "c string")
    assert df.select(F.size(T.parse_list(T.clean_sql("`c`")))).first()[0] == 90_001
    assert df.select(F.size(T.canonical("c")["items"])).first()[0] == 90_001


def test_canonical_form(cells):
    rows = cells.select("i", T.canonical("c").alias("cv")).collect()
    got = {}
    for r in rows:
        cv = r.cv
        got[r.i] = ("L", tuple(cv.items)) if cv.is_list else ("T", cv.text)
    assert got == {i: canonical(c) for i, c in enumerate(CELLS)}
    # Null, blank, a marker and [] are all the empty list.
    empties = {got[CELLS.index(c)] for c in [None, "", "   ", "N/A", "[]"]}
    assert empties == {("L", ())}
    assert got[CELLS.index("Hydrology")] != ("L", ("Hydrology",))


def test_canonical_key_is_order_and_quote_blind(spark):
    df = spark.createDataFrame([('["A", "B"]', "['B','A']"), ("['A']", "['A', 'A']"), ("A", "['A']")], "a string, b string")
    got = [r.same for r in df.select((T.canonical_key("a") == T.canonical_key("b")).alias("same")).collect()]
    assert got == [True, False, False]


def test_render(cells):
    got = {r.i: r.v for r in cells.select("i", T.render_value("c").alias("v")).collect()}
    assert got == {i: render(c) for i, c in enumerate(CELLS)}
    assert got[CELLS.index('["O\'Brien"]')] == '["O\'Brien"]'
    assert got[CELLS.index(None)] == "[]"


def test_display_value(spark):
    df = spark.createDataFrame([("['A', 'B']",), ('["A", "B"]',), ("[]",), ("'Active'",), ("plain",)], "v string")
    got = [r.d for r in df.select(T.display_value("v").alias("d")).collect()]
    assert got == ["A, B", "A, B", "", "Active", "plain"]


def test_to_id(spark):
    # Made-up ID cells as they are typed into exports.
    ids = ["1", " 007 ", "123.0", "12.5", "TBD", "NA", None, "", "1e3", "-4", "99999999999"]
    df = spark.createDataFrame([(x,) for x in ids], "id string")
    got = [r.v for r in df.select(T.to_id("id").alias("v")).collect()]
    assert got == [as_id(x) for x in ids]


def test_short_name(spark):
    df = spark.createDataFrame([("Okafor, Dana M.@WRA",), ("Şahin, Ilse",), ("Solo@WRA",), ("  Plain  ",)], "c string")
    got = [r.s for r in df.select(T.short_name("c").alias("s")).collect()]
    assert got == ["Okafor, D.", "Şahin, I.", "Solo", "Plain"]


def test_join_list_and_text(spark):
    df = spark.createDataFrame([(["a", " b ", ""], "nan"), ([], None), (["x"], " Smith ")], "l array<string>, c string")
    got = [(r.l, r.c) for r in df.select(T.join_list("l").alias("l"), T.join_text("c").alias("c")).collect()]
    assert got == [("a, b", ""), ("", ""), ("x", "Smith")]


def test_parse_amount(spark):
    df = spark.createDataFrame([("$250,000",), ("250000",), ("250,000.00",), ("TBD",), ("250.0K",), (None,)], "a string")
    got = [None if r.v is None else float(r.v) for r in df.select(T.parse_amount("a").alias("v")).collect()]
    assert got == [250000.0, 250000.0, 250000.0, None, None, None]


def test_cells_with_known_results(spark):
    # Made-up cells with the results written out.
    spaces = "\u1680\u2028\u2029\u202f\u205f\u3000"
    ids = {"123.0": 123, "007": 7, "123.0000001": None, "1e-7": None, "1e-30": None, "12.5": None, "1e3": 1000, "TBD": None}
    lists = {
        r"['Caf\xe9']": ["Café"], r"['a\\x41']": [r"a\x41"], r'["tab\tend", "\u00e9"]': ["tab\tend", "é"],
        r"['\d+']": [r"\d+"], f"{spaces}A{spaces}": ["A"],
    }
    cells = spark.createDataFrame([(c,) for c in [*ids, *lists]], "c string")
    got = {r.c: r for r in cells.select("c", T.to_id("c").alias("i"), T.parse_list(T.clean_sql("`c`")).alias("l")).collect()}
    assert {c: got[c].i for c in ids} == ids
    assert {c: got[c].l for c in lists} == lists
