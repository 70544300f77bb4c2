"""The cleaning and diff rules restated in plain Python, row by row.

Slow and single-machine on purpose: tests compare the Spark jobs with this
independent statement of the same rules on small tables.
"""

from __future__ import annotations

import ast
import json

from rostra.functions.text import NULL_MARKERS

MARKERS = set(NULL_MARKERS)
TRACKED = [
    "org_name",
    "org_type",
    "programs",
    "partnership_type",
    "status",
    "investments",
    "science_fields",
    "division",
    "contact",
]


def clean(v):
    if v is None or v in MARKERS:
        return None
    return v.strip()


def list_items(t, numbers=False):
    """Items of a list literal (JSON or Python quoting), else None.

    Numbers count as items, by their text, where ``numbers`` says so.
    """
    if t is None or not (t.startswith("[") and t.endswith("]")):
        return None
    parsed = None
    try:
        parsed = json.loads(t)
    except ValueError:
        try:
            parsed = ast.literal_eval(t)
        except (ValueError, SyntaxError):
            return None
    kinds = (str, int, float) if numbers else (str,)
    if not isinstance(parsed, list) or not all(type(x) in kinds for x in parsed):
        return None
    return [str(x).strip() for x in parsed if str(x).strip() != ""]


def as_list(raw):
    t = clean(raw)
    if t is None or t == "":
        return []
    items = list_items(t)
    return items if items is not None else [t]


def as_id(raw):
    t = clean(raw)
    if t is None:
        return None
    try:
        f = float(t)
    except ValueError:
        return None
    if f != f or f in (float("inf"), float("-inf")) or f != int(f):
        return None
    return int(t) if t.lstrip("+-").isdigit() else int(f)


def canonical(raw):
    t = clean(raw)
    if t is None or t == "":
        return ("L", ())
    items = list_items(t, numbers=True)
    if items is not None:
        return ("L", tuple(sorted(items)))
    return ("T", t)


def render(raw):
    t = clean(raw)
    items = [] if t is None or t == "" else list_items(t, numbers=True)
    if items is None:
        return t
    return "[" + ", ".join(map(quoted, items)) + "]"


def quoted(x):
    if "'" not in x:
        return f"'{x}'"
    return "'" + x.replace("'", "\\'") + "'" if '"' in x else f'"{x}"'


def diff(rows, old, new):
    """``{id: (change_type, [(field, old, new), ...])}`` between two exports."""
    sides = {old: {}, new: {}}
    for r in rows:
        if r["export_id"] not in sides:
            continue
        i = as_id(r["id"])
        if i is None:
            continue
        seen = sides[r["export_id"]]
        if i in seen and seen[i]["line_no"] != r["line_no"]:
            raise ValueError(f"ID {i} on two lines")
        seen[i] = r
    a, b = sides[old], sides[new]
    out = {}
    for i in set(a) | set(b):
        if i not in b:
            out[i] = ("removed", [])
        elif i not in a:
            out[i] = ("new", [])
        else:
            changes = [
                (c, render(a[i][c]), render(b[i][c]))
                for c in TRACKED
                if canonical(a[i][c]) != canonical(b[i][c])
            ]
            if changes:
                out[i] = ("changed", changes)
    return out
