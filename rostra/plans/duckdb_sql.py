"""Shared pieces of the DuckDB SQL that states what several jobs return.

The SQL runs in DuckDB over the same Parquet tables, registered as views
under their table names, and is an independent statement of the result: the
tests compare each job with it. These pieces clean export lines the way the
jobs do: null markers first, then Unicode white space trimmed, then list
literals in either quote style read as lists.
"""

from __future__ import annotations

from rostra.functions.text import NULL_MARKERS

# Code points of Unicode white space.
WHITE_SPACE = [*range(9, 14), *range(28, 33), 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]
WS = " || ".join(f"chr({code})" for code in WHITE_SPACE)
MARKERS = ", ".join("'" + m.replace("'", "''") + "'" for m in NULL_MARKERS)


def clean(c: str) -> str:
    """A raw cell with null markers nulled and white space trimmed."""
    return f"(CASE WHEN {c} IN ({MARKERS}) THEN NULL ELSE trim({c}, {WS}) END)"


def items(t: str) -> str:
    """Items of a cleaned list-literal cell, or NULL when it is not one.

    Single-quoted items are turned into double-quoted ones before the JSON
    reader sees them.
    """
    j = f"regexp_replace({t}, '''([^'']*)''', '\"\\1\"', 'g')"
    arr = f"(CASE WHEN {t} LIKE '[%]' AND json_valid({j}) THEN from_json({j}, '[\"VARCHAR\"]') END)"
    return f"list_filter(list_transform({arr}, lambda x: trim(x, {WS})), lambda x: x <> '')"


def as_list(c: str) -> str:
    """A raw cell as the job's list column."""
    t = clean(c)
    return f"(CASE WHEN {t} IS NULL OR {t} = '' THEN []::VARCHAR[] ELSE coalesce({items(t)}, [{t}]) END)"


def as_id(c: str) -> str:
    t = clean(c)
    d = f"try_cast({t} AS DECIMAL(38,6))"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]{{1,18}}') THEN try_cast({t} AS BIGINT) "
        f"WHEN {d} = floor({d}) THEN try_cast({d} AS BIGINT) END)"
    )


def records(where: str = "export_id = 12") -> str:
    """Cleaned record rows of ``export_rows`` lines matching ``where``."""
    return f"""(
    SELECT export_id, line_no, {as_id('id')} AS id,
           {as_list('org_name')} AS orgs,
           {as_list('org_type')} AS org_types,
           {as_list('programs')} AS programs,
           {as_list('partnership_type')} AS kinds,
           {as_list('status')} AS statuses,
           {as_list('investments')} AS investments,
           {as_list('science_fields')} AS fields,
           {clean('division')} AS division,
           {clean('contact')} AS contact,
           {clean('engagement_level')} AS engagement_level,
           {clean('contract_amount')} AS contract_amount
    FROM export_rows WHERE {where})"""


def catalog() -> str:
    return f"""(
    SELECT line_no, trim(category, {WS}) AS category, trim(field, {WS}) AS field
    FROM taxonomy_rows
    WHERE coalesce(trim(category, {WS}), '') <> '' AND coalesce(trim(field, {WS}), '') <> '')"""


def lookup() -> str:
    return f"""(
    SELECT field, arg_max(category, line_no) AS category
    FROM (SELECT line_no, trim(category, {WS}) AS category, trim(field, {WS}) AS field FROM taxonomy_rows)
    WHERE category IS NOT NULL AND field IS NOT NULL
    GROUP BY field)"""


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


def key(c: str) -> str:
    """A raw cell's comparison form as one exact string."""
    t = clean(c)
    it = items(t)
    return (
        f"(CASE WHEN {t} IS NULL OR {t} = '' THEN 'L[]' WHEN {it} IS NOT NULL "
        f"THEN 'L' || to_json(list_sort({it})) ELSE 'T' || {t} END)"
    )


def diff(pairs: str) -> str:
    """Per (pair, id): presence on each side, a changed flag per tracked column,
    the change type and both sides' cleaned divisions. ``pairs`` is SQL with
    columns ``v`` (new export, the pair's name) and ``u`` (old export)."""
    keyed = f"""(SELECT DISTINCT export_id, line_no, {as_id('id')} AS id, {clean('division')} AS division,
                 {", ".join(f"{key(c)} AS k_{c}" for c in TRACKED)}
          FROM export_rows)"""
    sides = f"""(
      SELECT p.v AS pair, true AS is_old, k.* FROM {keyed} k JOIN ({pairs}) p ON k.export_id = p.u WHERE k.id IS NOT NULL
      UNION ALL
      SELECT p.v AS pair, false AS is_old, k.* FROM {keyed} k JOIN ({pairs}) p ON k.export_id = p.v WHERE k.id IS NOT NULL)"""
    per = ", ".join(
        f"max(CASE WHEN is_old THEN k_{c} END) AS o_{c}, max(CASE WHEN NOT is_old THEN k_{c} END) AS n_{c}"
        for c in TRACKED
    )
    flags = ", ".join(f"(in_old AND in_new AND o_{c} <> n_{c}) AS d_{c}" for c in TRACKED)
    any_change = " OR ".join(f"d_{c}" for c in TRACKED)
    return f"""(
    SELECT *, CASE WHEN in_old AND NOT in_new THEN 'removed' WHEN in_new AND NOT in_old THEN 'new'
                   WHEN {any_change} THEN 'changed' END AS change_type
    FROM (SELECT pair, id, in_old, in_new, division_old, division_new, {flags}
          FROM (SELECT pair, id, bool_or(is_old) AS in_old, bool_or(NOT is_old) AS in_new,
                       max(CASE WHEN is_old THEN division END) AS division_old,
                       max(CASE WHEN NOT is_old THEN division END) AS division_new, {per}
                FROM {sides} GROUP BY pair, id)))"""


CONSECUTIVE_PAIRS = """
    SELECT v, u FROM (SELECT export_id AS v, lag(export_id) OVER (ORDER BY export_id) AS u
                      FROM (SELECT DISTINCT export_id FROM export_rows))
    WHERE u IS NOT NULL"""
