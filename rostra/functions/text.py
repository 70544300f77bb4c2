"""Column expressions for cleaning raw export cells.

Every function here returns a ``pyspark.sql.Column`` built only from
built-in Spark SQL functions, so it runs inside the JVM (whole-stage codegen
where Spark supports it) and never crosses into Python at run time.

The expressions are written as Spark SQL expression text and turned into a
Column with one ``F.expr`` call each: a cleaning expression has dozens of
nodes, and building it node by node from Python costs one JVM round trip per
node. Inputs are therefore column names (or SQL expression text), not Column
objects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cell values that count as missing, matched against the untrimmed cell.
# These are the default missing-value markers of the pandas CSV reader.
NULL_MARKERS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Unicode white space as Python's str.strip() removes it: ASCII controls
# \t \n \v \f \r, the separators \x1c-\x1f, space, NEL, no-break space,
# ogham space, the en/em spaces U+2000-U+200A, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 "
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u1680\u2028\u2029\u202f\u205f\u3000"
)


def sql_str(s: str) -> str:
    """``s`` as a Spark SQL string literal; non-alphanumerics as \\u escapes."""
    return "'" + "".join(ch if ch.isalnum() or ch == " " else "\\u%04x" % ord(ch) for ch in s) + "'"


_WS = sql_str(WHITESPACE)
_MARKERS = ", ".join(sql_str(m) for m in NULL_MARKERS)
_EMPTY = "CAST(array() AS array<string>)"
# A bracketed list whose every element is a double- or single-quoted string.
_QUOTED_ITEM = r"""(?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""
_NUMBER = r"-?[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"


def _list_of_items(item: str) -> str:
    # The possessive repeat keeps no way back, so a list may be of any length.
    return sql_str(rf"^\[\s*(?:{item}\s*(?:,\s*{item}\s*)*+,?\s*)?\]$")


_STRING_LIST, _STRING = _list_of_items(_QUOTED_ITEM), sql_str(f"({_QUOTED_ITEM})")
_VALUE_ITEM = f"(?:{_QUOTED_ITEM}|{_NUMBER})"
_VALUE_LIST, _VALUE = _list_of_items(_VALUE_ITEM), sql_str(f"({_VALUE_ITEM})")
_QUOTE = sql_str("'")
_DQUOTE = sql_str('"')
_BRACKETS_AND_QUOTES = sql_str("[]'\"")


def ref(name: str) -> str:
    """A column name quoted for use inside SQL expression text."""
    return "`" + name.replace("`", "``") + "`"


def _x(c: str) -> str:
    # Plain identifiers are quoted; anything else is taken as SQL text.
    return ref(c) if c.replace("_", "").isalnum() else c


# ------------------------------------------------------------ SQL builders


def strip_sql(x: str) -> str:
    return f"btrim({x}, {_WS})"


def clean_sql(x: str) -> str:
    return f"(CASE WHEN {x} IN ({_MARKERS}) THEN NULL ELSE btrim({x}, {_WS}) END)"


def id_sql(t: str) -> str:
    # The double tells tiny fractions from zero, the decimal keeps every digit.
    dec, dbl = f"try_cast({t} AS DECIMAL(38,18))", f"try_cast({t} AS DOUBLE)"
    return (
        f"(CASE WHEN {t} RLIKE '^[+-]?[0-9]{{1,18}}$' THEN try_cast({t} AS BIGINT) "
        f"WHEN {dec} = floor({dec}) AND {dbl} = floor({dbl}) THEN try_cast({dec} AS BIGINT) END)"
    )


def json_sql(t: str, numbers: bool = False) -> str:
    """The raw items of a bracketed list of quoted strings, or null.

    With ``numbers``, items may be numbers as well; they become text without
    trailing zeros.

    The whole cell must be ``[`` + quoted strings (either quote style)
    separated by commas + ``]``. Each item is taken from between its quotes;
    an item holding a backslash escape is decoded by the JSON reader, which
    accepts both quote styles, after the two-digit code and the bell and tab
    escapes that JSON lacks are spelled as four-digit codes. An item with any
    other escape keeps its text as written.
    """
    odd = r"((?<!\\)(?:\\\\)*)\\"  # an odd number of backslashes ends here
    known = f"regexp_replace(x, {sql_str(odd + 'x([0-9a-fA-F]{2})')}, {sql_str('$1' + chr(92) * 2 + 'u00$2')})"
    for letter, code in (("a", "0007"), ("v", "000b")):
        known = f"regexp_replace({known}, {sql_str(odd + letter)}, {sql_str('$1' + chr(92) * 2 + 'u' + code)})"
    decode = (
        f"CASE WHEN contains(x, {sql_str(chr(92))}) "
        f"THEN coalesce(try_element_at(from_json(concat('[', {known}, ']'), 'array<string>'), 1), "
        f"substring(x, 2, length(x) - 2)) "
        f"ELSE substring(x, 2, length(x) - 2) END"
    )
    if numbers:
        whole = "x RLIKE '^-?[0-9]+$'"
        decode = (
            f"CASE WHEN startswith(x, {_QUOTE}) OR startswith(x, {_DQUOTE}) THEN {decode} "
            f"WHEN {whole} THEN x ELSE CAST(CAST(x AS DOUBLE) AS STRING) END"
        )
    full, item = (_VALUE_LIST, _VALUE) if numbers else (_STRING_LIST, _STRING)
    return (
        f"(CASE WHEN startswith({t}, '[') AND endswith({t}, ']') AND {t} RLIKE {full} "
        f"THEN transform(regexp_extract_all({t}, {item}, 1), x -> {decode}) END)"
    )


def items_sql(j: str) -> str:
    return f"filter(transform({j}, x -> btrim(x, {_WS})), x -> x IS NOT NULL AND x != '')"


def _blank(t: str) -> str:
    return f"({t} IS NULL OR {t} = '')"


def list_sql(t: str, items: str) -> str:
    return f"(CASE WHEN {_blank(t)} THEN {_EMPTY} ELSE coalesce({items}, array({t})) END)"


def key_sql(t: str, items: str) -> str:
    """Comparison form as a struct with no null fields, for exact ``=``.

    ``(true, sorted items, '')`` for a list-form cell and
    ``(false, [], text)`` for any other text.
    """
    is_list = f"({_blank(t)} OR {items} IS NOT NULL)"
    return (
        f"named_struct('l', {is_list}, "
        f"'i', CASE WHEN {is_list} THEN sort_array(coalesce({items}, {_EMPTY})) ELSE {_EMPTY} END, "
        f"'t', CASE WHEN {is_list} THEN '' ELSE {t} END)"
    )


def render_sql(t: str, items: str) -> str:
    escaped = f"replace(x, {_QUOTE}, {sql_str(chr(92) + chr(39))})"
    quoted = (
        f"transform(coalesce({items}, {_EMPTY}), x -> CASE WHEN NOT contains(x, {_QUOTE}) "
        f"THEN concat({_QUOTE}, x, {_QUOTE}) WHEN NOT contains(x, {_DQUOTE}) THEN concat({_DQUOTE}, x, {_DQUOTE}) "
        f"ELSE concat({_QUOTE}, {escaped}, {_QUOTE}) END)"
    )
    return (
        f"(CASE WHEN {_blank(t)} OR {items} IS NOT NULL "
        f"THEN concat('[', array_join({quoted}, ', '), ']') ELSE {t} END)"
    )


def canonical_sql(t: str, items: str) -> str:
    is_list = f"({_blank(t)} OR {items} IS NOT NULL)"
    return (
        f"named_struct('is_list', {is_list}, "
        f"'items', CASE WHEN {is_list} THEN sort_array(coalesce({items}, {_EMPTY})) END, "
        f"'text', CASE WHEN NOT {is_list} THEN {t} END)"
    )


# ------------------------------------------------------- Column functions


def strip_ws(c: str) -> Column:
    """Trim Unicode white space from both ends."""
    return F.expr(strip_sql(_x(c)))


def clean_text(c: str) -> Column:
    """Null markers become null, then white space is trimmed.

    Markers are matched before trimming, so ``' NA '`` survives as ``'NA'``
    and a blank cell becomes the empty string rather than null.
    """
    return F.expr(clean_sql(_x(c)))


def to_id(c: str) -> Column:
    """Read a raw ID cell as a number; integral values become bigint.

    The cell is cleaned first. Plain digit strings cast exactly; other
    numeric text (``123.0``, ``1e3``) goes through decimal so that large keys
    keep their digits. Anything that is not an integral number is null.
    """
    return F.expr(id_sql(clean_sql(_x(c))))


def parsed_items(c: str) -> Column:
    """Items of a cleaned bracketed list literal, or null if it is not one.

    Double- and single-quoted strings are both accepted. Items are trimmed and
    empty items dropped, keeping order and repeats.
    """
    return F.expr(items_sql(json_sql(_x(c))))


def parse_list(c: str) -> Column:
    """A cleaned cell as an array: ``[]`` if null or empty, a literal's items,
    or a one-item array holding any other text."""
    t = _x(c)
    return F.expr(list_sql(t, items_sql(json_sql(t))))


def with_parsed(
    df: DataFrame, cells: dict[str, str], only_if: dict[str, str] | None = None, numbers: bool = False
) -> DataFrame:
    """Add ``<name>__t`` (cleaned text) and ``<name>__items`` for each cell.

    ``cells`` maps a name to a raw column name. ``__items`` holds the items
    of a list literal and is null for any other text. The work is staged in
    separate projections so that every cell is cleaned and JSON-parsed
    exactly once, however often later expressions use the result. With
    ``only_if`` (name → boolean column name), a cell is cleaned and parsed
    only where its condition holds; both columns are null elsewhere. With
    ``numbers``, lists may hold numbers too, as the comparison form wants it.
    """
    only_if = only_if or {}

    def gate(name: str, sql: str) -> str:
        cond = only_if.get(name)
        return sql if cond is None else f"(CASE WHEN {ref(cond)} THEN {sql} END)"

    staged = df.select("*", *[F.expr(gate(n, clean_sql(_x(c)))).alias(f"{n}__t") for n, c in cells.items()])
    staged = staged.select("*", *[F.expr(json_sql(ref(f"{n}__t"), numbers)).alias(f"{n}__j") for n in cells])
    staged = staged.select("*", *[F.expr(items_sql(ref(f"{n}__j"))).alias(f"{n}__items") for n in cells])
    return staged.drop(*[f"{n}__j" for n in cells])


def parsed_refs(name: str) -> tuple[str, str]:
    """SQL references to the ``(__t, __items)`` columns of :func:`with_parsed`."""
    return ref(f"{name}__t"), ref(f"{name}__items")


def list_of(name: str) -> Column:
    """A parsed cell as an array: ``[]``, the literal's items or ``[text]``."""
    return F.expr(list_sql(*parsed_refs(name)))


def canonical_of(name: str) -> Column:
    """Comparison form ``struct(is_list, items, text)`` of a parsed cell.

    A missing, blank or list-literal cell is a list whose items are sorted by
    code point with repeats kept; other cells are their trimmed text. Under
    this form padding, list order and quote style do not matter, while case,
    repeats and the list/text distinction do.
    """
    return F.expr(canonical_sql(*parsed_refs(name)))


def render_of(name: str) -> str:
    """SQL text: how a diff shows one side of a changed, parsed cell.

    A list-form, missing or blank cell shows as ``['a', 'b']`` with items in
    their original order, each in single quotes (double quotes when it holds
    a single quote, escaped single quotes when it holds both kinds); any other
    text shows trimmed.
    """
    return render_sql(*parsed_refs(name))


def canonical(c: str) -> Column:
    """Comparison form of a raw cell (see :func:`canonical_of`)."""
    t = clean_sql(_x(c))
    return F.expr(canonical_sql(t, items_sql(json_sql(t, numbers=True))))


def canonical_key(c: str) -> Column:
    """Comparison key of a raw cell: equal exactly when the forms are equal."""
    t = clean_sql(_x(c))
    return F.expr(key_sql(t, items_sql(json_sql(t, numbers=True))))


def render_value(c: str) -> Column:
    """How a diff shows a raw cell (see :func:`render_of`)."""
    t = clean_sql(_x(c))
    return F.expr(render_sql(t, items_sql(json_sql(t, numbers=True))))


def display_value(c: str) -> Column:
    """Readable form of a stored diff value.

    A list literal (either quote style) shows as its trimmed items joined by
    ``', '``; any other value has its leading and trailing brackets and quotes
    removed.
    """
    v = _x(c)
    j = json_sql(v)
    return F.expr(
        f"CASE WHEN {j} IS NOT NULL THEN array_join(transform({j}, x -> btrim(x, {_WS})), ', ') "
        f"ELSE btrim({v}, {_BRACKETS_AND_QUOTES}) END"
    )


def join_list(c: str) -> Column:
    """Non-empty trimmed items joined by ``', '``; never null."""
    return F.expr(f"coalesce(array_join({items_sql(_x(c))}, ', '), '')")


def join_text(c: str) -> Column:
    """A text cell for detail tables: trimmed, with null or ``nan`` as ``''``."""
    t = strip_sql(_x(c))
    return F.expr(f"CASE WHEN {t} IS NULL OR {t} = 'nan' THEN '' ELSE {t} END")


def short_name(c: str) -> Column:
    """``'Last, First M.@ORG'`` abbreviated to ``'Last, F.'``.

    Everything from the first ``@`` is dropped. Text with ``', '`` keeps the
    part before it plus the first letter of the trimmed rest; other text is
    returned trimmed.
    """
    h = f"substring_index({_x(c)}, '@', 1)"
    pos = f"instr({h}, ', ')"
    first = f"substring({strip_sql(f'substring({h}, {pos} + 2)')}, 1, 1)"
    return F.expr(
        f"CASE WHEN {pos} > 0 THEN concat(substring({h}, 1, {pos} - 1), ', ', {first}, '.') "
        f"ELSE {strip_sql(h)} END"
    )


def parse_amount(c: str) -> Column:
    """A typed contract amount: ``$250,000`` or ``250,000.00`` as a decimal.

    ``$`` and ``,`` are removed from the cleaned text, which must then read as
    a decimal number; ``TBD``, ``250.0K`` and missing cells give null.
    """
    return F.expr(f"try_cast(regexp_replace({clean_sql(_x(c))}, '[$,]', '') AS DECIMAL(38,6))")
