"""Column expressions: cleaning, list parsing, comparison and display forms."""

from rostra.functions.stamps import day_stamp, long_stamp, short_revision
from rostra.functions.text import (
    NULL_MARKERS,
    WHITESPACE,
    canonical,
    canonical_key,
    canonical_of,
    clean_text,
    display_value,
    join_list,
    join_text,
    list_of,
    parse_amount,
    parse_list,
    parsed_items,
    render_value,
    short_name,
    strip_ws,
    to_id,
    with_parsed,
)

__all__ = [
    "NULL_MARKERS",
    "WHITESPACE",
    "canonical",
    "canonical_key",
    "canonical_of",
    "clean_text",
    "day_stamp",
    "display_value",
    "join_list",
    "join_text",
    "list_of",
    "long_stamp",
    "parse_amount",
    "parse_list",
    "parsed_items",
    "render_value",
    "short_name",
    "short_revision",
    "strip_ws",
    "to_id",
    "with_parsed",
]
