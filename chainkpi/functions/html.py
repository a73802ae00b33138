"""Regex-based HTML extraction. The extractors return an empty string when nothing matches.

Tag and attribute names are case-insensitive. End tags may be omitted, as HTML allows.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_comments(html: Column | str) -> Column:
    return F.regexp_replace(html, r"(?s)<!--.*?(?:-->|\z)", "")


def extract_first_element(
    html: Column, tag: str, element_id: str | None = None
) -> Column:
    """Return the content of the first `tag` element, optionally requiring an exact match on `element_id`."""
    id_lookahead = ""
    if element_id is not None:
        id_pattern = f"(?-i:{re.escape(element_id)})"
        id_lookahead = rf"""(?=[^<>]*\sid\s*=\s*(?:"{id_pattern}"|'{id_pattern}'|{id_pattern}[\s>]))"""
    return F.regexp_extract(
        html, rf"(?is)<{tag}(?=[\s>]){id_lookahead}[^<>]*>(.*?)(?:</?{tag}[\s>]|\z)", 1
    )


def extract_after_first_element(html: Column, tag: str) -> Column:
    """Return everything after the first closing `tag`."""
    return F.regexp_extract(html, rf"(?is)</{tag}\s*>(.*)", 1)


def extract_first_attribute(html: Column, name: str) -> Column:
    """Return the value of the first `name` attribute, whether single-quoted, double-quoted or unquoted."""
    raw_value = F.regexp_extract(
        html, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+(?=[\s>]))""", 1
    )
    return F.regexp_replace(raw_value, r"""\A["']|["']\z""", "")


def strip_tags(html: Column) -> Column:
    """Remove all tags from `html` and trim leading and trailing whitespace."""
    return F.regexp_extract(
        F.regexp_replace(html, "<[^<>]*>", ""), r"(?sU)\S(?:.*\S)?", 0
    )
