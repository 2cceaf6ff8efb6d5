"""Normalize and compare manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    expr,
    isnull,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    translate,
)

# Characters with the Unicode White_Space property. Spark's built-in `trim` only strips spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# HTML special characters and their entities. The ampersand must come first to avoid double escaping.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}

# Lowercase Polish accented letters and their ASCII equivalents.
ACCENTED_LETTERS = "ąćęłńóśźż"
UNACCENTED_LETTERS = "acelnoszz"


def sql_literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def non_blank(text: Column | str) -> Column:
    """Return the trimmed text, or null if it is empty."""
    return nullif(trimmed(text), lit(""))


def is_blank(text: Column | str) -> Column:
    """Return true if the text is null, empty or only whitespace."""
    return isnull(non_blank(text))


def folded(text: Column | str) -> Column:
    """Trim and lowercase text, preserving accents and the Unicode normalization form."""
    return lower(trimmed(text))


def unaccented(text: Column | str) -> Column:
    """Trim and lowercase text and strip Polish accents, whether precomposed or combining marks."""
    return translate(
        regexp_replace(folded(text), r"\p{M}", ""), ACCENTED_LETTERS, UNACCENTED_LETTERS
    )


def words(text: Column | str) -> Column:
    """Split text into lowercase words on Unicode whitespace, preserving punctuation."""
    return regexp_extract_all(lower(text), lit(r"\P{IsWhite_Space}+"), 0)


def html_cell(column: str) -> Column:
    """Cast a column to string and escape it for an HTML table cell. Null becomes an empty string."""
    escaped_sql = f"ifnull(CAST({column} AS STRING), '')"
    for character, entity in HTML_ENTITIES.items():
        escaped_sql = f"replace({escaped_sql}, chr({ord(character)}), '{entity}')"
    return expr(escaped_sql)
