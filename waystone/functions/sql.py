"""DuckDB SQL equivalents of the value parsers.

Each package's `sql` module provides brute-force reference SQL for its queries, over views named
after the tables. The tests compare Spark results against that SQL; no job runs it.
"""

from __future__ import annotations

WHITE_SPACE = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def trimmed(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def non_blank(text: str) -> str:
    return f"nullif({trimmed(text)}, '')"


def parse_integer(text: str) -> str:
    return f"try_cast(regexp_extract({trimmed(text)}, '^[+-]?[0-9]+$') AS BIGINT)"


def parse_number(text: str) -> str:
    pattern = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    value = f"try_cast(regexp_extract({trimmed(text)}, '{pattern}') AS DOUBLE)"
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def first_year(text: str) -> str:
    return f"try_cast(regexp_extract({text}, '[0-9]{{4}}') AS BIGINT)"


def local_time(text: str) -> str:
    pattern = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?$"
    return f"(CASE WHEN {text} NOT LIKE '0000%' THEN try_cast(regexp_extract({text}, '{pattern}') AS TIMESTAMP) END)"


def json_of_type(text: str, json_type: str) -> str:
    """Build SQL that casts text to JSON if it is a valid `json_type` ('ARRAY' or 'OBJECT'), else returns null."""
    return f"(CASE WHEN json_type(try_cast({text} AS JSON)) = '{json_type}' THEN try_cast({text} AS JSON) END)"


def json_scalar(value: str, path: str) -> str:
    is_nested = f"json_type({value}, '$.{path}') IN ('OBJECT', 'ARRAY')"
    return (
        f"(CASE WHEN NOT {is_nested} THEN json_extract_string({value}, '$.{path}') END)"
    )


def is_valid_point(lat: str = "lat", lon: str = "lon") -> str:
    return f"coalesce(abs({lat}) <= 90 AND abs({lon}) <= 180, false)"


def distance_m(left: str, right: str) -> str:
    """Build SQL for the haversine distance in metres between two rows, given their table aliases."""
    return f"""(2 * 6371008.8::DOUBLE * asin(sqrt(least(1,
        sin(radians({right}.lat - {left}.lat) / 2) ** 2
        + cos(radians({left}.lat)) * cos(radians({right}.lat)) * sin(radians({right}.lon - {left}.lon) / 2) ** 2))))"""


def in_box(lat: str, lon: str) -> str:
    return f"({lat} BETWEEN south AND north AND {lon} BETWEEN west AND east)"
