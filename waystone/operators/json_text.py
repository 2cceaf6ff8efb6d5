"""Parsing of potentially malformed JSON. Invalid input yields null or no rows.

`from_json` is unsuitable for irregular arrays: one mismatched element nulls the whole array, a bare object is
accepted as an array, and nested values are returned as strings. Parsing to a variant avoids these problems.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    raise_error,
    when,
)

# The parser rejects longer strings, as well as anything the pattern matches: numbers over 1,000 digits, keys over
# 50,000 characters, and nesting about 1,000 levels deep.
MAX_STRING_CHARS = 20_000_000
_EXCEEDS_PARSER_LIMITS_PATTERN = r'[:,\[]\s*-?[0-9][0-9.]{1000}|[{,]\s*"[^"]{50001,}+"\s*:|(?:\[\s*|\{\s*"[^"]*+"\s*:\s*){999}+'


def with_parsed_json(
    df: DataFrame, json_col: str, output_col: str, json_type: str = "ARRAY<VARIANT>"
) -> DataFrame:
    """Parse `json_col` as `json_type` into `output_col`, which is null unless the input is one strict JSON value.

    A nested value that does not fit its declared type becomes null without affecting the rest. Duplicate keys
    resolve to the last value. Spark only supports this through a session config, which this function enables.

    Input that looks complete but exceeds the parser's limits fails the job, since it may be valid JSON.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first value and ignores trailing content. Wrap the input in an array
    # that ends with its checksum to verify that the whole input was consumed.
    wrapped = expr(
        f"try_parse_json(concat('[', {json_col}, ',', crc32({json_col}), ']'))"
    )
    value = expr(
        f"CASE WHEN try_variant_get(_wrapped, '$[1]', 'BIGINT') = crc32({json_col})"
        f" THEN try_variant_get(_wrapped, '$[0]', '{json_type}') END"
    )
    is_oversized = (length(json_col) > MAX_STRING_CHARS) | col(json_col).rlike(
        _EXCEEDS_PARSER_LIMITS_PATTERN
    )
    hit_parser_limit = (
        isnull("_wrapped") & is_oversized & col(json_col).rlike(r"[\]}]\s*\z")
    )
    error_message = concat(
        lit(f"{json_col} exceeds the limits of the JSON parser: "),
        left(json_col, lit(100)),
    )
    value = when(hit_parser_limit, raise_error(error_message)).otherwise(value)
    return (
        df.withColumn("_wrapped", wrapped)
        .withColumn(output_col, value)
        .drop("_wrapped")
    )


def unnest_json_list(
    df: DataFrame, json_col: str, fields: Sequence[str], *, keep_empty: bool = False
) -> DataFrame:
    """Explode the JSON array in `json_col` into one row per element, keeping the other columns of `df`.

    Adds `readable`, `position` (0-based), `is_object` and a string column per field. Strings, numbers and
    booleans become strings; missing, null and nested values become null. With `keep_empty`, an empty or
    unparseable array yields one row with a null position.
    """
    # With a non-outer explode, Spark would infer a filter on the array size and parse the JSON again to apply it.
    elements = (
        with_parsed_json(df, json_col, "_elements")
        .withColumn("readable", isnotnull("_elements"))
        .selectExpr("*", "posexplode_outer(_elements) AS (position, _element)")
        .filter("true" if keep_empty else "position IS NOT NULL")
        .selectExpr(
            "*",
            *(
                f"try_variant_get(_element, '$.{field}', 'STRING') AS {field}"
                for field in fields
            ),
        )
    )
    # Nested values are extracted as JSON strings, so only strings starting with '[' or '{' need a type check.
    scalar_exprs = (
        f"CASE WHEN (startswith({field}, '[') OR startswith({field}, '{{'))"
        f" AND schema_of_variant(try_variant_get(_element, '$.{field}')) != 'STRING'"
        f" THEN NULL ELSE {field} END AS {field}"
        for field in fields
    )
    return elements.selectExpr(
        *(name for name in df.columns if name != json_col),
        "readable",
        "CAST(position AS BIGINT) AS position",
        "try_cast(_element AS STRUCT<any_field: STRING>) IS NOT NULL AS is_object",
        *scalar_exprs,
    )
