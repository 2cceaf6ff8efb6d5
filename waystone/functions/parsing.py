"""Parse numbers and timestamps from strings. Malformed input returns null and never fails a job.

Each parser validates the format before casting. Spark's casts alone are too permissive ('50d', 'NaN',
a timestamp with an offset), and `try_cast` incurs the cost of an exception for every invalid value.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_like, regexp_substr, when

from waystone.functions.text import trimmed

INTEGER_PATTERN = r"[+-]?[0-9]+"
NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def _matches_pattern(text: Column | str, pattern: str) -> Column:
    return regexp_like(text, lit(rf"\A{pattern}\z"))


def integer(text: Column | str) -> Column:
    """Parse trimmed text as a 64-bit integer with an optional sign and ASCII digits: '03' but not '3.0'."""
    trimmed_text = trimmed(text)
    return when(
        _matches_pattern(trimmed_text, INTEGER_PATTERN), trimmed_text.try_cast("bigint")
    )


def number(text: Column | str) -> Column:
    """Parse trimmed text as a finite double with an optional sign, decimal point and exponent."""
    trimmed_text = trimmed(text)
    value = trimmed_text.try_cast("double")
    return when(
        _matches_pattern(trimmed_text, NUMBER_PATTERN) & (F.abs(value) < math.inf),
        value,
    )


def first_year(text: Column | str) -> Column:
    """Extract the first four consecutive ASCII digits of a free-text date: 'ok. 1883' returns 1883."""
    return regexp_substr(text, lit("[0-9]{4}")).cast("bigint")


def local_time(text: Column) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' as TIMESTAMP_NTZ, allowing a 'T' separator and fractional seconds."""
    pattern = rf"{_DATE_PATTERN}[ T]{_TIME_PATTERN}(?:\.[0-9]{{1,6}})?"
    return when(_matches_pattern(text, pattern), text.try_cast("timestamp_ntz"))


def parse_utc_timestamp(text: Column) -> Column:
    """Parse 'YYYY-MM-DDTHH:MM:SSZ' as a UTC timestamp."""
    return when(
        _matches_pattern(text, f"{_DATE_PATTERN}T{_TIME_PATTERN}Z"),
        text.try_cast("timestamp"),
    )


def local_timestamp_literal(timestamp: datetime | None) -> Column:
    """Build a TIMESTAMP_NTZ literal. Plain `lit` would interpret the value in the system time zone."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")
