"""The death timeline: death counts by decade and age band."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, try_divide, when

from waystone.operators.columns import alias_columns
from waystone.people.mentions import MAX_AGE, persons_age, persons_unnest

# Years outside this range are treated as data entry errors.
FIRST_PLAUSIBLE_YEAR = 1000
LAST_PLAUSIBLE_YEAR = 2100
# The year range shown in charts.
FIRST_CALENDAR_YEAR = 1600
LAST_CALENDAR_YEAR = 2030
MAX_CHILD_AGE = 17


class AgeBand(NamedTuple):
    """An age range from the previous band's upper bound (exclusive) to `max_age` (inclusive)."""

    max_age: int
    code: str
    label: str


# The age bands in report order, with their Polish display labels.
AGE_BANDS = (
    AgeBand(MAX_CHILD_AGE, "0-17", "Dzieci i młodzież (0–17 lat)"),
    AgeBand(44, "18-44", "Dorośli (18–44 lata)"),
    AgeBand(64, "45-64", "Dorośli (45–64 lata)"),
    AgeBand(MAX_AGE, "65_plus", "Seniorzy (65+ lat)"),
)
TIMELINE_CELL_COLUMNS = (
    "decade_year",
    "age_bucket_code",
    "age_bucket_label",
    "age_bucket_sort",
)


def is_plausible_year(year: str) -> Column:
    """Return whether the year is in the plausible range, or null if it is unknown."""
    return expr(f"{year} BETWEEN {FIRST_PLAUSIBLE_YEAR} AND {LAST_PLAUSIBLE_YEAR}")


def has_usable_age() -> Column:
    """Return whether a mention's effective age is between 0 and `MAX_AGE`, or null if it is unknown."""
    return expr(f"age_effective BETWEEN 0 AND {MAX_AGE}")


def calendar_years(
    spark: SparkSession,
    first_year: int = FIRST_CALENDAR_YEAR,
    last_year: int = LAST_CALENDAR_YEAR,
) -> DataFrame:
    """Build a year dimension for charts. Unlike in `death_periods`, 1900 starts a century here."""
    return spark.range(first_year, last_year + 1, numPartitions=1).selectExpr(
        "id AS calendar_year",
        "id - pmod(id, 10) AS decade_start",
        "id - pmod(id, 100) AS century_start",
        "format_string('%d–%d', id - pmod(id, 10), id - pmod(id, 10) + 9) AS decade_label",
    )


def death_periods(persons: DataFrame) -> DataFrame:
    """Filter to mentions with a plausible death year, and add its decade start year and century end year."""
    return persons.filter(is_plausible_year("death_year")).selectExpr(
        *death_period_columns(persons.columns)
    )


def death_period_columns(person_columns: list[str]) -> list[str]:
    """Return the SQL select expressions for `death_periods`."""
    return [
        *(name for name in person_columns if name != "add_info"),
        "add_info",
        "death_year - death_year % 10 AS death_decade_year",
        "death_year + pmod(-death_year, 100) AS death_century_end_year",
    ]


def age_buckets(deaths: DataFrame) -> DataFrame:
    """Filter `death_periods` to rows with a usable age, and add the 1-based index of their age band."""
    cases = " ".join(
        f"WHEN age_effective <= {band.max_age} THEN {index}L"
        for index, band in enumerate(AGE_BANDS, 1)
    )
    return deaths.filter(has_usable_age()).withColumn(
        "age_bucket_sort", expr(f"CASE {cases} END")
    )


def with_band_names(df: DataFrame) -> DataFrame:
    """Add the age band code and label for `age_bucket_sort`."""

    def build_lookup(values: Iterable[str]) -> str:
        return f"elt(CAST(age_bucket_sort AS INT), {', '.join(map(repr, values))})"

    code = build_lookup(band.code for band in AGE_BANDS)
    label = build_lookup(band.label for band in AGE_BANDS)
    return df.selectExpr(
        "*", f"{code} AS age_bucket_code", f"{label} AS age_bucket_label"
    )


def timeline_cells(deaths: DataFrame) -> DataFrame:
    """Return the `death_periods` rows included in the timeline, with their `TIMELINE_CELL_COLUMNS`."""
    return with_band_names(age_buckets(deaths)).withColumnRenamed(
        "death_decade_year", "decade_year"
    )


def death_timeline(deaths: DataFrame) -> DataFrame:
    """Count the rows of `death_periods` by decade and age band. These are mentions, not distinct people."""
    counts = timeline_cells(deaths).groupBy("decade_year", "age_bucket_sort").count()
    return with_band_names(counts).selectExpr(
        *TIMELINE_CELL_COLUMNS, "count AS persons_count"
    )


def timeline_ordered(timeline: DataFrame) -> DataFrame:
    """Sort the timeline in report order. It has at most 111 decades of four bands, so one partition is enough."""
    return timeline.coalesce(1).sortWithinPartitions("decade_year", "age_bucket_sort")


def death_timeline_dense(timeline: DataFrame, calendar: DataFrame) -> DataFrame:
    """Zero-fill the timeline to cover every band of every calendar decade, and add shares and running totals.

    Decades outside the calendar are kept with a null label, so that no deaths are dropped.
    """
    decades = calendar.selectExpr("decade_start AS decade_year", "decade_label")
    counts = timeline.selectExpr(
        "decade_year", "age_bucket_sort AS counted_band", "persons_count"
    )
    grid = (
        decades.unionByName(counts, allowMissingColumns=True)
        .withColumn(
            "age_bucket_sort", expr(f"explode(sequence(1L, {len(AGE_BANDS)}L))")
        )
        .groupBy("decade_year", "age_bucket_sort")
        .agg(
            expr("max(decade_label) AS decade_label"),
            expr(
                "sum(IF(counted_band = age_bucket_sort, persons_count, 0)) AS persons_count"
            ),
        )
    )
    decade_total = F.sum("persons_count").over(Window.partitionBy("decade_year"))
    running_count = F.sum("persons_count").over(
        Window.partitionBy("age_bucket_sort").orderBy("decade_year")
    )
    return with_band_names(grid).select(
        *(
            "decade_year",
            "age_bucket_code",
            "age_bucket_sort",
            "decade_label",
            "persons_count",
        ),
        *alias_columns(
            decade_share=try_divide("persons_count", decade_total),
            running_count=running_count,
        ),
    )


def timeline_exclusions(objects: DataFrame) -> DataFrame:
    """For each document with a person list, count its entries by their first timeline exclusion reason, if any."""
    outcome = (
        when(isnull("position"), None)
        .when(expr("NOT is_object"), "not_object")
        .when(expr("NOT has_surname"), "no_surname")
        .when(~is_plausible_year("death_year").eqNullSafe(True), "no_death_year")
        .when(~has_usable_age().eqNullSafe(True), "no_age")
        .otherwise("counted")
    )
    outcomes = ("not_object", "no_surname", "no_death_year", "no_age", "counted")
    return (
        persons_age(persons_unnest(objects, keep_empty=True))
        .withColumn("outcome", outcome)
        .groupBy("record_uid", "readable")
        .agg(
            count("position").alias("elements"),
            *(expr(f"count_if(outcome = '{o}') AS {o}") for o in outcomes),
        )
    )
