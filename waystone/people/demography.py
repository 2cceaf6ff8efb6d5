"""Demographic tables over person mentions.

Each job pre-aggregates the mentions by year and age. These columns have low cardinality, so downstream
steps work on a table whose size does not depend on the number of mentions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from waystone.operators.boxes import with_containing_boxes
from waystone.operators.columns import alias_expressions
from waystone.people.timeline import (
    FIRST_CALENDAR_YEAR,
    LAST_CALENDAR_YEAR,
    MAX_CHILD_AGE,
    calendar_years,
    has_usable_age,
    is_plausible_year,
)

# 2 ** 15 HyperLogLog registers give a standard error of about 0.5%.
SKETCH_BITS = 15
QUANTILE_PERCENTS = (10, 25, 50, 75, 90)


def deaths_by_region_century(deaths: DataFrame, boxes: DataFrame) -> DataFrame:
    """Compute death counts, mean age and share of children by region and century, with subtotals and a grand total."""
    deaths_with_age = deaths.filter(has_usable_age()).select(
        "geo_lat", "geo_lon", "death_century_end_year", "age_effective"
    )
    base_aggregates = (
        with_containing_boxes(deaths_with_age, boxes, "geo_lat", "geo_lon")
        .groupBy(
            expr("coalesce(get(boxes, 0).voivodeship, 'unlocated') AS voivodeship"),
            "death_century_end_year",
        )
        .agg(
            *alias_expressions(
                mentions="count(*)",
                years="sum(age_effective)",
                children=f"count_if(age_effective <= {MAX_CHILD_AGE})",
            )
        )
    )
    totals_by_level = base_aggregates.cube("voivodeship", "death_century_end_year").agg(
        *alias_expressions(
            level="array('region_century', 'region', 'century', 'total')[grouping_id()]",
            persons_count="sum(mentions)",
            mean_age="sum(years) / sum(mentions)",
            child_share="sum(children) / sum(mentions)",
        )
    )
    return totals_by_level.select(
        "level",
        "voivodeship",
        "death_century_end_year",
        "persons_count",
        "mean_age",
        "child_share",
    )


def excess_death_years(
    deaths: DataFrame, span: int = 5, min_deaths: int = 10, min_ratio: float = 2
) -> DataFrame:
    """Compare each calendar year's deaths with the median of the `span` years on either side."""
    # Replicate each year's count to every year whose window includes it.
    window_counts = (
        deaths.groupBy("death_year")
        .count()
        .withColumn(
            "calendar_year",
            expr(f"explode(sequence(death_year - {span}, death_year + {span}))"),
        )
        .groupBy("calendar_year")
        .agg(
            *alias_expressions(
                own="max(count) FILTER (WHERE death_year = calendar_year)",
                others="collect_list(count) FILTER (WHERE death_year != calendar_year)",
            )
        )
    )
    # Years without deaths have no row. Sort descending so that out-of-range indexes stand in for their zero counts.
    middle_values_sum = " + ".join(
        f"coalesce(get(sort_array(others, false), {index}), 0)"
        for index in (span - 1, span)
    )
    return (
        calendar_years(deaths.sparkSession)
        .join(window_counts, "calendar_year", "left")
        .selectExpr(
            "calendar_year",
            "coalesce(own, 0) AS deaths",
            f"({middle_values_sum}) / 2 AS baseline",
        )
        .selectExpr(
            "*",
            "try_divide(deaths, baseline) AS excess_ratio",
            f"deaths >= {min_deaths} AND deaths >= {min_ratio} * baseline AS is_excess",
        )
    )


def living_by_year(persons: DataFrame) -> DataFrame:
    """Compute births, deaths, the living population and its mean age per calendar year from person mentions."""
    person_years = (
        persons.filter("age_calculated IS NOT NULL")
        .groupBy("birth_year", "death_year")
        .count()
        .withColumn("calendar_year", expr("explode(sequence(birth_year, death_year))"))
        .filter(f"calendar_year BETWEEN {FIRST_CALENDAR_YEAR} AND {LAST_CALENDAR_YEAR}")
    )
    year_spine = calendar_years(persons.sparkSession).selectExpr(
        "calendar_year", "0L AS count"
    )
    return (
        person_years.unionByName(year_spine, allowMissingColumns=True)
        .groupBy("calendar_year")
        .agg(
            *alias_expressions(
                born="sum(IF(calendar_year = birth_year, count, 0))",
                died="sum(IF(calendar_year = death_year, count, 0))",
                living="sum(count)",
                living_children=f"sum(IF(calendar_year - birth_year <= {MAX_CHILD_AGE}, count, 0))",
                mean_age="try_divide(sum((calendar_year - birth_year) * count), sum(count))",
            )
        )
    )


def cohort_life_table(deaths: DataFrame) -> DataFrame:
    """Compute survival and remaining life expectancy at every age for each birth decade."""
    at_risk_counts = (
        deaths.filter(has_usable_age() & is_plausible_year("birth_year"))
        .groupBy(expr("birth_year - birth_year % 10 AS birth_decade"), "age_effective")
        .count()
        .withColumn(
            "cohort_size", F.sum("count").over(Window.partitionBy("birth_decade"))
        )
        .withColumn("age", expr("explode(sequence(0L, age_effective))"))
    )
    deaths_at_age = "sum(IF(age = age_effective, count, 0))"
    return at_risk_counts.groupBy("birth_decade", "age").agg(
        *alias_expressions(
            at_risk="sum(count)",
            deaths=deaths_at_age,
            death_rate=f"{deaths_at_age} / sum(count)",
            survival="sum(count) / max(cohort_size)",
            remaining_years="sum((age_effective - age) * count) / sum(count)",
        )
    )


def age_quantiles(deaths: DataFrame) -> DataFrame:
    """Compute age-at-death quantiles per decade. A histogram of 131 ages is exact and smaller than a sketch."""
    decade_window = Window.partitionBy("decade_year")
    histogram = (
        deaths.filter(has_usable_age())
        .groupBy(expr("death_decade_year AS decade_year"), "age_effective")
        .count()
        .withColumn(
            "up_to_age", F.sum("count").over(decade_window.orderBy("age_effective"))
        )
        .withColumn("persons_count", F.sum("count").over(decade_window))
    )
    quantiles = {
        f"age_p{percent}": f"min(age_effective) FILTER (WHERE 100 * up_to_age >= {percent} * persons_count)"
        for percent in QUANTILE_PERCENTS
    }
    return histogram.groupBy("decade_year", "persons_count").agg(
        *alias_expressions(**quantiles)
    )


def distinct_by_period(deaths: DataFrame) -> DataFrame:
    """Estimate the number of distinct people and surnames per decade, per century and overall.

    Mentions are scanned once to build HyperLogLog sketches, which are then merged for each level. A decade
    such as 1900-1909 spans two centuries, so the sketches are grouped by both decade and century.
    """
    # JSON encoding distinguishes a null from an empty string and from a value in an adjacent field.
    person_key = (
        "to_json(struct(lower(first_name), lower(last_name), birth_year, death_year))"
    )
    period_columns = ("death_decade_year", "death_century_end_year")
    sketches = deaths.groupBy(*period_columns).agg(
        *alias_expressions(
            mentions="count(*)",
            persons=f"hll_sketch_agg({person_key}, {SKETCH_BITS})",
            surnames=f"hll_sketch_agg(nullif(lower(last_name), ''), {SKETCH_BITS})",
        )
    )
    totals_by_level = sketches.groupingSets(
        [[period_columns[0]], [period_columns[1]], []], *period_columns
    ).agg(
        *alias_expressions(
            level="elt(CAST(grouping_id() AS INT), 'decade', 'century', 'total')",
            mentions="sum(mentions)",
            approx_persons="hll_sketch_estimate(hll_union_agg(persons))",
            approx_surnames="hll_sketch_estimate(hll_union_agg(surnames))",
        )
    )
    period_year = coalesce(*period_columns).alias("period_year")
    return totals_by_level.select(
        "level", period_year, "mentions", "approx_persons", "approx_surnames"
    )
