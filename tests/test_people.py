"""Tests for person mentions, the death timeline and approximate count error bounds."""

import json

from tests.support.comparing import to_sorted_rows, run_sql
from tests.support.tables import create_table_df
from waystone.people import queries
from waystone.people.mentions import persons_table
from waystone.people.sql import EXACT_DISTINCT_BY_PERIOD
from waystone.people.timeline import (
    age_buckets,
    calendar_years,
    death_periods,
    with_band_names,
)

# Each case: raw (surname, birth year, death year, age), expected effective age, expected (decade, age bucket).
MENTIONS = [
    (("Nowak", "1880", "1945", None), 65, (1940, "65_plus")),
    (("Nowak", "ok. 1883", "12.03.1900", ""), 17, (1900, "0-17")),
    (("Nowak", 1883, 1901, None), 18, (1900, "18-44")),
    (("Nowak", None, "1918/1920", " 44 "), 44, (1910, "18-44")),
    (("Nowak", "1900", "1990", 45), 45, (1990, "45-64")),
    (("  ", "1900", "1964", None), 64, (1960, "45-64")),
    (("Nowak", "1900", "1900", "6 mies."), 0, (1900, "0-17")),
    (("Nowak", "1800", "1930", None), 130, (1930, "65_plus")),
    (("Nowak", "1800", "1931", None), None, None),
    (("Nowak", "1950", "1940", None), None, None),
    (("Nowak", "1900", "1950", "200"), 200, None),
    (("Nowak", "1900", "1950", "-1"), -1, None),
    (("Nowak", None, "0999", "30"), 30, None),
    (("Nowak", None, "2100", "30"), 30, (2100, "18-44")),
    (("Nowak", None, "2101", "30"), 30, None),
]


def create_documents_df(spark, entries):
    payloads = (
        json.dumps([dict(zip(("LastName", "BirthYear", "DeathYear", "Age"), entry))])
        for entry in entries
    )
    return create_table_df(
        spark,
        "registry_objects",
        (
            {"_uid": f"{i:02d}", "Persons": payload}
            for i, payload in enumerate(payloads)
        ),
    )


def test_derives_effective_age_and_age_bucket(spark):
    without_surname = [("", "1900", "1950", None), (None, "1900", "1950", None)]
    persons_df = persons_table(
        create_documents_df(
            spark, [entry for entry, _, _ in MENTIONS] + without_surname
        )
    )
    assert [
        age for _, age in to_sorted_rows(persons_df, "record_uid", "age_effective")
    ] == [age for _, age, _ in MENTIONS]
    bucketed_df = with_band_names(age_buckets(death_periods(persons_df)))
    expected = [
        (f"{i:02d}", *group_key)
        for i, (_, _, group_key) in enumerate(MENTIONS)
        if group_key
    ]
    assert (
        to_sorted_rows(
            bucketed_df, "record_uid", "death_decade_year", "age_bucket_code"
        )
        == expected
    )


def test_year_1900_ends_death_century_but_starts_calendar_century(spark):
    deaths_df = death_periods(
        persons_table(
            create_documents_df(
                spark, [("A", None, year, None) for year in (1900, 1901)]
            )
        )
    )
    assert to_sorted_rows(deaths_df, "death_year", "death_century_end_year") == [
        (1900, 1900),
        (1901, 2000),
    ]
    calendar = to_sorted_rows(calendar_years(spark))
    assert len(calendar) == 431
    assert (calendar[300], calendar[-1]) == (
        (1900, 1900, 1900, "1900–1909"),
        (2030, 2030, 2000, "2030–2039"),
    )


def test_parses_large_person_list_without_truncation(spark):
    persons_json = json.dumps([{"LastName": f"N{i}"} for i in range(20_000)])
    assert (
        persons_table(
            create_table_df(spark, "registry_objects", [{"Persons": persons_json}])
        )
        .distinct()
        .count()
        == 20_000
    )


def test_timeline_is_sorted_by_decade_and_age_bucket(strained_spark, sample_dir):
    timeline_df = queries.death_timeline(strained_spark, sample_dir)
    sort_keys = [
        (row.decade_year, row.age_bucket_sort) for row in timeline_df.collect()
    ]
    assert sort_keys == sorted(sort_keys)


def test_approx_distinct_counts_are_within_tolerance(spark, sample_dir, awkward_dir):
    for data_dir in (sample_dir, awkward_dir):
        exact_rows = run_sql(EXACT_DISTINCT_BY_PERIOD, data_dir).to_pylist()
        exact_by_period = {
            (row["level"], row["period_year"]): row for row in exact_rows
        }
        estimates = queries.distinct_by_period(spark, data_dir).collect()
        assert len(estimates) == len(exact_by_period)
        for row in estimates:
            expected = exact_by_period[row.level, row.period_year]
            assert row.mentions == expected["mentions"]
            for metric in ("persons", "surnames"):
                assert abs(row[f"approx_{metric}"] - expected[metric]) <= max(
                    2, 0.05 * expected[metric]
                )
