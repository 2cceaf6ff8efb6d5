"""Parse typed person mentions from the volunteer-maintained JSON lists in documents and census pages.

A mention is a single list entry. The same person may be mentioned many times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from waystone.functions.parsing import first_year, integer, number
from waystone.functions.text import non_blank, trimmed
from waystone.operators.columns import computed_once, alias_columns
from waystone.operators.json_text import unnest_json_list

# The fields of an entry in a document's `Persons` and in a census page's `FamilyInfo`.
PERSON_FIELDS = (
    "FirstName",
    "LastName",
    "MaidenName",
    "BirthYear",
    "DeathYear",
    "Age",
    "AddInfo",
)
MEMBER_FIELDS = ("FirstName", "LastName", "Relation", "Age")

# Document columns that mentions are derived from.
SOURCE_COLUMNS = ("_uid", "Address", "GeoLat", "GeoLon", "Persons")

MAX_AGE = 130

# Evaluated before trimming, so a whitespace-only surname passes the filter and becomes an empty string.
_HAS_SURNAME = "coalesce(LastName, '') != ''"


def persons_unnest(
    objects: DataFrame, *, keep_empty: bool = False, **extra_columns: Column
) -> DataFrame:
    """Explode each document's person list into one row per entry, keeping the raw field values.

    `extra_columns` adds expressions over the document's columns to each of its rows, which avoids a join.
    """
    documents = objects.filter("Persons != '[]'").select(
        expr("_uid AS record_uid"),
        expr("Address AS address"),
        *alias_columns(
            geo_lat=number("GeoLat"), geo_lon=number("GeoLon"), **extra_columns
        ),
        "Persons",
    )
    return unnest_json_list(documents, "Persons", PERSON_FIELDS, keep_empty=keep_empty)


def persons_age(entries: DataFrame) -> DataFrame:
    """Parse the years and age of unnested entries, and flag whether each has a surname.

    `age_calculated` is the death year minus the birth year, if that is a valid age. `age_effective` prefers
    the stated age, which is not validated: a stated 200 overrides a calculated 50.
    """
    parsed = computed_once(
        entries.withColumnRenamed("Age", "_stated_age"),
        has_surname=expr(_HAS_SURNAME),
        birth_year=first_year("BirthYear"),
        death_year=first_year("DeathYear"),
        age=integer("_stated_age"),
    )
    lifespan = f"IF(death_year - birth_year BETWEEN 0 AND {MAX_AGE}, death_year - birth_year, NULL)"
    age_exprs = (
        f"{lifespan} AS age_calculated",
        f"coalesce(age, {lifespan}) AS age_effective",
    )
    return parsed.drop("_stated_age").selectExpr("*", *age_exprs)


def persons_clean(entries: DataFrame, *extra_columns: str) -> DataFrame:
    """Filter the output of `persons_age` to entries with a surname, and trim their text fields."""
    names = alias_columns(
        first_name=trimmed("FirstName"),
        last_name=trimmed("LastName"),
        maiden_name=trimmed("MaidenName"),
    )
    return entries.filter("has_surname").select(
        *("record_uid", "address", "geo_lat", "geo_lon"),
        *names,
        *("birth_year", "death_year", "age"),
        non_blank("AddInfo").alias("add_info"),
        *("age_calculated", "age_effective"),
        *extra_columns,
    )


def persons_table(
    objects: DataFrame, *, with_position: bool = False, **extra_columns: Column
) -> DataFrame:
    """Return one typed row per person mention across all document types, without deduplicating entries."""
    extra_column_names = (
        ["position", *extra_columns] if with_position else extra_columns
    )
    return persons_clean(
        persons_age(persons_unnest(objects, **extra_columns)), *extra_column_names
    )


def refreshed_persons(
    persons: DataFrame, changed_objects: DataFrame, is_changed: Column | None = None
) -> DataFrame:
    """Incrementally refresh a `persons_table`, parsing only the changed documents and replacing their mentions.

    Pass `is_changed` to avoid the anti join. It must be true for those documents' mentions and false for all others.
    """
    if is_changed is None:
        unchanged = persons.join(
            changed_objects.selectExpr("_uid AS record_uid"), "record_uid", "left_anti"
        )
    else:
        unchanged = persons.filter(~is_changed)
    return unchanged.unionByName(persons_table(changed_objects))


def census_members(census: DataFrame) -> DataFrame:
    """Return one typed row per household member with a surname. `position` is the list index before filtering.

    A census records ages, so `birth_year` is the census year minus the age, if the age is valid.
    """
    pages = census.select(
        expr("_uid AS census_uid"),
        *alias_columns(place=non_blank("Place"), census_year=first_year("Year")),
        "FamilyInfo",
    )
    entries = unnest_json_list(pages, "FamilyInfo", MEMBER_FIELDS).withColumnRenamed(
        "Age", "_stated_age"
    )
    parsed = computed_once(
        entries, has_surname=expr(_HAS_SURNAME), age=integer("_stated_age")
    )
    return parsed.filter("has_surname").select(
        *("census_uid", "position", "place", "census_year"),
        *alias_columns(
            first_name=trimmed("FirstName"),
            last_name=trimmed("LastName"),
            relation=trimmed("Relation"),
        ),
        "age",
        expr(f"IF(age BETWEEN 0 AND {MAX_AGE}, census_year - age, NULL) AS birth_year"),
    )
