"""DuckDB reference SQL that gives the expected results of the people queries in tests."""

from __future__ import annotations

from waystone.functions.sql import (
    first_year,
    in_box,
    parse_integer,
    json_of_type,
    json_scalar,
    non_blank,
    parse_number,
    trimmed,
)
from waystone.imports.sql import OBJECTS_SYNC
from waystone.people.mentions import PERSON_FIELDS


def _entries(objects: str) -> str:
    return f"""
    SELECT *, coalesce(age, age_calculated) AS age_effective
    FROM (
        SELECT _uid AS record_uid, Address AS address, {parse_number("GeoLat")} AS geo_lat, {parse_number("GeoLon")} AS geo_lon,
               {trimmed(json_scalar("entry", "FirstName"))} AS first_name,
               {trimmed(json_scalar("entry", "LastName"))} AS last_name,
               {trimmed(json_scalar("entry", "MaidenName"))} AS maiden_name,
               {first_year(json_scalar("entry", "BirthYear"))} AS birth_year,
               {first_year(json_scalar("entry", "DeathYear"))} AS death_year,
               {parse_integer(json_scalar("entry", "Age"))} AS age,
               {non_blank(json_scalar("entry", "AddInfo"))} AS add_info,
               if(death_year - birth_year BETWEEN 0 AND 130, death_year - birth_year, NULL) AS age_calculated,
               coalesce(json_type(entry) = 'OBJECT', false) AS is_object,
               coalesce(length({json_scalar("entry", "LastName")}), 0) > 0 AS has_surname
        FROM (SELECT _uid, Address, GeoLat, GeoLon,
                    unnest(json_extract({json_of_type("Persons", "ARRAY")}, '$[*]')) AS entry
              FROM {objects}))"""


def persons_sql(objects: str) -> str:
    return f"SELECT * EXCLUDE (is_object, has_surname) FROM ({_entries(objects)}) WHERE has_surname"


def death_periods_sql(objects: str) -> str:
    return f"""
    SELECT * EXCLUDE (add_info), add_info, death_year // 10 * 10 AS death_decade_year,
           ceil(death_year / 100)::BIGINT * 100 AS death_century_end_year
    FROM ({persons_sql(objects)}) WHERE death_year BETWEEN 1000 AND 2100"""


_AGE_BANDS = """(VALUES
    (0, 17, '0-17', 'Dzieci i młodzież (0–17 lat)', 1::BIGINT),
    (18, 44, '18-44', 'Dorośli (18–44 lata)', 2),
    (45, 64, '45-64', 'Dorośli (45–64 lata)', 3),
    (65, 130, '65_plus', 'Seniorzy (65+ lat)', 4)
) AS bands(youngest, oldest, age_bucket_code, age_bucket_label, age_bucket_sort)"""


def death_timeline_sql(objects: str) -> str:
    return f"""
    SELECT death_decade_year AS decade_year, age_bucket_code, age_bucket_label, age_bucket_sort,
           count(*) AS persons_count
    FROM ({death_periods_sql(objects)}) JOIN {_AGE_BANDS} ON age_effective BETWEEN youngest AND oldest
    GROUP BY ALL"""


PERSONS_TABLE = persons_sql("registry_objects")
PERSONS_INCREMENTAL = persons_sql(f"({OBJECTS_SYNC})")
DEATH_PERIODS = death_periods_sql("registry_objects")
DEATH_TIMELINE = death_timeline_sql("registry_objects")

_AGED_DEATHS = f"SELECT * FROM ({DEATH_PERIODS}) WHERE age_effective BETWEEN 0 AND 130"
_CALENDAR = "range(1600, 2031) AS calendar(calendar_year)"

BANDED_DEATHS = f"""
SELECT deaths.*, age_bucket_sort, age_bucket_code, age_bucket_label
FROM ({DEATH_PERIODS}) deaths JOIN {_AGE_BANDS} ON age_effective BETWEEN youngest AND oldest"""

PERSON_ENTRIES = f"""
SELECT _uid AS record_uid, Address AS address, {parse_number("GeoLat")} AS geo_lat, {parse_number("GeoLon")} AS geo_lon, position,
       coalesce(json_type(entry) = 'OBJECT', false) AS is_object,
       {", ".join(f"{json_scalar('entry', field)} AS {field}" for field in PERSON_FIELDS)}
FROM (SELECT _uid, Address, GeoLat, GeoLon, unnest(entries) AS entry, unnest(range(len(entries))) AS position
      FROM (SELECT *, json_extract({json_of_type("Persons", "ARRAY")}, '$[*]') AS entries FROM registry_objects))"""

CENSUS_MEMBERS = f"""
SELECT _uid AS census_uid, position, {non_blank("Place")} AS place, {first_year("Year")} AS census_year,
       {trimmed(json_scalar("entry", "FirstName"))} AS first_name,
       {trimmed(json_scalar("entry", "LastName"))} AS last_name,
       {trimmed(json_scalar("entry", "Relation"))} AS relation,
       {parse_integer(json_scalar("entry", "Age"))} AS age,
       if(age BETWEEN 0 AND 130, census_year - age, NULL) AS birth_year
FROM (SELECT _uid, Place, Year, unnest(entries) AS entry, unnest(range(len(entries))) AS position
      FROM (SELECT *, json_extract({json_of_type("FamilyInfo", "ARRAY")}, '$[*]') AS entries FROM registry_census))
WHERE length({json_scalar("entry", "LastName")}) > 0"""

DEATH_TIMELINE_DENSE = f"""
WITH timeline AS ({DEATH_TIMELINE}),
decades AS (SELECT range AS decade_year FROM range(1600, 2031, 10) UNION SELECT decade_year FROM timeline),
filled AS (
    SELECT decades.decade_year, bands.age_bucket_code, bands.age_bucket_sort,
           if(decades.decade_year BETWEEN 1600 AND 2030, decades.decade_year || '–' || (decades.decade_year + 9),
               NULL) AS decade_label,
           coalesce(persons_count, 0) AS persons_count
    FROM decades JOIN {_AGE_BANDS} ON true
    LEFT JOIN timeline
        ON timeline.decade_year = decades.decade_year AND timeline.age_bucket_code = bands.age_bucket_code)
SELECT *, persons_count / nullif(sum(persons_count) OVER (PARTITION BY decade_year), 0) AS decade_share,
       (sum(persons_count) OVER (PARTITION BY age_bucket_code ORDER BY decade_year))::BIGINT AS running_count
FROM filled"""

TIMELINE_EXCLUSIONS = f"""
WITH outcomes AS (
    SELECT record_uid, CASE WHEN NOT is_object THEN 1 WHEN NOT has_surname THEN 2
                            WHEN coalesce(death_year, 0) NOT BETWEEN 1000 AND 2100 THEN 3
                            WHEN coalesce(age_effective, -1) NOT BETWEEN 0 AND 130 THEN 4 ELSE 5 END AS outcome
    FROM ({_entries("registry_objects")}))
SELECT _uid AS record_uid, {json_of_type("Persons", "ARRAY")} IS NOT NULL AS readable, count(outcome) AS elements,
       count(*) FILTER (outcome = 1) AS not_object, count(*) FILTER (outcome = 2) AS no_surname,
       count(*) FILTER (outcome = 3) AS no_death_year, count(*) FILTER (outcome = 4) AS no_age,
       count(*) FILTER (outcome = 5) AS counted
FROM registry_objects LEFT JOIN outcomes ON _uid = outcomes.record_uid
WHERE Persons <> '[]' GROUP BY ALL"""

DEATHS_BY_REGION_CENTURY = f"""
WITH placed AS (
    SELECT *, coalesce((SELECT voivodeship FROM region_boxes WHERE {in_box("geo_lat", "geo_lon")}
                        ORDER BY priority, voivodeship LIMIT 1), 'unlocated') AS region,
           unnest(['region_century', 'region', 'century', 'total']) AS level
    FROM ({_AGED_DEATHS}))
SELECT level, if(level LIKE 'region%', region, NULL) AS voivodeship,
       if(level LIKE '%century', death_century_end_year, NULL) AS death_century_end_year,
       count(*) AS persons_count, avg(age_effective) AS mean_age, avg((age_effective <= 17)::INT) AS child_share
FROM placed GROUP BY 1, 2, 3"""

EXCESS_DEATH_YEARS = f"""
WITH years AS (
    SELECT range AS year, count(death_year) AS deaths
    FROM range(1595, 2036) LEFT JOIN ({DEATH_PERIODS}) ON death_year = range GROUP BY ALL),
compared AS (
    SELECT own.year AS calendar_year, own.deaths, median(other.deaths)::DOUBLE AS baseline
    FROM years own JOIN years other ON abs(own.year - other.year) BETWEEN 1 AND 5
    WHERE own.year BETWEEN 1600 AND 2030 GROUP BY ALL)
SELECT *, deaths / nullif(baseline, 0) AS excess_ratio, deaths >= greatest(10, 2 * baseline) AS is_excess
FROM compared"""

LIVING_BY_YEAR = f"""
SELECT calendar_year, count(*) FILTER (birth_year = calendar_year) AS born,
       count(*) FILTER (death_year = calendar_year) AS died, count(birth_year) AS living,
       count(*) FILTER (calendar_year - birth_year <= 17) AS living_children,
       avg(calendar_year - birth_year) AS mean_age
FROM {_CALENDAR}
LEFT JOIN (SELECT birth_year, death_year FROM ({PERSONS_TABLE}) WHERE age_calculated IS NOT NULL)
    ON calendar_year BETWEEN birth_year AND death_year
GROUP BY ALL"""

COHORT_LIFE_TABLE = f"""
WITH cohorts AS (
    SELECT birth_year // 10 * 10 AS birth_decade, age_effective, count(*) OVER (PARTITION BY birth_year // 10) AS size
    FROM ({_AGED_DEATHS}) WHERE birth_year BETWEEN 1000 AND 2100)
SELECT birth_decade, range AS age, count(*) AS at_risk, count(*) FILTER (age_effective = range) AS deaths,
       deaths / at_risk AS death_rate, at_risk / max(size) AS survival, avg(age_effective - range) AS remaining_years
FROM cohorts JOIN range(131) ON range <= age_effective GROUP BY 1, 2"""

_NAMED_MENTIONS = f"""
SELECT persons.*, lower(first_name) AS first_key, lower(last_name) AS last_key, lower({non_blank("Place")}) AS place_key
FROM ({PERSONS_TABLE}) persons JOIN registry_objects ON _uid = record_uid"""

_IDENTIFIABLE_MENTIONS = f"""
SELECT * FROM ({_NAMED_MENTIONS}) WHERE first_key <> '' AND last_key <> '' AND birth_year + death_year IS NOT NULL"""

DISTINCT_PERSONS = f"""
SELECT first_key, last_key, birth_year, death_year,
       first(lower(maiden_name) ORDER BY votes DESC, lower(maiden_name)) FILTER (maiden_name <> '') AS maiden_key,
       count(*) AS mentions, count(DISTINCT record_uid) AS records, min(record_uid) AS first_record_uid
FROM (SELECT *, count(*) OVER (PARTITION BY first_key, last_key, birth_year, death_year, lower(maiden_name)) AS votes
      FROM ({_IDENTIFIABLE_MENTIONS}))
GROUP BY 1, 2, 3, 4"""

_SURNAMES = f"""
SELECT place_key, last_key, count(*) AS mentions,
       min(death_year) FILTER (death_year BETWEEN 1000 AND 2100) AS first_death_year,
       max(death_year) FILTER (death_year BETWEEN 1000 AND 2100) AS last_death_year
FROM ({_NAMED_MENTIONS}) WHERE place_key IS NOT NULL AND last_key <> '' GROUP BY ALL"""

TOP_SURNAMES_BY_PLACE = f"""
SELECT place_key, row_number() OVER (PARTITION BY place_key ORDER BY mentions DESC, last_key) AS surname_rank, last_key,
       mentions, mentions / sum(mentions) OVER (PARTITION BY place_key) AS place_share, first_death_year,
       last_death_year
FROM ({_SURNAMES}) QUALIFY surname_rank <= 5"""

# DuckDB measures edit distance in bytes, so strings are compared as lists of code points.
SURNAME_VARIANTS = f"""
WITH surnames AS (
    SELECT *, [last_key[:i - 1] || last_key[i + 1:] FOR i IN range(1, length(last_key) + 1)] AS shortened
    FROM ({_SURNAMES}) WHERE length(last_key) >= 4)
SELECT place_key, a.last_key AS surname_a, b.last_key AS surname_b, a.mentions AS mentions_a, b.mentions AS mentions_b
FROM surnames a JOIN surnames b USING (place_key)
WHERE a.last_key < b.last_key
  AND (list_contains(a.shortened, b.last_key) OR list_contains(b.shortened, a.last_key)
       OR len([1 FOR pair IN list_zip(a.shortened, b.shortened) IF pair[1] = pair[2]]) > 0)"""

CENSUS_PERSON_LINKS = f"""
SELECT *, count(*) OVER member AS candidates, row_number() OVER (member ORDER BY birth_gap, record_uid) = 1 AS is_best
FROM (SELECT census_uid, position, record_uid, min(abs(m.birth_year - p.birth_year)) AS birth_gap
      FROM ({CENSUS_MEMBERS}) m JOIN ({_NAMED_MENTIONS}) p
        ON lower(m.first_name) = first_key AND lower(m.last_name) = last_key AND lower(m.place) = place_key
      WHERE first_key <> '' AND last_key <> '' AND abs(m.birth_year - p.birth_year) <= 2
        AND (death_year IS NULL OR death_year >= census_year)
      GROUP BY ALL)
WINDOW member AS (PARTITION BY census_uid, position)"""

FAMILY_RECORD_GROUPS = f"""
WITH RECURSIVE mentioned AS (
    SELECT DISTINCT record_uid, dense_rank() OVER (ORDER BY first_key, last_key, birth_year, death_year) AS person
    FROM ({_IDENTIFIABLE_MENTIONS})),
links AS (SELECT DISTINCT a.record_uid AS here, b.record_uid AS there FROM mentioned a JOIN mentioned b USING (person)),
reached(origin, record_uid) AS (
    SELECT here, here FROM links GROUP BY here HAVING here = min(there)
    UNION SELECT origin, there FROM reached JOIN links ON here = record_uid),
grouped AS (SELECT record_uid, min(origin) AS group_uid FROM reached GROUP BY ALL),
sizes AS (
    SELECT group_uid, count(DISTINCT record_uid) AS group_records, count(DISTINCT person) AS group_persons
    FROM grouped JOIN mentioned USING (record_uid) GROUP BY ALL)
SELECT record_uid, group_uid, group_records, group_persons FROM grouped JOIN sizes USING (group_uid)"""

SIMILAR_PERSON_LISTS = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY record_uid) AS size
    FROM (SELECT DISTINCT record_uid, first_key, last_key, death_year FROM ({_NAMED_MENTIONS})
          WHERE first_key <> '' AND last_key <> '' AND death_year IS NOT NULL)
    QUALIFY size >= 2)
SELECT a.record_uid AS record_uid_a, b.record_uid AS record_uid_b, count(*) AS shared_persons,
       shared_persons / (max(a.size + b.size) - shared_persons) AS similarity
FROM members a JOIN members b USING (first_key, last_key, death_year)
WHERE a.record_uid < b.record_uid GROUP BY 1, 2 HAVING similarity >= 0.5"""

_QUANTILES = ", ".join(
    f"list(age_effective ORDER BY age_effective)[({percent} * count(*) + 99) // 100] AS age_p{percent}"
    for percent in (10, 25, 50, 75, 90)
)

AGE_QUANTILES = f"""
SELECT death_decade_year AS decade_year, count(*) AS persons_count,
       {_QUANTILES}
FROM ({_AGED_DEATHS}) GROUP BY 1"""

# The exact counts that `distinct_by_period` estimates.
EXACT_DISTINCT_BY_PERIOD = f"""
SELECT level, CASE level WHEN 'decade' THEN death_decade_year
       WHEN 'century' THEN death_century_end_year END AS period_year,
       count(*) AS mentions, count(DISTINCT (lower(first_name), lower(last_name), birth_year, death_year)) AS persons,
       count(DISTINCT nullif(lower(last_name), '')) AS surnames
FROM (SELECT *, unnest(['decade', 'century', 'total']) AS level FROM ({DEATH_PERIODS})) GROUP BY 1, 2"""

FREQUENT_SURNAMES = f"""
SELECT lower(last_name) AS last_key, count(*) AS approx_mentions, (sum(count(*)) OVER ())::BIGINT AS total_mentions
FROM (SELECT last_name FROM ({PERSONS_TABLE}) UNION ALL SELECT last_name FROM ({CENSUS_MEMBERS}))
WHERE last_name <> '' GROUP BY 1 QUALIFY 500 * approx_mentions >= total_mentions"""
