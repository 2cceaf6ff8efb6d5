"""DuckDB reference SQL used to test the contributor queries."""

from __future__ import annotations

from waystone.functions.sql import is_valid_point
from waystone.sites.sql import DUPLICATE_CANDIDATES, shrine_records_sql


def _build_records_sql(objects_table: str, census_table: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT CreateUserID AS create_user_id, 'typ_' || ifnull(CustomDocumentTypeID, 'unknown') AS record_type,
               _createdAt
        FROM {objects_table}
        UNION ALL SELECT CreateUserID, 'spisy_rewizyjne', _createdAt FROM {census_table})
    WHERE create_user_id IS NOT NULL"""


def build_user_stats_sql(objects_table: str, census_table: str) -> str:
    return f"""SELECT create_user_id, record_type, count(*) AS records_count
               FROM ({_build_records_sql(objects_table, census_table)}) GROUP BY ALL"""


USER_STATS_LONG = build_user_stats_sql("registry_objects", "registry_census")
USER_TYPE_COUNTS = (
    f"SELECT * FROM ({USER_STATS_LONG}) WHERE record_type <> 'spisy_rewizyjne'"
)
USER_CENSUS_COUNTS = (
    f"SELECT * FROM ({USER_STATS_LONG}) WHERE record_type = 'spisy_rewizyjne'"
)

_RECORDS = _build_records_sql("registry_objects", "registry_census")
_TYPE_COUNT_COLUMNS = ", ".join(
    f"count(*) FILTER (record_type = 'typ_{n}') AS typ_{n}"
    for n in (*range(1, 10), "unknown")
)

USER_STATS_WIDE = f"""
SELECT create_user_id,
       {_TYPE_COUNT_COLUMNS},
       count(*) FILTER (NOT regexp_full_match(record_type, 'typ_[1-9]|typ_unknown|spisy_rewizyjne')) AS typ_other,
       count(*) FILTER (record_type = 'spisy_rewizyjne') AS spisy_rewizyjne, count(*) AS total_records
FROM ({_RECORDS}) GROUP BY 1"""

CONTRIBUTOR_LEADERBOARD = f"""
SELECT record_type, create_user_id, records_count,
       rank() OVER (PARTITION BY record_type ORDER BY records_count DESC) AS type_rank,
       records_count / sum(records_count) OVER (PARTITION BY record_type) AS type_share,
       records_count / sum(records_count) OVER (PARTITION BY create_user_id) AS user_share
FROM ({USER_STATS_LONG}) QUALIFY type_rank <= 10"""

CONTRIBUTOR_MONTHLY_ACTIVITY = f"""
SELECT *, (sum(object_records + census_records) OVER history)::BIGINT AS running_records,
       date_diff('month', lag(activity_month) OVER history, activity_month) AS months_since_previous
FROM (SELECT create_user_id, date_trunc('month', _createdAt)::DATE AS activity_month,
             count(*) FILTER (record_type <> 'spisy_rewizyjne') AS object_records,
             count(*) FILTER (record_type = 'spisy_rewizyjne') AS census_records
      FROM ({_RECORDS}) WHERE _createdAt IS NOT NULL GROUP BY 1, 2)
WINDOW history AS (PARTITION BY create_user_id ORDER BY activity_month)"""

CONTRIBUTOR_DUPLICATE_RATES = f"""
WITH later AS (
    SELECT if(coalesce(a._createdAt, '-infinity') > coalesce(b._createdAt, '-infinity'), a._uid, b._uid) AS record_uid,
           bool_or(a.CreateUserID = b.CreateUserID) AS is_own, true AS is_repeat
    FROM ({DUPLICATE_CANDIDATES}) JOIN registry_objects a ON a._uid = record_uid_a
    JOIN registry_objects b ON b._uid = record_uid_b
    GROUP BY 1)
SELECT CreateUserID AS create_user_id, count(*) AS shrines, count(*) FILTER ({is_valid_point()}) AS located,
       count(is_repeat) AS repeats, count(*) FILTER (is_own) AS own_repeats, repeats / nullif(located, 0) AS repeat_rate
FROM ({shrine_records_sql("registry_objects", "CreateUserID")}) LEFT JOIN later USING (record_uid)
WHERE CreateUserID IS NOT NULL GROUP BY 1"""
