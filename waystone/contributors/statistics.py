"""Contributor statistics.

Creator and type IDs are not normalized: an empty creator ID is counted, and '03' differs from '3'. Every
job starts with a count that is partially aggregated before the shuffle, so prolific contributors don't cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, lit, try_divide, when

from waystone.functions.geo import is_valid_point
from waystone.operators.columns import alias_expressions, alias_columns, union_all
from waystone.operators.proximity import neighbour_groups
from waystone.sites.shrines import SAME_SITE_RADIUS_M, TYPE_PREFIX, filter_valid_points
from waystone.sources.scratch import staged

# Record types with no corresponding document type ID. The second is Polish for "revision censuses".
UNKNOWN_TYPE = f"{TYPE_PREFIX}unknown"
CENSUS_TYPE = "spisy_rewizyjne"
# Document types with a dedicated column in the wide table.
LISTED_TYPES = (*(f"{TYPE_PREFIX}{type_id}" for type_id in range(1, 10)), UNKNOWN_TYPE)


def _select_contributions(
    records: DataFrame, record_type_expr: str, extra_cols: Sequence[str]
) -> DataFrame:
    return records.filter("CreateUserID IS NOT NULL").selectExpr(
        "CAST(CreateUserID AS STRING) AS create_user_id",
        f"{record_type_expr} AS record_type",
        *extra_cols,
    )


def get_document_contributions(objects: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the contributor and record type of each document with a non-null creator."""
    return _select_contributions(
        objects,
        f"ifnull('{TYPE_PREFIX}' || CustomDocumentTypeID, '{UNKNOWN_TYPE}')",
        extra_cols,
    )


def get_census_contributions(census: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the contributor and record type of each census page with a non-null creator."""
    return _select_contributions(census, f"'{CENSUS_TYPE}'", extra_cols)


def _count_contributions(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("create_user_id", "record_type").agg(
        *alias_expressions(records_count="count(*)")
    )


def user_type_counts(objects: DataFrame) -> DataFrame:
    """Count documents per contributor and type, including all types and statuses."""
    return _count_contributions(get_document_contributions(objects))


def user_census_counts(census: DataFrame) -> DataFrame:
    """Count census pages per contributor."""
    return _count_contributions(get_census_contributions(census))


def user_stats_long(objects: DataFrame, census: DataFrame) -> DataFrame:
    """Count records for each combination of contributor and record type present in the data."""
    return _count_contributions(
        get_document_contributions(objects).unionByName(
            get_census_contributions(census)
        )
    )


def user_stats_wide(
    stats: DataFrame, document_types: Sequence[str] = LISTED_TYPES
) -> DataFrame:
    """Pivot `user_stats_long` to one row per contributor. Unlisted document types are summed into `typ_other`."""
    record_type = col("record_type")
    records_count = col("records_count")

    def sum_if(condition: Column) -> Column:
        return F.sum(when(condition, records_count).otherwise(0))

    aggregations = {
        **{name: sum_if(record_type == name) for name in document_types},
        f"{TYPE_PREFIX}other": sum_if(~record_type.isin(*document_types, CENSUS_TYPE)),
        CENSUS_TYPE: sum_if(record_type == CENSUS_TYPE),
        "total_records": F.sum(records_count),
    }
    return stats.groupBy("create_user_id").agg(*alias_columns(**aggregations))


def contributor_leaderboard(stats: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top contributors per record type in `user_stats_long`. Ties share a rank and are all included."""
    # Rank the few distinct counts to avoid shuffling all contributors of a type into a single task.
    stats = staged(stats)
    type_window = Window.partitionBy("record_type")
    ranks = (
        stats.groupBy("record_type", "records_count")
        .count()
        .withColumn(
            "type_total", F.sum(expr("records_count * count")).over(type_window)
        )
        .withColumn(
            "at_least", F.sum("count").over(type_window.orderBy(desc("records_count")))
        )
        .selectExpr(
            "record_type",
            "records_count",
            "type_total",
            "at_least - count + 1 AS type_rank",
        )
        .filter(f"type_rank <= {top_n}")
    )
    user_totals = stats.groupBy("create_user_id").agg(
        *alias_expressions(user_total="sum(records_count)")
    )
    return (
        stats.join(ranks, ["record_type", "records_count"])
        .join(user_totals, "create_user_id")
        .selectExpr(
            *("record_type", "create_user_id", "records_count", "type_rank"),
            "records_count / type_total AS type_share",
            "records_count / user_total AS user_share",
        )
    )


def contributor_monthly_activity(objects: DataFrame, census: DataFrame) -> DataFrame:
    """Count new records per contributor and month, with a running total and the gap since the previous active month."""
    records = union_all(
        df.select("CreateUserID", "_createdAt", lit(is_census).alias("is_census"))
        for df, is_census in ((objects, False), (census, True))
    )
    monthly_counts = (
        records.filter("CreateUserID IS NOT NULL AND _createdAt IS NOT NULL")
        .groupBy(
            *alias_expressions(
                create_user_id="CreateUserID",
                activity_month="trunc(CAST(_createdAt AS DATE), 'month')",
            )
        )
        .agg(
            *alias_expressions(
                object_records="count_if(NOT is_census)",
                census_records="count_if(is_census)",
            )
        )
    )
    # Each contributor has at most one row per month, which bounds the window partition size.
    user_window = Window.partitionBy("create_user_id").orderBy("activity_month")
    month_number = expr("12L * year(activity_month) + month(activity_month)")
    return monthly_counts.withColumns(
        {
            "running_records": F.sum(expr("object_records + census_records")).over(
                user_window
            ),
            "months_since_previous": month_number - lag(month_number).over(user_window),
        }
    )


def contributor_duplicate_rates(
    shrines: DataFrame, radius_m: float = SAME_SITE_RADIUS_M
) -> DataFrame:
    """Compute coordinate coverage and the duplicate rate of each contributor's shrine records.

    A record is a duplicate if an earlier record of the same type lies within `radius_m`. `own_repeats` only
    compares records from the same contributor. The input must include `CreateUserID` and `_createdAt`.
    """
    # Emit each point twice: once to match against all records, and once against its creator's records.
    points = (
        filter_valid_points(shrines)
        .selectExpr(
            *("custom_document_type_id", "lat", "lon", "CreateUserID"),
            "struct(_createdAt, record_uid) AS entry",
            "stack(2, false, '', true, CreateUserID) AS (is_own, owner)",
        )
        .filter("owner IS NOT NULL")
    )
    duplicates = (
        neighbour_groups(
            points,
            points,
            radius_m,
            "entry",
            ["custom_document_type_id", "is_own", "owner"],
        )
        .filter("least_neighbour < entry")
        .select("CreateUserID", "entry.record_uid", "is_own")
        .distinct()
    )
    records = shrines.select("CreateUserID", is_valid_point().alias("is_located"))
    return (
        records.unionByName(duplicates, allowMissingColumns=True)
        .filter("CreateUserID IS NOT NULL")
        .groupBy(expr("CreateUserID AS create_user_id"))
        .agg(
            *alias_expressions(
                shrines="count_if(is_own IS NULL)",
                located="count_if(is_located)",
                repeats="count_if(NOT is_own)",
                own_repeats="count_if(is_own)",
            )
        )
        .withColumn("repeat_rate", try_divide("repeats", "located"))
    )
