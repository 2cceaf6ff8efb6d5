"""Activity metrics for the change feed: hourly edit counts and contributor sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    lag,
)
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from waystone.imports.registry import KEY_COLUMN, UPDATED_AT_COLUMN, normalize_registry
from waystone.operators.columns import alias_expressions
from waystone.operators.skew import column_salted_join
from waystone.sources.published import PatchedTable, VersionedTable
from waystone.sources.schemas import REGISTRY_OBJECTS, columns
from waystone.sources.scratch import staged
from waystone.streaming.feeds import for_each_batch

# The daily extract is taken at this hour and covers the preceding 24 hours.
EXTRACT_HOUR = 2

SESSIONS_SCHEMA = columns(
    "create_user_id session_start session_end changes records",
    **dict.fromkeys(("session_start", "session_end"), TimestampNTZType()),
    **dict.fromkeys(("changes", "records"), LongType()),
)
# A session is stored once per day that it spans, so a micro-batch can look it up and replace it by day.
_SESSIONS_BY_DAY_SCHEMA = (
    StructType(list(SESSIONS_SCHEMA))
    .add("day", IntegerType())
    .add("working_day", StringType())
)
_USER_DAY_KEY = ["create_user_id", "day"]


def _deduplicate_timestamped_changes(
    changes: DataFrame, window_duration: str, *extra_cols: str
) -> DataFrame:
    """Deduplicate timestamped changes across micro-batches and add `period_start`, the start of their time window."""
    timestamped = normalize_registry(changes, REGISTRY_OBJECTS).filter(
        isnotnull(UPDATED_AT_COLUMN)
    )
    deduplicated = timestamped.select(
        "change_id", KEY_COLUMN, UPDATED_AT_COLUMN, *extra_cols
    ).dropDuplicates(["change_id"])
    # Unlike `date_trunc`, `window` does not convert TIMESTAMP_NTZ values through the session time zone.
    return deduplicated.withColumn(
        "period_start", F.window(UPDATED_AT_COLUMN, window_duration)["start"]
    )


def maintain_hourly_edits(changes: DataFrame, location: str) -> DataFrame:
    """Update and return exact counts of changes, distinct records and late changes per event-time hour.

    A change is late if its timestamp precedes the period covered by its daily extract.
    """
    edits = _deduplicate_timestamped_changes(changes, "1 hour", "run_date").selectExpr(
        "period_start AS hour_start",
        KEY_COLUMN,
        f"{UPDATED_AT_COLUMN} < CAST(run_date AS TIMESTAMP_NTZ) - INTERVAL {24 - EXTRACT_HOUR} HOURS AS is_late",
    )
    # Streaming does not support distinct aggregations, so count each record's first edit per hour instead.
    first_edits = edits.select("hour_start", KEY_COLUMN).dropDuplicates()
    hourly_counts = (
        edits.unionByName(first_edits, allowMissingColumns=True)
        .groupBy("hour_start")
        .agg(
            count("is_late").alias("changes"),
            count_if(isnull("is_late")).alias("records"),
            count_if("is_late").alias("late_changes"),
        )
    )
    table = VersionedTable(
        changes.sparkSession, f"{location}/table", hourly_counts.schema.toNullable()
    )
    # With one row per hour, the table is small enough to rewrite after every micro-batch.
    for_each_batch(hourly_counts, location, table.replace, "complete")
    return table.read()


def maintain_contributor_sessions(
    changes: DataFrame, location: str, max_gap_minutes: int = 30
) -> DataFrame:
    """Update and return each contributor's sessions. An inactivity gap over `max_gap_minutes` ends a session.

    A late change can extend a session or merge two, so changes are logged by day. Each micro-batch rereads only the
    days that it affects and the days spanned by sessions on those days. Spark's built-in session windows would send
    all of a contributor's changes to one task, and cannot count distinct records.
    """
    spark = changes.sparkSession
    max_gap = f"INTERVAL {max_gap_minutes} MINUTES"
    edits = _deduplicate_timestamped_changes(
        changes.filter("CreateUserID IS NOT NULL"),
        f"{max_gap_minutes} minutes",
        "CreateUserID",
    )
    edits = edits.withColumnRenamed("CreateUserID", "create_user_id")
    edits = edits.withColumn("day", expr(_epoch_day_sql(UPDATED_AT_COLUMN)))
    edit_log = PatchedTable(
        spark, f"{location}/edits", edits.schema.toNullable(), None, slot_by=col("day")
    )
    table = PatchedTable(
        spark,
        f"{location}/table",
        _SESSIONS_BY_DAY_SCHEMA,
        "working_day",
        slot_by=col("day"),
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_edits = edit_log.patch(staged(batch_df), label)
        batch_days = _explode_by_day(
            new_edits,
            f"{UPDATED_AT_COLUMN} - {max_gap}",
            f"{UPDATED_AT_COLUMN} + {max_gap}",
        ).select(*_USER_DAY_KEY)
        affected_sessions = table.lookup(batch_days, before=label).join(
            batch_days.distinct(), _USER_DAY_KEY
        )
        affected_days = staged(
            _explode_by_day(affected_sessions)
            .select(*_USER_DAY_KEY)
            .union(batch_days)
            .distinct()
        )
        rebuilt_sessions = _sessionize(
            staged(edit_log.lookup(affected_days).join(affected_days, _USER_DAY_KEY)),
            max_gap,
        )
        stored_sessions = (
            table.lookup(affected_days, before=label)
            .join(affected_days, _USER_DAY_KEY)
            .drop("working_day")
        )
        merged_sessions = _drop_contained_sessions(
            stored_sessions.unionByName(_explode_by_day(rebuilt_sessions))
        )
        table.patch(
            merged_sessions.withColumn("working_day", concat_ws("/", *_USER_DAY_KEY)),
            label,
        )

    for_each_batch(edits, location, process_batch)
    return (
        table.read()
        .filter(f"day = {_epoch_day_sql('session_start')}")
        .select(*SESSIONS_SCHEMA.names)
    )


def _epoch_day_sql(timestamp_expr: str) -> str:
    return f"unix_date(CAST({timestamp_expr} AS DATE))"


def _explode_by_day(
    df: DataFrame, start: str = "session_start", end: str = "session_end"
) -> DataFrame:
    return df.withColumn(
        "day",
        expr(f"explode(sequence({_epoch_day_sql(start)}, {_epoch_day_sql(end)}))"),
    )


def _drop_contained_sessions(sessions: DataFrame) -> DataFrame:
    """Drop sessions contained in another session for the same user and day.

    Sessions only grow, so this removes stored sessions that have since been extended, and rebuilt sessions that
    were truncated because one of their days was not read.
    """
    window = Window.partitionBy(*_USER_DAY_KEY).orderBy(
        "session_start", desc("session_end"), desc("changes")
    )
    covered_until = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_coverage = sessions.withColumn("covered_until", covered_until)
    return with_coverage.filter(
        "covered_until IS NULL OR session_end > covered_until"
    ).drop("covered_until")


def _sessionize(edits: DataFrame, max_gap: str) -> DataFrame:
    """Group each contributor's edits into sessions separated by gaps longer than `max_gap`.

    Each period is `max_gap` long, so its edits all belong to one session and only the periods need sorting.
    """
    period_key = ["create_user_id", "period_start"]
    user_window = Window.partitionBy("create_user_id").orderBy("period_start")
    periods = (
        edits.groupBy(*period_key)
        .agg(
            *alias_expressions(
                first_edit=f"min({UPDATED_AT_COLUMN})",
                last_edit=f"max({UPDATED_AT_COLUMN})",
            )
        )
        .withColumn("edit_before", lag("last_edit").over(user_window))
        .withColumn(
            "opening",
            expr(f"IF(first_edit <= edit_before + {max_gap}, NULL, first_edit)"),
        )
        .select(*period_key, F.max("opening").over(user_window).alias("session_start"))
    )
    return (
        column_salted_join(edits, periods, period_key, "change_id")
        .groupBy("create_user_id", "session_start")
        .agg(
            *alias_expressions(
                session_end=f"max({UPDATED_AT_COLUMN})",
                changes="count(*)",
                records=f"count(DISTINCT {KEY_COLUMN})",
            )
        )
    )
