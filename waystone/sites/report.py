"""Build and publish the daily report of duplicate candidates for moderators."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from waystone.functions.text import html_cell
from waystone.operators.ordering import with_row_numbers
from waystone.sites.duplicates import PAIR_ORDER
from waystone.sources.parquet import create_single_row_df
from waystone.sources.published import VersionedTable

RECORD_COLUMNS = ("record_uid", "custom_document_type_id", "address", "place", "year")
REPORT_COLUMNS = [
    *(f"{name}_{side}" for name in RECORD_COLUMNS for side in "ab"),
    "distance_m",
]


def build_duplicate_report(candidates: DataFrame) -> tuple[DataFrame, int]:
    """Return all candidate pairs as HTML-escaped rows numbered by ascending distance, along with the pair count."""
    numbered_pairs, pair_count = with_row_numbers(
        candidates.select(*REPORT_COLUMNS), PAIR_ORDER, "row_no"
    )
    escaped_columns = (html_cell(name).alias(name) for name in REPORT_COLUMNS)
    return (
        numbered_pairs.select(
            "row_no", *escaped_columns, expr(f"{pair_count}L AS pair_count")
        ),
        pair_count,
    )


def publish_duplicate_report(
    candidates: DataFrame, location: str, run_date: date
) -> DataFrame:
    """Write the daily report and return its rows as read back from storage.

    Rows are written to `<location>/rows`, globally sorted in report order across files. The run date and
    pair count are then written to `<location>/header`, even when there are no pairs.
    """
    spark = candidates.sparkSession
    report_rows, pair_count = build_duplicate_report(candidates)
    published_rows = VersionedTable(spark, f"{location}/rows").replace(
        report_rows.orderBy("row_no"), run_date.isoformat()
    )
    header = create_single_row_df(
        spark, run_date=lit(run_date), pair_count=lit(pair_count).cast("bigint")
    )
    VersionedTable(spark, f"{location}/header").replace(header, run_date.isoformat())
    return published_rows.orderBy("row_no")
