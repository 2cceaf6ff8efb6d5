"""Geocoding of records from their free-text place and address.

Each record yields features (the `clue` column): village, street, both combined, and village per contributor. The
training points give each feature's distribution over grid cells. A record's features then vote for cells, weighted by
that distribution, so that outliers are outvoted and an ambiguous village name is resolved by the other features.
Volunteers enter one village per session, so records entered around the same time also contribute votes.

Coordinates and votes are summed as integers, which makes the result deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    row_number,
    struct,
    when,
    window,
)

from waystone.functions.geo import distance_m, is_valid_point
from waystone.functions.parsing import number
from waystone.functions.text import non_blank, unaccented
from waystone.learning.training import TrainingRun, data_split
from waystone.operators.columns import computed_once, alias_expressions, alias_columns
from waystone.operators.similarity import one_edit_pairs
from waystone.operators.skew import salted_join, column_salted_join
from waystone.sources.published import publish_table
from waystone.sources.scratch import staged

ERROR_TOLERANCE_M = 10_000
UNITS_PER_DEGREE = 100_000
CELL_UNITS = UNITS_PER_DEGREE // 10
# Maximum number of cells that a feature votes for. A feature spread over more carries almost no signal.
CELLS_PER_FEATURE = 8
# A name is treated as a misspelling of another that is one edit away and at least this many times as frequent.
SPELLING_MARGIN = 3
SESSION_MINUTES = 40

# Each text feature's kind, SQL expression and vote weight.
_TEXT_FEATURES = (
    ("village", "village", 3000),
    ("village", "IF(is_street, NULL, addressed)", 3000),
    ("address", "addressed", 500),
    ("village and address", "village || '/' || addressed", 3000),
    ("contributor's village", "contributor || '/' || village", 3000),
    ("contributor", "contributor", 100),
)
_SESSION_VOTES = 1000
_CELL_EXPR = f"xxhash64(floor(lat / {CELL_UNITS}), floor(lon / {CELL_UNITS})) AS cell"


def geocode_records(objects: DataFrame, census: DataFrame, location: str) -> DataFrame:
    """Return estimated coordinates for every document, or nulls if none of its features has a location.

    Training uses only the points of census pages and training documents. The resulting gazetteer is published
    under `location`, along with the fraction of test documents that lie within 10 km of their estimate.
    """
    records = _stage_with_record_ids(
        _normalize_records(objects, is_document=True).unionByName(
            _normalize_records(census, is_document=False)
        )
    )
    train_points = records.filter("data_split = 'train'").selectExpr(
        "record",
        *(
            f"CAST(known_{axis} * {UNITS_PER_DEGREE} AS BIGINT) AS {axis}"
            for axis in ("lat", "lon")
        ),
    )
    text_features = staged(_extract_text_features(_with_canonical_spelling(records)))
    text_votes = staged(
        _compute_votes(
            text_features,
            publish_table(
                _build_gazetteer(text_features, train_points), "gazetteer", location
            ),
        )
    )
    session_features = _extract_session_features(records)
    estimates = _estimate_points(
        text_votes.unionByName(
            _compute_votes(
                session_features,
                _build_gazetteer(session_features, _estimate_points(text_votes)),
            )
        )
    )

    geocoded = staged(
        records.filter("is_document")
        .join(estimates, "record", "left")
        .selectExpr(
            *("uid AS record_uid", "data_split", "known_lat", "known_lon"),
            *(
                f"{axis} / {UNITS_PER_DEGREE} AS estimated_{axis}"
                for axis in ("lat", "lon")
            ),
        )
    )
    evaluated = geocoded.withColumn(
        "error_m",
        distance_m("known_lat", "known_lon", "estimated_lat", "estimated_lon"),
    )
    run = TrainingRun(location)
    run.model_path = f"{location}/gazetteer"
    hit_rate = f"try_divide(count_if(error_m <= {ERROR_TOLERANCE_M}), count(*))"
    run.publish_score(
        evaluated.filter("data_split = 'test'"),
        "share within 10 km",
        hit_rate,
        "CAST(NULL AS DOUBLE)",
    )
    return geocoded


def _normalize_records(table: DataFrame, *, is_document: bool) -> DataFrame:
    """Normalize documents or census pages to a common schema. Every census page with a point is training data."""
    with_coordinates = computed_once(table, lat=number("GeoLat"), lon=number("GeoLon"))
    has_valid_point = is_valid_point() & expr("lat != 0 OR lon != 0")
    address = unaccented("Address") if is_document else lit(None).cast("string")
    normalized = with_coordinates.select(
        *alias_columns(is_document=lit(is_document), uid=col("_uid")),
        "_createdAt",
        *alias_columns(
            known_lat=when(has_valid_point, col("lat")),
            known_lon=when(has_valid_point, col("lon")),
        ),
        *alias_columns(
            contributor=non_blank("CreateUserID"),
            place=_extract_leading_name(unaccented("Place")),
        ),
        *alias_columns(
            addressed=_extract_leading_name(address),
            is_street=address.rlike(r"^(ul|al|pl|os)\."),
        ),
    )
    return normalized.withColumns(
        {
            "village": expr("coalesce(place, IF(is_street, NULL, addressed))"),
            "data_split": data_split("known_lat", "IF(is_document, _createdAt, NULL)"),
        }
    )


def _stage_with_record_ids(records: DataFrame) -> DataFrame:
    """Stage the records with a numeric surrogate key, `record`, that replaces their long key in features and votes."""
    with_ids = records.repartition("uid").withColumn(
        "record", monotonically_increasing_id()
    )
    return staged(
        with_ids.withColumn(
            "record", F.min("record").over(Window.partitionBy("uid", "is_document"))
        )
    )


def _extract_leading_name(text: Column) -> Column:
    """Extract the words before a house number or other non-letter characters, skipping any street abbreviation."""
    return nullif(
        regexp_extract(
            text, r"^(?:\p{L}{2}\.\s*)?(\p{L}{2,40}(?:[ -]\p{L}{2,40}){0,3})", 1
        ),
        lit(""),
    )


def _with_canonical_spelling(records: DataFrame) -> DataFrame:
    village_counts = staged(
        records.filter("village IS NOT NULL").groupBy("village").count()
    )
    symmetric_pairs_sql = "stack(2, village_a, count_a, village_b, count_b, village_b, count_b, village_a, count_a)"
    corrections = (
        one_edit_pairs(village_counts, "village")
        .selectExpr(f"{symmetric_pairs_sql} AS (village, own_uses, usual, uses)")
        .filter(f"uses >= {SPELLING_MARGIN} * own_uses")
        .groupBy("village")
        .agg(*alias_expressions(usual="max_by(usual, (uses, usual))"))
    )
    joined = column_salted_join(records, corrections, ["village"], "record", "left")
    return joined.withColumn("village", coalesce("usual", "village"))


def _extract_text_features(records: DataFrame) -> DataFrame:
    feature_structs = (
        struct(*alias_columns(kind=lit(kind), value=expr(sql), votes=lit(weight)))
        for kind, sql, weight in _TEXT_FEATURES
    )
    features = records.select("record", inline(array(*feature_structs))).filter(
        "value IS NOT NULL"
    )
    return features.selectExpr("record", "xxhash64(kind, value) AS clue", "votes")


def _extract_session_features(records: DataFrame) -> DataFrame:
    """Extract a per-contributor feature for each of the two sliding windows that contain a record's creation time."""
    sliding_window = window(
        "_createdAt", f"{SESSION_MINUTES} minutes", f"{SESSION_MINUTES // 2} minutes"
    )
    windowed = records.filter("contributor IS NOT NULL").select(
        "record", "contributor", sliding_window
    )
    return windowed.selectExpr(
        "record", "xxhash64(contributor, window) AS clue", f"{_SESSION_VOTES} AS votes"
    )


def _build_gazetteer(features: DataFrame, points: DataFrame) -> DataFrame:
    """Return each feature's most frequent cells, with the share and centroid of its occurrences in each."""
    cells = staged(
        features.join(points, "record")
        .groupBy("clue", expr(_CELL_EXPR))
        .agg(
            *alias_expressions(
                sightings="count(*)",
                lat="sum(lat) DIV count(*)",
                lon="sum(lon) DIV count(*)",
            )
        )
    )
    rank = row_number().over(
        Window.partitionBy("clue").orderBy(desc("sightings"), "cell")
    )
    top_cells = cells.withColumn("rank", rank).filter(f"rank <= {CELLS_PER_FEATURE}")
    # Smooth by adding one to the total, so that a feature seen once does not get a share of 1.
    totals = cells.groupBy("clue").agg(*alias_expressions(total="sum(sightings) + 1"))
    return top_cells.join(totals, "clue").selectExpr(
        "clue", "cell", "lat", "lon", "sightings / total AS share"
    )


def _compute_votes(features: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return one row per record and known feature, with its candidate points and their `votes` as parallel arrays."""
    candidate_cells = gazetteer.groupBy("clue").agg(
        expr("collect_list((int(lat) AS lat, int(lon) AS lon, share)) AS cells")
    )
    votes_sql = "transform(cells.share, share -> int(ceil(votes * share))) AS votes"
    return salted_join(features, candidate_cells, ["clue"]).selectExpr(
        "record", "cells.lat AS lat", "cells.lon AS lon", votes_sql
    )


def _estimate_points(votes: DataFrame) -> DataFrame:
    """Estimate each record's point as the weighted centroid of the votes in its highest-scoring cell.

    Votes are shuffled once, then exploded. A centroid lies within its cell, so the cell ID need not be shuffled.
    """
    exploded_votes = votes.repartition("record").selectExpr(
        "record", "inline(arrays_zip(lat, lon, votes))"
    )
    centroid_exprs = {
        axis: f"sum(bigint({axis}) * votes) DIV sum(votes)" for axis in ("lat", "lon")
    }
    cells = exploded_votes.groupBy("record", expr(_CELL_EXPR)).agg(
        *alias_expressions(votes="sum(votes)", **centroid_exprs)
    )
    best_cells = cells.groupBy("record").agg(
        F.max(struct("votes", "lat", "lon")).alias("best")
    )
    return best_cells.select("record", "best.lat", "best.lon")
