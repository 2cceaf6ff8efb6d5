"""Explicit schemas for all input tables.

Schemas are never inferred, so a batch with an all-null column cannot change that column's type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def columns(names: str, **types: DataType) -> StructType:
    """Build a schema from the space-separated `names`. Columns not listed in `types` default to string."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names.split()]
    )


def _build_change_feed_schema(
    table_schema: StructType, lists: tuple[str, ...] = ()
) -> StructType:
    """Build a registry table's raw change feed schema, with a change ID, a run date and string audit timestamps."""
    return columns(
        f"change_id run_date {' '.join(table_schema.names)} GeoLocalization",
        change_id=LongType(),
        run_date=DateType(),
        _id=LongType(),
        **dict.fromkeys(lists, ArrayType(StringType())),
    )


_REGISTRY_TYPES = {
    "_id": LongType(),
    "_createdAt": TimestampNTZType(),
    "_updatedAt": TimestampNTZType(),
}

# Schemas of the registry application's two collections, using the source column names.
REGISTRY_OBJECTS = columns(
    "_uid _id _createdAt _updatedAt _permissions CustomDocumentID CreateUserID ValidateUserID Place Photos"
    " Persons Address Year personsTAGS yearTAGS Status CustomDocumentTypeID AdditionalInfo GeoLat GeoLon"
    " WebLink ThumbnailPhoto Signature extraTags",
    **_REGISTRY_TYPES,
)
REGISTRY_CENSUS = columns(
    "_uid _id _createdAt _updatedAt _permissions Place WebLink CreateUserID GeoLat GeoLon Description Owner"
    " Region Signature FamilyInfo Year revisionBooks PageNumber PageNumberOriginal",
    **_REGISTRY_TYPES,
)
REGISTRY_OBJECT_CHANGES = _build_change_feed_schema(
    REGISTRY_OBJECTS, lists=("personsTAGS", "yearTAGS", "extraTags")
)
REGISTRY_CENSUS_CHANGES = _build_change_feed_schema(REGISTRY_CENSUS)

OSM_OBJECTS = columns(
    "osm_id osm_type historic_type lat lon name material start_date description voivodeship fetched_at",
    osm_id=LongType(),
    lat=DoubleType(),
    lon=DoubleType(),
    fetched_at=TimestampType(),
)
OSM_ELEMENTS = columns(
    "id type lat lon tags edited_at",
    id=LongType(),
    lat=DoubleType(),
    lon=DoubleType(),
    tags=ArrayType(columns("key value")),
    edited_at=TimestampType(),
)
OSM_RESPONSES = columns(
    "response_id run_date voivodeship fetched_at body",
    response_id=LongType(),
    run_date=DateType(),
    fetched_at=TimestampType(),
)
OSM_SYNC_LOG = columns(
    "osm_base_timestamp run_at",
    osm_base_timestamp=TimestampType(),
    run_at=TimestampType(),
)
REGION_BOXES = columns(
    "voivodeship south west north east priority active",
    **dict.fromkeys(("south", "west", "north", "east"), DoubleType()),
    priority=IntegerType(),
    active=BooleanType(),
)
DUPLICATE_REVIEWS = columns(
    "review_id record_uid_a record_uid_b reviewer reviewed_at is_duplicate",
    review_id=LongType(),
    reviewed_at=TimestampNTZType(),
    is_duplicate=BooleanType(),
)
_ENTRY_REVIEW_COLUMNS = "review_id source_a record_uid_a position_a source_b record_uid_b position_b reviewer reviewed_at"
_ENTRY_REVIEW_TYPES = {
    **dict.fromkeys(("review_id", "position_a", "position_b"), LongType()),
    "reviewed_at": TimestampNTZType(),
}
PERSON_REVIEWS = columns(
    f"{_ENTRY_REVIEW_COLUMNS} is_same_person",
    **_ENTRY_REVIEW_TYPES,
    is_same_person=BooleanType(),
)
KINSHIP_REVIEWS = columns(f"{_ENTRY_REVIEW_COLUMNS} relation", **_ENTRY_REVIEW_TYPES)

SCHEMA_BY_TABLE = {
    "registry_objects": REGISTRY_OBJECTS,
    "registry_object_changes": REGISTRY_OBJECT_CHANGES,
    "registry_census": REGISTRY_CENSUS,
    "registry_census_changes": REGISTRY_CENSUS_CHANGES,
    "osm_objects": OSM_OBJECTS,
    "osm_elements": OSM_ELEMENTS,
    "osm_responses": OSM_RESPONSES,
    "osm_sync_log": OSM_SYNC_LOG,
    "region_boxes": REGION_BOXES,
    "duplicate_reviews": DUPLICATE_REVIEWS,
    "person_reviews": PERSON_REVIEWS,
    "kinship_reviews": KINSHIP_REVIEWS,
}
CHANGE_FEED_BY_TABLE = {
    "registry_objects": "registry_object_changes",
    "registry_census": "registry_census_changes",
}

# Run logs written by the import jobs.
IMPORT_RUNS = columns(
    "run_date cursor_before cursor_after delivered batch_rows inserted updated unchanged table_rows",
    run_date=DateType(),
    **dict.fromkeys(("cursor_before", "cursor_after"), TimestampNTZType()),
    **dict.fromkeys(
        ("delivered", "batch_rows", "inserted", "updated", "unchanged", "table_rows"),
        LongType(),
    ),
)
OSM_SYNC_SUMMARY = columns(
    "run_date voivodeship sync_mode previous_cursor next_cursor region_rows batch_rows table_rows",
    run_date=DateType(),
    **dict.fromkeys(("previous_cursor", "next_cursor"), TimestampType()),
    **dict.fromkeys(("region_rows", "batch_rows", "table_rows"), LongType()),
)


class SchemaMismatchError(ValueError):
    """Raised when an expected column is missing or has the wrong type."""


def validate_schema(actual: StructType, expected: StructType, table_name: str) -> None:
    """Raise `SchemaMismatchError` if an expected column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(mismatches)}")
