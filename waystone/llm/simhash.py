"""Near-duplicate document detection and removal with SimHash (Charikar, 2002).

Fingerprints are deduplicated before comparison, so exact copies add no comparisons. `ball_hashing` links
similar fingerprints, and the connected components of those links form the near-duplicate groups.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, expr

from waystone.llm.ball_hashing import BITS, link_fingerprints
from waystone.llm.batches import iter_utf8_texts
from waystone.llm.tables import document_identity, unwrap_rows, wrap_rows
from waystone.operators.components import connected_components
from waystone.operators.skew import column_salted_join
from waystone.sources.scratch import release_staged, staged, stage_with_metrics

# Matches the seed of Spark's built-in `xxhash64`, so a shingle has the same hash in SQL.
HASH_SEED = 42
SHINGLES_PER_BATCH = 50_000


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit SimHash fingerprint. A bit is set if it is set in over half of the shingle hashes.

    Text is split on ASCII whitespace and only A to Z are lowercased. Every occurrence of a shingle counts.
    Text with fewer than `shingle_words` words forms a single shingle, and null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.fromiter(
                (_fingerprint(text, shingle_words) for text in iter_utf8_texts(texts)),
                np.int64,
            )
        )

    return compute_fingerprints(text)


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (16 hex digits) and `component_id` for every row.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the smallest id in the
    connected component. Null and blank texts are linked like any others, long texts are not truncated, and
    duplicate rows are preserved. `component_id` is null only if every id in the group is null. Other columns
    are ignored, and empty input returns no rows.
    """
    return _with_representatives(documents, shingle_words, max_distance).selectExpr(
        "document.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "leader.doc_id AS component_id",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each of the `near_duplicate_groups`, with all columns unchanged.

    Exactly one row per group is kept even if ids are null or duplicated; `document_identity` breaks ties.
    """
    representatives = _with_representatives(
        documents, shingle_words, max_distance
    ).filter("document = leader")
    representatives, metrics = stage_with_metrics(
        representatives.groupBy("document").count(),
        repeated=expr("count_if(count > 1)"),
    )
    wrapped_df = wrap_rows(documents, document=document_identity())

    def select_representative_rows(condition: str) -> DataFrame:
        return wrapped_df.join(
            representatives.filter(condition).hint("shuffle_hash"),
            "document",
            "left_semi",
        )

    deduplicated_df = select_representative_rows("count = 1")
    if metrics["repeated"]:
        deduplicated_df = deduplicated_df.unionByName(
            select_representative_rows("count > 1").dropDuplicates(["document"])
        )
    return unwrap_rows(deduplicated_df)


def _with_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `document` key and `fingerprint`, with the smallest key in its group as `leader`."""
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    doc_fingerprints = staged(
        documents.select(document_identity().alias("document"), fingerprint)
    )
    distinct_fingerprints = staged(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )

    components = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "component")
    members = distinct_fingerprints.join(components, "fingerprint", "left")
    members = staged(
        members.withColumn("component", coalesce("component", "fingerprint"))
    )
    release_staged(distinct_fingerprints)
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    representative_lookup = column_salted_join(
        members, representatives, ["component"], "fingerprint"
    ).select("fingerprint", "leader")
    return column_salted_join(
        doc_fingerprints, representative_lookup, ["fingerprint"], "document"
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0]
