"""Exact similarity joins that avoid a cross join."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from waystone.operators.columns import add_column_suffix
from waystone.operators.skew import block_join, find_hot_keys, salted_join
from waystone.sources.scratch import staged, stage_with_count


def one_edit_pairs(
    df: DataFrame, text_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return pairs of rows that match on `by` and whose `text_column` values are one code point edit apart.

    `df` must be unique on `by` and `text_column`. Columns not in `by` are suffixed with `_a` for the string that
    sorts first and `_b` for the other. Two such strings become equal after deleting at most one character from
    each, so the deletion variants serve as the join key. The number of strings that can share a variant depends
    on the alphabet and string length, not on the row count.
    """
    # Deleting just past the end yields the original string.
    deletion_variant = expr(f"overlay({text_column}, '', _cut, 1)")
    variants = df.withColumn(
        "_cut", expr(f"explode(sequence(1, length({text_column}) + 1))")
    )
    variants = variants.withColumn("_rest", xxhash64(*by, deletion_variant)).drop(
        "_cut"
    )
    # Force a sort-merge join: Spark estimates an exploded table's size from its input and would broadcast far too much.
    candidates = add_column_suffix(variants, "_a", ["_rest"]).join(
        add_column_suffix(variants, "_b", ["_rest"]).hint("merge"), "_rest"
    )
    conditions = [f"{name}_a = {name}_b" for name in by]
    conditions += [
        f"{text_column}_a < {text_column}_b",
        f"levenshtein({text_column}_a, {text_column}_b, 1) = 1",
    ]
    pair_columns = (
        f"{name}_{side}" for name in df.columns if name not in by for side in "ab"
    )
    return (
        candidates.filter(" AND ".join(conditions))
        .selectExpr(*(f"{name}_a AS {name}" for name in by), *pair_columns)
        .distinct()
    )


def similar_set_pairs(
    memberships: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all pairs of sets with at least `min_size` members and a Jaccard similarity of at least `threshold`.

    `memberships` has one row per `key` (the set ID) and `member`. Each set must fit in a single row. Returns
    `key_a` < `key_b`, the number of `shared` members and the `similarity`.

    Uses prefix filtering, following Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search" (2007).
    Similar sets must share one of their rarest members, so only those are used as join keys and very common
    members generate no candidates. Identical sets are deduplicated before comparison. The result is exact.
    """
    memberships, membership_count = stage_with_count(
        memberships.select("key", "member")
    )
    hot = find_hot_keys(memberships, ["member"], row_count=membership_count)
    sets = staged(
        salted_join(
            memberships, memberships.groupBy("member").count(), ["member"], hot=hot
        )
        .groupBy("key")
        .agg(expr("sort_array(collect_list(struct(count, member))).member AS members"))
        .filter(f"size(members) >= {min_size}")
        .selectExpr(
            "key",
            "members",
            "size(members) AS size",
            "unhex(sha2(to_json(members), 256)) AS content",
        )
    )
    distinct_sets = sets.drop("key").dropDuplicates(["content"])
    candidates = _candidate_pairs(distinct_sets, threshold)
    for suffix in ("_a", "_b"):
        candidates = candidates.join(
            add_column_suffix(distinct_sets, suffix), f"content{suffix}"
        )
    overlaps = candidates.selectExpr(
        "content_a",
        "content_b",
        "size(array_intersect(members_a, members_b)) AS shared",
        "size_a + size_b AS sizes",
    )
    identical_pairs = distinct_sets.selectExpr(
        "content AS content_a",
        "content AS content_b",
        "size AS shared",
        "2 * size AS sizes",
    )
    pairs = overlaps.filter(
        f"shared * {threshold.denominator}L >= (sizes - shared) * {threshold.numerator}L"
    ).unionByName(identical_pairs)

    for suffix in ("_a", "_b"):
        pairs = block_join(
            add_column_suffix(sets.select("content", "key"), suffix),
            staged(pairs),
            [f"content{suffix}"],
        )
    return pairs.filter("content_a != content_b OR key_a < key_b").selectExpr(
        "least(key_a, key_b) AS key_a",
        "greatest(key_a, key_b) AS key_b",
        "CAST(shared AS BIGINT) AS shared",
        "shared / (sizes - shared) AS similarity",
    )


def _candidate_pairs(distinct_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs of a smaller (`_a`) and a larger (`_b`) set that pass the prefix and positional filters."""
    p, q = threshold.numerator, threshold.denominator

    def explode_prefix(overlap_ratio: Fraction) -> DataFrame:
        n = overlap_ratio.numerator
        d = overlap_ratio.denominator
        min_overlap = f"CAST(({n}L * size + {d - 1}) DIV {d} AS INT)"
        return distinct_sets.selectExpr(
            "content",
            "size",
            f"posexplode(slice(members, 1, size - {min_overlap} + 1)) AS (rank, member)",
        )

    smaller = add_column_suffix(
        explode_prefix(2 * threshold / (1 + threshold)), "_a", ["member"]
    )
    larger = add_column_suffix(explode_prefix(threshold), "_b", ["member"])
    return (
        block_join(larger, smaller, ["member"])
        .filter("size_a < size_b OR (size_a = size_b AND content_a < content_b)")
        .filter(
            f"least(size_a - rank_a, size_b - rank_b) * {p + q}L >= (size_a + size_b) * {p}L"
        )
        .select("content_a", "content_b")
        .distinct()
    )
