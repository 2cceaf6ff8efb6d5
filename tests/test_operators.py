"""Test merge, graph, ranking and join operators against hand-computed and brute-force results."""

import itertools
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support.comparing import assert_same_rows, to_sorted_rows
from tests.support.plans import measure_task_skew
from tests.support.tables import create_df
from waystone.operators.components import connected_components, ancestor_depths
from waystone.operators.merge import (
    DuplicateKeyError,
    deduplicate_by_key,
    upsert_always,
    upsert_changed,
)
from waystone.operators.ordering import with_sequence_numbers, with_row_numbers
from waystone.operators.similarity import one_edit_pairs, similar_set_pairs
from waystone.operators.skew import (
    block_join,
    find_hot_keys,
    salted_join,
    column_salted_join,
)
from waystone.sources.scratch import staged

VERSIONED_SCHEMA = "key string, version int, created string, payload string"


def test_upsert_changed(spark):
    target_rows = [
        (key, 2, "first", "old")
        for key in ("alone", "newer", "older", "same", "unstamped", None)
    ]
    target_rows.append(("blocked", None, "first", "old"))
    batch_versions = {
        "new": 1,
        "newer": 3,
        "older": 1,
        "same": 2,
        "unstamped": None,
        "blocked": 3,
        None: 3,
    }
    batch = create_df(
        spark,
        VERSIONED_SCHEMA,
        [(key, version, "reset", None) for key, version in batch_versions.items()],
    )
    assert to_sorted_rows(
        upsert_changed(
            create_df(spark, VERSIONED_SCHEMA, target_rows),
            batch,
            "key",
            "version",
            ["created"],
        )
    ) == [
        ("alone", 2, "first", "old", "untouched"),
        ("blocked", None, "first", "old", "unchanged"),
        ("new", 1, "reset", None, "inserted"),
        ("newer", 3, "first", None, "updated"),
        ("older", 1, "first", None, "updated"),
        ("same", 2, "first", "old", "unchanged"),
        ("unstamped", 2, "first", "old", "unchanged"),
        (None, 2, "first", "old", "untouched"),
        (None, 3, "reset", None, "inserted"),
    ]


def test_upsert_always_preserves_duplicates_and_never_matches_null_keys(spark):
    target = create_df(
        spark, "key int, value string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    batch = create_df(
        spark, "key int, value string", [(1, None), (3, "e"), (None, "f"), (None, "f")]
    )
    expected = [
        (1, None),
        (1, None),
        (2, "c"),
        (3, "e"),
        (None, "d"),
        (None, "f"),
        (None, "f"),
    ]
    assert to_sorted_rows(upsert_always(target, batch, "key")) == expected


def test_upsert_rejects_batch_with_duplicate_keys(spark):
    batch = create_df(spark, VERSIONED_SCHEMA, [("a", 1, "", ""), ("a", 2, "", "")])
    with pytest.raises(DuplicateKeyError):
        upsert_changed(batch.limit(0), batch, "key", "version")
    with pytest.raises(DuplicateKeyError):
        upsert_always(batch.limit(0), batch, "key")


def test_deduplicate_by_key_keeps_whole_rows_and_ranks_nulls_lowest(spark):
    rows = [
        ("a", None, "z", "x"),
        ("a", 1, "b", None),
        ("a", 1, "a", "y"),
        ("b", None, None, "x"),
    ]
    deduplicated = deduplicate_by_key(
        create_df(spark, VERSIONED_SCHEMA, rows), ["key"], ["version", "created"]
    )
    assert to_sorted_rows(deduplicated) == [("a", 1, "b", None), ("b", None, None, "x")]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_joins_match_unsalted_join(strained_spark, how):
    rows = [([1, 1, 1, None, 2, i][i % 6], i // 2) for i in range(90)]
    skewed = create_df(strained_spark, "key int, value int", rows)
    lookup = create_df(
        strained_spark,
        "key int, label string",
        [(1, "a"), (1, "b"), (5, "c"), (None, "d")],
    )
    assert_same_rows(
        salted_join(skewed, lookup, ["key"], how), skewed.join(lookup, "key", how)
    )
    assert_same_rows(
        column_salted_join(skewed, lookup, ["key"], "value", how),
        skewed.join(lookup, "key", how),
    )


def test_salting_distributes_hot_key_across_partitions(strained_spark):
    skewed = create_df(
        strained_spark, "key int, value int", [(1, i) for i in range(300)]
    )
    joined = salted_join(skewed, skewed.groupBy("key").count(), ["key"])
    assert (
        max(size for _, size in joined.groupBy(spark_partition_id()).count().collect())
        < 200
    )


def test_salting_distributes_duplicate_rows_across_partitions(measured_spark):
    duplicates = staged(
        measured_spark.range(2_000_000, numPartitions=1).selectExpr(
            "1 AS key", "'same' AS value"
        )
    )
    row_count, max_task_share = measure_task_skew(
        salted_join(duplicates, create_df(measured_spark, "key int", [(1,)]), ["key"])
    )
    assert row_count == 2_000_000 and max_task_share < 0.5


@pytest.mark.parametrize("sizes", [(20_000, 100), (100, 20_000), (2000, 2000)])
def test_block_join_splits_blocks_skewed_on_either_side(measured_spark, sizes):
    left, right = (
        staged(measured_spark.range(n).selectExpr("1 AS key", f"id AS id{i}"))
        for i, n in enumerate(sizes)
    )
    row_count, max_task_share = measure_task_skew(block_join(left, right, ["key"]))
    assert row_count == sizes[0] * sizes[1] and max_task_share < 0.5


def test_find_hot_keys_does_not_truncate_results(strained_spark):
    assert (
        find_hot_keys(
            strained_spark.range(25_001).selectExpr("id DIV 5 AS key"), ["key"]
        ).count
        == 5000
    )


def test_row_numbers_are_consecutive_across_partitions(strained_spark):
    values = random.Random(1).sample(range(1000), 200)
    numbered, total = with_row_numbers(
        create_df(strained_spark, "value int", zip(values)), ["value"], "number"
    )
    assert total == 200
    assert to_sorted_rows(numbered, "number", "value") == list(
        enumerate(sorted(values), 1)
    )


def test_sequence_numbers_are_correct_for_hot_and_regular_keys(any_spark):
    lengths = {"hot": 40, "also hot": 9, "pair": 2, "single": 1}
    rows = [(key, -step) for key, length in lengths.items() for step in range(length)]
    expected = [
        (key, value, lengths[key] + value, lengths[key], value + 1 if value else None)
        for key, value in rows
    ]
    sequenced = with_sequence_numbers(
        create_df(any_spark, "key string, value int", rows),
        ["key"],
        ["value"],
        ["value"],
    )
    assert to_sorted_rows(
        sequenced, "key", "value", "sequence_no", "sequence_length", "next_value"
    ) == sorted(expected)


def test_connected_components_of_chain_star_cycle_and_self_loop(any_spark):
    chain = random.Random(2).sample(range(70), 70)
    edges = [
        *itertools.pairwise(chain),
        *((100, leaf) for leaf in range(101, 140)),
        (200, 201),
        (201, 202),
        (202, 200),
    ]
    edges += [(201, 200), (300, 300)]
    members = defaultdict(list)
    for node, component in to_sorted_rows(
        connected_components(create_df(any_spark, "a int, b int", edges))
    ):
        members[component].append(node)
    assert sorted(members.values()) == [
        list(range(70)),
        list(range(100, 140)),
        [200, 201, 202],
        [300],
    ]
    assert all(component in nodes for component, nodes in members.items())


def test_ancestor_depths_uses_longest_path_and_rejects_cycles(spark):
    parents = create_df(
        spark, "node int, parent int", [(1, 0), (2, 1), (3, 2), (3, 10), (11, 10)]
    )
    assert to_sorted_rows(ancestor_depths(parents)) == [(1, 1), (2, 2), (3, 3), (11, 1)]
    with pytest.raises(ValueError, match="cycle"):
        ancestor_depths(create_df(spark, "node int, parent int", [(1, 2), (2, 1)]))


def test_one_edit_pairs_match_brute_force(spark):
    def is_one_edit(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    texts = [
        "".join(letters)
        for length in range(5)
        for letters in itertools.product("aż🕯", repeat=length)
    ]
    rows = [(len(text) % 3 // 2, text) for text in texts]
    expected = sorted(
        (scope_a, a, b)
        for scope_a, a in rows
        for scope_b, b in rows
        if scope_a == scope_b and a < b and is_one_edit(a, b)
    )
    assert (
        to_sorted_rows(
            one_edit_pairs(
                create_df(spark, "scope int, text string", rows), "text", ["scope"]
            )
        )
        == expected
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(3, 10)])
def test_similar_set_pairs_match_brute_force_jaccard(any_spark, threshold):
    rng = random.Random(3)
    sets = [
        set(rng.choices(range(14), range(14, 0, -1), k=rng.randrange(1, 12)))
        for _ in range(90)
    ]
    sets += sets[:10]
    expected = [
        (i, j, len(a & b))
        for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2)
        if Fraction(len(a & b), len(a | b)) >= threshold
    ]
    memberships = create_df(
        any_spark,
        "key int, member int",
        [(key, member) for key, members in enumerate(sets) for member in members],
    )
    assert (
        to_sorted_rows(
            similar_set_pairs(memberships, threshold), "key_a", "key_b", "shared"
        )
        == expected
    )
