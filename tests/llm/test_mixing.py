import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr

from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS, has_python_stage
from tests.support.comparing import to_sorted_rows
from tests.support.tables import create_df
from waystone.llm import mixing, queries
from waystone.llm.mixing import MixLevel, Recipe, leaf_budgets, mix_sources

LEVELS = (
    MixLevel("domain", {"banned": 0}),
    MixLevel("lang", {"en": 3}),
    MixLevel("source"),
)
AVAILABLE_TOKENS = {
    "web/en/a": 1000,
    "web/en/b": 10,
    "web/de/a": 1000,
    "book/en/c": 20,
    "book/de/c": 130,
    "banned/en/d": 999,
}


@pytest.mark.parametrize(
    "total, max_epochs, expected",
    [
        (32, 1, [6, 6, 4, 12, 4]),
        (200, 1, [65, 10, 25, 20, 80]),
        (200, 2, [55, 20, 25, 40, 60]),
        (550, 1, [290, 10, 100, 20, 130]),
        (9999, 1, [1000, 10, 1000, 20, 130]),
    ],
)
def test_unused_budget_is_redistributed_to_siblings_first(
    spark, total, max_epochs, expected
):
    leaves_df = create_df(
        spark,
        "leaf array<string>, supply bigint",
        [(path.split("/"), n) for path, n in AVAILABLE_TOKENS.items()],
    )
    budgets = leaf_budgets(
        leaves_df, Recipe(LEVELS, total_tokens=total, max_epochs=max_epochs)
    ).collect()
    assert {"/".join(leaf): budget for leaf, budget in budgets} == dict(
        zip(AVAILABLE_TOKENS, expected)
    )


@pytest.mark.parametrize("max_broadcast_bytes", [mixing.MAX_BROADCAST_BYTES, 0])
def test_per_leaf_sampling_matches_sequential_reference(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    choice = random.Random(0).choice
    rows = [
        (
            n,
            choice("xxy"),
            choice(["en", "de", None]),
            choice("aaaaaab"),
            choice([0, 1, 5, 80]),
        )
        for n in range(900)
    ]
    docs = create_df(
        spark,
        "doc_id bigint, domain string, lang string, source string, size int",
        rows,
    ).repartition(5)
    mixed_df = mix_sources(
        docs, Recipe(LEVELS, share=1.1, max_epochs=3, seed=7), col("size")
    )
    mixed_rows = mixed_df.collect()
    remaining_budget = Counter({tuple(row.leaf): row.leaf_budget for row in mixed_rows})
    assert remaining_budget.total() == round(
        1.1 * sum(row[-1] for row in rows)
    ) and not has_python_stage(mixed_df)

    expected = set()
    epochs_df = docs.filter("size > 0").withColumn(
        "epoch", expr("explode(sequence(0L, 2L))")
    )
    for row in epochs_df.orderBy(
        "epoch", expr("xxhash64(7L, epoch, doc_id)")
    ).collect():
        if remaining_budget[row[1:4]] > 0:
            remaining_budget[row[1:4]] -= row.size
            expected.add((row.doc_id, row.epoch))
    assert sorted((row.doc_id, row.epoch) for row in mixed_rows if row.size) == sorted(
        expected
    )


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    config = Recipe([MixLevel("key")], share=2, max_epochs=2)
    mixed_rows = mix_sources(odd_documents, config).collect()
    assert Counter((*row[:2], row.epoch) for row in mixed_rows) == Counter(
        (*row, e) for row in EDGE_CASE_ROWS for e in (0, 1)
    )
    assert {
        row[name]
        for row in mixed_rows
        for name in CONFLICTING_COLUMN_NAMES
        if name not in ("leaf", "epoch")
    } == {"extra"}
    assert mix_sources(no_documents, config).count() == 0


def test_domain_shares_approximate_target_weights_on_sample_data(spark, sample_dir):
    mixed_df = queries.training_mix(spark, sample_dir)
    tokens_by_domain = dict(
        to_sorted_rows(mixed_df.groupBy(col("leaf")[0]).sum("n_tokens"))
    )
    shares = {
        domain: count / sum(tokens_by_domain.values())
        for domain, count in tokens_by_domain.items()
    }
    assert shares == pytest.approx(queries.MIX_LEVELS[0].weights, abs=0.03)
