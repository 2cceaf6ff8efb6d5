import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import coalesce, col, lit

from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from tests.support.tables import create_df
from waystone.llm.order_minhash import fingerprint_similarity, order_minhash


def estimate_similarities(spark, pairs, **minhash_kwargs):
    fingerprint_cols = (
        order_minhash(col(name), **minhash_kwargs).alias(name) for name in "ab"
    )
    fingerprints_df = create_df(spark, "a string, b string", pairs).select(
        *fingerprint_cols
    )
    return [
        row[0]
        for row in fingerprints_df.select(
            fingerprint_similarity(col("a"), col("b"))
        ).collect()
    ]


def collision_probability(a, b, k):
    """Return the fraction of pairs from the union of occurrence-indexed k-mers found in the same order in both texts."""

    def get_kmer_positions(text):
        occurrences, positions = Counter(), {}
        for start in range(len(text) - k + 1):
            occurrences[text[start : start + k]] += 1
            positions[text[start : start + k], occurrences[text[start : start + k]]] = (
                start
            )
        return positions

    pos_a = get_kmer_positions(a)
    pos_b = get_kmer_positions(b)
    num_concordant = sum(
        (pos_a[x] < pos_a[y]) == (pos_b[x] < pos_b[y])
        for x, y in combinations(pos_a.keys() & pos_b.keys(), 2)
    )
    return num_concordant / len(list(combinations(pos_a | pos_b, 2)))


def test_similarity_approximates_exact_collision_probability(spark):
    prefix = generate_text(1, 20)
    suffix = generate_text(2, 20)
    pairs = [
        (prefix + suffix, suffix + prefix),
        (prefix + suffix, prefix + generate_text(3, 20)),
        (prefix + suffix, prefix + "x" + suffix),
        (prefix, prefix * 2),
        ("a" * 90 + "b" * 10, "a" * 10 + "b" * 90),
    ]
    expected = [collision_probability(a, b, 4) for a, b in pairs]
    assert estimate_similarities(
        spark, pairs, kmer_chars=4, tuples=4000
    ) == pytest.approx(expected, abs=0.03)


def test_similarity_decreases_with_edit_rate(spark):
    text = generate_text(0, 500)
    rng = random.Random(0)
    variants = [
        "".join("#" if rng.random() < rate else char for char in text)
        for rate in (0, 0.005, 0.03, 0.5)
    ]
    no_edits, few_edits, some_edits, many_edits = estimate_similarities(
        spark, [(text, variant) for variant in variants]
    )
    assert 1 == no_edits > few_edits > some_edits > many_edits == 0


def test_suffix_of_very_long_text_affects_similarity(spark):
    prefix = generate_text(1, 150_000)
    (similarity,) = estimate_similarities(
        spark,
        [
            (
                prefix + generate_text(2, 100_000),
                prefix + generate_text(3, 100_000).upper(),
            )
        ],
    )
    assert 0 < similarity < 0.5


def test_edge_case_fingerprints_match_only_for_identical_texts(
    odd_documents, no_documents
):
    rows = odd_documents.select(
        coalesce("text", lit("")), order_minhash(col("text"))
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and {
        len(fingerprint) for _, fingerprint in rows
    } == {256}
    assert (
        len(set(rows))
        == len({text for text, _ in rows})
        == len({fingerprint for _, fingerprint in rows})
    )
    assert no_documents.select(order_minhash(col("text"))).collect() == []
