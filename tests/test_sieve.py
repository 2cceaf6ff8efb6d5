"""Tests for pre-filtering join input with a Bloom filter."""

import pytest

from tests.support.comparing import assert_same_rows
from waystone.operators import sieve


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = spark.range(20_000).filter(
        sieve.BloomFilter(spark.range(2000)).admits("id")
    )
    assert filtered_df.filter("id < 2000").count() == 2000
    assert filtered_df.count() < 2400


@pytest.mark.parametrize("max_words", [1, sieve.MAX_WORDS])
def test_sparse_lookup_matches_left_join_regardless_of_filter_saturation(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    df = spark.range(900).selectExpr("nullif(id % 300, 0) AS key", "id")
    lookup_df = spark.range(80).selectExpr("nullif(id % 40, 0) AS key", "id AS value")
    assert_same_rows(
        sieve.sparse_lookup(df, lookup_df, ["key"]), df.join(lookup_df, "key", "left")
    )
