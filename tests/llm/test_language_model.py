import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support.plans import get_formatted_plan
from waystone.llm import compact, queries
from waystone.llm.language_model import score_documents


def reference_scores(rows, is_training_doc, order, prior):
    """Compute interpolated n-gram scores token by token, using None as each document's start and end marker."""
    padded_docs = [
        (doc_id, [None, *(text or "").encode().lower().split(), None])
        for doc_id, text in rows
    ]
    ngram_counts = Counter()
    context_counts = Counter()
    for doc_id, tokens in padded_docs:
        for end in range(1, len(tokens)) if is_training_doc(doc_id) else ():
            for start in range(max(0, end - order + 1), end + 1):
                ngram_counts[tuple(tokens[start : end + 1])] += 1
                context_counts[tuple(tokens[start:end])] += 1
    smoothed_total = context_counts[()] + 0.5 * (
        sum(len(ngram) == 1 for ngram in ngram_counts) + 1
    )

    def probability(ngram):
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 0.5) / smoothed_total
        return (ngram_counts[ngram] + prior * probability(ngram[1:])) / (
            context_counts[ngram[:-1]] + prior
        )

    for doc_id, tokens in padded_docs:
        windows = [
            tuple(tokens[max(0, end - order + 1) : end + 1])
            for end in range(1, len(tokens))
        ]
        n_known = sum(ngram_counts[window[-1:]] > 0 for window in windows)
        base_score = sum(math.log10(probability(window[-1:])) for window in windows)
        yield doc_id, len(windows), n_known, context_counts[()], base_score, sum(
            math.log10(probability(w)) for w in windows
        )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_across_blocks_and_shards(spark, order):
    rows = EDGE_CASE_ROWS + [
        (100 + seed, generate_text(seed, seed * 13 % 700, vocabulary=16))
        for seed in range(60)
    ]
    train_filter = col("doc_id") % 3 != 0
    scores_df = score_documents(
        create_documents_df(spark, rows),
        train_filter,
        order,
        3.0,
        block_bytes=9000,
        ngrams_per_shard=20_000,
    )
    actual = scores_df.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    ).collect()
    expected = reference_scores(
        rows, lambda doc_id: doc_id is not None and doc_id % 3 != 0, order, 3.0
    )
    sorted_results = (
        sorted(map(tuple, result), key=lambda row: (str(row[0]), row[-1]))
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert actual_row[:4] == expected_row[:4] and actual_row[4:] == pytest.approx(
            expected_row[4:], rel=1e-9
        )


def test_shuffles_counts_but_not_document_blocks(odd_documents):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput (.*)",
        get_formatted_plan(score_documents(odd_documents, lit(True))),
    )
    assert len(shuffle_inputs) == 1 and "totals" in shuffle_inputs[0]


def test_log_probabilities_are_zero_without_training_rows(odd_documents, no_documents):
    scores_df = score_documents(odd_documents, lit(False)).select(
        "n_known", "train_tokens", "base_score", "score"
    )
    assert scores_df.collect() == [(0, 0, 0.0, 0.0)] * len(EDGE_CASE_ROWS)
    assert score_documents(no_documents, lit(True)).count() == 0


def test_ngram_model_beats_unigram_baseline_on_held_out_data(spark, sample_dir):
    held_out = (
        queries.language_model_scores(spark, sample_dir).where("held_out").toPandas()
    )
    assert 150 < len(held_out) < 250
    assert held_out.base_score.sum() < held_out.score.sum() < 0


@given(
    st.lists(st.lists(st.integers(0, 2**63 - 1), min_size=1).map(sorted), min_size=1)
)
def test_delta_varint_encoding_round_trips(messages):
    values = np.array(sum(messages, []), np.int64)
    sizes = np.array([len(message) for message in messages])
    encoded = compact.encode_varint_messages(compact.delta_encode(values, sizes), sizes)
    decoded = compact.delta_decode(
        compact.decode_varint_messages(encoded[::-1]), sizes[::-1]
    )
    assert decoded.tolist() == sum(messages[::-1], [])
