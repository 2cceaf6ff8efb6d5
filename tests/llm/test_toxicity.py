"""Tests for the toxicity classifier. All insults and their obfuscated spellings are synthetic."""

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
)
from tests.support.tables import create_df
from waystone.llm import queries
from waystone.llm.tables import read_corpus_table
from waystone.llm.toxic_features import FEATURES, text_features
from waystone.llm.toxic_lexicon import normalize_spellings
from waystone.llm.toxicity import ToxicityModel, fit_toxicity_model

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ("zorvat", "quixwort", "wretzling", "wretzkopf")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            generate_text(n, 40)
            + (f" you {INSULTS[n // 4 % 4]}" if n % 4 == 0 else ""),
        )
        for n in range(100, 500)
    ]
    labels = [(n, int(n % 4 == 0)) for n, _ in rows] + [
        (None, 1),
        (1, 0),
        (2, None),
        (6, 0),
        (6, 0),
        (9999, 1),
    ]
    return fit_toxicity_model(
        create_documents_df(spark, rows + EDGE_CASE_ROWS),
        create_df(spark, LABELS_SCHEMA, labels),
        trees=4,
    )


def test_normalizes_obfuscated_spellings():
    spellings, is_obfuscated = normalize_spellings(
        pa.array(["Z0rv@t!", "z.o.r.v.a.t", "zooorvat", "(Zorvat),", "1984", "..."])
    )
    assert spellings.to_pylist() == ["zorvat"] * 4 + ["1984", ""]
    assert is_obfuscated.to_pylist() == [True] * 3 + [False] * 3


def test_features_match_hand_computed_values():
    texts = pa.array(["you", "YOU old z0rvat wretzes!", None, "zorvat"])
    _, toxic_features, null_features, no_pronoun_features = text_features(
        texts, {"zorvat": 3.0, "wretz*": 2.0}
    )
    assert dict(zip(FEATURES, toxic_features)) == pytest.approx(
        {
            **{
                "word_weight": 3,
                "stem_weight": 2,
                "strongest_weight": 3,
                "word_density": 1 / 4,
                "stem_density": 1 / 4,
            },
            **{
                "peak_density": 2 / 100,
                "second_person_rate": 1 / 4,
                "second_person_proximity": 1 / 2,
            },
            **{
                "capital_rate": 3 / 20,
                "shouted_word_rate": 1 / 4,
                "punctuation_rate": 1 / 20,
            },
            **{
                "exclamation_rate": 1 / 4,
                "obfuscation_rate": 1 / 4,
                "obfuscated_hits": 1,
                "lexicon_weight": 5,
            },
        }
    )
    assert (
        not null_features.any()
        and no_pronoun_features[FEATURES.index("second_person_proximity")] == 0
    )


def test_detects_insults_when_obfuscated_inflected_or_at_end_of_long_text(spark, model):
    rows = [
        (1, generate_text(1, 30) + " you Z0rv@t!"),
        (2, "you wretzface"),
        (3, generate_text(3, 90_000) + " you quixwort"),
    ]
    scored_df = model.score(
        create_documents_df(spark, [*rows, (4, generate_text(4, 30))])
    )
    assert dict(scored_df.select("doc_id", "predicted").collect()) == {
        1: 1,
        2: 1,
        3: 1,
        4: 0,
    }


def test_edge_case_rows_are_non_toxic_and_preserve_columns(
    model, odd_documents, no_documents
):
    scored_rows = model.score(odd_documents).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < 0.5 for row in scored_rows
    )
    assert {
        row[name]
        for row in scored_rows
        for name in CONFLICTING_COLUMN_NAMES
        if name != "score"
    } == {"extra"}
    assert model.drop_toxic(odd_documents).collect() == odd_documents.collect()
    assert model.score(no_documents).collect() == []


def test_model_save_load_round_trip(spark, model, tmp_path):
    documents_df = create_documents_df(
        spark, [(1, "you z0rvat"), (2, generate_text(2, 30)), (3, None)]
    )
    model.save(spark, f"{tmp_path}/fitted")
    assert (
        ToxicityModel.load(spark, f"{tmp_path}/fitted").score(documents_df).collect()
        == model.score(documents_df).collect()
    )
    ToxicityModel(0.25).save(spark, f"{tmp_path}/constant")
    assert ToxicityModel.load(spark, f"{tmp_path}/constant") == ToxicityModel(0.25)


@pytest.mark.parametrize(
    "labels, score", [([], 0), ([(4, 0), (5, 0)], 0), ([(4, 1)], 1)]
)
def test_single_class_labels_produce_constant_score(
    spark, odd_documents, labels, score
):
    scored_df = fit_toxicity_model(
        odd_documents, create_df(spark, LABELS_SCHEMA, labels)
    ).score(odd_documents)
    assert {row.score for row in scored_df.collect()} == {score}


def test_held_out_accuracy_and_brier_score_meet_thresholds(spark, sample_dir):
    scores_df = queries.toxicity_scores(spark, sample_dir).where("held_out")
    held_out = scores_df.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    ).toPandas()
    assert (held_out.predicted == held_out.toxic).mean() > 0.95
    assert ((held_out.score - held_out.toxic) ** 2).mean() < held_out.toxic.var() / 2
