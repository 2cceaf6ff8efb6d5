"""Tests for the corpus pipeline. The documents and the toxic word are synthetic."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import expr, length

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
)
from tests.support.tables import create_df
from waystone.sources.scratch import staged

CLEAN_TEXTS = {doc_id: generate_text(doc_id, 60) for doc_id in range(100, 300)}
TOXIC_TEXTS = {
    doc_id: generate_text(doc_id, 60) + " zorvat" for doc_id in range(300, 350)
}
DUPLICATE_TEXTS = {
    400: CLEAN_TEXTS[100],
    401: f"Own line\n{CLEAN_TEXTS[101]}",
    402: generate_text(402, 3000),
    403: generate_text(402, 3000) + " more",
}


def write_documents(spark, data_dir, rows):
    metadata_cols = {
        "lang": expr("IF(doc_id > 110, 'en', NULL)"),
        "source": expr("concat('src', doc_id % 7)"),
    }
    docs = create_documents_df(spark, rows).withColumns(
        {**metadata_cols, "n_chars": length("text").cast("bigint")}
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id in TOXIC_TEXTS)) for doc_id, _ in rows[::2]]
    create_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, tokenizer_dir):
    docs = input_df = write_documents(
        spark,
        tmp_path,
        [*EDGE_CASE_ROWS, *(CLEAN_TEXTS | TOXIC_TEXTS | DUPLICATE_TEXTS).items()],
    )
    texts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, str(tmp_path)))
        rows = docs.collect()
        assert docs.dtypes == input_df.dtypes
        assert {row[column] for row in rows for column in CONFLICTING_COLUMN_NAMES} == {
            "extra"
        }
        assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)
        texts_by_stage[name] = {
            row.doc_id: row.text for row in rows if row.doc_id in range(100, 500)
        }

    assert texts_by_stage["toxicity"] == CLEAN_TEXTS | DUPLICATE_TEXTS
    assert texts_by_stage["line_dedup"] == CLEAN_TEXTS | DUPLICATE_TEXTS | {
        400: "",
        401: "Own line",
    }
    assert texts_by_stage["simhash_near_dedup"] == CLEAN_TEXTS | {
        401: "Own line",
        402: DUPLICATE_TEXTS[402],
    }
    assert (
        texts_by_stage["mixing"].items() <= texts_by_stage["simhash_near_dedup"].items()
    )
    pieces_df = corpus_pipeline.pack(spark, docs, str(tmp_path))
    assert pieces_df.filter("start = 0").count() == docs.count()


@pytest.mark.usefixtures("tokenizer_dir")
def test_empty_input_produces_empty_output(spark, tmp_path):
    write_documents(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    write_documents(spark, tmp_path, list(CLEAN_TEXTS.items()))
    started_stages = []

    def publish(**conditions):
        def make_filter_stage(name):
            return lambda spark, docs, sf_dir: started_stages.append(
                name
            ) or docs.filter(conditions[name])

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, make_filter_stage(name)) for name in conditions],
        )
        results = corpus_pipeline.publish(spark, str(tmp_path), f"{tmp_path}/output")
        return {name: df.count() for name, df in results.items()}

    with pytest.raises(SparkRuntimeException, match="stopped"):
        publish(
            even="doc_id % 2 = 0",
            early="IF(doc_id < 120, true, raise_error('stopped'))",
        )
    for _ in range(2):
        assert publish(even="doc_id % 2 = 0", early="doc_id < 120") == {
            "even": 100,
            "early": 10,
        }
    assert started_stages == ["even", "early", "early"]
