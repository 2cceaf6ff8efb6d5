"""Tests for the CLI. All documents, labels and chat turns are synthetic."""

import json

import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import generate_text
from tests.support.comparing import to_sorted_rows
from tests.support.tables import create_df
from waystone.llm.cli import main

TEXTS = {
    1: generate_text(1, 60),
    2: generate_text(1, 60),
    3: "SPDX-License-Identifier: MIT",
}


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """Write an input table with every column that the commands read, and return its path."""
    path = f"{tmp_path_factory.mktemp('input')}/table"
    create_df(spark, "doc_id bigint, text string", TEXTS.items()).selectExpr(
        "*",
        *(
            "concat('file', doc_id) AS path",
            "IF(doc_id = 3, 'code', 'web') AS source",
            "1 AS toxic",
        ),
        *("7L AS conv_id", "doc_id AS turn", "IF(doc_id = 3, 'Al', 'Bo') AS role"),
        *("doc_id AS vec_id", "array(doc_id / 1024) AS embedding"),
    ).coalesce(1).write.parquet(path)
    return path


@pytest.mark.parametrize(
    "command, shown, expected",
    [
        (["score-fluency", "--train-where", "source = 'code'"], "n_known", [1, 1, 3]),
        (["rotate-chats", "--max-turns", "2"], "speaker || part", ["Al1", "Bo0"]),
        (["delete-repeated-lines"], "removed_lines", [0, 0, 1]),
        (["drop-near-duplicates"], "doc_id", [1, 3]),
        (["fingerprint"], "count(DISTINCT fingerprint)", [2]),
        (["scan-licenses"], "license", ["MIT", None, None]),
    ],
)
def test_command_writes_operator_output(
    spark, table, tmp_path, command, shown, expected
):
    main([*command, table, f"{tmp_path}/output"])
    assert [
        value
        for (value,) in to_sorted_rows(
            spark.read.parquet(f"{tmp_path}/output").selectExpr(shown)
        )
    ] == expected


def test_pack_writes_fixed_length_sequences(spark, table, tmp_path, tokenizer_dir):
    tokenizer_args = [
        "--tokenizer",
        f"{tokenizer_dir}/byte_bpe_50k.json",
        "--end-id",
        "50256",
    ]
    main(["pack", table, f"{tmp_path}/output", *tokenizer_args, "--capacity", "64"])
    assert {
        len(row.ids) for row in spark.read.parquet(f"{tmp_path}/output").collect()
    } == {4 * 64}


def test_mix_applies_config_file(spark, table, tmp_path):
    config_path = tmp_path / "recipe.json"
    config_path.write_text(
        json.dumps(
            {"levels": [{"column": "source", "weights": {"web": 0}}], "max_epochs": 2}
        )
    )
    main(["mix", table, f"{tmp_path}/output", "--recipe", str(config_path)])
    assert to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/output"), "doc_id", "epoch"
    ) == [(3, 0), (3, 1)]


def test_commands_load_saved_model_and_index(spark, table, tmp_path):
    main(["fit-toxicity", table, f"{tmp_path}/model", "--labels", table])
    main(
        ["score-toxicity", table, f"{tmp_path}/scores", "--model", f"{tmp_path}/model"]
    )
    assert to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/scores"), "doc_id", "predicted"
    ) == [(1, 1), (2, 1), (3, 1)]
    main(["build-index", table, f"{tmp_path}/index"])
    main(
        [
            "search",
            table,
            f"{tmp_path}/found",
            "--index",
            f"{tmp_path}/index",
            "-k",
            "1",
            "--skip-own-id",
        ]
    )
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/found")) == [
        (1, 1, 3, 3),
        (2, 1, 3, 6),
        (3, 1, 2, 6),
    ]


def test_existing_output_directory_is_not_overwritten(spark, table):
    with pytest.raises(AnalysisException, match="already exists"):
        main(["fingerprint", table, table])
    assert spark.read.parquet(table).count() == len(TEXTS)
