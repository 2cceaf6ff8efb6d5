"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages except the last
preserve the input columns. Handling of nulls, duplicates and very long texts is documented on the operator that
each stage calls. Every stage returns an empty result for empty input.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

The job saves each stage's output. If it is interrupted, the same command resumes after the last completed stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from waystone.llm import line_dedup, mixing, packing, queries, simhash
from waystone.llm.tables import read_corpus_table, unwrap_rows, wrap_rows
from waystone.session import build_session
from waystone.sources.published import VersionedTable
from waystone.sources.scratch import release_staged, staged

# Use a single epoch so that mixing does not reintroduce duplicates after the deduplication stages.
SINGLE_EPOCH_MIX = mixing.Recipe(queries.MIX_LEVELS, share=0.8, max_epochs=1, seed=1)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the data directory's labels."""
    return queries.toxicity_model(spark, sf_dir).drop_toxic(docs)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate runs of lines and recompute `n_chars`. Duplicates below the minimum run length are kept."""
    deduped_df = line_dedup.delete_repeated_runs(
        _select_columns(docs, "doc_id", "text")
    )
    return unwrap_rows(
        deduped_df, text=col("text"), n_chars=length("text").cast("bigint")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash group. All empty documents are in one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to 80% of the tokens, dropping from the sources that most exceed their target weights."""
    return unwrap_rows(
        mixing.mix_sources(
            _select_columns(docs, "doc_id", "text", "lang", "source"), SINGLE_EPOCH_MIX
        )
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids` and its position in a 4,096-token sequence."""
    return packing.explode_pieces(
        packing.pack_documents(docs, queries.load_document_encoder())
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        staged_df = staged(stage(spark, docs, sf_dir))
        release_staged(docs)
        docs = staged_df
    return docs


def publish(spark: SparkSession, sf_dir: str, output_dir: str) -> dict[str, DataFrame]:
    """Like `run`, but save each stage's output as a table under `output_dir` and return the outputs by stage name.

    Stages with a complete table are skipped, so an output directory is valid for only one snapshot of one input
    directory. Once a stage runs, all downstream stages are recomputed.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    results = {}
    is_stale = False
    for name, stage in STAGES:
        table = VersionedTable(spark, f"{output_dir}/{name}")
        if is_stale := is_stale or not table.exists():
            table.replace(stage(spark, docs, sf_dir))
        docs = results[name] = table.read()
    return results


def _select_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Expose only the named columns to an operator, so that its output columns cannot overwrite the others."""
    return wrap_rows(docs, **{name: col(name) for name in names})


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output",
        help="the folder for the stages' tables; the packed pieces go to packing/",
    )
    arguments = parser.parse_args()
    for stage_name, result in publish(
        build_session(), arguments.data, arguments.output
    ).items():
        print(f"{stage_name}: {result.count():,} rows")
