"""Corpus jobs configured with production parameters. Each takes a Spark session and a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from waystone.llm.chat import rotate_perspectives
from waystone.llm.language_model import score_documents
from waystone.llm.line_dedup import delete_repeated_runs
from waystone.llm.mixing import MixLevel, Recipe, mix_sources
from waystone.llm.packing import pack_documents, explode_pieces
from waystone.llm.simhash import near_duplicate_groups
from waystone.llm.tables import in_fold, read_corpus_table
from waystone.llm.tokenizing import DocumentEncoder
from waystone.llm.toxicity import ToxicityModel, fit_toxicity_model
from waystone.llm.vector_search import VectorIndex, to_fixed_point

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
# The fold (a fifth of the documents) that each model holds out from training for evaluation.
LANGUAGE_MODEL_TEST_FOLD = 1
TOXICITY_TEST_FOLD = 0
# Every hundredth embedding is used as a query for its ten nearest neighbours.
QUERY_ID_STEP = 100
NEIGHBOURS = 10

# Target weights for the training mix. Sources that are not assigned a domain count as web text.
SOURCE_DOMAINS = {
    "src1": "books",
    "src2": "books",
    "src3": "books",
    "src4": "science",
    "src5": "science",
}
MIX_LEVELS = (
    MixLevel(
        "source",
        {"web": 0.6, "books": 0.25, "science": 0.15},
        groups=SOURCE_DOMAINS,
        other_group="web",
    ),
    MixLevel(
        "lang", {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15}, default_weight=0.05
    ),
    MixLevel("source"),
)
TRAINING_MIX = Recipe(MIX_LEVELS, share=1.0, max_epochs=2, seed=1)


def load_document_encoder(tokenizer_dir: str | None = None) -> DocumentEncoder:
    """Load the production tokenizer from `tokenizer_dir`, defaulting to the `TOKENIZER_DIR` environment variable."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return DocumentEncoder(path, END_OF_DOCUMENT_ID, by_word=True)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents in `data_dir`, excluding the test fold."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold(TOXICITY_TEST_FOLD)
    )
    return fit_toxicity_model(read_corpus_table(spark, data_dir, "documents"), labels)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and token id checksum."""
    return explode_pieces(
        pack_documents(
            read_corpus_table(spark, data_dir, "documents"), load_document_encoder()
        )
    ).drop("ids")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained without the test fold."""
    scores = score_documents(
        _read_documents(spark, data_dir), trains=~in_fold(LANGUAGE_MODEL_TEST_FOLD)
    )
    return scores.selectExpr(
        "doc_id",
        "NOT trains AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render and mask each conversation once per participant."""
    return rotate_perspectives(read_corpus_table(spark, data_dir, "conversations"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines seen earlier in the corpus from each document and report their positions."""
    documents = delete_repeated_runs(read_corpus_table(spark, data_dir, "documents"))
    return documents.withColumn("n_chars", length("text").cast("bigint"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(_read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being labelled toxic."""
    scores = toxicity_model(spark, data_dir).score(_read_documents(spark, data_dir))
    return scores.select(
        "doc_id", in_fold(TOXICITY_TEST_FOLD).alias("held_out"), "score", "predicted"
    )


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the target weights, with the same token budget and at most two epochs per source."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"), TRAINING_MIX)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten neighbours of every hundredth embedding by fixed-point inner product, excluding itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", to_fixed_point(col("embedding")).alias("vector")
    )
    queries = vectors.filter(col("vec_id") % QUERY_ID_STEP == 0)
    return VectorIndex.build(vectors).search(queries, NEIGHBOURS, skip_own_id=True)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents", spread=True)
