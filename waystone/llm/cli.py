"""Each corpus operator as a command that reads a Parquet table and writes to a new folder."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from waystone.llm import (
    chat,
    language_model,
    licenses,
    line_dedup,
    mixing,
    packing,
    simhash,
)
from waystone.llm.order_minhash import order_minhash
from waystone.llm.tokenizing import DocumentEncoder
from waystone.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity_model
from waystone.llm.vector_search import VectorIndex, to_fixed_point
from waystone.session import build_session


def pack(documents: DataFrame, options: Namespace) -> None:
    """Tokenize documents and pack them into padded training sequences."""
    encoder = DocumentEncoder(
        options.tokenizer, options.end_id, by_word=options.by_word
    )
    sequences = packing.pack_documents(
        documents, encoder, packing.HarmonicClasses(options.capacity)
    )
    packing.pad_sequences(sequences, options.pad_id, options.capacity).write.parquet(
        options.output
    )


def score_fluency(documents: DataFrame, options: Namespace) -> None:
    """Score documents with an n-gram model of the corpus."""
    language_model.score_documents(
        documents, expr(options.train_where), options.order
    ).write.parquet(options.output)


def rotate_chats(turns: DataFrame, options: Namespace) -> None:
    """Render each conversation as one masked example per speaker."""
    chat.rotate_perspectives(turns, max_turns=options.max_turns).write.parquet(
        options.output
    )


def delete_repeated_lines(documents: DataFrame, options: Namespace) -> None:
    """Delete the runs of lines that came earlier in the corpus."""
    line_dedup.delete_repeated_runs(
        documents, options.min_lines, options.min_words
    ).write.parquet(options.output)


def drop_near_duplicates(documents: DataFrame, options: Namespace) -> None:
    """Keep the first document of each SimHash group."""
    simhash.drop_near_duplicates(
        documents, options.shingle_words, options.max_distance
    ).write.parquet(options.output)


def fingerprint(documents: DataFrame, options: Namespace) -> None:
    """Give each document a fingerprint that follows edit distance."""
    signature = order_minhash(col("text"), options.kmer_chars)
    documents.select("doc_id", signature.alias("fingerprint")).write.parquet(
        options.output
    )


def fit_toxicity(documents: DataFrame, options: Namespace) -> None:
    """Learn a toxicity model from labelled documents and save it."""
    spark = documents.sparkSession
    fit_toxicity_model(
        documents, spark.read.parquet(options.labels), options.max_examples
    ).save(spark, options.output)


def score_toxicity(documents: DataFrame, options: Namespace) -> None:
    """Score documents with a saved toxicity model."""
    model = ToxicityModel.load(documents.sparkSession, options.model)
    model.score(documents, options.threshold).write.parquet(options.output)


def scan_licenses(files: DataFrame, options: Namespace) -> None:
    """Find the licence of each file, given its doc_id, path and text."""
    licenses.scan_licenses(files, min_similarity=options.min_similarity).write.parquet(
        options.output
    )


def mix(documents: DataFrame, options: Namespace) -> None:
    """Select documents and epochs that meet a recipe's target weights."""
    recipe = mixing.Recipe.from_json(options.recipe.read_text(encoding="utf-8"))
    mixing.mix_sources(documents, recipe).write.parquet(options.output)


def build_index(embeddings: DataFrame, options: Namespace) -> None:
    """Index embeddings for exact search and save the index."""
    VectorIndex.build(_quantize_embeddings(embeddings), options.bits).save(
        options.output
    )


def search(embeddings: DataFrame, options: Namespace) -> None:
    """Find each embedding's highest inner products in a saved index."""
    index = VectorIndex.load(embeddings.sparkSession, options.index)
    index.search(
        _quantize_embeddings(embeddings), options.k, skip_own_id=options.skip_own_id
    ).write.parquet(options.output)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    options = _build_parser().parse_args(arguments)
    options.job(build_session(options.master).read.parquet(options.input), options)


def _quantize_embeddings(embeddings: DataFrame) -> DataFrame:
    return embeddings.select("vec_id", to_fixed_point(col("embedding")).alias("vector"))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="waystone.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(job: Callable[[DataFrame, Namespace], None]) -> Callable:
        """Add a job under its own name, and return the function that declares its options."""
        own = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        own.add_argument("input", help="a Parquet file or folder")
        own.add_argument("output", help="a folder that does not exist yet")
        own.set_defaults(job=job)
        return own.add_argument

    option = command(pack)
    option("--tokenizer", required=True, help="a file of the tokenizers library")
    option("--end-id", type=int, required=True, help="the id that ends each document")
    option("--pad-id", type=int, default=0, help="the id that fills a sequence up")
    option(
        "--capacity",
        type=int,
        default=packing.HarmonicClasses.capacity,
        help="the tokens of a sequence",
    )
    option(
        "--by-word",
        action="store_true",
        help="faster, for a tokenizer that never looks across white space",
    )

    option = command(score_fluency)
    option(
        "--train-where",
        default="true",
        help="a SQL condition for the rows to learn from",
    )
    option("--order", type=int, default=2, help="the words of the longest n-grams")

    option = command(rotate_chats)
    option(
        "--max-turns",
        type=int,
        help="cut longer conversations into parts that share no context; default: no cut",
    )

    option = command(delete_repeated_lines)
    option("--min-lines", type=int, default=3, help="a run of so many lines counts")
    option("--min-words", type=int, default=50, help="and so does one of so many words")

    option = command(drop_near_duplicates)
    option("--shingle-words", type=int, default=4, help="the words of a shingle")
    option(
        "--max-distance",
        type=int,
        default=4,
        help="the bits in which linked fingerprints may differ",
    )

    option = command(fingerprint)
    option("--kmer-chars", type=int, default=8, help="the code points of a k-mer")

    option = command(fit_toxicity)
    option("--labels", required=True, help="a Parquet table of doc_id and toxic")
    option(
        "--max-examples",
        type=int,
        default=20_000,
        help="the most labelled documents to learn from",
    )

    option = command(score_toxicity)
    option("--model", required=True, help="the output of fit-toxicity")
    option(
        "--threshold",
        type=float,
        default=THRESHOLD,
        help="the score from which a text is predicted toxic",
    )

    option = command(scan_licenses)
    option(
        "--min-similarity",
        type=float,
        default=0.6,
        help="the least cosine to a template that counts",
    )

    option = command(mix)
    option(
        "--recipe",
        type=Path,
        required=True,
        help="a local JSON file with the levels, weights and budget",
    )

    option = command(build_index)
    option("--bits", type=int, default=6, help="the bits that approximate a component")

    option = command(search)
    option("--index", required=True, help="the output of build-index")
    option("-k", type=int, default=10, help="the results per query")
    option(
        "--skip-own-id",
        action="store_true",
        help="never find the vector with the query's own id",
    )
    return parser
