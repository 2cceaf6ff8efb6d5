"""Synthetic documents and helpers for the corpus tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.plans import get_formatted_plan
from tests.support.tables import create_df

# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row document fingerprint lines removed count score features probability vote leaf budget epoch tokens block part"
    " key rank _part _salt a.b"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate text from random words of two to four syllables."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(10, vocabulary) for _ in range(num_words))
    syllables = "ba ce di fo gu ha ke li mo nu".split()
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\x0b\x0c"),
    (4, "One"),
    (5, "ÄÖ İstanbul ΟΔΟΣ é ́x a b 漢字 😀 it's <|endoftext|> 12 \x00 \x1c end"),
    (6, generate_text(1, 60)),
    (6, generate_text(1, 60)),
    (6, generate_text(2, 60)),
    (None, generate_text(3, 30)),
    (None, None),
    (-7, generate_text(4, 70_000)),
    (2**62, generate_text(1, 60).upper()),
]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with each column in `CONFLICTING_COLUMN_NAMES` set to 'extra'."""
    df = create_df(spark, "doc_id bigint, text string", rows)
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def has_python_stage(df: DataFrame) -> bool:
    """Return whether the query plan contains an operator that runs Python on the executors."""
    return any(
        operator in get_formatted_plan(df)
        for operator in ("EvalPython", "InPandas", "InArrow")
    )
