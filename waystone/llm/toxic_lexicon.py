"""Learn a lexicon of abusive words and stems from labelled texts in any language."""

from __future__ import annotations

import re
from string import ascii_lowercase

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    length,
    lit,
    log,
    posexplode,
    row_number,
    transform,
    try_divide,
    when,
)

from waystone.llm.batches import TokenizedTexts, sizes_to_offsets, iter_text_slices

# Maps terms to weights. A term ending in `STEM_MARK` matches every word with that prefix.
Lexicon = dict[str, float]

STEM_MARK = "*"
STEM_LENGTHS = (4, 5, 6)
# A term must be at least this many times more likely in toxic texts than in clean ones.
MIN_LIFT = 20
# Minimum log-likelihood ratio (Dunning, 1993). About one term in 10,000 reaches it by chance.
MIN_EVIDENCE = 8
# Each toxic text contributes up to this many top words and top stems, within `MAX_WEIGHT_GAP` of the best of each.
NOMINATIONS = 4
MAX_WEIGHT_GAP = 1.0
SLICE_BYTES = 2_000_000

# Maps common leetspeak characters to letters and removes separators inserted to evade filters.
_DEOBFUSCATION_TABLE = str.maketrans("013457@$!", "oieastasi", ".-_*")
_EDGE_PUNCTUATION_PATTERN = r"^[^\pL\pN@$]+|[^\pL\pN$]+$"
_OBFUSCATION_PATTERN = "|".join(
    [
        r"\pL[013457@$!*]|[013457@$]\pL",
        r"^(\pL[.\-_]){2,}\pL$",
        *(letter * 3 for letter in ascii_lowercase),
    ]
)
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1{2,}")


def normalize_spellings(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Lowercase words, strip surrounding punctuation and deobfuscate. Return the words and an obfuscation mask.

    `Id10t!`, `i.d.i.o.t` and `idiooot` all normalize to `idiot`.
    """
    words = pc.utf8_lower(words)
    has_non_alpha = pc.invert(pc.utf8_is_alpha(words))
    words = pc.replace_with_mask(
        words,
        has_non_alpha,
        pc.replace_substring_regex(
            words.filter(has_non_alpha), _EDGE_PUNCTUATION_PATTERN, ""
        ),
    )
    is_obfuscated = pc.match_substring_regex(words, _OBFUSCATION_PATTERN)
    deobfuscated = [
        _REPEATED_CHAR_PATTERN.sub(r"\1", word.translate(_DEOBFUSCATION_TABLE))
        for word in words.filter(is_obfuscated).to_pylist()
    ]
    return (
        pc.replace_with_mask(words, is_obfuscated, pa.array(deobfuscated, words.type)),
        is_obfuscated,
    )


def learn_lexicons(examples: DataFrame, num_folds: int) -> list[Lexicon]:
    """Return an out-of-fold lexicon for each fold, followed by one learned from all folds.

    `examples` is a bounded, staged sample with a unique `example`, `text`, a boolean `toxic` and a `fold`. A
    term's weight is the logarithm of its lift. Only the highest-weighted terms of each toxic text are selected,
    which excludes benign rare words from heavily duplicated texts and bounds the lexicon by the sample size.
    """
    counts = [
        array(
            *(count_if(label & (col("fold") != fold)) for fold in range(num_folds + 1))
        ).alias(name)
        for name, label in (("in_toxic", col("toxic")), ("in_clean", ~col("toxic")))
    ]
    toxic_total, clean_total = (
        lit(fold_totals)[col("left_out")]
        for fold_totals in examples.agg(*counts).first()
    )
    toxic_count = col("hits")
    clean_count = expr("in_clean[left_out]")
    lift = try_divide(toxic_count * clean_total, (clean_count + 0.5) * toxic_total)
    frequency = try_divide(toxic_count + clean_count, toxic_total + clean_total)
    log_likelihood_ratio = sum(
        coalesce(observed * log(try_divide(observed, frequency * total)), lit(0))
        for observed, total in ((toxic_count, toxic_total), (clean_count, clean_total))
    )

    terms = examples.select(
        "example", "toxic", "fold", explode(_extract_terms(col("text"))).alias("term")
    )
    candidates = (
        terms.groupBy("term")
        .agg(*counts)
        .select("term", "in_clean", posexplode("in_toxic").alias("left_out", "hits"))
        .filter((lift >= MIN_LIFT) & (log_likelihood_ratio >= MIN_EVIDENCE))
        .select("term", "left_out", log(lift).alias("weight"))
    )
    rank_window = Window.partitionBy(
        "example", "left_out", col("term").endswith(STEM_MARK)
    ).orderBy(desc("weight"), "term")
    top_terms = (
        terms.filter("toxic")
        .join(candidates, "term")
        .filter("fold != left_out")
        .withColumns(
            {
                "rank": row_number().over(rank_window),
                "top": F.max("weight").over(rank_window),
            }
        )
        .filter(f"rank <= {NOMINATIONS} AND top - weight <= {MAX_WEIGHT_GAP}")
    )
    lexicons: list[Lexicon] = [{} for _ in range(num_folds + 1)]
    for held_out_fold, term, weight in (
        top_terms.select("left_out", "term", "weight").distinct().collect()
    ):
        lexicons[held_out_fold][term] = weight
    return lexicons


def _extract_terms(text: Column) -> Column:
    """Return the distinct normalized words and stems of a text."""

    @arrow_udf("array<string>")
    def split_and_normalize(texts: pa.Array) -> pa.Array:
        word_lists = []
        for words in (
            TokenizedTexts.of(texts[row_slice])
            for row_slice in iter_text_slices(texts, SLICE_BYTES)
        ):
            normalized_words, _ = normalize_spellings(words.vocabulary)
            word_lists.append(
                pa.ListArray.from_arrays(
                    sizes_to_offsets(words.counts), normalized_words.take(words.indices)
                )
            )
        return pa.concat_arrays(word_lists)

    def with_stems(word: Column) -> Column:
        stems = (
            when(length(word) >= n, concat(word.substr(1, n), lit(STEM_MARK)))
            for n in STEM_LENGTHS
        )
        return array(when(word != "", word), *stems)

    return array_compact(
        array_distinct(
            flatten(transform(array_distinct(split_and_normalize(text)), with_stems))
        )
    )
