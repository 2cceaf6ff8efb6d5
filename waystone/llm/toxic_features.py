"""Dense text features for toxicity classification.

Word-level features are computed once per distinct word in each slice of a few megabytes, then aggregated per text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waystone.llm.batches import TokenizedTexts, iter_text_slices
from waystone.llm.toxic_lexicon import (
    SLICE_BYTES,
    STEM_LENGTHS,
    STEM_MARK,
    Lexicon,
    normalize_spellings,
)

FEATURES = (
    "lexicon_weight",
    "word_weight",
    "stem_weight",
    "strongest_weight",
    "word_density",
    "stem_density",
    "peak_density",
    "second_person_rate",
    "second_person_proximity",
    "capital_rate",
    "shouted_word_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_hits",
)
# Peak density is the maximum over a sliding window of this many words, so a long text cannot dilute a toxic passage.
PEAK_WINDOW_WORDS = 100
# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON_WORDS = (
    "you your yours yourself yourselves you're you’re u ur "
    "du dich dir dein deine deinen deinem deiner euch euer eure "
    "tu toi te ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros vosotras contigo"
).split()


def text_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one row of `FEATURES` per text. All features are 0 for null or blank text."""
    feature_batches = [
        _compute_features(TokenizedTexts.of(texts[row_slice]), lexicon)
        for row_slice in iter_text_slices(texts, SLICE_BYTES)
    ]
    return np.concatenate([np.empty((0, len(FEATURES))), *feature_batches])


def _compute_features(words: TokenizedTexts, lexicon: Lexicon) -> np.ndarray:
    vocabulary = words.vocabulary
    text_count = len(words.counts)
    text_indices = np.repeat(np.arange(text_count), words.counts)

    def sum_per_text(word_values: pa.Array | np.ndarray) -> np.ndarray:
        return np.bincount(
            text_indices, np.asarray(word_values)[words.indices], text_count
        )

    def max_per_text(hit_values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(text_count)
        np.maximum.at(maxima, text_indices[hits], hit_values)
        return maxima

    normalized_words, is_obfuscated = normalize_spellings(vocabulary)
    word_weights, stem_weights = _lookup_weights(normalized_words, lexicon)
    weights = np.maximum(word_weights, stem_weights)
    is_second_person = np.asarray(
        pc.is_in(normalized_words, pa.array(SECOND_PERSON_WORDS, normalized_words.type))
    )
    hits = np.flatnonzero((weights > 0)[words.indices])
    word_count = np.maximum(words.counts, 1)
    char_count = np.maximum(sum_per_text(pc.utf8_length(vocabulary)), 1)
    is_all_caps = pc.and_(
        pc.utf8_is_upper(vocabulary), pc.greater(pc.utf8_length(normalized_words), 1)
    )

    features = {
        "lexicon_weight": sum_per_text(weights),
        "word_weight": sum_per_text(word_weights),
        "stem_weight": sum_per_text(stem_weights),
        "strongest_weight": max_per_text(weights[words.indices[hits]]),
        "word_density": sum_per_text(word_weights > 0) / word_count,
        "stem_density": sum_per_text(stem_weights > 0) / word_count,
        "peak_density": max_per_text(
            _count_hits_in_window(hits, text_indices) / PEAK_WINDOW_WORDS
        ),
        "second_person_rate": sum_per_text(is_second_person) / word_count,
        "second_person_proximity": max_per_text(
            _second_person_proximity(
                hits, np.flatnonzero(is_second_person[words.indices]), text_indices
            )
        ),
        "capital_rate": sum_per_text(
            _count_matches(vocabulary, r"\p{Lu}", pc.utf8_is_lower(vocabulary))
        )
        / char_count,
        "shouted_word_rate": sum_per_text(is_all_caps) / word_count,
        "punctuation_rate": sum_per_text(
            _count_matches(vocabulary, r"\pP", pc.utf8_is_alnum(vocabulary))
        )
        / char_count,
        "exclamation_rate": sum_per_text(pc.count_substring(vocabulary, "!"))
        / word_count,
        "obfuscation_rate": sum_per_text(is_obfuscated) / word_count,
        "obfuscated_hits": sum_per_text(np.asarray(is_obfuscated) & (weights > 0)),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _lookup_weights(
    normalized_words: pa.Array, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's exact-match weight and highest stem weight. Terms missing from the lexicon default to 0."""

    def lookup(words: pa.Array, terms: Lexicon) -> np.ndarray:
        term_indices = pc.index_in(words, pa.array(list(terms), words.type)).fill_null(
            len(terms)
        )
        return np.array([*terms.values(), 0.0])[term_indices.to_numpy()]

    stems = {
        term.removesuffix(STEM_MARK): weight
        for term, weight in lexicon.items()
        if term.endswith(STEM_MARK)
    }
    weights_by_length = [
        lookup(pc.utf8_slice_codeunits(normalized_words, 0, length), stems)
        for length in STEM_LENGTHS
    ]
    return lookup(normalized_words, lexicon), np.max(weights_by_length, axis=0)


def _count_matches(words: pa.Array, pattern: str, skip_mask: pa.Array) -> np.ndarray:
    """Count regex matches per word, skipping the words that `skip_mask` marks as unable to match."""
    counts = np.zeros(len(words))
    is_candidate = pc.invert(skip_mask)
    counts[np.asarray(is_candidate)] = pc.count_substring_regex(
        words.filter(is_candidate), pattern
    )
    return counts


def _count_hits_in_window(hits: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Count the lexicon hits in the window of `PEAK_WINDOW_WORDS` words starting at each hit, within the same text."""
    padded_positions = hits + text_indices[hits] * PEAK_WINDOW_WORDS
    return np.searchsorted(
        padded_positions, padded_positions + PEAK_WINDOW_WORDS
    ) - np.arange(len(hits))


def _second_person_proximity(
    hits: np.ndarray, pronoun_positions: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return each hit's inverse word distance to the nearest second-person word in its text, or 0 if there is none."""
    if not len(pronoun_positions):
        return np.zeros(len(hits))
    next_indices = np.searchsorted(pronoun_positions, hits)
    neighbours = pronoun_positions.take(
        np.stack([next_indices - 1, next_indices]), mode="clip"
    )
    return (
        (text_indices[neighbours] == text_indices[hits])
        / np.maximum(np.abs(neighbours - hits), 1)
    ).max(axis=0)
