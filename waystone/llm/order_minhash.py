"""Order MinHash fingerprints, which reflect edit distance as well as shared content.

Based on Marçais, DeBlasio, Pandey and Kingsford, "Locality-Sensitive Hashing for the Edit Distance" (2019).
Each k-mer is tagged with its occurrence number, which makes the fingerprint sensitive to repetition. Each of several
hash functions selects the few k-mers with the lowest hashes. These are sorted by text position and hashed as one
tuple, which makes it sensitive to reordering too. The fingerprint is the list of tuple hashes.

Both public functions return column expressions. They need no shuffle and leave rows and other columns unchanged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, arrow_udf, length, lit, sequence, when

from waystone.llm.batches import mix64, run_starts, iter_utf8_texts

TUPLE_HASH_BYTES = 4
# Number of hash values ranked per batch, sized to fit in the CPU cache.
RANKS_PER_BATCH = 1 << 16


def order_minhash(
    text: Column,
    kmer_chars: int = 8,
    tuple_size: int = 2,
    tuples: int = 64,
    seed: int = 0,
) -> Column:
    """Compute the Order MinHash fingerprint of the full text, encoded as four bytes per tuple.

    K-mers are sequences of `kmer_chars` code points, with no normalisation. Identical texts have identical
    fingerprints, and null is treated as empty. A text shorter than `kmer_chars` forms a single k-mer. If a text has
    fewer than `tuple_size` k-mers, every tuple contains all of them. Ties in rank go to the earliest k-mer.
    """
    if min(kmer_chars, tuple_size, tuples) < 1:
        raise ValueError("kmer_chars, tuple_size and tuples must be positive")
    odd_multipliers = (
        mix64(
            mix64(np.arange(1, kmer_chars + tuples + 1, dtype=np.uint64))
            + np.uint64(seed)
        )
        | 1
    )
    coefficients = odd_multipliers[:kmer_chars]
    permutations = odd_multipliers[kmer_chars:].astype(np.uint32)

    @arrow_udf("binary")
    def fingerprints(texts: pa.Array) -> pa.Array:
        hashes_per_text = (
            _hash_kmer_occurrences(text.decode(errors="replace"), coefficients)
            for text in iter_utf8_texts(texts)
        )
        return pa.array(
            [
                _fingerprint(kmer_hashes, permutations, tuple_size)
                for kmer_hashes in hashes_per_text
            ],
            pa.binary(),
        )

    return fingerprints(text)


def fingerprint_similarity(fingerprint: Column, other: Column) -> Column:
    """Return the fraction of matching tuples (0 to 1) between two fingerprints built with the same parameters."""
    offsets = sequence(lit(1), length(fingerprint), lit(TUPLE_HASH_BYTES))
    width = lit(TUPLE_HASH_BYTES)
    matches = F.filter(
        offsets,
        lambda offset: fingerprint.substr(offset, width) == other.substr(offset, width),
    )
    return when(other.isNotNull(), array_size(matches) / array_size(offsets))


def _hash_kmer_occurrences(text: str, coefficients: np.ndarray) -> np.ndarray:
    """Hash each k-mer together with its occurrence number, returning the hashes in text order."""
    code_points = np.zeros(max(len(text), len(coefficients)), np.uint64)
    code_points[: len(text)] = np.frombuffer(text.encode("utf-32-le"), "<u4") + 1
    kmer_hashes = np.correlate(code_points, coefficients)

    # Pack the position into the low bits so that a single sort groups equal k-mers in text order.
    position_bits = 32 if len(kmer_hashes) >> 20 else 20
    position_mask = np.uint64((1 << position_bits) - 1)
    indices = np.arange(len(kmer_hashes), dtype=np.uint64)
    sorted_keys = np.sort((kmer_hashes & ~position_mask) | indices)
    occurrences = indices - np.maximum.accumulate(
        indices * run_starts(sorted_keys >> position_bits)
    )
    kmer_hashes[(sorted_keys & position_mask).view(np.int64)] += occurrences
    return mix64(kmer_hashes)


def _fingerprint(
    kmer_hashes: np.ndarray, permutations: np.ndarray, tuple_size: int
) -> bytes:
    selected_positions = np.empty(
        (min(tuple_size, len(kmer_hashes)), len(permutations)), np.int64
    )
    truncated_hashes = kmer_hashes.astype(np.uint32) | 1
    batch_size = max(1, RANKS_PER_BATCH // len(kmer_hashes))
    for start in range(0, len(permutations), batch_size):
        ranks = permutations[start : start + batch_size, None] * truncated_hashes
        row_indices = np.arange(len(ranks))
        for positions in selected_positions[:, start : start + batch_size]:
            positions[:] = ranks.argmin(axis=1)
            ranks[row_indices, positions] = 0xFFFFFFFF

    tuple_hashes = permutations.astype(np.uint64)
    for positions in np.sort(selected_positions, axis=0):
        tuple_hashes = mix64(tuple_hashes + kmer_hashes[positions])
    return tuple_hashes.astype(">u4").tobytes()
