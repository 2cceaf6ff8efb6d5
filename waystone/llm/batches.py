"""Helpers for the Arrow batches that tasks work on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The shifts and multipliers of the SplitMix64 finalizer (Steele, Lea and Flood, 2014).
_MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_LAST_SHIFT = 31


class TokenizedTexts(NamedTuple):
    """The words of several texts, one text after the other."""

    vocabulary: pa.Array
    indices: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split at ASCII white space: the distinct words, each word's index among them, and the words per text."""
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        words = split.flatten()
        is_word = pc.not_equal(words, "")
        encoded = words.filter(is_word).dictionary_encode()
        owners = pc.list_parent_indices(split).filter(is_word).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.bincount(owners, minlength=len(texts)),
        )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several consecutive parts starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def iter_text_slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Even stretches of whole texts. A stretch exceeds `slice_bytes` by less than its last text.

    After the last, Arrow gives back the memory that the work on them has freed, since NumPy cannot reuse it.
    """
    offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    parts = -(-offsets[-1] // slice_bytes)
    cuts = np.unique(np.searchsorted(offsets, np.linspace(0, offsets[-1], parts + 1)))
    yield from (slice(start, stop) for start, stop in pairwise(cuts.tolist()))
    pa.default_memory_pool().release_unused()


def iter_utf8_texts(texts: pa.Array) -> Iterable[bytes]:
    """The texts one at a time, as UTF-8. Null reads as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit integers."""
    for shift, multiplier in _MIXING_STEPS:
        values = (values ^ (values >> shift)) * np.uint64(multiplier)
    return values ^ (values >> _LAST_SHIFT)
