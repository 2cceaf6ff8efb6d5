"""A fast path for CLIP-style tokenizers, which lowercase text and split it into letters, digits and punctuation.

Normalization and pre-tokenization dominate their runtime. For plain words, both steps are vectorized with Arrow, so
"Word", "word," and "(word)" share one pre-token. All other words fall back to the full tokenizer pipeline.
"""

from __future__ import annotations

import pickle
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from waystone.llm.batches import TokenizedTexts

# Latin and Cyrillic letters that are unchanged by NFC and lowercase to a single character (which excludes U+0130).
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-žЀ-џ"
# ASCII punctuation without "'", which starts a contraction, and "<", which starts a special token.
_PUNCTUATION = r"!-&(-/:;=-@\[-`{-~"
_CLIP_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_END_OF_WORD_SUFFIX = "</w>"


def can_pre_tokenize(words: pa.Array) -> pa.Array:
    """Return whether each word contains only characters that `pre_tokenize` handles exactly as the tokenizer does."""
    return pc.match_substring_regex(words, f"^[{_LETTERS}0-9{_PUNCTUATION}]+$")


def pre_tokenize(plain_words: pa.Array) -> TokenizedTexts:
    """Lowercase each word and split it into runs of letters, single digits and runs of punctuation."""
    return TokenizedTexts.of(
        pc.replace_substring_regex(
            pc.utf8_lower(plain_words), f"[0-9]|[{_PUNCTUATION}]+", r" \0 "
        )
    )


class SubwordTokenizer:
    """Applies a tokenizer's subword model to the output of `pre_tokenize`."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = Tokenizer(tokenizer.model)
        self._tokenizer.pre_tokenizer = _byte_level_pre_tokenizer(
            pre_tokenizers.WhitespaceSplit()
        )
        vocabulary = tokenizer.get_vocab()
        self._ends_part = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_part[list(vocabulary.values())] = [
            token.endswith(_END_OF_WORD_SUFFIX) for token in vocabulary
        ]

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        """Return whether the fast path produces the same token ids as `tokenizer`."""
        normalizer = normalizers.Sequence(
            [
                normalizers.NFC(),
                normalizers.Replace(Regex(r"\s+"), " "),
                normalizers.Lowercase(),
            ]
        )
        pre_tokenizer = _byte_level_pre_tokenizer(
            pre_tokenizers.Split(Regex(_CLIP_SPLIT_PATTERN), "removed", invert=True)
        )
        return (
            pickle.dumps((tokenizer.normalizer, tokenizer.pre_tokenizer))
            == pickle.dumps((normalizer, pre_tokenizer))
            and getattr(tokenizer.model, "end_of_word_suffix", None)
            == _END_OF_WORD_SUFFIX
            and all(
                tokenizer.token_to_id(byte + _END_OF_WORD_SUFFIX) is not None
                for byte in pre_tokenizers.ByteLevel.alphabet()
            )
            and all(
                "<" in token.content
                for token in tokenizer.get_added_tokens_decoder().values()
            )
        )

    def ids_of(self, pre_tokens: list[bytes]) -> list[bytes]:
        """Return the token ids of each pre-token as little-endian unsigned 32-bit integers."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [b" ".join(pre_tokens).decode()], add_special_tokens=False
        )
        ids = np.array(encoding.ids, "<u4")
        end_offsets = (np.flatnonzero(self._ends_part[ids]) + 1) * ids.itemsize
        id_buffer = ids.tobytes()
        return [
            id_buffer[start:stop]
            for start, stop in pairwise([0, *end_offsets.tolist()])
        ]


def _byte_level_pre_tokenizer(
    splitter: pre_tokenizers.PreTokenizer,
) -> pre_tokenizers.PreTokenizer:
    return pre_tokenizers.Sequence(
        [splitter, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
