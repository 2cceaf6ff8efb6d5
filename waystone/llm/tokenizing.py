"""Encode text as token ids with a pretrained tokenizer."""

from __future__ import annotations

import pickle
import struct
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from waystone.llm.batches import (
    TokenizedTexts,
    sizes_to_offsets,
    iter_text_slices,
    iter_utf8_texts,
)
from waystone.llm.plain_words import SubwordTokenizer, can_pre_tokenize, pre_tokenize

ID_BYTES = 4
SLICE_BYTES = 8 << 20
WORDS_PER_CALL = 512
# Together these limits cap each worker's word cache at about 100 MB.
MAX_REMEMBERED_WORDS = 600_000
MAX_CACHED_WORD_BYTES = 40
# A rare word that delimits uncached words, so a whole batch needs only one tokenizer call.
_SEPARATOR = b" ~ "


def ids_to_bytes(ids: list[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers, the format that training loaders memory-map."""
    return struct.pack(f"<{len(ids)}I", *ids)


class _PickleByValue:
    """Unpickles as the wrapped value, even where the value's class is not installed."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


class DocumentEncoder:
    """Encodes documents using a `tokenizers` file and appends an end-of-document id to each.

    Set `by_word` if the tokenizer discards whitespace and handles each word independently. Each distinct word is
    then tokenized only once, which produces the same ids several times faster.
    """

    def __init__(self, tokenizer_path: str, end_id: int, *, by_word: bool = False):
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._end = ids_to_bytes([end_id])
        self._by_word = by_word
        self._separator_ids = self._tokenized(_SEPARATOR)
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, text: bytes) -> bytes:
        """Return the token ids of a UTF-8 text followed by the end id, in `ids_to_bytes` format."""
        (ids,) = self.encode_all(
            pa.array([text], pa.large_binary()).view(pa.large_string())
        )
        return ids

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """Encode a batch of texts, treating null as empty. Faster than `encode`, as shared words are looked up once."""
        if not self._by_word:
            yield from (
                self._tokenized(text) + self._end for text in iter_utf8_texts(texts)
            )
            return
        for row_slice in iter_text_slices(texts, SLICE_BYTES):
            words = TokenizedTexts.of(texts[row_slice])
            yield from (
                ids.as_py() + self._end
                for ids in _concat_word_ids(words, self._ids_of(words.vocabulary))
            )

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast this encoder, which is as large as its tokenizer file. Workers reuse its word cache across tasks."""
        return spark.sparkContext.broadcast(_PickleByValue(self))

    def _tokenized(self, text: bytes) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return ids_to_bytes(encoding.ids)

    def _tokenized_apart(self, words: list[bytes]) -> list[bytes]:
        ids = self._tokenized(_SEPARATOR.join(words)).split(self._separator_ids)
        if len(ids) != len(words) or any(len(word_ids) % ID_BYTES for word_ids in ids):
            # A word contains the separator, so fall back to tokenizing each word individually.
            return list(map(self._tokenized, words))
        return ids

    @cached_property
    def _part_tokenizer(self) -> SubwordTokenizer | None:
        """The fast-path tokenizer, if supported. Created lazily so a worker holds only one copy of the model."""
        return (
            SubwordTokenizer(self._tokenizer)
            if SubwordTokenizer.suits(self._tokenizer)
            else None
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word in an array of distinct words."""
        if self._part_tokenizer is None:
            return self._recalled(words, self._tokenized_apart)
        is_plain = can_pre_tokenize(words)
        needs_fallback = pc.invert(is_plain)
        pre_tokens = pre_tokenize(words.filter(is_plain))
        plain_ids = _concat_word_ids(
            pre_tokens,
            self._recalled(pre_tokens.vocabulary, self._part_tokenizer.ids_of),
        )
        ids = pc.replace_with_mask(
            pa.nulls(len(words), plain_ids.type), is_plain, plain_ids
        )
        return pc.replace_with_mask(
            ids,
            needs_fallback,
            self._recalled(words.filter(needs_fallback), self._tokenized_apart),
        )

    def _recalled(
        self, vocabulary: pa.Array, tokenize: Callable[[list[bytes]], list[bytes]]
    ) -> pa.Array:
        """Look up each word's token ids in the cache, calling `tokenize` on cache misses."""
        words = (
            vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        )
        ids = list(map(self._remembered.get, words))
        for miss_indices in batched(
            [i for i, word_ids in enumerate(ids) if word_ids is None], WORDS_PER_CALL
        ):
            uncached_words = [words[i] for i in miss_indices]
            new_ids = tokenize(uncached_words)
            for i, word_ids in zip(miss_indices, new_ids, strict=True):
                ids[i] = word_ids
            self._remember(uncached_words, new_ids)
        return pa.array(ids, pa.large_binary())

    def _remember(self, words: list[bytes], ids: list[bytes]) -> None:
        """Cache the token ids of words up to `MAX_CACHED_WORD_BYTES` long."""
        if len(self._remembered) >= MAX_REMEMBERED_WORDS:
            # Frequent words tend to be cached early, so evict the newest entries first.
            while len(self._remembered) > 0.75 * MAX_REMEMBERED_WORDS:
                self._remembered.popitem()
        self._remembered.update(
            entry for entry in zip(words, ids) if len(entry[0]) <= MAX_CACHED_WORD_BYTES
        )


def _concat_word_ids(words: TokenizedTexts, ids: pa.Array) -> pa.Array:
    """Concatenate the token ids of each text's words, given the ids of each vocabulary entry."""
    ids_by_text = pa.LargeListArray.from_arrays(
        sizes_to_offsets(words.counts), ids.take(words.indices)
    )
    return pc.binary_join(ids_by_text, pa.scalar(b"", ids.type))
