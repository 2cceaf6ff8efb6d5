"""Bloom filtering to keep rows with no possible match out of a join's shuffle.

Uses a blocked Bloom filter that sets all bits for a key in one word, following Putze, Sanders and Singler, "Cache-,
Hash- and Space-Efficient Bloom Filters" (2007). It has no false negatives but some false positives, so the join is
still required. The filter size is capped, and beyond the cap more keys only raise the false positive rate.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, expr, get, pmod, shiftright, xxhash64

from waystone.operators.skew import salted_join
from waystone.sources.scratch import staged

# This many keys per 64-bit word gives a false positive rate of about 1%.
KEYS_PER_WORD = 4
MAX_WORDS = 2**21
_BIT_SHIFTS = (40, 48, 56)


class BloomFilter:
    """A Bloom filter with one key per row of `keys`. Pass an approximate `count` to avoid scanning them twice."""

    def __init__(self, keys: DataFrame, count: int | None = None) -> None:
        self._size = min(
            (keys.count() if count is None else count) // KEYS_PER_WORD + 1, MAX_WORDS
        )
        empty_words = keys.sparkSession.range(self._size, numPartitions=1).selectExpr(
            "int(id) AS word", "0L AS bits"
        )
        masks = empty_words.union(keys.select(*self._mark(keys.columns)))
        words = masks.groupBy("word").agg(expr("bit_or(bits) AS bits"))
        self._words = staged(
            words.agg(
                expr("sort_array(collect_list(struct(word, bits))).bits AS words")
            )
        )

    def admits(self, *key: Column | str) -> Column:
        """Return a predicate that is false only if `key` is absent. Its types must match the filter's key columns."""
        word_index, mask = self._mark(key)
        return get(self._words.scalar(), word_index).bitwiseAND(mask).eqNullSafe(mask)

    def _mark(self, key: Sequence[Column | str]) -> tuple[Column, Column]:
        key_hash = xxhash64(*key)
        bit_positions = (
            shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in _BIT_SHIFTS
        )
        bits = (
            call_function("shiftleft", expr("1L"), position)
            for position in bit_positions
        )
        return pmod(key_hash, self._size).cast("int"), reduce(
            lambda acc, bit: acc.bitwiseOR(bit), bits
        )


def sparse_lookup(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a left `salted_join` in which rows rejected by a Bloom filter skip the shuffle. Both sides are rescanned."""
    may_match = BloomFilter(lookup.select(*keys)).admits(*keys)
    joined = salted_join(df.filter(may_match), lookup, keys, "left")
    return joined.unionByName(df.filter(~may_match), allowMissingColumns=True)
