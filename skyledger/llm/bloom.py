"""A Bloom filter of bounded size, made of built-in functions, that spares an exact join most of its shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.sources.folders import materialize

_WORD_BITS = 20


class BloomFilter:
    """At most 2**20 rows of two bigints, so it can always be broadcast. A value sets three bits of one word.

    It lets about 1 in 2,000 other values through at a million entries, and 1 in 15 at ten million. Beyond that it
    saves less and less, but it never holds back a value that it was given.
    """

    def __init__(self, rows: DataFrame, hashed: Column):
        self._hashed = hashed
        words = rows.groupBy(self._word().alias("bloom_word")).agg(
            F.bit_or(self._bits()).alias("bloom_bits")
        )
        self._words = F.broadcast(materialize(words))

    def possible(self, rows: DataFrame) -> DataFrame:
        return rows.join(self._words, self._is_set(), "left_semi")

    def impossible(self, rows: DataFrame) -> DataFrame:
        return rows.join(self._words, self._is_set(), "left_anti")

    def _word(self) -> Column:
        return self._hashed.bitwiseAND(2**_WORD_BITS - 1)

    def _bits(self) -> Column:
        places = [
            F.shiftright(self._hashed, _WORD_BITS + 6 * index)
            .bitwiseAND(63)
            .cast("int")
            for index in range(3)
        ]
        a, b, c = (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), place)
            for place in places
        )
        return a.bitwiseOR(b).bitwiseOR(c)

    def _is_set(self) -> Column:
        missing = self._bits().bitwiseAND(F.bitwise_not("bloom_bits"))
        return (self._word() == F.col("bloom_word")) & (missing == 0)
