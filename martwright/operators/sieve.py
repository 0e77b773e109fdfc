"""Prefilter rows by key with a blocked Bloom filter, without shuffling them.

Each key sets a few bits in one of a fixed number of words, and the words are broadcast. There are
no false negatives. The false positive rate is about 1% at five million keys and grows beyond that,
so an exact check must follow.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.ranking import first_per_key
from martwright.sources.scratch import materialize

_WORD_BITS = 20


def _bloom_word_and_mask(keys: Sequence[Column | str]) -> tuple[Column, Column]:
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("bigint")
    positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    a, b, c = (F.call_function("shiftleft", one, position) for position in positions)
    return F.shiftrightunsigned(key_hash, 64 - _WORD_BITS), a.bitwiseOR(b).bitwiseOR(c)


class Sieve:
    """A Bloom filter over the ``keys`` of ``df``. Rows with equal keys always get the same result.

    The keys must have the same types in every DataFrame that the filter is applied to.
    """

    def __init__(self, df: DataFrame, keys: Sequence[Column | str]):
        word, mask = _bloom_word_and_mask(keys)
        words = df.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
        self._words = F.broadcast(materialize(words))
        self._marked = (word == F.col("_word")) & (
            mask.bitwiseAND(F.col("_bits")) == mask
        )

    @classmethod
    def of_repeats(cls, df: DataFrame, keys: Sequence[str]) -> "Sieve":
        """Build a filter over the duplicate keys of ``df``. Only the keys are shuffled."""
        return cls(
            df.groupBy(*keys).agg(F.count("*").alias("_rows")).filter("_rows > 1"), keys
        )

    def possible(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key matches the filter, including false positives."""
        return df.join(self._words, self._marked, "semi")

    def ruled_out(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely absent: the complement of ``possible``."""
        return df.join(self._words, self._marked, "anti")


def deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    duplicates: Sieve,
) -> DataFrame:
    """Like ``first_per_key``, but skip the shuffle for rows that ``duplicates`` proves unique."""
    return duplicates.ruled_out(df).union(
        first_per_key(duplicates.possible(df), keys, order_by)
    )
