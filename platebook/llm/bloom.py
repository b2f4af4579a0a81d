"""Bloom filters implemented entirely with DataFrame operations."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
)

from platebook.llm.columns import unique_column_name
from platebook.sources.scratch import checkpoint

MAX_WORDS = 1 << 21
"""A 16 MB bit array, enough for about fifteen million keys at a 3% false positive rate."""

_NUM_HASHES = 3
_WORDS_PER_ROW = 8


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter. All of a key's bits are in one 64-bit word, so a lookup needs only one join.

    It has at most ``max_words`` rows regardless of input size, so it is safe to broadcast. Exceeding its
    capacity raises the false positive rate but never causes false negatives.
    """

    words: DataFrame
    size: int

    @classmethod
    def of_keys(
        cls, df: DataFrame, key: Column, max_words: int = MAX_WORDS
    ) -> "BloomFilter":
        """Build a filter of all keys in a materialized table."""
        size = min(df.count() // 2 + 1, max_words)
        return cls._of_bits(
            df.select(_word_index(key, size), _bit_mask(key).alias("bits")), size
        )

    @classmethod
    def of_repeated_keys(
        cls, df: DataFrame, key: Column, max_words: int = MAX_WORDS
    ) -> "BloomFilter":
        """Build a filter of the duplicate keys in a materialized table.

        All rows are inserted into a distributed filter that scales with the table. A duplicate key collides on
        all of its bits, so only words with at least that many bit collisions can contain one. Those words are
        merged into a filter of bounded size. Each task partially aggregates its own rows first, so hot keys do
        not cause skew.
        """
        row_count = df.count()
        size = min(row_count // 4 + 1, max_words)
        distributed_size = row_count * _WORDS_PER_ROW
        entries = df.select(
            _word_index(key, size * (distributed_size // size + 1)),
            _bit_mask(key).alias("bits"),
        )
        bit_collisions = F.sum(bit_count("bits")) - bit_count(bit_or("bits"))
        words = entries.groupBy("word").agg(
            bit_or("bits"), bit_collisions >= F.min(bit_count("bits"))
        )
        return cls._of_bits(
            words.toDF("word", "bits", "may_repeat").filter("may_repeat"), size
        )

    @classmethod
    def _of_bits(cls, bits: DataFrame, size: int) -> "BloomFilter":
        return cls(
            checkpoint(
                bits.groupBy(col("word") % size)
                .agg(bit_or("bits"))
                .toDF("word", "bits")
            ),
            size,
        )

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows by key membership into (definitely absent, possibly present), without a shuffle."""
        word_col = unique_column_name(df, "word")
        bits_col = unique_column_name(df, "bits")
        key_col = unique_column_name(df, "hashed")
        probed = df.withColumn(key_col, key).join(
            broadcast(self.words.toDF(word_col, bits_col)),
            _word_index(col(key_col), self.size) == col(word_col),
            "left",
        )
        mask = _bit_mask(col(key_col))
        is_hit = col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
        return probed.filter(~is_hit).drop(key_col, word_col, bits_col), probed.filter(
            is_hit
        ).drop(key_col, word_col, bits_col)


def _word_index(key: Column, size: int) -> Column:
    return pmod(xxhash64(key), size).alias("word")


def _bit_mask(key: Column) -> Column:
    """Return a key's bit mask within its word. ``shiftleft`` uses only the lowest six bits of the shift amount."""
    hashes = (F.hash(lit(seed), key) for seed in range(_NUM_HASHES))
    bits = (
        call_function("shiftleft", lit(1).cast("long"), hash_value)
        for hash_value in hashes
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
