"""A blocked Bloom filter stored in a DataFrame (Putze, Sanders and Singler, 2007).

Each key hashes to one 512-bit block and sets one bit in each of its eight words. Each block is a row, so
the filter is built with an aggregation and probed with a join, using only built-in Spark functions.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.storage.folders import materialize

# 16 bits per key gives a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32
# The filter is broadcast, so it is capped at 32 MiB. The false positive rate rises beyond 16 million keys.
MAX_BLOCKS = 1 << 19

_WORDS_PER_BLOCK = 8


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter of ``size`` blocks, with the non-empty ones stored as (``block``, ``words``) rows."""

    blocks: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, key_col: str, max_blocks: int = MAX_BLOCKS) -> Self:
        """Build a filter from the values in ``key_col``."""
        num_blocks = min(df.count() // KEYS_PER_BLOCK + 1, max_blocks)
        words = F.array(*map(F.bit_or, _bits(F.col(key_col)))).alias("words")
        return cls(
            materialize(
                df.groupBy(_block(F.col(key_col), num_blocks).alias("block")).agg(
                    words
                ),
                "bloom",
            ),
            num_blocks,
        )

    def mark(self, df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Add ``output_col``: false if the key is null or definitely absent, true if it may be present."""
        blocks = F.broadcast(self.blocks)
        key = df[key_col]
        bit_checks = (
            blocks["words"][word].bitwiseAND(mask) != 0
            for word, mask in enumerate(_bits(key))
        )
        might_contain = reduce(
            and_, bit_checks, key.isNotNull() & blocks["words"].isNotNull()
        )
        joined = df.join(blocks, _block(key, self.size) == blocks["block"], "left")
        return joined.select(df["*"], might_contain.alias(output_col))


def _block(key: Column, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_blocks))


def _bits(key: Column) -> list[Column]:
    bit_hash = F.xxhash64(F.xxhash64(key))
    positions = (
        F.shiftright(bit_hash, 6 * word).bitwiseAND(63).cast("int")
        for word in range(_WORDS_PER_BLOCK)
    )
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    ]
