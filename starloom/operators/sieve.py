"""A left join that uses a Bloom filter to shuffle only the rows that may match.

A Bloom filter of bounded size is built from the right-side keys and broadcast. Left rows that it rejects have
no match and skip the shuffle. A saturated filter gives more false positives but does not change the result.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.skew import is_broadcastable

# Maximum Bloom filter size in 64-bit words, enough for a few million keys.
SIEVE_WORDS = 1 << 19


def sparse_left_join(
    left: DataFrame, right: DataFrame, left_key: Column, right_key: Column
) -> DataFrame:
    """Left-join on keys of the same type when few left rows match. Both inputs must be deterministic across reads."""
    if is_broadcastable(right):
        return left.join(right, left_key == right_key, "left")
    bloom_filter = right.groupBy(_word(right_key).alias("_word")).agg(
        F.bit_or(_bits(right_key)).alias("_bits")
    )
    probed = left.join(
        F.broadcast(bloom_filter), _word(left_key) == F.col("_word"), "left"
    )
    may_match = F.col("_bits").bitwiseAND(_bits(left_key)).eqNullSafe(_bits(left_key))
    candidates, unmatched = (
        probed.where(condition).drop("_word", "_bits")
        for condition in (may_match, ~may_match)
    )
    return candidates.join(right, left_key == right_key, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def _word(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SIEVE_WORDS))


def _bits(key: Column) -> Column:
    bit_positions = (
        F.shiftrightunsigned(F.xxhash64(key), shift) % 64 for shift in (46, 52, 58)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position.cast("int"))
        for position in bit_positions
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
