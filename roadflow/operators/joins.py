"""Helpers for skewed joins (one road may hold a third of the rows) and highly selective joins."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

_KEY = "_road_bytes"

# Maximum number of 64-bit words in a Bloom filter, which bounds its broadcast size.
_FILTER_WORDS = 1 << 20
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 3


def join_by_road(rows: DataFrame, per_road: DataFrame, how: str = "left") -> DataFrame:
    """Left- or inner-join a table with one row per road, avoiding skew on hot roads.

    Spark broadcasts ``per_road`` if it is small. Otherwise it splits skewed partitions, but only if
    no upstream or downstream operator shares the join's partitioning. The join key is therefore the
    road id cast to binary, which nothing else is partitioned by.
    """
    join_key = col("road_id").cast("string").cast("binary")
    lookup = per_road.withColumn(_KEY, join_key).drop("road_id")
    return rows.withColumn(_KEY, join_key).join(lookup, _KEY, how).drop(_KEY)


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and definite non-matches.

    Uses a Bloom filter on the integer ``key``, so ``rows`` is not shuffled. The false positive rate
    is about 1% for up to roughly four million keys, and rises beyond that.
    """
    num_words = min(keys.count() // _KEYS_PER_WORD + 1, _FILTER_WORDS)
    key_hash = xxhash64(col(key).cast("long"))
    one = lit(1).cast("long")
    positions = [
        shiftright(key_hash, 58 - 6 * n).bitwiseAND(63) for n in range(_BITS_PER_KEY)
    ]
    bits = [
        call_function("shiftleft", one, position.cast("int")) for position in positions
    ]
    word_index = pmod(key_hash, lit(num_words)).alias("_word")
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = keys.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    probed = rows.select("*", word_index).join(broadcast(bloom_filter), "_word", "left")
    may_match = zeroifnull("_bits").bitwiseAND(mask).eqNullSafe(mask)
    candidates = probed.where(may_match)
    unmatched = probed.where(~may_match)
    return candidates.select(rows.columns), unmatched.select(rows.columns)
