"""A blocked Bloom filter stored as a DataFrame, so that it can scale beyond a single machine.

Each key hashes to one block, a row of eight 64-bit words, and sets one bit in each word. The filter
is built with an aggregation and probed with a join on the block index. It uses about two bytes per
key and has a false positive rate of about 0.1%.

Building the filter never shuffles the keys. A small filter is partially aggregated in each task and
broadcast for probing. For a larger one the key hashes are shuffled, as they are much smaller than
the blocks they would update.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull, xxhash64

from tieout.operators import joins

_KEYS_PER_BLOCK = 32

# Maps each word column to the SQL expression for the bit that a key's hash sets in it.
_WORD_BITS = {
    f"word_{word}": f"shiftleft(1L, int(shiftrightunsigned(_hash, {6 * word}) & 63))"
    for word in range(8)
}


def required_block_count(key_count: int) -> int:
    """Return the number of blocks needed to hold ``key_count`` keys."""
    return max(1, ceil(key_count / _KEYS_PER_BLOCK))


def is_broadcastable(block_count: int) -> bool:
    """Return whether a filter with ``block_count`` blocks is small enough to broadcast."""
    return block_count <= joins.MAX_BROADCAST_ROWS


def build_filter(df: DataFrame, keys: Sequence[str], block_count: int) -> DataFrame:
    """Build a Bloom filter over the ``keys`` of ``df``, with one row per non-empty block."""
    words = [expr(f"bit_or({bit}) as {word}") for word, bit in _WORD_BITS.items()]
    hashes = df.select(_key_hash(keys).alias("_hash"))
    if not is_broadcastable(block_count):
        hashes = hashes.repartition(_block_index(block_count))
    return (
        hashes.withColumn("block", _block_index(block_count))
        .groupBy("block")
        .agg(*words)
    )


def filter_definitely_absent(
    df: DataFrame, keys: Sequence[str], bloom_filter: DataFrame, block_count: int
) -> DataFrame:
    """Return the rows of ``df`` whose ``keys`` are definitely not in the filter."""
    might_contain = " and ".join(
        f"({word} & {bit}) != 0" for word, bit in _WORD_BITS.items()
    )
    hashed = df.withColumn("_hash", _key_hash(keys)).withColumn(
        "block", _block_index(block_count)
    )
    hinted_filter = bloom_filter.hint(
        "broadcast" if is_broadcastable(block_count) else "shuffle_hash"
    )
    absent = hashed.join(hinted_filter, "block", "left").where(
        f"({might_contain}) is not true"
    )
    return absent.select(*df.columns)


def _key_hash(keys: Sequence[str]) -> Column:
    # xxhash64 skips nulls, so without the null flags (null, 'a') and ('a', null) would collide.
    return xxhash64(*keys, *map(isnull, keys))


def _block_index(block_count: int) -> Column:
    return expr(f"pmod(xxhash64(_hash), {block_count})")
