"""Blocked Bloom filters as small tables.

Every key sets eight bits within one block of 512, so a filter is a table with one
row per block, and testing a key takes a single row: one broadcast join. Keys of the
filter always pass; others rarely do.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANES = [f"_lane{i}" for i in range(8)]
#: Keys per block: about one other key in 1,700 passes by chance.
PER_BLOCK = 32


def _bits(key: Column) -> list[Column]:
    """One bit for each lane, by six bits of a second hash."""
    places = F.xxhash64(key, F.lit(1))
    return [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(places, 6 * i).bitwiseAND(F.lit(63)).cast("int")) for i in range(8)]


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def bloom_blocks(keys: DataFrame, key: str, most_blocks: int = 1 << 20) -> tuple[DataFrame, int]:
    """The filter over distinct keys in column ``key``, and its number of blocks.

    ``most_blocks`` bounds its size, at 75 MB by default. Over 30 million keys
    fill the blocks more and let more other keys pass, but lose none.
    """
    wanted = -(-keys.count() // PER_BLOCK)
    blocks = min(most_blocks, 1 << max(wanted - 1, 0).bit_length())
    lanes = [F.bit_or(bit).alias(lane) for lane, bit in zip(LANES, _bits(F.col(key)))]
    return keys.groupBy(_block(F.col(key), blocks).alias("_block")).agg(*lanes), blocks


def with_possible(df: DataFrame, key: str, bloom: tuple[DataFrame, int]) -> DataFrame:
    """``df`` with ``possible``: whether the filter may hold its ``key``; false for null keys. No row is shuffled."""
    table, blocks = bloom
    seen = df.withColumn("_block", _block(F.col(key), blocks)).join(F.broadcast(table), "_block", "left")
    inside = F.col(key).isNotNull()
    for lane, bit in zip(LANES, _bits(F.col(key))):
        inside &= F.col(lane).bitwiseAND(bit) != 0
    return seen.withColumn("possible", F.coalesce(inside, F.lit(False))).drop("_block", *LANES)
