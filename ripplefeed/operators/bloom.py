"""A Bloom filter stored as a DataFrame, so that it can be built and probed in parallel at any size."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplefeed.operators.combine import all_of
from ripplefeed.schemas import BIGINT, schema_of

# A key sets one bit in each 64-bit word of its block. This uses two bytes per key and gives a false positive rate
# of about 0.1%.
WORD_COLUMNS = tuple(f"word_{i}" for i in range(8))
KEYS_PER_BLOCK = 32
BLOCK_SCHEMA = schema_of(block=BIGINT, **dict.fromkeys(WORD_COLUMNS, BIGINT))

# About 100 MB of executor memory.
MAX_BROADCAST_BLOCKS = 1_000_000


@dataclass(frozen=True)
class BloomFilter:
    """A split-block Bloom filter over the integer key columns `on`, with no false negatives and few false positives."""

    blocks: DataFrame
    block_count: int
    on: Sequence[str]

    @classmethod
    def of(cls, keys: DataFrame, on: Sequence[str], capacity: int) -> "BloomFilter":
        """Build a filter sized for `capacity` distinct keys. Exceeding it only increases the false positive rate."""
        block_count = max(math.ceil(capacity / KEYS_PER_BLOCK), 1)
        words = [F.bit_or(_bit_mask(on, word)).alias(word) for word in WORD_COLUMNS]
        return cls(
            keys.groupBy(_block_index(on, block_count).alias("block")).agg(*words),
            block_count,
            on,
        )

    @property
    def is_small(self) -> bool:
        """Whether the filter can be broadcast."""
        return self.block_count <= MAX_BROADCAST_BLOCKS

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter. Shuffles them only if the filter is too large to broadcast."""
        return (
            df.withColumn("block", _block_index(self.on, self.block_count))
            .join(F.broadcast(self.blocks) if self.is_small else self.blocks, "block")
            .filter(
                all_of(
                    F.col(word).bitwiseAND(_bit_mask(self.on, word)) != 0
                    for word in WORD_COLUMNS
                )
            )
            .select(*df.columns)
        )


def _block_index(key_columns: Sequence[str], block_count: int) -> Column:
    return F.expr(f"pmod({_hash_sql(key_columns, 'block')}, {block_count:d})")


def _bit_mask(key_columns: Sequence[str], word: str) -> Column:
    return F.expr(f"shiftleft(1L, int({_hash_sql(key_columns, word)} & 63))")


def _hash_sql(key_columns: Sequence[str], seed: str) -> str:
    # Cast to bigint so that equal keys have the same hash regardless of their integer type.
    columns = ", ".join(f"bigint({name})" for name in key_columns)
    return f"xxhash64('{seed}', {columns})"
