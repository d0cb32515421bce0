"""Persisted Bloom filter for prefiltering tables by order ID without scanning the source of those IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplefeed.folder import Folder
from ripplefeed.operators.bloom import BLOCK_SCHEMA, BloomFilter
from ripplefeed.sources.segments import SegmentLog
from ripplefeed.workspace import materialize

_KEY = ("order_id",)


class KeyBloomFilter:
    """Persisted Bloom filter over order IDs."""

    def __init__(self, path: Folder):
        self.folder = path
        self._editions = SegmentLog(path, BLOCK_SCHEMA)

    def publish(self, order_ids: DataFrame) -> None:
        """Build and publish a Bloom filter sized for `order_ids`, superseding the previous version."""
        with self.folder.draft() as staging_dir:
            keys_df = materialize(order_ids.select(*_KEY), staging_dir / "keys")
            bloom = BloomFilter.of(keys_df, _KEY, keys_df.count())
            label = f"edition-{self._editions.next_number()}"
            self._editions.append(bloom.blocks, label, block_count=bloom.block_count)

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `order_id` matches the Bloom filter. False positives are possible."""
        return self._summary().candidates(df)

    def flagged_orders(self, df: DataFrame) -> DataFrame:
        """Return the `row_count` for each order in `df` that the Bloom filter might contain.

        A small filter is applied before aggregation to reduce the input. A large one is joined after aggregation,
        which removes any skew from hot keys.
        """

        def count_by_order(input_df: DataFrame) -> DataFrame:
            return input_df.groupBy(*_KEY).agg(F.count("*").alias("row_count"))

        bloom = self._summary()
        return (
            count_by_order(bloom.candidates(df))
            if bloom.is_small
            else bloom.candidates(count_by_order(df))
        )

    def _summary(self) -> BloomFilter:
        latest = self._editions.segments()[-1:]
        if not latest:
            raise FileNotFoundError(
                f"no summary has been published in {self.folder.path}"
            )
        return BloomFilter(
            self._editions.read(latest), latest[0].notes["block_count"], _KEY
        )
