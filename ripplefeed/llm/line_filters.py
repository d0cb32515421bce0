"""Sharded cuckoo filters over line digests, stored as one (`shard`, `filter`) row per shard.

A digest consists of two 64-bit columns: `high` determines the shard, and `low` is the key within that shard's filter.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplefeed.llm.cuckoo import CuckooFilter
from ripplefeed.llm.distributed import block_count
from ripplefeed.workspace import materialize

FILTERS_SCHEMA = "shard long, filter binary"
MAX_BROADCAST_BYTES = 32 * 2**20
LINES_PER_PROBE = 1_000_000


def build_filters(members: DataFrame, shards: int) -> DataFrame:
    """Build a filter for each shard that contains at least one digest from `members`."""

    def build_shard(shard: pa.Table) -> pa.Table:
        return _serialize_filter(
            shard, CuckooFilter.of(np.sort(shard["low"].to_numpy()))
        )

    return (
        _with_shard(members.select("high", "low"), shards)
        .groupBy("shard")
        .applyInArrow(build_shard, FILTERS_SCHEMA)
    )


def update_filters(
    filters: DataFrame, changes: DataFrame, members: DataFrame, shards: int
) -> DataFrame:
    """Apply `changes` and return the affected filters. A digest is inserted if `joins` is true and removed otherwise.

    Only missing or overflowing filters are rebuilt from `members`, the exact set of digests after the changes.
    """

    def update_shard(shard_changes: pa.Table, shard_filter: pa.Table) -> pa.Table:
        if not len(shard_filter):
            return _serialize_filter(shard_changes, None)
        cuckoo = CuckooFilter(shard_filter["filter"][0].as_py())
        keys = shard_changes["low"].to_numpy()
        is_insert = shard_changes["joins"].to_numpy()
        cuckoo.remove(keys[~is_insert])
        return _serialize_filter(
            shard_changes, cuckoo if cuckoo.insert(keys[is_insert]) else None
        )

    changes = _with_shard(changes.select("high", "low", "joins"), shards)
    affected_filters = filters.join(
        changes.select("shard").distinct(), "shard", "left_semi"
    )
    updated = materialize(
        changes.groupBy("shard")
        .cogroup(affected_filters.groupBy("shard"))
        .applyInArrow(update_shard, FILTERS_SCHEMA)
    )
    shards_to_rebuild = updated.filter("filter IS NULL").select("shard")
    if shards_to_rebuild.isEmpty():
        return updated
    rebuilt = build_filters(
        _with_shard(members, shards).join(shards_to_rebuild, "shard", "left_semi"),
        shards,
    )
    return updated.filter("filter IS NOT NULL").union(rebuilt)


def probe_filters(lines: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """Return the `lines` whose digest may be in its shard's filter. `lines` may be scanned twice.

    Small filters are broadcast. Otherwise lines are salted by a hash of the entire row and each filter is replicated
    across its shard's salts, so a line that occurs in every document does not cause skew.
    """
    if (
        filters.agg(F.sum(F.octet_length("filter"))).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES:
        return _probe_broadcast_filters(
            _with_shard(lines, shards), dict(filters.collect())
        ).drop("shard")

    def probe_shard(shard_lines: pa.Table, shard_filter: pa.Table) -> pa.Table:
        if not len(shard_filter):
            return shard_lines.slice(0, 0)
        return shard_lines.filter(
            CuckooFilter(shard_filter["filter"][0].as_py()).may_contain(
                shard_lines["low"].to_numpy()
            )
        )

    sharded = _with_shard(lines, shards)
    salt_counts = np.ones(shards, np.int64)
    for shard, count in sharded.groupBy("shard").count().collect():
        salt_counts[shard] = block_count(count, LINES_PER_PROBE)
    n_salts = F.get(F.lit(salt_counts), F.col("shard").cast("int"))
    salted = sharded.withColumn("salt", F.pmod(F.xxhash64(*lines.columns), n_salts))
    replicated_filters = filters.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    cogrouped = salted.groupBy("shard", "salt").cogroup(
        replicated_filters.groupBy("shard", "salt")
    )
    return cogrouped.applyInArrow(probe_shard, salted.schema).drop("shard", "salt")


def _probe_broadcast_filters(
    lines: DataFrame, serialized_filters: dict[int, bytes]
) -> DataFrame:
    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = {
            shard: CuckooFilter(serialized)
            for shard, serialized in serialized_filters.items()
        }
        for batch in batches:
            shard_ids = batch["shard"].to_numpy()
            keys = batch["low"].to_numpy()
            hits = np.zeros(len(batch), bool)
            for shard, cuckoo in filters.items():
                shard_mask = shard_ids == shard
                hits[shard_mask] = cuckoo.may_contain(keys[shard_mask])
            yield batch.filter(hits)

    return lines.mapInArrow(probe_partition, lines.schema)


def _with_shard(digests: DataFrame, shards: int) -> DataFrame:
    return digests.withColumn("shard", F.pmod("high", F.lit(shards)))


def _serialize_filter(shard: pa.Table, cuckoo: CuckooFilter | None) -> pa.Table:
    return pa.table(
        {
            "shard": shard["shard"][:1],
            "filter": pa.array([cuckoo and bytes(cuckoo)], pa.binary()),
        }
    )
