"""Link all 64-bit fingerprints within a given Hamming distance using the generalised pigeonhole principle.

Split the bits into m partitions and assign each a threshold of at least -1, such that the thresholds sum to
distance - m + 1. Any two fingerprints within the distance are then within the threshold of at least one partition (Qin
et al., "GPH: Similarity Search in Hamming Space", 2018). Every such allocation gives exact results, so each fingerprint
uses the one with the fewest estimated candidates, which avoids hot buckets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplefeed.llm.arrays import find_equal_ranges, expand_ranges
from ripplefeed.llm.components import union_sets
from ripplefeed.llm.distributed import block_count, look_up, sum_counters
from ripplefeed.workspace import materialize

FINGERPRINT_BITS = 64
HISTOGRAM_BITS = 16
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 32
TILE_ROWS = 2048
ROWS_PER_CELL = 100_000
PAIRS_PER_BATCH = 2**20


@dataclass(frozen=True)
class BitPartitionLayout:
    """Bit positions for each partition, with histograms of their values across the corpus.

    Partitions wider than 16 bits are split into slices with one histogram each. Slices are assumed to be independent.
    """

    partitions: Sequence[Sequence[int]]
    histograms: np.ndarray

    @classmethod
    def fit(
        cls, fingerprints: DataFrame, distance: int, num_partitions: int | None = None
    ) -> BitPartitionLayout:
        """Fit the layout on all fingerprints. `num_partitions` defaults to the cheapest count for the corpus size."""

        def count_bit_pairs(batch: pa.RecordBatch, counters: np.ndarray) -> None:
            bits = np.c_[
                _bit_matrix(batch["fingerprint"].to_numpy(), range(FINGERPRINT_BITS)),
                np.ones(len(batch)),
            ]
            counters += (bits.T @ bits).astype(np.int64).ravel()

        cooccurrence = sum_counters(
            fingerprints, (FINGERPRINT_BITS + 1) ** 2, count_bit_pairs
        ).reshape(FINGERPRINT_BITS + 1, -1)
        total = int(cooccurrence[FINGERPRINT_BITS, FINGERPRINT_BITS])
        groups = group_correlated_bits(
            cooccurrence[:FINGERPRINT_BITS, :FINGERPRINT_BITS],
            total,
            num_partitions or choose_partition_count(total, distance),
        )
        slices = [bits for group in groups for bits in _split_bit_group(group)]

        def count_values(batch: pa.RecordBatch, counters: np.ndarray) -> None:
            for histogram, bits in zip(counters.reshape(len(slices), -1), slices):
                np.add.at(
                    histogram, _extract_bits(batch["fingerprint"].to_numpy(), bits), 1
                )

        histograms = sum_counters(
            fingerprints, len(slices) << HISTOGRAM_BITS, count_values
        )
        return cls(groups, histograms.reshape(len(slices), -1))

    def rings(self, distance: int) -> np.ndarray:
        """Count the fingerprints at Hamming distance exactly d from each slice value, indexed by [slice, d, value]."""
        distance_counts = np.zeros(
            (len(self.histograms), distance + 1, 1 << HISTOGRAM_BITS), np.float32
        )
        distance_counts[:, 0] = self.histograms
        for bit in range(HISTOGRAM_BITS):
            distance_counts[:, 1:] += distance_counts[
                :, :-1, np.arange(1 << HISTOGRAM_BITS) ^ (1 << bit)
            ]
        return distance_counts

    def costs(
        self, fingerprints: np.ndarray, distance_counts: np.ndarray
    ) -> np.ndarray:
        """Estimate the candidate count plus probe cost, indexed by [partition, threshold + 1, fingerprint]."""
        total = max(self.histograms[0].sum(), 1)
        width = distance_counts.shape[1]
        costs = np.zeros((len(self.partitions), width + 1, len(fingerprints)))
        counts_by_slice = iter(distance_counts)
        for cost, group in zip(costs, self.partitions):
            expected = np.zeros((width, len(fingerprints)))
            expected[0] = total
            for bits in _split_bit_group(group):
                probabilities = (
                    next(counts_by_slice)[:, _extract_bits(fingerprints, bits)] / total
                )
                expected = np.array(
                    [
                        (expected[: d + 1] * probabilities[d::-1]).sum(axis=0)
                        for d in range(width)
                    ]
                )
            probe_counts = np.array([[comb(len(group), d)] for d in range(width)])
            cost[1:] = np.cumsum(expected + PROBE_COST * probe_counts, axis=0)
        return costs


def find_spanning_edges(
    fingerprints: DataFrame,
    distance: int,
    num_partitions: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges (`node`, `other`) with the same connected components as all pairs within `distance` bits.

    `fingerprints` must have distinct values in its `fingerprint` column and is scanned several times. Each task
    verifies the candidates in its buckets and returns a spanning forest of the matches rather than all pairs. Hot
    buckets are split into tiles of about `tile_rows` entries by `tile_rows` probes, which are distributed across tasks.
    """
    if not 0 <= distance < FINGERPRINT_BITS:
        raise ValueError(f"the distance must be from 0 to {FINGERPRINT_BITS - 1}")
    layout = BitPartitionLayout.fit(fingerprints, distance, num_partitions)
    bucket_rows = _explode_entries_and_probes(
        materialize(with_thresholds(fingerprints, layout, distance)), layout
    )
    bucket_sizes = bucket_rows.groupBy("bucket").agg(
        F.count_if(~F.col("probes")).alias("entries"), F.count_if("probes").alias("n")
    )
    tile_counts = materialize(
        bucket_sizes.select(
            "bucket",
            (F.col("entries") + F.col("n")).alias("visits"),
            F.ceil(F.col("entries") / tile_rows).alias("down"),
            F.ceil(F.col("n") / tile_rows).alias("across"),
        )
    )
    estimated_rows = tile_counts.agg(
        F.sum(F.col("visits") * F.greatest(F.least("down", "across"), F.lit(1)))
    ).first()[0]
    parallelism = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_cells = max(block_count(estimated_rows or 0, ROWS_PER_CELL), 4 * parallelism)
    hot_buckets = tile_counts.filter("down > 1 OR across > 1").drop("visits")
    tiled = _assign_tiles(
        look_up(bucket_rows, hot_buckets, ["bucket"], "fingerprint", "left")
    )

    def verify_candidates(cell: pa.Table) -> pa.Table:
        return _build_spanning_forest(cell, distance)

    return tiled.groupBy(F.pmod("tile", F.lit(num_cells))).applyInArrow(
        verify_candidates, "node long, other long"
    )


def with_thresholds(
    fingerprints: DataFrame, layout: BitPartitionLayout, distance: int
) -> DataFrame:
    """Return each `fingerprint` with its minimum-cost `thresholds`, one per bit partition."""

    def allocate_thresholds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        distance_counts = layout.rings(distance)
        for batch in batches:
            thresholds = find_optimal_thresholds(
                layout.costs(batch["fingerprint"].to_numpy(), distance_counts)
            )
            threshold_lists = pa.FixedSizeListArray.from_arrays(
                thresholds.T.ravel(), len(thresholds)
            )
            yield pa.record_batch(
                {
                    "fingerprint": batch["fingerprint"],
                    "thresholds": threshold_lists.cast(pa.list_(pa.int32())),
                }
            )

    return fingerprints.mapInArrow(
        allocate_thresholds, "fingerprint long, thresholds array<int>"
    )


def find_optimal_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the thresholds with minimum total cost by dynamic programming, indexed by [partition, fingerprint].

    `costs` comes from `BitPartitionLayout.costs`. Thresholds start at -1 and share a budget of distance + 1 increments.
    """
    num_partitions, width, num_fingerprints = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        totals = np.full((width, width, num_fingerprints), np.inf)
        for allocation in range(width):
            totals[allocation, allocation:] = (
                cost[allocation] + min_costs[: width - allocation]
            )
        min_costs = totals.min(axis=0)
        choices.append(totals.argmin(axis=0))
    allocations = np.empty((num_partitions, num_fingerprints), np.int64)
    allocations[0] = width - 1
    for partition in range(num_partitions - 1, 0, -1):
        allocations[partition] = choices[partition - 1][
            allocations[0], np.arange(num_fingerprints)
        ]
        allocations[0] -= allocations[partition]
    return allocations - 1


def group_correlated_bits(
    cooccurrence: np.ndarray, total: int, num_partitions: int
) -> list[list[int]]:
    """Greedily partition the bits into evenly sized groups by correlation.

    Each group starts from the most correlated unassigned pair and grows by the bit most correlated with its members.
    `cooccurrence[i, j]` is the number of fingerprints, out of `total`, with both bits set.
    """
    probabilities = cooccurrence / max(total, 1)
    covariance = probabilities - np.outer(
        probabilities.diagonal(), probabilities.diagonal()
    )
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    correlation = np.abs(covariance / np.outer(stddev, stddev))
    np.fill_diagonal(correlation, 0)
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for remaining in range(num_partitions, 0, -1):
        width = len(unassigned) // remaining
        group = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        groups.append(group)
    return groups


def choose_partition_count(num_fingerprints: int, distance: int) -> int:
    """Return the cheapest number of bit partitions, at most `distance`, assuming uniformly distributed fingerprints.

    Larger corpora favour fewer, wider partitions, which need more probes but have much smaller buckets.
    """

    def estimate_cost(num_partitions: int) -> float:
        width = FINGERPRINT_BITS // num_partitions
        allocations = [
            len(split) for split in np.array_split(range(distance + 1), num_partitions)
        ]
        num_probes = sum(
            comb(width, num_flips)
            for allocation in allocations
            for num_flips in range(allocation)
        )
        return num_probes * (PROBE_COST + num_fingerprints / 2**width)

    return min(range(1, max(distance, 1) + 1), key=estimate_cost)


def _explode_entries_and_probes(
    fingerprints: DataFrame, layout: BitPartitionLayout
) -> DataFrame:
    """Return a row for each bucket a fingerprint is indexed in (`probes` false) and each bucket it probes (true)."""
    max_thresholds = fingerprints.agg(
        *(F.max(F.col("thresholds")[idx]) for idx in range(len(layout.partitions)))
    ).first()
    bucket_specs = []
    for idx, (group, threshold) in enumerate(zip(layout.partitions, max_thresholds)):
        flip_masks = [
            _bit_mask(bits)
            for count in range((threshold or 0) + 1)
            for bits in combinations(group, count)
        ]
        cumulative_counts = np.cumsum(
            [0, *(comb(len(group), count) for count in range((threshold or 0) + 1))]
        )
        probe_masks = F.slice(
            F.lit(np.array(flip_masks, np.int64)),
            1,
            F.get(F.lit(cumulative_counts), F.col("thresholds")[idx] + 1),
        )
        for is_probe, masks in (
            (False, F.array(F.lit(0).cast("long"))),
            (True, probe_masks),
        ):
            partition_mask = F.lit(_bit_mask(group)).cast("long")
            bucket_specs.append(
                F.struct(
                    F.lit(is_probe).alias("probes"),
                    partition_mask.alias("mask"),
                    masks.alias("flips"),
                )
            )
    by_partition = fingerprints.select("fingerprint", F.inline(F.array(*bucket_specs)))
    exploded = by_partition.select(
        "fingerprint", "probes", "mask", F.explode("flips").alias("flip")
    )
    partition_value = (
        F.col("fingerprint").bitwiseXOR(F.col("flip")).bitwiseAND(F.col("mask"))
    )
    return exploded.select(
        F.xxhash64("mask", partition_value).alias("bucket"), "probes", "fingerprint"
    )


def _assign_tiles(bucket_rows: DataFrame) -> DataFrame:
    """Replicate entries across a row of their bucket's tile grid and probes down a column, so each pair occurs once."""

    def when_probe(probe_value: Column, entry_value: Column) -> Column:
        return F.when(F.col("probes"), probe_value).otherwise(entry_value)

    grid_rows, grid_cols = (F.coalesce(name, F.lit(1)) for name in ("down", "across"))
    salt = F.pmod(F.xxhash64("fingerprint"), when_probe(grid_cols, grid_rows))
    replica = F.col("copy")
    replicated = bucket_rows.filter((grid_rows > 0) & (grid_cols > 0)).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), when_probe(grid_rows, grid_cols) - 1))
    )
    tile = F.xxhash64("bucket", when_probe(replica, salt), when_probe(salt, replica))
    return replicated.select(tile.alias("tile"), "probes", "fingerprint")


def _build_spanning_forest(cell: pa.Table, distance: int) -> pa.Table:
    cell = cell.sort_by("tile")
    tiles = cell["tile"].to_numpy()
    is_probe = cell["probes"].to_numpy()
    fingerprints, nodes = np.unique(cell["fingerprint"].to_numpy(), return_inverse=True)
    probe_nodes = nodes[is_probe]
    entry_nodes = nodes[~is_probe]
    roots = np.arange(len(fingerprints))
    starts, lengths = find_equal_ranges(tiles[~is_probe], tiles[is_probe])
    batch_starts = np.flatnonzero(
        np.diff(np.cumsum(lengths) // PAIRS_PER_BATCH, prepend=-1)
    )
    for start, end in pairwise([*batch_starts, len(probe_nodes)]):
        left = np.repeat(probe_nodes[start:end], lengths[start:end])
        right = entry_nodes[expand_ranges(starts[start:end], lengths[start:end])]
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= distance
        )
        union_sets(roots, left[is_match], right[is_match])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table(
        {"node": fingerprints[non_roots], "other": fingerprints[roots[non_roots]]}
    )


def _split_bit_group(group: Sequence[int]) -> list[np.ndarray]:
    return np.array_split(group, -(-len(group) // HISTOGRAM_BITS))


def _bit_matrix(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return fingerprints[:, None] >> np.asarray(bits) & 1


def _extract_bits(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return _bit_matrix(fingerprints, bits) @ (1 << np.arange(len(bits)))


def _bit_mask(bits: Sequence[int]) -> int:
    return int(np.uint64(sum(1 << bit for bit in bits)).view(np.int64))
