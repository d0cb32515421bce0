"""P-stable hash tables with query-directed probing (Datar et al., 2004; Lv et al., "Multi-Probe LSH", 2007).

Each hash function quantizes a Gaussian projection of a unit vector into fixed-width slots, and the tuple of a table's
hashes identifies a bucket. A neighbour outside the query's bucket most likely lies just across the nearest slot
boundaries. A perturbation shifts some hashes by one slot and is scored by the sum of squared distances to the
boundaries it crosses.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, replace

import numpy as np

from ripplefeed.llm.arrays import find_equal_ranges, expand_ranges

HASHES = 12
PERTURBATIONS = 256
# Initial slot width, as a multiple of the radius that contains most neighbours.
WIDTH_PER_RADIUS = 2.0
WIDTH_GROWTH_FACTOR = 1.15


@dataclass(frozen=True)
class HashFamily:
    """Hash functions for all tables, and the total number of buckets to probe per query.

    A bucket key is a random linear combination of its hashes, so perturbed keys can be computed by addition.
    """

    projections: np.ndarray
    offsets: np.ndarray
    multipliers: np.ndarray
    perturbations: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls,
        queries: np.ndarray,
        neighbours: np.ndarray,
        num_tables: int,
        target_recall: float,
    ) -> HashFamily:
        """Fit the smallest slot width and probe count that achieve `target_recall`.

        `queries` and `neighbours` are aligned arrays with one unit vector per ground-truth pair.
        """
        rng = np.random.default_rng(num_tables)
        radius = max(
            np.quantile(np.linalg.norm(queries - neighbours, axis=1), 0.9), 1e-3
        )
        family = cls(
            projections=rng.standard_normal((num_tables, HASHES, queries.shape[1]))
            / (WIDTH_PER_RADIUS * radius),
            offsets=rng.random((num_tables, HASHES)),
            multipliers=rng.integers(2**63, size=(num_tables, HASHES)) | 1,
            perturbations=generate_perturbations(HASHES, PERTURBATIONS),
            probes=num_tables * PERTURBATIONS,
        )
        while True:
            sequences = map(family.probe_sequence, queries)
            hit_masks = (
                np.isin(sequence, keys, kind="sort")
                for sequence, keys in zip(sequences, family.keys(neighbours))
            )
            num_probes = np.quantile(
                [np.r_[hits, True].argmax() + 1 for hits in hit_masks],
                target_recall,
                method="higher",
            )
            if num_probes <= family.probes:
                return replace(family, probes=max(int(num_probes), num_tables))
            family = replace(
                family, projections=family.projections / WIDTH_GROWTH_FACTOR
            )

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys, indexed by [vector, table]."""
        tables = zip(self.projections, self.offsets, self.multipliers)
        keys = [
            np.floor(unit_vectors @ axes.T + offsets).astype(np.int64) @ multipliers
            for axes, offsets, multipliers in tables
        ]
        return np.array(keys).T + np.arange(len(keys))

    def probe_sequence(self, unit_vector: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe across all tables, in ascending score order."""
        position = self.projections @ unit_vector + self.offsets
        slots = np.floor(position)
        boundary_distances = np.hstack([position - slots, slots + 1 - position])
        boundary_order = np.argsort(boundary_distances, axis=1)
        key_deltas = np.take_along_axis(
            np.hstack([-self.multipliers, self.multipliers]), boundary_order, axis=1
        )
        base_keys = (slots.astype(np.int64) * self.multipliers).sum(axis=1) + np.arange(
            len(slots)
        )
        scores = (
            np.take_along_axis(boundary_distances, boundary_order, axis=1) ** 2
            @ self.perturbations.T
        )
        keys = base_keys[:, None] + key_deltas @ self.perturbations.T
        return keys.ravel()[np.argsort(scores, axis=None)[: self.probes]]


class HashTables:
    """LSH tables over a set of unit vectors, stored as a single sorted array of bucket keys."""

    def __init__(self, family: HashFamily, unit_vectors: np.ndarray):
        keys = family.keys(unit_vectors)
        order = np.argsort(keys, axis=None)
        self._family = family
        self._size = len(unit_vectors)
        self._keys = keys.ravel()[order]
        self._rows = order // keys.shape[1]

    def candidates(self, unit_vector: np.ndarray) -> np.ndarray:
        """Return the sorted, distinct row indices found in the probed buckets of all tables."""
        is_candidate = np.zeros(self._size, bool)
        is_candidate[
            self._rows[
                expand_ranges(
                    *find_equal_ranges(
                        self._keys, self._family.probe_sequence(unit_vector)
                    )
                )
            ]
        ] = True
        return np.flatnonzero(is_candidate)


def generate_perturbations(num_hashes: int, count: int) -> np.ndarray:
    """Generate up to `count` perturbations in ascending order of expected score.

    Entry [perturbation, n] is 1 if the perturbation crosses the query's n-th nearest boundary.
    Boundaries n and 2 * num_hashes - 1 - n belong to the same hash and are mutually exclusive.
    """
    ranks = np.arange(1, num_hashes + 1)
    near_scores = ranks * (ranks + 1) / (4 * (num_hashes + 1) * (num_hashes + 2))
    expected_scores = np.r_[
        near_scores, (1 - ranks / (num_hashes + 1) + near_scores)[::-1]
    ]
    perturbations = [()]
    heap = [(expected_scores[0], (0,))]
    while heap and len(perturbations) < count:
        _, boundaries = heapq.heappop(heap)
        if not any(
            2 * num_hashes - 1 - boundary in boundaries for boundary in boundaries
        ):
            perturbations.append(boundaries)
        if (next_boundary := boundaries[-1] + 1) < 2 * num_hashes:
            for successor in (
                (*boundaries[:-1], next_boundary),
                (*boundaries, next_boundary),
            ):
                heapq.heappush(
                    heap, (expected_scores[list(successor)].sum(), successor)
                )
    return np.array(
        [
            np.isin(np.arange(2 * num_hashes), boundaries)
            for boundaries in perturbations
        ],
        np.int64,
    )


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow and underflow when squaring. Cosines are unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize the vectors so that Euclidean distance and cosine similarity give the same nearest neighbours."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cosine_similarities(
    vectors: np.ndarray, norms: np.ndarray, query: np.ndarray
) -> np.ndarray:
    """Return each vector's cosine similarity to the query. Unlike matmul, this scores identical rows identically."""
    return np.einsum("ij,j->i", vectors, query) / (norms * np.linalg.norm(query))
