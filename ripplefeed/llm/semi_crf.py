"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A labelling splits a token sequence into segments. Label 0 marks a single token outside any entity. An entity is one of
the sequence's candidate segments, scored by span-level features, and each pair of adjacent labels adds a transition
score. Dynamic programming over segment end positions chooses boundaries and labels jointly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise, repeat
from typing import NamedTuple

import numpy as np

from ripplefeed.llm.descent import minimise_with_adam

LOG_ZERO = -np.inf
REGULARIZATION_STRENGTH = 0.1
MIN_FEATURE_COUNT = 3


class Lattice(NamedTuple):
    """The candidate segments of a token sequence. Those starting at token n have lengths 1 to `longest[n]` (none if 0).

    `features(start, length)` returns a candidate's feature names. All candidates must have the same number of features.
    """

    longest: Sequence[int]
    features: Callable[[int, int], Sequence[str]]

    def candidates(self) -> list[tuple[int, int]]:
        """Return the start token index and length of each candidate."""
        return [
            (start, length)
            for start, max_length in enumerate(self.longest)
            for length in range(1, max_length + 1)
        ]


# Maps (start token index, length) to the label of each entity in a sequence.
Entities = dict[tuple[int, int], int]


@dataclass(frozen=True)
class SemiCrf:
    """A semi-CRF with `weights[features[name], label]` and `transitions[label, next_label]`. The start label is 0."""

    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, examples: Sequence[tuple[Lattice, Entities]], labels: int, steps: int = 40
    ) -> SemiCrf:
        """Maximise the L2-regularised conditional likelihood. Every labelled entity must be a lattice candidate."""
        examples_by_size = defaultdict(list)
        for lattice, entities in examples:
            candidates = {
                segment: lattice.features(*segment) for segment in lattice.candidates()
            }
            examples_by_size[len(lattice.longest)].append((candidates, entities))
        feature_lists = (
            names
            for group in examples_by_size.values()
            for candidates, _ in group
            for names in candidates.values()
        )
        vocabulary = sorted(
            name
            for name, count in Counter(chain(*feature_lists)).items()
            if count >= MIN_FEATURE_COUNT
        )
        feature_index = {name: i for i, name in enumerate(vocabulary)}
        batches = [
            _Batch(size, group, feature_index, labels)
            for size, group in examples_by_size.items()
        ]

        def build_model(params: np.ndarray) -> SemiCrf:
            return cls(
                feature_index,
                *np.split(params.reshape(-1, labels), [len(feature_index)]),
            )

        def compute_gradient(params: np.ndarray) -> np.ndarray:
            return (
                sum(batch.gradient(build_model(params)).ravel() for batch in batches)
                + REGULARIZATION_STRENGTH * params
            )

        return build_model(
            minimise_with_adam(
                compute_gradient,
                (len(feature_index) + labels) * labels,
                steps,
                rate=0.5,
            )
        )

    def decode(self, lattice: Lattice) -> Entities:
        """Return the entities of the highest-scoring labelling using Viterbi decoding. Ties go to the lower labels."""
        size = len(lattice.longest)
        best_scores = np.full((size + 1, len(self.transitions)), -np.inf)
        best_scores[0, 0] = 0
        last_length = np.ones(best_scores.shape, np.int8)
        for start, max_length in enumerate(lattice.longest):
            prefix_scores = (best_scores[start, :, None] + self.transitions).max(axis=0)
            best_scores[start + 1, 0] = prefix_scores[0]
            if max_length:
                ends, lengths = np.s_[start + 1 : start + max_length + 1, 1:], range(
                    1, max_length + 1
                )
                scores = (
                    prefix_scores
                    + self._scores(
                        [lattice.features(start, length) for length in lengths]
                    )
                )[:, 1:]
                last_length[ends] = np.where(
                    scores > best_scores[ends],
                    np.array(lengths)[:, None],
                    last_length[ends],
                )
                best_scores[ends] = np.maximum(scores, best_scores[ends])

        entities = {}
        end = size
        label = int(best_scores[-1].argmax())
        while end:
            length = int(last_length[end, label])
            end -= length
            if label:
                entities[end, length] = label
            label = int((best_scores[end] + self.transitions[:, label]).argmax())
        return entities

    def _scores(self, candidates: Sequence[Sequence[str]]) -> np.ndarray:
        """Compute a [candidate, label] score matrix from each candidate's feature names. Unknown features score 0."""
        feature_ids = np.fromiter(
            map(self.features.get, chain(*candidates), repeat(len(self.weights))),
            np.int64,
        )
        return self._weights_and_zeros.take(
            feature_ids.reshape(len(candidates), -1).T, axis=0
        ).sum(axis=0)

    @cached_property
    def _weights_and_zeros(self) -> np.ndarray:
        return np.ascontiguousarray(
            np.vstack([self.weights, np.zeros(len(self.transitions))])
        )


class _Batch:
    """Equal-length training sequences and their candidate features. Segments are indexed [start, length - 1, example]."""

    def __init__(
        self,
        size: int,
        examples: Sequence[tuple[dict, Entities]],
        feature_index: dict[str, int],
        labels: int,
    ):
        max_length = max(
            (length for candidates, _ in examples for _, length in candidates),
            default=1,
        )
        self._true_segments = np.zeros((size, max_length, len(examples), labels))
        self._true_transitions = np.zeros((labels, labels))
        positions, active_features = [], []
        for example_idx, (candidates, entities) in enumerate(examples):
            for (start, length), names in candidates.items():
                active_features += [
                    (len(positions), feature_index[name])
                    for name in names
                    if name in feature_index
                ]
                positions.append((start, length - 1, example_idx))
            label_path = [[0]] * size
            for (start, length), label in entities.items():
                self._true_segments[start, length - 1, example_idx, label] = 1
                label_path[start : start + length] = [[label]] + [[]] * (length - 1)
            for transition in pairwise(sum(label_path, [0])):
                self._true_transitions[transition] += 1
        self._places = tuple(np.array(positions, np.int64).reshape(-1, 3).T)
        self._candidates, self._features = (
            np.array(active_features, np.int64).reshape(-1, 2).T
        )

    def gradient(self, model: SemiCrf) -> np.ndarray:
        """Return the loss gradient (expected minus observed counts), with feature rows followed by transition rows."""
        scores = np.full(self._true_segments.shape, LOG_ZERO)
        scores[self._places] = _sum_rows_by_group(
            model.weights, self._features, self._candidates, len(self._places[0])
        )
        scores[..., 0] = LOG_ZERO
        scores[:, 0, :, 0] = 0
        segment_marginals, expected_transitions = compute_marginals(
            scores, model.transitions
        )
        residuals = segment_marginals[self._places] - self._true_segments[self._places]
        residuals[:, 0] = 0
        weight_gradient = _sum_rows_by_group(
            residuals, self._candidates, self._features, len(model.weights)
        )
        return np.vstack(
            [weight_gradient, expected_transitions - self._true_transitions]
        )


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm over `scores[start, length - 1, example, label]`.

    Returns the marginal probability of each labelled segment and the expected transition counts across all examples.
    The sums are normalised to one after each token to prevent overflow on long sequences.
    """
    size, max_length, n_examples, n_labels = scores.shape
    segment_potentials = np.exp(scores)
    transition_potentials = np.exp(transitions)
    forward, backward = np.zeros((2, size + max_length + 1, n_examples, n_labels))
    scales = np.empty((size, n_examples, 1))
    forward[0, :, 0] = backward[size] = 1
    for start in range(size):
        ends = slice(start + 1, start + max_length + 1)
        forward[ends] += (forward[start] @ transition_potentials) * segment_potentials[
            start
        ]
        scales[start] = forward[start + 1].sum(axis=1, keepdims=True)
        forward[ends] /= scales[start]

    segment_marginals = np.empty(scores.shape)
    transition_sums = np.zeros(transition_potentials.shape)
    for start in reversed(range(size)):
        ends = slice(start + 1, start + max_length + 1)
        backward[ends] /= scales[start]
        suffix_weights = segment_potentials[start] * backward[ends]
        segment_marginals[start] = (
            forward[start] @ transition_potentials
        ) * suffix_weights
        suffix_totals = suffix_weights.sum(axis=0)
        transition_sums += forward[start].T @ suffix_totals
        backward[start] = suffix_totals @ transition_potentials.T
    return segment_marginals, transition_sums * transition_potentials


def _sum_rows_by_group(
    matrix: np.ndarray, row_indices: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum `matrix[row_indices]` by `group_ids`, returning one row for each of the `n_groups` groups."""
    return np.array(
        [
            np.bincount(group_ids, column.take(row_indices), n_groups)
            for column in matrix.T
        ]
    ).T
