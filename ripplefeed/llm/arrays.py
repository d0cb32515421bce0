"""Lookups in sorted arrays, for the work inside one task."""

import numpy as np


def find_equal_ranges(
    sorted_keys: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each wanted key, where its run in `sorted_keys` starts and how long it is."""
    starts = np.searchsorted(sorted_keys, wanted)
    return starts, np.searchsorted(sorted_keys, wanted, side="right") - starts


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
