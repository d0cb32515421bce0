"""Winnowing fingerprints (Schleimer et al., 2003) and banded local alignment, for finding known passages."""

import re
import string
from collections.abc import Sequence

import numpy as np

# Two texts that share GRAM_SIZE + WINDOW_SIZE - 1 consecutive alphanumeric characters share a fingerprint.
GRAM_SIZE = 12
WINDOW_SIZE = 4
MATCH, MISMATCH, GAP = 2, -1, -1

WORD = re.compile("[A-Za-z0-9]+")
_NON_ALPHANUMERIC_BYTES = bytes(
    set(range(256)) - set((string.ascii_letters + string.digits).encode())
)


def winnow(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimum n-gram hash and its position. Uses only ASCII letters and digits, ignoring case."""
    normalised = text.lower().translate(None, _NON_ALPHANUMERIC_BYTES)
    gram_count = len(normalised) - GRAM_SIZE + 1
    if gram_count < WINDOW_SIZE:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    blocks = np.ndarray(len(normalised) - 7, "<u8", normalised, strides=1)
    mixed = blocks[:gram_count] * np.uint64(0x9E3779B97F4A7C15) + blocks[
        GRAM_SIZE - 8 :
    ] * np.uint64(0xC2B2AE3D27D4EB4F)
    hashes = (mixed >> 32).astype(np.uint32)
    shifts = [
        slice(offset, gram_count - WINDOW_SIZE + 1 + offset)
        for offset in range(WINDOW_SIZE)
    ]
    window_minima = np.minimum.reduce([hashes[shift] for shift in shifts])
    is_selected = np.zeros(gram_count, bool)
    for shift in shifts:
        is_selected[shift] |= hashes[shift] == window_minima
    positions = np.flatnonzero(is_selected)
    return hashes[positions], positions


def align(
    template: Sequence[str], words: Sequence[str], low: int, high: int
) -> tuple[int, list[tuple[int, int]]]:
    """Run banded Smith-Waterman alignment, pairing word j with template word i only if `low` <= j - i <= `high`.

    Return the best score and the index pairs (i, j) of matching words. Ties go to the alignment that ends first.
    """
    word_to_id = {word: word_id for word_id, word in enumerate(template)}
    width = high - low + 1
    band_indices = range(low, high + len(template))
    word_ids = np.array(
        [
            word_to_id.get(words[j], -1) if 0 <= j < len(words) else -1
            for j in band_indices
        ]
    )
    # The score of an alignment that ends with the pair (i, j) is at [i + 1, j - i - low].
    scores = np.zeros(
        (len(template) + 1, width + 1), np.min_scalar_type(-MATCH * len(template) - 1)
    )
    gap_penalties = GAP * np.arange(width)
    for i, template_word in enumerate(template):
        diagonal = scores[i, :-1] + np.where(
            word_ids[i : i + width] == word_to_id[template_word], MATCH, MISMATCH
        )
        row_scores = np.maximum(np.maximum(diagonal, scores[i, 1:] + GAP), 0)
        scores[i + 1, :-1] = (
            np.maximum.accumulate(row_scores - gap_penalties) + gap_penalties
        )

    pairs, (row, column) = [], divmod(int(scores.argmax()), width + 1)
    best_score = int(scores[row, column])
    while score := int(scores[row, column]):
        i = row - 1
        is_match = word_ids[i + column] == word_to_id[template[i]]
        if score == scores[i, column] + (MATCH if is_match else MISMATCH):
            pairs += [(i, i + low + column)] if is_match else []
            row = i
        elif score == scores[i, column + 1] + GAP:
            row, column = i, column + 1
        else:
            column -= 1
    return best_score, pairs[::-1]
