"""A toxicity classifier: logistic regression on character n-grams that are scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and Bigrams", 2012. Each feature is a binary indicator for a hashed n-gram within
one word (including its boundaries), multiplied by the log ratio of its frequency in toxic and clean texts.

A text is split into sliding windows of `WINDOW_WORDS` words with 50% overlap and scored by its highest-scoring window.
Weights are non-negative, so benign words never offset toxic ones. Longer texts are more likely to have a high-scoring
window by chance, so a length allowance is subtracted: the score that clean examples reach once in that many words. The
allowance is capped at the window score that yields a probability of 0.5, so a window with twice that score gives a text
of any length a probability of at least 0.5.

Scores depend only on the text, which is never truncated. A null or empty text is scored from the bias alone. Every row
is scored, even if its `doc_id` is null or duplicated; empty input produces empty output. During training, null labels
are ignored, a document with multiple labels is toxic if any label is, and a document with multiple texts uses the
lexicographic maximum. Unless both classes are present, all texts get the smoothed fraction of toxic examples.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplefeed.llm.descent import minimise_with_adam
from ripplefeed.llm.distributed import sum_counters
from ripplefeed.llm.documents import make_text_mapper, map_texts, wrap_documents
from ripplefeed.workspace import materialize

NGRAM_LENGTHS = (4, 5, 6, 8, 10)
HASH_BITS = 20
WINDOW_WORDS = 256
# Number of characters hashed per chunk. Does not affect results.
WINDOW_CHARS = 2**18
# Non-alphanumeric ASCII characters are word delimiters. The last entry covers all non-ASCII characters.
IS_WORD_CHAR = np.array([chr(code).isalnum() for code in range(128)] + [True])

SAMPLE_ROWS = 20_000
SAMPLE_VALUES = 2_000_000
# A ratio shrinks to zero as its G statistic falls to this threshold.
MIN_EVIDENCE = 5.0
RATIO_BANDS = (1.0, 2.0, 3.0)
REGULARIZATION_STRENGTH = 1.0
PRIOR_SHARE = 0.1
# Text lengths (in non-overlapping windows) at which the allowance is calibrated, and its number of quantisation levels.
ALLOWANCE_LENGTHS = 2.0 ** np.arange(24)
ALLOWANCE_LEVELS = 256


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the selected n-gram hash `slots`, their ratio-scaled weights, the bias and length allowances."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float
    allowances: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_rows: int = SAMPLE_ROWS,
        sample_values: int = SAMPLE_VALUES,
    ) -> ToxicityModel:
        """Train a model from `labels` (`doc_id`, `toxic`).

        Ratios are computed from at most `sample_rows` labelled documents, sampled by id hash. Weights are fitted on
        enough of these to reach `sample_values` non-zero features in total across their highest-scoring windows.
        """
        examples = materialize(_sample_training_examples(docs, labels, sample_rows))
        total_count, toxic_count = examples.agg(
            F.count("*"), F.count_if(F.col("toxic") == 1)
        ).first()
        prior = float(
            np.log(
                (toxic_count + PRIOR_SHARE)
                / (total_count - toxic_count + 1 - PRIOR_SHARE)
            )
        )
        if toxic_count in (0, total_count):
            return cls(
                np.zeros(0, np.int64),
                np.zeros(0),
                prior,
                np.zeros(len(ALLOWANCE_LENGTHS)),
            )

        counts = sum_counters(examples, 2 << HASH_BITS, _count_ngrams).reshape(2, -1)
        toxic_share = (counts[1].sum() + 1) / (counts.sum() + 2)
        chunks = np.array_split(counts, 16, axis=1)
        slots = np.flatnonzero(
            np.concatenate(
                [
                    _leave_one_out_ratios(*chunk, toxic_share).any(axis=0)
                    for chunk in chunks
                ]
            )
        )
        *leave_one_out, ratios = _leave_one_out_ratios(*counts[:, slots], toxic_share)

        # Scale each example by its leave-one-out ratios to avoid overfitting to rare n-grams.
        targets, scales, rows, features = _build_feature_matrix(
            examples, slots, ratios, sample_values
        )
        values = np.array(leave_one_out)[targets[rows], features]
        bias, band_weights, weights = _fit_logistic_regression(
            targets, scales, rows, features, values, len(slots), prior
        )

        def apply_weights(ratios: np.ndarray) -> np.ndarray:
            return ratios * np.maximum(
                weights + band_weights[np.searchsorted(RATIO_BANDS, ratios)], 0
            )

        allowances = _calibrate_allowances(
            examples.filter("toxic = 0"),
            slots,
            apply_weights(leave_one_out[0]),
            max(-bias, 0),
        )
        return cls(slots, apply_weights(ratios), bias, allowances)

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return each row's `keep` columns and `score`, the probability that its text is toxic."""
        slots = self.slots
        weights = self.weights
        bias = self.bias
        allowances = self.allowances

        def create_mapper():
            slot_index = _build_slot_index(slots)

            def score_text(text: str) -> tuple[float]:
                windows = WindowFeatures(text, slot_index)
                allowance = np.interp(
                    windows.words / WINDOW_WORDS, ALLOWANCE_LENGTHS, allowances
                )
                return (
                    _sigmoid(
                        bias + max(windows.evidence(weights).max() - allowance, 0)
                    ),
                )

            return make_text_mapper(score_text)

        return map_texts(docs, create_mapper, "score double", keep)


class WindowFeatures:
    """Sliding-window features of a text. `numbers` and `features` hold the sorted, distinct (window, feature) pairs.

    `slot_index` maps each hash slot to its feature index, or -1. Window n consists of half-windows n and n + 1.
    """

    def __init__(self, text: str, slot_index: np.ndarray):
        stride, chunks = WINDOW_WORDS // 2, []
        for slots, word_indices, word_count in _iter_ngram_hashes(text):
            features = slot_index.take(slots)
            matched = np.flatnonzero(features >= 0)
            chunks.append(
                (word_indices[matched].astype(np.int64) // stride) << HASH_BITS
                | features[matched]
            )
            self.words = word_count
        self.count = max((self.words - 1) // stride, 1)
        half_window_ids, features = np.divmod(np.concatenate(chunks), 1 << HASH_BITS)
        window_ids = np.maximum(half_window_ids - 1, 0), np.minimum(
            half_window_ids, self.count - 1
        )
        pairs = _sorted_unique(*(ids << HASH_BITS | features for ids in window_ids))
        self.numbers, self.features = np.divmod(pairs, 1 << HASH_BITS)
        # Upweight n-grams in texts shorter than one window, where fewer occur by chance.
        self.scale = (125 / (min(self.words, WINDOW_WORDS) + 25)) ** 0.5

    def evidence(self, weights: np.ndarray) -> np.ndarray:
        """Return each window's score: the scaled sum of its feature weights."""
        return self.scale * np.bincount(
            self.numbers, weights[self.features], self.count
        )


def hash_ngrams(text: str) -> np.ndarray:
    """Return the sorted, distinct n-gram hashes of the lower-cased words, each padded with a space on both sides."""
    slots = np.zeros(0, np.uint32)
    for chunk_slots, _, _ in _iter_ngram_hashes(text):
        slots = _sorted_unique(slots, chunk_slots)
    return slots


def _iter_ngram_hashes(text: str) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield the n-gram hashes, their word indices and the cumulative word count for each chunk of the text."""
    padded, last_word_index = f" {text.lower()} ", -1
    for start in range(0, len(padded) - 1, WINDOW_CHARS):
        chunk = padded[start : start + WINDOW_CHARS + NGRAM_LENGTHS[-1] - 1]
        codes = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        in_word = IS_WORD_CHAR.take(codes, mode="clip")
        # A word starts at its leading space.
        char_to_word = last_word_index + np.cumsum(
            in_word[1:] & ~in_word[:-1], dtype=np.int32
        )
        last_word_index = char_to_word[:WINDOW_CHARS][-1]
        hashes = codes = np.where(in_word, codes, ord(" "))
        slots = []
        word_indices = []
        is_valid_ngram = np.ones(len(codes) - 1, bool)
        for length in range(2, NGRAM_LENGTHS[-1] + 1):
            hashes = hashes[:-1] * np.uint32(0x01000193) + codes[length - 1 :]
            if length in NGRAM_LENGTHS:
                offsets = np.flatnonzero(is_valid_ngram)
                slots.append(
                    hashes.take(offsets) * np.uint32(0x9E3779B1) >> (32 - HASH_BITS)
                )
                word_indices.append(char_to_word.take(offsets))
            is_valid_ngram = is_valid_ngram[:-1] & in_word[length - 1 : -1]
        yield np.concatenate(slots), np.concatenate(word_indices), int(
            last_word_index
        ) + 1


def _sorted_unique(*arrays: np.ndarray) -> np.ndarray:
    values = np.sort(np.concatenate(arrays))
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _build_slot_index(slots: np.ndarray) -> np.ndarray:
    slot_index = np.full(1 << HASH_BITS, -1, np.int32)
    slot_index[slots] = np.arange(len(slots))
    return slot_index


def log_count_ratios(
    clean_counts: np.ndarray, toxic_counts: np.ndarray, toxic_share: float
) -> np.ndarray:
    """Compute log-count ratios, with smoothing and shrinkage, from per-class n-gram document frequencies.

    `toxic_share` is the fraction of all n-gram counts that comes from toxic texts. Negative ratios are clipped to zero
    so that benign words do not offset toxic ones.
    """
    observed = np.maximum([clean_counts, toxic_counts], 0)
    shares = np.array([[1 - toxic_share], [toxic_share]])
    log_rates = np.log(observed / shares + 2)
    expected = np.maximum(observed.sum(axis=0), 1) * shares
    g_statistic = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    )
    return np.maximum(log_rates[1] - log_rates[0], 0) * (
        1 - MIN_EVIDENCE / np.maximum(g_statistic, MIN_EVIDENCE)
    )


def _leave_one_out_ratios(
    clean_counts: np.ndarray, toxic_counts: np.ndarray, toxic_share: float
) -> np.ndarray:
    """Return the ratios with one clean text held out, with one toxic text held out, and with all texts."""
    variants = (
        (clean_counts - 1, toxic_counts),
        (clean_counts, toxic_counts - 1),
        (clean_counts, toxic_counts),
    )
    return np.array([log_count_ratios(*counts, toxic_share) for counts in variants])


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, sample_rows: int
) -> DataFrame:
    binary_labels = labels.select(
        F.col("doc_id").cast("long"),
        (F.col("toxic").cast("int") != 0).cast("int").alias("toxic"),
    )
    doc_labels = (
        binary_labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    matched_labels = doc_labels.join(
        wrap_documents(docs).select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample = matched_labels.orderBy(F.xxhash64("doc_id")).limit(sample_rows)
    text = F.make_valid_utf8(F.max("text")).alias("text")
    return (
        wrap_documents(docs)
        .join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(text)
    )


def _count_ngrams(batch: pa.RecordBatch, counters: np.ndarray) -> None:
    for label, text in zip(batch["toxic"].to_pylist(), batch["text"]):
        counters.reshape(2, -1)[label, hash_ngrams(text.as_py() or "")] += 1


def _build_feature_matrix(
    examples: DataFrame, slots: np.ndarray, ratios: np.ndarray, sample_values: int
) -> tuple[np.ndarray, ...]:
    """Return each example's label and length scale, and each non-zero feature's row index and index into `slots`.

    As in scoring, only the highest-scoring window is used. Weights are not fitted yet, so the ratios serve as a proxy.
    """

    def create_mapper():
        slot_index = _build_slot_index(slots)
        weights = ratios**2

        def extract_features(text: str) -> tuple[float, np.ndarray]:
            windows = WindowFeatures(text, slot_index)
            top_window = windows.evidence(weights).argmax()
            return windows.scale, windows.features[
                windows.numbers == top_window
            ].astype(np.int32)

        return make_text_mapper(extract_features)

    ranked = examples.withColumn("rank", F.xxhash64("doc_id"))
    matrix = materialize(
        map_texts(
            ranked,
            create_mapper,
            "scale double, features array<int>",
            ["rank", "toxic"],
        )
    )
    ranks, sizes = np.array(
        sorted(matrix.select("rank", F.size("features")).collect())
    ).T
    last_rank = ranks[np.cumsum(sizes) - sizes < sample_values][-1]
    table = matrix.filter(F.col("rank") <= int(last_rank)).toArrow().sort_by("rank")
    feature_lists = table["features"].combine_chunks()
    rows = np.repeat(
        np.arange(len(table), dtype=np.int32), feature_lists.value_lengths().to_numpy()
    )
    return (
        table["toxic"].to_numpy(),
        table["scale"].to_numpy(),
        rows,
        feature_lists.flatten().to_numpy(),
    )


def _fit_logistic_regression(
    targets: np.ndarray,
    scales: np.ndarray,
    rows: np.ndarray,
    features: np.ndarray,
    ratios: np.ndarray,
    feature_count: int,
    prior: float,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Fit the bias, one weight per ratio band, and each feature's offset from its band weight.

    The L2 penalty shrinks features towards their band weight, so rare features stay close to the naive Bayes estimate.
    A feature whose combined weight is negative is treated as absent.
    """
    bands = np.searchsorted(RATIO_BANDS, ratios)
    band_count = len(RATIO_BANDS) + 1
    values = ratios * scales[rows]

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        bias_offset, band_weights, weights = np.split(parameters, [1, 1 + band_count])
        combined_weights = band_weights[bands] + weights[features]
        logits = (
            prior
            + bias_offset
            + np.bincount(rows, values * np.maximum(combined_weights, 0), len(targets))
        )
        errors = _sigmoid(logits) - targets
        grad_terms = errors[rows] * values * (combined_weights >= 0)
        loss_grad = np.r_[
            errors.sum(),
            np.bincount(bands, grad_terms, band_count),
            np.bincount(features, grad_terms, feature_count),
        ]
        return loss_grad + REGULARIZATION_STRENGTH * parameters

    fitted = minimise_with_adam(
        compute_gradient, 1 + band_count + feature_count, steps=200, rate=0.05
    )
    bias_offset, band_weights, weights = np.split(fitted, [1, 1 + band_count])
    return prior + float(bias_offset[0]), band_weights, weights


def _calibrate_allowances(
    clean_examples: DataFrame,
    slots: np.ndarray,
    weights: np.ndarray,
    max_allowance: float,
) -> np.ndarray:
    """For each n in `ALLOWANCE_LENGTHS`, return the score reached by 1 in n clean windows, capped at `max_allowance`."""
    levels = np.linspace(0, max_allowance, ALLOWANCE_LEVELS)

    def update_histogram(batch: pa.RecordBatch, counters: np.ndarray) -> None:
        slot_index = _build_slot_index(slots)
        for text in batch["text"]:
            window_scores = WindowFeatures(text.as_py() or "", slot_index).evidence(
                weights
            )
            np.add.at(
                counters, np.searchsorted(levels, window_scores, side="right") - 1, 1
            )

    cumulative_counts = np.cumsum(
        sum_counters(clean_examples, len(levels), update_histogram)
    )
    return levels[
        np.searchsorted(
            cumulative_counts, cumulative_counts[-1] * (1 - 1 / ALLOWANCE_LENGTHS)
        )
    ]


def _sigmoid(logits):
    return 0.5 + 0.5 * np.tanh(logits / 2)
