"""Rule-based quality filtering, with failures stored as bitmasks in a ledger table.

The texts are scanned once. The ledger stores each document's metrics and one bit per failed rule. A policy is a mask
over these bits, so evaluating another policy or running a rule ablation never rescans the texts.

Words are split on ASCII whitespace. A null or empty text has no words and fails `too_short`. Every input row produces
one ledger row, even if its `doc_id` is null or duplicated; empty input produces an empty ledger. Columns other than
`doc_id` and `text` do not affect the result, regardless of their names.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplefeed.folder import Folder
from ripplefeed.llm.documents import (
    count_code_points,
    make_utf8_mapper,
    map_texts,
    unwrap_documents,
    wrap_documents,
)
from ripplefeed.workspace import materialize

WINDOW_SHIFTS = (1, 2, 1)
SYMBOLS = b"#*$%&|<>"
DIGITS_AND_PUNCTUATION = (string.digits + string.punctuation).encode()


class QualityMetrics(NamedTuple):
    """Text statistics used by the quality rules.

    `n_repeat_words` counts words inside a 5-gram that occurs more than once, `n_dup_lines` counts duplicates of an
    earlier line, and `n_stutter_words` counts words equal to the previous word. Characters are counted as code points.
    """

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_letters: int
    n_upper_words: int
    n_stutter_words: int
    top_word_count: int


# Each rule's failure condition, as a SQL predicate over the metrics. Append only: a rule's position determines its bit.
RULES = {
    "too_short": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "n_dup_lines >= 3 AND 100 * n_dup_lines > 40 * n_lines",
    "shouting": "100 * n_upper_words > 60 * n_words",
    "stuttering": "100 * n_stutter_words > 35 * n_words",
    "dominant_word": "top_word_count >= 10 AND 100 * top_word_count > 35 * n_words",
    "few_letters": "100 * n_letters < 40 * word_chars",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "under_fifty_words": "n_words < 50",
}
RULE_BITS = {rule: 1 << position for position, rule in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document is kept if it passes all of them."""

    version: int
    rules: tuple[str, ...]

    def __post_init__(self):
        if unknown_rules := set(self.rules) - set(RULES):
            raise ValueError(f"unknown rules: {sorted(unknown_rules)}")

    def violations(self) -> Column:
        """Return `failed_rules` masked to the rules in this policy."""
        return F.col("failed_rules").bitwiseAND(
            sum(RULE_BITS[rule] for rule in set(self.rules))
        )

    def keeps(self) -> Column:
        """Return a predicate that is true for ledger rows that pass this policy."""
        return self.violations() == 0


BASE_POLICY = Policy(1, ("too_short", "repeated_passages"))
STANDARD_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "shouting",
        "stuttering",
        "dominant_word",
        "few_letters",
    ),
)
STRICT_POLICY = Policy(
    3, (*STANDARD_POLICY.rules, "odd_word_length", "under_fifty_words")
)
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


@dataclass(frozen=True)
class QualityLedger:
    """A persisted table with one row per document: `doc_id`, its `QualityMetrics` and the `failed_rules` bitmask."""

    rows: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, folder: Folder | None = None) -> QualityLedger:
        """Evaluate all rules and write the ledger to a new folder, by default in the shared workspace."""
        return cls(
            materialize(_evaluate_rules(wrap_documents(docs), keep=["doc_id"]), folder)
        )

    @classmethod
    def open(cls, folder: Folder) -> QualityLedger:
        """Load a ledger written by `build`."""
        return cls(folder.spark.read.parquet(folder.path))

    def verdicts(self, policy: Policy = STANDARD_POLICY) -> DataFrame:
        """Apply `policy` to the ledger rows, adding the `kept` flag and `policy_version`."""
        return self.rows.withColumns(
            {"kept": policy.keeps(), "policy_version": F.lit(policy.version)}
        )

    def compare(self, policies: Sequence[Policy] = POLICIES) -> DataFrame:
        """Count kept documents and words per `policy_version`, with `fired_rules`, the bitmask of violated rules."""
        outcomes = [
            F.struct(
                F.lit(p.version).alias("policy_version"), p.violations().alias("bits")
            )
            for p in policies
        ]
        passes_policy = F.col("bits") == 0
        return (
            self._by_mask()
            .select("n_docs", "n_words", F.inline(F.array(*outcomes)))
            .groupBy("policy_version")
            .agg(
                _sum_if(passes_policy, "n_docs").alias("kept_docs"),
                _sum_if(passes_policy, "n_words").alias("kept_words"),
                F.bit_or("bits").alias("fired_rules"),
            )
        )

    def ablations(self, policy: Policy = STANDARD_POLICY) -> DataFrame:
        """Report the effect of removing each `rule` from the policy, or adding it, with all other rules unchanged.

        `failed_docs` counts documents that fail the rule. `decided_docs` counts those whose outcome depends on it
        alone, and `decided_words` is their word count. `implied_rules` is the bitwise AND of the failing documents'
        bitmasks, or null if no document fails the rule.
        """
        rule_structs = [
            F.struct(
                F.lit(rule).alias("rule"),
                F.lit(rule in policy.rules).alias("in_policy"),
                F.lit(bit).alias("bit"),
            )
            for rule, bit in RULE_BITS.items()
        ]
        fails_rule = F.col("failed_rules").bitwiseAND(F.col("bit")) != 0
        is_only_failure = fails_rule & (
            policy.violations().bitwiseAND(F.bitwise_not("bit")) == 0
        )
        return (
            self._by_mask()
            .select("*", F.inline(F.array(*rule_structs)))
            .groupBy("rule", "in_policy")
            .agg(
                _sum_if(fails_rule, "n_docs").alias("failed_docs"),
                _sum_if(is_only_failure, "n_docs").alias("decided_docs"),
                _sum_if(is_only_failure, "n_words").alias("decided_words"),
                F.bit_and(F.when(fails_rule, F.col("failed_rules"))).alias(
                    "implied_rules"
                ),
            )
        )

    def _by_mask(self) -> DataFrame:
        return self.rows.groupBy("failed_rules").agg(
            F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
        )


def filter_by_quality(docs: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Return the rows that pass `policy`, unchanged. Bitmasks are computed inline, so no shuffle is needed."""
    return unwrap_documents(
        _evaluate_rules(wrap_documents(docs), keep=["row", "text"]).filter(
            policy.keeps()
        ),
        docs.columns,
    )


def measure(text: bytes) -> QualityMetrics:
    """Compute quality metrics for one text. Blank lines are ignored, and all non-ASCII characters count as letters."""
    words = text.split()
    word_ids = np.fromiter(map({}.setdefault, words, count()), np.int64, len(words))
    word_bytes = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_chars = count_code_points(word_bytes)
    return QualityMetrics(
        n_words=len(words),
        word_chars=word_chars,
        n_symbols=_count_chars(SYMBOLS, word_bytes),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_words_in_repeated_windows(word_ids),
        n_lines=len(lines),
        n_letters=word_chars - _count_chars(DIGITS_AND_PUNCTUATION, word_bytes),
        n_upper_words=sum(map(bytes.isupper, words)),
        n_stutter_words=np.count_nonzero(word_ids[1:] == word_ids[:-1]),
        top_word_count=np.bincount(word_ids).max(initial=0),
    )


def _evaluate_rules(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    schema = ", ".join(f"{name} long" for name in QualityMetrics._fields)
    failure_bits = (
        F.expr(condition).cast("long") * RULE_BITS[rule]
        for rule, condition in RULES.items()
    )
    metrics_df = map_texts(docs, lambda: make_utf8_mapper(measure), schema, keep)
    return metrics_df.withColumn(
        "failed_rules", reduce(lambda mask, bit: mask.bitwiseOR(bit), failure_bits)
    )


def _count_chars(target_chars: bytes, text: bytes) -> int:
    return len(text) - len(text.translate(None, target_chars))


def _count_words_in_repeated_windows(word_ids: np.ndarray) -> int:
    # Enumerate distinct pairs of shifted n-gram IDs to get collision-free IDs for 2-grams, then 4-grams, then 5-grams.
    ngram_ids = word_ids
    for shift in WINDOW_SHIFTS:
        ngram_ids = np.unique(
            ngram_ids[:-shift] * len(word_ids) + ngram_ids[shift:], return_inverse=True
        )[1]
    if not len(ngram_ids):
        return 0
    return np.count_nonzero(
        np.convolve(
            np.bincount(ngram_ids)[ngram_ids] > 1, np.ones(1 + sum(WINDOW_SHIFTS))
        )
    )


def _sum_if(condition: Column, column: str) -> Column:
    return F.sum(F.when(condition, F.col(column)).otherwise(0))
