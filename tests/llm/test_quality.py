import pytest

from ripplefeed.llm import plans, plans_sql
from ripplefeed.llm.quality import (
    RULE_BITS,
    POLICIES,
    STANDARD_POLICY,
    Policy,
    QualityLedger,
    filter_by_quality,
    measure,
)
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_rows,
)
from tests.support import assert_matches_sql, to_multiset


def test_quality_verdicts_match_reference_sql(spark, any_corpus):
    assert_matches_sql(
        plans.quality_verdicts(spark, any_corpus),
        plans_sql.QUALITY_VERDICTS,
        any_corpus,
    )


def test_measure_returns_expected_metrics():
    metrics = measure("a b c d e\n \nX é# 12 12\n \na b c d e\na b c d e ".encode())
    assert metrics._asdict() == {
        "n_words": 19,
        "word_chars": 22,
        "n_symbols": 1,
        "n_dup_lines": 1,
        "n_repeat_words": 15,
        "n_lines": 4,
        "n_letters": 17,
        "n_upper_words": 1,
        "n_stutter_words": 1,
        "top_word_count": 3,
    }


def test_each_rule_violation_sets_its_bit_and_clean_text_sets_none(spark):
    words = generate_text(0).split()
    failing_texts = {
        "too_short": None,
        "repeated_passages": " ".join(words * 2),
        "many_symbols": "## ".join(words),
        "repeated_lines": "\nmenu\n".join(words),
        "shouting": " ".join(words).upper(),
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "dominant_word": " buy ".join(words),
        "few_letters": " ".join(map(str, range(1000, 1060))),
        "odd_word_length": " ".join(word * 5 for word in words),
        "under_fifty_words": " ".join(words[:49]),
    }
    ledger = QualityLedger.build(
        make_documents_df(
            spark,
            [
                (0, " ".join(words)),
                *((RULE_BITS[rule], failing_texts[rule]) for rule in RULE_BITS),
            ],
        )
    )
    masks = dict(ledger.rows.select("doc_id", "failed_rules").collect())
    assert masks.pop(0) == 0
    assert all(mask & bit for bit, mask in masks.items())


def test_policy_comparison_and_ablations_use_stored_bitmasks(spark, folder):
    QualityLedger.build(
        make_documents_df(spark, make_edge_case_documents()), folder / "ledger"
    )
    ledger = QualityLedger.open(folder / "ledger")
    rows = [
        (
            {rule for rule in RULE_BITS if row.failed_rules & RULE_BITS[rule]},
            row.n_words,
        )
        for row in ledger.rows.collect()
    ]

    def count_retained(rules):
        word_counts = [
            n_words for failed_rules, n_words in rows if not failed_rules & set(rules)
        ]
        return len(word_counts), sum(word_counts)

    assert to_multiset(ledger.compare().drop("fired_rules")) == to_multiset(
        (p.version, *count_retained(p.rules)) for p in POLICIES
    )
    expected = []
    for rule in RULE_BITS:
        failures = [failed_rules for failed_rules, _ in rows if rule in failed_rules]
        deltas = (
            abs(a - b)
            for a, b in zip(
                count_retained(STANDARD_POLICY.rules),
                count_retained(set(STANDARD_POLICY.rules) ^ {rule}),
            )
        )
        implied_mask = (
            sum(RULE_BITS[shared_rule] for shared_rule in set.intersection(*failures))
            if failures
            else None
        )
        expected.append(
            (rule, rule in STANDARD_POLICY.rules, len(failures), *deltas, implied_mask)
        )
    assert to_multiset(ledger.ablations()) == to_multiset(expected)


def test_standard_policy_matches_labels(spark, sample_corpus):
    quality_labels = dict(read_rows(sample_corpus, "labels", "doc_id", "quality"))
    rows = [
        row
        for row in plans.quality_verdicts(spark, sample_corpus).collect()
        if row.doc_id in quality_labels
    ]
    assert all(
        row.kept for row in rows if quality_labels[row.doc_id] and not row.base_failed
    )
    assert not any(row.kept for row in rows if not quality_labels[row.doc_id])


def test_filter_returns_passing_rows_and_preserves_schema(spark, odd_corpus):
    docs_df = plans.read_table(spark, odd_corpus, "documents")
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.schema == docs_df.schema and to_multiset(
        filtered_df
    ) <= to_multiset(docs_df)
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        plans.quality_verdicts(spark, odd_corpus).filter("kept").select("doc_id")
    )


def test_policy_rejects_unknown_rule():
    with pytest.raises(ValueError, match="too_long"):
        Policy(4, ("too_long",))
