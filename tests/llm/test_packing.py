import struct
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ripplefeed.llm import plans
from ripplefeed.llm.packing import (
    SEQUENCE_TOKENS,
    pack_best_fit,
    build_sequences,
    plan_sequences,
)
from tests.llm.corpus import generate_text, write_corpus
from tests.support import to_multiset, create_dataframe

LENGTH_SCHEMA = "doc_id long, n_tokens long, source string, cluster long"


def validate_sequences(rows, capacity, per_source=1):
    sequences = defaultdict(list)
    for row in sorted(
        (row for row in rows if row.n_tokens), key=lambda row: row.position
    ):
        sequences[row.sequence_id].append(row)
    for chunks in sequences.values():
        *offsets, total_tokens = accumulate(
            (chunk.n_tokens for chunk in chunks), initial=0
        )
        assert [(chunk.position, chunk.sequence_offset) for chunk in chunks] == list(
            enumerate(offsets)
        )
        assert total_tokens <= capacity
        for column, limit in (("source", per_source), ("cluster", 1)):
            assert (
                max(
                    Counter(
                        chunk[column] for chunk in chunks if chunk[column] is not None
                    ).values(),
                    default=0,
                )
                <= limit
            )
    return sequences


def split_into_chunks(lengths, capacity):
    return [
        (doc_id, offset, min(capacity, length - offset))
        for doc_id, length in lengths
        for offset in range(0, max(length, 1), capacity)
    ]


@given(
    st.lists(
        st.tuples(
            st.integers(1, 10),
            st.sampled_from([None, "a", "b", "c"]),
            st.none() | st.integers(0, 5),
        )
    ),
    st.integers(1, 3),
)
def test_best_fit_selects_fullest_compatible_bin(items, per_source):
    bins, expected = [], []
    for size, source, cluster in items:
        candidates = [
            (-sum(item[0] for item in bin_items), bin_index)
            for bin_index, bin_items in enumerate([*bins, []])
            if sum(item[0] for item in bin_items) + size <= 10
            and (
                source is None
                or [item[1] for item in bin_items].count(source) < per_source
            )
            and (cluster is None or cluster not in [item[2] for item in bin_items])
        ]
        negated_fill, bin_index = min(candidates)
        bins += [[]] * (bin_index == len(bins))
        expected.append((bin_index, len(bins[bin_index]), -negated_fill))
        bins[bin_index].append((size, source, cluster))
    assert (
        list(
            pack_best_fit(
                *([item[field] for item in items] for field in range(3)), 10, per_source
            )
        )
        == expected
    )


def test_packs_every_token_once_within_constraints(spark, any_corpus):
    rows = plans.packed_sequences(spark, any_corpus).collect()
    lengths = (
        plans.bpe_round_trip(spark, any_corpus).select("doc_id", "n_tokens").collect()
    )
    validate_sequences(rows, SEQUENCE_TOKENS)
    assert to_multiset(
        (row.doc_id, row.doc_offset, row.n_tokens) for row in rows
    ) == to_multiset(split_into_chunks(lengths, SEQUENCE_TOKENS))


def test_near_duplicates_from_different_sources_are_packed_separately(spark, tmp_path):
    texts = [
        (1, generate_text(1, 200)),
        (2, generate_text(1, 165)),
        (None, generate_text(2, 30)),
        (None, f"{generate_text(2, 30)}\n"),
        (3, generate_text(3)),
    ]
    docs = [
        (doc_id, text, None, f"source {index}", len(text))
        for index, (doc_id, text) in enumerate(texts)
    ]
    rows = plans.packed_sequences(
        spark, write_corpus(tmp_path, documents=docs)
    ).collect()
    assert len(validate_sequences(rows, SEQUENCE_TOKENS)) == 2
    for ids in ([1, 2], [None]):
        first, second = (row for row in rows if row.doc_id in ids)
        assert first.n_tokens + second.n_tokens <= SEQUENCE_TOKENS
        assert first.sequence_id != second.sequence_id


def test_best_fit_skips_conflicting_bins(spark):
    lengths = [
        (1, 8, "a", 1),
        (2, 7, "b", 2),
        (3, 6, "c", 3),
        (4, 2, "a", 2),
        (5, None, "a", 5),
        (6, -3, None, None),
    ]
    plan_df = plan_sequences(
        create_dataframe(spark, lengths, LENGTH_SCHEMA), capacity=10
    ).select("doc_id", "sequence_id", "sequence_offset")
    assert to_multiset(plan_df) == to_multiset(
        [(1, 0, 0), (2, 1, 0), (3, 2, 0), (4, 2, 6), (5, None, None), (6, None, None)]
    )


def test_packing_stays_balanced_and_dense_with_source_skew_and_duplicates(spark):
    lengths = [
        (n, 1 + n * 37 % 160, "hot" if n % 3 == 0 else f"source {n % 20}", n // 2)
        for n in range(9000)
    ]
    lengths += [(None, 60, None, -1)] * 5000
    lengths_df = create_dataframe(spark, lengths, LENGTH_SCHEMA)
    rows = plan_sequences(
        lengths_df, capacity=100, per_source=2, chunks_per_group=1000
    ).collect()
    sequences = validate_sequences(rows, 100, per_source=2)
    assert (
        sum(row.n_tokens for row in rows)
        == sum(row[1] for row in lengths)
        > 0.85 * 100 * len(sequences)
    )
    assert sorted(row.copy for row in rows if row.doc_id is None) == list(range(5000))
    assert max(Counter(row.sequence_id >> 24 for row in rows).values()) < 1200
    assert to_multiset(
        plan_sequences(
            lengths_df.repartition(5), capacity=100, per_source=2, chunks_per_group=1000
        )
    ) == to_multiset(rows)


def test_build_sequences_concatenates_chunk_token_ids_in_order(spark):
    def pack_ids(*ids):
        return struct.pack(f"<{len(ids)}I", *ids)

    encoded_df = create_dataframe(
        spark,
        [(1, pack_ids(*range(10, 15))), (2, pack_ids(20, 21)), (3, b"")],
        "doc_id long, ids binary",
    )
    plan_df = plan_sequences(
        create_dataframe(
            spark, [(1, 5, "a", 1), (2, 2, "b", 2), (3, 0, "c", 3)], LENGTH_SCHEMA
        ),
        capacity=4,
    )
    assert sorted(build_sequences(plan_df, encoded_df.union(encoded_df)).collect()) == [
        (0, pack_ids(10, 11, 12, 13), [1], [4]),
        (1, pack_ids(20, 21, 14), [2, 1], [2, 1]),
    ]
    with pytest.raises(Exception, match="document 2 has no single text"):
        build_sequences(plan_df, encoded_df.filter("doc_id != 2")).collect()


def test_rejects_zero_capacity(spark):
    with pytest.raises(ValueError, match="at least 1"):
        plan_sequences(create_dataframe(spark, [], LENGTH_SCHEMA), capacity=0)
