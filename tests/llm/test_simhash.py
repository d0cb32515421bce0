import random
from itertools import product

import numpy as np
import pytest
import xxhash

from ripplefeed.llm import distributed, pigeonhole, plans
from ripplefeed.llm.components import connected_components
from ripplefeed.llm.simhash import drop_near_duplicates, fingerprint
from tests.llm.corpus import ascii_lower, generate_text, read_rows, split_words
from tests.support import to_multiset, create_dataframe


def reference_simhash(text):
    words = split_words(ascii_lower(text or ""))
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def group_by_hamming_distance(fingerprints, distance=4):
    return find_connected_components(
        fingerprints,
        (
            (a, b)
            for a, b in product(fingerprints, fingerprints)
            if ((a ^ b) % 2**64).bit_count() <= distance
        ),
    )


def make_clustered_fingerprints():
    """Generate chains of similar fingerprints plus one dense cluster containing about a third of the total."""
    rng, fingerprints = random.Random(0), set()

    def flip_random_bits(value, max_flips):
        return value ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_flips))
        )

    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(8):
            fingerprints.add(value := flip_random_bits(value, 6))
    fingerprints |= {flip_random_bits(0, 5) for _ in range(260)}
    return [value - 2**63 for value in fingerprints]


def test_groups_match_all_pairs_comparison(spark, any_corpus):
    rows = [
        (doc_id, reference_simhash(text))
        for doc_id, text in read_rows(any_corpus, "documents", "doc_id", "text")
    ]
    groups = group_by_hamming_distance({simhash for _, simhash in rows})
    expected = []
    for doc_id, simhash in rows:
        member_ids = [
            other_id
            for other_id, other_simhash in rows
            if other_simhash in groups[simhash]
        ]
        expected.append(
            (
                doc_id,
                f"{simhash:016x}",
                min(set(member_ids) - {None}, default=None),
                len(member_ids),
            )
        )
    assert to_multiset(plans.simhash_groups(spark, any_corpus)) == to_multiset(expected)


def test_bit_counts_do_not_overflow_on_long_text():
    text = "the same four words " * 40_000 + generate_text(0, 70_000)
    assert fingerprint(text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize(
    ("distance", "partitions"),
    [(4, None), (4, 2), (4, 3), (4, 8), (0, None), (6, None)],
)
def test_spanning_edges_preserve_components_across_partitions_and_tiles(
    spark, distance, partitions
):
    fingerprints = make_clustered_fingerprints()
    fingerprints_df = create_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = pigeonhole.find_spanning_edges(
        fingerprints_df, distance, partitions, tile_rows=32
    ).collect()
    assert set(find_connected_components(fingerprints, edges).values()) == set(
        group_by_hamming_distance(fingerprints, distance).values()
    )


def test_thresholds_minimize_cost_under_sum_constraint():
    costs = np.random.default_rng(0).random((3, 6, 50)).cumsum(axis=1)
    candidates = [
        choice for choice in product(range(-1, 5), repeat=3) if sum(choice) == 4 - 3 + 1
    ]
    for index, thresholds in enumerate(pigeonhole.find_optimal_thresholds(costs).T):
        assert tuple(thresholds) == min(
            candidates,
            key=lambda choice: costs[range(3), np.add(choice, 1), index].sum(),
        )


def test_correlated_bits_are_grouped_in_unprobed_partition(spark):
    rng = random.Random(0)
    correlated_bits = list(range(0, 64, 4))
    mask = sum(1 << bit for bit in correlated_bits)
    rows = [(rng.getrandbits(63) & ~mask | rng.choice([0, mask]),) for _ in range(5000)]
    fingerprints_df = create_dataframe(spark, rows, "fingerprint long")
    layout = pigeonhole.BitPartitionLayout.fit(fingerprints_df, 4)
    assert sorted(layout.partitions[0]) == correlated_bits
    for _, thresholds in pigeonhole.with_thresholds(
        fingerprints_df, layout, 4
    ).collect():
        assert (thresholds[0], sum(thresholds)) == (-1, 1)


def test_bit_partition_count_decreases_with_corpus_size():
    assert [
        pigeonhole.choose_partition_count(10**exponent, 4) for exponent in (3, 8, 11)
    ] == [4, 3, 2]


def test_connected_components_handles_path_and_star_graphs_across_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(distributed, "MAX_BROADCAST_ROWS", 20)
    shuffled_nodes = random.Random(0).sample(range(1000, 1600), 600)
    edges = [
        *zip(range(300), range(1, 301)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((-leaf, -1) for leaf in range(2, 400)),
    ]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(
        create_dataframe(spark, edges, "node long, other long"), links_per_block=300
    )
    assert to_multiset(result_df) == to_multiset(
        (node, min(component)) for node, component in components.items()
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark, odd_corpus):
    docs_df = plans.read_table(spark, odd_corpus, "documents")
    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    component_ids = {
        int(row.fingerprint, 16): row.component_id
        for row in plans.simhash_groups(spark, odd_corpus).collect()
    }
    groups = group_by_hamming_distance(component_ids)
    assert to_multiset(deduplicated_rows) <= to_multiset(docs_df)
    assert to_multiset(
        (groups[reference_simhash(row.text)], row.doc_id) for row in deduplicated_rows
    ) == to_multiset(
        {(group, component_ids[simhash]) for simhash, group in groups.items()}
    )
