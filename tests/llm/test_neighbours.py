from math import sqrt

import numpy as np
import pytest

from ripplefeed.llm import plans
from ripplefeed.llm.multiprobe import HashFamily, HashTables, normalize_vectors
from ripplefeed.llm.neighbours import FINE_TABLES, VectorIndex
from tests.llm.corpus import read_rows
from tests.support import to_multiset, create_dataframe

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(results, vectors, query_ids):
    """Return the recall@5 of `results` against brute force, asserting that their ranks and scores are exact."""
    unit_vectors = normalize_vectors(np.array(vectors))
    hits = 0
    assert to_multiset((row.query_id, row.rank) for row in results) == to_multiset(
        (q, rank) for q in query_ids for rank in range(1, 6)
    )
    for query_id in query_ids:
        rows = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        scores = unit_vectors @ unit_vectors[query_id]
        scores[query_id] = -np.inf
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows], abs=1e-14
        )
        hits += sum(row.score >= np.sort(scores)[-5] - 1e-14 for row in rows)
    return hits / (5 * len(query_ids))


def clusters(num_clusters, cluster_size=20, spread=0.1):
    rng = np.random.default_rng(0)
    return rng.standard_normal((num_clusters, 32)).repeat(
        cluster_size, axis=0
    ) + spread * rng.standard_normal((num_clusters * cluster_size, 32))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_against_brute_force(spark, data_root, scale):
    ids, vectors = zip(
        *sorted(read_rows(data_root / scale, "embeddings", "vec_id", "embedding"))
    )
    assert (
        compute_recall(
            plans.embedding_neighbours(spark, str(data_root / scale)).collect(),
            vectors,
            ids[::50],
        )
        >= 0.9
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark, odd_corpus):
    cos_45 = sqrt(0.5)
    assert to_multiset(plans.embedding_neighbours(spark, odd_corpus)) == to_multiset(
        [
            *((0, 1, 4, 1.0), (0, 2, 2, cos_45), (0, 3, 3, cos_45), (0, 4, -50, 0.0)),
            *(
                (-50, 1, 2, cos_45),
                (-50, 2, 3, cos_45),
                (-50, 3, 0, 0.0),
                (-50, 4, 4, 0.0),
            ),
        ]
    )


def test_returns_no_rows_for_empty_index_empty_queries_or_self_match(
    spark, empty_corpus
):
    single_vector_df = create_dataframe(spark, [(0, [1e200, 1.0])], VECTOR_SCHEMA)
    assert plans.embedding_neighbours(spark, empty_corpus).collect() == []
    index = VectorIndex.build(single_vector_df)
    assert (
        index.search(single_vector_df).collect()
        == index.search(single_vector_df.limit(0)).collect()
        == []
    )
    assert index.search(
        create_dataframe(spark, [(1, [2.0, 0.0])], VECTOR_SCHEMA)
    ).collect() == [(1, 1, 0, 1.0)]


def test_sharded_search_handles_skewed_bucket_and_outlier_query(spark):
    clustered_vectors = clusters(50, spread=0.01)
    vectors = np.vstack(
        [-np.ones(32), clustered_vectors, np.tile(clustered_vectors[0], (500, 1))]
    )
    vectors_df = create_dataframe(
        spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA
    )
    results = (
        VectorIndex.build(vectors_df, values_per_block=32 * 200)
        .search(vectors_df.filter("vec_id % 5 = 0"))
        .collect()
    )
    assert compute_recall(results, vectors, range(0, len(vectors), 5)) >= 0.9
    assert [row.vec_id for row in sorted(results) if row.query_id == 1200] == [
        1,
        1001,
        1002,
        1003,
        1004,
    ]


def test_search_on_clustered_data_probes_few_cells_and_candidates(spark):
    vectors = clusters(500)
    vectors_df = create_dataframe(
        spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA
    )
    index = VectorIndex.build(vectors_df, sample_rows=60, values_per_block=32 * 20)
    assert (
        compute_recall(
            index.search(vectors_df.filter("vec_id % 500 = 0")).collect(),
            vectors,
            range(0, 10_000, 500),
        )
        >= 0.9
    )
    hash_tables = HashTables(index.fine, normalize_vectors(vectors))
    queries = normalize_vectors(vectors[::100])
    assert (
        np.mean(
            [
                len(set(index.coarse.probe_sequence(query) % index.cells))
                for query in queries
            ]
        )
        < 0.45 * index.cells
    )
    assert np.mean(
        [len(hash_tables.candidates(query)) for query in queries]
    ) < 0.01 * len(vectors)


def test_probing_starts_at_query_buckets_and_hit_rate_decreases():
    rng = np.random.default_rng(0)
    queries = normalize_vectors(rng.standard_normal((400, 32)))
    neighbours = normalize_vectors(queries + 0.1 * rng.standard_normal(queries.shape))
    family = HashFamily.fit(queries, neighbours, FINE_TABLES, target_recall=0.98)
    assert set(family.probe_sequence(queries[0])[:FINE_TABLES]) == set(
        family.keys(queries[:1])[0]
    )
    hits_per_probe = sum(
        np.isin(family.probe_sequence(query), keys)
        for query, keys in zip(queries, family.keys(neighbours))
    )
    quarter_means = [quarter.mean() for quarter in np.array_split(hits_per_probe, 4)]
    assert family.probes > 4 * FINE_TABLES and quarter_means == sorted(
        quarter_means, reverse=True
    )
