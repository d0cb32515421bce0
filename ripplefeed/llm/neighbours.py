"""Approximate nearest neighbour search by cosine similarity, using multi-probe p-stable LSH.

The index has two levels. One coarse table partitions the vectors into cells, and each query is routed only to the cells
of the buckets it probes. Within a cell, the query probes many fine tables, most promising buckets first, and the merged
candidates are ranked by exact cosine similarity. Only the top matches from each task are shuffled. A skewed cell is
split by ID into shards, and its queries into blocks; nothing is truncated.

A vector is skipped if it or its ID is null, it is all zeros, it has a null or non-finite component, or its dimension is
not the most common one. Ties are broken by the smaller ID. Rows that share an ID count as one neighbour or one query,
with their best score. Empty input produces empty output. Columns other than `vec_id` and `embedding` are ignored.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ripplefeed.llm.distributed import block_count, look_up
from ripplefeed.llm.multiprobe import (
    HashFamily,
    HashTables,
    cosine_similarities,
    normalize_vectors,
    rescale_vectors,
)
from ripplefeed.workspace import materialize

TARGET_RECALL = 0.99
SAMPLE_ROWS = 200
FINE_TABLES = 24
VALUES_PER_BLOCK = 2**20
MATCHES_SCHEMA = "query_id long, vec_id long, score double"
TILE_COLUMNS = ["cell", "shard", "block"]


@dataclass(frozen=True)
class VectorIndex:
    """Valid `vectors` with their `cell` assignments, and hash functions fitted for `k`-nearest-neighbour search."""

    vectors: DataFrame
    dimension: int
    k: int
    block_rows: int
    cells: int = 1
    coarse: HashFamily | None = None
    fine: HashFamily | None = None

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int = 5,
        target_recall: float = TARGET_RECALL,
        sample_rows: int = SAMPLE_ROWS,
        values_per_block: int = VALUES_PER_BLOCK,
    ) -> "VectorIndex":
        """Index `vectors`. Each task gets about `values_per_block` vector components and as many query components.

        Each level uses the narrowest buckets and fewest probes that achieve `target_recall` against the full table
        for a hash-based sample of `sample_rows` vectors. Denser data therefore gets finer buckets.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        dimension = (
            _filter_valid_vectors(vectors)
            .agg(F.mode(F.size("embedding"), True))
            .first()[0]
            or 1
        )
        vectors = _filter_by_dimension(vectors, dimension)
        exact_index = cls(
            vectors, dimension, k, block_rows=max(values_per_block // dimension, 1)
        )
        sample = materialize(
            vectors.orderBy(F.xxhash64("vec_id", "embedding")).limit(sample_rows)
        )
        pairs = (
            exact_index.search_exactly(sample)
            .join(sample.toDF("query_id", "query"), "query_id")
            .join(vectors, "vec_id")
            .orderBy("query_id", "rank", "query", "embedding")
            .limit(k * sample_rows)
            .toArrow()
        )
        if not len(pairs):
            return exact_index
        pair_vectors = [
            normalize_vectors(_to_scaled_matrix(pairs[name].combine_chunks()))
            for name in ("query", "embedding")
        ]
        coarse, fine = (
            HashFamily.fit(*pair_vectors, num_tables, target_recall)
            for num_tables in (1, FINE_TABLES)
        )
        num_cells = block_count(vectors.count(), exact_index.block_rows)
        indexed_vectors = _assign_cells(vectors, num_cells, coarse.keys)
        return cls(
            indexed_vectors,
            dimension,
            k,
            exact_index.block_rows,
            num_cells,
            coarse,
            fine,
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return each query's approximate `k` nearest neighbours as `query_id`, `rank`, `vec_id` and `score`.

        The query's own ID is excluded. Queries with fewer than `k` matches fall back to exact search.
        """
        if not (coarse := self.coarse):
            return self.search_exactly(queries)
        queries = _filter_by_dimension(queries, self.dimension)
        routed_queries = _assign_cells(
            queries,
            self.cells,
            lambda unit_vectors: map(coarse.probe_sequence, unit_vectors),
        )
        top_k = materialize(
            self._best(self._matches(self.vectors, routed_queries, self.fine))
        )
        complete_ids = top_k.filter(F.col("rank") == self.k).select(
            F.col("query_id").alias("vec_id")
        )
        fallback_queries = queries.join(complete_ids, "vec_id", "left_anti")
        return (
            top_k
            if fallback_queries.isEmpty()
            else self._best(top_k.union(self.search_exactly(fallback_queries)))
        )

    def search_exactly(self, queries: DataFrame) -> DataFrame:
        """Run a brute-force version of `search`. Useful for measuring recall on a sample of queries."""
        single_cell = F.lit(0).cast("long")
        routed_queries = _filter_by_dimension(queries, self.dimension).withColumn(
            "cell", single_cell
        )
        return self._best(
            self._matches(
                self.vectors.withColumn("cell", single_cell),
                routed_queries,
                family=None,
            )
        )

    def _matches(
        self, vectors: DataFrame, routed_queries: DataFrame, family: HashFamily | None
    ) -> DataFrame:
        """Return each query's top candidates from every shard of the cells it is routed to."""
        k = self.k

        def count_splits(df: DataFrame, split_col: str) -> DataFrame:
            return df.groupBy("cell").agg(
                F.ceil(F.count("*") / self.block_rows).alias(f"{split_col}s")
            )

        def salt_and_replicate(
            df: DataFrame, salt_col: str, replica_col: str
        ) -> DataFrame:
            salt = F.pmod(F.xxhash64("vec_id", "embedding"), f"{salt_col}s")
            salted = look_up(df, tile_counts, ["cell"], "vec_id").withColumn(
                salt_col, salt
            )
            return salted.withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1)),
            )

        def search_tile(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            match_type = pa.struct(
                {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
            )
            matches = (
                _search_shard(shard.sort_by("vec_id"), query_block, k, family)
                if len(shard) and len(query_block)
                else []
            )
            return pa.Table.from_struct_array(pa.array(matches, match_type))

        tile_counts = materialize(
            count_splits(vectors, "shard").join(
                count_splits(routed_queries, "block"), "cell"
            )
        )
        shards = salt_and_replicate(vectors, "shard", "block")
        blocks = salt_and_replicate(routed_queries, "block", "shard")
        return (
            shards.groupBy(TILE_COLUMNS)
            .cogroup(blocks.groupBy(TILE_COLUMNS))
            .applyInArrow(search_tile, MATCHES_SCHEMA)
        )

    def _best(self, matches: DataFrame) -> DataFrame:
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        scores = (
            matches.repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
        )
        ranked = scores.select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        return ranked.filter(F.col("rank") <= self.k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    return vectors.select(F.col("vec_id").cast("long"), "embedding").filter(
        F.col("vec_id").isNotNull() & is_valid
    )


def _filter_by_dimension(vectors: DataFrame, dimension: int) -> DataFrame:
    return materialize(
        _filter_valid_vectors(vectors)
        .filter(F.size("embedding") == dimension)
        .distinct()
    )


def _assign_cells(
    vectors: DataFrame,
    num_cells: int,
    get_bucket_keys: Callable[[np.ndarray], Iterable[np.ndarray]],
) -> DataFrame:
    """Return one row per vector for each distinct `cell` that its bucket keys map to."""

    def append_cell_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell_ids = [
                np.unique(keys % num_cells)
                for keys in get_bucket_keys(
                    normalize_vectors(_to_scaled_matrix(batch["embedding"]))
                )
            ]
            yield batch.append_column("cell", pa.array(cell_ids, pa.list_(pa.int64())))

    with_cells = vectors.mapInArrow(
        append_cell_ids,
        StructType([*vectors.schema, *StructType.fromDDL("cell array<long>")]),
    )
    return materialize(with_cells).withColumn("cell", F.explode("cell"))


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, family: HashFamily | None
) -> list[tuple[int, int, float]]:
    vectors, queries = (
        _to_scaled_matrix(table["embedding"].combine_chunks())
        for table in (shard, query_block)
    )
    ids = shard["vec_id"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    hash_tables = HashTables(family, normalize_vectors(vectors)) if family else None
    matches = []
    for query_id, query, unit_query in zip(
        query_block["vec_id"].to_pylist(), queries, normalize_vectors(queries)
    ):
        rows = (
            hash_tables.candidates(unit_query) if hash_tables else np.arange(len(ids))
        )
        rows = rows[ids[rows] != query_id]
        group_starts = np.flatnonzero(
            np.r_[True, ids[rows[1:]] != ids[rows[:-1]]][: len(rows)]
        )
        scores = np.maximum.reduceat(
            cosine_similarities(vectors[rows], norms[rows], query), group_starts
        )
        top_indices = np.flatnonzero(
            scores >= (np.partition(scores, -k)[-k] if len(scores) > k else -np.inf)
        )
        for idx in top_indices[np.argsort(-scores[top_indices], kind="stable")[:k]]:
            matches.append((query_id, ids[rows[group_starts[idx]]], scores[idx]))
    return matches


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    return rescale_vectors(
        embeddings.flatten().cast(pa.float64()).to_numpy().reshape(len(embeddings), -1)
    )
