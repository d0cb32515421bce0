"""Pack documents into training sequences using best-fit bin packing with conflict constraints.

A document that fits in a sequence is never split. A longer one fills whole sequences, and its remainder is packed like
any other document (Ding et al., "Fewer Truncations Improve Language Modeling", 2024). A sequence contains at most one
document per duplicate cluster and at most `per_source` documents per source.

Chunks are hash-partitioned into fixed-size groups, which distributes large sources and clusters evenly. Each group is
packed independently, longest chunk first. Ties are broken by the smaller `doc_id` and the earliest opened sequence.

A null source or cluster never conflicts. A document with a zero, null or negative token count gets one row with no
sequence assigned. Rows with null or duplicate IDs are all packed; `copy` distinguishes identical rows.
Empty input produces empty output. Other columns are ignored, regardless of their names.
"""

from bisect import bisect_left, insort
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ripplefeed.llm.byte_bpe import ID_TYPE
from ripplefeed.llm.distributed import block_count
from ripplefeed.workspace import materialize

SEQUENCE_TOKENS = 2048
CHUNKS_PER_GROUP = 4096
SEQUENCE_BITS = 24
PLACEMENT_COLUMNS = ("sequence_id", "position", "sequence_offset")


@dataclass(slots=True)
class Bin:
    """A sequence being packed. `sources[n]` is a bitmap of the sources with more than n documents in the sequence."""

    sources: list[int]
    clusters: int = 0
    items: int = 0

    def add(self, source_mask: int, cluster_mask: int) -> None:
        """Add an item with the given source and cluster bit masks."""
        for level, bitmap in enumerate(self.sources):
            self.sources[level] |= source_mask
            if not bitmap & source_mask:
                break
        self.clusters |= cluster_mask
        self.items += 1


def pack_best_fit(
    sizes: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    capacity: int,
    per_source: int,
) -> Iterator[tuple[int, int, int]]:
    """Assign each item, in order, to the fullest compatible bin with room. Yield (bin index, position, offset)."""
    bins: list[Bin] = []
    bins_by_residual: list[tuple[int, int]] = []
    for size, source_mask, cluster_mask in zip(
        sizes, _assign_bit_masks(sources), _assign_bit_masks(clusters)
    ):
        for idx in range(
            bisect_left(bins_by_residual, (size, 0)), len(bins_by_residual)
        ):
            candidate = bins[bins_by_residual[idx][1]]
            if not (
                candidate.sources[-1] & source_mask or candidate.clusters & cluster_mask
            ):
                residual, bin_idx = bins_by_residual.pop(idx)
                break
        else:
            residual, bin_idx = capacity, len(bins)
            bins.append(Bin([0] * per_source))
        yield bin_idx, bins[bin_idx].items, capacity - residual
        bins[bin_idx].add(source_mask, cluster_mask)
        if residual > size:
            insort(bins_by_residual, (residual - size, bin_idx))


def plan_sequences(
    token_counts: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    per_source: int = 1,
    chunks_per_group: int = CHUNKS_PER_GROUP,
) -> DataFrame:
    """Build a packing plan from `token_counts`, which has columns `doc_id`, `n_tokens`, `source` and `cluster`.

    The plan has one row per chunk. A chunk covers `n_tokens` tokens of its document starting at `doc_offset`. It is
    item `position` of sequence `sequence_id` and starts there at `sequence_offset`. Indices and offsets are zero-based.
    """
    if capacity < 1 or per_source < 1:
        raise ValueError("capacity and per_source must be at least 1")
    length = F.greatest(F.col("n_tokens").cast("long"), F.lit(0)).alias("length")
    grouped_docs = token_counts.groupBy(
        F.col("doc_id").cast("long").alias("doc_id"), "source", "cluster", length
    )
    chunk_count = F.greatest(F.ceil(F.col("length") / capacity), F.lit(1))
    docs = materialize(
        grouped_docs.agg(F.count("*").alias("copies")).withColumn("chunks", chunk_count)
    )
    num_groups = block_count(
        docs.agg(F.sum(F.col("copies") * F.col("chunks"))).first()[0] or 0,
        chunks_per_group,
    )

    doc_offset = F.col("number") % F.col("chunks") * capacity
    chunks = _replicate_rows(docs, F.col("copies") * F.col("chunks")).select(
        "doc_id",
        F.expr("number DIV chunks").alias("copy"),
        "source",
        "cluster",
        doc_offset.alias("doc_offset"),
        F.least(F.col("length") - doc_offset, F.lit(capacity)).alias("n_tokens"),
    )
    sort_keys = [
        ("n_tokens", "descending"),
        *((name, "ascending") for name in chunks.columns if name != "n_tokens"),
    ]

    def pack_group(items: pa.Table) -> pa.Table:
        base_sequence_id = items["group"][0].as_py() << SEQUENCE_BITS
        items = items.drop_columns("group").sort_by(sort_keys)
        sizes, sources, clusters = (
            items[name].to_pylist() for name in ("n_tokens", "source", "cluster")
        )
        assignments = pack_best_fit(
            [size for size in sizes if size], sources, clusters, capacity, per_source
        )
        placements = [
            (base_sequence_id + bin_idx, position, offset)
            for bin_idx, position, offset in assignments
        ]
        placements += [(None, None, None)] * (len(items) - len(placements))
        for name, values in zip(PLACEMENT_COLUMNS, zip(*placements)):
            items = items.append_column(name, pa.array(values, pa.int64()))
        return items

    schema = StructType(
        [
            *chunks.schema,
            *StructType.fromDDL(
                ", ".join(f"{name} long" for name in PLACEMENT_COLUMNS)
            ),
        ]
    )
    grouped_chunks = chunks.withColumn(
        "group", F.pmod(F.xxhash64(*chunks.columns), F.lit(num_groups))
    ).groupBy("group")
    return grouped_chunks.applyInArrow(pack_group, schema).select(
        *PLACEMENT_COLUMNS, *chunks.columns
    )


def build_sequences(plan: DataFrame, encoded: DataFrame) -> DataFrame:
    """Apply a packing plan, returning each `sequence_id` with its token `ids` and its chunks' `doc_ids` and `lengths`.

    `encoded` maps each `doc_id` to its token `ids` from `byte_bpe.encode`. The only join key is `doc_id`, so an error
    is raised if a planned document's ID is null, missing from `encoded` or shared by different texts.
    """
    lookup_error = F.raise_error(
        F.format_string("document %s has no single text", "doc_id")
    )
    is_unambiguous = F.min(F.xxhash64("ids")) == F.max(F.xxhash64("ids"))
    doc_tokens = encoded.groupBy("doc_id").agg(
        F.when(is_unambiguous, F.max("ids")).alias("ids")
    )
    placements = F.collect_list(
        F.struct("sequence_id", "position", "doc_offset", "n_tokens")
    ).alias("places")
    doc_placements = (
        plan.filter("n_tokens > 0").groupBy("doc_id", "copy").agg(placements)
    )
    joined = doc_placements.join(doc_tokens, "doc_id", "left")
    chunks = joined.select(
        "doc_id", F.coalesce("ids", lookup_error).alias("ids"), F.inline("places")
    )
    token_ids = F.substring(
        "ids",
        F.col("doc_offset") * ID_TYPE.itemsize + 1,
        F.col("n_tokens") * ID_TYPE.itemsize,
    )
    items = chunks.select(
        "sequence_id",
        F.struct("position", "doc_id", "n_tokens", token_ids.alias("ids")).alias(
            "item"
        ),
    )
    sequences = items.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    return sequences.select(
        "sequence_id",
        F.aggregate("items.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
        F.col("items.doc_id").alias("doc_ids"),
        F.col("items.n_tokens").alias("lengths"),
    )


def _replicate_rows(df: DataFrame, count: Column, stride: int = 4096) -> DataFrame:
    """Repeat each row `count` times with a zero-based `number`. Exploding twice keeps arrays small for large counts."""
    strides = df.withColumn(
        "first", F.explode(F.sequence(F.lit(0), count - 1, F.lit(stride)))
    )
    return strides.withColumn(
        "number",
        F.explode(F.sequence("first", F.least(F.col("first") + stride, count) - 1)),
    )


def _assign_bit_masks(values: Sequence[Hashable]) -> Iterator[int]:
    """Map each distinct value to a unique single-bit mask, and null to 0."""
    positions: dict[Hashable, int] = {}
    return (
        0 if value is None else 1 << positions.setdefault(value, len(positions))
        for value in values
    )
