"""Near-duplicate detection with SimHash.

Documents with identical fingerprints are first aggregated into one row, however many there are. `pigeonhole` then links
the distinct fingerprints with an exact Hamming distance search, and each connected component forms a group.

Texts are hashed without truncation. A text shorter than the shingle size is treated as one shingle. A null text, or one
with no words, has fingerprint zero and is linked like any other. Each row is fingerprinted from its own text, even if
its `doc_id` is duplicated or null; a group with only null IDs has a null `component_id`. Empty input produces empty
output, and other columns do not affect grouping.
"""

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ripplefeed.llm.components import connected_components
from ripplefeed.llm.distributed import look_up
from ripplefeed.llm.documents import (
    make_utf8_mapper,
    map_texts,
    row_key,
    unwrap_documents,
    wrap_documents,
)
from ripplefeed.llm.pigeonhole import FINGERPRINT_BITS, find_spanning_edges
from ripplefeed.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
# Small enough that a batch's per-bit counts fit in a uint16.
SHINGLES_PER_BATCH = 2**15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash. A bit is set if it is set in over half of the word shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while digests := b"".join(islice(hashes, SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint`, `component_id` (the smallest ID in its group) and `group_size`."""
    fingerprints_df = _compute_fingerprints(docs, shingle_words)
    classes_df = _classes(fingerprints_df, max_distance)
    groups_df = classes_df.groupBy("component").agg(
        F.min("first.row_key.doc_id").alias("component_id"),
        F.sum("n_rows").alias("group_size"),
    )
    duplicates_df = look_up(
        classes_df, groups_df.filter("group_size > 1"), ["component"], "fingerprint"
    )
    duplicates_df = duplicates_df.select("fingerprint", "component_id", "group_size")
    return look_up(
        fingerprints_df, duplicates_df, ["fingerprint"], "row_key", "left"
    ).select(
        "row_key.doc_id",
        "fingerprint",
        F.coalesce("component_id", "row_key.doc_id").alias("component_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per near-duplicate group: the one with the smallest ID, with row hash as tiebreaker."""
    classes_df = _classes(_compute_fingerprints(docs, shingle_words), max_distance)
    canonical_keys_df = classes_df.groupBy("component").agg(
        F.min("first")["row_key"].alias("row_key")
    )
    dedup_window = Window.partitionBy("row_key").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    ranked_df = (
        wrap_documents(docs)
        .withColumn("row_key", row_key())
        .withColumn("copy", F.row_number().over(dedup_window))
    )
    return unwrap_documents(
        ranked_df.filter("copy = 1").join(canonical_keys_df, "row_key", "left_semi"),
        docs.columns,
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def make_mapper():
        return make_utf8_mapper(lambda text: (fingerprint(text, shingle_words),))

    return materialize(
        map_texts(
            wrap_documents(docs).withColumn("row_key", row_key()),
            make_mapper,
            "fingerprint long",
            ["row_key"],
        )
    )


def _classes(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct `fingerprint` with its `n_rows`, `first` row by ID (nulls last) and connected `component`."""
    sort_key = F.struct(F.col("row_key.doc_id").isNull().alias("nameless"), "row_key")
    classes_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.count("*").alias("n_rows"), F.min(sort_key).alias("first")
        )
    )
    components_df = connected_components(
        find_spanning_edges(classes_df.select("fingerprint"), max_distance)
    )
    labelled_df = classes_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return materialize(
        labelled_df.withColumn("component", F.coalesce("component", "fingerprint"))
    )
