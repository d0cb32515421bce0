"""Cluster exact and near-duplicate texts with MinHash LSH so that duplicates can be kept apart.

Texts whose signatures match in any band are linked, and each connected component is a cluster. Two texts whose word
shingle sets have a Jaccard similarity of 0.8 are linked with probability above 0.9999; at 0.5 the probability is 0.4.
Candidate pairs are not verified, so clusters contain false positives and should not be used to drop documents.

Texts are hashed without truncation. A text shorter than the shingle size is treated as a single shingle, and all null
or blank texts form one cluster. IDs and other columns are ignored. Empty input produces empty output.
"""

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplefeed.llm.components import connected_components
from ripplefeed.llm.distributed import look_up
from ripplefeed.llm.documents import make_utf8_mapper, map_texts
from ripplefeed.workspace import materialize

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 32, 6
SHINGLES_PER_BATCH = 2**10
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Coefficients must be odd so that multiplication permutes the hash space.
HASH_COEFFICIENTS = np.array(
    [xxhash.xxh64_intdigest(b"", seed) | 1 for seed in range(BANDS * BAND_ROWS)],
    np.uint64,
)
PERMUTATIONS = HASH_COEFFICIENTS.astype(np.uint32)[:, None]


def compute_band_keys(text: bytes) -> list[int]:
    """Return a signed 64-bit hash for each band of the text's MinHash signature."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    shingle_size = min(SHINGLE_WORDS, len(word_hashes))
    hashes = np.ones(len(word_hashes) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        hashes = (hashes + word_hashes[offset : offset + len(hashes)]) * HASH_MULTIPLIER
    shingles = (hashes >> 32).astype(np.uint32)
    batches = (
        shingles[start : start + SHINGLES_PER_BATCH]
        for start in range(0, len(shingles), SHINGLES_PER_BATCH)
    )
    signature = np.minimum.reduce(
        [(PERMUTATIONS * batch).min(axis=1) for batch in batches]
    )
    return (
        (signature * HASH_COEFFICIENTS)
        .reshape(BANDS, BAND_ROWS)
        .sum(axis=1)
        .view(np.int64)
        .tolist()
    )


def clusters(docs: DataFrame) -> DataFrame:
    """Return `text_hash` (`xxhash64`) and `cluster` (a member's hash) for each distinct text with a near duplicate."""
    texts = docs.select("text", F.xxhash64("text").alias("text_hash"))
    band_keys = map_texts(
        texts,
        lambda: make_utf8_mapper(lambda text: (compute_band_keys(text),)),
        "bands array<long>",
        ["text_hash"],
    )
    bands = materialize(band_keys).select("text_hash", F.explode("bands").alias("band"))
    buckets = bands.groupBy("band").agg(
        F.min("text_hash").alias("least"), F.max("text_hash").alias("greatest")
    )
    collisions = look_up(
        bands,
        buckets.filter("least < greatest").drop("greatest"),
        ["band"],
        "text_hash",
    )
    edges = (
        collisions.filter("least < text_hash")
        .selectExpr("least AS other", "text_hash AS node")
        .distinct()
    )
    return connected_components(edges).selectExpr(
        "node AS text_hash", "component AS cluster"
    )
