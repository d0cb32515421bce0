"""Plans that run each operator with its production settings on the tables in a data directory.

The directory contains `documents.parquet` (doc_id, text, source), `labels.parquet` (doc_id, toxic) and
`embeddings.parquet` (vec_id, embedding). Large outputs are returned as SHA-256 digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplefeed.llm import (
    byte_bpe,
    licenses,
    line_dedup,
    minhash,
    neighbours,
    packing,
    pii,
    quality,
    simhash,
    token_counts,
    toxicity,
)
from ripplefeed.llm.distributed import look_up
from ripplefeed.llm.pii_patterns import PATTERNS
from ripplefeed.llm.vocabularies import resolve_vocabulary_path
from ripplefeed.sources.tables import InputTables
from ripplefeed.workspace import materialize, get_work_folder

RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"
QUERY_ID_STEP = 50
FOLDS, HELD_OUT_FOLD = 4, 2
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a Parquet table from the data directory."""
    return spark.read.parquet(InputTables(spark, data_dir).path(table_name))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for every fiftieth `vec_id`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.VectorIndex.build(embeddings, k=5).search(
        embeddings.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed-rule bitmask, and results under the base and standard policies."""
    ledger = quality.QualityLedger.build(read_table(spark, data_dir, "documents"))
    results_df = ledger.verdicts(quality.STANDARD_POLICY).withColumn(
        "base_failed", ~quality.BASE_POLICY.keeps()
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results_df.select(
        *leading_cols,
        *(name for name in results_df.columns if name not in leading_cols),
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document using a unigram model over the 32k piece vocabulary."""
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), resolve_vocabulary_path(PIECE_FILE)
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token IDs and decoded bytes."""
    encoded_df = byte_bpe.encode(
        read_table(spark, data_dir, "documents"),
        resolve_vocabulary_path(RANK_FILE),
        decode_again=True,
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's base PII spans, plus all its spans as kind:start:end."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base_spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans_col: str) -> Column:
        return F.array_join(
            F.transform(
                spans_col, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    pii_df = pii.detect_pii(read_table(spark, data_dir, "documents"))
    digest = F.sha2(format_spans("base_spans"), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id",
        *map(count_spans, PATTERNS),
        digest,
        format_spans("spans").alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, the number of duplicate lines dropped, and a digest of the remaining text."""
    deduplicated_df = line_dedup.LineIndex(get_work_folder(spark)).clean(
        read_table(spark, data_dir, "documents"), insert=True
    )
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_lines", "n_dropped", digest)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in training sequences of 2,048 BPE tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack `docs` by BPE token count, separating documents that share a `source` or are exact or near duplicates."""
    hashed_df = docs.select(
        "doc_id", "source", "text", F.xxhash64("text").alias("text_hash")
    )
    lengths_df = materialize(
        byte_bpe.count_bpe_tokens(
            hashed_df,
            resolve_vocabulary_path(RANK_FILE),
            keep=["doc_id", "source", "text_hash"],
        )
    )
    clustered_df = look_up(
        lengths_df, minhash.clusters(docs), ["text_hash"], "doc_id", "left"
    )
    return packing.plan_sequences(
        clustered_df.withColumn("cluster", F.coalesce("cluster", "text_hash"))
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license and notice matches with coverage and spans, or a null match row if it has none."""
    scanned_df = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    spans = F.transform(
        "spans", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return scanned_df.select("doc_id", F.inline_outer("matches")).withColumn(
        "spans", F.array_join(spans, ",")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction. A quarter of the labels are `held_out` for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False)
    )
    model = toxicity.ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))
