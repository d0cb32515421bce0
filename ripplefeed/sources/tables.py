"""Batch and streaming readers for the input tables in a data directory, using their declared schemas."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ripplefeed.folder import Folder
from ripplefeed.operators.combine import get_max_value, named, union_with_tag
from ripplefeed.schemas import INPUT_TABLES, VERSION

CONSUMER_NAMES = ("a", "b")
RETENTION_DAYS = 30
MAX_BATCH_BYTES = 2**40
# Spark silently skips new files that predate the latest file by more than this, which can affect restored files.
MAX_FILE_AGE = "365000d"


def stream_files(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory or glob pattern, processing each file exactly once.

    Each micro-batch is limited to `max_files` files, or 1 TiB by default, so a failure while processing a large
    backlog replays only one batch rather than the entire run.
    """
    rate_limit = (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    stream_df = (
        spark.readStream.schema(schema)
        .options(maxFileAge=MAX_FILE_AGE, **rate_limit)
        .parquet(path)
    )
    return stream_df.select(*map(named, schema.names))


def stream_table(
    location: Folder, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream a Parquet table stored as a single file, a flat directory or a partitioned directory."""
    # Spark needs a glob pattern to stream a single file, but partition discovery only works with a plain path.
    return stream_files(
        location.spark,
        location.pattern if location.is_file() else location.path,
        schema,
        max_files,
    )


@dataclass(frozen=True)
class InputTables:
    """Read-only access to input tables, each stored as a `<name>.parquet` file or (partitioned) directory."""

    spark: SparkSession
    data_dir: str

    def path(self, table_name: str) -> str:
        """Return the table's path."""
        return f"{self.data_dir.rstrip('/')}/{table_name}.parquet"

    def schema(self, table_name: str) -> StructType:
        """Return the table's declared schema, or infer it from the files if none is declared."""
        return (
            INPUT_TABLES.get(table_name)
            or self.spark.read.parquet(self.path(table_name)).schema
        )

    def read(self, table_name: str) -> DataFrame:
        """Read the table's current contents."""
        schema = self.schema(table_name)
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(table_name))
            .select(*map(named, schema.names))
        )

    def stream(self, table_name: str, max_files: int | None = None) -> DataFrame:
        """Read the table as a file stream."""
        return stream_table(
            Folder(self.spark, self.path(table_name)),
            self.schema(table_name),
            max_files,
        )

    def edition(self, table_name: str) -> str:
        """Return a fingerprint of the table that is stable as long as its files are unchanged."""
        return (
            f"{table_name}-{Folder(self.spark, self.path(table_name)).listing_digest()}"
        )

    def feed(self) -> DataFrame:
        """Read the source's raw change events."""
        return self.read("order_feed")

    def ledgers(self) -> dict[str, DataFrame]:
        """Read each consumer's ledger table."""
        return {
            consumer: self.read(f"ledger_{consumer}") for consumer in CONSUMER_NAMES
        }

    def targets(self) -> dict[str, DataFrame]:
        """Read each consumer's target table."""
        return {
            consumer: self.read(f"target_{consumer}") for consumer in CONSUMER_NAMES
        }

    def positions(self) -> dict[str, int | None]:
        """Return the highest version in each consumer's ledger, or None for a consumer that has read nothing."""
        max_versions = {
            consumer: ledger.agg(F.max(VERSION))
            for consumer, ledger in self.ledgers().items()
        }
        return dict(union_with_tag("consumer", max_versions).collect())

    def baseline_version(self) -> int | None:
        """Return the source version at the last reset, or None if it has never been reset."""
        return get_max_value(self.read("reset_baseline"), "baseline_version")

    def last_commit_version(self) -> int | None:
        """Return the highest version in the commit history, including commits without events."""
        return get_max_value(self.read("source_commits"), "commit_version")

    def last_commit_time(self) -> datetime | None:
        """Return the latest commit timestamp, which reports use as the current time."""
        return get_max_value(self.read("source_commits"), "committed_at")

    def commit_time(self, version: int | None) -> datetime | None:
        """Return the commit timestamp of `version`, or None if it is not in the commit history."""
        return get_max_value(
            self.read("source_commits").filter(F.col("commit_version") == version),
            "committed_at",
        )
