"""Helpers for running a handler on each micro-batch of a stream.

A handler is called as `handle(batch_df, label)`. A batch retried after a failure has the same rows and the same label,
and labels are unique across all batches and streams. Handlers use the label as an idempotency key for their writes,
so each batch is applied exactly once.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ripplefeed.folder import Folder
from ripplefeed.sources.lease import Lease

BatchHandler = Callable[[DataFrame, str], object]


class StreamJob(ABC):
    """Base class for jobs that update tables from a stream. The tables and the checkpoint are stored in `folder`.

    Starting a run while another is active on the same folder raises `BusyError`.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self._lease = Lease(folder / "lease", f"the job in {folder.path}")

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str, /) -> None:
        """Apply one micro-batch to the tables. Must be idempotent for a given label."""

    def needed(self, stream: DataFrame) -> DataFrame:
        """Select the rows and columns that `apply` needs. Only pruning done here is pushed down to the scan."""
        return stream

    def run(self, stream: DataFrame, compact: bool = False) -> None:
        """Process all data available since the checkpoint, compact the tables if `compact` is set, and stop."""
        with self._lease.held():
            process_available_batches(self.needed(stream), self.folder, self.apply)
            if compact:
                self._compact()

    def compact(self) -> None:
        """Compact the batches accumulated in the job's tables to keep lookups and reads cheap."""
        with self._lease.held():
            self._compact()

    def _compact(self) -> None:
        """Do nothing by default, since append-only tables need no compaction."""

    @contextmanager
    def following(self, stream: DataFrame, interval: str) -> Iterator[StreamingQuery]:
        """Process the stream while the context is open, triggering a micro-batch every `interval`."""
        with self._lease.held(), follow(
            self.needed(stream), self.folder, self.apply, interval
        ) as query:
            yield query


def process_available_batches(
    stream: DataFrame, folder: Folder, handle: BatchHandler
) -> None:
    """Process all currently available micro-batches, checkpointing in `folder`, and return."""
    with _managed_query(
        _build_batch_writer(stream, folder, handle).trigger(availableNow=True), folder
    ) as query:
        query.awaitTermination()


@contextmanager
def follow(
    stream: DataFrame, folder: Folder, handle: BatchHandler, interval: str
) -> Iterator[StreamingQuery]:
    """Process a micro-batch every `interval` while the context is open, then drain the stream on normal exit."""
    with _managed_query(
        _build_batch_writer(stream, folder, handle).trigger(processingTime=interval),
        folder,
    ) as query:
        yield query
        query.processAllAvailable()


def append_available_to_table(stream: DataFrame, folder: Folder) -> DataFrame:
    """Append the currently available data to a Parquet table in `folder`, exactly once, and return that table."""
    table_path = (folder / "rows").path
    writer = (
        stream.writeStream.format("parquet")
        .option("path", table_path)
        .trigger(availableNow=True)
    )
    with _managed_query(writer, folder) as query:
        query.awaitTermination()
    return folder.spark.read.schema(stream.schema).parquet(table_path)


def _build_batch_writer(
    stream: DataFrame, folder: Folder, handle: BatchHandler
) -> DataStreamWriter:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = (folder / "checkpoint" / "metadata").read_json()["id"]
        handle(batch_df, f"{query_id}-batch-{batch_id}")

    return stream.writeStream.foreachBatch(process_batch)


@contextmanager
def _managed_query(
    writer: DataStreamWriter, folder: Folder
) -> Iterator[StreamingQuery]:
    query = writer.start(checkpointLocation=(folder / "checkpoint").path)
    try:
        yield query
    finally:
        query.stop()
