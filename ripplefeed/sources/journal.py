"""Small control tables, such as run logs and baselines, stored as JSON Lines."""

from bisect import bisect_left
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ripplefeed.folder import Folder
from ripplefeed.operators.combine import create_empty_df


class Journal:
    """Append-only table with one file per entry. Appending does not trigger a Spark job."""

    def __init__(self, path: Folder, schema: StructType):
        self.folder = path
        self.schema = schema
        self._known_entries = 0

    def count(self) -> int:
        """Return the number of entries. Entry numbers are contiguous, so a binary search finds the last one."""
        cached_count, offset = self._known_entries, 1
        while not self._lacks(cached_count + offset):
            offset *= 2
        self._known_entries = cached_count + bisect_left(
            range(cached_count + 1, cached_count + offset), True, key=self._lacks
        )
        return self._known_entries

    def append(self, *rows: Mapping[str, Any]) -> None:
        """Append one or more rows as a single entry. Each row must have a value for every column."""
        records = (
            {column: row[column] for column in self.schema.names} for row in rows
        )
        self.folder.publish_json(_file_name(self.count() + 1), *records)

    def last(self) -> dict[str, Any] | None:
        """Return the latest row, or None if the journal is empty."""
        return self._last_file().read_json() if self.count() else None

    def read(self) -> DataFrame:
        """Read all entries written so far."""
        return self._read(self.folder)

    def read_last(self) -> DataFrame:
        """Read only the latest entry, treating the journal as a single-row table that each entry overwrites."""
        return self._read(self._last_file())

    def _lacks(self, entry_number: int) -> bool:
        return not (self.folder / _file_name(entry_number)).exists()

    def _last_file(self) -> Folder:
        return self.folder / _file_name(self.count())

    def _read(self, location: Folder) -> DataFrame:
        if not self.count():
            return create_empty_df(self.folder.spark, self.schema)
        return self.folder.spark.read.json(
            location.path, schema=self.schema, mode="FAILFAST"
        )


def _file_name(entry_number: int) -> str:
    return f"{entry_number:010d}.json"
