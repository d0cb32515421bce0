"""Plain Parquet table published at a stable path, for readers that do not use this library."""

from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame

from ripplefeed.folder import Folder

# Parquet readers ignore files whose names start with an underscore.
_METADATA_FILE = "_publication.json"


class PublishedTable:
    """Table stored in the `current` directory. A new version is renamed into place only once fully written.

    The previous version is retained as `previous-*` so that an operator can roll back to it or delete it.
    """

    def __init__(self, path: Folder):
        self.folder = path
        self.current = path / "current"

    def notes(self) -> dict[str, Any] | None:
        """Return the current version's metadata, or None if nothing has been published."""
        return (
            (self.current / _METADATA_FILE).read_json()
            if self.current.exists()
            else None
        )

    def replace(self, df: DataFrame, metadata: dict[str, Any]) -> None:
        """Publish `df`, unless the current version has the same `metadata`."""
        if metadata == self.notes():
            return
        with self.folder.draft() as staging_dir:
            df.write.parquet(staging_dir.path)
            (staging_dir / _METADATA_FILE).write_json(metadata)
            backup_dir = self.folder / f"previous-{uuid4().hex}"
            if self.current.exists():
                self.current.publish_as(backup_dir)
            try:
                staging_dir.publish_as(self.current)
            finally:
                if backup_dir.exists() and not self.current.exists():
                    backup_dir.publish_as(self.current)
