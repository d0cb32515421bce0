"""Path operations on any file system Spark supports, using the Hadoop FileSystem API."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A path bound to a Spark session. Use `path / name` to get a child file or directory."""

    def __init__(self, spark: SparkSession, path: str, parent: Folder | None = None):
        self.spark = spark
        self.path = path
        self._parent = parent

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}", parent=self)

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def pattern(self) -> str:
        """A glob pattern that matches only this path."""
        parent, slash, name = re.sub(
            r"[\\*?\[\]{},]", r"\\\g<0>", self.path.rstrip("/")
        ).rpartition("/")
        return f"{parent}{slash}{{{name}}}"

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        return self._file_system.isFile(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )

    def listing_digest(self) -> str:
        """Hash the paths, sizes and modification times of the data files at or below this path without opening them."""
        files = self.spark.read.load(
            self.path, format="binaryFile", recursiveFileLookup=True
        )
        return files.selectExpr(
            "hex(zeroifnull(bit_xor(xxhash64(path, length, modificationTime))))"
        ).first()[0]

    def read_json(self) -> Any:
        """Read the last value written by `write_json`."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(stream.readAllBytes().splitlines()[-1])
        finally:
            stream.close()

    def write_json(self, *values: Any) -> None:
        """Write the values as JSON Lines, with timestamps in ISO format."""
        lines = "".join(
            json.dumps(value, default=lambda timestamp: timestamp.isoformat()) + "\n"
            for value in values
        )
        stream = self._file_system.create(self._hadoop_path)
        try:
            stream.write(lines.encode())
        finally:
            stream.close()

    def publish_json(self, name: str, *values: Any) -> None:
        """Atomically create a JSON file in this directory."""
        with self.draft() as staging:
            staging.write_json(*values)
            staging.publish_as(self / name)

    def publish_as(self, destination: Folder) -> None:
        """Publish this staging path with a single rename. An existing destination is never overwritten."""
        if destination.exists():
            raise FileExistsError(destination.path)
        if not self._file_system.rename(self._hadoop_path, destination._hadoop_path):
            raise OSError(f"could not rename {self.path} to {destination.path}")
        # If a concurrent writer created the directory first, the rename moved this path into it, where it stays hidden.
        if (destination / self.name).exists():
            raise FileExistsError(destination.path)

    @contextmanager
    def draft(self, suffix: str = "") -> Iterator[Folder]:
        """Yield a unique hidden staging path in this directory, and delete anything left at that path on exit.

        This is the only place where the library deletes files.
        """
        staging = self / f"_draft-{uuid4().hex}{suffix}"
        try:
            yield staging
        finally:
            staging._file_system.delete(staging._hadoop_path, True)

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        if self._parent:
            return self._parent._file_system
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
