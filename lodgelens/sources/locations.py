"""Paths and small metadata files on any file system that Spark is configured to use."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class WriteConflict(RuntimeError):
    """Raised when a concurrent job wrote to the same table or journal first."""


@dataclass(frozen=True)
class Location:
    """A file or directory accessed through the Hadoop FileSystem API with Spark's configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _handle(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._handle)

    def names(self) -> list[str]:
        """List the names of the entries in this directory."""
        return [
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._handle)
        ]

    def remove(self) -> None:
        self._file_system.delete(self._handle, True)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._handle)

    def read_json(self) -> dict:
        stream = self._file_system.open(self._handle)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, content: dict) -> None:
        self.create(json.dumps(content, default=str).encode())

    def create(self, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_file._handle, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.rename(self)

    def rename(self, target: Location) -> None:
        """Rename this file; raises ``WriteConflict`` if ``target`` exists or the rename fails."""
        if target.exists() or not self._file_system.rename(
            self._handle, target._handle
        ):
            raise WriteConflict(f"{target.path} was written by another job")


class Journal:
    """An append-only log of JSON files numbered consecutively from 1; the latest is current."""

    def __init__(self, folder: Location):
        self.folder = folder
        self.length = self._count_entries()
        self.last = self.read(self.length) if self.length else None

    def read(self, entry_number: int) -> dict:
        return self._entry(entry_number).read_json()

    def add(self, content: dict) -> None:
        """Add an entry; raises ``WriteConflict`` if another job added one since this was opened."""
        self._entry(self.length + 1).create_json(content)
        self.length += 1
        self.last = content

    def _entry(self, entry_number: int) -> Location:
        return self.folder / f"{entry_number:08d}.json"

    def _count_entries(self) -> int:
        """Count entries by exponential search, since streaming jobs write too many to list."""
        low, high = 0, 1
        while self._entry(high).exists():
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._entry(mid).exists():
                low = mid
            else:
                high = mid
        return low
