"""Hadoop file system operations that DataFrame readers and writers don't provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._path().getFileSystem(spark._jsc.hadoopConfiguration())

    def has(self, name: str) -> bool:
        """Return whether the file or subfolder ``name`` exists in this folder."""
        return self._file_system.exists(self._path(name))

    def children(self, name: str = "") -> list[str]:
        """Return the sorted entry names in this folder, or in its subfolder ``name``."""
        statuses = self._file_system.listStatus(self._path(name))
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, name: str) -> str:
        """Read the UTF-8 file ``name`` into memory. Intended for small files."""
        stream = self._file_system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create the text file ``name``, which must not already exist."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        target = self._path(name)
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._file_system.exists(target) or not self._file_system.rename(
            temp_path, target
        ):
            raise FileExistsError(f"{self.location}/{name} already exists")

    def _path(self, name: str = ""):
        return self._path_class(f"{self.location}/{name}")


class TemporaryFolder(Folder):
    """A new, uniquely named folder in ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/cartloom-{uuid.uuid4().hex}")
        self._file_system.mkdirs(self._path())
        self._file_system.deleteOnExit(self._path())
        self._issued: dict[str, str] = {}

    def new_location(self, prefix: str) -> str:
        """Allocate a unique path in this folder."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        location = f"{self.location}/{name}"
        self._issued[location] = name
        return location

    def free(self, location: str) -> None:
        """Recursively delete ``location`` if it was allocated by :meth:`new_location`."""
        if name := self._issued.pop(location, None):
            self._file_system.delete(self._path(name), True)
