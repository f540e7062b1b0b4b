"""Read and write small control files on any file system that Spark can write to."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(path).toString()

    def _path(self, relative_path: str):
        return self._new_path(f"{self.uri}/{relative_path}")

    def make(self, relative_path: str = "") -> None:
        self._files.mkdirs(self._path(relative_path))

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a randomly named subfolder, yield its URI, and delete it on exit."""
        name = f"smeltery-{uuid.uuid4().hex}"
        self.make(name)
        try:
            yield f"{self.uri}/{name}"
        finally:
            self._files.delete(self._path(name), True)

    def children(self, relative_path: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, excluding the hidden ones that Spark also ignores."""
        path = self._path(relative_path)
        if not self._files.exists(path):
            return []
        names = (status.getPath().getName() for status in self._files.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def exists(self, relative_path: str) -> bool:
        return self._files.exists(self._path(relative_path))

    def read_json(self, relative_path: str) -> Any:
        stream = self._files.open(self._path(relative_path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, relative_path: str, content: Any) -> bool:
        """Create a JSON file atomically by renaming a temporary file. Return False if the target already exists."""
        target_path = self._path(relative_path)
        temp_path = self._new_path(target_path.getParent(), f"_{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        created = not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        )
        if not created and not self._files.exists(target_path):
            raise OSError(f"can't create {self.uri}/{relative_path}")
        return created
