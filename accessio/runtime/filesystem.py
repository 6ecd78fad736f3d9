"""File operations that the DataFrame API lacks, for any Hadoop-compatible filesystem."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on cluster storage, which need not exist yet. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(path)
        self._storage = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._storage.makeQualified(hadoop_path)
        self.path: str = self._root.toString()

    def _child(self, name: str):
        return self._path_class(self._root, name)

    def holds(self, name: str) -> bool:
        return self._storage.exists(self._child(name))

    def names(self) -> list[str]:
        if not self._storage.exists(self._root):
            return []
        return [
            status.getPath().getName()
            for status in self._storage.listStatus(self._root)
        ]

    def read_text(self, name: str) -> str:
        stream = self._storage.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._storage.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, raising ``FileExistsError`` if the target exists."""
        if self.holds(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        target = self._child(new_name)
        self._storage.mkdirs(target.getParent())
        if not self._storage.rename(self._child(name), target):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def make(self, name: str) -> None:
        self._storage.mkdirs(self._child(name))

    @contextmanager
    def temporary(self) -> Iterator[str]:
        """Create a uniquely named subfolder, yield its path and delete it on exit."""
        name = f"temporary-{uuid4().hex}"
        self.make(name)
        try:
            yield f"{self.path}/{name}"
        finally:
            self._storage.delete(self._child(name), True)
