"""Lightweight file operations through the Hadoop FileSystem API, using Spark's configuration."""

from __future__ import annotations

from functools import lru_cache
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import SparkSession

_PATH_CLASS = "org.apache.hadoop.fs.Path"


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple:
    return getattr(context._jvm, _PATH_CLASS), context._jsc.hadoopConfiguration()


class Folder:
    """A folder on HDFS, in an object store or on the local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
        self._path = self._path_class(path)
        self._fs = self._path.getFileSystem(hadoop_conf)

    @property
    def uri(self) -> str:
        """The fully qualified URI, in the format reported by Spark's file sources."""
        return self._fs.makeQualified(self._path).toString().rstrip("/")

    def has(self, name: str) -> bool:
        """Return whether the named file or subfolder exists in this folder."""
        return self._fs.exists(self._child(name))

    def create(self, name: str = ".") -> None:
        """Create this folder, or the named subfolder, if it does not exist."""
        self._fs.mkdirs(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding hidden entries."""
        if not self._fs.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith("."))

    def size(self) -> int:
        """Return the total size of this folder in bytes, including subfolders."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small new file atomically by renaming a temporary file."""
        temp_path = self._child(f".{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._child(name)):
            raise OSError(f"cannot write {name} in {self.uri}")

    def _child(self, name: str):
        return self._path_class(self._path, name)


class TemporaryFolder(Folder):
    """A new folder under ``parent``, deleted on application exit or by :meth:`remove`."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/votetrail-{uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder and its contents."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
