"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

from pathlib import PurePosixPath
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._locate().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _locate(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def address(self) -> str:
        """The fully qualified URI, which resolves to the same location in every process."""
        return self._system.makeQualified(self._locate()).toString()

    def create(self) -> None:
        """Create the folder if it doesn't exist."""
        self._system.mkdirs(self._locate())

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with the given name."""
        return self._system.exists(self._locate(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob, or an empty list if the folder doesn't exist."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._locate(pattern)) or []
        ]

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._locate(
            str(PurePosixPath(name).with_name(f"_draft-{uuid4().hex}"))
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, self._locate(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder. The destination must not exist."""
        self._system.mkdirs(self._locate(new_name).getParent())
        if self.has(new_name) or not self._system.rename(
            self._locate(name), self._locate(new_name)
        ):
            raise OSError(f"{self.path}/{name} could not be renamed to {new_name}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._locate(), True)
