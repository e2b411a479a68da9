"""Read and write small text files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class SharedFiles:
    """Hadoop FileSystem API wrapper that resolves file names relative to a root folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self.root = self._to_path(folder)
        self.system = self.root.getFileSystem(hadoop_conf)

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, which is also valid outside Spark."""
        return self.system.makeQualified(self.root).toUri().toASCIIString()

    def exists(self, name: str) -> bool:
        """Return whether a file or folder exists."""
        return self.system.exists(self._path(name))

    def list(self, name: str) -> list[str]:
        """List the entry names in a folder."""
        return [
            entry.getPath().getName()
            for entry in self.system.listStatus(self._path(name))
        ]

    def read(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self.system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Create a file atomically; raise `FileExistsError` if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self.system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self.system.rename(temp_path, self._path(name)):
            raise FileExistsError(
                f"Another job has written {self._folder}/{name} first"
            )

    def _path(self, name: str) -> JavaObject:
        return self._to_path(f"{self._folder}/{name}")
