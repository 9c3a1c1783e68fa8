"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import posixpath
from functools import partial

from pyspark.sql import SparkSession


class Folder:
    """A directory on the cluster's file system. Paths are relative to it; nothing is deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._java = partial(getattr, spark._jvm)
        self._hadoop_path = self._java("org.apache.hadoop.fs.Path")
        self._system = self._locate("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri_path(self) -> str:
        """Return the absolute path without scheme or host, percent-encoded as Spark reports it."""
        return self._system.makeQualified(self._locate("")).toUri().getRawPath()

    def exists(self, name: str) -> bool:
        return self._system.exists(self._locate(name))

    def names_in(self, name: str) -> list[str]:
        """Return a subdirectory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        statuses = self._system.listStatus(self._locate(name))
        # Fetch a single "{path,path}" string, as one Py4J call per entry is slow for long listings.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)[
            1:-1
        ]
        parent = f"{paths[0].getParent().toString()}/" if listing else "/"
        return sorted(f",{listing}".split(f",{parent}")[1:])

    def bytes_in(self, name: str) -> int:
        return self._system.getContentSummary(self._locate(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write ``text`` to a new file. Fails if the file already exists."""
        stream = self._system.create(self._locate(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def set_modified(self, name: str, epoch_seconds: int) -> None:
        self._system.setTimes(self._locate(name), epoch_seconds * 1000, -1)

    def publish(self, staging_name: str, name: str) -> None:
        """Atomically rename a staged file or directory. Fails if the destination already exists."""
        if self.exists(name):
            raise FileExistsError(f"{self.path}/{name}")
        self._system.mkdirs(self._locate(posixpath.dirname(name)))
        if not self._system.rename(self._locate(staging_name), self._locate(name)):
            raise OSError(f"Could not rename {staging_name} to {name} in {self.path}")
