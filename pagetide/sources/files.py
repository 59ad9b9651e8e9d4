"""Minimal Hadoop FileSystem wrapper for table storage, usable with any file system Spark supports.

There is deliberately no delete operation: the library's storage is append-only.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_fs = spark._jvm.org.apache.hadoop.fs
        self._io_utils = spark._jvm.org.apache.commons.io.IOUtils
        self._arrays = spark._jvm.org.apache.commons.lang3.ArrayUtils
        self._path_class = self._hadoop_fs.Path
        self._root = self._path_class(self.path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def child(self, name: str) -> str:
        """Return the path of a child entry."""
        return f"{self.path}/{name}"

    def address(self) -> str:
        """Return the canonical path: absolute, scheme-qualified, with symlinks and mount points resolved."""
        path = (
            self._fs.resolvePath(self._root)
            if self.exists()
            else self._fs.makeQualified(self._root)
        )
        uri = path.toUri()
        return (
            f"file:{os.path.realpath(uri.getPath())}"
            if uri.getScheme() == "file"
            else path.toString()
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._root)

    def create(self) -> None:
        """Create the directory if the path does not exist."""
        if not self.exists():
            self._fs.mkdirs(self._root)

    def has(self, name: str) -> bool:
        """Return whether the child entry exists."""
        return self._fs.exists(self._entry(name))

    def has_file(self, name: str) -> bool:
        """Return whether the child entry is a regular file."""
        return self._fs.isFile(self._entry(name))

    def names(self) -> list[str]:
        """List the child entry names, or return an empty list if the directory does not exist."""
        return self._relative(self._fs.listStatus(self._root)) if self.exists() else []

    def matching(self, pattern: str) -> list[str]:
        """List the relative paths matching a glob pattern that contains a wildcard, such as ``batch=*/bucket=3``."""
        return self._relative(self._fs.globStatus(self._entry(pattern)))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 text file."""
        stream = self._fs.open(self._entry(name))
        try:
            return self._io_utils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        self.add_bytes(name, text.encode())

    def settle(self, name: str, text: str) -> str:
        """Create a small text file if it does not exist, and return the file's contents."""
        if self.has(name):
            return self.read_text(name)
        self.add_text(name, text)
        return text

    def add_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small binary file."""
        staging_name = self.draft_name()
        stream = self._fs.create(self._entry(staging_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.publish(staging_name, name)

    def add_folder(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Atomically create a subdirectory. ``write_fn`` must create it at the staging path it receives."""
        staging_name = self.draft_name()
        write_fn(self.child(staging_name))
        self.publish(staging_name, name)

    @staticmethod
    def draft_name() -> str:
        """Generate a unique staging name. Spark's readers skip names with a leading underscore."""
        return f"_draft-{uuid.uuid4().hex}"

    def publish(self, staging_name: str, name: str) -> None:
        """Commit a staged entry by atomically renaming it to ``name``. Never overwrites an existing entry."""
        if self.has(name) or not self._fs.rename(
            self._entry(staging_name), self._entry(name)
        ):
            raise FileExistsError(
                f"Could not publish {self.child(name)}; is another job writing there?"
            )

    def _entry(self, name: str):
        return self._path_class(self._root, name)

    def _relative(self, statuses) -> list[str]:
        # Fetch all paths as one string to avoid several JVM round trips per entry.
        joined_paths = self._arrays.toString(
            self._hadoop_fs.FileUtil.stat2Paths(statuses)
        )
        prefix = self._fs.makeQualified(self._root).toString() + "/"
        return f",{joined_paths[1:-1]}".split(f",{prefix}")[1:]
