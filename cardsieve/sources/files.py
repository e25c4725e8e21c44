"""Path utilities and versioned directories for Hadoop-compatible file systems."""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"

# HDFS rejects a rename onto an existing file, but local file systems do not. This lock only guards within a process.
_CLAIM_LOCK = threading.Lock()


@dataclass(frozen=True)
class StoragePath:
    """A path or URI accessed through the Hadoop file system that Spark resolves for it."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the process and working directory."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def arrow_uri(self) -> str:
        """Return a PyArrow-compatible URI for tasks that open files directly."""
        return re.sub("^s3a:", "s3:", self.uri())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def children(self) -> list[str]:
        """List direct child names, excluding those Spark treats as hidden. Return [] if the directory is missing."""
        statuses = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else []
        )
        names = (status.getPath().getName() for status in statuses)
        return [name for name in names if not name.startswith(("_", "."))]

    def mkdir(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def write_text(self, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        with closing(self._file_system.create(self._hadoop_path, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def claim(self, text: str) -> bool:
        """Atomically create a small text file. Return False if it already exists."""
        if self.exists():
            return False
        temp_file = StoragePath(
            self.spark, f"{self.path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
        )
        temp_file.write_text(text)
        with _CLAIM_LOCK:
            if not self.exists() and self._file_system.rename(
                temp_file._hadoop_path, self._hadoop_path
            ):
                return True
        if not self.exists():
            raise OSError(f"could not create {self.path}")
        return False

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, _HADOOP_PATH_CLASS)(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class VersionedDirectory:
    """A directory whose contents are replaced by publishing a new ``version=N`` subdirectory.

    Readers see the latest fully written version, so a failed write leaves the previous version active and
    in-progress reads are unaffected. This class never deletes data; cleanup of old versions is left to the
    storage retention policy.
    """

    _MARKER = "_PUBLISHED"

    def __init__(self, spark: SparkSession, path: str, label: str = "version"):
        self._root = StoragePath(spark, path)
        self._label = label
        self._known: list[int] = []

    def latest(self) -> int | None:
        """Return the latest published version, or None if nothing has been published."""
        return next(
            (version for version in self._started() if self._is_complete(version)), None
        )

    def folder(self, version: int) -> StoragePath:
        return self._root / f"{self._label}={version}"

    def current(self) -> StoragePath:
        """Return the directory of the latest published version."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"nothing has been published at {self._root.path}")
        return self.folder(version)

    @contextmanager
    def publish(self) -> Iterator[StoragePath]:
        """Yield a new version directory to write to, and publish it if the block exits without an error."""
        version_dir = self.folder(max(self._started(), default=0) + 1)
        yield version_dir
        (version_dir / self._MARKER).write_text("")

    def _is_complete(self, version: int) -> bool:
        return (self.folder(version) / self._MARKER).exists()

    def _started(self) -> list[int]:
        """List versions, published or not, newest first. The listing is cached; later calls probe for newer ones."""
        if self._known and self.folder(self._known[0]).exists():
            while self.folder(self._known[0] + 1).exists():
                self._known = [self._known[0] + 1, *self._known]
        else:
            matches = (
                re.fullmatch(rf"{self._label}=(\d+)", name)
                for name in self._root.children()
            )
            self._known = sorted(
                (int(match[1]) for match in matches if match), reverse=True
            )
        return self._known
