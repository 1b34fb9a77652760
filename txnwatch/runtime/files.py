"""Path utilities for any file system that Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 2**16


class SharedPath:
    """A file or directory accessed through the Hadoop FileSystem API. Does not support deletion."""

    def __init__(self, spark: SparkSession, location: object) -> None:
        self._spark = spark
        self._location = str(location)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._location.rstrip('/')}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    @property
    def parent(self) -> SharedPath:
        """The parent directory."""
        return SharedPath(
            self._spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._path)

    def names(self, prefix: str = "") -> list[str]:
        """Return sorted entry names starting with `prefix`, or an empty list if the path is missing."""
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in entry_names if name.startswith(prefix))

    def is_empty(self) -> bool:
        """Return whether this directory is missing or empty."""
        return not (self.exists() and self._fs.listStatusIterator(self._path).hasNext())

    def usage(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes for this path."""
        summary = self._fs.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def make_folder(self) -> SharedPath:
        """Create this directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path)
        return self

    def new_child(self, prefix: str) -> OwnedFolder:
        """Return a unique child path without creating it."""
        return OwnedFolder(
            self._spark, f"{self._location.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        )

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to `target`, which must not already exist."""
        target.parent.make_folder()
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def read_bytes(self) -> bytes:
        """Read a small file into memory as bytes."""
        with closing(self._fs.open(self._path)) as source:
            return bytes(source.readAllBytes())

    def read_text(self) -> str:
        """Read a small file into memory as UTF-8 text."""
        return self.read_bytes().decode()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, overwriting any existing content."""
        with closing(self._fs.create(self._path, True)) as sink:
            sink.write(content)

    def write_text(self, text: str, files_to_append: Iterable[SharedPath] = ()) -> None:
        """Overwrite this file with UTF-8 text followed by the contents of `files_to_append`."""
        copy_bytes = getattr(self._spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
        with closing(self._fs.create(self._path, True)) as sink:
            sink.write(text.encode())
            for part in files_to_append:
                with closing(part._fs.open(part._path)) as source:
                    copy_bytes(source, sink, _COPY_BUFFER_BYTES)

    def publish_text(self, text: str) -> None:
        """Write to a temporary file and rename it, so readers never see a partial write."""
        temp_path = self.parent / f"_pending-{uuid.uuid4().hex}"
        temp_path.write_text(text)
        temp_path.move_to(self)


class OwnedFolder(SharedPath):
    """A directory allocated by this run with `new_child`. Only these paths can be deleted."""

    def publish_as(self, target: SharedPath) -> OwnedFolder:
        """Rename the completed directory to its final path."""
        self.move_to(target)
        return OwnedFolder(self._spark, target)

    def remove(self) -> None:
        """Delete this directory recursively."""
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Create this directory and register it for deletion on application exit."""
        self.make_folder()
        self._fs.deleteOnExit(self._path)
