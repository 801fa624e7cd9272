"""Basic file operations on any file system that Spark supports."""

from __future__ import annotations

import copy
import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Location:
    """A file or folder on local disk, HDFS or an object store, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._make_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._make_path(str(path))
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(hadoop_path)

    def __truediv__(self, name: str) -> Location:
        return self._at(self._make_path(self._path, name))

    def _at(self, path) -> Location:
        location = copy.copy(self)
        location._path = path
        return location

    def __str__(self) -> str:
        return self._path.toString()

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> Location:
        return self._at(self._path.getParent())

    @property
    def store(self) -> str:
        """The URI scheme and authority, without the path."""
        uri = self._path.toUri()
        return f"{uri.getScheme()}://{uri.getAuthority() or ''}"

    @property
    def bare_path(self) -> str:
        """The absolute path, without the URI scheme and authority."""
        return self._path.toUri().getPath()

    @property
    def literal_glob(self) -> str:
        """The path with glob metacharacters escaped, so Spark readers don't expand them."""
        return re.sub(r"([*?\[\]{}])", r"\\\1", str(self))

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isDirectory()

    def has_match(self, pattern: str) -> bool:
        """Return whether any path under this folder matches the glob `pattern`."""
        return bool(
            self._files.globStatus(self._make_path(f"{self.literal_glob}/{pattern}"))
        )

    def matches(self, pattern: str) -> list[Location]:
        """List the paths under this folder that match the glob `pattern`."""
        statuses = (
            self._files.globStatus(self._make_path(f"{self.literal_glob}/{pattern}"))
            or ()
        )
        return [self._at(status.getPath()) for status in statuses]

    def files(self) -> Iterator[Location]:
        """Yield this file, or all files under this folder recursively."""
        for status in self._files.listStatus(self._path):
            location = self._at(status.getPath())
            yield from location.files() if status.isDirectory() else [location]

    def path_below(self, folder: Location) -> str:
        return self.bare_path[len(folder.bare_path.rstrip("/")) + 1 :]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of this folder's direct children."""
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def check_listable(self) -> None:
        """Raise OSError unless this is a folder whose entries can be listed."""
        try:
            if not self.is_folder():
                raise NotADirectoryError("no such folder")
            self._files.listStatusIterator(self._path).hasNext()
        except Py4JJavaError as error:
            raise OSError(error.java_exception.getMessage()) from error

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create this file by writing and renaming a temporary file, so readers never see a partial write."""
        temp_file = self._at(self._path.suffix(".draft"))
        stream = self._files.create(temp_file._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def copy_to(self, target: Location) -> None:
        """Copy this file to `target`, overwriting any output from an earlier attempt."""
        file_util = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        file_util.copy(
            self._files,
            self._path,
            target._files,
            target._path,
            False,
            True,
            self._files.getConf(),
        )

    def modified(self) -> int:
        """Return the modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._path).getModificationTime()

    def set_modified(self, timestamp_ms: int) -> None:
        self._files.setTimes(self._path, timestamp_ms, -1)

    def claim(self) -> bool:
        """Atomically create an empty file if none exists. Among concurrent callers, only its creator gets True."""
        if self._path.toUri().getScheme() == "file":
            # Check-and-create is not atomic on Hadoop's local file system.
            return getattr(self._jvm, "java.io.File")(self.bare_path).createNewFile()
        try:
            self._files.create(self._path, False).close()
        except Py4JJavaError:
            if self.exists():
                return False
            raise
        return True

    def move_to(self, target: Location) -> None:
        """Rename this file or folder to `target`, which must not exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def make_temporary_folder(self) -> None:
        """Create a new folder that is deleted recursively when the application exits."""
        self._make_new_folder()
        self._files.deleteOnExit(self._path)

    def remove_if_temporary(self) -> None:
        """Delete this folder immediately if this application created it as a temporary folder."""
        if self._files.cancelDeleteOnExit(self._path):
            self._files.delete(self._path, True)

    @contextmanager
    def filling(self) -> Iterator[Location]:
        """Create and yield a new folder, deleting it if the `with` block raises."""
        self._make_new_folder()
        try:
            yield self
        except Exception:
            self._files.delete(self._path, True)
            raise

    def _make_new_folder(self) -> None:
        if self.exists():
            raise FileExistsError(str(self))
        self.make_folder()
