"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `uri`, using the session's credentials."""

    def __init__(self, spark: SparkSession, uri: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(uri).getFileSystem(spark._jsc.hadoopConfiguration())
        self._own_folders: set[str] = set()

    def exists(self, uri: str) -> bool:
        return self._fs.exists(self._path(uri))

    def is_file(self, uri: str) -> bool:
        return self._fs.isFile(self._path(uri))

    def size(self, uri: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(uri)).getLength()

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries that match a glob pattern, in ascending order."""
        return [
            entry.getPath().getName()
            for entry in self._fs.globStatus(self._path(pattern)) or []
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last of `names(pattern)` without fetching the others from the JVM."""
        entries = self._fs.globStatus(self._path(pattern))
        return entries[-1].getPath().getName() if entries else None

    def read_text(self, uri: str) -> str:
        with closing(self._fs.open(self._path(uri))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, uri: str, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_uri = f"{uri.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        with closing(self._fs.create(self._path(temp_uri), False)) as stream:
            stream.write(content)
        self.rename(temp_uri, uri)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder; an existing target is never overwritten."""
        if self.exists(target):
            raise FileExistsError(f"{target} was written by another job")
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def make_own_folder(self, parent: str) -> str:
        """Create a randomly named temporary folder, to be deleted by `remove_own_folders`."""
        folder = f"{parent}/{uuid.uuid4().hex}"
        self._fs.mkdirs(self._path(folder))
        self._own_folders.add(folder)
        return folder

    def remove_own_folders(self) -> None:
        """Delete the folders created by `make_own_folder`. This is the library's only delete operation."""
        while self._own_folders:
            self._fs.delete(self._path(self._own_folders.pop()), True)
