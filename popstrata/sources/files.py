"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on the Hadoop file system resolved from its URI."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or ``[]`` if the directory is missing."""
        if not self._files.exists(self._path):
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def has(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory called ``name``."""
        return self._files.exists(self._new_path(self._path, name))

    def has_file(self, name: str) -> bool:
        """Return whether the directory contains a regular file called ``name``."""
        return self._files.isFile(self._new_path(self._path, name))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. It must not already exist."""
        temp_path = self._new_path(self._path, f".{name}.{uuid.uuid4().hex}")
        target_path = self._new_path(self._path, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())
