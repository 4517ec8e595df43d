"""Lightweight file operations on any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession

# Matches the names of Spark part files and partition directories.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-\d|\w+=")


class Folder:
    """A directory accessed through the session's Hadoop configuration. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._is_own = False

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._location)

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry called ``name``."""
        return self._files.exists(self._location.suffix(f"/{name}"))

    def is_complete(self) -> bool:
        """Return whether the directory contains the ``_SUCCESS`` marker of a completed Spark write."""
        return self.has("_SUCCESS")

    def replaceable_path(self) -> str:
        """Return the path if it is safe to overwrite. Raise an error if its contents are not Spark output."""
        if not self.is_complete() and not all(
            _SPARK_OUTPUT_PATTERN.match(name) for name in self.names()
        ):
            raise FileExistsError(
                f"{self.path} holds files that no job wrote; choose another output folder"
            )
        return self.path

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding hidden and marker files. Intended for small directories."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def file_count(self) -> int:
        """Count files recursively, excluding the top-level ``_SUCCESS`` marker."""
        return (
            self._files.getContentSummary(self._location).getFileCount()
            - self.is_complete()
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._location).getLength()

    def make_own(self, name: str) -> "Folder":
        """Create a subdirectory that must not already exist. Only the returned instance can delete it."""
        folder = self / name
        if folder.exists() or not self._files.mkdirs(folder._location):
            raise FileExistsError(f"Could not create {folder.path}")
        folder._is_own = True
        return folder

    def remove_own(self) -> None:
        """Recursively delete the directory. Raise an error unless this instance was returned by ``make_own``."""
        if not self._is_own:
            raise PermissionError(f"{self.path} was not made by this run")
        self._files.delete(self._location, True)

    def read_text(self, name: str) -> str:
        """Read a small file as a string."""
        stream = self._files.open(self._location.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        temp_path = self._location.suffix(f"/.{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._location.suffix(f"/{name}")
        ):
            raise FileExistsError(
                f"Could not create {self.path}/{name}; is another job writing here?"
            )
