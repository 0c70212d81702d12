"""File system operations that Spark's readers and writers don't provide.

They use the Hadoop FileSystem API, so they work on any storage Spark can write to. None of them
deletes or overwrites data.
"""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._resolve().getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified_path(self) -> str:
        """Return the absolute path with its scheme, which resolves the same in every process."""
        return self._files.makeQualified(self._resolve()).toString()

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None on HDFS or an object store."""
        uri = self._files.makeQualified(self._resolve()).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._files.exists(self._resolve(name))

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._matches(pattern))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(entry.getPath().getName() for entry in self._matches(pattern))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file by writing a temporary file and renaming it."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._resolve(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising `FileExistsError` if ``new_name`` already exists."""
        source = self._resolve(name)
        target = self._resolve(new_name)
        if self.exists(new_name) or not self._files.rename(source, target):
            raise FileExistsError(
                f"{self.path}/{new_name} was created by another writer"
            )

    def _resolve(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def _matches(self, pattern: str):
        return self._files.globStatus(self._resolve(pattern)) or []
