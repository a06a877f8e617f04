"""I/O helpers for Parquet folders and small control files (e.g. settings) on any file system Spark supports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, folder: str, *partition_by: str) -> None:
    """Write `df` to a new Parquet folder.

    No _SUCCESS marker is needed because the folder is not exposed to readers until it is complete.
    """
    writer = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(folder, partitionBy=partition_by or None)


class Location:
    """A path accessed with the Spark session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.path = self._new_path(str(path))
        self.filesystem = self.path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def qualified(self) -> str:
        """The absolute path including its scheme, which resolves identically on every node."""
        return self.filesystem.makeQualified(self.path).toString()

    def exists(self) -> bool:
        return self.filesystem.exists(self.path)

    def is_file(self) -> bool:
        return self.filesystem.isFile(self.path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of this folder's children that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def paths(self, pattern: str) -> list[str]:
        """Return the sorted, qualified paths under this folder that match a glob pattern."""
        return [status.getPath().toString() for status in self._matches(pattern)]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self.filesystem.getContentSummary(self.path).getLength()

    def read_bytes(self) -> bytes:
        stream = self.filesystem.open(self.path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, text: str) -> None:
        """Write this file atomically. It must not already exist."""
        temp_file = Location(
            self._spark, f"{self.path.getParent()}/.draft-{uuid.uuid4().hex}"
        )
        stream = self.filesystem.create(temp_file.path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this file or folder to `target`, which must not already exist."""
        self.filesystem.mkdirs(target.path.getParent())
        if target.exists() or not self.filesystem.rename(self.path, target.path):
            error_class = FileExistsError if target.exists() else OSError
            raise error_class(f"cannot move {self.path} to {target.path}")

    def _matches(self, pattern: str):
        return self.filesystem.globStatus(self._new_path(self.path, pattern)) or []
