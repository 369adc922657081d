"""Path utilities for any file system Spark can read: HDFS, object stores or local disk."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A file or folder path, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def resolve(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self.resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self.resolve()
        return fs.isFile(path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this location."""
        fs, path = self.resolve()
        return fs.getContentSummary(path).getLength()

    def version(self) -> tuple[int, int]:
        """Return the file's modification time and length, which change when it is overwritten."""
        fs, path = self.resolve()
        status = fs.getFileStatus(path)
        return status.getModificationTime(), status.getLen()

    def copy_to(self, target: Location) -> None:
        """Copy this file to ``target``, overwriting any existing file."""
        (source_fs, source_path), (target_fs, target_path) = (
            self.resolve(),
            target.resolve(),
        )
        with closing(source_fs.open(source_path)) as input_stream:
            with closing(target_fs.create(target_path, True)) as output_stream:
                input_stream.transferTo(output_stream)

    def names(self) -> list[str]:
        """List the folder's entry names, or return an empty list if it doesn't exist."""
        fs, path = self.resolve()
        if not fs.exists(path):
            return []
        return [status.getPath().getName() for status in fs.listStatus(path)]

    def write_note(self, text: str) -> None:
        """Write a short status string to this file, overwriting any existing content."""
        fs, path = self.resolve()
        with closing(fs.create(path, True)) as stream:
            stream.write(text.encode())

    def read_note(self) -> str | None:
        fs, path = self.resolve()
        if not fs.exists(path):
            return None
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()
