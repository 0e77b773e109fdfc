"""Basic file operations on any file system that Spark can access."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A local, HDFS or object store path, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.handle = spark._jvm.__getattr__("org.apache.hadoop.fs.Path")(path)
        self.file_system = self.handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self.file_system.exists(self.handle)

    def is_folder(self) -> bool:
        return (
            self.exists() and self.file_system.getFileStatus(self.handle).isDirectory()
        )

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        jvm = self.spark._jvm
        statuses = self.file_system.listStatus(self.handle)
        # Join the paths in the JVM, since every Py4J call is a round trip.
        paths = jvm.__getattr__("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            jvm.__getattr__("scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def read(self) -> bytes:
        """Read the entire file into memory. Intended for small files."""
        stream = self.file_system.open(self.handle)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Create the file atomically by renaming a temporary file. The target must not exist."""
        temp_path = self.handle.suffix(f".{uuid4().hex}.draft")
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self.file_system.rename(temp_path, self.handle):
            raise FileExistsError(f"{self.path} was written by another job")
