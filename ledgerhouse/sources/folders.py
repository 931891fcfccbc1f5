"""Hadoop file system helpers for operations that Spark's readers and writers don't cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def get_listed_files(df: DataFrame) -> DataFrame:
    """Return the `path` of every input file of `df`, including empty files. The listing stays in the JVM."""
    spark = df.sparkSession
    paths = spark._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    ).toDF("path")


class Folder:
    """A directory on any Hadoop-compatible file system. It need not exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._storage = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return (
            self._storage.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    @property
    def mounted_path(self) -> str | None:
        """The local file system path, or None if the directory is on remote storage."""
        uri = self._storage.makeQualified(self._hadoop_path(self.path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _matches(self, pattern: str):
        return self._storage.globStatus(self._child(pattern)) or []

    def exists(self, name: str = "") -> bool:
        return self._storage.exists(self._child(name))

    def is_folder(self) -> bool:
        return self._storage.isDirectory(self._child(""))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [match.getPath().getName() for match in self._matches(pattern)]

    def last_match(self, pattern: str) -> str | None:
        """Return the relative path of the last glob match in sort order, or None if nothing matches."""
        matches = self._matches(pattern)
        if not matches:
            return None
        segments = matches[-1].getPath().toString().split("/")
        return "/".join(segments[-len(pattern.split("/")) :])

    def signature(self, name: str) -> tuple[int, int] | None:
        """Return a change detection fingerprint: a file's size and mtime, or a directory's size and file count."""
        if not self.exists(name):
            return None
        status = self._storage.getFileStatus(self._child(name))
        if status.isFile():
            return status.getLen(), status.getModificationTime()
        summary = self._storage.getContentSummary(self._child(name))
        return summary.getLength(), summary.getFileCount()

    def read_text(self, name: str) -> str:
        stream = self._storage.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes, overwrite: bool = False) -> None:
        """Create a small file."""
        stream = self._storage.create(self._child(name), overwrite)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_text(self, name: str, text: str, temp_name: str) -> None:
        """Atomically create a small text file by renaming a temporary file. An existing file is never overwritten."""
        self.create_file(temp_name, text.encode())
        if self.exists(name) or not self._storage.rename(
            self._child(temp_name), self._child(name)
        ):
            raise FileExistsError(
                f"{self.path}/{name} was written by another job in the meantime"
            )

    def create_temporary(self, name: str) -> str:
        """Create a new subdirectory that is deleted on application exit, and return its path."""
        if self.exists(name):
            raise FileExistsError(f"{self.path}/{name}")
        self._storage.mkdirs(self._child(name))
        self._storage.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"
