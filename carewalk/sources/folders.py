"""Lightweight metadata operations on the session's Hadoop file system."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Folder:
    """A local, HDFS or object-store directory, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, resolvable from any session."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def names(self, subdir: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        target = self._resolve(subdir)
        if not self._files.exists(target):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(target)
        )

    def has(self, name: str) -> bool:
        """Return whether the named file exists."""
        return self._files.exists(self._resolve(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._files.open(self._resolve(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a small file atomically, raising `FileExistsError` if it already exists."""
        temp_path = self._resolve(f"{name}.{uuid.uuid4().hex}.draft")
        target = self._resolve(name)
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file, overwriting it if it exists."""
        with closing(self._files.create(self._resolve(name), True)) as stream:
            stream.write(text.encode())

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


def with_empty_files(
    df: DataFrame, source_df: DataFrame, get_file_name: Callable[[Column], Column]
) -> DataFrame:
    """Add a row with only `file_name` set for each zero-byte file that `source_df` lists but skips.

    `get_file_name` maps a full path to its `file_name` value. The paths come from Spark's existing file index
    for the scan and never leave the JVM.
    """
    spark = df.sparkSession
    paths = spark._jvm.scala.Predef.genericWrapArray(
        source_df._jdf.inputFiles()
    ).toList()
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    paths_df = DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    )
    input_files = paths_df.select(
        get_file_name(unescape_path(F.col("value"))).alias("file_name")
    )
    empty_files = input_files.join(
        df.select("file_name").distinct(), "file_name", "left_anti"
    )
    return df.unionByName(empty_files, allowMissingColumns=True)


def unescape_path(path: Column) -> Column:
    """Decode a percent-encoded URI path, preserving literal plus signs."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
