"""File system operations that Spark's readers and writers do not provide.

These use the session's Hadoop configuration, so a path may be local, on HDFS or in an object
store.
"""

import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists. Errors other than "not found" are propagated."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List the names in a folder that match a glob pattern. Empty if the folder is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    statuses = file_system.globStatus(hadoop_path)
    if not statuses:
        return []
    # Join the paths in the JVM, because one Py4J call per name takes seconds for thousands of them.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return [path.rpartition("/")[2] for path in joined.split("\0")]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent folders."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path).close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file. Raises ``OSError`` if the destination exists or the rename fails."""
    file_system, source = _resolve_hadoop_path(spark, path)
    _, destination = _resolve_hadoop_path(spark, new_path)
    if file_system.exists(destination) or not file_system.rename(source, destination):
        raise OSError(f"Cannot rename {path} to {new_path}.")


class TempFolder:
    """A randomly named temporary folder owned by this process. No other path is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)
