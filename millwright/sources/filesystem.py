"""Marker files and folder listings on any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_entry_names(spark: SparkSession, folder: str, pattern: str) -> set[str]:
    """Return the entry names that match a regex, using a single listing. A missing folder gives an empty set."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return set()
    apache = spark._jvm.org.apache
    paths = apache.hadoop.fs.FileUtil.stat2Paths(filesystem.listStatus(hadoop_path))
    # Fetch all paths as one string: a long-running stream has too many to make a JVM call for each.
    listing = apache.commons.lang3.ArrayUtils.toString(paths)
    return set(
        re.findall(f"{re.escape(hadoop_path.getName())}/({pattern})[,}}]", listing)
    )


def mark_committed(spark: SparkSession, parent: str, commit_id: int) -> None:
    """Mark ``commit_id`` as committed under ``parent`` by creating an empty marker file."""
    write_marker(spark, f"{parent}/_committed/{commit_id}")


def list_committed_numbers(spark: SparkSession, parent: str) -> list[int]:
    """Return the ids recorded by ``mark_committed`` in ascending order, using a single listing."""
    return sorted(map(int, list_entry_names(spark, f"{parent}/_committed", r"\d+")))


def contains_only(spark: SparkSession, path: str, pattern: str) -> bool:
    """Return whether the path is missing, or is a folder whose entries all match the glob pattern."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return True
    matching = filesystem.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return filesystem.isDirectory(hadoop_path) and len(matching) == len(
        filesystem.listStatus(hadoop_path)
    )


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a small text file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it doesn't exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class TemporaryFolder:
    """A newly created, uniquely named folder that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/millwright-{uuid.uuid4().hex}"
        self._filesystem, self._location = _resolve_hadoop_path(spark, self.path)
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder without waiting for the application to exit."""
        self._filesystem.delete(self._location, True)
