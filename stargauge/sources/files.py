"""File utilities for any Hadoop-compatible file system that Spark is configured to use."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List the entry names in a directory, or return an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, directory)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [status.getPath().getName() for status in statuses]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` with its file system scheme, so it resolves the same way outside Spark."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
    fs, hadoop_path = _locate(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.pending")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job")


def fingerprint(spark: SparkSession, *patterns: str) -> str:
    """Hash the path, size and modification time of all files matching the globs, recursively."""
    entries = []
    for pattern in patterns:
        fs, hadoop_path = _locate(spark, pattern)
        stack = list(fs.globStatus(hadoop_path) or [])
        while stack:
            status = stack.pop()
            path = status.getPath()
            if status.isDirectory():
                stack += fs.listStatus(path)
            else:
                entries.append(
                    (path.toString(), status.getLen(), status.getModificationTime())
                )
    return hashlib.sha256(repr(sorted(entries)).encode()).hexdigest()


class TemporaryFolder:
    """A uniquely named temporary directory that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark, self._handed_out = spark, set()
        self._path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        fs, hadoop_path = _locate(spark, self._path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

    def new_path(self, label: str) -> str:
        """Allocate a unique path inside the directory."""
        path = f"{self._path}/{label}-{uuid.uuid4().hex}"
        self._handed_out.add(path)
        return path

    def take_back(self, path: str) -> None:
        """Recursively delete a path allocated by `new_path`. Any other path raises `KeyError`."""
        self._handed_out.remove(path)
        fs, hadoop_path = _locate(self._spark, path)
        fs.delete(hadoop_path, True)
