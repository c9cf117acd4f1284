"""Access shared files from inside a task, where Spark's own file system client is unavailable.

Paths include their scheme. `file:` refers to a directory mounted on every node; any other scheme
must be supported by PyArrow, such as `hdfs:`, `s3:` or `gs:`.
"""

from __future__ import annotations

import fcntl
import hashlib
import re
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles

# Limits on memory-mapped files per worker and on cached bytes of remote files per executor.
MAX_MAPS = 128
CACHE_BYTES = 64 * 2**30


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to its file system and the path within that file system."""
    if is_mounted(path):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))


@contextmanager
def atomic_write(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that a task can safely run more than once."""
    file_system, fs_path = resolve_filesystem(path)
    parent_dir = fs_path.rpartition("/")[0]
    file_system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.pending-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as stream:
        yield stream
    file_system.move(temp_path, fs_path)


def read(path: str) -> pa.Buffer:
    """Read an entire file into a buffer. The file must fit in memory."""
    file_system, fs_path = resolve_filesystem(path)
    with file_system.open_input_file(fs_path) as source:
        return source.read_buffer()


def is_mounted(path: str) -> bool:
    """Check whether a path is locally mounted and can be memory-mapped in place."""
    return path.startswith(("file:", "/"))


def memory_map(path: str, cache_bytes: int = CACHE_BYTES) -> pa.Buffer:
    """Memory-map a file once per worker. Workers on the same node share its pages.

    A remote file cannot be mapped, so it is downloaded to the executor's cache of job files. The
    cache holds at most `cache_bytes` and evicts the least recently used files first.
    """
    file_system, fs_path = resolve_filesystem(path)
    file_info = file_system.get_file_info(fs_path)
    version = hashlib.sha256(
        f"{path} {file_info.size} {file_info.mtime_ns}".encode()
    ).hexdigest()
    if is_mounted(path):
        return _get_mapped_buffer(fs_path, version)
    cache_dir = Path(SparkFiles.getRootDirectory(), "stargauge-mapped").absolute()
    cache_dir.mkdir(parents=True, exist_ok=True)
    with open(cache_dir / "lock", "w") as lock:
        fcntl.flock(lock, fcntl.LOCK_EX)
        cached_file = cache_dir / f"{version}.copy"
        if not cached_file.exists():
            with file_system.open_input_stream(fs_path) as source:
                _evict_cached_files(cache_dir, cache_bytes - file_info.size)
                with atomic_write(str(cached_file)) as target:
                    shutil.copyfileobj(source, target)
        cached_file.touch()
        return _get_mapped_buffer(str(cached_file), version)


@lru_cache(maxsize=MAX_MAPS)
def _get_mapped_buffer(path: str, version: str) -> pa.Buffer:
    with pa.memory_map(path) as mapped:
        return mapped.read_buffer()


def _evict_cached_files(cache_dir: Path, budget_bytes: int) -> None:
    """Evict this application's least recently used files until the cache fits in `budget_bytes`."""
    if budget_bytes < 0:
        raise OSError("a remote file is larger than the executor's cache")
    for cached_file in sorted(
        cache_dir.glob("*.copy"), key=lambda file: -file.stat().st_mtime_ns
    ):
        budget_bytes -= cached_file.stat().st_size
        if budget_bytes < 0:
            cached_file.unlink()
            _get_mapped_buffer.cache_clear()
