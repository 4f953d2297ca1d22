"""Executor-side file access for Python tasks, using PyArrow.

Paths are absolute paths on a shared mount, or URIs (``hdfs://``, ``s3a://``, ``gs://``).
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import lru_cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs

_URI = re.compile(r"([a-z][a-z0-9+.-]*):(?://([^/]*))?(/.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@lru_cache(maxsize=16)
def _get_remote_root(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )


def _get_fs_and_path(path: str) -> tuple[fs.FileSystem, str]:
    uri_match = _URI.fullmatch(path)
    if uri_match is None:
        return fs.LocalFileSystem(), path
    file_system, root = _get_remote_root(uri_match[1], uri_match[2] or "")
    return file_system, root.rstrip("/") + uri_match[3]


def is_supported_filesystem(path: str) -> bool:
    """Check whether PyArrow supports the file system of ``path``; some are Hadoop-only."""
    try:
        _get_fs_and_path(path)
    except (OSError, pa.ArrowException):
        return False
    return True


def file_size(path: str) -> int | None:
    """Return the size in bytes, or None if ``path`` is not a file."""
    file_system, fs_path = _get_fs_and_path(path)
    return file_system.get_file_info(fs_path).size


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    file_system, fs_path = _get_fs_and_path(path)
    return file_system.open_input_file(fs_path)


def read_bytes(path: str) -> bytes:
    with open_file(path) as file:
        return file.read()


def read_parquet(folder: str) -> pa.Table | None:
    """Read the Parquet table in ``folder``, or return None if the directory does not exist.

    The read is single-threaded: a task has one core, and each extra thread would keep its own heap.
    """
    file_system, fs_path = _get_fs_and_path(folder)
    if file_system.get_file_info(fs_path).type == fs.FileType.NotFound:
        return None
    return pq.read_table(
        fs_path,
        filesystem=file_system,
        partitioning=None,
        use_threads=False,
        pre_buffer=False,
    )


@contextmanager
def atomic_file(path: str, run: str = "") -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so tasks are safe to retry.

    The temporary name includes ``run`` so that :func:`remove_partial_files` can find it.
    """
    file_system, fs_path = _get_fs_and_path(path)
    folder = posixpath.dirname(fs_path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}{run}.tmp"
    file_system.create_dir(folder)
    stream = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    )
    try:
        with stream:
            yield stream
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, fs_path)


def remove_partial_files(folder: str, run: str, recursive: bool = False) -> None:
    """Remove the temporary files that failed tasks of this ``run`` left in ``folder``."""
    file_system, fs_path = _get_fs_and_path(folder)
    for entry in file_system.get_file_info(
        fs.FileSelector(fs_path, recursive=recursive)
    ):
        if entry.base_name.startswith(".") and entry.base_name.endswith(f"{run}.tmp"):
            with suppress(FileNotFoundError):
                file_system.delete_file(entry.path)


def write_bytes(path: str, content: bytes) -> None:
    with atomic_file(path) as file:
        file.write(content)


def write_staged(path: str, content: bytes) -> None:
    """Write directly into an existing staging directory with no readers yet, avoiding a rename.

    A retried task skips a file of the expected size and rewrites a truncated one.
    """
    file_system, fs_path = _get_fs_and_path(path)
    if file_size(path) != len(content):
        with file_system.open_output_stream(fs_path, compression=None) as file:
            file.write(content)
