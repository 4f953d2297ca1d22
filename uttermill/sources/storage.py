"""Driver-side operations on directories and small files, used between Spark stages.

Uses the Hadoop FileSystem API, so it supports every file system that Spark does. Output is written
to a hidden staging path and published once complete. Existing output stays in place until then and
is never deleted: :func:`archive_existing_output` moves it to a ``_superseded`` directory, which
Spark's readers ignore and which is safe to clear at any time.
"""

from __future__ import annotations

import json
import posixpath
import re
import time
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from os import PathLike
from typing import Any

from pyspark.sql import SparkSession

from uttermill.sources import task_files

SUPERSEDED = "_superseded"


def _get_hadoop_fs_and_path(
    path: str | PathLike, spark: SparkSession | None = None
) -> tuple[Any, Any]:
    spark = spark or SparkSession.active()
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _is_mounted(path: str) -> bool:
    """Check for a mounted path. These bypass Hadoop, whose checksum files break on manual edits."""
    return path.startswith("/")


def resolve_path(spark: SparkSession, path: str | PathLike) -> str:
    """Resolve a path as Spark would, so Python tasks and Spark's writers use the same location."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(path, spark)
    qualified_path = file_system.makeQualified(hadoop_path).toString()
    # The file: scheme can only be dropped when the default file system is local.
    is_default_fs_local = (
        spark._jsc.hadoopConfiguration().get("fs.defaultFS").startswith("file:")
    )
    return (
        qualified_path.removeprefix("file:") if is_default_fs_local else qualified_path
    )


def literal_path(path: str) -> str:
    """Escape glob characters so Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(path: str) -> bool:
    file_system, hadoop_path = _get_hadoop_fs_and_path(path)
    return file_system.exists(hadoop_path)


def list_names(folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``; empty if it does not exist."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return sorted(entry.getPath().getName() for entry in entries)


def read_bytes(path: str) -> bytes:
    if _is_mounted(path):
        return task_files.read_bytes(path)
    file_system, hadoop_path = _get_hadoop_fs_and_path(path)
    with closing(file_system.open(hadoop_path)) as file:
        return bytes(file.readAllBytes())


def read_json(path: str) -> Any:
    return json.loads(read_bytes(path))


def write_bytes(path: str, content: bytes) -> None:
    """Write a small file and publish it once complete, archiving any existing version."""
    with publishing(path) as staging_path:
        if _is_mounted(path):
            task_files.write_bytes(staging_path, content)
        else:
            file_system, hadoop_path = _get_hadoop_fs_and_path(staging_path)
            with closing(file_system.create(hadoop_path)) as file:
                file.write(content)


def write_json(path: str, value: Any) -> None:
    write_bytes(path, (json.dumps(value, ensure_ascii=False) + "\n").encode())


def move(source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    (file_system, source_path), (_, target_path) = _get_hadoop_fs_and_path(
        source
    ), _get_hadoop_fs_and_path(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def archive_existing_output(path: str) -> None:
    """Move any existing output at ``path`` to ``_superseded`` so a new run can write there."""
    if exists(path):
        folder, name = posixpath.split(path)
        suffix = (
            f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
        )
        move(path, f"{folder}/{SUPERSEDED}/{name}.{suffix}")


def publish(staging_path: str, path: str) -> None:
    """Move a completed file or directory to ``path``, archiving any existing output first."""
    archive_existing_output(path)
    move(staging_path, path)


@contextmanager
def publishing(path: str) -> Iterator[str]:
    """Yield a unique, hidden staging path and publish it to ``path`` on success.

    If the write fails, the staged output is deleted and ``path`` is left untouched.
    """
    staging_path = f"{posixpath.dirname(path)}/_unfinished-{uuid.uuid4().hex}"
    try:
        yield staging_path
    except Exception:
        file_system, hadoop_path = _get_hadoop_fs_and_path(staging_path)
        file_system.delete(hadoop_path, True)
        raise
    publish(staging_path, path)
