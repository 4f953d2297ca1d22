"""Read and write tar shards: archives of clips that trainers read sequentially.

A sharded corpus is a directory with ``audio_<k>.tar``, ``sharded_manifests/manifest_<k>.json`` and
one combined ``tarred_audio_manifest.json``. In its manifests, ``audio_filepath`` is a member name.
When several corpora share a root, their directories are ``<dataset>_tarred`` or
``<dataset>/<split>/<lang>_tarred``.
"""

from __future__ import annotations

import io
import json
import tarfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uttermill.cluster import collect_bounded, create_local_df, task_count
from uttermill.functions.arrow_rows import (
    ChainedStep,
    Record,
    expand_rows,
    iter_values,
    map_batches,
)
from uttermill.functions.text import folder_name
from uttermill.operators.ordering import explode_range, number_in_order
from uttermill.sources import storage, task_files
from uttermill.sources.lines import write_line_files
from uttermill.sources.manifests import to_manifest_line
from uttermill.sources.patterns import (
    path_of_shard,
    range_bounds,
    format_shard_range,
    extract_shard_id,
)

ARCHIVE_NAME = "audio_{}.tar"
SHARD_MANIFEST_FOLDER = "sharded_manifests"
SHARD_MANIFEST_FILE = "manifest_{}.json"
SHARD_MANIFEST_NAME = f"{SHARD_MANIFEST_FOLDER}/{SHARD_MANIFEST_FILE}"
COMBINED_MANIFEST_NAME = "tarred_audio_manifest.json"
CORPUS_SUFFIX = "_tarred"
SHARD_LINE_SCHEMA = (
    "audio_filepath string, duration double, text string, lang string, shard_id bigint, "
    "utt_id bigint"
)


class CorruptArchiveError(ValueError):
    """Raised when an archive cannot be fully read. The message is a short reason code."""


def _iter_members(file: BinaryIO) -> Iterator[tuple[str, Callable[[], BinaryIO]]]:
    """Yield ``(name, opener)`` for each regular file, deduplicated by name; raise on corruption.

    ``tarfile`` treats a bad header as the end of the archive, so the end is checked separately.
    """

    def is_end_of_archive(offset: int) -> bool:
        file.seek(min(offset, size))
        return not any(file.read(tarfile.BLOCKSIZE))

    size = file.seek(0, io.SEEK_END)
    seen_names = set()
    if is_end_of_archive(0):
        return
    file.seek(0)
    try:
        archive = tarfile.TarFile(
            fileobj=file, encoding="utf-8", errors="backslashreplace"
        )
        while (entry := archive.next()) is not None and entry.size >= 0:
            if (
                entry.isreg()
                and not entry.issparse()
                and entry.offset_data + entry.size > size
            ):
                raise CorruptArchiveError("cut_off")
            if entry.isreg() and entry.name not in seen_names:
                seen_names.add(entry.name)
                yield entry.name, partial(archive.extractfile, entry)
            if is_end_of_archive(archive.offset):
                return
    except tarfile.TarError as error:
        raise CorruptArchiveError("bad_header") from error
    raise CorruptArchiveError("bad_header")


def unpack_shards(
    shards: DataFrame, audio: bool = True, then: ChainedStep | None = None
) -> DataFrame:
    """Expand each archive into one row per ``member``, followed by a status row.

    The status row has a null ``member`` and the archive's ``problem``, or null if it is intact.
    Archives are read one member at a time, from the ``tar_bytes`` column if present and otherwise
    from ``tar_path``. If ``audio`` is false, only headers are read. ``then`` is applied to the rows
    before they leave the Python worker.
    """

    def unpack_shard(tar_path: str, tar_bytes: bytes | None = None) -> Iterator[Record]:
        try:
            with (
                task_files.open_file(tar_path)
                if tar_bytes is None
                else io.BytesIO(tar_bytes)
            ) as file:
                for name, open_member in _iter_members(file):
                    yield {
                        "member": name,
                        "wav_bytes": open_member().read() if audio else None,
                    }
        except CorruptArchiveError as error:
            yield {"problem": str(error)}
        except FileNotFoundError:
            yield {"problem": "lost"}
        else:
            yield {}

    input_columns = [
        name for name in ("tar_path", "tar_bytes") if name in shards.columns
    ]
    output_schema = "member string, problem string" + (
        ", wav_bytes binary" if audio else ""
    )
    return expand_rows(
        shards,
        unpack_shard,
        input_columns,
        output_schema,
        drop=["tar_bytes"],
        then=then,
    )


def expand_shard_ranges(corpora_df: DataFrame) -> DataFrame:
    """Expand the ``tarred_audio_filepaths`` and ``manifest_filepath`` ranges to a row per shard."""
    bounds_df = corpora_df.withColumns(range_bounds("tarred_audio_filepaths"))
    path_columns = {
        "tar_path": path_of_shard("tarred_audio_filepaths"),
        "manifest_path": path_of_shard("manifest_filepath"),
    }
    return (
        explode_range(bounds_df, "first_shard", "last_shard", "shard_id", block=1)
        .withColumns(path_columns)
        .drop(
            "first_shard", "last_shard", "tarred_audio_filepaths", "manifest_filepath"
        )
    )


def select_archive_paths(files_df: DataFrame) -> DataFrame:
    """Select ``tar_path`` and ``shard_id`` from a ``binaryFile`` scan without reading contents."""
    tar_path = F.expr("regexp_replace(path, '^file:/+', '/') AS tar_path")
    return files_df.select(tar_path, extract_shard_id("path").alias("shard_id"))


def corpus_folder(corpus_keys: Sequence[str]) -> Column:
    """Build a corpus's relative directory path from the ``corpus_keys`` columns."""
    return F.concat(
        F.concat_ws("/", *map(folder_name, corpus_keys)), F.lit(CORPUS_SUFFIX)
    )


def with_shard_patterns(corpora_df: DataFrame, shards: int) -> DataFrame:
    """Add the archive and manifest range patterns for the shards in each ``shard_dir``."""
    shard_range = format_shard_range(shards)
    return corpora_df.selectExpr(
        "*",
        f"shard_dir || '/{ARCHIVE_NAME.format(shard_range)}' AS tarred_audio_filepaths",
        f"shard_dir || '/{SHARD_MANIFEST_NAME.format(shard_range)}' AS manifest_filepath",
    )


def read_tar_shards(
    corpora_df: DataFrame,
    fields: str = "duration double, text string, lang string",
    audio: bool = True,
) -> DataFrame:
    """Read sharded corpora from their range patterns, returning one row per manifest entry.

    Each task pairs an archive with its shard manifest, which supplies ``fields``, so no audio is
    shuffled. If ``audio`` is false, rows contain its SHA-256 digest instead. A corrupt archive
    fails the job; use :func:`unpack_shards` to tolerate corruption.
    """

    def read_shard(tar_path: str, manifest_path: str) -> Iterator[Record]:
        with (
            task_files.open_file(tar_path) as file,
            task_files.open_file(manifest_path) as manifest,
        ):
            member_iter = _iter_members(file)
            openers_by_name = {}
            for entry in map(
                json.loads, filter(bytes.strip, io.BufferedReader(manifest))
            ):
                while (name := entry["audio_filepath"]) not in openers_by_name:
                    if (member := next(member_iter, None)) is None:
                        raise CorruptArchiveError(
                            f"{tar_path} lacks the listed member {name}"
                        )
                    openers_by_name.update([member])
                content = openers_by_name[name]().read()
                if audio:
                    yield {**entry, "member": name, "wav_bytes": content}
                else:
                    yield {
                        **entry,
                        "member": name,
                        "audio_sha256": sha256(content).hexdigest(),
                    }

    output_schema = f"member string, {fields}, {'wav_bytes binary' if audio else 'audio_sha256 string'}"
    path_columns = ["tar_path", "manifest_path"]
    return expand_rows(
        expand_shard_ranges(corpora_df),
        read_shard,
        path_columns,
        output_schema,
        drop=path_columns,
    )


def write_shard_manifests(df: DataFrame, root: str, corpus_keys: Sequence[str]) -> None:
    """Write per-shard manifests ordered by ``utt_id``. Rows must already have a ``shard_id``."""
    manifest_name = F.format_string(SHARD_MANIFEST_NAME.format("%d"), "shard_id")
    path = F.concat_ws(
        "/", F.lit(root), corpus_folder(corpus_keys), manifest_name
    ).alias("path")
    lines_df = df.select(
        "utt_id", path, to_manifest_line(["shard_id", "utt_id"]).alias("line")
    )
    write_line_files(
        number_in_order(lines_df, "line_index", by=["path"], count_as="line_count")
    )


def find_missing_shards(
    spark: SparkSession, folders: Sequence[str], shards: int
) -> DataFrame:
    """Return ``shard_dir``, ``shard_id`` and a sequential ``slot`` for each missing shard."""
    missing = []
    for folder in folders:
        # The manifest is committed after the archive, so it marks the shard as complete.
        manifests = set(storage.list_names(f"{folder}/{SHARD_MANIFEST_FOLDER}"))
        missing += [
            (folder, k)
            for k in range(shards)
            if SHARD_MANIFEST_FILE.format(k) not in manifests
        ]
    records = (
        dict(shard_dir=shard_dir, shard_id=k, slot=slot)
        for slot, (shard_dir, k) in enumerate(missing)
    )
    return create_local_df(
        spark, records, "shard_dir string, shard_id bigint, slot int"
    )


def write_tar_shards(
    clips: DataFrame, shards: DataFrame, convert: Callable[[bytes], bytes] | None = None
) -> int:
    """Write an archive and manifest for each shard from :func:`find_missing_shards`, even if empty.

    ``clips`` needs the columns of ``shards``, plus ``place, member, line`` and either ``wav_bytes``
    or the ``source_path`` of a standalone file. With paths, only manifest rows are shuffled and
    each task fetches its own audio. ``convert`` transcodes a clip after the shuffle. Headers omit
    timestamps and owners, so reruns are byte-identical. Returns the number of members written.
    """
    spark = clips.sparkSession
    content_column = "wav_bytes" if "wav_bytes" in clips.columns else "source_path"
    columns = ["shard_dir", "shard_id", "member", "line", content_column]
    run_id = uuid.uuid4().hex

    def load_audio(source: bytes | str) -> bytes:
        content = task_files.read_bytes(source) if isinstance(source, str) else source
        return convert(content) if convert else content

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (folder, shard_id), rows in groupby(
            iter_values(batches, columns), itemgetter(0, 1)
        ):
            members = (
                (name, line, load_audio(source))
                for _, _, name, line, source in rows
                if name
            )
            count = _write_shard(folder, shard_id, run_id, members)
            yield pa.record_batch({"folder": [folder], "members": [count]})

    sorted_df = (
        clips.select(*columns, "slot", "place")
        .unionByName(shards, allowMissingColumns=True)
        .repartitionById(task_count(spark), "slot")
        .sortWithinPartitions("slot", "place")
    )
    written_df = map_batches(
        sorted_df, write_partition, "folder string, members bigint"
    )
    member_counts = dict(
        collect_bounded(written_df.groupBy("folder").sum("members"), "corpora")
    )
    for folder in member_counts:
        task_files.remove_partial_files(folder, run_id, recursive=True)
    return sum(member_counts.values())


def _write_shard(
    folder: str, shard_id: int, run_id: str, clips: Iterator[tuple[str, str, bytes]]
) -> int:
    with (
        task_files.atomic_file(
            f"{folder}/{SHARD_MANIFEST_NAME.format(shard_id)}", run_id
        ) as manifest,
        task_files.atomic_file(
            f"{folder}/{ARCHIVE_NAME.format(shard_id)}", run_id
        ) as file,
        tarfile.TarFile(
            fileobj=file, mode="w", encoding="utf-8", copybufsize=1 << 20
        ) as archive,
    ):
        for member, line, content in clips:
            header = tarfile.TarInfo(member)
            header.size = len(content)
            archive.addfile(header, io.BytesIO(content))
            manifest.write(f"{line}\n".encode())
        return len(archive.getmembers())
