"""Executor-side readers and writers for individual WAV files on a shared file system."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uttermill.cluster import task_count
from uttermill.functions.arrow_rows import Record, expand_rows
from uttermill.functions.decoders import Decoder, parse_clip
from uttermill.functions.wav import (
    UnreadableAudioError,
    Wav,
    parse_wav,
    truncate_to_header,
)
from uttermill.sources import task_files

_TYPICAL_HEADER_BYTES = 512


def _repartition_for_io(df: DataFrame) -> DataFrame:
    """Repartition for file I/O. Path rows are small, so Spark would otherwise use too few tasks."""
    return df.repartition(task_count(df.sparkSession))


def load_audio(df: DataFrame, keep_partitions: bool = False) -> DataFrame:
    """Add ``wav_bytes`` from each row's ``audio_filepath``, dropping rows with missing files."""

    def read_audio(path: str) -> Iterator[Record]:
        if task_files.file_size(path) is not None:
            yield {"wav_bytes": task_files.read_bytes(path)}

    partitioned_df = df if keep_partitions else _repartition_for_io(df)
    return expand_rows(
        partitioned_df, read_audio, ["audio_filepath"], "wav_bytes binary"
    )


def load_headers(df: DataFrame) -> DataFrame:
    """Add ``file_size`` and ``headers``, which holds enough of each file to parse its format."""

    def read_headers(path: str) -> Iterator[Record]:
        if (size := task_files.file_size(path)) is None:
            return
        with task_files.open_file(path) as file:
            headers = file.read(_TYPICAL_HEADER_BYTES)
            try:
                parse_wav(headers, size)
            except UnreadableAudioError:
                headers += file.read()
        yield {"headers": headers, "file_size": size}

    output_schema = "headers binary, file_size bigint"
    return expand_rows(
        _repartition_for_io(df), read_headers, ["audio_filepath"], output_schema
    )


def filter_existing_files(df: DataFrame) -> DataFrame:
    """Drop rows with missing files and add ``n_bytes``, without reading file contents."""

    def get_file_size(path: str) -> Iterator[Record]:
        if (size := task_files.file_size(path)) is not None:
            yield {"n_bytes": size}

    return expand_rows(
        _repartition_for_io(df), get_file_size, ["audio_filepath"], "n_bytes bigint"
    )


def _rounded_duration(wav: Wav) -> float:
    """Return the duration in seconds, rounded to four decimal places.

    Python rounds the exact binary value; Spark would round its shortest decimal representation.
    """
    return round(wav.frames / wav.sample_rate, 4)


def compute_durations(df: DataFrame, decoder: Decoder | None = None) -> DataFrame:
    """Replace ``wav_bytes`` with a ``duration``, or a ``problem`` if the audio is unreadable.

    Only the header is needed unless a ``decoder`` is given.
    """

    def get_duration(content: bytes | None, size: int | None) -> Iterator[Record]:
        try:
            wav = parse_clip(content, decoder) if decoder else parse_wav(content, size)
            yield {"duration": _rounded_duration(wav)}
        except UnreadableAudioError as exc:
            yield {"problem": str(exc)}

    audio_col = F.col("wav_bytes") if decoder else truncate_to_header("wav_bytes")
    exprs = {"wav_bytes": audio_col, "file_size": F.octet_length("wav_bytes")}
    input_cols = list(exprs)
    schema = "duration double, problem string"
    return expand_rows(
        df.withColumns(exprs), get_duration, input_cols, schema, drop=input_cols
    )


def write_audio_files(
    df: DataFrame,
    decoder: Decoder | None = None,
    write_file: Callable[[str, bytes], None] = task_files.write_bytes,
) -> DataFrame:
    """Write each row's ``wav_bytes`` to its ``audio_filepath`` as 16-bit PCM.

    Return the rows with ``duration`` in place of the audio. Unreadable audio sets ``problem`` and
    is not written. Writes are lazy and idempotent: files are written when the result is computed,
    and recomputing it writes the same bytes.
    """

    def write(content: bytes | None, path: str) -> Iterator[Record]:
        try:
            wav = parse_clip(content, decoder)
        except UnreadableAudioError as exc:
            yield {"problem": str(exc)}
            return
        write_file(path, wav.as_pcm16())
        yield {"duration": _rounded_duration(wav)}

    input_cols = ["wav_bytes", "audio_filepath"]
    return expand_rows(
        df, write, input_cols, "duration double, problem string", drop=["wav_bytes"]
    )
