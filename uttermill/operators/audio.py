"""Operators on DataFrames that hold encoded audio clips in a ``wav_bytes`` column.

In functions that take a manifest and ``audio_df``, the latter is a DataFrame of
``audio_filepath, wav_bytes``, or None to read the files directly from the manifest's paths.
Unreadable clips never fail a job: the error is reported in the ``problem`` column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uttermill.cluster import repartition_small_input
from uttermill.functions import dsp
from uttermill.functions.arrow_rows import Record, expand_rows
from uttermill.functions.decoders import Decoder, parse_clip
from uttermill.functions.wav import (
    UnreadableAudioError,
    Wav,
    encode_pcm16,
    parse_wav,
    truncate_to_header,
)
from uttermill.operators.joins import (
    join_unskewed,
    join_manifest,
    join_null_safe,
    prefilter_by_keys,
)
from uttermill.settings import SAMPLE_RATE
from uttermill.sources.audio_files import (
    filter_existing_files,
    load_audio,
    load_headers,
)

MISSING_AUDIO = "missing_audio"
FORMAT_COLUMNS = ["coding", "bits", "sample_rate", "channels", "frames"]
SOURCE_KEYS = ["dataset", "subset_name", "stored_split"]

_PATH_KEYS = ["audio_filepath"]
_SHAPE_SCHEMA = "sample_rate int, channels int, frames bigint"


def map_clips(
    df: DataFrame,
    func: Callable[..., Record],
    output_schema: str,
    input_cols: Sequence[str] = (),
    decoder: Decoder | None = None,
) -> DataFrame:
    """Apply ``func`` to each clip and its ``input_cols``; the result replaces ``wav_bytes``."""

    def safe_apply(wav_bytes: bytes | None, *values: Any) -> Iterator[Record]:
        try:
            yield func(parse_clip(wav_bytes, decoder), *values)
        except UnreadableAudioError as exc:
            yield {"problem": str(exc)}

    columns = ["wav_bytes", *input_cols]
    return expand_rows(
        df, safe_apply, columns, f"{output_schema}, problem string", drop=["wav_bytes"]
    )


def _get_audio_shape(wav: Wav) -> Record:
    return {
        "sample_rate": wav.sample_rate,
        "channels": wav.channels,
        "frames": wav.frames,
    }


def _probe_headers(df: DataFrame) -> DataFrame:
    def probe(headers: bytes | None, file_size: int | None) -> Iterator[Record]:
        try:
            wav = parse_wav(headers, file_size)
            yield {name: getattr(wav, name) for name in FORMAT_COLUMNS}
        except UnreadableAudioError as exc:
            yield {"problem": str(exc)}

    input_cols = ["headers", "file_size"]
    output_schema = f"coding string, bits int, {_SHAPE_SCHEMA}, problem string"
    return expand_rows(df, probe, input_cols, output_schema, drop=input_cols)


def probe_audio(df: DataFrame) -> DataFrame:
    """Replace ``wav_bytes`` with ``FORMAT_COLUMNS``. Only the headers need to leave the JVM."""
    header_cols = {
        "headers": truncate_to_header("wav_bytes"),
        "file_size": F.octet_length("wav_bytes"),
    }
    return _probe_headers(df.withColumns(header_cols).drop("wav_bytes"))


def transcode_audio(df: DataFrame, decoder: Decoder | None = None) -> DataFrame:
    """Encode clips as 16-bit PCM, keeping rate and channels. Pass ``decoder`` for non-WAV input."""
    return map_clips(
        repartition_small_input(df),
        lambda wav: {**_get_audio_shape(wav), "wav_bytes": wav.as_pcm16()},
        f"{_SHAPE_SCHEMA}, wav_bytes binary",
        decoder=decoder,
    )


def to_model_signal(wav: Wav, sample_rate: int, dtype: str = "float32") -> np.ndarray:
    """Downmix a clip to mono and resample it to the model's sample rate."""
    return dsp.resample(
        wav.mono().astype(dtype, copy=False), wav.sample_rate, sample_rate
    )


def resampled_length(sample_rate: int = SAMPLE_RATE) -> Column:
    """Compute the :func:`to_model_signal` output length from probed columns, without decoding."""
    return F.expr(f"(frames * {sample_rate} + sample_rate - 1) DIV sample_rate")


def resample_audio(df: DataFrame, sample_rate: int = SAMPLE_RATE) -> DataFrame:
    """Convert every clip to 16-bit mono at ``sample_rate``."""

    def resample(wav: Wav) -> Record:
        signal = to_model_signal(wav, sample_rate)
        wav_bytes = encode_pcm16(signal, sample_rate)
        return {
            "source_rate": wav.sample_rate,
            "n_samples": len(signal),
            "wav_bytes": wav_bytes,
        }

    return map_clips(
        repartition_small_input(df),
        resample,
        "source_rate int, n_samples bigint, wav_bytes binary",
    )


def pad_waveforms(df: DataFrame, sample_rate: int = SAMPLE_RATE) -> DataFrame:
    """Replace ``wav_bytes`` with ``waveform``: ``padded_length`` little-endian float32 samples."""

    def pad(wav: Wav, padded_length: int) -> Record:
        signal = to_model_signal(wav, sample_rate).astype("<f4")
        padded = np.pad(signal, (0, padded_length - len(signal)))
        return {"n_samples": len(signal), "waveform": padded.tobytes()}

    return map_clips(df, pad, "n_samples bigint, waveform binary", ["padded_length"])


def select_referenced_audio(
    manifest_df: DataFrame, audio_df: DataFrame | None
) -> DataFrame:
    """Return the audio for each distinct path in the manifest."""
    paths_df = manifest_df.select(*_PATH_KEYS).distinct()
    if audio_df is None:
        return load_audio(paths_df)
    return join_unskewed(
        repartition_small_input(audio_df.select(*_PATH_KEYS, "wav_bytes")),
        paths_df,
        _PATH_KEYS,
    )


def join_file_results(manifest_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left join per-file results onto the manifest, flagging missing files in ``problem``."""
    joined_df = manifest_df.join(
        results_df.selectExpr("*", "true AS _found"), _PATH_KEYS, "left"
    )
    problem = F.expr(f"IF(_found, problem, '{MISSING_AUDIO}')")
    return joined_df.withColumn("problem", problem).drop("_found")


def probe_manifest(manifest_df: DataFrame, audio_df: DataFrame | None) -> DataFrame:
    """Add the probed format of each row's file. Only header fields are joined, not the audio.

    The scan of ``audio_df`` is limited to the range of paths in the manifest.
    """
    paths_df = manifest_df.select(*_PATH_KEYS)
    if audio_df is None:
        probed_df = _probe_headers(load_headers(paths_df.distinct()))
    else:
        probed_df = probe_audio(
            prefilter_by_keys(audio_df.select(*_PATH_KEYS, "wav_bytes"), paths_df)
        )
    return join_file_results(manifest_df, probed_df)


def present_files(manifest_df: DataFrame, audio_df: DataFrame | None) -> DataFrame:
    """Return the ``audio_filepath`` of files that exist, whether or not they can be decoded."""
    if audio_df is None:
        return filter_existing_files(manifest_df.select(*_PATH_KEYS).distinct()).select(
            *_PATH_KEYS
        )
    return audio_df.where("wav_bytes IS NOT NULL").select(*_PATH_KEYS)


def attach_audio(manifest_df: DataFrame, audio_df: DataFrame | None) -> DataFrame:
    """Add ``wav_bytes`` to the manifest, dropping rows whose audio is missing."""
    if audio_df is None:
        return load_audio(manifest_df)
    files_df = audio_df.select(*_PATH_KEYS, "wav_bytes")
    return join_manifest(files_df, manifest_df, _PATH_KEYS).where(
        "wav_bytes IS NOT NULL"
    )


def with_digest(df: DataFrame) -> DataFrame:
    """Add ``n_bytes`` and an ``audio_sha256`` checksum for verifying copies of the audio."""
    size_expr = "bigint(octet_length(wav_bytes)) AS n_bytes"
    return df.selectExpr("*", size_expr, "sha2(wav_bytes, 256) AS audio_sha256")


def find_stale_audio(audio_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Return files not referenced by the manifest, with ``n_bytes`` in place of ``wav_bytes``."""
    sized_df = audio_df.selectExpr(
        "*", "bigint(nvl(octet_length(wav_bytes), 0)) AS n_bytes"
    )
    # Avoid an anti join: Spark would push it below the projection and shuffle the audio bytes.
    referenced_df = (
        manifest_df.select(*_PATH_KEYS).distinct().selectExpr("*", "true AS listed")
    )
    joined_df = sized_df.drop("wav_bytes").join(referenced_df, _PATH_KEYS, "left")
    return joined_df.where("listed IS NULL").drop("listed")


def verify_durations(
    manifest_df: DataFrame, audio_df: DataFrame | None, tolerance: float = 0.001
) -> DataFrame:
    """Validate ``duration`` for rows with a file, adding ``measured`` seconds and a ``status``."""
    status_expr = f"""CASE WHEN measured IS NULL THEN 'unreadable'
                      WHEN duration IS NULL OR isnan(duration) THEN 'no_duration'
                      WHEN abs(duration - measured) > {tolerance!r}D THEN 'mismatch'
                      ELSE 'ok' END"""
    return (
        probe_manifest(manifest_df, audio_df)
        .where(f"NOT problem <=> '{MISSING_AUDIO}'")
        .selectExpr(*manifest_df.columns, "frames / sample_rate AS measured")
        .selectExpr("*", f"{status_expr} AS status")
    )


def audio_format_profile(df: DataFrame, by: Sequence[str] = ("dataset",)) -> DataFrame:
    """Aggregate clips and seconds per audio format, flagging formats the model accepts as is."""
    layout_cols = ["bits", "sample_rate", "channels"]
    is_model_ready = (
        f"coding = 'pcm' AND bits = 16 AND sample_rate = {SAMPLE_RATE} AND channels = 1"
    )
    return (
        probe_audio(df.select(*by, "wav_bytes"))
        .fillna({"coding": "unreadable", **dict.fromkeys([*layout_cols, "frames"], 0)})
        .groupBy(*by, "coding", *layout_cols)
        .agg(
            F.expr("count(*) AS clips"),
            F.expr("sum(frames) / greatest(sample_rate, 1) AS seconds"),
            F.expr(f"{is_model_ready} AS model_ready"),
        )
    )


def resolve_source_splits(clips: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Count clips and bytes to ingest per registry entry, flagging overlap with other splits."""
    source_stats_df = clips.groupBy(*SOURCE_KEYS).agg(
        F.expr("count(*) AS clips"),
        F.expr("sum(octet_length(audio_filepath.bytes)) AS size"),
    )
    source_window = f"OVER (PARTITION BY {', '.join(SOURCE_KEYS)})"
    entries_df = registry_df.selectExpr(
        "*", f"min(split) {source_window} < max(split) {source_window} shared"
    )
    return join_null_safe(entries_df, source_stats_df, SOURCE_KEYS, "left").selectExpr(
        "dataset",
        "split",
        "lang_tag AS lang",
        "stored_split",
        "nvl(clips, 0) AS clips",
        "nvl(size, 0) AS audio_bytes",
        "shared",
    )
