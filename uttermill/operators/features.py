"""Acoustic feature extraction for DataFrames of audio clips.

Decoding, resampling, spectrogram computation, normalisation and masking run in one Python stage, so
each matrix is transferred to the JVM once. Randomness is keyed by row ID, so it is reproducible.

Matrices are serialised as little-endian float32 bytes in frame-major order. Trainers can map this
directly into a tensor, and Spark writes it several times faster than nested arrays. Use
:func:`features_to_arrays` to convert it for SQL queries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame

from uttermill.cluster import repartition_small_input
from uttermill.functions.arrow_rows import Record, expand_rows
from uttermill.functions.dsp import MelSettings, log_mel, normalize_bands
from uttermill.functions.numeric import random_key, seeded_generator
from uttermill.functions.wav import UnreadableAudioError, Wav
from uttermill.operators.audio import map_clips, to_model_signal
from uttermill.settings import SEED

_MATRIX_INPUTS = ["features", "n_bands"]
_MATRIX_SCHEMA = "n_samples bigint, n_frames int, n_bands int, features binary"
_MASK_ARRAY_TYPE = "array<struct<start: int, width: int>>"
_MASK_SCHEMA = (
    f"freq_masks {_MASK_ARRAY_TYPE}, time_masks {_MASK_ARRAY_TYPE}, masked_cells bigint"
)
_BAND_SCHEMA = "band_min array<double>, band_mean array<double>, band_max array<double>"


@dataclass(frozen=True)
class MaskSettings:
    """SpecAugment settings (Park et al. 2019). A count of zero disables that mask type.

    ``freq_width`` is the maximum frequency mask width in bands; ``time_width`` is the maximum time
    mask width as a fraction of the clip length.
    """

    freq_masks: int = 2
    freq_width: int = 27
    time_masks: int = 10
    time_width: float = 0.05

    def __post_init__(self) -> None:
        if min(self.freq_masks, self.freq_width, self.time_masks, self.time_width) < 0:
            raise ValueError(f"mask counts and widths must not be negative: {self}")


PLAIN_FEATURES = MelSettings()
TRAINING_FEATURES = MelSettings(dither=1e-5, normalize=True, precision="float32")
TRAINING_MASKS = MaskSettings()


def _sample_masks(
    rng: np.random.Generator, num_masks: int, max_width: int, axis_size: int
) -> tuple[list[Record], np.ndarray]:
    widths = rng.integers(0, min(max_width, axis_size) + 1, num_masks)
    starts = rng.integers(0, axis_size - widths + 1)
    is_masked = np.zeros(axis_size, dtype=bool)
    for start, width in zip(starts, widths):
        is_masked[start : start + width] = True
    return [
        {"start": start, "width": width} for start, width in zip(starts, widths)
    ], is_masked


def _apply_masks(matrix: np.ndarray, masks: MaskSettings, rng_key: int) -> Record:
    rng = seeded_generator(rng_key, stream=1)
    n_frames, n_bands = matrix.shape
    max_time_width = int(n_frames * Fraction(repr(masks.time_width)))
    freq_masks, masked_bands = _sample_masks(
        rng, masks.freq_masks, masks.freq_width, n_bands
    )
    time_masks, masked_frames = _sample_masks(
        rng, masks.time_masks, max_time_width, n_frames
    )
    is_masked = masked_frames[:, None] | masked_bands
    matrix[is_masked] = 0.0
    return {
        "freq_masks": freq_masks,
        "time_masks": time_masks,
        "masked_cells": is_masked.sum(),
    }


def _featurise(
    wav: Wav, rng_key: int, settings: MelSettings, masks: MaskSettings | None
) -> tuple[np.ndarray, Record]:
    signal = to_model_signal(wav, settings.sample_rate, settings.precision)
    if settings.dither:
        noise = seeded_generator(rng_key).standard_normal(len(signal), np.float32)
        signal = signal + settings.dither * noise
    matrix = log_mel(signal, settings)
    if settings.normalize:
        matrix = normalize_bands(matrix)
    metadata = {
        "n_samples": len(signal),
        "n_frames": len(matrix),
        "n_bands": settings.bands,
    }
    if masks:
        metadata.update(_apply_masks(matrix, masks, rng_key))
    return matrix, metadata


def extract_features(
    df: DataFrame,
    settings: MelSettings = PLAIN_FEATURES,
    masks: MaskSettings | None = None,
    resample: bool = True,
    id_cols: Sequence[str] = ("audio_filepath",),
    seed: int = SEED,
) -> DataFrame:
    """Replace the audio with ``features``, an ``n_frames`` by ``n_bands`` log-mel matrix.

    ``band_min``, ``band_mean`` and ``band_max`` hold per-band statistics, so checks and reports
    need not read the matrices. If ``masks`` is set, the output also lists the applied masks. If
    ``resample`` is false, clips with a different sample rate are flagged in ``problem``.
    """

    def extract_clip(wav: Wav, rng_key: int) -> Record:
        if not resample and wav.sample_rate != settings.sample_rate:
            raise UnreadableAudioError("other_sample_rate")
        matrix, metadata = _featurise(wav, rng_key, settings, masks)
        return {**metadata, **_serialize_matrix(matrix)}

    output_schema = f"{_MATRIX_SCHEMA}, {_BAND_SCHEMA}"
    if masks:
        output_schema += f", {_MASK_SCHEMA}"
    keyed_df = repartition_small_input(df).withColumn(
        "_key", random_key("features", id_cols, seed)
    )
    return map_clips(keyed_df, extract_clip, output_schema, ["_key"]).drop("_key")


def pad_features(
    df: DataFrame,
    settings: MelSettings = TRAINING_FEATURES,
    masks: MaskSettings | None = TRAINING_MASKS,
    id_cols: Sequence[str] = ("utt_id",),
    seed: int = SEED,
    epoch: int = 0,
) -> DataFrame:
    """Replace the audio with ``features``, zero-padded to each row's ``padded_frames``.

    Concatenating the bytes of a batch's rows produces the batch tensor.
    """

    def extract_clip(wav: Wav, rng_key: int, padded_frames: int) -> Record:
        matrix, metadata = _featurise(wav, rng_key, settings, masks)
        padded = np.zeros((padded_frames, settings.bands), "<f4")
        padded[: len(matrix)] = matrix
        return {**metadata, "features": padded.tobytes()}

    keyed_df = df.withColumn("_key", random_key("features", id_cols, seed, epoch))
    return map_clips(
        keyed_df, extract_clip, _MATRIX_SCHEMA, ["_key", "padded_frames"]
    ).drop("_key")


def _deserialize_matrix(data: bytes, n_bands: int) -> np.ndarray:
    return np.frombuffer(data, "<f4").reshape(-1, n_bands)


def _serialize_matrix(matrix: np.ndarray) -> Record:
    return {
        "features": matrix.astype("<f4").tobytes(),
        "band_min": matrix.min(axis=0).astype(np.float64),
        "band_mean": matrix.mean(axis=0, dtype=np.float64),
        "band_max": matrix.max(axis=0).astype(np.float64),
    }


def normalize_features(df: DataFrame) -> DataFrame:
    """Normalise previously extracted ``features`` per clip and band."""

    def normalize(data: bytes | None, n_bands: int) -> Iterator[Record]:
        yield (
            _serialize_matrix(normalize_bands(_deserialize_matrix(data, n_bands)))
            if data
            else {}
        )

    return expand_rows(
        df, normalize, _MATRIX_INPUTS, f"features binary, {_BAND_SCHEMA}"
    )


def spec_augment(
    df: DataFrame,
    masks: MaskSettings = TRAINING_MASKS,
    id_cols: Sequence[str] = ("audio_filepath",),
    seed: int = SEED,
    epoch: int = 0,
) -> DataFrame:
    """Mask previously extracted ``features`` to avoid recomputing spectrograms every epoch."""

    def augment(data: bytes | None, n_bands: int, rng_key: int) -> Iterator[Record]:
        if not data:
            yield {}
            return
        matrix = _deserialize_matrix(data, n_bands).copy()
        yield {**_apply_masks(matrix, masks, rng_key), **_serialize_matrix(matrix)}

    keyed_df = df.withColumn("_key", random_key("features", id_cols, seed, epoch))
    output_schema = f"features binary, {_BAND_SCHEMA}, {_MASK_SCHEMA}"
    return expand_rows(
        keyed_df, augment, [*_MATRIX_INPUTS, "_key"], output_schema, drop=["_key"]
    )


def features_to_arrays(df: DataFrame) -> DataFrame:
    """Convert ``features`` to an array of frames, each an array of ``n_bands`` floats."""

    def deserialize(data: bytes | None, n_bands: int) -> Iterator[Record]:
        yield {"features": data and list(_deserialize_matrix(data, n_bands))}

    return expand_rows(df, deserialize, _MATRIX_INPUTS, "features array<array<float>>")


def band_summaries(features_df: DataFrame, *keys: str) -> DataFrame:
    """Return ``min_value``, ``mean_value`` and ``max_value`` for each matrix and ``band``."""
    explode_sql = (
        "posexplode(arrays_zip(band_min, band_mean, band_max)) AS (band, summary)"
    )
    stat_exprs = (
        f"summary.band_{stat} AS {stat}_value" for stat in ("min", "mean", "max")
    )
    return features_df.selectExpr(*keys, "n_frames", explode_sql).selectExpr(
        *keys, "band", "n_frames", *stat_exprs
    )
