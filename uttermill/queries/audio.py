"""Queries on individual audio files: manifest matching, conversion and feature extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uttermill.cluster import make_scratch_path
from uttermill.functions.dsp import MelSettings
from uttermill.operators import audio
from uttermill.operators.features import TRAINING_MASKS, band_summaries
from uttermill.operators.joins import semi_join
from uttermill.plans import audio as jobs
from uttermill.plans import export
from uttermill.sources.tables import read_split, read_table


def attach_audio(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join audio bytes to the utterances of datasets that have files, and report missing files."""
    files = read_table(spark, data_dir, "audio_files")
    datasets = files.select("dataset").distinct()
    rows = semi_join(read_table(spark, data_dir, "utterances"), datasets)
    return jobs.attach_audio(
        rows, files, output_dir or make_scratch_path(spark, "attached")
    )


ATTACHED_AUDIO_SQL = """
SELECT utt_id, audio_filepath, wav_bytes IS NOT NULL AS found,
    octet_length(wav_bytes) AS n_bytes, sha256(wav_bytes) AS audio_sha256
FROM utterances u LEFT JOIN audio_files USING (audio_filepath)
WHERE u.dataset IN (SELECT dataset FROM audio_files)
"""


def find_stale_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """List files that no manifest references, such as those left by an earlier, larger ingest."""
    files = read_table(spark, data_dir, "audio_files")
    return audio.find_stale_audio(files, read_table(spark, data_dir, "utterances"))


STALE_AUDIO_SQL = """
SELECT audio_filepath, dataset, modified_at, coalesce(octet_length(wav_bytes), 0) AS n_bytes
FROM audio_files ANTI JOIN utterances USING (audio_filepath)
"""


def verify_manifest_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check manifest durations, which filtering and bucketing rely on, against the actual audio."""
    rows = read_table(spark, data_dir, "utterances")
    verified = audio.verify_durations(rows, read_table(spark, data_dir, "audio_files"))
    return verified.select("utt_id", "measured", "status")


def resample_audio(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert every file to the 16 kHz mono format that the model expects."""
    files = read_table(spark, data_dir, "audio_files")
    return jobs.resample_audio(
        files, output_dir or make_scratch_path(spark, "resampled")
    )


def log_mel_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write 128-band log-mel spectrograms of the 16 kHz files, and summarise each band."""
    files = read_table(spark, data_dir, "audio_files")
    output_dir = output_dir or make_scratch_path(spark, "log-mel")
    features = jobs.build_features(files, output_dir, resample=False)
    return band_summaries(features, "audio_filepath").drop("min_value")


def normalize_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write 80-band features of the 16 kHz files, normalised per clip, and summarise each band."""
    files = read_table(spark, data_dir, "audio_files")
    output_dir = output_dir or make_scratch_path(spark, "normalised")
    settings = MelSettings(bands=80, normalize=True)
    features = jobs.build_features(files, output_dir, settings, resample=False)
    return band_summaries(features, "audio_filepath").drop("mean_value")


def spec_augment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write normalised features with random frequency and time masking, and return the masks."""
    files = read_table(spark, data_dir, "audio_files")
    output_dir = output_dir or make_scratch_path(spark, "masked")
    features = jobs.build_features(
        files, output_dir, MelSettings(normalize=True), TRAINING_MASKS
    )
    return features.select(
        "audio_filepath", "n_frames", "freq_masks", "time_masks", "masked_cells"
    )


def collate_audio_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Collate validation audio into zero-padded 16 kHz batches with their unpadded lengths."""
    return export.collate_audio_batches(
        read_split(spark, data_dir, "valid"),
        read_table(spark, data_dir, "audio_files"),
        output_dir or make_scratch_path(spark, "waveforms"),
    )
