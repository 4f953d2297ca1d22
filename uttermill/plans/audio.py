"""Jobs that transform a table of clips into an audio or feature table.

Each job reads the audio once. A failed clip is written to the output table as an empty row with
its ``problem``, is also recorded in ``quarantine``, and is excluded from the returned DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from uttermill.functions.decoders import Decoder
from uttermill.functions.dsp import MelSettings
from uttermill.operators import audio as operators
from uttermill.operators.features import PLAIN_FEATURES, MaskSettings, extract_features
from uttermill.settings import SAMPLE_RATE, SEED
from uttermill.sources.outputs import JobFolder


def attach_audio(
    manifest: DataFrame, audio_df: DataFrame | None, output_dir: str
) -> DataFrame:
    """Write rows that have audio to the ``clips`` table and the rest to ``missing``.

    Returns every row with a ``found`` flag, plus the size and digest of any audio found.
    """
    folder = JobFolder(manifest.sparkSession, output_dir)
    attached_df = operators.with_digest(operators.attach_audio(manifest, audio_df))
    clips = folder.table("clips", attached_df, wide=True)
    manifest_rows = manifest.select("utt_id", "audio_filepath")
    missing_df = folder.table(
        "missing", manifest_rows.join(clips.select("utt_id"), "utt_id", "left_anti")
    )
    matched_df = clips.selectExpr(
        *manifest_rows.columns, "true AS found", "n_bytes", "audio_sha256"
    )
    return matched_df.unionByName(
        missing_df.selectExpr("*", "false AS found"), allowMissingColumns=True
    )


def transcode_audio(
    clips: DataFrame,
    output_dir: str,
    key: str = "clip_id",
    decoder: Decoder | None = None,
) -> DataFrame:
    """Write every clip as 16-bit PCM. Returns all clips with a ``readable`` flag."""
    folder = JobFolder(clips.sparkSession, output_dir)
    transcoded_df = operators.transcode_audio(clips.select(key, "wav_bytes"), decoder)
    output_df = folder.table("audio", transcoded_df, wide=True)
    folder.quarantine(output_df, key)
    return output_df.selectExpr(
        key, "problem IS NULL AS readable", f"* EXCEPT ({key}, problem)"
    )


def resample_audio(
    audio_df: DataFrame, output_dir: str, sample_rate: int = SAMPLE_RATE
) -> DataFrame:
    """Write every file as mono at ``sample_rate``."""
    folder = JobFolder(audio_df.sparkSession, output_dir)
    resampled_df = operators.resample_audio(
        audio_df.select("audio_filepath", "wav_bytes"), sample_rate
    )
    return folder.quarantine(
        folder.table("audio", resampled_df, wide=True), "audio_filepath"
    )


def build_features(
    audio_df: DataFrame,
    output_dir: str,
    settings: MelSettings = PLAIN_FEATURES,
    masks: MaskSettings | None = None,
    resample: bool = True,
    seed: int = SEED,
) -> DataFrame:
    """Write one feature matrix of shape (frames, bands) per file to the ``features`` table."""
    folder = JobFolder(audio_df.sparkSession, output_dir)
    files = audio_df.select("audio_filepath", "wav_bytes")
    features = extract_features(files, settings, masks, resample, seed=seed)
    return folder.quarantine(
        folder.table("features", features, wide=True), "audio_filepath"
    )
