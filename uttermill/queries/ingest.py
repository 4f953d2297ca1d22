"""Ingestion of downloaded datasets into a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uttermill.cluster import make_scratch_path
from uttermill.operators import audio
from uttermill.plans import audio as audio_jobs
from uttermill.plans import ingest, recipe
from uttermill.sources.tables import read_table


def _read_sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    clips = read_table(spark, data_dir, "source_clips")
    return clips, read_table(spark, data_dir, "source_registry")


def _read_embedded_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    clips = read_table(spark, data_dir, "source_clips")
    return clips.selectExpr("clip_id", "dataset", "audio_filepath.bytes AS wav_bytes")


def prepare_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert every registered dataset to numbered 16-bit WAV files and manifests."""
    output_dir = output_dir or make_scratch_path(spark, "corpus")
    return ingest.prepare_corpus(*_read_sources(spark, data_dir), output_dir)


def run_data_recipe(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full data preparation pipeline and reconcile row counts across stages."""
    output_dir = output_dir or make_scratch_path(spark, "recipe")
    return recipe.run_data_recipe(*_read_sources(spark, data_dir), output_dir)


def resolve_source_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each registry entry would ingest and flag splits that share clips."""
    return audio.resolve_source_splits(*_read_sources(spark, data_dir))


SOURCE_SPLITS_SQL = """
SELECT r.dataset, r.split, r.lang_tag AS lang, r.stored_split, count(c.clip_id) AS clips,
    coalesce(sum(octet_length(c.audio_filepath.bytes)), 0)::BIGINT AS audio_bytes,
    EXISTS (
        FROM source_registry o
        WHERE o.split <> r.split AND o.dataset = r.dataset AND o.stored_split = r.stored_split
            AND o.subset_name IS NOT DISTINCT FROM r.subset_name
    ) AS shared
FROM source_registry r
LEFT JOIN source_clips c ON c.dataset = r.dataset AND c.stored_split = r.stored_split
    AND c.subset_name IS NOT DISTINCT FROM r.subset_name
GROUP BY r.dataset, r.split, r.lang_tag, r.stored_split, r.subset_name
"""


def audio_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the audio encodings, sample rates and channel counts of each source dataset."""
    return audio.audio_format_profile(_read_embedded_audio(spark, data_dir))


def transcode_audio(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transcode every source clip to 16-bit PCM, preserving its sample rate and channels."""
    output_dir = output_dir or make_scratch_path(spark, "transcoded")
    return audio_jobs.transcode_audio(_read_embedded_audio(spark, data_dir), output_dir)
