"""Streaming jobs that each run until all available files of a table are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uttermill.cluster import make_scratch_path
from uttermill.queries.duckdb_sql import PARSED_LINES, WORD_TOTALS, with_word_errors
from uttermill.recognisers.tones import make_tone_model_loader
from uttermill.settings import NUM_TRAINERS
from uttermill.sources.tables import read_table, stream_table
from uttermill.streaming.batching import BucketBatcher
from uttermill.streaming.ingest import ClipIngest
from uttermill.streaming.manifest_totals import ManifestTotals
from uttermill.streaming.scores import CheckpointScores
from uttermill.streaming.shards import ShardTranscription


def stream_ingest_clips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest source clips as they arrive, adding each file and manifest row exactly once."""
    registry = read_table(spark, data_dir, "source_registry")
    job = ClipIngest(registry, output_dir or make_scratch_path(spark, "streamed-clips"))
    job.catch_up(stream_table(spark, data_dir, "source_clips"))
    return job.manifest()


def stream_manifest_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running totals for the latest version of each manifest as its lines arrive."""
    job = ManifestTotals(
        spark, output_dir or make_scratch_path(spark, "streamed-totals")
    )
    job.catch_up(stream_table(spark, data_dir, "manifest_lines"))
    return job.totals()


MANIFEST_TOTALS_SQL = f"""
SELECT manifest_path, written_at, count(*) FILTER (good) AS good_lines,
    count(*) FILTER (NOT good) AS other_lines,
    sum(if(good AND duration > 0, duration, 0)) AS seconds
FROM {PARSED_LINES} WHERE latest GROUP BY ALL
"""


def stream_bucketed_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Batch incoming training utterances by duration bucket; flush partial batches at the end."""
    job = BucketBatcher(
        spark, output_dir or make_scratch_path(spark, "streamed-batches")
    )
    job.finish(
        stream_table(spark, data_dir, "utterances", cores=NUM_TRAINERS).where(
            "split = 'train'"
        )
    )
    return job.batches()


def stream_transcribe_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transcribe tar shards as they arrive, appending each hypothesis exactly once."""
    load_model = make_tone_model_loader(read_table(spark, data_dir, "tone_model"))
    output_dir = output_dir or make_scratch_path(spark, "streamed-hypotheses")
    job = ShardTranscription(spark, output_dir, load_model)
    job.catch_up(stream_table(spark, data_dir, "tar_shards"))
    return job.hypotheses()


def stream_checkpoint_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each model checkpoint's word error rate as new and rerun predictions arrive."""
    utterances = read_table(spark, data_dir, "utterances")
    job = CheckpointScores(
        utterances, output_dir or make_scratch_path(spark, "streamed-scores")
    )
    job.catch_up(stream_table(spark, data_dir, "predictions"))
    return job.scores()


CHECKPOINT_SCORES_SQL = f"""
SELECT model_id, count(*) AS utterances, {WORD_TOTALS} FROM {with_word_errors()} GROUP BY model_id
"""
