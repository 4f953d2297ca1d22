"""Shuffling, batching and data feeds for training and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uttermill.cluster import materialize, make_scratch_path
from uttermill.operators import batching, ordering
from uttermill.operators.filtering import filter_duration
from uttermill.plans import export, feeds
from uttermill.queries.duckdb_sql import TRAIN_UP_TO_30, USABLE_DURATION
from uttermill.queries.tokens import pretrained_tokenizer
from uttermill.settings import (
    FINE_BUCKETS,
    SHARD_LIMITS,
    TRAINING_BATCH_SIZE,
    TRAINING_LIMITS,
)
from uttermill.sources.tables import read_split, read_table


def seeded_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the training corpus deterministically, once for each of two epochs."""
    return ordering.seeded_shuffle(
        read_split(spark, data_dir, "train").select("utt_id"), epochs=2
    )


def manifest_training_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a one-epoch feed from plain manifests: shuffled batches of 32 for 8 trainers."""
    train = read_split(spark, data_dir, "train")
    output_dir = output_dir or make_scratch_path(spark, "manifest-feed")
    return feeds.manifest_feed(train, output_dir).drop("block", "clips")


def multi_epoch_training_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Schedule 30 reshuffled epochs for 8 trainers, with validation after every half epoch."""
    train = read_split(spark, data_dir, "train")
    return feeds.multi_epoch_feed(
        train, output_dir or make_scratch_path(spark, "run-feed")
    ).select(
        "epoch_no",
        "batch_no",
        "trainer",
        "step_no",
        "validate_after",
        "utterances",
        "utt_ids",
    )


def tarred_training_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a training feed in which each trainer batches its own set of whole tar shards."""
    feed = feeds.tarred_feed(
        read_table(spark, data_dir, "tar_shards"),
        read_table(spark, data_dir, "utterances"),
        output_dir or make_scratch_path(spark, "tarred-feed"),
    )
    return feed.select(
        "utt_id", "dataset", "shard_id", "audio_sha256", "trainer", "batch_no"
    )


def bucketed_training_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the recommended feed: the weighted mixture in shuffled, duration-bucketed batches."""
    schedule = feeds.bucketed_feed(
        read_split(spark, data_dir, "train"),
        read_table(spark, data_dir, "mixture_sources"),
        output_dir or make_scratch_path(spark, "bucketed-feed"),
    )
    return schedule.select(
        "dataset",
        "draw_no",
        "utt_id",
        "bucket",
        "batch_no",
        "trainer",
        "step_no",
        "epoch_no",
    )


def validation_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split each validation set into unshuffled batches of 16."""
    validation = read_split(spark, data_dir, "valid")
    output_dir = output_dir or make_scratch_path(spark, "validation-feed")
    return feeds.validation_feed(validation, output_dir).drop("clips")


VALIDATION_BATCHES_SQL = f"""
SELECT dataset, batch_no, list(utt_id ORDER BY utt_id) AS utt_ids, sum(seconds) AS audio_seconds,
    count(*) * max(seconds) AS padded_seconds
FROM (
    SELECT dataset, utt_id, coalesce({USABLE_DURATION}, 0) AS seconds,
        (row_number() OVER (PARTITION BY dataset ORDER BY utt_id) - 1) // 16 AS batch_no
    FROM utterances WHERE split = 'valid'
) GROUP BY dataset, batch_no
"""


def bucketed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build shuffled batches from the fine-grained duration buckets, using each utterance once."""
    train = filter_duration(read_split(spark, data_dir, "train"), SHARD_LIMITS)
    batched = batching.bucketed_batches(
        train.select("utt_id", "duration"), FINE_BUCKETS
    )
    batch_keys = ["bucket", "batch_no"]
    batches = batching.aggregate_batches(batched, batch_keys).select(
        *batch_keys, "utterances", "utt_ids"
    )
    return batching.interleave_buckets(materialize(batches))


def limit_training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch in manifest order, cap at 100,000 steps, and report language statistics per epoch."""
    train = filter_duration(read_split(spark, data_dir, "train"), TRAINING_LIMITS)
    batched = batching.ordered_batches(train, TRAINING_BATCH_SIZE)
    steps = batching.limit_steps(batched.withColumnRenamed("batch_no", "step_no"))
    return batching.epoch_language_stats(batching.assign_epochs(steps))


EPOCH_LANGUAGES_SQL = f"""
SELECT (step // 1000)::INTEGER AS epoch_no, lang, count(*) AS utterances, sum(duration) AS seconds,
    min(step) AS first_step, max(step) AS last_step
FROM (SELECT *, (row_number() OVER (ORDER BY utt_id) - 1) // 32 AS step FROM {TRAIN_UP_TO_30})
WHERE step < 100000 GROUP BY ALL
"""


def export_training_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write trainer-ready batches: resampled, featurised, masked, tokenised and padded."""
    batches = export.export_training_batches(
        read_split(spark, data_dir, "train"),
        read_table(spark, data_dir, "audio_files"),
        pretrained_tokenizer(spark, data_dir),
        output_dir or make_scratch_path(spark, "export"),
    )
    return batches.select(
        "utt_id",
        "n_samples",
        "n_frames",
        "n_tokens",
        "batch_no",
        "padded_frames",
        "padded_tokens",
    )


def export_bucketed_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the recommended feed as trainer-ready batches from audio files and tar shards."""
    batches = export.export_bucketed_batches(
        read_split(spark, data_dir, "train"),
        read_table(spark, data_dir, "mixture_sources"),
        read_table(spark, data_dir, "audio_files"),
        read_table(spark, data_dir, "tar_shards"),
        pretrained_tokenizer(spark, data_dir),
        output_dir or make_scratch_path(spark, "bucketed-export"),
    )
    return batches.select(
        *("dataset", "draw_no", "utt_id", "bucket", "batch_no", "trainer", "step_no"),
        *("n_frames", "n_tokens", "padded_frames", "padded_tokens"),
    )
