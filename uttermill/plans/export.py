"""Export padded batches that a trainer can stack into tensors without further processing.

Batches are planned from file headers and manifest rows. The task that writes a batch reads
standalone files directly, while audio from tables and archives is shuffled to it once. Features are
larger and are never shuffled. Each batch is written as consecutive rows of equal padded size, since
one row per batch could reach hundreds of megabytes. With ``resume``, existing batches are reused.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uttermill.cluster import materialize, task_count
from uttermill.functions.dsp import MelSettings
from uttermill.operators.audio import (
    FORMAT_COLUMNS,
    attach_audio,
    pad_waveforms,
    probe_manifest,
    resampled_length,
)
from uttermill.operators.batching import (
    limit_steps,
    ordered_batches,
    shuffled_batches,
    with_batch_maxima,
)
from uttermill.operators.features import (
    TRAINING_FEATURES,
    TRAINING_MASKS,
    MaskSettings,
    pad_features,
)
from uttermill.operators.filtering import filter_duration
from uttermill.operators.locating import fetch_audio, locate_audio
from uttermill.operators.mixing import measure_sources, annotate_sources
from uttermill.operators.sharding import SHARD_KEYS
from uttermill.operators.tokenizing import Tokenizer
from uttermill.operators.weighted_feed import DRAW_KEYS, schedule_draws
from uttermill.settings import (
    RECOMMENDED_FEED,
    SAMPLE_RATE,
    SEED,
    TRAINING_BATCH_SIZE,
    TRAINING_LIMITS,
    VALIDATION_BATCH_SIZE,
    DurationLimits,
    FeedSettings,
)
from uttermill.sources.audio_files import load_audio
from uttermill.sources.manifests import MANIFEST_FIELDS
from uttermill.sources.outputs import JobFolder

# Approximate clips per task and output file. Bounds the work lost per core if a job is interrupted.
CLIPS_PER_BLOCK = 4_096


def _partition_by_batch(
    plan_df: DataFrame,
    batch_keys: Sequence[str],
    load_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``load_fn``, then repartition and sort so each batch is in order in one partition."""
    num_partitions = max(
        task_count(plan_df.sparkSession), plan_df.count() // CLIPS_PER_BLOCK
    )
    return (
        load_fn(plan_df)
        .repartition(num_partitions, *batch_keys)
        .sortWithinPartitions(*batch_keys, "place")
    )


def _attach_audio_by_batch(
    plan_df: DataFrame, audio: DataFrame | None, batch_keys: Sequence[str]
) -> DataFrame:
    if audio is None:
        return load_audio(
            _partition_by_batch(plan_df, batch_keys, lambda df: df),
            keep_partitions=True,
        )
    return _partition_by_batch(plan_df, batch_keys, lambda df: attach_audio(df, audio))


def _prepare_examples(
    probed_df: DataFrame,
    tokenizer: Tokenizer,
    features: MelSettings,
    job_folder: JobFolder,
) -> DataFrame:
    """Quarantine rows unusable for training, and add token ids and unpadded lengths to the rest."""
    validated_df = probed_df.withColumn(
        "problem", F.coalesce(tokenizer.language_problem(), "problem")
    )
    length_cols = {
        "n_tokens": F.size("token_ids"),
        "n_frames": (resampled_length(features.sample_rate) / features.hop).cast("int")
        + 1,
    }
    encoded_df = tokenizer.encode(
        job_folder.screen(validated_df, "utt_id", "audio_filepath")
    )
    return materialize(
        encoded_df.withColumns(length_cols).drop(
            *FORMAT_COLUMNS, "text", "unknown_tokens"
        )
    )


def _with_padded_lengths(batched_df: DataFrame) -> DataFrame:
    length_cols = {"padded_frames": "n_frames", "padded_tokens": "n_tokens"}
    return with_batch_maxima(batched_df, ["batch_no"], **length_cols)


def _pad_tokens(df: DataFrame) -> DataFrame:
    padded_token_ids = F.expr(
        "concat(token_ids, array_repeat(0, padded_tokens - n_tokens))"
    )
    return df.withColumn("token_ids", padded_token_ids)


def export_training_batches(
    manifest: DataFrame,
    audio: DataFrame | None,
    tokenizer: Tokenizer,
    output_dir: str,
    batch_size: int = TRAINING_BATCH_SIZE,
    limits: DurationLimits = TRAINING_LIMITS,
    features: MelSettings = TRAINING_FEATURES,
    masks: MaskSettings | None = TRAINING_MASKS,
    epoch: int = 0,
    seed: int = SEED,
    resume: bool = False,
) -> DataFrame:
    """Write one epoch to ``batches/epoch_no=<epoch>``, with padded ``features`` and ``token_ids``.

    ``n_frames`` and ``n_tokens`` are the unpadded lengths. Rows without readable audio or without a
    tokenizer for their language are written to ``quarantine``.
    """
    settings = dict(
        size=batch_size,
        limits=limits,
        features=features,
        masks=masks,
        epoch=epoch,
        seed=seed,
    )
    job_folder = JobFolder(manifest.sparkSession, output_dir, resume, settings)

    def plan_batches() -> DataFrame:
        utterances_df = filter_duration(manifest, limits).select(
            "utt_id", "audio_filepath", "text", "lang"
        )
        examples_df = _prepare_examples(
            probe_manifest(utterances_df, audio), tokenizer, features, job_folder
        )
        return _with_padded_lengths(
            shuffled_batches(examples_df, batch_size, seed, epoch)
        )

    def extract_features(pending_df: DataFrame) -> DataFrame:
        clips_df = _attach_audio_by_batch(pending_df, audio, ["batch_no"])
        return _pad_tokens(
            pad_features(clips_df, features, masks, seed=seed, epoch=epoch)
        )

    table_name = f"batches/epoch_no={epoch}"
    plan_df = job_folder.interim("plan", plan_batches)
    return job_folder.table_in_blocks(
        table_name, plan_df, ["batch_no"], extract_features, wide=True
    )


def export_bucketed_batches(
    manifest: DataFrame,
    mixture: DataFrame,
    audio: DataFrame | None,
    archives: DataFrame,
    tokenizer: Tokenizer,
    output_dir: str,
    feed: FeedSettings = RECOMMENDED_FEED,
    features: MelSettings = TRAINING_FEATURES,
    masks: MaskSettings | None = TRAINING_MASKS,
    resume: bool = False,
    max_steps: int | None = None,
) -> DataFrame:
    """Like :func:`export_training_batches`, for the weighted, bucketed feed of a mixture.

    Audio comes from loose files and tar shards alike. A source's ``lang`` tag picks the tokenizer,
    weights apply to the rows that are usable, and every draw of a clip is masked differently.
    Every draw is written, whatever ``feed.max_steps`` says of the training run. Only this job's own
    ``max_steps`` leaves later steps out, and their draws are then listed in ``left_out``.
    """
    settings = dict(feed=feed, features=features, masks=masks, max_steps=max_steps)
    job_folder = JobFolder(manifest.sparkSession, output_dir, resume, settings)

    def plan_batches() -> DataFrame:
        filtered_df = filter_duration(manifest, feed.limits)
        annotated_df = annotate_sources(
            filtered_df, measure_sources(filtered_df, mixture)
        )
        utterances_df = annotated_df.select("utt_id", *SHARD_KEYS, *MANIFEST_FIELDS)
        examples_df = _prepare_examples(
            locate_audio(utterances_df, audio, archives),
            tokenizer,
            features,
            job_folder,
        )
        schedule_df = schedule_draws(
            examples_df, measure_sources(examples_df, mixture), feed
        )
        if max_steps is not None:
            job_folder.table(
                "left_out", schedule_df.where(F.col("step_no") >= max_steps)
            )
            schedule_df = limit_steps(schedule_df, max_steps)
        return _with_padded_lengths(
            schedule_df.drop("dataset", "duration").join(examples_df, "utt_id")
        )

    def extract_features(pending_df: DataFrame) -> DataFrame:
        clips_df = _partition_by_batch(
            pending_df, ["batch_no"], lambda df: fetch_audio(df, audio, archives)
        )
        return _pad_tokens(
            pad_features(clips_df, features, masks, DRAW_KEYS, feed.seed)
        )

    plan_df = job_folder.interim("plan", plan_batches)
    return job_folder.table_in_blocks(
        "batches", plan_df, ["batch_no"], extract_features, wide=True
    )


def collate_audio_batches(
    manifest: DataFrame,
    audio: DataFrame | None,
    output_dir: str,
    batch_size: int = VALIDATION_BATCH_SIZE,
    sample_rate: int = SAMPLE_RATE,
) -> DataFrame:
    """Write each dataset's clips, in manifest order, as ``batches`` of zero-padded waveforms.

    Returns one row per written batch. Rows without readable audio are written to ``quarantine``.
    """
    job_folder = JobFolder(manifest.sparkSession, output_dir)
    id_cols = ["utt_id", "dataset", "audio_filepath"]
    batch_keys = ["dataset", "batch_no"]
    length_col = resampled_length(sample_rate).alias("n_samples")
    probed_df = probe_manifest(manifest.select(*id_cols), audio).select(
        *id_cols, length_col, "problem"
    )
    batched_df = ordered_batches(
        job_folder.screen(probed_df, *id_cols), batch_size, ["dataset"]
    )
    plan_df = materialize(
        with_batch_maxima(batched_df, batch_keys, padded_length="n_samples")
    )
    waveforms_df = pad_waveforms(
        _attach_audio_by_batch(plan_df, audio, batch_keys), sample_rate
    )
    return (
        job_folder.table("batches", waveforms_df, wide=True)
        .groupBy(*batch_keys)
        .agg(
            F.expr("sort_array(collect_list(struct(utt_id, n_samples))) AS members"),
            F.expr("max(padded_length) AS padded_length"),
            F.expr("sum(padded_length - n_samples) AS padding_samples"),
        )
        .selectExpr(
            *batch_keys,
            "members.utt_id AS utt_ids",
            "members.n_samples AS lengths",
            "padded_length",
            "padding_samples",
        )
    )
