"""Training and validation feeds that assign clips to each trainer and step.

Every feed is written as a ``batches`` table. Output is deterministic given the input rows and seed,
so a restarted job produces the same batches and, with ``resume``, reuses the completed ones.
Each epoch has its own ``epoch_no=<e>`` partition, so all epochs can be read as one table.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uttermill.cluster import collect_bounded, materialize, task_count
from uttermill.operators import batching, sharding
from uttermill.operators.audio import with_digest
from uttermill.operators.filtering import filter_duration
from uttermill.operators.mixing import measure_sources, source_table, annotate_sources
from uttermill.operators.ordering import number_at_random
from uttermill.operators.sharding import MEMBER_KEYS, SHARD_KEYS
from uttermill.operators.weighted_feed import schedule_draws
from uttermill.settings import (
    EPOCHS,
    RECOMMENDED_FEED,
    SEED,
    TAR_SHUFFLE_BUFFER,
    NUM_TRAINERS,
    TRAINING_BATCH_SIZE,
    TRAINING_LIMITS,
    VALIDATION_BATCH_SIZE,
    VALIDATION_INTERVAL,
    DurationLimits,
    FeedSettings,
    require_positive,
)
from uttermill.sources.manifests import MANIFEST_FIELDS
from uttermill.sources.outputs import JobFolder

# Batches per ``block`` partition of a trainer's output. One task writes each block, in order.
LISTED_BATCHES_PER_BLOCK = 2_048
AUDIO_BATCHES_PER_BLOCK = 128
# Approximate ids per task across a run's epochs, so per-task sorts do not grow with the corpus.
IDS_PER_TASK = 1_000_000

_BLOCK_KEYS = ["trainer", "block"]


def _partition_by_folder(
    df: DataFrame, block_expr: str, trainers: int, min_partitions: int = 1
) -> DataFrame:
    """Assign output folders to tasks round-robin by ``_folder`` id; hashing would cause skew."""
    indexed_df = df.selectExpr(
        "*", f"int(({block_expr}) * {trainers} + trainer) AS _folder"
    )
    return indexed_df.repartitionById(
        max(task_count(df.sparkSession), min_partitions), "_folder"
    )


def manifest_feed(
    manifest: DataFrame,
    output_dir: str,
    batch_size: int = TRAINING_BATCH_SIZE,
    limits: DurationLimits = TRAINING_LIMITS,
    epoch: int = 0,
    trainers: int = NUM_TRAINERS,
    seed: int = SEED,
    drop_last: bool = False,
    resume: bool = False,
) -> DataFrame:
    """Write one epoch of shuffled, unweighted batches over all corpora.

    Each batch is one row that lists its ``clips``, written under ``trainer=<t>/block=<b>``.
    """
    settings = dict(
        size=batch_size,
        limits=limits,
        epoch=epoch,
        trainers=trainers,
        seed=seed,
        drop=drop_last,
    )
    job_folder = JobFolder(manifest.sparkSession, output_dir, resume, settings)
    utterances_df = filter_duration(manifest, limits).select("utt_id", *MANIFEST_FIELDS)
    shuffled_df = batching.shuffled_batches(
        utterances_df, batch_size, seed, epoch, drop_last
    )
    assigned_df = batching.assign_batches_to_trainers(shuffled_df, trainers)
    blocks_df = assigned_df.selectExpr(
        "*", f"step_no DIV {LISTED_BATCHES_PER_BLOCK} AS block"
    )
    batch_keys = ["_folder", "batch_no", "trainer", "step_no", "block"]
    batches_df = batching.aggregate_batches(
        _partition_by_folder(blocks_df, "block", trainers), batch_keys, MANIFEST_FIELDS
    )
    sorted_df = batches_df.drop("_folder").sortWithinPartitions(*_BLOCK_KEYS, "step_no")
    return job_folder.table(f"batches/epoch_no={epoch}", sorted_df, _BLOCK_KEYS)


def multi_epoch_feed(
    manifest: DataFrame,
    output_dir: str,
    epochs: int = EPOCHS,
    batch_size: int = TRAINING_BATCH_SIZE,
    validation_interval: float = VALIDATION_INTERVAL,
    limits: DurationLimits = TRAINING_LIMITS,
    trainers: int = NUM_TRAINERS,
    seed: int = SEED,
    resume: bool = False,
) -> DataFrame:
    """Write all :func:`manifest_feed` epochs of a training run, with a global ``step_no``.

    Batches list ``utt_ids`` only; the manifest fields are written once, to ``utterances``. Steps
    that complete an epoch or a multiple of ``validation_interval`` (a fraction of an epoch) have
    ``validate_after`` set and are listed in ``validation_points``.
    """
    require_positive(
        epochs=epochs,
        batch_size=batch_size,
        interval=validation_interval,
        trainers=trainers,
    )
    spark = manifest.sparkSession
    settings = dict(
        epochs=epochs, size=batch_size, interval=validation_interval, limits=limits
    )
    job_folder = JobFolder(
        spark, output_dir, resume, dict(settings, trainers=trainers, seed=seed)
    )
    utterances_df = filter_duration(manifest, limits).select("utt_id", *MANIFEST_FIELDS)
    ids_df = job_folder.table("utterances", utterances_df).select("utt_id")
    num_rows = ids_df.count()
    num_batches = -(-num_rows // batch_size)
    steps_per_epoch = max(-(-num_batches // trainers), 1)
    num_blocks = -(-steps_per_epoch // LISTED_BATCHES_PER_BLOCK)
    validate_after = _is_interval_end(steps_per_epoch, validation_interval)
    partition_cols = ["epoch_no", *_BLOCK_KEYS]
    batch_keys = [*partition_cols, "batch_no", "step_no"]

    def build_batches(pending_df: DataFrame) -> DataFrame:
        pending_epochs = collect_bounded(
            pending_df.select("epoch_no").distinct(), "epochs"
        )
        epoch_numbers = F.lit([row.epoch_no for row in pending_epochs]).cast(
            "array<int>"
        )
        exploded_df = ids_df.select(
            "utt_id", F.explode(epoch_numbers).alias("epoch_no")
        )
        num_tasks = max(
            task_count(spark), num_rows * len(pending_epochs) // IDS_PER_TASK
        )
        shuffle_options = dict(by=["epoch_no"], seed=seed, epoch="epoch_no")
        shuffled_df = number_at_random(
            exploded_df,
            "place",
            "epoch",
            **shuffle_options,
            tasks=num_tasks,
            cell_as="cell",
        )
        assigned_df = batching.assign_batches_to_trainers(
            batching.assign_batches(shuffled_df, batch_size), trainers
        )
        blocks_df = assigned_df.selectExpr(
            "*", f"step_no DIV {LISTED_BATCHES_PER_BLOCK} AS block"
        )
        # Pre-aggregate ids in the partition that numbered them; a batch that spans several
        # ``cell`` values is shuffled as partial batches.
        partial_batches_df = (
            batching.collect_batch_members(blocks_df, ["cell", *batch_keys], "utt_id")
            .selectExpr(
                *batch_keys, "members[0].place AS place", "members.utt_id AS utt_ids"
            )
            .join(pending_df, partition_cols, "left_semi")
        )
        partial_batches_df = _partition_by_folder(
            partial_batches_df,
            f"epoch_no * {num_blocks} + block",
            trainers,
            num_blocks * trainers,
        )
        return (
            batching.collect_batch_members(
                partial_batches_df, ["_folder", *batch_keys], "utt_ids"
            )
            .withColumn("step_no", F.expr(f"epoch_no * {steps_per_epoch}L + step_no"))
            .withColumn("utt_ids", F.flatten("members.utt_ids"))
            .select(
                *batch_keys,
                validate_after,
                F.size("utt_ids").alias("utterances"),
                "utt_ids",
            )
            .sortWithinPartitions(*partition_cols, "step_no")
        )

    partitions_df = spark.range(epochs * num_blocks * trainers).selectExpr(
        f"int(id DIV {num_blocks * trainers}) AS epoch_no",
        f"int(id % {trainers}) AS trainer",
        f"id DIV {trainers} % {num_blocks} AS block",
    )
    non_empty_df = partitions_df.where(
        f"block * {LISTED_BATCHES_PER_BLOCK * trainers} + trainer < {num_batches}"
    )
    batches_df = job_folder.table_in_blocks(
        "batches", non_empty_df, partition_cols, build_batches, partition_cols
    )
    steps_df = spark.range(
        epochs * steps_per_epoch if num_batches else 0, numPartitions=1
    ).toDF("step_no")
    validation_points_df = batching.assign_epochs(
        steps_df.where(validate_after), steps_per_epoch
    )
    job_folder.table("validation_points", validation_points_df)
    return batches_df


def _is_interval_end(steps_per_epoch: int, interval: float) -> Column:
    """Flag steps that complete an epoch or a multiple of ``interval`` (a fraction of an epoch)."""
    interval_steps = steps_per_epoch * Fraction(interval).limit_denominator(10_000)
    step_in_epoch = f"(step_no % {steps_per_epoch})"
    div_by_interval = f"* {interval_steps.denominator} DIV {interval_steps.numerator}"
    crosses_boundary = (
        f"({step_in_epoch} + 1) {div_by_interval} > {step_in_epoch} {div_by_interval}"
    )
    return F.expr(
        f"{crosses_boundary} OR {step_in_epoch} = {steps_per_epoch - 1}"
    ).alias("validate_after")


def validation_feed(
    manifest: DataFrame, output_dir: str, batch_size: int = VALIDATION_BATCH_SIZE
) -> DataFrame:
    """Batch each dataset in manifest order, without filtering, and write one row per batch."""
    batch_keys = ["dataset", "batch_no"]
    utterances_df = manifest.select("utt_id", "dataset", *MANIFEST_FIELDS)
    ordered_df = batching.ordered_batches(utterances_df, batch_size, ["dataset"])
    batches_df = batching.aggregate_batches(ordered_df, batch_keys, MANIFEST_FIELDS)
    job_folder = JobFolder(manifest.sparkSession, output_dir)
    return job_folder.table(
        "batches", batches_df.drop("utterances").orderBy(*batch_keys)
    )


def tarred_feed(
    archives: DataFrame,
    manifest: DataFrame,
    output_dir: str,
    batch_size: int = TRAINING_BATCH_SIZE,
    limits: DurationLimits = TRAINING_LIMITS,
    buffer_size: int = TAR_SHUFFLE_BUFFER,
    epoch: int = 0,
    trainers: int = NUM_TRAINERS,
    seed: int = SEED,
    resume: bool = False,
) -> DataFrame:
    """Assign whole archives from any number of corpora to trainers, and batch their clips.

    The order is planned from archive headers and manifest rows; audio is joined last. Rows, with
    audio and text, are written in order under ``trainer=<t>/block=<b>``. Corrupt archives and
    all unusable rows are listed in ``quarantine``.
    """
    settings = dict(
        size=batch_size,
        limits=limits,
        buffer=buffer_size,
        epoch=epoch,
        trainers=trainers,
        seed=seed,
    )
    job_folder = JobFolder(manifest.sparkSession, output_dir, resume, settings)

    def plan_batches() -> DataFrame:
        utterances_df = manifest.select(
            "utt_id", *SHARD_KEYS, "audio_filepath", "duration", "text", "lang"
        )
        matched_df = sharding.match_members(archives, utterances_df, limits)
        shards_df = archives.select("dataset", "tar_path")
        shard_assignments_df = sharding.distribute_shards(
            shards_df, trainers, ["tar_path"], seed, epoch
        ).drop("dataset")
        # Drop rows without an archive first: they would all go to one task and skew the join.
        valid_df = job_folder.screen(matched_df, *MEMBER_KEYS, "tar_path", "utt_id")
        assigned_df = materialize(
            valid_df.join(shard_assignments_df, "tar_path").select(
                *valid_df.columns, "trainer"
            )
        )
        shuffled_df = sharding.shard_local_shuffle(
            assigned_df, buffer_size, ["tar_path"], ["trainer"], seed, epoch
        )
        batched_df = batching.assign_batches(
            shuffled_df.drop("shard_place", "read_place"), batch_size
        )
        return batched_df.selectExpr(
            "*", f"batch_no DIV {AUDIO_BATCHES_PER_BLOCK} AS block"
        )

    def load_clips(pending_df: DataFrame) -> DataFrame:
        clips_df = with_digest(sharding.attach_members(pending_df, archives))
        num_full_blocks = pending_df.count() // (batch_size * AUDIO_BATCHES_PER_BLOCK)
        partitioned_df = _partition_by_folder(
            clips_df, "block", trainers, num_full_blocks
        ).drop("_folder")
        return partitioned_df.sortWithinPartitions(*_BLOCK_KEYS, "place")

    table_name = f"batches/epoch_no={epoch}"
    plan_df = job_folder.interim("plan", plan_batches)
    return job_folder.table_in_blocks(
        table_name, plan_df, _BLOCK_KEYS, load_clips, _BLOCK_KEYS, wide=True
    )


def write_shard_lists(
    manifest: DataFrame,
    output_dir: str,
    limits: DurationLimits = TRAINING_LIMITS,
    epoch: int = 0,
    trainers: int = NUM_TRAINERS,
    seed: int = SEED,
) -> DataFrame:
    """Write shard assignments to ``shards``, for trainers that read archives directly."""
    utterances_df = filter_duration(manifest, limits).where("shard_id IS NOT NULL")
    shard_assignments_df = sharding.assign_shards_to_trainers(
        utterances_df, trainers, seed, epoch
    )
    job_folder = JobFolder(manifest.sparkSession, output_dir)
    return job_folder.table(
        "shards", shard_assignments_df.orderBy("trainer", "read_order"), ["trainer"]
    )


def load_mixture(
    manifest: DataFrame,
    mixture: DataFrame,
    output_dir: str,
    tag_columns: tuple[str, ...] = ("lang",),
) -> DataFrame:
    """Annotate rows with source tags and weights, and write each source's status to ``sources``."""
    spark = manifest.sparkSession
    sources = measure_sources(manifest, mixture)
    JobFolder(spark, output_dir).table("sources", source_table(spark, sources))
    return annotate_sources(manifest, sources, tag_columns)


def bucketed_feed(
    manifest: DataFrame,
    mixture: DataFrame,
    output_dir: str,
    feed: FeedSettings = RECOMMENDED_FEED,
    resume: bool = False,
) -> DataFrame:
    """Write the recommended feed: a weighted mix of sources in shuffled, duration-bucketed batches.

    ``feed`` holds the bucket edges, batch sizes and seed. Returns the full sampling ``schedule``,
    which is computed from ids only. Steps within ``feed.max_steps`` are written to ``batches`` with
    their manifest fields and source tags, partitioned by trainer and epoch.
    """
    job_folder = JobFolder(manifest.sparkSession, output_dir, resume, dict(feed=feed))
    filtered_df = filter_duration(manifest, feed.limits)
    sources = measure_sources(filtered_df, mixture)
    schedule_df = job_folder.table(
        "schedule", lambda: schedule_draws(filtered_df, sources, feed)
    )
    annotated_df = annotate_sources(filtered_df, sources).drop(
        "dataset", "duration", "weight", "draw_chance"
    )
    partition_cols = ["trainer", "epoch_no"]

    def join_metadata(draws_df: DataFrame) -> DataFrame:
        partitioned_df = _partition_by_folder(
            draws_df.join(annotated_df.hint("merge"), "utt_id"),
            "epoch_no",
            feed.trainers,
        )
        return partitioned_df.drop("_folder").sortWithinPartitions(
            *partition_cols, "step_no", "place"
        )

    truncated_df = batching.limit_steps(schedule_df, feed.max_steps)
    job_folder.table_in_blocks(
        "batches", truncated_df, partition_cols, join_metadata, partition_cols
    )
    return schedule_df
