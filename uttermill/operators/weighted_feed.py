"""The weighted, bucketed feed: which draw of which source a trainer gets at which step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uttermill.cluster import materialize
from uttermill.operators import batching
from uttermill.operators.mixing import Source, sample_rows
from uttermill.settings import RECOMMENDED_FEED, FeedSettings

DRAW_KEYS = ["dataset", "draw_no"]


def schedule_draws(
    df: DataFrame, sources: Sequence[Source], feed: FeedSettings = RECOMMENDED_FEED
) -> DataFrame:
    """Sample rows by weight, batch them by duration, and assign the shuffled batches to trainers.

    Only ids and durations are selected, with one row per sample. Each of the three row-numbering
    steps reads its input twice, so intermediate results are materialized.
    """
    num_samples = round(
        feed.passes * sum(source.utterances for source in sources if source.share)
    )
    sampled_df = sample_rows(
        df.select("utt_id", "dataset", "duration"), sources, num_samples, feed.seed
    )
    sampled_df = materialize(sampled_df.select(*DRAW_KEYS, "utt_id", "duration"))
    batched_df = materialize(
        batching.bucketed_batches(sampled_df, feed.plan, DRAW_KEYS, feed.seed)
    )
    assignments = batching.assign_batches_to_trainers(
        batching.renumber_batches(batched_df, feed.seed), feed.trainers
    )
    return batching.assign_epochs(assignments, feed.steps_per_epoch).drop("batch_size")


def trainer_loads(schedule: DataFrame) -> DataFrame:
    """Compute each trainer's batch count, audio totals and ``idle_seconds`` from uneven batches.

    Trainers synchronise at every step, so each waits for the step's largest padded batch. Idle
    time is measured in padded seconds of audio; a high proportion indicates unbalanced batch sizes.
    """
    batches = schedule.groupBy("step_no", "trainer").agg(
        F.expr("count(*) AS clips"),
        F.expr("sum(duration) AS audio"),
        F.expr("count(*) * max(duration) AS padded"),
    )
    return (
        batching.with_batch_maxima(batches, ["step_no"], slowest="padded")
        .groupBy("trainer")
        .agg(
            F.expr("count(*) AS batches"),
            F.expr("sum(clips) AS utterances"),
            F.expr("sum(audio) AS audio_seconds"),
            F.expr("sum(padded) AS padded_seconds"),
            F.expr("sum(slowest - padded) AS idle_seconds"),
        )
    )
