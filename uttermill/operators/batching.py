"""Group utterances into batches, assign the batches to trainers and measure their padding.

These operators work on ids and durations; audio is attached later if needed. The last batch of a
group may be incomplete, and is kept unless ``drop_last`` is set.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uttermill.functions.numeric import valid_duration_or_null
from uttermill.operators.bucketing import assign_buckets
from uttermill.operators.ordering import number_at_random, number_in_order
from uttermill.settings import (
    MAIN_BUCKETS,
    MAX_STEPS,
    SEED,
    STEPS_PER_EPOCH,
    NUM_TRAINERS,
    BucketPlan,
    require_positive,
)

_GROUP_ROWS = "_group_rows"


def assign_batches(rows: DataFrame, batch_size: int | str) -> DataFrame:
    """Derive ``batch_no`` from the row index ``place``. ``batch_size`` is an int or column name."""
    if not isinstance(batch_size, str):
        require_positive(batch_size=batch_size)
    return rows.selectExpr("*", f"place DIV {batch_size} AS batch_no")


def _assign_counted_batches(
    rows: DataFrame, batch_size: int | str, drop_last: bool
) -> DataFrame:
    batched_df = assign_batches(rows, batch_size)
    if drop_last:
        batched_df = batched_df.where(f"batch_no < {_GROUP_ROWS} DIV {batch_size}")
    return batched_df.drop(_GROUP_ROWS)


def ordered_batches(
    rows: DataFrame,
    batch_size: int | str,
    by: Sequence[str] = (),
    drop_last: bool = False,
) -> DataFrame:
    """Add ``place`` and ``batch_no`` in ``utt_id`` order within each ``by`` group."""
    indexed_df = number_in_order(rows, "place", by=by, count_as=_GROUP_ROWS)
    return _assign_counted_batches(indexed_df, batch_size, drop_last)


def shuffled_batches(
    rows: DataFrame,
    batch_size: int,
    seed: int = SEED,
    epoch: int = 0,
    drop_last: bool = False,
) -> DataFrame:
    """Add ``place`` and ``batch_no`` in a random order."""
    indexed_df = number_at_random(
        rows, "place", "epoch", seed=seed, epoch=epoch, count_as=_GROUP_ROWS
    )
    return _assign_counted_batches(indexed_df, batch_size, drop_last)


def bucketed_batches(
    rows: DataFrame,
    plan: BucketPlan = MAIN_BUCKETS,
    id_cols: Sequence[str] = ("utt_id",),
    seed: int = SEED,
    epoch: int = 0,
    drop_last: bool = False,
) -> DataFrame:
    """Add ``bucket``, then ``place`` and ``batch_no`` in a random order within each bucket.

    If a mixture repeats utterances, ``id_cols`` must distinguish the duplicates, or they would all
    end up in the same batch.
    """
    rows = assign_buckets(rows, plan)
    indexed_df = number_at_random(
        rows, "place", "bucket", id_cols, ["bucket"], seed, epoch, _GROUP_ROWS
    )
    return _assign_counted_batches(indexed_df, "batch_size", drop_last)


def interleave_buckets(
    batches_df: DataFrame, seed: int = SEED, epoch: int = 0
) -> DataFrame:
    """Add a random ``place`` across buckets, given one row per ``bucket`` and ``batch_no``."""
    return number_at_random(
        batches_df, "place", "batch", ["bucket", "batch_no"], (), seed, epoch
    )


def renumber_batches(
    batched_df: DataFrame, seed: int = SEED, epoch: int = 0
) -> DataFrame:
    """Renumber the output of :func:`bucketed_batches` so ``batch_no`` is unique across buckets.

    ``batched_df`` is read more than once, so it should be materialized.
    """
    batch_keys = ["bucket", "batch_no"]
    batches_df = batched_df.where("place = batch_no * batch_size").select(*batch_keys)
    batch_order_df = interleave_buckets(batches_df, seed, epoch).withColumnRenamed(
        "place", "turn"
    )
    return (
        batched_df.join(batch_order_df, batch_keys)
        .drop("batch_no")
        .withColumnRenamed("turn", "batch_no")
    )


def collect_batch_members(
    rows: DataFrame, batch_keys: Sequence[str], *columns: str
) -> DataFrame:
    """Collect ``columns`` per batch into ``members``, an array of structs sorted by ``place``."""
    members_expr = (
        f"sort_array(collect_list(struct(place, {', '.join(columns)}))) AS members"
    )
    return rows.groupBy(*batch_keys).agg(F.expr(members_expr))


def aggregate_batches(
    rows: DataFrame, batch_keys: Sequence[str], clip_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``utterances``, ``utt_ids``, ``audio_seconds`` and ``padded_seconds`` per batch.

    If ``clip_cols`` is given, those columns are also collected into a ``clips`` array.
    """
    durations_df = rows.withColumn(
        "seconds", F.coalesce(valid_duration_or_null(), F.lit(0.0))
    )
    clip_exprs = [f"struct({', '.join(clip_cols)}) AS clip"] if clip_cols else []
    return collect_batch_members(
        durations_df, batch_keys, "utt_id", "seconds", *clip_exprs
    ).selectExpr(
        *batch_keys,
        "size(members) AS utterances",
        "members.utt_id AS utt_ids",
        "aggregate(members.seconds, 0D, (total, seconds) -> total + seconds) AS audio_seconds",
        "size(members) * array_max(members.seconds) AS padded_seconds",
        *("members.clip AS clips" for _ in clip_exprs),
    )


def collate_arrays(
    rows: DataFrame,
    batch_keys: Sequence[str],
    column: str,
    pad_value: float = 0,
    pad_to: int = 0,
) -> DataFrame:
    """Collate each batch into ``utt_ids``, unpadded ``lengths`` and a right-padded ``column``.

    Arrays are padded to the batch's maximum length, rounded up to a multiple of ``pad_to`` if
    that is set.
    """
    multiple = max(pad_to, 1)
    element_type = rows.schema[column].dataType.elementType.simpleString()
    padding_expr = (
        f"array_repeat(CAST({pad_value} AS {element_type}), int(width) - size(item))"
    )
    return (
        collect_batch_members(rows, batch_keys, "utt_id", column)
        .selectExpr("*", f"transform(members.{column}, item -> size(item)) AS lengths")
        .selectExpr(
            "*",
            f"(array_max(lengths) + {multiple - 1}) DIV {multiple} * {multiple} AS width",
        )
        .selectExpr(
            *batch_keys,
            "members.utt_id AS utt_ids",
            "lengths",
            f"transform(members.{column}, item -> concat(item, {padding_expr})) AS {column}",
        )
    )


def with_batch_maxima(
    rows: DataFrame, batch_keys: Sequence[str], **max_cols: str
) -> DataFrame:
    """For each ``name=column`` argument, add the per-batch maximum of ``column`` as ``name``."""
    batch_window = f"PARTITION BY {', '.join(batch_keys)}"
    return rows.selectExpr(
        "*",
        *(
            f"max({column}) OVER ({batch_window}) AS {name}"
            for name, column in max_cols.items()
        ),
    )


def assign_batches_to_trainers(
    batches_df: DataFrame, trainers: int = NUM_TRAINERS
) -> DataFrame:
    """Assign batches to trainers round-robin, adding ``trainer`` and ``step_no``."""
    require_positive(trainers=trainers)
    return batches_df.selectExpr(
        "*",
        f"int(batch_no % {trainers}) AS trainer",
        f"batch_no DIV {trainers} AS step_no",
    )


def assign_epochs(rows: DataFrame, steps_per_epoch: int = STEPS_PER_EPOCH) -> DataFrame:
    """Add ``epoch_no``. An epoch is a fixed number of steps, not a pass over the corpus."""
    require_positive(steps_per_epoch=steps_per_epoch)
    return rows.selectExpr("*", f"int(step_no DIV {steps_per_epoch}) AS epoch_no")


def limit_steps(rows: DataFrame, max_steps: int = MAX_STEPS) -> DataFrame:
    """Keep only the rows in the first ``max_steps`` training steps."""
    return rows.where(f"step_no < {int(max_steps)}")


def epoch_language_stats(rows: DataFrame) -> DataFrame:
    """Compute the utterance count, total seconds and step range per epoch and language."""
    return rows.groupBy("epoch_no", "lang").agg(
        F.expr("count(*) AS utterances"),
        F.expr("sum(duration) AS seconds"),
        F.expr("min(step_no) AS first_step"),
        F.expr("max(step_no) AS last_step"),
    )


def batch_report(
    rows: DataFrame, batch_keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute batch statistics per ``by`` group. ``batch_keys`` must include ``by``.

    A batch is padded to its longest clip, and ``fill`` is the ratio of audio time to padded time.
    """
    return (
        rows.groupBy(*batch_keys)
        .agg(
            F.expr("count(*) AS utterances"),
            F.expr("sum(duration) AS audio_seconds"),
            F.expr("count(*) * max(duration) AS padded_seconds"),
        )
        .groupBy(*by)
        .agg(
            F.expr("sum(utterances) AS utterances"),
            F.expr("count(*) AS batches"),
            F.expr("sum(audio_seconds) AS audio_seconds"),
            F.expr("sum(padded_seconds) AS padded_seconds"),
            F.expr("max(padded_seconds) AS largest_batch_seconds"),
        )
        .selectExpr("*", "least(audio_seconds / padded_seconds, 1D) AS fill")
    )


def padding_report(rows: DataFrame, plan: BucketPlan = MAIN_BUCKETS) -> DataFrame:
    """Compute :func:`batch_report` per bucket, batching in manifest order."""
    bucketed_df = assign_buckets(rows.select("utt_id", "duration"), plan)
    batched_df = ordered_batches(bucketed_df, "batch_size", ["bucket"])
    return batch_report(batched_df, ["bucket", "batch_no"], ["bucket"])


def compare_plans(rows: DataFrame, plans: Mapping[str, BucketPlan]) -> DataFrame:
    """Compute :func:`batch_report` per plan (named in ``mode``), batching in manifest order."""
    plan_dfs = (
        assign_buckets(
            rows.select(F.lit(mode).alias("mode"), "utt_id", "duration"), plan
        )
        for mode, plan in plans.items()
    )
    bucketed_df = reduce(DataFrame.unionByName, plan_dfs)
    batched_df = ordered_batches(bucketed_df, "batch_size", ["mode", "bucket"])
    return batch_report(batched_df, ["mode", "bucket", "batch_no"], ["mode"])
