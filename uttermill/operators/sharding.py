"""Assign rows to shards, determine the shard read order, and assign shards to trainers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uttermill.cluster import materialize
from uttermill.functions.arrow_rows import ChainedStep
from uttermill.functions.numeric import random_key
from uttermill.operators.filtering import duration_problem
from uttermill.operators.joins import join_manifest, join_null_safe, semi_join
from uttermill.operators.ordering import (
    explode_range,
    number_at_random,
    number_rows,
    random_span,
    running_totals,
    shuffle_within_buffer,
    span_count,
    with_quantile_span,
)
from uttermill.settings import (
    SEED,
    NUM_SHARDS,
    STREAM_BUFFER,
    NUM_TRAINERS,
    DurationLimits,
    require_positive,
)
from uttermill.sources.patterns import path_of_shard, range_bounds
from uttermill.sources.tar_shards import unpack_shards

SHARD_KEYS = ["dataset", "shard_id"]
MEMBER_KEYS = [*SHARD_KEYS, "member"]
MISSING_MEMBER = "missing_member"
NOT_SHARDED = "not_sharded"


def assign_shards(
    rows: DataFrame,
    shards: int = NUM_SHARDS,
    by: Sequence[str] = ("dataset",),
    seed: int = SEED,
    generation: int = 0,
) -> DataFrame:
    """Shuffle each ``by`` group and assign its rows to shards round-robin.

    Shard sizes within a group differ by at most one. Adds ``new_shard_id``, the row's position in
    that shard (``place``), its index in the shuffled group (``turn``) and the group size
    (``group_rows``). Each ``generation`` produces an independent assignment.
    """
    require_positive(shards=shards)
    numbered_df = number_at_random(
        rows, "turn", "shard", by=by, seed=seed, epoch=generation, count_as="group_rows"
    )
    return numbered_df.selectExpr(
        "*", f"int(turn % {shards}) new_shard_id", f"turn DIV {shards} place"
    )


def shard_local_shuffle(
    rows: DataFrame,
    buffer_size: int = STREAM_BUFFER,
    shard_keys: Sequence[str] = tuple(SHARD_KEYS),
    by: Sequence[str] = (),
    seed: int = SEED,
    epoch: int = 0,
) -> DataFrame:
    """Shuffle the shard order, then the rows within a buffer, so that reads stay sequential.

    Within each ``by`` group, adds the shard's random position (``shard_place``), the row's
    position when shards are read in that order (``read_place``), and its position after the
    buffer shuffle (``place``).

    Shards with more than one task's share of the rows are split into ``utt_id`` ranges.
    """
    keys = [*by, *shard_keys, "part"]
    parts_df = _with_shard_parts(rows, shard_keys)
    is_last_part_sql = f"int(part = max(part) OVER (PARTITION BY {', '.join(shard_keys)})) AS ends_shard"
    part_sizes = (
        parts_df.groupBy(*keys)
        .agg(F.expr("count(*) AS size"))
        .selectExpr("*", is_last_part_sql)
    )
    sort_key = random_key("shard order", shard_keys, seed, epoch)
    offsets = running_totals(
        part_sizes,
        {"shards": "ends_shard", "clips": "size"},
        [sort_key, *shard_keys, "part"],
        random_span(rows.sparkSession, sort_key),
        by,
    ).select(*keys, "shards_before", "clips_before")
    row_index_sql = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY utt_id) - 1"
    )
    read_order_df = parts_df.join(offsets.hint("merge"), keys).selectExpr(
        *rows.columns,
        "shards_before AS shard_place",
        f"clips_before + {row_index_sql} AS read_place",
    )
    return shuffle_within_buffer(read_order_df, buffer_size, by, seed, epoch)


def _with_shard_parts(rows: DataFrame, shard_keys: Sequence[str]) -> DataFrame:
    """Add a ``part`` column that splits oversized shards by ``utt_id`` and is 0 for the rest.

    There are always fewer oversized shards than spans, so their list is safe to broadcast.
    """
    shard_sizes = rows.groupBy(*shard_keys).agg(F.expr("count(*) AS _large"))
    large_shards = shard_sizes.where(
        F.col("_large") * span_count(rows.sparkSession) > rows.count()
    )
    parts_df = with_quantile_span(rows, "utt_id", "part")
    flagged_df = join_null_safe(parts_df, F.broadcast(large_shards), shard_keys, "left")
    return flagged_df.withColumn("part", F.expr("IF(_large IS NULL, 0, part)")).drop(
        "_large"
    )


def distribute_shards(
    shards: DataFrame,
    trainers: int = NUM_TRAINERS,
    keys: Sequence[str] = tuple(SHARD_KEYS),
    seed: int = SEED,
    epoch: int = 0,
) -> DataFrame:
    """Assign a ``trainer`` to each shard, balancing shard counts both per dataset and overall.

    Shards are shuffled within each dataset and assigned round-robin, with the rotation continuing
    from one dataset to the next.
    """
    require_positive(trainers=trainers)
    sort_key = random_key("trainer", keys, seed, epoch)
    span = F.struct("dataset", random_span(shards.sparkSession, sort_key).alias("draw"))
    numbered_df = number_rows(shards, "turn", [sort_key, *keys], span)
    return numbered_df.selectExpr(*shards.columns, f"int(turn % {trainers}) AS trainer")


def assign_shards_to_trainers(
    rows: DataFrame, trainers: int = NUM_TRAINERS, seed: int = SEED, epoch: int = 0
) -> DataFrame:
    """Return each shard's size, assigned ``trainer`` and random per-trainer ``read_order``."""
    shard_stats = rows.groupBy(*SHARD_KEYS).agg(
        F.expr("count(*) AS utterances"), F.expr("sum(duration) AS seconds")
    )
    assignments = materialize(
        distribute_shards(shard_stats, trainers, SHARD_KEYS, seed, epoch)
    )
    return number_at_random(
        assignments, "read_order", "shard order", SHARD_KEYS, ["trainer"], seed, epoch
    )


def resolve_shard_ranges(mixture: DataFrame, rows: DataFrame) -> DataFrame:
    """Reconcile each source's declared shard range with the shards that contain its rows.

    ``status`` is ``ok`` (in range, with rows), ``empty`` (in range, no rows) or ``outside`` (out
    of range, so never read in training). Sources without a range are excluded.
    """
    ranges = (
        mixture.select("dataset", "manifest_filepath")
        .withColumns(range_bounds("manifest_filepath"))
        .where("first_shard IS NOT NULL")
    )
    expected_shards = explode_range(
        ranges, "first_shard", "last_shard", "shard_id"
    ).select(*SHARD_KEYS, path_of_shard("manifest_filepath").alias("manifest_path"))
    actual_shards = (
        rows.where("shard_id IS NOT NULL")
        .groupBy(*SHARD_KEYS)
        .agg(F.expr("count(*) AS size"))
        .join(ranges, "dataset", "left_semi")
    )
    return expected_shards.join(actual_shards, SHARD_KEYS, "full").selectExpr(
        *SHARD_KEYS,
        "manifest_path",
        "nvl(size, 0) AS utterances",
        "CASE WHEN manifest_path IS NULL THEN 'outside' WHEN size > 0 THEN 'ok' ELSE 'empty' END"
        " AS status",
    )


def select_sharded_rows(manifest: DataFrame, shards: DataFrame) -> DataFrame:
    """Select the sharded rows of datasets that have archives, renaming the path to ``member``."""
    sharded_df = semi_join(
        manifest.where("shard_id IS NOT NULL"), shards.select("dataset").distinct()
    )
    return sharded_df.withColumnRenamed("audio_filepath", "member")


def match_members(
    shards: DataFrame, manifest: DataFrame, limits: DurationLimits
) -> DataFrame:
    """Match manifest rows to archive members and add ``tar_path``, reading only the tar headers.

    All manifest rows are retained. ``problem`` is set for rows with no shard, no member or a
    duration outside the limits, for members missing from the manifest, and for corrupt archives.
    """
    members = materialize(
        unpack_shards(shards, audio=False)
        .where("member IS NOT NULL OR problem IS NOT NULL")
        .groupBy(*MEMBER_KEYS, "problem")
        .agg(F.expr("min(tar_path) AS tar_path"))
    )
    # Force a sort-merge join: Spark would estimate the size of the members table from the short
    # list of archives and broadcast it.
    members = members.hint("merge")
    manifest_rows = manifest.withColumnRenamed("audio_filepath", "member")
    problem = (
        F.when(F.isnull("shard_id"), NOT_SHARDED)
        .when(F.isnull("tar_path"), MISSING_MEMBER)
        .otherwise(duration_problem(limits))
    )
    # Use two joins because Spark cannot split a skewed member key in a full outer join.
    joined_df = manifest_rows.join(members, MEMBER_KEYS, "left").withColumn(
        "problem", problem
    )
    unmatched_df = members.join(
        manifest_rows.select(*MEMBER_KEYS).distinct(), MEMBER_KEYS, "left_anti"
    )
    return joined_df.unionByName(
        unmatched_df.fillna("unlisted_member", "problem"), allowMissingColumns=True
    )


def attach_members(rows: DataFrame, shards: DataFrame) -> DataFrame:
    """Join ``wav_bytes`` from the archives to rows on ``tar_path`` and ``member``."""

    def unpack(archives: DataFrame, then: ChainedStep | None = None) -> DataFrame:
        return unpack_shards(archives, then=then).drop("problem")

    return join_manifest(
        shards.drop(*SHARD_KEYS), rows, ["tar_path", "member"], unpack=unpack
    )


def audit_tar_shards(shards: DataFrame, manifest: DataFrame) -> DataFrame:
    """Report whether each shard's archive exists, is intact and matches the manifest."""
    members = unpack_shards(shards, audio=False).selectExpr(
        *MEMBER_KEYS,
        "member IS NOT NULL AS packed",
        "NOT problem <=> 'lost' AS has_archive",
        "problem != 'lost' AS damaged",
    )
    manifest_rows = select_sharded_rows(manifest, shards).selectExpr(
        *MEMBER_KEYS, "true AS is_listed"
    )
    flags = ("has_archive", "damaged", "packed", "is_listed")
    return (
        members.unionByName(manifest_rows, allowMissingColumns=True)
        .groupBy(*MEMBER_KEYS)
        .agg(*(F.expr(f"bool_or(nvl({flag}, false)) AS {flag}") for flag in flags))
        .groupBy(*SHARD_KEYS)
        .agg(
            F.expr("bool_or(has_archive) AS has_archive"),
            F.expr("bool_or(damaged) AS damaged"),
            F.expr("count_if(packed) AS members"),
            F.expr("count_if(is_listed) AS listed"),
            F.expr("count_if(is_listed AND NOT packed) AS missing"),
            F.expr("count_if(packed AND NOT is_listed) AS unlisted"),
        )
    )
