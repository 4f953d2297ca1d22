"""Queries for duration buckets, their batch sizes and padding overhead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uttermill.cluster import make_scratch_path
from uttermill.operators import batching, bucketing
from uttermill.operators.filtering import filter_duration
from uttermill.plans import buckets as jobs
from uttermill.queries import duckdb_sql as sql
from uttermill.settings import (
    FINE_BUCKETS,
    MAIN_BUCKETS,
    SHARD_LIMITS,
    TRAINING_BATCH_SIZE,
    TRAINING_LIMITS,
    BucketPlan,
)
from uttermill.sources.tables import read_split, read_table

BATCHING_MODES = {
    "fixed": BucketPlan(edges=(), batch_sizes=(TRAINING_BATCH_SIZE,)),
    "main": MAIN_BUCKETS,
    "fine": FINE_BUCKETS,
}


def _read_shardable_utterances(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_duration(read_split(spark, data_dir, "train"), SHARD_LIMITS)


def _edges_sql(masses_sql: str) -> str:
    """Build SQL for each dataset's distinct bucket edges from ``dataset, duration, mass`` rows."""
    return f"""(
        SELECT DISTINCT dataset, min(duration) AS upper_edge
        FROM (
            SELECT *, unnest(range(1, 20)) AS k FROM (
                SELECT dataset, duration, sum(mass) OVER (PARTITION BY dataset) AS total,
                    sum(mass) OVER (PARTITION BY dataset ORDER BY duration) AS held
                FROM ({masses_sql})
            )
        ) WHERE held * 20 >= k * total GROUP BY dataset, k
    )"""


def _ordered_batches_sql(plan: BucketPlan) -> str:
    return f"""(
        SELECT bucket, count(*) AS n, sum(duration) AS audio, n * max(duration) AS padded
        FROM (
            SELECT *, (row_number() OVER (PARTITION BY bucket ORDER BY utt_id) - 1) // size AS batch
            FROM (SELECT *, {sql.bucket(plan)} AS bucket, {sql.batch_size(plan)} AS size
                  FROM {sql.TRAIN_UP_TO_20})
        ) GROUP BY bucket, batch
    )"""


_TICKS_SQL = (
    f"duration, round(duration * 10000)::BIGINT AS mass FROM {sql.TRAIN_UP_TO_20}"
)
_POSITION_SQL = (
    "(row_number() OVER (PARTITION BY dataset ORDER BY upper_edge) - 1)::INTEGER"
)


def estimate_duration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 20 buckets of equal total duration for each corpus separately."""
    return bucketing.estimate_duration_bins(
        _read_shardable_utterances(spark, data_dir), by=["dataset"]
    )


DURATION_BINS_SQL = f"""
SELECT dataset, {_POSITION_SQL} AS bucket, upper_edge
FROM {_edges_sql(f"SELECT dataset, {_TICKS_SQL}")}
"""


def estimate_mixture_bins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate 20 buckets of equal total duration for the weighted mixture."""
    return jobs.estimate_mixture_bins(
        read_split(spark, data_dir, "train"),
        read_table(spark, data_dir, "mixture_sources"),
        output_dir or make_scratch_path(spark, "mixture-bins"),
    )


_MIXTURE_MASSES_SQL = f"""
SELECT 'all' AS dataset, duration,
    duration * weight / count(*) OVER (PARTITION BY u.dataset) AS mass
FROM {sql.TRAIN_UP_TO_20} u JOIN {sql.WEIGHTED_SOURCES} USING (dataset)
"""
MIXTURE_BINS_SQL = f"""
SELECT {_POSITION_SQL} AS bucket, upper_edge FROM {_edges_sql(_MIXTURE_MASSES_SQL)}
"""


def plan_batch_sizes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Choose the largest batch size per bucket whose padded duration fits the budget."""
    rows = read_split(spark, data_dir, "train")
    return jobs.plan_batch_sizes(
        rows, output_dir or make_scratch_path(spark, "batch-sizes")
    )


_MAX_BATCH_SIZE_SQL = (
    "(2000 * 10000000000 // round(max(duration) * 10000000000)::BIGINT)::INTEGER"
)
_MAX_BATCH_SIZE_POW2_SQL = f"(1 << floor(log2({_MAX_BATCH_SIZE_SQL}))::INTEGER)"
BATCH_SIZES_SQL = f"""
SELECT {sql.bucket()} AS bucket, count(*) AS utterances, max(duration) AS longest,
    {_MAX_BATCH_SIZE_SQL} AS batch_size, {_MAX_BATCH_SIZE_POW2_SQL} AS batch_size_pow2
FROM {sql.TRAIN_UP_TO_30} GROUP BY bucket
"""


def derive_bucket_settings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive bucket edges and per-bucket batch sizes from the corpus."""
    rows = read_split(spark, data_dir, "train")
    return jobs.derive_bucket_settings(
        rows, output_dir or make_scratch_path(spark, "buckets")
    )


BUCKET_SETTINGS_SQL = f"""
WITH edges AS {_edges_sql(f"SELECT 'all' AS dataset, {_TICKS_SQL}")}
SELECT bucket, max(duration) AS longest, count(*) AS utterances, sum(duration) AS seconds,
    {_MAX_BATCH_SIZE_POW2_SQL} AS batch_size, ceil(count(*) / batch_size)::BIGINT AS batches
FROM (
    SELECT duration, (SELECT count(*) FROM edges WHERE upper_edge < duration)::INTEGER AS bucket
    FROM {sql.TRAIN_UP_TO_20}
) GROUP BY bucket
"""


def minimize_bucket_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose 20 edges that approximately minimise padding to the bucket edge."""
    return bucketing.minimize_bucket_padding(
        _read_shardable_utterances(spark, data_dir)
    )


def assign_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training utterance a bucket and that bucket's batch size."""
    rows = filter_duration(read_split(spark, data_dir, "train"), TRAINING_LIMITS)
    return bucketing.assign_buckets(rows.select("utt_id", "duration"))


BUCKETED_UTTERANCES_SQL = f"""
SELECT utt_id, duration, {sql.bucket()} AS bucket, {sql.batch_size()} AS batch_size
FROM {sql.TRAIN_UP_TO_30}
"""


def padding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the batch count and padding overhead for each bucket."""
    return batching.padding_report(_read_shardable_utterances(spark, data_dir)).drop(
        "largest_batch_seconds"
    )


PADDING_REPORT_SQL = f"""
SELECT bucket, sum(n)::BIGINT AS utterances, count(*) AS batches, sum(audio) AS audio_seconds,
    sum(padded) AS padded_seconds, least(sum(audio) / sum(padded), 1) AS fill
FROM {_ordered_batches_sql(MAIN_BUCKETS)} GROUP BY bucket
"""


def compare_batching_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fixed-size batching with both bucket plans by steps, padding and largest batch."""
    comparison = batching.compare_plans(
        _read_shardable_utterances(spark, data_dir), BATCHING_MODES
    )
    return comparison.drop("utterances", "fill")


BATCHING_MODES_SQL = " UNION ALL ".join(f"""
    SELECT '{mode}' AS mode, count(*) AS batches, sum(audio) AS audio_seconds,
        sum(padded) AS padded_seconds, max(padded) AS largest_batch_seconds
    FROM {_ordered_batches_sql(plan)} HAVING count(*) > 0
    """ for mode, plan in BATCHING_MODES.items())
