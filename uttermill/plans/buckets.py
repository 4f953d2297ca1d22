"""Jobs that work out bucket settings and write them as ``buckets.json`` for the training feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from uttermill.cluster import collect_bounded, create_local_df
from uttermill.operators.bucketing import (
    bucket_totals,
    estimate_duration_bins,
    fit_batch_sizes,
)
from uttermill.operators.filtering import filter_duration
from uttermill.operators.mixing import measure_sources, annotate_sources
from uttermill.settings import (
    BATCH_BUDGET_SECONDS,
    NUM_BUCKETS,
    MAIN_BUCKETS,
    SHARD_LIMITS,
    TRAINING_LIMITS,
    BucketPlan,
    DurationLimits,
    validate_bucket_edges,
)
from uttermill.sources import storage
from uttermill.sources.outputs import JobFolder

SETTINGS_FILE = "buckets.json"
# Keys that training configs expect for the bucket edges and batch sizes.
EDGES_KEY = "bucket_duration_bins"
SIZES_KEY = "bucket_batch_size"


def read_bucket_edges(spark: SparkSession, path: str) -> tuple[float, ...]:
    """Read and validate the bucket edges from a bucket settings file."""
    return validate_bucket_edges(
        storage.read_json(storage.resolve_path(spark, path))[EDGES_KEY]
    )


def read_bucket_plan(spark: SparkSession, path: str) -> BucketPlan:
    """Read the bucket edges and batch sizes from a bucket settings file."""
    settings = storage.read_json(storage.resolve_path(spark, path))
    return BucketPlan(settings[EDGES_KEY], settings[SIZES_KEY])


def _collect_sorted_buckets(buckets: DataFrame) -> list[dict]:
    rows = (row.asDict() for row in collect_bounded(buckets, "buckets"))
    return sorted(rows, key=lambda row: row["bucket"])


def estimate_mixture_bins(
    manifest: DataFrame,
    mixture: DataFrame,
    output_dir: str,
    buckets: int = NUM_BUCKETS,
    limits: DurationLimits = SHARD_LIMITS,
) -> DataFrame:
    """Estimate edges that give each bucket equal total duration under mixture-weighted sampling."""
    spark = manifest.sparkSession
    durations_df = filter_duration(manifest, limits).select("dataset", "duration")
    weighted_df = annotate_sources(
        durations_df, measure_sources(durations_df, mixture), tag_columns=()
    )
    bins_df = estimate_duration_bins(weighted_df, buckets, weight="draw_chance")
    bucket_rows = _collect_sorted_buckets(bins_df)
    edges = [row["upper_edge"] for row in bucket_rows]
    JobFolder(spark, output_dir).document(SETTINGS_FILE, {EDGES_KEY: edges})
    return create_local_df(spark, bucket_rows, bins_df.schema)


def plan_batch_sizes(
    manifest: DataFrame,
    output_dir: str,
    edges: Sequence[float] = MAIN_BUCKETS.edges,
    budget_seconds: float = BATCH_BUDGET_SECONDS,
    limits: DurationLimits = TRAINING_LIMITS,
) -> DataFrame:
    """Return the largest batch size whose padded duration fits the budget, per non-empty bucket.

    The settings file covers every bucket; empty buckets are sized for their maximum clip duration.
    """
    spark, edges = manifest.sparkSession, validate_bucket_edges(edges)
    totals_df = bucket_totals(filter_duration(manifest, limits), edges).drop("seconds")
    totals_by_bucket = {
        row["bucket"]: row for row in _collect_sorted_buckets(totals_df)
    }
    all_buckets = (
        totals_by_bucket.get(
            bucket, {"bucket": bucket, "utterances": 0, "longest": upper_edge}
        )
        for bucket, upper_edge in enumerate([*edges, max((limits.longest, *edges))])
    )
    batch_sizes_df = fit_batch_sizes(
        create_local_df(spark, all_buckets, totals_df.schema), budget_seconds
    )
    batch_sizes = [row["batch_size"] for row in _collect_sorted_buckets(batch_sizes_df)]
    JobFolder(spark, output_dir).document(
        SETTINGS_FILE, {EDGES_KEY: edges, SIZES_KEY: batch_sizes}
    )
    return batch_sizes_df.where("utterances > 0")


def derive_bucket_settings(
    manifest: DataFrame,
    output_dir: str,
    buckets: int = NUM_BUCKETS,
    budget_seconds: float = BATCH_BUDGET_SECONDS,
    limits: DurationLimits = SHARD_LIMITS,
) -> DataFrame:
    """Compute bucket edges, totals and the largest power-of-two batch sizes within the budget."""
    spark = manifest.sparkSession
    durations_df = filter_duration(manifest, limits).select("duration")
    edges = [
        row["upper_edge"]
        for row in _collect_sorted_buckets(
            estimate_duration_bins(durations_df, buckets)
        )
    ]
    batch_sizes_df = fit_batch_sizes(
        bucket_totals(durations_df, edges), budget_seconds
    ).selectExpr(
        "bucket",
        "longest",
        "utterances",
        "seconds",
        "batch_size_pow2 AS batch_size",
        "(utterances + batch_size_pow2 - 1) DIV batch_size_pow2 AS batches",
    )
    bucket_rows = _collect_sorted_buckets(batch_sizes_df)
    batch_sizes = [row["batch_size"] for row in bucket_rows] or [1]
    JobFolder(spark, output_dir).document(
        SETTINGS_FILE, {EDGES_KEY: edges, SIZES_KEY: batch_sizes}
    )
    return create_local_df(spark, bucket_rows, batch_sizes_df.schema)
