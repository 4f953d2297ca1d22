"""Duration bucketing: choose bucket edges, compute batch sizes and assign rows to buckets.

Batching clips of similar length together reduces padding. All functions expect rows that have
passed a duration filter.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uttermill.cluster import collect_bounded
from uttermill.functions.numeric import (
    count_edges_below,
    floor_power_of_two,
    seconds_to_ticks,
)
from uttermill.operators.ordering import running_totals
from uttermill.settings import (
    BATCH_BUDGET_SECONDS,
    NUM_BUCKETS,
    MAIN_BUCKETS,
    BucketPlan,
    validate_bucket_edges,
    require_positive,
)

# Weighted sums are floating point, so a quantile missed only by rounding error counts as reached.
_WEIGHTED_SUM_TOLERANCE = 1e-11


def assign_buckets(df: DataFrame, plan: BucketPlan = MAIN_BUCKETS) -> DataFrame:
    """Add each row's ``bucket`` and that bucket's ``batch_size``, without a join or shuffle."""
    batch_sizes = ", ".join(map(str, plan.batch_sizes))
    bucketed_df = df.withColumn("bucket", count_edges_below("duration", plan.edges))
    return bucketed_df.selectExpr("*", f"array({batch_sizes})[bucket] AS batch_size")


def estimate_duration_bins(
    df: DataFrame,
    num_buckets: int = NUM_BUCKETS,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return ``bucket, upper_edge`` rows that split total audio time about evenly across buckets.

    Edge k is the shortest duration at which cumulative audio time reaches k / num_buckets of the
    total. Equal edges are deduplicated. ``weight`` names an optional column of row weights.
    """
    require_positive(buckets=num_buckets)
    histogram_df = (
        df.groupBy(*by, "duration")
        .agg(F.expr(f"sum({weight or 1}) AS clips"))
        .withColumn("ticks", seconds_to_ticks("duration"))
    )
    mass_expr = "clips * duration" if weight else "clips * ticks"
    scaled_cumsum_expr = f"(mass_before + {mass_expr}) * {num_buckets}"
    if weight:
        quantile_expr = (
            f"floor({scaled_cumsum_expr} / mass_total + {_WEIGHTED_SUM_TOLERANCE}D)"
        )
    else:
        quantile_expr = f"{scaled_cumsum_expr} DIV greatest(mass_total, 1)"
    log_duration_bin = F.expr("floor(log2(duration) * 8)")
    return (
        running_totals(
            histogram_df, {"mass": mass_expr}, ["duration"], log_duration_bin, by
        )
        .selectExpr(
            *by, "duration", f"least({quantile_expr}, {num_buckets - 1}) AS edge_no"
        )
        .where("edge_no > 0")
        .groupBy(*by, "edge_no")
        .agg(F.expr("min(duration) AS edge"))
        .groupBy(*by)
        .agg(F.expr("sort_array(collect_list(edge)) AS edges"))
        .selectExpr(*by, "posexplode(edges) AS (bucket, upper_edge)")
    )


def bucket_totals(df: DataFrame, edges: Sequence[float]) -> DataFrame:
    """Compute the utterance count, total seconds and longest duration per non-empty bucket."""
    return df.groupBy(
        count_edges_below("duration", validate_bucket_edges(edges)).alias("bucket")
    ).agg(
        F.expr("count(*) AS utterances"),
        F.expr("sum(duration) AS seconds"),
        F.expr("max(duration) AS longest"),
    )


def fit_batch_sizes(
    buckets_df: DataFrame, budget_seconds: float = BATCH_BUDGET_SECONDS
) -> DataFrame:
    """Add the largest ``batch_size`` and ``batch_size_pow2`` that keep ``longest`` clips in budget.

    Uses decimal division, so 2,000 s fits exactly 20,000 clips of 0.1 s. The batch size is at
    least 1, even if a single clip exceeds the budget.
    """
    require_positive(budget_seconds=budget_seconds)
    max_clips_expr = f"{float(budget_seconds)!r}BD DIV CAST(longest AS decimal(38, 18))"
    sized_df = buckets_df.selectExpr(
        "*", f"int(greatest({max_clips_expr}, 1)) AS batch_size"
    )
    return sized_df.withColumn("batch_size_pow2", floor_power_of_two("batch_size"))


def find_min_padding_edges(
    df: DataFrame, num_buckets: int = NUM_BUCKETS, tolerance: float = 0.004
) -> list[float]:
    """Find bucket edges for which padding clips to their edge is within ``tolerance`` of optimal.

    Spark aggregates the corpus into log-spaced bins of relative width ``tolerance``, about 1,300
    of them from 0.1 to 20 s. Rounding each optimal edge up to its bin's maximum costs at most the
    tolerance, so it is enough to find the best split between bins by dynamic programming.
    """
    require_positive(buckets=num_buckets, tolerance=tolerance)
    bins = (
        df.groupBy(F.expr(f"floor(ln(duration) / {math.log1p(tolerance)!r}D)"))
        .agg(F.expr("max(duration) AS top"), F.expr("count(*) AS clips"))
        .select("top", "clips")
    )
    bins = sorted(collect_bounded(bins, "duration cells"))
    if len(bins) >= num_buckets:
        return _find_min_cost_split(*np.array(bins, dtype=np.float64).T, num_buckets)
    bin_maxima = [row.top for row in bins]
    candidates_df = (
        df.where(~F.col("duration").isin(bin_maxima)).groupBy("duration").count()
    )
    extra_edges = candidates_df.orderBy(F.desc("count"), "duration").take(
        num_buckets - len(bin_maxima)
    )
    return sorted(bin_maxima + [row.duration for row in extra_edges])


def _find_min_cost_split(
    bin_maxima: np.ndarray, clips: np.ndarray, num_buckets: int
) -> list[float]:
    """Split sorted bins into contiguous buckets, minimizing the sum of clip count times edge."""
    cumulative_clips = np.concatenate(([0.0], np.cumsum(clips)))
    cost = np.full((num_buckets + 1, len(bin_maxima) + 1), np.inf)
    cost[0, 0] = 0.0
    bucket_start = np.zeros(cost.shape, dtype=int)
    for end, bin_max in enumerate(bin_maxima, start=1):
        candidate_costs = (
            cost[:-1, :end] + (cumulative_clips[end] - cumulative_clips[:end]) * bin_max
        )
        bucket_start[1:, end], cost[1:, end] = candidate_costs.argmin(
            axis=1
        ), candidate_costs.min(axis=1)
    edges, end = [], len(bin_maxima)
    for bucket_count in range(num_buckets, 0, -1):
        edges.append(float(bin_maxima[end - 1]))
        end = bucket_start[bucket_count, end]
    return edges[::-1]


def minimize_bucket_padding(df: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Return the :func:`find_min_padding_edges` buckets with row counts and padded seconds."""
    return bucket_totals(df, find_min_padding_edges(df, num_buckets)).selectExpr(
        "bucket",
        "longest AS upper_edge",
        "utterances",
        "utterances * longest AS padded_seconds",
    )
