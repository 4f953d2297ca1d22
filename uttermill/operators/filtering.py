"""Filter utterances by duration and report how much data is dropped from each corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uttermill.functions.numeric import number_literal, duration_in_range
from uttermill.settings import SHARD_LIMITS, UPPER_LIMITS_IN_USE, DurationLimits


def filter_duration(df: DataFrame, limits: DurationLimits = SHARD_LIMITS) -> DataFrame:
    """Keep rows within the duration limits (inclusive). Null and NaN durations are dropped."""
    return df.where(duration_in_range(limits))


def _problem_sql(min_duration_sql: str, max_duration_sql: str) -> str:
    return f"""CASE WHEN NOT nvl(abs(duration) < double('inf'), false) THEN 'no_duration'
                    WHEN duration < {min_duration_sql} THEN 'too_short'
                    WHEN duration > {max_duration_sql} THEN 'too_long' END"""


def duration_problem(limits: DurationLimits) -> Column:
    """Return the drop reason: ``no_duration``, ``too_short``, ``too_long``, or null if valid."""
    return F.expr(
        _problem_sql(number_literal(limits.shortest), number_literal(limits.longest))
    )


def dropped_counts(df: DataFrame, limits: DurationLimits = SHARD_LIMITS) -> DataFrame:
    """Count dropped ``utterances`` by dataset, split and ``problem``."""
    return (
        df.select("dataset", "split", duration_problem(limits).alias("problem"))
        .where("problem IS NOT NULL")
        .groupBy("dataset", "split", "problem")
        .agg(F.expr("count(*) AS utterances"))
    )


def duration_limit_report(
    df: DataFrame,
    upper_limits: Sequence[float] = UPPER_LIMITS_IN_USE,
    min_duration: float = SHARD_LIMITS.shortest,
) -> DataFrame:
    """Report the rows and seconds kept and dropped for each dataset and upper limit."""
    limits_sql = ", ".join(f"{float(limit)!r}BD" for limit in upper_limits)
    problem_sql = _problem_sql(number_literal(min_duration), "double(max_duration)")
    return (
        df.selectExpr(
            "dataset", "duration", f"explode(array({limits_sql})) AS max_duration"
        )
        .selectExpr("*", f"{problem_sql} AS problem")
        .groupBy("dataset", "max_duration")
        .agg(
            F.expr("count_if(problem = 'no_duration') AS no_duration"),
            F.expr("count_if(problem = 'too_short') AS too_short"),
            F.expr("count_if(problem = 'too_long') AS too_long"),
            F.expr("count_if(problem IS NULL) AS kept"),
            F.expr("sum(IF(problem IS NULL, duration, 0D)) AS kept_seconds"),
            F.expr("sum(IF(problem = 'too_long', duration, 0D)) AS too_long_seconds"),
        )
    )
