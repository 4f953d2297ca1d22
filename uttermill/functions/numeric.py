"""Numeric column expressions: durations, bucketing and deterministic random keys."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from uttermill.settings import DurationLimits

TICKS_PER_SECOND = 10_000


def number_literal(value: float) -> str:
    """Format a SQL bigint or double literal. A bare ``0.1`` would be parsed as a decimal."""
    return f"{value}L" if isinstance(value, int) else f"{float(value)!r}D"


def duration_in_range(limits: DurationLimits) -> Column:
    """Check whether ``duration`` is within the limits. Spark sorts NaN above every number."""
    low = number_literal(float(limits.shortest))
    high = number_literal(float(limits.longest))
    return F.expr(f"duration >= {low} AND duration <= {high}")


def valid_duration_or_null() -> Column:
    """Return ``duration`` if it is finite and positive, otherwise null."""
    return F.expr("IF(duration > 0 AND duration < double('inf'), duration, NULL)")


def seconds_to_ticks(seconds: str) -> Column:
    """Convert seconds to integer 0.1 ms ticks (manifest precision) so that sums are exact."""
    return F.expr(f"bigint(round({seconds} * {TICKS_PER_SECOND}))")


def count_edges_below(column: str, edges: Sequence[float]) -> Column:
    """Count the ``edges`` strictly below the column's value. ``edges`` must be ascending."""
    cases = [
        f"WHEN {column} <= {number_literal(edge)} THEN {i}"
        for i, edge in enumerate(edges)
    ]
    return (
        F.expr(f"CASE {' '.join(cases)} ELSE {len(cases)} END") if cases else F.lit(0)
    )


def floor_power_of_two(column: str) -> Column:
    """Round a positive integer column down to a power of two."""
    return F.expr(f"shiftleft(1, length(bin({column})) - 1)")


def random_key(
    salt: str, id_cols: Sequence[str], seed: int, epoch: int | str = 0
) -> Column:
    """Hash ``id_cols`` into a uniform 64-bit sort key that is independent of row order.

    Unlike ``rand()``, it is stable across task retries and file layout changes. ``salt`` keeps the
    random steps of a job independent of each other. ``epoch`` is a number or a column name.
    """
    return F.expr(
        f"xxhash64('{salt}', {int(seed)}L, bigint({epoch}), {', '.join(id_cols)})"
    )


def seeded_generator(key: int, stream: int = 0) -> np.random.Generator:
    """Create an RNG from a :func:`random_key`, for use inside a task. Streams are independent."""
    return np.random.default_rng([stream, key % 2**64])
