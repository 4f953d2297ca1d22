"""Shard range patterns: ``audio__OP_0..255_CL_.tar`` covers ``audio_0.tar`` to ``audio_255.tar``."""

from __future__ import annotations

import re
from collections.abc import Sequence
from os import PathLike

from pyspark.sql import Column
from pyspark.sql import functions as F

Paths = str | PathLike | Sequence[str | PathLike]

# Matches the first range in a pattern. Capture groups: prefix, first shard, last shard, suffix.
_RANGE = r"(?s)^(.*?)_OP_([0-9]+)[.][.]([0-9]+)_CL_(.*)"


def format_shard_range(shards: int, first_shard: int = 0) -> str:
    """Return the range token for ``shards`` consecutive shards starting at ``first_shard``."""
    return f"_OP_{first_shard}..{first_shard + shards - 1}_CL_"


def strip_shard_range(pattern: str) -> str:
    """Replace shard ranges with ``*``, so patterns for the same corpus compare equal."""
    return re.sub("_OP_[0-9]+[.][.][0-9]+_CL_", "*", pattern)


def expand_paths(patterns: Paths) -> list[str]:
    """Expand one or more patterns into an ordered list of paths. Globs are left to Spark."""
    paths = []
    for pattern in [patterns] if isinstance(patterns, (str, PathLike)) else patterns:
        if match := re.match(_RANGE, str(pattern)):
            prefix, first, last, suffix = match.groups()
            paths += [
                f"{prefix}{shard_id}{suffix}"
                for shard_id in range(int(first), int(last) + 1)
            ]
        else:
            paths.append(str(pattern))
    return paths


def range_bounds(pattern_column: str) -> dict[str, Column]:
    """Extract ``first_shard`` and ``last_shard`` from a pattern column; null if it has no range."""
    return {
        name: F.expr(
            f"try_cast(regexp_extract({pattern_column}, '{_RANGE}', {group}) AS bigint)"
        )
        for name, group in (("first_shard", 2), ("last_shard", 3))
    }


def path_of_shard(pattern_column: str, shard_column: str = "shard_id") -> Column:
    """Replace the range in ``pattern_column`` with the shard ID in ``shard_column``."""
    prefix, suffix = (
        f"regexp_extract({pattern_column}, '{_RANGE}', {group})" for group in (1, 4)
    )
    return F.expr(f"concat({prefix}, string({shard_column}), {suffix})")


def extract_shard_id(path_column: str) -> Column:
    """Extract the trailing number from a file name such as ``audio_7.tar``; null if absent."""
    return F.expr(
        f"try_cast(regexp_extract({path_column}, '([0-9]+)[.][a-z]+$') AS bigint)"
    )
