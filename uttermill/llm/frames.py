"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uttermill.cluster import materialize

# With one or two numeric columns per row, this is at most 32 MB of values.
BROADCAST_KEYS = 2_000_000


def named(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def exclude_column_names(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the ``names`` not in ``excluded``, comparing case-insensitively as Spark does."""
    excluded = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded]


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and remove its upstream shuffle files.

    Those files are never read again, but Spark would keep them until its next garbage collection.
    """
    checkpointed = materialize(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return checkpointed


def prepare_join_keys(keys: DataFrame) -> DataFrame:
    """Checkpoint numeric keys and add a strategy hint for joining them with texts.

    Triggers a count. Up to ``BROADCAST_KEYS`` rows are broadcast to avoid shuffling the texts;
    larger inputs use a sort-merge join. The join result is the same either way.
    """
    keys = checkpoint_and_clean_shuffle(keys)
    return keys.hint("broadcast" if keys.count() <= BROADCAST_KEYS else "merge")
