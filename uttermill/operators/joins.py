"""Joins between a large table, such as audio, and a small table that references its rows.

Audio is a thousand times larger than its manifest, and its on-disk size is a poor predictor of its
in-memory size, so Spark's estimates can cause it to be broadcast or needlessly shuffled. These
joins measure the small side instead, and use a broadcast join if it fits within
``spark.sql.autoBroadcastJoinThreshold`` or a bucketed lookup join otherwise. Neither strategy
shuffles the large side.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from uttermill.cluster import task_count
from uttermill.operators.lookup import Unpack, join_by_lookup

# Approximate number of copies of a frequently referenced clip (a hot key) that one task produces.
COPIES_PER_TASK = 250

_UNIT_BITS = {"": 0, "k": 10, "m": 20, "g": 30, "t": 40, "p": 50}


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) << _UNIT_BITS[unit]


def _row_size_sql(df: DataFrame) -> str:
    """Build SQL that conservatively estimates a row's size in a broadcast hash table."""
    terms = [str(16 + 16 * len(df.columns))]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            terms.append(f"nvl(octet_length({field.name}), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            terms.append(f"nvl(octet_length(to_json({field.name})), 0) * 2")
    return " + ".join(terms)


def _total_bytes(df: DataFrame) -> Column:
    return F.expr(f"nvl(sum({_row_size_sql(df)}), 0) AS size")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` fits within the broadcast threshold. Scans ``df`` once."""
    return df.select(_total_bytes(df)).first().size <= _get_broadcast_threshold(
        df.sparkSession
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left semi join ``df`` with ``keys_df``, using every column of ``keys_df`` as a join key.

    Also applies a min/max filter on each join key to enable data skipping in the scan.
    """
    df, can_broadcast = _filter_by_key_ranges(df, keys_df)
    right_df = (
        F.broadcast(keys_df) if can_broadcast else keys_df.distinct().hint("merge")
    )
    return df.join(right_df, keys_df.columns, "left_semi")


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Apply only the shuffle-free steps of :func:`semi_join`, to reduce a later join's input."""
    df, can_broadcast = _filter_by_key_ranges(df, keys_df)
    return (
        df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
        if can_broadcast
        else df
    )


def _filter_by_key_ranges(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, bool]:
    """Return ``df`` filtered to each key's range, and whether ``keys_df`` can be broadcast."""
    min_max_exprs = (F.array(F.min(key), F.max(key)) for key in keys_df.columns)
    size_bytes, *ranges = keys_df.select(_total_bytes(keys_df), *min_max_exprs).first()
    for key, (low, high) in zip(keys_df.columns, ranges):
        df = df.where(F.col(key).between(low, high))
    return df, size_bytes <= _get_broadcast_threshold(df.sparkSession)


def join_unskewed(
    audio_df: DataFrame,
    manifest_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    unpack: Unpack | None = None,
    size_bytes: int | None = None,
) -> DataFrame:
    """Join like :func:`join_manifest`, assuming ``manifest_df`` has no skewed keys.

    Pass ``size_bytes`` to skip measuring ``manifest_df``.
    """
    if size_bytes is None:
        size_bytes = manifest_df.select(_total_bytes(manifest_df)).first().size
    if size_bytes <= _get_broadcast_threshold(manifest_df.sparkSession):
        return (unpack(audio_df) if unpack else audio_df).join(
            F.broadcast(manifest_df), list(keys), how
        )
    return join_by_lookup(audio_df, manifest_df, keys, how, size_bytes, unpack)


def join_manifest(
    audio_df: DataFrame,
    manifest_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    unpack: Unpack | None = None,
) -> DataFrame:
    """Join each row of ``audio_df`` with the ``manifest_df`` rows that reference it.

    ``how`` is ``inner``, or ``left`` to keep unmatched audio. If ``unpack`` is set, ``audio_df``
    holds archives and their members are joined. ``manifest_df`` is scanned more than once.

    Hot keys are salted: rows with salt 0 are joined without shuffling the audio, and the rest are
    spread across tasks. AQE skew handling would miss these keys, because it sees only the small
    input and not the large output.
    """
    stats_df = manifest_df.groupBy(*keys).agg(
        F.expr("count(*) AS copies"), _total_bytes(manifest_df)
    )
    max_copies, size_bytes = stats_df.selectExpr(
        "nvl(max(copies), 0)", "nvl(sum(size), 0)"
    ).first()
    if max_copies <= COPIES_PER_TASK:
        return join_unskewed(audio_df, manifest_df, keys, how, unpack, size_bytes)

    num_tasks = task_count(audio_df.sparkSession)
    hot_keys_df = stats_df.where(f"copies > {COPIES_PER_TASK}").selectExpr(
        *keys, f"copies DIV {COPIES_PER_TASK} + 1 AS _shares"
    )
    hash_cols = (
        f.name for f in manifest_df.schema if not isinstance(f.dataType, MapType)
    )
    salted_df = join_null_safe(manifest_df, hot_keys_df, keys, "left").selectExpr(
        *manifest_df.columns,
        f"pmod(xxhash64({', '.join(hash_cols)}), nvl(_shares, 1L)) AS _share",
    )
    unskewed_df = join_unskewed(
        audio_df, salted_df.where("_share = 0").drop("_share"), keys, how, unpack
    )
    skewed_df = salted_df.where("_share > 0").withColumn(
        "_share", F.col("_share") % (4 * num_tasks)
    )
    salted_keys = [*keys, "_share"]
    clips_df = join_unskewed(
        audio_df, skewed_df.select(*salted_keys).distinct(), keys, "inner", unpack
    )
    partitioned_df = skewed_df.repartition(num_tasks, *salted_keys).hint("merge")
    return unskewed_df.unionByName(
        partitioned_df.join(
            clips_df.repartition(num_tasks, *salted_keys), salted_keys
        ).drop("_share")
    )


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join on ``keys`` using null-safe equality, matching ``groupBy`` semantics.

    Use this to join rows with their group aggregates. Unlike a regular join it does not reuse the
    aggregate's partitioning, so Spark can still split skewed partitions.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left_df.join(right_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
