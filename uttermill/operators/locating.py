"""Locate and load audio for a mixture whose sources include standalone files and tar shards.

Rows with a ``shard_id`` reference a member of an archive in ``archives_df``; all other rows
reference a standalone file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uttermill.operators.audio import attach_audio, probe_audio, probe_manifest
from uttermill.operators.joins import join_null_safe
from uttermill.operators.sharding import MEMBER_KEYS, MISSING_MEMBER, attach_members
from uttermill.sources.tar_shards import unpack_shards

_PROBE_COLUMNS = ["sample_rate", "frames", "problem"]


def locate_audio(
    manifest_df: DataFrame, audio_df: DataFrame | None, archives_df: DataFrame
) -> DataFrame:
    """Add ``sample_rate`` and ``frames``, flagging missing or unreadable audio in ``problem``.

    Sharded rows also get ``tar_path`` and ``member``.
    """
    unsharded_df = probe_manifest(manifest_df.where("shard_id IS NULL"), audio_df)
    members_df = (
        probe_audio(unpack_shards(archives_df).where("member IS NOT NULL"))
        .groupBy(*MEMBER_KEYS)
        .agg(F.min(F.struct("tar_path", *_PROBE_COLUMNS)).alias("found"))
    )
    sharded_df = manifest_df.where("shard_id IS NOT NULL").selectExpr(
        "*", "audio_filepath AS member"
    )
    joined_df = (
        # Force a sort-merge join: Spark would estimate the members' size from the short list of
        # archives and broadcast them.
        join_null_safe(sharded_df, members_df.hint("merge"), MEMBER_KEYS, "left")
        .select(*manifest_df.columns, "member", "found.*")
        .withColumn(
            "problem", F.expr(f"IF(tar_path IS NULL, '{MISSING_MEMBER}', problem)")
        )
    )
    return joined_df.unionByName(
        unsharded_df.select(*manifest_df.columns, *_PROBE_COLUMNS),
        allowMissingColumns=True,
    )


def fetch_audio(
    located_df: DataFrame, audio_df: DataFrame | None, archives_df: DataFrame
) -> DataFrame:
    """Add ``wav_bytes`` to the output of :func:`locate_audio`, which is scanned several times."""
    unsharded_df = attach_audio(located_df.where("member IS NULL"), audio_df)
    return unsharded_df.unionByName(
        attach_members(located_df.where("member IS NOT NULL"), archives_df)
    )
