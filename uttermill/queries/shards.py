"""Building, reading and auditing tar shards, and assigning them to trainers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uttermill.cluster import make_scratch_path
from uttermill.operators import sharding
from uttermill.operators.filtering import filter_duration
from uttermill.plans import feeds
from uttermill.plans import sharding as jobs
from uttermill.sources.tables import read_split, read_table


def _read_sharded_corpus(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "tar_shards"), read_table(
        spark, data_dir, "utterances"
    )


def build_tarred_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Filter, shuffle and pack each training manifest and its audio into 256 shards."""
    sharded = jobs.build_tarred_corpus(
        read_split(spark, data_dir, "train"),
        read_table(spark, data_dir, "audio_files"),
        output_dir or make_scratch_path(spark, "tarred"),
    )
    return sharded.select(
        "utt_id",
        "dataset",
        "shard_id",
        "member",
        "duration",
        "text",
        "lang",
        "audio_sha256",
    )


def read_tar_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the tar shards into a table of clips joined to their manifest rows."""
    output_dir = output_dir or make_scratch_path(spark, "unpacked")
    return jobs.unpack_tarred_corpus(
        *_read_sharded_corpus(spark, data_dir), output_dir
    ).select(
        *sharding.MEMBER_KEYS,
        "utt_id",
        "n_bytes",
        "audio_sha256",
        "duration",
        "text",
        "lang",
    )


def audit_tar_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every shard for a missing or corrupt archive and for missing or unlisted members."""
    return sharding.audit_tar_shards(*_read_sharded_corpus(spark, data_dir))


def reshard_tarred_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reshuffle and repack the archives into 512 shards per corpus."""
    output_dir = output_dir or make_scratch_path(spark, "resharded")
    return jobs.reshard_tarred_corpus(
        *_read_sharded_corpus(spark, data_dir), output_dir
    ).selectExpr(
        *("utt_id", "dataset", "old_shard_id", "shard_id AS new_shard_id"),
        *("member", "duration", "text", "audio_sha256"),
    )


def resolve_shard_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the mixture's shard ranges and flag shards that are empty or out of range."""
    mixture = read_table(spark, data_dir, "mixture_sources")
    return sharding.resolve_shard_ranges(mixture, read_split(spark, data_dir, "train"))


SHARD_RANGES_SQL = r"""
WITH ranges AS (
    SELECT dataset, manifest_filepath AS pattern,
        regexp_extract(pattern, '_OP_(\d+)\.\.(\d+)_CL_', ['low', 'high']) AS bounds
    FROM mixture_sources WHERE regexp_matches(pattern, '_OP_\d+\.\.\d+_CL_')
), named AS (
    SELECT dataset, pattern, unnest(range(bounds.low::BIGINT, bounds.high::BIGINT + 1)) AS shard_id
    FROM ranges
), filled AS (
    SELECT dataset, shard_id, count(*) AS n FROM utterances SEMI JOIN ranges USING (dataset)
    WHERE split = 'train' AND shard_id IS NOT NULL GROUP BY ALL
)
SELECT dataset, shard_id,
    regexp_replace(pattern, '_OP_\d+\.\.\d+_CL_', shard_id::VARCHAR) AS manifest_path,
    coalesce(n, 0) AS utterances,
    CASE WHEN pattern IS NULL THEN 'outside' WHEN n IS NULL THEN 'empty' ELSE 'ok' END AS status
FROM named FULL JOIN filled USING (dataset, shard_id)
"""


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each shuffled training manifest into 256 equal shards without reading audio."""
    train = filter_duration(read_split(spark, data_dir, "train")).select(
        "utt_id", "dataset"
    )
    return sharding.assign_shards(train).select(
        "utt_id", "dataset", "new_shard_id", "place"
    )


def shard_local_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the sharded corpora while keeping reads sequential."""
    train = read_split(spark, data_dir, "train").where("shard_id IS NOT NULL")
    return sharding.shard_local_shuffle(train.select("utt_id", *sharding.SHARD_KEYS))


def assign_shards_to_trainers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each trainer a disjoint set of whole shards and report the load per shard."""
    train = read_split(spark, data_dir, "train")
    return feeds.write_shard_lists(
        train, output_dir or make_scratch_path(spark, "shard-lists")
    )
