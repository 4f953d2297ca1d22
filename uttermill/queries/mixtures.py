"""The weighted training mixture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uttermill.cluster import make_scratch_path
from uttermill.operators import mixing, weighted_feed
from uttermill.operators.filtering import filter_duration
from uttermill.plans import feeds
from uttermill.plans.mixtures import assemble_mixture
from uttermill.queries.duckdb_sql import (
    TRAIN_UP_TO_30,
    USABLE_DURATION,
    WEIGHTED_SOURCES,
)
from uttermill.settings import TRAINING_LIMITS
from uttermill.sources.tables import read_split, read_table


def _read_training_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    train = filter_duration(read_split(spark, data_dir, "train"), TRAINING_LIMITS)
    return train, read_table(spark, data_dir, "mixture_sources")


def read_mixture(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich training rows with their source's tags and normalised weight."""
    enriched = feeds.load_mixture(
        read_split(spark, data_dir, "train"),
        read_table(spark, data_dir, "mixture_sources"),
        output_dir or make_scratch_path(spark, "mixture"),
        tag_columns=("lang", "style"),
    )
    return enriched.select(
        "utt_id", "dataset", "audio_filepath", "lang", "style", "weight"
    )


MIXTURE_ROWS_SQL = f"""
WITH train AS (FROM utterances WHERE split = 'train'),
active AS (
    SELECT dataset, tags, weight / sum(weight) OVER () AS weight
    FROM {WEIGHTED_SOURCES} SEMI JOIN train USING (dataset)
)
SELECT utt_id, dataset, audio_filepath, coalesce(tags['lang'], lang) AS lang,
    tags['style'] AS style, weight
FROM train JOIN active USING (dataset)
"""


def assemble_language_mixture(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a mixture of all sharded corpora (0.8 Hindi, 0.2 English) and read it back."""
    train = read_split(spark, data_dir, "train")
    return assemble_mixture(
        train, output_dir or make_scratch_path(spark, "language-mixture")
    )


SHARD_RUNS_SQL = f"""
WITH shards AS (
    SELECT lang, dataset, shard_id, count(*) AS n, sum(coalesce({USABLE_DURATION}, 0)) AS seconds,
        shard_id - row_number() OVER (PARTITION BY lang, dataset ORDER BY shard_id) AS run
    FROM utterances WHERE split = 'train' AND lang IN ('hi', 'en') AND shard_id >= 0
    GROUP BY lang, dataset, shard_id
), runs AS (
    SELECT lang, dataset, min(shard_id) AS first_shard, max(shard_id) AS last_shard,
        sum(n)::BIGINT AS utterances, sum(seconds) AS seconds,
        replace(replace(replace(dataset, '%', '%25'), '/', '%2F'), ':', '%3A')
            .regexp_replace('^[.]', '%2E').regexp_replace('^_', '%5F').regexp_replace('^$', '%')
            AS folder
    FROM shards GROUP BY lang, dataset, run
), weights AS (
    SELECT lang, if(lang = 'hi', 0.8, 0.2)::DOUBLE AS share, share / sum(share) OVER () AS weight
    FROM (SELECT DISTINCT lang FROM runs)
)
SELECT lang, dataset, first_shard, last_shard,
    printf('%s/train/%s_tarred/sharded_manifests/manifest__OP_%d..%d_CL_.json',
        folder, lang, first_shard, last_shard) AS manifest_pattern,
    printf('%s/train/%s_tarred/audio__OP_%d..%d_CL_.tar',
        folder, lang, first_shard, last_shard) AS tar_pattern,
    utterances, seconds, weight
FROM runs JOIN weights USING (lang)
"""


def weighted_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the sources into one interleaved sequence according to their weights."""
    train, mixture = _read_training_inputs(spark, data_dir)
    mixed = mixing.weighted_mix(train.select("utt_id", "dataset"), mixture)
    return mixed.select("dataset", "draw_no", "pass_no", "utt_id", "place")


def trainer_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each trainer's load and idle time under the recommended feed."""
    train, mixture = _read_training_inputs(spark, data_dir)
    schedule = weighted_feed.schedule_draws(
        train, mixing.measure_sources(train, mixture)
    )
    return weighted_feed.trainer_loads(schedule)


def mixture_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's share of draws and audio time, and how often its rows repeat."""
    return mixing.mixture_exposure(*_read_training_inputs(spark, data_dir))


MIXTURE_EXPOSURE_SQL = f"""
WITH sizes AS (
    SELECT dataset, count(*) AS n, sum(duration) AS total FROM {TRAIN_UP_TO_30} GROUP BY ALL
), active AS (
    SELECT dataset, weight / sum(weight) OVER () AS draws,
        weight * total / n / sum(weight * total / n) OVER () AS time_spent,
        draws * sum(n) OVER () / n AS repeats
    FROM {WEIGHTED_SOURCES} JOIN sizes USING (dataset)
)
SELECT dataset, coalesce(n, 0) AS utterances, coalesce(total, 0) AS seconds,
    coalesce(draws, 0) AS draw_share, coalesce(time_spent, 0) AS time_share,
    coalesce(repeats, 0) AS passes
FROM mixture_sources LEFT JOIN sizes USING (dataset) LEFT JOIN active USING (dataset)
"""
