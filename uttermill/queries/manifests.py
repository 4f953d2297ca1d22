"""Reading, writing, validating, merging and filtering manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uttermill.cluster import make_scratch_path
from uttermill.operators import filtering, mixing, ordering
from uttermill.operators.manifests import get_latest_lines
from uttermill.plans import manifests as jobs
from uttermill.queries.duckdb_sql import PARSED_LINES
from uttermill.sources import manifests as files
from uttermill.sources.tables import read_split, read_table


def read_manifests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all incoming manifests, tracking row lineage and quarantining invalid lines."""
    lines = read_table(spark, data_dir, "manifest_lines")
    return jobs.load_manifests(lines, output_dir or make_scratch_path(spark, "loaded"))


GOOD_LINES_SQL = f"""
SELECT manifest_path, written_at, line_no, audio_filepath, duration, text, lang
FROM {PARSED_LINES} WHERE good
"""


def validate_manifests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the latest version of each incoming manifest before sharding or training."""
    lines = read_table(spark, data_dir, "manifest_lines")
    return jobs.validate_manifests(
        lines, output_dir or make_scratch_path(spark, "validation")
    )


MANIFEST_VALIDATION_SQL = f"""
SELECT manifest_path, count(*) AS line_count, count(*) FILTER (blank) AS blank_lines,
    count(*) FILTER (good) AS good_lines, count(*) FILTER (NOT good AND NOT blank) AS bad_lines,
    count(*) FILTER (good AND coalesce(text, '') = '') AS no_text,
    count(*) FILTER (good AND coalesce(lang, '') NOT IN ('en', 'hi')) AS unknown_lang,
    count(*) FILTER (good AND duration <= 0) AS bad_duration,
    good_lines - count(DISTINCT audio_filepath) FILTER (good) AS repeated_paths
FROM {PARSED_LINES} WHERE latest GROUP BY manifest_path
"""


def write_manifests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write JSON Lines manifests partitioned by dataset, split and language, and read them back."""
    partition_cols = ["dataset", "split", "lang"]
    utterances = read_table(spark, data_dir, "utterances")
    utterances = utterances.select(
        "utt_id", *partition_cols, "audio_filepath", "duration", "text"
    )
    output_dir = output_dir or make_scratch_path(spark, "written")
    return files.write_manifests(utterances, f"{output_dir}/manifests", partition_cols)


WRITTEN_MANIFESTS_SQL = """
SELECT utt_id, dataset, split, lang, audio_filepath,
    CASE WHEN isfinite(duration) THEN duration END AS duration, text
FROM utterances
"""


def merge_manifest_reruns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge incoming manifests into the corpus table and return each audio path's change status."""
    corpus = jobs.CorpusTable(spark, output_dir or make_scratch_path(spark, "merged"))
    corpus.merge(read_table(spark, data_dir, "manifest_lines"))
    return corpus.changes()


MANIFEST_CHANGES_SQL = f"""
WITH held AS (
    SELECT *, struct_pack(duration, text, lang) AS entry FROM {PARSED_LINES} WHERE good
    QUALIFY line_no = max(line_no) OVER (PARTITION BY manifest_path, audio_filepath, written_at)
), histories AS (
    SELECT manifest_path, audio_filepath, bool_or(latest) AS present,
        list(entry ORDER BY written_at DESC) AS entries
    FROM held GROUP BY ALL
)
SELECT manifest_path, audio_filepath,
    CASE WHEN NOT present THEN 'deleted' WHEN len(entries) = 1 THEN 'inserted'
        WHEN entries[1] IS NOT DISTINCT FROM entries[2] THEN 'unchanged'
        ELSE 'updated' END AS status,
    if(present, entries[1].duration, NULL) AS duration, if(present, entries[1].text, NULL) AS text,
    if(present, entries[1].lang, NULL) AS lang
FROM histories
"""


def concat_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the existing corpus with the latest valid manifest lines, without weighting."""
    existing = read_table(spark, data_dir, "utterances").selectExpr(
        "'corpus' AS origin",
        "utt_id",
        "shard_id",
        "audio_filepath",
        "nanvl(duration, NULL) AS duration",
        "text",
        "lang",
    )
    valid_lines = get_latest_lines(read_table(spark, data_dir, "manifest_lines")).where(
        "problem IS NULL"
    )
    incoming = valid_lines.selectExpr("manifest_path AS origin", *files.MANIFEST_FIELDS)
    return mixing.concat_corpora(existing, incoming)


COMBINED_CORPUS_SQL = f"""
SELECT 'corpus' AS origin, utt_id, shard_id, audio_filepath,
    CASE WHEN NOT isnan(duration) THEN duration END AS duration, text, lang
FROM utterances
UNION ALL
SELECT manifest_path, NULL, NULL, audio_filepath, duration, text, lang
FROM {PARSED_LINES} WHERE good AND latest
"""


def filter_duration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Filter utterances to durations of 0.1 to 20 s and report on the dropped rows."""
    utterances = read_table(spark, data_dir, "utterances").drop("shard_id")
    return jobs.filter_manifest(
        utterances, output_dir or make_scratch_path(spark, "filtered")
    )


KEPT_UTTERANCES_SQL = """
SELECT * EXCLUDE (shard_id) FROM utterances WHERE duration BETWEEN 0.1 AND 20
"""


def duration_limit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data each maximum duration in use drops from each training corpus."""
    return filtering.duration_limit_report(read_split(spark, data_dir, "train"))


DURATION_LIMITS_SQL = """
WITH classed AS (
    SELECT *, CASE WHEN NOT coalesce(isfinite(duration), false) THEN 'none'
        WHEN duration < 0.1 THEN 'short' WHEN duration > max_duration THEN 'long' END AS loss
    FROM (SELECT dataset, duration, unnest([16.7, 20.0, 30.0]) AS max_duration
          FROM utterances WHERE split = 'train')
)
SELECT dataset, max_duration, count(*) FILTER (loss = 'none') AS no_duration,
    count(*) FILTER (loss = 'short') AS too_short, count(*) FILTER (loss = 'long') AS too_long,
    count(*) FILTER (loss IS NULL) AS kept, sum(if(loss IS NULL, duration, 0)) AS kept_seconds,
    sum(if(loss = 'long', duration, 0)) AS too_long_seconds
FROM classed GROUP BY ALL
"""


def index_utterances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row indices within each manifest and derive audio file names."""
    utterances = read_table(spark, data_dir, "utterances").select(
        "utt_id", "dataset", "split", "lang"
    )
    return ordering.index_utterances(utterances)


UTTERANCE_INDEX_SQL = """
SELECT utt_id, dataset, split, lang,
    row_number() OVER (PARTITION BY dataset, split, lang ORDER BY utt_id) - 1 AS row_index,
    printf('%06d.wav', row_index) AS file_name
FROM utterances
"""
