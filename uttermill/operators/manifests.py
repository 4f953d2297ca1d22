"""Deduplicate, validate and diff versioned manifests.

The input has one row per line: ``manifest_path, written_at, line_no, raw_line``. A rerun rewrites
the whole file with a later ``written_at``. Rows may be duplicated and versions may arrive out of
order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uttermill.cluster import repartition_small_input
from uttermill.operators.joins import join_null_safe
from uttermill.settings import LANGUAGES
from uttermill.sources.manifests import BLANK, parse_lines

LINE_KEYS = ["manifest_path", "written_at", "line_no"]


def deduplicate_lines(lines_df: DataFrame) -> DataFrame:
    """Drop duplicate lines. Rows with the same keys are identical, so any one can be kept."""
    return repartition_small_input(lines_df.select(*LINE_KEYS, "raw_line").distinct())


def _get_latest_versions(lines_df: DataFrame, output_col: str) -> DataFrame:
    return lines_df.groupBy("manifest_path").agg(F.max("written_at").alias(output_col))


def get_latest_lines(lines_df: DataFrame) -> DataFrame:
    """Return the parsed, deduplicated lines of each manifest's latest version."""
    latest_df = _get_latest_versions(lines_df, "written_at")
    return parse_lines(
        deduplicate_lines(lines_df.join(latest_df, latest_df.columns, "left_semi"))
    )


def validate_manifests(
    lines_df: DataFrame, languages: tuple[str, ...] = LANGUAGES
) -> DataFrame:
    """Count invalid lines and data quality issues in the latest version of each manifest."""
    is_valid = "problem IS NULL"
    conditions = {
        "line_count": "true",
        "blank_lines": f"problem = '{BLANK}'",
        "good_lines": is_valid,
        "bad_lines": f"problem != '{BLANK}'",
        "no_text": f"{is_valid} AND nvl(text, '') = ''",
        "unknown_lang": f"{is_valid} AND NOT nvl(known_lang, false)",
        "bad_duration": "duration <= 0",
    }
    return (
        get_latest_lines(lines_df)
        .withColumn("known_lang", F.col("lang").isin(*languages))
        .groupBy("manifest_path", "audio_filepath")
        .agg(
            *(
                F.expr(f"count_if({cond}) AS {metric}")
                for metric, cond in conditions.items()
            )
        )
        .groupBy("manifest_path")
        .agg(
            *(F.expr(f"sum({metric}) AS {metric}") for metric in conditions),
            F.expr("sum(greatest(good_lines - 1, 0)) AS repeated_paths"),
        )
    )


def diff_manifest_versions(parsed_df: DataFrame) -> DataFrame:
    """Classify how each manifest's latest version changes every audio path seen in any version.

    ``status`` is ``deleted`` if the path is missing from the latest version, ``inserted`` if no
    earlier version contains it, and otherwise ``unchanged`` or ``updated`` relative to the most
    recent earlier version that does. If a path is repeated within a version, its last line is used.
    """
    window_sql = "PARTITION BY manifest_path, audio_filepath ORDER BY written_at DESC"
    entries_df = (
        parsed_df.where("problem IS NULL")
        .groupBy("manifest_path", "audio_filepath", "written_at")
        .agg(F.expr("max_by(struct(duration, text, lang), line_no) AS entry"))
        # Spark also applies rank limits before the shuffle, reducing skew from paths with many
        # versions.
        .selectExpr("*", f"row_number() OVER ({window_sql}) AS age")
        .where("age <= 2")
        .selectExpr("*", f"lead(entry) OVER ({window_sql}) AS earlier")
        .where("age = 1")
    )
    status_sql = """CASE WHEN written_at < latest THEN 'deleted' WHEN earlier IS NULL THEN 'inserted'
                     WHEN entry = earlier THEN 'unchanged' ELSE 'updated' END"""
    return (
        join_null_safe(
            entries_df, _get_latest_versions(parsed_df, "latest"), ["manifest_path"]
        )
        .selectExpr(
            "*",
            f"{status_sql} AS status",
            "IF(written_at = latest, entry, NULL) AS kept",
        )
        .select("manifest_path", "audio_filepath", "status", "kept.*")
    )
