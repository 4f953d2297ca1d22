"""Jobs that load and validate incoming manifests and merge new versions into a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uttermill.cluster import materialize
from uttermill.operators import manifests
from uttermill.operators.filtering import dropped_counts, filter_duration
from uttermill.operators.manifests import (
    LINE_KEYS,
    deduplicate_lines,
    diff_manifest_versions,
)
from uttermill.settings import SHARD_LIMITS, DurationLimits
from uttermill.sources.changelog import ChangeLog
from uttermill.sources.manifests import BLANK, parse_lines
from uttermill.sources.outputs import JobFolder
from uttermill.sources.tables import SCHEMAS

_ENTRY_KEYS = ["manifest_path", "audio_filepath"]
_ENTRY_SCHEMA = "audio_filepath string, duration double, text string, lang string"


def _parse_manifest_lines(lines: DataFrame) -> DataFrame:
    """Parse manifest lines, retaining ``raw_line`` only for invalid ones."""
    raw_line_if_invalid = F.expr("IF(problem IS NULL, NULL, raw_line)")
    return parse_lines(lines).withColumn("raw_line", raw_line_if_invalid)


def load_manifests(lines: DataFrame, output_dir: str) -> DataFrame:
    """Return valid lines from all versions with their provenance, and quarantine invalid ones."""
    job_folder = JobFolder(lines.sparkSession, output_dir)
    parsed_df = _parse_manifest_lines(deduplicate_lines(lines)).where(
        f"NOT problem <=> '{BLANK}'"
    )
    return job_folder.quarantine(
        job_folder.table("lines", parsed_df), *LINE_KEYS, "raw_line"
    ).drop("raw_line")


def validate_manifests(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the validation ``report``, one row per manifest."""
    job_folder = JobFolder(lines.sparkSession, output_dir)
    return job_folder.table("report", manifests.validate_manifests(lines))


def filter_manifest(
    manifest: DataFrame, output_dir: str, limits: DurationLimits = SHARD_LIMITS
) -> DataFrame:
    """Return rows within the duration limits, and write ``dropped`` row counts by reason."""
    JobFolder(manifest.sparkSession, output_dir).table(
        "dropped", dropped_counts(manifest, limits)
    )
    return filter_duration(manifest, limits)


class CorpusTable:
    """A stored corpus in which each manifest's latest version replaces the older ones.

    Update batches may contain duplicate lines or partial versions, and may arrive out of order.
    Merges are incremental: they write only changed rows, for the manifests in the batch.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        line_schema = f"{SCHEMAS['manifest_lines']}, problem string"
        self._lines = ChangeLog(
            spark, f"{path}/lines", f"{line_schema}, {_ENTRY_SCHEMA}", LINE_KEYS
        )
        self._quarantine = ChangeLog(
            spark, f"{path}/quarantine", line_schema, LINE_KEYS
        )
        self._corpus = ChangeLog(
            spark,
            f"{path}/corpus",
            f"manifest_path string, {_ENTRY_SCHEMA}",
            _ENTRY_KEYS,
        )

    def merge(self, updates: DataFrame) -> None:
        """Idempotently apply the inserts, updates and deletes from a batch of manifest lines."""
        self._lines.append(
            _parse_manifest_lines(self._lines.unseen(deduplicate_lines(updates)))
        )
        affected_manifests_df = materialize(updates.select("manifest_path").distinct())
        lines_df = self._lines.history(matching=affected_manifests_df)
        self._quarantine.append(
            self._quarantine.unseen(lines_df.where(f"problem != '{BLANK}'"))
        )
        self._corpus.replace(
            diff_manifest_versions(lines_df).where("status != 'deleted'"),
            matching=affected_manifests_df,
        )

    def rows(self) -> DataFrame:
        """Return the current snapshot of the corpus."""
        return self._corpus.current()

    def changes(self) -> DataFrame:
        """Return every path ever listed in a manifest, with its ``status`` in the latest version."""
        return diff_manifest_versions(self._lines.history())

    def quarantine(self) -> DataFrame:
        """Return the invalid lines from all merged batches, with their rejection reason."""
        return self._quarantine.history()
