"""Jobs that transcribe a corpus, store the predictions and report evaluation metrics."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uttermill.functions.numeric import valid_duration_or_null
from uttermill.functions.text import characters
from uttermill.operators.audio import (
    MISSING_AUDIO,
    join_file_results,
    select_referenced_audio,
)
from uttermill.operators.checkpoints import rank_checkpoints
from uttermill.operators.inference import ModelLoader, transcribe
from uttermill.operators.ordering import number_in_order, with_quantile_span
from uttermill.operators.profiling import word_counts
from uttermill.operators.scoring import (
    CHARACTERS,
    PREDICTION_KEYS,
    WORDS,
    score_rows,
    aggregate_errors,
)
from uttermill.settings import CHECKPOINTS_TO_KEEP, TRANSCRIPTION_BATCH_SIZE
from uttermill.sources import storage
from uttermill.sources.changelog import ChangeLog
from uttermill.sources.lines import write_line_files
from uttermill.sources.manifests import (
    MANIFEST_FIELDS,
    to_manifest_line,
    write_manifests,
)
from uttermill.sources.outputs import JobFolder
from uttermill.sources.tables import SCHEMAS

PREDICTIONS_FILE = "predictions_all.json"

_VERSION_KEYS = [*PREDICTION_KEYS, "written_at"]


class Evaluation(NamedTuple):
    """Scored predictions and their aggregate metrics."""

    predictions: DataFrame
    scores: DataFrame


def _transcribe_rows(
    df: DataFrame,
    audio: DataFrame | None,
    load_model: ModelLoader,
    batch_size: int,
    job_folder: JobFolder,
) -> DataFrame:
    """Add ``pred_text`` or a ``problem`` to every row.

    Inference runs once per file, even across restarts: results are persisted in ``hypotheses``.
    """

    def run_inference(pending_df: DataFrame) -> DataFrame:
        return transcribe(
            select_referenced_audio(pending_df, audio), load_model, batch_size
        )

    files_df = df.select("audio_filepath")
    return join_file_results(
        df,
        job_folder.table_in_blocks(
            "hypotheses", files_df, files_df.columns, run_inference
        ),
    )


def transcribe_corpus(
    manifest: DataFrame,
    audio: DataFrame | None,
    load_model: ModelLoader,
    output_dir: str,
    batch_size: int = TRANSCRIPTION_BATCH_SIZE,
    resume: bool = False,
) -> DataFrame:
    """Transcribe a corpus and write a ``manifest`` with ``pred_text``.

    Rows whose audio file is missing are dropped; unreadable files get a null ``pred_text``.
    """
    job_folder = JobFolder(manifest.sparkSession, output_dir, resume)
    utterances_df = manifest.select("utt_id", *MANIFEST_FIELDS)
    transcribed_df = _transcribe_rows(
        utterances_df, audio, load_model, batch_size, job_folder
    )
    with_audio_df = transcribed_df.where(f"NOT problem <=> '{MISSING_AUDIO}'").drop(
        "problem"
    )
    return write_manifests(with_audio_df, job_folder.path("manifest"))


def evaluate_model(
    manifest: DataFrame,
    audio: DataFrame | None,
    load_model: ModelLoader,
    output_dir: str,
    batch_size: int = TRANSCRIPTION_BATCH_SIZE,
    group_cols: Sequence[str] = ("dataset",),
    resume: bool = False,
) -> Evaluation:
    """Transcribe a manifest and return its predictions and ``scores`` grouped by ``group_cols``.

    Writes ``predictions_all.json`` in manifest order, with per-utterance error rates. Rows
    without readable audio are excluded from scoring and written to ``quarantine``.
    """
    job_folder = JobFolder(manifest.sparkSession, output_dir, resume)
    utterances_df = manifest.select(
        *dict.fromkeys(["utt_id", *group_cols, *MANIFEST_FIELDS])
    )
    transcribed_df = _transcribe_rows(
        utterances_df, audio, load_model, batch_size, job_folder
    )
    scored_df = job_folder.screen(
        score_rows(transcribed_df, WORDS, CHARACTERS), "utt_id", "audio_filepath"
    )
    line_col = to_manifest_line(["pred_text", "wer", "cer"]).alias("line")
    with storage.publishing(job_folder.path(PREDICTIONS_FILE)) as staging_path:
        lines_df = scored_df.select(
            "utt_id", F.lit(staging_path).alias("path"), line_col
        )
        write_line_files(number_in_order(lines_df, "line_index", count_as="line_count"))
        if not storage.exists(staging_path):
            storage.write_bytes(staging_path, b"")
    return Evaluation(
        scored_df,
        job_folder.table(
            "scores", aggregate_errors(scored_df, group_cols, WORDS, CHARACTERS)
        ),
    )


def explore_predictions(predictions: DataFrame, output_dir: str) -> DataFrame:
    """Write tables for exploring predictions and return the ``overview``, one row per model.

    ``predictions`` has columns ``model_id, utt_id, duration, text, pred_text``. Also writes
    ``utterances`` (reference, hypothesis and error rates) and a per-model ``vocabulary``.
    """
    job_folder = JobFolder(predictions.sparkSession, output_dir)
    scored_df = job_folder.table(
        "utterances", score_rows(predictions, WORDS, CHARACTERS)
    )
    vocabulary_df = job_folder.table("vocabulary", word_counts(scored_df, ["model_id"]))
    vocabulary_sizes_df = vocabulary_df.groupBy("model_id").agg(
        F.expr("count(*) AS vocabulary_size")
    )
    alphabet_sizes_df = (
        scored_df.select("model_id", F.explode(characters("text")).alias("letter"))
        .groupBy("model_id")
        .agg(F.expr("count(DISTINCT letter) AS alphabet_size"))
    )
    totals_df = (
        scored_df.withColumn("seconds", valid_duration_or_null())
        .groupBy("model_id")
        .agg(
            F.expr("count(*) AS utterances"),
            F.expr("nvl(sum(seconds), 0D) / 3600 AS hours"),
            F.expr("try_divide(sum(word_errors), sum(ref_words)) AS wer"),
            F.expr("try_divide(sum(char_errors), sum(ref_chars)) AS cer"),
            F.expr("count_if(word_errors = 0) AS exact_matches"),
        )
    )
    size_cols = ["vocabulary_size", "alphabet_size"]
    overview_df = (
        totals_df.join(vocabulary_sizes_df, "model_id", "left")
        .join(alphabet_sizes_df, "model_id", "left")
        .fillna(0, size_cols)
        .select(
            "model_id", "utterances", "hours", *size_cols, "wer", "cer", "exact_matches"
        )
    )
    return job_folder.table("overview", overview_df)


def select_best_checkpoints(
    checkpoints: DataFrame,
    predictions: DataFrame,
    validation: DataFrame,
    output_dir: str,
    top_k: int = CHECKPOINTS_TO_KEEP,
) -> DataFrame:
    """Write ``scores`` for all checkpoints with a ``keep`` flag, and return the flagged ones."""
    job_folder = JobFolder(checkpoints.sparkSession, output_dir)
    scores_df = job_folder.table(
        "scores", rank_checkpoints(checkpoints, predictions, validation, top_k)
    )
    return scores_df.where("keep").drop("keep")


class PredictionTable:
    """Versioned predictions, where the latest hypothesis per model and utterance is current.

    Merges append only new versions, so retries are idempotent and late-arriving rows never
    override newer predictions.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._versions = ChangeLog(spark, path, SCHEMAS["predictions"], _VERSION_KEYS)

    def merge(self, updates: DataFrame) -> None:
        """Deduplicate a batch of predictions and merge it atomically."""
        deduplicated_df = updates.groupBy(*_VERSION_KEYS).agg(
            F.expr("max(pred_text) AS pred_text")
        )
        self._versions.append(self._versions.unseen(deduplicated_df))

    def backfill(self, predictions: DataFrame, num_batches: int = 2) -> None:
        """Merge a backlog in evenly sized batches split by timestamp.

        The newest batch is merged first so that recent predictions are available soonest.
        """
        backlog_df = predictions.withColumn(
            "_moment", F.expr("unix_seconds(timestamp(written_at))")
        )
        backlog_df = with_quantile_span(backlog_df, "_moment", "_delivery", num_batches)
        for batch_index in reversed(range(num_batches)):
            self.merge(backlog_df.where(F.col("_delivery") == batch_index))

    def current(self) -> DataFrame:
        """Return the latest hypothesis per model and utterance, with a ``versions`` count."""
        return (
            self._versions.history()
            .groupBy(*PREDICTION_KEYS)
            .agg(
                F.expr("max_by(pred_text, written_at) AS pred_text"),
                F.expr("max(written_at) AS written_at"),
                F.expr("count(*) AS versions"),
            )
        )
