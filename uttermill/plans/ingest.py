"""Ingest datasets with embedded audio into numbered WAV files and manifests."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uttermill.cluster import materialize
from uttermill.functions.decoders import Decoder
from uttermill.functions.wav import UnreadableAudioError
from uttermill.operators.ordering import index_utterances
from uttermill.operators.routing import (
    MANIFEST_KEYS,
    Target,
    attach_source_audio,
    resolve_ingest_targets,
    route_clips,
    target_table,
)
from uttermill.sources import storage, task_files
from uttermill.sources.audio_files import compute_durations, write_audio_files
from uttermill.sources.lines import write_line_files
from uttermill.sources.manifests import to_json_line, to_manifest_line

_OWNERSHIP_MARKER = ".uttermill"
# Outputs are published in reverse order, so the manifest is published last.
_OUTPUT_PATH_KEYS = ("manifest_path", "quarantine_path", "audio_dir")


def prepare_corpus(
    clips: DataFrame,
    registry: DataFrame,
    output_dir: str,
    dataset: str | None = None,
    lang: str | None = None,
    split: str | None = None,
    audio_dir: str | None = None,
    manifest_path: str | None = None,
    strict: bool = False,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Write a 16-bit WAV per readable clip and a manifest per dataset, split and language.

    ``dataset``, ``lang`` and ``split`` select registry entries. If exactly one is selected,
    ``audio_dir`` and ``manifest_path`` override its output paths. Nothing is resampled, downmixed
    or filtered, and text is copied verbatim. Unreadable clips are listed with the failure reason in
    ``<lang>_quarantine.json``, or fail the job if ``strict``. ``decoder`` enables other formats.

    Files are numbered consecutively, so each index depends on which earlier clips are readable. A
    first pass therefore reads the headers, and a second writes the files to a per-run staging
    directory. Audio is never shuffled. Outputs are published only once all are complete, so a
    failed rerun leaves the previous corpus intact and a successful one leaves no stale files.
    """
    spark = clips.sparkSession
    targets = resolve_ingest_targets(
        registry, storage.resolve_path(spark, output_dir), dataset, lang, split
    )
    if (audio_dir or manifest_path) and len(targets) != 1:
        raise ValueError(
            "audio_dir and manifest_path need a single dataset, language and split"
        )
    if audio_dir:
        targets[0]["audio_dir"] = _check_folder_ownership(
            storage.resolve_path(spark, audio_dir)
        )
    if manifest_path:
        targets[0]["manifest_path"] = storage.resolve_path(spark, manifest_path)

    routed_df = route_clips(clips, targets).select(
        *MANIFEST_KEYS, "clip_id", "text", "wav_bytes"
    )
    probed_df = materialize(compute_durations(routed_df, decoder))
    if strict and (invalid_row := probed_df.where("problem IS NOT NULL").first()):
        raise UnreadableAudioError(
            f"clip {invalid_row.clip_id} of {invalid_row.dataset}: {invalid_row.problem}"
        )

    flagged_df = probed_df.selectExpr("*", "problem IS NULL AS readable")
    audio_dirs_df = target_table(spark, targets).select(
        *MANIFEST_KEYS, "relative_dir", "audio_dir"
    )
    indexed_df = (
        materialize(
            index_utterances(
                flagged_df, "clip_id", [*MANIFEST_KEYS, "readable"], "line_count"
            )
        )
        .join(F.broadcast(audio_dirs_df), MANIFEST_KEYS)
        .selectExpr(
            "* EXCEPT (audio_dir)", "audio_dir || '/' || file_name AS audio_filepath"
        )
    )
    with ExitStack() as stack:
        staged_targets = [
            target
            | {
                key: stack.enter_context(storage.publishing(target[key]))
                for key in _OUTPUT_PATH_KEYS
            }
            for target in targets
        ]
        staging_paths_df = target_table(spark, staged_targets).select(
            *MANIFEST_KEYS, *_OUTPUT_PATH_KEYS
        )
        output_df = indexed_df.join(F.broadcast(staging_paths_df), MANIFEST_KEYS)
        _write_audio(output_df, clips, staged_targets, decoder)
        _write_manifests(output_df, staged_targets)
        # Archive old manifests first so readers never see them alongside the new audio.
        for target in targets:
            storage.archive_existing_output(target["manifest_path"])
    return indexed_df.where("readable").selectExpr(
        *MANIFEST_KEYS,
        "clip_id",
        "relative_dir || '/' || file_name AS relative_path",
        "duration",
        "text",
    )


def _check_folder_ownership(folder: str) -> str:
    """Reject a non-empty folder without the ownership marker, since a rerun would archive it."""
    if not storage.exists(f"{folder}/{_OWNERSHIP_MARKER}") and storage.list_names(
        folder
    ):
        raise FileExistsError(f"{folder} is not empty and was not written by this job")
    return folder


def _write_audio(
    indexed_df: DataFrame,
    clips: DataFrame,
    targets: list[Target],
    decoder: Decoder | None,
) -> None:
    for target in targets:
        task_files.write_bytes(f"{target['audio_dir']}/{_OWNERSHIP_MARKER}", b"")
    path_expr = "audio_dir || '/' || file_name AS audio_filepath"
    readable_df = indexed_df.where("readable").selectExpr("clip_id", path_expr)
    files_df = attach_source_audio(readable_df, clips, targets)
    results_df = write_audio_files(files_df, decoder, task_files.write_staged)
    if results_df.where("problem IS NOT NULL").count():
        raise RuntimeError("the source clips changed while they were being written")


def _write_manifests(indexed_df: DataFrame, targets: list[Target]) -> None:
    quarantine_line = to_json_line(*MANIFEST_KEYS, "clip_id", "problem")
    line_col = F.when(F.col("readable"), to_manifest_line()).otherwise(quarantine_line)
    path_col = F.expr("IF(readable, manifest_path, quarantine_path) AS path")
    index_col = F.expr("row_index AS line_index")
    write_line_files(
        indexed_df.select(path_col, index_col, "line_count", line_col.alias("line"))
    )
    for target in targets:
        for key in ("manifest_path", "quarantine_path"):
            if not storage.exists(target[key]):
                storage.write_bytes(target[key], b"")
