"""Pack corpora into tar shards, reshard them, and unpack them into tables.

Shards are staged in the run's workspace and published when all are complete, so a failed rerun
leaves the existing shards in place. With ``resume``, a job skips shards it has already written.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uttermill.cluster import collect_bounded, create_local_df
from uttermill.functions.arrow_rows import ChainedStep
from uttermill.functions.decoders import Decoder, parse_clip
from uttermill.operators.audio import (
    attach_audio,
    join_file_results,
    present_files,
    probe_audio,
    with_digest,
)
from uttermill.operators.filtering import duration_problem
from uttermill.operators.joins import join_manifest
from uttermill.operators.routing import (
    MANIFEST_KEYS,
    attach_source_audio,
    resolve_ingest_targets,
    route_clips,
)
from uttermill.operators.sharding import (
    MEMBER_KEYS,
    SHARD_KEYS,
    assign_shards,
    attach_members,
    match_members,
    select_sharded_rows,
)
from uttermill.settings import SEED, SHARD_LIMITS, NUM_SHARDS, DurationLimits
from uttermill.sources import storage
from uttermill.sources.audio_files import compute_durations
from uttermill.sources.lines import write_line_files
from uttermill.sources.manifests import to_manifest_line
from uttermill.sources.outputs import JobFolder
from uttermill.sources.tar_shards import (
    ARCHIVE_NAME,
    COMBINED_MANIFEST_NAME,
    corpus_folder,
    read_tar_shards,
    unpack_shards,
    find_missing_shards,
    with_shard_patterns,
    write_tar_shards,
)

_PASSTHROUGH_COLUMNS = ["utt_id", "duration", "text", "lang"]
_PASSTHROUGH_SCHEMA = "utt_id bigint, duration double, text string, lang string"
_MEMBER_NAME_SQL = "concat(utt_id, '.wav')"


def build_tarred_corpus(
    manifest: DataFrame,
    audio: DataFrame | None,
    target_dir: str,
    shards: int = NUM_SHARDS,
    limits: DurationLimits = SHARD_LIMITS,
    by: Sequence[str] = ("dataset",),
    seed: int = SEED,
    resume: bool = False,
) -> DataFrame:
    """Filter, shuffle and pack each ``by`` group into ``<target_dir>/<group>_tarred``.

    If ``by`` is empty, shards are written directly to ``target_dir``. Audio is copied without
    decoding from the ``audio`` table, or from individual files if it is None. Rows rejected for
    their duration or for missing audio are listed in ``quarantine``. Returns the packed rows as
    read back from the shards.
    """
    settings = dict(shards=shards, limits=limits, by=tuple(by), seed=seed)
    folder = JobFolder(manifest.sparkSession, target_dir, resume, settings)
    rows = manifest.select(
        *dict.fromkeys([*by, *_PASSTHROUGH_COLUMNS, "audio_filepath"])
    )
    files = present_files(rows, audio).selectExpr("*", "string(NULL) AS problem")
    problem = F.coalesce(duration_problem(limits), "problem")
    joined = join_file_results(rows, files)
    checked = folder.interim("checked", joined.withColumn("problem", problem))

    def add_audio(planned: DataFrame) -> DataFrame:
        if audio is None:
            return planned.withColumnRenamed("audio_filepath", "source_path")
        return attach_audio(planned, audio)

    assigned = assign_shards(checked.where("problem IS NULL"), shards, by, seed)
    corpora = _pack_shards(assigned, add_audio, folder, shards, by)
    folder.quarantine(checked, "utt_id", *by, "audio_filepath")
    return read_tar_shards(corpora, _PASSTHROUGH_SCHEMA, audio=False)


def reshard_tarred_corpus(
    archives: DataFrame,
    manifest: DataFrame,
    target_dir: str,
    shards: int = 2 * NUM_SHARDS,
    limits: DurationLimits = SHARD_LIMITS,
    seed: int = SEED,
    resume: bool = False,
) -> DataFrame:
    """Reshuffle each dataset's archives into new shards in a separate folder.

    Corrupt archives and all excluded members and rows are listed in ``quarantine``.
    """
    settings = dict(shards=shards, limits=limits, seed=seed)
    folder = JobFolder(manifest.sparkSession, target_dir, resume, settings)
    rows = manifest.select(*SHARD_KEYS, "audio_filepath", *_PASSTHROUGH_COLUMNS)
    checked = folder.interim("checked", lambda: match_members(archives, rows, limits))
    valid_rows = checked.where("problem IS NULL").withColumnRenamed(
        "shard_id", "old_shard_id"
    )
    assigned = assign_shards(valid_rows, shards, seed=seed, generation=1)
    add_audio = partial(attach_members, shards=archives)
    corpora = _pack_shards(
        assigned, add_audio, folder, shards, ["dataset"], ["old_shard_id"]
    )
    folder.quarantine(checked, *MEMBER_KEYS, "tar_path", "utt_id")
    return read_tar_shards(
        corpora, f"{_PASSTHROUGH_SCHEMA}, old_shard_id bigint", audio=False
    )


def pack_source_clips(
    clips: DataFrame,
    registry: DataFrame,
    target_dir: str,
    decoder: Decoder | None = None,
    shards: int = NUM_SHARDS,
    limits: DurationLimits = SHARD_LIMITS,
    seed: int = SEED,
    resume: bool = False,
) -> DataFrame:
    """Pack the training clips of source datasets into ``<dataset>/train/<lang>_tarred``.

    No individual audio files are written. Members are 16-bit WAV files; ``decoder`` adds support
    for other source formats, which stay compressed during the shuffle. Undecodable clips and those
    outside ``limits`` are listed in ``quarantine``. Returns the clips and their formats as read
    back from the shards.
    """
    settings = dict(shards=shards, limits=limits, seed=seed)
    folder = JobFolder(clips.sparkSession, target_dir, resume, settings)
    targets = [
        t
        for t in resolve_ingest_targets(registry, folder.root)
        if t["split"] == "train"
    ]
    routed = route_clips(clips, targets).select(
        *MANIFEST_KEYS, "clip_id", "text", "wav_bytes"
    )
    problem = F.coalesce("problem", duration_problem(limits))
    with_durations = compute_durations(routed, decoder)
    checked = folder.interim("checked", with_durations.withColumn("problem", problem))

    def to_wav(content: bytes) -> bytes:
        return parse_clip(content, decoder).as_pcm16()

    valid_rows = checked.where("problem IS NULL").selectExpr("*", "clip_id AS utt_id")
    assigned = assign_shards(valid_rows, shards, MANIFEST_KEYS, seed)
    add_audio = partial(attach_source_audio, clips=clips, targets=targets)
    corpora = _pack_shards(
        assigned, add_audio, folder, shards, MANIFEST_KEYS, convert=to_wav
    )
    folder.quarantine(checked, *MANIFEST_KEYS, "clip_id")
    packed = probe_audio(
        read_tar_shards(corpora, "utt_id bigint, duration double, text string")
    )
    return packed.withColumnRenamed("utt_id", "clip_id").drop("problem")


def _pack_shards(
    assigned: DataFrame,
    add_audio: Callable[[DataFrame], DataFrame],
    folder: JobFolder,
    shards: int,
    by: Sequence[str],
    extra_fields: Sequence[str] = (),
    convert: Callable[[bytes], bytes] | None = None,
) -> DataFrame:
    """Attach audio to shard-assigned rows with ``add_audio``, then write and publish the shards.

    Returns each corpus with the range patterns of its shards.
    """
    spark = folder.spark
    workspace = folder.workspace("shards")
    plan_columns = {
        "corpus": corpus_folder(by),
        "shard_id": F.col("new_shard_id").cast("bigint"),
        "line": to_manifest_line(
            ["new_shard_id AS shard_id", "utt_id", *extra_fields], _MEMBER_NAME_SQL
        ),
    }
    planned = folder.interim(
        "plan", assigned.withColumns(plan_columns).drop("text", "problem")
    )
    planned = planned.withColumn(
        "shard_dir", F.concat(F.lit(f"{workspace}/"), "corpus")
    )
    groups = planned.where("turn = 0").select(*by, "corpus", "shard_dir")
    corpora = [row.asDict() for row in collect_bounded(groups, "corpora")]
    staging_dirs = [corpus["shard_dir"] for corpus in corpora]

    def write_shards() -> None:
        missing_shards = find_missing_shards(spark, staging_dirs, shards)
        pending_rows = planned.join(missing_shards, ["shard_dir", "shard_id"])
        clips = add_audio(pending_rows).withColumn("member", F.expr(_MEMBER_NAME_SQL))
        if write_tar_shards(clips, missing_shards, convert) != pending_rows.count():
            raise RuntimeError(
                f"the audio changed while it was being packed into {folder.root}"
            )
        path = f"shard_dir || '/{COMBINED_MANIFEST_NAME}' AS path"
        lines = planned.selectExpr(
            path, "turn AS line_index", "group_rows AS line_count", "line"
        )
        write_line_files(lines)

    folder.stage("shards", write_shards)
    for corpus, staging_dir in zip(corpora, staging_dirs):
        corpus["shard_dir"] = folder.path(corpus["corpus"]) if by else folder.root
        if not storage.exists(f"{staging_dir}/{COMBINED_MANIFEST_NAME}"):
            continue
        if by:
            storage.publish(staging_dir, corpus["shard_dir"])
        else:
            _publish_files(staging_dir, folder.root, shards)
    return with_shard_patterns(
        create_local_df(spark, corpora, groups.schema), shards
    ).drop("corpus", "shard_dir")


def _publish_files(staging_dir: str, target_dir: str, shards: int) -> None:
    """Move a staged corpus into a folder that also contains other files.

    The old combined manifest is archived first and the new one is published last, so its presence
    marks a complete corpus.
    """
    storage.archive_existing_output(f"{target_dir}/{COMBINED_MANIFEST_NAME}")
    for name in storage.list_names(target_dir):
        shard_match = re.fullmatch(ARCHIVE_NAME.format("([0-9]+)"), name)
        if shard_match and int(shard_match[1]) >= shards:
            storage.archive_existing_output(f"{target_dir}/{name}")
    for name in sorted(
        storage.list_names(staging_dir), key=lambda n: n == COMBINED_MANIFEST_NAME
    ):
        storage.publish(f"{staging_dir}/{name}", f"{target_dir}/{name}")


def unpack_tarred_corpus(
    archives: DataFrame, manifest: DataFrame, output_dir: str
) -> DataFrame:
    """Write every tar member, with its audio and matching manifest rows, to the ``clips`` table.

    A corrupt archive yields the members before the corruption, and is listed in ``quarantine``.
    """
    folder = JobFolder(manifest.sparkSession, output_dir)

    def unpack(shards: DataFrame, then: ChainedStep | None = None) -> DataFrame:
        members = unpack_shards(shards, then=then)
        return with_digest(members.where("member IS NOT NULL OR problem IS NOT NULL"))

    manifest_rows = select_sharded_rows(manifest, archives).selectExpr(
        *MEMBER_KEYS, "utt_id", "nanvl(duration, NULL) AS duration", "text", "lang"
    )
    clips = join_manifest(archives, manifest_rows, MEMBER_KEYS, "left", unpack)
    return folder.quarantine(
        folder.table("clips", clips, wide=True), *SHARD_KEYS, "tar_path"
    )
