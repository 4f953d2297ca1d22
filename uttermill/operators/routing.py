"""Route source clips to their target manifests.

The registry maps each dataset, subset and ``stored_split`` to a logical ``split`` and a language.
One stored split may map to two logical splits. The language label on the clip itself is never
trusted.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uttermill.cluster import collect_bounded, create_local_df, repartition_small_input
from uttermill.functions.text import folder_name
from uttermill.operators.audio import SOURCE_KEYS
from uttermill.operators.joins import join_unskewed, join_null_safe

MANIFEST_KEYS = ["dataset", "split", "lang"]

Target = dict[str, str | None]

_TARGET_COLUMNS = (
    *SOURCE_KEYS,
    "split",
    "lang",
    "relative_dir",
    "audio_dir",
    "manifest_path",
    "quarantine_path",
)
_log = logging.getLogger(__name__)


def resolve_ingest_targets(
    registry: DataFrame,
    root: str,
    dataset: str | None = None,
    lang: str | None = None,
    split: str | None = None,
) -> list[Target]:
    """Return the registry entries that match the filters (all by default) with their output paths.

    The layout is ``<root>/<dataset>/<split>/<lang>_audio`` and ``<lang>_manifest.json``.
    """
    stem = F.concat_ws("/", *map(folder_name, ("dataset", "split", "lang_tag")))
    entries = registry.select(
        *SOURCE_KEYS, "split", F.col("lang_tag").alias("lang"), stem
    )
    filters = {
        k: v for k, v in zip(MANIFEST_KEYS, (dataset, split, lang)) if v is not None
    }
    targets = []
    for *key_values, stem in collect_bounded(entries, "registry entries"):
        paths = [
            f"{root}/{stem}_{suffix}"
            for suffix in ("audio", "manifest.json", "quarantine.json")
        ]
        target = dict(
            zip(_TARGET_COLUMNS, (*key_values, f"{stem}_audio", *paths), strict=True)
        )
        if filters.items() <= target.items():
            targets.append(target)
    if filters and not targets:
        raise ValueError(f"nothing is registered for {filters}")
    targets_per_source = Counter(
        tuple(target[key] for key in SOURCE_KEYS) for target in targets
    )
    for source in (source for source, count in targets_per_source.items() if count > 1):
        _log.warning("several manifests take the same clips: %s", source)
    return targets


def target_table(spark: SparkSession, targets: Sequence[Target]) -> DataFrame:
    return create_local_df(
        spark, targets, ", ".join(f"{name} string" for name in _TARGET_COLUMNS)
    )


def select_source_audio(clips: DataFrame, targets: Sequence[Target]) -> DataFrame:
    """Filter clips to the targets' datasets and splits, selecting the audio as ``wav_bytes``."""
    for key in ("dataset", "stored_split"):
        # These predicates are pushed down to the scan, which skips other datasets' files.
        clips = clips.where(
            F.col(key).isin(sorted({target[key] for target in targets}))
        )
    audio_df = clips.selectExpr(
        "clip_id", *SOURCE_KEYS, "text", "audio_filepath.bytes AS wav_bytes"
    )
    return repartition_small_input(audio_df)


def route_clips(clips: DataFrame, targets: Sequence[Target]) -> DataFrame:
    """Return one row per clip and matching target, with the embedded audio as ``wav_bytes``."""
    targets_df = F.broadcast(target_table(clips.sparkSession, targets))
    routed_df = join_null_safe(
        select_source_audio(clips, targets), targets_df, SOURCE_KEYS
    )
    return routed_df.drop("subset_name", "stored_split")


def attach_source_audio(
    rows: DataFrame, clips: DataFrame, targets: Sequence[Target]
) -> DataFrame:
    """Join ``wav_bytes`` to routed rows on ``clip_id`` without shuffling the audio."""
    audio_df = select_source_audio(clips, targets).select("clip_id", "wav_bytes")
    return join_unskewed(audio_df, rows, ["clip_id"])
