"""Build a mixture config from sharded corpora, with one weighted source per language."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import yaml
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from uttermill.cluster import collect_bounded, create_local_df
from uttermill.functions.numeric import valid_duration_or_null
from uttermill.functions.text import decode_folder_name
from uttermill.operators.ordering import explode_range
from uttermill.operators.routing import MANIFEST_KEYS
from uttermill.operators.sharding import NOT_SHARDED
from uttermill.settings import LANGUAGE_WEIGHTS
from uttermill.sources import storage
from uttermill.sources.manifests import read_manifests
from uttermill.sources.mixtures import read_mixture_file
from uttermill.sources.outputs import JobFolder
from uttermill.sources.patterns import path_of_shard, range_bounds, format_shard_range
from uttermill.sources.tar_shards import (
    ARCHIVE_NAME,
    SHARD_MANIFEST_FOLDER,
    SHARD_MANIFEST_NAME,
    corpus_folder,
    write_shard_manifests,
)

MIXTURE_FILE = "mixture.yaml"

_PATTERN_TOTALS_SCHEMA = (
    "lang string, dataset string, first_shard bigint, last_shard bigint, manifest_pattern string, "
    "tar_pattern string, utterances bigint, seconds double, weight double"
)


def assemble_mixture(
    manifest: DataFrame,
    output_dir: str,
    weights: Mapping[str, float] = LANGUAGE_WEIGHTS,
) -> DataFrame:
    """Write shard manifests under ``<dataset>/<split>/<lang>_tarred``, and ``mixture.yaml``.

    A source lists one pair of range patterns for every unbroken run of shards, so no pattern names
    a missing file. Rows without a shard or of another language are listed in ``quarantine``.
    Returns what each pattern reaches when the mixture is loaded, with paths relative to the folder.
    """
    spark = manifest.sparkSession
    folder = JobFolder(spark, output_dir)
    has_weight = F.coalesce(F.col("lang").isin(list(weights)), F.lit(False))
    problem = F.when(~has_weight, "no_weight").when(
        F.expr("nvl(shard_id, -1) < 0"), NOT_SHARDED
    )
    checked = manifest.withColumn("problem", problem)
    valid_rows = checked.where("problem IS NULL")
    staging_dir = folder.workspace("manifests")
    write_shard_manifests(valid_rows, staging_dir, MANIFEST_KEYS)

    ranges = sorted(
        collect_bounded(_find_contiguous_shard_ranges(valid_rows), "runs of shards")
    )
    for corpus in {row.corpus for row in ranges}:
        manifest_dir = f"{corpus}/{SHARD_MANIFEST_FOLDER}"
        storage.publish(f"{staging_dir}/{manifest_dir}", folder.path(manifest_dir))
    sources = [
        _build_source_config(folder.root, lang_ranges, lang, weight)
        for lang, weight in weights.items()
        if (lang_ranges := [row for row in ranges if row.lang == lang])
    ]
    content = yaml.safe_dump(sources, allow_unicode=True, sort_keys=False)
    storage.write_bytes(folder.path(MIXTURE_FILE), content.encode())
    folder.quarantine(checked, "utt_id", "dataset", "lang", "shard_id")
    if not sources:
        return create_local_df(spark, [], _PATTERN_TOTALS_SCHEMA)
    return _compute_pattern_totals(
        read_mixture_file(spark, folder.path(MIXTURE_FILE)), folder.root
    )


def _find_contiguous_shard_ranges(rows: DataFrame) -> DataFrame:
    """Find the contiguous shard id ranges of each corpus.

    Uses gaps and islands: ``shard_id - row_number()`` is constant within a contiguous range.
    """
    shards = rows.select(
        "lang", corpus_folder(MANIFEST_KEYS).alias("corpus"), "shard_id"
    )
    range_key = (
        "shard_id - row_number() OVER (PARTITION BY corpus ORDER BY shard_id) AS run"
    )
    ranges = (
        shards.distinct().selectExpr("*", range_key).groupBy("lang", "corpus", "run")
    )
    return ranges.agg(
        F.expr("min(shard_id) AS first_shard"), F.expr("count(*) AS shards")
    )


def _build_source_config(
    root: str, ranges: Sequence[Row], lang: str, weight: float
) -> dict:
    def build_patterns(template: str) -> list[str]:
        files = (
            template.format(format_shard_range(row.shards, row.first_shard))
            for row in ranges
        )
        return [f"{root}/{row.corpus}/{file}" for row, file in zip(ranges, files)]

    return {
        "type": "tarred",
        "manifest_filepath": list(
            map(storage.literal_path, build_patterns(SHARD_MANIFEST_NAME))
        ),
        "tarred_audio_filepaths": build_patterns(ARCHIVE_NAME),
        "weight": weight,
        "tags": {"lang": lang},
    }


def _compute_pattern_totals(mixture: DataFrame, root: str) -> DataFrame:
    """Compute the utterance count and total duration for each manifest pattern in a mixture."""
    sources = collect_bounded(mixture, "mixture sources")
    manifests = {source.dataset: source.manifest_filepath for source in sources}
    rows = read_manifests(mixture.sparkSession, manifests, need_duration=False)
    file_totals = rows.groupBy("manifest_path").agg(
        F.expr("count(*) AS utterances"),
        F.sum(valid_duration_or_null()).alias("seconds"),
    )
    patterns = (
        mixture.selectExpr(
            "tags['lang'] AS lang",
            f"weight / {sum(source.weight for source in sources)!r}D AS weight",
            "inline(arrays_zip(manifest_filepath, tarred_audio_filepaths)) AS (escaped, archives)",
        )
        .withColumn("manifests", F.regexp_replace("escaped", r"\\(.)", "$1"))
        .withColumns(range_bounds("manifests"))
    )
    pattern_shards = explode_range(patterns, "first_shard", "last_shard", "shard_id")

    def strip_root(column: str) -> Column:
        return F.substr(column, F.lit(len(root) + 2))

    return (
        pattern_shards.withColumn("manifest_path", path_of_shard("manifests"))
        .join(file_totals, "manifest_path")
        .groupBy(*patterns.columns)
        .agg(
            F.expr("sum(utterances) AS utterances"),
            F.expr("nvl(sum(seconds), 0D) AS seconds"),
        )
        .select(
            "lang",
            decode_folder_name(
                F.substring_index(strip_root("manifests"), "/", 1)
            ).alias("dataset"),
            "first_shard",
            "last_shard",
            strip_root("manifests").alias("manifest_pattern"),
            strip_root("archives").alias("tar_pattern"),
            "utterances",
            "seconds",
            "weight",
        )
    )
