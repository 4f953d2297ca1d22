"""Read mixture files (YAML lists of weighted sources) and the manifests and shards they reference.

    - type: tarred
      manifest_filepath: /data/hi_tarred/sharded_manifests/manifest__OP_0..255_CL_.json
      tarred_audio_filepaths: /data/hi_tarred/audio__OP_0..255_CL_.tar
      weight: 0.8
      tags: {lang: hi}

An entry's optional ``name`` defaults to ``source_<position>``. Both path fields also accept lists
or nested lists of patterns. Equal-length lists are paired by position and may span several corpora.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import Any, NamedTuple

import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uttermill.cluster import collect_bounded, create_local_df
from uttermill.sources import storage
from uttermill.sources.manifests import read_manifests
from uttermill.sources.patterns import expand_paths, extract_shard_id, strip_shard_range
from uttermill.sources.tar_shards import select_archive_paths, expand_shard_ranges

_SOURCE_SCHEMA = (
    "dataset string, source_type string, manifest_filepath array<string>, "
    "tarred_audio_filepaths array<string>, weight double, tags map<string, string>"
)
_RANGE_SCHEMA = "dataset string, first_id bigint, manifest_filepath string, tarred_audio_filepaths string"
# Every corpus in a source numbers its shards from 0, so each gets a separate id range.
_SHARD_IDS_PER_CORPUS = 1 << 32


class _Corpus(NamedTuple):
    dataset: str
    first_id: int
    manifests: list[str]
    archives: list[str]


def read_mixture_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a mixture file as a DataFrame with one row per source. Weights default to 1."""
    entries = yaml.safe_load(storage.read_bytes(storage.resolve_path(spark, path)))
    if not isinstance(entries, list) or not all(
        isinstance(entry, dict) and _flatten_patterns(entry.get("manifest_filepath"))
        for entry in entries
    ):
        raise ValueError(
            f"{path} must be a list of sources that each have a manifest_filepath"
        )
    sources = [
        {
            "dataset": str(entry.get("name", f"source_{position}")),
            "source_type": "tarred" if entry.get("tarred_audio_filepaths") else "plain",
            "manifest_filepath": _flatten_patterns(entry["manifest_filepath"]),
            "tarred_audio_filepaths": _flatten_patterns(
                entry.get("tarred_audio_filepaths")
            ),
            "weight": float(entry.get("weight", 1.0)),
            "tags": {
                str(key): str(value) for key, value in (entry.get("tags") or {}).items()
            },
        }
        for position, entry in enumerate(entries)
    ]
    if len({source["dataset"] for source in sources}) < len(sources):
        raise ValueError(f"{path} uses a source name twice")
    weights = [source["weight"] for source in sources]
    if not all(weight >= 0 for weight in weights) or not sum(weights) > 0:
        raise ValueError(
            f"{path} needs weights that are not negative and have a positive sum"
        )
    return create_local_df(spark, sources, _SOURCE_SCHEMA)


def read_mixture_rows(mixture_df: DataFrame) -> DataFrame:
    """Read utterances from all source manifests, setting ``dataset`` to the source name.

    For tarred sources, ``shard_id`` comes from the record, falling back to the manifest filename.
    Rows without a duration are kept; the feeds' duration filters drop them downstream.
    """
    spark = mixture_df.sparkSession
    corpora = list(_group_by_corpus(mixture_df))
    manifests_by_corpus = {
        f"{index:09d}": corpus.manifests for index, corpus in enumerate(corpora)
    }
    utterances_df = read_manifests(spark, manifests_by_corpus, need_duration=False)
    corpus_index = F.col("dataset").cast("int")
    shard_offsets = F.lit(
        [corpus.first_id if corpus.archives else None for corpus in corpora]
    )
    shard_id = F.coalesce("shard_id", extract_shard_id("manifest_path"))
    return utterances_df.withColumns(
        {
            "dataset": F.lit([corpus.dataset for corpus in corpora])[corpus_index],
            "shard_id": shard_offsets[corpus_index] + shard_id,
        }
    )


def list_mixture_shards(mixture_df: DataFrame) -> DataFrame:
    """Expand each source's shard ranges and globs into ``tar_path, dataset, shard_id`` rows."""
    spark = mixture_df.sparkSession
    shard_ranges = []
    glob_dfs = []
    for dataset, first_id, _, patterns in _group_by_corpus(mixture_df):
        for pattern in patterns:
            if expand_paths(pattern) == [pattern]:
                df = select_archive_paths(spark.read.format("binaryFile").load(pattern))
                glob_dfs.append(
                    df.select("tar_path", F.lit(dataset), df.shard_id + first_id)
                )
            else:
                corpus_fields = {"dataset": dataset, "first_id": first_id}
                shard_ranges.append(
                    {**corpus_fields, "tarred_audio_filepaths": pattern}
                )
    shards_df = expand_shard_ranges(create_local_df(spark, shard_ranges, _RANGE_SCHEMA))
    shards_df = shards_df.selectExpr(
        "tar_path", "dataset", "first_id + shard_id AS shard_id"
    )
    return reduce(DataFrame.union, glob_dfs, shards_df)


def _flatten_patterns(patterns: Any) -> list[str]:
    if isinstance(patterns, list):
        return [pattern for item in patterns for pattern in _flatten_patterns(item)]
    return [str(patterns)] if patterns else []


def _group_by_corpus(df: DataFrame) -> Iterator[_Corpus]:
    """Group each source's manifest and archive patterns by corpus."""
    for source in sorted(
        collect_bounded(df, "mixture sources"), key=lambda row: row.dataset
    ):
        manifests = _flatten_patterns(source.manifest_filepath)
        archives = _flatten_patterns(source.tarred_audio_filepaths)
        if len(manifests) != len(archives):
            yield _Corpus(source.dataset, 0, manifests, archives)
            continue
        pairs_by_corpus = defaultdict(list)
        for manifest, archive in zip(manifests, archives):
            pairs_by_corpus[strip_shard_range(archive)].append((manifest, archive))
        for index, pairs in enumerate(pairs_by_corpus.values()):
            yield _Corpus(
                source.dataset, index * _SHARD_IDS_PER_CORPUS, *map(list, zip(*pairs))
            )
