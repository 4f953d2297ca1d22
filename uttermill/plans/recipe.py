"""A resumable end-to-end data preparation job, from source datasets to batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uttermill.cluster import materialize
from uttermill.functions.decoders import Decoder
from uttermill.operators import batching
from uttermill.operators.audio import SOURCE_KEYS
from uttermill.operators.joins import join_null_safe
from uttermill.operators.mixing import concat_corpora
from uttermill.operators.routing import (
    MANIFEST_KEYS,
    Target,
    resolve_ingest_targets,
    target_table,
)
from uttermill.plans.buckets import (
    SETTINGS_FILE,
    derive_bucket_settings,
    read_bucket_plan,
)
from uttermill.plans.ingest import prepare_corpus
from uttermill.plans.sharding import build_tarred_corpus
from uttermill.plans.tokenizers import train_tokenizers
from uttermill.settings import (
    NUM_BUCKETS,
    NEW_LANGUAGE,
    NEW_VOCABULARY_SIZE,
    SEED,
    SHARD_LIMITS,
    NUM_SHARDS,
    VALIDATION_BATCH_SIZE,
    DurationLimits,
)
from uttermill.sources import storage
from uttermill.sources.manifests import read_manifests
from uttermill.sources.outputs import JobFolder

_COUNT_COLUMNS = ("clips", "quarantined", "manifest_rows", "sharded", "batched")


def run_data_recipe(
    clips: DataFrame,
    registry: DataFrame,
    output_dir: str,
    shards: int = NUM_SHARDS,
    limits: DurationLimits = SHARD_LIMITS,
    buckets: int = NUM_BUCKETS,
    languages: Sequence[str] = (NEW_LANGUAGE,),
    vocab_size: int = NEW_VOCABULARY_SIZE,
    seed: int = SEED,
    resume: bool = True,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Ingest, shard, bucket, train tokenizers for ``languages``, and batch.

    Each stage reads the saved upstream output, and a restart skips completed stages; disable
    ``resume`` when the sources have changed. Returns each stage's row count per registry entry, to
    show where rows were dropped. ``decoder`` adds support for formats other than WAV.
    """
    spark = clips.sparkSession
    settings = dict(
        shards=shards,
        limits=limits,
        buckets=buckets,
        languages=tuple(languages),
        vocab_size=vocab_size,
        seed=seed,
    )
    folder = JobFolder(spark, output_dir, resume, settings)
    targets = resolve_ingest_targets(registry, folder.path("dataset"))
    if not targets:
        raise ValueError("the registry is empty")

    def run_stage(name: str, job: Callable[[str], object]) -> None:
        def run_job() -> None:
            job(folder.path(name))

        folder.stage(name, run_job)

    def build_shards() -> DataFrame:
        target_dir = folder.path("tarred")
        return build_tarred_corpus(
            train, None, target_dir, shards, limits, MANIFEST_KEYS, seed
        )

    def build_train_batches() -> DataFrame:
        plan = read_bucket_plan(spark, folder.path("buckets", SETTINGS_FILE))
        rows = sharded.select(
            "utt_id", *MANIFEST_KEYS, "shard_id", "member", "duration"
        )
        batched = materialize(batching.bucketed_batches(rows, plan, seed=seed))
        return batching.assign_batches_to_trainers(
            batching.renumber_batches(batched, seed)
        )

    def build_validation_batches() -> DataFrame:
        held_out = utterances.where("split != 'train'")
        return batching.ordered_batches(held_out, VALIDATION_BATCH_SIZE, MANIFEST_KEYS)

    run_stage(
        "dataset", lambda path: prepare_corpus(clips, registry, path, decoder=decoder)
    )
    utterances = folder.table(
        "utterances", lambda: _read_ingested_utterances(spark, targets)
    )
    train = utterances.where("split = 'train'")
    sharded = folder.table("sharded", build_shards)
    run_stage(
        "buckets",
        lambda path: derive_bucket_settings(sharded, path, buckets, limits=limits),
    )
    run_stage(
        "tokenizers", lambda path: train_tokenizers(train, path, languages, vocab_size)
    )
    batched = concat_corpora(
        folder.table("train_batches", build_train_batches),
        folder.table("validation_batches", build_validation_batches),
    )
    return _reconcile_counts(clips, targets, utterances, sharded, batched)


def _read_ingested_utterances(spark: SparkSession, targets: list[Target]) -> DataFrame:
    """Read the ingested manifests and add the keys of each file's registry entry to its rows."""
    paths = {
        t["manifest_path"]: storage.literal_path(t["manifest_path"]) for t in targets
    }
    rows = read_manifests(spark, paths).selectExpr(
        "utt_id", "dataset AS manifest_path", "audio_filepath", "duration", "text"
    )
    target_lookup = target_table(spark, targets).select("manifest_path", *MANIFEST_KEYS)
    return rows.join(F.broadcast(target_lookup), "manifest_path").drop("manifest_path")


def _reconcile_counts(
    clips: DataFrame,
    targets: list[Target],
    utterances: DataFrame,
    sharded: DataFrame,
    batched: DataFrame,
) -> DataFrame:
    spark = clips.sparkSession
    source_counts = clips.groupBy(*SOURCE_KEYS).agg(F.expr("count(*) AS clips"))
    input_counts = join_null_safe(
        target_table(spark, targets), source_counts, SOURCE_KEYS, "left"
    )
    quarantined = spark.read.schema(
        ", ".join(f"{key} string" for key in MANIFEST_KEYS)
    ).json([storage.literal_path(target["quarantine_path"]) for target in targets])
    stage_counts = concat_corpora(
        input_counts.select(*MANIFEST_KEYS, "clips"),
        quarantined.selectExpr(*MANIFEST_KEYS, "1L AS quarantined"),
        utterances.selectExpr(*MANIFEST_KEYS, "1L AS manifest_rows"),
        sharded.selectExpr(*MANIFEST_KEYS, "1L AS sharded"),
        batched.selectExpr(*MANIFEST_KEYS, "1L AS batched", "duration"),
    )
    return stage_counts.groupBy(*MANIFEST_KEYS).agg(
        *(F.expr(f"nvl(sum({name}), 0) AS {name}") for name in _COUNT_COLUMNS),
        F.expr("nvl(sum(duration), 0D) AS batched_seconds"),
    )
