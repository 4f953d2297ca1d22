"""Run pipeline steps on files, or a predefined query on a directory of tables."""

from __future__ import annotations

import argparse
import pkgutil
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uttermill import settings
from uttermill.cluster import create_local_df
from uttermill.functions.decoders import decode_with_soundfile
from uttermill.plans import (
    buckets,
    evaluation,
    export,
    feeds,
    ingest,
    sharding,
    tokenizers,
)
from uttermill.plans.tokenizers import load_tokenizer
from uttermill.session import build_session
from uttermill.settings import DurationLimits, FeedSettings
from uttermill.sources.manifests import read_manifests
from uttermill.sources.mixtures import (
    list_mixture_shards,
    read_mixture_file,
    read_mixture_rows,
)
from uttermill.sources.speech_datasets import read_speech_dataset
from uttermill.sources.tables import SCHEMAS

Arguments = argparse.Namespace
Option = tuple[str, dict[str, Any]]
Command = Callable[[SparkSession, Arguments], DataFrame]

_COMMANDS: dict[Command, Sequence[Option]] = {}


def _register_command(*options: Option) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[handler] = options
        return handler

    return register


def _required_option(flag: str, help_text: str, **kwargs: Any) -> Option:
    return flag, {"required": True, "help": help_text, **kwargs}


def _numeric_option(flag: str, default: float, help_text: str) -> Option:
    return flag, {
        "type": type(default),
        "default": default,
        "help": f"{help_text} (default {default})",
    }


def _duration_options(limits: DurationLimits) -> tuple[Option, Option]:
    return (
        _numeric_option(
            "--min-duration", limits.shortest, "shortest clip to keep, in seconds"
        ),
        _numeric_option(
            "--max-duration", limits.longest, "longest clip to keep, in seconds"
        ),
    )


def _limits(args: Arguments) -> DurationLimits:
    return DurationLimits(args.min_duration, args.max_duration)


_OUTPUT_OPTION = _required_option("--output-dir", "folder to write to")
_MANIFEST_OPTION = _required_option(
    "--manifest", "manifest files, wildcards or shard ranges", nargs="+"
)
_MIXTURE_OPTION = _required_option("--mixture", "YAML list of weighted sources")
_SEED_OPTION = _numeric_option("--seed", settings.SEED, "seed of all random choices")
_EPOCH_OPTION = _numeric_option("--epoch", 0, "each epoch has another order")
_TRAINERS_OPTION = _numeric_option(
    "--trainers", settings.NUM_TRAINERS, "training processes to feed"
)
_BATCH_SIZE_OPTION = _numeric_option(
    "--batch-size", settings.TRAINING_BATCH_SIZE, "clips per batch"
)
_RESUME_OPTION = (
    "--resume",
    {"action": "store_true", "help": "keep what a stopped run had finished"},
)
_FEED_OPTIONS = (
    _OUTPUT_OPTION,
    *_duration_options(settings.TRAINING_LIMITS),
    _SEED_OPTION,
    _RESUME_OPTION,
)
_WEIGHTED_FEED_OPTIONS = (
    _MIXTURE_OPTION,
    *_FEED_OPTIONS,
    _TRAINERS_OPTION,
    (
        "--buckets",
        {"help": "the buckets.json that size-batches wrote (default: built in)"},
    ),
    _numeric_option("--passes", 1.0, "draws per row of the mixture"),
    _numeric_option(
        "--steps-per-epoch", settings.STEPS_PER_EPOCH, "steps between validations"
    ),
)
_TOKENIZER_OPTION = _required_option(
    "--tokenizer", "the folder that combine-tokenizers wrote"
)


def _build_feed_settings(
    spark: SparkSession, args: Arguments, *extra_arg_names: str
) -> FeedSettings:
    plan = (
        buckets.read_bucket_plan(spark, args.buckets)
        if args.buckets
        else settings.MAIN_BUCKETS
    )
    arg_names = ("passes", "trainers", "steps_per_epoch", "seed", *extra_arg_names)
    return FeedSettings(
        plan, _limits(args), **{name: getattr(args, name) for name in arg_names}
    )


def _build_feed_kwargs(args: Arguments, *arg_names: str) -> dict[str, Any]:
    return {
        "limits": _limits(args),
        **{n: getattr(args, n) for n in ("seed", "resume", *arg_names)},
    }


@_register_command(
    _required_option("--data-path", "folder of a downloaded dataset in Parquet"),
    _required_option("--dataset", "name of the corpus in the output layout"),
    _required_option("--lang", "language tag for every row"),
    _required_option("--split", "logical split", choices=["train", "valid"]),
    ("--subset", {"help": "subset folder within the dataset"}),
    ("--stored-split", {"help": "the dataset's own name for the split, if it differs"}),
    (
        "--output-dir",
        {"default": "dataset", "help": "root of the layout (default dataset)"},
    ),
    ("--audio-dir", {"help": "write the WAV files here instead"}),
    ("--manifest", {"help": "write the manifest here instead"}),
    ("--strict", {"action": "store_true", "help": "fail on an unreadable clip"}),
    (
        "--any-format",
        {"action": "store_true", "help": "decode FLAC, MP3 etc. with soundfile"},
    ),
)
def prepare(spark: SparkSession, args: Arguments) -> DataFrame:
    """Convert a downloaded dataset to WAV files and a manifest."""
    stored_split = args.stored_split or args.split
    registry_entry = {
        "dataset": args.dataset,
        "subset_name": args.subset,
        "split": args.split,
        "stored_split": stored_split,
        "lang_tag": args.lang,
    }
    return ingest.prepare_corpus(
        read_speech_dataset(
            spark, args.data_path, args.dataset, stored_split, args.subset
        ),
        create_local_df(spark, [registry_entry], SCHEMAS["source_registry"]),
        args.output_dir,
        audio_dir=args.audio_dir,
        manifest_path=args.manifest,
        strict=args.strict,
        decoder=decode_with_soundfile if args.any_format else None,
    )


@_register_command(
    _MANIFEST_OPTION,
    _OUTPUT_OPTION,
    _numeric_option("--shards", settings.NUM_SHARDS, "number of archives"),
    *_duration_options(settings.SHARD_LIMITS),
    _SEED_OPTION,
    _RESUME_OPTION,
)
def pack(spark: SparkSession, args: Arguments) -> DataFrame:
    """Filter, shuffle and pack manifests and their audio into tar shards."""
    df = read_manifests(spark, args.manifest)
    return sharding.build_tarred_corpus(
        df,
        None,
        args.output_dir,
        args.shards,
        _limits(args),
        (),
        args.seed,
        args.resume,
    )


@_register_command(
    _MIXTURE_OPTION,
    _OUTPUT_OPTION,
    _numeric_option("--buckets", settings.NUM_BUCKETS, "number of buckets"),
    *_duration_options(settings.SHARD_LIMITS),
)
def estimate_bins(spark: SparkSession, args: Arguments) -> DataFrame:
    """Estimate duration bucket edges for a mixture."""
    mixture_df = read_mixture_file(spark, args.mixture)
    return buckets.estimate_mixture_bins(
        read_mixture_rows(mixture_df),
        mixture_df,
        args.output_dir,
        args.buckets,
        _limits(args),
    )


@_register_command(
    _MIXTURE_OPTION,
    _required_option("--buckets", "the buckets.json that estimate-bins wrote"),
    _OUTPUT_OPTION,
    _numeric_option(
        "--budget", settings.BATCH_BUDGET_SECONDS, "padded seconds of audio per batch"
    ),
    *_duration_options(settings.TRAINING_LIMITS),
)
def size_batches(spark: SparkSession, args: Arguments) -> DataFrame:
    """Choose a batch size for each duration bucket."""
    df = read_mixture_rows(read_mixture_file(spark, args.mixture))
    edges = buckets.read_bucket_edges(spark, args.buckets)
    return buckets.plan_batch_sizes(
        df, args.output_dir, edges, args.budget, _limits(args)
    )


@_register_command(
    _MANIFEST_OPTION,
    _required_option(
        "--lang", "language to name the tokenizer after; all rows are used"
    ),
    _OUTPUT_OPTION,
    _numeric_option("--vocab-size", settings.NEW_VOCABULARY_SIZE, "number of pieces"),
    _numeric_option(
        "--coverage",
        settings.CHARACTER_COVERAGE,
        "share of characters that get a piece",
    ),
)
def train_tokenizer(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train a byte-pair-encoding tokenizer on manifest transcripts."""
    df = read_manifests(spark, args.manifest).withColumn("lang", F.lit(args.lang))
    return tokenizers.train_tokenizers(
        df, args.output_dir, [args.lang], args.vocab_size, args.coverage
    )


@_register_command(
    _required_option(
        "--tokenizer", "LANG=FOLDER, in the order of their ids", nargs="+"
    ),
    _OUTPUT_OPTION,
)
def combine_tokenizers(spark: SparkSession, args: Arguments) -> DataFrame:
    """Combine per-language tokenizers into a single token ID space."""
    tokenizer_dirs = dict(pair.split("=", 1) for pair in args.tokenizer)
    return tokenizers.build_aggregate_tokenizer(spark, tokenizer_dirs, args.output_dir)


@_register_command(
    _MANIFEST_OPTION,
    *_FEED_OPTIONS,
    _BATCH_SIZE_OPTION,
    _EPOCH_OPTION,
    _TRAINERS_OPTION,
)
def manifest_feed(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build one epoch of shuffled batches from non-tarred manifests."""
    options = _build_feed_kwargs(args, "batch_size", "epoch", "trainers")
    return feeds.manifest_feed(
        read_manifests(spark, args.manifest), args.output_dir, **options
    )


@_register_command(
    _MANIFEST_OPTION,
    *_FEED_OPTIONS,
    _BATCH_SIZE_OPTION,
    _TRAINERS_OPTION,
    _numeric_option("--epochs", settings.EPOCHS, "passes over the corpus"),
    _numeric_option(
        "--validation-interval", settings.VALIDATION_INTERVAL, "as a share of an epoch"
    ),
)
def multi_epoch_feed(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build batches and the validation schedule for all epochs from non-tarred manifests."""
    options = _build_feed_kwargs(
        args, "epochs", "batch_size", "validation_interval", "trainers"
    )
    return feeds.multi_epoch_feed(
        read_manifests(spark, args.manifest), args.output_dir, **options
    )


@_register_command(
    _MIXTURE_OPTION, *_FEED_OPTIONS, _BATCH_SIZE_OPTION, _EPOCH_OPTION, _TRAINERS_OPTION
)
def tarred_feed(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build one epoch of batches from a mixture's tar shards, ignoring source weights."""
    mixture_df = read_mixture_file(spark, args.mixture)
    shards_df = list_mixture_shards(mixture_df)
    utterances_df = read_mixture_rows(mixture_df)
    options = _build_feed_kwargs(args, "batch_size", "epoch", "trainers")
    return feeds.tarred_feed(shards_df, utterances_df, args.output_dir, **options)


@_register_command(
    *_WEIGHTED_FEED_OPTIONS,
    _numeric_option("--max-steps", settings.MAX_STEPS, "steps to write"),
)
def bucketed_feed(spark: SparkSession, args: Arguments) -> DataFrame:
    """Lay out the weighted, bucketed feed of a mixture."""
    mixture_df = read_mixture_file(spark, args.mixture)
    feed_settings = _build_feed_settings(spark, args, "max_steps")
    utterances_df = read_mixture_rows(mixture_df)
    return feeds.bucketed_feed(
        utterances_df, mixture_df, args.output_dir, feed_settings, args.resume
    )


@_register_command(
    _MANIFEST_OPTION,
    _TOKENIZER_OPTION,
    *_FEED_OPTIONS,
    _BATCH_SIZE_OPTION,
    _EPOCH_OPTION,
)
def export_batches(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export one epoch from non-tarred manifests as padded features and token IDs."""
    df = read_manifests(spark, args.manifest)
    tokenizer = load_tokenizer(spark, args.tokenizer)
    options = _build_feed_kwargs(args, "batch_size", "epoch")
    batches_df = export.export_training_batches(
        df, None, tokenizer, args.output_dir, **options
    )
    return batches_df.drop("features")


@_register_command(
    *_WEIGHTED_FEED_OPTIONS,
    _TOKENIZER_OPTION,
    ("--max-steps", {"type": int, "help": "steps to write (default: all)"}),
)
def export_bucketed(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the weighted, bucketed feed as padded features and token ids."""
    mixture_df = read_mixture_file(spark, args.mixture)
    batches_df = export.export_bucketed_batches(
        read_mixture_rows(mixture_df),
        mixture_df,
        None,
        list_mixture_shards(mixture_df),
        load_tokenizer(spark, args.tokenizer),
        args.output_dir,
        _build_feed_settings(spark, args),
        resume=args.resume,
        max_steps=args.max_steps,
    )
    return batches_df.drop("features")


@_register_command(
    _MANIFEST_OPTION,
    _required_option("--model", "MODULE:FUNCTION that returns a recogniser"),
    ("--model-path", {"help": "argument to call that function with"}),
    _OUTPUT_OPTION,
    _numeric_option(
        "--batch-size", settings.TRANSCRIPTION_BATCH_SIZE, "clips per call of the model"
    ),
    _RESUME_OPTION,
)
def evaluate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Transcribe manifests, write predictions_all.json and report each one's error rates."""
    load_model = pkgutil.resolve_name(args.model)
    if args.model_path:
        load_model = partial(load_model, args.model_path)
    df = read_manifests(spark, {path: path for path in args.manifest}, split="valid")
    return evaluation.evaluate_model(
        df, None, load_model, args.output_dir, args.batch_size, resume=args.resume
    ).scores


@_register_command(
    _required_option("--predictions", "predictions files, one per model", nargs="+"),
    _OUTPUT_OPTION,
)
def explore(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write tables for exploring prediction files and show a summary."""
    paths_by_model = {path: path for path in args.predictions}
    predictions_df = read_manifests(
        spark, paths_by_model, "valid", extra_fields="pred_text string"
    )
    model_predictions_df = predictions_df.withColumnRenamed("dataset", "model_id")
    return evaluation.explore_predictions(model_predictions_df, args.output_dir)


@_register_command(
    (
        "name",
        {
            "help": "MODULE.FUNCTION within uttermill.queries, such as buckets.padding_report"
        },
    ),
    _required_option("--data-dir", "folder of the Parquet tables"),
    ("--output-dir", {"help": "folder to write to, for queries that write"}),
)
def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query on a directory of tables."""
    dirs = filter(None, (args.data_dir, args.output_dir))
    return pkgutil.resolve_name(f"uttermill.queries.{args.name}")(spark, *dirs)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    parser = argparse.ArgumentParser(prog="uttermill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        summary = handler.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    args = parser.parse_args(argv)
    args.run(SparkSession.getActiveSession() or build_session(), args).show(truncate=40)
