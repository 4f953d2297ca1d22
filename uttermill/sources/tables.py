"""Schemas and readers for corpus warehouse tables, each a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from uttermill.sources.storage import literal_path

SCHEMAS = {
    "utterances": (
        "utt_id bigint, dataset string, split string, shard_id bigint, audio_filepath string, "
        "duration double, text string, lang string"
    ),
    "audio_files": (
        "audio_filepath string, dataset string, modified_at timestamp_ntz, wav_bytes binary"
    ),
    "tar_shards": "tar_path string, dataset string, shard_id bigint, tar_bytes binary",
    "source_clips": (
        "clip_id bigint, dataset string, subset_name string, stored_split string, "
        "audio_filepath struct<bytes: binary, path: string>, text string, lang string, "
        "speaker_id bigint"
    ),
    "source_registry": (
        "dataset string, subset_name string, split string, stored_split string, lang_tag string"
    ),
    "manifest_lines": (
        "manifest_path string, written_at timestamp_ntz, line_no bigint, raw_line string"
    ),
    "mixture_sources": (
        "dataset string, source_type string, manifest_filepath string, "
        "tarred_audio_filepaths string, weight double, tags map<string, string>"
    ),
    "vocab_pieces": "lang string, piece_no bigint, piece string, score double",
    "predictions": "utt_id bigint, model_id bigint, pred_text string, written_at timestamp_ntz",
    "decoder_outputs": "utt_id bigint, model_id bigint, decoder string, token_ids array<int>",
    "checkpoints": (
        "model_id bigint, run_name string, epoch_no int, step_no bigint, saved_at timestamp_ntz"
    ),
    "tone_model": "freq_hz double, symbol string",
}

_MICRO_BATCH_BYTES_PER_CORE = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with an explicit schema to avoid schema inference from the file footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        literal_path(f"{data_dir}/{name}.parquet")
    )


def read_split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Read the utterances in one split, ``train`` or ``valid``."""
    utterances_df = read_table(spark, data_dir, "utterances")
    return utterances_df.where(utterances_df["split"] == split)


def build_file_stream_reader(
    spark: SparkSession, schema: str, **options: str | int
) -> DataStreamReader:
    """Build a file stream reader that lifts Spark's default one-week ``maxFileAge`` limit."""
    return spark.readStream.schema(schema).options(maxFileAge="36500d", **options)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, cores: int | None = None
) -> DataFrame:
    """Stream a table's files in micro-batches sized for ``cores`` (all cores by default)."""
    max_batch_bytes = (
        cores or spark.sparkContext.defaultParallelism
    ) * _MICRO_BATCH_BYTES_PER_CORE
    # The streaming file source only accepts a single file if its path is a glob pattern.
    pattern = f"{literal_path(str(data_dir))}/{{{name}.parquet}}"
    return build_file_stream_reader(
        spark, SCHEMAS[name], maxBytesPerTrigger=max_batch_bytes
    ).parquet(pattern)
