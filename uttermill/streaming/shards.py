"""Process shards as they arrive: bucket their manifest rows, or transcribe their archives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from uttermill.functions.text import decode_folder_name
from uttermill.operators.bucketing import assign_buckets
from uttermill.operators.filtering import filter_duration
from uttermill.operators.inference import ModelLoader, transcribe
from uttermill.operators.sharding import MEMBER_KEYS
from uttermill.settings import (
    MAIN_BUCKETS,
    TRAINING_LIMITS,
    TRANSCRIPTION_BATCH_SIZE,
    BucketPlan,
    DurationLimits,
)
from uttermill.sources import storage
from uttermill.sources.patterns import extract_shard_id
from uttermill.sources.tables import build_file_stream_reader
from uttermill.sources.tar_shards import (
    ARCHIVE_NAME,
    CORPUS_SUFFIX,
    SHARD_LINE_SCHEMA,
    SHARD_MANIFEST_FILE,
    select_archive_paths,
    unpack_shards,
)
from uttermill.streaming.base import StreamJob


def stream_shard_manifests(
    spark: SparkSession,
    root: str,
    files_per_trigger: int,
    default_dataset: str = "corpus",
    default_split: str = "train",
) -> DataFrame:
    """Stream the shard manifests that the packing jobs write anywhere under ``root``.

    Manifest lines have no dataset or split field. Both are inferred from the folder layout
    (``<dataset>_tarred`` or ``<dataset>/<split>/<lang>_tarred``), falling back to the defaults.
    A missing ``shard_id`` is parsed from the file name, and a missing ``utt_id`` is filled with
    a hash of the manifest path and ``audio_filepath``.
    """
    root = storage.resolve_path(spark, root)
    lines = build_file_stream_reader(
        spark, SHARD_LINE_SCHEMA, maxFilesPerTrigger=files_per_trigger
    ).json(
        storage.literal_path(root),
        mode="FAILFAST",
        recursiveFileLookup=True,
        pathGlobFilter=SHARD_MANIFEST_FILE.format("*"),
    )
    root_depth = len(
        [name for name in root.split("/") if name and not name.endswith(":")]
    )
    path_column = "_metadata.file_path"
    folder_sql = f"regexp_replace({path_column}, '({CORPUS_SUFFIX})?/[^/]+/[^/]+$', '')"
    segments_sql = f"split({folder_sql}, '/+')"

    def extract_folder_name(level: int, default: str) -> Column:
        """Decode the folder name at ``level``, escaped by the packing job and then URI-encoded."""
        name = F.expr(
            f"url_decode(replace(get({segments_sql}, {root_depth + level}), '+', '%2B'))"
        )
        return F.coalesce(decode_folder_name(name), F.lit(default))

    return lines.withColumns(
        {
            "dataset": extract_folder_name(1, default_dataset),
            "split": extract_folder_name(2, default_split),
            "shard_id": F.coalesce("shard_id", extract_shard_id(path_column)),
            "utt_id": F.coalesce("utt_id", F.xxhash64(path_column, "audio_filepath")),
        }
    )


def stream_archive_files(
    spark: SparkSession, pattern: str, files_per_trigger: int
) -> DataFrame:
    """Stream paths of ``<dataset>[_tarred]/audio_<k>.tar`` files that tasks read incrementally."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = build_file_stream_reader(
        spark, schema, maxFilesPerTrigger=files_per_trigger
    )
    files = reader.load(pattern, "binaryFile", pathGlobFilter=ARCHIVE_NAME.format("*"))
    dataset = F.regexp_extract("tar_path", f"([^/]*?)(?:{CORPUS_SUFFIX})?/[^/]*$", 1)
    return select_archive_paths(files).withColumn("dataset", dataset)


class ShardBucketing(StreamJob):
    """Filters the training rows of shard manifests and appends them, partitioned by bucket."""

    _SCHEMA = (
        "utt_id bigint, dataset string, shard_id bigint, duration double, bucket int"
    )

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        plan: BucketPlan = MAIN_BUCKETS,
        limits: DurationLimits = TRAINING_LIMITS,
    ) -> None:
        super().__init__(spark, output_dir)
        self._plan, self._limits = plan, limits

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        training = stream.where("split = 'train'")
        bucketed = assign_buckets(filter_duration(training, self._limits), self._plan)
        rows = bucketed.select("utt_id", "dataset", "shard_id", "duration", "bucket")
        return self._append_to("rows", rows, ["bucket"])

    def rows(self) -> DataFrame:
        return self._read("rows", self._SCHEMA)


class ShardTranscription(StreamJob):
    """Transcribes every member of incoming archives, whether or not a manifest lists it."""

    _SCHEMA = "dataset string, shard_id bigint, member string, pred_text string, problem string"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        load_model: ModelLoader,
        batch_size: int = TRANSCRIPTION_BATCH_SIZE,
    ) -> None:
        super().__init__(spark, output_dir)
        self._load_model = load_model
        self._batch_size = batch_size

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        members = (
            unpack_shards(stream)
            .where("member IS NOT NULL OR problem IS NOT NULL")
            .selectExpr(*MEMBER_KEYS, "wav_bytes", "problem AS damage")
        )
        transcribed = transcribe(members, self._load_model, self._batch_size)
        rows = transcribed.selectExpr(
            *MEMBER_KEYS, "pred_text", "nvl(damage, problem) AS problem"
        )
        return self._append_to("rows", rows)

    def hypotheses(self) -> DataFrame:
        return self._read("rows", self._SCHEMA).where("problem IS NULL").drop("problem")

    def quarantine(self) -> DataFrame:
        """Return unreadable members and corrupt archives (``member`` is null for the latter)."""
        return (
            self._read("rows", self._SCHEMA)
            .where("problem IS NOT NULL")
            .drop("pred_text")
        )
