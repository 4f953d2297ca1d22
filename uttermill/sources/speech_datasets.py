"""Read downloaded speech datasets: Parquet files with encoded audio embedded in each row."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uttermill.cluster import create_local_df
from uttermill.sources import storage

_ROWS_PER_FILE_BITS = 32


def read_speech_dataset(
    spark: SparkSession,
    path: str,
    dataset: str,
    stored_split: str,
    subset_name: str | None = None,
    audio_column: str = "audio_filepath",
    text_column: str = "text",
) -> DataFrame:
    """Read one subset and stored split as source clips, without decoding the audio.

    Looks for ``<stored_split>-*.parquet`` or ``<stored_split>/*.parquet`` in ``path``, its
    ``subset_name`` directory, or a ``data`` subdirectory of either. ``clip_id`` increases with
    file name and row index, preserving the dataset's original order.
    """
    root = storage.resolve_path(spark, f"{path}/{subset_name}" if subset_name else path)
    folder, file_names = _find_split_files(root, stored_split)
    file_numbers_df = create_local_df(
        spark,
        (
            {"file_name": name, "file_no": file_no}
            for file_no, name in enumerate(file_names)
        ),
        "file_name string, file_no bigint",
    )
    reader = spark.read.schema(
        f"`{audio_column}` struct<bytes: binary>, `{text_column}` string"
    )
    clips_df = reader.parquet(
        *(storage.literal_path(f"{folder}/{name}") for name in file_names)
    ).selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.row_index AS row_index",
        f"`{audio_column}` AS audio_filepath",
        f"`{text_column}` AS text",
    )
    # Safe to broadcast: the lookup has one row per file and is smaller than the scan's file index.
    return clips_df.join(F.broadcast(file_numbers_df), "file_name").select(
        F.expr(f"shiftleft(file_no, {_ROWS_PER_FILE_BITS}) + row_index AS clip_id"),
        F.lit(dataset).alias("dataset"),
        F.lit(subset_name).cast("string").alias("subset_name"),
        F.lit(stored_split).alias("stored_split"),
        "audio_filepath",
        "text",
    )


def _find_split_files(root: str, stored_split: str) -> tuple[str, list[str]]:
    split_pattern = re.compile(re.escape(stored_split) + r"(-.*)?\.parquet")
    parquet_pattern = re.compile(r"[^._].*\.parquet")
    for base in (root, f"{root}/data"):
        for folder, pattern in (
            (base, split_pattern),
            (f"{base}/{stored_split}", parquet_pattern),
        ):
            if file_names := list(
                filter(pattern.fullmatch, storage.list_names(folder))
            ):
                return folder, file_names
    raise FileNotFoundError(f"no Parquet files of split {stored_split!r} under {root}")
