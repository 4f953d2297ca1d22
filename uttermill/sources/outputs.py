"""Manage a batch job's output directory: tables, JSON metadata and stage completion markers."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from uttermill.cluster import materialize
from uttermill.sources import storage

# Parquet's defaults suit narrow rows. Audio and feature rows need small row groups and frequent
# size checks to bound reader and writer memory, and do not benefit from dictionary encoding.
_WIDE_ROW_OPTIONS = {
    "parquet.block.row.count.limit": "256",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
    "parquet.enable.dictionary": "false",
}
# Commit each task's files as soon as the task finishes, so they survive a later job failure.
_TASK_COMMIT_OPTIONS = {
    "mapreduce.fileoutputcommitter.algorithm.version": "2",
    "maxRecordsPerFile": "0",
}

Rows = DataFrame | Callable[[], DataFrame]


def _build_writer(
    df: DataFrame, partition_by: Sequence[str], wide: bool
) -> DataFrameWriter:
    writer = df.write.options(**_WIDE_ROW_OPTIONS) if wide else df.write
    return writer.partitionBy(*partition_by) if partition_by else writer


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), wide: bool = False
) -> None:
    """Write a table to a staging path, then publish it. Set ``wide`` for audio or feature rows."""
    with storage.publishing(path) as staging_path:
        _build_writer(df, partition_by, wide).parquet(staging_path)


class JobFolder:
    """The output directory of a single job.

    By default, a rerun recomputes everything and supersedes the previous output. With ``resume``,
    it continues the latest run and skips completed stages and blocks, provided that ``settings``
    match. The inputs are assumed to be unchanged between runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        resume: bool = False,
        settings: Mapping[str, Any] | None = None,
    ) -> None:
        self.spark = spark
        self.root = storage.resolve_path(spark, root)
        self._run = self._open_run(
            resume, {k: repr(v) for k, v in (settings or {}).items()}
        )

    def _open_run(self, resume: bool, settings: dict[str, str]) -> str:
        run_dirs = [
            self.path("_runs", name) for name in storage.list_names(self.path("_runs"))
        ]
        if resume and run_dirs and storage.exists(f"{run_dirs[-1]}/settings.json"):
            saved_settings = storage.read_json(f"{run_dirs[-1]}/settings.json")
            if saved_settings != settings:
                raise ValueError(
                    f"cannot resume {self.root}: it was started with {saved_settings}"
                )
            return run_dirs[-1]
        run_dir = self.path("_runs", f"{len(run_dirs):06d}-{uuid.uuid4().hex[:8]}")
        storage.write_json(f"{run_dir}/settings.json", settings)
        return run_dir

    def path(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    def workspace(self, name: str) -> str:
        """Return a path for this run's unpublished data that must survive a restart."""
        return f"{self._run}/work/{name}"

    def stage(self, name: str, action: Callable[[], Any]) -> Any:
        """Run ``action`` unless this run already completed it, and return its JSON result."""
        marker_path = f"{self._run}/finished/{name}.json"
        if not storage.exists(marker_path):
            storage.write_json(marker_path, action())
        return storage.read_json(marker_path)

    def table(
        self,
        name: str,
        source: Rows,
        partition_by: Sequence[str] = (),
        wide: bool = False,
    ) -> DataFrame:
        """Write a Parquet table as a single stage and return a DataFrame that reads it back.

        Pass a callable as ``source`` when building the DataFrame triggers Spark jobs that a
        resumed run should skip.
        """
        return self._table_at(self.path(name), name, source, partition_by, wide)

    def interim(self, name: str, source: Rows) -> DataFrame:
        """Like :meth:`table`, but write an intermediate table to the run's workspace."""
        return self._table_at(self.workspace(name), name, source, (), False)

    def table_in_blocks(
        self,
        name: str,
        input_df: DataFrame,
        keys: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
        wide: bool = False,
    ) -> DataFrame:
        """Write ``transform(input_df)`` incrementally, so an interruption loses only running tasks.

        Completed tasks commit their files to the workspace, and a resumed run processes only the
        input rows whose ``keys`` have not been written. ``transform`` must therefore put all rows
        with the same keys in one partition. The table is published once all input is processed.
        """

        def write_table() -> dict[str, Any]:
            staging_path = self.workspace(name)
            pending_df = input_df
            if storage.exists(staging_path):
                written_keys_df = self._read(
                    staging_path, input_df.select(*keys).schema
                ).distinct()
                pending_df = materialize(
                    input_df.join(written_keys_df, list(keys), "left_anti").select(
                        input_df.columns
                    )
                )
            df = transform(pending_df)
            _build_writer(df, partition_by, wide).options(
                **_TASK_COMMIT_OPTIONS
            ).parquet(staging_path, "append")
            storage.publish(staging_path, self.path(name))
            return df.schema.jsonValue()

        return self._read(
            self.path(name), StructType.fromJson(self.stage(name, write_table))
        )

    def _table_at(
        self,
        path: str,
        name: str,
        source: Rows,
        partition_by: Sequence[str],
        wide: bool,
    ) -> DataFrame:
        def write_table() -> dict[str, Any]:
            df = source() if callable(source) else source
            write_parquet(df, path, partition_by, wide)
            return df.schema.jsonValue()

        return self._read(path, StructType.fromJson(self.stage(name, write_table)))

    def _read(self, path: str, schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(storage.literal_path(path))
        return df.select(*schema.names)

    def quarantine(self, df: DataFrame, *keys: str) -> DataFrame:
        """Record rows with a ``problem`` in the ``quarantine`` table and return the valid rows.

        ``df`` is read twice, so it should already be written or materialized.
        """
        self.table(
            "quarantine", df.where("problem IS NOT NULL").select(*keys, "problem")
        )
        return df.where("problem IS NULL").drop("problem")

    def screen(self, df: DataFrame, *keys: str) -> DataFrame:
        """Like :meth:`quarantine`, but materialize ``df`` first to avoid costly recomputation."""
        value_columns = (name for name in df.columns if name not in (*keys, "problem"))
        masked_exprs = (
            f"IF(problem IS NULL, {name}, NULL) AS {name}" for name in value_columns
        )
        return self.quarantine(
            materialize(df.selectExpr(*keys, *masked_exprs, "problem")), *keys
        )

    def document(self, name: str, value: Any) -> None:
        """Write a small JSON file, such as settings for a downstream job."""
        storage.write_json(self.path(name), value)
