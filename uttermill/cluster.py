"""Cluster utilities: shared scratch storage, parallelism and size-limited config tables."""

from __future__ import annotations

import io
import tempfile
import uuid
import zipfile
from collections.abc import Iterable, Mapping
from pathlib import Path
from typing import Any
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from uttermill.sources import storage

# Config tables (registries, mixtures, vocabularies, checkpoint lists) stay far below this limit.
MAX_SETTINGS_ROWS = 100_000
# Spark creates at most one scan task per 4 MB, so inputs below this size leave most cores idle.
SMALL_INPUT_BYTES = 8 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="uttermill-"))
    return storage.resolve_path(spark, configured_dir or sc.getCheckpointDir())


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, once per application."""
    sc = spark.sparkContext
    if sc in _contexts_with_library:
        return
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    # If the package was imported from an archive, --py-files has already distributed it.
    if package_dir.is_dir():
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        path = make_scratch_path(spark, package_dir.name) + ".zip"
        storage.write_bytes(path, buffer.getvalue())
        sc.addPyFile(path)
    _contexts_with_library.add(sc)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already sets a limit.

    Clips and texts are processed a few at a time, so larger batches waste JVM and Python memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def task_count(spark: SparkSession) -> int:
    """Return the task count for a stage whose cost is not proportional to its input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input across all cores if it is too small for Spark to split.

    Audio and text decompress to many times their stored size, so a few megabytes can be a lot of
    work for one task. Larger inputs are not shuffled.
    """
    if df.isStreaming:
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return df.repartition(n_cores) if estimated_bytes < SMALL_INPUT_BYTES else df


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_SETTINGS_ROWS
) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit:,} {description}")
    return rows


def create_local_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it needs no Python task."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(list(records), schema=to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)
