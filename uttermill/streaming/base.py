"""Base class for streaming jobs, handling the output directory, checkpointing and triggers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from uttermill.sources import storage


class StreamJob:
    """A streaming job that stores its output and checkpoint in one directory.

    By default, ``start`` processes all available data and then stops, which suits scheduled runs.
    Set ``every`` to a trigger interval such as ``"1 minute"`` to keep the query running.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.root = storage.resolve_path(spark, output_dir)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and return a writer for its sink."""
        raise NotImplementedError

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data and block until the query terminates."""
        self.start(stream_df).awaitTermination()

    def _append_to(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> DataStreamWriter:
        """Build a writer for Spark's file sink, whose commit log guarantees exactly-once output."""
        writer = df.writeStream.format(file_format).option(
            "path", f"{self.root}/{name}"
        )
        return writer.partitionBy(*partition_by) if partition_by else writer

    def _read(self, name: str, schema: str, file_format: str = "parquet") -> DataFrame:
        return (
            self.spark.read.format(file_format)
            .schema(schema)
            .load(f"{self.root}/{name}")
        )
