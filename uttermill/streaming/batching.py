"""Group a stream of utterances into training batches by duration bucket."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState

from uttermill.cluster import distribute_package
from uttermill.functions.numeric import random_key
from uttermill.operators.bucketing import assign_buckets
from uttermill.operators.filtering import filter_duration
from uttermill.settings import (
    MAIN_BUCKETS,
    SEED,
    STREAM_BUFFER,
    NUM_TRAINERS,
    TRAINING_LIMITS,
    BucketPlan,
    DurationLimits,
    require_positive,
)
from uttermill.sources import storage
from uttermill.streaming.base import StreamJob

_GROUP_KEYS = ["trainer", "bucket", "batch_size"]
_ROW_SCHEMA = "utt_id bigint, bucket int, batch_size int, trainer int, batch_no bigint"
_STATE_SCHEMA = "next_batch_no bigint, waiting array<bigint>"


class BucketBatcher(StreamJob):
    """Buffers utterance IDs per trainer and bucket, and emits a batch whenever a buffer fills.

    Buffers are kept in Spark's state store, so they survive a restart. They hold only IDs, and
    less than one batch each, so a trainer never has more than ``buffer_size`` rows buffered.
    A skewed bucket is partitioned only by trainer, so size micro-batches for ``trainers`` cores.

    Call :meth:`request_flush` to emit partial batches. In a long-running query, ``idle_seconds``
    also flushes any buffer that has received no rows for that long.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        plan: BucketPlan = MAIN_BUCKETS,
        limits: DurationLimits = TRAINING_LIMITS,
        trainers: int = NUM_TRAINERS,
        buffer_size: int = STREAM_BUFFER,
        seed: int = SEED,
        idle_seconds: float | None = None,
    ) -> None:
        require_positive(trainers=trainers)
        if sum(plan.batch_sizes) > buffer_size:
            raise ValueError(
                f"one batch per bucket does not fit a buffer of {buffer_size} rows"
            )
        super().__init__(spark, output_dir)
        self._plan = plan
        self._limits = limits
        self._trainers = trainers
        self._seed = seed
        self._idle_ms = round(idle_seconds * 1000) if idle_seconds else None
        self._requests = f"{self.root}/flush_requests"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        distribute_package(self.spark)
        trainer = F.pmod(random_key("trainer", ["utt_id"], self._seed), self._trainers)
        bucketed_df = (
            assign_buckets(filter_duration(stream_df, self._limits), self._plan)
            .withColumn("trainer", trainer.cast("int"))
            .selectExpr(*_GROUP_KEYS, "utt_id", "false AS flush")
        )
        fill_batches = partial(_fill_batches, self._idle_ms)
        timeout = "ProcessingTimeTimeout" if self._idle_ms else "NoTimeout"
        grouped = bucketed_df.unionByName(self._flush_signals()).groupBy(*_GROUP_KEYS)
        batches_df = grouped.applyInPandasWithState(
            fill_batches, _ROW_SCHEMA, _STATE_SCHEMA, "append", timeout
        )
        return self._append_to("batches", batches_df)

    def _flush_signals(self) -> DataFrame:
        """Return a control stream that expands each flush request into one row per buffer."""
        if not storage.exists(self._requests):
            storage.write_bytes(f"{self._requests}/_created", b"")
        batch_sizes = ", ".join(map(str, self._plan.batch_sizes))
        return (
            self.spark.readStream.text(self._requests)
            .selectExpr(f"explode(sequence(0, {self._trainers - 1})) AS trainer")
            .selectExpr(
                "trainer", f"posexplode(array({batch_sizes})) AS (bucket, batch_size)"
            )
            .selectExpr(*_GROUP_KEYS, "0L AS utt_id", "true AS flush")
        )

    def request_flush(self) -> None:
        """Signal the next micro-batch to emit all buffered rows as partial batches."""
        storage.write_bytes(f"{self._requests}/{uuid.uuid4().hex}.txt", b"flush\n")

    def finish(self, stream_df: DataFrame) -> None:
        """Drain a stream that has ended, then flush the remaining partial batches."""
        self.catch_up(stream_df)
        self.request_flush()
        self.catch_up(stream_df)

    def batches(self) -> DataFrame:
        return self._read("batches", _ROW_SCHEMA)


def _fill_batches(
    idle_ms: int | None,
    lane: tuple[int, ...],
    chunks: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    batch_size = int(lane[-1])
    batch_no, buffered_ids = state.get if state.exists else (0, [])
    buffered_ids = np.array(buffered_ids, np.int64)
    should_flush = state.hasTimedOut

    def assign_batch_numbers(ids: np.ndarray) -> pd.DataFrame:
        batch_numbers = batch_no + np.arange(len(ids)) // batch_size
        return pd.DataFrame(
            {"utt_id": ids, "batch_no": batch_numbers, **dict(zip(_GROUP_KEYS, lane))}
        )

    for chunk in () if state.hasTimedOut else chunks:
        flush_mask = chunk["flush"].to_numpy(bool)
        should_flush = should_flush or flush_mask.any()
        buffered_ids = np.concatenate(
            (buffered_ids, chunk["utt_id"].to_numpy(np.int64)[~flush_mask])
        )
        if num_batches := len(buffered_ids) // batch_size:
            yield assign_batch_numbers(buffered_ids[: num_batches * batch_size])
            batch_no, buffered_ids = (
                batch_no + num_batches,
                buffered_ids[num_batches * batch_size :],
            )
    if should_flush and len(buffered_ids):
        yield assign_batch_numbers(buffered_ids)
        batch_no, buffered_ids = batch_no + 1, buffered_ids[:0]
    state.update((batch_no, buffered_ids.tolist()))
    if idle_ms and len(buffered_ids):
        state.setTimeoutDuration(idle_ms)
