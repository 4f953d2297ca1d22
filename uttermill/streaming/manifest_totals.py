"""Maintain running totals per manifest, handling duplicate deliveries and rewritten manifests."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from uttermill.cluster import materialize, distribute_package
from uttermill.sources.changelog import ChangeLog
from uttermill.sources.manifests import parse_lines
from uttermill.streaming.base import StreamJob

LINES_PER_BLOCK = 8_192

_TOTALS_SCHEMA = "good_lines bigint, other_lines bigint, seconds double"
_BLOCK_SCHEMA = f"manifest_path string, block bigint, version bigint, {_TOTALS_SCHEMA}"
_STATE_SCHEMA = f"version bigint, seen binary, {_TOTALS_SCHEMA}"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


class ManifestTotals(StreamJob):
    """Maintains a table of line counts and total duration for each manifest's latest version.

    Late rows must not be dropped, so a watermark cannot bound the deduplication state. Instead,
    the state is a bitmap with one bit per line of the latest version, partitioned into blocks of
    lines so that a large manifest is distributed across many tasks.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        totals_schema = (
            f"manifest_path string, written_at timestamp_ntz, {_TOTALS_SCHEMA}"
        )
        block_keys = ["manifest_path", "block"]
        self._blocks = ChangeLog(
            spark, f"{self.root}/blocks", _BLOCK_SCHEMA, block_keys
        )
        self._totals = ChangeLog(
            spark, f"{self.root}/totals", totals_schema, ["manifest_path"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        distribute_package(self.spark)
        lines = parse_lines(stream).selectExpr(
            "manifest_path",
            f"line_no - pmod(line_no, {LINES_PER_BLOCK}) AS block",
            f"pmod(line_no, {LINES_PER_BLOCK}) AS slot",
            f"(written_at - {_EPOCH}) DIV {_MICROSECOND} AS version",
            "problem IS NULL AS good",
            "IF(duration > 0, duration, 0D) AS seconds",
        )
        blocks = lines.groupBy("manifest_path", "block").applyInPandasWithState(
            _count_new_lines,
            _BLOCK_SCHEMA,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        return blocks.writeStream.outputMode("update").foreachBatch(self._store)

    def _store(self, changed_blocks: DataFrame, batch_id: int) -> None:
        # Materialize even when a replay has nothing to write: state only advances on evaluation.
        stored_blocks = self._blocks.append(materialize(changed_blocks), batch_id)
        totals = (
            self._blocks.current(
                matching=stored_blocks.select("manifest_path").distinct()
            )
            .groupBy("manifest_path", "version")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("good_lines", "other_lines", "seconds")
                )
            )
            .groupBy("manifest_path")
            .agg(
                F.expr(f"{_EPOCH} + max(version) * {_MICROSECOND} AS written_at"),
                F.expr(
                    "max_by(struct(good_lines, other_lines, seconds), version) AS newest"
                ),
            )
            .select("manifest_path", "written_at", "newest.*")
        )
        self._totals.append(totals, batch_id)

    def totals(self) -> DataFrame:
        return self._totals.current()


def _count_new_lines(
    key: tuple[str, int], chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    initial_state = (np.iinfo(np.int64).min, bytes(LINES_PER_BLOCK // 8), 0, 0, 0.0)
    version, bitmap, good_lines, other_lines, seconds = (
        state.get if state.exists else initial_state
    )
    seen = np.unpackbits(np.frombuffer(bitmap, np.uint8)).astype(bool)
    for chunk in chunks:
        versions = chunk["version"].to_numpy(np.int64)
        slots = chunk["slot"].to_numpy(np.int64)
        if versions.max() > version:
            version = int(versions.max())
            good_lines = 0
            other_lines = 0
            seconds = 0.0
            seen[:] = False
        unseen_indices = np.flatnonzero((versions == version) & ~seen[slots])
        new_indices = unseen_indices[
            np.unique(slots[unseen_indices], return_index=True)[1]
        ]
        seen[slots[new_indices]] = True
        num_good = int(chunk["good"].to_numpy(bool)[new_indices].sum())
        good_lines = good_lines + num_good
        other_lines = other_lines + len(new_indices) - num_good
        seconds += float(chunk["seconds"].to_numpy()[new_indices].sum())
    state.update(
        (version, np.packbits(seen).tobytes(), good_lines, other_lines, seconds)
    )
    columns = [
        "manifest_path",
        "block",
        "version",
        "good_lines",
        "other_lines",
        "seconds",
    ]
    yield pd.DataFrame(
        [(*key, version, good_lines, other_lines, seconds)], columns=columns
    )
