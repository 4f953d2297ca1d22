"""A keyed, merge-on-read Parquet table backed by an append-only change log.

Plain Parquet has no MERGE, and rewriting a large table for every batch does not scale. Each
update is therefore written to a numbered directory that becomes visible only once its commit
marker exists. An interrupted update leaves the previous state readable.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from uttermill.cluster import create_local_df
from uttermill.operators.joins import semi_join
from uttermill.sources import storage
from uttermill.sources.outputs import write_parquet

_FOLDER = re.compile(r"(\d{10})-(changes|snapshot)")
_COMMIT_MARKER = "_COMMITTED"


class ChangeLog:
    """A single-writer table whose current state is the latest record for each key.

    A full snapshot is written after ``snapshot_every`` updates to bound the number of directories
    that readers open. Directories older than the last two snapshots are never read again.

    The ``matching`` argument is a DataFrame with a subset of the key columns. It filters the table
    before any shuffle. Files are sorted by key, so scans can skip data outside its key ranges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key_cols: Sequence[str],
        snapshot_every: int = 32,
    ) -> None:
        self.spark = spark
        self.path = storage.resolve_path(spark, path)
        self._stored_schema = StructType.fromDDL(
            f"{schema}, deleted boolean, update_no bigint"
        )
        self._columns = self._stored_schema.names[:-2]
        self._keys = list(key_cols)
        self._values = ", ".join(name for name in self._columns if name not in key_cols)
        self._snapshot_every = snapshot_every

    def current(
        self, matching: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the latest record per key, optionally using only updates prior to ``before``."""
        directories = self._live_folders(before)
        df = self._read(directories.values(), matching)
        if len(directories) > 1:
            latest_record = F.expr(
                f"max_by(struct({self._values}, deleted), update_no) AS newest"
            )
            df = (
                df.groupBy(*self._keys)
                .agg(latest_record)
                .select(*self._keys, "newest.*")
            )
        return df.where("NOT deleted").select(*self._columns)

    def history(self, matching: DataFrame | None = None) -> DataFrame:
        """Read an insert-only table, skipping the deduplication shuffle of :meth:`current`."""
        return self._read(self._live_folders().values(), matching).select(
            *self._columns
        )

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose keys have never been stored."""
        if not self._live_folders():
            return df
        return df.join(self.history(df.select(*self._keys)), self._keys, "left_anti")

    def append(self, df: DataFrame, update_no: int | None = None) -> DataFrame:
        """Upsert ``df``, which must have at most one row per key, and return the stored rows.

        Streaming callers pass the batch id as ``update_no`` for idempotency: a replayed batch
        writes nothing and returns the rows committed by its first attempt.
        """
        directory = self._update(df.withColumn("deleted", F.lit(False)), update_no)
        return self._read([directory]).select(*self._columns)

    def replace(self, df: DataFrame, matching: DataFrame) -> None:
        """Replace the rows selected by ``matching`` with ``df``, writing only the changes."""
        new_df = df.selectExpr(*self._keys, f"struct({self._values}) AS new")
        old_df = self.current(matching).selectExpr(
            *self._keys, f"struct({self._values}) AS old"
        )
        changes_df = new_df.join(old_df, self._keys, "full").where("NOT new <=> old")
        self._update(
            changes_df.selectExpr(*self._keys, "new.*", "new IS NULL AS deleted")
        )

    def _update(self, changes_df: DataFrame, update_no: int | None = None) -> str:
        live_dirs = self._live_folders()
        next_update_no = max(live_dirs, default=-1) + 1
        update_no = next_update_no if update_no is None else update_no
        if update_no >= next_update_no:
            self._commit(changes_df, update_no, "changes")
            if len(live_dirs) >= self._snapshot_every:
                snapshot_df = self.current().repartitionByRange(*self._keys)
                self._commit(
                    snapshot_df.selectExpr("*", "false deleted"), update_no, "snapshot"
                )
        return self._folder(update_no, "changes")

    def _commit(self, df: DataFrame, update_no: int, commit_type: str) -> None:
        directory = self._folder(update_no, commit_type)
        output_df = df.selectExpr(*self._columns, "deleted", f"{update_no}L update_no")
        write_parquet(output_df.sortWithinPartitions(*self._keys), directory)
        storage.write_bytes(f"{directory}/{_COMMIT_MARKER}", b"")

    def _folder(self, update_no: int, commit_type: str) -> str:
        return f"{self.path}/{update_no:010d}-{commit_type}"

    def _live_folders(self, before: int | None = None) -> dict[int, str]:
        """Map update numbers to committed directories, from the latest back to a snapshot."""
        live_dirs = {}
        for name in reversed(storage.list_names(self.path)):
            match = _FOLDER.fullmatch(name)
            directory = f"{self.path}/{name}"
            if not match or (before is not None and int(match[1]) >= before):
                continue
            if storage.exists(f"{directory}/{_COMMIT_MARKER}"):
                live_dirs[int(match[1])] = directory
                if match[2] == "snapshot":
                    break
        return live_dirs

    def _read(
        self, directories: Collection[str], matching: DataFrame | None = None
    ) -> DataFrame:
        if not directories:
            return create_local_df(self.spark, [], self._stored_schema)
        reader = self.spark.read.schema(self._stored_schema)
        df = reader.parquet(*map(storage.literal_path, directories))
        return df if matching is None else semi_join(df, matching)
