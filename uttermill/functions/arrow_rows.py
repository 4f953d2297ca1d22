"""Apply a per-clip Python function to a DataFrame through Arrow, with bounded memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from uttermill.cluster import limit_arrow_batch_size, distribute_package

Record = Mapping[str, Any]

_BATCH_BYTES = 2 << 20
_BATCH_ROWS = 10_000


class ChainedStep(NamedTuple):
    """A follow-up step in the same Python worker: ``function`` appends the ``added`` columns."""

    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
    added: list[StructField]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` on large rows, a few megabytes at a time regardless of partition size.

    Workers are reused across tasks, and Arrow's default allocator would retain their peak memory.
    Arrow therefore shares the system heap with Python and NumPy, and unused memory is released
    when the task ends.
    """
    distribute_package(df.sparkSession)
    limit_arrow_batch_size(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pa.set_memory_pool(pa.system_memory_pool())
        yield from func(batches)
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def expand_rows(
    df: DataFrame,
    func: Callable[..., Iterable[Record]],
    input_cols: Sequence[str],
    output_ddl: str,
    drop: Sequence[str] = (),
    then: ChainedStep | None = None,
) -> DataFrame:
    """Call ``func`` on the ``input_cols`` of each row and emit one row per record it yields.

    Records populate the columns in ``output_ddl``; missing keys become null. Existing columns,
    except those in ``drop``, pass through without conversion to Python objects. Output is flushed
    by size, because one archive or clip can expand many times over. ``then`` processes the output
    in the same worker, since a separate step would need a second worker per task.

    Spark cannot push filters or projections down through this step, so apply them first.
    """
    added_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(added_schema)
    base_fields = [
        field for field in df.schema if field.name not in (*drop, *added_schema.names)
    ]
    base_cols = [field.name for field in base_fields]

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base_batch = batch.select(base_cols)
            row_indices, records, n_bytes = [], [], 0
            for row_index, args in enumerate(iter_values([batch], input_cols)):
                for record in func(*args):
                    row_indices.append(row_index)
                    records.append(record)
                    n_bytes += sum(map(_payload_size, record.values()))
                    if n_bytes >= _BATCH_BYTES or len(records) >= _BATCH_ROWS:
                        yield _build_record_batch(
                            base_batch, row_indices, records, arrow_schema
                        )
                        row_indices, records, n_bytes = [], [], 0
            if records:
                yield _build_record_batch(
                    base_batch, row_indices, records, arrow_schema
                )

    if then is None:
        return map_batches(
            df, expand_batches, StructType(base_fields + added_schema.fields)
        )
    schema = StructType(base_fields + added_schema.fields + then.added)
    return map_batches(
        df, lambda batches: then.function(expand_batches(batches)), schema
    )


def iter_values(
    batches: Iterable[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[tuple]:
    """Yield the values of ``columns`` as Python tuples, converting one row at a time."""
    for batch in batches:
        for scalars in zip(*(batch.column(name) for name in columns)):
            yield tuple(scalar.as_py() for scalar in scalars)


def _payload_size(value: Any) -> int:
    if isinstance(value, np.ndarray):
        return value.nbytes
    return len(value) if isinstance(value, (bytes, str)) else 8


def _build_record_batch(
    base_batch: pa.RecordBatch,
    indices: list[int],
    records: list[Record],
    added_schema: pa.Schema,
) -> pa.RecordBatch:
    columns = [
        pa.array([record.get(f.name) for record in records], f.type)
        for f in added_schema
    ]
    return pa.RecordBatch.from_arrays(
        [column.take(indices) for column in base_batch.columns] + columns,
        names=base_batch.schema.names + added_schema.names,
    )
