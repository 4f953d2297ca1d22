"""Apply vectorised functions to a DataFrame's text column, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from uttermill.cluster import distribute_package
from uttermill.llm.frames import named, exclude_column_names

# Intermediate arrays take about 20 times the size of the input text. A text is never split.
SLICE_BYTES = 1 << 20
_COUNTS_PER_ROW = 4_096


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Mapping[str, Any]],
    output_ddl: str,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Apply ``func`` to the texts and return the ``keep`` columns, then those in ``output_ddl``.

    ``func`` takes an array of texts, with nulls converted to empty strings and invalid UTF-8
    replaced, and returns one array per output column. An output column replaces a ``keep`` column
    of the same name.
    """
    distribute_package(docs.sparkSession)
    added_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(added_schema)
    keep = exclude_column_names(keep, added_schema.names)
    # mapInArrow cannot handle every column name, so give the passthrough columns safe aliases.
    aliases = {
        name: "text" if name == "text" else f"_{i}" for i, name in enumerate(keep)
    }
    aliased_cols = (
        named(name).alias(alias) for name, alias in aliases.items() if alias != "text"
    )
    input_df = docs.select(*aliased_cols, _valid_text())
    base_cols = list(aliases.values())
    schema = StructType(
        [input_df.schema[alias] for alias in base_cols] + added_schema.fields
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in _iter_slices(batches):
            results = func(texts)
            columns = [
                pa.array(results[field.name], field.type) for field in arrow_schema
            ]
            yield pa.record_batch(
                batch.select(base_cols).columns + columns, names=schema.names
            )

    return input_df.mapInArrow(process_partition, schema).toDF(
        *keep, *added_schema.names
    )


def count_over_texts(
    docs: DataFrame, func: Callable[[pa.Array], np.ndarray], n_bins: int
) -> np.ndarray:
    """Count how often ``func`` returns each integer in ``[0, n_bins)`` across all texts.

    Each task computes partial counts, which are summed by index range on the executors. The driver
    therefore collects at most ``n_bins`` counts, regardless of the number of tasks.
    """
    distribute_package(docs.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_bins, np.int64)
        for _, texts in _iter_slices(batches):
            np.add.at(counts, func(texts), 1)
        yield from _split_count_ranges(counts)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _split_count_ranges(_sum_ranges(batches, n_bins))

    schema = "first bigint, counts array<bigint>"
    partial_counts_df = docs.select(_valid_text()).mapInArrow(count_partition, schema)
    totals_df = partial_counts_df.repartition("first").mapInArrow(merge_counts, schema)
    return _sum_ranges(totals_df.toArrow().to_batches(), n_bins)


def _valid_text() -> Column:
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def _iter_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield ``(batch, texts)`` slices with roughly ``SLICE_BYTES`` of text each.

    Workers are reused across tasks, so Arrow shares the system heap with NumPy, and unused memory
    is released at the end.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    for batch in filter(len, batches):
        texts = batch["text"].fill_null("")
        slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // SLICE_BYTES
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(batch)]
        ):
            yield batch[start:end], texts[start:end]
    pa.system_memory_pool().release_unused()


def _split_count_ranges(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(counts), _COUNTS_PER_ROW):
        chunk = counts[start : start + _COUNTS_PER_ROW]
        if chunk.any():
            yield pa.record_batch({"first": [start], "counts": [chunk]})


def _sum_ranges(batches: Iterable[pa.RecordBatch], n_bins: int) -> np.ndarray:
    counts = np.zeros(n_bins, np.int64)
    for batch in batches:
        for start, chunk in zip(batch["first"].to_pylist(), batch["counts"]):
            counts[start : start + len(chunk)] += chunk.values.to_numpy()
    return counts
