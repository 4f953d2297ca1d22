"""A map-side lookup join for when the small side exceeds the broadcast threshold.

The small side is written to the shared scratch directory in small buckets, keyed by the storage
location of the matching large-side rows. A task scanning a file or archive then reads only the
corresponding bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from uttermill.cluster import make_scratch_path
from uttermill.functions.arrow_rows import ChainedStep, map_batches
from uttermill.sources import task_files

# Extracts archive members in one Python stage and chains its ``then`` argument onto that stage.
Unpack = Callable[..., DataFrame]

BUCKET_BYTES = 2 << 20
_ROWS_PER_ORIGIN = 4_096


def join_by_lookup(
    large_df: DataFrame,
    small_df: DataFrame,
    keys: Sequence[str],
    how: str,
    small_size_bytes: int,
    unpack: Unpack | None = None,
) -> DataFrame:
    """Run an ``inner`` or ``left`` join without shuffling ``large_df``, whose keys must be unique.

    If ``unpack`` is set, ``large_df`` holds archives, and the worker that unpacks one also looks up
    its members. Join keys present in ``large_df`` identify the archive; the rest must be strings
    and identify the member. Without ``unpack``, ``large_df`` must be read from Parquet files. If it
    is not, or if tasks cannot open files in the shared scratch directory, this falls back to a
    sort-merge join that shuffles both sides.
    """
    keys, spark = list(keys), large_df.sparkSession
    storage_keys = [key for key in keys if not unpack or key in large_df.columns]
    member_keys = [key for key in keys if key not in storage_keys]
    location_id = F.xxhash64(*storage_keys) if unpack else _parquet_chunk_id(large_df)
    lookup_dir = make_scratch_path(spark, "lookup")
    if location_id is None or not task_files.is_supported_filesystem(lookup_dir):
        return (unpack(large_df) if unpack else large_df).join(
            small_df.hint("merge"), keys, how
        )

    bucket_col = F.pmod(location_id, F.lit(small_size_bytes // BUCKET_BYTES + 1)).alias(
        "_bucket"
    )
    lookup_key = F.to_json(
        F.array(*(F.col(key).cast("string") for key in storage_keys))
    )
    if unpack:
        bucketed_df = small_df.dropna(subset=keys).select("*", bucket_col)
    else:
        bucketed_df = small_df.join(
            large_df.select(*keys, bucket_col).hint("merge"), keys
        )
    payload = F.struct(
        F.lit(True).alias("_listed"), *(c for c in small_df.columns if c not in keys)
    )
    lookup_df = (
        bucketed_df.repartition("_bucket")
        .groupBy("_bucket", F.concat(lookup_key, *member_keys).alias("_name"))
        .agg(F.collect_list(payload).alias("_partners"))
    )
    lookup_df.write.parquet(lookup_dir, partitionBy="_bucket")
    matches_field = lookup_df.schema.toNullable()["_partners"]
    matches_type = to_arrow_type(matches_field.dataType)

    def append_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read_bucket = lru_cache(maxsize=4)(task_files.read_parquet)
        for batch in filter(len, batches):
            bucket_ids = batch["_bucket"].to_numpy()
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(bucket_ids)) + 1, len(batch)]
            ):
                chunk, matches = batch[start:end], pa.nulls(end - start, matches_type)
                if table := read_bucket(f"{lookup_dir}/_bucket={bucket_ids[start]}"):
                    parts = (
                        chunk[key].cast(pa.string()) for key in ("_name", *member_keys)
                    )
                    indices = pc.index_in(
                        pc.binary_join_element_wise(*parts, ""), table["_name"]
                    )
                    matches = (
                        table["_partners"]
                        .take(indices)
                        .combine_chunks()
                        .cast(matches_type)
                    )
                yield chunk.append_column("_partners", matches)

    keyed_df = large_df.select("*", bucket_col, lookup_key.alias("_name"))
    if unpack:
        joined_df = unpack(keyed_df, then=ChainedStep(append_matches, [matches_field]))
    else:
        joined_df = map_batches(
            keyed_df, append_matches, StructType([*keyed_df.schema, matches_field])
        )
    large_cols = joined_df.drop(*keys, "_bucket", "_name", "_partners").columns
    unnest = F.inline if how == "inner" else F.inline_outer
    return joined_df.select(*keys, *large_cols, unnest("_partners")).drop("_listed")


def _parquet_chunk_id(df: DataFrame) -> Column | None:
    """Return an ID for each fixed-size row range of a file, independent of scan partitioning.

    Returns ``None`` if ``df`` has no ``_metadata.row_index`` field.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return None
    if "row_index" not in df.select(metadata).schema[0].dataType.names:
        return None
    return F.xxhash64(
        metadata["file_path"], F.floor(metadata["row_index"] / _ROWS_PER_ORIGIN)
    )
