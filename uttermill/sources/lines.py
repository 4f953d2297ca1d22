"""Parallel text file readers and writers that preserve line order."""

from __future__ import annotations

import posixpath
import shutil
import uuid
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uttermill.cluster import collect_bounded, create_local_df, materialize, task_count
from uttermill.functions.arrow_rows import Record, expand_rows, iter_values, map_batches
from uttermill.operators.ordering import number_rows
from uttermill.sources import task_files

LINES_PER_PART = 500_000


def read_numbered_lines(
    spark: SparkSession, paths: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Read groups of files as ``label, path, line_index, raw_line``, indexed from 0 per file.

    Spark splits large files into blocks. Lines are ranked within each block and offset by the
    line counts of preceding blocks, so no task has to process an entire file.
    """
    scan_dfs = (
        spark.read.text(list(group_paths), lineSep="\n")
        .selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS scan_order",
            "value AS raw_line",
        )
        .withColumn("label", F.lit(label))
        for label, group_paths in paths.items()
    )
    df = materialize(reduce(DataFrame.unionByName, scan_dfs))
    numbered_df = number_rows(
        df, "line_index", ["scan_order"], F.col("block"), ["label", "path"]
    )
    decoded_path = (
        "regexp_replace(url_decode(replace(path, '+', '%2B')), '^file:/+', '/')"
    )
    return numbered_df.selectExpr(
        "label", f"{decoded_path} AS path", "line_index", "raw_line"
    )


def write_line_files(lines_df: DataFrame, lines_per_part: int = LINES_PER_PART) -> None:
    """Write rows of ``path, line_index, line_count, line`` as one text file per path.

    Large files are sorted and written in parallel as hidden part files, whose bytes are then
    concatenated. Each file is published atomically, and its path must not already exist.
    """
    spark = lines_df.sparkSession
    run_id = uuid.uuid4().hex

    def part_path(path: str, part: int) -> str:
        directory, filename = posixpath.split(path)
        return f"{directory}/.{filename}.{part}.{run_id}.tmp"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = iter_values(batches, ["path", "part", "parts", "line"])
        for (path, part, num_parts), rows in groupby(values, itemgetter(0, 1, 2)):
            with task_files.atomic_file(
                part_path(path, part) if num_parts > 1 else path, run_id
            ) as file:
                for *_, line in rows:
                    file.write(f"{line}\n".encode())
            record = {
                "folder": posixpath.dirname(path),
                "path": path,
                "parts": num_parts,
            }
            yield pa.RecordBatch.from_pylist([record])

    def concatenate_parts(path: str, num_parts: int) -> Iterator[Record]:
        with task_files.atomic_file(path, run_id) as file:
            for part in range(num_parts):
                with task_files.open_file(part_path(path, part)) as part_file:
                    shutil.copyfileobj(part_file, file, 1 << 20)
        yield {"joined": True}

    part_expr = f"line_index DIV {lines_per_part} AS part"
    num_parts_expr = f"(line_count - 1) DIV {lines_per_part} + 1 AS parts"
    sorted_df = (
        lines_df.selectExpr("path", part_expr, num_parts_expr, "line_index", "line")
        .repartition(task_count(spark), "path", "part")
        .sortWithinPartitions("path", "line_index")
    )
    parts_df = map_batches(
        sorted_df, write, "folder string, path string, parts bigint"
    ).selectExpr("folder", "IF(parts > 1, path, NULL) AS path", "parts")
    outputs = collect_bounded(parts_df.distinct(), "folders and long files")
    if multipart_files := [output.asDict() for output in outputs if output.path]:
        files_df = create_local_df(spark, multipart_files, parts_df.schema).repartition(
            len(multipart_files)
        )
        expand_rows(
            files_df, concatenate_parts, ["path", "parts"], "joined boolean"
        ).count()
    for directory in {output.folder for output in outputs}:
        task_files.remove_partial_files(directory, run_id)
