"""Consecutive row numbers, running totals and deterministic shuffles without a single-task sort.

A window partitioned by dataset, language or bucket would send a third of the corpus to one task.
Instead, the sort order is range-partitioned into consecutive *spans*. Rows are ranked within each
(group, span) pair, called a *cell*, and only the per-span totals, a few per core and group, are
accumulated across spans.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from uttermill.cluster import task_count
from uttermill.functions.numeric import random_key
from uttermill.settings import SEED, require_positive

_SPANS_PER_TASK = 8
_AMPLE_SPANS = 4_096


def span_count(spark: SparkSession, tasks: int | None = None) -> int:
    """Return a power-of-two span count sufficient to balance the largest group across tasks."""
    tasks = tasks or task_count(spark)
    return (
        1 << (max(tasks, min(_SPANS_PER_TASK * tasks, _AMPLE_SPANS)) - 1).bit_length()
    )


def random_span(spark: SparkSession, key: Column, tasks: int | None = None) -> Column:
    """Map a random key to evenly sized spans using its most significant bits."""
    return F.shiftright(key, 65 - span_count(spark, tasks).bit_length())


def with_quantile_span(
    rows: DataFrame, key: str, output_col: str, num_spans: int | None = None
) -> DataFrame:
    """Add ``output_col``, the quantile bucket of a numeric ``key``. Scans the column once.

    Quantiles keep spans evenly sized when values are skewed. They are approximate, but affect only
    load balancing and never the results.
    """
    num_spans = num_spans or span_count(rows.sparkSession)
    probs_sql = ", ".join(f"{index / num_spans}D" for index in range(1, num_spans + 1))
    quantiles = rows.selectExpr(
        f"percentile_approx({key}, array({probs_sql}), {4 * num_spans + 100})"
    ).first()
    # Each span starts just above the previous upper bound. Bucketizer requires at least two spans.
    splits = {
        math.nextafter(bound, math.inf) for bound in (quantiles[0] or [])[:-1]
    } or {0.0}
    bucketizer = Bucketizer(
        splits=[-math.inf, *sorted(splits), math.inf],
        inputCol=key,
        outputCol=output_col,
    )
    return bucketizer.transform(rows).withColumn(
        output_col, F.col(output_col).cast("int")
    )


def running_totals(
    rows: DataFrame,
    measures: Mapping[str, str],
    order_by: Sequence[str | Column],
    span: Column,
    by: Sequence[str] = (),
    tasks: int | None = None,
    cell_as: str | None = None,
) -> DataFrame:
    """Compute running totals of the SQL expressions in ``measures`` within each ``by`` group.

    For each name in ``measures``, adds ``<name>_before``, the sum over the group's preceding rows,
    and ``<name>_total``, the sum over the whole group. ``order_by`` must be unique within a group
    and ``span`` must be non-decreasing in that order. ``rows`` is scanned twice, so materialize it
    first if it is expensive to compute.

    If ``tasks`` is set, rows are repartitioned into that many partitions before their sort keys are
    computed, so only the input columns are shuffled. ``cell_as`` names an extra column holding the
    row's group and span; a ``groupBy`` that includes it needs no shuffle.
    """
    # Structs compare equal on null fields, so the join reuses the window's partitioning and sort.
    cell_key = F.struct(*by, span.alias("span"))
    keyed_df = rows.withColumn("_cell", cell_key)
    partitioned_df = (
        rows.repartition(tasks, cell_key).withColumn("_cell", cell_key)
        if tasks
        else keyed_df
    )
    partition_sql = (
        f"PARTITION BY {', '.join(f'_cell.{key}' for key in by)}" if by else ""
    )
    preceding_cells = f"{partition_sql} ORDER BY _cell.span ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    preceding_rows = (
        Window.partitionBy("_cell")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sum_exprs = {name: F.expr(f"sum({expr})") for name, expr in measures.items()}
    offsets_df = (
        keyed_df.groupBy("_cell")
        .agg(*(expr.alias(name) for name, expr in sum_exprs.items()))
        .selectExpr(
            "_cell",
            *(
                f"sum({name}) OVER ({preceding_cells}) AS _{name}_offset"
                for name in measures
            ),
            *(
                f"sum({name}) OVER ({partition_sql}) AS {name}_total"
                for name in measures
            ),
        )
    )
    local_sums = {
        f"_{name}_in_cell": expr.over(preceding_rows)
        for name, expr in sum_exprs.items()
    }
    return (
        partitioned_df.withColumns(local_sums)
        .join(offsets_df.hint("merge"), "_cell")
        .selectExpr(
            *(f"`{column}`" for column in rows.columns),
            *(
                f"nvl(_{n}_offset, 0) + nvl(_{n}_in_cell, 0) AS {n}_before"
                for n in measures
            ),
            *(f"{name}_total" for name in measures),
            *([f"_cell AS {cell_as}"] if cell_as else []),
        )
    )


def number_rows(
    rows: DataFrame,
    output_col: str,
    order_by: Sequence[str | Column],
    span: Column,
    by: Sequence[str] = (),
    count_as: str | None = None,
    tasks: int | None = None,
    cell_as: str | None = None,
) -> DataFrame:
    """Add ``output_col``, a consecutive zero-based row number within each ``by`` group.

    ``count_as`` names an extra column holding the group's row count. See :func:`running_totals` for
    ``order_by``, ``span``, ``tasks`` and ``cell_as``.
    """
    counted_df = running_totals(
        rows, {"_rows": "1"}, order_by, span, by, tasks, cell_as
    )
    if count_as:
        return counted_df.withColumnsRenamed(
            {"_rows_before": output_col, "_rows_total": count_as}
        )
    return counted_df.drop("_rows_total").withColumnRenamed("_rows_before", output_col)


def number_in_order(
    rows: DataFrame,
    output_col: str,
    key: str = "utt_id",
    by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Number each group's rows from 0, ordered by a numeric ``key`` unique within the group."""
    bucketed_df = with_quantile_span(rows, key, "_span")
    return number_rows(
        bucketed_df, output_col, [key], F.col("_span"), by, count_as
    ).drop("_span")


def number_at_random(
    rows: DataFrame,
    output_col: str,
    salt: str,
    ids: Sequence[str] = ("utt_id",),
    by: Sequence[str] = (),
    seed: int = SEED,
    epoch: int | str = 0,
    count_as: str | None = None,
    tasks: int | None = None,
    cell_as: str | None = None,
) -> DataFrame:
    """Number each group's rows from 0 in a pseudorandom order determined only by the arguments."""
    sort_key = random_key(salt, ids, seed, epoch)
    span = random_span(rows.sparkSession, sort_key, tasks)
    return number_rows(
        rows, output_col, [sort_key, *ids], span, by, count_as, tasks, cell_as
    )


def index_utterances(
    rows: DataFrame,
    key: str = "utt_id",
    by: Sequence[str] = ("dataset", "split", "lang"),
    count_as: str | None = None,
) -> DataFrame:
    """Add each row's ``row_index`` within its manifest and a ``file_name`` derived from it."""
    numbered_df = number_in_order(rows, "row_index", key, by, count_as)
    return numbered_df.selectExpr(
        "*", "format_string('%06d.wav', row_index) AS file_name"
    )


def seeded_shuffle(rows: DataFrame, epochs: int = 1, seed: int = SEED) -> DataFrame:
    """Repeat the rows per ``epoch_no`` and add ``place``, their shuffled position in that epoch."""
    require_positive(epochs=epochs)
    repeated_df = rows.selectExpr(
        f"explode(sequence(0, {epochs - 1})) AS epoch_no", "*"
    )
    return number_at_random(
        repeated_df, "place", "epoch", by=["epoch_no"], seed=seed, epoch="epoch_no"
    )


def shuffle_within_buffer(
    rows: DataFrame,
    buffer_size: int,
    by: Sequence[str] = (),
    seed: int = SEED,
    epoch: int = 0,
) -> DataFrame:
    """Add ``place`` by permuting ``read_place`` within each block of ``buffer_size`` rows."""
    require_positive(buffer_size=buffer_size)
    buffer_start = F.expr(f"read_place DIV {buffer_size} * {buffer_size}")
    sort_key = random_key("buffer", ["utt_id"], seed, epoch)
    buffer_window = Window.partitionBy(*by, buffer_start).orderBy(
        sort_key, "read_place"
    )
    return rows.withColumn(
        "place", buffer_start + F.row_number().over(buffer_window) - 1
    )


def explode_range(
    rows: DataFrame, start_sql: str, end_sql: str, output_col: str, block: int = 4_096
) -> DataFrame:
    """Repeat each row for every integer from ``start_sql`` to ``end_sql``, inclusive.

    Both bounds are SQL expressions. Ranges are distributed across tasks in chunks of ``block``
    values, so a single row can expand to billions.
    """
    block_starts_sql = f"sequence(bigint({start_sql}), bigint({end_sql}), {block}L)"
    block_values_sql = (
        f"sequence(_start, _start + least({end_sql} - _start, {block - 1}))"
    )
    return (
        rows.where(f"{start_sql} <= {end_sql}")
        .selectExpr("*", f"explode({block_starts_sql}) AS _start")
        .repartition(task_count(rows.sparkSession))
        .selectExpr("*", f"explode({block_values_sql}) AS {output_col}")
        .drop("_start")
    )
