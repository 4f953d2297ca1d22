"""Mix data sources with weights that change during training, using only DataFrame operations.

Training progress is a position from 0 to 1. The integral of a source's weight schedule sets its
share of the token budget, and the integral up to a position gives how much of that share should be
consumed by then. Each source's documents are shuffled and repeated over several epochs, and each
sample is placed at the position where the scheduled consumption reaches its midpoint.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uttermill.cluster import materialize
from uttermill.functions.numeric import number_literal, random_key
from uttermill.llm.frames import prepare_join_keys, named, exclude_column_names
from uttermill.llm.words import WORD_PATTERN
from uttermill.operators.joins import fits_broadcast, join_null_safe
from uttermill.operators.ordering import random_span, running_totals
from uttermill.settings import SEED, require_positive

_PLAN_COLUMNS = ["size", "source_size", "target", "positions"]


def word_count() -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    size: Column,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and the ``positions`` at which each row is sampled.

    ``docs`` requires ``doc_id`` and ``source``; existing columns with the new names are replaced.
    ``schedules`` has one ``source, weights`` row per source: non-negative weights at evenly spaced
    positions, linearly interpolated. Null is treated as a regular source, and a source without a
    schedule is never sampled.

    The budget, ``budget_share`` of the total size, is split between sources by mean weight. Each
    target is capped at ``max_repeats`` times the source's size, and the excess is redistributed by
    weight. Documents are sampled whole, so a source misses its target by at most half a document.
    Rows with a null or non-positive size are never sampled. The plan depends only on the rows and
    ``seed``.
    """
    require_positive(budget_share=budget_share, max_repeats=max_repeats)
    passthrough_columns = exclude_column_names(docs.columns, _PLAN_COLUMNS)
    keyed_docs = docs.select(
        F.struct(*map(named, passthrough_columns)).alias("row"),
        "source",
        F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
        random_key("curriculum", ["doc_id"], seed).alias("key"),
    )
    source_sizes = keyed_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = join_null_safe(
        source_sizes, _integrate_schedules(schedules), ["source"], "left"
    )
    targets = materialize(_allocate_budget(sources, budget_share, max_repeats))
    targets = targets.hint("broadcast" if fits_broadcast(targets) else "merge")

    span = random_span(docs.sparkSession, F.col("key"))
    with_offsets = running_totals(
        keyed_docs, {"size": "size"}, ["key", "size"], span, by=["source"]
    )
    midpoints_sql = (
        f"transform(sequence(0, {max_repeats - 1}), "
        "lap -> lap * source_size + size_before + size / 2)"
    )
    target_areas_sql = (
        f"transform(filter({midpoints_sql}, middle -> size > 0 AND middle < target), "
        "middle -> middle / target * element_at(areas, -1))"
    )
    return join_null_safe(with_offsets, targets, ["source"]).selectExpr(
        "row.*",
        "size",
        "source_size",
        "target",
        f"{_inverse_integral_sql(target_areas_sql)} AS positions",
    )


def explode_in_training_order(plan: DataFrame) -> DataFrame:
    """Explode a plan's ``positions`` into one row per sample, range-sorted by ``position``."""
    samples = plan.withColumn("position", F.explode("positions")).drop("positions")
    return samples.orderBy("position", "doc_id")


def mix_documents(
    docs: DataFrame, schedules: DataFrame, size: Column, **options
) -> DataFrame:
    """Return the sampled rows in training order, including repeats, with the columns of ``docs``.

    ``options`` are passed to :func:`plan_curriculum`.
    """
    packed = docs.select(
        "doc_id", "source", size.alias("size"), F.struct("*").alias("document")
    )
    plan = plan_curriculum(packed, schedules, F.col("size"), **options)
    return explode_in_training_order(plan).select("document.*")


def with_stored_order(df: DataFrame, output_column: str) -> DataFrame:
    """Add ``output_column``, which numbers rows in the order they were written to Parquet.

    Spark scans files by size, so reading a stored mix does not preserve training order.
    Rows that do not come from files are numbered in their current order, with gaps.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        packed = df.select(
            F.struct("*").alias("row"), metadata["file_path"], metadata["row_index"]
        )
    except AnalysisException:
        return df.withColumn(output_column, F.monotonically_increasing_id())
    packed = packed.toDF("row", "path", "row_index").withColumn(
        "file", F.xxhash64("path")
    )
    # The global window has one row per file; Spark already holds that list in memory for the scan.
    offset_sql = "sum(count) OVER (ORDER BY length(path), path) - count AS before"
    file_offsets = prepare_join_keys(
        packed.groupBy("file", "path").count().selectExpr("file", offset_sql)
    )
    columns = (
        F.col("row")[column].alias(column)
        for column in exclude_column_names(df.columns, [output_column])
    )
    return packed.join(file_offsets, "file").select(
        *columns, F.expr("before + row_index").alias(output_column)
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Add each schedule's cumulative integral at every point (``areas``) and mean ``weight``."""
    is_valid_sql = (
        "count(*) OVER (PARTITION BY source) = 1 AND size(weights) > 0 "
        "AND forall(weights, w -> w >= 0 AND w < double('inf'))"
    )
    weights_sql = "CAST(IF(size(weights) = 1, concat(weights, weights), weights) AS array<double>)"
    error_sql = (
        "raise_error('every source needs one list of finite, non-negative weights')"
    )
    areas_sql = (
        "transform(weights, (w, i) -> "
        "aggregate(slice(weights, 1, i + 1), 0D, (total, v) -> total + v) - (weights[0] + w) / 2)"
    )
    return (
        schedules.selectExpr(
            "source", f"IF({is_valid_sql}, {weights_sql}, {error_sql}) AS weights"
        )
        .selectExpr("*", f"{areas_sql} AS areas")
        .selectExpr("*", "element_at(areas, -1) / (size(weights) - 1) AS weight")
    )


def _allocate_budget(
    sources: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's ``target`` by water-filling. The windows hold one row per source.

    Sources reach their caps in order of ``cap / weight``. Each source gives a candidate level
    (budget per unit of weight), assuming only the preceding sources are capped. The true level is
    the maximum of these candidates.
    """
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(F.try_divide("cap", "weight"), "source")
    preceding_caps = F.sum("cap").over(saturation_window) - F.col("cap")
    remaining_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(saturation_window)
        + F.col("weight")
    )
    budget = F.expr(f"sum(source_size) OVER () * {number_literal(float(budget_share))}")
    return (
        sources.fillna({"weight": 0.0})
        .withColumn("cap", F.expr(f"IF(weight > 0, source_size * {max_repeats}, 0)"))
        .withColumn(
            "level",
            F.when(
                F.col("weight") > 0,
                F.try_divide(budget - preceding_caps, remaining_weight),
            ),
        )
        .withColumn(
            "target",
            F.least(F.max("level").over(global_window) * F.col("weight"), "cap"),
        )
        .select("source", "source_size", "target", "weights", "areas")
    )


def _inverse_integral_sql(target_areas_sql: str) -> str:
    """Build SQL for the positions at which the schedule's integral reaches each target area.

    On a segment with initial weight ``w`` and slope ``r``, the area up to ``x`` is
    ``w * x + r * x * x / 2``. This is solved for ``x`` in a form that is also valid when ``r`` is 0.
    """
    indexed_areas_sql = (
        f"transform({target_areas_sql}, due -> "
        "named_struct('area', due, 'i', size(filter(areas, a -> a < due)) - 1))"
    )
    segments_sql = (
        f"transform({indexed_areas_sql}, at -> named_struct('i', at.i, 'rest', at.area - areas[at.i], "
        "'w', weights[at.i], 'r', weights[at.i + 1] - weights[at.i]))"
    )
    return (
        f"transform({segments_sql}, s -> (s.i + 2 * s.rest / "
        "(s.w + sqrt(greatest(s.w * s.w + 2 * s.r * s.rest, 0)))) / (size(weights) - 1))"
    )
