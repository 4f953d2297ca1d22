"""Weighted mixtures of corpora.

A mixture has one row per source, with its ``dataset``, ``weight`` and ``tags``. Weights apply to
utterance counts rather than hours, and only their ratios matter. A source is *active* if it has
rows and a finite positive weight.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uttermill.cluster import collect_bounded, create_local_df, materialize
from uttermill.operators.ordering import (
    explode_range,
    number_at_random,
    number_rows,
    span_count,
)
from uttermill.settings import SEED

# Maximum copies of a row to generate within its partition; more are distributed across tasks.
_MAX_LOCAL_PASSES = 64


@dataclass(frozen=True)
class Source:
    """A mixture entry with its row count and normalised weight."""

    dataset: str
    weight: float | None
    tags: dict[str, str | None]
    utterances: int
    share: Fraction

    @property
    def status(self) -> str:
        if self.share:
            return "active"
        return "no_usable_weight" if self.utterances else "no_rows"


def concat_corpora(*corpora: DataFrame) -> DataFrame:
    """Union manifests into one unweighted corpus, keeping duplicates. Missing columns are null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), corpora
    )


def _with_source_totals(
    df: DataFrame, mixture_df: DataFrame, *agg_exprs: str
) -> DataFrame:
    """Add per-source ``utterances``, ``active_weight`` and any ``agg_exprs`` to the mixture."""
    totals_df = df.groupBy("dataset").agg(*map(F.expr, ("count(*) AS n", *agg_exprs)))
    return (
        mixture_df.select("dataset", "weight", "tags")
        .join(totals_df, "dataset", "left")
        .selectExpr(
            "* EXCEPT (n)",
            "nvl(n, 0) AS utterances",
            "IF(n > 0 AND weight > 0 AND weight < double('inf'), weight, 0D) AS active_weight",
        )
    )


def measure_sources(df: DataFrame, mixture_df: DataFrame) -> list[Source]:
    """Count each source's rows and normalise the weights using their exact decimal values."""
    source_stats = collect_bounded(
        _with_source_totals(df, mixture_df), "mixture sources"
    )
    weights = {row.dataset: Fraction(repr(row.active_weight)) for row in source_stats}
    total_weight = sum(weights.values()) or 1
    sources = (
        Source(
            r.dataset,
            r.weight,
            r.tags or {},
            r.utterances,
            weights[r.dataset] / total_weight,
        )
        for r in source_stats
    )
    return sorted(sources, key=lambda source: source.dataset)


def source_table(spark: SparkSession, sources: Sequence[Source]) -> DataFrame:
    """Convert ``sources`` to a DataFrame whose ``status`` explains why a source is inactive."""
    return create_local_df(
        spark,
        (dict(vars(s), share=float(s.share), status=s.status) for s in sources),
        "dataset string, weight double, tags map<string, string>, utterances bigint, "
        "share double, status string",
    )


def annotate_sources(
    df: DataFrame, sources: Sequence[Source], tag_columns: Sequence[str] = ("lang",)
) -> DataFrame:
    """Filter to rows from active sources and add ``tags``, ``weight`` and ``draw_chance``.

    ``weight`` is the source's normalised weight and ``draw_chance`` is the row's sampling
    probability. Each of the ``tag_columns`` is overridden by the tag of the same name, if set.
    """
    active_df = source_table(
        df.sparkSession, [s for s in sources if s.share]
    ).selectExpr(
        "dataset", "tags", "share AS weight", "share / utterances AS draw_chance"
    )
    tag_exprs = {
        name: F.expr(
            f"coalesce(tags['{name}'], {name if name in df.columns else 'NULL'})"
        )
        for name in tag_columns
    }
    return df.join(F.broadcast(active_df), "dataset").withColumns(tag_exprs)


def allocate_draws(sources: Sequence[Source], draws: int) -> dict[str, int]:
    """Allocate quotas summing to ``draws`` by largest remainder, breaking ties by dataset name."""
    exact = {source.dataset: source.share * draws for source in sources if source.share}
    quotas = {dataset: math.floor(value) for dataset, value in exact.items()}
    by_remainder = sorted(
        exact, key=lambda dataset: (quotas[dataset] - exact[dataset], dataset)
    )
    for dataset in by_remainder[: draws - sum(quotas.values())]:
        quotas[dataset] += 1
    return quotas


def sample_rows(
    df: DataFrame, sources: Sequence[Source], draws: int | None = None, seed: int = SEED
) -> DataFrame:
    """Sample each source's ``quota`` of rows, numbered by ``draw_no`` and ``pass_no``.

    Sources smaller than their quota are oversampled in full passes, reshuffled on each pass, and
    larger ones are downsampled. ``draws`` defaults to the total row count of the active sources.
    """
    if draws is None:
        draws = sum(source.utterances for source in sources if source.share)
    quotas = allocate_draws(sources, draws)
    allocations = [
        {"dataset": s.dataset, "source_rows": s.utterances, "quota": quotas[s.dataset]}
        for s in sources
        if quotas.get(s.dataset)
    ]
    schema = "dataset string, source_rows bigint, quota bigint"
    eligible_df = df.join(
        F.broadcast(create_local_df(df.sparkSession, allocations, schema)), "dataset"
    )
    last_pass_sql = "((quota - 1) DIV source_rows)"
    if all(
        entry["quota"] <= _MAX_LOCAL_PASSES * entry["source_rows"]
        for entry in allocations
    ):
        passes_df = eligible_df.selectExpr(
            "*", f"explode(sequence(0L, {last_pass_sql})) AS pass_no"
        )
    else:
        passes_df = explode_range(eligible_df, "0", last_pass_sql, "pass_no")
    id_cols = ["pass_no", "utt_id"]
    group_cols = ["dataset", "pass_no"]
    return (
        number_at_random(passes_df, "turn", "draw", id_cols, group_cols, seed)
        .selectExpr("*", "pass_no * source_rows + turn AS draw_no")
        .where("draw_no < quota")
        .drop("turn", "source_rows")
    )


def weighted_mix(
    df: DataFrame, mixture_df: DataFrame, draws: int | None = None, seed: int = SEED
) -> DataFrame:
    """Run :func:`sample_rows` and add ``place``, a global index that interleaves sources evenly."""
    sampled_df = materialize(
        sample_rows(df, measure_sources(df, mixture_df), draws, seed)
    )
    progress_sql = "(draw_no + 0.5D) / quota"
    span = F.expr(f"floor({progress_sql} * {span_count(sampled_df.sparkSession)})")
    return number_rows(
        sampled_df, "place", [F.expr(progress_sql), "dataset"], span
    ).drop("quota")


def mixture_exposure(df: DataFrame, mixture_df: DataFrame) -> DataFrame:
    """Report each source's fraction of samples and of audio time, and its expected pass count.

    The unpartitioned windows process only one row per source.
    """

    def fraction_of_total_sql(column: str) -> str:
        return f"nvl(try_divide({column}, sum({column}) OVER ()), 0D)"

    return (
        _with_source_totals(df, mixture_df, "sum(duration) AS seconds")
        .fillna(0.0, "seconds")
        .selectExpr("*", f"{fraction_of_total_sql('active_weight')} AS draw_share")
        .selectExpr(
            "*",
            "draw_share * seconds / greatest(utterances, 1) AS drawn_seconds",
            "sum(IF(active_weight > 0, utterances, 0)) OVER () AS draws",
        )
        .selectExpr(
            "dataset",
            "utterances",
            "seconds",
            "draw_share",
            f"{fraction_of_total_sql('drawn_seconds')} AS time_share",
            "draw_share * draws / greatest(utterances, 1) AS passes",
        )
    )
