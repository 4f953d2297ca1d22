"""Classify URLs by explicit rules, falling back to path templates learned for each host.

A host's paths form a tree of segments. The trees of all hosts are generalised one level at a time
with aggregations and joins, so a large host is never collected into a single task.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uttermill.llm.frames import checkpoint_and_clean_shuffle
from uttermill.operators.joins import join_null_safe
from uttermill.settings import require_positive

_COUNT_COLUMNS = ("pages", "labelled", "bad")
_IDENTIFIER_PATTERN = r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for the prefix ``path`` on ``host`` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for generalising paths into templates and for blocking templates.

    A segment with siblings becomes a wildcard if it covers fewer than ``min_pages`` pages. A branch
    is also merged with its siblings if both sides have at least ``min_labels`` labels and their
    bad-page rates are within ``max_z`` standard errors. A template's purity is its bad-label rate,
    smoothed with ``prior_labels`` pseudo-labels at the corpus-wide rate (capped at 0.5). Templates
    with a purity of at least ``min_purity`` are blocked. For deeper paths, the segment at
    ``max_depth`` holds the whole remainder.
    """

    min_pages: int = 5
    min_labels: int = 5
    max_z: float = 2.0
    prior_labels: float = 2.0
    min_purity: float = 0.7
    max_depth: int = 6

    def __post_init__(self) -> None:
        require_positive(**vars(self))


def filter_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, template, purity`` per ``page_id, url`` row.

    ``is_bad`` is the page's label, or null if unknown. The longest matching rule applies, with ties
    broken by rule order. Unmatched pages are blocked if their template is blocked. The host runs
    from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased, and the path runs
    from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    """
    host = F.regexp_extract("url", "://([^/?#]*)", 1)
    parsed_df = pages.select(
        "page_id",
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        F.regexp_extract("url", "://[^/?#]*([^?#]*)", 1).alias("path"),
        is_bad.cast("boolean").alias("is_bad"),
    ).fillna("", ["host", "path"])
    parsed_df = checkpoint_and_clean_shuffle(
        parsed_df.withColumn("shape", _path_shape(settings.max_depth))
    )
    scored_df = join_null_safe(
        parsed_df, _build_templates(parsed_df, settings), ["host", "shape"]
    )
    rule = _match_longest_rule(rules)
    template_verdict = F.when(
        F.col("purity") >= settings.min_purity, "block"
    ).otherwise("allow")
    verdict = F.coalesce(rule["verdict"], template_verdict).alias("verdict")
    return scored_df.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict,
        "template",
        "purity",
    )


def _path_shape(max_depth: int) -> Column:
    """Split ``path`` into segments, replacing identifiers and numbers with placeholders."""
    masked = F.regexp_replace(
        F.regexp_replace("path", _IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    return F.slice(F.split(masked, "/", max_depth + 1), 2, max_depth)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(*matches, F.lit(None)).cast(
        "struct<name: string, verdict: string>"
    )


def _build_templates(parsed_df: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return ``host, shape, template, purity`` for each distinct host and path shape."""
    shapes = checkpoint_and_clean_shuffle(
        parsed_df.groupBy("host", "shape")
        .agg(
            *map(
                F.expr,
                ("count(*) pages", "count(is_bad) labelled", "count_if(is_bad) bad"),
            )
        )
        .withColumn("template", F.lit(""))
    )
    depth, bad_rate = shapes.selectExpr(
        "nvl(max(size(shape)), 0)", "nvl(try_divide(sum(bad), sum(labelled)), 0)"
    ).first()
    for level in range(depth):
        shapes = checkpoint_and_clean_shuffle(
            _extend_templates(shapes, level, settings)
        )
    prior = settings.prior_labels
    purity = (F.sum("bad") + prior * min(bad_rate, 0.5)) / (F.sum("labelled") + prior)
    purities = shapes.groupBy("host", "template").agg(purity.alias("purity"))
    return join_null_safe(shapes.drop(*_COUNT_COLUMNS), purities, ["host", "template"])


def _extend_templates(
    shapes: DataFrame, level: int, settings: TemplateSettings
) -> DataFrame:
    """Append the segment at ``level`` to each template, or ``*`` where branches are merged."""
    node_keys = ["host", "template"]
    shapes = shapes.withColumn("segment", F.get("shape", level))
    branches = (
        shapes.where("segment IS NOT NULL")
        .groupBy(*node_keys, "segment")
        .agg(*(F.sum(column).alias(column) for column in _COUNT_COLUMNS))
    )
    totals = branches.groupBy(*node_keys).agg(
        *(F.sum(column).alias(f"all_{column}") for column in _COUNT_COLUMNS)
    )

    pages, labelled, bad = map(F.col, _COUNT_COLUMNS)
    sibling_pages, sibling_labelled, sibling_bad = (
        F.expr(f"all_{c} - {c}") for c in _COUNT_COLUMNS
    )
    pooled_rate = F.expr("all_bad / all_labelled")
    std_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / labelled + 1 / sibling_labelled)
    )
    has_similar_rate = (
        F.abs(bad / labelled - sibling_bad / sibling_labelled)
        <= settings.max_z * std_error
    )
    next_segment = (
        F.when((pages < settings.min_pages) & (sibling_pages > 0), "*")
        .when(
            F.least(labelled, sibling_labelled) < settings.min_labels, F.col("segment")
        )
        .when(has_similar_rate, "*")
        .otherwise(F.col("segment"))
    )
    segment_mapping = join_null_safe(branches, totals, node_keys).select(
        *node_keys, "segment", next_segment.alias("step")
    )
    extended = join_null_safe(shapes, segment_mapping, [*node_keys, "segment"], "left")
    return extended.select(
        "host",
        "shape",
        *_COUNT_COLUMNS,
        F.concat_ws("/", "template", "step").alias("template"),
    )
