"""Detect and redact PII using only SQL expressions, without a shuffle.

High-recall patterns generate overlapping candidate spans (:mod:`uttermill.llm.pii_candidates`).
Boosted trees score each candidate on format and context features, and those whose calibrated
probability exceeds the threshold for their kind are selected. *Base* spans (well-formed emails,
IPv4 addresses, card numbers and international phone numbers) are always selected.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uttermill.cluster import materialize
from uttermill.llm.array_sql import let, prefix_scan
from uttermill.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from uttermill.llm.calibration import Calibration, fit_calibration
from uttermill.llm.pii_candidates import KINDS, N_FEATURES, candidates_sql, features_sql
from uttermill.settings import require_positive


@dataclass(frozen=True)
class SpanClassifier:
    trees: BoostedTrees
    calibration: Calibration
    thresholds: Mapping[str, float]


def fit_span_classifier(
    examples: DataFrame, min_precision: float = 0.98, max_candidates: int = 50_000
) -> SpanClassifier:
    """Train a classifier on rows of ``text`` and ground-truth ``spans`` (``kind, start, end``).

    A candidate is positive if it exactly matches a ground-truth span. At most ``max_candidates``
    are sampled by hash and split 75/25 by text. The training split fits the trees. The holdout
    split calibrates them and sets each kind's threshold: the lowest probability, at least 0.5,
    that meets ``min_precision``.
    """
    require_positive(min_precision=min_precision, max_candidates=max_candidates)
    is_match = (
        "exists(spans, s -> s.kind = c.kind AND s.start = c.start AND s.end = c.end)"
    )
    # Use explode_outer because a plain explode makes Spark evaluate the array twice.
    rows = (
        materialize(examples.selectExpr("nvl(text, '') AS text", "spans"))
        .selectExpr(
            "xxhash64(text) AS draw", "spans", f"explode_outer({candidates_sql()}) AS c"
        )
        .where("c IS NOT NULL")
        .selectExpr(
            "draw",
            "c.kind",
            f"{features_sql()} AS features",
            f"nvl({is_match}, false) AS label",
        )
        .orderBy("draw", "features", "label")
        .limit(max_candidates)
        .collect()
    )
    features = np.array([row.features for row in rows], np.int64).reshape(
        -1, N_FEATURES
    )
    labels = np.array([row.label for row in rows], np.int64)
    kinds = np.array([row.kind for row in rows], str)
    is_holdout = np.array([row.draw % 4 == 0 for row in rows], bool)

    trees = fit_boosted_trees(features[~is_holdout], labels[~is_holdout])
    log_odds = trees.log_odds(features)
    calibration = fit_calibration(log_odds[is_holdout], labels[is_holdout])
    thresholds = {}
    for kind in KINDS:
        mask = is_holdout & (kinds == kind)
        thresholds[kind] = _select_threshold(
            calibration(log_odds[mask]), labels[mask], min_precision
        )
    return SpanClassifier(trees, calibration, thresholds)


def find_pii(docs: DataFrame, model: SpanClassifier) -> DataFrame:
    """Add or replace the ``spans`` column with the detected PII spans, sorted by start offset.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, a ``base`` flag
    and a ``probability`` (1 for base spans). Spans may overlap, but a span fully contained in
    another is dropped unless it is a base span. Null text has no spans.
    """
    return docs.withColumn(
        "spans", F.expr(let("text", "nvl(text, '')", _spans_sql(model)))
    )


def redact_pii(
    docs: DataFrame, model: SpanClassifier, length_column: str | None = None
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. For redacted rows,
    ``length_column`` is set to the new length. All other values, including null text, are unchanged.
    """
    # Slice a character array because, unlike substr, its cost does not grow with the offset.
    segments = (
        "transform(spans, (s, i) -> IF(s.start < reach[i], '', array_join(slice("
        "letters, reach[i] + 1, s.start - reach[i]), '') || '[' || upper(s.kind) || ']'))"
    )
    redacted = f"array_join({segments}, '') || substr(text, element_at(reach, -1) + 1)"
    redacted = let(
        "letters",
        "split(text, '')",
        let("reach", _running_max_end_sql("spans"), redacted),
    )
    spans = let("text", "nvl(text, '')", _spans_sql(model))
    redacted_or_null = let("spans", spans, f"IF(size(spans) > 0, {redacted}, NULL)")
    columns = {name: F.col("row")[name] for name in docs.columns}
    columns["text"] = F.coalesce("changed", columns["text"])
    if length_column:
        columns[length_column] = F.coalesce(F.length("changed"), columns[length_column])
    packed_df = docs.selectExpr("struct(*) AS row", f"{redacted_or_null} AS changed")
    return packed_df.select(*(value.alias(name) for name, value in columns.items()))


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest exclusive threshold, at least 0.5, that meets ``min_precision``."""
    for threshold in [0.5, *np.unique(probabilities[probabilities > 0.5]).tolist()]:
        selected = labels[probabilities > threshold]
        if selected.sum() >= min_precision * len(selected):
            break
    return threshold


def _running_max_end_sql(spans: str) -> str:
    """Build SQL for the maximum end offset before each span, followed by the overall maximum."""
    return prefix_scan(f"concat(array(0), {spans}.end)", "greatest(a, b)")


def _spans_sql(model: SpanClassifier) -> str:
    probability = let("f", features_sql(), model.calibration.sql(model.trees.sql("f")))
    # The leading fields are the sort key: start offset, then longest first, then base spans first.
    scored = (
        f"transform({candidates_sql()}, c -> named_struct('start', c.start, 'back', -c.end, "
        "'added', NOT c.base, 'kind', c.kind, 'end', c.end, "
        f"'probability', IF(c.base, 1D, {probability})))"
    )
    threshold_cases = " ".join(
        f"WHEN '{kind}' THEN {threshold!r}D"
        for kind, threshold in model.thresholds.items()
    )
    selected = f"filter({scored}, s -> NOT s.added OR s.probability > CASE s.kind {threshold_cases} END)"
    pruned = let(
        "reach",
        _running_max_end_sql("chosen"),
        "filter(chosen, (s, i) -> NOT s.added OR s.end > reach[i])",
    )
    return (
        f"transform({let('chosen', f'sort_array({selected})', pruned)}, s -> named_struct("
        "'kind', s.kind, 'start', s.start, 'end', s.end, 'base', NOT s.added, "
        "'probability', s.probability))"
    )
