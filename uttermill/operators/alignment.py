"""Word-level error analysis based on aligning each hypothesis with its reference transcript."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uttermill.cluster import distribute_package
from uttermill.functions.edits import align
from uttermill.functions.text import split_words, words
from uttermill.operators.scoring import top_n_per_group

_ALIGNMENT_AGGREGATES = (
    "count_if(ref_word = pred_word) AS hits",
    "count_if(ref_word != pred_word) AS substitutions",
    "count(ref_word) - count(pred_word) AS deletions",
)


def align_words(pairs: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``ref_word`` with its aligned ``pred_word``, which is null for deletions.

    ``heard_words`` is the hypothesis word count on a pair's first row and 0 on the rest. A pair
    with no reference words yields one row in which both words are null.
    """
    distribute_package(pairs.sparkSession)

    @F.arrow_udf("array<int>")
    def align_batch(references: pa.Array, hypotheses: pa.Array) -> pa.Array:
        text_pairs = zip(references.to_pylist(), hypotheses.to_pylist())
        alignments = [
            align(split_words(ref), split_words(hyp)) for ref, hyp in text_pairs
        ]
        return pa.array(alignments, pa.list_(pa.int32()))

    return (
        pairs.select(
            *columns,
            align_batch("text", "pred_text").alias("partners"),
            words("text").alias("expected"),
            words("pred_text").alias("heard"),
        )
        .selectExpr("*", "posexplode_outer(partners) AS (at, partner)")
        .selectExpr(
            *columns,
            "get(expected, at) AS ref_word",
            "get(heard, partner) AS pred_word",
            "IF(at > 0, 0, size(heard)) AS heard_words",
        )
    )


def error_breakdown(
    pairs: DataFrame, by: Sequence[str] = ("model_id", "lang")
) -> DataFrame:
    """Count ``hits``, ``substitutions``, ``deletions`` and ``insertions`` per group."""
    insertions = "sum(heard_words) - count(pred_word) AS insertions"
    return (
        align_words(pairs, *by)
        .groupBy(*by)
        .agg(*map(F.expr, (*_ALIGNMENT_AGGREGATES, insertions)))
    )


def word_accuracy(pairs: DataFrame, by: Sequence[str] = ("model_id",)) -> DataFrame:
    """Compute hits, substitutions, deletions and accuracy per group and reference ``word``."""
    return (
        align_words(pairs, *by)
        .where("ref_word IS NOT NULL")
        .groupBy(*by, F.col("ref_word").alias("word"))
        .agg(*map(F.expr, ("count(*) AS occurrences", *_ALIGNMENT_AGGREGATES)))
        .selectExpr("*", "hits / occurrences AS accuracy")
    )


def word_confusions(
    pairs: DataFrame, by: Sequence[str] = ("model_id",), top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` most frequent ``ref_word`` to ``pred_word`` substitutions per group."""
    confusions = (
        align_words(pairs, *by)
        .where("ref_word != pred_word")
        .groupBy(*by, "ref_word", "pred_word")
        .agg(F.expr("count(*) AS occurrences"))
    )
    ranked = top_n_per_group(
        confusions, by, "occurrences DESC, ref_word, pred_word", top_n
    )
    return ranked.select(*by, "place", "ref_word", "pred_word", "occurrences")
