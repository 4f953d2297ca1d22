"""Score hypotheses against reference transcripts.

Error rates are micro-averaged: total errors divided by total reference length, never a mean of
per-row rates. A rate can exceed 1, and is null when there is no reference text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uttermill.cluster import collect_bounded, distribute_package, task_count
from uttermill.functions.edits import char_distance, word_distance
from uttermill.functions.numeric import count_edges_below, valid_duration_or_null
from uttermill.functions.text import char_count, word_count, words
from uttermill.operators.joins import join_null_safe
from uttermill.operators.profiling import metric_histogram
from uttermill.settings import MAIN_BUCKETS, validate_bucket_edges

PREDICTION_KEYS = ["model_id", "utt_id"]


@dataclass(frozen=True)
class ErrorUnit:
    """A scoring unit (words or characters) and the names of its output columns."""

    errors: str
    length: str
    rate: str

    def rate_sql(self) -> str:
        return f"try_divide({self.errors}, {self.length}) AS {self.rate}"

    def transcript_length(self) -> Column:
        return word_count("text") if self == WORDS else char_count("text")


WORDS = ErrorUnit("word_errors", "ref_words", "wer")
CHARACTERS = ErrorUnit("char_errors", "ref_chars", "cer")


def get_latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction per model and utterance, deduplicating retries and reruns."""
    return predictions.groupBy(*PREDICTION_KEYS).agg(
        F.expr("max_by(pred_text, written_at) AS pred_text"),
        F.expr("max(written_at) AS written_at"),
    )


def with_transcripts(hypotheses: DataFrame, utterances: DataFrame) -> DataFrame:
    """Join hypotheses (at most one per model) to their utterances, dropping unmatched rows.

    Both sides grow with the corpus and compress well, so a sort-merge join is forced to prevent a
    broadcast based on size estimates. The partition count is fixed because scoring takes far
    longer than the input size suggests.
    """
    partitioned_df = hypotheses.repartition(
        task_count(hypotheses.sparkSession), "utt_id"
    )
    return partitioned_df.hint("merge").join(utterances, "utt_id")


def score_rows(pairs: DataFrame, *units: ErrorUnit) -> DataFrame:
    """Score ``pred_text`` against ``text``, adding errors, reference length and rate per unit."""
    words_df = pairs.withColumns(
        {"_expected": words("text"), "_heard": words("pred_text")}
    )
    metrics = {}
    if WORDS in units:
        metrics[WORDS.errors] = word_distance("_expected", "_heard")
        metrics[WORDS.length] = F.expr("size(_expected)")
    if CHARACTERS in units:
        distribute_package(pairs.sparkSession)
        metrics[CHARACTERS.errors] = char_distance("text", "pred_text")
        metrics[CHARACTERS.length] = char_count("text")
    metric_exprs = (
        sql for unit in units for sql in (unit.errors, unit.length, unit.rate_sql())
    )
    return words_df.withColumns(metrics).selectExpr(*pairs.columns, *metric_exprs)


def aggregate_errors(
    scored_df: DataFrame, by: Sequence[str], *units: ErrorUnit
) -> DataFrame:
    """Aggregate scored rows per group into ``utterances`` and per-unit errors, length and rate."""
    sum_exprs = (
        f"sum({name}) AS {name}"
        for unit in units
        for name in (unit.errors, unit.length)
    )
    totals = scored_df.groupBy(*by).agg(
        F.expr("count(*) AS utterances"), *map(F.expr, sum_exprs)
    )
    metric_exprs = (
        sql for unit in units for sql in (unit.errors, unit.length, unit.rate_sql())
    )
    return totals.selectExpr(*by, "utterances", *metric_exprs)


def error_rates(pairs: DataFrame, by: Sequence[str], *units: ErrorUnit) -> DataFrame:
    """Score reference-hypothesis pairs and aggregate the results per group."""
    return aggregate_errors(score_rows(pairs, *units), by, *units)


def get_model_ids(predictions: DataFrame) -> list[int]:
    """Return the ids of the checkpoints that have predictions, in ascending order."""
    model_ids_df = predictions.select("model_id").distinct()
    return sorted(row.model_id for row in collect_bounded(model_ids_df, "checkpoints"))


def _replicate_per_model(df: DataFrame, predictions: DataFrame) -> DataFrame:
    model_ids_sql = ", ".join(f"{model_id}L" for model_id in get_model_ids(predictions))
    return df.selectExpr(
        f"explode(CAST(array({model_ids_sql}) AS array<bigint>)) AS model_id", "*"
    )


def pair_predictions(predictions: DataFrame, validation: DataFrame) -> DataFrame:
    """Full outer join each model's latest predictions to the validation utterances.

    ``status`` is ``paired``, ``missing`` (no prediction) or ``stray`` (not in the validation set).
    """
    expected_df = _replicate_per_model(
        validation.selectExpr("utt_id", "text", "true listed"), predictions
    )
    status = """CASE WHEN listed IS NULL THEN 'stray' WHEN written_at IS NULL THEN 'missing'
                     ELSE 'paired' END"""
    return expected_df.join(
        get_latest_predictions(predictions), PREDICTION_KEYS, "full"
    ).selectExpr(
        *PREDICTION_KEYS,
        f"{status} AS status",
        "text",
        "nvl(pred_text, '') AS pred_text",
    )


def score_on_set(
    predictions: DataFrame,
    validation: DataFrame,
    by: Sequence[str],
    unit: ErrorUnit = WORDS,
) -> DataFrame:
    """Score every model on all of ``validation``, treating ``missing`` hypotheses as empty.

    The error count of an empty hypothesis equals the reference length. Missing utterances are
    therefore scored by subtracting the matched totals from the validation totals, without
    generating a row for each one.
    """
    validation_totals = validation.groupBy(*by).agg(
        F.expr("count(*) AS set_rows"),
        F.sum(unit.transcript_length()).alias("set_length"),
    )
    pairs = with_transcripts(get_latest_predictions(predictions), validation)
    keys = ["model_id", *by]
    matched_totals = error_rates(pairs, keys, unit)
    return (
        join_null_safe(
            _replicate_per_model(validation_totals, predictions),
            matched_totals,
            keys,
            "left",
        )
        .selectExpr(
            *keys,
            "set_rows AS utterances",
            "set_rows - nvl(utterances, 0) AS missing",
            f"set_length + nvl({unit.errors} - {unit.length}, 0) AS {unit.errors}",
            f"set_length AS {unit.length}",
        )
        .selectExpr("*", unit.rate_sql())
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_sql: str, n: int
) -> DataFrame:
    """Return the first ``n`` rows per group by ``order_sql``, with a 1-based rank in ``place``.

    Spark applies the limit in each input partition before the shuffle, so large groups are safe.
    """
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(by)} ORDER BY {order_sql}) AS place"
    return df.selectExpr("*", rank_sql).where(f"place <= {int(n)}")


def worst_utterances(
    pairs: DataFrame,
    by: Sequence[str] = ("model_id", "lang"),
    n: int = 20,
    unit: ErrorUnit = WORDS,
) -> DataFrame:
    """Return the ``n`` pairs with the highest error rate per group, excluding empty references."""
    scored_df = score_rows(pairs.where(unit.transcript_length() > 0), unit)
    return top_n_per_group(
        scored_df, by, f"{unit.rate} DESC, {unit.errors} DESC, utt_id", n
    )


def error_rate_histogram(
    pairs: DataFrame, by: Sequence[str] = ("model_id",), bins: int = 10
) -> DataFrame:
    """Compute histograms of per-row WER and CER.

    The last bin holds rates of 1 or more, and bin -1 holds undefined rates.
    """
    units = (WORDS, CHARACTERS)
    bin_exprs = {
        u.rate: f"IF({u.length} = 0, -1, least({bins}L * {u.errors} DIV {u.length}, {bins}))"
        for u in units
    }
    return metric_histogram(score_rows(pairs, *units), bin_exprs, by)


def wer_by_duration_bucket(
    pairs: DataFrame, edges: Sequence[float] = MAIN_BUCKETS.edges
) -> DataFrame:
    """Compute WER per model and duration bucket; bucket -1 holds rows without a valid duration."""
    bucket = F.when(valid_duration_or_null().isNull(), -1).otherwise(
        count_edges_below("duration", validate_bucket_edges(edges))
    )
    return error_rates(
        pairs.withColumn("bucket", bucket), ["model_id", "bucket"], WORDS
    )
