"""Error rates and error analysis of stored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uttermill.cluster import make_scratch_path
from uttermill.operators import alignment, checkpoints, scoring
from uttermill.operators.scoring import CHARACTERS, WORDS
from uttermill.plans import evaluation
from uttermill.queries import duckdb_sql as sql
from uttermill.settings import LANGUAGES, NEW_LANGUAGE
from uttermill.sources.tables import read_split, read_table

_MODEL_VALIDATION_ROWS_SQL = f"""(
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT model_id) FROM predictions)) AS model_id
        FROM utterances WHERE split = 'valid'
    ) LEFT JOIN {sql.LATEST_PREDICTIONS} USING (model_id, utt_id)
)"""
_FULLY_SCORED_SQL = sql.with_char_errors(sql.with_word_errors())


def _pairs(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Join each model's latest hypotheses to their utterance's transcript and ``extra_cols``."""
    latest = scoring.get_latest_predictions(read_table(spark, data_dir, "predictions"))
    utterances = read_table(spark, data_dir, "utterances").select(
        "utt_id", "text", *extra_cols
    )
    pairs = scoring.with_transcripts(latest, utterances)
    return pairs.select("model_id", "utt_id", *extra_cols, "text", "pred_text")


def _read_predictions_and_validation(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "predictions"), read_split(
        spark, data_dir, "valid"
    )


def upsert_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all incoming predictions into the prediction table and return the latest versions."""
    table = evaluation.PredictionTable(
        spark, output_dir or make_scratch_path(spark, "predictions")
    )
    table.backfill(read_table(spark, data_dir, "predictions"))
    return table.current()


CURRENT_PREDICTIONS_SQL = """
SELECT model_id, utt_id, first(pred_text ORDER BY written_at DESC) AS pred_text,
    max(written_at) AS written_at, count(DISTINCT written_at) AS versions
FROM predictions GROUP BY model_id, utt_id
"""


def pair_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each checkpoint's hypotheses to the validation set, flagging missing and extra ones."""
    return scoring.pair_predictions(*_read_predictions_and_validation(spark, data_dir))


PAIRED_PREDICTIONS_SQL = f"""
SELECT model_id, utt_id, if(written_at IS NULL, 'missing', 'paired') AS status, text,
    coalesce(pred_text, '') AS pred_text
FROM {_MODEL_VALIDATION_ROWS_SQL}
UNION ALL
SELECT model_id, utt_id, 'stray', NULL, coalesce(pred_text, '') FROM {sql.LATEST_PREDICTIONS}
WHERE utt_id NOT IN (SELECT utt_id FROM utterances WHERE split = 'valid')
"""


def utterance_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the word and character error rates of each prediction."""
    return scoring.score_rows(_pairs(spark, data_dir), WORDS, CHARACTERS).drop(
        "text", "pred_text"
    )


UTTERANCE_ERROR_RATES_SQL = f"""
SELECT model_id, utt_id, word_errors, ref_words, word_errors / nullif(ref_words, 0) AS wer,
    char_errors, ref_chars, char_errors / nullif(ref_chars, 0) AS cer
FROM {_FULLY_SCORED_SQL}
"""


def word_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each checkpoint's word error rate on every validation set."""
    return scoring.score_on_set(
        *_read_predictions_and_validation(spark, data_dir), ["dataset"], WORDS
    )


WORD_ERROR_RATE_SQL = f"""
SELECT model_id, dataset, count(*) AS utterances, count(*) - count(written_at) AS missing,
    {sql.WORD_TOTALS}
FROM {sql.with_word_errors(_MODEL_VALIDATION_ROWS_SQL)} GROUP BY model_id, dataset
"""


def char_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each checkpoint's character error rate per language."""
    scores = scoring.score_on_set(
        *_read_predictions_and_validation(spark, data_dir), ["lang"], CHARACTERS
    )
    return scores.drop("missing")


CHAR_ERROR_RATE_SQL = f"""
SELECT model_id, lang, count(*) AS utterances, sum(char_errors)::BIGINT AS char_errors,
    sum(ref_chars)::BIGINT AS ref_chars, {sql.CER} AS cer
FROM {sql.with_char_errors(_MODEL_VALIDATION_ROWS_SQL)} GROUP BY model_id, lang
"""


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each checkpoint's word errors into substitutions, deletions and insertions."""
    return alignment.error_breakdown(_pairs(spark, data_dir, "lang"))


def word_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each checkpoint's recognition accuracy per reference word."""
    return alignment.word_accuracy(_pairs(spark, data_dir))


def word_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each checkpoint's 100 most frequent word substitutions."""
    return alignment.word_confusions(_pairs(spark, data_dir))


def worst_utterances(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 highest-WER reference/hypothesis pairs per checkpoint and language."""
    return scoring.worst_utterances(_pairs(spark, data_dir, "lang")).select(
        "model_id", "utt_id", "lang", "place", "word_errors", "wer", "text", "pred_text"
    )


WORST_UTTERANCES_SQL = f"""
SELECT model_id, utt_id, lang, (row_number() OVER (
        PARTITION BY model_id, lang ORDER BY word_errors / ref_words DESC, word_errors DESC, utt_id
    ))::INTEGER AS place, word_errors, word_errors / ref_words AS wer, text, pred_text
FROM {sql.with_word_errors()} WHERE ref_words > 0 QUALIFY place <= 20
"""


def error_rate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of per-utterance error rates for each checkpoint."""
    return scoring.error_rate_histogram(_pairs(spark, data_dir))


ERROR_RATE_HISTOGRAM_SQL = f"""
SELECT model_id, metric, if(size = 0, -1, least(10 * errors // size, 10)) AS bin,
    count(*) AS utterances
FROM (
    SELECT model_id, unnest(['wer', 'cer']) AS metric, unnest([word_errors, char_errors]) AS errors,
        unnest([ref_words, ref_chars]) AS size
    FROM {_FULLY_SCORED_SQL}
) GROUP BY ALL
"""


def wer_by_duration_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each checkpoint's word error rate per training duration bucket."""
    return scoring.wer_by_duration_bucket(_pairs(spark, data_dir, "duration"))


WER_BY_BUCKET_SQL = f"""
SELECT model_id, if({sql.USABLE_DURATION} IS NULL, -1, {sql.bucket()}) AS bucket,
    count(*) AS utterances, {sql.WORD_TOTALS}
FROM {sql.with_word_errors()} GROUP BY model_id, bucket
"""


def explore_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tables for exploring each checkpoint's results and return a summary."""
    pairs = _pairs(spark, data_dir, "audio_filepath", "duration")
    return evaluation.explore_predictions(
        pairs, output_dir or make_scratch_path(spark, "explorer")
    )


PREDICTIONS_OVERVIEW_SQL = f"""
SELECT model_id, count(*) AS utterances, coalesce(sum({sql.USABLE_DURATION}), 0) / 3600 AS hours,
    list_unique(flatten(list({sql.words()})))::BIGINT AS vocabulary_size,
    list_unique(flatten(list({sql.characters()})))::BIGINT AS alphabet_size,
    {sql.WER} AS wer, {sql.CER} AS cer,
    count(*) FILTER ({sql.words()} = {sql.words("pred_text")}) AS exact_matches
FROM {_FULLY_SCORED_SQL} GROUP BY model_id
"""


def select_best_checkpoints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the five checkpoints with the lowest WER on the Hindi validation set."""
    predictions, validation = _read_predictions_and_validation(spark, data_dir)
    return evaluation.select_best_checkpoints(
        read_table(spark, data_dir, "checkpoints"),
        predictions,
        validation.where(validation["lang"] == NEW_LANGUAGE),
        output_dir or make_scratch_path(spark, "checkpoints"),
    )


BEST_CHECKPOINTS_SQL = f"""
WITH scores AS (
    SELECT model_id, count(*) - count(written_at) AS missing, {sql.WORD_TOTALS}
    FROM {sql.with_word_errors(_MODEL_VALIDATION_ROWS_SQL)}
    WHERE lang = 'hi' GROUP BY model_id HAVING count(written_at) > 0
)
SELECT model_id, (row_number() OVER (ORDER BY word_errors, model_id))::INTEGER AS place,
    run_name, step_no, word_errors, ref_words, missing, wer AS val_wer
FROM scores JOIN checkpoints USING (model_id) WHERE ref_words > 0 QUALIFY place <= 5
"""


def validation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the word error rate per language across the steps of each training run."""
    predictions, validation = _read_predictions_and_validation(spark, data_dir)
    return checkpoints.validation_curve(
        read_table(spark, data_dir, "checkpoints"),
        predictions,
        validation.where(validation["lang"].isin(*LANGUAGES)),
    )


VALIDATION_CURVE_SQL = f"""
WITH scores AS (
    SELECT model_id, lang, {sql.WER} AS wer FROM {sql.with_word_errors(_MODEL_VALIDATION_ROWS_SQL)}
    WHERE lang IN ('en', 'hi') GROUP BY model_id, lang
)
SELECT model_id, lang, run_name, step_no, wer, lag(wer) OVER along AS previous_wer,
    coalesce(wer < min(wer) OVER (along ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW), true)
        AS best_so_far
FROM scores JOIN checkpoints USING (model_id) WHERE wer IS NOT NULL
WINDOW along AS (PARTITION BY run_name, lang ORDER BY step_no, model_id)
"""


def compare_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of checkpoints on the utterances that both transcribed."""
    model_ids = scoring.get_model_ids(read_table(spark, data_dir, "predictions"))
    return checkpoints.compare_checkpoints(_pairs(spark, data_dir), model_ids)


HEAD_TO_HEAD_SQL = f"""
WITH scored AS (SELECT model_id, utt_id, word_errors AS errors FROM {sql.with_word_errors()})
SELECT a.model_id AS model_a, b.model_id AS model_b, count(*) AS shared,
    sum(a.errors)::BIGINT AS errors_a, sum(b.errors)::BIGINT AS errors_b,
    count(*) FILTER (a.errors < b.errors) AS a_better,
    count(*) FILTER (a.errors > b.errors) AS b_better, count(*) FILTER (a.errors = b.errors) AS tied
FROM scored a JOIN scored b ON a.utt_id = b.utt_id AND a.model_id < b.model_id GROUP BY ALL
"""


def wer_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% confidence intervals for WER, to distinguish real differences from noise."""
    return checkpoints.wer_confidence_intervals(_pairs(spark, data_dir))
