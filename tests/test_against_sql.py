"""Check that every query with a SQL equivalent returns the same rows as DuckDB."""

import pytest

from uttermill.queries import (
    audio,
    buckets,
    feeds,
    ingest,
    manifests,
    mixtures,
    profiles,
    scores,
    shards,
    streaming,
    tokens,
)

CORPORA = ["handmade", "sf0.01"]
SQL_BY_QUERY = {
    ingest.resolve_source_splits: ingest.SOURCE_SPLITS_SQL,
    manifests.read_manifests: manifests.GOOD_LINES_SQL,
    manifests.validate_manifests: manifests.MANIFEST_VALIDATION_SQL,
    manifests.write_manifests: manifests.WRITTEN_MANIFESTS_SQL,
    manifests.merge_manifest_reruns: manifests.MANIFEST_CHANGES_SQL,
    manifests.concat_corpora: manifests.COMBINED_CORPUS_SQL,
    manifests.filter_duration: manifests.KEPT_UTTERANCES_SQL,
    manifests.duration_limit_report: manifests.DURATION_LIMITS_SQL,
    manifests.index_utterances: manifests.UTTERANCE_INDEX_SQL,
    audio.attach_audio: audio.ATTACHED_AUDIO_SQL,
    audio.find_stale_audio: audio.STALE_AUDIO_SQL,
    shards.resolve_shard_ranges: shards.SHARD_RANGES_SQL,
    mixtures.read_mixture: mixtures.MIXTURE_ROWS_SQL,
    mixtures.assemble_language_mixture: mixtures.SHARD_RUNS_SQL,
    mixtures.mixture_exposure: mixtures.MIXTURE_EXPOSURE_SQL,
    buckets.estimate_duration_bins: buckets.DURATION_BINS_SQL,
    buckets.estimate_mixture_bins: buckets.MIXTURE_BINS_SQL,
    buckets.plan_batch_sizes: buckets.BATCH_SIZES_SQL,
    buckets.derive_bucket_settings: buckets.BUCKET_SETTINGS_SQL,
    buckets.assign_buckets: buckets.BUCKETED_UTTERANCES_SQL,
    buckets.padding_report: buckets.PADDING_REPORT_SQL,
    buckets.compare_batching_modes: buckets.BATCHING_MODES_SQL,
    feeds.validation_feed: feeds.VALIDATION_BATCHES_SQL,
    feeds.limit_training_batches: feeds.EPOCH_LANGUAGES_SQL,
    profiles.corpus_summary: profiles.CORPUS_SUMMARY_SQL,
    profiles.corpus_histograms: profiles.CORPUS_HISTOGRAMS_SQL,
    profiles.word_frequencies: profiles.WORD_FREQUENCIES_SQL,
    profiles.unseen_validation_words: profiles.UNSEEN_WORDS_SQL,
    profiles.vocabulary_stats: profiles.VOCABULARY_STATS_SQL,
    profiles.character_coverage: profiles.CHARACTER_COVERAGE_SQL,
    tokens.build_aggregate_tokenizer: tokens.AGGREGATE_VOCABULARY_SQL,
    tokens.detokenize_outputs: tokens.DECODED_OUTPUTS_SQL,
    tokens.token_language_mix: tokens.TOKEN_LANGUAGES_SQL,
    tokens.score_decoder_outputs: tokens.DECODER_SCORES_SQL,
    scores.upsert_predictions: scores.CURRENT_PREDICTIONS_SQL,
    scores.pair_predictions: scores.PAIRED_PREDICTIONS_SQL,
    scores.utterance_error_rates: scores.UTTERANCE_ERROR_RATES_SQL,
    scores.word_error_rate: scores.WORD_ERROR_RATE_SQL,
    scores.char_error_rate: scores.CHAR_ERROR_RATE_SQL,
    scores.worst_utterances: scores.WORST_UTTERANCES_SQL,
    scores.error_rate_histogram: scores.ERROR_RATE_HISTOGRAM_SQL,
    scores.wer_by_duration_bucket: scores.WER_BY_BUCKET_SQL,
    scores.explore_predictions: scores.PREDICTIONS_OVERVIEW_SQL,
    scores.select_best_checkpoints: scores.BEST_CHECKPOINTS_SQL,
    scores.validation_curve: scores.VALIDATION_CURVE_SQL,
    scores.compare_checkpoints: scores.HEAD_TO_HEAD_SQL,
    streaming.stream_manifest_totals: streaming.MANIFEST_TOTALS_SQL,
    streaming.stream_checkpoint_scores: streaming.CHECKPOINT_SCORES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(corpus, query):
    corpus.assert_matches_sql(query, SQL_BY_QUERY[query])
