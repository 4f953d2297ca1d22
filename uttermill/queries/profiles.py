"""Statistics for profiling a corpus before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uttermill.operators import profiling
from uttermill.queries.duckdb_sql import USABLE_DURATION, words
from uttermill.settings import LANGUAGES
from uttermill.sources.tables import read_split, read_table

_WORD_ROWS_SQL = (
    f"(SELECT utt_id, dataset, split, lang, unnest({words()}) AS word FROM utterances)"
)


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count utterances and hours by dataset, split and language, with subtotals."""
    return profiling.corpus_summary(read_table(spark, data_dir, "utterances"))


CORPUS_SUMMARY_SQL = f"""
SELECT (3 - grouping(dataset) - grouping(split) - grouping(lang))::INTEGER AS level,
    dataset, split, lang, count(*) AS utterances, count(seconds) AS timed,
    coalesce(sum(seconds), 0) / 3600 AS hours, min(seconds) AS min_duration,
    avg(seconds) AS mean_duration, max(seconds) AS max_duration
FROM (SELECT *, {USABLE_DURATION} AS seconds FROM utterances) GROUP BY ROLLUP (dataset, split, lang)
"""


def corpus_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of duration, word count and speaking rate."""
    return profiling.corpus_histograms(read_table(spark, data_dir, "utterances"))


CORPUS_HISTOGRAMS_SQL = f"""
SELECT split, lang, metric, floor(least(amount, 60))::INTEGER AS bin, count(*) AS utterances
FROM (
    SELECT split, lang, unnest(['duration', 'words', 'chars_per_second']) AS metric,
        unnest([duration, len({words()}), length(coalesce(text, '')) / duration]) AS amount
    FROM utterances WHERE {USABLE_DURATION} IS NOT NULL
) GROUP BY ALL
"""


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each language's vocabulary, with occurrence, utterance and dataset counts per word."""
    return profiling.word_frequencies(read_table(spark, data_dir, "utterances"))


WORD_FREQUENCIES_SQL = f"""
SELECT lang, word, count(*) AS occurrences, count(DISTINCT utt_id) AS utterances,
    count(DISTINCT dataset) AS datasets, count(*) / sum(count(*)) OVER (PARTITION BY lang) AS share
FROM {_WORD_ROWS_SQL} GROUP BY lang, word
"""


def unseen_validation_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """List validation words that are absent from the training text of the same language."""
    train, validation = (
        read_split(spark, data_dir, split) for split in ("train", "valid")
    )
    return profiling.find_unseen_words(validation, train)


UNSEEN_WORDS_SQL = f"""
SELECT lang, word, count(*) AS occurrences, count(DISTINCT utt_id) AS utterances,
    min(utt_id) AS first_utt_id
FROM {_WORD_ROWS_SQL} WHERE split IN ('train', 'valid')
GROUP BY lang, word HAVING bool_and(split = 'valid')
"""


def vocabulary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each validation set's out-of-vocabulary (OOV) rate against the training text."""
    train, validation = (
        read_split(spark, data_dir, split) for split in ("train", "valid")
    )
    return profiling.vocabulary_stats(validation, lexicon=profiling.word_counts(train))


VOCABULARY_STATS_SQL = f"""
SELECT dataset, lang, count(*) AS words, count(DISTINCT word) AS vocabulary_size,
    count(*) FILTER (NOT seen) AS unseen_words,
    count(DISTINCT word) FILTER (NOT seen) AS unseen_vocabulary, unseen_words / words AS unseen_rate
FROM (SELECT *, bool_or(split = 'train') OVER (PARTITION BY lang, word) seen FROM {_WORD_ROWS_SQL})
WHERE split = 'valid' GROUP BY dataset, lang
"""


def character_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find, per language, the most frequent characters that cover 99% of the training text."""
    return profiling.character_coverage(read_split(spark, data_dir, "train"))


CHARACTER_COVERAGE_SQL = r"""
WITH counts AS (
    SELECT lang, unicode(letter) AS code_point, count(*) AS occurrences
    FROM (SELECT lang, unnest(regexp_extract_all(text, '[^ \t\r\n]')) AS letter
          FROM utterances WHERE split = 'train')
    GROUP BY ALL
)
SELECT *, (row_number() OVER ranked)::INTEGER AS place,
    sum(occurrences) OVER ranked / sum(occurrences) OVER whole AS covered_share,
    (sum(occurrences) OVER ranked - occurrences) * 100 < sum(occurrences) OVER whole * 99 AS kept
FROM counts
WINDOW whole AS (PARTITION BY lang), ranked AS (PARTITION BY lang ORDER BY -occurrences, code_point)
"""


def approx_corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each corpus's vocabulary size and duration percentiles (used to choose limits)."""
    return profiling.approx_corpus_profile(read_table(spark, data_dir, "utterances"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each language's most frequent words without building its full vocabulary."""
    utterances = read_table(spark, data_dir, "utterances")
    return profiling.approx_frequent_words(
        utterances.where(utterances["lang"].isin(*LANGUAGES))
    )
