"""Corpus profiling: size summaries, histograms, and word and character frequencies."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uttermill.cluster import materialize, repartition_small_input
from uttermill.functions.numeric import valid_duration_or_null
from uttermill.functions.text import (
    WORD_DELIMITERS,
    char_count,
    characters,
    word_count,
    words,
)
from uttermill.operators.joins import join_null_safe
from uttermill.settings import CHARACTER_COVERAGE

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# The maximum error of Spark's frequent-items sketch is this factor * total count / items tracked.
_FREQUENT_SKETCH_ERROR = 2.625


def explode_items(df: DataFrame, array_col: str, output_col: str) -> DataFrame:
    """Explode ``array_col``, setting ``first_in_row`` once per distinct element of each row.

    The flag lets a single aggregation count both occurrences and rows without shuffling row ids.
    """
    other_cols = [column for column in df.columns if column != array_col]
    return (
        df.selectExpr(*other_cols, f"sort_array({array_col}) AS _items")
        # Use the outer variant so Spark does not recompute the array to filter out empty ones.
        .selectExpr("*", f"posexplode_outer(_items) AS (_at, {output_col})")
        .where("_at IS NOT NULL")
        .selectExpr(
            *other_cols,
            output_col,
            f"NOT {output_col} <=> get(_items, _at - 1) AS first_in_row",
        )
    )


def _explode_words_with_first_flag(df: DataFrame, *columns: str) -> DataFrame:
    words_df = repartition_small_input(df.select(*columns, "text")).select(
        *columns, words("text").alias("words")
    )
    return explode_items(words_df, "words", "word")


def _explode_words(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return repartition_small_input(df.select(*by, "text")).select(
        *by, F.explode(words("text")).alias("word")
    )


def corpus_summary(
    df: DataFrame, by: Sequence[str] = ("dataset", "split", "lang")
) -> DataFrame:
    """Aggregate utterance counts, hours and duration statistics per group, with subtotals.

    ``level`` is the number of grouping keys used. Subtotals are rolled up from the finest-grained
    groups, so the corpus is aggregated only once.
    """
    group_stats = (
        df.withColumn("seconds", valid_duration_or_null())
        .groupBy(*by)
        .agg(
            F.expr("count(*) AS clips"),
            F.expr("count(seconds) AS timed_clips"),
            F.expr("sum(seconds) AS seconds"),
            F.expr("min(seconds) AS shortest"),
            F.expr("max(seconds) AS longest"),
        )
    )
    # Add a zero-count placeholder group so that an empty corpus still produces a grand total.
    placeholder_df = df.sparkSession.range(0, 1, 1, 1).selectExpr(
        "0L AS clips", "0L AS timed_clips"
    )
    groups = group_stats.unionByName(placeholder_df, allowMissingColumns=True)
    rollup_df = groups.rollup(*by).agg(
        F.expr(f"{len(by)} - bit_count(grouping_id()) AS level"),
        F.expr("sum(clips) AS utterances"),
        F.expr("sum(timed_clips) AS timed"),
        F.expr("nvl(sum(seconds), 0D) / 3600 AS hours"),
        F.expr("min(shortest) AS min_duration"),
        F.expr("try_divide(sum(seconds), sum(timed_clips)) AS mean_duration"),
        F.expr("max(longest) AS max_duration"),
    )
    return rollup_df.where("utterances > 0 OR level = 0").selectExpr(
        "level", "* EXCEPT (level)"
    )


def metric_histogram(
    df: DataFrame, bin_exprs: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    """Count ``utterances`` per group, ``metric`` and ``bin``.

    ``bin_exprs`` maps each metric to the SQL expression that computes its bin.
    """
    stack_args = ", ".join(
        f"'{metric}', int({bin_sql})" for metric, bin_sql in bin_exprs.items()
    )
    return (
        df.selectExpr(*by, f"stack({len(bin_exprs)}, {stack_args}) AS (metric, bin)")
        .groupBy(*by, "metric", "bin")
        .agg(F.expr("count(*) AS utterances"))
    )


def corpus_histograms(
    df: DataFrame, by: Sequence[str] = ("split", "lang"), max_bin: int = 60
) -> DataFrame:
    """Compute histograms of duration, word count and speaking rate with a bin width of 1."""
    lengths_df = df.where(valid_duration_or_null().isNotNull()).withColumns(
        {"n_words": word_count("text"), "n_chars": char_count("text")}
    )
    metric_exprs = {
        "duration": "duration",
        "words": "n_words",
        "chars_per_second": "n_chars / duration",
    }
    bin_exprs = {
        metric: f"floor(least({expr}, {max_bin}))"
        for metric, expr in metric_exprs.items()
    }
    return metric_histogram(lengths_df, bin_exprs, by)


def word_counts(df: DataFrame, by: Sequence[str] = ("lang",)) -> DataFrame:
    """Count the ``occurrences`` of each ``word`` per group."""
    return (
        _explode_words(df, by)
        .groupBy(*by, "word")
        .agg(F.expr("count(*) AS occurrences"))
    )


def word_frequencies(df: DataFrame) -> DataFrame:
    """Count occurrences, utterances and datasets per language and word, with relative frequency."""
    dataset_counts = (
        _explode_words_with_first_flag(df, "lang", "dataset")
        .groupBy("lang", "word", "dataset")
        .agg(
            F.expr("count(*) AS occurrences"),
            F.expr("count_if(first_in_row) AS utterances"),
        )
    )
    counts = dataset_counts.groupBy("lang", "word").agg(
        F.expr("sum(occurrences) AS occurrences"),
        F.expr("sum(utterances) AS utterances"),
        F.expr("count(*) AS datasets"),
    )
    counts = materialize(counts)
    totals = counts.groupBy("lang").agg(F.expr("sum(occurrences) AS total"))
    return join_null_safe(counts, totals, ["lang"]).selectExpr(
        *counts.columns, "occurrences / total AS share"
    )


def find_unseen_words(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return the words in ``df`` that never occur in ``reference_df`` for the same language.

    Both inputs are unioned and aggregated together, so partial aggregation reduces frequent words
    before the shuffle.
    """
    lexicon = _explode_words(reference_df, ["lang"]).selectExpr("*", "true AS known")
    return (
        _explode_words_with_first_flag(df, "lang", "utt_id")
        .unionByName(lexicon, allowMissingColumns=True)
        .groupBy("lang", "word")
        .agg(
            F.expr("count(*) AS occurrences"),
            F.expr("count_if(first_in_row) AS utterances"),
            F.expr("min(utt_id) AS first_utt_id"),
            F.expr("count(known) AS known_uses"),
        )
        .where("known_uses = 0")
        .drop("known_uses")
    )


def vocabulary_stats(
    df: DataFrame, lexicon: DataFrame, by: Sequence[str] = ("dataset",)
) -> DataFrame:
    """Compute vocabulary size and out-of-vocabulary statistics per group and language.

    ``lexicon`` lists the known words in its ``lang`` and ``word`` columns.
    """
    join_keys = ["lang", "word"]
    known_words = (
        lexicon.select(*join_keys)
        .distinct()
        .selectExpr("*", "true AS known")
        .hint("merge")
    )
    return (
        join_null_safe(word_counts(df, [*by, "lang"]), known_words, join_keys, "left")
        .groupBy(*by, "lang")
        .agg(
            F.expr("sum(occurrences) AS words"),
            F.expr("count(*) AS vocabulary_size"),
            F.expr("sum(IF(known, 0, occurrences)) AS unseen_words"),
            F.expr("count_if(known IS NULL) AS unseen_vocabulary"),
        )
        .selectExpr("*", "unseen_words / words AS unseen_rate")
    )


def character_coverage(
    df: DataFrame,
    coverage: float = CHARACTER_COVERAGE,
    text_col: str = "text",
    weight_sql: str = "1",
) -> DataFrame:
    """Rank each language's characters by frequency and compute their cumulative coverage.

    ``kept`` marks the smallest set of characters that reaches ``coverage``. Whitespace between
    words is excluded. ``weight_sql`` is a SQL expression for how often a row's text occurs.
    The window functions run over distinct characters, so partition size is bounded by Unicode.
    """
    if not 0 < coverage <= 1:
        raise ValueError(f"coverage must be above 0 and at most 1, got {coverage}")
    delimiter_codes = ", ".join(str(ord(character)) for character in WORD_DELIMITERS)
    window_spec = "PARTITION BY lang ORDER BY occurrences DESC, code_point"
    return (
        repartition_small_input(
            df.selectExpr("lang", text_col, f"{weight_sql} AS weight")
        )
        .select("lang", "weight", F.explode(characters(text_col)).alias("letter"))
        .groupBy("lang", F.expr("ascii(letter) AS code_point"))
        .agg(F.expr("sum(weight) AS occurrences"))
        .where(f"code_point NOT IN ({delimiter_codes})")
        .selectExpr(
            "*",
            f"row_number() OVER ({window_spec}) AS place",
            f"sum(occurrences) OVER ({window_spec}) AS covered",
            "sum(occurrences) OVER (PARTITION BY lang) AS total",
        )
        .selectExpr(
            "* EXCEPT (covered, total)",
            "covered / total AS covered_share",
            f"covered - occurrences < {float(coverage)!r}BD * total AS kept",
        )
    )


def approx_corpus_profile(
    df: DataFrame,
    by: Sequence[str] = ("dataset",),
    percentiles: Sequence[int] = (1, 50, 95, 99),
) -> DataFrame:
    """Estimate vocabulary size and duration percentiles per group, shuffling only sketches."""
    quantiles_sql = ", ".join(f"{percent / 100}D" for percent in percentiles)
    duration_stats = (
        df.withColumn("seconds", valid_duration_or_null())
        .groupBy(*by)
        .agg(
            F.expr("count(*) AS utterances"),
            F.expr(
                f"percentile_approx(seconds, array({quantiles_sql}), 2000) AS found"
            ),
        )
    )
    vocabulary_sizes = (
        _explode_words(df, by)
        .groupBy(*by)
        .agg(
            F.expr(
                f"hll_sketch_estimate(hll_sketch_agg(word, {_DISTINCT_SKETCH_BITS})) AS size"
            )
        )
    )
    return join_null_safe(duration_stats, vocabulary_sizes, by, "left").selectExpr(
        *by,
        "utterances",
        "nvl(size, 0) AS vocabulary_size",
        *(
            f"found[{index}] AS p{percent:02d}"
            for index, percent in enumerate(percentiles)
        ),
    )


def approx_frequent_words(
    df: DataFrame,
    by: Sequence[str] = ("lang",),
    share: float = 0.001,
    slack: float = 0.0002,
) -> DataFrame:
    """Find the words that make up at least ``share`` of a group's text using a fixed-size sketch.

    Words below ``share - slack`` are never reported, and the error in ``estimate`` is at most
    ``slack / 2``. Both bounds are fractions of ``total_words``.
    """
    if not 0 < slack < share <= 1:
        raise ValueError("share and slack must satisfy 0 < slack < share <= 1")
    top_k = math.ceil(1 / (share - slack))
    max_items_tracked = max(math.ceil(_FREQUENT_SKETCH_ERROR / (slack / 2)), top_k)
    return (
        _explode_words(df, by)
        .groupBy(*by)
        .agg(
            F.expr(f"approx_top_k(word, {top_k}, {max_items_tracked}) AS top"),
            F.expr("count(*) AS total_words"),
        )
        .selectExpr(*by, "inline(top) AS (word, estimate)", "total_words")
        .where(f"estimate >= {share - slack / 2!r}D * total_words")
    )
