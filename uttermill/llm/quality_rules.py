"""Filter documents by their n-gram likelihood ratio between a trusted corpus and the raw corpus."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from uttermill.llm.batches import count_over_texts, map_texts
from uttermill.llm.text_statistics import BASE_COUNTS_SCHEMA, compute_base_counts
from uttermill.llm.words import Hashes, hash_words
from uttermill.settings import require_positive

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def fit_log_ratios(
    trusted_docs: DataFrame,
    raw_docs: DataFrame,
    buckets: int = 1 << 20,
    pseudo_count: float = 4.0,
) -> np.ndarray:
    """Estimate ``log(p_trusted / p_raw)`` for each hash bucket of word unigrams and bigrams.

    Both multinomials are estimated from all texts in their corpus. Raw counts are scaled to the
    trusted total before both are smoothed with the same ``pseudo_count``, so a bucket penalises a
    document only to the extent that the trusted corpus is large enough to have observed it. This
    lets one threshold work across corpus sizes. If either corpus has no words, all log ratios are 0.
    """
    require_positive(buckets=buckets, pseudo_count=pseudo_count)

    def get_bucket_ids(texts: pa.Array) -> np.ndarray:
        return np.concatenate(
            [
                ngrams.values
                for ngrams in _hash_ngrams_to_buckets(hash_words(texts), buckets)
            ]
        )

    trusted_counts, raw_counts = (
        count_over_texts(docs, get_bucket_ids, buckets)
        for docs in (trusted_docs, raw_docs)
    )
    expected = (
        raw_counts * (trusted_counts.sum() / raw_counts.sum())
        if raw_counts.any()
        else trusted_counts
    )
    return np.log((trusted_counts + pseudo_count) / (expected + pseudo_count)).astype(
        np.float32
    )


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: np.ndarray,
    threshold: float = -0.25,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, the base counts, ``base_failed``, ``kept`` and ``log_ratio``.

    ``log_ratio`` is the mean of ``log_ratios`` over a text's unigrams and bigrams, or 0 if it has
    none. A text fails the base rules if it has fewer than 20 words (including null or empty text)
    or more than 30% of its words are in repeated passages. ``kept`` is true if it passes these
    rules and its ``log_ratio`` is at least ``threshold``.
    """

    def evaluate_batch(texts: pa.Array) -> dict:
        words = hash_words(texts)
        counts = compute_base_counts(texts, words)
        is_repetitive = (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * words.counts
        )
        base_failed = (words.counts < MIN_WORDS) | is_repetitive
        ngram_buckets = _hash_ngrams_to_buckets(words, len(log_ratios))
        total = sum(
            np.bincount(g.owners, log_ratios[g.values], len(texts))
            for g in ngram_buckets
        )
        mean_log_ratio = total / np.maximum(
            sum(ngrams.counts for ngrams in ngram_buckets), 1
        )
        passed = ~base_failed & (mean_log_ratio >= threshold)
        return counts | {
            "base_failed": base_failed,
            "kept": passed,
            "log_ratio": mean_log_ratio,
        }

    output_schema = (
        f"{BASE_COUNTS_SCHEMA}, base_failed boolean, kept boolean, log_ratio double"
    )
    return map_texts(docs, evaluate_batch, output_schema, keep)


def _hash_ngrams_to_buckets(words: Hashes, buckets: int) -> list[Hashes]:
    """Return the hash bucket indices as ``[unigrams, bigrams]``."""
    ngrams = (words, words.ngrams(2))
    return [
        Hashes((g.values % np.uint64(buckets)).astype(np.int64), g.counts)
        for g in ngrams
    ]
