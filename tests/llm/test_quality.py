"""Tests for the quality rules and discriminant classifier against reference implementations."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows, collect_rows, create_df, index_by_key
from uttermill.llm import queries
from uttermill.llm.quality_classifier import (
    N_FEATURES,
    extract_document_features,
    fit_discriminant,
    score_quality,
)
from uttermill.llm.quality_rules import apply_quality_rules, fit_log_ratios
from uttermill.llm.words import hash_words

LABELS_SCHEMA = "doc_id bigint, label int"
BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def plain_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def make_corrupted_text(seed):
    """Generate low-quality text with symbols inserted between words."""
    return (
        "### ".join(words(prose(seed)))
        if seed % 2
        else "!! ".join(words(prose(seed).upper()))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\x00é😀 \n\xa0", max_size=60), min_size=2, max_size=6))
def test_word_hashes_match_iff_words_are_equal(texts):
    hashed = hash_words(pa.array(texts)[1:])
    tokens = [word for text in texts[1:] for word in words(text)]
    assert hashed.counts.tolist() == [len(words(text)) for text in texts[1:]]
    assert (
        len(set(zip(tokens, hashed.values)))
        == len(set(tokens))
        == len(set(hashed.values))
    )


def test_rules_match_reference_counts(spark):
    def extract_ngrams(text):
        return [*words(text), *pairwise(words(text))]

    clean_texts = [prose(seed, 40) for seed in range(20)]
    texts = [
        *clean_texts,
        make_corrupted_text(1),
        make_corrupted_text(2),
        clean_texts[0] + clean_texts[0],
        clean_texts[1] + prose(0, 10) * 2,
        *EDGE_CASE_TEXTS,
    ]
    trusted_counts, raw_counts = (
        Counter(ngram for text in corpus for ngram in extract_ngrams(text))
        for corpus in (clean_texts, texts)
    )
    scale = trusted_counts.total() / raw_counts.total()

    docs_df = with_conflicting_columns(create_documents_df(spark, texts))
    result_df = apply_quality_rules(
        docs_df, fit_log_ratios(create_documents_df(spark, clean_texts), docs_df)
    )
    expected = [(doc_id, *plain_counts(text)) for doc_id, text in enumerate(texts)]
    assert_rows(result_df.select("doc_id", *BASE_COLUMNS), expected)
    for row in collect_rows(result_df):
        ngrams = extract_ngrams(texts[row.doc_id])
        log_ratio_sum = sum(
            math.log((trusted_counts[ngram] + 4) / (raw_counts[ngram] * scale + 4))
            for ngram in ngrams
        )
        assert row.log_ratio == pytest.approx(
            log_ratio_sum / max(len(ngrams), 1), abs=0.02
        )
        assert row.kept == (not row.base_failed and row.log_ratio >= -0.25)


def test_only_base_rules_apply_without_trusted_text(spark):
    docs_df = create_documents_df(spark, [prose(1), make_corrupted_text(1), None])
    empty_df = create_documents_df(spark, [])
    result_df = apply_quality_rules(docs_df, fit_log_ratios(empty_df, docs_df))
    assert_rows(result_df.select("doc_id", "kept"), [(0, True), (1, True), (2, False)])
    assert_rows(apply_quality_rules(empty_df, fit_log_ratios(empty_df, empty_df)), [])


def test_rules_on_sample_documents(sample_corpus):
    rows_by_id = index_by_key(
        collect_rows(sample_corpus.run(queries.quality_verdicts)), "doc_id"
    )
    for doc in sample_corpus.rows("documents"):
        assert tuple(
            getattr(rows_by_id[doc.doc_id], name) for name in BASE_COLUMNS
        ) == plain_counts(doc.text)
    labelled_rows = [
        (rows_by_id[label.doc_id], label.quality)
        for label in sample_corpus.rows("labels")
    ]
    assert (
        np.mean(
            [
                row.kept
                for row, is_clean in labelled_rows
                if is_clean and not row.base_failed
            ]
        )
        > 0.99
    )
    assert np.mean([row.kept for row, is_clean in labelled_rows if not is_clean]) < 0.1


def test_discriminant_matches_reference_formula(spark):
    rng = np.random.default_rng(0)
    labels = np.arange(900) % 3 > 0
    features = rng.normal(size=(900, N_FEATURES)) * np.where(labels, 1.2, 1)[:, None]
    features_df = create_df(
        spark, "doc_id bigint, features array<double>", list(enumerate(features))
    )
    labels_df = create_df(spark, LABELS_SCHEMA, list(enumerate(labels.astype(int))))
    model = fit_discriminant(features_df, labels_df, pooling=0.3, shrinkage=0.2)

    samples_by_class = [features[~labels], features[labels]]
    pooled_cov = sum(
        np.cov(samples.T, bias=True) * len(samples) for samples in samples_by_class
    ) / len(features)
    densities = []
    for samples in samples_by_class:
        class_cov = 0.8 * (0.7 * np.cov(samples.T, bias=True) + 0.3 * pooled_cov)
        class_cov += 0.2 * np.diag(np.diag(pooled_cov))
        centred = features - samples.mean(axis=0)
        squared_distances = (centred @ np.linalg.inv(class_cov) * centred).sum(axis=1)
        densities.append(
            (len(samples) + 1)
            * np.exp(-squared_distances / 2)
            / np.sqrt(np.linalg.det(class_cov))
        )
    assert_rows(
        score_quality(features_df, model), enumerate(densities[1] / sum(densities))
    )


@pytest.mark.parametrize("labelled", [0, 1, 120])
def test_classifier_handles_edge_cases(spark, labelled):
    texts = [prose(n) if n % 5 else make_corrupted_text(n) for n in range(150)]
    labels = [(n, int(n % 5 > 0)) for n in range(labelled)] + [(0, None), (None, 1)]
    features_df = extract_document_features(
        with_conflicting_columns(create_documents_df(spark, texts + EDGE_CASE_TEXTS))
    )
    model = fit_discriminant(features_df, create_df(spark, LABELS_SCHEMA, labels))
    scores = [
        row.score
        for row in collect_rows(score_quality(features_df, model).orderBy("doc_id"))
    ]
    assert len(scores) == 150 + len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for score in scores
    )
    if labelled > 1:
        assert [score >= 0.3 for score in scores[:150]] == [
            n % 5 > 0 for n in range(150)
        ]
    else:
        assert scores == pytest.approx([1 / (2 + labelled)] * len(scores))
        assert_rows(
            score_quality(
                extract_document_features(create_documents_df(spark, [])), model
            ),
            [],
        )


def test_classifier_accuracy_on_held_out_documents(sample_corpus):
    rows_by_id = index_by_key(
        collect_rows(sample_corpus.run(queries.quality_scores)), "doc_id"
    )
    labelled_rows = [
        (rows_by_id[label.doc_id], label.quality)
        for label in sample_corpus.rows("labels")
    ]
    assert (
        np.mean(
            [
                row.predicted == is_clean
                for row, is_clean in labelled_rows
                if row.held_out
            ]
        )
        > 0.95
    )
