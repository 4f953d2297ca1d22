"""Tests for the block-max index against a full scan, and for toxicity scoring on held-out text."""

import os
import pickle
import re

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import Corpus, assert_rows, collect_rows, create_df, index_by_key
from uttermill.llm import queries
from uttermill.llm.block_max_index import BlockMaxIndex, SparseVectors
from uttermill.llm.toxicity import fit_toxicity, score_toxicity

LABELS_SCHEMA = "doc_id bigint, label int"
# Synthetic toxic terms.
INSULTS = ["Grobnik", "snarfle!", "DWEEZ"]


def test_index_matches_full_scan():
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 4, (700, 30)) * (rng.random((700, 30)) < 0.08)
    dense = dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)
    vectors = SparseVectors(
        dense.nonzero()[1], dense[dense > 0], (dense > 0).sum(axis=1)
    )
    index = BlockMaxIndex(vectors, 30, block_rows=8)
    for query, (terms, weights) in zip(dense[:200], vectors.rows()):
        similarities = (dense @ query).round(9)
        expected = sorted(
            np.flatnonzero(similarities), key=lambda row_id: -similarities[row_id]
        )[:5]
        row_ids, scores = index.nearest(terms, weights, 5)
        assert row_ids.tolist() == expected and np.allclose(
            scores, similarities[expected]
        )


def test_index_size_is_linear_in_postings():
    n = 20_000
    index = BlockMaxIndex(
        SparseVectors(np.arange(n), np.ones(n), np.ones(n, np.int64)), n
    )
    assert len(pickle.dumps(index)) < 100 * n
    assert index.nearest(np.array([n - 1]), np.ones(1), 5)[0].tolist() == [n - 1]


def test_vocabulary_includes_all_discriminative_terms(spark):
    # Use 2,100 frequent synthetic toxic terms, plus a rarer one that ranks below all of them.
    frequent_terms_text = " ".join(f"grob{n}" for n in range(2_100))
    suffixes = [frequent_terms_text] * 30 + [INSULTS[0]] * 20 + [""] * 150
    docs_df = create_documents_df(
        spark, [f"{prose(n)} {suffix}" for n, suffix in enumerate(suffixes)]
    )
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(n, int(bool(suffix))) for n, suffix in enumerate(suffixes)],
    )
    unseen_df = create_documents_df(spark, [f"{prose('unseen')} {INSULTS[0]}"])
    model = fit_toxicity(docs_df, labels_df)
    (row,) = collect_rows(score_toxicity(unseen_df, model))
    assert row.score > 0.5 and len(row.evidence) == model.k
    assert len(model.vocabulary.words) == 2_101
    with pytest.raises(ValueError, match="at most 2,100 telling words"):
        fit_toxicity(docs_df, labels_df, max_terms=2_100)


def test_scores_and_evidence(spark):
    texts = [f"{prose(n)} {INSULTS[n % 3] if n % 4 == 0 else ''}" for n in range(300)]
    labels = [(n, int(n % 4 == 0)) for n in range(240)] + [
        (1, None),
        (2, 1),
        (4, 1),
        (999, 1),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*texts, *EDGE_CASE_TEXTS, texts[0]])
    )
    model = fit_toxicity(
        docs_df, create_df(spark, LABELS_SCHEMA, labels), examples_per_class=100
    )
    assert np.bincount(model.labels).tolist() == [100, 60] and 2 not in model.doc_ids

    rows_by_id = index_by_key(collect_rows(score_toxicity(docs_df, model)), "doc_id")
    duplicate = rows_by_id.pop(len(rows_by_id) - 1)
    assert (duplicate.score, duplicate.evidence) == (
        rows_by_id[0].score,
        rows_by_id[0].evidence,
    )
    for doc_id, row in rows_by_id.items():
        is_toxic = doc_id < 300 and doc_id % 4 == 0
        assert row.score > 0.8 if is_toxic else row.score < 0.1
        assert {neighbor["doc_id"] % 12 for neighbor in row.evidence} == (
            {doc_id % 12} if is_toxic else set()
        )


@pytest.fixture(scope="module")
def rants(spark):
    """Return texts and a fitted model. Every fourth text has several toxic terms; a few clean texts have one."""

    def get_toxic_terms(n):
        if n % 4 == 0:
            return [*INSULTS, *INSULTS[: n % 3]]
        return [INSULTS[n % 3]] if n % 40 == 1 else []

    texts = [" ".join([prose(n, 20 + 3 * n), *get_toxic_terms(n)]) for n in range(240)]
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(n, int(n % 4 == 0)) for n in range(240)]
    )
    return texts, fit_toxicity(
        create_documents_df(spark, texts), labels_df, max_terms=len(INSULTS)
    )


def test_evidence_matches_top_k_cosine_similarities(spark, rants):
    texts, model = rants
    tokenized_texts = [re.findall(r"\w+", text.lower()) for text in texts]
    terms = re.findall(r"\w+", " ".join(INSULTS).lower())
    counts = np.array(
        [[*map(words.count, terms), len(words)] for words in tokenized_texts]
    )
    idf = 1 + np.log((1 + len(texts)) / (1 + (counts[:, :-1] > 0).sum(axis=0)))
    vectors = (counts > 0) * (1 + np.log(np.maximum(counts, 1))) * [*idf, 3]
    term_vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True))[:, :-1]
    for row in collect_rows(score_toxicity(create_documents_df(spark, texts), model)):
        similarities = term_vectors @ term_vectors[row.doc_id]
        expected = pytest.approx(
            sorted(similarities[similarities > 0], reverse=True)[: model.k]
        )
        assert [neighbor["cosine"] for neighbor in row.evidence] == expected
        assert [
            similarities[neighbor["doc_id"]] for neighbor in row.evidence
        ] == expected


def test_long_text_is_toxic_only_with_multiple_toxic_terms(spark, rants):
    long_text = prose("long", 20_000)
    docs_df = create_documents_df(
        spark, [f"{long_text} {INSULTS[0]}", " ".join([long_text, *INSULTS, *INSULTS])]
    )
    rows_by_id = index_by_key(collect_rows(score_toxicity(docs_df, rants[1])), "doc_id")
    assert rows_by_id[0].score < 0.5 < rows_by_id[1].score


def test_handles_empty_labels_and_documents(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_TEXTS)
    empty_labels_df = create_df(spark, LABELS_SCHEMA, [])
    scores = {
        row.score
        for row in collect_rows(
            score_toxicity(docs_df, fit_toxicity(docs_df, empty_labels_df))
        )
    }
    assert len(scores) == 1 and 0 < scores.pop() < 0.5
    empty_docs_df = create_documents_df(spark, [])
    assert_rows(
        score_toxicity(empty_docs_df, fit_toxicity(empty_docs_df, empty_labels_df)), []
    )


def test_f1_and_calibration_on_held_out_documents(spark):
    corpus = Corpus(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    rows_by_id = index_by_key(
        collect_rows(corpus.run(queries.toxicity_scores).drop("evidence")), "doc_id"
    )
    labelled_rows = [
        (rows_by_id[label.doc_id], label.toxic) for label in corpus.rows("labels")
    ]
    held_out = [
        (row.predicted, row.score, is_toxic)
        for row, is_toxic in labelled_rows
        if row.held_out
    ]
    y_pred, y_score, y_true = np.array(held_out).T
    assert 2 * (y_pred @ y_true) / (y_pred.sum() + y_true.sum()) > 0.9
    assert abs(y_score.mean() - y_true.mean()) < 0.02
