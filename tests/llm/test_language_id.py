"""Tests for language identification on unseen text."""

import os

import pytest

from corpus_pipeline import keep_identified_languages
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_rows, create_df, index_by_key
from uttermill.llm import queries
from uttermill.llm.language_id import (
    drop_unidentified,
    fit_dictionaries,
    identify_language,
)


def training_rows(spark):
    rows = [
        (n, prose(n, lang=lang), lang, None) for n in range(30) for lang in SYLLABLES
    ]
    edge_cases = [
        (1, None, "xx", None),
        (2, "123", "yy", None),
        (3, prose(3), None, None),
        rows[0],
    ]
    return with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows + edge_cases)
    )


def test_identifies_unseen_texts_and_rejects_unidentified(spark):
    dictionaries = fit_dictionaries(training_rows(spark))
    assert dictionaries.keys() == SYLLABLES.keys()
    expected = {
        **{prose("new", 25, lang): (lang, False) for lang in SYLLABLES},
        prose("loud", 25, "ру").upper().replace(" ", "!! "): ("ру", False),
        prose("start", 2_000, "ka") + prose("rest", 30_000, "st"): ("st", False),
        **dict.fromkeys([None, "", " \n", "12 😀 ?"], ("und", True)),
        "未知的语言": ("ka", True),
    }
    docs_df = with_conflicting_columns(create_documents_df(spark, list(expected)))
    for row in collect_rows(identify_language(docs_df, dictionaries, keep=["text"])):
        assert (row.lang_pred, row.rejected) == expected[
            row.text
        ] and 0 <= row.score <= 1
    assert_rows(
        drop_unidentified(docs_df, dictionaries), docs_df.where("doc_id < 5").collect()
    )


def test_dictionaries_are_size_limited_and_deterministic(spark):
    def fit(df):
        return fit_dictionaries(df, dictionary_bytes=2_048, texts_per_language=10)

    dictionaries = fit(training_rows(spark))
    assert all(1_000 < len(content) <= 2_048 for content in dictionaries.values())
    assert fit(training_rows(spark).repartition(7)) == dictionaries


def test_handles_ties_and_empty_inputs(spark):
    docs_df = create_documents_df(spark, [prose(1)])
    empty_df = create_documents_df(spark, [])
    identical_dictionaries = dict.fromkeys(["b", "a"], prose(2).encode())
    assert_rows(
        identify_language(docs_df, identical_dictionaries), [(0, "a", 0.0, True)]
    )
    assert_rows(
        identify_language(docs_df, fit_dictionaries(empty_df)), [(0, "und", 0.0, True)]
    )
    assert_rows(identify_language(empty_df, identical_dictionaries), [])


@pytest.mark.parametrize(
    "languages", ["true", "lang = 'en'"], ids=["all languages", "only one"]
)
def test_clean_short_documents_are_kept(spark, languages):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs_df = queries.read_table(spark, data_dir, "documents").where(languages)
    labels_df = queries.read_table(spark, data_dir, "labels")
    short_docs_df = docs_df.where(
        r"regexp_count(text, r'\S+') BETWEEN 20 AND 70"
    ).select("doc_id")
    expected_df = short_docs_df.join(
        labels_df.where("quality = 1"), "doc_id", "left_semi"
    )
    assert expected_df.count() > 100
    identified_df = keep_identified_languages(spark, docs_df, data_dir)
    assert_rows(expected_df.join(identified_df, "doc_id", "left_anti"), [])


def test_rejects_unknown_language_despite_small_score_margin(spark, sample_corpus):
    dictionaries = fit_dictionaries(
        queries.read_table(spark, sample_corpus.path, "documents")
    )
    docs_df = create_documents_df(spark, [prose(seed, 600) for seed in range(100)])
    rows = collect_rows(identify_language(docs_df, dictionaries))
    assert any(row.score >= 0.01 for row in rows)
    assert all(row.rejected for row in rows)


def test_accuracy_on_held_out_documents(sample_corpus):
    rows_by_id = index_by_key(
        collect_rows(sample_corpus.run(queries.document_languages)), "doc_id"
    )
    pairs = [(rows_by_id[doc.doc_id], doc) for doc in sample_corpus.rows("documents")]
    is_correct = [
        row.lang_pred == doc.lang and not row.rejected
        for row, doc in pairs
        if row.held_out
    ]
    assert sum(is_correct) > 0.96 * len(is_correct)
