"""Tests for edit distances, alignments, confidence intervals and stored predictions."""

import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.handmade import make_timestamp
from tests.support import (
    assert_rows,
    collect_rows,
    create_df,
    index_by_key,
    read_parquet_rows,
)
from uttermill.functions.edits import UNALIGNED, align, edit_distance
from uttermill.operators.scoring import CHARACTERS, WORDS, score_rows
from uttermill.plans.evaluation import PredictionTable
from uttermill.queries import scores

TEXT_PAIRS_SCHEMA = "text string, pred_text string"


def aligned_words(corpus):
    for model, row, hypothesis in brute_force.get_latest_prediction_pairs(corpus):
        word_lists = brute_force.words(row.text), brute_force.words(hypothesis)
        for ref_word, hyp_word in brute_force.aligned_items(*word_lists):
            if None in (ref_word, hyp_word):
                outcome = "insertion" if ref_word is None else "deletion"
            else:
                outcome = "hit" if ref_word == hyp_word else "substitution"
            yield model, row.lang, ref_word, hyp_word, outcome


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=80), st.lists(st.integers(0, 3), max_size=80)
)
def test_alignment_matches_brute_force(reference, hypothesis):
    pairs = brute_force.align(reference, hypothesis)
    expected_indices = [
        UNALIGNED if j is None else j for i, j in pairs if i is not None
    ]
    assert align(reference, hypothesis) == expected_indices
    assert edit_distance(reference, hypothesis) == brute_force.distance(
        reference, hypothesis
    )


def test_known_error_rates(spark):
    pairs = [
        ("the cat sat on the mat", "the cat sit on mat now"),
        ("नमस्ते", "नमस्त"),
        ("a", None),
    ]
    scored_df = score_rows(
        create_df(spark, TEXT_PAIRS_SCHEMA, [*pairs, (None, "😀")]), WORDS, CHARACTERS
    )
    expected = [
        (3, 6, 0.5, 7, 22, 7 / 22),
        (1, 1, 1.0, 1, 6, 1 / 6),
        (1, 1, 1.0, 1, 1, 1.0),
        (1, 0, None, 1, 0, None),
    ]
    assert_rows(scored_df.drop("text", "pred_text"), expected)


def test_long_texts_are_scored_without_truncation(spark):
    rng = random.Random(1)
    reference = [rng.choice("aक😀") + str(i) for i in range(330)]
    hypothesis = [word for word in reference if rng.random() < 0.9] + ["last"]
    pair = (" ".join(reference), " ".join(hypothesis))
    (row,) = collect_rows(
        score_rows(create_df(spark, TEXT_PAIRS_SCHEMA, [pair]), WORDS, CHARACTERS)
    )
    assert row.word_errors == brute_force.distance(reference, hypothesis)
    assert row.char_errors == brute_force.distance(*pair)


def test_error_breakdown(corpus):
    groups = {
        (model, row.lang)
        for model, row, _ in brute_force.get_latest_prediction_pairs(corpus)
    }
    counts = Counter(
        (model, lang, outcome) for model, lang, _, _, outcome in aligned_words(corpus)
    )
    outcomes = ("hit", "substitution", "deletion", "insertion")
    expected = [
        (*group, *(counts[(*group, outcome)] for outcome in outcomes))
        for group in groups
    ]
    assert_rows(corpus.run(scores.error_breakdown), expected)


def test_word_accuracy(corpus):
    outcome_counts = defaultdict(Counter)
    for model, _, word, _, outcome in aligned_words(corpus):
        if word is not None:
            outcome_counts[model, word][outcome] += 1
    expected = [
        (
            *key,
            n.total(),
            n["hit"],
            n["substitution"],
            n["deletion"],
            n["hit"] / n.total(),
        )
        for key, n in outcome_counts.items()
    ]
    assert_rows(corpus.run(scores.word_accuracy), expected)


def test_word_confusions(corpus):
    confusions_by_model = defaultdict(Counter)
    expected = []
    for model, _, ref_word, hyp_word, outcome in aligned_words(corpus):
        if outcome == "substitution":
            confusions_by_model[model][ref_word, hyp_word] += 1
    for model, counts in confusions_by_model.items():
        top_pairs = sorted(counts, key=lambda pair: (-counts[pair], pair))[:100]
        expected += [
            (model, rank, *pair, counts[pair]) for rank, pair in enumerate(top_pairs, 1)
        ]
    assert_rows(corpus.run(scores.word_confusions), expected)


def test_confidence_intervals_match_reference_bootstrap(corpus):
    intervals = index_by_key(
        collect_rows(corpus.run(scores.wer_confidence_intervals)), "model_id"
    )
    counts_by_model = defaultdict(list)
    for model, row, hypothesis in brute_force.get_latest_prediction_pairs(corpus):
        ref_words = brute_force.words(row.text)
        errors = brute_force.distance(ref_words, brute_force.words(hypothesis))
        counts_by_model[model].append((errors, len(ref_words)))
    counts_by_model = {
        model: np.array(pairs)
        for model, pairs in counts_by_model.items()
        if any(p[1] for p in pairs)
    }
    assert intervals.keys() == counts_by_model.keys()
    rng = np.random.default_rng(0)
    for model, pairs in counts_by_model.items():
        row = intervals[model]
        assert (row.utterances, row.wer) == (len(pairs), np.divide(*pairs.sum(axis=0)))
        assert row.wer_low <= row.wer_high
        if len(pairs) >= 100:
            rates = [
                np.divide(*rng.choice(pairs, len(pairs)).sum(axis=0))
                for _ in range(4000)
            ]
            bounds = np.percentile(rates, [0.5, 6, 94, 99.5])
            assert (
                bounds[0] <= row.wer_low <= bounds[1]
                and bounds[2] <= row.wer_high <= bounds[3]
            )


def test_explorer_tables_match_overview(handmade_corpus, tmp_path):
    overview = index_by_key(
        collect_rows(handmade_corpus.run(scores.explore_predictions, tmp_path)),
        "model_id",
    )
    rows = read_parquet_rows(tmp_path / "utterances")
    expected = {
        (m, r.utt_id, r.text, t)
        for m, r, t in brute_force.get_latest_prediction_pairs(handmade_corpus)
    }
    assert {
        (row.model_id, row.utt_id, row.text, row.pred_text) for row in rows
    } == expected
    vocab_sizes = Counter(
        row.model_id for row in read_parquet_rows(tmp_path / "vocabulary")
    )
    assert vocab_sizes == {
        model: row.vocabulary_size for model, row in overview.items()
    }


def test_scores_all_checkpoints_and_flags_best(handmade_corpus, tmp_path):
    handmade_corpus.run(scores.select_best_checkpoints, tmp_path)
    assert [row.keep for row in read_parquet_rows(tmp_path / "scores")] == [
        True
    ] * 5 + [False]


def test_merge_ignores_stale_and_duplicate_predictions(spark, tmp_path):
    newer_df = create_df(spark, "predictions", [(1, 9, None, make_timestamp(2))] * 2)
    older_df = create_df(
        spark,
        "predictions",
        [(1, 9, "old", make_timestamp(1)), (2, 9, "only", make_timestamp(1))],
    )
    table = PredictionTable(spark, tmp_path)
    for batch_df in (newer_df, older_df, newer_df, older_df):
        table.merge(batch_df)
    assert_rows(
        table.current(),
        [(9, 1, None, make_timestamp(2), 2), (9, 2, "only", make_timestamp(1), 1)],
    )
