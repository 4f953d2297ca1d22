"""Tests for speech recogniser inference, evaluation and training."""

import os
from collections import defaultdict
from functools import partial

import numpy as np
import pytest

from tests import brute_force
from tests.handmade import synthesize_speech, make_wav_bytes
from tests.support import (
    Corpus,
    assert_rows,
    collect_rows,
    create_df,
    read_json_lines,
    index_by_key,
    read_parquet_rows,
)
from uttermill.operators.inference import Clip, transcribe
from uttermill.plans.training import train_small_recogniser
from uttermill.queries import models, streaming
from uttermill.recognisers.network import FrameNetwork


def test_transcribe_corpus(corpus):
    predict = partial(brute_force.hear_tones, tone_model=corpus.rows("tone_model"))
    rows = [
        row for row in corpus.rows("utterances") if row.audio_filepath in corpus.files
    ]
    predictions = {
        row.utt_id: predict(wav)
        for row, wav in brute_force.filter_readable_audio(corpus, rows)
    }
    expected = [(row.utt_id, row.text, predictions.get(row.utt_id)) for row in rows]
    assert_rows(corpus.run(models.transcribe_corpus), expected)


def test_stream_transcribe_shards(corpus):
    expected = [
        (*key, brute_force.hear_tones(wav, corpus.rows("tone_model")))
        for key, content in brute_force.archive_members(corpus).items()
        if (wav := brute_force.decode_wav(content))
    ]
    assert_rows(corpus.run(streaming.stream_transcribe_shards), expected)


def test_transcribe_limits_batch_size_for_custom_model(spark):
    def load_model():
        return lambda clips: [f"{len(clip.samples)} of {len(clips)}" for clip in clips]

    clips = [(size, make_wav_bytes(np.zeros(size))) for size in range(11, -1, -1)]
    clips_df = create_df(spark, "size int, wav_bytes binary", clips).coalesce(1)
    expected = [
        (size, f"{size} of {5 if size < 10 else 2}", None) for size in range(12)
    ]
    assert_rows(transcribe(clips_df, load_model, batch_size=5), expected)


def test_evaluate_model(corpus, tmp_path):
    counts_by_dataset = defaultdict(list)
    expected_lines = []
    expected = []
    for row, wav in brute_force.filter_readable_audio(corpus, corpus.split("valid")):
        text = row.text or ""
        pred_text = brute_force.hear_tones(wav, corpus.rows("tone_model"))
        words = brute_force.words(text)
        word_errors = brute_force.distance(words, brute_force.words(pred_text))
        counts_by_dataset[row.dataset].append(
            (word_errors, len(words), brute_force.distance(text, pred_text), len(text))
        )
        expected_lines.append((row.audio_filepath, row.text, pred_text))
    for dataset, rows in counts_by_dataset.items():
        sums = [sum(column) for column in zip(*rows)]
        wer, cer = (
            errors / size if size else None for errors, size in (sums[:2], sums[2:])
        )
        expected.append((dataset, len(rows), *sums[:2], wer, *sums[2:], cer))

    assert_rows(corpus.run(models.evaluate_model, tmp_path), expected)
    predictions = read_json_lines(tmp_path / "predictions_all.json")
    assert [
        (line["audio_filepath"], line["text"], line["pred_text"])
        for line in predictions
    ] == expected_lines
    assert len(read_parquet_rows(tmp_path / "quarantine")) == len(
        corpus.split("valid")
    ) - len(expected_lines)


def compute_held_out_cer(corpus):
    rows = index_by_key(
        collect_rows(corpus.run(models.train_small_recogniser)), "utt_id"
    )
    readable = brute_force.filter_readable_audio(corpus, corpus.split("valid"))
    assert {u: row.text for u, row in rows.items()} == {
        r.utt_id: r.text for r, _ in readable
    }
    char_errors = sum(
        brute_force.distance(row.text or "", row.pred_text) for row in rows.values()
    )
    return char_errors / max(sum(len(row.text or "") for row in rows.values()), 1)


def test_training_on_small_corpus_meets_loose_cer_threshold(corpus):
    examples = brute_force.filter_readable_audio(corpus, corpus.trainable(30))
    assert compute_held_out_cer(corpus) <= 0.7 or len(examples) < 50


@pytest.fixture
def larger_corpus(spark):
    return Corpus(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))


def test_training_on_larger_corpus_achieves_low_cer(larger_corpus):
    assert compute_held_out_cer(larger_corpus) <= 0.2


def test_training_resumes_from_latest_checkpoint(handmade_corpus, tmp_path):
    manifest_df = handmade_corpus.table("utterances")
    audio_df = handmade_corpus.table("audio_files")
    baseline_model = FrameNetwork.load(
        train_small_recogniser(manifest_df, audio_df, tmp_path / "straight")
    )
    train_small_recogniser(manifest_df, audio_df, tmp_path / "stopped", iterations=1)
    # Pass no audio, so the resumed run can only match the baseline by using its saved state.
    model_path = train_small_recogniser(
        manifest_df, audio_df.limit(0), tmp_path / "stopped"
    )
    np.testing.assert_array_equal(
        FrameNetwork.load(model_path).weights, baseline_model.weights
    )
    assert baseline_model([Clip(synthesize_speech("cab काख"), 16000)]) == ["cab काख"]


def test_training_is_robust_to_duplicated_mislabelled_clip(
    handmade_corpus, spark, tmp_path
):
    rows = [(n, "d", "train", None, "/en/1.wav", 1.0, "zzz", "en") for n in range(900)]
    manifest_df = handmade_corpus.table("utterances").union(
        create_df(spark, "utterances", rows)
    )
    model_path = train_small_recogniser(
        manifest_df, handmade_corpus.table("audio_files"), tmp_path
    )
    assert FrameNetwork.load(model_path)(
        [Clip(synthesize_speech("abc de"), 16000)]
    ) == ["abc de"]
