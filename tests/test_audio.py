"""Tests for audio probing, resampling, feature extraction and batch collation."""

import math
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest

from tests import brute_force
from tests.handmade import (
    make_edge_case_audio,
    synthesize_speech,
    make_tone,
    make_wav_bytes,
)
from tests.support import (
    assert_rows,
    is_zero_based_sequence,
    collect_rows,
    create_df,
    group_by_key,
    index_by_key,
    read_parquet_rows,
)
from uttermill.functions import dsp
from uttermill.operators import features
from uttermill.operators.audio import probe_manifest
from uttermill.queries import audio, feeds

SAMPLE_RATES = [8000, 11025, 16001, 22050, 44100, 48000]


def decode_readable_files(corpus):
    decoded = {
        path: brute_force.decode_wav(content) for path, content in corpus.files.items()
    }
    return {path: wav for path, wav in decoded.items() if wav}


def read_feature_matrices(spark, output_dir):
    features_df = spark.read.parquet(str(output_dir / "features"))
    return index_by_key(
        collect_rows(features.features_to_arrays(features_df)), "audio_filepath"
    )


def normalised(matrix):
    if len(matrix) == 1:
        return 0 * matrix
    scaled = (matrix - matrix.mean(axis=0)) / (matrix.std(axis=0, ddof=1) + 1e-5)
    return np.where(np.ptp(matrix, axis=0) > 0, scaled, 0)


def test_verify_manifest_durations(corpus):
    expected = []
    for row in corpus.rows("utterances"):
        if row.audio_filepath not in corpus.files:
            continue
        wav = brute_force.decode_wav(corpus.files[row.audio_filepath])
        measured_duration = wav.frames / wav.rate if wav else None
        if not wav:
            status = "unreadable"
        elif row.duration is None or math.isnan(row.duration):
            status = "no_duration"
        else:
            status = (
                "mismatch" if abs(row.duration - measured_duration) > 0.001 else "ok"
            )
        expected.append((row.utt_id, measured_duration, status))
    assert_rows(corpus.run(audio.verify_manifest_durations), expected)


def test_probing_files_on_disk_matches_audio_table(spark, tmp_path):
    long_header_wav = make_wav_bytes([0.1] * 9, chunks=b"JUNK\0\4\0\0" + bytes(1024))
    files = {
        f"{tmp_path}/{n}.wav": clip
        for n, clip in enumerate([*make_edge_case_audio(), long_header_wav])
    }
    existing_files = [
        (path, content) for path, content in files.items() if content is not None
    ]
    for path, content in existing_files:
        Path(path).write_bytes(content)
    manifest_df = create_df(spark, "audio_filepath string", [(path,) for path in files])
    audio_df = create_df(
        spark, "audio_filepath string, wav_bytes binary", existing_files
    )
    assert_rows(
        probe_manifest(manifest_df, None),
        probe_manifest(manifest_df, audio_df).collect(),
    )


@pytest.mark.parametrize("rate", SAMPLE_RATES)
@pytest.mark.parametrize("share_of_lower_rate", [0.01, 0.2, 0.4])
def test_resampling_preserves_pitch_timing_and_amplitude(rate, share_of_lower_rate):
    pitch = share_of_lower_rate * min(rate, 16000)
    resampled = dsp.resample(make_tone(pitch, 0.5, rate, 1.0), rate, 16000)
    np.testing.assert_allclose(
        resampled[160:7840], make_tone(pitch, 0.5, 16000, 1.0)[160:7840], atol=0.002
    )


@pytest.mark.parametrize("rate, pitch", [(22050, 10001), (44100, 8100), (48000, 23000)])
def test_resampling_does_not_alias(rate, pitch):
    assert (
        np.abs(
            dsp.resample(make_tone(pitch, 0.5, rate, 1.0), rate, 16000)[160:-160]
        ).max()
        < 0.002
    )


def test_resample_audio(corpus, tmp_path):
    rows_by_path = index_by_key(
        collect_rows(corpus.run(audio.resample_audio, tmp_path)), "audio_filepath"
    )
    sources = decode_readable_files(corpus)
    assert rows_by_path.keys() == sources.keys()
    assert len(read_parquet_rows(tmp_path / "quarantine")) == len(corpus.files) - len(
        sources
    )
    for path, source in sources.items():
        wav = brute_force.decode_wav(rows_by_path[path].wav_bytes)
        assert (wav.rate, wav.channels, wav.bits) == (16000, 1, 16)
        assert rows_by_path[path].source_rate == source.rate
        assert rows_by_path[path].n_samples == wav.frames == source.model_samples
        if source.rate == 16000:
            np.testing.assert_allclose(
                wav.mono, np.clip(source.mono, -1, 1), atol=1 / 32768
            )


@pytest.mark.parametrize(
    "query, bands, adjust, first_summary",
    [
        (audio.log_mel_features, 128, np.asarray, "mean"),
        (audio.normalize_features, 80, normalised, "min"),
    ],
)
def test_features_match_per_frame_reference(
    corpus, tmp_path, query, bands, adjust, first_summary
):
    summaries = group_by_key(
        collect_rows(corpus.run(query, tmp_path)), "audio_filepath"
    )
    matrices = read_feature_matrices(corpus.spark, tmp_path)
    sources = {
        path: wav
        for path, wav in decode_readable_files(corpus).items()
        if wav.rate == 16000
    }
    assert summaries.keys() == sources.keys()
    assert len(read_parquet_rows(tmp_path / "quarantine")) == len(corpus.files) - len(
        sources
    )
    for path, wav in sources.items():
        expected = adjust(brute_force.log_mel(wav.mono, bands))
        rows = sorted(summaries[path], key=lambda row: row.band)
        assert [(r.band, r.n_frames) for r in rows] == [
            (b, len(expected)) for b in range(bands)
        ]
        for statistic in (first_summary, "max"):
            actual = [getattr(row, f"{statistic}_value") for row in rows]
            np.testing.assert_allclose(
                actual, getattr(expected, statistic)(axis=0), rtol=1e-7
            )
        np.testing.assert_allclose(matrices[path].features, expected, atol=1e-5)


def test_spec_augment(corpus, tmp_path):
    rows_by_path = index_by_key(
        collect_rows(corpus.run(audio.spec_augment, tmp_path)), "audio_filepath"
    )
    matrices = read_feature_matrices(corpus.spark, tmp_path)
    assert rows_by_path.keys() == decode_readable_files(corpus).keys()
    for path, wav in decode_readable_files(corpus).items():
        row = rows_by_path[path]
        n_frames = wav.model_samples // 160 + 1
        is_masked = np.zeros((n_frames, 128), dtype=bool)
        mask_specs = (
            (row.freq_masks, 2, 27, is_masked.T),
            (row.time_masks, 10, n_frames // 20, is_masked),
        )
        for masks, expected_count, max_width, view in mask_specs:
            assert len(masks) == expected_count
            for mask in masks:
                assert 0 <= mask["width"] <= max_width
                assert 0 <= mask["start"] <= len(view) - mask["width"]
                view[mask["start"] : mask["start"] + mask["width"]] = True
        assert (row.n_frames, row.masked_cells) == (n_frames, is_masked.sum())
        if wav.rate == 16000:
            expected = np.where(
                is_masked, 0, normalised(brute_force.log_mel(wav.mono, 128))
            )
            np.testing.assert_allclose(matrices[path].features, expected, atol=1e-5)


def test_masks_are_uniformly_distributed_and_can_be_disabled(spark):
    clips = [(str(i), make_wav_bytes(synthesize_speech("a"))) for i in range(700)]
    audio_df = create_df(spark, "audio_filepath string, wav_bytes binary", clips)
    masked_df = features.extract_features(
        audio_df, masks=features.MaskSettings(time_masks=0)
    )
    rows = collect_rows(masked_df.select("freq_masks", "time_masks"))
    masks = [mask for row in rows for mask in row.freq_masks]
    width_counts = np.bincount([mask["width"] for mask in masks])
    assert (
        len(width_counts) == 28 and 20 < width_counts.min() and width_counts.max() < 80
    )
    assert (
        0.46 < np.mean([mask["start"] / (128 - mask["width"]) for mask in masks]) < 0.54
    )
    assert not any(row.time_masks for row in rows)


def test_separate_steps_match_fused_extraction(handmade_corpus):
    def collect_matrices(df):
        return index_by_key(
            collect_rows(features.features_to_arrays(df).where("problem IS NULL")),
            "audio_filepath",
        )

    audio_df = handmade_corpus.table("audio_files")
    settings = dsp.MelSettings(normalize=True)
    fused_rows = collect_matrices(
        features.extract_features(audio_df, settings, features.TRAINING_MASKS)
    )
    normalized_df = features.normalize_features(features.extract_features(audio_df))
    epoch0_rows, epoch1_rows = (
        collect_matrices(features.spec_augment(normalized_df, epoch=epoch))
        for epoch in (0, 1)
    )
    for path, row in fused_rows.items():
        assert (
            epoch0_rows[path].freq_masks
            == row.freq_masks
            != epoch1_rows[path].freq_masks
        )
        # Normalizing near-constant bands amplifies rounding error in the stored matrix.
        np.testing.assert_allclose(epoch0_rows[path].features, row.features, atol=0.01)


def test_collate_audio_batches(corpus, tmp_path):
    clips = brute_force.filter_readable_audio(corpus, corpus.split("valid"))
    expected = []
    wavs = {row.utt_id: wav for row, wav in clips}
    for dataset, rows in group_by_key([row for row, _ in clips], "dataset").items():
        for batch_no, start in enumerate(range(0, len(rows), 16)):
            utt_ids = [row.utt_id for row in rows[start : start + 16]]
            lengths = [wavs[utt_id].model_samples for utt_id in utt_ids]
            padding = sum(max(lengths) - length for length in lengths)
            expected.append(
                (dataset, batch_no, utt_ids, lengths, max(lengths), padding)
            )

    assert_rows(corpus.run(audio.collate_audio_batches, tmp_path), expected)
    assert len(read_parquet_rows(tmp_path / "quarantine")) == len(
        corpus.split("valid")
    ) - len(clips)
    for row in read_parquet_rows(tmp_path / "batches"):
        waveform = np.frombuffer(row.waveform, "<f4")
        assert (
            len(waveform) == row.padded_length and not waveform[row.n_samples :].any()
        )
        if wavs[row.utt_id].rate == 16000:
            np.testing.assert_allclose(
                waveform[: row.n_samples], wavs[row.utt_id].mono, atol=1e-6
            )


def test_export_training_batches(corpus, tmp_path):
    rows = collect_rows(corpus.run(feeds.export_training_batches, tmp_path))
    clips = brute_force.filter_readable_audio(corpus, corpus.trainable(30))
    sample_counts = {row.utt_id: wav.model_samples for row, wav in clips}
    tokens_by_utt = {
        r.utt_id: token_ids
        for r, token_ids in brute_force.tokenize_rows(corpus, [row for row, _ in clips])
    }

    sizes = {
        u: (r.n_samples, r.n_frames, r.n_tokens)
        for u, r in index_by_key(rows, "utt_id").items()
    }
    assert sizes == {
        u: (sample_counts[u], sample_counts[u] // 160 + 1, len(tokens_by_utt[u]))
        for u in tokens_by_utt
    }
    assert len(read_parquet_rows(tmp_path / "quarantine")) == len(
        corpus.trainable(30)
    ) - len(tokens_by_utt)
    batches = group_by_key(read_parquet_rows(tmp_path / "batches"), "batch_no")
    assert is_zero_based_sequence(batches)
    for batch_no, batch in batches.items():
        assert len(batch) == 32 or batch_no == len(batches) - 1
        max_frames = max(r.n_frames for r in batch)
        max_tokens = max(r.n_tokens for r in batch)
        for row in batch:
            matrix = np.frombuffer(row.features, "<f4").reshape(max_frames, 128)
            assert (row.padded_frames, row.padded_tokens) == (max_frames, max_tokens)
            assert row.token_ids == tokens_by_utt[row.utt_id] + [0] * (
                max_tokens - row.n_tokens
            )
            assert not matrix[row.n_frames :].any()
            assert row.n_frames < 10 or 0.4 < matrix[: row.n_frames].std() <= 1


def test_export_bucketed_batches(corpus, tmp_path):
    sources = index_by_key(corpus.rows("mixture_sources"), "dataset")
    members = brute_force.archive_members(corpus)
    valid_rows = []
    frame_counts = {}
    for row in corpus.trainable(30):
        member = members.get((row.dataset, row.shard_id, row.audio_filepath))
        content = (
            corpus.files.get(row.audio_filepath) if row.shard_id is None else member
        )
        if row.dataset in sources and (wav := brute_force.decode_wav(content)):
            lang = dict(sources[row.dataset].tags or ()).get("lang") or row.lang
            valid_rows.append(SimpleNamespace(**{**vars(row), "lang": lang}))
            frame_counts[row.utt_id] = wav.model_samples // 160 + 1
    tokenized_rows = brute_force.tokenize_rows(corpus, valid_rows)
    tokens_by_utt = {row.utt_id: token_ids for row, token_ids in tokenized_rows}
    quotas, _ = brute_force.compute_quotas(
        [row for row, _ in tokenized_rows], sources.values()
    )

    sampled_rows = collect_rows(corpus.run(feeds.export_bucketed_batches, tmp_path))
    assert Counter(sampled_row.dataset for sampled_row in sampled_rows) == quotas
    rows = read_parquet_rows(tmp_path / "batches")
    assert is_zero_based_sequence(
        batch_no for batch_no, _ in group_by_key(rows, "batch_no", "bucket")
    )
    for batch in group_by_key(rows, "batch_no").values():
        max_tokens = max(len(tokens_by_utt[row.utt_id]) for row in batch)
        for row in batch:
            assert (row.n_frames, row.n_tokens) == (
                frame_counts[row.utt_id],
                len(tokens_by_utt[row.utt_id]),
            )
            assert len(row.features) == 4 * 128 * max(
                batch_row.n_frames for batch_row in batch
            )
            assert row.token_ids == tokens_by_utt[row.utt_id] + [0] * (
                max_tokens - row.n_tokens
            )
    multi_frame_features = [row.features for row in rows if row.n_frames > 1]
    assert len(set(multi_frame_features)) == len(multi_frame_features)
