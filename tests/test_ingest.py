"""Tests for ingesting source clips into WAV files and manifests, and for the end-to-end recipe."""

from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from tests import brute_force
from tests.handmade import SPECIAL_CHARS_NAME, make_wav_bytes
from tests.support import (
    assert_rows,
    collect_rows,
    create_df,
    read_json_lines,
    index_by_key,
    read_parquet_rows,
)
from uttermill.functions.wav import UnreadableAudioError
from uttermill.plans import recipe
from uttermill.plans.audio import transcode_audio
from uttermill.plans.ingest import prepare_corpus
from uttermill.plans.sharding import pack_source_clips
from uttermill.queries import ingest, streaming
from uttermill.sources.tables import stream_table
from uttermill.streaming.ingest import ClipIngest


def create_source_tables(spark, frame_counts, dataset="voices"):
    contents = (
        make_wav_bytes(np.zeros(n)) if n else b"made-up junk" for n in frame_counts
    )
    rows = [
        (clip_id, dataset, None, "test", {"bytes": content}, "नमस्ते", None, None)
        for clip_id, content in enumerate(contents)
    ]
    registry = [(dataset, None, split, "test", "hi") for split in ("train", "valid")]
    return create_df(spark, "source_clips", rows), create_df(
        spark, "source_registry", registry
    )


def assert_audio_equal(wav_bytes, source):
    decoded = brute_force.decode_wav(wav_bytes)
    assert (decoded.coding, decoded.bits) == ("pcm", 16)
    assert (decoded.rate, decoded.samples.shape) == (source.rate, source.samples.shape)
    np.testing.assert_allclose(
        decoded.samples, np.clip(source.samples, -1, 1), atol=1 / 32768
    )


def test_prepare_corpus(corpus, tmp_path):
    expected = []
    expected_lines = defaultdict(list)
    rejected_ids = defaultdict(list)
    result_df = corpus.run(ingest.prepare_corpus, tmp_path)
    for manifest_key, clip, wav in brute_force.routed_clips(corpus):
        stem = "/".join(manifest_key)
        if not wav:
            rejected_ids[stem].append(clip.clip_id)
            continue
        path = f"{stem}_audio/{len(expected_lines[stem]):06d}.wav"
        duration = round(wav.frames / wav.rate, 4)
        expected.append((*manifest_key, clip.clip_id, path, duration, clip.text))
        values = (str(tmp_path / path), duration, clip.text, manifest_key[2])
        expected_lines[stem].append(
            list(zip(("audio_filepath", "duration", "text", "lang"), values))
        )
        assert_audio_equal((tmp_path / path).read_bytes(), wav)

    assert_rows(result_df, expected)
    assert len(list(tmp_path.rglob("*.wav"))) == len(expected)
    for entry in corpus.rows("source_registry"):
        stem = f"{entry.dataset}/{entry.split}/{entry.lang_tag}"
        manifest = read_json_lines(tmp_path / f"{stem}_manifest.json")
        assert [list(line.items()) for line in manifest] == expected_lines[stem]
        quarantine = read_json_lines(tmp_path / f"{stem}_quarantine.json")
        assert [
            line["clip_id"] for line in quarantine if line["problem"]
        ] == rejected_ids[stem]


def test_rerun_with_fewer_clips_archives_stale_audio(spark, tmp_path):
    prepare_corpus(
        *create_source_tables(spark, [160, 320, 480]), tmp_path, split="train"
    )
    prepare_corpus(*create_source_tables(spark, [0, 1628]), tmp_path, split="train")

    split_dir = tmp_path / "voices/train"
    assert [path.name for path in (split_dir / "hi_audio").glob("*.wav")] == [
        "000000.wav"
    ]
    assert '"duration":0.1017,"text":"नमस्ते"' in (
        split_dir / "hi_manifest.json"
    ).read_text("utf-8")
    assert len(list((split_dir / "_superseded").rglob("*.wav"))) == 3
    assert not (tmp_path / "voices/valid").exists()


def test_explicit_output_paths(spark, tmp_path):
    paths = dict(audio_dir=tmp_path / "clips", manifest_path=tmp_path / "list.json")
    prepare_corpus(
        *create_source_tables(spark, [160]),
        tmp_path / "root",
        "voices",
        "hi",
        "valid",
        **paths,
    )
    (line,) = read_json_lines(tmp_path / "list.json")
    assert line["audio_filepath"] == str(tmp_path / "clips/000000.wav")


def test_invalid_requests_are_rejected(spark, tmp_path):
    sources = create_source_tables(spark, [160, 0])
    (tmp_path / "notes.txt").write_text("someone else's file")
    for options in (
        dict(lang="fr"),
        dict(split="test"),
        dict(audio_dir=tmp_path / "both splits"),
    ):
        with pytest.raises(ValueError):
            prepare_corpus(*sources, tmp_path / "root", **options)
    with pytest.raises(FileExistsError):
        prepare_corpus(*sources, tmp_path / "root", split="train", audio_dir=tmp_path)
    with pytest.raises(UnreadableAudioError, match="not_wav"):
        prepare_corpus(*sources, tmp_path / "root", strict=True)
    assert not list(tmp_path.rglob("*manifest.json"))


def test_custom_decoder_handles_non_wav_formats(spark, tmp_path):
    def decoder(content):
        return np.zeros((len(content), 2)), 8000

    result_df = prepare_corpus(
        *create_source_tables(spark, [160, 0]), tmp_path, split="train", decoder=decoder
    )
    assert_rows(result_df.select("clip_id", "duration"), [(0, 0.01), (1, 0.0015)])


def test_all_ingest_entry_points_accept_custom_decoder(spark, tmp_path):
    def decoder(content):
        return np.full((4000, 2), 0.5), 8000

    clips_df, registry_df = create_source_tables(spark, [0, 0, 16])
    transcoded_df = transcode_audio(
        clips_df.selectExpr("clip_id", "audio_filepath.bytes wav_bytes"),
        tmp_path,
        decoder=decoder,
    )
    assert_rows(transcoded_df.select("frames"), [(4000,), (4000,), (16,)])

    packed_df = pack_source_clips(
        clips_df, registry_df, tmp_path / "packed", decoder, shards=3
    )
    assert_rows(
        packed_df.select("clip_id", "channels", "duration"), [(0, 2, 0.5), (1, 2, 0.5)]
    )
    assert len(list(tmp_path.glob("packed/voices/train/hi_tarred/audio_*.tar"))) == 3
    assert [
        row.problem for row in read_parquet_rows(tmp_path / "packed/quarantine")
    ] == ["too_short"]

    clips_df.write.parquet(str(tmp_path / "source_clips.parquet"))
    job = ClipIngest(registry_df, tmp_path / "stream", decoder)
    job.catch_up(stream_table(spark, tmp_path, "source_clips"))
    assert job.manifest().count() == 6

    ledger_df = recipe.run_data_recipe(
        clips_df, registry_df, tmp_path / "recipe", shards=2, decoder=decoder
    )
    assert_rows(ledger_df.select("quarantined", "manifest_rows"), [(0, 3), (0, 3)])


def test_dataset_names_cannot_escape_output_dir(spark, tmp_path):
    prepare_corpus(
        *create_source_tables(spark, [160], SPECIAL_CHARS_NAME), tmp_path / "root"
    )
    assert [path.name for path in tmp_path.iterdir()] == ["root"]
    assert len(list(tmp_path.glob("root/*/*/hi_audio/000000.wav"))) == 2


def test_stream_ingest_clips(corpus):
    rows = collect_rows(corpus.run(streaming.stream_ingest_clips))
    assert len({row.audio_filepath for row in rows}) == len(rows)
    rows = index_by_key(rows, "dataset", "split", "lang", "clip_id")
    for manifest_key, clip, wav in brute_force.routed_clips(corpus):
        if wav:
            row = rows.pop((*manifest_key, clip.clip_id))
            assert (row.duration, row.text) == (
                round(wav.frames / wav.rate, 4),
                clip.text,
            )
            assert_audio_equal(Path(row.audio_filepath).read_bytes(), wav)
    assert not rows


def test_transcode_audio(corpus, tmp_path):
    rows = index_by_key(
        collect_rows(corpus.run(ingest.transcode_audio, tmp_path)), "clip_id"
    )
    quarantined_ids = {
        row.clip_id for row in read_parquet_rows(tmp_path / "quarantine")
    }
    assert len(rows) == len(corpus.rows("source_clips"))
    for clip in corpus.rows("source_clips"):
        row, wav = rows[clip.clip_id], brute_force.decode_embedded_wav(clip)
        metadata = (row.sample_rate, row.channels, row.frames)
        assert row.readable == bool(wav) == (clip.clip_id not in quarantined_ids)
        if wav:
            assert metadata == (wav.rate, wav.channels, wav.frames)
            assert_audio_equal(row.wav_bytes, wav)
        else:
            assert (*metadata, row.wav_bytes) == (None,) * 4


def test_audio_format_profile(corpus):
    durations = defaultdict(list)
    for clip in corpus.rows("source_clips"):
        wav = brute_force.decode_embedded_wav(clip)
        audio_format = (
            (wav.coding, wav.bits, wav.rate, wav.channels)
            if wav
            else ("unreadable", 0, 0, 0)
        )
        durations[clip.dataset, audio_format].append(
            wav.frames / wav.rate if wav else 0.0
        )
    expected = [
        (
            dataset,
            *audio_format,
            len(values),
            sum(values),
            audio_format == ("pcm", 16, 16000, 1),
        )
        for (dataset, audio_format), values in durations.items()
    ]
    assert_rows(corpus.run(ingest.audio_format_profile), expected)


def expected_ledger(corpus):
    wavs_by_manifest = {
        (e.dataset, e.split, e.lang_tag): [] for e in corpus.rows("source_registry")
    }
    for manifest_key, _, wav in brute_force.routed_clips(corpus):
        wavs_by_manifest[manifest_key].append(wav)
    for manifest_key, wavs in wavs_by_manifest.items():
        durations = [round(wav.frames / wav.rate, 4) for wav in wavs if wav]
        sharded = [
            d for d in durations if manifest_key[1] == "train" and 0.1 <= d <= 20
        ]
        batched = sharded if manifest_key[1] == "train" else durations
        counts = (
            len(wavs),
            wavs.count(None),
            len(durations),
            len(sharded),
            len(batched),
        )
        yield (*manifest_key, *counts, sum(batched))


def test_recipe_resumes_after_interruption(corpus, tmp_path, monkeypatch):
    def interrupt(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(recipe, "train_tokenizers", interrupt)
        corpus.run(ingest.run_data_recipe, tmp_path)
    for completed_stage in (
        "prepare_corpus",
        "build_tarred_corpus",
        "derive_bucket_settings",
    ):
        monkeypatch.setattr(recipe, completed_stage, interrupt)

    expected = list(expected_ledger(corpus))
    assert_rows(corpus.run(ingest.run_data_recipe, tmp_path), expected)
    assert len(list(tmp_path.rglob("*.tar"))) == 256 * sum(
        row[6] > 0 for row in expected
    )
    assert (tmp_path / "tokenizers/hi/tokenizer.vocab").exists()
    with pytest.raises(ValueError, match="cannot resume"):
        sources = corpus.table("source_clips"), corpus.table("source_registry")
        recipe.run_data_recipe(*sources, tmp_path, shards=4)
