"""Tests that streaming results do not depend on micro-batch boundaries or restarts."""

import math
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.handmade import PITCHES, synthesize_speech, make_tar_bytes, make_wav_bytes
from tests.support import assert_rows, collect_rows, group_by_key, index_by_key
from uttermill.plans.sharding import build_tarred_corpus
from uttermill.queries import streaming
from uttermill.recognisers.tones import ToneRecogniser, make_tone_model_loader
from uttermill.settings import MAIN_BUCKETS, BucketPlan
from uttermill.sources.tables import stream_table
from uttermill.streaming.batching import BucketBatcher
from uttermill.streaming.ingest import ClipIngest
from uttermill.streaming.manifest_totals import ManifestTotals
from uttermill.streaming.scores import CheckpointScores
from uttermill.streaming.shards import (
    ShardBucketing,
    ShardTranscription,
    stream_archive_files,
    stream_shard_manifests,
)


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash just before it was written."""
    commits_dir = output_dir / "checkpoint/commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_with_crash_replay(corpus, table_name, make_job, tmp_path):
    """Stream a table in two halves, simulating a crash after each so the job replays it."""
    rows = pq.read_table(f"{corpus.path}/{table_name}.parquet")
    landing_dir = tmp_path / f"{table_name}.parquet"
    output_dir = tmp_path / "job"
    landing_dir.mkdir()
    for i, half in enumerate((rows[: len(rows) // 2], rows[len(rows) // 2 :])):
        pq.write_table(half, landing_dir / f"{i}.parquet")
        make_job(output_dir).catch_up(stream_table(corpus.spark, tmp_path, table_name))
        delete_last_commit(output_dir)
    job = make_job(output_dir)
    job.catch_up(stream_table(corpus.spark, tmp_path, table_name))
    return job


def run_batch_query(corpus, query, *drop_cols):
    return [
        tuple(vars(row).values())
        for row in collect_rows(corpus.run(query).drop(*drop_cols))
    ]


def assert_valid_batches(rows, plan, expected):
    buckets = {
        row.utt_id: brute_force.get_bucket_index(row.duration, plan.edges)
        for row in expected
    }
    assert {
        utt_id: row.bucket for utt_id, row in index_by_key(rows, "utt_id").items()
    } == buckets
    for (_, bucket, size), group in group_by_key(
        rows, "trainer", "bucket", "batch_size"
    ).items():
        assert size == plan.batch_sizes[bucket]
        assert sorted(row.batch_no for row in group) == [
            i // size for i in range(len(group))
        ]


def test_stream_bucketed_batches(corpus):
    rows = collect_rows(corpus.run(streaming.stream_bucketed_batches))
    assert_valid_batches(rows, MAIN_BUCKETS, corpus.trainable(30))
    rows_per_trainer = Counter(row.trainer for row in rows)
    assert all(
        abs(rows_per_trainer[t] - len(rows) / 8) <= 10 + 2 * math.sqrt(len(rows))
        for t in range(8)
    )


def test_buffered_rows_are_recovered_after_crash_and_emitted_on_flush(
    handmade_corpus, spark, tmp_path
):
    plan = BucketPlan([5.0], [16, 8])
    job = run_with_crash_replay(
        handmade_corpus,
        "utterances",
        lambda path: BucketBatcher(spark, path, plan),
        tmp_path,
    )
    batches = group_by_key(
        collect_rows(job.batches()), "trainer", "bucket", "batch_no"
    ).values()
    assert batches and all(len(batch) == batch[0].batch_size for batch in batches)

    job.finish(stream_table(spark, tmp_path, "utterances"))
    expected = [
        row
        for row in handmade_corpus.rows("utterances")
        if 0.1 <= (row.duration or 0) <= 30
    ]
    assert_valid_batches(collect_rows(job.batches()), plan, expected)


def test_running_job_flushes_idle_buffers(handmade_corpus, spark, tmp_path):
    job = BucketBatcher(spark, tmp_path, idle_seconds=0.2)
    expected = handmade_corpus.trainable(30)
    stream_df = stream_table(spark, handmade_corpus.path, "utterances").where(
        "split = 'train'"
    )
    query = job.start(stream_df, every="1 second")
    deadline = time.monotonic() + 120
    try:
        while not query.awaitTermination(0.5) and time.monotonic() < deadline:
            if query.lastProgress and job.batches().count() == len(expected):
                break
    finally:
        query.stop()
    assert_valid_batches(collect_rows(job.batches()), MAIN_BUCKETS, expected)


def test_rejects_bucket_plan_exceeding_buffer_size(spark, tmp_path):
    with pytest.raises(ValueError):
        BucketBatcher(spark, tmp_path, buffer_size=1000)


def test_ingest_recovers_from_crash(handmade_corpus, tmp_path):
    registry_df = handmade_corpus.table("source_registry")
    job = run_with_crash_replay(
        handmade_corpus,
        "source_clips",
        lambda path: ClipIngest(registry_df, path),
        tmp_path,
    )
    expected = run_batch_query(
        handmade_corpus, streaming.stream_ingest_clips, "audio_filepath"
    )
    assert_rows(job.manifest().drop("audio_filepath"), expected)
    assert len(list(tmp_path.rglob("*.wav"))) == len(expected)
    routed = brute_force.routed_clips(handmade_corpus)
    unreadable = [(*keys, clip.clip_id) for keys, clip, wav in routed if not wav]
    assert_rows(job.quarantine().drop("problem"), unreadable)


def test_manifest_totals_recover_from_crash(handmade_corpus, spark, tmp_path):
    job = run_with_crash_replay(
        handmade_corpus,
        "manifest_lines",
        lambda path: ManifestTotals(spark, path),
        tmp_path,
    )
    assert_rows(
        job.totals(), run_batch_query(handmade_corpus, streaming.stream_manifest_totals)
    )


def test_checkpoint_scores_recover_from_crash(handmade_corpus, tmp_path):
    references_df = handmade_corpus.table("utterances")
    job = run_with_crash_replay(
        handmade_corpus,
        "predictions",
        lambda path: CheckpointScores(references_df, path),
        tmp_path,
    )
    assert_rows(
        job.scores(),
        run_batch_query(handmade_corpus, streaming.stream_checkpoint_scores),
    )


def test_transcription_recovers_from_crash(handmade_corpus, spark, tmp_path):
    load_model = make_tone_model_loader(handmade_corpus.table("tone_model"))
    job = run_with_crash_replay(
        handmade_corpus,
        "tar_shards",
        lambda path: ShardTranscription(spark, path, load_model),
        tmp_path,
    )
    assert_rows(
        job.hypotheses(),
        run_batch_query(handmade_corpus, streaming.stream_transcribe_shards),
    )
    problems = {(row.member, row.problem) for row in collect_rows(job.quarantine())}
    assert problems == {(None, "cut_off"), (None, "bad_header"), ("0.wav", "not_wav")}


def test_archive_files_are_transcribed_incrementally(spark, tmp_path):
    (tmp_path / "landing/phone calls").mkdir(parents=True)
    model = ToneRecogniser({pitch: symbol for symbol, pitch in PITCHES.items()})
    job = ShardTranscription(spark, tmp_path / "job", lambda: model)
    for shard, text in enumerate(("ab", "c d")):
        archive = make_tar_bytes(
            [("clip.wav", make_wav_bytes(synthesize_speech(text)))]
        )
        (tmp_path / f"landing/phone calls/audio_{shard}.tar").write_bytes(archive)
        job.catch_up(stream_archive_files(spark, f"{tmp_path}/landing/*", 10))
    expected = [
        ("phone calls", 0, "clip.wav", "ab"),
        ("phone calls", 1, "clip.wav", "c d"),
    ]
    assert_rows(job.hypotheses(), expected)


@pytest.mark.parametrize("by", [["dataset"], ["dataset", "split", "lang"]])
def test_packed_rows_are_bucketed_exactly_once_after_crash(
    handmade_corpus, spark, tmp_path, by
):
    utterances_df = handmade_corpus.table("utterances")
    audio_df = handmade_corpus.table("audio_files")
    landing_dir = str(tmp_path / "new shards")
    packed_rows = collect_rows(
        build_tarred_corpus(utterances_df, audio_df, landing_dir, shards=2, by=by)
    )
    job = ShardBucketing(spark, tmp_path / "job")
    job.catch_up(stream_shard_manifests(spark, landing_dir, files_per_trigger=5))
    delete_last_commit(tmp_path / "job")
    job.catch_up(stream_shard_manifests(spark, landing_dir, files_per_trigger=5))

    edges = MAIN_BUCKETS.edges
    expected = [
        (
            r.utt_id,
            r.dataset,
            r.shard_id,
            r.duration,
            brute_force.get_bucket_index(r.duration, edges),
        )
        for r in packed_rows
        if getattr(r, "split", "train") == "train"
    ]
    assert len({row[1] for row in expected}) == 3
    assert_rows(job.rows(), expected)
