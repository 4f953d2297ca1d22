"""Tests that failed jobs preserve existing output and skip completed work when resumed."""

import time
from functools import partial
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import assert_rows, collect_rows, read_json_lines, read_parquet_rows
from uttermill.plans import evaluation, export, feeds, ingest, sharding
from uttermill.queries import tokens
from uttermill.settings import BucketPlan, FeedSettings
from uttermill.sources.manifests import write_manifests
from uttermill.sources.outputs import JobFolder


def stop(*args, **kwargs):
    raise InterruptedError("stopped")


def published(directory):
    """Return file contents by relative path, skipping names that start with "_" or "."."""
    paths = (
        path.relative_to(directory) for path in directory.rglob("*") if path.is_file()
    )
    return {
        path: (directory / path).read_bytes()
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }


def test_failed_ingest_preserves_existing_corpus(
    handmade_corpus, tmp_path, monkeypatch
):
    clips_df, registry_df = map(
        handmade_corpus.table, ("source_clips", "source_registry")
    )
    ingest.prepare_corpus(clips_df, registry_df, tmp_path)
    before = published(tmp_path)
    paths = set(tmp_path.rglob("*"))
    monkeypatch.setattr(ingest, "write_line_files", stop)
    with pytest.raises(InterruptedError):
        ingest.prepare_corpus(clips_df.where("clip_id % 2 = 0"), registry_df, tmp_path)
    assert (
        before and published(tmp_path) == before and set(tmp_path.rglob("*")) == paths
    )


def test_failed_write_preserves_existing_manifests(handmade_corpus, tmp_path):
    df = handmade_corpus.table("utterances")
    write_manifests(df, tmp_path / "manifests", ["split"])
    before = published(tmp_path)
    failing_df = df.withColumn(
        "text", F.expr("IF(dataset = 'single', raise_error('stopped'), '')")
    )
    with pytest.raises(Exception, match="stopped"):
        write_manifests(failing_df, tmp_path / "manifests")
    assert before and published(tmp_path) == before


def test_failed_build_preserves_existing_shards_and_resumes_by_shard(
    handmade_corpus, tmp_path, monkeypatch
):
    tables = map(handmade_corpus.table, ("utterances", "audio_files"))
    build_corpus = partial(sharding.build_tarred_corpus, *tables, shards=4)
    original_write = sharding.write_tar_shards
    expected = build_corpus(tmp_path / "straight", seed=1).collect()
    build_corpus(tmp_path / "job")
    before = published(tmp_path / "job")
    requested_shard_ids = []

    def write_with_initial_failure(clips, shards, convert):
        requested_shard_ids.append({row.shard_id for row in collect_rows(shards)})
        if len(requested_shard_ids) == 1:
            stop(
                original_write(
                    clips.where("shard_id < 2"), shards.where("shard_id < 2"), convert
                )
            )
        return original_write(clips, shards, convert)

    monkeypatch.setattr(sharding, "write_tar_shards", write_with_initial_failure)
    with pytest.raises(InterruptedError):
        build_corpus(tmp_path / "job", seed=1)
    assert published(tmp_path / "job") == before
    assert_rows(build_corpus(tmp_path / "job", seed=1, resume=True), expected)
    assert requested_shard_ids == [{0, 1, 2, 3}, {2, 3}]


@pytest.fixture
def stopping_once(monkeypatch):
    """Return a function that injects a failure into the next ``table_in_blocks`` call.

    Half of the tasks fail, after waiting for the others to commit output. The function returns a
    list that records the input row count of each attempt.
    """
    original_table_in_blocks = JobFolder.table_in_blocks
    input_counts = []

    def failing_table_in_blocks(folder, name, work, keys, process, *args, **kwargs):
        staging_dir = folder.workspace(name)

        def fail_odd_partitions(batches):
            yield from batches
            if TaskContext.get().partitionId() % 2:
                for _ in range(300):
                    if any(
                        "_temporary" not in p.parts
                        for p in Path(staging_dir).rglob("*.parquet")
                    ):
                        break
                    time.sleep(0.1)
                raise InterruptedError("stopped")

        def process_with_initial_failure(pending_df):
            input_counts.append(pending_df.count())
            df = process(pending_df)
            return (
                df.mapInArrow(fail_odd_partitions, df.schema)
                if len(input_counts) == 1
                else df
            )

        return original_table_in_blocks(
            folder, name, work, keys, process_with_initial_failure, *args, **kwargs
        )

    def inject_failure():
        monkeypatch.setattr(JobFolder, "table_in_blocks", failing_table_in_blocks)
        return input_counts

    return inject_failure


def resumable_jobs(corpus):
    manifest_df, audio_df, archives_df, mixture_df = map(
        corpus.table, ("utterances", "audio_files", "tar_shards", "mixture_sources")
    )
    tokenizer = corpus.run(tokens.pretrained_tokenizer)
    settings = FeedSettings(BucketPlan([5], [4, 2]), trainers=2, steps_per_epoch=40)
    return {
        "export": partial(
            export.export_training_batches,
            manifest_df,
            audio_df,
            tokenizer,
            batch_size=4,
        ),
        "bucketed export": partial(
            export.export_bucketed_batches,
            manifest_df,
            mixture_df,
            audio_df,
            archives_df,
            tokenizer,
            feed=settings,
        ),
        "tarred feed": partial(feeds.tarred_feed, archives_df, manifest_df),
        "bucketed feed": partial(
            feeds.bucketed_feed, manifest_df, mixture_df, feed=settings
        ),
        "epochs": partial(feeds.multi_epoch_feed, manifest_df, epochs=4, trainers=2),
        "transcription": partial(
            evaluation.transcribe_corpus,
            manifest_df,
            audio_df,
            lambda: lambda clips: [str(len(clip.samples)) for clip in clips],
        ),
    }


@pytest.mark.parametrize(
    "name",
    [
        "export",
        "bucketed export",
        "tarred feed",
        "bucketed feed",
        "epochs",
        "transcription",
    ],
)
def test_resumed_job_skips_completed_blocks(
    handmade_corpus, tmp_path, stopping_once, name
):
    def read_output(job_dir):
        table = "hypotheses" if name == "transcription" else "batches"
        return sorted(map(repr, read_parquet_rows(tmp_path / job_dir / table)))

    job = resumable_jobs(handmade_corpus)[name]
    job(tmp_path / "straight")
    input_counts = stopping_once()
    with pytest.raises(Exception, match="stopped"):
        job(tmp_path / "job")
    assert not read_output("job")
    job(tmp_path / "job", resume=True)
    assert 0 < input_counts[1] < input_counts[0] and read_output("job") == read_output(
        "straight"
    )


def test_export_writes_all_samples_unless_max_steps_is_passed(
    handmade_corpus, tmp_path
):
    job = resumable_jobs(handmade_corpus)["bucketed export"]
    one_step_settings = FeedSettings(BucketPlan([5], [4, 2]), trainers=2, max_steps=1)
    all_rows = collect_rows(
        job(tmp_path / "all", feed=one_step_settings).select("step_no")
    )
    capped_rows = collect_rows(job(tmp_path / "capped", max_steps=2).select("step_no"))
    excluded_rows = read_parquet_rows(tmp_path / "capped/left_out")
    assert {row.step_no for row in capped_rows} == {0, 1}
    assert excluded_rows and len(capped_rows) + len(excluded_rows) == len(all_rows)


def test_evaluation_rerun_overwrites_predictions(handmade_corpus, tmp_path):
    df = handmade_corpus.table("utterances").where("dataset = 'loose_hi'")
    for prediction in ("first", "second"):
        load_model = partial(lambda text: lambda clips: [text] * len(clips), prediction)
        evaluation.evaluate_model(
            df, handmade_corpus.table("audio_files"), load_model, tmp_path
        )
    records = read_json_lines(tmp_path / "predictions_all.json")
    assert [record["pred_text"] for record in records] == ["second"] * 45
