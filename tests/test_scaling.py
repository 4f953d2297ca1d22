"""Scalability tests that inspect query plans and partition sizes."""

import re
from bisect import bisect_left

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.handmade import make_tar_bytes, make_wav_bytes
from tests.support import assert_rows, collect_rows, create_df, read_parquet_rows
from uttermill.cluster import (
    collect_bounded,
    make_scratch_path,
    repartition_small_input,
    task_count,
)
from uttermill.functions.numeric import count_edges_below
from uttermill.operators import audio, ordering
from uttermill.operators.joins import fits_broadcast, join_manifest
from uttermill.plans.evaluation import transcribe_corpus
from uttermill.plans.feeds import multi_epoch_feed, tarred_feed
from uttermill.queries import audio as audio_queries
from uttermill.queries import buckets, feeds, ingest, scores, shards
from uttermill.sources.changelog import ChangeLog
from uttermill.sources.outputs import JobFolder

AUDIO_FILES_SCHEMA = "audio_filepath string, wav_bytes binary"


@pytest.fixture
def plan_of(capsys):
    """Return a function that extracts an operator's sections from a formatted query plan."""

    def get_plan_sections(df, operator):
        capsys.readouterr()
        df.explain("formatted")
        return re.findall(
            rf"^\(\d+\) {operator}\b.*?\n\n", capsys.readouterr().out, re.S | re.M
        )

    return get_plan_sections


@pytest.fixture
def no_coalescing(settings_for_test):
    settings_for_test({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def max_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def skewed_df(spark):
    """Build a DataFrame with 90% of rows under one hot key, some null keys and skewed IDs."""
    return spark.range(20_000).selectExpr(
        "IF(id < 19000, id - 50, id * 400000000000000) AS utt_id",
        "CASE WHEN id % 10 > 0 THEN 'hot' WHEN id % 20 = 0 THEN string(id % 7) END AS dataset",
    )


@pytest.mark.parametrize("partitions", ["1", "70"])
def test_row_numbering_matches_window_function(spark, settings_for_test, partitions):
    settings_for_test({"spark.sql.shuffle.partitions": partitions})
    df = skewed_df(spark)
    partition_by = "PARTITION BY dataset"
    expected_df = df.selectExpr(
        "*",
        f"row_number() OVER ({partition_by} ORDER BY utt_id) - 1",
        f"count(*) OVER ({partition_by})",
    )
    numbered_df = ordering.number_in_order(df, "place", by=["dataset"], count_as="size")
    assert_rows(numbered_df, expected_df.collect())


def test_random_order_is_independent_of_partitioning(spark, settings_for_test):
    def assign_random_order(df):
        return ordering.number_at_random(df, "place", "test", by=["dataset"])

    expected = assign_random_order(skewed_df(spark)).collect()
    settings_for_test({"spark.sql.shuffle.partitions": "70"})
    assert_rows(assign_random_order(skewed_df(spark).repartition(7)), expected)


def test_row_numbering_distributes_hot_key_across_partitions(spark, no_coalescing):
    df = skewed_df(spark)
    for numbered_df in (
        ordering.number_in_order(df, "place", by=["dataset"]),
        ordering.number_at_random(df, "place", "test", by=["dataset"]),
    ):
        assert max_partition_fraction(numbered_df.where("place >= 0")) < 0.25


def test_attach_audio_distributes_hot_key_across_partitions(spark, no_coalescing):
    df = spark.range(90_000).selectExpr(
        "id utt_id", "IF(id > 0, 'hot', 'cold') audio_filepath"
    )
    joined_df = audio.attach_audio(
        df, create_df(spark, AUDIO_FILES_SCHEMA, [("hot", b"h"), ("cold", b"c")])
    )
    assert_rows(joined_df.groupBy("wav_bytes").count(), [(b"c", 1), (b"h", 89_999)])
    assert max_partition_fraction(joined_df) < 0.3


@pytest.mark.parametrize("size", [0, 3, 64, 65, 128])
def test_interval_lookup(spark, size):
    edges = [3 * step for step in range(size)]
    result_df = spark.range(-1, 3 * size + 2).select(
        "id", count_edges_below("id", edges)
    )
    assert_rows(
        result_df,
        [(value, bisect_left(edges, value)) for value in range(-1, 3 * size + 2)],
    )


def test_explode_range_does_not_truncate_long_ranges(spark):
    df = create_df(spark, "low int, high int", [(5, 9000), (3, 3), (2, 1)])
    numbers = [
        row.n for row in collect_rows(ordering.explode_range(df, "low", "high", "n"))
    ]
    assert sorted(numbers) == [3, *range(5, 9001)]


def test_small_manifest_join_does_not_exchange_audio(handmade_corpus, plan_of):
    tables = handmade_corpus.table("utterances"), handmade_corpus.table("audio_files")
    exchanges = plan_of(audio.attach_audio(*tables), "(?:Broadcast)?Exchange")
    assert exchanges and not any("wav_bytes" in section for section in exchanges)


def test_large_manifest_join_drops_audio_bytes_before_exchange(
    handmade_corpus, nothing_is_small, plan_of
):
    manifest_df = handmade_corpus.table("utterances")
    audio_df = handmade_corpus.table("audio_files")
    assert not plan_of(audio.attach_audio(manifest_df, audio_df), "BroadcastExchange")
    for df in (
        audio.verify_durations(manifest_df, audio_df),
        audio.find_stale_audio(audio_df, manifest_df),
        audio.select_referenced_audio(manifest_df, audio_df),
    ):
        assert not any(
            "wav_bytes" in section for section in plan_of(df, r"\w*Exchange")
        )


@pytest.fixture
def audio_exchanges(spark, settings_for_test):
    """Return a function that runs an action and counts audio exchanges in its executed plans."""
    settings_for_test({"spark.sql.ui.explainMode": "formatted"})
    settings_for_test({"spark.sql.adaptive.enabled": "false"})

    def get_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return {
            run.executionId(): run
            for run in map(executions.apply, range(executions.size()))
        }

    def run_and_count_exchanges(action):
        previous, result = get_executions(), action()
        plans = (
            run.physicalPlanDescription()
            for run_id, run in get_executions().items()
            if run_id not in previous
        )
        exchanges = re.findall(
            r"^\(\d+\) \w*Exchange\b.*?\n\n", "".join(plans), re.S | re.M
        )
        return result, sum("wav_bytes#" in section for section in exchanges)

    return run_and_count_exchanges


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (feeds.export_training_batches, 1),
        (feeds.export_bucketed_batches, 1),
        (audio_queries.collate_audio_batches, 1),
        (feeds.tarred_training_feed, 1),
        (shards.build_tarred_corpus, 1),
        (shards.reshard_tarred_corpus, 1),
        (audio_queries.attach_audio, 0),
        (shards.read_tar_shards, 0),
        (ingest.prepare_corpus, 0),
    ],
)
def test_audio_is_shuffled_at_most_once_without_broadcasts(
    handmade_corpus, request, monkeypatch, query, shuffles
):
    expected = handmade_corpus.run(query).collect()
    request.getfixturevalue("nothing_is_small")
    monkeypatch.setattr("uttermill.operators.lookup.BUCKET_BYTES", 4_000)
    result_df, exchange_count = request.getfixturevalue("audio_exchanges")(
        lambda: handmade_corpus.run(query)
    )
    assert exchange_count == shuffles
    assert_rows(result_df, expected)


def test_left_join_returns_each_row_once_for_hot_regular_and_unmatched_keys(
    spark, tmp_path, nothing_is_small
):
    audio_df = spark.range(50).selectExpr(
        "string(id) audio_filepath", "binary(string(id)) wav_bytes"
    )
    audio_df.write.parquet(str(tmp_path / "files"))
    manifest_df = spark.range(3_000).selectExpr(
        "id utt_id", "string(IF(id < 40, id, 7)) audio_filepath"
    )
    stored_df = spark.read.parquet(str(tmp_path / "files"))
    joined_df = join_manifest(stored_df, manifest_df, ["audio_filepath"], "left")
    matched = [(n, str(n if n < 40 else 7).encode()) for n in range(3_000)]
    unmatched = [(None, str(n).encode()) for n in range(40, 50)]
    assert_rows(joined_df.select("utt_id", "wav_bytes"), matched + unmatched)


def test_transcription_skips_clips_not_in_manifest(spark, tmp_path, nothing_is_small):
    def transcribe(clips):
        assert all(len(clip.samples) < 19 for clip in clips)
        return [""] * len(clips)

    audio_df = create_df(
        spark,
        AUDIO_FILES_SCHEMA,
        [(str(n), make_wav_bytes(np.zeros(n))) for n in range(20)],
    )
    rows = [(n, "d", "valid", None, str(n), 1.0, "", "en") for n in range(19)]
    result_df = transcribe_corpus(
        create_df(spark, "utterances", rows), audio_df, lambda: transcribe, tmp_path
    )
    assert result_df.count() == 19


@pytest.mark.parametrize("broadcast_limit", ["1m", "-1"])
def test_probe_manifest_pushes_down_path_range_filter(
    spark, tmp_path, settings_for_test, plan_of, broadcast_limit
):
    settings_for_test({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    clips = [
        (f"{split}/{n}", make_wav_bytes(np.zeros(n)))
        for split in ("train", "val")
        for n in range(9)
    ]
    create_df(spark, AUDIO_FILES_SCHEMA, clips).write.parquet(str(tmp_path / "files"))
    expected = [
        ("val/1", 1),
        ("val/1", 1),
        ("val/3-lost", None),
        ("val/7", 7),
        (None, None),
    ]
    manifest_df = create_df(
        spark, "audio_filepath string", [(path,) for path, _ in expected]
    )
    audio_df = spark.read.parquet(str(tmp_path / "files"))

    probed_df = audio.probe_manifest(manifest_df, audio_df)
    (scan,) = plan_of(probed_df, "Scan parquet")
    assert "GreaterThanOrEqual(audio_filepath,val/1)" in scan
    assert "LessThanOrEqual(audio_filepath,val/7)" in scan
    assert not any(
        "wav_bytes" in section for section in plan_of(probed_df, r"\w*Exchange")
    )
    assert_rows(probed_df.select("audio_filepath", "frames"), expected)
    assert_rows(audio.probe_manifest(manifest_df.limit(0), audio_df), [])


def test_row_numbering_plan_has_no_lambda_at_200_partitions(
    spark, settings_for_test, plan_of
):
    settings_for_test({"spark.sql.shuffle.partitions": "200"})
    sections = plan_of(ordering.number_in_order(skewed_df(spark), "place"), r"\w+")
    assert sections and not any("lambda" in section for section in sections)


def test_change_log_lookup_pushes_down_key_range_filter(spark, tmp_path, plan_of):
    schema = "model_id bigint, utt_id bigint, errors int"
    keys = ["model_id", "utt_id"]
    log = ChangeLog(spark, tmp_path, schema, keys)
    log.append(create_df(spark, schema, [(n % 3, n, 0) for n in range(90)]))
    matched_df = log.current(
        create_df(spark, schema, [(1, 10, 0), (1, 40, 0)]).select(*keys)
    )
    (scan,) = plan_of(matched_df, "Scan parquet")
    for predicate in (
        "LessThanOrEqual(model_id,1)",
        "GreaterThanOrEqual(utt_id,10)",
        "(utt_id,40)",
    ):
        assert predicate in scan
    assert matched_df.count() == 2


def test_selective_manifest_returns_only_referenced_audio(
    handmade_corpus, nothing_is_small
):
    manifest_df = handmade_corpus.table("utterances").where("dataset = 'loose_hi'")
    assert (
        audio.select_referenced_audio(
            manifest_df, handmade_corpus.table("audio_files")
        ).count()
        == 45
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(handmade_corpus, plan_of):
    scans = plan_of(handmade_corpus.run(buckets.padding_report), "Scan parquet")
    assert scans
    for scan in scans:
        assert (
            "EqualTo(split,train)" in scan and "LessThanOrEqual(duration,20.0)" in scan
        )
        assert "ReadSchema: struct<utt_id:bigint,split:string,duration:double>" in scan


def test_top_n_limit_is_applied_before_shuffle(handmade_corpus, plan_of):
    limits = plan_of(handmade_corpus.run(scores.worst_utterances), "WindowGroupLimit")
    assert any("Partial" in section for section in limits)


def test_broadcast_and_collect_size_limits(spark, settings_for_test):
    settings_for_test({"spark.sql.autoBroadcastJoinThreshold": "1kb"})
    assert fits_broadcast(spark.range(10)) and not fits_broadcast(spark.range(100))
    assert not fits_broadcast(spark.range(1).selectExpr("repeat('x', 2000) AS text"))
    assert len(collect_bounded(spark.range(3), "rows", limit=3)) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_bounded(spark.range(4), "rows", limit=3)


def test_only_small_inputs_are_repartitioned(spark, plan_of):
    assert plan_of(repartition_small_input(spark.range(1_000)), "Exchange")
    assert not plan_of(repartition_small_input(spark.range(1_000_000_000)), "Exchange")


def test_scratch_path_uses_current_checkpoint_dir(spark, tmp_path, settings_for_test):
    settings_for_test({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    make_scratch_path(spark, "job")
    settings_for_test({"spark.checkpoint.dir": str(tmp_path)})
    assert make_scratch_path(spark, "job").startswith(f"{tmp_path}/job-")


def test_rows_missing_from_archives_do_not_cause_partition_skew(
    spark, tmp_path, nothing_is_small, no_coalescing, monkeypatch
):
    partition_fractions = []
    original_screen = JobFolder.screen

    def screen_spy(folder, rows, *keys):
        partition_fractions.append(max_partition_fraction(rows))
        return original_screen(folder, rows, *keys)

    monkeypatch.setattr(JobFolder, "screen", screen_spy)
    archives_df = create_df(
        spark, "tar_shards", [("0.tar", "d", 0, make_tar_bytes([("0", b"clip")]))]
    )
    rows = [
        (n, "d", "train", None if n % 2 else 0, str(n), 1.0, "", "en")
        for n in range(2_000)
    ]
    feed_df = tarred_feed(archives_df, create_df(spark, "utterances", rows), tmp_path)
    assert_rows(feed_df.select("utt_id", "wav_bytes"), [(0, b"clip")])
    assert len(read_parquet_rows(tmp_path / "quarantine")) == 1_999
    assert partition_fractions and max(partition_fractions) < 0.25


def test_multi_epoch_feed_shuffles_ids_without_payload_before_batching(
    spark, tmp_path, nothing_is_small, plan_of, monkeypatch
):
    exchanges = []
    original_table_in_blocks = JobFolder.table_in_blocks

    def table_in_blocks_spy(folder, name, work, keys, process, *args):
        exchanges.extend(plan_of(process(work), "Exchange"))
        return original_table_in_blocks(folder, name, work, keys, process, *args)

    monkeypatch.setattr(JobFolder, "table_in_blocks", table_in_blocks_spy)
    monkeypatch.setattr("uttermill.plans.feeds.IDS_PER_TASK", 20, raising=False)
    rows = [(n, "d", "train", None, str(n), 1.0, "", "en") for n in range(700)]
    df = create_df(spark, "utterances", rows)
    batches_df = multi_epoch_feed(df, tmp_path, epochs=2).select(
        "epoch_no", "batch_no", "utt_ids"
    )
    (id_exchange,) = (exchange for exchange in exchanges if "utt_id#" in exchange)
    assert (
        "Input [2]" in id_exchange and f", {max(70, task_count(spark))})" in id_exchange
    )

    shuffled_df = ordering.seeded_shuffle(df.select("utt_id"), epochs=2)
    expected = {}
    for row in sorted(collect_rows(shuffled_df), key=lambda row: row.place):
        expected.setdefault((row.epoch_no, row.place // 32), []).append(row.utt_id)
    assert_rows(batches_df, [(*batch_key, ids) for batch_key, ids in expected.items()])
