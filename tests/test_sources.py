"""Tests for manifest I/O, atomic writes and incrementally updated tables."""

import json

import pytest

from tests.support import assert_rows, collect_rows, create_df, read_parquet_rows
from uttermill.plans.manifests import CorpusTable
from uttermill.queries import manifests
from uttermill.sources import storage, task_files
from uttermill.sources.changelog import ChangeLog
from uttermill.sources.lines import write_line_files
from uttermill.sources.manifests import parse_lines, read_manifests, write_manifests
from uttermill.sources.patterns import expand_paths


def make_manifest_line(clip_id):
    return json.dumps(
        {"audio_filepath": f"{clip_id}.wav", "duration": 1.5, "text": "x" * 40}
    )


def test_shard_ranges_are_inclusive():
    assert expand_paths(["a__OP_9..11_CL_.tar", "b"]) == [
        "a_9.tar",
        "a_10.tar",
        "a_11.tar",
        "b",
    ]
    assert expand_paths("a__OP_2..1_CL_") == []


def test_line_order_is_preserved_across_file_splits(spark, tmp_path, settings_for_test):
    for shard in (9, 10):
        lines = [make_manifest_line(1000 * shard + i) for i in range(300)]
        (tmp_path / f"m_{shard}.json").write_text("\n".join(["", *lines]) + "\n")
    settings_for_test({"spark.sql.files.maxPartitionBytes": "5000"})

    rows = collect_rows(
        read_manifests(spark, tmp_path / "m__OP_9..10_CL_.json").orderBy("utt_id")
    )
    assert [(row.manifest_path, row.line_no, row.audio_filepath) for row in rows] == [
        (str(tmp_path / f"m_{shard}.json"), i + 2, f"{1000 * shard + i}.wav")
        for shard in (9, 10)
        for i in range(300)
    ]


def test_malformed_line_raises_unless_keep_bad_lines_is_set(spark, tmp_path):
    (tmp_path / "m.json").write_text(
        f"{make_manifest_line(1)}\n{make_manifest_line(2)[:-5]}\n"
    )
    with pytest.raises(Exception, match="m.json, line 2: not_one_json_object"):
        read_manifests(spark, tmp_path / "m.json").where("duration > 1").count()
    all_lines_df = read_manifests(spark, tmp_path / "m.json", keep_bad_lines=True)
    assert_rows(
        all_lines_df.select("line_no", "problem"),
        [(1, None), (2, "not_one_json_object")],
    )


def test_duplicate_json_key_uses_last_value(spark):
    line = '{"audio_filepath": "a", "duration": 1, "duration": 2, "x": 1, "x": {"y": 1, "y": 2}}'
    (row,) = collect_rows(parse_lines(create_df(spark, "raw_line string", [(line,)])))
    assert (row.duration, row.problem) == (2, None)


def test_bad_lines_are_quarantined_with_a_reason(handmade_corpus, spark, tmp_path):
    handmade_corpus.run(manifests.read_manifests, tmp_path)
    rows = collect_rows(spark.read.parquet(str(tmp_path / "quarantine")))
    assert all(
        row.raw_line.strip() and row.manifest_path and row.line_no for row in rows
    )
    fields = ("audio_filepath", "duration", "text", "lang")
    assert {row.problem for row in rows} == {
        "not_one_json_object",
        *(f"bad_{f}" for f in fields),
    }


def test_write_manifests_preserves_nulls_and_overwrites_output(spark, tmp_path):
    schema = "utt_id bigint, lang string, text string, duration double, audio_filepath string"
    write_manifests(
        create_df(spark, schema, [(1, "en", "old", 1.0, "a")]), tmp_path / "m", ["lang"]
    )
    rows = [(2, None, "नमस्ते 😀", None, "b")]
    assert_rows(
        write_manifests(create_df(spark, schema, rows), tmp_path / "m", ["lang"]), rows
    )
    (file,) = (tmp_path / "m").rglob("*.json")
    assert file.read_text("utf-8") == (
        '{"audio_filepath":"b","duration":null,"text":"नमस्ते 😀","lang":null,"utt_id":2}\n'
    )


def test_multipart_write_produces_a_single_file(spark, tmp_path):
    line_counts = {f"{tmp_path}/short": 4, f"{tmp_path}/long": 50}
    lines = [
        (path, i, count, f"é{i}")
        for path, count in line_counts.items()
        for i in range(count)
    ]
    schema = "path string, line_index bigint, line_count bigint, line string"
    write_line_files(create_df(spark, schema, lines[::-1]), lines_per_part=4)

    assert sorted(path.name for path in tmp_path.iterdir()) == ["long", "short"]
    assert (tmp_path / "short").read_text("utf-8") == "é0\né1\né2\né3\n"
    assert (tmp_path / "long").read_text("utf-8") == "".join(
        f"é{i}\n" for i in range(50)
    )


def test_uris_and_paths_resolve_to_the_same_file(spark, tmp_path):
    for content in (b"old", b"new"):
        storage.write_bytes(f"file://{tmp_path}/a b/100%.txt", content)
    for prefix in ("", "file:", "file://"):
        path = f"{prefix}{tmp_path}/a b/100%.txt"
        assert storage.read_bytes(path) == task_files.read_bytes(path) == b"new"
    assert [path.read_bytes() for path in tmp_path.glob("*/_superseded/100%*")] == [
        b"old"
    ]


def test_table_jobs_support_hadoop_only_file_systems(handmade_corpus, spark, tmp_path):
    mount_key = "fs.viewfs.mounttable.warehouse.link./jobs"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    for _ in range(2):
        report_df = handmade_corpus.run(
            manifests.validate_manifests, "viewfs://warehouse/jobs/check"
        )
    assert report_df.count() == len(read_parquet_rows(tmp_path / "check/report")) > 0
    assert len(list(tmp_path.glob("check/_superseded/report.*"))) == 1


def test_failed_atomic_write_leaves_no_file(tmp_path):
    with pytest.raises(InterruptedError), task_files.atomic_file(
        f"{tmp_path}/a.tar"
    ) as file:
        file.write(b"half")
        raise InterruptedError
    assert not list(tmp_path.iterdir())


def test_removes_only_partial_files_from_current_run(tmp_path):
    for name in (".1mine.tmp", ".2other.tmp", "mine.tmp", "audio_0.tar"):
        (tmp_path / name).touch()
    task_files.remove_partial_files(str(tmp_path), "mine")
    assert {path.name for path in tmp_path.iterdir()} == {
        ".2other.tmp",
        "audio_0.tar",
        "mine.tmp",
    }


def test_change_log_upserts_snapshots_and_replays(spark, tmp_path):
    schema = "key int, value string"
    log = ChangeLog(spark, tmp_path, schema, ["key"], snapshot_every=2)
    assert_rows(log.current(), [])
    for version in range(4):
        log.append(create_df(spark, schema, [(0, f"v{version}"), (version + 1, "new")]))
    assert_rows(
        log.append(create_df(spark, schema, [(0, "replayed")]), 3),
        [(0, "v3"), (4, "new")],
    )

    assert len(list(tmp_path.glob("*-snapshot"))) == 1
    assert_rows(log.current(), [(0, "v3"), *((key, "new") for key in range(1, 5))])
    assert_rows(
        log.current(matching=create_df(spark, "key int", [(0,)]), before=2), [(0, "v1")]
    )

    log.replace(
        create_df(spark, schema, [(1, "edited")]),
        create_df(spark, "key int", [(0,), (1,), (2,)]),
    )
    assert_rows(log.current(), [(1, "edited"), (3, "new"), (4, "new")])


def test_failed_append_preserves_previous_state(spark, tmp_path):
    log = ChangeLog(spark, tmp_path, "id bigint, value bigint", ["id"])
    log.append(spark.range(2).selectExpr("id", "0L AS value"))
    failing_expr = "IF(id = 0, 1L, raise_error('stopped')) AS value"
    with pytest.raises(Exception, match="stopped"):
        log.append(spark.range(0, 2, 1, 2).selectExpr("id", failing_expr))
    assert_rows(log.current(), [(0, 0), (1, 0)])
    log.append(spark.range(1, 2).selectExpr("id", "2L AS value"))
    assert_rows(log.current(), [(0, 0), (1, 2)])


def test_incremental_merge_matches_full_merge_and_is_idempotent(
    handmade_corpus, spark, tmp_path
):
    expected = handmade_corpus.run(manifests.merge_manifest_reruns).collect()
    lines_df = handmade_corpus.table("manifest_lines")
    table = CorpusTable(spark, tmp_path)
    in_first_batch = "hour(written_at) = 1 OR line_no = 4"
    for batch_df in (
        lines_df.where(in_first_batch),
        lines_df.where(f"NOT ({in_first_batch})"),
        lines_df,
    ):
        table.merge(batch_df)

    assert_rows(table.changes(), expected)
    assert_rows(
        table.rows(), [row[:2] + row[3:] for row in expected if row.status != "deleted"]
    )
    assert not read_parquet_rows(tmp_path / "corpus/0000000002-changes")
    assert "broken" in {row.raw_line for row in collect_rows(table.quarantine())}
