"""Tests for building, reading, auditing and assigning tar shards."""

import math
from collections import Counter
from functools import partial
from itertools import accumulate

import pytest

from tests import brute_force
from tests.support import (
    assert_rows,
    is_zero_based_sequence,
    collect_rows,
    create_df,
    group_by_key,
    is_uncorrelated,
    read_json_lines,
    index_by_key,
    is_duration_in_range,
    read_parquet_rows,
)
from uttermill.operators.sharding import shard_local_shuffle
from uttermill.plans.feeds import tarred_feed
from uttermill.plans.sharding import build_tarred_corpus, reshard_tarred_corpus
from uttermill.queries import feeds, shards


def is_balanced(values, num_buckets):
    counts = Counter(values)
    sizes = [counts.pop(bucket, 0) for bucket in range(num_buckets)]
    return not counts and max(sizes) - min(sizes) <= 1


def get_rows_with_tar_members(corpus, max_duration):
    members = brute_force.archive_members(corpus)
    return {
        row.utt_id: (row, members[key])
        for row in corpus.rows("utterances")
        if (key := (row.dataset, row.shard_id, row.audio_filepath)) in members
        and is_duration_in_range(row, 0.1, max_duration)
    }


def assert_shards_match_manifests(output_dir, num_shards, expected_digests):
    """Assert that each corpus has all its shards and that their members match the manifests."""
    actual_digests = {}
    for corpus_dir in output_dir.glob("*_tarred"):
        entries = []
        for shard_id in range(num_shards):
            tar_path = corpus_dir / f"audio_{shard_id}.tar"
            members, is_corrupt = brute_force.read_tar(tar_path.read_bytes())
            manifest = read_json_lines(
                corpus_dir / f"sharded_manifests/manifest_{shard_id}.json"
            )
            assert not is_corrupt and [
                entry["audio_filepath"] for entry in manifest
            ] == list(members)
            assert all(entry["shard_id"] == shard_id for entry in manifest)
            member_digests = map(brute_force.sha256, members.values())
            actual_digests.update(
                zip((entry["utt_id"] for entry in manifest), member_digests)
            )
            entries += manifest
        combined_manifest = read_json_lines(corpus_dir / "tarred_audio_manifest.json")
        assert sorted(combined_manifest, key=str) == sorted(entries, key=str)
        assert is_balanced((entry["shard_id"] for entry in entries), num_shards)
        assert len({entry["audio_filepath"] for entry in entries}) == len(entries)
    assert actual_digests == expected_digests and not list(output_dir.rglob("*.tmp"))


def test_build_tarred_corpus(corpus, tmp_path):
    result_df = corpus.run(shards.build_tarred_corpus, tmp_path)
    rows = [
        r
        for r in corpus.trainable(20)
        if corpus.files.get(r.audio_filepath) is not None
    ]
    digests = {
        row.utt_id: brute_force.sha256(corpus.files[row.audio_filepath]) for row in rows
    }
    assert_rows(
        result_df.drop("shard_id", "member"),
        [
            (r.utt_id, r.dataset, r.duration, r.text, r.lang, digests[r.utt_id])
            for r in rows
        ],
    )
    assert_shards_match_manifests(tmp_path, 256, digests)
    assert len(read_parquet_rows(tmp_path / "quarantine")) == len(
        corpus.split("train")
    ) - len(rows)


def test_broadcast_and_shuffle_joins_produce_identical_shards(
    handmade_corpus, tmp_path, request
):
    manifest_df = handmade_corpus.table("utterances")
    audio_df = handmade_corpus.table("audio_files")

    def build_and_read_shards(name, df):
        build_tarred_corpus(df, audio_df, tmp_path / name, shards=3)
        paths = (
            path for path in (tmp_path / name).glob("*_tarred/**/*") if path.is_file()
        )
        return {path.relative_to(tmp_path / name): path.read_bytes() for path in paths}

    expected = build_and_read_shards("broadcast", manifest_df)
    request.getfixturevalue("nothing_is_small")
    assert (
        expected
        and build_and_read_shards("shuffled", manifest_df.repartition(7)) == expected
    )


def test_reshard_tarred_corpus(corpus, tmp_path):
    result_df = corpus.run(shards.reshard_tarred_corpus, tmp_path)
    matched = get_rows_with_tar_members(corpus, 20)
    digests = {
        utt_id: brute_force.sha256(content) for utt_id, (_, content) in matched.items()
    }
    assert_rows(
        result_df.drop("new_shard_id", "member"),
        [
            (u, r.dataset, r.shard_id, r.duration, r.text, digests[u])
            for u, (r, _) in matched.items()
        ],
    )
    assert_shards_match_manifests(tmp_path, 512, digests)
    manifest_keys = {
        (row.dataset, row.shard_id, row.audio_filepath)
        for row in corpus.rows("utterances")
    }
    quarantined = group_by_key(
        read_parquet_rows(tmp_path / "quarantine"), "problem"
    ).get("unlisted_member", [])
    unlisted_keys = brute_force.archive_members(corpus).keys() - manifest_keys
    assert {
        (row.dataset, row.shard_id, row.member) for row in quarantined
    } == unlisted_keys


def test_read_tar_shards(corpus, tmp_path):
    rows_by_member = group_by_key(
        corpus.rows("utterances"), "dataset", "shard_id", "audio_filepath"
    )
    members = brute_force.archive_members(corpus)
    expected = []
    for key, content in members.items():
        size_and_digest = (len(content), brute_force.sha256(content))
        for row in rows_by_member.get(key, ()):
            duration = None if row.duration != row.duration else row.duration
            expected.append(
                (*key, row.utt_id, *size_and_digest, duration, row.text, row.lang)
            )
        if key not in rows_by_member:
            expected.append((*key, None, *size_and_digest, None, None, None))

    assert_rows(corpus.run(shards.read_tar_shards, tmp_path), expected)
    for row in read_parquet_rows(tmp_path / "clips"):
        assert row.wav_bytes == members.get((row.dataset, row.shard_id, row.member))
    archives = corpus.rows("tar_shards")
    corrupt_paths = {
        shard.tar_path for shard in archives if brute_force.read_tar(shard.tar_bytes)[1]
    }
    assert {
        row.tar_path for row in read_parquet_rows(tmp_path / "quarantine")
    } == corrupt_paths


def test_audit_tar_shards(corpus):
    archives = index_by_key(corpus.rows("tar_shards"), "dataset", "shard_id")
    datasets = {dataset for dataset, _ in archives}
    sharded_rows = (
        row for row in corpus.rows("utterances") if row.shard_id is not None
    )
    rows = [row for row in sharded_rows if row.dataset in datasets]
    rows_by_shard = group_by_key(rows, "dataset", "shard_id")
    expected = []
    for key in archives.keys() | rows_by_shard.keys():
        members, is_corrupt = brute_force.read_tar(
            archives[key].tar_bytes if key in archives else b""
        )
        manifest_paths = {row.audio_filepath for row in rows_by_shard.get(key, ())}
        path_sets = (
            members,
            manifest_paths,
            manifest_paths - members.keys(),
            members.keys() - manifest_paths,
        )
        expected.append((*key, key in archives, is_corrupt, *map(len, path_sets)))
    assert_rows(corpus.run(shards.audit_tar_shards), expected)


def test_assign_shards(corpus):
    rows = sorted(
        collect_rows(corpus.run(shards.assign_shards)), key=lambda row: row.utt_id
    )
    expected = [(row.utt_id, row.dataset) for row in corpus.trainable(20)]
    assert [(row.utt_id, row.dataset) for row in rows] == expected
    for dataset_rows in group_by_key(rows, "dataset").values():
        assert is_balanced((row.new_shard_id for row in dataset_rows), 256)
        if len(dataset_rows) > 512:
            assert is_uncorrelated(
                [row.new_shard_id for row in dataset_rows], range(len(dataset_rows))
            )
            assert is_uncorrelated(
                [row.place for row in dataset_rows], range(len(dataset_rows))
            )
    for shard_rows in group_by_key(rows, "dataset", "new_shard_id").values():
        assert is_zero_based_sequence(row.place for row in shard_rows)


@pytest.mark.parametrize("buffer_size", [10_000, 150])
def test_shard_local_shuffle(corpus, buffer_size):
    if buffer_size == 10_000:
        result_df = corpus.run(shards.shard_local_shuffle)
    else:
        sharded_df = corpus.table("utterances").where(
            "split = 'train' AND shard_id IS NOT NULL"
        )
        result_df = shard_local_shuffle(sharded_df, buffer_size)
    rows = sorted(
        collect_rows(result_df), key=lambda row: (row.shard_place, row.utt_id)
    )

    expected = [r for r in corpus.split("train") if r.shard_id is not None]
    key_cols = ("utt_id", "dataset", "shard_id")
    assert (
        index_by_key(rows, *key_cols).keys() == index_by_key(expected, *key_cols).keys()
    )
    assert is_zero_based_sequence(
        key[2] for key in group_by_key(rows, "dataset", "shard_id", "shard_place")
    )
    assert [row.read_place for row in rows] == list(range(len(rows)))
    for start in range(0, len(rows), buffer_size):
        offsets = [row.place - start for row in rows[start : start + buffer_size]]
        assert is_zero_based_sequence(offsets)
        assert len(offsets) < 100 or is_uncorrelated(offsets, range(len(offsets)))


def test_assign_shards_to_trainers(corpus, tmp_path):
    result_df = corpus.run(shards.assign_shards_to_trainers, tmp_path)
    sharded_rows = [row for row in corpus.trainable(30) if row.shard_id is not None]
    rows_by_shard = group_by_key(sharded_rows, "dataset", "shard_id")
    assert_rows(
        result_df.drop("trainer", "read_order"),
        [
            (*key, len(rows), sum(row.duration for row in rows))
            for key, rows in rows_by_shard.items()
        ],
    )
    rows = read_parquet_rows(tmp_path / "shards")
    for group in (rows, *group_by_key(rows, "dataset").values()):
        assert is_balanced((row.trainer for row in group), 8)
    for trainer_rows in group_by_key(rows, "trainer").values():
        assert [row.read_order for row in trainer_rows] == list(
            range(len(trainer_rows))
        )


def test_tarred_training_feed(corpus, tmp_path):
    result_df = corpus.run(feeds.tarred_training_feed, tmp_path)
    matched = get_rows_with_tar_members(corpus, 30)
    assert_rows(
        result_df.drop("trainer", "batch_no"),
        [
            (u, r.dataset, r.shard_id, brute_force.sha256(data))
            for u, (r, data) in matched.items()
        ],
    )
    rows = read_parquet_rows(tmp_path / "batches")
    assert all(
        (matched[r.utt_id][0].text, matched[r.utt_id][1]) == (r.text, r.wav_bytes)
        for r in rows
    )
    assert len(group_by_key(rows, "tar_path")) == len(
        group_by_key(rows, "tar_path", "trainer")
    )
    for trainer_rows in group_by_key(rows, "trainer").values():
        assert len(group_by_key(trainer_rows, "tar_path")) <= math.ceil(
            len(corpus.rows("tar_shards")) / 8
        )
        assert [row.batch_no for row in trainer_rows] == [
            i // 32 for i in range(len(trainer_rows))
        ]


def test_tarred_feed_reads_archives_sequentially(handmade_corpus, tmp_path):
    tables = handmade_corpus.table("tar_shards"), handmade_corpus.table("utterances")
    feed_df = tarred_feed(*tables, tmp_path, batch_size=4, buffer_size=1, trainers=2)
    for trainer_rows in group_by_key(
        sorted(collect_rows(feed_df), key=lambda row: row.place), "trainer"
    ).values():
        archive_groups = group_by_key(trainer_rows, "tar_path").values()
        end_offsets = accumulate(len(rows) for rows in archive_groups)
        assert [rows[-1].place + 1 for rows in archive_groups] == list(end_offsets)


def test_heavily_referenced_clip_is_written_once_per_manifest_row(spark, tmp_path):
    rows = [
        (n, "d", "train", None, "hot" if n % 3 else str(n), 1.0, "", "en")
        for n in range(4500)
    ]
    audio_rows = [(path, path.encode()) for path in {row[4] for row in rows}]
    audio_df = create_df(spark, "audio_filepath string, wav_bytes binary", audio_rows)
    build_tarred_corpus(
        create_df(spark, "utterances", rows), audio_df, tmp_path, shards=4
    )
    assert_shards_match_manifests(
        tmp_path, 4, {row[0]: brute_force.sha256(row[4].encode()) for row in rows}
    )


@pytest.mark.parametrize("job", [tarred_feed, partial(reshard_tarred_corpus, shards=2)])
def test_rows_without_archives_are_quarantined(handmade_corpus, tmp_path, job):
    archives_df = handmade_corpus.table("tar_shards").where("dataset != 'tarred_b'")
    output_rows = collect_rows(
        job(archives_df, handmade_corpus.table("utterances"), tmp_path).select("utt_id")
    )
    quarantined = [
        row
        for row in read_parquet_rows(tmp_path / "quarantine")
        if row.utt_id is not None
    ]
    input_rows = handmade_corpus.rows("utterances")
    assert (
        output_rows
        and index_by_key(output_rows + quarantined, "utt_id").keys()
        == index_by_key(input_rows, "utt_id").keys()
    )
    assert {row.problem for row in quarantined if row.dataset == "tarred_b"} == {
        "missing_member"
    }
    assert {row.problem for row in quarantined if row.shard_id is None} == {
        "not_sharded"
    }


def test_ungrouped_corpus_is_written_to_output_root_without_stale_shards(
    handmade_corpus, tmp_path
):
    tables = handmade_corpus.table("utterances"), handmade_corpus.table("audio_files")
    for num_shards in (3, 2):
        build_tarred_corpus(*tables, tmp_path, shards=num_shards, by=())
    assert sorted(path.name for path in tmp_path.glob("*.tar")) == [
        "audio_0.tar",
        "audio_1.tar",
    ]
    assert (tmp_path / "tarred_audio_manifest.json").is_file()
    assert len(list(tmp_path.glob("sharded_manifests/*"))) == 2
