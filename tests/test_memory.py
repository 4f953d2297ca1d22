"""Python workers receive audio and text lines in batches of a few MB, regardless of partition size."""

import tracemalloc

import numpy as np
import pytest
from pyspark import AccumulatorParam

from tests import handmade
from tests.support import Corpus, assert_rows, create_df
from uttermill.functions.subwords import Vocabulary
from uttermill.operators.inference import transcribe
from uttermill.operators.sharding import attach_members
from uttermill.plans.export import export_training_batches
from uttermill.plans.ingest import prepare_corpus
from uttermill.plans.sharding import reshard_tarred_corpus, unpack_tarred_corpus
from uttermill.queries.shards import read_tar_shards
from uttermill.queries.tokens import pretrained_tokenizer
from uttermill.sources.lines import write_line_files

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
NUM_CLIPS = 60
SMALL_BATCH_BYTES = 5 << 20


class MaxAccumulatorParam(AccumulatorParam):
    def zero(self, value):
        return 0

    def addInPlace(self, first, second):
        return max(first, second)


@pytest.fixture
def largest_batch(spark, settings_for_test, nothing_is_small, monkeypatch):
    """Track the size in bytes of the largest Arrow batch sent to Python when one task has all rows."""
    settings_for_test({ARROW_BATCH_BYTES_KEY: "64m"})
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    for module in ("sources.tar_shards", "sources.lines", "plans.export"):
        monkeypatch.setattr(f"uttermill.{module}.task_count", lambda spark: 1)
    max_bytes = spark.sparkContext.accumulator(0, MaxAccumulatorParam())
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow

    def record_size(batch):
        max_bytes.add(batch.nbytes)
        return batch

    def spy_map_in_arrow(df, func, schema):
        return map_in_arrow(df, lambda batches: func(map(record_size, batches)), schema)

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    return max_bytes


@pytest.fixture(scope="module")
def bulky(spark, tmp_path_factory):
    """Build a corpus of single-file Parquet tables with 9 MB of synthetic silent clips."""
    corpus_dir = tmp_path_factory.mktemp("bulky")
    clip = handmade.make_wav_bytes(np.zeros(80_000))
    names = list(enumerate(f"{n}.wav" for n in range(NUM_CLIPS)))
    tables = {
        "utterances": [(n, "d", "train", n, name, 5.0, "a", "en") for n, name in names],
        "tar_shards": [
            (f"{n}.tar", "d", n, handmade.make_tar_bytes([(name, clip)]))
            for n, name in names
        ],
        "audio_files": [
            (name, "d", handmade.make_timestamp(0), clip) for _, name in names
        ],
        "source_clips": [
            (n, "d", None, "train", (clip, name), "a", "en", 0) for n, name in names
        ],
        "source_registry": [("d", None, "train", "train", "en")],
    }
    for name, rows in tables.items():
        create_df(spark, name, rows).coalesce(1).write.parquet(
            str(corpus_dir / f"{name}.parquet")
        )
    return Corpus(spark, corpus_dir)


def test_resharding_reads_audio_in_small_batches(bulky, largest_batch, tmp_path):
    tables = bulky.table("tar_shards"), bulky.table("utterances")
    assert reshard_tarred_corpus(*tables, tmp_path, shards=2).count() == NUM_CLIPS
    assert 0 < largest_batch.value < SMALL_BATCH_BYTES


def test_lines_are_written_in_small_batches(spark, largest_batch, tmp_path):
    path = tmp_path / "manifest.json"
    lines_df = spark.range(3_000).selectExpr(
        f"'{path}' path",
        "id line_index",
        "3000 line_count",
        "lpad(string(id), 4000, ' ') line",
    )
    write_line_files(lines_df)
    assert list(map(int, path.read_text().splitlines())) == list(range(3_000))
    assert 0 < largest_batch.value < SMALL_BATCH_BYTES


@pytest.mark.parametrize("batch_size, sizes", [(7, [7, 4]), (32, [32, 28])])
def test_transcribe_rebatches_to_model_batch_size(
    bulky, largest_batch, batch_size, sizes
):
    def fake_model(clips):
        return [str(len(clips))] * len(clips)

    full_size, last_size = sizes
    predictions_df = transcribe(
        bulky.table("audio_files"), lambda: fake_model, batch_size
    )
    assert_rows(
        predictions_df.groupBy("pred_text").count(),
        [(str(full_size), NUM_CLIPS - last_size), (str(last_size), last_size)],
    )
    assert 0 < largest_batch.value < SMALL_BATCH_BYTES


def test_ingest_reads_audio_in_small_batches(bulky, largest_batch, tmp_path):
    tables = bulky.table("source_clips"), bulky.table("source_registry")
    assert prepare_corpus(*tables, tmp_path).count() == NUM_CLIPS
    assert len(list(tmp_path.rglob("*.wav"))) == NUM_CLIPS
    assert 0 < largest_batch.value < SMALL_BATCH_BYTES


def test_export_reads_audio_in_small_batches(
    bulky, handmade_corpus, largest_batch, tmp_path
):
    tables = bulky.table("utterances"), bulky.table("audio_files")
    tokenizer = handmade_corpus.run(pretrained_tokenizer)
    assert export_training_batches(*tables, tokenizer, tmp_path).count() == NUM_CLIPS
    assert 0 < largest_batch.value < SMALL_BATCH_BYTES


def test_encoder_memory_is_bounded_with_many_distinct_words():
    encode = Vocabulary([(0, "<unk>", 0.0), (1, "▁", -1.0), (2, "7", -2.0)]).encoder()
    tracemalloc.start()
    try:
        for number in range(5_000):
            text = str(number).zfill(1_000)
            assert encode(text) == [1, *(2 * (digit == "7") for digit in text)]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 20 << 20


def test_unpacking_reads_archives_in_small_batches(bulky, largest_batch, tmp_path):
    assert bulky.run(read_tar_shards, tmp_path).count() == NUM_CLIPS
    assert 0 < largest_batch.value < SMALL_BATCH_BYTES


@pytest.fixture
def workers_per_task(spark, nothing_is_small, monkeypatch, capsys):
    """Record the number of MapInArrow nodes in the physical plan after each mapInArrow call."""
    node_counts, df_class = [], type(spark.range(0))
    map_in_arrow = df_class.mapInArrow

    def spy_map_in_arrow(df, func, schema):
        mapped_df = map_in_arrow(df, func, schema)
        mapped_df.explain()
        node_counts.append(capsys.readouterr().out.count("MapInArrow"))
        return mapped_df

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    return node_counts


@pytest.fixture
def lookalike_archives(spark):
    """Build synthetic archives whose composite keys collide if concatenated. The last is corrupt."""
    rows = [
        ("a1", "d", 1, handmade.make_tar_bytes([("1x", b"first"), ("x", b"unlisted")])),
        (
            "a11",
            "d",
            11,
            handmade.make_tar_bytes([("x", b"second"), ('é"]', b"third")]),
        ),
        ("a2", "d", 2, b"not an archive"),
    ]
    return create_df(spark, "tar_shards", rows)


@pytest.mark.parametrize("copies", [1, 600])
def test_unpack_and_join_use_one_python_worker_per_task(
    spark, lookalike_archives, workers_per_task, tmp_path, copies
):
    clips = [
        (1, "1x", b"first"),
        (11, 'é"]', b"third"),
        *[(11, "x", b"second")] * copies,
    ]
    entries = enumerate([*clips, (2, "", None), (1, None, None)])
    rows = [
        (n, "d", "train", shard, name, 1.0, "a", "en")
        for n, (shard, name, _) in entries
    ]
    unpacked_df = unpack_tarred_corpus(
        lookalike_archives, create_df(spark, "utterances", rows), tmp_path
    )
    expected = [
        (None, 1, "x", b"unlisted"),
        *((n, *clip) for n, clip in enumerate(clips)),
    ]
    assert_rows(
        unpacked_df.select("utt_id", "shard_id", "member", "wav_bytes"), expected
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "quarantine")), [("d", 2, "a2", "bad_header")]
    )
    assert set(workers_per_task) == {1}


def test_attach_members_uses_one_python_worker_per_task(
    spark, lookalike_archives, workers_per_task
):
    member_keys = [("a1", "1x"), ("a11", "x"), ("a11", "1x"), ("a2", "")]
    keys_df = create_df(spark, "tar_path string, member string", member_keys)
    expected = [("a1", "1x", b"first"), ("a11", "x", b"second")]
    assert_rows(attach_members(keys_df, lookalike_archives), expected)
    assert set(workers_per_task) == {1}
