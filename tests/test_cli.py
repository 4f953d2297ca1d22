"""End-to-end tests that run each pipeline stage on files through the CLI."""

import json
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import yaml

from tests import brute_force
from tests.handmade import synthesize_speech, make_wav_bytes
from tests.support import read_json_lines, read_parquet_rows
from uttermill.cli import main
from uttermill.plans.training import train_small_recogniser
from uttermill.sources.manifests import read_manifests
from uttermill.sources.mixtures import read_mixture_file

HINDI_TEXTS = [
    " ".join(["का", "खग", "गा"][: 1 + n % 3] + ["क" + "ाख" * (n % 5)])
    for n in range(30)
]
ENGLISH_TEXTS = ["abc de", "bad cab", "ace", "bed dab", "dec a"] * 2


def run(*arguments):
    main([str(argument) for argument in arguments])


def write_source_parquet(path, texts):
    path.parent.mkdir(parents=True, exist_ok=True)
    audio = [
        {"bytes": make_wav_bytes(synthesize_speech(text), bits=24), "path": "clip.wav"}
        for text in texts
    ]
    pq.write_table(
        pa.table({"audio_filepath": audio, "text": texts}), path, row_group_size=4
    )


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory):
    """Return a directory with two prepared, sharded corpora and a mixture file listing them."""
    home = tmp_path_factory.mktemp("recipe") / "my work"
    sources = []
    write_source_parquet(
        home / "voices/hindi/train-00000-of-00002.parquet", HINDI_TEXTS[:20]
    )
    write_source_parquet(
        home / "voices/hindi/train-00001-of-00002.parquet", HINDI_TEXTS[20:]
    )
    write_source_parquet(home / "voices/hindi/valid-00000-of-00001.parquet", ["क"])
    write_source_parquet(
        home / "accents/data/test-00000-of-00001.parquet", ENGLISH_TEXTS
    )
    for name, lang, weight, shard_pattern, *extra_args in (
        ("voices", "hi", 0.8, "_OP_0..11_CL_", "--subset", "hindi"),
        ("accents", "en", 0.2, "*", "--stored-split", "test"),
    ):
        dataset_args = (
            "--dataset",
            name,
            "--lang",
            lang,
            "--split",
            "train",
            *extra_args,
        )
        run(
            "prepare",
            "--data-path",
            home / name,
            *dataset_args,
            "--output-dir",
            home / "dataset",
        )
        manifest = home / f"dataset/{name}/train/{lang}_manifest.json"
        tarred_dir = home / f"{lang}_tarred"
        run("pack", "--manifest", manifest, "--output-dir", tarred_dir, "--shards", 12)
        patterns = {
            "manifest_filepath": f"{tarred_dir}/sharded_manifests/manifest_{shard_pattern}.json",
            "tarred_audio_filepaths": f"{tarred_dir}/audio_{shard_pattern}.tar",
        }
        sources.append(
            {"type": "tarred", **patterns, "weight": weight, "tags": {"lang": lang}}
        )
    (home / "mixture.yaml").write_text(yaml.safe_dump(sources))
    return home


@pytest.fixture
def manifests(home):
    return sorted(home.glob("dataset/*/train/*_manifest.json"))


def test_manifests_preserve_source_order(manifests):
    assert [[line["text"] for line in read_json_lines(path)] for path in manifests] == [
        ENGLISH_TEXTS,
        HINDI_TEXTS,
    ]


def test_builds_bucketed_feed_from_mixture(home, tmp_path):
    mixture_args = ("--mixture", home / "mixture.yaml")
    edges_path = tmp_path / "edges/buckets.json"
    plan_path = tmp_path / "plan/buckets.json"
    run(
        "estimate-bins",
        *mixture_args,
        "--buckets",
        3,
        "--output-dir",
        edges_path.parent,
    )
    run(
        "size-batches",
        *mixture_args,
        "--buckets",
        edges_path,
        "--budget",
        6,
        "--output-dir",
        plan_path.parent,
    )
    run(
        "bucketed-feed",
        *mixture_args,
        "--buckets",
        plan_path,
        "--passes",
        2.5,
        "--output-dir",
        tmp_path,
    )

    assert [len(values) for values in json.loads(plan_path.read_text()).values()] == [
        2,
        3,
    ]
    rows = read_parquet_rows(tmp_path / "batches")
    assert Counter(row.lang for row in rows) == {"hi": 80, "en": 20}
    batch_sizes = Counter(row.batch_no for row in rows)
    assert all(batch_sizes[row.batch_no] * row.duration <= 6 for row in rows)


def test_manifest_and_tarred_feeds_include_all_clips(home, manifests, tmp_path):
    run("manifest-feed", "--manifest", *manifests, "--output-dir", tmp_path / "plain")
    run(
        "tarred-feed",
        "--mixture",
        home / "mixture.yaml",
        "--output-dir",
        tmp_path / "tarred",
    )

    clips = [
        clip
        for row in read_parquet_rows(tmp_path / "plain/batches")
        for clip in row.clips
    ]
    lines = [line for path in manifests for line in read_json_lines(path)]
    assert sorted(clips, key=str) == sorted(lines, key=str)
    rows = read_parquet_rows(tmp_path / "tarred/batches")
    assert sorted(row.text for row in rows) == sorted(HINDI_TEXTS + ENGLISH_TEXTS)
    assert all(
        brute_force.decode_wav(r.wav_bytes).frames == len(synthesize_speech(r.text))
        for r in rows
    )


def test_mixture_source_accepts_multiple_corpora(home, tmp_path):
    shard_ranges = [("hi", "0..4"), ("en", "0..11"), ("hi", "5..11")]
    source = {
        key: [
            [f"{home}/{lang}_tarred/{template.format(f'_OP_{shards}_CL_')}"]
            for lang, shards in shard_ranges
        ]
        for key, template in (
            ("manifest_filepath", "sharded_manifests/manifest_{}.json"),
            ("tarred_audio_filepaths", "audio_{}.tar"),
        )
    }
    (tmp_path / "mixture.yaml").write_text(yaml.safe_dump([source]))
    run("tarred-feed", "--mixture", tmp_path / "mixture.yaml", "--output-dir", tmp_path)

    rows = read_parquet_rows(tmp_path / "batches")
    assert sorted(row.text for row in rows) == sorted(HINDI_TEXTS + ENGLISH_TEXTS)
    assert all(f"/{row.lang}_tarred/" in row.tar_path for row in rows)


def test_exports_batches_with_combined_tokenizer(home, manifests, tmp_path):
    for lang, manifest in zip(("en", "hi"), manifests):
        options = ("--lang", lang, "--vocab-size", 10, "--output-dir", tmp_path)
        run("train-tokenizer", "--manifest", manifest, *options)
    tokenizer_args = [f"{lang}={tmp_path / lang}" for lang in ("en", "hi")]
    combined_dir = tmp_path / "both"
    run(
        "combine-tokenizers",
        "--tokenizer",
        *tokenizer_args,
        "--output-dir",
        combined_dir,
    )
    run(
        "export-batches",
        "--manifest",
        *manifests,
        "--tokenizer",
        combined_dir,
        "--output-dir",
        tmp_path,
    )
    mixture_path = home / "mixture.yaml"
    bucketed_dir = tmp_path / "bucketed"
    run(
        "export-bucketed",
        "--mixture",
        mixture_path,
        "--tokenizer",
        combined_dir,
        "--output-dir",
        bucketed_dir,
    )

    rows = read_parquet_rows(tmp_path / "batches") + read_parquet_rows(
        bucketed_dir / "batches"
    )
    assert len(rows) == 80
    for row in rows:
        lang_token_ids = range(1, 10) if row.lang == "en" else range(11, 20)
        assert row.n_tokens and set(row.token_ids[: row.n_tokens]) <= set(
            lang_token_ids
        )


def test_evaluates_model_and_explores_predictions(spark, manifests, tmp_path):
    model_path = train_small_recogniser(
        read_manifests(spark, manifests[1]), None, tmp_path / "model"
    )
    model_args = (
        "--model",
        "uttermill.recognisers.network:FrameNetwork.load",
        "--model-path",
        model_path,
    )
    run("evaluate", "--manifest", *manifests, *model_args, "--output-dir", tmp_path)
    run(
        "explore",
        "--predictions",
        tmp_path / "predictions_all.json",
        "--output-dir",
        tmp_path,
    )

    scores = {row.dataset: row.wer for row in read_parquet_rows(tmp_path / "scores")}
    assert scores == {str(manifests[0]): 1, str(manifests[1]): 0}
    (overview,) = read_parquet_rows(tmp_path / "overview")
    assert (overview.utterances, overview.exact_matches) == (40, 30)


def test_runs_builtin_query_by_name(handmade_corpus, capsys):
    run("query", "buckets.padding_report", "--data-dir", handmade_corpus.path)
    assert "padded_seconds" in capsys.readouterr().out


@pytest.mark.parametrize(
    "content", ["a: b", "[{weight: 1}]", "[{manifest_filepath: m, weight: -1}]", "[]"]
)
def test_invalid_mixture_files_are_rejected(spark, tmp_path, content):
    (tmp_path / "mixture.yaml").write_text(content)
    with pytest.raises(ValueError):
        read_mixture_file(spark, tmp_path / "mixture.yaml")
