"""Tests for reports and side outputs, using small inputs with hand-computed expected results."""

from tests.handmade import make_timestamp
from tests.support import assert_rows, create_df, read_parquet_rows
from uttermill.operators.checkpoints import compare_checkpoints, validation_curve
from uttermill.operators.mixing import mixture_exposure
from uttermill.operators.profiling import vocabulary_stats
from uttermill.plans.feeds import multi_epoch_feed, validation_feed
from uttermill.plans.manifests import filter_manifest
from uttermill.plans.mixtures import assemble_mixture
from uttermill.plans.tokenizers import detokenize_outputs
from uttermill.queries import feeds, tokens
from uttermill.sources.mixtures import read_mixture_file, read_mixture_rows


def table(spark, table_name, columns, rows):
    return create_df(
        spark,
        table_name,
        [dict(zip(columns.split(), row, strict=True)) for row in rows],
    )


def values(path):
    return [tuple(vars(row).values()) for row in read_parquet_rows(path)]


def test_dropped_rows_are_counted_by_reason(spark, tmp_path):
    durations = [0.1, 20.0, 0.09, -1.0, 20.5, None, float("nan")]
    df = table(
        spark,
        "utterances",
        "dataset split duration",
        [("d", "s", d) for d in durations],
    )
    assert filter_manifest(df, tmp_path).count() == 2
    drop_counts = sorted(row[2:] for row in values(tmp_path / "dropped"))
    assert drop_counts == [("no_duration", 2), ("too_long", 1), ("too_short", 2)]


def test_rows_with_invalid_token_ids_are_reported(spark, sample_corpus, tmp_path):
    sequences = [[5, 6], [None, 5, None], [1281, -1, 5, 9999]]
    outputs_df = create_df(
        spark,
        "decoder_outputs",
        [(n, 7, "ctc", ids) for n, ids in enumerate(sequences)],
    )
    detokenize_outputs(
        outputs_df, sample_corpus.run(tokens.pretrained_tokenizer), tmp_path
    )
    invalid_rows = sorted(
        (row.utt_id, row.null_ids, row.stray_ids)
        for row in read_parquet_rows(tmp_path / "bad_ids")
    )
    assert invalid_rows == [(1, 2, 0), (2, 0, 3)]


def test_validation_batches_are_written_in_manifest_order(spark, tmp_path):
    rows = [(9, "b"), (4, "a"), (1, "b"), (7, "a"), (2, "a")]
    validation_feed(
        table(spark, "utterances", "utt_id dataset", rows), tmp_path, batch_size=2
    )
    batches = [row[:3] for row in values(tmp_path / "batches")]
    assert batches == [("a", 0, [2, 4]), ("a", 1, [7]), ("b", 0, [1, 9])]


def test_validation_is_scheduled_at_intervals_and_epoch_end(spark, tmp_path):
    df = table(spark, "utterances", "utt_id duration", [(n, 1.0) for n in range(19)])
    # Ten batches over two trainers give five steps; the second and fourth reach 40% and 80%.
    multi_epoch_feed(
        df, tmp_path, epochs=2, batch_size=2, validation_interval=0.4, trainers=2
    )
    points = values(tmp_path / "validation_points")
    assert points == [(1, 0), (3, 0), (4, 0), (6, 1), (8, 1), (9, 1)]


def test_batches_are_split_into_epochs_and_capped_at_max_steps(spark, tmp_path):
    df = spark.range(3_200_040).selectExpr(
        "id AS utt_id",
        "'train' AS split",
        "2D AS duration",
        "IF(id < 32010, 'en', 'hi') AS lang",
    )
    df.write.parquet(str(tmp_path / "utterances.parquet"))
    expected = [
        (0, "en", 32_000, 64_000.0, 0, 999),
        (1, "en", 10, 20.0, 1_000, 1_000),
        (1, "hi", 31_990, 63_980.0, 1_000, 1_999),
        *(
            (e, "hi", 32_000, 64_000.0, 1_000 * e, 1_000 * e + 999)
            for e in range(2, 100)
        ),
    ]
    assert_rows(feeds.limit_training_batches(spark, str(tmp_path)), expected)


def test_compares_checkpoints_pairwise(spark):
    predictions = {1: ["a b", "a x", "x x", "a"], 2: ["a x", "a x", "a b"]}
    pairs = [
        (m, n, "a b", text)
        for m, texts in predictions.items()
        for n, text in enumerate(texts)
    ]
    df = create_df(
        spark, "model_id bigint, utt_id bigint, text string, pred_text string", pairs
    )
    assert_rows(compare_checkpoints(df, [1, 2]), [(1, 2, 3, 3, 2, 1, 1, 1)])


def test_validation_curve_tracks_wer_improvement_and_regression(spark):
    validation_df = table(
        spark, "utterances", "utt_id lang text", [(1, "hi", "a b c d")]
    )
    predictions = [
        (1, n, text, make_timestamp(1))
        for n, text in enumerate(["a b", "a b c", "x"], 1)
    ]
    checkpoints = [(1, "run", 10), (2, "run", 20), (3, "run", 30)]
    curve_df = validation_curve(
        table(spark, "checkpoints", "model_id run_name step_no", checkpoints),
        table(
            spark, "predictions", "utt_id model_id pred_text written_at", predictions
        ),
        validation_df,
    )
    expected = [(10, 0.5, None, True), (20, 0.25, 0.5, True), (30, 1.0, 0.25, False)]
    assert_rows(
        curve_df.select("step_no", "wer", "previous_wer", "best_so_far"), expected
    )


def test_mixture_exposure_with_two_sources(spark):
    df = table(spark, "utterances", "dataset duration", [("a", 2.0)] + [("b", 6.0)] * 3)
    mixture_df = table(
        spark, "mixture_sources", "dataset weight", [("a", 3.0), ("b", 1.0)]
    )
    expected = [("a", 1, 2.0, 0.75, 0.5, 3.0), ("b", 3, 18.0, 0.25, 0.5, 1 / 3)]
    assert_rows(mixture_exposure(df, mixture_df), expected)


def test_counts_out_of_vocabulary_words(spark):
    texts = [("d", "en", "a b b c"), ("d", "en", "a")]
    df = table(spark, "utterances", "dataset lang text", texts)
    lexicon_df = create_df(
        spark, "lang string, word string", [("en", "a"), ("en", "a"), ("hi", "b")]
    )
    assert_rows(vocabulary_stats(df, lexicon_df), [("d", "en", 5, 3, 3, 2, 0.6)])


def test_assembled_mixture_includes_each_valid_row_exactly_once(spark, tmp_path):
    valid_shard_keys = [
        ("a", "hi", 0),
        ("a", "hi", 1),
        ("a", "hi", 3),
        ("b", "hi", 0),
        ("b", "en", 0),
    ]
    invalid_shard_keys = [
        ("a", "mr", 0),
        ("a", None, 0),
        ("a", "hi", None),
        ("a", "hi", -1),
    ]
    rows = [
        (n, "train", "x.wav", None, *key)
        for n, key in enumerate(valid_shard_keys + invalid_shard_keys)
    ]
    columns = "utt_id split audio_filepath duration dataset lang shard_id"
    shard_ranges_df = assemble_mixture(
        table(spark, "utterances", columns, rows), tmp_path
    )
    assert_rows(
        shard_ranges_df.select(
            "dataset", "first_shard", "last_shard", "utterances", "weight"
        ),
        [
            ("a", 0, 1, 2, 0.8),
            ("a", 3, 3, 1, 0.8),
            ("b", 0, 0, 1, 0.8),
            ("b", 0, 0, 1, 0.2),
        ],
    )
    assert sorted(row.utt_id for row in read_parquet_rows(tmp_path / "quarantine")) == [
        5,
        6,
        7,
        8,
    ]
    loaded_df = read_mixture_rows(read_mixture_file(spark, tmp_path / "mixture.yaml"))
    assert (
        loaded_df.select("dataset", "shard_id").distinct().count()
        == loaded_df.count()
        == 5
    )
