"""Tests for shuffling, weighted mixing, bucketing and the training feeds built on them."""

import json
import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    assert_rows,
    is_zero_based_sequence,
    collect_rows,
    create_df,
    group_by_key,
    is_uncorrelated,
    index_by_key,
    read_parquet_rows,
)
from uttermill.operators import batching, bucketing, mixing
from uttermill.plans import feeds as feed_jobs
from uttermill.plans.buckets import (
    estimate_mixture_bins,
    plan_batch_sizes,
    read_bucket_plan,
)
from uttermill.queries import buckets, feeds, mixtures
from uttermill.settings import (
    FINE_BUCKETS,
    MAIN_BUCKETS,
    BucketPlan,
    DurationLimits,
    FeedSettings,
)

DURATIONS_SCHEMA = "utt_id bigint, dataset string, duration double"


def create_mixture_df(spark, **weights):
    sources = [dict(dataset=name, weight=weight) for name, weight in weights.items()]
    return create_df(spark, "mixture_sources", sources)


def assert_balanced_sampling(corpus, draws):
    """Assert that each source meets its quota and is exhausted before any of its rows repeat."""
    quotas, eligible_rows = brute_force.compute_quotas(
        corpus.trainable(30), corpus.rows("mixture_sources")
    )
    assert Counter(draw.dataset for draw in draws) == quotas
    sources = group_by_key(eligible_rows, "dataset")
    for dataset, dataset_draws in group_by_key(draws, "dataset").items():
        assert is_zero_based_sequence(draw.draw_no for draw in dataset_draws)
        assert {draw.utt_id for draw in dataset_draws} <= {
            row.utt_id for row in sources[dataset]
        }
        assert len(
            {(d.draw_no // len(sources[dataset]), d.utt_id) for d in dataset_draws}
        ) == len(dataset_draws)
    return sources


def test_seeded_shuffle(corpus):
    rows = index_by_key(
        collect_rows(corpus.run(feeds.seeded_shuffle)), "epoch_no", "utt_id"
    )
    first_order, second_order = (
        [rows[e, r.utt_id].place for r in corpus.split("train")] for e in (0, 1)
    )
    assert (
        len(rows) == 2 * len(first_order)
        and is_zero_based_sequence(first_order)
        and is_zero_based_sequence(second_order)
    )
    if len(first_order) >= 100:
        assert is_uncorrelated(first_order, second_order) and is_uncorrelated(
            first_order, range(len(first_order))
        )
        assert is_uncorrelated(first_order[1:], first_order[:-1])


def test_manifest_training_feed(corpus, tmp_path):
    batches = collect_rows(corpus.run(feeds.manifest_training_feed, tmp_path))
    durations = {row.utt_id: row.duration for row in corpus.trainable(30)}
    assert sorted(utt_id for batch in batches for utt_id in batch.utt_ids) == list(
        durations
    )
    assert is_zero_based_sequence(batch.batch_no for batch in batches)
    for batch in batches:
        batch_durations = [durations[utt_id] for utt_id in batch.utt_ids]
        assert (batch.step_no, batch.trainer) == divmod(batch.batch_no, 8)
        assert (
            batch.utterances
            == len(batch_durations)
            == min(32, len(durations) - 32 * batch.batch_no)
        )
        assert batch.audio_seconds == pytest.approx(sum(batch_durations))
        assert batch.padded_seconds == pytest.approx(
            len(batch_durations) * max(batch_durations)
        )
    for trainer_batches in group_by_key(
        read_parquet_rows(tmp_path / "batches"), "trainer"
    ).values():
        assert [batch.step_no for batch in trainer_batches] == list(
            range(len(trainer_batches))
        )


def test_manifest_feed_depends_on_epoch_but_not_partitioning(handmade_corpus, tmp_path):
    def get_utt_ids_by_batch(df, **options):
        feed_df = feed_jobs.manifest_feed(df, tmp_path, drop_last=True, **options)
        return {batch.batch_no: batch.utt_ids for batch in collect_rows(feed_df)}

    manifest_df = handmade_corpus.table("utterances")
    baseline = get_utt_ids_by_batch(manifest_df)
    assert {len(ids) for ids in baseline.values()} == {32}
    assert get_utt_ids_by_batch(manifest_df.limit(0), resume=True) == baseline
    assert get_utt_ids_by_batch(manifest_df.repartition(7)) == baseline
    assert get_utt_ids_by_batch(manifest_df, epoch=1) != baseline
    assert group_by_key(read_parquet_rows(tmp_path / "batches"), "epoch_no").keys() == {
        0,
        1,
    }


def test_multi_epoch_training_feed(corpus, tmp_path):
    batches = collect_rows(corpus.run(feeds.multi_epoch_training_feed, tmp_path))
    ids = [row.utt_id for row in corpus.trainable(30)]
    steps_per_epoch = math.ceil(len(ids) / 32 / 8)
    assert len(batches) == 30 * math.ceil(len(ids) / 32)
    for epoch, epoch_batches in group_by_key(batches, "epoch_no").items():
        assert (
            sorted(utt_id for batch in epoch_batches for utt_id in batch.utt_ids) == ids
        )
        for batch in epoch_batches:
            step, trainer = divmod(batch.batch_no, 8)
            assert (batch.step_no, batch.trainer) == (
                epoch * steps_per_epoch + step,
                trainer,
            )
            assert batch.validate_after == (
                step + 1 in (math.ceil(steps_per_epoch / 2), steps_per_epoch)
            )
            assert (
                batch.utterances
                == len(batch.utt_ids)
                == min(32, len(ids) - 32 * batch.batch_no)
            )
    full_batches = [
        frozenset(batch.utt_ids) for batch in batches if batch.utterances == 32
    ]
    assert len(set(full_batches)) == len(full_batches)
    validation_points = sorted(
        {(batch.step_no, batch.epoch_no) for batch in batches if batch.validate_after}
    )
    assert [
        (p.step_no, p.epoch_no)
        for p in read_parquet_rows(tmp_path / "validation_points")
    ] == validation_points
    for (epoch, _), epoch_batches in group_by_key(
        read_parquet_rows(tmp_path / "batches"), "epoch_no", "trainer"
    ).items():
        assert [
            batch.step_no - epoch * steps_per_epoch for batch in epoch_batches
        ] == list(range(len(epoch_batches)))


def test_bucketed_batches(corpus):
    batches = collect_rows(corpus.run(feeds.bucketed_batches))
    expected_buckets = {
        row.utt_id: brute_force.get_bucket_index(row.duration, FINE_BUCKETS.edges)
        for row in corpus.trainable(20)
    }
    assert sorted((u, b.bucket) for b in batches for u in b.utt_ids) == list(
        expected_buckets.items()
    )
    assert is_zero_based_sequence(batch.place for batch in batches)
    for bucket, bucket_batches in group_by_key(batches, "bucket").items():
        size, total = FINE_BUCKETS.batch_sizes[bucket], sum(
            batch.utterances for batch in bucket_batches
        )
        assert is_zero_based_sequence(batch.batch_no for batch in bucket_batches)
        assert all(
            len(b.utt_ids) == min(size, total - size * b.batch_no)
            for b in bucket_batches
        )
    if len(batches) > 30:
        assert is_uncorrelated([b.place for b in batches], [b.bucket for b in batches])


def test_drop_last_removes_partial_batches(spark):
    df = create_df(
        spark, DURATIONS_SCHEMA, [(n, "d", 1.0 if n < 8 else 9.0) for n in range(13)]
    )
    bucketed_df = batching.bucketed_batches(df, BucketPlan([5], [4, 2]), drop_last=True)
    assert_rows(bucketed_df.groupBy("bucket").count(), [(0, 8), (1, 4)])
    ordered_df = batching.ordered_batches(df, 5, drop_last=True)
    assert_rows(ordered_df.select("utt_id"), [(n,) for n in range(10)])


def test_weighted_mix(corpus):
    draws = sorted(
        collect_rows(corpus.run(mixtures.weighted_mix)), key=lambda draw: draw.place
    )
    sources = assert_balanced_sampling(corpus, draws)
    assert is_zero_based_sequence(draw.place for draw in draws)
    for dataset, dataset_draws in group_by_key(draws, "dataset").items():
        for index, draw in enumerate(dataset_draws):
            expected_index = draw.place * len(dataset_draws) / len(draws)
            assert (draw.draw_no, draw.pass_no) == (
                index,
                index // len(sources[dataset]),
            )
            assert abs(index - expected_index) <= 10


def test_draw_counts_are_proportional_to_weights(spark):
    df = create_df(
        spark, DURATIONS_SCHEMA, [(n, "hi" if n < 3 else "en", 1.0) for n in range(20)]
    )
    mixed_df = mixing.weighted_mix(
        df, create_mixture_df(spark, hi=4.0, en=1.0), draws=10
    )
    assert Counter(draw.dataset for draw in collect_rows(mixed_df)) == {
        "hi": 8,
        "en": 2,
    }


def test_bucketed_training_feed(corpus, tmp_path):
    draws = collect_rows(corpus.run(feeds.bucketed_training_feed, tmp_path))
    assert_balanced_sampling(corpus, draws)
    utterances = index_by_key(corpus.rows("utterances"), "utt_id")
    for draw in draws:
        duration = utterances[draw.utt_id].duration
        assert draw.bucket == brute_force.get_bucket_index(duration, MAIN_BUCKETS.edges)
        assert (draw.step_no, draw.trainer) == divmod(draw.batch_no, 8)
        assert draw.epoch_no == draw.step_no // 1000
    sizes = Counter((draw.batch_no, draw.bucket) for draw in draws)
    assert is_zero_based_sequence(batch_no for batch_no, _ in sizes)
    assert all(
        size <= MAIN_BUCKETS.batch_sizes[bucket] for (_, bucket), size in sizes.items()
    )
    partial_batch_buckets = [
        b for (_, b), size in sizes.items() if size < MAIN_BUCKETS.batch_sizes[b]
    ]
    assert len(partial_batch_buckets) == len(set(partial_batch_buckets))

    tags = {
        source.dataset: dict(source.tags or ())
        for source in corpus.rows("mixture_sources")
    }
    rows = read_parquet_rows(tmp_path / "batches")
    assert len(rows) == len(draws)
    for row in rows:
        assert dict(row.tags) == tags[row.dataset]
        assert row.lang == (
            tags[row.dataset].get("lang") or utterances[row.utt_id].lang
        )


def test_bucketed_feed_is_written_by_epoch_up_to_max_steps(handmade_corpus, tmp_path):
    def run_feed(name, manifest_df):
        settings = FeedSettings(
            BucketPlan([5], [8, 4]), trainers=2, steps_per_epoch=10, max_steps=25
        )
        mixture_df = handmade_corpus.table("mixture_sources")
        feed_jobs.bucketed_feed(manifest_df, mixture_df, tmp_path / name, settings)
        return read_parquet_rows(tmp_path / name / "batches")

    rows = run_feed("first", handmade_corpus.table("utterances"))
    for (_, epoch), epoch_rows in group_by_key(rows, "trainer", "epoch_no").items():
        assert (
            list(group_by_key(epoch_rows, "step_no"))
            == list(range(25))[10 * epoch : 10 * epoch + 10]
        )
    assert len(group_by_key(rows, "trainer", "epoch_no")) == 6
    assert (
        run_feed("second", handmade_corpus.table("utterances").repartition(7)) == rows
    )


def test_trainer_load_report(corpus):
    durations = {row.utt_id: row.duration for row in corpus.rows("utterances")}
    draws = collect_rows(corpus.run(feeds.bucketed_training_feed))
    loads = defaultdict(list)
    for step_draws in group_by_key(draws, "step_no").values():
        batches = {
            t: [durations[d.utt_id] for d in b]
            for t, b in group_by_key(step_draws, "trainer").items()
        }
        max_padded = max(len(seconds) * max(seconds) for seconds in batches.values())
        for trainer, seconds in batches.items():
            padded = len(seconds) * max(seconds)
            loads[trainer].append(
                (1, len(seconds), sum(seconds), padded, max_padded - padded)
            )
    expected = [(trainer, *map(sum, zip(*rows))) for trainer, rows in loads.items()]
    assert_rows(corpus.run(mixtures.trainer_load_report), expected)


def test_inactive_sources_are_reported(handmade_corpus, tmp_path):
    handmade_corpus.run(mixtures.read_mixture, tmp_path)
    status = {
        row.dataset: row.status for row in read_parquet_rows(tmp_path / "sources")
    }
    assert [status[name] for name in ("big", "rowless")] == ["active", "no_rows"]
    assert status["unweighted"] == status["tarred_b"] == "no_usable_weight"


@pytest.mark.parametrize(
    "edges, sizes",
    [
        ([2, 1], [4, 4]),
        ([1, 1], [4, 4]),
        ([math.nan], [4]),
        ([1, 2], [4]),
        ([1], [4, 0]),
        ([], []),
    ],
)
def test_invalid_bucket_plans_are_rejected(edges, sizes):
    with pytest.raises(ValueError):
        BucketPlan(edges, sizes)


@pytest.mark.parametrize("limits", [(2, 1), (0, 1), (1, math.inf), (math.nan, 1)])
def test_invalid_duration_limits_are_rejected(limits):
    with pytest.raises(ValueError):
        DurationLimits(*limits)


def test_batch_sizes_are_exact_and_cover_empty_buckets(spark, tmp_path):
    df = create_df(spark, DURATIONS_SCHEMA, [(1, "d", 0.1), (2, "d", 2.5)])
    batch_sizes_df = plan_batch_sizes(df, tmp_path, [0.2, 0.35], budget_seconds=0.7)
    assert_rows(batch_sizes_df, [(0, 1, 0.1, 7, 4), (2, 1, 2.5, 1, 1)])
    assert read_bucket_plan(spark, tmp_path / "buckets.json") == BucketPlan(
        [0.2, 0.35], [7, 2, 1]
    )


def test_mixture_bin_edge_at_exact_quantile_boundary(spark, tmp_path):
    df = create_df(
        spark, DURATIONS_SCHEMA, [(n, "a", 0.7) for n in range(3)] + [(9, "b", 2.1)]
    )
    edges_df = estimate_mixture_bins(
        df, create_mixture_df(spark, a=0.3, b=0.1), tmp_path, buckets=2
    )
    assert_rows(edges_df, [(0, 0.7)])
    assert json.loads((tmp_path / "buckets.json").read_text()) == {
        "bucket_duration_bins": [0.7]
    }


def compute_min_padding(durations, num_buckets):
    values, counts = np.unique(durations, return_counts=True)
    cum_counts = np.concatenate([[0], np.cumsum(counts)])
    min_cost = np.concatenate([[0], cum_counts[1:] * values])
    for _ in range(num_buckets - 1):
        ends = enumerate(values, 1)
        min_cost = np.array(
            [
                0,
                *(
                    (min_cost[:e] + (cum_counts[e] - cum_counts[:e]) * v).min()
                    for e, v in ends
                ),
            ]
        )
    return min_cost[-1]


def test_minimize_bucket_padding(corpus):
    rows = sorted(
        collect_rows(corpus.run(buckets.minimize_bucket_padding)),
        key=lambda row: row.bucket,
    )
    durations = [r.duration for r in corpus.trainable(20)]
    edges = [r.upper_edge for r in rows]
    assert len(edges) == min(20, len(set(durations))) and set(edges) <= set(durations)
    bucket_counts = Counter(
        brute_force.get_bucket_index(duration, edges) for duration in durations
    )
    assert {row.bucket: row.utterances for row in rows} == bucket_counts
    assert sum(row.padded_seconds for row in rows) <= 1.004 * compute_min_padding(
        durations, 20
    )


@pytest.mark.parametrize(
    "durations", [[1, 1, 1, 2, 5, 5.5, 9, 9], [5, 5.0001, 5.0002, 5.0003], [2]]
)
def test_min_padding_edges_against_exhaustive_search(spark, durations):
    def sum_padded_seconds(edges):
        return sum(
            min(edge for edge in edges if edge >= duration) for duration in durations
        )

    df = create_df(spark, "duration double", [(duration,) for duration in durations])
    edges, (*shorter, longest) = bucketing.find_min_padding_edges(df, 3), sorted(
        set(durations)
    )
    candidates = [
        (*inner_edges, longest)
        for inner_edges in combinations(shorter, min(2, len(shorter)))
    ]
    assert tuple(edges) in candidates and sum_padded_seconds(edges) <= 1.004 * min(
        map(sum_padded_seconds, candidates)
    )


def test_arrays_are_padded_to_a_multiple(spark):
    schema = "utt_id bigint, place bigint, batch_no bigint, values array<float>"
    df = create_df(spark, schema, [(7, 1, 0, [1.0, 2.0, 3.0]), (9, 0, 0, [])])
    collated_df = batching.collate_arrays(
        df, ["batch_no"], "values", pad_value=-1, pad_to=2
    )
    assert_rows(collated_df, [(0, [9, 7], [0, 3], [[-1.0] * 4, [1.0, 2.0, 3.0, -1.0]])])
