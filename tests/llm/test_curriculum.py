"""Test curriculum targets against a reference allocation, and positions against their schedules."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import (
    assert_rows,
    collect_rows,
    create_df,
    group_by_key,
    index_by_key,
)
from uttermill.llm import queries
from uttermill.llm.curriculum import (
    mix_documents,
    plan_curriculum,
    explode_in_training_order,
    with_stored_order,
    word_count,
)

SCHEDULES_SCHEMA = "source string, weights array<double>"


def compute_expected_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: rank % 3 + 1 for rank, name in enumerate(names)}, {}
    while weights:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = {
            n: 3 * sizes[n]
            for n, weight in weights.items()
            if scale * weight > 3 * sizes[n]
        }
        targets |= capped or {name: scale * weight for name, weight in weights.items()}
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    return targets


def assert_valid_mixture(rows_by_source):
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        rows = rows_by_source[source]
        assert {row.source_size for row in rows} == {sizes[source]}
        assert all(row.target == pytest.approx(target) for row in rows)
        sampled_size = sum(row.size * len(row.positions) for row in rows)
        assert abs(sampled_size - target) <= max(row.size for row in rows) / 2 + 1e-6
        repeat_counts = {len(row.positions) for row in rows if row.size} or {0}
        assert max(repeat_counts) <= min(3, min(repeat_counts) + 1)


def edge_case_documents(spark):
    counts = {"hot": 300, "Z": 2, "a": 30, "é": 1, "😀": 9, "\uffff": 50, None: 20}
    rows = [
        (n, prose(n, 5 + n % 40), None, s)
        for s, count in counts.items()
        for n in range(count)
    ]
    rows += [(None, text, None, "odd") for text in EDGE_CASE_TEXTS[:-1]] + [
        (1, "", None, "wordless")
    ]
    return with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows + rows[:3]))


def test_targets_are_capped_redistributed_and_met(spark, nothing_is_small):
    docs = edge_case_documents(spark)
    plan_df = plan_curriculum(
        docs, queries.build_sharpening_schedules(docs), word_count()
    )
    rows = collect_rows(plan_df)
    assert len(rows) == docs.count() and all(
        row.size == len(words(row.text)) for row in rows
    )
    assert_valid_mixture(group_by_key(rows, "source"))
    assert not re.search(
        "Python|Arrow", plan_df._jdf.queryExecution().executedPlan().toString()
    )


def test_mixed_documents_follow_planned_order(spark):
    docs = edge_case_documents(spark)
    schedules_df = queries.build_sharpening_schedules(docs)
    samples = collect_rows(
        explode_in_training_order(plan_curriculum(docs, schedules_df, word_count()))
    )
    mixed_df = mix_documents(docs.repartition(7), schedules_df, word_count())
    assert mixed_df.columns == docs.columns
    assert [row.doc_id for row in collect_rows(mixed_df)] == [
        sample.doc_id for sample in samples
    ]
    assert (np.diff([0, *(sample.position for sample in samples), 1]) >= 0).all()


def test_order_is_preserved_after_parquet_round_trip(spark, tmp_path):
    df = spark.range(0, 600, 1, 12).selectExpr("id", "repeat(string(id), id) AS text")
    with_conflicting_columns(df).write.parquet(str(tmp_path / "mix"))
    for source_df in (spark.read.parquet(str(tmp_path / "mix")), df.coalesce(1)):
        indexed_df = with_stored_order(source_df, "position")
        assert_rows(indexed_df.select("id", "position"), [(n, n) for n in range(600)])


def test_sample_positions_follow_schedules(spark):
    schedules = {"rising": [0, 2], "steady": [1], "paused": [3, 0, 0, 3], "off": [0]}
    source_col = F.lit([*schedules, "unscheduled"])[F.expr("int(id % 5)")]
    docs = spark.range(2_500).select(
        F.col("id").alias("doc_id"), source_col.alias("source")
    )
    plan_df = plan_curriculum(
        docs,
        create_df(spark, SCHEDULES_SCHEMA, list(schedules.items())),
        F.lit(10),
        0.6,
    )
    samples_by_source = group_by_key(
        collect_rows(explode_in_training_order(plan_df)), "source"
    )
    assert Counter(map(len, samples_by_source.values())) == {500: 3}
    grid = np.linspace(0, 1, 10_001)
    for source, samples in samples_by_source.items():
        weights = np.interp(
            grid, np.linspace(0, 1, len(schedules[source])), schedules[source]
        )
        cdf_values = np.interp(
            [sample.position for sample in samples],
            grid,
            weights.cumsum() / weights.sum(),
        )
        assert cdf_values == pytest.approx((np.arange(500) + 0.5) / 500, abs=1e-3)


def test_accepts_empty_input_and_rejects_negative_weights(spark):
    empty_df = create_df(spark, DOCUMENTS_SCHEMA, [])
    assert_rows(
        mix_documents(
            empty_df, queries.build_sharpening_schedules(empty_df), word_count()
        ),
        [],
    )
    with pytest.raises(Exception, match="non-negative weights"):
        mix_documents(
            edge_case_documents(spark),
            create_df(spark, SCHEDULES_SCHEMA, [("a", [-1.0])]),
            word_count(),
        )


def test_source_mix_meets_targets_on_sample_corpus(sample_corpus):
    rows_by_id = index_by_key(
        collect_rows(sample_corpus.run(queries.source_mix)), "doc_id"
    )
    assert all(
        row.taken == row.size * len(row.positions) for row in rows_by_id.values()
    )
    docs_by_source = group_by_key(sample_corpus.rows("documents"), "source")
    assert_valid_mixture(
        {
            source: [rows_by_id[doc.doc_id] for doc in docs]
            for source, docs in docs_by_source.items()
        }
    )
