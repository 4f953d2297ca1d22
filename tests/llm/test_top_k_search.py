"""Tests for top-k search against a brute-force reference."""

import math
from operator import mul

import duckdb
import numpy as np
import pytest

from tests.llm.texts import with_conflicting_columns
from tests.support import assert_rows, create_df
from uttermill.llm import queries
from uttermill.llm.top_k_search import BlockSearch, quantize, top_k_search

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(rows, k):
    quantized_rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and None not in vector
        and np.isfinite(vector).all()
    ]
    for query_id, query in quantized_rows:
        if query_id % 10 == 0:
            candidates = [
                (-sum(map(mul, query, vector)), n)
                for n, vector in quantized_rows
                if n != query_id
            ]
            for rank, (negated_score, vec_id) in enumerate(sorted(candidates)[:k], 1):
                yield query_id, rank, vec_id, -negated_score


def run_search(spark, rows, **options):
    vectors_df = quantize(
        with_conflicting_columns(create_df(spark, EMBEDDINGS_SCHEMA, rows))
    )
    return top_k_search(vectors_df.where("vec_id % 10 = 0"), vectors_df, **options)


@pytest.mark.parametrize(
    "sizes", [{}, dict(block_rows=4, segment_rows=50, group_rows=8)]
)
def test_search_matches_brute_force(spark, sizes):
    rng = np.random.default_rng(0)
    vectors = [*rng.normal(size=(150, 6)).tolist(), *[[0.5, -1.0, 2.0, 0, 0, 0]] * 60]
    edge_cases = [None, [1.0, None], [math.nan], [math.inf], [-math.inf]]
    edge_cases += [[], [3.0], [0.0] * 9, [1e9, 1e-9]]
    rows = [
        *enumerate(vectors, -20),
        *zip(range(1000, 1090, 10), edge_cases),
        (None, [1.0]),
    ]
    rows.append(rows[1])
    assert_rows(run_search(spark, rows, **sizes), brute_force_top_k(rows, 10))


@pytest.mark.parametrize("count", [0, 1, 4])
def test_handles_fewer_than_k_documents(spark, count):
    rows = [(vec_id, [1.0 - vec_id]) for vec_id in range(count)]
    assert_rows(run_search(spark, rows), brute_force_top_k(rows, 10))


def test_prunes_dissimilar_blocks():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.integers(-900, 900, (50, 16)), 32, axis=0)
    vectors = (vectors + rng.integers(-20, 20, vectors.shape)).astype(float)
    ids = np.arange(len(vectors))
    segment = BlockSearch(vectors, ids, block_rows=32)
    segment.best(vectors[::100], ids[::100], k=10)
    assert segment.blocks_scored < 3 * len(ids[::100])


def test_nearest_embeddings_match_sql(sample_corpus):
    with duckdb.connect() as connection:
        table = connection.read_parquet(f"{sample_corpus.path}/embeddings.parquet")
        table.create_view("embeddings")
        expected = connection.sql(queries.NEAREST_EMBEDDINGS_SQL).fetchall()
    assert_rows(sample_corpus.run(queries.nearest_embeddings), expected)
