"""Exact top-k search by integer inner product, with block-max pruning.

Neither side is broadcast. Queries are hash-partitioned into groups and documents into segments, and
each task searches one segment for one group. Only the top ``k`` hits per segment are then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uttermill.cluster import distribute_package, task_count
from uttermill.llm.frames import checkpoint_and_clean_shuffle
from uttermill.settings import require_positive

_INT64_INFO = np.iinfo(np.int64)


def quantize(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    scale: int = 1_024,
) -> DataFrame:
    """Return ``vec_id, vector``, with each component ``x`` quantized to ``floor(scale * x)``.

    Rows with a null id or vector, or with a null or non-finite component, are dropped.
    """

    def is_finite(component: Column) -> Column:
        return F.coalesce(F.abs(component) < float("inf"), F.lit(False))

    valid_df = df.where(
        F.col(id_column).isNotNull() & F.forall(vector_column, is_finite)
    )
    vector = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale))
    return valid_df.select(
        F.col(id_column).cast("bigint").alias("vec_id"), vector.alias("vector")
    )


def top_k_search(
    queries: DataFrame,
    documents: DataFrame,
    k: int = 10,
    block_rows: int = 32,
    segment_rows: int = 16_384,
    group_rows: int = 4_096,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the top ``k`` documents of each query.

    Both inputs have the ``vec_id, vector`` schema of :func:`quantize`. Documents with the query's
    own id are excluded, and fewer than ``k`` rows are returned if too few remain. Ties are broken
    by ascending id. Duplicate documents are returned separately; queries are deduplicated by id,
    keeping the greatest vector. Shorter vectors are zero-padded, and scores are clamped to the
    int64 range. The three ``*_rows`` sizes bound task memory and do not affect the result.
    """
    require_positive(
        k=k, block_rows=block_rows, segment_rows=segment_rows, group_rows=group_rows
    )
    spark = documents.sparkSession
    distribute_package(spark)
    queries = checkpoint_and_clean_shuffle(
        queries.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )
    n_groups = queries.count() // group_rows + 1
    n_segments = documents.count() // segment_rows + 1

    def partition_and_group(
        df: DataFrame, group_expr: str, segment_expr: str
    ) -> DataFrame:
        keyed_df = df.selectExpr(
            "vec_id", "vector", f"{group_expr} AS group", f"{segment_expr} AS segment"
        )
        return keyed_df.repartition(task_count(spark), "group", "segment").groupBy(
            "group", "segment"
        )

    def search(query_table: pa.Table, doc_table: pa.Table) -> pa.Table:
        return _search_segment(query_table, doc_table.sort_by("vec_id"), k, block_rows)

    grouped_queries = partition_and_group(
        queries,
        f"pmod(xxhash64(vec_id), {n_groups})",
        f"explode(sequence(0L, {n_segments - 1}))",
    )
    # Co-locate runs of consecutive ids, since similar neighbouring vectors give tighter bounds.
    grouped_docs = partition_and_group(
        documents,
        f"explode(sequence(0L, {n_groups - 1}))",
        f"pmod(xxhash64(vec_id DIV {block_rows}), {n_segments})",
    )
    hits = grouped_queries.cogroup(grouped_docs).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


class BlockSearch:
    """Batched block-max search over one segment, whose documents are sorted by ascending id."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, block_rows: int) -> None:
        self.vectors = vectors
        self.ids = ids
        self.block_rows = block_rows
        self.starts = np.arange(0, len(ids), block_rows)
        self.maxima = np.maximum.reduceat(vectors, self.starts)
        self.minima = np.minimum.reduceat(vectors, self.starts)
        self.blocks_scored = 0

    def best(
        self, queries: np.ndarray, query_ids: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` row indices and scores; unfilled slots score ``-inf``.

        A block's upper bound sums each term's largest possible contribution, using the block
        maximum for a positive query weight and the minimum for a negative one. Each query visits
        blocks by descending bound, in batches of doubling size, until a bound is below its k-th
        score.
        """
        bounds = (
            np.maximum(queries, 0) @ self.maxima.T
            + np.minimum(queries, 0) @ self.minima.T
        )
        block_order = np.argsort(-bounds, axis=1, kind="stable")
        rows = np.zeros((len(queries), k), np.int64)
        scores = np.full((len(queries), k), -np.inf, queries.dtype)
        n_visited = 0
        while n_visited < len(self.starts):
            batch = block_order[:, n_visited : 2 * n_visited + 1]
            query_idx, batch_idx = np.nonzero(
                np.take_along_axis(bounds, batch, 1) >= scores[:, -1:]
            )
            if not len(query_idx):
                break
            is_candidate = np.zeros(bounds.shape[::-1], bool)
            is_candidate[batch[query_idx, batch_idx], query_idx] = True
            for block in np.flatnonzero(is_candidate.any(axis=1)):
                active_idx = np.flatnonzero(
                    is_candidate[block] & (bounds[:, block] >= scores[:, -1])
                )
                self._score_block(block, active_idx, queries, query_ids, rows, scores)
            n_visited += batch.shape[1]
        return rows, scores

    def _score_block(
        self,
        block: int,
        active_idx: np.ndarray,
        queries: np.ndarray,
        query_ids: np.ndarray,
        rows: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        """Score a block for the queries at ``active_idx`` and update their top-k in place."""
        self.blocks_scored += len(active_idx)
        start = self.starts[block]
        doc_idx = np.arange(start, min(start + self.block_rows, len(self.ids)))
        block_scores = queries[active_idx] @ self.vectors[doc_idx].T
        block_scores[query_ids[active_idx, None] == self.ids[doc_idx]] = -np.inf
        can_improve = (block_scores >= scores[active_idx, -1:]).any(axis=1)
        active_idx = active_idx[can_improve]
        all_scores = np.hstack([scores[active_idx], block_scores[can_improve]])
        all_rows = np.hstack([rows[active_idx], np.tile(doc_idx, (len(active_idx), 1))])
        by_row = np.argsort(all_rows, axis=1)
        by_score = np.argsort(
            -np.take_along_axis(all_scores, by_row, 1), axis=1, kind="stable"
        )
        top_idx = np.take_along_axis(by_row, by_score[:, : rows.shape[1]], 1)
        rows[active_idx] = np.take_along_axis(all_rows, top_idx, 1)
        scores[active_idx] = np.take_along_axis(all_scores, top_idx, 1)


def _search_segment(
    query_table: pa.Table, doc_table: pa.Table, k: int, block_rows: int
) -> pa.Table:
    names = ["query_id", "vec_id", "score"]
    if not len(query_table) or not len(doc_table):
        return pa.table([np.empty(0, np.int64)] * 3, names=names)
    query_ids = query_table["vec_id"].to_numpy()
    doc_ids = doc_table["vec_id"].to_numpy()
    matrix = _to_exact_matrix(
        pa.concat_arrays(query_table["vector"].chunks + doc_table["vector"].chunks)
    )
    search = BlockSearch(matrix[len(query_table) :], doc_ids, block_rows)
    rows, scores = search.best(matrix[: len(query_table)], query_ids, k)
    hit_idx = np.nonzero(scores > -np.inf)
    clamped_scores = np.clip(scores[hit_idx], _INT64_INFO.min, _INT64_INFO.max).astype(
        np.int64
    )
    return pa.table(
        [query_ids[hit_idx[0]], doc_ids[rows[hit_idx]], clamped_scores], names=names
    )


def _to_exact_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Build a zero-padded matrix: float64 if all inner products stay exact, else Python ints."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), max(sizes.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    max_abs = max(int(matrix.max()), -int(matrix.min()))
    return matrix.astype(np.float64 if max_abs**2 * matrix.shape[1] < 2**53 else object)
