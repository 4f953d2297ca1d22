"""A block-max inverted index for exact nearest-neighbour search over sparse vectors."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from uttermill.llm.words import concat_ranges

# Round cosine similarities so that ties do not depend on floating-point summation order.
_DECIMALS = 9


@dataclass(frozen=True)
class SparseVectors:
    """Sparse rows as flat ``terms`` and positive ``weights``, with row lengths in ``sizes``."""

    terms: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    def rows(self) -> list[tuple[np.ndarray, np.ndarray]]:
        row_ranges = pairwise([0, *np.cumsum(self.sizes).tolist()])
        return [
            (self.terms[start:end], self.weights[start:end])
            for start, end in row_ranges
        ]


class BlockMaxIndex:
    """Posting lists split into blocks of consecutive rows, each with its maximum weight.

    A cell holds the postings of one term in one block. Only non-empty cells are stored, sorted by
    term, so the index size scales with the number of postings regardless of vocabulary size.
    """

    def __init__(
        self, vectors: SparseVectors, n_terms: int, block_rows: int = 128
    ) -> None:
        self.n_rows = len(vectors.sizes)
        self.n_blocks = -(-self.n_rows // block_rows)
        term_order = np.argsort(vectors.terms, kind="stable")
        self.rows = np.repeat(np.arange(self.n_rows), vectors.sizes)[term_order]
        self.weights = vectors.weights[term_order]
        terms = vectors.terms[term_order]
        blocks = self.rows // block_rows
        cells = terms * self.n_blocks + blocks
        _, self.starts, self.sizes = np.unique(
            cells, return_index=True, return_counts=True
        )
        self.blocks = blocks[self.starts]
        self.maxima = np.maximum.reduceat(self.weights, self.starts)
        self.first_cells = np.searchsorted(terms[self.starts], np.arange(n_terms + 1))

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows by positive inner product, along with their scores.

        Ties are broken by lowest row index. Blocks are scored in batches, highest upper bound
        first, and pruned once their bound falls below the current k-th best score.
        """
        top_rows = np.empty(0, np.int64)
        scores = np.empty(0)
        if not len(terms):
            return top_rows, scores
        n_cells = self.first_cells[terms + 1] - self.first_cells[terms]
        cells = concat_ranges(self.first_cells[terms], n_cells)
        query_weights = np.repeat(weights, n_cells)
        blocks = self.blocks[cells]
        upper_bounds = np.bincount(
            blocks, query_weights * self.maxima[cells], self.n_blocks
        )
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        batch_size = 4
        while len(pending):
            in_batch = (
                np.bincount(pending[:batch_size], minlength=self.n_blocks)[blocks] > 0
            )
            sizes = self.sizes[cells[in_batch]]
            postings = concat_ranges(self.starts[cells[in_batch]], sizes)
            rows, inverse = np.unique(self.rows[postings], return_inverse=True)
            term_scores = self.weights[postings] * np.repeat(
                query_weights[in_batch], sizes
            )
            top_rows = np.concatenate([top_rows, rows])
            scores = np.concatenate(
                [scores, np.bincount(inverse, term_scores).round(_DECIMALS)]
            )
            top_k = np.lexsort((top_rows, -scores))[:k]
            top_rows = top_rows[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            if len(top_rows) == k:
                pending = pending[
                    upper_bounds[pending] >= scores[-1] - 10.0**-_DECIMALS
                ]
        return top_rows, scores
