"""Count adjacent piece pairs in a chunk of weighted words, and compute deltas for BPE merges."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from uttermill.functions.text import WORD_START

_BOUNDARY_ID = -1


class PairCounts(NamedTuple):
    """Parallel arrays of left piece ids, right piece ids and pair counts or count deltas."""

    left: np.ndarray
    right: np.ndarray
    amount: np.ndarray


class LinkedPieceList:
    """Concatenated words stored as a linked list of piece ids.

    Ids are assigned to the sorted alphabet first, then to merges in order. Pairs never span word
    boundaries or characters outside the alphabet.
    """

    def __init__(
        self, words: Sequence[str], weights: Sequence[int], alphabet: str
    ) -> None:
        text = "".join(f" {WORD_START}{word}" for word in words) + " "
        codes, symbols = (
            np.frombuffer(s.encode("utf-32-le"), "<u4") for s in (text, alphabet)
        )
        symbol_ids = np.minimum(np.searchsorted(symbols, codes), len(symbols) - 1)
        self._piece = np.where(symbols[symbol_ids] == codes, symbol_ids, _BOUNDARY_ID)
        self._weight = np.repeat(
            np.asarray(weights, np.int64), [len(word) + 2 for word in words]
        )
        self._next = np.arange(1, len(codes) + 1)
        self._previous = self._next - 2
        piece_order = np.argsort(self._piece, kind="stable")
        starts = np.searchsorted(self._piece[piece_order], np.arange(len(symbols)))
        self._places = np.split(piece_order, starts)[1:]

    def counts(self) -> PairCounts:
        """Return the weighted count of each pair, including overlapping occurrences."""
        return _sum_by_pair(
            *self._pairs_at(np.flatnonzero(self._piece != _BOUNDARY_ID))
        )

    def join(self, left: int, right: int) -> PairCounts:
        """Merge a pair's occurrences, left to right, into a new piece; return the count deltas."""
        positions = self._places[left]
        self._places[left] = positions = positions[self._piece[positions] == left]
        heads = positions[self._piece[self._next[positions]] == right]
        if left == right and len(heads):
            index = np.arange(len(heads))
            overlaps = np.concatenate(([False], self._next[heads[:-1]] == heads[1:]))
            run_start = np.maximum.accumulate(np.where(overlaps, 0, index))
            heads = heads[(index - run_start) % 2 == 0]
        tails = self._next[heads]
        affected_positions = np.unique(
            np.concatenate((self._previous[heads], heads, tails))
        )
        old_pairs, old_weights = self._pairs_at(affected_positions)

        self._piece[heads], self._piece[tails] = len(self._places), _BOUNDARY_ID
        self._next[heads] = self._next[tails]
        self._previous[self._next[heads]] = heads
        self._places.append(heads)

        new_pairs, new_weights = self._pairs_at(
            np.union1d(self._previous[heads], heads)
        )
        return _sum_by_pair(
            np.concatenate((old_pairs, new_pairs)),
            np.concatenate((-old_weights, new_weights)),
        )

    def _pairs_at(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left = self._piece[positions]
        right = self._piece[self._next[positions]]
        is_valid = (left != _BOUNDARY_ID) & (right != _BOUNDARY_ID)
        return (left << 32 | right)[is_valid], self._weight[positions[is_valid]]


def _sum_by_pair(pairs: np.ndarray, weights: np.ndarray) -> PairCounts:
    unique_pairs, inverse = np.unique(pairs, return_inverse=True)
    totals = np.zeros(len(unique_pairs), np.int64)
    np.add.at(totals, inverse, weights)
    unique_pairs = unique_pairs[totals != 0]
    totals = totals[totals != 0]
    return PairCounts(unique_pairs >> 32, unique_pairs & 0xFFFFFFFF, totals)
