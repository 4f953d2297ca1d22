"""Exact comparison of the shingle sets in one tile of the Jaccard join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from uttermill.llm.words import Hashes, concat_ranges

TILE_LINKS_SCHEMA = "set_no bigint, root bigint, n_links bigint"
_BITS_PER_SHINGLE = 4


def link_tile(tile: pa.Table, min_percent: int) -> pa.Table:
    """Summarise a tile's links as one row per linked set, without emitting individual pairs.

    Sets whose ``block`` is ``low_block`` are compared with those in ``high_block``, which may be
    the same block. If either block is empty there are no links. ``root`` is the smallest ``set_no``
    reachable within the tile, and ``n_links`` is the sum of ``copies`` over the set's matches.
    """
    tile = tile.sort_by("block")
    set_nos, copies, blocks = (
        tile[name].to_numpy() for name in ("set_no", "copies", "block")
    )
    sets = Hashes.from_arrow(tile["shingles"].combine_chunks())
    roots = set_nos.copy()
    n_links = np.zeros(len(tile), np.int64)
    split = np.searchsorted(blocks, blocks[-1])
    has_both_sides = split > 0 or tile["low_block"][0] == tile["high_block"][0]
    links = find_similar_sets(sets, split, min_percent) if has_both_sides else ()
    for index, matches in links:
        n_links[index] += copies[matches].sum()
        n_links[matches] += copies[index]
        roots_to_merge = np.unique(np.append(roots[matches], roots[index]))
        roots[np.isin(roots, roots_to_merge[1:])] = roots_to_merge[0]
    return pa.table({"set_no": set_nos, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def find_similar_sets(
    sets: Hashes, split: int, min_percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(index, matching indices)``, comparing sets before ``split`` with the remaining sets.

    If ``split`` is 0, each set is compared with all later sets.

    Two sets of total size ``s`` that differ in ``d`` shingles overlap in ``(s - d) / 2``. The
    Hamming distance between their signatures is at most ``d``, which gives an upper bound on the
    overlap. Only pairs whose bound reaches the threshold are intersected.
    """
    sizes = sets.counts
    deltas = _differences_from_majority(sets)
    signatures = _compute_signatures(deltas)
    for index, delta in enumerate(deltas.lists()[: split or -1]):
        start = split or index + 1
        total_sizes = sizes[index] + sizes[start:]
        min_overlaps = -(-min_percent * total_sizes // (100 + min_percent))
        hamming_distances = np.bitwise_count(
            signatures[start:] ^ signatures[index]
        ).sum(axis=1, dtype=np.int64)
        upper_bounds = np.minimum(
            (total_sizes - hamming_distances) // 2,
            np.minimum(sizes[index], sizes[start:]),
        )
        candidate_offsets = np.flatnonzero(upper_bounds >= min_overlaps)
        if not len(candidate_offsets):
            continue
        candidates = start + candidate_offsets
        differences = (
            len(delta)
            + deltas.counts[candidates]
            - 2 * _count_intersections(delta, deltas, candidates)
        )
        is_match = (total_sizes[candidate_offsets] - differences) // 2 >= min_overlaps[
            candidate_offsets
        ]
        if is_match.any():
            yield index, candidates[is_match]


def _differences_from_majority(sets: Hashes) -> Hashes:
    """Return each set's symmetric difference with the shingles found in a majority of the sets.

    This shrinks near-duplicate sets while preserving their pairwise differences.
    """
    shingles, frequencies = np.unique(sets.values, return_counts=True)
    majority = shingles[2 * frequencies > len(sets.counts)]
    deltas = [
        np.setxor1d(shingle_set, majority, assume_unique=True)
        for shingle_set in sets.lists()
    ]
    return Hashes(np.concatenate(deltas), np.array([len(delta) for delta in deltas]))


def _compute_signatures(sets: Hashes) -> np.ndarray:
    """Compute a bitmap for each set, in which every shingle toggles the bit that it hashes to."""
    width = _BITS_PER_SHINGLE * int(sets.counts.max()) // 64 + 1
    word, bit = np.divmod(sets.values % np.uint64(64 * width), np.uint64(64))
    signatures = np.zeros((len(sets.counts), width), np.uint64)
    np.bitwise_xor.at(
        signatures, (sets.owners, word.astype(np.int64)), np.uint64(1) << bit
    )
    return signatures


def _count_intersections(
    query: np.ndarray, sets: Hashes, indices: np.ndarray
) -> np.ndarray:
    """Count the values that the sorted array ``query`` shares with each set at ``indices``."""
    if not len(query):
        return np.zeros(len(indices), np.int64)
    sizes = sets.counts[indices]
    candidates = Hashes(sets.values[concat_ranges(sets.offsets[indices], sizes)], sizes)
    nearest = query.take(np.searchsorted(query, candidates.values), mode="clip")
    return candidates.count_where(nearest == candidates.values)
