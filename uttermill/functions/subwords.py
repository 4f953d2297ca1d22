"""Tokenize text into subword pieces using a single language's vocabulary."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Sequence
from functools import cache
from itertools import chain, pairwise

from uttermill.functions.text import WORD_START, split_words

_CACHE_BYTES = 16 << 20


class Vocabulary:
    """A BPE vocabulary of ``(id, piece, score)`` in id order, starting with the unknown piece."""

    def __init__(self, pieces: Sequence[tuple[int, str, float]]) -> None:
        self.unknown_id = pieces[0][0]
        # Keep the first occurrence of a duplicate piece.
        self._ids = {piece: piece_id for piece_id, piece, _ in reversed(pieces)}
        self._scores = {piece: score for _, piece, score in reversed(pieces)}

    def encode_word(self, word: str) -> list[int]:
        """Encode a word by repeatedly merging the highest-scoring pair, leftmost on ties."""
        get_score, neg_inf = self._scores.get, -math.inf
        pieces = list(WORD_START + word)
        merge_scores = [
            get_score(left + right, neg_inf) for left, right in pairwise(pieces)
        ]
        while merge_scores and (best_score := max(merge_scores)) > neg_inf:
            i = merge_scores.index(best_score)
            pieces[i] += pieces.pop(i + 1)
            del merge_scores[i]
            if i > 0:
                merge_scores[i - 1] = get_score(pieces[i - 1] + pieces[i], neg_inf)
            if i < len(merge_scores):
                merge_scores[i] = get_score(pieces[i] + pieces[i + 1], neg_inf)
        return [self._ids.get(piece, self.unknown_id) for piece in pieces]

    def encoder(self) -> Callable[[str | None], list[int]]:
        """Return a function that encodes text as ids, cached per word since most words recur.

        The cache is limited by bytes rather than entries, since a text without spaces is one word.
        """
        cached_bytes = 0

        @cache
        def encode_word(word: str) -> list[int]:
            nonlocal cached_bytes
            if cached_bytes > _CACHE_BYTES:
                encode_word.cache_clear()
                cached_bytes = 0
            ids = self.encode_word(word)
            cached_bytes += sys.getsizeof(word) + sys.getsizeof(ids)
            return ids

        return lambda text: list(
            chain.from_iterable(map(encode_word, split_words(text)))
        )
