"""Per-document text statistics. Words are case-sensitive and delimited by whitespace."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from uttermill.llm.words import Hashes, is_space, utf8_bytes

REPEAT_WINDOW = 8
BASE_COUNTS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
_SYMBOLS = b"#*$%&|<>"


def compute_base_counts(texts: pa.Array, words: Hashes) -> dict[str, np.ndarray]:
    """Compute the ``BASE_COUNTS_SCHEMA`` columns and ``n_lines``, the number of non-blank lines.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` counts words covered by a repeated 8-gram.
    """
    data, offsets = utf8_bytes(texts)
    n_spaces = np.diff(np.searchsorted(np.flatnonzero(is_space(data)), offsets))
    lines_per_doc = [
        list(filter(bytes.strip, text.split(b"\n"))) for text in _to_utf8_bytes(texts)
    ]
    return {
        "n_words": words.counts,
        "word_chars": pc.utf8_length(texts).to_numpy() - n_spaces,
        "n_symbols": count_characters(texts, _SYMBOLS),
        "n_lines": np.array([len(lines) for lines in lines_per_doc]),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_doc]
        ),
        "n_repeat_words": _count_repeated_words(words),
    }


def count_characters(texts: pa.Array, characters: bytes) -> np.ndarray:
    """Count occurrences of the given ASCII characters in each text."""
    return np.array(
        [
            len(text) - len(text.translate(None, characters))
            for text in _to_utf8_bytes(texts)
        ]
    )


def _to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def _count_repeated_words(words: Hashes) -> np.ndarray:
    ngrams = words.ngrams(REPEAT_WINDOW)
    ngrams_per_doc = ngrams.lists()
    n_repeat_words = np.zeros(len(words.counts), np.int64)
    for doc_index in np.flatnonzero(ngrams.tally()[0].counts < ngrams.counts):
        _, inverse, frequencies = np.unique(
            ngrams_per_doc[doc_index], return_inverse=True, return_counts=True
        )
        starts = np.flatnonzero(frequencies[inverse] > 1)
        n_repeat_words[doc_index] = (
            np.minimum(np.diff(starts), REPEAT_WINDOW).sum() + REPEAT_WINDOW
        )
    return n_repeat_words
