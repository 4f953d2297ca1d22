"""Compute 64-bit hashes of the words and word n-grams in a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Words up to this size use vectorised hashing in 8-byte chunks; longer ones are hashed one by one.
_SHORT_WORD_BYTES = 32
_NON_ALNUM_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)


@dataclass(frozen=True)
class Hashes:
    """A ragged array of hashes: flattened ``values``, with the length per text in ``counts``."""

    values: np.ndarray
    counts: np.ndarray

    @cached_property
    def offsets(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.counts)])

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> Hashes:
        values = lists.flatten().to_numpy().view(np.uint64)
        return cls(values, lists.value_lengths().to_numpy().astype(np.int64))

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.view(np.int64)
        )

    def lists(self) -> list[np.ndarray]:
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def count_where(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def where(self, mask: np.ndarray) -> Hashes:
        return Hashes(self.values[mask], self.count_where(mask))

    def tally(self) -> tuple[Hashes, np.ndarray]:
        """Return each text's distinct values in ascending order, with their occurrence counts."""
        sorted_hashes = Hashes(self.values.copy(), self.counts)
        for values in sorted_hashes.lists():
            values.sort()
        is_first = np.ones(len(self.values), bool)
        is_first[1:] = sorted_hashes.values[1:] != sorted_hashes.values[:-1]
        is_first[self.offsets[:-1][self.counts > 0]] = True
        return sorted_hashes.where(is_first), np.diff(
            np.flatnonzero(is_first), append=len(is_first)
        )

    def ngrams(self, size: int) -> Hashes:
        """Hash every sliding window of ``size`` consecutive values within each text."""
        counts = np.maximum(self.counts - size + 1, 0)
        n_windows = max(len(self.values) - size + 1, 0)
        combined = np.full(n_windows, size, np.uint64)
        for shift in range(size):
            combined *= _GOLDEN_GAMMA
            combined += self.values[shift : shift + n_windows]
        return Hashes(mix64(combined[concat_ranges(self.offsets[:-1], counts)]), counts)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection that diffuses each bit across all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of non-null texts, and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace everything except letters, marks and digits with spaces."""
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    data, offsets = utf8_bytes(lowercased)
    cleaned = data.tobytes().translate(_NON_ALNUM_TO_SPACE)
    return pa.LargeStringArray.from_buffers(
        len(texts), *map(pa.py_buffer, (offsets, cleaned))
    )


def hash_words(texts: pa.Array) -> Hashes:
    """Hash the words of each text, preserving their order."""
    data, offsets = utf8_bytes(texts)
    # Insert a space at every text boundary so that words from adjacent texts do not merge.
    data = np.concatenate([np.insert(data, offsets, 32), np.full(8, 32, np.uint8)])
    space_mask = is_space(data)
    boundaries = np.flatnonzero(space_mask[1:] != space_mask[:-1]) + 1
    starts = boundaries[::2]
    sizes = boundaries[1::2] - boundaries[::2]

    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = sizes.astype(np.uint64) * _GOLDEN_GAMMA
    pending = slice(None)
    for byte_offset in range(0, _SHORT_WORD_BYTES, 8):
        byte_masks = _LOW_BYTE_MASKS[np.minimum(sizes[pending] - byte_offset, 8)]
        chunks = uint64_view[starts[pending] + byte_offset] & byte_masks
        hashes[pending] = mix64(hashes[pending] ^ chunks)
        pending = np.flatnonzero(sizes > byte_offset + 8)
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + sizes[i]])
    return Hashes(
        hashes, np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    )
