"""A SentencePiece model as a cascade of weighted finite-state transducers.

The input text is a linear chain of code points, which is composed with

- the *normaliser*, which has exactly one output per input and is therefore applied first;
- the *lexicon*, a trie that returns to its root whenever it emits a piece, at that piece's weight;
- the *grammar*, which weights each piece given the previous one;
- the *byte fallback*, which encodes characters the lexicon emits as unknown as UTF-8 bytes.

The encoding is the shortest path in the tropical semiring, i.e. the path with the lowest total
weight. A unigram model weights pieces by negative log-probability and has an unconstrained grammar.
BPE scores are merge ranks, which are not additive. However, a sequence is the BPE encoding if and
only if running BPE on the characters of each adjacent pair of pieces reproduces that pair. The BPE
grammar assigns infinite weight to all other pairs.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from uttermill.llm.normaliser import Normaliser
from uttermill.llm.words import utf8_bytes

_Piece = ModelProto.SentencePiece
_CODE_POINT_BITS = 21
_PAIR_TABLE_BITS = 22
# Sizes of the grammar arc hash table (a prime) and of the LRU cache that handles its collisions.
_GRAMMAR_SLOTS = 2_097_143
_COLLIDING_ARCS = 1 << 16
_SEGMENTS_PER_SEARCH = 8_192
_UNKNOWN_PENALTY = 10.0
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class Transducer:
    """Encodes and decodes batches of texts with a unigram or BPE model that has byte fallback."""

    def __init__(self, serialized_model: bytes) -> None:
        model = ModelProto.FromString(serialized_model)
        _validate_model(model)
        self.normaliser = Normaliser(model.normalizer_spec)
        self.unknown = model.trainer_spec.unk_id
        self.is_bpe = model.trainer_spec.model_type == TrainerSpec.BPE
        self.pieces = [entry.piece for entry in model.pieces]
        self.scores = {
            e.piece: e.score for e in model.pieces if e.type == _Piece.NORMAL
        }
        self.weights = np.array(
            [1.0 if self.is_bpe else -entry.score for entry in model.pieces]
        )
        self.weights[self.unknown] = self.weights.max() + _UNKNOWN_PENALTY
        self.byte_ids = np.array(
            [self.pieces.index(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self.surfaces = pa.array(
            [_piece_to_bytes(e, model) for e in model.pieces], pa.large_binary()
        )
        self._grammar = np.full(_GRAMMAR_SLOTS, -1)
        self._may_follow = lru_cache(_COLLIDING_ARCS)(self._merge_into_themselves)
        self._compile_lexicon()

    def _compile_lexicon(self) -> None:
        """Build the lexicon trie. State 0 is the root, and arc ``n`` leads to state ``n + 1``."""
        arcs, emitted = {}, {}
        for piece_id, piece in enumerate(self.pieces):
            if piece in self.scores:
                state = 0
                for char in piece:
                    state = arcs.setdefault(
                        state << _CODE_POINT_BITS | ord(char), len(arcs) + 1
                    )
                emitted[state] = piece_id
        self.arcs = pd.Index(list(arcs), dtype=np.int64)
        self.emitted = np.array(
            [emitted.get(state, -1) for state in range(len(arcs) + 1)]
        )
        bigrams = _to_code_points(
            "".join(a + b for piece in self.scores for a, b in pairwise(piece))
        )
        self.bridged = np.zeros(1 << _PAIR_TABLE_BITS, bool)
        self.bridged[_hash_char_pairs(bigrams[::2], bigrams[1::2])] = True

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text as a list of token ids.

        Between two characters that no piece spans, all paths pass through the root. Texts are
        split into segments at these boundaries, and each distinct segment is searched only once.
        """
        texts = [self.normaliser(text) for text in texts]
        symbols = _to_code_points("".join(texts))
        text_starts = np.cumsum([0, *map(len, texts)])
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~self.bridged[_hash_char_pairs(symbols[:-1], symbols[1:])]
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(4 * boundaries), pa.py_buffer(symbols)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        distinct = segments.dictionary_encode()

        batch_starts = range(0, len(distinct.dictionary), _SEGMENTS_PER_SEARCH)
        batches = (
            distinct.dictionary.slice(start, _SEGMENTS_PER_SEARCH)
            for start in batch_starts
        )
        encoded = pa.chunked_array(
            map(self._encode_stretches, batches), pa.list_(pa.int32())
        )
        ids = encoded.combine_chunks().take(distinct.indices)
        starts = ids.offsets.take(np.searchsorted(boundaries, text_starts))
        return pa.ListArray.from_arrays(starts, ids.values)

    def decode(self, id_lists: pa.ListArray) -> list[str | None]:
        """Decode each list of token ids to text. The inverted cascade has only one path."""
        ids = id_lists.flatten().fill_null(self.unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.pieces)), ids, self.unknown)
        offsets = np.concatenate(
            [[0], np.cumsum(id_lists.value_lengths().fill_null(0))]
        )
        parts = pa.LargeListArray.from_arrays(offsets, self.surfaces.take(ids))
        joined = pc.binary_join(parts, pa.scalar(b"", pa.large_binary())).to_pylist()
        validity = id_lists.is_valid().to_pylist()
        return [
            self._denormalise(data) if is_valid else None
            for data, is_valid in zip(joined, validity)
        ]

    def _denormalise(self, data: bytes) -> str:
        try:
            text = data.decode()
        except UnicodeDecodeError:
            text = _ESCAPED_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))
        return self.normaliser.restore_spaces(text)

    def _encode_stretches(self, segments: pa.Array) -> pa.ListArray:
        """Return the token ids on the shortest path through each UTF-32 encoded segment."""
        data, offsets = utf8_bytes(segments)
        symbols, offsets = data.view("<u4"), offsets // 4
        last_piece, backpointers = self._shortest_paths(symbols, offsets)
        on_path = np.zeros(len(symbols), bool)
        positions = offsets[1:] - 1
        while len(positions):
            on_path[positions] = True
            positions = backpointers[positions]
            positions = positions[positions >= 0]
        ends = np.flatnonzero(on_path)

        is_unknown = last_piece[ends] == self.unknown
        fallback_bytes = [chr(symbol).encode() for symbol in symbols[ends[is_unknown]]]
        sizes = np.ones(len(ends), np.int64)
        sizes[is_unknown] = [len(data) for data in fallback_bytes]
        ids = np.repeat(last_piece[ends], sizes).astype(np.int32)
        ids[ids == self.unknown] = self.byte_ids[
            np.frombuffer(b"".join(fallback_bytes), np.uint8)
        ]
        starts = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(ends, offsets)]
        return pa.ListArray.from_arrays(starts.astype(np.int32), ids)

    def _shortest_paths(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the Viterbi forward pass over all segments in lockstep, one symbol at a time.

        For the shortest path ending at each symbol, return its last piece and a backpointer to the
        symbol before that piece. -1 marks the segment start and indexes a trailing sentinel slot.
        """
        distance = np.append(np.full(len(symbols), np.inf), 0.0)
        last_piece = np.full(len(symbols) + 1, self.unknown)
        backpointers = np.full(len(symbols), -1)
        cursors, ends = offsets[:-1], offsets[1:]
        prev_positions = np.full(len(cursors), -1)
        # Active paths: lexicon state, position of the next symbol, segment end and backpointer.
        paths = np.empty((4, 0), np.int64)
        while len(cursors):
            paths = np.hstack(
                [paths, [np.zeros_like(cursors), cursors, ends, prev_positions]]
            )
            states, positions, limits, origins = paths
            states[:] = (
                self.arcs.get_indexer(states << _CODE_POINT_BITS | symbols[positions])
                + 1
            )
            emitted = self.emitted[states]
            single_char_ids = emitted[-len(cursors) :]
            single_char_ids[single_char_ids < 0] = self.unknown

            match_idx = np.flatnonzero(emitted >= 0)[::-1]
            pieces = emitted[match_idx]
            targets = positions[match_idx]
            sources = origins[match_idx]
            costs = distance[sources] + self._arc_weights(last_piece[sources], pieces)
            np.minimum.at(distance, targets, costs)
            shortest = np.flatnonzero(costs == distance[targets])
            last_piece[targets[shortest]] = pieces[shortest]
            backpointers[targets[shortest]] = sources[shortest]

            positions += 1
            paths = paths.compress((states > 0) & (positions < limits), axis=1)
            has_next = cursors + 1 < ends
            prev_positions = cursors[has_next]
            ends = ends[has_next]
            cursors = prev_positions + 1
        return last_piece, backpointers

    def _arc_weights(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the weight of each piece given the previous piece.

        Under the BPE grammar only one path reaches each symbol, so its last piece is the state. The
        grammar is expanded lazily. Each slot caches a pair, with the low bit set if it is allowed.
        """
        if not self.is_bpe:
            return self.weights[pieces]
        pairs = prev_pieces * len(self.pieces) + pieces
        arcs = self._grammar[pairs % _GRAMMAR_SLOTS]
        if len(cache_misses := np.flatnonzero(arcs >> 1 != pairs)):
            new_pairs, inverse = np.unique(pairs[cache_misses], return_inverse=True)
            new_arcs = 2 * new_pairs + np.fromiter(
                map(self._may_follow, new_pairs.tolist()), bool
            )
            self._grammar[new_pairs % _GRAMMAR_SLOTS], arcs[cache_misses] = (
                new_arcs,
                new_arcs[inverse],
            )
        return np.where(arcs & 1, self.weights[pieces], np.inf)

    def _merge_into_themselves(self, pair: int) -> bool:
        """Check if BPE merges (by rank, leftmost first) reproduce a pair from its characters."""
        pieces = [
            self.pieces[n] for n in divmod(pair, len(self.pieces)) if n != self.unknown
        ]
        parts = list("".join(pieces))
        scores = [self.scores.get(a + b, -math.inf) for a, b in pairwise(parts)]
        while scores and (best_score := max(scores)) > -math.inf:
            merge_idx = scores.index(best_score)
            parts[merge_idx] += parts.pop(merge_idx + 1)
            del scores[merge_idx]
            for i in range(max(merge_idx - 1, 0), min(merge_idx + 1, len(scores))):
                scores[i] = self.scores.get(parts[i] + parts[i + 1], -math.inf)
        return parts == pieces


@lru_cache(maxsize=2)
def compiled(serialized_model: bytes) -> Transducer:
    """Return the compiled transducer for a model, cached per process."""
    return Transducer(serialized_model)


def _validate_model(model: ModelProto) -> None:
    trainer = model.trainer_spec
    normaliser = model.normalizer_spec
    unsupported_types = (_Piece.USER_DEFINED, _Piece.UNUSED)
    checks = {
        "is neither unigram nor BPE": trainer.model_type
        not in (trainer.UNIGRAM, trainer.BPE),
        "has no byte fallback": not trainer.byte_fallback,
        "does not mark the start of words": trainer.treat_whitespace_as_suffix
        or not normaliser.escape_whitespaces,
        "has user-defined or unused pieces": any(
            entry.type in unsupported_types for entry in model.pieces
        ),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"cannot compile a model that {' and '.join(errors)}")


def _piece_to_bytes(entry: _Piece, model: ModelProto) -> bytes:
    if entry.type == _Piece.BYTE:
        return bytes.fromhex(entry.piece[3:5])
    special_surfaces = {
        _Piece.CONTROL: "",
        _Piece.UNKNOWN: model.trainer_spec.unk_surface,
    }
    return special_surfaces.get(entry.type, entry.piece).encode()


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _hash_char_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash character pairs. Collisions are harmless: they only cause a missed segment boundary."""
    return (first * np.uint32(0x9E3779B1) + second) & np.uint32(
        (1 << _PAIR_TABLE_BITS) - 1
    )
