"""SentencePiece text normalisation, implemented as a transducer with one output per input."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
from sentencepiece.sentencepiece_model_pb2 import NormalizerSpec

SPACE_MARK = "▁"


class Normaliser:
    """Applies the model's character map, longest match first, then escapes spaces."""

    def __init__(self, spec: NormalizerSpec) -> None:
        self.spec = spec
        self.rules = dict(_parse_rewrite_rules(spec.precompiled_charsmap))
        self._longest = max(map(len, self.rules), default=0)
        single_char_class = _build_char_class(
            source for source in self.rules if len(source) == 1
        )
        continuation_class = _build_char_class(
            char for source in self.rules for char in source[1:]
        )
        # Outside the matched spans, the transducer stays in its start state and copies its input.
        self._stretches = re.compile(
            f".?{continuation_class}+|{single_char_class}", re.DOTALL
        )

    def __call__(self, text: str) -> str:
        if self.rules:
            text = self._stretches.sub(
                lambda match: "".join(self._rewrite(match[0])), text
            )
        if self.spec.remove_extra_whitespaces:
            text = " ".join(filter(None, text.split(" "))).rstrip(SPACE_MARK + " ")
        if text and self.spec.add_dummy_prefix:
            text = " " + text
        return text.replace(" ", SPACE_MARK)

    def restore_spaces(self, text: str) -> str:
        """Undo the dummy prefix and space escaping. Rewrites and dropped spaces are irreversible."""
        if self.spec.add_dummy_prefix:
            text = text.removeprefix(SPACE_MARK)
        return text.replace(SPACE_MARK, " ")

    def _rewrite(self, text: str) -> Iterator[str]:
        offset = 0
        while offset < len(text):
            prefixes = (
                text[offset : offset + size] for size in range(self._longest, 0, -1)
            )
            source = next(filter(self.rules.__contains__, prefixes), text[offset])
            yield self.rules.get(source, source)
            offset += len(source)


def _build_char_class(chars: Iterable[str]) -> str:
    escaped = re.escape("".join(sorted(set(chars))))
    return f"[{escaped}]" if escaped else r"[^\s\S]"


def _parse_rewrite_rules(character_map: bytes) -> Iterator[tuple[str, str]]:
    """Yield ``(source, replacement)`` rules from a precompiled character map.

    The map stores the size of a double-array trie, the trie, and null-terminated replacements.
    Each trie unit holds its incoming byte label, an end-of-rule flag and the offset of its
    children. The child slot for byte 0 holds the offset of the rule's replacement.
    """
    if not character_map:
        return
    trie_end = 4 + int.from_bytes(character_map[:4], "little")
    units = np.frombuffer(character_map[4:trie_end], "<u4").tolist()

    def get_base(index: int) -> int:
        return index ^ (units[index] >> 10 << (8 if units[index] & 0x200 else 0))

    children = defaultdict(list)
    for index, unit in enumerate(units):
        if unit < 1 << 31 and unit & 0xFF:
            children[index ^ (unit & 0xFF)].append(index)
    stack = [(b"", 0)]
    while stack:
        source, index = stack.pop()
        if units[index] & 0x100:
            start = trie_end + (units[get_base(index)] & 0x7FFFFFFF)
            yield source.decode(), character_map[
                start : character_map.index(0, start)
            ].decode()
        stack += [
            (source + bytes([units[child] & 0xFF]), child)
            for child in children.get(get_base(index), ())
        ]
