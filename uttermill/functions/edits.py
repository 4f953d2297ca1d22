"""Edit distance column expressions and pairwise sequence alignment."""

from __future__ import annotations

from collections import deque
from collections.abc import Hashable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

UNALIGNED = -1
# Above this DP table size, the bit-parallel Python version is faster than Spark's ``levenshtein``.
_MAX_LEVENSHTEIN_CELLS = 25_000


def char_distance(left: str, right: str) -> Column:
    """Return the edit distance in code points between two named string columns.

    ``levenshtein`` takes seconds on a long transcript, so it only handles short pairs. Long pairs
    use a Python UDF, which receives nulls in place of the short ones.
    """

    @F.arrow_udf("int")
    def edit_distance_udf(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        pairs = zip(left_texts.to_pylist(), right_texts.to_pylist())
        return pa.array(
            [None if a is None else edit_distance(a, b) for a, b in pairs], pa.int32()
        )

    left, right = f"coalesce({left}, '')", f"coalesce({right}, '')"
    is_long = f"bigint(length({left})) * length({right}) > {_MAX_LEVENSHTEIN_CELLS} AND {left} != {right}"
    return F.coalesce(
        edit_distance_udf(
            *(F.expr(f"IF({is_long}, {side}, NULL)") for side in (left, right))
        ),
        F.expr(f"IF({left} = {right}, 0, levenshtein({left}, {right}))"),
    )


def word_distance(ref: str, hyp: str) -> Column:
    """Return the edit distance between the named reference and hypothesis word array columns.

    Spark's ``levenshtein`` compares code points, so each word is encoded as a code point based on
    its first position in ``ref``. Words missing from ``ref`` share a code point, which is safe
    because they are never compared with each other. ``char`` is the fastest encoding but is
    limited to 255, so longer transcripts use the million code points starting at U+10000.
    """
    position = f"array_position({ref}, word)"

    def encode_narrow(words: str) -> str:
        return f"array_join(transform({words}, word -> char({position})), '')"

    def encode_wide(words: str) -> str:
        hex_code = f"lpad(hex(65536 + {position}), 8, '0')"
        return f"decode(unhex(array_join(transform({words}, word -> {hex_code}), '')), 'UTF-32')"

    return F.expr(f"""CASE WHEN {ref} = {hyp} THEN 0
                 WHEN size({ref}) < 256 THEN levenshtein({encode_narrow(ref)}, {encode_narrow(hyp)})
                 ELSE levenshtein({encode_wide(ref)}, {encode_wide(hyp)}) END""")


def _iter_dp_columns(
    ref: Sequence[Hashable], hyp: Sequence[Hashable]
) -> Iterator[tuple[int, int, int]]:
    """Yield one DP table column per ``hyp`` token, as bit vectors (Myers 1999, Hyyrö 2004).

    The three vectors mark the rows where the diagonal move is optimal, where the vertical delta
    (the difference from the cell above) is +1, and where it is -1.
    """
    match_masks: dict[Hashable, int] = {}
    for row, token in enumerate(ref):
        match_masks[token] = match_masks.get(token, 0) | 1 << row
    row_mask = (1 << len(ref)) - 1
    vert_pos, vert_neg = row_mask, 0
    for token in hyp:
        matches = match_masks.get(token, 0)
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        vert_pos = ((vert_pos & diag_zero) << 1 | ~(diag_zero | horiz_pos)) & row_mask
        vert_neg = horiz_pos & diag_zero & row_mask
        yield matches | ~diag_zero, vert_pos, vert_neg


def edit_distance(ref: Sequence[Hashable], hyp: Sequence[Hashable]) -> int:
    """Return the Levenshtein distance between two sequences."""
    if not hyp:
        return len(ref)
    ((_, vert_pos, vert_neg),) = deque(_iter_dp_columns(ref, hyp), maxlen=1)
    return len(hyp) + vert_pos.bit_count() - vert_neg.bit_count()


def align(ref: Sequence[Hashable], hyp: Sequence[Hashable]) -> list[int]:
    """Return the aligned index in ``hyp`` for each token in ``ref``, or ``UNALIGNED``.

    The alignment minimises the number of edits. During backtracking, ties prefer a match or
    substitution, then a deletion, then an insertion.
    """
    if ref == hyp:
        return list(range(len(ref)))
    dp_columns = list(_iter_dp_columns(ref, hyp))
    alignment = [UNALIGNED] * len(ref)
    row, column = len(ref) - 1, len(hyp) - 1
    while row >= 0 and column >= 0:
        diagonal_mask, deletion_mask, _ = dp_columns[column]
        if diagonal_mask >> row & 1:
            alignment[row] = column
            row, column = row - 1, column - 1
        elif deletion_mask >> row & 1:
            row -= 1
        else:
            column -= 1
    return alignment
