"""Helpers for building SQL expressions over array columns."""

from __future__ import annotations


def let(name: str, value: str, body: str) -> str:
    """Return SQL that binds ``name`` to ``value`` in ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(values: str, combine: str) -> str:
    """Return SQL for an array prefix scan, with ``combine`` associative over ``a`` and ``b``.

    Doubling the stride is ``O(n log n)``, whereas appending to an accumulator would be ``O(n^2)``.
    """
    step_sql = let(
        "b", "get(totals, place - shiftleft(1, level))", f"IF(b IS NULL, a, {combine})"
    )
    return let(
        "items",
        values,
        "aggregate(sequence(0, length(bin(size(items))) - 1), items, "
        f"(totals, level) -> transform(totals, (a, place) -> {step_sql}))",
    )
