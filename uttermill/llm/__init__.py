"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, each operator reads only the ``doc_id`` and ``text`` columns, treats
null text as empty, and returns one row per input row, including duplicates.
Nothing else in the library depends on this package.
"""
