"""Heuristic weak labels for web pages, used when no manual labels are available."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unclosed elements match to the end of the input, which keeps matching linear on malformed HTML.
_MARKUP_PATTERN = (
    r"(?is)<(?:(script|style)\b.*?(?:</\1>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)|&#?\w++;"
)
# Keywords for gambling, pharmaceutical and adult spam.
_SPAM_PATTERN = r"\b(?:adult|bets|casino|jackpot|pills|porn|spam|viagra|xxx)\b"
_MIN_CHARACTERS = 100
_MAX_SYMBOL_RATIO = 0.08


def is_low_quality_page(html_column: str = "html") -> Column:
    """Return whether a page's visible text is too short, symbol-heavy or contains spam keywords.

    Returns null for null input.
    """

    def is_low_quality_text(text: Column) -> Column:
        length, symbol_count = F.length(text), F.regexp_count(text, F.lit("[#*$%|!]"))
        has_spam = F.lower(text).rlike(_SPAM_PATTERN)
        return (
            (length < _MIN_CHARACTERS)
            | (symbol_count > _MAX_SYMBOL_RATIO * length)
            | has_spam
        )

    # Passing the text through a lambda makes Spark strip the markup only once.
    return F.exists(
        F.array(F.trim(F.regexp_replace(html_column, _MARKUP_PATTERN, " "))),
        is_low_quality_text,
    )
