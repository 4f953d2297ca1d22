"""Split transcripts into words and characters.

Text is never normalised. Words are non-empty tokens delimited by space, tab, CR or LF, characters
are code points, and null text is treated as empty. The SQL and Python versions share these rules.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_DELIMITERS = " \t\r\n"
WORD_START = "▁"
UNKNOWN_PIECE = "<unk>"

_WORD_PATTERN = re.compile(f"[^{WORD_DELIMITERS}]+")
_FOLDER_ESCAPES = {
    "%": "%25",
    "/": "%2F",
    ":": "%3A",
    "^[.]": "%2E",
    "^_": "%5F",
    "^$": "%",
}


def words(text: str) -> Column:
    """Split the named column into an array of words."""
    # Splitting on a single character avoids a regex, and the other delimiters are rare.
    has_other_delims = (
        rf"contains({text}, '\t') OR contains({text}, '\r') OR contains({text}, '\n')"
    )
    spaced = rf"IF({has_other_delims}, translate({text}, '\t\r\n', '   '), coalesce({text}, ''))"
    return F.expr(f"array_remove(split({spaced}, ' '), '')")


def characters(text: str) -> Column:
    """Split the named column into an array of characters."""
    return F.expr(f"array_remove(split(coalesce({text}, ''), ''), '')")


def word_count(text: str) -> Column:
    return F.size(words(text))


def char_count(text: str) -> Column:
    return F.expr(f"coalesce(length({text}), 0)")


def folder_name(name: str) -> Column:
    """Escape the named column as a single, non-hidden path component, preventing path traversal."""
    escaped = f"string({name})"
    for pattern, replacement in _FOLDER_ESCAPES.items():
        escaped = f"regexp_replace({escaped}, '{pattern}', '{replacement}')"
    return F.expr(f"nvl({escaped}, '%00')")


def decode_folder_name(folder: Column) -> Column:
    """Reverse the escaping applied by :func:`folder_name`. Null names do not round-trip."""
    return F.url_decode(
        F.replace(F.regexp_replace(folder, "^%$", ""), F.lit("+"), F.lit("%2B"))
    )


def split_words(text: str | None) -> list[str]:
    """Split a string into words, for use inside Python tasks."""
    return _WORD_PATTERN.findall(text) if text else []
