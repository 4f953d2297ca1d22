"""Synthetic documents for testing the text operators."""

import random
import re

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "ka": ["ka", "ri", "to", "mu", "sen", "na", "ko", "shi"],
    "st": ["str", "ung", "ach", "öl", "ber", "heit", "zu", "gl"],
    "ру": ["ни", "ст", "ов", "ка", "пр", "ые", "ло", "жи"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 !?",
    "a\xa0b\u2003c \x00 \ufeff😀 İß é",
    "same line\nsame line\n\n\nsame line\r\n \n \n",
    "w" * 5_000,
    "again and " * 30_000,
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, n_words=80, lang="ka"):
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(f"{seed} {lang}")
    generated_words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [12, 1, 1])[0]
        for word in generated_words
    )


def create_documents_df(spark, texts, first_id=0):
    rows = [(first_id + offset, text, None, None) for offset, text in enumerate(texts)]
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' output and intermediate columns."""
    column_names = (
        "Score size row key label draw spans kept rejected host path position positions target "
        "features text_hash digest others changed value c s rank n_tokens a.b"
    )
    extra_exprs = (
        f"'extra' AS `{name}`"
        for name in column_names.split()
        if name not in df.columns
    )
    return df.selectExpr("*", *extra_exprs)
