"""Synthetic training data for the span classifier, for use when no hand-labelled data exists.

Fake PII values and hard negatives are generated from templates and embedded in short texts, with
and without context keywords.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uttermill.llm.pii_candidates import CONTEXT_KEYWORDS, NON_PII_KEYWORDS
from uttermill.settings import SEED

# Each template placeholder is replaced with a random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "¤": "2345678",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase + "234567",
    "§": string.digits + "abcdef",
    "*": string.ascii_letters + string.digits,
}
# Templates that are PII regardless of context. "?" marks a check digit.
_UNAMBIGUOUS_TEMPLATES = {
    "email": ("~~~~.~~~~~@~~~~.org", "~~~~ [at] ~~~~~ [dot] com", "~~~~##(at)~~~~.net"),
    "ip": ("1##.##.1#.#", "2001:§§§:§§§§::§§§", "2§§§:§§§§:§§§:§§§§:§§§§:§§:§§§§:§§§§"),
    "card": (
        "4##############?",
        "¤##############?",
        "5### #### #### ###?",
        "4###.####.####.###?",
    ),
    "phone": (
        "+1 (¤##) ¤##-####",
        "(¤##) ¤##-####",
        "¤##-¤##-####",
        "¤##.¤##.####",
        "+4# ## #######",
        "0¤ ## ## ## ##",
        "0¤# #### ####",
    ),
    "ssn": ("¤##-¤#-####",),
    "iban": (
        "DE??##################",
        "DE?? #### #### #### #### ##",
        "NL?? BANK #### #### ##",
    ),
    "secret": ("AKIA" + "^" * 16, "ghp_" + "*" * 36, "sk-" + "*" * 32),
}
# Templates that are PII only when preceded by a context keyword.
_AMBIGUOUS_TEMPLATES = {
    "card": ("¤###############", "¤###-####-####-####"),
    "phone": ("¤#########", "¤##-####", "¤## ### ###", "0¤##/#######", "0¤#########"),
    "ssn": ("¤## ¤# ####",),
    "secret": (
        "§" * 40,
        "§" * 32,
        "§" * 18,
        "*" * 24,
        "*" * 10,
        "~~~~~~##",
        "~~~~#~~#!",
    ),
}
_NON_PII_TEMPLATES = (
    "20##-0¤-1#",
    "1#.0¤.19##",
    "0¤/1#/20##",
    "20##-0¤-1# 1#:3#",
    "1#:2#:3#",
    "19##-20##",
    "¤ ### ###",
    "¤#.###.###",
    "¤.########",
    "¤###.##",
    "¤.#.####.###",
    "¤#.#.9##.9##",
    "¤.#",
    "978-#-###-#####-#",
    "¤# ## ## ##",
    "19## 19## 20##",
    "¤#",
    "¤###",
    "¤####",
    "¤####-####",
    "§§§§§§§§-§§§§-4§§§-§§§§-§§§§§§§§§§§§",
    "~~~~~-~~~~~~-~~~~-20##",
    "~~~~/~~~~~~/~~~~~_#",
    "https://~~~~~~.org/~~~/#######",
    "~~~~~~~~",
    "~~~~~~~~~~~.",
    "$¤######",
)
_SEPARATORS = (" ", ": ", "=", ' = "', " is ", " number ")
_PREFIXES = (
    "",
    "~~~~ ~~~ ",
    "~~~~~, ",
    "~~~~.\n",
    "~~~ (",
    "~~~~~~: ",
    "~~ ~~~~~ ",
    "~~~.¤# ",
)
_SUFFIXES = (
    "",
    " ~~~~ ~~",
    ", ~~~~",
    "\n~~~~",
    " ~~~~~~.",
    '" ~~~',
    " ~~ ~~~",
    " ¤#.~~",
)


def generate_examples(
    spark: SparkSession, count: int = 8_000, seed: int = SEED
) -> DataFrame:
    """Generate ``count`` rows of ``text`` with zero or one ``spans`` (``kind, start, end``)."""

    def seeded_hash(salt: str, *extra_columns: Column) -> Column:
        return F.xxhash64(F.lit(salt), F.lit(seed), "id", *extra_columns)

    def random_choice(options: Column, salt: str) -> Column:
        return F.get(options, F.pmod(seeded_hash(salt), F.size(options)).cast("int"))

    def render_template(template: Column, salt: str) -> Column:
        alphabets = F.create_map(
            *(F.lit(part) for pair in _ALPHABETS.items() for part in pair)
        )

        def render_char(char: Column, position: Column) -> Column:
            alphabet = F.coalesce(alphabets[char], char)
            index = F.pmod(seeded_hash(salt, position), F.length(alphabet)).cast("int")
            return F.substr(alphabet, index + 1, F.lit(1))

        return F.when(template == "", "").otherwise(
            F.array_join(F.transform(F.split(template, ""), render_char), "")
        )

    context = F.concat(
        random_choice(F.col("cues"), "cue"),
        random_choice(F.lit(list(_SEPARATORS)), "link"),
    )
    prefix = render_template(
        random_choice(F.lit(list(_PREFIXES)), "opening"), "opening"
    )
    parts_df = (
        spark.range(count)
        .select(
            "id", random_choice(F.expr(_template_cases_sql()), "case").alias("case")
        )
        .select("id", "case.*")
        .select(
            "kind",
            F.concat_ws("", prefix, context).alias("before"),
            render_template(F.col("form"), "value").alias("value"),
            render_template(
                random_choice(F.lit(list(_SUFFIXES)), "closing"), "closing"
            ).alias("after"),
        )
    )
    span = "struct(kind, length(before) AS start, length(before || value) AS end)"
    return parts_df.selectExpr(
        f"before || {_WITH_CHECK_DIGITS_SQL} || after AS text",
        f"IF(kind IS NULL, array(), array({span})) AS spans",
    )


def _template_cases_sql() -> str:
    """Build a SQL array of templates (``form``) with keywords (``cues``) and labels (``kind``)."""

    def build_case(template: str, keywords: Iterable[str], kind: str | None) -> str:
        keyword_literals = (
            ", ".join(f"'{keyword}'" for keyword in keywords) or "string(NULL)"
        )
        label = f"'{kind}'" if kind else "string(NULL)"
        return f"struct('{template}' AS form, array({keyword_literals}) AS cues, {label} AS kind)"

    cases = [
        build_case(template, keywords, None)
        for template in _NON_PII_TEMPLATES
        for keywords in ((), NON_PII_KEYWORDS)
    ]
    cases.append(build_case("~~~~~~~~", CONTEXT_KEYWORDS["secret"], None))
    for kind, templates in _UNAMBIGUOUS_TEMPLATES.items():
        cases += [
            build_case(template, keywords, kind)
            for template in templates
            for keywords in ((), (), CONTEXT_KEYWORDS[kind])
        ]
    for kind, templates in _AMBIGUOUS_TEMPLATES.items():
        for template in templates:
            cases += [build_case(template, CONTEXT_KEYWORDS[kind], kind)] * 2
            cases += [
                build_case(template, (), None),
                build_case(template, NON_PII_KEYWORDS, None),
            ]
    return f"array({', '.join(cases)})"


_IBAN_REMAINDER_SQL = (
    "aggregate(regexp_extract_all(substr(value, 5) || left(value, 2) || '00', '[0-9A-Z]', 0), 0, "
    "(rest, d) -> (rest * IF(d < 'A', 10, 100) + int(conv(d, 36, 10))) % 97)"
)
_LUHN_SUM_SQL = (
    "aggregate(transform(regexp_extract_all(reverse(value), '[0-9]', 0), "
    "(d, n) -> IF(n % 2 = 1, int(d), int(d) * 2 - IF(int(d) > 4, 9, 0))), 0, (sum, d) -> sum + d)"
)
_WITH_CHECK_DIGITS_SQL = (
    f"CASE WHEN contains(value, '??') THEN replace(value, '??', lpad(98 - {_IBAN_REMAINDER_SQL}, 2, '0')) "
    f"WHEN endswith(value, '?') THEN replace(value, '?', pmod(-{_LUHN_SUM_SQL}, 10)) ELSE value END"
)
