"""SQL expressions that generate candidate PII spans and extract format and context features.

The patterns use possessive quantifiers and match only from the start of a run, so text of any
length is matched in linear time and without deep recursion.
"""

from __future__ import annotations

from dataclasses import dataclass

from uttermill.llm.array_sql import let, prefix_scan
from uttermill.llm.boosted_trees import FEATURE_LEVELS

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")
_CONTEXT_CHARS = 32


def _count_chars_sql(characters: str) -> str:
    return f"length(regexp_replace(value, r'[^{characters}]+', ''))"


_DIGIT_COUNT_SQL = _count_chars_sql("0-9")
_OCTET_CHECK_SQL = r"forall(split(value, r'\.'), part -> double(part) <= 255)"
_LUHN_CHECK_SQL = (
    f"{_DIGIT_COUNT_SQL} BETWEEN 13 AND 19 AND aggregate(transform("
    "regexp_extract_all(reverse(value), '[0-9]', 0), "
    "(d, n) -> IF(n % 2 = 0, int(d), int(d) * 2 - IF(int(d) > 4, 9, 0))), "
    "0, (total, d) -> total + d) % 10 = 0"
)
_MOD_97_CHECK_SQL = (
    "aggregate(regexp_extract_all(substr(value, 5) || left(value, 4), '[0-9A-Z]', 0), 0, "
    "(rest, d) -> (rest * IF(d < 'A', 10, 100) + int(conv(d, 36, 10))) % 97) = 1"
)
# Access key prefixes used by well-known services.
_KEY_PREFIX = "(?:AKIA|ASIA|ghp_|glpat-|sk-|sk_live_|xox[bp]-)"


@dataclass(frozen=True)
class CandidateGenerator:
    """A rule that generates candidates from the leftmost, non-overlapping matches of ``pattern``.

    ``check`` is a SQL predicate that validates the matched ``value``. A valid match from a ``base``
    generator is always treated as PII; for all other matches the result is a classifier feature.
    ``needs`` is a cheap prefilter: texts that fail it cannot match and are skipped.
    """

    kind: str
    pattern: str
    check: str = "false"
    needs: str = "has_digit"
    base: bool = False


GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
        needs="contains(text, '@')",
        base=True,
    ),
    CandidateGenerator(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _OCTET_CHECK_SQL, base=True
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", _LUHN_CHECK_SQL, base=True),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"{_DIGIT_COUNT_SQL} BETWEEN 9 AND 15",
        needs="contains(text, '+')",
        base=True,
    ),
    CandidateGenerator(
        "email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        needs="contains(text, 'at]') OR contains(text, 'at)')",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}",
        f"contains(value, '::') OR {_count_chars_sql(':')} = 7",
        needs="contains(text, ':')",
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?<![0-9]{2})(?:[0-9]{12,18}|[0-9]{3}(?:[ .-][0-9]{4}){3})(?![0-9])",
        _LUHN_CHECK_SQL,
    ),
    CandidateGenerator(
        "phone", r"[(0-9](?<![0-9]{2})(?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])"
    ),
    CandidateGenerator(
        "phone",
        r"[+(0-9](?<![0-9]{2})(?:[0-9]{1,3} \(?)?[0-9]{2,3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
        "true",
    ),
    CandidateGenerator(
        "ssn",
        r"[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}",
        "NOT value RLIKE '^(000|666|9|....00)|0000$'",
    ),
    CandidateGenerator(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
        _MOD_97_CHECK_SQL,
    ),
    CandidateGenerator(
        "secret",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9]|A[KS]IA)[\w+/-]{16,}+",
        f"value RLIKE '^{_KEY_PREFIX}'",
        needs="has_digit OR contains(text, 'AKIA') OR contains(text, 'ASIA')",
    ),
    CandidateGenerator(
        "secret",
        r"(?<=[=:] ?[\x22\x27]?)[^\s\x22\x27,;&]{6,}+",
        needs="contains(text, '=') OR contains(text, ':')",
    ),
)

# Context keywords that typically precede each kind of PII, and those that precede non-PII values.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write to"),
    "ip": ("ip", "host", "address", "server", "client"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "secret",
        "token",
        "api_key",
        "apikey",
        "bearer",
    ),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "ticket",
    "serial",
    "isbn",
    "part",
    "version",
    "build",
    "commit",
    "checksum",
    "sha",
    "id",
    "total",
    "price",
    "date",
    "page",
)


def _preceded_by_sql(keywords: tuple[str, ...]) -> str:
    pattern = rf"(?iu)(?<!\p{{L}})(?:{'|'.join(keywords)})(?: (?:number|no|is|me|us|at|on))*\W*\z"
    return f"c.before RLIKE r'{pattern}'"


_FORMAT_FEATURES = (
    *(f"c.kind = '{kind}'" for kind in KINDS),
    "c.checked",
    "length(value)",
    *map(_count_chars_sql, ("0-9", "a-z", "A-Z", "g-zG-Z", " ", ".", "-", "()", "/:")),
    "size(array_distinct(split(left(value, 64), '')))",
    "length(regexp_extract(value, '[0-9]+', 0))",
    "length(regexp_extract(reverse(value), '[0-9]+', 0))",
    "startswith(value, '+')",
    "startswith(value, '0')",
    r"value RLIKE r'^(?:(?:19|20)\d\d[./-]\d\d?[./-]\d|\d\d?[./-]\d\d?[./-](?:19|20)\d\d)'",
)
_CONTEXT_FEATURES = (
    "CASE c.kind "
    + " ".join(
        f"WHEN '{kind}' THEN {_preceded_by_sql(keywords)}"
        for kind, keywords in CONTEXT_KEYWORDS.items()
    )
    + " END",
    _preceded_by_sql(NON_PII_KEYWORDS),
    r"c.before RLIKE r'(?:[\w+$€£/]|\w[.-])\z'",
    r"c.before RLIKE r'[0-9]\)? \z'",
    r"c.after RLIKE r'^(?:\w|[.,:/-]\w| ?[%€])'",
    r"c.after RLIKE r'^ \(?[0-9]'",
)
N_FEATURES = len(_FORMAT_FEATURES) + len(_CONTEXT_FEATURES)


def candidates_sql() -> str:
    """Build SQL for the candidate spans from all generators. ``text`` must not be null.

    Each candidate has a ``kind``, ``start`` and ``end`` offsets in code points, the matched
    ``value``, the context ``before`` and ``after`` it, and flags for whether it passed validation
    (``checked``) and is accepted without classification (``base``).
    """
    candidate_arrays = ", ".join(
        f"IF({g.needs}, {_matches_sql(g)}, array())" for g in GENERATORS
    )
    return let("has_digit", "text RLIKE '[0-9]'", f"concat({candidate_arrays})")


def features_sql() -> str:
    """Build SQL for the feature vector of candidate ``c``, as an array of small integers."""
    features = (*_FORMAT_FEATURES, *_CONTEXT_FEATURES)
    clipped = ", ".join(
        f"least(int({feature}), {FEATURE_LEVELS - 1})" for feature in features
    )
    return let("value", "c.value", f"array({clipped})")


def _matches_sql(generator: CandidateGenerator) -> str:
    """Build SQL for one generator's candidate spans.

    Spark does not return match offsets, so they are computed as a cumulative sum of the match and
    gap lengths.
    """
    pattern = f"r'{generator.pattern}'"
    ends = prefix_scan(
        "transform(found, (value, i) -> length(gaps[i]) + length(value))", "a + b"
    )
    span = (
        f"named_struct('kind', '{generator.kind}', 'start', ends[i] - length(value), "
        f"'end', ends[i], 'value', value, 'before', right(gaps[i], {_CONTEXT_CHARS}), "
        f"'after', left(gaps[i + 1], {_CONTEXT_CHARS}), 'checked', checked, "
        f"'base', checked AND {generator.base})"
    )
    spans = f"transform(found, (value, i) -> {let('checked', generator.check, span)})"
    spans_with_offsets = let(
        "gaps", f"split(text, {pattern})", let("ends", ends, spans)
    )
    matches = f"regexp_extract_all(text, {pattern}, 0)"
    return let("found", matches, f"IF(size(found) > 0, {spans_with_offsets}, array())")
