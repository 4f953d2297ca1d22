"""SQL fragments shared by the DuckDB reference queries used in tests."""

from __future__ import annotations

from uttermill.settings import MAIN_BUCKETS, BucketPlan

TRAIN_UP_TO_20 = (
    "(FROM utterances WHERE split = 'train' AND duration BETWEEN 0.1 AND 20)"
)
TRAIN_UP_TO_30 = (
    "(FROM utterances WHERE split = 'train' AND duration BETWEEN 0.1 AND 30)"
)
USABLE_DURATION = "CASE WHEN isfinite(duration) AND duration > 0 THEN duration END"
WEIGHTED_SOURCES = "(FROM mixture_sources WHERE isfinite(weight) AND weight > 0)"

LATEST_PREDICTIONS = """(
    FROM predictions
    QUALIFY row_number() OVER (PARTITION BY model_id, utt_id ORDER BY written_at DESC) = 1
)"""
PAIRS = f"(FROM {LATEST_PREDICTIONS} JOIN utterances USING (utt_id))"

# DuckDB's parser accepts NaN, infinity and trailing commas, which standard JSON does not allow.
PARSED_LINES = r"""(
    WITH parsed AS (
        SELECT *, CASE WHEN json_valid(raw_line) AND NOT regexp_matches(
            regexp_replace(raw_line, '"(\\.|[^"\\])*"', '0', 'g'), '(?i)nan|inf|,\s*[]}]'
        ) THEN raw_line ELSE '{}' END AS doc
        FROM (SELECT DISTINCT * FROM manifest_lines)
    )
    SELECT manifest_path, written_at, line_no,
        regexp_full_match(raw_line, '[ \t\r\n]*') AS blank,
        coalesce(json_type(doc, '$.audio_filepath') = 'VARCHAR'
            AND json_type(doc, '$.duration') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            AND coalesce(json_type(doc, '$.text'), 'NULL') IN ('VARCHAR', 'NULL')
            AND coalesce(json_type(doc, '$.lang'), 'NULL') IN ('VARCHAR', 'NULL'), false) AS good,
        (doc ->> '$.audio_filepath') AS audio_filepath,
        TRY_CAST(doc ->> '$.duration' AS DOUBLE) AS duration,
        (doc ->> '$.text') AS text,
        (doc ->> '$.lang') AS lang,
        written_at = max(written_at) OVER (PARTITION BY manifest_path) AS latest
    FROM parsed
)"""


def words(text: str = "text") -> str:
    return rf"regexp_extract_all(coalesce({text}, ''), '[^ \t\r\n]+')"


def characters(text: str = "text") -> str:
    return f"regexp_extract_all(coalesce({text}, ''), '(?s).')"


def bucket(plan: BucketPlan = MAIN_BUCKETS) -> str:
    return f"len(list_filter({list(plan.edges)}::DOUBLE[], lambda edge: edge < duration))::INTEGER"


def batch_size(plan: BucketPlan = MAIN_BUCKETS) -> str:
    return f"{list(plan.batch_sizes)}[{bucket(plan)} + 1]"


def _edit_distance_sql(a: str, b: str) -> str:
    """Build SQL for the edit distance between two list columns whose intersection is ``shared``.

    DuckDB's ``levenshtein`` compares bytes, so it handles up to 125 shared items. Beyond that, the
    dynamic programming table is filled one anti-diagonal at a time.
    """

    def encode(items: str, default_code: int) -> str:
        char = f"chr(coalesce(list_position(shared, item), {default_code}))"
        return f"coalesce(array_to_string(list_transform({items}, lambda item: {char}), ''), '')"

    return f"""CASE WHEN len(shared) <= 125 THEN levenshtein({encode(a, 126)}, {encode(b, 127)})
        ELSE list_reduce(
            list_transform(range(1, len({a}) + len({b}) + 1), lambda d: [[d]]),
            lambda seen, d: [seen[2], list_transform(range(len({a}) + 1), lambda i: CASE
                WHEN i = 0 OR i >= d[1][1] THEN d[1][1]
                ELSE least(seen[2][i] + 1, seen[2][i + 1] + 1,
                           seen[1][i] + ({a}[i] IS DISTINCT FROM {b}[d[1][1] - i])::BIGINT) END)],
            [[0::BIGINT], [0::BIGINT]]
        )[2][-1] END::INTEGER"""


def _errors_sql(
    pairs: str, ref_sql: str, hyp_sql: str, errors_col: str, length_col: str
) -> str:
    return f"""(
        SELECT * EXCLUDE (a, b, shared), {_edit_distance_sql("a", "b")} AS {errors_col},
            len(a)::INTEGER AS {length_col}
        FROM (SELECT *, {ref_sql} AS a, {hyp_sql} AS b, list_intersect(a, b) AS shared FROM {pairs})
    )"""


def with_word_errors(pairs: str = PAIRS) -> str:
    """Build SQL adding ``word_errors`` and ``ref_words`` to rows of ``text`` and ``pred_text``."""
    return _errors_sql(pairs, words(), words("pred_text"), "word_errors", "ref_words")


def with_char_errors(pairs: str = PAIRS) -> str:
    """Build SQL adding ``char_errors`` and ``ref_chars`` to rows of ``text`` and ``pred_text``."""
    return _errors_sql(
        pairs, characters(), characters("pred_text"), "char_errors", "ref_chars"
    )


WER = "sum(word_errors) / nullif(sum(ref_words), 0)"
CER = "sum(char_errors) / nullif(sum(ref_chars), 0)"
WORD_TOTALS = f"sum(word_errors)::BIGINT AS word_errors, sum(ref_words)::BIGINT AS ref_words, {WER} AS wer"
