"""End-to-end pipeline tests on injected edge cases and empty input."""

from collections import Counter

import corpus_pipeline
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    prose,
    with_conflicting_columns,
)
from tests.support import is_zero_based_sequence, collect_rows, create_df
from uttermill.llm.sentence_pieces import decode_pieces, read_model


def run(spark, data_dir, rows):
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    with_conflicting_columns(docs).write.parquet(f"{data_dir}/documents.parquet")
    return collect_rows(
        decode_pieces(corpus_pipeline.run(spark, str(data_dir)), read_model())
    )


def test_pipeline_applies_all_stages(spark, tmp_path):
    languages = list(SYLLABLES)
    bulk_rows = [
        (n, prose(n, 150, languages[n % 3]), languages[n % 3], "bulk")
        for n in range(90)
    ]
    original = prose("original", 200)
    edge_case_rows = [
        (100, original, "ka", "rare"),
        (100, original, "ka", "rare"),
        (101, original.upper(), "ka", "rare"),
        (102, f"{original} kato", None, "bulk"),
        # Synthetic email address.
        (103, f"{prose('letter')} jo@example.org", None, None),
        *((200 + n, text, None, "rare") for n, text in enumerate(EDGE_CASE_TEXTS[:5])),
    ]
    rows = run(spark, tmp_path, bulk_rows + edge_case_rows)

    sample_counts = Counter(row.doc_id for row in rows)
    assert {
        doc_id: count for doc_id, count in sample_counts.items() if doc_id >= 100
    } == {100: 3, 103: 3}
    assert 80 < len(sample_counts) < 92 and is_zero_based_sequence(
        row.position for row in rows
    )
    expected_texts = {row[0]: row[1] for row in bulk_rows} | {
        100: original,
        103: f"{prose('letter')} [EMAIL]",
    }
    for row in rows:
        assert (row.decoded, row.n_chars) == (
            expected_texts[row.doc_id],
            len(expected_texts[row.doc_id]),
        )
        assert row.size == row.Score == "extra" and row.n_tokens == len(row.token_ids)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run(spark, tmp_path, []) == []
