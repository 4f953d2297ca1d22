"""Tests that approximate statistics stay within their documented error bounds."""

import math
from collections import Counter

from tests import brute_force
from tests.support import collect_rows, group_by_key, index_by_key
from uttermill.operators.profiling import approx_frequent_words
from uttermill.queries import profiles


def test_approx_corpus_profile(corpus):
    actual = index_by_key(
        collect_rows(corpus.run(profiles.approx_corpus_profile)), "dataset"
    )
    datasets = group_by_key(corpus.rows("utterances"), "dataset")
    assert actual.keys() == datasets.keys()
    for dataset, rows in datasets.items():
        vocab_size = len({word for row in rows for word in brute_force.words(row.text)})
        durations = [row.duration for row in rows if 0 < (row.duration or 0) < math.inf]
        assert actual[dataset].utterances == len(rows)
        assert abs(actual[dataset].vocabulary_size - vocab_size) <= max(
            3, 0.05 * vocab_size
        )
        for percentile in (1, 50, 95, 99):
            value = getattr(actual[dataset], f"p{percentile:02d}")
            assert value in (durations or [None])
            assert sum(d < value for d in durations) * 100 <= (percentile + 0.5) * len(
                durations
            )
            assert sum(d <= value for d in durations) * 100 >= (percentile - 0.5) * len(
                durations
            )


def test_approx_frequent_words(corpus):
    actual = group_by_key(
        collect_rows(corpus.run(profiles.approx_frequent_words)), "lang"
    )
    assert actual.keys() <= {"en", "hi"}
    for lang in ("en", "hi"):
        texts = (row.text for row in corpus.rows("utterances") if row.lang == lang)
        counts = Counter(word for text in texts for word in brute_force.words(text))
        total, reported = counts.total(), index_by_key(actual.get(lang, []), "word")
        assert {
            word for word, count in counts.items() if count >= 0.001 * total
        } <= reported.keys()
        for word, row in reported.items():
            assert row.total_words == total and counts[word] >= 0.0008 * total
            assert abs(row.estimate - counts[word]) <= 0.0001 * total


def test_finds_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    text_expr = "CASE WHEN id % 1000 = 0 THEN 'often' WHEN id % 1300 = 1 THEN 'less' ELSE string(id) END"
    df = spark.range(0, 600_000, 1, 6).selectExpr(
        "'en' AS lang", f"{text_expr} AS text"
    )
    (row,) = collect_rows(approx_frequent_words(df))
    assert row.word == "often" and abs(row.estimate - 600) <= 60
