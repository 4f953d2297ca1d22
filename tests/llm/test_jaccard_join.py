"""Test the Jaccard join and connected components against brute-force implementations."""

import random
import re
from itertools import combinations

import pytest

from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows, collect_rows, create_df
from uttermill.llm import queries
from uttermill.llm.components import connected_components
from uttermill.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
)


def shingles(text, size):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(tokens) - size, 0) + 1) if tokens else ()
    return {tuple(tokens[start : start + size]) for start in starts}


def find_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_jaccard_join(rows, shingle_words=5, min_percent=80):
    shingle_sets = [shingles(text, shingle_words) for _, text in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= min_percent * (len(a) + len(b) - overlap)
    ]
    components = find_components(range(len(rows)), edges)
    for index, (doc_id, _) in enumerate(rows):
        member_ids = {rows[member][0] for member in components[index]} - {None}
        n_links = sum(index in edge for edge in edges)
        yield doc_id, len(shingle_sets[index]), min(member_ids, default=None), n_links


def apply_random_edits(text, n_edits, seed):
    rng, tokens = random.Random(seed), words(text)
    for i in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{seed}x{i}"
    return " ".join(tokens)


def make_numbered_text(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def make_edge_case_corpus():
    shared_prefix = prose("passage", 60)
    original = prose("original", 300)
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("One two", "one\tTWO ", "one two three", "É a", "é a"),
        # Jaccard similarities of 80/100 (exactly at the threshold) and 80/101 (just below it).
        *(
            make_numbered_text(0, 84),
            make_numbered_text(0, 104),
            make_numbered_text(1000, 1084),
            make_numbered_text(1000, 1105),
        ),
        *(make_numbered_text(2000 + 6 * step, 2100 + 6 * step) for step in range(25)),
        *(apply_random_edits(original, seed % 9, seed) for seed in range(70)),
        *(f"{shared_prefix} {prose(seed, seed)}" for seed in range(60)),
        *(prose(seed) for seed in range(30)),
    ]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(block_sets=7),
        SimilarityConfig(2, 50, block_shingles=900),
    ],
    ids=["whole bands", "small blocks", "loose"],
)
def test_join_matches_brute_force(spark, similarity):
    texts = make_edge_case_corpus()
    random.Random(1).shuffle(texts)
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (4, prose("same id")),
        (None, make_numbered_text(0, 84)),
    ]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows)
    )
    expected = brute_force_jaccard_join(
        rows, similarity.shingle_words, similarity.min_percent
    )
    assert_rows(jaccard_join(docs, similarity), expected)


def test_empty_blocks_add_no_links(spark):
    # Each shingle set exceeds block_shingles, so the band has more blocks than sets.
    rows = [
        (seed, apply_random_edits(prose("original", 300), 1, seed))
        for seed in range(12)
    ]
    docs = create_df(spark, "doc_id bigint, text string", rows)
    assert_rows(
        jaccard_join(docs, SimilarityConfig(block_shingles=250)),
        brute_force_jaccard_join(rows),
    )


def test_join_matches_brute_force_on_sample_corpus(sample_corpus):
    rows = [(row.doc_id, row.text) for row in sample_corpus.rows("documents")]
    assert_rows(
        sample_corpus.run(queries.near_duplicate_components),
        brute_force_jaccard_join(rows),
    )


def test_deduplicates_without_broadcast_joins(spark, nothing_is_small, monkeypatch):
    monkeypatch.setattr("uttermill.llm.frames.BROADCAST_KEYS", 0)
    text = prose("kept", 200)
    other_text = prose("other")
    rows = [
        (5, text),
        (5, text),
        (7, apply_random_edits(text, 1, 1)),
        (7, other_text),
        (9, text),
    ]
    rows += [(1, None), (2, "")]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows)
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(5, text), (7, other_text), (1, None), (2, "")],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(jaccard_join(create_df(spark, DOCUMENTS_SCHEMA, [])), [])


def test_counts_large_near_duplicate_group_without_pairwise_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr("uttermill.llm.jaccard_join.link_tile", None)
    text = prose("original", 400)
    docs = create_documents_df(spark, [f"{text} copy{i}" for i in range(3_000)])
    result_rows = collect_rows(jaccard_join(docs))
    assert {(row.component_id, row.n_links) for row in result_rows} == {(0, 2_999)}


def test_components_of_chains_stars_and_random_edges(spark):
    rng = random.Random(2)
    shuffled_nodes = rng.sample(range(1000, 1100), 100)
    edges = [
        *((node, node + 1) for node in range(60)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2999, leaf) for leaf in range(2000, 2100)),
        *(rng.sample(range(3000, 3200), 2) for _ in range(120)),
    ]
    expected_components = find_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(
        create_df(spark, "a bigint, b bigint", [*edges, (-1, -1)])
    )
    assert_rows(
        result_df,
        [(node, min(component)) for node, component in expected_components.items()],
    )
