"""Score toxicity by weighted k-nearest-neighbour voting, returning the neighbours as evidence.

Texts are TF-IDF vectors over the words that discriminate between the two classes. With a full
vocabulary, topic and language words would dominate the few that signal toxicity. Text length is
an extra term that matches nothing, so an isolated word carries less weight in a long text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uttermill.cluster import collect_bounded
from uttermill.llm.batches import count_over_texts, map_texts
from uttermill.llm.block_max_index import BlockMaxIndex, SparseVectors
from uttermill.llm.calibration import Calibration, fit_calibration
from uttermill.llm.frames import prepare_join_keys, checkpoint_and_clean_shuffle
from uttermill.llm.labels import get_consistent_labels
from uttermill.llm.words import Hashes, normalize_texts, hash_words
from uttermill.settings import require_positive

_PREDICTION_SCHEMA = (
    "score double, evidence array<struct<doc_id: bigint, label: int, cosine: double>>"
)
# Used in place of an inverse document frequency for the length term.
_LENGTH_WEIGHT = 3.0
# Vote weight is 1 / (distance + smoothing), minus the weight at zero similarity.
_SMOOTHING = 1.0
# Weight of a constant "not toxic" vote, so that a few weak matches cannot dominate the score.
_NON_TOXIC_PRIOR_WEIGHT = 0.5
# Without training examples, fall back to the base rate of a typical corpus: about 5%.
_DEFAULT_CALIBRATION = Calibration(slope=0.0, intercept=-3.0)


@dataclass(frozen=True)
class Vocabulary:
    """Hashes of the selected words, ordered by term id."""

    words: np.ndarray

    @cached_property
    def _lookup(self) -> pd.Index:
        return pd.Index(self.words)

    def terms(self, words: Hashes) -> tuple[Hashes, np.ndarray]:
        """Return each text's distinct term ids and their term frequencies."""
        term_ids = self._lookup.get_indexer(words.values)
        return Hashes(term_ids, words.counts).where(term_ids >= 0).tally()

    def vectors(self, texts: pa.Array, idf: np.ndarray) -> SparseVectors:
        """Compute ``(1 + log tf) * idf`` vectors, L2-normalised with the length term included."""
        words = _hash_normalised_words(texts)
        terms, term_freqs = self.terms(words)
        weights = (1 + np.log(term_freqs)) * idf[terms.values]
        length_weights = (1 + np.log(np.maximum(words.counts, 1))) * _LENGTH_WEIGHT
        norms = np.sqrt(
            np.bincount(terms.owners, np.square(weights), len(texts))
            + length_weights**2
        )
        return SparseVectors(terms.values, weights / norms[terms.owners], terms.counts)


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    k: int
    calibration: Calibration


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    k: int = 15,
    examples_per_class: int = 10_000,
    max_terms: int | None = None,
    min_g_statistic: float = 15.0,
    min_lift: float = 10.0,
) -> ToxicityModel:
    """Fit a k-NN toxicity model. ``labels`` has ``doc_id, label``, where 1 means toxic.

    Up to ``examples_per_class`` distinct texts per class are sampled by hash. The vocabulary holds
    every word that is at least ``min_lift`` times as common in one class as in the other and whose
    G statistic reaches ``min_g_statistic``; exceeding ``max_terms``, if set, is an error. Document
    frequencies are computed over all of ``docs``. Scores are calibrated on leave-one-out votes,
    with the classes reweighted to their proportions before sampling. Null and conflicting labels,
    and labels without a matching document, are ignored.
    """
    require_positive(k=k, examples_per_class=examples_per_class)
    if max_terms is not None:
        require_positive(max_terms=max_terms)
    examples, class_sizes = _sample_examples(docs, labels, examples_per_class)
    sample_sizes = np.minimum(class_sizes, examples_per_class)
    vocabulary = _select_vocabulary(
        examples, sample_sizes, max_terms, min_g_statistic, min_lift
    )
    n_terms = len(vocabulary.words)

    def extract_term_ids(texts: pa.Array) -> np.ndarray:
        """Return each text's distinct term ids, plus one sentinel per text to count documents."""
        terms, _ = vocabulary.terms(_hash_normalised_words(texts))
        return np.append(terms.values, np.full(len(texts), n_terms))

    doc_freqs = count_over_texts(docs, extract_term_ids, n_terms + 1)
    idf = 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))
    doc_ids, train_labels, vectors = _collect_vectors(examples, vocabulary, idf)
    index = BlockMaxIndex(vectors, n_terms)

    calibration = _DEFAULT_CALIBRATION
    if len(train_labels):
        raw_scores = _leave_one_out_scores(
            examples, vocabulary, idf, index, train_labels, k
        )
        calibration = fit_calibration(
            raw_scores,
            train_labels,
            class_sizes[train_labels] / sample_sizes[train_labels],
        )
    return ToxicityModel(vocabulary, idf, index, doc_ids, train_labels, k, calibration)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep_columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_columns``, ``score`` and ``evidence`` (the voting neighbours, nearest first).

    The score depends only on the text; ties between neighbours are broken by their text hashes. A
    text with no vocabulary words, such as a null or empty one, has no evidence and gets the same
    score as training examples with no toxic neighbours.
    """

    def score_batch(texts: pa.Array) -> dict:
        neighbours = _find_nearest_neighbours(
            texts, model.vocabulary, model.idf, model.index, model.k
        )
        raw_scores = np.array(
            [
                _toxic_vote_fraction(model.labels[rows], cosines)
                for rows, cosines in neighbours
            ]
        )
        evidence = [
            list(
                zip(
                    model.doc_ids[rows].tolist(),
                    model.labels[rows].tolist(),
                    cosines.tolist(),
                )
            )
            for rows, cosines in neighbours
        ]
        return {"score": model.calibration(raw_scores), "evidence": evidence}

    return map_texts(docs, score_batch, _PREDICTION_SCHEMA, keep_columns)


def _hash_normalised_words(texts: pa.Array) -> Hashes:
    return hash_words(normalize_texts(texts))


def _find_nearest_neighbours(
    texts: pa.Array,
    vocabulary: Vocabulary,
    idf: np.ndarray,
    index: BlockMaxIndex,
    k: int,
) -> list[tuple[np.ndarray, np.ndarray]]:
    return [
        index.nearest(*vector, k) for vector in vocabulary.vectors(texts, idf).rows()
    ]


def _toxic_vote_fraction(labels: np.ndarray, cosines: np.ndarray) -> float:
    weights = 1 / (1 - cosines + _SMOOTHING) - 1 / (1 + _SMOOTHING)
    return weights @ labels / (weights.sum() + _NON_TOXIC_PRIOR_WEIGHT)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, examples_per_class: int
) -> tuple[DataFrame, np.ndarray]:
    """Return a sample of ``draw, doc_id, label, text`` and the distinct text count per class."""
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("draw"))
    labelled = checkpoint_and_clean_shuffle(
        hashed.drop("text")
        .join(get_consistent_labels(labels), "doc_id")
        .groupBy("draw")
        .agg(
            *map(
                F.expr,
                ("min(doc_id) AS doc_id", "min(label) AS label", "max(label) AS top"),
            )
        )
        .where("label = top")
        .drop("top")
    )
    class_sizes = labelled.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)"
    ).first()
    clean, toxic = (
        labelled.where(f"label = {c}").orderBy("draw").limit(examples_per_class)
        for c in (0, 1)
    )
    sample = hashed.join(prepare_join_keys(clean.union(toxic)), ["draw", "doc_id"])
    return checkpoint_and_clean_shuffle(sample.dropDuplicates(["draw"])), np.array(
        class_sizes
    )


def _select_vocabulary(
    examples: DataFrame,
    sample_sizes: np.ndarray,
    max_terms: int | None,
    min_g_statistic: float,
    min_lift: float,
) -> Vocabulary:
    """Select discriminative words, ranked by the G statistic of word presence against the label."""

    def extract_distinct_words(texts: pa.Array) -> dict:
        return {"words": _hash_normalised_words(texts).tally()[0].to_arrow()}

    def log_likelihood(clean: str, toxic: str) -> str:
        parts = (
            f"IF({n} > 0, {n} * ln({n} / ({clean} + {toxic})), 0)"
            for n in (clean, toxic)
        )
        return f"({' + '.join(parts)})"

    n_clean, n_toxic = map(str, sample_sizes)
    g_statistic = (
        f"2 * ({log_likelihood('clean', 'toxic')} - {log_likelihood(n_clean, n_toxic)}"
        f" + {log_likelihood(f'({n_clean} - clean)', f'({n_toxic} - toxic)')})"
    )
    rates = F.expr(f"clean * {n_toxic}"), F.expr(f"toxic * {n_clean}")
    selected_words = (
        map_texts(
            examples, extract_distinct_words, "words array<bigint>", keep=["label"]
        )
        .select("label", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(
            F.expr("count_if(label = 0) AS clean"),
            F.expr("count_if(label = 1) AS toxic"),
        )
        .where(F.greatest(*rates) >= min_lift * F.least(*rates))
        .select("word", F.expr(g_statistic).alias("evidence"))
        .where(F.col("evidence") >= min_g_statistic)
    )
    rows = (
        collect_bounded(selected_words, "telling words", max_terms)
        if max_terms
        else selected_words.collect()
    )
    rows.sort(key=lambda row: (-row.evidence, row.word))
    return Vocabulary(np.array([row.word for row in rows], np.int64).view(np.uint64))


def _collect_vectors(
    examples: DataFrame, vocabulary: Vocabulary, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, SparseVectors]:
    """Collect the examples' ids, labels and vectors, sorted by text hash (``draw``)."""

    def vectorise(texts: pa.Array) -> dict:
        return dict(
            zip(("terms", "weights"), zip(*vocabulary.vectors(texts, idf).rows()))
        )

    output_schema = "terms array<bigint>, weights array<double>"
    vectorised = map_texts(
        examples, vectorise, output_schema, keep=["draw", "doc_id", "label"]
    )
    table = vectorised.toArrow().sort_by("draw")
    terms = table["terms"].combine_chunks()
    weights = table["weights"].combine_chunks()
    arrays = (terms.flatten(), weights.flatten(), terms.value_lengths())
    vectors = SparseVectors(*(array.to_numpy() for array in arrays))
    return table["doc_id"].to_numpy(), table["label"].to_numpy(), vectors


def _leave_one_out_scores(
    examples: DataFrame,
    vocabulary: Vocabulary,
    idf: np.ndarray,
    index: BlockMaxIndex,
    labels: np.ndarray,
    k: int,
) -> np.ndarray:
    """Compute each example's raw score from its ``k`` nearest neighbours, excluding itself."""

    def search(texts: pa.Array) -> dict:
        neighbours = _find_nearest_neighbours(texts, vocabulary, idf, index, k + 1)
        return dict(zip(("rows", "cosines"), zip(*neighbours)))

    output_schema = "rows array<bigint>, cosines array<double>"
    table = (
        map_texts(examples, search, output_schema, keep=["draw"])
        .toArrow()
        .sort_by("draw")
    )
    raw_scores = np.zeros(len(labels))
    for i, (rows, cosines) in enumerate(
        zip(*(table[c].to_numpy() for c in ("rows", "cosines")))
    ):
        neighbour_idx = np.flatnonzero(rows != i)[:k]
        raw_scores[i] = _toxic_vote_fraction(
            labels[rows[neighbour_idx]], cosines[neighbour_idx]
        )
    return raw_scores
