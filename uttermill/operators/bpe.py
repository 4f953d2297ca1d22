"""Train byte-pair-encoding vocabularies (Sennrich et al. 2016) in a few Spark passes.

Standard BPE merges the most frequent pair, recounts, and repeats, which would take one Spark job
per piece. Here each pass validates a whole list of merges at once:

1. Propose a merge list from a fixed-size weighted sample of the words.
2. Replay the list on all words and aggregate the sampling error in each pair's count, at the start
   and after every merge. The size of that aggregate depends only on the vocabulary.
3. Propose the list again with these corrections applied.

Counts are exact up to the first merge that changes, so every pass extends the correct prefix. Once
the list converges, it matches the result of standard BPE on the whole corpus.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uttermill.cluster import collect_bounded, create_local_df, materialize
from uttermill.functions.arrow_rows import map_batches
from uttermill.functions.numeric import random_key
from uttermill.functions.pair_counts import PairCounts, LinkedPieceList
from uttermill.functions.text import UNKNOWN_PIECE, WORD_START
from uttermill.operators.profiling import character_coverage, word_counts
from uttermill.settings import (
    CHARACTER_COVERAGE,
    NEW_VOCABULARY_SIZE,
    SEED,
    require_positive,
)

VOCABULARY_SCHEMA = "lang string, piece_no int, piece string, score double, kind string"
SAMPLE_WORDS = 20_000
# Maximum corrections collected to the driver per pass (about 400 MB). Exceeding it fails the job.
MAX_CORRECTIONS = 10_000_000

_WORDS_PER_CHUNK = 200_000
_CORRECTION_SCHEMA = (
    "lang string, step bigint, left bigint, right bigint, amount bigint"
)
_MERGED_PAIR_SENTINEL = -(1 << 62)

Merge = tuple[int, int]


@dataclass
class _VocabularyState:
    """BPE training state for one language."""

    alphabet: str
    sample_words: list[str]
    sample_weights: list[int]
    threshold: float
    joins: list[Merge] = field(default_factory=list)
    # Columns: step, left, right, amount, using piece ids from ``joins``. Step 0 precedes any merge.
    corrections: np.ndarray = field(default_factory=lambda: np.zeros((0, 4), np.int64))

    def joined_pieces(self) -> list[str]:
        pieces = list(self.alphabet)
        for left, right in self.joins:
            pieces.append(pieces[left] + pieces[right])
        return [
            piece for piece in pieces[len(self.alphabet) :] if piece != UNKNOWN_PIECE
        ]


def train_bpe(
    rows: DataFrame,
    languages: Sequence[str],
    vocab_size: int = NEW_VOCABULARY_SIZE,
    coverage: float = CHARACTER_COVERAGE,
    sample_words: int = SAMPLE_WORDS,
) -> DataFrame:
    """Train a vocabulary per language from ``text``, sharing Spark passes across languages.

    ``vocab_size`` includes the unknown piece, then the merged pieces in the order learned, then the
    alphabet: the word-start marker and the fewest characters that reach ``coverage``. Ties between
    pairs are broken by smallest left piece, then smallest right piece. ``sample_words`` affects
    the number of passes but never the result.
    """
    require_positive(vocab_size=vocab_size, sample_words=sample_words)
    words_df = _with_sampling_priorities(rows.where(F.col("lang").isin(*languages)))
    chars = character_coverage(words_df, coverage, "word", "occurrences").where("kept")
    chars = collect_bounded(chars.select("lang", "code_point"), "characters")
    states = {}
    for lang in languages:
        alphabet = {
            WORD_START,
            *(chr(row.code_point) for row in chars if row.lang == lang),
        }
        states[lang] = _init_vocabulary_state(
            words_df, lang, "".join(sorted(alphabet)), sample_words
        )
        states[lang].joins = _propose_merges(states[lang], vocab_size)

    unconverged = {
        lang: s for lang, s in states.items() if len(s.alphabet) + 1 < vocab_size
    }
    while unconverged:
        _compute_corrections(words_df, unconverged)
        for lang, state in list(unconverged.items()):
            prev_merges, state.joins = state.joins, _propose_merges(state, vocab_size)
            if state.joins == prev_merges:
                del unconverged[lang]

    pieces = (
        piece
        for lang, state in states.items()
        for piece in _iter_vocabulary_rows(lang, state)
    )
    return create_local_df(rows.sparkSession, pieces, VOCABULARY_SCHEMA)


def _with_sampling_priorities(rows: DataFrame) -> DataFrame:
    """Count words and add a ``priority`` for priority sampling (Duffield et al. 2007)."""
    counts_df = word_counts(rows).withColumn(
        "draw", random_key("word sample", ["word"], SEED)
    )
    uniform_expr = "(shiftrightunsigned(draw, 12) + 1) / pow(2, 52)"
    return materialize(
        counts_df.selectExpr(
            "* EXCEPT (draw)", f"occurrences / ({uniform_expr}) priority"
        )
    )


def _init_vocabulary_state(
    words_df: DataFrame, lang: str, alphabet: str, sample_size: int
) -> _VocabularyState:
    """Initialize a language's state from a priority sample of ``sample_size`` words.

    Rare words are upweighted to the threshold to account for the words that were not sampled.
    """
    top_words = (
        words_df.where(F.col("lang") == lang)
        .orderBy(F.desc("priority"))
        .limit(sample_size + 1)
        .toArrow()
    )
    threshold = (
        top_words["priority"][sample_size].as_py()
        if len(top_words) > sample_size
        else 0.0
    )
    sample = top_words.filter(pc.field("priority") > threshold)
    weights = [
        max(weight, int(threshold)) for weight in sample["occurrences"].to_pylist()
    ]
    return _VocabularyState(alphabet, sample["word"].to_pylist(), weights, threshold)


def _compute_corrections(
    words_df: DataFrame, states: Mapping[str, _VocabularyState]
) -> None:
    """Update each state's ``corrections`` by replaying its merges on every word.

    Each word is weighted by its count minus its sample weight.
    """
    spark = words_df.sparkSession
    merge_plans = {
        lang: (state.alphabet, state.joins) for lang, state in states.items()
    }

    def replay_merges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            for lang in pc.unique(chunk["lang"]).to_pylist():
                lang_words, (alphabet, merges) = (
                    chunk.filter(pc.equal(chunk["lang"], lang)),
                    merge_plans[lang],
                )
                piece_list = LinkedPieceList(
                    lang_words["word"].to_pylist(),
                    lang_words["weight"].to_numpy(),
                    alphabet,
                )
                deltas = [
                    piece_list.counts(),
                    *(piece_list.join(*pair) for pair in merges),
                ]
                step = np.repeat(
                    np.arange(len(deltas)), [len(delta.amount) for delta in deltas]
                )
                columns = dict(
                    zip(PairCounts._fields, map(np.concatenate, zip(*deltas)))
                )
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(step)), "step": step, **columns}
                )

    thresholds_df = create_local_df(
        spark,
        (
            {"lang": lang, "threshold": state.threshold}
            for lang, state in states.items()
        ),
        "lang string, threshold double",
    )
    sample_weight = (
        "IF(priority > threshold, greatest(occurrences, floor(threshold)), 0)"
    )
    weighted_df = (
        words_df.join(F.broadcast(thresholds_df), "lang")
        .selectExpr("lang", "word", f"occurrences - {sample_weight} AS weight")
        .where("weight != 0")
    )
    # A merge changes at most four pairs per piece, which bounds the result by the vocabulary size.
    corrections = (
        map_batches(weighted_df, replay_merges, _CORRECTION_SCHEMA)
        .groupBy("lang", "step", "left", "right")
        .agg(F.expr("sum(amount) AS amount"))
        .where("amount != 0")
        .limit(MAX_CORRECTIONS + 1)
        .toArrow()
    )
    if len(corrections) > MAX_CORRECTIONS:
        raise ValueError(
            f"over {MAX_CORRECTIONS:,} pair counts; train fewer languages at a time"
        )
    for lang, state in states.items():
        lang_corrections = (
            corrections.filter(pc.field("lang") == lang)
            .drop_columns("lang")
            .sort_by("step")
        )
        state.corrections = np.column_stack(
            [column.to_numpy() for column in lang_corrections.columns]
        )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _WORDS_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


class _PairCounter:
    """Pair frequency counter backed by a heap with lazy deletion of stale entries.

    ``pieces`` maps piece ids to their text, and may grow.
    """

    def __init__(self, pieces: Sequence[str]) -> None:
        self._pieces, self._spelled = pieces, set(pieces)
        self._counts: Counter[Merge] = Counter()
        self._heap: list[tuple[int, str, str, Merge]] = []

    def add(self, left: np.ndarray, right: np.ndarray, deltas: np.ndarray) -> None:
        for pair, delta in zip(zip(left.tolist(), right.tolist()), deltas.tolist()):
            self._counts[pair] += delta
            if delta > 0:
                self._offer(pair)

    def take_best(self) -> Merge | None:
        """Pop the most frequent pair and exclude it from future calls.

        Pairs that would duplicate an existing piece are skipped; their counts can only come from
        stale corrections.
        """
        while self._heap:
            neg_count, left, right, pair = heapq.heappop(self._heap)
            if self._counts[pair] != -neg_count:
                self._offer(pair)
                continue
            self._counts[pair] = _MERGED_PAIR_SENTINEL
            if left + right not in self._spelled:
                self._spelled.add(left + right)
                return pair
        return None

    def _offer(self, pair: Merge) -> None:
        if (count := self._counts[pair]) > 0:
            heapq.heappush(
                self._heap, (-count, self._pieces[pair[0]], self._pieces[pair[1]], pair)
            )


def _propose_merges(state: _VocabularyState, vocab_size: int) -> list[Merge]:
    """Run standard BPE on the sample, applying each previous merge's corrections when it recurs."""
    alphabet_size = len(state.alphabet)
    if alphabet_size + 1 >= vocab_size:
        return []
    sample = LinkedPieceList(state.sample_words, state.sample_weights, state.alphabet)
    pieces = list(state.alphabet)
    vocab = {UNKNOWN_PIECE, *state.alphabet}
    merges = []

    prev_pieces = list(state.alphabet)
    prev_step_by_pair = {}
    for step, (left, right) in enumerate(state.joins, start=1):
        prev_step_by_pair[prev_pieces[left], prev_pieces[right]] = step
        prev_pieces.append(prev_pieces[left] + prev_pieces[right])
    step_starts = np.searchsorted(
        state.corrections[:, 0], np.arange(1, len(state.joins) + 1)
    )
    corrections = np.split(state.corrections[:, 1:], step_starts)
    # Corrections use the previous merge list's ids, and are deferred until both pieces exist here.
    prev_to_current_id = np.concatenate(
        (np.arange(alphabet_size), np.full(len(state.joins), -1))
    )

    counter = _PairCounter(pieces)
    deltas = sample.counts()
    pending = corrections[0]
    while len(vocab) < vocab_size:
        left = prev_to_current_id[pending[:, 0]]
        right = prev_to_current_id[pending[:, 1]]
        ready = (left >= 0) & (right >= 0)
        counter.add(
            *map(
                np.concatenate,
                zip(deltas, (left[ready], right[ready], pending[ready, 2])),
            )
        )
        pending = pending[~ready]
        if (pair := counter.take_best()) is None:
            break
        if step := prev_step_by_pair.get((pieces[pair[0]], pieces[pair[1]])):
            prev_to_current_id[alphabet_size + step - 1] = len(pieces)
            pending = np.concatenate((pending, corrections[step]))
        deltas = sample.join(*pair)
        merges.append(pair)
        pieces.append(pieces[pair[0]] + pieces[pair[1]])
        vocab.add(pieces[-1])
    return merges


def _iter_vocabulary_rows(
    lang: str, state: _VocabularyState
) -> Iterator[dict[str, object]]:
    pieces_by_kind = {
        "unknown": [UNKNOWN_PIECE],
        "joined": state.joined_pieces(),
        "character": state.alphabet,
    }
    entries = (
        (kind, piece) for kind, pieces in pieces_by_kind.items() for piece in pieces
    )
    for piece_no, (kind, piece) in enumerate(entries):
        score = float(min(0, 1 - piece_no))
        yield {
            "lang": lang,
            "piece_no": piece_no,
            "piece": piece,
            "score": score,
            "kind": kind,
        }
