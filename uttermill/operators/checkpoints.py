"""Rank, track and compare checkpoints by word error rate (WER)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uttermill.cluster import materialize, distribute_package, task_count
from uttermill.functions.arrow_rows import Record, expand_rows
from uttermill.functions.numeric import random_key, seeded_generator
from uttermill.operators.scoring import WORDS, score_on_set, score_rows
from uttermill.settings import CHECKPOINTS_TO_KEEP, SEED

# Comparing this many models takes 24 MB per task and produces half a million pairs.
MAX_COMPARED_MODELS = 1_000

_BOOTSTRAP_BLOCKS = 16
_COMPARISON_METRICS = ("shared", "errors_a", "errors_b", "a_better", "b_better")


def rank_checkpoints(
    checkpoints_df: DataFrame,
    predictions_df: DataFrame,
    validation_df: DataFrame,
    top_k: int = CHECKPOINTS_TO_KEEP,
) -> DataFrame:
    """Rank checkpoints on the full validation set; ``place`` 1 is best.

    Checkpoints with no predictions for the set are excluded. The ``keep`` column flags the best
    ``top_k``. The unpartitioned window processes only one row per checkpoint.
    """
    return (
        score_on_set(predictions_df, validation_df, by=())
        .where("missing < utterances AND ref_words > 0")
        .join(checkpoints_df, "model_id")
        .selectExpr(
            "model_id",
            "row_number() OVER (ORDER BY word_errors, model_id) AS place",
            "run_name",
            "step_no",
            "word_errors",
            "ref_words",
            "missing",
            "wer AS val_wer",
        )
        .selectExpr("*", f"place <= {int(top_k)} AS keep")
    )


def validation_curve(
    checkpoints_df: DataFrame, predictions_df: DataFrame, validation_df: DataFrame
) -> DataFrame:
    """Compute per-language WER over each run's steps, to show both progress and forgetting."""
    run_window = "PARTITION BY run_name, lang ORDER BY step_no, model_id"
    preceding_window = f"{run_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        score_on_set(predictions_df, validation_df, ["lang"])
        .where("ref_words > 0")
        .join(checkpoints_df, "model_id")
        .selectExpr(
            "model_id",
            "lang",
            "run_name",
            "step_no",
            "wer",
            f"lag(wer) OVER ({run_window}) AS previous_wer",
            f"nvl(wer < min(wer) OVER ({preceding_window}), true) AS best_so_far",
        )
    )


def compare_checkpoints(pairs_df: DataFrame, model_ids: Sequence[int]) -> DataFrame:
    """Compare models pairwise on the utterances both transcribed. ``model_ids`` must be ascending.

    Each utterance becomes a vector of error counts by model. Tasks aggregate those vectors into
    square matrices, so model pairs are emitted once per task rather than once per utterance.
    """
    if len(model_ids) > MAX_COMPARED_MODELS:
        raise ValueError(
            f"at most {MAX_COMPARED_MODELS:,} models can be compared in pairs"
        )
    distribute_package(pairs_df.sparkSession)
    ids = np.array(model_ids, np.int64)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shared, error_sums, wins = np.zeros((3, len(ids), len(ids)), np.int64)
        for batch in batches:
            scores = batch.column("scores")
            scored_ids, error_counts = (
                child.to_numpy() for child in scores.flatten().flatten()
            )
            errors = np.full((len(ids), len(batch)), np.nan)
            errors[
                np.searchsorted(ids, scored_ids),
                scores.value_parent_indices().to_numpy(),
            ] = error_counts
            present = 1.0 - np.isnan(errors)
            shared += (present @ present.T).astype(np.int64)
            error_sums += (np.nan_to_num(errors) @ present.T).astype(np.int64)
            wins += [(model_errors < errors).sum(axis=1) for model_errors in errors]
        a, b = np.nonzero(np.triu(shared, 1))
        columns = [
            ids[a],
            ids[b],
            shared[a, b],
            error_sums[a, b],
            error_sums[b, a],
            wins[a, b],
            wins[b, a],
        ]
        yield pa.record_batch(
            columns, names=["model_a", "model_b", *_COMPARISON_METRICS]
        )

    schema = ", ".join(
        f"{name} bigint" for name in ("model_a", "model_b", *_COMPARISON_METRICS)
    )
    return (
        score_rows(pairs_df.where(F.col("model_id").isin(list(model_ids))), WORDS)
        .groupBy("utt_id")
        .agg(F.expr("collect_list(struct(model_id, word_errors)) AS scores"))
        .select("scores")
        .mapInArrow(aggregate_partition, schema)
        .groupBy("model_a", "model_b")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in _COMPARISON_METRICS))
        .selectExpr("*", "shared - a_better - b_better AS tied")
    )


def wer_confidence_intervals(
    pairs_df: DataFrame,
    confidence: float = 0.95,
    num_replicates: int = 1_000,
    seed: int = SEED,
) -> DataFrame:
    """Compute a bootstrap confidence interval for each model's WER (Bisani and Ney 2004).

    Utterances with the same error count and length are interchangeable, so they are grouped into
    histogram cells. Resampling the whole set is then one multinomial draw over the cells,
    regardless of row count. The draw has two stages, across fixed blocks of cells and then within
    each block, so that blocks run in parallel.
    """
    if not 0 < confidence < 1:
        raise ValueError(f"confidence must lie between 0 and 1, got {confidence}")

    def resample_block(
        model_seed: int, block: int, sizes: list[Record], cells: list[Record]
    ) -> Iterator[Record]:
        weights = np.array([size["clips"] for size in sizes])
        # Every block of a model repeats this draw with the same seed and selects its own column.
        total = weights.sum()
        draws_by_block = seeded_generator(model_seed).multinomial(
            total, weights / total, num_replicates
        )
        num_draws = draws_by_block[:, [size["block"] for size in sizes].index(block)]
        errors, lengths, clip_counts = np.array(
            [list(cell.values()) for cell in cells]
        ).T
        sampled_counts = seeded_generator(model_seed, stream=block + 1).multinomial(
            num_draws, clip_counts / clip_counts.sum()
        )
        yield {"errors": sampled_counts @ errors, "lengths": sampled_counts @ lengths}

    blocks_df = materialize(
        score_rows(pairs_df, WORDS)
        .groupBy("model_id", "word_errors", "ref_words")
        .agg(F.expr("count(*) AS n"))
        .groupBy(
            "model_id",
            F.expr(f"pmod(hash(word_errors, ref_words), {_BOOTSTRAP_BLOCKS}) AS block"),
        )
        .agg(
            F.expr("sum(n) AS clips"),
            F.expr("sum(n * word_errors) AS block_errors"),
            F.expr("sum(n * ref_words) AS block_words"),
            F.expr(
                "sort_array(collect_list(struct(word_errors, ref_words, n))) AS cells"
            ),
        )
    )
    model_stats_df = blocks_df.groupBy("model_id").agg(
        F.expr("sum(clips) AS utterances"),
        F.expr("try_divide(sum(block_errors), sum(block_words)) AS wer"),
        F.expr("sort_array(collect_list(struct(block, clips))) AS sizes"),
    )
    input_cols = ["key", "block", "sizes", "cells"]
    estimate_cols = ["model_id", "utterances", "wer"]
    seeded_blocks_df = (
        blocks_df.join(model_stats_df, "model_id")
        .withColumn("key", random_key("bootstrap", ["model_id"], seed))
        .select(*estimate_cols, *input_cols)
        .repartition(task_count(pairs_df.sparkSession))
    )
    tail_prob = (1 - confidence) / 2
    return (
        expand_rows(
            seeded_blocks_df,
            resample_block,
            input_cols,
            "errors array<bigint>, lengths array<bigint>",
            input_cols,
        )
        .selectExpr(
            *estimate_cols,
            "posexplode(arrays_zip(errors, lengths)) AS (replicate, drawn)",
        )
        .groupBy(*estimate_cols, "replicate")
        .agg(F.expr("try_divide(sum(drawn.errors), sum(drawn.lengths)) AS redrawn"))
        .where("redrawn IS NOT NULL")
        .groupBy(*estimate_cols)
        .agg(
            F.expr(
                f"percentile_disc({tail_prob!r}D) WITHIN GROUP (ORDER BY redrawn) AS wer_low"
            ),
            F.expr(
                f"percentile_disc({1 - tail_prob!r}D) WITHIN GROUP (ORDER BY redrawn) AS wer_high"
            ),
        )
    )
