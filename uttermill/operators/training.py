"""Train the small frame network on Spark.

Clips are processed on the executors; only model-sized aggregates are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uttermill.cluster import collect_bounded
from uttermill.functions.arrow_rows import Record, expand_rows
from uttermill.functions.edits import UNALIGNED, align
from uttermill.functions.wav import Wav
from uttermill.operators.audio import map_clips
from uttermill.operators.inference import Clip
from uttermill.recognisers.frames import BLANK
from uttermill.recognisers.network import (
    INPUT_DIM,
    FrameNetwork,
    compute_frame_features,
)

# Weight for a pitch that always maps to the same symbol, in log odds against all other symbols.
_CERTAINTY = 8.0
# The model has one weight per input and character. Alphabets above this limit fail the job.
_MAX_CHARACTERS = 8_192


def pitch_runs(audio_df: DataFrame) -> DataFrame:
    """Replace the audio with ``pitches``: the argmax feature of each non-silent run of frames."""

    def extract_pitches(wav: Wav) -> Record:
        frame_pitches = compute_frame_features(
            Clip(wav.mono(), wav.sample_rate)
        ).argmax(axis=1)
        return {
            "pitches": [pitch for pitch, _ in groupby(frame_pitches.tolist()) if pitch]
        }

    return map_clips(audio_df, extract_pitches, "pitches array<int>")


def realign(examples: DataFrame, model: FrameNetwork | None) -> FrameNetwork:
    """Run one iteration of Viterbi training on rows of ``pitches``, ``text`` and ``weight``.

    Each clip is decoded with ``model`` and aligned with its transcript. The new model is estimated
    from the pitch-to-character alignment counts. Without a model, a uniform alignment is used.
    """
    pitch_to_symbol = (
        [model.symbols[label] for label in model.weights.argmax(axis=1)]
        if model
        else None
    )

    def align_clip(pitches: list[int], text: str) -> Iterator[Record]:
        if pitch_to_symbol:
            alignment = align([pitch_to_symbol[pitch] for pitch in pitches], list(text))
        else:
            alignment = [
                int((i + 0.5) * len(text) / len(pitches)) for i in range(len(pitches))
            ]
        yield {
            "symbols": [BLANK if i == UNALIGNED else text[i : i + 1] for i in alignment]
        }

    probabilities_df = (
        expand_rows(
            examples,
            align_clip,
            ["pitches", "text"],
            "symbols array<string>",
            drop=["text"],
        )
        .selectExpr("weight", "inline(arrays_zip(pitches, symbols)) AS (pitch, symbol)")
        .groupBy("pitch", "symbol")
        .agg(F.expr("sum(weight) AS n"))
        .selectExpr(
            "pitch", "symbol", "n / double(sum(n) OVER (PARTITION BY pitch)) AS share"
        )
    )
    rows = collect_bounded(probabilities_df, "weights", INPUT_DIM * _MAX_CHARACTERS)
    symbols = sorted({BLANK, *(row.symbol for row in rows)})
    weights = np.zeros((INPUT_DIM, len(symbols)))
    weights[0, 0] = _CERTAINTY
    for row in rows:
        weights[row.pitch, symbols.index(row.symbol)] = _CERTAINTY * row.share
    return FrameNetwork("".join(symbols), weights)
