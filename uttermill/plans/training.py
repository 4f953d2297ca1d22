"""A resumable job that trains the small frame recogniser, with a checkpoint per iteration.

It runs on CPUs to check that a corpus's audio and transcripts match before GPU time is spent on it.
Large models are trained elsewhere, from the exported feeds.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uttermill.operators import training
from uttermill.operators.audio import select_referenced_audio
from uttermill.operators.filtering import filter_duration
from uttermill.operators.joins import join_null_safe
from uttermill.recognisers.network import FrameNetwork
from uttermill.settings import TRAINING_LIMITS, DurationLimits, require_positive
from uttermill.sources.outputs import JobFolder


def train_small_recogniser(
    manifest: DataFrame,
    audio: DataFrame | None,
    output_dir: str,
    iterations: int = 3,
    limits: DurationLimits = TRAINING_LIMITS,
    resume: bool = True,
) -> str:
    """Train a network from audio and transcripts alone, and return the final checkpoint path.

    Audio is read once; the iterations use the much smaller ``examples`` table. The weights of all
    rows referencing a file sum to one, so a frequently repeated clip cannot dominate training.
    """
    require_positive(iterations=iterations)
    folder = JobFolder(manifest.sparkSession, output_dir, resume, dict(limits=limits))
    rows = filter_duration(manifest, limits).where("text IS NOT NULL")
    rows = rows.select("audio_filepath", "text")

    def build_examples() -> DataFrame:
        pitch_runs = training.pitch_runs(select_referenced_audio(rows, audio)).where(
            "problem IS NULL"
        )
        # Use decimal weights so that sums do not depend on aggregation order.
        weight = F.expr("CAST(1 / count(*) AS decimal(18, 15)) AS weight")
        files = pitch_runs.join(
            rows.groupBy("audio_filepath").agg(weight), "audio_filepath"
        )
        return join_null_safe(rows, files, ["audio_filepath"]).select(
            "pitches", "text", "weight"
        )

    def run_iteration(prev_path: str | None, path: str) -> str:
        training.realign(
            examples, FrameNetwork.load(prev_path) if prev_path else None
        ).save(path)
        return path

    examples = folder.table("examples", build_examples)
    checkpoint_path = None
    for iteration in range(1, iterations + 1):
        name = f"model_{iteration}.npz"
        checkpoint_path = folder.stage(
            name, partial(run_iteration, checkpoint_path, folder.path(name))
        )
    return checkpoint_path
