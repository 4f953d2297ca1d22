"""Inference, evaluation and training for speech recognisers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from uttermill.cluster import make_scratch_path
from uttermill.plans import evaluation, training
from uttermill.recognisers.network import FrameNetwork
from uttermill.recognisers.tones import make_tone_model_loader
from uttermill.sources.tables import read_split, read_table


def transcribe_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the stored recogniser on every manifest row that has an audio file."""
    predictions = evaluation.transcribe_corpus(
        read_table(spark, data_dir, "utterances"),
        read_table(spark, data_dir, "audio_files"),
        make_tone_model_loader(read_table(spark, data_dir, "tone_model")),
        output_dir or make_scratch_path(spark, "transcribed"),
    )
    return predictions.select("utt_id", "text", "pred_text")


def evaluate_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transcribe the validation sets with the stored recogniser and report its error rates."""
    return evaluation.evaluate_model(
        read_split(spark, data_dir, "valid"),
        read_table(spark, data_dir, "audio_files"),
        make_tone_model_loader(read_table(spark, data_dir, "tone_model")),
        output_dir or make_scratch_path(spark, "evaluation"),
    ).scores


def train_small_recogniser(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a small recogniser on the training clips and transcribe the validation clips."""
    output_dir = output_dir or make_scratch_path(spark, "recogniser")
    audio = read_table(spark, data_dir, "audio_files")
    train, validation = (
        read_split(spark, data_dir, split) for split in ("train", "valid")
    )
    model_path = training.train_small_recogniser(train, audio, f"{output_dir}/training")
    load_model = partial(FrameNetwork.load, model_path)
    result = evaluation.evaluate_model(
        validation, audio, load_model, f"{output_dir}/validation"
    )
    return result.predictions.select("utt_id", "text", "pred_text")
