"""Batch inference with a user-supplied speech recogniser.

A *recogniser* is any callable that maps a list of :class:`Clip` to one transcript per clip. Jobs
take a *loader*, a picklable zero-argument function that returns a recogniser, and call it once per
task, so weights are loaded on the executors and never serialised into the query plan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from uttermill.functions.arrow_rows import map_batches
from uttermill.functions.wav import UnreadableAudioError, parse_wav
from uttermill.settings import TRANSCRIPTION_BATCH_SIZE, require_positive

# Number of model batches buffered at a time for sorting clips by duration.
_BATCHES_PER_WINDOW = 4


class Clip(NamedTuple):
    """Mono samples with full scale mapped to [-1, 1], at the file's native sample rate."""

    samples: np.ndarray
    sample_rate: int


Recogniser = Callable[[Sequence[Clip]], Sequence[str]]
ModelLoader = Callable[[], Recogniser]


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``size`` rows without copying. The last may be smaller."""
    buffer, remaining = [], size
    for batch in batches:
        while len(batch) >= remaining:
            yield pa.Table.from_batches([*buffer, batch[:remaining]])
            batch = batch[remaining:]
            buffer = []
            remaining = size
        if len(batch):
            buffer.append(batch)
            remaining -= len(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def transcribe(
    df: DataFrame, load_model: ModelLoader, batch_size: int = TRANSCRIPTION_BATCH_SIZE
) -> DataFrame:
    """Replace ``wav_bytes`` with ``pred_text``, flagging unreadable audio in ``problem``.

    The model receives at most ``batch_size`` clips per call. Each task buffers only a few batches
    and sorts their clips by duration, which reduces padding without a shuffle.
    """
    require_positive(batch_size=batch_size)

    def transcribe_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        get_model = cache(load_model)
        for window in _rebatch(batches, _BATCHES_PER_WINDOW * batch_size):
            transcripts, problems, wavs = [None] * len(window), [None] * len(window), {}
            for index, wav_bytes in enumerate(window.column("wav_bytes")):
                try:
                    wavs[index] = parse_wav(wav_bytes.as_py())
                except UnreadableAudioError as error:
                    problems[index] = str(error)
            sorted_indices = sorted(
                wavs, key=lambda i: wavs[i].frames / wavs[i].sample_rate
            )
            for start in range(0, len(sorted_indices), batch_size):
                indices = sorted_indices[start : start + batch_size]
                preds = get_model()(
                    [Clip(wavs[i].mono(), wavs[i].sample_rate) for i in indices]
                )
                for index, text in zip(indices, preds, strict=True):
                    transcripts[index] = text
            yield from (
                window.append_column("pred_text", pa.array(transcripts, pa.string()))
                .append_column("problem", pa.array(problems, pa.string()))
                .drop_columns("wav_bytes")
                .to_batches()
            )

    schema = StructType([field for field in df.schema if field.name != "wav_bytes"])
    return map_batches(
        df,
        transcribe_partition,
        schema.add("pred_text", "string").add("problem", "string"),
    )
