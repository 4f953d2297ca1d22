"""A recogniser for audio that encodes each character as a fixed-frequency tone."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import lru_cache, partial

import numpy as np
from pyspark.sql import DataFrame

from uttermill.cluster import collect_bounded
from uttermill.operators.inference import Clip, ModelLoader
from uttermill.recognisers.frames import BLANK, ctc_greedy_decode, split_into_frames

# Treat magnitudes within this tolerance as tied, to allow for floating-point error.
_TIE_TOLERANCE = 1e-9


class ToneRecogniser:
    """Label each frame with its strongest tone's symbol, breaking ties by lowest frequency."""

    def __init__(self, symbols: Mapping[float, str]) -> None:
        self._pitches = tuple(sorted(symbols))
        self._symbols = [symbols[pitch] for pitch in self._pitches]

    def __call__(self, clips: Sequence[Clip]) -> list[str]:
        return [self._hear(clip) for clip in clips]

    def _hear(self, clip: Clip) -> str:
        frames, speech_mask = split_into_frames(clip)
        if not speech_mask.any() or not self._pitches:
            return ""
        cosines, sines = _fourier_basis(
            self._pitches, frames.shape[1], clip.sample_rate
        )
        magnitude = np.hypot(frames @ cosines, frames @ sines)
        labels = (
            magnitude >= magnitude.max(axis=1, keepdims=True) - _TIE_TOLERANCE
        ).argmax(axis=1)
        return ctc_greedy_decode(
            self._symbols[k] if is_speech else BLANK
            for k, is_speech in zip(labels, speech_mask)
        )


@lru_cache(maxsize=16)
def _fourier_basis(
    pitches: tuple[float, ...], size: int, rate: int
) -> tuple[np.ndarray, ...]:
    angles = 2 * np.pi * (np.outer(np.arange(size), pitches) % rate) / rate
    return np.cos(angles), np.sin(angles)


def make_tone_model_loader(weights_df: DataFrame) -> ModelLoader:
    """Return a loader that builds a ``ToneRecogniser`` from a table of ``freq_hz, symbol``."""
    pitch_rows = collect_bounded(weights_df.select("freq_hz", "symbol"), "pitches")
    return partial(ToneRecogniser, dict(pitch_rows))
