"""A single-layer network mapping frame spectra to characters, small enough to train on CPUs."""

from __future__ import annotations

import io
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from uttermill.operators.inference import Clip
from uttermill.recognisers.frames import (
    BLANK,
    FRAMES_PER_SECOND,
    ctc_greedy_decode,
    split_into_frames,
)
from uttermill.settings import SAMPLE_RATE
from uttermill.sources import storage, task_files

# Feature k is the fraction of a frame's energy at k * 25 Hz, except feature 0, which marks silence.
# The features cover all frequencies up to the Nyquist frequency of the model's sample rate.
INPUT_DIM = SAMPLE_RATE // FRAMES_PER_SECOND // 2 + 1


def compute_frame_features(clip: Clip) -> np.ndarray:
    """Return a (frames, INPUT_DIM) matrix whose rows sum to 1 at any gain or sample rate."""
    frames, speech_mask = split_into_frames(clip)
    features = np.zeros((len(frames), INPUT_DIM))
    # Square the power spectrum to emphasise spectral peaks over broadband noise.
    squared_power = np.abs(np.fft.rfft(frames[speech_mask])[:, 1:INPUT_DIM]) ** 4
    features[speech_mask, 1 : 1 + squared_power.shape[1]] = squared_power
    features[:, 0] = 1e-9
    return features / features.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class FrameNetwork:
    """A linear frame classifier with greedy CTC decoding.

    ``weights`` has one row per input feature and one column per symbol, with the blank first.
    """

    characters: str
    weights: np.ndarray

    @property
    def symbols(self) -> list[str]:
        return [BLANK, *self.characters]

    def __call__(self, clips: Sequence[Clip]) -> list[str]:
        symbols = self.symbols
        labels = (
            (compute_frame_features(clip) @ self.weights).argmax(axis=1)
            for clip in clips
        )
        return [
            ctc_greedy_decode(symbols[label] for label in clip_labels)
            for clip_labels in labels
        ]

    def save(self, path: str) -> None:
        buffer = io.BytesIO()
        code_points = np.array(
            [ord(character) for character in self.characters], dtype=np.int32
        )
        np.savez(buffer, code_points=code_points, weights=self.weights)
        storage.write_bytes(path, buffer.getvalue())

    @classmethod
    def load(cls, path: str) -> FrameNetwork:
        with np.load(io.BytesIO(task_files.read_bytes(path))) as checkpoint:
            return cls(
                "".join(map(chr, checkpoint["code_points"])), checkpoint["weights"]
            )
