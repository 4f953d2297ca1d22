"""Shared utilities for frame-level recognisers: audio framing and CTC decoding."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import groupby

import numpy as np

from uttermill.operators.inference import Clip

FRAMES_PER_SECOND = 25
SILENCE_RMS = 0.01
BLANK = ""


def split_into_frames(clip: Clip) -> tuple[np.ndarray, np.ndarray]:
    """Return non-overlapping frames and an RMS-based speech mask, dropping any partial frame."""
    frame_size = clip.sample_rate // FRAMES_PER_SECOND
    num_frames = len(clip.samples) // frame_size if frame_size else 0
    frames = clip.samples[: num_frames * frame_size].reshape(
        num_frames, max(frame_size, 1)
    )
    return frames, np.sqrt(np.square(frames).mean(axis=1)) >= SILENCE_RMS


def ctc_greedy_decode(symbols: Iterable[str]) -> str:
    """Collapse consecutive repeated symbols and concatenate them. Blanks are empty strings."""
    return "".join(symbol for symbol, _ in groupby(symbols))
