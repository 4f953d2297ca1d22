"""Signal processing for one clip: resampling, log-mel spectrograms and band normalisation."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from uttermill.settings import SAMPLE_RATE, require_positive

_LOG_EPSILON = 2.0**-24
_STD_EPSILON = 1e-5
_FRAMES_PER_BLOCK = 128
# Slaney's mel scale is linear up to 1 kHz, which is mel 15, and logarithmic above.
_KNEE_HZ = 1000.0
_KNEE_MEL = 15.0
_LOG_STEP = math.log(6.4) / 27


@dataclass(frozen=True)
class MelSettings:
    """Log-mel feature settings, with lengths in samples. Defaults to 25 ms windows every 10 ms.

    A Hann window is applied to each frame. ``precision`` is the NumPy dtype used for computation;
    ``float32`` is twice as fast and accurate enough for training.
    """

    bands: int = 128
    sample_rate: int = SAMPLE_RATE
    window: int = 400
    hop: int = 160
    fft_size: int = 512
    dither: float = 0.0
    normalize: bool = False
    precision: str = "float64"

    def __post_init__(self) -> None:
        require_positive(bands=self.bands, window=self.window, hop=self.hop)
        if self.fft_size < self.window:
            raise ValueError("fft_size must be at least the window length")


def resample(signal: np.ndarray, source_rate: int, target_rate: int) -> np.ndarray:
    """Resample in the frequency domain, returning ``ceil(n * target / source)`` samples.

    To prevent aliasing, a low-pass filter rolls off from 45% of the lower sample rate to zero gain
    at 50%.
    """
    if source_rate == target_rate or not len(signal):
        return signal
    min_rate = min(source_rate, target_rate)
    rate_gcd = math.gcd(source_rate, target_rate)
    up = target_rate // rate_gcd
    down = source_rate // rate_gcd
    # Zero-pad the clip so that filter ringing does not wrap around to the other end.
    padding = 128 * source_rate // min_rate
    periods = _next_fast_fft_length(math.ceil((len(signal) + padding) / down))
    spectrum = np.fft.rfft(signal, periods * down, norm="ortho")[
        : periods * min(up, down) // 2 + 1
    ]
    spectrum *= math.sqrt(up / down)
    transition_band = spectrum[len(spectrum) * 9 // 10 :]
    transition_band *= np.cos(np.linspace(0, np.pi / 2, len(transition_band))) ** 2
    return np.fft.irfft(spectrum, periods * up, norm="ortho")[
        : -(-len(signal) * up // down)
    ]


def _next_fast_fft_length(min_length: int) -> int:
    """Return a length of at least ``min_length`` whose prime factors are all below 8."""
    step = 1 << max(min_length.bit_length() - 3, 0)
    return math.ceil(min_length / step) * step


@lru_cache(maxsize=8)
def mel_filters(settings: MelSettings) -> np.ndarray:
    """Build equal-area triangular Slaney filters up to Nyquist, shaped (FFT bins, bands)."""
    nyquist_hz = settings.sample_rate / 2
    max_mel = _KNEE_MEL + math.log(nyquist_hz / _KNEE_HZ) / _LOG_STEP
    mels = np.linspace(0.0, max_mel, settings.bands + 2)
    edges_hz = _KNEE_HZ * np.where(
        mels < _KNEE_MEL, mels / _KNEE_MEL, np.exp(_LOG_STEP * (mels - _KNEE_MEL))
    )
    low = edges_hz[:-2]
    peak = edges_hz[1:-1]
    high = edges_hz[2:]
    bin_hz = np.fft.rfftfreq(settings.fft_size, 1 / settings.sample_rate)[:, None]
    slopes = np.minimum((bin_hz - low) / (peak - low), (high - bin_hz) / (high - peak))
    return (np.maximum(slopes, 0.0) * (2.0 / (high - low))).astype(settings.precision)


def log_mel(signal: np.ndarray, settings: MelSettings) -> np.ndarray:
    """Compute a log-mel spectrogram with centred frames, shaped ``(n // hop + 1, bands)``."""
    left_pad = settings.window // 2
    padded = np.pad(signal, (left_pad, settings.window - left_pad))
    frames = sliding_window_view(padded, settings.window)[:: settings.hop]
    window = np.hanning(settings.window).astype(settings.precision)
    filters = mel_filters(settings)
    energy = np.empty((len(frames), settings.bands), settings.precision)
    # NumPy's FFT is fastest with pre-padded input and normalisation enabled.
    buffer = np.zeros((_FRAMES_PER_BLOCK, settings.fft_size), settings.precision)
    for start in range(0, len(frames), _FRAMES_PER_BLOCK):
        block = frames[start : start + _FRAMES_PER_BLOCK]
        np.multiply(block, window, out=buffer[: len(block), : settings.window])
        spectrum = np.fft.rfft(buffer[: len(block)], norm="ortho")
        energy[start : start + len(block)] = (
            spectrum.real**2 + spectrum.imag**2
        ) @ filters
    return np.log(energy * settings.fft_size + _LOG_EPSILON, out=energy)


def normalize_bands(features: np.ndarray) -> np.ndarray:
    """Normalise each band to zero mean and unit variance. A constant band becomes exact zeros."""
    centred = features - features[0]
    centred -= centred.mean(axis=0)
    variance = np.einsum("fb,fb->b", centred, centred) / max(len(features) - 1, 1)
    centred /= np.sqrt(variance) + _STD_EPSILON
    return centred
