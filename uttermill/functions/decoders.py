"""Optional decoding of source clips that are not WAV files, such as FLAC, Ogg or MP3."""

from __future__ import annotations

import io
from collections.abc import Callable

import numpy as np

from uttermill.functions.wav import UnreadableAudioError, Wav, encode_pcm16, parse_wav

# Decodes bytes to (samples, sample rate), with samples shaped (frames, channels) and within ±1.
# Raises UnreadableAudioError on failure.
Decoder = Callable[[bytes], tuple[np.ndarray, int]]


def decode_with_soundfile(content: bytes) -> tuple[np.ndarray, int]:
    """Decode any format libsndfile supports. Requires ``soundfile`` on the executors."""
    import soundfile

    try:
        return soundfile.read(io.BytesIO(content), always_2d=True)
    except soundfile.SoundFileError as error:
        raise UnreadableAudioError("unsupported_coding") from error


def parse_clip(content: bytes | None, decoder: Decoder | None = None) -> Wav:
    """Parse a WAV file, falling back to ``decoder`` for other formats. Corrupt WAVs still raise."""
    try:
        return parse_wav(content)
    except UnreadableAudioError as error:
        if decoder is None or str(error) not in ("not_wav", "unsupported_coding"):
            raise
    return parse_wav(encode_pcm16(*decoder(content)))
