"""Read and write WAV files. The stdlib ``wave`` accepts truncated files and lacks float support."""

from __future__ import annotations

import io
import struct
import wave
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each RIFF format tag to its encoding and supported bit depths.
_SAMPLE_FORMATS = {1: ("pcm", (8, 16, 24, 32)), 3: ("float", (32, 64))}
_EXTENSIBLE_TAG = 0xFFFE


class UnreadableAudioError(ValueError):
    """The bytes are not a complete PCM or float WAV. The message is a short reason code."""


@dataclass(frozen=True)
class Wav:
    """A parsed WAV file whose samples are not decoded yet."""

    coding: str
    bits: int
    sample_rate: int
    channels: int
    frames: int
    data: memoryview

    def samples(self) -> np.ndarray:
        """Decode the samples to a (frames, channels) array, with full scale mapped to ±1."""
        count = self.frames * self.channels
        width = self.bits // 8
        if self.coding == "float":
            values = np.frombuffer(self.data, f"<f{width}", count).astype(np.float64)
            values = np.nan_to_num(values, posinf=1.0, neginf=-1.0)
        elif width == 1:
            values = np.frombuffer(self.data, np.uint8, count) / 128.0 - 1.0
        elif width == 3:
            padded = np.zeros((count, 4), np.uint8)
            padded[:, 1:] = np.frombuffer(self.data, np.uint8, count * 3).reshape(
                count, 3
            )
            values = padded.view("<i4") / 2.0**31
        else:
            values = np.frombuffer(self.data, f"<i{width}", count) / 2.0 ** (
                self.bits - 1
            )
        return values.reshape(self.frames, self.channels)

    def mono(self) -> np.ndarray:
        """Downmix to mono by averaging the channels."""
        samples = self.samples()
        return samples[:, 0] if self.channels == 1 else samples.mean(axis=1)

    def as_pcm16(self) -> bytes:
        """Encode the clip as a 16-bit PCM WAV with the same sample rate and channels."""
        if (self.coding, self.bits) == ("pcm", 16):
            complete_frames = self.data[: self.frames * self.channels * 2]
            return _build_pcm16_wav(complete_frames, self.sample_rate, self.channels)
        return encode_pcm16(self.samples(), self.sample_rate)


def truncate_to_header(wav_col: str) -> Column:
    """Truncate WAV bytes to the standard 44-byte header. Other layouts are left unchanged."""
    has_standard_header = (
        f"substring({wav_col}, 13, 8) = concat(binary('fmt '), X'10000000') "
        f"AND substring({wav_col}, 37, 4) = binary('data')"
    )
    return F.expr(f"IF({has_standard_header}, substring({wav_col}, 1, 44), {wav_col})")


def parse_wav(content: bytes | None, file_size: int | None = None) -> Wav:
    """Validate a WAV file and locate its samples, or raise :class:`UnreadableAudioError`.

    If ``file_size`` is given, only the headers are needed to validate the file and read its format.
    """
    if not content:
        raise UnreadableAudioError("no_audio")
    if content[:4] != b"RIFF" or content[8:12] != b"WAVE":
        raise UnreadableAudioError("not_wav")
    fmt_chunk, _ = _find_chunk(content, b"fmt ", len(content))
    data, data_size = _find_chunk(content, b"data", file_size or len(content))
    if len(fmt_chunk) < 16:
        raise UnreadableAudioError("bad_format")
    tag, channels, rate, _, _, bits = struct.unpack_from("<HHiIHH", fmt_chunk)
    if tag == _EXTENSIBLE_TAG:
        tag = int.from_bytes(fmt_chunk[24:26], "little")
    coding, bit_depths = _SAMPLE_FORMATS.get(tag, ("", ()))
    if bits not in bit_depths:
        raise UnreadableAudioError("unsupported_coding")
    if not 0 < channels < 2**15 or not 0 < rate * channels < 2**31:
        raise UnreadableAudioError("bad_format")
    return Wav(coding, bits, rate, channels, data_size // (channels * bits // 8), data)


def _find_chunk(
    content: bytes, target_id: bytes, file_size: int
) -> tuple[memoryview, int]:
    offset = 20
    while offset <= len(content):
        chunk_id, size = struct.unpack_from("<4sI", content, offset - 8)
        if chunk_id == target_id and offset + size <= file_size:
            return memoryview(content)[offset : offset + size], size
        offset += size + size % 2 + 8
    raise UnreadableAudioError("cut_off")


def encode_pcm16(samples: np.ndarray, sample_rate: int) -> bytes:
    """Encode mono or (frames, channels) samples as a 16-bit PCM WAV, clipping to ±1."""
    pcm = np.minimum(np.rint(np.clip(samples, -1.0, 1.0) * 32768.0), 32767).astype(
        "<i2"
    )
    return _build_pcm16_wav(
        pcm.tobytes(), sample_rate, 1 if pcm.ndim == 1 else pcm.shape[1]
    )


def _build_pcm16_wav(
    data: bytes | memoryview, sample_rate: int, channels: int
) -> bytes:
    buffer = io.BytesIO()
    with wave.open(buffer, "wb") as writer:
        writer.setparams((channels, 2, sample_rate, 0, "NONE", ""))
        writer.writeframes(bytes(data))
    return buffer.getvalue()
