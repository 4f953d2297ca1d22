"""Lightweight speech recognisers that run on CPU executors in the transcription jobs."""
