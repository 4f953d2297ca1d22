"""Spark jobs that prepare, batch and evaluate multilingual speech-recognition corpora."""

__version__ = "0.1.0"
