"""Readers and writers for manifests, audio files, tar shards, vocabularies and tables."""
