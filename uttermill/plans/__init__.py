"""Batch jobs that take input DataFrames and write their results to an output directory."""
