"""Helpers for reading tables as Python records and comparing results."""

import json
import math
from collections import defaultdict
from functools import cached_property
from pathlib import Path
from types import SimpleNamespace

import duckdb
import numpy as np
import pyarrow.parquet as pq

from uttermill.cluster import create_local_df
from uttermill.sources.tables import SCHEMAS, read_table


def _to_records(table):
    return [SimpleNamespace(**row) for row in table.to_pylist()]


def collect_rows(df):
    return _to_records(df.toArrow())


def read_parquet_rows(path):
    """Read the rows of a Parquet table in file order."""
    files = sorted(Path(path).rglob("*.parquet"))
    return _to_records(pq.read_table(path)) if files else []


def read_json_lines(path):
    return [json.loads(line) for line in Path(path).read_bytes().split(b"\n") if line]


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples or dictionaries; ``schema`` may be a table name."""
    schema = SCHEMAS.get(schema, schema)
    if rows and not isinstance(rows[0], dict):
        column_names = create_local_df(spark, [], schema).columns
        rows = [dict(zip(column_names, row, strict=True)) for row in rows]
    return create_local_df(spark, rows, schema)


def group_by_key(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        key = tuple(getattr(row, column) for column in key_columns)
        groups[key if len(key) > 1 else key[0]].append(row)
    return dict(groups)


def index_by_key(rows, *key_columns):
    """Map each key to its row, asserting that keys are unique."""
    groups = group_by_key(rows, *key_columns)
    assert len(groups) == len(rows)
    return {key: group[0] for key, group in groups.items()}


def is_zero_based_sequence(values):
    values = sorted(values)
    return values == list(range(len(values)))


def is_uncorrelated(x, y):
    return abs(np.corrcoef(x, y)[0, 1]) < 5 / math.sqrt(len(x))


def is_duration_in_range(row, min_duration, max_duration):
    return row.duration is not None and min_duration <= row.duration <= max_duration


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    return (1, float(f"{value:.7g}") if isinstance(value, float) else value)


def _values_match(got, expected):
    if isinstance(got, (list, tuple)):
        return len(got) == len(expected) and all(map(_values_match, got, expected))
    if isinstance(got, float) and expected is not None:
        return math.isclose(got, expected, rel_tol=1e-9, abs_tol=1e-12)
    return got == expected


def assert_rows(result_df, expected):
    """Assert that a DataFrame matches the expected tuples, ignoring row order and float rounding."""
    actual = zip(*(column.to_pylist() for column in result_df.toArrow().columns))
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


class Corpus:
    """A directory of test tables, accessible through Spark, DuckDB or as Python records."""

    def __init__(self, spark, path):
        self.spark = spark
        self.path = str(path)
        self._rows = {}

    def run(self, query, *output_dir):
        return query(self.spark, self.path, *map(str, output_dir))

    def table(self, name):
        return read_table(self.spark, self.path, name)

    def rows(self, name):
        if name not in self._rows:
            self._rows[name] = _to_records(pq.read_table(f"{self.path}/{name}.parquet"))
        return self._rows[name]

    def split(self, name):
        rows = (row for row in self.rows("utterances") if row.split == name)
        return sorted(rows, key=lambda row: row.utt_id)

    def trainable(self, max_duration):
        return [
            row
            for row in self.split("train")
            if is_duration_in_range(row, 0.1, max_duration)
        ]

    @cached_property
    def files(self):
        return {row.audio_filepath: row.wav_bytes for row in self.rows("audio_files")}

    def assert_matches_sql(self, query, sql):
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.read_parquet(f"{self.path}/{name}.parquet").create_view(name)
            expected = connection.sql(sql)
            result_df = self.run(query)
            assert result_df.columns == expected.columns
            assert_rows(result_df, expected.fetchall())
