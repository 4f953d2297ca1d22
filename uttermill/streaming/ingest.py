"""Ingest source clips as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from uttermill.functions.decoders import Decoder
from uttermill.operators.routing import (
    MANIFEST_KEYS,
    resolve_ingest_targets,
    route_clips,
)
from uttermill.sources.audio_files import write_audio_files
from uttermill.streaming.base import StreamJob

_ROW_SCHEMA = (
    "dataset string, split string, lang string, clip_id bigint, audio_filepath string, "
    "duration double, text string, problem string, outcome string"
)


class ClipIngest(StreamJob):
    """Writes a 16-bit WAV and a JSON line per clip, partitioned by dataset, split and language.

    Files are named by clip ID because sequential numbering would depend on arrival order.
    Replaying a micro-batch is idempotent: it rewrites the same files and commits its lines once.
    ``decoder`` adds support for formats other than WAV.
    """

    def __init__(
        self, registry_df: DataFrame, output_dir: str, decoder: Decoder | None = None
    ) -> None:
        super().__init__(registry_df.sparkSession, output_dir)
        self._targets = resolve_ingest_targets(registry_df, f"{self.root}/audio")
        self._decoder = decoder

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        path_expr = "format_string('%s/%06d.wav', audio_dir, clip_id) AS audio_filepath"
        routed_df = route_clips(stream_df, self._targets)
        written_df = write_audio_files(
            routed_df.selectExpr(
                *MANIFEST_KEYS, "clip_id", "text", "wav_bytes", path_expr
            ),
            self._decoder,
        )
        partition_columns = {
            "outcome": F.expr("IF(problem IS NULL, 'manifest', 'quarantine')"),
            **{f"{key}_dir": F.url_encode(key) for key in MANIFEST_KEYS},
        }
        output_df = written_df.selectExpr(
            "IF(problem IS NULL, audio_filepath, NULL) AS audio_filepath",
            *("duration", "text", "lang", "dataset", "split", "clip_id", "problem"),
        )
        sink = self._append_to(
            "rows",
            output_df.withColumns(partition_columns),
            list(partition_columns),
            "json",
        )
        return sink.option("ignoreNullFields", False)

    def _rows(self, outcome: str) -> DataFrame:
        return self._read("rows", _ROW_SCHEMA, "json").where(
            F.col("outcome") == outcome
        )

    def manifest(self) -> DataFrame:
        columns = [*MANIFEST_KEYS, "clip_id", "audio_filepath", "duration", "text"]
        return self._rows("manifest").select(*columns)

    def quarantine(self) -> DataFrame:
        return self._rows("quarantine").select(*MANIFEST_KEYS, "clip_id", "problem")
