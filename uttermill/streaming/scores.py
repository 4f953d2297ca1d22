"""Incrementally update each model checkpoint's word error rate as predictions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from uttermill.operators.joins import semi_join
from uttermill.operators.scoring import (
    PREDICTION_KEYS,
    WORDS,
    get_latest_predictions,
    score_rows,
    with_transcripts,
)
from uttermill.sources.changelog import ChangeLog
from uttermill.streaming.base import StreamJob

_SUM_COLUMNS = ("utterances", "word_errors", "ref_words")
_PAIR_SCHEMA = (
    "model_id bigint, utt_id bigint, written_at timestamp_ntz, word_errors int, ref_words int, "
    "replaced_errors int"
)
_SCORE_SCHEMA = ", ".join(f"{name} bigint" for name in ("model_id", *_SUM_COLUMNS))


class CheckpointScores(StreamJob):
    """Updates a stored score table after each micro-batch of predictions.

    Only hypotheses that are newer than the stored ones are scored, and the resulting deltas are
    added to each model's totals. Late rows are never dropped, and never replace newer ones.
    """

    def __init__(self, utterances: DataFrame, output_dir: str) -> None:
        super().__init__(utterances.sparkSession, output_dir)
        self._transcripts = utterances.select("utt_id", "text")
        self._pairs = ChangeLog(
            self.spark, f"{self.root}/pairs", _PAIR_SCHEMA, PREDICTION_KEYS
        )
        self._scores = ChangeLog(
            self.spark, f"{self.root}/scores", _SCORE_SCHEMA, ["model_id"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.apply_delivery)

    def apply_delivery(self, predictions: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch into the tables. Idempotent for a given ``batch_id``."""
        batch_keys = predictions.select(*PREDICTION_KEYS)
        stored_pairs = self._pairs.current(
            matching=batch_keys, before=batch_id
        ).selectExpr(
            *PREDICTION_KEYS,
            "written_at AS replaced_at",
            "word_errors AS replaced_errors",
        )
        updates = (
            get_latest_predictions(predictions)
            .join(stored_pairs, PREDICTION_KEYS, "left")
            .where("replaced_at IS NULL OR written_at > replaced_at")
        )
        transcripts = semi_join(self._transcripts, batch_keys.select("utt_id"))
        scored = score_rows(with_transcripts(updates, transcripts), WORDS)
        deltas = self._pairs.append(scored, batch_id).selectExpr(
            "model_id",
            "IF(replaced_errors IS NULL, 1, 0) AS utterances",
            "word_errors - nvl(replaced_errors, 0) AS word_errors",
            "IF(replaced_errors IS NULL, ref_words, 0) AS ref_words",
        )
        totals = (
            self._scores.current(before=batch_id)
            .unionByName(deltas)
            .groupBy("model_id")
            .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        )
        self._scores.append(totals, batch_id)

    def scores(self) -> DataFrame:
        return self._scores.current().selectExpr("*", WORDS.rate_sql())
