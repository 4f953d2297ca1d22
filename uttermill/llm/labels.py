"""Binary document labels and the holdout split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, which must not be used for training."""
    return F.expr("crc32(binary(string(doc_id))) % 5 = 0")


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one ``doc_id, label`` row per document whose non-null labels are all 0 or all 1."""
    valid_labels = labels.selectExpr("doc_id", "int(label) AS label").where(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("top")
    )
    return label_ranges.where("label = top").drop("top")
