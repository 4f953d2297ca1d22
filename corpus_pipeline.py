"""Pipeline that converts raw documents to token ids in training order.

Each stage takes ``(spark, docs, sf_dir)``, processes the full output of the previous stage, and
derives any statistics it needs from that input. All stages except the last preserve the input
columns, including extra ones, and all return an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from uttermill.cluster import make_scratch_path, limit_arrow_batch_size
from uttermill.llm.curriculum import mix_documents, with_stored_order, word_count
from uttermill.llm.jaccard_join import drop_near_duplicates
from uttermill.llm.labels import held_out
from uttermill.llm.language_id import drop_unidentified, fit_dictionaries
from uttermill.llm.pii import fit_span_classifier, redact_pii
from uttermill.llm.pii_examples import generate_examples
from uttermill.llm.queries import read_table, build_sharpening_schedules
from uttermill.llm.sentence_pieces import encode_pieces, read_model
from uttermill.session import build_session


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no identifiable language, including null text and text with no letters.

    ``lang`` may be null. If there are no labeled rows to train on, all documents are dropped.
    """
    limit_arrow_batch_size(spark)
    return drop_unidentified(docs, fit_dictionaries(docs.where(~held_out())))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate group, and all rows with no words."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` if present. No rows are dropped."""
    model = fit_span_classifier(generate_examples(spark))
    return redact_pii(
        docs, model, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times, in training order. Rows with no words are excluded."""
    return mix_documents(docs, build_sharpening_schedules(docs), word_count())


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, and add the training ``position``.

    Null or empty text produces no tokens.
    """
    limit_arrow_batch_size(spark)
    indexed_df = with_stored_order(docs, "position")
    return encode_pieces(
        indexed_df, read_model(), keep=[c for c in indexed_df.columns if c != "text"]
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("sentence_pieces", encode_texts),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to ``<stage>.parquet``.

    Results go under ``output_dir``, or the shared scratch directory by default. The output paths
    must not already exist.
    """
    output_root = output_dir or make_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}.parquet")
        docs = read_table(spark, output_root, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_dir", help="folder for the result of every stage")
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.output_dir)
