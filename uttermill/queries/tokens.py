"""Subword tokenizer queries: vocabulary training and merging, encoding and decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uttermill.cluster import make_scratch_path, repartition_small_input
from uttermill.operators import batching, scoring, tokenizing
from uttermill.operators.filtering import filter_duration
from uttermill.plans import tokenizers as jobs
from uttermill.queries.duckdb_sql import WORD_TOTALS, with_word_errors
from uttermill.settings import (
    FIRST_TOKEN_IDS,
    FULL_VOCABULARY_SIZE,
    LANGUAGES,
    TRAINING_LIMITS,
    VALIDATION_BATCH_SIZE,
)
from uttermill.sources.tables import read_split, read_table
from uttermill.sources.vocabularies import write_vocabularies


def pretrained_tokenizer(spark: SparkSession, data_dir: str) -> tokenizing.Tokenizer:
    """Build a tokenizer from the stored vocabularies, using the model's token id offsets."""
    vocab_df = read_table(spark, data_dir, "vocab_pieces")
    return tokenizing.Tokenizer(
        tokenizing.combine_vocabularies(vocab_df, FIRST_TOKEN_IDS)
    )


def train_tokenizer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the 256-piece Hindi vocabulary at 99% character coverage."""
    train_df = read_split(spark, data_dir, "train")
    vocab_df = jobs.train_tokenizers(
        train_df, output_dir or make_scratch_path(spark, "tokenizer")
    )
    return vocab_df.select("piece_no", "piece", "kind")


def train_language_tokenizers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a 1,024-piece vocabulary per language, for models trained from scratch."""
    train_df = read_split(spark, data_dir, "train")
    output_dir = output_dir or make_scratch_path(spark, "tokenizers")
    vocab_df = jobs.train_tokenizers(
        train_df, output_dir, LANGUAGES, FULL_VOCABULARY_SIZE
    )
    return vocab_df.select("lang", "piece_no", "piece", "score")


def build_aggregate_tokenizer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stored vocabularies as tokenizer directories and merge them, English first."""
    output_dir = output_dir or make_scratch_path(spark, "aggregate-tokenizer")
    tokenizer_dirs = {lang: f"{output_dir}/{lang}" for lang in LANGUAGES}
    write_vocabularies(read_table(spark, data_dir, "vocab_pieces"), tokenizer_dirs)
    vocab_df = jobs.build_aggregate_tokenizer(spark, tokenizer_dirs, output_dir)
    return vocab_df.selectExpr(
        "global_id", "lang", "int(piece_no) AS piece_no", "piece", "score"
    )


AGGREGATE_VOCABULARY_SQL = """
SELECT (row_number() OVER (ORDER BY lang, piece_no) - 1)::INTEGER AS global_id, lang,
    (row_number() OVER (PARTITION BY lang ORDER BY piece_no) - 1)::INTEGER AS piece_no, piece, score
FROM vocab_pieces WHERE lang IN ('en', 'hi')
"""


def extend_pretrained_tokenizer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add 256 learned Hindi pieces to the English vocabulary, and encode the corpus with both."""
    return jobs.extend_tokenizer(
        read_table(spark, data_dir, "utterances"),
        read_table(spark, data_dir, "vocab_pieces").where(f"lang = '{LANGUAGES[0]}'"),
        output_dir or make_scratch_path(spark, "extended-tokenizer"),
        first_ids=FIRST_TOKEN_IDS,
    )


def tokenize_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each transcript into global token ids using its language's vocabulary."""
    return jobs.tokenize_corpus(
        read_table(spark, data_dir, "utterances"),
        pretrained_tokenizer(spark, data_dir),
        output_dir or make_scratch_path(spark, "tokens"),
    )


def collate_token_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collate validation transcripts into batches of padded token ids with unpadded lengths."""
    tokenizer = pretrained_tokenizer(spark, data_dir)
    df = read_split(spark, data_dir, "valid").where(
        tokenizer.language_problem().isNull()
    )
    batch_df = batching.ordered_batches(df, VALIDATION_BATCH_SIZE, ["dataset"])
    return batching.collate_arrays(
        tokenizer.encode(batch_df), ["dataset", "batch_no"], "token_ids"
    )


def tokenizer_fit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well the pretrained vocabularies fit each corpus."""
    utterances_df = read_table(spark, data_dir, "utterances")
    return tokenizing.tokenizer_fit_report(
        utterances_df, pretrained_tokenizer(spark, data_dir)
    )


def piece_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each piece in the training transcripts, including unused pieces."""
    train_df = read_split(spark, data_dir, "train")
    return tokenizing.piece_usage(train_df, pretrained_tokenizer(spark, data_dir))


def target_lengths_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report target sequence lengths in tokens for each duration bucket."""
    train_df = filter_duration(read_split(spark, data_dir, "train"), TRAINING_LIMITS)
    return tokenizing.target_lengths_by_bucket(
        train_df, pretrained_tokenizer(spark, data_dir)
    )


def detokenize_outputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode predicted token ids to text, first collapsing consecutive repeats in CTC output."""
    decoded_df = jobs.detokenize_outputs(
        read_table(spark, data_dir, "decoder_outputs"),
        pretrained_tokenizer(spark, data_dir),
        output_dir or make_scratch_path(spark, "decoded"),
    )
    return decoded_df.select("model_id", "utt_id", "pred_text", "n_tokens")


_EMITTED_PIECES_SQL = """(
    FROM (
        FROM (
            SELECT model_id, utt_id, decoder, unnest(token_ids) AS id,
                generate_subscripts(token_ids, 1) AS frame
            FROM (SELECT DISTINCT * FROM decoder_outputs)
        ) WHERE id IS NOT NULL
        QUALIFY decoder <> 'ctc'
            OR id IS DISTINCT FROM lag(id) OVER (PARTITION BY model_id, utt_id ORDER BY frame)
    ) JOIN vocab_pieces ON id = piece_no + CASE lang WHEN 'en' THEN 0 WHEN 'hi' THEN 1024 END
)"""
DECODED_OUTPUTS_SQL = f"""
SELECT model_id, utt_id,
    trim(replace(coalesce(string_agg(piece, '' ORDER BY frame), ''), '▁', ' '), ' ') AS pred_text,
    count(piece)::INTEGER AS n_tokens
FROM (SELECT DISTINCT model_id, utt_id FROM decoder_outputs)
LEFT JOIN {_EMITTED_PIECES_SQL} USING (model_id, utt_id) GROUP BY model_id, utt_id
"""


def token_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the language distribution of predicted tokens per model and utterance language."""
    return tokenizing.token_language_mix(
        repartition_small_input(read_table(spark, data_dir, "decoder_outputs")),
        read_table(spark, data_dir, "utterances"),
        pretrained_tokenizer(spark, data_dir),
    )


TOKEN_LANGUAGES_SQL = f"""
SELECT model_id, u.lang, p.lang AS token_lang, count(*) AS tokens,
    count(*) / sum(count(*)) OVER (PARTITION BY model_id, u.lang) AS share
FROM {_EMITTED_PIECES_SQL} p JOIN utterances u USING (utt_id) GROUP BY model_id, u.lang, p.lang
"""


def score_decoder_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw token output and compute the word error rate per model and language."""
    outputs_df = read_table(spark, data_dir, "decoder_outputs")
    decoded_df = pretrained_tokenizer(spark, data_dir).decode(
        repartition_small_input(outputs_df)
    )
    hypotheses_df = decoded_df.select("model_id", "utt_id", "pred_text").distinct()
    pairs_df = scoring.with_transcripts(
        hypotheses_df, read_table(spark, data_dir, "utterances")
    )
    return scoring.error_rates(pairs_df, ["model_id", "lang"], scoring.WORDS)


DECODER_SCORES_SQL = f"""
SELECT model_id, lang, count(*) AS utterances, {WORD_TOTALS}
FROM {with_word_errors(f"(FROM ({DECODED_OUTPUTS_SQL}) JOIN utterances USING (utt_id))")}
GROUP BY model_id, lang
"""
