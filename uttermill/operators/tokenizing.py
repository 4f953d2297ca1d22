"""Combine per-language vocabularies into one id space, and encode and decode text with it."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uttermill.cluster import (
    collect_bounded,
    distribute_package,
    repartition_small_input,
)
from uttermill.functions.numeric import count_edges_below
from uttermill.functions.subwords import Vocabulary
from uttermill.functions.text import WORD_START, word_count
from uttermill.operators.profiling import explode_items
from uttermill.operators.scoring import with_transcripts
from uttermill.settings import LANGUAGES, MAIN_BUCKETS, validate_bucket_edges

NO_TOKENIZER = "no_tokenizer_for_language"


def _collection_literal(value: object, schema: str) -> Column:
    """Build a single array or map literal that Spark constant-folds before execution."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def combine_vocabularies(
    pieces: DataFrame, languages: Sequence[str] | Mapping[str, int] = LANGUAGES
) -> DataFrame:
    """Filter the pieces to ``languages`` and assign each a ``global_id``.

    Languages get consecutive id ranges in the given order. Pass a mapping to set each language's
    offset explicitly, for example to match a trained model's output layer.
    """
    if not isinstance(languages, Mapping):
        sizes = dict(collect_bounded(pieces.groupBy("lang").count(), "languages"))
        offsets = accumulate((sizes.get(lang, 0) for lang in languages), initial=0)
        languages = dict(zip(languages, offsets))
    first_id = _collection_literal(dict(languages), "map<string, int>")[F.col("lang")]
    return (
        pieces.withColumn("first_id", first_id)
        .where("first_id IS NOT NULL")
        .selectExpr("int(first_id + piece_no) AS global_id", *pieces.columns)
    )


class Tokenizer:
    """A tokenizer backed by a combined vocabulary.

    The vocabulary is small enough to serialize with every task, which avoids a shuffle.
    """

    def __init__(self, vocabulary_df: DataFrame) -> None:
        self.table = vocabulary_df
        rows = sorted(
            collect_bounded(vocabulary_df, "pieces"), key=lambda row: row.global_id
        )
        self.pieces = {row.global_id: row.piece for row in rows}
        self.vocabularies = {
            lang: Vocabulary(
                [(r.global_id, r.piece, r.score) for r in rows if r.lang == lang]
            )
            for lang in {row.lang for row in rows}
        }

    def language_problem(self) -> Column:
        """Return a column that is ``NO_TOKENIZER`` if ``lang`` has no vocabulary, else null."""
        is_supported = F.col("lang").isin(sorted(self.vocabularies))
        return F.when(is_supported, F.lit(None)).otherwise(F.lit(NO_TOKENIZER))

    def encode(
        self, df: DataFrame, start_and_end: tuple[int, int] | None = None
    ) -> DataFrame:
        """Filter to supported languages, and add ``token_ids`` and ``unknown_tokens``.

        ``start_and_end`` gives the BOS and EOS ids to add to each text, for models that use them.
        """
        distribute_package(df.sparkSession)
        vocabularies = self.vocabularies

        @F.arrow_udf("array<int>")
        def encode_batches(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            encoders = {
                lang: vocabulary.encoder() for lang, vocabulary in vocabularies.items()
            }
            for langs, texts in batches:
                rows = zip(langs.to_pylist(), texts.to_pylist())
                yield pa.array(
                    [encoders[lang](text) for lang, text in rows], pa.list_(pa.int32())
                )

        unknown_ids = {
            lang: vocabulary.unknown_id for lang, vocabulary in vocabularies.items()
        }
        new_cols = {
            "token_ids": encode_batches("lang", "text"),
            "unknown_id": _collection_literal(unknown_ids, "map<string, int>")[
                F.col("lang")
            ],
        }
        encoded_df = (
            df.where(F.col("lang").isin(sorted(vocabularies)))
            .withColumns(new_cols)
            .selectExpr(
                "* EXCEPT (unknown_id)",
                "size(token_ids) - size(array_remove(token_ids, unknown_id)) AS unknown_tokens",
            )
        )
        if start_and_end is None:
            return encoded_df
        bos, eos = (F.lit([token]) for token in start_and_end)
        return encoded_df.withColumn("token_ids", F.concat(bos, "token_ids", eos))

    @staticmethod
    def emitted_ids(outputs: DataFrame) -> DataFrame:
        """Add ``emitted_ids``: ``token_ids`` with nulls removed and CTC repeats collapsed.

        When ``decoder`` is ``ctc`` there is one id per frame, so a run of equal ids is one token.
        """
        is_new_token_sql = "decoder != 'ctc' OR NOT id <=> get(_ids, at - 1)"
        compacted_df = outputs.selectExpr(
            "*", "array_compact(nvl(token_ids, array())) AS _ids"
        )
        return compacted_df.selectExpr(
            "* EXCEPT (_ids)",
            f"filter(_ids, (id, at) -> {is_new_token_sql}) AS emitted_ids",
        )

    def decode(self, outputs: DataFrame) -> DataFrame:
        """Replace ``token_ids`` with ``pred_text``, ``n_tokens``, ``null_ids`` and ``stray_ids``.

        Ids missing from the vocabulary are dropped. Out-of-range ids are counted in ``stray_ids``,
        except for the blank id, which follows the last piece.
        """
        blank_id = max(self.pieces, default=-1) + 1
        lookup = _collection_literal(
            [self.pieces.get(index) for index in range(blank_id)], "array<string>"
        )
        pieces = F.array_compact(
            F.transform("emitted_ids", lambda token: F.get(lookup, token))
        )

        def count_ids_sql(predicate: str) -> str:
            return f"nvl(array_size(filter(token_ids, id -> {predicate})), 0)"

        return (
            self.emitted_ids(outputs)
            .withColumn("_pieces", pieces)
            .selectExpr(
                "* EXCEPT (token_ids, emitted_ids, _pieces)",
                f"btrim(replace(array_join(_pieces, ''), '{WORD_START}', ' '), ' ') AS pred_text",
                "size(_pieces) AS n_tokens",
                f"{count_ids_sql('id IS NULL')} AS null_ids",
                f"{count_ids_sql(f'id < 0 OR id > {blank_id}')} AS stray_ids",
            )
        )


def tokenizer_fit_report(
    df: DataFrame,
    tokenizer: Tokenizer,
    by: Sequence[str] = ("dataset", "split", "lang"),
) -> DataFrame:
    """Compute tokens per word, unknown token rate and maximum target length per group."""
    return (
        tokenizer.encode(
            repartition_small_input(df.select(*dict.fromkeys([*by, "lang", "text"])))
        )
        .groupBy(*by)
        .agg(
            F.sum(word_count("text")).alias("words"),
            F.expr("sum(size(token_ids)) AS tokens"),
            F.expr("sum(unknown_tokens) AS unknown_tokens"),
            F.expr("max(size(token_ids)) AS max_tokens"),
        )
        .selectExpr(
            "*",
            "try_divide(tokens, words) AS tokens_per_word",
            "try_divide(unknown_tokens, tokens) AS unknown_rate",
        )
    )


def piece_usage(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Count occurrences and utterances per piece, including zero counts for unused pieces."""
    encoded_df = tokenizer.encode(
        repartition_small_input(df.select("lang", "text"))
    ).select("lang", "token_ids")
    usage_counts = (
        explode_items(encoded_df, "token_ids", "global_id")
        .groupBy("lang", "global_id")
        .agg(F.expr("count(*) AS uses"), F.expr("count_if(first_in_row) AS users"))
    )
    return tokenizer.table.join(usage_counts, ["lang", "global_id"], "left").selectExpr(
        "lang",
        "piece_no",
        "piece",
        "nvl(uses, 0) AS occurrences",
        "nvl(users, 0) AS utterances",
    )


def target_lengths_by_bucket(
    df: DataFrame, tokenizer: Tokenizer, edges: Sequence[float] = MAIN_BUCKETS.edges
) -> DataFrame:
    """Compute target sequence length statistics per duration bucket.

    A transducer's memory use grows with audio length times target length, so these statistics
    constrain each bucket's batch size.
    """
    return (
        tokenizer.encode(repartition_small_input(df.select("duration", "lang", "text")))
        .groupBy(
            count_edges_below("duration", validate_bucket_edges(edges)).alias("bucket")
        )
        .agg(
            F.expr("count(*) AS utterances"),
            F.expr("avg(size(token_ids)) AS mean_tokens"),
            F.expr("max(size(token_ids)) AS max_tokens"),
            F.expr("max(size(token_ids) / duration) AS max_tokens_per_second"),
        )
    )


def token_language_mix(
    outputs: DataFrame, utterances: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Count emitted ``tokens`` per model, spoken ``lang`` and vocabulary language (``token_lang``).

    A model with a combined vocabulary can emit tokens in the wrong language, and WER alone does
    not distinguish that from other recognition errors.
    """
    emitted_df = (
        tokenizer.emitted_ids(outputs)
        .select("model_id", "utt_id", "emitted_ids")
        .distinct()
    )
    # Safe to broadcast: the vocabulary size was checked when the tokenizer loaded it.
    token_languages = F.broadcast(
        tokenizer.table.selectExpr("global_id", "lang AS token_lang")
    )
    return (
        with_transcripts(emitted_df, utterances.select("utt_id", "lang"))
        .selectExpr("model_id", "lang", "explode(emitted_ids) AS global_id")
        .join(token_languages, "global_id")
        .groupBy("model_id", "lang", "token_lang")
        .agg(F.expr("count(*) AS tokens"))
        .selectExpr(
            "*", "tokens / sum(tokens) OVER (PARTITION BY model_id, lang) AS share"
        )
    )
