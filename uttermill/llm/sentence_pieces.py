"""Encode and decode a corpus with a SentencePiece model, without a shuffle."""

from __future__ import annotations

import operator
import os
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uttermill.cluster import distribute_package
from uttermill.llm.batches import map_texts
from uttermill.llm.transducer import compiled
from uttermill.sources import storage

DEFAULT_MODEL = "piece_bpe_32k.model"
_DECODE_BATCH_ROWS = 512


def read_model(path: str | None = None) -> bytes:
    """Read the model file at ``path``, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    return storage.read_bytes(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def encode_pieces(
    docs: DataFrame,
    model: bytes,
    keep: Sequence[str] = ("doc_id",),
    verify: bool = False,
) -> DataFrame:
    """Tokenize ``text`` and return the ``keep`` columns, ``token_ids`` and ``n_tokens``.

    The IDs match SentencePiece's output, without BOS or EOS tokens. Null or empty text has no
    tokens. If ``verify`` is set, ``round_trip`` reports whether the IDs decode to the original text.
    Raises ``ValueError`` eagerly if :mod:`uttermill.llm.transducer` cannot compile the model.
    """
    compiled(model)

    def encode(texts: pa.Array) -> dict:
        transducer = compiled(model)
        text_list = texts.to_pylist()
        ids = transducer.encode(text_list)
        round_trip_ok = (
            list(map(operator.eq, transducer.decode(ids), text_list))
            if verify
            else None
        )
        return {
            "token_ids": ids,
            "n_tokens": ids.value_lengths(),
            "round_trip": round_trip_ok,
        }

    output_schema = "token_ids array<int>, n_tokens bigint" + (
        ", round_trip boolean" if verify else ""
    )
    return map_texts(docs, encode, output_schema, keep)


def decode_pieces(
    df: DataFrame, model: bytes, output_column: str = "decoded"
) -> DataFrame:
    """Decode ``token_ids`` into ``output_column``, replacing any existing column with that name.

    A null array decodes to null. Control IDs are skipped, null and out-of-range IDs decode to the
    model's unknown token, and each invalid UTF-8 byte becomes U+FFFD. Decoding restores the
    normalised text, except that U+2581, the model's whitespace marker, becomes a space.
    """
    compiled(model)
    distribute_package(df.sparkSession)

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        starts = range(0, len(id_lists), _DECODE_BATCH_ROWS)
        chunks = (
            compiled(model).decode(id_lists.slice(start, _DECODE_BATCH_ROWS))
            for start in starts
        )
        return pa.chunked_array(chunks, pa.string()).combine_chunks()

    return df.withColumn(output_column, decode("token_ids"))
