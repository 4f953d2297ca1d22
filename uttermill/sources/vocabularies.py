"""Tokenizer files: ``tokenizer.vocab``, ``vocab.txt`` and a SentencePiece ``tokenizer.model``.

A vocabulary table has the columns ``lang, piece_no, piece, score``, where ``piece_no`` is the line
index in ``tokenizer.vocab`` and pieces with higher scores are merged first.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from uttermill.cluster import collect_bounded
from uttermill.functions.text import UNKNOWN_PIECE
from uttermill.sources import storage
from uttermill.sources.lines import read_numbered_lines

SCORES_FILE = "tokenizer.vocab"
PIECES_FILE = "vocab.txt"
MODEL_FILE = "tokenizer.model"

_log = logging.getLogger(__name__)


def read_vocabularies(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Read the vocabulary from each language's tokenizer directory into one DataFrame."""
    paths = {
        lang: [storage.literal_path(f"{folder}/{SCORES_FILE}")]
        for lang, folder in folders.items()
    }
    return read_numbered_lines(spark, paths).selectExpr(
        "label AS lang",
        "line_index AS piece_no",
        r"substring_index(raw_line, '\t', 1) AS piece",
        r"double(substring_index(raw_line, '\t', -1)) AS score",
    )


def write_vocabularies(vocab_df: DataFrame, folders: Mapping[str, str]) -> None:
    """Write one tokenizer directory per language."""
    pieces = sorted(collect_bounded(vocab_df, "pieces"), key=lambda row: row.piece_no)
    for lang, folder in folders.items():
        lang_pieces = [row for row in pieces if row.lang == lang]
        files = {
            SCORES_FILE: "".join(
                f"{row.piece}\t{row.score!r}\n" for row in lang_pieces
            ).encode(),
            PIECES_FILE: "".join(f"{row.piece}\n" for row in lang_pieces).encode(),
        }
        try:
            files[MODEL_FILE] = _build_sentencepiece_model(lang_pieces)
        except ImportError:
            _log.warning(
                "not writing %s: sentencepiece or protobuf is missing", MODEL_FILE
            )
        folder = storage.resolve_path(vocab_df.sparkSession, folder)
        for name, content in files.items():
            storage.write_bytes(f"{folder}/{name}", content)


def _build_sentencepiece_model(pieces: Sequence[Row]) -> bytes:
    """Serialize a SentencePiece BPE model for training frameworks, without text normalization."""
    from sentencepiece import sentencepiece_model_pb2 as schema

    model = schema.ModelProto()
    model.trainer_spec.model_type = schema.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(pieces)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = -1
    model.normalizer_spec.name = "identity"
    piece_types = schema.ModelProto.SentencePiece
    for row in pieces:
        piece_type = (
            piece_types.UNKNOWN if row.piece == UNKNOWN_PIECE else piece_types.NORMAL
        )
        model.pieces.add(piece=row.piece, score=row.score, type=piece_type)
    return model.SerializeToString()
