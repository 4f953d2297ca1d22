"""Tests for transducer parity with the SentencePiece library and encode/decode round trips."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_rows, create_df, index_by_key
from uttermill.llm import queries
from uttermill.llm.sentence_pieces import decode_pieces, encode_pieces, read_model
from uttermill.llm.transducer import compiled

TEXTS_STRATEGY = st.lists(
    st.text() | st.text("aeinst ▁\n\r-=.1é<>/") | st.text(" a"), max_size=8
)


@pytest.fixture(scope="module")
def model():
    return read_model()


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS_STRATEGY)
def test_encode_matches_sentencepiece(model, library, texts):
    assert compiled(model).encode(texts).to_pylist() == [
        library.encode(text) for text in texts
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(0, 300) | st.integers(0, 31_999), max_size=12))
def test_decode_matches_sentencepiece(model, library, ids):
    assert compiled(model).decode(pa.array([ids], pa.list_(pa.int32()))) == [
        library.decode(ids)
    ]


def test_unigram_model_selects_most_likely_segmentation(model):
    # Reuse the same vocabulary with random log-probabilities.
    unigram_proto = ModelProto.FromString(model)
    rng = random.Random(0)
    unigram_proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    unigram_proto.normalizer_spec.remove_extra_whitespaces = True
    for piece in unigram_proto.pieces:
        piece.score = -rng.uniform(3, 14)
    serialized = unigram_proto.SerializeToString()
    texts = [
        f"  {prose(n, 12, lang)}  😀 \U0010fffd "
        for n in range(20)
        for lang in SYLLABLES
    ]
    expected = SentencePieceProcessor(model_proto=serialized).encode(texts)
    assert compiled(serialized).encode(texts).to_pylist() == expected


def test_charsmap_normalization_matches_sentencepiece(model):
    model_proto = ModelProto.FromString(model)
    rng = random.Random(1)
    serialized_normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf"
    ).serialized_model_proto()
    spec = model_proto.normalizer_spec
    spec.precompiled_charsmap = ModelProto.FromString(
        serialized_normalizer
    ).normalizer_spec.precompiled_charsmap
    spec.remove_extra_whitespaces = True
    serialized = model_proto.SerializeToString()
    alphabet = "AeO \t\n\xa0\u200b\u0301\u0308\u0323ﬁＫ½①ｶﾞ\u1100\u1161\u11a8▁😀"
    texts = ["".join(rng.choices(alphabet, k=12)) for _ in range(500)]
    expected = SentencePieceProcessor(model_proto=serialized).encode(texts)
    assert compiled(serialized).encode(texts).to_pylist() == expected


def test_rejects_model_without_byte_fallback(spark, model):
    model_proto = ModelProto.FromString(model)
    model_proto.trainer_spec.byte_fallback = False
    with pytest.raises(ValueError, match="no byte fallback"):
        encode_pieces(create_documents_df(spark, []), model_proto.SerializeToString())


def test_edge_case_texts_round_trip(spark, model, library):
    texts = [*EDGE_CASE_TEXTS, " " * 100, "<s> <0x41> <unk>", *EDGE_CASE_TEXTS[:4]]
    encoded_df = encode_pieces(
        with_conflicting_columns(create_documents_df(spark, texts)), model
    )
    ids = [library.encode(text or "") for text in texts]
    expected = [(n, ids[n], len(ids[n]), text or "") for n, text in enumerate(texts)]
    assert_rows(decode_pieces(encoded_df, model), expected)
    assert_rows(
        decode_pieces(encode_pieces(create_documents_df(spark, []), model), model), []
    )


def test_decodes_edge_case_token_ids(spark, model):
    expected = [(None, None), ([], ""), ([1, 2], ""), ([None, -1, 32_000], " ⁇ " * 3)]
    token_ids_df = create_df(
        spark, "token_ids array<int>", [(ids,) for ids, _ in expected]
    )
    assert_rows(decode_pieces(token_ids_df, model), expected)


def test_sample_documents_match_sentencepiece_and_round_trip(sample_corpus, library):
    rows_by_id = index_by_key(
        collect_rows(sample_corpus.run(queries.sentence_piece_ids)), "doc_id"
    )
    for doc in sample_corpus.rows("documents"):
        assert rows_by_id[doc.doc_id].token_ids == library.encode(doc.text)
        assert rows_by_id[doc.doc_id].round_trip
