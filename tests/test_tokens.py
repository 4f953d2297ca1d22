"""Tests for tokenizer training, encoding and decoding."""

import random
from collections import Counter, defaultdict
from functools import partial
from types import SimpleNamespace

import pytest
import sentencepiece

from tests import brute_force
from tests.support import (
    assert_rows,
    collect_rows,
    create_df,
    group_by_key,
    read_parquet_rows,
)
from uttermill.operators.bpe import train_bpe
from uttermill.operators.tokenizing import Tokenizer, combine_vocabularies
from uttermill.plans.tokenizers import train_tokenizers
from uttermill.queries import tokens
from uttermill.settings import MAIN_BUCKETS
from uttermill.sources.vocabularies import read_vocabularies

TEXTS_SCHEMA = "lang string, text string"


def training_texts(corpus, lang):
    return [row.text for row in corpus.split("train") if row.lang == lang]


def expected_pieces(texts, vocab_size):
    merged_pieces, alphabet, _ = brute_force.plain_bpe(texts, vocab_size)
    kinds = (
        ["unknown"] + ["joined"] * len(merged_pieces) + ["character"] * len(alphabet)
    )
    return list(zip(range(len(kinds)), ["<unk>", *merged_pieces, *alphabet], kinds))


def test_train_tokenizer(corpus, tmp_path):
    expected = expected_pieces(training_texts(corpus, "hi"), 256)
    assert_rows(corpus.run(tokens.train_tokenizer, tmp_path), expected)
    vocab_lines = (tmp_path / "hi/vocab.txt").read_bytes().decode().split("\n")
    assert vocab_lines == [piece for _, piece, _ in expected] + [""]


@pytest.mark.parametrize("sample_words", [1, 60])
def test_bpe_is_exact_with_small_samples(spark, sample_words):
    rng = random.Random(sample_words)
    words = ["".join(rng.choices("aaabbc▁", k=rng.randint(1, 9))) for _ in range(400)]
    texts = [*words, "<unk> " * 300, "rare: ß", None]
    df = create_df(spark, TEXTS_SCHEMA, [("en", text) for text in texts]).repartition(3)
    pieces_df = train_bpe(df, ["en"], 32, sample_words=sample_words)
    assert_rows(
        pieces_df.select("piece_no", "piece", "kind"), expected_pieces(texts, 32)
    )


@pytest.mark.parametrize(
    "texts, vocab_size", [([], 8), (["ab ab"], 50), (["abcdefgh"], 4)]
)
def test_bpe_stops_when_no_merge_is_possible(spark, texts, vocab_size):
    pieces_df = train_bpe(
        create_df(spark, TEXTS_SCHEMA, [("en", text) for text in texts]),
        ["en"],
        vocab_size,
    )
    assert_rows(
        pieces_df.select("piece_no", "piece", "kind"),
        expected_pieces(texts, vocab_size),
    )


def test_train_language_tokenizers(corpus, tmp_path, monkeypatch):
    distinct_words = {
        word
        for text in training_texts(corpus, "en")
        for word in brute_force.words(text)
    }
    train_with_smaller_sample = partial(
        train_bpe, sample_words=max(len(distinct_words) - 20, 1)
    )
    monkeypatch.setattr(
        "uttermill.plans.tokenizers.train_bpe", train_with_smaller_sample
    )
    vocabularies = group_by_key(
        collect_rows(corpus.run(tokens.train_language_tokenizers, tmp_path)), "lang"
    )
    assert vocabularies.keys() == {"en", "hi"}
    for lang, rows in vocabularies.items():
        expected = expected_pieces(training_texts(corpus, lang), 1024)
        assert sorted((row.piece_no, row.piece) for row in rows) == [
            row[:2] for row in expected
        ]
    combined = sorted(
        read_parquet_rows(tmp_path / "combined"),
        key=lambda row: (row.lang, row.piece_no),
    )
    assert [row.global_id for row in combined] == list(range(len(combined)))


def test_bpe_trains_large_vocabulary_and_enforces_max_corrections(spark, monkeypatch):
    rng = random.Random(0)
    words = ["".join(rng.choices("abcdefghijkl", k=8)) for _ in range(4_000)]
    df = create_df(spark, TEXTS_SCHEMA, [("en", word) for word in words])
    assert (
        len({row.piece for row in collect_rows(train_bpe(df, ["en"], 8_192))}) == 8_192
    )
    monkeypatch.setattr("uttermill.operators.bpe.MAX_CORRECTIONS", 10)
    with pytest.raises(ValueError, match="over 10 pair counts"):
        train_bpe(df, ["en"], 64, sample_words=100)


def test_extend_pretrained_tokenizer(corpus, tmp_path):
    english_pieces = [row for row in corpus.rows("vocab_pieces") if row.lang == "en"]
    hindi_pieces = [
        SimpleNamespace(lang="hi", piece_no=piece_no, piece=piece, score=-piece_no)
        for piece_no, piece, _ in expected_pieces(training_texts(corpus, "hi"), 256)
    ]
    stub_corpus = SimpleNamespace(
        rows={"vocab_pieces": english_pieces + hindi_pieces}.get
    )
    encoded = brute_force.tokenize_rows(stub_corpus, corpus.rows("utterances"))
    expected = [
        (row.utt_id, row.lang, ids, count_unknown_tokens(ids)) for row, ids in encoded
    ]
    assert_rows(corpus.run(tokens.extend_pretrained_tokenizer, tmp_path), expected)
    assert len(read_parquet_rows(tmp_path / "quarantine")) == len(
        corpus.rows("utterances")
    ) - len(encoded)
    saved_pieces = (tmp_path / "en/vocab.txt").read_bytes().decode().split("\n")[:-1]
    assert saved_pieces == [
        row.piece for row in sorted(english_pieces, key=lambda row: row.piece_no)
    ]


def test_saved_tokenizer_loads_and_round_trips_text(spark, tmp_path):
    texts = ["नमस्ते दुनिया", "नमस्ते नमन", 'दुनिया, "नई" दुनिया']
    df = create_df(spark, TEXTS_SCHEMA, [("hi", text) for text in texts])
    train_tokenizers(df, tmp_path, vocab_size=24, coverage=1.0)

    pieces_df = read_vocabularies(spark, {"hi": tmp_path / "hi"})
    tokenizer = Tokenizer(combine_vocabularies(pieces_df, ["hi"]))
    encoded_df = tokenizer.encode(df)
    decoded_df = tokenizer.decode(encoded_df.selectExpr("*", "'transducer' AS decoder"))
    assert [row.pred_text for row in collect_rows(decoded_df)] == texts
    model = sentencepiece.SentencePieceProcessor(
        model_file=str(tmp_path / "hi/tokenizer.model")
    )
    assert model.encode(texts) == [row.token_ids for row in collect_rows(encoded_df)]
    ids_with_bos_eos = [
        row.token_ids
        for row in collect_rows(tokenizer.encode(df, start_and_end=(98, 99)))
    ]
    assert ids_with_bos_eos == [[98, *ids, 99] for ids in model.encode(texts)]


def count_unknown_tokens(ids):
    return ids.count(0) + ids.count(1024)


def test_tokenize_corpus(corpus, tmp_path):
    encoded = brute_force.tokenize_rows(corpus, corpus.rows("utterances"))
    expected = [
        (row.utt_id, row.lang, ids, count_unknown_tokens(ids)) for row, ids in encoded
    ]
    assert_rows(corpus.run(tokens.tokenize_corpus, tmp_path), expected)
    assert len(read_parquet_rows(tmp_path / "quarantine")) == len(
        corpus.rows("utterances")
    ) - len(encoded)


def test_collate_token_batches(corpus):
    rows_by_dataset, expected = defaultdict(list), []
    for row, ids in brute_force.tokenize_rows(corpus, corpus.split("valid")):
        rows_by_dataset[row.dataset].append((row.utt_id, ids))
    for dataset, rows in rows_by_dataset.items():
        for batch_no, start in enumerate(range(0, len(rows), 16)):
            utt_ids, sequences = zip(*rows[start : start + 16])
            lengths = [len(ids) for ids in sequences]
            padded = [ids + [0] * (max(lengths) - len(ids)) for ids in sequences]
            expected.append((dataset, batch_no, utt_ids, lengths, padded))
    assert_rows(corpus.run(tokens.collate_token_batches), expected)


def test_tokenizer_fit_report(corpus):
    groups, expected = defaultdict(list), []
    for row, ids in brute_force.tokenize_rows(corpus, corpus.rows("utterances")):
        counts = (len(brute_force.words(row.text)), len(ids), count_unknown_tokens(ids))
        groups[row.dataset, row.split, row.lang].append(counts)
    for key, rows in groups.items():
        n_words, n_tokens, n_unknown = map(sum, zip(*rows))
        rates = (n_tokens / n_words, n_unknown / n_tokens) if n_words else (None, None)
        expected.append(
            (*key, n_words, n_tokens, n_unknown, max(row[1] for row in rows), *rates)
        )
    assert_rows(corpus.run(tokens.tokenizer_fit_report), expected)


def test_target_lengths_by_bucket(corpus):
    rows_by_bucket, expected = defaultdict(list), []
    for row, ids in brute_force.tokenize_rows(corpus, corpus.trainable(30)):
        bucket = brute_force.get_bucket_index(row.duration, MAIN_BUCKETS.edges)
        rows_by_bucket[bucket].append((len(ids), len(ids) / row.duration))
    for bucket, rows in rows_by_bucket.items():
        lengths, rates = zip(*rows)
        expected.append(
            (
                bucket,
                len(lengths),
                sum(lengths) / len(lengths),
                max(lengths),
                max(rates),
            )
        )
    assert_rows(corpus.run(tokens.target_lengths_by_bucket), expected)


def test_piece_usage(corpus):
    sequences = [
        ids for _, ids in brute_force.tokenize_rows(corpus, corpus.split("train"))
    ]
    token_counts = Counter(token for ids in sequences for token in ids)
    utterance_counts = Counter(token for ids in sequences for token in set(ids))
    expected = []
    for row in corpus.rows("vocab_pieces"):
        if row.lang in ("en", "hi"):
            token = row.piece_no + 1024 * (row.lang == "hi")
            expected.append(
                (
                    row.lang,
                    row.piece_no,
                    row.piece,
                    token_counts[token],
                    utterance_counts[token],
                )
            )
    assert_rows(corpus.run(tokens.piece_usage), expected)


def test_decode_counts_null_and_out_of_range_ids(spark, sample_corpus):
    schema = "decoder string, token_ids array<int>"
    outputs_df = create_df(
        spark, schema, [("ctc", [1280, 1, None, 1, 1280, 1, 1281, -1]), ("ctc", None)]
    )
    decoded_df = sample_corpus.run(tokens.pretrained_tokenizer).decode(outputs_df)
    assert_rows(
        decoded_df.select("n_tokens", "null_ids", "stray_ids"), [(2, 1, 2), (0, 0, 0)]
    )
