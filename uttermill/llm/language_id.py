"""Identify languages by compression: a text compresses best with its own language's dictionary."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uttermill.cluster import collect_bounded
from uttermill.llm.batches import map_texts
from uttermill.llm.frames import prepare_join_keys
from uttermill.llm.words import normalize_texts
from uttermill.settings import require_positive

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"
_PASSAGE_BYTES = 256
# Compress in windows; otherwise the start of a long text would act as a dictionary for the rest.
_WINDOW_BYTES = 2_048
_COMPRESSION_LEVEL = 5
# A text that benefits from no dictionary is either short or in an unknown language. Its required
# margin grows by min_margin for every _SMOOTHING_BYTES of compressed size.
_SMOOTHING_BYTES = 128


def fit_dictionaries(
    docs: DataFrame, dictionary_bytes: int = 128 << 10, texts_per_language: int = 1_024
) -> dict[str, bytes]:
    """Build a raw-content dictionary for every ``lang`` that has a ``text`` containing a letter.

    Up to ``texts_per_language`` distinct texts are sampled by hash and split into passages, which
    are selected round-robin across the texts. Rows with a null language are ignored.
    """
    require_positive(
        dictionary_bytes=dictionary_bytes, texts_per_language=texts_per_language
    )

    def split_passages(texts: pa.Array) -> dict:
        return {
            "passages": [
                _split_into_chunks(text, _PASSAGE_BYTES)
                for text in _normalise_texts(texts)
            ]
        }

    valid_docs = docs.select(
        "lang", "text", F.xxhash64("lang", "text").alias("draw")
    ).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # Take the minimum hash per bucket instead of the lowest hashes overall to avoid a global sort.
    buckets = valid_docs.groupBy("lang", F.pmod("draw", F.lit(texts_per_language)))
    sample_keys = prepare_join_keys(
        buckets.agg(F.min("draw").alias("draw")).select("draw")
    )
    sample = valid_docs.join(sample_keys, "draw", "left_semi").dropDuplicates(["draw"])
    passages = (
        map_texts(sample, split_passages, "passages array<binary>", keep=["lang"])
        .selectExpr(
            "lang",
            "array_sort(transform(passages, p -> (xxhash64(p), p AS p))) AS mixed",
        )
        .selectExpr("lang", "posexplode(mixed.p) AS (turn, passage)")
    )
    round_robin_window = Window.partitionBy("lang").orderBy(
        "turn", F.xxhash64("passage")
    )
    ranked = passages.withColumn("place", F.row_number().over(round_robin_window))
    selected = ranked.where(
        F.col("place") <= max(dictionary_bytes // _PASSAGE_BYTES, 1)
    )
    contents = selected.groupBy("lang").agg(F.sort_array(F.collect_list("passage")))
    rows = collect_bounded(contents, "languages", MAX_LANGUAGES)
    return {lang: b"".join(parts) for lang, parts in sorted(rows)}


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.01,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns plus ``lang_pred``, ``score`` and ``rejected``.

    The whole text is compressed with every dictionary, and the smallest output determines the
    language; ties are broken by name. ``score`` is the fraction of bytes saved relative to the next
    best language or, if there is only one, to its reversed dictionary. A text scoring below
    ``min_margin`` is ``rejected`` but still gets a prediction. A text that compresses about as well
    without a dictionary may be in an unknown language, so its required margin grows with its
    length. A text that is null or has no letters is rejected as ``und`` with a score of 0, as is
    every text if there are no dictionaries.
    """
    return map_texts(
        docs, _Classifier(dictionaries, min_margin), _PREDICTION_SCHEMA, keep
    )


def drop_unidentified(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Drop the rows that :func:`identify_language` rejects, preserving all columns."""
    packed = docs.selectExpr("struct(* EXCEPT (text), 0 AS text) AS others", "text")
    predictions = identify_language(
        packed, dictionaries, min_margin, keep=packed.columns
    )
    row = F.col("others").withField("text", F.col("text"))
    return predictions.where("NOT rejected").select(
        *(row[name].alias(name) for name in docs.columns)
    )


class _Classifier:
    def __init__(self, dictionaries: Mapping[str, bytes], min_margin: float) -> None:
        self.dictionaries = dict(sorted(dictionaries.items()))
        self.min_margin = min_margin

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        """One compressor per dictionary, then a baseline without one. Built once per task."""
        compressors = []
        contents = list(self.dictionaries.values())
        if len(contents) == 1:
            # Compare a single language against its reversed dictionary: same letters, other words.
            contents.append(contents[0].decode(errors="ignore")[::-1].encode())
        for content in contents:
            dictionary = zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
            compressors.append(
                zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL, dict_data=dictionary)
            )
        return [*compressors, zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL)]

    def __call__(self, texts: pa.Array) -> dict:
        languages = list(self.dictionaries)
        predictions = [UNDETERMINED] * len(texts)
        margins = np.zeros(len(texts))
        is_classifiable = np.array(pc.match_substring_regex(texts, r"\pL")) & bool(
            languages
        )
        normalised = _normalise_texts(texts)
        thresholds = np.full(len(texts), self.min_margin)
        for row in np.flatnonzero(is_classifiable):
            windows = _split_into_chunks(normalised[row], _WINDOW_BYTES)
            sizes = [
                sum(map(len, map(compressor.compress, windows)))
                for compressor in self.compressors
            ]
            best_index = min(range(len(languages)), key=sizes.__getitem__)
            baseline_size = sizes.pop()
            best_size = sizes.pop(best_index)
            predictions[row], margins[row] = languages[best_index], max(
                1 - best_size / min(sizes), 0
            )
            if 1 - best_size / baseline_size < self.min_margin:
                thresholds[row] *= 1 + baseline_size / _SMOOTHING_BYTES
        rejected = ~is_classifiable | (margins < thresholds)
        return {"lang_pred": predictions, "score": margins, "rejected": rejected}


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    """Return lowercase words delimited by single spaces; case and symbols carry little signal."""
    encoded = normalize_texts(texts).cast(pa.large_binary()).to_pylist()
    return [b" ".join([b"", *text.split(), b""]) for text in encoded]


def _split_into_chunks(text: bytes, size: int) -> list[bytes]:
    return [text[start : start + size] for start in range(0, len(text), size)]
