"""Jobs that train, combine and apply sub-word tokenizers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from uttermill.cluster import collect_bounded, repartition_small_input
from uttermill.operators.bpe import train_bpe
from uttermill.operators.scoring import PREDICTION_KEYS
from uttermill.operators.tokenizing import Tokenizer, combine_vocabularies
from uttermill.settings import CHARACTER_COVERAGE, NEW_LANGUAGE, NEW_VOCABULARY_SIZE
from uttermill.sources.outputs import JobFolder
from uttermill.sources.vocabularies import read_vocabularies, write_vocabularies

COMBINED_TABLE = "combined"


def train_tokenizers(
    manifest: DataFrame,
    output_dir: str,
    languages: Sequence[str] = (NEW_LANGUAGE,),
    vocab_size: int = NEW_VOCABULARY_SIZE,
    coverage: float = CHARACTER_COVERAGE,
) -> DataFrame:
    """Train a BPE tokenizer per language and save it to ``<output_dir>/<lang>``.

    Returns the ``combined`` vocabulary table, with ids in the order of ``languages``.
    """
    folder = JobFolder(manifest.sparkSession, output_dir)
    pieces = train_bpe(manifest, languages, vocab_size, coverage)
    write_vocabularies(pieces, {lang: folder.path(lang) for lang in languages})
    return folder.table(COMBINED_TABLE, combine_vocabularies(pieces, languages))


def build_aggregate_tokenizer(
    spark: SparkSession, tokenizer_dirs: Mapping[str, str], output_dir: str
) -> DataFrame:
    """Combine tokenizer folders, in the mapping's order, into the ``combined`` vocabulary table."""
    pieces = read_vocabularies(spark, tokenizer_dirs)
    combined = combine_vocabularies(pieces, list(tokenizer_dirs))
    return JobFolder(spark, output_dir).table(COMBINED_TABLE, combined)


def load_tokenizer(spark: SparkSession, folder: str) -> Tokenizer:
    """Load the combined vocabulary from the output folder of either job above."""
    return Tokenizer(spark.read.parquet(f"{folder}/{COMBINED_TABLE}"))


def tokenize_corpus(
    manifest: DataFrame, tokenizer: Tokenizer, output_dir: str
) -> DataFrame:
    """Encode transcripts into ``tokens``; rows in unsupported languages go to ``quarantine``."""
    folder = JobFolder(manifest.sparkSession, output_dir)
    rows = manifest.select("utt_id", "lang", "text")
    valid = folder.quarantine(
        rows.withColumn("problem", tokenizer.language_problem()), "utt_id"
    )
    return folder.table(
        "tokens", tokenizer.encode(repartition_small_input(valid)).drop("text")
    )


def extend_tokenizer(
    manifest: DataFrame,
    base: DataFrame,
    output_dir: str,
    lang: str = NEW_LANGUAGE,
    vocab_size: int = NEW_VOCABULARY_SIZE,
    coverage: float = CHARACTER_COVERAGE,
    first_ids: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add a language to a pretrained vocabulary, and encode the corpus with the saved result.

    ``base`` has columns ``lang, piece_no, piece, score``. The new pieces are learned from the
    ``train`` rows of ``lang``, and their ids follow those of the base, unless ``first_ids`` sets
    each language's id offset. Writes a tokenizer folder per language, the ``combined`` table, and
    the output of :func:`tokenize_corpus`. Returns the ``tokens`` table.
    """
    spark = manifest.sparkSession
    base_langs = sorted(
        row.lang for row in collect_bounded(base.select("lang").distinct(), "languages")
    )
    if lang in base_langs:
        raise ValueError(f"the base vocabulary already has the language {lang}")
    folder = JobFolder(spark, output_dir)
    languages = first_ids or [*base_langs, lang]
    new_pieces = train_bpe(
        manifest.where("split = 'train'"), [lang], vocab_size, coverage
    )
    pieces = base.unionByName(new_pieces.select(base.columns))
    write_vocabularies(pieces, {name: folder.path(name) for name in languages})
    folder.table(COMBINED_TABLE, combine_vocabularies(pieces, languages))
    return tokenize_corpus(manifest, load_tokenizer(spark, output_dir), output_dir)


def detokenize_outputs(
    outputs: DataFrame, tokenizer: Tokenizer, output_dir: str
) -> DataFrame:
    """Detokenize decoder output into ``hypotheses``; list rows with invalid ids in ``bad_ids``."""
    folder = JobFolder(outputs.sparkSession, output_dir)
    decoded = folder.table(
        "hypotheses", tokenizer.decode(repartition_small_input(outputs)).distinct()
    )
    invalid = decoded.where("null_ids > 0 OR stray_ids > 0")
    folder.table("bad_ids", invalid.select(*PREDICTION_KEYS, "null_ids", "stray_ids"))
    return decoded
