"""Text operators with production settings, exposed as functions of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``pages`` and ``embeddings``.
Documents marked ``held_out`` are excluded from training so they can be used for evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from uttermill.cluster import materialize
from uttermill.llm.curriculum import plan_curriculum, word_count
from uttermill.llm.frames import prepare_join_keys
from uttermill.llm.jaccard_join import jaccard_join
from uttermill.llm.labels import get_consistent_labels, held_out
from uttermill.llm.language_id import fit_dictionaries, identify_language
from uttermill.llm.page_labels import is_low_quality_page
from uttermill.llm.pii import find_pii, fit_span_classifier
from uttermill.llm.pii_candidates import GENERATORS, KINDS
from uttermill.llm.pii_examples import generate_examples
from uttermill.llm.quality_classifier import (
    extract_document_features,
    fit_discriminant,
    score_quality,
)
from uttermill.llm.quality_rules import apply_quality_rules, fit_log_ratios
from uttermill.llm.sentence_pieces import encode_pieces, read_model
from uttermill.llm.top_k_search import quantize, top_k_search
from uttermill.llm.toxicity import fit_toxicity, score_toxicity
from uttermill.llm.url_filter import UrlRule, filter_urls
from uttermill.sources.storage import literal_path

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{data_dir}/{name}.parquet"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 digest of the base spans."""
    kinds = ", ".join(f"'{kind}'" for kind in KINDS)

    def format_spans_sql(spans: str) -> str:
        keyed = f"transform({spans}, s -> (array_position(array({kinds}), s.kind), s AS span))"
        formatted = f"transform(sort_array({keyed}).span, s -> concat_ws(':', s.kind, s.start, s.end))"
        return f"array_join({formatted}, ',')"

    model = fit_span_classifier(generate_examples(spark))
    return find_pii(read_table(spark, data_dir, "documents"), model).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.base AND s.kind = '{g.kind}'))) AS n_{g.kind}"
            for g in GENERATORS
            if g.base
        ),
        f"sha2({format_spans_sql('filter(spans, s -> s.base)')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and list similar labelled examples as evidence."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, _read_training_labels(spark, data_dir, "toxic"))
    return _with_prediction(score_toxicity(docs, model), 0.5, "evidence")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document to keep or drop, using those labelled high quality as the trusted corpus."""
    docs = read_table(spark, data_dir, "documents")
    positive_labels = get_consistent_labels(
        _read_training_labels(spark, data_dir, "quality")
    ).where("label = 1")
    trusted_docs = docs.join(
        prepare_join_keys(positive_labels.select("doc_id")), "doc_id", "left_semi"
    )
    return apply_quality_rules(docs, fit_log_ratios(trusted_docs, docs))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL, by rule or by the low-quality rate of its path template."""
    return filter_urls(
        read_table(spark, data_dir, "pages"), is_low_quality_page(), URL_RULES
    )


URL_RULE_VERDICTS_SQL = """
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), located AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
FROM located LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose ID is divisible by 100."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k_search(vectors.where("vec_id % 100 = 0"), vectors)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_inner_product(q.vector, d.vector)::BIGINT AS score
    FROM vectors q JOIN vectors d ON q.vec_id != d.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 10
"""


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document and report whether its token IDs decode to the original text."""
    return encode_pieces(
        read_table(spark, data_dir, "documents"), read_model(), verify=True
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = identify_language(docs, fit_dictionaries(docs.where(~held_out())))
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the curriculum samples per document, ordered by first use."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes_df = materialize(
        docs.select("doc_id", "source", word_count().alias("size"))
    )
    plan = plan_curriculum(
        doc_sizes_df, build_sharpening_schedules(doc_sizes_df), F.col("size")
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(positions) AS taken",
        "positions",
    ).orderBy(F.expr("nvl(get(positions, 0), 1)"), "doc_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality from its text statistics."""
    features_df = materialize(
        extract_document_features(read_table(spark, data_dir, "documents"))
    )
    model = fit_discriminant(
        features_df, _read_training_labels(spark, data_dir, "quality")
    )
    return _with_prediction(score_quality(features_df, model), 0.3)


def build_sharpening_schedules(docs: DataFrame) -> DataFrame:
    """Build the start and end sampling weights for each source.

    Mean weights cycle through 1, 2, 3 over the sources sorted by name, nulls last. Each schedule
    starts halfway between its mean and a uniform mix, and ends equally far on the other side of
    its mean.
    """
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weights_df = docs.select("source").distinct().withColumn("mean", (rank - 1) % 3 + 1)
    return weights_df.selectExpr(
        "source", "array((mean + 2) / 2, (3 * mean - 2) / 2) AS weights"
    )


def _read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    labels = read_table(spark, data_dir, "labels")
    return labels.where(~held_out()).select("doc_id", F.col(column).alias("label"))


def _with_prediction(
    scored_df: DataFrame, threshold: float, *extra_columns: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, *extra_columns
    )
