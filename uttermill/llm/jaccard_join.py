"""An exact similarity self-join on word shingles, and near-duplicate removal built on it.

Sets are compared in size-banded tiles, first by bitmap signatures and then by intersecting sorted
arrays (:mod:`uttermill.llm.jaccard_tiles`). Tiling a whole corpus would take quadratic time, so
four steps first reduce the candidate pairs, without introducing false negatives:

1. Exact deduplication: documents with identical sets share one representative.
2. Pruning: a set with too many shingles that occur nowhere else cannot match another set.
3. Prefix filtering: two similar sets share one of their rarest shingles. These shingles partition
   the remaining sets into candidate groups (``neighbourhood``), which are tiled independently.
4. Core detection: in a large group, the sets very close to its consensus set are guaranteed to
   match each other. These *core* sets are only counted, and compared with the non-core sets.

Shingles are identified by 64-bit hashes, and whole sets by 128-bit digests.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uttermill.llm.batches import map_texts
from uttermill.llm.components import connected_components
from uttermill.llm.frames import prepare_join_keys, checkpoint_and_clean_shuffle
from uttermill.llm.jaccard_tiles import TILE_LINKS_SCHEMA, link_tile
from uttermill.llm.words import Hashes, hash_words
from uttermill.operators.joins import join_null_safe
from uttermill.settings import require_positive

# Probe this multiple of the allowed unshared fraction of the hash range; enough for most documents.
_PROBE_MARGIN = 1.4
# Approximate number of sets needed for a useful consensus. Any consensus gives the same links.
_CONSENSUS_SAMPLE_SIZE = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, similarity threshold and block limits for the Jaccard join.

    Documents are linked if ``100 * intersection >= min_percent * union`` for their shingle sets.
    Each block of a tile holds about ``block_sets`` sets or ``block_shingles`` shingles, whichever
    limit is reached first. These limits bound task memory and do not affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    block_sets: int = 1_024
    block_shingles: int = 2_000_000

    def __post_init__(self) -> None:
        require_positive(**vars(self))
        if self.min_percent > 100:
            raise ValueError("min_percent cannot exceed 100")

    def spare_shingles(self) -> Column:
        """Return how many of a set's ``n_shingles`` may be missing from a matching set."""
        return F.expr(f"n_shingles * {100 - self.min_percent} DIV 100")

    def shingle_sets(self, texts: pa.Array) -> Hashes:
        words = hash_words(pc.ascii_lower(texts))
        # Pad texts with too few words so that they produce one shingle.
        pad_counts = np.where(
            words.counts > 0, np.maximum(self.shingle_words - words.counts, 0), 0
        )
        padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_counts), 0)
        return (
            Hashes(padded, words.counts + pad_counts)
            .ngrams(self.shingle_words)
            .tally()[0]
        )


def jaccard_join(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, n_links`` for every row.

    A document's set holds the distinct n-grams of ``shingle_words`` words in its ASCII-lowercased
    text. A shorter text produces one shingle. A text that is null or has no words produces none and
    is never linked. ``component_id`` is the smallest id in the connected component, and ``n_links``
    is the number of other rows linked directly. Each row is a separate document, so duplicate rows
    link to each other. ``component_id`` is null only if all ids in the component are null.
    """
    return _assign_components(docs, config).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per :func:`jaccard_join` component, with all its columns.

    Keeps a single copy of the row with the smallest id. Rows with no words are always kept.
    """
    linked = _assign_components(docs, config).where("n_links > 0")
    row_counts = linked.groupBy("doc_id", "text_hash").agg(
        F.expr("any(is_first) AS is_first"), F.expr("count(*) AS repeats")
    )
    duplicate_keys = checkpoint_and_clean_shuffle(
        row_counts.where("NOT is_first OR repeats > 1")
    )
    unique_docs = _filter_by_row_keys(docs, duplicate_keys, "left_anti")
    repeated_representatives = duplicate_keys.where("is_first")
    if repeated_representatives.isEmpty():
        return unique_docs
    return unique_docs.union(
        _filter_by_row_keys(docs, repeated_representatives, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def fingerprint_texts(texts: pa.Array) -> dict:
        shingle_sets = config.shingle_sets(texts)
        return {
            "n_shingles": shingle_sets.counts,
            "digest": _compute_digests(shingle_sets),
        }

    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    fingerprints = map_texts(
        docs,
        fingerprint_texts,
        "n_shingles bigint, digest binary",
        ["doc_id", "text_hash"],
    )
    fingerprints = checkpoint_and_clean_shuffle(fingerprints).withColumn(
        "row", F.expr("struct(isnull(doc_id), doc_id, text_hash)")
    )
    sets = checkpoint_and_clean_shuffle(
        fingerprints.where("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(F.expr("count(*) AS copies"), F.min("row").alias("first"))
        .withColumn("set_no", F.monotonically_increasing_id())
    )
    candidates = _with_shingles(
        docs, _prune_unmatchable_sets(docs, sets, config), config
    )
    members = _mark_cores(
        _assign_candidate_groups(candidates, config), candidates, config
    )
    tile_links = (
        _replicate_to_tiles(candidates, members, config)
        .groupBy("neighbourhood", "low_block", "high_block")
        .applyInArrow(
            lambda tile: link_tile(tile, config.min_percent), TILE_LINKS_SCHEMA
        )
    )
    links = checkpoint_and_clean_shuffle(tile_links.union(_build_core_links(members)))
    return fingerprints.join(
        _summarize_components(sets, links).hint("merge"), "digest", "left"
    ).selectExpr(
        "doc_id",
        "text_hash",
        "n_shingles",
        "nvl(first.doc_id, doc_id) AS component_id",
        "nvl(n_links, 0) AS n_links",
        "first = row AS is_first",
    )


def _compute_digests(sets: Hashes) -> list[bytes]:
    return [xxhash.xxh3_128_digest(shingles) for shingles in sets.lists()]


def _filter_by_row_keys(docs: DataFrame, row_keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join on ``doc_id, text_hash``; the hash distinguishes rows with the same id."""
    join_keys = prepare_join_keys(row_keys.select("doc_id", "text_hash")).alias(
        "wanted"
    )
    join_condition = F.expr(
        "docs.doc_id <=> wanted.doc_id AND xxhash64(docs.text) = wanted.text_hash"
    )
    return docs.alias("docs").join(join_keys, join_condition, how)


def _prune_unmatchable_sets(
    docs: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop sets with too many exclusive shingles (found in no other set) to have a match.

    Only shingles in the low part of the hash range are probed. This undercounts exclusive
    shingles, so at worst a set is compared unnecessarily.
    """
    probe_fraction = _PROBE_MARGIN * (100 - config.min_percent) / 100
    max_hash = np.uint64(min(int(probe_fraction * 2**64), 2**64 - 1))

    def sample_shingles(texts: pa.Array) -> dict:
        shingle_sets = config.shingle_sets(texts)
        return {
            "digest": _compute_digests(shingle_sets),
            "low": shingle_sets.where(shingle_sets.values <= max_hash).to_arrow(),
        }

    set_hash = F.xxhash64("digest").alias("holder")
    exclusive_counts = (
        map_texts(docs, sample_shingles, "digest binary, low array<bigint>", keep=[])
        .select(set_hash, "low")
        .select("holder", F.explode("low").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("holder").alias("holder"), F.max("holder").alias("last_holder"))
        .where("holder = last_holder")
        .groupBy("holder")
        .agg(F.expr("count(*) AS n_own"))
    )
    has_unique_hash = F.count("*").over(Window.partitionBy("holder")) == 1
    is_unmatchable = has_unique_hash & (
        F.expr("nvl(n_own, 0)") > config.spare_shingles()
    )
    with_counts = sets.select("*", set_hash).join(
        exclusive_counts.hint("merge"), "holder", "left"
    )
    return checkpoint_and_clean_shuffle(
        with_counts.withColumn("loner", is_unmatchable)
        .where("NOT loner")
        .select(sets.columns)
    )


def _with_shingles(
    docs: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Add each set's sorted ``shingles``, computed from its representative document."""

    def extract_shingles(texts: pa.Array) -> dict:
        shingle_sets = config.shingle_sets(texts)
        return {
            "digest": _compute_digests(shingle_sets),
            "shingles": shingle_sets.to_arrow(),
        }

    representatives = _filter_by_row_keys(docs, sets.select("first.*"), "left_semi")
    shingled = map_texts(
        representatives,
        extract_shingles,
        "digest binary, shingles array<bigint>",
        keep=[],
    )
    joined = shingled.dropDuplicates(["digest"]).join(sets.hint("merge"), "digest")
    return checkpoint_and_clean_shuffle(
        joined.select("set_no", "n_shingles", "copies", "shingles")
    )


def _assign_candidate_groups(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the sets that may have a match, each with its candidate group (``neighbourhood``).

    Uses prefix filtering, so links never cross groups: with shingles ordered by ascending
    frequency, the first one that two similar sets share is preceded in each only by shingles that
    the other lacks. Shingles that occur in exactly the same sets are ranked together as one
    ``passage``.
    """
    postings = sets.select(
        "set_no", "n_shingles", F.explode("shingles").alias("shingle")
    )
    frequencies = postings.groupBy("shingle").agg(
        F.expr("count(*) AS holders"), F.expr("bit_xor(xxhash64(set_no)) AS passage")
    )
    frequency_window = Window.partitionBy("set_no").orderBy("holders", "passage")
    prefixes = checkpoint_and_clean_shuffle(
        join_null_safe(postings, frequencies.hint("merge"), ["shingle"])
        .groupBy("set_no", "n_shingles", "holders", "passage")
        .agg(F.expr("count(*) AS size"))
        .withColumn("rarer", F.sum("size").over(frequency_window) - F.col("size"))
        .where((F.col("rarer") <= config.spare_shingles()) & (F.col("holders") > 1))
        .select("set_no", "passage")
    )
    hubs = prefixes.groupBy("passage").agg(F.min("set_no").alias("hub"))
    edges = join_null_safe(prefixes, hubs, ["passage"]).select("set_no", "hub")
    groups = connected_components(edges).toDF("set_no", "neighbourhood")
    return checkpoint_and_clean_shuffle(sets.drop("shingles").join(groups, "set_no"))


def _mark_cores(
    members: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Add a ``core`` flag for sets close to the consensus of a group that spans multiple blocks.

    Jaccard distance satisfies the triangle inequality, so any two sets within half the allowed
    distance of the same set must match. All other members are compared in tiles.
    """
    group_sizes = members.groupBy("neighbourhood").agg(F.expr("count(*) AS n_sets"))
    large_groups = checkpoint_and_clean_shuffle(
        group_sizes.where(F.col("n_sets") > config.block_sets)
    )
    if large_groups.count() == 0:
        return members.withColumn("core", F.lit(False))
    large_group_sets = members.join(large_groups, "neighbourhood").join(
        sets.select("set_no", "shingles"), "set_no"
    )
    consensus = (
        large_group_sets.where(
            f"pmod(xxhash64(set_no), n_sets) < {_CONSENSUS_SAMPLE_SIZE}"
        )
        .select("neighbourhood", "n_sets", F.explode("shingles").alias("shingle"))
        .groupBy("neighbourhood", "n_sets", "shingle")
        .count()
        .where(f"2 * count > least(n_sets, {_CONSENSUS_SAMPLE_SIZE})")
        .groupBy("neighbourhood")
        .agg(F.collect_list("shingle").alias("consensus"))
    )
    overlaps = join_null_safe(
        large_group_sets, consensus, ["neighbourhood"]
    ).selectExpr(
        "set_no",
        "bigint(size(array_intersect(shingles, consensus))) AS shared",
        "n_shingles + size(consensus) AS total",
    )
    is_core_sql = (
        f"200 * shared >= {100 + config.min_percent} * (total - shared) AS core"
    )
    flagged = members.join(overlaps.selectExpr("set_no", is_core_sql), "set_no", "left")
    return checkpoint_and_clean_shuffle(flagged.fillna({"core": False}))


def _build_core_links(members: DataFrame) -> DataFrame:
    """Build the link summary within each core without comparing its sets."""
    core = members.where("core")
    totals = core.groupBy("neighbourhood").agg(
        F.expr("min(set_no) root"), F.expr("sum(copies) n")
    )
    joined = join_null_safe(core, totals, ["neighbourhood"])
    return joined.selectExpr("set_no", "root", "n - copies AS n_links")


def _replicate_to_tiles(
    sets: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Replicate each set to every tile it belongs to.

    Size bands are wide enough that matching sets fall in the same or adjacent bands. Large bands
    are hash-partitioned into blocks. A tile is a pair of blocks, so any two sets are compared in at
    most one tile.
    """
    band_width = math.log(100 / config.min_percent) + 0.01
    banded = members.withColumn("band", F.floor(F.log("n_shingles") / band_width))
    bucket_keys = ["neighbourhood", "band", "core"]
    required_blocks = F.greatest(
        F.count("*") / config.block_sets, F.sum("n_shingles") / config.block_shingles
    )
    adjacent_bands = (
        Window.partitionBy("neighbourhood").orderBy("band").rangeBetween(-1, 1)
    )
    buckets = (
        banded.groupBy(*bucket_keys)
        .agg(F.ceil(required_blocks).alias("n_blocks"))
        .withColumn("first", F.expr("shiftleft(2 * band + int(core), 32)"))
        .withColumn(
            "nearby",
            F.collect_list(F.struct("core", "first", "n_blocks")).over(adjacent_bands),
        )
    )
    block_assignments = join_null_safe(banded, buckets, bucket_keys).selectExpr(
        "set_no",
        "neighbourhood",
        "filter(nearby, other -> NOT (core AND other.core)) AS partners",
        "first + pmod(xxhash64(set_no), n_blocks) AS block",
    )
    return (
        sets.join(block_assignments.hint("merge"), "set_no")
        .selectExpr("*", "inline(partners)")
        .selectExpr(
            "*", "explode(sequence(first, first + n_blocks - 1)) AS other_block"
        )
        .selectExpr(
            "neighbourhood",
            "least(block, other_block) AS low_block",
            "greatest(block, other_block) AS high_block",
            "block",
            "set_no",
            "copies",
            "shingles",
        )
    )


def _summarize_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return each ``digest`` with its component's ``first`` row and the ``n_links`` of its rows."""
    components = connected_components(links.select("set_no", "root")).toDF(
        "set_no", "component"
    )
    link_counts = links.groupBy("set_no").agg(F.sum("n_links").alias("to_other_sets"))
    first_rows = sets.select("set_no", "first")
    members = checkpoint_and_clean_shuffle(
        first_rows.join(components, "set_no").join(link_counts, "set_no")
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    with_representatives = join_null_safe(
        members.drop("first"), representatives, ["component"]
    )
    return sets.join(with_representatives, "set_no", "left").selectExpr(
        "digest",
        "nvl(leader, first) AS first",
        "copies - 1 + nvl(to_other_sets, 0) AS n_links",
    )
