"""Cluster near-duplicate documents using BagMinHash LSH and exact verification.

Each text is represented as a multiset of lowercased word shingles. Text shorter than one shingle
becomes a single shingle, and all texts with no words are equivalent. Two texts share an edge if
they collide in an LSH band and their weighted Jaccard similarity meets the threshold. Each
connected component forms one duplicate class.

Exact duplicates are collapsed first. Candidate pairs are never materialized as rows: each task
compares one bounded tile of a bucket and returns only a spanning forest. Buckets that need several
tiles get a second pass, which skips pairs that are already connected or provably too dissimilar.

Null text is treated as empty, and long text is compared in full. The threshold is inclusive.
Duplicate rows share a class. Other columns are ignored, and empty input produces empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careloom.llm.bag_minhash import bag_signatures, band_keys
from careloom.llm.components import connected_components
from careloom.llm.corpus import pack_row_struct, text_or_empty
from careloom.llm.shingles import (
    Bags,
    enumerate_repeats,
    find_equal_runs,
    shingles,
    text_chunks,
)
from careloom.models.arrays import to_list_array
from careloom.operators.joins import join_size_aware, join_salted
from careloom.session import stage_to_parquet

_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching parameters and per-task block sizes.

    With 25 bands of 5 rows, the false negative rate is 1 in 20,000 at the threshold and 1 in two
    million at similarity 0.85. Block size never affects which candidates are linked.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_rows: int = 5
    block_texts: int = 512
    block_shingles: int = 500_000


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id`` (the class's minimum ID, or null if none)."""
    signatures = _compute_signatures(docs, similarity)
    labeled = join_size_aware(
        signatures.select("doc_id", "digest"),
        _select_representatives(docs, signatures, similarity),
        ["digest"],
        "left",
    )
    return labeled.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest ID (nulls last) in each class, preserving all columns."""
    representatives = _select_representatives(
        docs, _compute_signatures(docs, similarity), similarity
    )
    labeled = join_size_aware(
        pack_row_struct(docs, digest=_text_digest()),
        representatives,
        ["digest"],
        "left",
    )
    deduped = (
        labeled.filter(
            F.col("is_kept") & F.col("row.doc_id").eqNullSafe(F.col("class_id"))
        )
        .groupBy("digest")
        .agg(F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row"))
    )
    return (
        labeled.filter(F.col("is_kept").isNull())
        .select("row.*")
        .union(deduped.select("row.*"))
    )


def _text_digest() -> Column:
    return F.unhex(F.md5(text_or_empty()))


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's text ``digest``, number of ``shingles`` and LSH ``buckets``."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            tokens = shingles(chunk["text"], similarity.shingle_words)
            signatures = bag_signatures(
                Bags.of(tokens), similarity.bands * similarity.band_rows
            )
            rows = chunk.drop_columns("text").append_column(
                "shingles", pa.array(tokens.lengths)
            )
            yield rows.append_column(
                "buckets", to_list_array(band_keys(signatures, similarity.bands))
            )

    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        _text_digest().alias("digest"),
        text_or_empty().alias("text"),
    )
    schema = "doc_id bigint, digest binary, shingles bigint, buckets array<bigint>"
    return stage_to_parquet(texts.mapInArrow(hash_batches, schema))


def _select_representatives(
    docs: DataFrame, signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``class_id`` and an ``is_kept`` flag for each distinct text in a multi-row class."""
    nodes = stage_to_parquet(
        signatures.groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("shingles", "buckets")),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    labeled_nodes = _with_roots(
        nodes.select("node", "copies", sort_key.alias("rank")),
        _find_components(docs, nodes, similarity),
    )
    classes = (
        labeled_nodes.groupBy("root")
        .agg(F.min("rank").alias("keeper"), F.sum("copies").alias("rows"))
        .filter(F.col("rows") > 1)
    )
    is_representative = F.col("rank") == F.col("keeper")
    return stage_to_parquet(
        join_salted(labeled_nodes, classes, ["root"]).select(
            "rank.digest",
            F.col("keeper.doc_id").alias("class_id"),
            is_representative.alias("is_kept"),
        )
    )


def _with_roots(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _block_count(similarity: SimilarityConfig, among: Column) -> Column:
    """Build an aggregate counting the blocks needed for bucket members that satisfy ``among``."""
    member_cost = F.greatest(
        F.col("shingles") * similarity.block_texts, F.lit(similarity.block_shingles)
    )
    block_capacity = similarity.block_texts * similarity.block_shingles
    return F.ceil(F.sum(F.when(among, member_cost).otherwise(0)) / block_capacity)


def _block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("bucket", "node"), F.col(block_count_col))


def _find_components(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find connected components over the verified edges between distinct texts."""
    memberships = nodes.select("node", "shingles", F.explode("buckets").alias("bucket"))
    # Similar texts collide in many bands, so deduplicate buckets with identical members.
    buckets = (
        memberships.groupBy("bucket")
        .agg(
            F.count("*").alias("members"),
            F.min("node").alias("first"),
            F.bit_xor(F.xxhash64("node")).alias("roster"),
            _block_count(similarity, F.lit(True)).alias("blocks"),
        )
        .filter(F.col("members") > 1)
        .groupBy("first", "roster", "blocks")
        .agg(F.min("bucket").alias("bucket"))
    )
    members = stage_to_parquet(
        join_size_aware(
            memberships,
            stage_to_parquet(buckets.select("bucket", "blocks")),
            ["bucket"],
        )
    )
    candidates = stage_to_parquet(
        nodes.select("digest", "node").join(members, "node", "left_semi")
    )
    texts = docs.select(_text_digest().alias("digest"), text_or_empty().alias("text"))
    texts = stage_to_parquet(
        join_size_aware(texts, candidates, ["digest"])
        .drop("digest")
        .dropDuplicates(["node"])
    )

    edges = _verify(members.withColumn("tile", _block("blocks")), texts, similarity)
    components = connected_components(edges)
    large_bucket_members = members.filter(F.col("blocks") > 1)
    if not large_bucket_members.count():
        return components
    tiles = _remaining_tiles(
        _with_roots(
            _prune_bucket_members(large_bucket_members, texts, similarity), components
        ),
        similarity,
    )
    return connected_components(components.union(_verify(tiles, texts, similarity)))


def _prune_bucket_members(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members that share too few shingles with all others combined to meet the threshold.

    This eliminates buckets in which unrelated documents collide on a single common passage.
    """

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, 2**22):
            text_idx, units = Bags.of(
                shingles(chunk["text"], similarity.shingle_words)
            ).units()
            units, first_idx, counts = np.unique(
                units, return_index=True, return_counts=True
            )
            node = chunk["node"].take(text_idx[first_idx])
            yield pa.record_batch(
                {"unit": units.view(np.int64), "node": node, "holders": counts}
            )

    unshared_counts = (
        texts.join(members, "node", "left_semi")
        .mapInArrow(count_doc_frequencies, "unit bigint, node bigint, holders bigint")
        .groupBy("unit")
        .agg(F.sum("holders").alias("holders"), F.min("node").alias("node"))
        .filter(F.col("holders") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("unshared"))
    )
    shared_count = F.col("shingles") - F.coalesce("unshared", F.lit(0))
    return members.join(unshared_counts, "node", "left").filter(
        shared_count / F.col("shingles") >= similarity.threshold
    )


def _remaining_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build tiles covering all pairs in a bucket except those within its largest component.

    Members outside that component (the core) fill the first blocks, and core members fill the rest.
    A tile is a pair of blocks whose lower block is non-core, so a single-component bucket produces
    no tiles regardless of its size.
    """
    members = stage_to_parquet(members)
    largest_components = (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(F.max(F.struct("count", "root"))["root"].alias("core"))
    )
    is_non_core = F.col("root") != F.col("core")
    members = join_size_aware(members, stage_to_parquet(largest_components), ["bucket"])
    block_counts = members.groupBy("bucket").agg(
        _block_count(similarity, is_non_core).alias("stray_blocks"),
        _block_count(similarity, ~is_non_core).alias("core_blocks"),
    )
    non_core_blocks = F.col("stray_blocks")
    block = F.when(is_non_core, _block("stray_blocks")).otherwise(
        non_core_blocks + _block("core_blocks")
    )
    last_paired_block = (
        non_core_blocks - 1 + F.when(is_non_core, F.col("core_blocks")).otherwise(0)
    )
    return (
        join_size_aware(
            members,
            stage_to_parquet(block_counts.filter(non_core_blocks > 0)),
            ["bucket"],
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), last_paired_block)))
        .withColumn(
            "tile",
            F.least(block, "partner") + non_core_blocks * F.greatest(block, "partner"),
        )
    )


def _verify(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute exact similarities per tile and link each node to its smallest reachable node."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        tokens = shingles(tile["text"].combine_chunks(), similarity.shingle_words)
        intersections = _intersection_sizes(Bags.of(tokens), len(tile))
        unions = tokens.lengths[:, None] + tokens.lengths - intersections
        adjacency = intersections / unions >= similarity.threshold
        nodes = roots = tile["node"].to_numpy()
        while (
            (new_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1))
            < roots
        ).any():
            roots = new_roots
        return pa.table({"node": nodes[roots < nodes], "root": roots[roots < nodes]})

    members = tiles.select("bucket", "tile", "node").join(texts, "node")
    return members.groupBy("bucket", "tile").applyInArrow(
        build_spanning_forest, "node bigint, root bigint"
    )


def _intersection_sizes(bags: Bags, num_bags: int) -> np.ndarray:
    """Compute intersection sizes between different bags via an incidence matrix of shared units."""
    bag_idx, units = bags.units()
    order = np.argsort(units)
    starts, counts = find_equal_runs(units[order])
    starts = starts[counts > 1]
    counts = counts[counts > 1]
    intersections = np.zeros((num_bags, num_bags))
    for chunk_start in range(0, len(starts), _MATRIX_COLUMNS):
        column, run_offset = enumerate_repeats(
            counts[chunk_start : chunk_start + _MATRIX_COLUMNS]
        )
        incidence = np.zeros((num_bags, column[-1] + 1), np.float32)
        incidence[bag_idx[order[starts[chunk_start + column] + run_offset]], column] = 1
        intersections += incidence @ incidence.T
    return intersections
