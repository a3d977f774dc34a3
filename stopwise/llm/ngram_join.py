"""Near-duplicate document detection using an exact Jaccard similarity join on word n-grams.

Pairwise overlaps are the entries of ``A @ A.T``, where ``A`` is the document-by-n-gram incidence
matrix. A block of the product is computed only if it can contain an overlap large enough for the
set sizes of the two rows involved:

1. Documents with identical shingle sets are deduplicated into one row.
2. Two matching rows share a minimum number of prefix columns, determined by their sizes. The rows of
   all prefix columns with the same first row form a block, so every match falls within some block.
   A row whose total overlap with all blocks is below that minimum has no matches.
3. Blocks are multiplied over all their columns, one tile at a time. Pairs below their size-based
   overlap bound are discarded, and each tile emits only a spanning forest of the remaining pairs.
4. In a block with multiple strips, cross-strip tiles are needed only for rows still outside the
   largest component. The cost of a very large near-duplicate cluster is therefore linear in its size.
5. Before those tiles are built, each row's overlap is bounded by the columns it shares with other
   components in its block. Tiles that cannot reach the threshold are pruned, so the cost is also
   linear for documents that share a template but do not match.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopwise.llm import (
    components,
    frames,
    prefixes,
    ragged,
    size_classes,
    tiles,
    words,
)
from stopwise.operators.joins import lookup
from stopwise.sources.workspace import checkpoint

# Prefixes use a threshold reduced by this fraction, so that matching rows share many prefix columns.
_SLACK = Fraction(1, 16)
_MATRIX_ENTRY_SCHEMA = "row long, root long, column long"
_PAIR_SCHEMA = "left_id long, right_id long, jaccard double"
# Maximum number of duplicate row keys (16 bytes each) to broadcast. Above this, use a shuffle join.
MAX_BROADCAST_KEYS = 250_000


class SimilarityJoinResult(NamedTuple):
    """Similar ``pairs`` of representatives, and the document-to-representative mapping (``members``)."""

    pairs: DataFrame
    members: DataFrame


class _ShingleMatrix(NamedTuple):
    """Per-document shingle ``sets``, deduplicated ``rows`` (one per set), and their candidate ``blocks``."""

    sets: DataFrame
    rows: DataFrame
    blocks: DataFrame


def cluster_documents(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set is its distinct
    n-grams of ``width`` words, or its whole word sequence if it is shorter. Two documents match when
    their Jaccard similarity is at least ``threshold``, and ``component_id`` is the smallest id in the
    resulting connected component. Shingles are compared by 64-bit hash.

    A null, empty or blank text has an empty set and forms its own component. A row with a null id
    matches nothing and has a null component. Rows that share an id form one node with the matches of
    all their texts, and each gets an output row. Empty input returns an empty result, and other columns
    are ignored. Long texts are not split, and need about 30 times their size in memory.
    """
    return _compute_components(docs, width, prefixes.as_fraction(threshold)).drop(
        "row_key"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows whose id is null or the smallest in their component, with all columns unchanged."""
    clustered = _compute_components(docs, width, prefixes.as_fraction(threshold))
    duplicate_keys = (
        clustered.filter("doc_id != component_id").select("row_key").distinct()
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"), frames.row_key().alias("row_key")
    )
    join_hint = (
        "broadcast" if duplicate_keys.count() <= MAX_BROADCAST_KEYS else "shuffle_hash"
    )
    return keyed_docs.join(duplicate_keys.hint(join_hint), "row_key", "anti").select(
        "row.*"
    )


def find_similar_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> SimilarityJoinResult:
    """Return every match behind ``cluster_documents`` with its similarity, for review or custom clustering.

    Documents with identical shingle sets are represented by their smallest id, so exact duplicates
    add no pairs. ``members`` has ``doc_id`` and ``representative`` for every row; the latter is null
    if the row has no id or no words. ``pairs`` has one row per match, with ``left_id``, ``right_id``
    (the larger id) and ``jaccard``. If an id represents several sets, the highest similarity is
    reported. Empty input returns no rows.

    The number of pairs can grow quadratically with the size of a cluster of distinct near-duplicates.
    If only the clusters are needed, ``cluster_documents`` finds them without enumerating the pairs.
    """
    exact_threshold = prefixes.as_fraction(threshold)
    with frames.scratch_tables(docs.sparkSession, "ngram-pairs") as keep:
        sets, matrix_rows, blocks = _build_matrix(docs, width, exact_threshold, keep)
        capacity = tiles.compute_strip_capacity(blocks)
        strips = keep(tiles.count_strips(blocks, capacity))
        tiled = tiles.assign_strip_tiles(
            lookup(blocks, strips, "block", "anti"), strips
        )
        if not strips.isEmpty():
            oversized = lookup(blocks, strips, "block", "semi").withColumn(
                "root", F.col("node")
            )
            bounded = keep(_with_size_bounds(oversized, width, exact_threshold, keep))
            tiled = tiled.union(
                size_classes.assign_tiles(bounded, bounded, "row", capacity, keep)[
                    tiled.columns
                ]
            )
        pairs = (
            tiles.multiply_tiles(tiled, width, exact_threshold, _pairs, _PAIR_SCHEMA)
            .filter("left_id < right_id")
            .groupBy("left_id", "right_id")
            .agg(F.max("jaccard").alias("jaccard"))
        )
        members = lookup(
            sets, matrix_rows.select("fingerprint", "node"), "fingerprint"
        ).select(
            "doc_id",
            F.when(F.isnotnull("doc_id"), F.col("node")).alias("representative"),
        )
        return SimilarityJoinResult(checkpoint(pairs), checkpoint(members))


def _build_matrix(
    docs: DataFrame, width: int, threshold: Fraction, keep: frames.Materializer
) -> _ShingleMatrix:
    texts = docs.select(frames.doc_id(), frames.row_key().alias("row_key"), "text")
    sets = keep(
        prefixes.compute_set_signatures(texts, width, threshold * (1 - _SLACK), False)
    )
    rows = keep(
        sets.filter("size > 0 AND doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            F.min("row_key").alias("row_key"),
            *(F.first(c).alias(c) for c in ("size", "prefix")),
        )
        .withColumn("node", F.col("row_key.id"))
    )
    candidates = keep(_blocks(rows, threshold, keep))
    candidate_texts = (
        texts.drop("doc_id").join(candidates.hint("shuffle_hash"), "row_key").distinct()
    )
    blocks = candidate_texts.select(
        F.explode("blocks").alias("block"), "node", "text", tiles.weight()
    )
    return _ShingleMatrix(sets, rows, keep(blocks))


def _compute_components(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    with frames.scratch_tables(docs.sparkSession, "ngram-join") as keep:
        sets, matrix_rows, blocks = _build_matrix(docs, width, threshold, keep)
        roots = _merge_shared_ids(
            _find_roots(blocks, width, threshold, keep), sets, matrix_rows, keep
        )

        set_components = matrix_rows.join(roots, "node", "left").select(
            "fingerprint", F.coalesce("parent", "node").alias("root")
        )
        component_id = F.when(F.isnotnull("doc_id"), F.coalesce("root", "doc_id"))
        return checkpoint(
            lookup(sets, set_components, "fingerprint").select(
                "doc_id",
                F.col("size").cast("long").alias("n_shingles"),
                component_id.alias("component_id"),
                "row_key",
            )
        )


def _blocks(
    matrix_rows: DataFrame, threshold: Fraction, keep: frames.Materializer
) -> DataFrame:
    """Return each row that may have a match, with the ``blocks`` to search for it."""
    entries = matrix_rows.select("node", F.explode("prefix").alias("column"))
    column_stats = entries.groupBy("column").agg(
        F.min("node").alias("block"), F.count("*").alias("height")
    )
    shared_columns = keep(column_stats.filter("height > 1").drop("height"))
    overlaps = (
        lookup(entries, shared_columns, "column", "inner")
        .groupBy("node", "block")
        .count()
    )

    # Matching rows share more than ``overlap_bound`` columns, so they still have a block in common if
    # each skips blocks totaling up to half that many. This keeps short shared passages from pulling
    # long texts into extra blocks.
    overlap_ratio = threshold * threshold * _SLACK
    overlap_bound = F.expr(
        f"bigint(size) * {overlap_ratio.numerator} div {overlap_ratio.denominator}"
    )
    node_window = Window.partitionBy("node")
    running_total = F.sum("count").over(node_window.orderBy("count", "block"))
    is_needed = (F.sum("count").over(node_window) > overlap_bound) & (
        2 * running_total > overlap_bound
    )
    return (
        overlaps.join(matrix_rows.select("node", "row_key", "size"), "node")
        .withColumn("needed", is_needed)
        .filter("needed")
        .groupBy("node", "row_key")
        .agg(F.collect_list("block").alias("blocks"))
    )


def _find_roots(
    members: DataFrame, width: int, threshold: Fraction, keep: frames.Materializer
) -> DataFrame:
    """Map each non-root ``node`` to the smallest node in its component, returned as ``parent``."""

    def build_forests(tiled: DataFrame) -> DataFrame:
        return tiles.multiply_tiles(
            tiled, width, threshold, _spanning_forest, "node long, parent long"
        )

    capacity = tiles.compute_strip_capacity(members)
    strips = keep(tiles.count_strips(members, capacity))
    roots = components.connected_components(
        build_forests(tiles.assign_strip_tiles(members, strips)), keep
    )
    if strips.isEmpty():
        return roots

    oversized = lookup(members, strips, "block", "semi").join(roots, "node", "left")
    labeled = oversized.withColumn("root", F.coalesce("parent", "node")).drop("parent")
    component_sizes = labeled.groupBy("block", "root").count().groupBy("block")
    block_stats = component_sizes.agg(
        F.max_by("root", "count").alias("main"), F.count("*").alias("n_components")
    )
    disconnected = keep(block_stats.filter("n_components > 1").drop("n_components"))
    if disconnected.isEmpty():
        return roots
    bounded = keep(
        _with_size_bounds(
            lookup(labeled, disconnected, "block", "inner", members),
            width,
            threshold,
            keep,
        )
    )
    tiled = size_classes.assign_tiles(
        bounded.filter("root != main"), bounded, "row", capacity, keep
    )
    new_edges = keep(build_forests(tiled))
    return (
        roots
        if new_edges.isEmpty()
        else components.connected_components(roots.union(new_edges), keep)
    )


def _with_size_bounds(
    members: DataFrame, width: int, threshold: Fraction, keep: frames.Materializer
) -> DataFrame:
    """Keep members that may match another ``root`` in their block, adding ``row``, ``size`` and ``largest``."""
    members = members.withColumn("row", F.xxhash64("block", "node", "text"))

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[part]
            for batch in batches
            for part in words.text_slices(batch["text"])
        ):
            row_idx, columns = words.hash_shingles(chunk["text"], width)
            order = np.argsort(columns, kind="stable")
            order = np.sort(order[ragged.is_run_start(columns[order], row_idx[order])])
            column_keys = (
                columns[order].view(np.int64)
                ^ chunk["block"].to_numpy()[row_idx[order]]
            )
            yield chunk.select(["row", "root"]).take(row_idx[order]).append_column(
                "column", pa.array(column_keys)
            )

    entries = members.select("block", "row", "root", "text").mapInArrow(
        explode_shingles, _MATRIX_ENTRY_SCHEMA
    )
    column_flags = entries.groupBy("column").agg(
        (F.min("root") < F.max("root")).alias("shared")
    )
    flagged_entries = lookup(entries, keep(column_flags.filter("shared")), "column")
    row_stats = flagged_entries.groupBy("row").agg(
        F.count("*").alias("size"), F.count("shared").alias("reach")
    )
    can_match = (
        F.col("reach") * threshold.denominator >= F.col("size") * threshold.numerator
    )
    max_partner_size = size_classes.max_partner_size("size", "reach", threshold)
    return members.join(
        keep(row_stats.filter(can_match).select("row", "size", max_partner_size)), "row"
    )


def _merge_shared_ids(
    roots: DataFrame, sets: DataFrame, matrix_rows: DataFrame, keep: frames.Materializer
) -> DataFrame:
    """Connect each id that has multiple texts to any smaller ids that represent those texts."""
    has_multiple_texts = (
        F.min("row_key.text_hash") < F.max("row_key.text_hash")
    ).alias("several")
    shared_ids = (
        sets.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(has_multiple_texts)
        .filter("several")
    )
    if not shared_ids.count():
        return roots
    shared_id_sets = keep(
        lookup(sets.select("doc_id", "fingerprint"), shared_ids, "doc_id", "semi")
    )
    representatives = lookup(
        shared_id_sets,
        matrix_rows.select("fingerprint", "node"),
        "fingerprint",
        "inner",
    )
    edges = representatives.filter("node < doc_id").select("doc_id", "node")
    return components.connected_components(roots.union(edges), keep)


def _pairs(rows: pa.RecordBatch, pairs: tiles.SimilarPairs) -> pa.RecordBatch:
    left, right = np.sort(
        rows["node"].to_numpy()[np.stack([pairs.left, pairs.right])], axis=0
    )
    return pa.record_batch(
        {"left_id": left, "right_id": right, "jaccard": pairs.jaccard()}
    )


def _spanning_forest(rows: pa.RecordBatch, pairs: tiles.SimilarPairs) -> pa.RecordBatch:
    nodes, node_idx = np.unique(rows["node"].to_numpy(), return_inverse=True)
    roots = nodes[
        components.local_connected_components(
            len(nodes), node_idx[pairs.left], node_idx[pairs.right]
        )
    ]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "parent": roots[nodes != roots]}
    )
